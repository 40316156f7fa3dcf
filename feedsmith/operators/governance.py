"""Reliability KPI per feed and the governance table of ``(KPI_name, KPI_value)`` rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

GOVERNANCE_SCHEMA = "KPI_name string, KPI_value double"


def kpi(cleaned: Column, quarantined: Column) -> Column:
    """cleaned / (cleaned + quarantined), or 0.0 for an empty feed."""
    total = cleaned + quarantined
    return F.when(total > 0, cleaned.cast("double") / total.cast("double")).otherwise(F.lit(0.0))


def kpi_value(cleaned: int, quarantined: int) -> float:
    total = cleaned + quarantined
    return cleaned / total if total else 0.0


def quality_counts(tagged: DataFrame) -> DataFrame:
    """One row: raw, cleaned, rule-failing and duplicate counts of a tagged feed,
    computed in a single aggregation pass."""
    dup = F.col("reject_reasons") == F.array(F.lit("duplicate"))
    return tagged.agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(F.col("valid")).alias("cleaned"),
        F.count_if(~F.col("valid") & ~dup).alias("rule_failures"),
        F.count_if(dup).alias("duplicates"),
    )


def kpi_rows(spark: SparkSession, values: list[tuple[str, float]]) -> DataFrame:
    """Governance rows for a handful of KPIs (one per feed, so always tiny), built
    from literals so no data passes from Python to the JVM."""
    if not values:
        return spark.createDataFrame([], GOVERNANCE_SCHEMA)
    rows = [spark.range(1).select(F.lit(name).cast("string").alias("KPI_name"),
                                  F.lit(float(value)).cast("double").alias("KPI_value"))
            for name, value in values]
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


def append_kpi(spark: SparkSession, path: str, name: str, value: float) -> None:
    """Append one KPI row to the governance table."""
    kpi_rows(spark, [(name, float(value))]).coalesce(1).write.mode("append").parquet(path)


def replace_governance(spark: SparkSession, path: str, values: list[tuple[str, float]]) -> None:
    """Replace the governance table with this run's KPI rows."""
    kpi_rows(spark, [(n, float(v)) for n, v in values]).coalesce(1).write.mode("overwrite").parquet(path)
