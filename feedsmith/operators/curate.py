"""Curation of one feed and of all feeds.

Per feed: tag every raw row once, stage the tagged rows as a table (this cuts the
lineage, survives executor loss and lets the counts be observed during the same
write), then overwrite the cleaned and the quarantine table from the stage and
publish the KPI only after both data writes. The quarantine table is rewritten
even when it is empty, so rejects of an earlier run never linger.
"""

from __future__ import annotations

import datetime as dt
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F

from feedsmith.operators import governance as G
from feedsmith.operators.feeds import FeedSpec
from feedsmith.operators.validate import cleaned_rows, quarantine_rows, tag
from feedsmith.session import delete_path


def version_from_date(run_date: dt.date) -> str:
    """'1.<month>.<day>' without padding or year: 2024-03-05 gives '1.3.5'."""
    return f"1.{run_date.month}.{run_date.day}"


def as_date(run_date: dt.date | str | None) -> dt.date:
    if run_date is None:
        return dt.date.today()
    if isinstance(run_date, str):
        return dt.date.fromisoformat(run_date)
    return run_date


@dataclass(frozen=True)
class CurationResult:
    feed: str
    kpi_name: str
    cleaned_path: str
    invalid_path: str
    cleaned: int
    quarantined: int

    @property
    def kpi(self) -> float:
        return G.kpi_value(self.cleaned, self.quarantined)


def table_path(warehouse: str, table: str) -> str:
    return f"{warehouse.rstrip('/')}/{table}"


def lookup_writer(cleaned: DataFrame, spec: FeedSpec) -> DataFrameWriter:
    """Writes a cleaned table for searches: rows with near values of the searched column lie in the same files, in order,
    so a search skips the other files and pages by their statistics, and files without its value by their Bloom filter."""
    if not spec.lookup:
        return cleaned.write
    return cleaned.repartitionByRange(spec.lookup, "_seq").sortWithinPartitions(spec.lookup, "_seq") \
                  .write.option(f"parquet.bloom.filter.enabled#{spec.lookup}", "true")


def stage_tagged(spark: SparkSession, tagged: DataFrame, spec: FeedSpec, warehouse: str) -> tuple[DataFrame, str, dict]:
    """Write the tagged rows once, partitioned by ``valid``, observing the counts.
    Returns the staged table (read with the schema it was written with), its path
    and the observed counts."""
    helpers = [c for c in tagged.columns if c.startswith("_n_")]
    staged = tagged.select("_seq", "_id", *spec.quarantine_fields, *helpers, "reject_reasons", "valid")
    obs = Observation(f"curate_{spec.name}_{uuid.uuid4().hex[:8]}")
    staged = staged.observe(obs, F.count_if(F.col("valid")).alias("cleaned"),
                            F.count_if(~F.col("valid")).alias("quarantined"))
    path = table_path(warehouse, f"_staging/{spec.name}-{uuid.uuid4().hex[:12]}")
    staged.write.mode("overwrite").partitionBy("valid").parquet(path)
    return spark.read.schema(staged.schema).parquet(path), path, obs.get


def curate_feed(spark: SparkSession, raw: DataFrame, spec: FeedSpec, warehouse: str,
                run_date: dt.date | str | None = None, publish_kpi: bool = True) -> CurationResult:
    """Validate, split, stamp and write one feed; append its KPI to governance."""
    version = version_from_date(as_date(run_date))
    staged, stage, counts = stage_tagged(spark, tag(raw, spec), spec, warehouse)
    cleaned_path = table_path(warehouse, spec.cleaned_table)
    invalid_path = table_path(warehouse, spec.invalid_table)
    lookup_writer(cleaned_rows(staged, spec, version), spec).mode("overwrite").parquet(cleaned_path)
    quarantine_rows(staged, spec).write.mode("overwrite").parquet(invalid_path)
    delete_path(spark, stage)
    result = CurationResult(spec.name, spec.kpi_name, cleaned_path, invalid_path,
                            int(counts.get("cleaned", 0) or 0), int(counts.get("quarantined", 0) or 0))
    if publish_kpi:
        G.append_kpi(spark, table_path(warehouse, "governance"), spec.kpi_name, result.kpi)
    return result


def curate_all(spark: SparkSession, raws: dict[str, DataFrame], specs: list[FeedSpec], warehouse: str,
               run_date: dt.date | str | None = None) -> list[CurationResult]:
    """Full refresh: curate every feed with one run date, then replace the
    governance table with exactly this run's KPIs."""
    day = as_date(run_date)
    # feeds are independent: their jobs run concurrently and share the executors
    with ThreadPoolExecutor(max_workers=max(1, len(specs))) as pool:
        results = list(pool.map(lambda s: curate_feed(spark, raws[s.name], s, warehouse, day, publish_kpi=False),
                                specs))
    G.replace_governance(spark, table_path(warehouse, "governance"), [(r.kpi_name, r.kpi) for r in results])
    return results
