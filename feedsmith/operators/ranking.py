"""Ranking without a single-partition window.

``Window.orderBy`` with no partition key (or one hot partition key) sorts
everything in one task. Here rows are range-partitioned on ``(groups, order)``,
so one large group is spread over many tasks; each task ranks its slice, and the
rank is shifted by the number of same-group rows in earlier slices. Equal sort
keys always fall in the same slice (range partitioning sends equal keys to the
same partition), so ties keep one shared rank.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedsmith.session import work_dir


def slices(df: DataFrame, n: int, order: list[Column]) -> DataFrame:
    """Rows range-partitioned on ``order`` with their slice number ``_slice``.

    Range bounds come from sampling, so two evaluations could cut different
    slices; the sliced rows are checkpointed once so every consumer sees the same
    slices (and a lost executor recomputes nothing upstream).
    """
    work_dir(df.sparkSession)
    return df.repartitionByRange(n, *order).withColumn("_slice", F.spark_partition_id()).checkpoint()


def rank_within(df: DataFrame, groups: list[str], order: list[Column], *, ties: bool = False,
                num_partitions: int | None = None, out: str = "rank") -> DataFrame:
    """Add ``out`` (bigint): the 1-based position of each row inside its group by ``order``.

    With ``ties=True`` the value is 1 + the number of group rows strictly before it
    (SQL ``RANK``); otherwise rows get consecutive numbers (``ROW_NUMBER``), which
    needs a unique ``order``.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(g) for g in groups]
    sliced = slices(df, n, [*keys, *order])
    sizes = sliced.groupBy("_slice", *groups).agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.partitionBy(*groups).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_offset", F.coalesce(F.sum("_rows").over(before), F.lit(0))) \
                   .drop("_rows")
    local = Window.partitionBy("_slice", *groups).orderBy(*order)
    numbered = sliced.withColumn("_local", (F.rank() if ties else F.row_number()).over(local))
    joined = numbered.join(offsets, ["_slice", *groups], "left") if groups else \
        numbered.join(offsets, ["_slice"], "left")
    return joined.withColumn(out, (F.col("_offset") + F.col("_local")).cast("bigint")) \
                 .drop("_slice", "_offset", "_local")
