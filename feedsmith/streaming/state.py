"""Which row of each key a stream keeps, whatever order its files arrive in.

The kept row of a key is the one with the lowest ``order``. Every micro-batch logs its
changes: rows that become the kept one (``sign`` 1) and rows that an earlier one, arriving
late, replaces (``sign`` -1). The log is the state: a batch reads only what earlier batches
logged, so a replayed batch gives the same changes. Minimums are partly computed before the
shuffle, so a key with very many rows does not fill a task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lowest(rows: DataFrame, keys: list[str], order: str) -> DataFrame:
    """The row with the lowest ``order`` of each key."""
    return rows.groupBy(*keys).agg(F.min_by(F.struct(*rows.columns), order).alias("_row")).select("_row.*")


def kept_rows(log: DataFrame, keys: list[str], order: str) -> DataFrame:
    """The rows kept after all logged changes: a later change of a key always has a lower ``order``."""
    return lowest(log.filter("sign = 1").drop("sign"), keys, order)


def changes(arrived: DataFrame, log: DataFrame, keys: list[str], order: str) -> DataFrame:
    """``arrived`` columns and ``sign``: rows that become the kept one of their key, and rows they replace."""
    first = lowest(arrived, keys, order)
    held = kept_rows(log.join(arrived.select(*keys), keys, "left_semi"), keys, order).select(*arrived.columns)
    before = held.select(*keys, F.col(order).alias("_held"))
    added = first.join(before, keys, "left").filter(F.col("_held").isNull() | (F.col(order) < F.col("_held")))
    added = added.select(*arrived.columns)
    replaced = held.join(added.select(*keys), keys, "left_semi").select(*arrived.columns)
    return added.withColumn("sign", F.lit(1)).unionByName(replaced.withColumn("sign", F.lit(-1)))
