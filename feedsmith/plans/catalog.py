"""Loading input tables and deriving the tagged and cleaned frames from them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from feedsmith.operators.curate import as_date, table_path, version_from_date
from feedsmith.operators.feeds import FEEDS, FeedSpec
from feedsmith.operators.validate import cleaned_rows, tag
from feedsmith.session import new_run_dir

# Run date used by jobs unless the caller passes one.
DEFAULT_RUN_DATE = dt.date(2024, 3, 5)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One input table stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def raw_feed(spark: SparkSession, tables_dir: str, spec: FeedSpec) -> DataFrame:
    return read_table(spark, tables_dir, spec.raw_table)


def tagged_feed(spark: SparkSession, tables_dir: str, spec: FeedSpec) -> DataFrame:
    return tag(raw_feed(spark, tables_dir, spec), spec)


def cleaned_feed(spark: SparkSession, tables_dir: str, spec: FeedSpec,
                 run_date: dt.date | str | None = DEFAULT_RUN_DATE) -> DataFrame:
    """The cleaned table of a feed as a lazy frame (what curation would write)."""
    return cleaned_rows(tagged_feed(spark, tables_dir, spec), spec, version_from_date(as_date(run_date)))


def searched_feed(spark: SparkSession, tables_dir: str, spec: FeedSpec, warehouse: str | None) -> DataFrame:
    """The cleaned table that curation wrote to ``warehouse``; without one, the raw feed is curated for this search."""
    return spark.read.parquet(table_path(warehouse, spec.cleaned_table)) if warehouse else cleaned_feed(spark, tables_dir, spec)


def all_tagged(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    return {name: tagged_feed(spark, tables_dir, spec) for name, spec in FEEDS.items()}


def warehouse_or_new(spark: SparkSession, warehouse: str | None, label: str) -> str:
    return warehouse or new_run_dir(spark, label)
