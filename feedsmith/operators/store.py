"""Cleaned tables that grow load by load.

Every load writes its rows to folders of its own and is recorded in the governance table last, in one file. Readers only
see recorded loads, so a load that stops midway changes nothing and is simply run again. Rows once stored never change.
"""

from __future__ import annotations

import datetime as dt
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedsmith.operators import search as S
from feedsmith.operators.curate import as_date, lookup_writer, table_path, version_from_date
from feedsmith.operators.feeds import AD_CAMPAIGNS, FEEDS, SOCIAL_POSTS, TRANSACTIONS, FeedSpec
from feedsmith.operators.governance import kpi_value
from feedsmith.operators.routing import accepted, refused, screen
from feedsmith.operators.validate import DUPLICATE, cleaned_rows, quarantine_rows, tag
from feedsmith.session import path_exists, written
from feedsmith.sources.raw_zone import ROW_SCHEMA, assign_seq, parse_dataset

GOVERNANCE_SCHEMA = "load_month date, KPI_name string, cleaned bigint, quarantined bigint, KPI_value double, load string"


class CuratedStore:
    """Cleaned, quarantine, dead-letter and governance tables of all feeds under one folder."""

    def __init__(self, spark: SparkSession, folder: str, run_date: dt.date | str | None = None):
        self.spark, self.folder, self.version = spark, folder.rstrip("/"), version_from_date(as_date(run_date))

    def governance(self) -> DataFrame:
        """One row per load and feed: rows added to its tables, and its KPI over all rows stored until then."""
        path = table_path(self.folder, "governance")
        known = self.spark.read.schema(GOVERNANCE_SCHEMA)
        return known.parquet(path) if path_exists(self.spark, path) else self.spark.createDataFrame([], GOVERNANCE_SCHEMA)

    def _table(self, table: str, schema) -> DataFrame:
        """The rows that complete loads wrote to a table."""
        loads = [r.load for r in self.governance().select("load").distinct().collect()]      # one per month
        if not loads:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).option("basePath", table_path(self.folder, table)) \
                         .parquet(*[f"{table_path(self.folder, table)}/load={x}" for x in loads]).drop("load")

    def cleaned(self, spec: FeedSpec) -> DataFrame:
        """The stored cleaned table of a feed."""
        return self._table(spec.cleaned_table, self._shape(spec, cleaned=True))

    def quarantined(self, spec: FeedSpec) -> DataFrame:
        """The stored rejects of a feed with their reasons."""
        return self._table(spec.invalid_table, self._shape(spec, cleaned=False))

    def _shape(self, spec: FeedSpec, cleaned: bool):
        rows = spec.prepare(parse_dataset(self.spark.createDataFrame([], ROW_SCHEMA), spec)) \
                   .withColumn("reject_reasons", F.array().cast("array<string>")).withColumn("valid", F.lit(True))
        return (cleaned_rows(rows, spec, self.version) if cleaned else quarantine_rows(rows, spec)).schema

    def transactions_by_payment(self, payment_method: str, limit: int = S.DEFAULT_LIMIT) -> DataFrame:
        return S.search_transactions(self.cleaned(TRANSACTIONS), payment_method, limit)

    def posts_by_user(self, user_id: str, limit: int = S.DEFAULT_LIMIT) -> DataFrame:
        return S.search_posts(self.cleaned(SOCIAL_POSTS), user_id, limit)

    def ads_by_clicks(self, min_clicks: int = S.DEFAULT_MIN_CLICKS) -> DataFrame:
        return S.search_ads(self.cleaned(AD_CAMPAIGNS), min_clicks)

    def _add_feed(self, raw_rows: DataFrame, spec: FeedSpec, load: str) -> tuple[str, int, int]:
        staged = written(tag(parse_dataset(raw_rows, spec), spec), f"tagged-{spec.name}")
        if spec.dedup_keys:
            stored = self.cleaned(spec).select(*spec.dedup_keys)
            again = staged.filter("valid").join(stored, list(spec.dedup_keys), "left_semi").select("_seq", F.lit(True).alias("_again"))
            staged = staged.join(written(again, f"stored-{spec.name}"), "_seq", "left") \
                           .withColumn("reject_reasons", F.when(F.col("_again"), F.array(F.lit(DUPLICATE))).otherwise(F.col("reject_reasons"))) \
                           .withColumn("valid", F.col("valid") & F.col("_again").isNull())
        paths = [f"{table_path(self.folder, t)}/load={load}" for t in (spec.cleaned_table, spec.invalid_table)]
        lookup_writer(cleaned_rows(staged, spec, self.version), spec).parquet(paths[0])
        quarantine_rows(staged, spec).write.parquet(paths[1])
        cleaned, quarantined = (self.spark.read.schema("_seq bigint").parquet(path).count() for path in paths)
        return spec.kpi_name, cleaned, quarantined

    def add_load(self, messages: DataFrame, month: dt.date) -> bool:
        """Route and curate the messages of one month and add them to the stored tables; False if that month is stored already.

        A row whose key an earlier load stored is a duplicate. ``_seq`` has the month in its high bits, so it ascends over loads.
        """
        before = self.governance().groupBy("KPI_name").agg(F.sum("cleaned").alias("cleaned"), F.sum("quarantined").alias("quarantined"),
                                                           F.max(F.col("load_month") == F.lit(month)).alias("stored")).collect()
        if any(r.stored for r in before):
            return False
        totals = {r.KPI_name: (r.cleaned, r.quarantined) for r in before}
        load = f"{month:%Y-%m}-{uuid.uuid4().hex[:8]}"
        screened = written(screen(messages), "screened")
        refused(screened).select("partition", "offset", "value", "reason").write.parquet(f"{table_path(self.folder, 'dead_letters')}/load={load}")
        order = [F.col(c) for c in ("timestamp", "partition", "offset")]
        rows = written(assign_seq(accepted(screened), order, (month.year * 12 + month.month) << 40).select("_id", "_seq", "dataset", "payload"), "raw")
        with ThreadPoolExecutor(max_workers=len(FEEDS)) as pool:
            added = list(pool.map(lambda spec: self._add_feed(rows, spec, load), FEEDS.values()))
        record = []
        for name, cleaned, quarantined in added:
            c, q = totals.get(name, (0, 0))
            record.append((month, name, cleaned, quarantined, kpi_value(c + cleaned, q + quarantined), load))
        self.spark.createDataFrame(record, GOVERNANCE_SCHEMA).coalesce(1).write.mode("append").parquet(table_path(self.folder, "governance"))
        return True
