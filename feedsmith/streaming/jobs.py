"""Streaming jobs.

Sources are file streams over a folder (new files are picked up as they land);
sinks are ``foreachBatch`` writers that put each micro-batch into its own
``batch_id=<n>`` folder with overwrite, so a batch replayed after a failure
replaces its own output instead of duplicating it. Progress and state live in
the checkpoint folder; a stopped job restarts where it left off.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedsmith.functions.timefmt import clf_time, iso_utc, utc_hour, utc_window_start
from feedsmith.operators.curate import as_date, version_from_date
from feedsmith.operators.feeds import ACCESS_LOGS, AD_CAMPAIGNS, FEEDS, SOCIAL_POSTS, TRANSACTIONS, FeedSpec
from feedsmith.operators.routing import accepted, refused, screen
from feedsmith.operators.validate import DUPLICATE, cleaned_rows, quarantine_rows, rule_reasons, tag
from feedsmith.plans.catalog import DEFAULT_RUN_DATE, warehouse_or_new
from feedsmith.session import path_exists
from feedsmith.sources import landing as L
from feedsmith.sources.raw_zone import assign_seq
from feedsmith.sources.topic import encode_records
from feedsmith.streaming.state import changes, kept_rows

RunDate = dt.date | str | None
DEC = "decimal(38,6)"
# New files per micro-batch: enough that a large backlog needs few batches.
FILES_PER_BATCH = 1000


# ------------------------------------------------------------ plumbing

def read_stream(spark: SparkSession, folder: str, glob: str = "*.parquet", files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    """New Parquet files of a folder as a stream (schema taken from the files present)."""
    schema = spark.read.option("pathGlobFilter", glob).parquet(folder).schema
    return (spark.readStream.schema(schema).option("pathGlobFilter", glob)
                 .option("maxFilesPerTrigger", files_per_trigger).parquet(folder))


def table_stream(spark: SparkSession, tables_dir: str, name: str, files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    """A table ``<tables_dir>/<name>.parquet`` as a stream: a folder of Parquet files
    streams each new file as it lands; a single file is streamed once."""
    path = f"{tables_dir.rstrip('/')}/{name}.parquet"
    if _is_dir(spark, path):
        return read_stream(spark, path, "*.parquet", files_per_trigger)
    return read_stream(spark, tables_dir.rstrip("/"), f"{name}.parquet", files_per_trigger)


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def write_batch(df: DataFrame, table: str, batch_id: int, partition_by: list[str] | None = None) -> None:
    """Idempotent micro-batch write: one folder per batch id, replaced on replay."""
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(f"{table}/batch_id={batch_id}")


def read_batches(spark: SparkSession, table: str, schema: str) -> DataFrame:
    """All micro-batch folders of a table as one frame (empty before the first batch)."""
    if not path_exists(spark, table):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(table).drop("batch_id")


def log_changes(arrived: DataFrame, keys: list[str], order: str, log: str, batch_id: int) -> DataFrame:
    """Log which of the batch's rows are kept from now on, and return those changes."""
    spark = arrived.sparkSession
    earlier = arrived.withColumn("sign", F.lit(1)).filter(F.lit(False))
    if path_exists(spark, log):
        earlier = spark.read.schema(earlier.schema).parquet(log).filter(F.col("batch_id") < batch_id).drop("batch_id")
    write_batch(changes(arrived, earlier, keys, order), log, batch_id)
    return spark.read.schema(earlier.schema).parquet(f"{log}/batch_id={batch_id}")


def run_until_caught_up(stream_writer, checkpoint: str) -> None:
    """Process everything available now, then stop (restartable from ``checkpoint``)."""
    q = stream_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


# ------------------------------------------------------------ curation

def stream_curate_transactions(spark: SparkSession, tables_dir: str, warehouse: str | None = None,
                               run_date: RunDate = DEFAULT_RUN_DATE) -> DataFrame:
    """Validate appended raw transactions per micro-batch into cleaned and quarantine tables."""
    wh = warehouse_or_new(spark, warehouse, "stream-tx")
    version = version_from_date(as_date(run_date))
    spec = TRANSACTIONS

    def sink(batch: DataFrame, batch_id: int) -> None:
        tagged = tag(batch, spec).persist()
        write_batch(cleaned_rows(tagged, spec, version), f"{wh}/cleaned", batch_id)
        write_batch(quarantine_rows(tagged, spec), f"{wh}/quarantine", batch_id)
        tagged.unpersist()

    run_until_caught_up(table_stream(spark, tables_dir, spec.raw_table).writeStream.foreachBatch(sink),
                        f"{wh}/checkpoint")
    return spark.read.parquet(f"{wh}/cleaned").drop("batch_id")


def _judged(batch: DataFrame, spec: FeedSpec, carry: list[str]) -> DataFrame:
    """``carry`` columns and ``reject_reasons`` of the batch's rows by every rule but the duplicate one."""
    return rule_reasons(batch, spec).select(*carry, F.col("rule_reasons").alias("reject_reasons"))


def _kept_changes(judged: DataFrame, spec: FeedSpec, log: str, batch_id: int) -> DataFrame:
    """Rows that the batch adds to the cleaned ones (``sign`` 1) or takes from them (-1)."""
    passed = judged.filter(F.size("reject_reasons") == 0).drop("reject_reasons")
    if not spec.dedup_keys:
        return passed.withColumn("sign", F.lit(1))
    return log_changes(passed, list(spec.dedup_keys), "_seq", log, batch_id)


def stream_dedup_social_posts(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Emit each valid post the first time its post_id appears; its valid twins go to
    quarantine as duplicates. When a twin with a lower ``_seq`` arrives late, it replaces
    the post emitted before, which then goes to quarantine."""
    wh = warehouse_or_new(spark, warehouse, "stream-posts")
    spec = SOCIAL_POSTS
    carry = ["_seq", "post_id", "user_id", "timestamp"]

    def sink(batch: DataFrame, batch_id: int) -> None:
        judged = _judged(batch, spec, carry).persist()
        changed = _kept_changes(judged, spec, f"{wh}/emitted", batch_id)
        twins = judged.filter(F.size("reject_reasons") == 0).join(changed.filter("sign = 1"), "_seq", "left_anti") \
                      .select(*carry).unionByName(changed.filter("sign = -1").select(*carry))
        failed = judged.filter(F.size("reject_reasons") > 0)
        write_batch(failed.unionByName(twins.withColumn("reject_reasons", F.array(F.lit(DUPLICATE)))),
                    f"{wh}/quarantine", batch_id)
        judged.unpersist()

    run_until_caught_up(table_stream(spark, tables_dir, spec.raw_table).writeStream.foreachBatch(sink),
                        f"{wh}/checkpoint")
    log = read_batches(spark, f"{wh}/emitted", "_seq bigint, post_id string, user_id string, timestamp string, sign int")
    return kept_rows(log, list(spec.dedup_keys), "_seq").select(*carry)


def stream_kpi_running(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Each feed's cleaned/quarantined counts and KPI, kept current as raw rows stream in."""
    wh = warehouse_or_new(spark, warehouse, "stream-kpi")
    for spec in FEEDS.values():
        def sink(batch: DataFrame, batch_id: int, spec: FeedSpec = spec) -> None:
            judged = _judged(batch, spec, ["_seq", *spec.dedup_keys]).persist()
            changed = _kept_changes(judged, spec, f"{wh}/kept/{spec.name}", batch_id)
            cleaned = changed.agg(F.coalesce(F.sum("sign"), F.lit(0)).alias("cleaned"))
            # one row each
            counts = judged.agg(F.count(F.lit(1)).alias("_rows")).join(F.broadcast(cleaned))
            write_batch(counts.select(F.lit(spec.kpi_name).alias("KPI_name"), "cleaned",
                                      (F.col("_rows") - F.col("cleaned")).alias("quarantined")),
                        f"{wh}/counts/{spec.name}", batch_id)
            judged.unpersist()

        run_until_caught_up(table_stream(spark, tables_dir, spec.raw_table).writeStream.foreachBatch(sink),
                            f"{wh}/checkpoint/{spec.name}")
    names = spark.createDataFrame([(s.kpi_name,) for s in FEEDS.values()], "KPI_name string")
    schema = "KPI_name string, cleaned bigint, quarantined bigint"
    frames = [read_batches(spark, f"{wh}/counts/{s.name}", schema) for s in FEEDS.values()]
    parts = frames[0]
    for f in frames[1:]:
        parts = parts.unionByName(f)
    totals = parts.groupBy("KPI_name").agg(F.sum("cleaned").cast("bigint").alias("cleaned"),
                                           F.sum("quarantined").cast("bigint").alias("quarantined"))
    out = names.join(totals, "KPI_name", "left").fillna(0, ["cleaned", "quarantined"])
    total = F.col("cleaned") + F.col("quarantined")
    return out.withColumn("KPI_value", F.when(total > 0, F.col("cleaned") / total).otherwise(F.lit(0.0)))


# ------------------------------------------------------------ event-time aggregates

def stream_log_status_windows(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Requests per epoch-aligned five-minute window and status over valid log lines.
    No watermark: late lines still update their window."""
    wh = warehouse_or_new(spark, warehouse, "stream-logs")
    stream = table_stream(spark, tables_dir, ACCESS_LOGS.raw_table)
    ruled = rule_reasons(stream, ACCESS_LOGS).filter(F.size("rule_reasons") == 0)
    timed = ruled.withColumn("event_time", clf_time(F.col("timestamp"))).filter(F.col("event_time").isNotNull())
    counts = timed.groupBy(utc_window_start(F.col("event_time"), 300).alias("window_start"),
                           F.col("_n_status").try_cast("int").alias("status")).agg(F.count(F.lit(1)).alias("requests"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{wh}/windows")

    run_until_caught_up(counts.writeStream.outputMode("complete").foreachBatch(sink), f"{wh}/checkpoint")
    return spark.read.parquet(f"{wh}/windows")


def stream_campaign_clicks_hourly(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Hourly clicks and spend per campaign and currency over cleaned ad rows, by event time.
    Each micro-batch writes its partial sums; the result rolls them up."""
    wh = warehouse_or_new(spark, warehouse, "stream-ads")
    spec = AD_CAMPAIGNS
    carry = ["_seq", "timestamp", "ad_id", "campaign_id", "currency", "_n_clicks", "_n_spend"]

    def signed_sum(name: str):
        return F.try_sum(F.when(F.col("sign") > 0, F.col(name)).otherwise(-F.col(name))).cast(DEC)

    def sink(batch: DataFrame, batch_id: int) -> None:
        changed = _kept_changes(_judged(batch, spec, carry), spec, f"{wh}/kept", batch_id)
        hourly = (changed.withColumn("_t", iso_utc(F.col("timestamp"))).filter(F.col("_t").isNotNull())
                         .groupBy(utc_hour(F.col("_t")).alias("hour"), "campaign_id", "currency")
                         .agg(F.sum("sign").alias("ads"), signed_sum("_n_clicks").alias("clicks"),
                              signed_sum("_n_spend").alias("spend")))
        write_batch(hourly, f"{wh}/partials", batch_id)

    run_until_caught_up(table_stream(spark, tables_dir, spec.raw_table).writeStream.foreachBatch(sink),
                        f"{wh}/checkpoint")
    partials = read_batches(spark, f"{wh}/partials", f"hour timestamp, campaign_id string, currency string, "
                                                     f"ads bigint, clicks {DEC}, spend {DEC}")
    return (partials.groupBy("hour", "campaign_id", "currency")
                    .agg(F.sum("ads").cast("bigint").alias("ads"), F.try_sum("clicks").cast(DEC).alias("clicks"),
                         F.try_sum("spend").cast(DEC).alias("spend")).filter("ads > 0"))


# ------------------------------------------------------------ topic and files

def route_stream(spark: SparkSession, messages: DataFrame, warehouse: str) -> DataFrame:
    """Route a message stream (Kafka-shaped: ``partition, offset, timestamp, value``)
    into ``<warehouse>/raw`` and ``<warehouse>/dead_letters`` until caught up.
    ``_seq`` is the batch id in the high bits and the ingest rank within the batch."""
    screened = screen(messages)

    def sink(batch: DataFrame, batch_id: int) -> None:
        b = batch.persist()
        ok = assign_seq(accepted(b), [F.col("timestamp"), F.col("partition"), F.col("offset")], batch_id << 40)
        write_batch(ok.select("_id", "_seq", "dataset", "payload", "partition", "offset"), f"{warehouse}/raw",
                    batch_id, ["dataset"])
        write_batch(refused(b).select("partition", "offset", "value", "reason"), f"{warehouse}/dead_letters",
                    batch_id)
        b.unpersist()

    run_until_caught_up(screened.writeStream.foreachBatch(sink), f"{warehouse}/checkpoint")
    return read_batches(spark, f"{warehouse}/raw", "_id string, _seq bigint, dataset string, payload string, "
                                                   "partition int, offset bigint")


def stream_route_messages(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Route topic messages continuously into the raw zone and dead letters."""
    wh = warehouse_or_new(spark, warehouse, "stream-route")
    raw = route_stream(spark, table_stream(spark, tables_dir, "topic_messages"), wh)
    return raw.select("partition", "offset", "dataset", "_id", "payload")


def stream_feed_message_counts(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Running message count per routed dataset (dead letters included)."""
    wh = warehouse_or_new(spark, warehouse, "stream-counts")
    screened = screen(table_stream(spark, tables_dir, "topic_messages"))
    counts = screened.groupBy(F.coalesce(F.col("dataset"), F.lit("dead_letter")).alias("dataset")) \
                     .agg(F.count(F.lit(1)).alias("messages"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{wh}/counts")

    run_until_caught_up(counts.writeStream.outputMode("complete").foreachBatch(sink), f"{wh}/checkpoint")
    return spark.read.parquet(f"{wh}/counts")


def folder_stream(spark: SparkSession, folder: str, files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    """New files with a known suffix below a landing folder, as they are dropped: ``path, modificationTime, length, content``."""
    suffixes = ",".join(L.SUFFIX_READERS)
    return (spark.readStream.format("binaryFile").schema("path string, modificationTime timestamp, length bigint, content binary")
                 .option("pathGlobFilter", f"*{{{suffixes}}}").option("recursiveFileLookup", "true")
                 .option("maxFilesPerTrigger", files_per_trigger).load(folder))


def publish_new_files(files: DataFrame, warehouse: str) -> DataFrame:
    """Publish the records of the first version of each path in a stream of files to ``<warehouse>/topic``, until caught up.

    Returns the records of all runs. When an earlier version arrives after a later one, its records are published too and
    replace the later version's in the result.
    """
    spark = files.sparkSession

    def sink(batch: DataFrame, batch_id: int) -> None:
        changed = log_changes(batch.select(*L.VERSION_KEYS), ["path"], "modificationTime", f"{warehouse}/versions", batch_id)
        firsts = batch.join(changed.filter("sign = 1"), L.VERSION_KEYS, "left_semi")
        write_batch(L.file_records(firsts), f"{warehouse}/records", batch_id)
        records = spark.read.schema(L.RECORD_SCHEMA).parquet(f"{warehouse}/records/batch_id={batch_id}")
        write_batch(encode_records(records), f"{warehouse}/topic", batch_id)

    run_until_caught_up(files.writeStream.foreachBatch(sink), f"{warehouse}/checkpoint")
    versions = read_batches(spark, f"{warehouse}/versions", "path string, modificationTime timestamp, sign int")
    return read_batches(spark, f"{warehouse}/records", L.RECORD_SCHEMA) \
        .join(kept_rows(versions, ["path"], "modificationTime"), L.VERSION_KEYS, "left_semi")


def stream_landing_folder(spark: SparkSession, folder: str, warehouse: str) -> DataFrame:
    """Publish the records of files dropped into ``folder`` since the last run with this ``warehouse``; returns those of all runs."""
    return publish_new_files(folder_stream(spark, folder), warehouse)


def stream_new_files(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Publish the records of the first version of each landing path as it appears; later versions are ignored."""
    return publish_new_files(table_stream(spark, tables_dir, "landing_files"), warehouse_or_new(spark, warehouse, "stream-files"))
