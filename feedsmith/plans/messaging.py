"""Jobs over the message topic and the landing folder: routing, dead letters,
topic profiles, file ingestion and end-to-end curation to governance."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedsmith.functions.jsonmsg import as_object, json_type
from feedsmith.functions.timefmt import utc_date
from feedsmith.operators.curate import curate_all
from feedsmith.operators.feeds import FEEDS_BY_DATASET
from feedsmith.operators.routing import accepted, generated_id, record_id_report, refused, screen
from feedsmith.operators.store import CuratedStore
from feedsmith.operators.validate import tag
from feedsmith.plans.catalog import DEFAULT_RUN_DATE, read_table, warehouse_or_new
from feedsmith.sources import landing as L
from feedsmith.sources.raw_zone import append_raw_zone, assign_seq, max_seq, parse_dataset, read_raw_zone
from feedsmith.session import path_exists, work_dir, written
from feedsmith.sources.topic import encode_records, publish

DEAD_LETTER = "dead_letter"
CURATION_DATASETS = ("transaction", "log", "social_data", "ad_campaign")
RunDate = dt.date | str | None


def _topic(spark, tables_dir):
    return read_table(spark, tables_dir, "topic_messages")


# ------------------------------------------------------------ routing

def route_to_raw_zone(spark: SparkSession, messages: DataFrame, warehouse: str, origin: tuple[str, ...] = ()) -> str:
    """Screen and classify messages; append accepted ones to ``<warehouse>/raw``
    (partitioned by dataset, ``_seq`` continuing after the zone's highest) and the
    refused ones, with their reason, to ``<warehouse>/dead_letters``. ``origin`` names
    further message columns to keep."""
    work_dir(spark)
    # screened once: the sequence numbering and both writes read it
    screened = screen(messages).checkpoint()
    raw_path = f"{warehouse}/raw"
    start = max_seq(spark, raw_path)
    ok = assign_seq(accepted(screened), [F.col("timestamp"), F.col("partition"), F.col("offset")], start)
    append_raw_zone(ok.select("_id", "_seq", "dataset", "payload", "partition", "offset", *origin), raw_path)
    refused(screened).select("partition", "offset", *origin, "value", "reason") \
                     .write.mode("append").parquet(f"{warehouse}/dead_letters")
    return raw_path


def route_messages(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Route the topic into the raw zone; returns the accepted rows as written."""
    wh = warehouse_or_new(spark, warehouse, "route")
    raw_path = route_to_raw_zone(spark, _topic(spark, tables_dir), wh)
    return read_raw_zone(spark, raw_path).select("partition", "offset", "dataset", "_id", "payload")


def dead_letter_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every refused message with the first reason that applies."""
    return refused(screen(_topic(spark, tables_dir))).select("partition", "offset", "value", "reason")


def dead_letter_reason_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refused messages per UTC day and reason, with their share of the day's messages."""
    screened = screen(_topic(spark, tables_dir)).withColumn("day", utc_date(F.col("timestamp")))
    per_reason = refused(screened).groupBy("day", "reason").agg(F.count(F.lit(1)).alias("messages"))
    per_day = screened.groupBy("day").agg(F.count(F.lit(1)).alias("_all"))
    return per_reason.join(per_day, "day").select(
        "day", "reason", "messages", (F.col("messages") / F.col("_all")).cast("double").alias("share"))


def normalize_record_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each message's top-level ``_id`` is normalized."""
    return record_id_report(_topic(spark, tables_dir))


def _with_dataset(screened: DataFrame) -> DataFrame:
    return screened.withColumn("dataset", F.coalesce(F.col("dataset"), F.lit(DEAD_LETTER)))


def message_volume_by_feed_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages and bytes per UTC day and routed dataset (dead letters included)."""
    s = _with_dataset(screen(_topic(spark, tables_dir)))
    return (s.groupBy(utc_date(F.col("timestamp")).alias("day"), "dataset")
             .agg(F.count(F.lit(1)).alias("messages"),
                  F.coalesce(F.sum(F.octet_length("value")), F.lit(0)).cast("bigint").alias("bytes")))


def payload_field_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per dataset and top-level field: payloads having it, JSON nulls and value types."""
    ok = accepted(screen(_topic(spark, tables_dir)))
    fields = ok.select("dataset", F.explode(as_object(F.parse_json("payload"))).alias("field", "v"))
    typed = fields.withColumn("t", json_type(F.col("v")))
    return (typed.groupBy("dataset", "field")
                 .agg(F.count(F.lit(1)).alias("messages"), F.count_if(F.col("t") == "null").alias("null_values"),
                      F.array_sort(F.collect_set(F.when(F.col("t") != "null", F.col("t")))).alias("json_types")))


def infer_feed_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nested schema a schemaless scan would infer, per routed dataset: the
    merged schema of every payload, combined partially before the shuffle."""
    ok = accepted(screen(_topic(spark, tables_dir)))
    return (ok.groupBy("dataset")
              .agg(F.count(F.lit(1)).alias("records"),
                   F.schema_of_variant_agg(F.parse_json("payload")).alias("inferred_schema")))


def curate_raw_zone(spark: SparkSession, raw_path: str, warehouse: str, run_date: RunDate) -> DataFrame:
    """Curate every dataset of a raw zone and replace governance with the four KPIs."""
    raw = read_raw_zone(spark, raw_path)
    specs = [FEEDS_BY_DATASET[d] for d in CURATION_DATASETS]
    curate_all(spark, {s.name: parse_dataset(raw, s) for s in specs}, specs, warehouse, run_date)
    return spark.read.parquet(f"{warehouse}/governance")


def messages_to_governance(spark: SparkSession, tables_dir: str, warehouse: str | None = None,
                           run_date: RunDate = DEFAULT_RUN_DATE) -> DataFrame:
    """Topic -> raw zone -> cleaned/quarantine tables -> governance KPIs."""
    wh = warehouse_or_new(spark, warehouse, "messages")
    raw_path = route_to_raw_zone(spark, _topic(spark, tables_dir), wh)
    return curate_raw_zone(spark, raw_path, wh, run_date)


def incremental_loads(spark: SparkSession, tables_dir: str, warehouse: str | None = None,
                      run_date: RunDate = DEFAULT_RUN_DATE) -> DataFrame:
    """Add each month's messages that are not stored yet to the stored tables of ``warehouse``, oldest month first; returns the
    KPIs of every load. Searches read the same tables through ``CuratedStore``."""
    store = CuratedStore(spark, warehouse_or_new(spark, warehouse, "loads"), run_date)
    topic = _topic(spark, tables_dir)
    month = F.trunc(utc_date(F.col("timestamp")), "month")
    for (start,) in topic.select(month.alias("month")).distinct().orderBy("month").collect():
        first, end = (dt.datetime(d.year, d.month, 1, tzinfo=dt.timezone.utc) for d in (start, start + dt.timedelta(days=31)))
        # a range of the column itself, so that the scan skips what lies outside
        store.add_load(topic.filter((F.col("timestamp") >= F.lit(first)) & (F.col("timestamp") < F.lit(end))), start)
    return store.governance().drop("load")


# ------------------------------------------------------------ landing files

def _landing(spark, tables_dir):
    return read_table(spark, tables_dir, "landing_files")


def ingest_files(spark: SparkSession, files: DataFrame, warehouse: str) -> DataFrame:
    """Publish every record of every file version to ``<warehouse>/topic`` and
    dead-letter unreadable versions; returns the published messages."""
    messages = publish(encode_records(L.file_records(files)), f"{warehouse}/topic", L.RECORD_ORDER, "modificationTime")
    L.unreadable_versions(files).write.mode("append").parquet(f"{warehouse}/file_dead_letters")
    return messages


def ingest_landing_files(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Every landing file version turned into JSON records, as published."""
    wh = warehouse_or_new(spark, warehouse, "ingest")
    return ingest_files(spark, _landing(spark, tables_dir), wh).select(
        "path", "modificationTime", "record_index", F.decode("value", "UTF-8").alias("value"))


def ingest_new_versions(spark: SparkSession, files: DataFrame, warehouse: str, run: int) -> DataFrame:
    """One run of changed-file ingestion: emit the records of versions that no earlier
    run sent, then record those versions in the manifest. Both go to folders of this
    run, which a retry of the run overwrites. Returns the records emitted."""
    manifest, emitted = f"{warehouse}/manifest", f"{warehouse}/emitted"
    versions = files.select(*L.VERSION_KEYS)
    if path_exists(spark, manifest):
        sent = spark.read.parquet(manifest).filter(F.col("run") < run)
        versions = versions.join(sent, L.VERSION_KEYS, "left_anti")
    pending = written(versions, "pending-files")
    L.file_records(files.join(pending, L.VERSION_KEYS, "left_semi")) \
     .write.mode("overwrite").parquet(f"{emitted}/run={run}")
    pending.write.mode("overwrite").parquet(f"{manifest}/run={run}")
    return spark.read.parquet(emitted).filter(F.col("run") == run)


def ingest_changed_files(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Two runs over the same listing with a manifest of versions sent: the first
    emits every version, the second nothing."""
    wh = warehouse_or_new(spark, warehouse, "changed")
    files = _landing(spark, tables_dir)
    for run in (1, 2):
        ingest_new_versions(spark, files, wh, run)
    return spark.read.parquet(f"{wh}/emitted").select("run", "path", "modificationTime", "record_index", "value")


def landing_file_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per path: versions, latest time, records emitted over all versions, bytes."""
    files = _landing(spark, tables_dir)
    per_path = files.groupBy("path").agg(F.count(F.lit(1)).alias("versions"),
                                         F.max("modificationTime").alias("latest"),
                                         F.sum("length").cast("bigint").alias("bytes"))
    records = L.file_records(files).groupBy("path").agg(F.count(F.lit(1)).alias("records"))
    out = per_path.join(records, "path", "left")
    return out.select("path", "versions", "latest", F.coalesce("records", F.lit(0)).alias("records"), "bytes")


def _routed_file_records(records: DataFrame) -> DataFrame:
    """File records screened like topic messages. Accepted records get ``seq``, their
    raw ingest order by (modificationTime, path, record_index) from 1, and records
    without an id get one generated from ``seq``."""
    as_messages = records.withColumn("value", F.encode("value", "UTF-8"))
    screened = screen(as_messages, partition=None, offset=None)
    numbered = assign_seq(accepted(screened), [F.col("modificationTime"), F.col("path"), F.col("record_index")],
                          0, "seq")
    numbered = numbered.withColumn("_id", F.coalesce(F.col("_id"), generated_id(F.lit(0), F.col("seq"))))
    return numbered.unionByName(refused(screened).withColumn("seq", F.lit(None).cast("bigint")))


def files_to_raw_zone_rows(spark: SparkSession, files: DataFrame, warehouse: str) -> DataFrame:
    """Landing files -> topic -> raw zone; refused records and files dead-lettered."""
    messages = ingest_files(spark, files, warehouse)
    raw_path = route_to_raw_zone(spark, messages, warehouse, tuple(L.RECORD_ORDER))
    return read_raw_zone(spark, raw_path, ", path string, modificationTime timestamp, record_index int")


def files_to_raw_zone(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Accepted records of every landing file version with dataset and payload."""
    wh = warehouse_or_new(spark, warehouse, "files")
    raw = files_to_raw_zone_rows(spark, _landing(spark, tables_dir), wh)
    return raw.select("path", "modificationTime", "record_index", F.col("_seq").alias("seq"), "dataset", "payload")


def files_to_governance(spark: SparkSession, tables_dir: str, warehouse: str | None = None,
                        run_date: RunDate = DEFAULT_RUN_DATE) -> DataFrame:
    """Landing files -> topic -> raw zone -> curated tables -> governance KPIs."""
    wh = warehouse_or_new(spark, warehouse, "files-gov")
    files_to_raw_zone_rows(spark, _landing(spark, tables_dir), wh)
    return curate_raw_zone(spark, f"{wh}/raw", wh, run_date)


def rejects_by_landing_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file version: records, refused, cleaned and quarantined counts and the
    dataset most of its accepted records have."""
    records = L.file_records(_landing(spark, tables_dir))
    work_dir(spark)
    # routed records feed five branches below; materialize them once
    routed = _routed_file_records(records).checkpoint()
    ok = accepted(routed).withColumn("_seq", F.col("seq"))
    verdicts = []
    for dataset in CURATION_DATASETS:
        spec = FEEDS_BY_DATASET[dataset]
        verdicts.append(tag(parse_dataset(ok, spec), spec).select("_seq", "valid"))
    valid = verdicts[0]
    for v in verdicts[1:]:
        valid = valid.unionByName(v)
    joined = routed.join(valid.withColumnRenamed("_seq", "seq"), "seq", "left")
    per_ds = joined.groupBy("path", "modificationTime", "dataset").agg(F.count(F.lit(1)).alias("n"))
    top = (per_ds.filter(F.col("dataset").isNotNull())
                 .groupBy("path", "modificationTime")
                 .agg(F.min_by("dataset", F.struct(-F.col("n"), F.col("dataset"))).alias("dataset")))
    counts = joined.groupBy("path", "modificationTime").agg(
        F.count(F.lit(1)).alias("records"), F.count_if(F.col("reason").isNotNull()).alias("refused"),
        F.count_if(F.col("valid")).alias("cleaned"), F.count_if(~F.col("valid")).alias("quarantined"))
    return counts.join(top, ["path", "modificationTime"], "left").select(
        "path", "modificationTime", "dataset", "records", "refused", "cleaned", "quarantined")


def unreadable_landing_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landing file versions with a known suffix that emit nothing because they cannot
    be read, with the reason: invalid_utf8, invalid_json or not_array."""
    return L.unreadable_versions(_landing(spark, tables_dir)).select("path", "modificationTime", "reason")
