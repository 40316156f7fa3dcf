"""Single-step jobs: each building block of ingestion and curation run on its own
over the whole input tables, for inspection, backfills and debugging.

Larger jobs in ``plans.batch``, ``plans.messaging`` and ``streaming.jobs`` are
compositions of the same operators.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedsmith.functions import rules as R
from feedsmith.functions.jsonmsg import json_type
from feedsmith.functions.timefmt import leading_date
from feedsmith.operators.feeds import AD_CAMPAIGNS, FEEDS, SOCIAL_POSTS, TRANSACTIONS, TRANSACTION_FIELDS
from feedsmith.operators.quality import union_all
from feedsmith.operators.routing import accepted, parsed_objects, refused, screen
from feedsmith.operators.validate import quarantine_rows, tag
from feedsmith.plans.catalog import raw_feed, read_table, warehouse_or_new
from feedsmith.sources import landing as L
from feedsmith.sources import topic as T

# ------------------------------------------------------------ landing files


def read_json_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of the '.json' landing files: elements of a root JSON array."""
    return L.json_records(read_table(spark, tables_dir, "landing_files"))


def read_csv_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of the '.csv' landing files: one object per row, keyed by the header."""
    return L.csv_records(read_table(spark, tables_dir, "landing_files"))


def read_text_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of the '.txt' landing files: stripped, non-blank lines as {"log": line}."""
    return L.text_records(read_table(spark, tables_dir, "landing_files"))


def read_mixed_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of every landing file, reader chosen by case-sensitive suffix."""
    return L.file_records(read_table(spark, tables_dir, "landing_files"))


def encode_json_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landing-file records as topic messages: UTF-8 JSON bytes in ``value``."""
    return T.encode_records(read_mixed_files(spark, tables_dir))


def publish_messages(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Publish every landing-file record to a topic table and read the topic back."""
    wh = warehouse_or_new(spark, warehouse, "publish")
    T.publish(encode_json_messages(spark, tables_dir), f"{wh}/topic", L.RECORD_ORDER, "modificationTime")
    return T.read_messages(spark, f"{wh}/topic")


# ------------------------------------------------------------ topic and routing

def read_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message of the topic from the earliest offset."""
    return T.read_messages(spark, f"{tables_dir.rstrip('/')}/topic_messages.parquet")


def decode_json_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each message decoded: UTF-8 text (NULL if invalid) and the JSON type of a
    strictly valid value (NULL if not valid JSON)."""
    parsed = parsed_objects(read_messages(spark, tables_dir))
    return parsed.select("partition", "offset", F.col("_text").alias("text"),
                         F.when(F.col("_json").isNotNull(), json_type(F.col("_json"))).alias("json_type"))


def screen_malformed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages refused before key checks: null, invalid UTF-8 or JSON, not an object, empty."""
    malformed = ("null_value", "invalid_utf8", "invalid_json", "not_object", "empty_object")
    return refused(screen(read_messages(spark, tables_dir))) \
        .filter(F.col("reason").isin(*malformed)).select("partition", "offset", "reason")


def screen_reserved_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages refused for a top-level key containing '$'."""
    return refused(screen(read_messages(spark, tables_dir))) \
        .filter(F.col("reason") == "reserved_key").select("partition", "offset", "value")


def classify_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dataset of every accepted message, by top-level key presence."""
    return accepted(screen(read_messages(spark, tables_dir))).select("partition", "offset", "dataset")


def scan_raw_inferred(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """The payloads of every dataset stored as JSON lines and scanned with an inferred
    schema, as a schemaless scan would (conflicting leaf types widen to string).
    ``_dataset`` tells where a row belongs; fields of other datasets are NULL in it."""
    wh = warehouse_or_new(spark, warehouse, "inferred")
    payloads = accepted(screen(read_messages(spark, tables_dir))).select(F.col("dataset").alias("_dataset"), "payload")
    payloads.write.mode("overwrite").partitionBy("_dataset").text(f"{wh}/payloads")
    return infer_records(spark.read.schema("value string, _dataset string").text(f"{wh}/payloads"), f"{wh}/payloads")


def infer_records(lines: DataFrame, path: str) -> DataFrame:
    """JSON ``lines`` (column ``value``, stored at ``path``) parsed by a schema inferred from all of them, beside their other columns.

    Keys that differ only in case are different fields. Of such top-level ones, the second and later (in code point
    order) get a number, so that any session can name them.
    """
    if lines.isEmpty():
        return lines.drop("value")
    spark, setting = lines.sparkSession, "spark.sql.caseSensitive"
    before = spark.conf.get(setting)
    others = [c for c in lines.columns if c != "value"]
    try:
        spark.conf.set(setting, "true")
        schema = StructType([f for f in spark.read.json(path).schema if f.name not in others])
    finally:
        spark.conf.set(setting, before)
    taken, names = set(), []
    for name in schema.names:
        number, free = 1, name
        while free.lower() in taken:
            number += 1
            free = f"{name}_{number}"
        taken.add(free.lower())
        names.append(free)
    return lines.select(*others, F.inline(F.array(F.from_json("value", schema)))).toDF(*others, *names)


# ------------------------------------------------------------ rules

def rule_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per raw transaction, which of the eight fields are missing (empty text passes)."""
    raw = raw_feed(spark, tables_dir, TRANSACTIONS)
    return raw.select("_seq", *[F.col(f).isNull().alias(f"{f}_missing") for f in TRANSACTION_FIELDS])


def rule_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numeric values (decimal(38,6), half-up) of the transaction amounts, NULL when not numeric."""
    raw = raw_feed(spark, tables_dir, TRANSACTIONS)
    return raw.select("_seq", "quantity", R.to_number(F.col("quantity")).alias("quantity_value"),
                      "total_amount", R.to_number(F.col("total_amount")).alias("total_amount_value"))


def rule_positive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions whose quantity or amount is numeric but not above zero."""
    raw = raw_feed(spark, tables_dir, TRANSACTIONS)
    q, a = R.to_number(F.col("quantity")), R.to_number(F.col("total_amount"))
    return raw.select("_seq", q.alias("quantity"), a.alias("total_amount")) \
              .filter((F.col("quantity") <= 0) | (F.col("total_amount") <= 0))


def rule_compare_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ad rows failing clicks <= impressions compared as numbers, with the text verdict
    for contrast ('900' >= '1000' holds as text)."""
    raw = raw_feed(spark, tables_dir, AD_CAMPAIGNS)
    name, failed = R.not_at_most("clicks_above_impressions", R.to_number(F.col("clicks")),
                                 R.to_number(F.col("impressions")))
    return raw.select("_seq", "impressions", "clicks", failed.alias(name),
                      (F.col("impressions") >= F.col("clicks")).alias("text_comparison_passes")) \
              .filter(F.col(name))


def rule_nested_field(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numeric values of the nested reaction counts of every raw post."""
    raw = raw_feed(spark, tables_dir, SOCIAL_POSTS)
    return raw.select("_seq", *[R.to_number(F.col("reactions").getField(m)).alias(m)
                                for m in ("likes", "shares", "comments")])


def version_from_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaned-table version a run on each transaction date would stamp."""
    days = raw_feed(spark, tables_dir, TRANSACTIONS).select(leading_date(F.col("transaction_date")).alias("run_date"))
    return days.filter(F.col("run_date").isNotNull()).distinct() \
               .withColumn("version", F.date_format("run_date", "'1.'M.d"))


# ------------------------------------------------------------ curation steps

def split_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantined rows of every feed (rule failures and discarded duplicates) with their
    reasons; ``record`` holds the feed's fields as they arrived, as JSON."""
    parts = []
    for name, spec in FEEDS.items():
        record = F.to_json(F.struct(*spec.quarantine_fields)).alias("record")
        rejected = quarantine_rows(tag(raw_feed(spark, tables_dir, spec), spec), spec)
        parts.append(rejected.select(F.lit(name).alias("feed"), "_seq", "_id", record, "reject_reasons"))
    return union_all(parts)
