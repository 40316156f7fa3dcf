"""The raw zone: one row per routed record, ``_id, _seq, dataset, payload``,
partitioned by ``dataset``; plus parsing a dataset's payloads into feed fields."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedsmith.functions.jsonmsg import text_fields
from feedsmith.operators.feeds import FeedSpec
from feedsmith.operators.ranking import rank_within
from feedsmith.session import path_exists

# Feed fields parsed from payload JSON with every leaf as text: JSON numbers
# become their literal text and absent keys are NULL.
TEXT_SCHEMAS = {
    "transaction": "transaction_id string, customer_id string, transaction_date string, product_id string, "
                   "quantity string, total_amount string, payment_method string, transaction_status string",
    "social_data": "post_id string, user_id string, timestamp string, text string, hashtags array<string>, "
                   "reactions struct<likes: string, shares: string, comments: string>",
    "ad_campaign": "ad_id string, campaign_id string, timestamp string, impressions string, clicks string, "
                   "conversions string, spend string, currency string",
    "log": "log string",
}

ROW_SCHEMA = "_id string, _seq bigint, dataset string, payload string, partition int, offset bigint"


def assign_seq(rows: DataFrame, order: list[Column], start: int = 0, out: str = "_seq") -> DataFrame:
    """Number rows 1.. (plus ``start``) in ``order`` (which must be unique), without
    sorting everything in one task."""
    ranked = rank_within(rows, [], order, out="_n")
    return ranked.withColumn(out, F.col("_n").cast("bigint") + F.lit(start)).drop("_n")


def parse_dataset(raw_rows: DataFrame, spec: FeedSpec) -> DataFrame:
    """Raw-zone rows of one dataset as a raw feed table: ``_seq, _id`` and text fields."""
    fields = text_fields(F.col("payload"), StructType.fromDDL(TEXT_SCHEMAS[spec.dataset]))
    # a generator, so that each payload is parsed once however often its fields are used
    return raw_rows.filter(F.col("dataset") == spec.dataset).select("_seq", "_id", F.inline(F.array(fields)))


def read_raw_zone(spark: SparkSession, path: str, origin: str = "") -> DataFrame:
    """The rows of a raw zone, none before any was accepted; ``origin`` declares further columns."""
    return spark.read.schema(ROW_SCHEMA + origin).parquet(path)


def append_raw_zone(rows: DataFrame, path: str) -> None:
    """Append routed rows to the raw zone, one folder per dataset."""
    rows.write.mode("append").partitionBy("dataset").parquet(path)


def max_seq(spark: SparkSession, path: str) -> int:
    """Highest ``_seq`` already in a raw zone (0 when it does not exist yet)."""
    if not path_exists(spark, path):
        return 0
    got = read_raw_zone(spark, path).agg(F.max("_seq")).first()[0]
    return int(got or 0)
