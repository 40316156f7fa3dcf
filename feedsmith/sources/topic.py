"""The message topic: publishing records and reading messages.

With ``fmt='kafka'`` the ``value`` column goes to a Kafka topic through Spark's
Kafka sink/source (options such as ``kafka.bootstrap.servers`` and ``topic`` come
from the caller). With the default Parquet format the topic is a table with
Kafka's ``partition``, ``offset``, ``timestamp`` and ``value`` columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedsmith.session import path_exists
from feedsmith.sources.raw_zone import assign_seq


def encode_records(records: DataFrame, value: str = "value") -> DataFrame:
    """Record JSON text as the UTF-8 ``value`` bytes of a message."""
    return records.withColumn(value, F.encode(F.col(value), "UTF-8"))


def publish(messages: DataFrame, target: str, order: list[str], time: str, fmt: str = "parquet",
            options: dict | None = None) -> DataFrame | None:
    """Append messages (a binary ``value`` column) to the topic.

    A Parquet topic also gets ``partition`` 0, offsets that continue after the highest one,
    in ``order`` (unique columns), and ``timestamp`` from the column ``time``; the messages
    added are returned as stored. Kafka assigns these columns itself.
    """
    spark = messages.sparkSession
    if fmt == "kafka":
        messages.write.format(fmt).options(**(options or {})).save()
        return None
    start = 0
    if path_exists(spark, target):
        start = spark.read.format(fmt).load(target).agg(F.coalesce(F.max("offset") + 1, F.lit(0))).first()[0]
    numbered = assign_seq(messages, [F.col(c) for c in order], start - 1, "offset")
    stored = numbered.withColumn("partition", F.lit(0)).withColumn("timestamp", F.col(time))
    stored.write.format(fmt).options(**(options or {})).mode("append").save(target)
    return spark.read.format(fmt).load(target).filter(F.col("offset") >= start)


def read_messages(spark: SparkSession, source: str, fmt: str = "parquet", options: dict | None = None) -> DataFrame:
    """Read every message of the topic, from the earliest offset."""
    r = spark.read.format(fmt).options(**(options or {}))
    if fmt == "kafka":
        return r.option("startingOffsets", "earliest").load()
    return r.load(source)


def read_message_stream(spark: SparkSession, source: str, fmt: str = "parquet",
                        options: dict | None = None) -> DataFrame:
    """The topic as a stream from the earliest offset; stored offsets take over
    after a restart. For Parquet, ``source`` is a folder that receives new files."""
    r = spark.readStream.format(fmt).options(**(options or {}))
    if fmt == "kafka":
        return r.option("startingOffsets", "earliest").load()
    schema = spark.read.format(fmt).load(source).schema
    return r.schema(schema).load(source)
