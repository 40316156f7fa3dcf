"""Screening and classification of topic messages.

A message is refused with the first reason that applies, in this order:
null_value, invalid_utf8, invalid_json, not_object, empty_object, reserved_key
(a top-level key containing '$'), bad_object_id ('$oid' that is not 24 hex
digits). Accepted objects are classified by key presence (a null value counts):
ad_id and campaign_id -> ad_campaign; transaction_id and customer_id ->
transaction; log -> log; anything else -> social_data.

All of it is one projection over the topic; no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedsmith.functions.jsonmsg import (OBJECT_ID, accept_repeated_keys, as_object, has_key, mark_numbers, oid_of, strict_json,
                                         unmark_numbers, utf8_text)

REASONS = ("null_value", "invalid_utf8", "invalid_json", "not_object", "empty_object", "reserved_key",
           "bad_object_id")

# Classification rules: first match wins; the fallback dataset is social_data.
ROUTES = (("ad_campaign", ("ad_id", "campaign_id")),
          ("transaction", ("transaction_id", "customer_id")),
          ("log", ("log",)))
FALLBACK_DATASET = "social_data"


def classify(obj: Column) -> Column:
    """Dataset of a message object by which top-level keys it has."""
    out = None
    for dataset, keys in ROUTES:
        cond = has_key(obj, keys[0])
        for k in keys[1:]:
            cond = cond & has_key(obj, k)
        out = F.when(cond, F.lit(dataset)) if out is None else out.when(cond, F.lit(dataset))
    return out.otherwise(F.lit(FALLBACK_DATASET))


def generated_id(partition: Column, offset: Column) -> Column:
    """A 24-hex id unique per (partition, offset), for records that bring none."""
    return F.lower(F.concat(F.lpad(F.hex(partition), 8, "0"), F.lpad(F.hex(offset), 16, "0")))


def parsed_objects(messages: DataFrame) -> DataFrame:
    """Messages plus ``_text`` (UTF-8 text), ``_json`` (strict VARIANT) and ``_obj``
    (the object as a map). Each step is its own plan node, so every message is
    decoded and parsed once even though later expressions use the results often. Of a
    repeated key the last value counts (a setting of the session, switched on here)."""
    accept_repeated_keys(messages.sparkSession)
    step1 = messages.withColumn("_text", utf8_text(F.col("value")))
    # a generator keeps filters on the parse result from being inlined below it
    step2 = step1.select("*", F.inline(F.array(F.struct(strict_json(F.col("_text")).alias("_json")))))
    return step2.withColumn("_obj", as_object(F.col("_json")))


def screen(messages: DataFrame, partition: str | None = "partition", offset: str | None = "offset") -> DataFrame:
    """Messages plus ``reason`` (NULL when accepted), ``dataset``, ``_id`` and ``payload``.

    ``payload`` is the JSON object without its top-level ``_id``, numbers as they were written; ``_id`` is the
    lower-case '$oid', the text of a string id, or an id generated from the message
    coordinates (left NULL when no coordinate columns are given).
    """
    base = messages.columns
    obj = F.col("_obj")
    step = parsed_objects(messages)
    holds_oid, oid = oid_of(obj["_id"])
    step = step.withColumn("_holds_oid", holds_oid).withColumn("_oid", oid)
    oid_ok = F.coalesce(F.col("_oid").rlike(OBJECT_ID), F.lit(False))
    reason = (F.when(F.col("value").isNull(), F.lit("null_value"))
               .when(F.col("_text").isNull(), F.lit("invalid_utf8"))
               .when(F.col("_json").isNull(), F.lit("invalid_json"))
               .when(obj.isNull(), F.lit("not_object"))
               .when(F.size(obj) == 0, F.lit("empty_object"))
               .when(F.exists(F.map_keys(obj), lambda k: k.contains("$")), F.lit("reserved_key"))
               .when(F.col("_holds_oid") & ~oid_ok, F.lit("bad_object_id")))
    step = step.withColumn("reason", reason)
    id_value = obj["_id"]
    string_id = F.when(F.schema_of_variant(id_value) == "STRING", F.try_variant_get(id_value, "$", "string"))
    record_id = (F.when(F.col("_holds_oid") & oid_ok, F.lower(F.col("_oid")))
                  .when(string_id.isNotNull(), string_id)
                  .otherwise(generated_id(F.col(partition), F.col(offset)) if partition and offset
                             else F.lit(None).cast("string")))
    # built from a parse of its own, in which numbers keep their digits
    exact = as_object(F.try_parse_json(mark_numbers(F.col("_text"))))
    payload = unmark_numbers(F.to_json(F.map_filter(exact, lambda k, _: k != F.lit("_id"))))
    ok = F.col("reason").isNull()
    return step.select(*base, "reason", F.when(ok, classify(obj)).alias("dataset"),
                       F.when(ok, record_id).alias("_id"), F.when(ok, payload).alias("payload"))


def accepted(screened: DataFrame) -> DataFrame:
    return screened.filter(F.col("reason").isNull())


def refused(screened: DataFrame) -> DataFrame:
    return screened.filter(F.col("reason").isNotNull())


def record_id_report(messages: DataFrame) -> DataFrame:
    """How each message's top-level ``_id`` is normalized: kind, validity, record id."""
    step = parsed_objects(messages)
    obj = F.col("_obj")
    id_value = obj["_id"]
    holds_oid, oid = oid_of(id_value)
    step = step.withColumn("_holds_oid", holds_oid).withColumn("_oid", oid)
    holds_oid, oid = F.col("_holds_oid"), F.col("_oid")
    is_string = F.schema_of_variant(id_value) == "STRING"
    kind = F.when(holds_oid, F.lit("oid")).when(is_string, F.lit("text")).otherwise(F.lit("other"))
    valid = F.when(holds_oid, F.coalesce(oid.rlike(OBJECT_ID), F.lit(False))).otherwise(F.lit(True))
    record_id = (F.when(holds_oid & valid, F.lower(oid))
                  .when(~holds_oid & is_string, F.try_variant_get(id_value, "$", "string")))
    return (step.filter(has_key(obj, "_id"))
                    .select("partition", "offset", kind.alias("kind"), valid.alias("valid"),
                            record_id.alias("record_id")))
