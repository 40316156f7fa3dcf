"""Tagging: every raw row gets its sorted ``reject_reasons`` and a ``valid`` flag.

Rule evaluation is a narrow projection. Deduplication keeps, per dedup key, the
lowest ``_seq`` among rows that pass every rule; the other rule-passing rows get
only the reason 'duplicate'. Only keys that several such rows share are joined back
to the feed: their list is short, is written first and so has a known size, and is
broadcast when that size is small. The feed itself is then not shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedsmith.functions import rules as R
from feedsmith.operators.feeds import FeedSpec
from feedsmith.session import written

DUPLICATE = "duplicate"


def rule_reasons(raw: DataFrame, spec: FeedSpec) -> DataFrame:
    """Raw rows plus typed helper columns and ``rule_reasons`` (dedup not applied)."""
    prepared = spec.prepare(raw)
    # produced by a generator so that filters on validity are evaluated above the
    # rules, once per row, instead of being inlined into the scan's filter
    return prepared.select("*", F.inline(F.array(F.struct(R.reasons(spec.rules()).alias("rule_reasons")))))


def shared_keys(candidates: DataFrame, keys: tuple[str, ...], seq: str = "_seq") -> DataFrame:
    """Keys held by several rows, with the lowest sequence number of each as ``_kept``."""
    groups = candidates.groupBy(*keys).agg(F.min(seq).alias("_kept"), F.count(F.lit(1)).alias("_rows"))
    return groups.filter("_rows > 1").drop("_rows")


def tag(raw: DataFrame, spec: FeedSpec) -> DataFrame:
    """Raw rows with typed helpers, ``reject_reasons`` (sorted, empty when valid) and ``valid``."""
    ruled = rule_reasons(raw, spec)
    reasons = F.col("rule_reasons")
    columns = ruled.columns
    if spec.dedup_keys:
        rule_ok = F.size("rule_reasons") == 0
        shared = written(shared_keys(ruled.filter(rule_ok), spec.dedup_keys), f"shared-keys-{spec.name}")
        ruled = ruled.join(shared, list(spec.dedup_keys), "left")
        reasons = F.when(rule_ok & (F.col("_seq") != F.col("_kept")), F.array(F.lit(DUPLICATE))).otherwise(reasons)
    return ruled.select(*[c for c in columns if c != "rule_reasons"], reasons.alias("reject_reasons")) \
                .withColumn("valid", F.size("reject_reasons") == 0)


def validation_report(raw: DataFrame, spec: FeedSpec) -> DataFrame:
    """``_seq, valid, reject_reasons`` for every raw row."""
    return tag(raw, spec).select("_seq", "valid", "reject_reasons")


def cleaned_rows(tagged: DataFrame, spec: FeedSpec, version: str) -> DataFrame:
    """Valid rows in the cleaned layout: ``_seq, _id``, typed fields, ``version``."""
    return (tagged.filter("valid")
                  .select("_seq", "_id", *spec.cleaned_fields(), F.lit(version).alias("version")))


def quarantine_rows(tagged: DataFrame, spec: FeedSpec) -> DataFrame:
    """Invalid rows with their fields as they arrived and ``reject_reasons``."""
    return (tagged.filter(~F.col("valid"))
                  .select("_seq", "_id", *spec.quarantine_fields, "reject_reasons"))
