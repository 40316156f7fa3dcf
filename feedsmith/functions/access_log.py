"""Combined log format: field extraction from one access-log line."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# One whole line of the combined log format; eleven capture groups.
CLF_PATTERN = r'^(\S+) (\S+) (\S+) \[([^\]]+)\] "(\S+) (\S+) ([^"]+)" (\S+) (\S+) "([^"]*)" "([^"]*)"\z'

# Names of the capture groups, in order.
CLF_FIELDS = ("ip", "ident", "user", "timestamp", "method", "url", "protocol",
              "status", "bytes", "referrer", "user_agent")


# Joins the captured groups in one rewrite of the line; lines containing it use
# per-group extraction instead.
_SEP = "\u0001"
_GROUPS = _SEP.join(f"${i + 1}" for i in range(len(CLF_FIELDS)))


def with_clf_fields(df: DataFrame, line: str = "log") -> DataFrame:
    """Add the eleven fields of each line as text: NULL everywhere when the line does
    not match, NULL for an empty group, '-' kept as '-'.

    The line is matched once and rewritten once into its groups. The fields come
    out of an ``inline`` generator, so filters on anything derived from them stay
    above the parse instead of being inlined (and re-evaluated) below it.
    """
    text = F.col(line)
    step = df.withColumn("_clf_ok", F.coalesce(text.rlike(CLF_PATTERN), F.lit(False)))
    step = step.withColumn("_clf", F.when(F.col("_clf_ok") & ~text.contains(_SEP),
                                          F.split(F.regexp_replace(text, CLF_PATTERN, _GROUPS), _SEP, -1)))
    fields = [F.when(F.col("_clf_ok"),
                     F.nullif(F.coalesce(F.get(F.col("_clf"), i), F.regexp_extract(text, CLF_PATTERN, i + 1)),
                              F.lit(""))).alias(name)
              for i, name in enumerate(CLF_FIELDS)]
    return step.select(*df.columns, F.inline(F.array(F.struct(*fields))))


def url_path(url: Column) -> Column:
    """The URL up to, not including, the first '?'."""
    return F.substring_index(url, "?", 1)


def digits_only(c: Column) -> Column:
    """Integer value of an all-digit text, else NULL."""
    return F.when(c.rlike(r"^[0-9]+\z"), c.try_cast("bigint"))
