"""Filtered lookups over the cleaned tables.

Each search is a pushed-down equality/comparison filter, then the ``limit``
matches with the lowest ``_seq`` (a per-partition top-n merged once, so the
result size, not the table size, bounds the final step).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_LIMIT = 5
DEFAULT_MIN_CLICKS = 50
AD_SEARCH_CAP = 100


class NotFoundError(LookupError):
    """Raised by a search that must match and finds nothing."""


def _check_limit(limit: int) -> int:
    if not isinstance(limit, int) or isinstance(limit, bool) or limit <= 0:
        raise ValueError(f"limit must be a positive integer, got {limit!r}")
    return limit


def lowest_seq(matches: DataFrame, limit: int, require_match: bool = False, what: str = "record") -> DataFrame:
    """The ``limit`` matching rows with the lowest ``_seq``; optionally fail when empty."""
    result = matches.orderBy("_seq").limit(_check_limit(limit))
    if require_match and result.isEmpty():
        raise NotFoundError(f"no {what} matched")
    return result


def search_transactions(cleaned: DataFrame, payment_method: str, limit: int = DEFAULT_LIMIT,
                        require_match: bool = False) -> DataFrame:
    """Cleaned transactions paid by exactly ``payment_method`` (case, spaces and Unicode matter)."""
    return lowest_seq(cleaned.filter(F.col("payment_method") == F.lit(payment_method)), limit,
                      require_match, f"transaction with payment method {payment_method!r}")


def search_posts(cleaned: DataFrame, user_id: str, limit: int = DEFAULT_LIMIT,
                 require_match: bool = False) -> DataFrame:
    """Cleaned social posts of exactly ``user_id``."""
    return lowest_seq(cleaned.filter(F.col("user_id") == F.lit(user_id)), limit,
                      require_match, f"post of user {user_id!r}")


def search_ads(cleaned: DataFrame, min_clicks: int = DEFAULT_MIN_CLICKS,
               require_match: bool = False) -> DataFrame:
    """Cleaned ad records with clicks strictly above ``min_clicks``; at most 100 rows."""
    return lowest_seq(cleaned.filter(F.col("clicks") > F.lit(int(min_clicks))), AD_SEARCH_CAP,
                      require_match, f"ad with more than {min_clicks} clicks")


def top_by(df: DataFrame, n: int, order: list[Column], out: str = "rank") -> DataFrame:
    """The first ``n`` rows by ``order`` with their 1-based position.

    The limit runs as a distributed top-n; only those ``n`` rows are numbered.
    """
    from pyspark.sql import Window

    top = df.orderBy(*order).limit(n)
    return top.withColumn(out, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_ads_by_clicks(cleaned: DataFrame, n: int = AD_SEARCH_CAP) -> DataFrame:
    """The ``n`` cleaned ad records with the most clicks (ties by lowest ``_seq``)."""
    ranked = top_by(cleaned, n, [F.col("clicks").desc(), F.col("_seq").asc()])
    return ranked.select("rank", *cleaned.columns)
