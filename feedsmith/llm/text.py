"""Words, lines and row identity shared by the corpus operators.

White space is always the six ASCII characters of ``[\\x20\\x09-\\x0D]`` and lower case
changes only A-Z, which is what Python's ``bytes`` methods do on UTF-8 text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedsmith.session import new_run_dir

SPACES = " \t\n\x0b\x0c\r"


def lower_words(text: str | None) -> list[bytes]:
    """The white-space separated words of a text, A-Z lower-cased; none for null."""
    return text.encode().lower().split() if text else []


def row_key(*names: str) -> Column:
    """A hash that tells rows with the same id but other contents apart."""
    return F.xxhash64(*[F.col(n) for n in names])


def free_name(df: DataFrame, name: str) -> str:
    """``name`` with as many underscores before it as no column of ``df`` has."""
    taken = {c.lower() for c in df.columns}
    while name in taken:
        name = "_" + name
    return name


def written(df: DataFrame, label: str) -> DataFrame:
    """``df`` as a table written once to the shared work folder, so that later steps and retries read it
    instead of computing it again, and Spark knows its size."""
    path = new_run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
