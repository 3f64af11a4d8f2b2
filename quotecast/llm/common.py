"""What the corpus operators share: word rules, row structs and storage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotecast.session import checkpointed

# A word is a run of anything but ASCII space, tab and line or page breaks.
WORD_REGEX = r"[^\x20\x09-\x0D]+"

# Rows of a key table that are broadcast at most; a larger one is joined by a shuffle of short rows.
BROADCAST_ROWS = 400_000


def text_of(column: str | Column = "text") -> Column:
    """A text column with null read as empty."""
    c = F.col(column) if isinstance(column, str) else column
    return F.coalesce(c.cast("string"), F.lit(""))


def word_count(text: str | Column) -> Column:
    """Number of words of a text, 0 for null."""
    return F.regexp_count(text_of(text), F.lit(WORD_REGEX)).cast("bigint")


def whole_row(docs: DataFrame, name: str = "doc") -> Column:
    """All columns of a row as one struct, so that added columns never clash with them."""
    return F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias(name)


def stored(df: DataFrame) -> DataFrame:
    """The rows written to the shared checkpoint folder and read from there.

    Later reads do not compute them again, and they outlive lost executors.
    """
    return checkpointed(df)


def key_table(df: DataFrame, limit: int = BROADCAST_ROWS) -> DataFrame:
    """A stored table of short rows, such as one per source, to join others with: broadcast when its counted size allows."""
    rows = stored(df)
    return F.broadcast(rows) if rows.count() <= limit else rows
