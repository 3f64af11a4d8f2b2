"""Repeated passages of lines: every later copy of three lines in a row is removed.

Windows of three consecutive lines overlap, so a longer passage is a chain of
repeated windows.  Windows are compared by digest over the whole corpus; the
first place of each, by document and position, stays.  A later place covers
its three lines, and what the covered positions of a document add up to is
removed.  Everything runs as column expressions, joins and aggregations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotecast.llm.common import text_of, whole_row

WINDOW_LINES = 3


def _windows(lines: Column, n: int) -> Column:
    """array<struct<at, digest>> of the windows of ``n`` lines that hold more than white space."""
    def window(i):
        return F.concat_ws("\n", F.slice(lines, i, n))

    starts = F.when(F.size(lines) >= n, F.sequence(F.lit(1), F.size(lines) - n + 1)).otherwise(F.array().cast("array<int>"))
    texts = F.transform(starts, lambda i: F.struct(i.alias("at"), window(i).alias("text")))
    worded = F.filter(texts, lambda w: w["text"].rlike(r"[^\x20\x09-\x0D]"))
    return F.transform(worded, lambda w: F.struct(w["at"].alias("at"), F.unhex(F.md5(w["text"].cast("binary"))).alias("digest")))


def without_repeated_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                           window_lines: int = WINDOW_LINES) -> DataFrame:
    """Documents with the later copies of repeated line windows taken out of their texts.

    Lines are compared as they are.  First means the smallest id, then the
    smallest position; within one document a later copy goes too.  Rows
    repeated with id and text are one document and get the same result.
    Null, empty and shorter texts come back unchanged; no row is dropped.
    Documents are shuffled once, to meet what is removed from them.

    Columns: ``doc`` (the row as it came), ``kept_text``, ``n_lines``, ``n_removed``.
    """
    key = F.struct(F.col(doc_id).alias("id"), F.unhex(F.md5(text_of(text).cast("binary"))).alias("text")).alias("key")
    windows = (docs.select(key, F.split(text_of(text), "\n").alias("lines"))
               .select("key", F.explode(_windows(F.col("lines"), window_lines)).alias("w"))
               .select("w.digest", F.struct("key", "w.at").alias("place")))
    first = (windows.groupBy("digest").agg(F.min("place").alias("first"), F.max("place").alias("last"))
             .where(F.col("first") != F.col("last")).select("digest", "first"))
    later = windows.join(first, "digest").where(F.col("place") > F.col("first"))
    covered = (later.groupBy("place.key").agg(F.collect_set("place.at").alias("starts"))
               .select(F.col("key").alias("of"), "starts"))
    marked = (docs.select(whole_row(docs), key).join(covered, F.col("key").eqNullSafe(F.col("of")), "left")
              .select("doc", "starts", F.split(text_of(F.col(f"doc.`{text}`")), "\n").alias("lines")))
    gone = F.array_distinct(F.flatten(F.transform("starts", lambda s: F.sequence(s, s + window_lines - 1))))
    left = F.array_except(F.sequence(F.lit(1), F.size("lines")), gone)
    kept = F.array_join(F.transform(left, lambda i: F.element_at("lines", i)), "\n")
    return marked.select(
        "doc", F.when(F.col("starts").isNull(), F.col(f"doc.`{text}`")).otherwise(kept).alias("kept_text"),
        F.size("lines").cast("bigint").alias("n_lines"),
        F.coalesce(F.size(gone), F.lit(0)).cast("bigint").alias("n_removed"))
