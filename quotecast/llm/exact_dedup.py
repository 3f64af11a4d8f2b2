"""Exact duplicates: the frequent texts are settled without a shuffle of their rows.

A text is known by its SHA-256.  A plain grouping by digest would send every
copy of a very frequent text to one task, so the digests are split:

* Misra-Gries summaries, one per task and of a fixed number of counters, name
  every digest that holds more than a small share of all rows;
* those few candidates are counted exactly, and the row to keep of each is
  broadcast back to its copies;
* all other digests are grouped by an ordinary shuffle.  None of them can be
  large, as the summaries miss no frequent one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotecast.llm.common import stored, text_of

# Counters of a summary: digests with more than 2 / (COUNTERS + 1) of all rows are always found.
COUNTERS = 1024


def _summary(batches: Iterator[pa.RecordBatch], counters: int) -> Iterator[pa.RecordBatch]:
    """The Misra-Gries summary of one task's digests."""
    counts: dict[bytes, int] = {}
    for batch in batches:
        for pair in batch.column(0).value_counts().to_pylist():
            counts[pair["values"]] = counts.get(pair["values"], 0) + pair["counts"]
        if len(counts) > counters:
            n = np.fromiter(counts.values(), np.int64, len(counts))
            cut = int(np.partition(n, -counters - 1)[-counters - 1])
            counts = {k: v - cut for k, v in counts.items() if v > cut}
    yield pa.RecordBatch.from_arrays(
        [pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())], ["digest", "n"])


def frequent_digests(rows: DataFrame, total: int, counters: int = COUNTERS) -> DataFrame:
    """Candidates for frequent values of ``digest``: at most ``counters`` rows, whatever the input."""
    found = rows.select("digest").mapInArrow(lambda it: _summary(it, counters), "digest binary, n bigint")
    return (found.groupBy("digest").agg(F.sum("n").alias("n"))
            .where(F.col("n") > F.lit(total / (counters + 1))).select("digest"))


def exact_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                     counters: int = COUNTERS) -> DataFrame:
    """One row per document: the row of its text that stays, and how many rows share the text.

    Texts are equal when their characters are; null counts as the empty text.
    The row with the largest id stays (null ids are smallest).  When a row is
    repeated with its id, one of the repeats stays.  An empty table gives an
    empty result, and other columns are ignored.

    Columns: ``doc_id, keep_id, group_size, kept, text_sha256``.
    """
    rows = stored(docs.select(
        F.col(doc_id).alias("doc_id"),
        F.unhex(F.sha2(text_of(text).cast("binary"), 256)).alias("digest"),
        F.monotonically_increasing_id().alias("row")))
    best = F.max(F.struct(F.col("doc_id").isNotNull().alias("known"), "doc_id", "row")).alias("best")
    size = F.count(F.lit(1)).alias("size")

    candidates = frequent_digests(rows, rows.count(), counters)
    winners = (rows.join(F.broadcast(candidates), "digest", "left_semi")
               .groupBy("digest").agg(best, size).collect())  # at most ``counters`` rows
    spark = docs.sparkSession
    schema = rows.groupBy("digest").agg(best, size).schema
    frequent = F.broadcast(spark.createDataFrame(winners, schema))

    copies = rows.join(frequent, "digest")
    same_text = Window.partitionBy("digest")
    others = (rows.join(frequent.select("digest"), "digest", "left_anti")
              .select("digest", "doc_id", "row", F.max(F.struct(
                  F.col("doc_id").isNotNull().alias("known"), "doc_id", "row")).over(same_text).alias("best"),
                  F.count(F.lit(1)).over(same_text).alias("size")))
    return copies.select("digest", "doc_id", "row", "best", "size").unionByName(others).select(
        "doc_id", F.col("best.doc_id").alias("keep_id"), F.col("size").alias("group_size"),
        (F.col("row") == F.col("best.row")).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"))
