"""Ordered row numbering and row-offset lags that survive a hot key.

A plain ``lag().over(Window.partitionBy("symbol").orderBy("ts"))`` sends all
of one symbol's rows to one task; with one symbol holding a large share of
the rows that task becomes the whole job.  Here the order is split twice:

* ``with_sequence`` numbers rows per key in order.  Rows are ranked inside
  small chunks (e.g. one day of one symbol) and each chunk gets the count of
  the earlier chunks as its base.  Only chunk counts are windowed per key.
* ``with_row_offsets`` then cuts each key's sequence into fixed-size buckets
  and copies the few rows next to each bucket edge into the neighbouring
  bucket, so every lag and lead is found inside one bucket.

Both produce exactly what the single-window form would, with every shuffle
keyed by (key, chunk) or (key, bucket).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET_ROWS = 4096


def with_sequence(df: DataFrame, keys: Sequence[str], order: Sequence[str], chunk: Column,
                  name: str = "seq") -> DataFrame:
    """Add ``name``: 1, 2, 3 ... per ``keys`` in ``order``.

    ``chunk`` must never decrease along ``order`` (a day of a timestamp that
    leads the order, for instance); ties in ``order`` are broken arbitrarily,
    so ``order`` should be unique per key.
    """
    keys = list(keys)
    with_chunk = df.withColumn("_chunk", chunk)
    counts = with_chunk.groupBy(*keys, "_chunk").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    bases = counts.select(*keys, "_chunk", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_base"))
    ranked = with_chunk.withColumn(
        "_r", F.row_number().over(Window.partitionBy(*keys, "_chunk").orderBy(*order)))
    renamed = bases.select(*[F.col(k).alias(f"_key{i}") for i, k in enumerate(keys)], "_chunk", "_base")
    cond = ranked["_chunk"] == renamed["_chunk"]
    for i, k in enumerate(keys):
        cond = cond & ranked[k].eqNullSafe(renamed[f"_key{i}"])
    joined = ranked.join(renamed, cond, "inner").drop(renamed["_chunk"])
    joined = joined.drop(*[f"_key{i}" for i in range(len(keys))])
    return joined.withColumn(name, (F.col("_base") + F.col("_r")).cast("bigint")).drop("_chunk", "_r", "_base")


def with_row_offsets(df: DataFrame, keys: Sequence[str], seq: str, columns: Sequence[str],
                     lags: int, leads: int = 0, lead_columns: Sequence[str] = (),
                     bucket_rows: int = DEFAULT_BUCKET_ROWS) -> DataFrame:
    """Add ``<c>_lag_k`` (k = 1..lags) for ``columns`` and ``<c>_lead_k`` for ``lead_columns``.

    ``seq`` must number each key's rows 1, 2, 3 ... (see ``with_sequence``).
    Missing neighbours give null, as ``lag``/``lead`` do.
    """
    keys = list(keys)
    if bucket_rows <= lags + leads:
        raise ValueError("bucket_rows must exceed the offsets")
    b = F.floor((F.col(seq) - 1) / bucket_rows).cast("bigint")
    pos = (F.col(seq) - 1) % bucket_rows
    # Buckets are wide enough that a row lies near one edge at most.  Copying rows in one pass keeps ``df`` from being computed again.
    moves = (F.when(pos >= bucket_rows - lags, F.array(F.lit(0), F.lit(1)))
             .when(pos < leads, F.array(F.lit(0), F.lit(-1))).otherwise(F.array(F.lit(0))))
    spread = (df.withColumn("_move", F.explode(moves)).withColumn("_bucket", b + F.col("_move"))
              .withColumn("_halo", F.col("_move") != 0).drop("_move"))
    w = Window.partitionBy(*keys, "_bucket").orderBy(seq)
    out = spread
    for c in columns:
        for k in range(1, lags + 1):
            out = out.withColumn(f"{c}_lag_{k}", F.lag(c, k).over(w))
    for c in lead_columns:
        for k in range(1, leads + 1):
            out = out.withColumn(f"{c}_lead_{k}", F.lead(c, k).over(w))
    return out.where(~F.col("_halo")).drop("_bucket", "_halo")
