"""Lagged feature rows for the price and direction models.

Lags count rows, not time: after a missing bar, lag 1 is the previous bar
that exists.  Lag columns are named by their true offset.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotecast.functions.sentiment import SCORE_COLUMNS
from quotecast.operators.bars import with_direction, with_vwap
from quotecast.operators.ordered import with_row_offsets, with_sequence
from quotecast.sources.quotes import MEASURES

PRICE_MEASURES = ("open", "high", "low", "close", "vwap")
PRICE_DEPTH = 2
SENTIMENT_DEPTH = 4


def lag_names(measures: Sequence[str], depth: int) -> list[str]:
    """Model input order: each measure followed by its lags 1..depth."""
    out = []
    for m in measures:
        out.append(m)
        out.extend(f"{m}_lag_{k}" for k in range(1, depth + 1))
    return out


PRICE_INPUTS = lag_names(PRICE_MEASURES, PRICE_DEPTH)
SENTIMENT_INPUTS = lag_names(SCORE_COLUMNS, SENTIMENT_DEPTH)


def measured_bars(bars: DataFrame) -> DataFrame:
    """Bars with a symbol and all six measures; NaN, which export files can hold, counts as missing."""
    full = bars.where(F.col("symbol").isNotNull())
    for m in MEASURES:
        full = full.where(F.col(m).isNotNull() & ~F.isnan(m))
    return full


def complete_bars(bars: DataFrame) -> DataFrame:
    """Bars with a symbol, all six measures and a defined vwap."""
    return with_vwap(measured_bars(bars)).where(F.col("vwap").isNotNull())


def price_feature_rows(bars: DataFrame, depth: int = PRICE_DEPTH, keys=("symbol",), next_ts: bool = False) -> DataFrame:
    """One row per complete bar with ``depth`` earlier bars and a next one.

    Ordered per key by (ts, line_no); n complete bars give max(n - depth - 1, 0) rows.
    With ``next_ts``, the time of the next bar is there too.
    """
    keys = list(keys)
    base = complete_bars(bars).select("line_no", *keys, "ts", *PRICE_MEASURES)
    seq = with_sequence(base, keys, ["ts", "line_no"], F.date_trunc("day", "ts"))
    lagged = with_row_offsets(seq, keys, "seq", PRICE_MEASURES, lags=depth, leads=1,
                              lead_columns=["close", "ts"] if next_ts else ["close"])
    lag_cols = [f"{m}_lag_{k}" for m in PRICE_MEASURES for k in range(1, depth + 1)]
    return (lagged.where((F.col("seq") > depth) & F.col("close_lead_1").isNotNull())
            .select("line_no", *keys, "ts", *PRICE_MEASURES, *lag_cols,
                    F.col("close_lead_1").alias("next_close"),
                    *([F.col("ts_lead_1").alias("next_ts")] if next_ts else [])))


def direction_bars(bars: DataFrame, start: datetime | str | None, end: datetime | str | None) -> DataFrame:
    """Bars with a symbol and all six measures in [start, end), with their up/not-up label."""
    full = measured_bars(bars)
    if start is not None:
        full = full.where(F.col("ts") >= F.lit(start).cast("timestamp"))
    if end is not None:
        full = full.where(F.col("ts") < F.lit(end).cast("timestamp"))
    return with_direction(full)


def hourly_sentiment(scored: DataFrame) -> DataFrame:
    """Mean scores per (day, hour of day + 1): posts of hour h describe the bar stamped h + 1.

    The hour key runs 1-24; posts from 23:00 get 24 and never meet a bar of the same day.
    """
    return (scored.groupBy(F.date_trunc("day", "ts").alias("day"), (F.hour("ts") + 1).alias("hour"))
            .agg(*[F.avg(c).alias(c) for c in SCORE_COLUMNS], F.count(F.lit(1)).alias("n_posts")))


def direction_feature_rows(bars: DataFrame, sentiment: DataFrame, depth: int = SENTIMENT_DEPTH,
                           keys=("symbol",)) -> DataFrame:
    """Join hourly sentiment to bar labels on (day, hour); lag the scores within each day.

    ``sentiment`` is the ``hourly_sentiment`` table.  Lags run per (key, day) over
    joined rows ordered by hour then line_no; only rows with all lags remain.
    """
    keys = list(keys)
    b = bars.select("line_no", *keys, F.date_trunc("day", "ts").alias("day"),
                    F.hour("ts").alias("hour"), "label")
    joined = b.join(sentiment.select("day", "hour", *SCORE_COLUMNS), ["day", "hour"], "inner")
    w = Window.partitionBy(*keys, "day").orderBy("hour", "line_no")
    out = joined
    for c in SCORE_COLUMNS:
        for k in range(1, depth + 1):
            out = out.withColumn(f"{c}_lag_{k}", F.lag(c, k).over(w))
    lag_cols = [f"{c}_lag_{k}" for c in SCORE_COLUMNS for k in range(1, depth + 1)]
    cond = F.lit(True)
    for c in lag_cols:
        cond = cond & F.col(c).isNotNull()
    return out.where(cond).select("line_no", *keys, "day", "hour", *SCORE_COLUMNS, *lag_cols,
                                  F.col("label").cast("int").alias("label"))


def hour_end_sentiment(scored: DataFrame) -> DataFrame:
    """Mean scores per hour bucket, keyed by the bucket's end time."""
    end = (F.date_trunc("hour", "ts") + F.expr("INTERVAL 1 HOUR")).alias("bucket_end")
    return scored.groupBy(end).agg(*[F.avg(c).alias(c) for c in SCORE_COLUMNS])


def direction_feature_rows_cross_midnight(bars: DataFrame, sentiment_by_end: DataFrame,
                                          depth: int = SENTIMENT_DEPTH, keys=("symbol",)) -> DataFrame:
    """Join each bar to the posts of the hour before it; lag per key across days.

    ``sentiment_by_end`` is ``hour_end_sentiment``.  A midnight bar meets the
    previous evening's 23:00 posts.  The per-key order is split into chunks
    and buckets, so a dominant symbol does not land in one task.
    """
    keys = list(keys)
    b = bars.select("line_no", *keys, "ts", "label")
    joined = b.join(sentiment_by_end, b["ts"] == sentiment_by_end["bucket_end"], "inner").drop("bucket_end")
    seq = with_sequence(joined, keys, ["ts", "line_no"], F.date_trunc("day", "ts"))
    lagged = with_row_offsets(seq, keys, "seq", SCORE_COLUMNS, lags=depth)
    lag_cols = [f"{c}_lag_{k}" for c in SCORE_COLUMNS for k in range(1, depth + 1)]
    return (lagged.where(F.col("seq") > depth)
            .select("line_no", *keys, F.date_trunc("day", "ts").alias("day"), F.hour("ts").alias("hour"),
                    *SCORE_COLUMNS, *lag_cols, F.col("label").cast("int").alias("label")))
