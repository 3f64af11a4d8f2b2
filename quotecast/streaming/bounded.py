"""Live jobs whose state Spark keeps, bounded by how late a record may be.

The jobs in ``bars`` and ``posts`` accept records of any age, for which they
store all bars and window sums.  Here Spark's state store holds what is still
open: per symbol the bars that a late one could change, and the 12-second
windows that may yet receive posts.  Records behind the limit are ignored, and
what they could have changed is dropped from the state.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from quotecast.functions.sentiment import SCORE_COLUMNS
from quotecast.operators.features import PRICE_MEASURES
from quotecast.operators.messages import decode_minute_messages
from quotecast.sources.messages import read_message_stream
from quotecast.streaming import bars, posts
from quotecast.streaming.store import newest_per_key, read_batches, run_available, stream_root, write_batch
from quotecast.tables import table_path

BAR_STATE = "minutes array<bigint>, message_ids array<bigint>, prices array<double>"
LAGGED = [f"{m}_lag_{k}" for m in PRICE_MEASURES for k in range(1, bars.DEPTH + 1)]
ROWS = ", ".join(["symbol string", "minute bigint", *[f"{c} double" for c in [*PRICE_MEASURES, *LAGGED]]])
BUCKET_SCHEMA = ("window_start timestamp, window_end timestamp, "
                 + ", ".join(f"{c} double" for c in SCORE_COLUMNS) + ", n_posts bigint")


def _remember(kept: dict[int, tuple], state: GroupState) -> None:
    """Store the bars that later ones may need: those within the limit, and the last ones before it."""
    limit = state.getCurrentWatermarkMs() * 1000
    order = sorted(kept)
    closed = sum(minute < limit for minute in order)
    order = order[max(0, closed - bars.DEPTH):]
    state.update((order, [kept[m][0] for m in order], [p for m in order for p in kept[m][1]]))
    if order[-1] >= limit:  # come back when the newest bar is behind the limit, even if the symbol falls silent
        state.setTimeoutTimestamp(order[-1] // 1000 + 1)


def symbol_features(key: tuple[str], frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """The feature rows that a symbol's new bars add or change."""
    width, kept, changed = len(PRICE_MEASURES), {}, set()
    if state.exists:
        minutes, ids, prices = state.get
        kept = {m: (i, tuple(prices[n * width:(n + 1) * width])) for n, (m, i) in enumerate(zip(minutes, ids))}
    if not state.hasTimedOut:
        for frame in frames:
            for minute, message_id, *prices in frame[["minute", "message_id", *PRICE_MEASURES]].itertuples(index=False):
                if minute not in kept or message_id < kept[minute][0]:  # the first record of a minute counts
                    kept[minute] = (message_id, tuple(prices))
                    changed.add(minute)
    order, rows = sorted(kept), []
    for at in range(bars.DEPTH, len(order)):
        near = order[at - bars.DEPTH:at + 1][::-1]
        if not changed.isdisjoint(near):
            now, *before = [kept[m][1] for m in near]
            rows.append((key[0], near[0], *now, *[bar[n] for n in range(width) for bar in before]))
    if kept:
        _remember(kept, state)
    yield pd.DataFrame(rows, columns=["symbol", "minute", *PRICE_MEASURES, *LAGGED])


class KeyedFeatures:
    """Each usable minute bar with its two previous bars, from per-symbol stream state.

    ``late`` says how far behind the newest bar a message may lie to count.
    A symbol has one bar a minute, so its state is small.
    """

    def __init__(self, spark: SparkSession, folder: str, late: str = "1 day"):
        self.spark, self.folder, self.late = spark, folder, late
        self.root = stream_root(spark, "keyed_features", folder)

    def run(self, trigger: str | None = None):
        """Start the stream; with no trigger, process what is available and stop."""
        decoded = decode_minute_messages(read_message_stream(self.spark, table_path(self.folder, "minute_messages")))
        rows = (bars.usable_bars(decoded).withWatermark("ts", self.late).withColumn("minute", F.unix_micros("ts"))
                .groupBy("symbol").applyInPandasWithState(symbol_features, ROWS, BAR_STATE, "update", GroupStateTimeout.EventTimeTimeout))
        features = rows.withColumn("ts", F.timestamp_micros("minute")).select(*bars.FEATURE_COLUMNS)
        writer = (features.writeStream.outputMode("update").option("checkpointLocation", f"{self.root}/checkpoint")
                  .foreachBatch(lambda batch, n: write_batch(batch, f"{self.root}/features", n)))
        return _started(writer, trigger)

    def features(self) -> DataFrame:
        stored = read_batches(self.spark, f"{self.root}/features", bars.FEATURE_SCHEMA)
        return newest_per_key(stored, ["symbol", "ts"]).select(*bars.FEATURE_COLUMNS)


class FinalBuckets:
    """Mean post scores per 12-second window, published once when no more posts are accepted for it.

    ``late`` says how far behind the newest post another may lie to count.
    """

    def __init__(self, spark: SparkSession, folder: str, late: str = "1 hour"):
        self.spark, self.folder, self.late = spark, folder, late
        self.root = stream_root(spark, "final_buckets", folder)

    def run(self, trigger: str | None = None):
        """Score posts, then bucket them; with no trigger, process what is available and stop."""
        posts.scored_post_stream(self.spark, self.folder, trigger)
        scored = self.spark.readStream.schema(posts.SCORED_SCHEMA).parquet(posts.scored_table_path(self.spark, self.folder))
        window = F.window("ts", f"{posts.BUCKET_SECONDS} seconds")
        buckets = (scored.withWatermark("ts", self.late).groupBy(window.alias("w"))
                   .agg(*[F.avg(c).alias(c) for c in SCORE_COLUMNS], F.count(F.lit(1)).alias("n_posts"))
                   .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), *SCORE_COLUMNS, "n_posts"))
        writer = (buckets.writeStream.outputMode("append").option("checkpointLocation", f"{self.root}/checkpoint")
                  .foreachBatch(lambda batch, n: write_batch(batch, f"{self.root}/buckets", n)))
        return _started(writer, trigger)

    def buckets(self) -> DataFrame:
        return read_batches(self.spark, f"{self.root}/buckets", BUCKET_SCHEMA).drop("batch_id")


def _started(writer, trigger: str | None):
    query = bars._trigger(writer, trigger).start()
    if trigger is None:
        run_available(query)
    return query
