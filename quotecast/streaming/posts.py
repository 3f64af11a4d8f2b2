"""Live post scoring, 12-second sentiment buckets and buy/sell signals.

``scored_post_stream`` parses, times and scores each post message once and
writes the scored-post table through Spark's file sink.

``LiveBuckets`` streams that table.  Every micro-batch adds its posts' score
sums and counts per 12-second window to a partial-sum table kept by day (a
mergeable aggregate: a late post simply adds to its own window).
``LiveSignal`` then rebuilds only the event-time minutes the batch touched;
minutes holding all five buckets become the 20 direction-model inputs and are
scored by the saved model, loaded once.  Readers take the newest signal per
minute.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotecast.functions.sentiment import SCORE_COLUMNS, with_scores
from quotecast.operators.features import SENTIMENT_INPUTS
from quotecast.operators.posts import decode_post_messages
from quotecast.plans.archive import word_maps
from quotecast.plans.models import load_direction_model
from quotecast.sources.messages import read_message_stream
from quotecast.streaming.store import newest_per_key, read_batches, run_available, stream_root, write_batch
from quotecast.tables import table_path

SCORED_SCHEMA = "message_id bigint, ts timestamp, " + ", ".join(f"{c} double" for c in SCORE_COLUMNS)
BUCKET_SECONDS = 12
FRAME_BUCKETS = 5
PARTIAL_SCHEMA = ("window_start timestamp, window_end timestamp, n_posts bigint, "
                  + ", ".join(f"sum_{c} double" for c in SCORE_COLUMNS))
SIGNAL_SCHEMA = "window_end timestamp, prediction double, p_buy double, p_sell double, signal string"
BUCKET_FEATURES = ["window_end", *SENTIMENT_INPUTS]


def _trigger(writer, trigger: str | None):
    return writer.trigger(availableNow=True) if trigger is None else writer.trigger(processingTime=trigger)


def scored_post_stream(spark: SparkSession, folder: str, trigger: str | None = None) -> DataFrame:
    """Stream post messages into the scored-post table; return the table.

    The text is scored as it arrives, without cleaning.  The word lists are
    read once, when the query starts.
    """
    root = stream_root(spark, "scored_posts", folder)
    maps = word_maps(spark, folder)
    posts = decode_post_messages(read_message_stream(spark, table_path(folder, "post_messages")))
    scored = with_scores(posts, "text", maps).select("message_id", "ts", *SCORE_COLUMNS)
    writer = (scored.writeStream.format("parquet")
              .option("checkpointLocation", f"{root}/checkpoint")
              .option("path", f"{root}/table").outputMode("append"))
    q = _trigger(writer, trigger).start()
    if trigger is None:
        run_available(q)
    return spark.read.schema(SCORED_SCHEMA).parquet(f"{root}/table")


def scored_table_path(spark: SparkSession, folder: str) -> str:
    return f"{stream_root(spark, 'scored_posts', folder)}/table"


def partial_buckets(scored: DataFrame) -> DataFrame:
    """Score sums and post counts per epoch-aligned 12-second window."""
    w = F.window("ts", f"{BUCKET_SECONDS} seconds")
    return (scored.groupBy(w.alias("w"))
            .agg(F.count(F.lit(1)).alias("n_posts"), *[F.sum(c).alias(f"sum_{c}") for c in SCORE_COLUMNS])
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "n_posts", *[f"sum_{c}" for c in SCORE_COLUMNS]))


def merge_buckets(partials: DataFrame) -> DataFrame:
    """Mean scores per window from partial sums."""
    agg = partials.groupBy("window_start", "window_end").agg(
        F.sum("n_posts").alias("n_posts"), *[F.sum(f"sum_{c}").alias(f"sum_{c}") for c in SCORE_COLUMNS])
    return agg.select("window_start", "window_end",
                      *[(F.col(f"sum_{c}") / F.col("n_posts")).alias(c) for c in SCORE_COLUMNS],
                      F.col("n_posts").cast("bigint").alias("n_posts"))


def minute_frames(buckets: DataFrame) -> DataFrame:
    """Per event-time minute: how many of its five buckets hold posts."""
    minute = F.date_trunc("minute", "window_start").alias("minute_start")
    agg = buckets.groupBy(minute).agg(F.count(F.lit(1)).alias("n"), F.sum("n_posts").alias("n_posts"))
    return agg.select("minute_start", F.col("n").cast("int").alias("n_buckets"),
                      (F.col("n") == FRAME_BUCKETS).alias("complete"),
                      F.col("n_posts").cast("bigint").alias("n_posts"))


def bucket_features(buckets: DataFrame) -> DataFrame:
    """The 20 model inputs of each complete minute: its last bucket and the four before it."""
    minute = F.date_trunc("minute", "window_start")
    idx = ((F.unix_seconds("window_start") - F.unix_seconds(minute)) / BUCKET_SECONDS).cast("int")
    b = buckets.withColumn("minute_start", minute).withColumn("idx", idx)
    last = FRAME_BUCKETS - 1
    cols = []
    for c in SCORE_COLUMNS:
        cols.append(F.max(F.when(F.col("idx") == last, F.col(c))).alias(c))
        for k in range(1, FRAME_BUCKETS):
            cols.append(F.max(F.when(F.col("idx") == last - k, F.col(c))).alias(f"{c}_lag_{k}"))
    agg = b.groupBy("minute_start").agg(F.count(F.lit(1)).alias("_n"), *cols)
    return (agg.where(F.col("_n") == FRAME_BUCKETS)
            .select((F.col("minute_start") + F.expr("INTERVAL 60 SECONDS")).alias("window_end"), *SENTIMENT_INPUTS))


def first_buckets(buckets: DataFrame, n: int = FRAME_BUCKETS) -> DataFrame:
    """The ``n`` earliest buckets, ranked from 1 (a top-n, then one small merge)."""
    from pyspark.sql import Window
    top = buckets.orderBy("window_end").limit(n)
    return top.select("window_end", F.row_number().over(Window.orderBy("window_end")).cast("int").alias("rank"),
                      *SCORE_COLUMNS)


def signals(model, features: DataFrame) -> DataFrame:
    """Buy/sell shares of each complete minute: buy is P(not up), sell is P(up)."""
    from pyspark.ml.functions import vector_to_array
    scored = model.transform(features)
    probs = vector_to_array("probability")
    p_buy = F.coalesce(F.get(probs, 0), F.lit(0.0))
    p_sell = F.coalesce(F.get(probs, 1), F.lit(0.0))
    return scored.select("window_end", F.col("prediction").cast("double").alias("prediction"),
                         p_buy.alias("p_buy"), p_sell.alias("p_sell")).withColumn(
        "signal", F.when(F.col("p_buy") >= F.col("p_sell"), "buy").otherwise("sell"))


class LiveBuckets:
    """Stateful bucket job over the scored-post table of one input folder."""

    job = "live_buckets"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.root = stream_root(spark, self.job, folder)
        self.partials_path = f"{self.root}/partials"

    def process(self, batch: DataFrame, batch_id: int) -> None:
        write_batch(partial_buckets(batch), self.partials_path, batch_id, day_of="window_start")

    def run(self, trigger: str | None = None):
        """Score posts into the scored table, then bucket them; with no trigger, stop when caught up.

        With a trigger, both queries keep running and the bucket query is
        returned; ``spark.streams`` also lists the scoring query and its failure.
        """
        scored_post_stream(self.spark, self.folder, trigger)
        src = self.spark.readStream.schema(SCORED_SCHEMA).parquet(scored_table_path(self.spark, self.folder))
        writer = src.writeStream.foreachBatch(self.process).option("checkpointLocation", f"{self.root}/checkpoint")
        q = _trigger(writer, trigger).start()
        if trigger is None:
            run_available(q)
        return q

    def buckets(self) -> DataFrame:
        return merge_buckets(read_batches(self.spark, self.partials_path, PARTIAL_SCHEMA).drop("batch_id"))


class LiveSignal(LiveBuckets):
    """The bucket job with a buy or sell signal for every complete minute."""

    job = "live_signal"

    def __init__(self, spark: SparkSession, folder: str, model=None):
        super().__init__(spark, folder)
        self.signals_path = f"{self.root}/signals"
        self._model = model

    def features(self, partials: DataFrame) -> DataFrame:
        """The model inputs of the minutes that a batch's windows lie in, from those days' partial sums."""
        minute = F.date_trunc("minute", "window_start")
        minutes = partials.select(minute.alias("minute")).distinct()
        days = [r[0] for r in minutes.select(F.to_date("minute")).distinct().collect()]
        stored = read_batches(self.spark, self.partials_path, PARTIAL_SCHEMA, days).withColumn("minute", minute)
        return bucket_features(merge_buckets(stored.join(minutes, "minute", "left_semi")))

    def process(self, batch: DataFrame, batch_id: int) -> None:
        part = partial_buckets(batch).persist()  # the signals need the same windows again
        try:
            write_batch(part, self.partials_path, batch_id, day_of="window_start")
            write_batch(signals(self._model, self.features(part)), self.signals_path, batch_id)
        finally:
            part.unpersist()

    def run(self, trigger: str | None = None):
        if self._model is None:
            self._model = load_direction_model(self.spark, self.folder)
        return super().run(trigger)

    def signals(self) -> DataFrame:
        stored = read_batches(self.spark, self.signals_path, SIGNAL_SCHEMA)
        return newest_per_key(stored, ["window_end"]).select("window_end", "prediction", "p_buy", "p_sell", "signal")


def latest_signal(signal_rows: DataFrame) -> DataFrame:
    """The signal of the newest minute (no row when there is none)."""
    return signal_rows.orderBy(F.desc("window_end")).limit(1)


def earliest_frame_features(buckets: DataFrame) -> DataFrame:
    """The 20 inputs from the five earliest buckets, wherever they fall in time.

    The fifth bucket gives the current scores and buckets four to one its lags
    1 to 4.  No row when fewer than five buckets exist.
    """
    ranked = first_buckets(buckets)
    cols = []
    for c in SCORE_COLUMNS:
        cols.append(F.max(F.when(F.col("rank") == FRAME_BUCKETS, F.col(c))).alias(c))
        for k in range(1, FRAME_BUCKETS):
            cols.append(F.max(F.when(F.col("rank") == FRAME_BUCKETS - k, F.col(c))).alias(f"{c}_lag_{k}"))
    agg = ranked.agg(F.count(F.lit(1)).alias("_n"), F.max("window_end").alias("window_end"), *cols)
    return agg.where(F.col("_n") == FRAME_BUCKETS).select("window_end", *SENTIMENT_INPUTS)


class MicrobatchLiteralSignal(LiveSignal):
    """The legacy per-micro-batch signal rule, kept for parity checks.

    Each micro-batch is bucketed on its own; its five earliest buckets form
    one frame, whatever minute they belong to; the rest of the batch is not
    used.  One signal per batch that has five buckets, keyed by batch id.
    """

    job = "literal_signal"

    def features(self, partials: DataFrame) -> DataFrame:
        return earliest_frame_features(merge_buckets(partials))

    def signals(self) -> DataFrame:
        stored = read_batches(self.spark, self.signals_path, SIGNAL_SCHEMA)
        return stored.select("batch_id", "window_end", "prediction", "p_buy", "p_sell", "signal")
