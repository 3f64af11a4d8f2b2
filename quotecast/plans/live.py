"""Live jobs, run over a folder of stored messages as a finite stream.

Each job starts its stream with an ``availableNow`` trigger: it processes
every message not yet processed (per the checkpoint), stops, and returns the
result table.  Run again, it finds nothing new and returns the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quotecast.plans.models import load_price_model
from quotecast.session import use_utc
from quotecast.streaming import bars as live_bars
from quotecast.streaming import bounded, rollups
from quotecast.streaming import posts as live_posts
from quotecast.tables import read_table


def minute_bar_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Typed minute bars decoded by the bar message stream."""
    use_utc(spark)
    return live_bars.minute_bar_stream(spark, folder)


def _forecast(spark: SparkSession, folder: str) -> live_bars.LiveForecast:
    use_utc(spark)
    job = live_bars.LiveForecast(spark, folder)
    job.run()
    return job


def rolling_price_features(spark: SparkSession, folder: str) -> DataFrame:
    """Each usable minute bar with its two previous bars, as kept by the live job."""
    use_utc(spark)
    job = live_bars.LiveFeatures(spark, folder)
    job.run()
    return job.features()


def live_price_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Next-minute close forecasts per symbol."""
    return _forecast(spark, folder).forecasts()


def forecast_frames(spark: SparkSession, folder: str) -> DataFrame:
    """Four-point chart frame of every live forecast."""
    job = _forecast(spark, folder)
    return live_bars.forecast_frames(job.bars(), job.forecasts())


def latest_forecast_frames(spark: SparkSession, folder: str) -> DataFrame:
    """Each symbol's newest forecast frame."""
    return live_bars.latest_frames(forecast_frames(spark, folder))


def forecast_error_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Live forecasts scored against the closes that arrived later."""
    job = _forecast(spark, folder)
    return live_bars.forecast_errors(job.bars(), job.forecasts())


def settled_forecast_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Live forecasts beside the close of the minute they were made for, as far as it has arrived."""
    use_utc(spark)
    job = live_bars.SettledForecasts(spark, folder)
    job.run()
    return job.settled()


def keyed_price_features(spark: SparkSession, folder: str) -> DataFrame:
    """Each usable minute bar with its two previous bars, from per-symbol state of bounded size."""
    use_utc(spark)
    job = bounded.KeyedFeatures(spark, folder)
    job.run()
    return job.features()


def calendar_rollup_store(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and sums behind the calendar charts, with all export lines delivered so far."""
    use_utc(spark)
    job = rollups.CalendarRollups(spark, folder)
    job.run()
    return job.sums()


def hashtag_post_index(spark: SparkSession, folder: str) -> DataFrame:
    """The posts of every hashtag and minute, with all post messages delivered so far."""
    use_utc(spark)
    job = rollups.HashtagIndex(spark, folder)
    job.run()
    return job.minutes()


def final_sentiment_buckets(spark: SparkSession, folder: str) -> DataFrame:
    """Mean live post scores of the 12-second windows that accept no more posts."""
    use_utc(spark)
    job = bounded.FinalBuckets(spark, folder)
    job.run()
    return job.buckets()


def microbatch_literal_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """The legacy live forecast rule, with one micro-batch per minute of broker time."""
    use_utc(spark)
    return live_bars.literal_forecasts(read_table(spark, folder, "minute_messages"), load_price_model(spark, folder))


def scored_post_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Scored posts written by the post message stream."""
    use_utc(spark)
    return live_posts.scored_post_stream(spark, folder)


def _signal(spark: SparkSession, folder: str) -> live_posts.LiveSignal:
    use_utc(spark)
    job = live_posts.LiveSignal(spark, folder)
    job.run()
    return job


def sentiment_buckets(spark: SparkSession, folder: str) -> DataFrame:
    """Mean live post scores per 12-second window."""
    use_utc(spark)
    job = live_posts.LiveBuckets(spark, folder)
    job.run()
    return job.buckets()


def complete_bucket_frames(spark: SparkSession, folder: str) -> DataFrame:
    """Bucket counts per event-time minute, and whether all five are there."""
    return live_posts.minute_frames(sentiment_buckets(spark, folder))


def bucket_lag_features(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 direction inputs of each complete minute."""
    return live_posts.bucket_features(sentiment_buckets(spark, folder))


def first_five_buckets(spark: SparkSession, folder: str) -> DataFrame:
    """The five earliest buckets of the whole table."""
    return live_posts.first_buckets(sentiment_buckets(spark, folder))


def live_trade_signal(spark: SparkSession, folder: str) -> DataFrame:
    """Buy and sell shares per complete minute."""
    return _signal(spark, folder).signals()


def latest_signals(spark: SparkSession, folder: str) -> DataFrame:
    """The newest minute's signal."""
    return live_posts.latest_signal(live_trade_signal(spark, folder))


def microbatch_literal_signal(spark: SparkSession, folder: str) -> DataFrame:
    """The legacy live signal rule: one frame of the five earliest buckets per micro-batch."""
    use_utc(spark)
    job = live_posts.MicrobatchLiteralSignal(spark, folder)
    job.run()
    return job.signals()
