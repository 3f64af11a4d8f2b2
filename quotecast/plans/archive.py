"""Post archive jobs: reading, cleaning, scoring and hourly sentiment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotecast.functions import sentiment
from quotecast.functions.text import clean_archive_text
from quotecast.operators import features
from quotecast.operators.posts import distinct_archive_posts as distinct_posts
from quotecast.plans.history import hourly_bars
from quotecast.session import use_utc, written
from quotecast.sources.archive import archive_posts
from quotecast.tables import read_table

# The three days the direction model learns from: [start, end).
DIRECTION_START = "2019-11-14 00:00:00"
DIRECTION_END = "2019-11-17 00:00:00"
# A bar meets the posts of the hour before it.
DIRECTION_POSTS_START = "2019-11-13 23:00:00"


def word_maps(spark: SparkSession, folder: str) -> sentiment.WordMaps:
    """The sentiment word list and modifier words of a folder, as lookup maps."""
    return sentiment.load_word_maps(read_table(spark, folder, "lexicon"),
                                    read_table(spark, folder, "modifier_words"))


def read_post_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Archive lines with an exact creation time and a text."""
    use_utc(spark)
    return archive_posts(read_table(spark, folder, "post_archive"))


def distinct_archive_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Archive lines collapsed per (ts, tweet), with how often each was stored."""
    return distinct_posts(read_post_archive(spark, folder))


def clean_post_text_decoded(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded archive texts reduced to ASCII words."""
    return read_post_archive(spark, folder).select(
        "line_no", "ts", clean_archive_text("tweet", "decode").alias("clean_text"))


def clean_post_text_reference(spark: SparkSession, folder: str) -> DataFrame:
    """Archive texts cleaned the legacy way: every lower-case b deleted first."""
    return read_post_archive(spark, folder).select(
        "line_no", "ts", clean_archive_text("tweet", "drop_b").alias("clean_text"))


def scored_archive(spark: SparkSession, folder: str, start: str | None = None, end: str | None = None) -> DataFrame:
    """Cleaned text and four scores per archive line, optionally only for posts in [start, end)."""
    archive = read_post_archive(spark, folder)
    if start is not None:
        archive = archive.where(F.col("ts") >= F.lit(start).cast("timestamp"))
    if end is not None:
        archive = archive.where(F.col("ts") < F.lit(end).cast("timestamp"))
    cleaned = archive.select("line_no", "ts", clean_archive_text("tweet", "decode").alias("clean_text"))
    return sentiment.with_scores(cleaned, "clean_text", word_maps(spark, folder))


def archive_sentiment_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Write the scored-post table of the archive."""
    return written(spark, scored_archive(spark, folder), folder, "scored_posts")


def score_post_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Four sentiment scores per cleaned archive post."""
    return scored_archive(spark, folder).select("line_no", *sentiment.SCORE_COLUMNS)


def _hourly_means(scored: DataFrame) -> DataFrame:
    return features.hourly_sentiment(scored).select(
        "day", F.col("hour").cast("int").alias("hour"), *sentiment.SCORE_COLUMNS, "n_posts")


def hourly_sentiment_means(spark: SparkSession, folder: str) -> DataFrame:
    """Mean scores per day and shifted hour (1-24)."""
    return _hourly_means(scored_archive(spark, folder))


def _direction_bars(spark: SparkSession, folder: str) -> DataFrame:
    return features.direction_bars(hourly_bars(spark, folder), DIRECTION_START, DIRECTION_END)


def _direction_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Scored posts that can meet a direction bar: those from the hour before the first bar on."""
    return scored_archive(spark, folder, DIRECTION_POSTS_START, DIRECTION_END)


def direction_feature_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The 20-input direction rows: same-day hourly sentiment lagged within the day."""
    return features.direction_feature_rows(_direction_bars(spark, folder), _hourly_means(_direction_posts(spark, folder)))


def direction_feature_rows_cross_midnight(spark: SparkSession, folder: str) -> DataFrame:
    """The 20-input direction rows joined on hour end and lagged across days."""
    by_end = features.hour_end_sentiment(_direction_posts(spark, folder))
    return features.direction_feature_rows_cross_midnight(_direction_bars(spark, folder), by_end)
