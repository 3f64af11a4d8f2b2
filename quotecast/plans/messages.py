"""Broker message and quote-response jobs (batch form).

The streaming jobs in ``quotecast.streaming`` apply the same operators to
message streams; these read the stored tables in one pass.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotecast.functions import sentiment
from quotecast.operators import messages as msg_ops
from quotecast.operators import posts as post_ops
from quotecast.plans.archive import word_maps
from quotecast.plans.history import hourly_bars
from quotecast.session import checkpointed, source_tag, use_utc, work_path
from quotecast.sources.archive import write_archive_csv
from quotecast.sources.messages import as_messages, publish_messages
from quotecast.tables import read_table

ARCHIVE_TAG = "bitcoin"
ARCHIVE_UNTIL = "2019-11-17 00:00:00"
ARCHIVE_CAP = 10_000_000
PAGE_SIZE = 100


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, folder, name)


def decode_minute_messages(spark: SparkSession, folder: str) -> DataFrame:
    """One typed minute bar per bar-pair message."""
    return msg_ops.decode_minute_messages(_table(spark, folder, "minute_messages"))


def minute_to_hourly_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Live minute bars rolled up to hourly bars."""
    return msg_ops.minute_to_hourly(_table(spark, folder, "minute_messages"))


def flatten_quote_responses(spark: SparkSession, folder: str) -> DataFrame:
    """One typed row per minute bar of each successful quote response."""
    return msg_ops.flatten_quotes(_table(spark, folder, "quote_responses"))


def polled_messages(spark: SparkSession, folder: str) -> DataFrame:
    """The bar-pair message of each usable quote response, as a broker record keyed by symbol."""
    rows = msg_ops.poller_messages(_table(spark, folder, "quote_responses"))
    return as_messages(rows, "response_id", "symbol", "fetched_at")


def quote_poller_messages(spark: SparkSession, folder: str, topic: str | None = None) -> DataFrame:
    """Publish the bar-pair message of each usable quote response, keyed by symbol; return what was published.

    ``topic`` is the message table to append to, by default a new one.
    """
    sent = _published(spark, polled_messages(spark, folder), topic)
    return sent.select(F.col("message_id").alias("response_id"), F.col("msg_key").alias("symbol"),
                       F.col("msg_time").alias("fetched_at"), "payload")


def _published(spark: SparkSession, messages: DataFrame, topic: str | None) -> DataFrame:
    """The messages, stored once and appended to ``topic``."""
    ready = checkpointed(messages)
    publish_messages(ready, topic or work_path(spark, "topics", uuid.uuid4().hex))
    return ready


def posts(spark: SparkSession, folder: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Readable posts of the post message table."""
    return post_ops.decode_post_messages(_table(spark, folder, "post_messages"), keep=keep)


def decode_post_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Post fields and event time of every readable post record."""
    return posts(spark, folder).select(*post_ops.POST_COLUMNS)


def post_message_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Post records that are not readable posts, with a reason."""
    return post_ops.post_rejects(_table(spark, folder, "post_messages"))


def post_tracker_messages(spark: SparkSession, folder: str, topic: str | None = None) -> DataFrame:
    """Republish the raw messages of English posts that mention the tracked terms, keyed by post.

    ``topic`` is the message table to append to, by default a new one.
    """
    rows = post_ops.tracked_posts(posts(spark, folder, keep=("payload", "msg_time")))
    sent = _published(spark, as_messages(rows, "message_id", "post_id", "msg_time"), topic)
    return sent.select("message_id", F.col("msg_key").cast("bigint").alias("post_id"), "payload")


def newest_posts_page(spark: SparkSession, folder: str, n: int = PAGE_SIZE,
                      since_id: int | None = None, before_id: int | None = None) -> DataFrame:
    """One page of the newest posts by id."""
    unique = post_ops.first_record_per_post(posts(spark, folder))
    return post_ops.newest_posts(unique, n, since_id, before_id).select("post_id", "rank", "ts", "text")


def archive_download_rows(spark: SparkSession, folder: str, since_id: int | None = None,
                          before_id: int | None = None, cap: int = ARCHIVE_CAP) -> DataFrame:
    """Hashtag posts that are not retweets before the cut-off, newest first, up to the cap."""
    unique = post_ops.first_record_per_post(posts(spark, folder))
    cands = post_ops.hashtag_candidates(unique, ARCHIVE_TAG, ARCHIVE_UNTIL, retweets=False)
    taken = post_ops.newest_first(cands, cap, since_id, before_id)
    return post_ops.archive_lines(taken)


def hashtag_archive_download(spark: SparkSession, folder: str, archive: str | None = None) -> DataFrame:
    """Collect hashtag posts page by page and append them to the archive; return the appended rows.

    With no ``archive`` given, each input folder has one below the work folder.
    """
    rows = checkpointed(archive_download_rows(spark, folder))
    write_archive_csv(rows, archive or work_path(spark, "archive", source_tag(folder)))
    return rows


def scored_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Readable posts with the four scores of their top-level text as it arrived."""
    return sentiment.with_scores(posts(spark, folder), "text", word_maps(spark, folder))


def daily_symbol_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Daily cashtag sentiment per symbol beside its daily mean close."""
    return post_ops.daily_symbol_sentiment(scored_posts(spark, folder), hourly_bars(spark, folder))


def hourly_post_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Posts, authors, retweets and mean compound per symbol and hour."""
    return post_ops.hourly_post_activity(scored_posts(spark, folder))


def approx_hourly_distinct_authors(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct authors per hour."""
    return post_ops.approx_hourly_authors(posts(spark, folder))


def delivery_lag_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Broker delay of bar and post messages per event hour."""
    bars = msg_ops.decode_minute_messages(_table(spark, folder, "minute_messages"), keep=("msg_time",))
    p = posts(spark, folder, keep=("msg_time",))
    return post_ops.delivery_lag(bars, p)
