"""Post messages: decoding, quarantine, tracking, paging and activity counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotecast.functions.text import bytes_literal, cashtag_symbols, has_hashtag, mentions_terms
from quotecast.functions.timeparse import epoch_millis_to_second
from quotecast.operators.ordered import with_sequence

POST_COLUMNS = ("message_id", "post_id", "author_id", "ts", "lang", "is_retweet", "text", "full_text")

_INTEGER_REGEX = r"^-?[0-9]+\z"


def _field(path: str, kind: str = "variant") -> Column:
    """One field of the parsed payload, null when absent or not convertible."""
    return F.try_variant_get("_j", f"$.{path}", kind)


def _has_text() -> Column:
    """True when the field text is a string."""
    return F.schema_of_variant(_field("text")) == "STRING"


def parse_post_messages(messages: DataFrame) -> DataFrame:
    """Every record with its payload parsed once: ``_j`` when it is a JSON object, ``_text`` and ``_ms``.

    ``_text`` is the field text when that is a string, ``_ms`` the integer in
    timestamp_ms.  Fields are read one by one, so an odd one spoils no other.
    """
    parsed = messages.withColumn("_j", F.when(F.col("payload").rlike(r"^\s*\{"), F.try_parse_json("payload")))
    integer = F.regexp_extract(_field("timestamp_ms", "string"), _INTEGER_REGEX, 0)
    return (parsed.withColumn("_text", F.when(_has_text(), _field("text", "string")))
            .withColumn("_ms", integer.try_cast("bigint")))


def decode_post_messages(messages: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Readable posts: a JSON object with a text and an integer timestamp_ms.

    Notices, cut-off JSON and posts without a time give no row (see
    ``post_rejects``); redelivered records give one row each.  ``keep`` names
    extra raw columns to carry along (for example the payload).
    """
    # Spark parses the payload again for each mention of a field in a condition, so this one has only two.
    parsed = parse_post_messages(messages).where(_has_text() & F.col("_ms").isNotNull())
    retweeted = _field("retweeted_status")
    return parsed.select(
        "message_id",
        _field("id", "bigint").alias("post_id"),
        _field("user.id", "bigint").alias("author_id"),
        epoch_millis_to_second("_ms").alias("ts"),
        _field("lang", "string").alias("lang"),
        (retweeted.isNotNull() & ~F.is_variant_null(retweeted)).alias("is_retweet"),
        F.col("_text").alias("text"),
        F.coalesce(_field("extended_tweet.full_text", "string"), F.col("_text")).alias("full_text"),
        *keep,
        F.col("_ms").alias("timestamp_ms"),
    )


def post_rejects(messages: DataFrame) -> DataFrame:
    """Records that are not readable posts, with a reason: unparsed, notice or missing_field."""
    parsed = parse_post_messages(messages).where(F.col("_text").isNull() | F.col("_ms").isNull())
    reason = (F.when(F.col("_j").isNull(), "unparsed")
              .when(_field("limit").isNotNull() | _field("delete").isNotNull(), "notice")
              .otherwise("missing_field"))
    return parsed.select("message_id", reason.alias("reason"))


def tracked_posts(posts: DataFrame, lang: str = "en") -> DataFrame:
    """Posts in ``lang`` whose top-level text mentions a tracked term as a whole word."""
    return posts.where((F.col("lang") == lang) & mentions_terms("text"))


def first_record_per_post(posts: DataFrame) -> DataFrame:
    """One row per post_id: the record with the smallest message_id."""
    cols = [c for c in posts.columns if c != "post_id"]
    return (posts.where(F.col("post_id").isNotNull())
            .groupBy("post_id")
            .agg(F.min_by(F.struct(*cols), F.col("message_id")).alias("r"))
            .select("post_id", "r.*"))


def newest_posts(posts: DataFrame, n: int = 100, since_id: int | None = None,
                 before_id: int | None = None) -> DataFrame:
    """The ``n`` posts with the largest ids between the optional bounds, ranked from 1.

    A top-n per partition followed by one small merge: never a full sort.
    """
    q = posts
    if since_id is not None:
        q = q.where(F.col("post_id") > F.lit(since_id))
    if before_id is not None:
        q = q.where(F.col("post_id") < F.lit(before_id))
    top = q.orderBy(F.desc("post_id")).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("post_id"))).cast("int"))


def hashtag_candidates(posts: DataFrame, tag: str = "bitcoin", until=None, retweets: bool = False) -> DataFrame:
    """Posts holding ``#tag`` as a whole tag, optionally without retweets and before ``until``."""
    q = posts.where(has_hashtag("text", tag))
    if not retweets:
        q = q.where(~F.col("is_retweet"))
    if until is not None:
        q = q.where(F.col("ts") < F.lit(until).cast("timestamp"))
    return q


# Posts per numbering chunk: ids are time-ordered, so 2^38 ids is about a minute of posts.
ID_CHUNK_BITS = 38


def newest_first(posts: DataFrame, cap: int, since_id: int | None = None,
                 before_id: int | None = None) -> DataFrame:
    """Walk back from the newest post id, keeping up to ``cap`` posts.

    Equal to taking pages of newest posts, each below the smallest id seen,
    until none remain or ``cap`` are taken.  Ranks are computed per id chunk
    with chunk offsets, so no single task sorts the whole set.
    """
    q = posts
    if since_id is not None:
        q = q.where(F.col("post_id") > F.lit(since_id))
    if before_id is not None:
        q = q.where(F.col("post_id") < F.lit(before_id))
    chunk = -F.shiftright(F.col("post_id"), ID_CHUNK_BITS)
    ranked = with_sequence(q, [], [F.desc("post_id")], chunk, name="rank")
    return ranked.where(F.col("rank") <= cap)


def archive_lines(posts: DataFrame) -> DataFrame:
    """Archive rows of posts: creation time text and the text as a bytes literal."""
    return posts.select("post_id", F.date_format("ts", "yyyy-MM-dd HH:mm:ss").alias("date_text"),
                        bytes_literal("text").alias("tweet"))


def posts_by_symbol(posts: DataFrame) -> DataFrame:
    """One row per (post record, distinct cashtag symbol) it names."""
    return posts.withColumn("symbol", F.explode(cashtag_symbols("text")))


def daily_symbol_sentiment(scored_posts: DataFrame, bars: DataFrame) -> DataFrame:
    """Daily cashtag sentiment per symbol beside the symbol's daily mean close.

    Both sides are aggregated to (symbol, day) before the join.
    """
    s = (posts_by_symbol(scored_posts)
         .groupBy("symbol", F.date_trunc("day", "ts").alias("day"))
         .agg(F.count(F.lit(1)).alias("n_posts"), F.avg("compound").alias("avg_compound")))
    b = (bars.where(F.col("symbol").isNotNull())
         .groupBy("symbol", F.date_trunc("day", "ts").alias("day"))
         .agg(F.avg("close").alias("avg_close")))
    return s.join(b, ["symbol", "day"], "left").select("symbol", "day", "n_posts", "avg_compound", "avg_close")


def hourly_post_activity(scored_posts: DataFrame) -> DataFrame:
    """Posts, distinct posts, distinct authors, retweets and mean compound per symbol and hour."""
    return (posts_by_symbol(scored_posts)
            .groupBy("symbol", F.date_trunc("hour", "ts").alias("hour"))
            .agg(F.count(F.lit(1)).alias("n_posts"),
                 F.count_distinct("post_id").alias("n_distinct_posts"),
                 F.count_distinct("author_id").alias("n_authors"),
                 F.count_if(F.col("is_retweet")).alias("n_retweets"),
                 F.avg("compound").alias("avg_compound")))


def approx_hourly_authors(posts: DataFrame, rsd: float = 0.01, exact_below: int = 1000) -> DataFrame:
    """Approximate distinct authors per hour, exact for hours below about ``exact_below`` authors.

    A HyperLogLog++ sketch per hour (mergeable, map-side) estimates every hour;
    hours estimated below ``exact_below`` are recounted exactly over just their
    (hour, author) pairs, where linear counting could still collide.
    """
    p = posts.where(F.col("author_id").isNotNull()).withColumn("hour", F.date_trunc("hour", "ts"))
    est = p.groupBy("hour").agg(F.count(F.lit(1)).alias("n_posts"),
                                F.approx_count_distinct("author_id", rsd).alias("_approx"))
    small = est.where(F.col("_approx") < exact_below).select("hour")
    exact = (p.join(small, "hour", "left_semi").groupBy("hour")
             .agg(F.count_distinct("author_id").alias("_exact")))
    return (est.join(exact, "hour", "left")
            .select("hour", "n_posts", F.coalesce("_exact", "_approx").cast("bigint").alias("approx_authors")))


def delivery_lag(minute_bars: DataFrame, posts: DataFrame, late_after: float = 60.0) -> DataFrame:
    """Broker delay per source and event hour: records, late records and the largest delay.

    ``minute_bars`` holds decoded minute bars with their ``msg_time``; a bar's
    event time is the end of its later minute.  ``posts`` holds decoded posts
    with ``timestamp_ms`` and ``msg_time``; their event time keeps milliseconds.
    """
    m = (minute_bars.where(F.col("ts").isNotNull())
         .select(F.lit("minute_messages").alias("source"),
                 (F.unix_micros("ts") + F.lit(60_000_000)).alias("_ev"),
                 F.unix_micros("msg_time").alias("_mt")))
    p = posts.select(F.lit("post_messages").alias("source"),
                     (F.col("timestamp_ms") * 1000).alias("_ev"),
                     F.unix_micros("msg_time").alias("_mt"))
    both = m.unionByName(p).withColumn("lag_seconds", (F.col("_mt") - F.col("_ev")) / 1e6)
    hour = F.date_trunc("hour", F.timestamp_micros("_ev")).alias("hour")
    return (both.groupBy("source", hour)
            .agg(F.count(F.lit(1)).alias("n_records"),
                 F.count_if(F.col("lag_seconds") > late_after).alias("n_late"),
                 F.max("lag_seconds").alias("max_lag_seconds")))


def distinct_archive_posts(archive: DataFrame) -> DataFrame:
    """One row per distinct (ts, tweet): how many lines stored it and the first line."""
    return (archive.groupBy("ts", "tweet")
            .agg(F.min("line_no").alias("first_line_no"), F.count(F.lit(1)).alias("n_lines"))
            .select("first_line_no", "ts", "tweet", "n_lines"))
