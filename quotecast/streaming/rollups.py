"""Stores that grow with each delivery: sums behind the calendar charts, and posts by hashtag."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotecast.operators.posts import decode_post_messages, first_record_per_post
from quotecast.sources.messages import read_file_stream, read_message_stream
from quotecast.sources.quotes import STORED_LINE_SCHEMA, typed_bars
from quotecast.streaming.store import read_batches, run_available, stream_root, write_batch
from quotecast.tables import table_path

ROLLUP_KEYS = ("symbol", "grain", "bucket")
ROLLUP_SCHEMA = ("symbol string, grain string, bucket string, n_close bigint, sum_close double, "
                 "n_volume bigint, sum_volume double")
HASHTAG = r"#([A-Za-z0-9_]+)"
POST_SCHEMA = "post_id bigint, message_id bigint, minute timestamp, hashtags array<string>"
POSTING_SCHEMA = "hashtag string, post_id bigint, message_id bigint, minute timestamp, listed boolean"


def _between(rows: DataFrame, column: str, of: DataFrame) -> DataFrame:
    """Rows within the range of a column in ``of``; Parquet files and row groups outside it are skipped."""
    low, high = of.agg(F.min(column), F.max(column)).first()
    return rows.where(F.col(column).between(low, high))


class DeliveredTable:
    """A job that takes in what was delivered to a table since it last ran, each delivery once."""

    job: str

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        self.root = stream_root(spark, self.job, folder)

    def source(self) -> DataFrame:
        raise NotImplementedError

    def process(self, batch: DataFrame, batch_id: int) -> None:
        raise NotImplementedError

    def run(self) -> None:
        run_available(self.source().writeStream.foreachBatch(self.process).trigger(availableNow=True)
                      .option("checkpointLocation", f"{self.root}/checkpoint").start())

    def before(self, table: str, schema: str, batch_id: int) -> DataFrame:
        """What earlier batches wrote; a replayed batch does not see its own rows."""
        return read_batches(self.spark, f"{self.root}/{table}", schema).where(F.col("batch_id") < batch_id).drop("batch_id")


def summed(partial: DataFrame) -> DataFrame:
    """Partial sums of the same bucket as one."""
    sums = [F.sum(c).alias(c) for c in ("n_close", "sum_close", "n_volume", "sum_volume")]
    last = [F.max("batch_id").alias("batch_id")] if "batch_id" in partial.columns else []
    return partial.groupBy(*ROLLUP_KEYS).agg(*sums, *last)


def calendar_sums(bars: DataFrame) -> DataFrame:
    """Counts and sums of close and base volume per symbol and calendar bucket of four grains."""
    hours = bars.where(F.col("symbol").isNotNull()).groupBy("symbol", "ts").agg(
        F.count("close").alias("n_close"), F.sum("close").alias("sum_close"),
        F.count("volume_base").alias("n_volume"), F.sum("volume_base").alias("sum_volume"))

    def part(grain: str, bucket: Column) -> Column:
        return F.struct(F.lit(grain).alias("grain"), bucket.cast("string").alias("bucket"))

    buckets = F.array(part("hour", F.hour("ts")), part("date", F.date_format("ts", "yyyy-MM-dd")),
                      part("month", F.month("ts")), part("dayofyear", F.dayofyear("ts")))
    return summed(hours.select("symbol", F.explode(buckets).alias("b"), "n_close", "sum_close", "n_volume", "sum_volume")
                  .select("symbol", "b.*", "n_close", "sum_close", "n_volume", "sum_volume"))


class CalendarRollups(DeliveredTable):
    """The sums behind all calendar charts.  Of a line that is delivered again, the first delivery counts."""

    job = "calendar_rollups"

    def source(self) -> DataFrame:
        return read_file_stream(self.spark, table_path(self.folder, "hourly_quotes"), STORED_LINE_SCHEMA)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        lines = typed_bars(batch).dropDuplicates(["line_no"]).persist()
        try:
            known = _between(self.before("lines", "line_no bigint", batch_id), "line_no", lines)
            new = lines.join(known, "line_no", "left_anti").persist()
            write_batch(new.select("line_no"), f"{self.root}/lines", batch_id)
            write_batch(calendar_sums(new), f"{self.root}/sums", batch_id, combine=summed)
            new.unpersist()
        finally:
            lines.unpersist()

    def sums(self) -> DataFrame:
        return summed(read_batches(self.spark, f"{self.root}/sums", ROLLUP_SCHEMA).drop("batch_id"))


def by_hashtag(postings: DataFrame) -> DataFrame:
    """Postings in the order of the index, so that files and row groups hold ranges of hashtags and ids."""
    return postings.repartitionByRange("hashtag", "post_id").sortWithinPartitions("hashtag", "post_id")


def _entries(hashtags: str | Column, listed: bool) -> Column:
    return F.transform(hashtags, lambda t: F.struct(t.alias("hashtag"), F.lit(listed).alias("listed")))


class HashtagIndex(DeliveredTable):
    """Posts by hashtag.  Of several records of a post the one with the smallest ``message_id`` counts.

    A post is listed under each of its hashtags.  When an earlier record of it
    arrives later, entries that say it is not listed any more replace those of
    the other record.  Retweets are listed nowhere.
    """

    job = "hashtag_index"

    def source(self) -> DataFrame:
        return read_message_stream(self.spark, table_path(self.folder, "post_messages"))

    def process(self, batch: DataFrame, batch_id: int) -> None:
        found = F.array_distinct(F.transform(F.regexp_extract_all("text", F.lit(HASHTAG), F.lit(1)), F.lower))
        posts = first_record_per_post(decode_post_messages(batch).where(F.col("post_id").isNotNull())).select(
            "post_id", "message_id", F.date_trunc("minute", "ts").alias("minute"),
            F.when(F.col("is_retweet"), F.array().cast("array<string>")).otherwise(found).alias("hashtags")).persist()
        try:
            known = _between(self.before("posts", POST_SCHEMA, batch_id), "post_id", posts)
            known = known.groupBy("post_id").agg(F.min_by(F.struct("message_id", "hashtags"), "message_id").alias("old"))
            new = posts.join(known, "post_id", "left").where(
                F.col("old").isNull() | (F.col("message_id") < F.col("old.message_id"))).persist()
            write_batch(new.drop("old"), f"{self.root}/posts", batch_id)
            gone = F.array_except(F.coalesce("old.hashtags", F.array().cast("array<string>")), "hashtags")
            entries = F.concat(_entries("hashtags", True), _entries(gone, False))
            postings = new.select("post_id", "message_id", "minute", F.inline(entries)).select(
                "hashtag", "post_id", "message_id", "minute", "listed")
            write_batch(by_hashtag(postings), f"{self.root}/postings", batch_id, combine=by_hashtag)
            new.unpersist()
        finally:
            posts.unpersist()

    def _listed(self, postings: DataFrame) -> DataFrame:
        newest = postings.groupBy("hashtag", "post_id").agg(F.min_by(F.struct("minute", "listed"), "message_id").alias("p"))
        return newest.where("p.listed").select("hashtag", "post_id", "p.minute")

    def minutes(self) -> DataFrame:
        """Per hashtag and minute, the ids of its posts in ascending order."""
        listed = self._listed(read_batches(self.spark, f"{self.root}/postings", POSTING_SCHEMA))
        return listed.groupBy("hashtag", "minute").agg(F.array_sort(F.collect_list("post_id")).alias("post_ids"))

    def page(self, hashtag: str, n: int = 100, since_id: int | None = None, before_id: int | None = None) -> DataFrame:
        """The newest ``n`` posts of a hashtag with ids above ``since_id`` and below ``before_id``, newest first."""
        postings = read_batches(self.spark, f"{self.root}/postings", POSTING_SCHEMA)
        postings = postings.where(F.col("hashtag") == hashtag.removeprefix("#").lower())
        if since_id is not None:
            postings = postings.where(F.col("post_id") > since_id)
        if before_id is not None:
            postings = postings.where(F.col("post_id") < before_id)
        return self._listed(postings).orderBy(F.desc("post_id")).limit(n).select("post_id", "minute")
