"""The post archive: two-column headerless text lines (creation time, text).

The text of a downloaded post is stored as a printed bytes literal.  The
writer doubles quote characters inside fields and the reader undoes that.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quotecast.functions.timeparse import post_time

ARCHIVE_CSV_SCHEMA = T.StructType([
    T.StructField("date_text", T.StringType()),
    T.StructField("tweet", T.StringType()),
])

_CSV_OPTIONS = {"quote": '"', "escape": '"', "header": "false"}


def read_archive_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read archive CSV lines with the fixed two-column schema."""
    return spark.read.schema(ARCHIVE_CSV_SCHEMA).options(**_CSV_OPTIONS).csv(path)


def write_archive_csv(rows: DataFrame, path: str) -> None:
    """Append (date_text, tweet) rows to the archive folder as CSV text lines."""
    (rows.select("date_text", "tweet").write.mode("append")
     .options(**_CSV_OPTIONS).option("quoteAll", "false").csv(path))


def archive_posts(raw: DataFrame) -> DataFrame:
    """Lines with a text and an exact creation time; repeats are kept."""
    return (raw.withColumn("ts", post_time("date_text"))
            .where(F.col("ts").isNotNull() & F.col("tweet").isNotNull())
            .select("line_no", "ts", "tweet"))
