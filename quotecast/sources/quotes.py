"""Hourly bar exports: positional reading, typing and the reject list.

An export file starts with a banner line and a header line, then one bar per
line, newest first.  Lines are read positionally with a fixed schema (never
inferred); the banner and header come through as rows whose time does not
parse and are set aside with the malformed lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quotecast.functions.timeparse import bar_time

MEASURES = ("open", "high", "low", "close", "volume_base", "volume_quote")

EXPORT_CSV_SCHEMA = T.StructType(
    [T.StructField("date_text", T.StringType()), T.StructField("symbol", T.StringType())]
    + [T.StructField(m, T.DoubleType()) for m in MEASURES]
)

STORED_LINE_SCHEMA = T.StructType([T.StructField("line_no", T.LongType()), *EXPORT_CSV_SCHEMA])

TYPED_BAR_COLUMNS = ("line_no", "symbol", "ts", *MEASURES)


def read_export_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read export CSV files positionally (no header option: banner and header become rows).

    Quoted fields may hold commas, doubled quotes and line breaks, so each
    file is read by one task.  An empty symbol is null.  ``line_no`` is a
    unique id that increases in file order, so the result has the same shape
    as a stored export table.
    """
    raw = (spark.read.schema(EXPORT_CSV_SCHEMA).option("mode", "PERMISSIVE")
           .option("multiLine", "true").option("lineSep", "\n").option("escape", '"').csv(path))
    return raw.select(F.monotonically_increasing_id().alias("line_no"), "date_text",
                      F.nullif("symbol", F.lit("")).alias("symbol"), *MEASURES)


def typed_bars(raw: DataFrame) -> DataFrame:
    """Export lines whose bar time parses, typed; everything else is left out.

    The symbol is kept exactly as stored; repeated lines stay.
    """
    return (raw.withColumn("ts", bar_time("date_text"))
            .where(F.col("ts").isNotNull())
            .select(*TYPED_BAR_COLUMNS))


def bar_rejects(raw: DataFrame) -> DataFrame:
    """The lines ``typed_bars`` leaves out, with a reason: header, banner or bad_time."""
    reason = (F.when(F.col("date_text") == "Date", "header")
              .when(F.col("symbol").isNull(), "banner")
              .otherwise("bad_time"))
    return (raw.where(bar_time("date_text").isNull())
            .select("line_no", "date_text", "symbol", reason.alias("reason")))
