"""Hourly bar jobs: ingestion, history charts, bar checks and price features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotecast.operators import bars as bar_ops
from quotecast.operators import features, profiles
from quotecast.session import use_utc, written
from quotecast.sources.quotes import bar_rejects, read_export_csv, typed_bars
from quotecast.tables import read_table

SPLIT_SEED = 7


def raw_quotes(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, folder, "hourly_quotes")


def hourly_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Typed bars: every export line whose 12-hour bar time parses."""
    return typed_bars(raw_quotes(spark, folder))


def bar_line_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Export lines that ingestion sets aside, with a reason."""
    return bar_rejects(raw_quotes(spark, folder))


def ingest_hourly_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Write the typed bar table and the table of rejected lines; return the bars."""
    written(spark, bar_line_rejects(spark, folder), folder, "bar_line_rejects")
    return written(spark, hourly_bars(spark, folder), folder, "hourly_bars")


def import_export_files(spark: SparkSession, path: str) -> DataFrame:
    """Write the typed bars and the rejected records of a folder of export files; return the bars."""
    use_utc(spark)
    raw = read_export_csv(spark, path)
    written(spark, bar_rejects(raw), path, "bar_line_rejects")
    return written(spark, typed_bars(raw).drop("line_no"), path, "hourly_bars")


def _profile(grain: str, measure: str):
    def job(spark: SparkSession, folder: str) -> DataFrame:
        return profiles.calendar_mean(hourly_bars(spark, folder), grain, measure)
    job.__doc__ = f"Mean {measure} per symbol and {grain}, sorted by symbol then {grain}."
    return job


hourly_close_profile = _profile("hour", "close")
hourly_volume_profile = _profile("hour", "volume_base")
daily_close_profile = _profile("date", "close")
daily_volume_profile = _profile("date", "volume_base")
monthly_close_profile = _profile("month", "close")
monthly_volume_profile = _profile("month", "volume_base")
dayofyear_close_profile = _profile("dayofyear", "close")
dayofyear_volume_profile = _profile("dayofyear", "volume_base")


def close_series(spark: SparkSession, folder: str) -> DataFrame:
    """Every close of each symbol with its chart position."""
    return profiles.series(hourly_bars(spark, folder), "close")


def volume_series(spark: SparkSession, folder: str) -> DataFrame:
    """Every base volume of each symbol with its chart position."""
    return profiles.series(hourly_bars(spark, folder), "volume_base")


def historical_chart_series(spark: SparkSession, folder: str) -> DataFrame:
    """Write all ten history charts per symbol as packed label/value arrays."""
    return written(spark, profiles.chart_series(hourly_bars(spark, folder)), folder, "charts")


def bar_vwap(spark: SparkSession, folder: str) -> DataFrame:
    """Each typed bar's volume-weighted price."""
    return bar_ops.with_vwap(hourly_bars(spark, folder)).select("line_no", "vwap")


def bar_direction_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Each bar's close - open and its up/not-up label."""
    return (bar_ops.with_direction(hourly_bars(spark, folder))
            .select("line_no", "symbol", "ts", "delta", "label"))


def bar_gaps_and_ties(spark: SparkSession, folder: str) -> DataFrame:
    """Missing, tied and conflicting hours per symbol."""
    return bar_ops.gaps_and_ties(hourly_bars(spark, folder))


def approx_monthly_close_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate close quartiles per symbol and month."""
    return bar_ops.monthly_close_quantiles(hourly_bars(spark, folder))


def price_feature_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The 15-input lagged price rows with the next close."""
    return features.price_feature_rows(hourly_bars(spark, folder))


def price_training_split(spark: SparkSession, folder: str) -> DataFrame:
    """Training or validation for each price feature row, by seeded hash."""
    rows = price_feature_rows(spark, folder).select("line_no")
    return bar_ops.hash_split(rows, "line_no", seed=SPLIT_SEED)
