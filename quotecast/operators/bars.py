"""Per-bar columns and per-symbol checks over typed hourly bars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotecast.functions.numeric import vwap
from quotecast.sources.quotes import MEASURES


def with_vwap(bars: DataFrame) -> DataFrame:
    """Add ``vwap``: quote volume over base volume, with the zero-volume rule."""
    return bars.withColumn("vwap", vwap("volume_base", "volume_quote"))


def with_direction(bars: DataFrame) -> DataFrame:
    """Bars with open and close, plus ``delta = close - open`` and ``label`` (1 = up)."""
    delta = F.col("close") - F.col("open")
    return (bars.where(F.col("open").isNotNull() & F.col("close").isNotNull())
            .withColumn("delta", delta)
            .withColumn("label", F.when(delta > 0, 1).otherwise(0)))


def gaps_and_ties(bars: DataFrame, keys=("symbol",)) -> DataFrame:
    """Per key: time span, line and hour counts, missing, tied and conflicting hours.

    Counted in two steps: first per (key, hour), which spreads even a dominant
    symbol over its hours, then per key over the small per-hour table.
    """
    keys = list(keys)
    per_hour = (bars.where(F.col("symbol").isNotNull())
                .groupBy(*keys, "ts")
                .agg(F.count(F.lit(1)).alias("n"),
                     F.count_distinct(F.struct(*MEASURES)).alias("versions")))
    agg = per_hour.groupBy(*keys).agg(
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.sum("n").alias("n_lines"),
        F.count(F.lit(1)).alias("n_hours"),
        F.count_if(F.col("n") > 1).alias("tied_hours"),
        F.count_if(F.col("versions") > 1).alias("conflicting_hours"),
    )
    span_hours = F.floor((F.unix_seconds("last_ts") - F.unix_seconds("first_ts")) / 3600) + 1
    return agg.select(
        *keys, "first_ts", "last_ts",
        F.col("n_lines").cast("bigint").alias("n_lines"),
        F.col("n_hours").cast("bigint").alias("n_hours"),
        (span_hours - F.col("n_hours")).cast("bigint").alias("missing_hours"),
        F.col("tied_hours").cast("bigint").alias("tied_hours"),
        F.col("conflicting_hours").cast("bigint").alias("conflicting_hours"),
    )


def monthly_close_quantiles(bars: DataFrame, probabilities=(0.25, 0.5, 0.75),
                            accuracy: int = 10_000, keys=("symbol",)) -> DataFrame:
    """Approximate close quantiles per key and calendar month.

    ``percentile_approx`` keeps a mergeable sketch per group, so the partial
    aggregation happens map-side; its rank error is at most n / accuracy.
    """
    keys = list(keys)
    month = F.date_trunc("month", "ts").alias("month")
    q = F.percentile_approx("close", list(probabilities), accuracy)
    grouped = (bars.where(F.col("symbol").isNotNull() & F.col("close").isNotNull())
               .groupBy(*keys, month)
               .agg(F.count("close").alias("n_closes"), q.alias("_q")))
    names = [f"q{int(round(p * 100))}" for p in probabilities]
    return grouped.select(*keys, "month", "n_closes", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def hash_split(df: DataFrame, key: str, seed: int = 7, threshold: str = "c0000000",
               name: str = "split") -> DataFrame:
    """'train' when md5('<seed>:<key>') sorts below ``threshold``, else 'validation'.

    Depends only on the row's key, so neither order nor partitioning changes it.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")))
    return df.withColumn(name, F.when(digest < F.lit(threshold), "train").otherwise("validation"))
