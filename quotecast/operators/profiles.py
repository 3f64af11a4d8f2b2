"""Calendar profiles and raw series of hourly bars: the history charts.

``calendar_mean`` pools bars by a calendar key (hour of day, day, month of
year, day of year) and averages one measure.  Hour, month and day of year pool
all years together; ``date`` is a timeline.  Averages ignore nulls; groups
with bars but only null values give null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotecast.operators.ordered import with_sequence

GRAINS = {
    "hour": ("hour", lambda ts: F.hour(ts)),
    "date": ("day", lambda ts: F.date_trunc("day", ts)),
    "month": ("month", lambda ts: F.month(ts)),
    "dayofyear": ("day_of_year", lambda ts: F.dayofyear(ts)),
}

MEASURE_ALIASES = {"close": "avg_close", "volume_base": "avg_volume_base"}


def calendar_mean(bars: DataFrame, grain: str, measure: str, keys: Sequence[str] = ("symbol",),
                  ordered: bool = True) -> DataFrame:
    """Mean ``measure`` per key and calendar ``grain``, sorted by key then grain."""
    name, fn = GRAINS[grain]
    keys = list(keys)
    out = (bars.where(F.col("symbol").isNotNull()) if "symbol" in keys else bars)
    out = (out.groupBy(*keys, fn(F.col("ts")).alias(name))
           .agg(F.avg(measure).alias(MEASURE_ALIASES.get(measure, f"avg_{measure}"))))
    return out.orderBy(*keys, name) if ordered else out


def series(bars: DataFrame, measure: str, keys: Sequence[str] = ("symbol",)) -> DataFrame:
    """Every bar's ``measure`` with ``seq`` = 1, 2, 3 ... per key in (ts, line_no) order.

    Numbered per (symbol, day) chunk with per-chunk offsets, so a symbol that
    holds most bars is still spread over many tasks.
    """
    keys = list(keys)
    base = bars.where(F.col("symbol").isNotNull()).select("line_no", *keys, "ts", measure)
    numbered = with_sequence(base, keys, ["ts", "line_no"], F.date_trunc("day", "ts"))
    return numbered.select("line_no", *keys, "ts", measure, "seq")


# Charts of calendar means: name prefix, and the ordered key and label of an hour's start.
CHART_GRAINS = (
    ("hourly", lambda ts: F.hour(ts), lambda ts: F.hour(ts).cast("string")),
    ("daily", lambda ts: F.unix_date(F.to_date(ts)), lambda ts: F.date_format(ts, "yyyy-MM-dd")),
    ("monthly", lambda ts: F.month(ts), lambda ts: F.month(ts).cast("string")),
    ("dayofyear", lambda ts: F.dayofyear(ts), lambda ts: F.dayofyear(ts).cast("string")),
)


def _packed(points: DataFrame, *order: str) -> DataFrame:
    """One row per (symbol, series): labels and values packed in ``order``."""
    entries = F.sort_array(F.collect_list(F.struct(*order, "label", "value")))
    return (points.groupBy("symbol", "series").agg(entries.alias("_e"))
            .select("symbol", "series", F.col("_e.label").alias("labels"), F.col("_e.value").alias("values")))


def _by_measure(prefix: Column | None, close: Column, volume: Column) -> Column:
    """Two points of a chart pair, one per measure."""
    def named(measure: str) -> Column:
        return F.lit(f"{measure}_series") if prefix is None else F.concat(prefix, F.lit(f"_{measure}"))

    return F.array(F.struct(named("close").alias("series"), close.alias("value")),
                   F.struct(named("volume").alias("series"), volume.alias("value")))


def chart_series(bars: DataFrame) -> DataFrame:
    """Every history chart of every symbol as packed label and value arrays.

    The two raw series (close, base volume) are one pass over the bars.  The
    eight calendar profiles are another: sums and counts per symbol and hour,
    from which all of them are added up.  A chart is one row, so it holds a
    symbol's whole history.
    """
    bars = bars.where(F.col("symbol").isNotNull())
    raw = bars.select("symbol", "ts", "line_no", F.date_format("ts", "yyyy-MM-dd HH:mm:ss").alias("label"),
                      F.explode(_by_measure(None, F.col("close"), F.col("volume_base"))).alias("p"))
    raw = raw.select("symbol", "ts", "line_no", "label", "p.*")
    hours = bars.groupBy("symbol", F.date_trunc("hour", "ts").alias("ts")).agg(
        *[f(m).alias(f"{n}_{m}") for m in ("close", "volume_base") for n, f in (("sum", F.sum), ("n", F.count))])
    keys = F.array(*[F.struct(F.lit(name).alias("grain"), key(F.col("ts")).cast("int").alias("key"), label(F.col("ts")).alias("label"))
                     for name, key, label in CHART_GRAINS])
    spread = hours.withColumn("k", F.explode(keys)).groupBy("symbol", "k.grain", "k.key", "k.label")
    means = spread.agg(*[(F.try_divide(F.sum(f"sum_{m}"), F.sum(f"n_{m}"))).alias(m) for m in ("close", "volume_base")])
    points = means.select("symbol", "key", "label", F.explode(_by_measure(
        F.col("grain"), F.col("close"), F.col("volume_base"))).alias("p")).select("symbol", "key", "label", "p.*")
    return _packed(raw, "ts", "line_no").unionByName(_packed(points, "key"))
