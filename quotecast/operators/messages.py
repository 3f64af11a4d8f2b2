"""Bar-pair messages and quote-service responses.

A bar-pair message is 14 space-separated tokens: time, high, low, open, base
volume, quote volume and close of an earlier minute, then the same seven of
the minute after it.  Quote responses are JSON bodies holding a list of
minute bars; each usable response becomes one message.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quotecast.functions.numeric import strict_double, vwap
from quotecast.functions.timeparse import epoch_seconds_to_minute

HALF_FIELDS = ("time", "high", "low", "open", "volumefrom", "volumeto", "close")

# The token positions a typed minute bar takes from a message (zero-based).
# Prices come from the later minute; volumes from the earlier one, as the
# live forecast has always read them.
PREVIOUS_VOLUME_POSITIONS = {"ts": 7, "open": 10, "high": 8, "low": 9, "close": 13,
                             "volume_base": 4, "volume_quote": 5}
# The same bar read entirely from the later minute.
CURRENT_POSITIONS = {"ts": 7, "open": 10, "high": 8, "low": 9, "close": 13,
                     "volume_base": 11, "volume_quote": 12}

MINUTE_BAR_COLUMNS = ("message_id", "symbol", "ts", "open", "high", "low", "close",
                      "volume_base", "volume_quote", "vwap")

# Seconds beyond which a time stamp cannot be stored as microseconds in 64 bits.
_MAX_EPOCH_SECONDS = 2**63 / 1e6 - 60


def _token(tokens: Column, i: int) -> Column:
    return strict_double(F.get(tokens, i))


def minute_time(tokens: Column, i: int) -> Column:
    t = _token(tokens, i)
    return F.when(F.abs(t) < _MAX_EPOCH_SECONDS, epoch_seconds_to_minute(t))


def decode_minute_messages(messages: DataFrame, volume_from: str = "previous",
                           keep: tuple[str, ...] = ()) -> DataFrame:
    """One typed minute bar per record; unreadable tokens give nulls, never failures.

    ``volume_from="previous"`` takes the volumes of the earlier minute (tokens
    4 and 5), ``"current"`` those of the later minute (tokens 11 and 12).
    ``keep`` names raw columns to carry along.
    """
    pos = PREVIOUS_VOLUME_POSITIONS if volume_from == "previous" else CURRENT_POSITIONS
    tokens = F.split(F.col("payload"), " ")
    decoded = messages.select(
        "message_id",
        F.col("msg_key").alias("symbol"),
        tokens.alias("_t"),
        *keep,
    ).select(
        "message_id", "symbol", *keep,
        minute_time(F.col("_t"), pos["ts"]).alias("ts"),
        *[_token(F.col("_t"), pos[c]).alias(c) for c in ("open", "high", "low", "close", "volume_base", "volume_quote")],
    )
    return decoded.withColumn("vwap", vwap("volume_base", "volume_quote")).select(*MINUTE_BAR_COLUMNS, *keep)


def later_minute_bars(messages: DataFrame) -> DataFrame:
    """The later minute of each keyed message, complete, one record per (symbol, minute).

    The record with the smallest message_id wins, so resent copies are ignored.
    """
    pos = CURRENT_POSITIONS
    tokens = F.split(F.col("payload"), " ")
    bars = messages.where(F.col("msg_key").isNotNull()).select(
        "message_id", F.col("msg_key").alias("symbol"), tokens.alias("_t")
    ).select(
        "message_id", "symbol",
        minute_time(F.col("_t"), pos["ts"]).alias("ts"),
        *[_token(F.col("_t"), pos[c]).alias(c) for c in ("open", "high", "low", "close", "volume_base", "volume_quote")],
    ).na.drop(subset=["ts", "open", "high", "low", "close", "volume_base", "volume_quote"])
    return bars


def minute_to_hourly(messages: DataFrame) -> DataFrame:
    """Roll minute bars up to hourly bars per symbol.

    Shuffled once, by (symbol, hour): the per-minute de-duplication and the
    hourly roll-up both run inside that partitioning.
    """
    bars = later_minute_bars(messages).withColumn("hour", F.date_trunc("hour", "ts"))
    clustered = bars.repartition("symbol", "hour")
    first = (clustered.groupBy("symbol", "hour", "ts")
             .agg(F.min_by(F.struct("open", "high", "low", "close", "volume_base", "volume_quote"),
                           F.col("message_id")).alias("b"))
             .select("symbol", "hour", "ts", "b.*"))
    return first.groupBy("symbol", "hour").agg(
        F.min_by("open", "ts").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", "ts").alias("close"),
        F.sum("volume_base").alias("volume_base"),
        F.sum("volume_quote").alias("volume_quote"),
        F.count(F.lit(1)).alias("n_minutes"),
    )


_TEXT = T.StringType()
# Every field is read as text and converted on its own, so that one odd value spoils nothing else.
QUOTE_BODY = T.StructType([
    T.StructField("Response", _TEXT),
    T.StructField("Data", T.StructType([
        T.StructField("TimeFrom", _TEXT),
        T.StructField("TimeTo", _TEXT),
        T.StructField("Data", T.ArrayType(T.StructType([T.StructField(f, _TEXT) for f in HALF_FIELDS]))),
    ])),
    T.StructField("_corrupt", _TEXT),
])


def parsed_quotes(responses: DataFrame) -> DataFrame:
    """Responses whose body parses as JSON with Response 'Success', with the body parsed."""
    parsed = responses.withColumn("_j", F.from_json("body", QUOTE_BODY, {"columnNameOfCorruptRecord": "_corrupt"}))
    return parsed.where(F.col("body").isNotNull() & F.col("_j._corrupt").isNull()
                        & (F.col("_j.Response") == "Success"))


def _whole_seconds(c: Column) -> Column:
    number = strict_double(c)
    return F.when(F.abs(number) < _MAX_EPOCH_SECONDS, number.cast("bigint"))


def flatten_quotes(responses: DataFrame) -> DataFrame:
    """One typed row per minute bar returned in a successful response."""
    ok = parsed_quotes(responses)
    exploded = ok.select("response_id", "fsym",
                         F.col("_j.Data.TimeFrom").alias("tf"), F.col("_j.Data.TimeTo").alias("tt"),
                         F.posexplode("_j.Data.Data").alias("pos", "bar"))
    names = {"open": "open", "high": "high", "low": "low", "close": "close",
             "volumefrom": "volume_from", "volumeto": "volume_to"}
    return exploded.select(
        "response_id", "fsym", F.col("pos").cast("int").alias("pos"),
        F.timestamp_seconds(_whole_seconds(F.col("tf"))).alias("time_from"),
        F.timestamp_seconds(_whole_seconds(F.col("tt"))).alias("time_to"),
        F.timestamp_seconds(_whole_seconds(F.col("bar.time"))).alias("ts"),
        *[strict_double(F.col(f"bar.{field}")).alias(name) for field, name in names.items()])


def _half(bar: Column) -> list[Column]:
    """The seven tokens of a returned bar, null where the field is no number."""
    return [(_whole_seconds(bar[f]) if f == "time" else strict_double(bar[f])).cast("string") for f in HALF_FIELDS]


def poller_messages(responses: DataFrame) -> DataFrame:
    """One 14-token bar-pair message per usable response, keyed by fsym + tsym.

    Elements 0 and 1 of the returned list are taken by position and must both
    carry all seven numeric fields; anything else gives no message.
    """
    # Spark parses the body again for each mention of it in a condition, so both bars are read through one.
    halves = F.transform(F.slice("_j.Data.Data", 1, 2), lambda bar: F.array(*_half(bar)))
    ok = parsed_quotes(responses).withColumn("_tokens", F.flatten(halves))
    return ok.where(F.size(F.array_compact("_tokens")) == 2 * len(HALF_FIELDS)).select(
        "response_id",
        F.concat(F.col("fsym"), F.col("tsym")).alias("symbol"),
        "fetched_at",
        F.array_join("_tokens", " ").alias("payload"),
    )
