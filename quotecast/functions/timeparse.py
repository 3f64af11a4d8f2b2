"""Parsing the time stamps found in exports, archives and messages.

Every parser is strict and total: input that does not have the documented
shape gives null instead of failing the job, so bad lines can be set aside.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Bar export stamp: calendar date, one space, hour 1-12 (leading zero optional),
# a hyphen and AM or PM in capitals, e.g. "2019-11-14 01-PM".  12-AM is midnight.
BAR_TIME_REGEX = r"^([0-9]{4}-[0-9]{2}-[0-9]{2}) (0?[1-9]|1[0-2])-(AM|PM)\z"

# Archive stamp: "yyyy-MM-dd HH:mm:ss" on the 24-hour clock.
POST_TIME_REGEX = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def bar_time(c) -> Column:
    """12-hour bar stamp -> timestamp (UTC), null unless the whole text matches."""
    c = _col(c)
    # Where the whole text matches, its parts have fixed places.
    day = F.try_to_timestamp(F.substring(c, 1, 10), F.lit("yyyy-MM-dd"))
    hour12 = F.substring_index(F.substring(c, 12, 5), "-", 1).try_cast("int")
    hour24 = (hour12 % 12) + F.when(c.endswith("PM"), 12).otherwise(0)
    ts = F.timestamp_seconds(F.unix_seconds(day) + hour24 * 3600)
    return F.when(c.rlike(BAR_TIME_REGEX), ts)


def post_time(c) -> Column:
    """24-hour "yyyy-MM-dd HH:mm:ss" -> timestamp (UTC), null unless exact."""
    c = _col(c)
    return F.when(c.rlike(POST_TIME_REGEX), F.try_to_timestamp(c, F.lit("yyyy-MM-dd HH:mm:ss")))


def epoch_seconds_to_minute(c) -> Column:
    """Epoch seconds (double) -> timestamp floored to the minute."""
    c = _col(c)
    return F.timestamp_seconds((F.floor(c / 60) * 60).cast("bigint"))


def epoch_seconds(c) -> Column:
    """Whole epoch seconds -> timestamp."""
    return F.timestamp_seconds(_col(c).cast("bigint"))


def epoch_millis_to_second(c) -> Column:
    """Epoch milliseconds (bigint) -> timestamp floored to the second."""
    c = _col(c)
    return F.timestamp_seconds(F.floor(c / 1000).cast("bigint"))


def epoch_millis(c) -> Column:
    """Epoch milliseconds (bigint) -> timestamp with millisecond precision."""
    return F.timestamp_millis(_col(c))
