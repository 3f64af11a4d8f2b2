"""Strict number parsing and the volume-weighted price rule."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits, optional fraction, optional exponent.
NUMBER_REGEX = r"^[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?\z"


def strict_double(c) -> Column:
    """Text -> double when it is a plain decimal number, else null (never fails, never infinite)."""
    c = F.col(c) if isinstance(c, str) else c
    number = F.when(c.rlike(NUMBER_REGEX), c.try_cast("double"))
    return F.when(F.abs(number) < float("inf"), number)


def vwap(volume_base, volume_quote) -> Column:
    """Quote volume over base volume.

    0 when both volumes are 0; null when either is null, when the base volume is
    negative, or when it is 0 while the quote volume is not (a division that
    would otherwise be huge or infinite).
    """
    vb = F.col(volume_base) if isinstance(volume_base, str) else volume_base
    vq = F.col(volume_quote) if isinstance(volume_quote, str) else volume_quote
    return (F.when(vb.isNull() | vq.isNull(), F.lit(None).cast("double"))
            .when(vb > 0, vq / vb)
            .when((vb == 0) & (vq == 0), F.lit(0.0))
            .otherwise(F.lit(None).cast("double")))
