"""Decimal text to double: junk, blank and NaN give null; infinities stay."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import strip

# Optional sign, digits with optional fraction (or a fraction alone), optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
INFINITY_PATTERN = r"(?i)^[+-]?(inf|infinity)$"


def coerce_numeric(c: Column | str) -> Column:
    s = strip(F.col(c) if isinstance(c, str) else c)
    inf = F.when(s.startswith("-"), F.lit(float("-inf"))).otherwise(F.lit(float("inf")))
    return (F.when(s.rlike(NUMBER_PATTERN), s.try_cast("double"))
            .when(s.rlike(INFINITY_PATTERN), inf))
