"""Mixed-format time text to UTC timestamps.

ISO shapes go through Spark's string-to-timestamp cast; all-digit input is
``yyyyMMdd`` (8 digits) or epoch seconds / milliseconds (10+ digits); other
text is tried against an ordered list of shapes, each with its own Spark
datetime pattern.  Every parse is guarded by a regular expression so that no
row pays for a failing parse attempt.  No zone means UTC; offsets convert to
UTC.  Results outside ``min_year..max_year`` (UTC year) become null.  The
session time zone must be UTC.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import strip

MIN_YEAR = 1900

# ISO shapes: yyyy-MM-dd, optionally " HH:mm:ss" or "THH:mm:ss", optionally
# followed by Z or +hh:mm / -hh:mm.  Spark's string-to-timestamp cast parses
# exactly these without exceptions (impossible dates and times give null).
ISO_PATTERN = r"^\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}:\d{2}(Z|[+-]\d{2}:\d{2})?)?$"

# Other text shapes that parse, in order: (regex over the stripped text, Spark pattern).
TIME_FORMATS = (
    (r"^\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2}$", "MM/dd/yyyy HH:mm:ss"),
    (r"^[A-Z][a-z]{2} \d{1,2} \d{4} \d{1,2}:\d{2}(AM|PM)$", "MMM d yyyy h:mma"),
)

# Epoch values at or above this are milliseconds, below are seconds.
EPOCH_MILLIS_FROM = 10**12
# Largest epoch seconds accepted before conversion (end of year 9999).
_MAX_EPOCH_SECONDS = 253402300799


def default_max_year() -> int:
    """Current UTC year + 1."""
    return _dt.datetime.now(_dt.timezone.utc).year + 1


def parse_stripped_timestamp(s: Column, formats=TIME_FORMATS) -> Column:
    """Parse already-stripped time text to a UTC timestamp, without the year bound.

    ``s`` should be a plain column reference: it is referenced several times.
    """
    n = F.length(s)
    as_long = s.try_cast("long")
    epoch = (F.when(as_long >= F.lit(EPOCH_MILLIS_FROM),
                    F.when(as_long <= F.lit(_MAX_EPOCH_SECONDS * 1000 + 999), F.timestamp_millis(as_long)))
             .when(as_long <= F.lit(_MAX_EPOCH_SECONDS), F.timestamp_seconds(as_long)))
    digits = (F.when(n == 8, F.try_to_timestamp(s, F.lit("yyyyMMdd")))
              .when(n >= 10, epoch))

    parsed = F.lit(None).cast("timestamp")
    for regex, pattern in reversed(formats):
        parsed = F.when(s.rlike(regex), F.try_to_timestamp(s, F.lit(pattern))).otherwise(parsed)
    return (F.when(s.isNull() | (n == 0), F.lit(None).cast("timestamp"))
            .when(s.rlike(ISO_PATTERN), s.try_cast("timestamp"))
            .when(s.rlike(r"^[0-9]+$"), digits)
            .otherwise(parsed))


def bound_year(ts: Column, max_year: int | None = None, min_year: int = MIN_YEAR) -> Column:
    """Null unless the UTC year lies in ``min_year..max_year``."""
    if max_year is None:
        max_year = default_max_year()
    return F.when(F.year(ts).between(min_year, max_year), ts)


def parse_utc_timestamp(c: Column | str, max_year: int | None = None, formats=TIME_FORMATS) -> Column:
    """Parse mixed-format time text to a UTC ``timestamp``; bad input gives null.

    Convenience form for a single column; :func:`dqspark.feeds.standardize`
    stages the strip, parse and year bound as separate projections so each
    is computed once per row.
    """
    return bound_year(parse_stripped_timestamp(strip(F.col(c) if isinstance(c, str) else c), formats), max_year)
