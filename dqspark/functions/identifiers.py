"""Customer id extraction and email shape checks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import strip, strip_lower

# Canonical customer id: "c" followed by five digits.
CUSTOMER_ID_PATTERN = r"c[0-9]{5}"
# Email shape: one "@", no white space, a dot with non-empty pieces after "@".
EMAIL_PATTERN = r"(?U)^[^@\s]+@[^@\s]+\.[^@\s]+$"


def extract_customer_id(c: Column | str) -> Column:
    """First ``c`` + five ASCII digits anywhere in the stripped, lowercased text.

    ``unknown_c01234`` and ``ref:c01234/x`` give ``c01234``; ``c012345`` is
    truncated to ``c01234``; anything without such a substring gives null.
    """
    return F.regexp_substr(strip_lower(c), F.lit(CUSTOMER_ID_PATTERN))


def is_canonical_customer_id(c: Column | str) -> Column:
    """Stripped value is exactly ``c`` + five digits, case ignored (null for null)."""
    return strip(c).rlike("(?i)^" + CUSTOMER_ID_PATTERN + "$")


def is_valid_email(c: Column | str) -> Column:
    """True when the stripped email has a valid shape; never null."""
    return F.coalesce(strip(c).rlike(EMAIL_PATTERN), F.lit(False))
