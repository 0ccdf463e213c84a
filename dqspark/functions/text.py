"""Text helpers: Unicode-aware stripping, missing-text predicates, read rule."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Cells equal to one of these tokens (case-sensitive, unstripped) are read as
# null, like the default missing-value tokens of common CSV readers.
NA_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
)

# Words that, after stripping and lowercasing, make a text value "missing".
MISSING_WORDS = ("", "nan", "none", "null")

# Unicode white space removed by :func:`strip`: the characters for which
# Python's str.isspace() is true (ASCII controls, NEL, NBSP, the U+2000 block,
# line and paragraph separators, narrow NBSP, medium math space, ideographic).
WHITESPACE = ("\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
              "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
              "\u2028\u2029\u202f\u205f\u3000")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space (tabs, newlines, NBSP...).

    Trimming a set of characters looks at every character of a text.  Most texts start and end with a visible ASCII character, so
    these are returned as they are.
    """
    c = _col(c)
    visible = lambda end: (end >= "!") & (end < "\x7f")
    return F.when(visible(c) & visible(F.right(c, F.lit(1))), c).otherwise(F.btrim(c, F.lit(WHITESPACE)))


def strip_lower(c: Column | str) -> Column:
    return F.lower(strip(c))


def is_missing_text(c: Column | str) -> Column:
    """True for null, blank, or nan/none/null in any case; never null."""
    return F.coalesce(strip_lower(c).isin(*MISSING_WORDS), F.lit(True))


def has_text(c: Column | str) -> Column:
    return ~is_missing_text(c)


def read_rule(c: Column | str) -> Column:
    """Turn cells that equal a missing-value token into null."""
    c = _col(c)
    return F.when(~c.isin(*NA_TOKENS), c)


def apply_read_rule(df: DataFrame, columns: list[str]) -> DataFrame:
    """Apply :func:`read_rule` to the given columns that exist in ``df``."""
    present = [c for c in columns if c in df.columns]
    return df.withColumns({c: read_rule(c) for c in present}) if present else df
