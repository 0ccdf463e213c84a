"""Fuzzy mapping of customer statuses to the nearest canonical label.

The score is the Ratcliff-Obershelp ratio 2M / (len(a) + len(b)), M being
the characters of the recursively found longest common blocks, as computed by
the standard library's ``difflib``.  Scoring runs in an Arrow-batched pandas
UDF; each batch scores only its distinct values.  The UDF bodies import only
the standard library, so executors need nothing but pandas and pyarrow.
"""

from __future__ import annotations

from difflib import SequenceMatcher

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .categories import CUSTOMER_STATUS_LABELS
from .text import strip_lower

DEFAULT_THRESHOLD = 0.80


def similarity(a: str, b: str) -> float:
    return SequenceMatcher(None, a, b).ratio()


def _score_schema(labels) -> T.StructType:
    return T.StructType([T.StructField(f"score_{lab}", T.DoubleType()) for lab in labels])


def status_scores(c: Column | str, labels=CUSTOMER_STATUS_LABELS) -> Column:
    """Struct of ``score_<label>`` for the stripped, lowercased value (nulls for null)."""
    labels = tuple(labels)

    @F.pandas_udf(_score_schema(labels))
    def _scores(values: pd.Series) -> pd.DataFrame:
        from difflib import SequenceMatcher as _Matcher
        uniq = values.dropna().unique()
        table = {v: [_Matcher(None, v, lab).ratio() for lab in labels] for v in uniq}
        rows = [table.get(v) if isinstance(v, str) else [None] * len(labels) for v in values]
        return pd.DataFrame(rows, columns=[f"score_{lab}" for lab in labels], dtype="float64")

    return _scores(strip_lower(c))


def fuzzy_status(c: Column | str, labels=CUSTOMER_STATUS_LABELS,
                 threshold: float = DEFAULT_THRESHOLD) -> Column:
    """The best-scoring label (earlier label on ties) if its score >= threshold.

    Exact labels resolve natively; other non-empty values are scored.
    """
    labels = tuple(labels)

    @F.pandas_udf(T.StringType())
    def _best(values: pd.Series) -> pd.Series:
        from difflib import SequenceMatcher as _Matcher
        cache: dict[str, str | None] = {}
        out = []
        for v in values:
            if not isinstance(v, str) or v == "":
                out.append(None)
                continue
            if v not in cache:
                best, best_score = None, 0.0
                for lab in labels:
                    sc = _Matcher(None, v, lab).ratio()
                    if sc > best_score:
                        best, best_score = lab, sc
                cache[v] = best if best_score >= threshold else None
            out.append(cache[v])
        return pd.Series(out, dtype="object")

    v = strip_lower(c)
    return F.when(v.isin(*labels), v).when(v.isNotNull() & (v != ""), _best(v))
