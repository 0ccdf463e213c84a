"""Per-day de-duplication: best row per key, full-row duplicates, audits.

The best row of a group is chosen by a lexicographic ranking (every level
sorted descending, nulls last) with file order as the final tie-break: the
greatest ``(file_name, line_no)`` wins.  ``row_number() == 1`` over a window
lets Spark plan a partial group limit before the shuffle, so a hot key (for
example the null-id group of a day) ships at most one candidate per map task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..feeds import DAY, FILE_NAME, LINE_NO, FeedSpec

_RANK = "_rank_{}"
_GROUP = "_group_hash"


def _ordering(df: DataFrame, spec: FeedSpec) -> tuple[DataFrame, list[Column]]:
    levels = spec.ranking(df)
    names = [_RANK.format(i) for i in range(len(levels))]
    df = df.withColumns(dict(zip(names, levels)))
    order = [F.col(n).desc_nulls_last() for n in names]
    order += [F.col(FILE_NAME).desc_nulls_last(), F.col(LINE_NO).desc_nulls_last()]
    return df, order


def rank_within_key(df: DataFrame, spec: FeedSpec, column: str = "_row_rank") -> DataFrame:
    """Add the 1-based rank of each row within its ``(ingest_date, key)`` group."""
    ranked, order = _ordering(df, spec)
    # Sorts compare whole rows wherever the first column is equal, as days mostly are; hashes of groups hardly ever are.
    ranked = ranked.withColumn(_GROUP, F.xxhash64(DAY, spec.key))
    w = Window.partitionBy(_GROUP, DAY, spec.key).orderBy(*order)
    names = [c for c in ranked.columns if c.startswith("_rank_")]
    return ranked.withColumn(column, F.row_number().over(w)).drop(*names, _GROUP)


def best_row(df: DataFrame, spec: FeedSpec) -> DataFrame:
    """Keep the single best row per ``(ingest_date, key)``; null keys form one group."""
    return rank_within_key(df, spec).where(F.col("_row_rank") == 1).drop("_row_rank")


def best_row_keep_missing(df: DataFrame, spec: FeedSpec) -> DataFrame:
    """As :func:`best_row`, but rows whose stripped key is null or empty are all kept."""
    missing = F.col(spec.key).isNull() | (F.col(spec.key) == "")
    return best_row(df.where(~missing), spec).unionByName(df.where(missing))


def distinct_rows(df: DataFrame, spec: FeedSpec) -> DataFrame:
    """Drop rows identical in all standardized value columns (file position excluded)."""
    return df.dropDuplicates(spec.value_columns(df))


def dedupe_audit(df: DataFrame, spec: FeedSpec) -> DataFrame:
    """Per ``(ingest_date, key)`` group: rows, distinct lines and the winning line."""
    # The greatest struct is the best row: nulls are least, as in the ranking's order.
    best = F.max(F.struct(*[level.alias(_RANK.format(i)) for i, level in enumerate(spec.ranking(df))], FILE_NAME, LINE_NO))
    return (df.groupBy(DAY, spec.key)
            .agg(F.count(F.lit(1)).alias("group_rows"),
                 F.count_distinct(FILE_NAME, LINE_NO).alias("distinct_lines"),
                 best.alias("_w"))
            .select(DAY, spec.key, "group_rows", "distinct_lines",
                    F.col("_w.file_name").alias("winner_file_name"),
                    F.col("_w.line_no").alias("winner_line_no")))
