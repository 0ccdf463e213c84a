"""Sampling of documents so that token shares meet targets for source, language and topic.

The tokens of each combination of the three are a cell.  Iterative proportional fitting scales the
cells to each dimension's target shares in turn until all hold.  A cell's
scale then gives the probability with which its documents stay.  All steps are
DataFrame functions; only the cells, one row per combination, are ever in one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

DIMENSIONS = ("source", "lang", "topic")
#: Cells beyond this number are joined by a shuffle instead of a broadcast.
MOST_BROADCAST = 100_000


def text_form(text: Column) -> Column:
    """A text's outward form, which serves as its topic where none is given."""
    return (F.when(text.isNull() | (text == ""), "empty")
            .when(text.contains(" | "), "table").when(text.contains("!! "), "shouted")
            .when(text.rlike("(?i)licensed? under"), "licensed").otherwise("prose"))


def token_count(text: Column) -> Column:
    """Tokens of a text, taken as words between spaces; at least one."""
    text = F.coalesce(text, F.lit(""))
    return (F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit(""))) + 1).cast("double")


def rake(cells: DataFrame, targets: dict[str, dict[str, float]], evenness: float,
         tolerance: float = 1e-4, most_rounds: int = 60) -> DataFrame:
    """``cells`` with ``weight``: their tokens scaled until each dimension's totals meet its targets.

    A value's target is its entry in ``targets`` or else its own token total to the power ``evenness``; they are
    scaled to a sum of 1.  Targets that can't all be met end after ``most_rounds``.
    """
    cells = cells.repartition(1)
    for name in DIMENSIONS:
        total = F.sum("tokens").over(Window.partitionBy(name))
        known = [F.when(F.col(name) == value, F.lit(float(share))) for value, share in targets.get(name, {}).items()]
        cells = cells.withColumn(f"wish_{name}", F.coalesce(*known, F.pow(total / F.col("all_tokens"), F.lit(evenness))))
        once = F.row_number().over(Window.partitionBy(name).orderBy(*DIMENSIONS)) == 1
        cells = cells.withColumn("once", F.when(once, F.col(f"wish_{name}")).otherwise(0.0))
        cells = cells.withColumn(f"wish_{name}", F.col(f"wish_{name}") / F.sum("once").over(Window.partitionBy()))
    cells = cells.withColumn("weight", F.col("tokens") / F.col("all_tokens")).drop("once").checkpoint()
    share = lambda name: F.sum("weight").over(Window.partitionBy(name))
    for _ in range(0, most_rounds, 5):
        for name in DIMENSIONS * 5:
            cells = cells.withColumn("weight", F.col("weight") * F.col(f"wish_{name}") / share(name))
        cells = cells.checkpoint()
        off = reduce(F.greatest, [F.abs(share(name) / F.col(f"wish_{name}") - 1) for name in DIMENSIONS])
        worst = cells.select(off.alias("off")).agg(F.max("off")).first()[0]
        if worst is None or worst <= tolerance:
            break
    return cells


def keep_probabilities(cells: DataFrame, keep: float) -> DataFrame:
    """``cells`` with ``probability``: in proportion to weight per token, at most 1, so that ``keep`` of all tokens stay.

    In order of falling weight per token, cells are kept whole until the rest can be scaled to what is left.
    """
    rate = F.col("weight") / F.col("tokens")
    order = Window.partitionBy().orderBy(rate.desc(), *DIMENSIONS)
    whole = F.coalesce(F.sum("tokens").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    rest = F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    scaled = cells.withColumn("rate", rate).withColumn("scale", (keep * F.col("all_tokens") - whole) / rest)
    fits = F.min(F.when(F.col("scale") * F.col("rate") <= 1 + 1e-12, F.struct((-F.col("rate")).alias("rank"), "scale"))).over(Window.partitionBy())
    return scaled.withColumn("probability", F.least(F.coalesce(fits["scale"] * F.col("rate"), F.lit(1.0)), F.lit(1.0)))


def _with_probability(docs: DataFrame, topic: Column | None = None, id_col: str = "doc_id", text_col: str = "text",
                      source_col: str = "source", lang_col: str = "lang", targets: dict[str, dict[str, float]] | None = None,
                      evenness: float = 0.8, keep: float = 0.8, seed: int = 29) -> DataFrame:
    """Each row of ``docs`` as a struct ``row``, with its cell, tokens, probability and whether it is kept."""
    text = F.col(text_col)
    known = docs.select(
        F.struct("*").alias("row"), F.col(id_col).alias("doc_id"),
        *(F.coalesce(F.col(c).cast("string"), F.lit("(none)")).alias(name) for c, name in ((source_col, "source"), (lang_col, "lang"))),
        F.coalesce(topic if topic is not None else text_form(text), F.lit("(none)")).alias("topic"), token_count(text).alias("tokens"))
    cells = known.groupBy(*DIMENSIONS).agg(F.sum("tokens").alias("tokens")).repartition(1)
    cells = cells.withColumn("all_tokens", F.sum("tokens").over(Window.partitionBy()))
    cells = keep_probabilities(rake(cells, targets or {}, evenness), keep).select(*DIMENSIONS, "probability").checkpoint()
    if cells.count() <= MOST_BROADCAST:
        cells = F.broadcast(cells)
    drawn = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 52)) / float(1 << 52)
    return known.join(cells, list(DIMENSIONS)).withColumn("kept", drawn < F.col("probability"))


def sampling_plan(docs: DataFrame, **options) -> DataFrame:
    """``doc_id, source, lang, topic, tokens, probability, kept`` for every row of ``docs``.

    ``kept`` is drawn from a hash of the id, so a rerun keeps the same rows; repeated ids of one cell, and rows of it without an id, share their fate.
    Null sources, languages and topics are values of their own.  An empty table gives an empty result.
    """
    return _with_probability(docs, **options).select("doc_id", *DIMENSIONS, "tokens", "probability", "kept")


def mixed_sample(docs: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` that :func:`sampling_plan` keeps, with all their columns."""
    return _with_probability(docs, **options).where("kept").select("row.*")
