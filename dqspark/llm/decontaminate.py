"""Removal of training documents that hold passages of a benchmark.

The benchmark's texts become a table of word windows, which is broadcast as a
hash table.  Every window of every document is looked up in it by its whole text,
so a hit needs no further proof.  All steps are DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Every ASCII character but digits and lower-case letters separates words.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Long documents are looked up in blocks of so many windows, to bound a row's size.
BLOCK = 2048
#: Benchmarks of more windows than this are joined by a shuffle instead of a broadcast.
MOST_BROADCAST = 1_000_000


def words(text: Column) -> Column:
    """The words of a text, with A-Z as a-z; a null text has none."""
    return F.array_remove(F.split(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), SEPARATORS), "")


def benchmark_windows(benchmark: DataFrame, item_col: str = "item_id", text_col: str = "text", width: int = 10) -> DataFrame:
    """``passage, n, items``: each window of ``width`` words with the items it occurs in.

    An item of fewer words is one window; one without words has none.
    """
    items = benchmark.select(F.col(item_col).cast("string").alias("item"), words(F.col(text_col)).alias("words")).where(F.size("words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - width + 1, F.lit(1)))
    windows = items.select("item", F.explode(F.transform(starts, lambda i: F.slice("words", i, width))).alias("window"))
    return (windows.groupBy(F.array_join("window", " ").alias("passage"), F.size("window").alias("n"))
            .agg(F.collect_set("item").alias("items")))


def contamination(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  item_col: str = "item_id", item_text_col: str = "text", width: int = 10) -> DataFrame:
    """``doc_id, n_words, n_hit, items`` for every document.

    ``n_hit`` counts the document's words that lie in a window of the benchmark, ``items``
    lists the benchmark items of those windows in string order.  Null and empty
    texts have no words; rows equal in id and text give one row; other columns are not read.
    """
    passages = benchmark_windows(benchmark, item_col, item_text_col, width).checkpoint()
    widths = [r.n for r in passages.select("n").distinct().orderBy("n").collect()] or [width]
    if passages.count() <= MOST_BROADCAST:
        passages = F.broadcast(passages)
    texts = docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(text_col).alias("text_id"), words(F.col(text_col)).alias("words"))
    starts = F.sequence(F.lit(0), F.greatest(F.size("words") - 1, F.lit(0)), F.lit(BLOCK))
    blocks = texts.select("doc_id", "text_id", F.size("words").alias("n_words"), F.explode(F.transform(
        starts, lambda i: F.struct(i.alias("start"), F.slice("words", i + 1, BLOCK + width - 1).alias("words")))).alias("block"))

    def windows(n: int) -> Column:
        last = F.least(F.size("block.words") - n + 1, F.lit(BLOCK))
        return F.when(last >= 1, F.transform(F.sequence(F.lit(1), F.greatest(last, F.lit(1))), lambda i: F.struct(
            (i + F.col("block.start") - 1).alias("at"), F.array_join(F.slice("block.words", i, n), " ").alias("passage")))
        ).otherwise(F.array().cast("array<struct<at:int,passage:string>>"))

    # One entry without a passage keeps documents that have no hit.
    document = F.array(F.struct(F.lit(None).cast("int").alias("at"), F.lit(None).cast("string").alias("passage")))
    looked_up = blocks.select("doc_id", "text_id", "n_words", F.inline(F.concat(document, *map(windows, widths))))
    found = looked_up.join(passages, "passage", "left").where("at is null or n is not null")
    hits = F.array_sort(F.collect_set(F.when(F.col("n").isNotNull(), F.struct("at", "n"))))
    # Windows in order of their start: each adds what lies beyond the furthest end so far.
    covered = F.aggregate(
        "hits", F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")),
        lambda done, hit: F.struct(
            F.greatest(done["end"], hit["at"] + hit["n"]).alias("end"),
            (done["n"] + F.greatest(hit["at"] + hit["n"] - F.greatest(done["end"], hit["at"]), F.lit(0))).alias("n")),
        lambda done: done["n"].cast("long"))
    return (found.groupBy("doc_id", "text_id").agg(
                F.max("n_words").cast("long").alias("n_words"), hits.alias("hits"), F.flatten(F.collect_set("items")).alias("items"))
            .select("doc_id", "n_words", covered.alias("n_hit"), F.array_sort(F.array_distinct("items")).alias("items")))


def without_contaminated(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", **options) -> DataFrame:
    """The rows of ``docs`` whose text holds no window of the benchmark, with all their columns.

    A row's text alone decides, whatever its id; null and empty texts stay.
    """
    text_id = F.xxhash64(text_col)
    hit = contamination(docs.select(text_id.alias("doc_id"), F.col(text_col).alias("text")), benchmark, **options).where("n_hit > 0")
    return docs.join(hit.select(F.col("doc_id").alias("_hit")).distinct(), text_id == F.col("_hit"), "left_anti")
