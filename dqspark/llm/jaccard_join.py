"""Near-duplicate documents by a parity-sketch join on word shingles.

Every distinct shingle of a text flips bits of a sketch, which is longer for larger sets.  The bits in which
two sketches differ can't outnumber the shingles that only one text has, so the
Hamming distance bounds the symmetric difference from below.

1. *Sketch*: each document becomes its set's identity (documents with equal
   sets share it), its size and a folded sketch.
2. *Pigeonhole join*: the sketch is cut into parts of a few shingles each, by
   size band.  Sets with a similarity of 0.75 differ in at most 2/7 of a shingle for each
   that one of them has on average, so many parts are free of differences and equal.
   The chance that a pair at the threshold has no equal part is below
   0.00001, and it falls fast with rising similarity.
3. *Verify*: sizes and sketch distance rule out most false candidates; the rest are
   decided on their whole shingle sets.
4. Connected components of the links form the groups.

Steps 2 to 4 run in three passes, so that what leaves a task grows with the sets and not with their pairs.  First,
each set is compared with one other set for each part it shares, which joins most copies.  Then all sets that
share a part but are still in different groups are compared by their sketches, in blocks that fit a
task, and only the closest pairs that would join those groups are verified.  At last every pair that may be linked
and is still apart is verified, so none is left out.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from .components import connected_components
from .shingles import mix, shingle_sets, sums_per_text

#: 64-bit words of the smallest sketch; larger sets have a power of two times as many.
SKETCH_WORDS = 16
PARTS = 48
#: Shingles in a part, for the smallest sets of a band; those of the largest have twice as many.
PART_SIZE = 2.5
SMALLEST_BAND = 3
#: Orders of the sets; the first set in one of them is the first that others are compared with.
ORDERS = 8
#: Sets that share a part are compared in blocks of about this many.
CROWD = 4096
#: Bits of the table that tells which texts may be needed again; 8 MB however large the corpus is.
TEXT_FILTER_BITS = 1 << 26


def _sets(words: int):
    """Rows ``doc_id, text_id, n, set_id`` of Arrow batches ``doc_id, text_id, text``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens, sizes = shingle_sets(batch.column(2), words)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(sizes), pa.array(sums_per_text(mix(tokens), sizes).view(np.int64))],
                ["doc_id", "text_id", "n", "set_id"])
    return run


def sketches(tokens: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sketches of all texts in a row, and where each one starts.

    A sketch has 1,024 bits or, for larger sets, the largest power of two that is at most twice the set's size.
    """
    words = 2 ** np.log2(np.maximum(sizes / 32, SKETCH_WORDS)).astype(np.int64)
    starts = np.concatenate([[0], np.cumsum(words)])
    bit = tokens & (np.repeat(words, sizes) * 64 - 1).astype(np.uint64)
    out = np.zeros(starts[-1], np.uint64)
    np.bitwise_xor.at(out, np.repeat(starts[:-1], sizes) + (bit >> np.uint64(6)).astype(np.int64), np.uint64(1) << (bit & np.uint64(63)))
    return out, starts


def folded(sketch: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Every sketch folded to the smallest length, as rows; folding keeps the bound on the difference."""
    if len(starts) == 1:
        return np.empty((0, SKETCH_WORDS), np.uint64)
    return np.bitwise_xor.reduceat(sketch.reshape(-1, SKETCH_WORDS), starts[:-1] // SKETCH_WORDS, axis=0)


def new_sets(ids: np.ndarray, sizes: np.ndarray, met: np.ndarray) -> np.ndarray:
    """Marks the first text of every set that isn't empty and hasn't been met."""
    new = np.zeros(len(ids), bool)
    new[np.unique(ids, return_index=True)[1]] = True
    return new & ~np.isin(ids, met) & (sizes > 0)


def band_keys(tokens: np.ndarray, sizes: np.ndarray, similarity: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, key and number of every part that isn't empty.

    Sets are in bands of sizes from 3 * 2^k to twice that; a set whose partners may lie in
    the next band has parts there too.
    """
    sizes = sizes.astype(np.int64)
    band = np.floor(np.log2(np.maximum(sizes, SMALLEST_BAND) / SMALLEST_BAND)).astype(np.int64)
    above = np.floor(sizes / similarity + 1e-9) >= SMALLEST_BAND * 2.0 ** (band + 1)
    texts, keys, numbers = [], [], []
    for up in (0, 1):
        taken = np.flatnonzero((sizes / similarity >= SMALLEST_BAND) & (above if up else True))
        if not len(taken):
            continue
        parts = np.maximum(2, (SMALLEST_BAND * 2.0 ** (band[taken] + up) / PART_SIZE).astype(np.int64))
        chosen = np.zeros(len(sizes), bool)
        chosen[taken] = True
        own = tokens[np.repeat(chosen, sizes)]
        row = np.repeat(np.arange(len(taken)), sizes[taken])
        content = np.zeros(len(taken) * PARTS, np.uint64)
        again = 0
        while len(own):
            drawn = mix(own + np.uint64(again + 1))
            part = ((drawn >> np.uint64(32)) * parts[row].astype(np.uint64) >> np.uint64(32)).astype(np.int64) + again * parts[row]
            inside = part < PARTS
            np.bitwise_xor.at(content, row[inside] * PARTS + part[inside], drawn[inside])
            again += 1
            more = parts[row] * again < PARTS
            own, row = own[more], row[more]
        filled = np.flatnonzero(content)
        place = (band[taken][filled // PARTS] + up) * PARTS + filled % PARTS
        texts.append(taken[filled // PARTS])
        keys.append(mix(content[filled] + mix(place.astype(np.uint64))))
        numbers.append(filled % PARTS)
    if not texts:
        return np.empty(0, np.int64), np.empty(0, np.uint64), np.empty(0, np.int64)
    return np.concatenate(texts), np.concatenate(keys), np.concatenate(numbers)


def _keys(words: int, similarity: float):
    """Rows ``key, set_id`` of Arrow batches ``text``; a set that a task has met before is left out.

    The last bits of a key choose one of the ``ORDERS``.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        met = np.empty(0, np.uint64)
        for batch in batches:
            tokens, sizes = shingle_sets(batch.column(0), words)
            ids = sums_per_text(mix(tokens), sizes)
            new = new_sets(ids, sizes, met)
            if not new.any():
                continue
            met = np.concatenate([met, ids[new]])
            texts, keys, numbers = band_keys(tokens[np.repeat(new, sizes)], sizes[new], similarity)
            keys = keys - keys % np.uint64(ORDERS) + (numbers % ORDERS).astype(np.uint64)
            for low in range(0, len(keys), 1 << 18):
                cut = slice(low, low + (1 << 18))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column.view(np.int64)) for column in (keys[cut], ids[new][texts[cut]])], ["key", "set_id"])
    return run


def _whole_sets(words: int):
    """Rows ``set_id, n, short, sketch, tokens`` of Arrow batches ``text``; ``short`` is the folded sketch."""
    def lists(values: np.ndarray, starts: np.ndarray) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(starts.astype(np.int32)), pa.array(values.view(np.int64)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        met = np.empty(0, np.uint64)
        for batch in batches:
            tokens, sizes = shingle_sets(batch.column(0), words)
            ids = sums_per_text(mix(tokens), sizes)
            new = new_sets(ids, sizes, met)
            met = np.concatenate([met, ids[new]])
            tokens, sizes = tokens[np.repeat(new, sizes)], sizes[new]
            sketch, starts = sketches(tokens, sizes)
            short = folded(sketch, starts)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[new].view(np.int64)), pa.array(sizes), lists(short.reshape(-1), np.arange(len(short) + 1) * SKETCH_WORDS),
                 lists(sketch, starts), lists(tokens, np.concatenate([[0], np.cumsum(sizes)]))],
                ["set_id", "n", "short", "sketch", "tokens"])
    return run


def closest_links(a: np.ndarray, b: np.ndarray, distance: np.ndarray, group: np.ndarray) -> np.ndarray:
    """Which of the pairs ``a, b`` of rows join the rows' groups, as few and as close as possible (Boruvka's algorithm)."""
    chosen = np.zeros(len(a), bool)
    rank = np.empty(len(a), np.int64)
    rank[np.argsort(distance, kind="stable")] = np.arange(len(a))
    by_rank = np.argsort(rank)
    group = np.unique(group, return_inverse=True)[1]
    while True:
        apart = np.flatnonzero(group[a] != group[b])
        if not len(apart):
            return chosen
        best = np.full(len(group), len(a))
        np.minimum.at(best, group[a[apart]], rank[apart])
        np.minimum.at(best, group[b[apart]], rank[apart])
        joined = by_rank[np.unique(best[best < len(a)])]
        chosen[joined] = True
        to = np.arange(len(group))
        low, high = np.minimum(group[a[joined]], group[b[joined]]), np.maximum(group[a[joined]], group[b[joined]])
        while (to[low] != to[high]).any():
            least = np.minimum(to[low], to[high])
            np.minimum.at(to, low, least)
            np.minimum.at(to, high, least)
        group = to[group]


def _pairs(percent: int, all_pairs: bool):
    """Pairs ``a, b`` that may be linked, of rows ``crowd, set_id, root, n, sketch`` sorted by crowd.

    All rows of a crowd are compared with each other, also if they come in several batches.  Without ``all_pairs``
    only those that join the crowd's groups are returned, fewer than the crowd has rows.
    """
    def of_crowds(crowd, ids, root, n, sketch, words):
        starts = np.concatenate([[0], np.cumsum(words)])
        short = folded(sketch, starts)
        place = np.arange(len(crowd)) - np.searchsorted(crowd, crowd)
        later, back, found = np.flatnonzero(place), 1, []
        while len(later):
            at = later[root[later] != root[later - back]]
            at = at[100 * np.minimum(n[at], n[at - back]) >= percent * np.maximum(n[at], n[at - back])]
            most = most_different(n[at] + n[at - back], percent)
            bits = np.bitwise_count(short[at] ^ short[at - back]).sum(axis=1, dtype=np.int64)
            near = bits <= most
            for k in np.flatnonzero(near & (np.minimum(words[at], words[at - back]) > SKETCH_WORDS)).tolist():
                one, other = (sketch[starts[i]:starts[i + 1]].reshape(-1, min(words[at[k]], words[at[k] - back])) for i in (at[k], at[k] - back))
                bits[k] = np.bitwise_count(np.bitwise_xor.reduce(one) ^ np.bitwise_xor.reduce(other)).sum()
                near[k] = bits[k] <= most[k]
            found.append((at[near], at[near] - back, bits[near]))
            back += 1
            later = later[place[later] >= back]
        if found:
            a, b, bits = map(np.concatenate, zip(*found))
            if not all_pairs:
                first = np.unique(np.stack([crowd, root]), axis=1, return_inverse=True)[1].reshape(-1)
                kept = closest_links(a, b, bits, first)
                a, b = a[kept], b[kept]
            yield pa.RecordBatch.from_arrays([pa.array(np.minimum(ids[a], ids[b])), pa.array(np.maximum(ids[a], ids[b]))], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in itertools.chain(batches, [None]):
            if batch is not None and not len(batch):
                continue
            if batch is not None:
                sketch = batch.column(4)
                rows = [*(batch.column(i).to_numpy() for i in range(4)), sketch.flatten().to_numpy().view(np.uint64),
                        sketch.value_lengths().to_numpy().astype(np.int64)]
                held = [np.concatenate(both) for both in zip(held, rows)] if held else rows
            if not held or not len(held[0]):
                continue
            # The last crowd may go on in the next batch.
            whole = int(np.searchsorted(held[0], held[0][-1])) if batch is not None else len(held[0])
            cuts = [whole] * 4 + [int(held[5][:whole].sum()), whole]
            yield from of_crowds(*(column[:cut] for column, cut in zip(held, cuts)))
            held = [column[cut:] for column, cut in zip(held, cuts)]
    return run


def most_different(total, percent: int):
    """Shingles that only one of two linked sets has, at most, by the sum of their sizes.

    |A u B| >= 100/(100+p) (|A|+|B|) at a similarity of p percent, and the rest of the sum is shared.
    """
    return (100 - percent) * total / (100 + percent)


def verified(pairs: DataFrame, whole: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a, b`` of set identities whose sets are as similar as asked."""
    side = lambda name, *columns: whole.select(F.col("set_id").alias(name), *(F.col(c).alias(f"{c}_{name}") for c in columns))
    distance = F.aggregate(F.zip_with("short_a", "short_b", lambda x, y: F.bit_count(x.bitwiseXOR(y))),
                           F.lit(0), lambda total, bits: total + bits)
    near = (pairs.join(side("a", "n", "short"), "a").join(side("b", "n", "short"), "b")
            .where((100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b"))
                   & (distance <= most_different(F.col("n_a") + F.col("n_b"), percent)))
            .select("a", "b").checkpoint())
    shared = F.size(F.array_intersect("tokens_a", "tokens_b"))
    union = F.size("tokens_a") + F.size("tokens_b") - shared
    return (near.join(side("a", "tokens"), "a").join(side("b", "tokens"), "b")
            .where(100 * shared >= percent * union).select("a", "b"))


def shared_parts(keys: DataFrame) -> DataFrame:
    """Rows ``key, first, set_id``: the sets of every key that two or more sets have, and one set of them."""
    near = F.xxhash64("set_id", F.col("key").bitwiseAND(ORDERS - 1))
    order = Window.partitionBy("key").orderBy(near, "set_id")
    me, first = F.col("set_id"), F.col("first")
    return (keys.select("key", "set_id", F.first(me).over(order).alias("first"), F.lag(me).over(order).alias("before"))
            .where("set_id <> first and set_id <> before")
            .select("key", "first", F.explode(F.when(F.col("before") == first, F.array("first", "set_id"))
                                              .otherwise(F.array("set_id"))).alias("set_id")))


def maybe_among(rows: DataFrame, column: str, wanted: DataFrame) -> DataFrame:
    """The rows whose ``column`` is in the table ``wanted``, and by chance a few others.

    ``wanted`` becomes a table of ``TEXT_FILTER_BITS`` bits, so ``rows`` need no shuffle.  A corpus with far more wanted values
    than bits passes whole, which costs time but no row.
    """
    place = F.pmod(F.col(column), F.lit(TEXT_FILTER_BITS))
    bits = (wanted.select(F.bitmap_bucket_number(place).alias("bucket"), F.bitmap_bit_position(place).alias("bit"))
            .groupBy("bucket").agg(F.bitmap_construct_agg("bit").alias("bits")))
    bit = F.bitmap_bit_position(place)
    byte = F.conv(F.hex(F.substring("bits", F.floor(bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return (rows.withColumn("bucket", F.bitmap_bucket_number(place)).join(F.broadcast(bits), "bucket")
            .where(F.getbit(byte, (bit % 8).cast("int")) == 1).select(*rows.columns))


def in_crowds(apart: DataFrame) -> DataFrame:
    """The rows ``key, blocks, ...`` with a column ``crowd``, so that any two rows of a key meet in one crowd.

    A key of one block is one crowd.  The rows of a larger key are dealt into its blocks, and every
    two blocks make a crowd, so no crowd outgrows a task however many sets share a part.
    """
    block = F.pmod(F.xxhash64("set_id"), "blocks")
    other = F.explode(F.when(F.col("blocks") == 1, F.array(F.lit(0).cast("long")))
                      .otherwise(F.filter(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), lambda b: b != F.col("block"))))
    return (apart.withColumn("block", block).withColumn("other", other)
            .withColumn("crowd", F.xxhash64("key", F.least("block", "other"), F.greatest("block", "other"))))


def pairs_apart(parts: DataFrame, groups: DataFrame, whole: DataFrame, percent: int, all_pairs: bool) -> DataFrame:
    """Pairs ``a, b`` that may be linked, of sets that share a part but are in different groups ``node, root``."""
    same_key = Window.partitionBy("key")
    apart = (parts.join(groups.toDF("set_id", "root"), "set_id", "left")
             .select("key", "set_id", F.coalesce("root", "set_id").alias("root"))
             .select("*", F.min("root").over(same_key).alias("low"), F.max("root").over(same_key).alias("high"),
                     F.ceil(F.count("*").over(same_key) / CROWD).alias("blocks"))
             .where("low < high"))
    return (in_crowds(apart).join(whole.select("set_id", "n", "sketch"), "set_id").repartition("crowd").sortWithinPartitions("crowd")
            .select("crowd", "set_id", "root", "n", "sketch").mapInArrow(_pairs(percent, all_pairs), "a long, b long").distinct())


def similar_sets(texts: DataFrame, sets: DataFrame, words: int, percent: int) -> DataFrame:
    """``node, root`` for every set identity that has a link: the sets that links connect share the root."""
    keys = texts.select("text").mapInArrow(_keys(words, percent / 100), "key long, set_id long")
    parts = shared_parts(keys).checkpoint()
    sharing = parts.select("set_id").distinct()
    holders = sets.where("n > 0").groupBy("set_id").agg(F.min("text_id").alias("text_id")).join(sharing, "set_id", "left_semi")
    whole = (maybe_among(texts, "text_id", holders).select("text")
             .mapInArrow(_whole_sets(words), "set_id long, n long, short array<long>, sketch array<long>, tokens array<long>")
             .join(sharing, "set_id", "left_semi").dropDuplicates(["set_id"]).checkpoint())
    pairs = parts.where("first <> set_id").select(F.least("first", "set_id").alias("a"), F.greatest("first", "set_id").alias("b"))
    links = connected_components(verified(pairs.distinct(), whole, percent))
    for all_pairs in (False, True):
        more = verified(pairs_apart(parts, links, whole, percent, all_pairs), whole, percent)
        links = connected_components(links.toDF("a", "b").union(more))
    return links


def _grouped(docs: DataFrame, id_col: str, text_col: str, words: int, percent: int) -> DataFrame:
    """``doc_id, text_id, n, root`` for every row; equal roots mark a group, and a text without shingles has none."""
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.xxhash64(text_col).alias("text_id"), F.col(text_col).alias("text"))
    sets = texts.mapInArrow(_sets(words), "doc_id long, text_id long, n long, set_id long").checkpoint()
    roots = similar_sets(texts, sets, words, percent).withColumnRenamed("node", "set_id")
    # A frequent text is one row here, so its copies never meet in one task.
    roots = sets.where("n > 0").select("set_id").distinct().join(roots, "set_id", "left").select("set_id", F.coalesce("root", "set_id").alias("root"))
    return (sets.where("n > 0").join(roots, "set_id").select("doc_id", "text_id", "n", "root")
            .union(sets.where("n = 0").select("doc_id", "text_id", "n", F.lit(None).cast("long"))))


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          words: int = 5, percent: int = 75) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs``.

    Two documents are linked when their sets of distinct ``words``-word shingles have a
    Jaccard similarity of ``percent`` or more; ``component_id`` is the smallest id
    that links reach.  A null or blank text has no shingles and is linked with nothing: its
    component is its own id.  Repeated rows give repeated results.  Only the two named
    columns are read, so other columns may have any name.
    """
    rows = _grouped(docs, id_col, text_col, words, percent)
    least = rows.where("n > 0").groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return (rows.where("n > 0").join(least, "root").select("doc_id", F.col("n").alias("n_shingles"), "component_id")
            .union(rows.where("n = 0").select("doc_id", "n", "doc_id")))


def without_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5, percent: int = 75) -> DataFrame:
    """One row of each group of near duplicates, the one with the smallest id, and all rows that have none.

    Rows are told apart by id and text: an id that is used twice for different texts loses neither, and of repeated rows one stays.
    Null and blank texts have no duplicates, so all of them stay.  All columns are kept.
    """
    each = _grouped(docs, id_col, text_col, words, percent).where("n > 0").groupBy("root", "doc_id", "text_id").count().checkpoint()
    first = each.groupBy("root").agg(F.min(F.struct("doc_id", "text_id")).alias("kept"))
    marked = each.join(first, "root").select("doc_id", "text_id", "count", F.struct("doc_id", "text_id").eqNullSafe(F.col("kept")).alias("stays"))
    same = F.col(id_col).cast("long").eqNullSafe(F.col("_doc_id")) & (F.xxhash64(text_col) == F.col("_text_id"))
    rows = lambda condition: marked.where(condition).select(F.col("doc_id").alias("_doc_id"), F.col("text_id").alias("_text_id"))
    once = docs.join(rows("not stays or count > 1"), same, "left_anti")
    return once.union(docs.join(rows("stays and count > 1"), same, "left_semi").dropDuplicates([id_col, text_col]))
