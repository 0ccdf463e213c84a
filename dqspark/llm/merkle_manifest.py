"""A hash tree over a dataset, by which each document can be checked without reading the others.

The documents of a group, such as a source, are the leaves of one tree in order of their ids; the groups' roots are the leaves
of a last tree, whose root stands for the whole dataset.  Sixteen neighbouring nodes make one node of the next level.

Leaves find their places without a sort.  Each group's ids form a bitmap, kept as those 64-bit words that aren't
empty.  A directory holds the number of ids before each word, built in levels of at most 1,024
entries.  An id's rank is the directory's count plus the bits before its own.  Ranks are the keys
by which hashes meet in the slots of their next node, so no task ever holds more than 16 nodes of a tree at once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

FANOUT = 16
#: Bits of an id that one level of the directory resolves.
DIRECTORY_BITS = 10


def digest(*columns: Column) -> Column:
    """Lower-case hex SHA-256 of the columns' texts, one after the other."""
    return F.sha2(F.concat(*columns), 256)


def field(value: Column) -> Column:
    """A value with its length in bytes, so that no two rows give the same text; ``-`` for null."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def _before(counts: DataFrame, highest: int) -> DataFrame:
    """``tree, part, before``: how many ids lie in earlier parts, for ``tree, part, n``; no part number exceeds ``highest`` or its negative."""
    earlier = lambda *keys: F.coalesce(F.sum("n").over(Window.partitionBy(*keys).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    if highest < 1 << DIRECTORY_BITS:
        return counts.select("tree", "part", earlier("tree").alias("before"))
    counts = counts.withColumn("block", F.shiftright("part", DIRECTORY_BITS))
    blocks = _before(counts.groupBy("tree", F.col("block").alias("part")).agg(F.sum("n").alias("n")), highest >> DIRECTORY_BITS)
    return (counts.select("tree", "part", "block", earlier("tree", "block").alias("inside"))
            .join(blocks.select("tree", F.col("part").alias("block"), "before"), ["tree", "block"])
            .select("tree", "part", (F.col("before") + F.col("inside")).alias("before")))


def id_ranks(entries: DataFrame) -> DataFrame:
    """``entries`` (``tree, id, ...``) with ``place``, the number of smaller ids in the same tree, and ``left``, the tree's size."""
    word, bit = F.shiftright("id", 6), F.col("id").bitwiseAND(63).cast("int")
    one = F.lit(1).cast("long")
    bitmaps = entries.groupBy("tree", word.alias("part")).agg(F.bit_or(F.call_function("shiftleft", one, bit)).alias("bits")).checkpoint()
    counts = bitmaps.select("tree", "part", F.bit_count("bits").cast("long").alias("n"))
    highest = bitmaps.agg(F.max(F.greatest("part", -F.col("part")))).first()[0] or 0
    directory = (bitmaps.join(_before(counts, highest), ["tree", "part"])
                 .join(counts.groupBy("tree").agg(F.sum("n").alias("left")), "tree"))
    lower = F.col("bits").bitwiseAND(F.bitwise_not(F.call_function("shiftleft", -one, bit)))
    return (entries.withColumn("part", word).join(directory, ["tree", "part"])
            .withColumn("place", F.col("before") + F.bit_count(lower)).drop("part", "bits", "before"))


def text_ranks(rows: DataFrame, column: str) -> DataFrame:
    """``rows`` with ``place``, the number of rows with a smaller text in ``column``; its values are distinct."""
    parts = rows.repartitionByRange(column).withColumn("part", F.spark_partition_id()).checkpoint()
    before = F.coalesce(F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    sizes = parts.groupBy("part").agg(F.count("*").alias("n")).select("part", before.alias("before"))
    inside = F.row_number().over(Window.partitionBy("part").orderBy(column)) - 1
    return parts.withColumn("inside", inside).join(sizes, "part").withColumn("place", F.col("before") + F.col("inside")).drop("part", "before", "inside")


@dataclass
class Forest:
    """Trees built from nodes ``tree, place, left, hash, item``; ``left`` is the number of nodes on the tree's lowest level."""

    nodes: DataFrame
    #: For each level but the last: ``tree, run, slots``, the nodes that make one of the next level.
    runs: list[DataFrame]
    #: ``tree, level, top``: the hash that remains of each tree and on which level.
    tops: DataFrame


def grow(nodes: DataFrame) -> Forest:
    """Join every 16 neighbouring nodes of a tree into one, level by level, until one remains."""
    nodes = nodes.checkpoint()
    most = nodes.agg(F.max("left")).first()[0] or 0
    level, runs, tops = nodes, [], nodes.where("left = 1").select("tree", F.lit(0).alias("level"), F.col("hash").alias("top"))
    while most > 1:
        slot = F.struct("place", "hash", "item") if not runs else F.struct("place", "hash")
        run = (level.where("left > 1").groupBy("tree", F.floor(F.col("place") / FANOUT).alias("run"))
               .agg(F.array_sort(F.collect_list(slot)).alias("slots"), F.ceil(F.max("left") / FANOUT).alias("left")).checkpoint())
        runs.append(run)
        joined = F.sha2(F.array_join(F.transform("slots", lambda s: s["hash"]), ""), 256)
        level = run.select("tree", F.col("run").alias("place"), "left", joined.alias("hash"))
        tops = tops.union(level.where("left = 1").select("tree", F.lit(len(runs)), "hash"))
        most = -(-most // FANOUT)
    return Forest(nodes, runs, tops.checkpoint())


def proofs(forest: Forest, onward: DataFrame) -> DataFrame:
    """``item, hash, top, path`` for every node of the lowest level.

    ``path`` lists, level by level, the hashes ``before`` and ``after`` the node in its run.  ``onward`` (``tree, onward``) is the path that
    goes on from each tree's top.
    """
    tops = forest.tops.join(onward, "tree").select("tree", "level", "top", F.col("onward").alias("path"))
    of_level = lambda k: tops.where(F.col("level") == k).select("tree", F.lit(0).cast("long").alias("place"), "top", "path")
    hashes = lambda low, high: F.array_join(F.transform(F.slice("slots", low, high), lambda s: s["hash"]), "")
    above = of_level(len(forest.runs))
    for k in range(len(forest.runs) - 1, -1, -1):
        members = forest.runs[k].join(above.withColumnRenamed("place", "run"), ["tree", "run"]).select("*", F.posexplode("slots").alias("at", "own"))
        step = F.struct(hashes(F.lit(1), F.col("at")).alias("before"), hashes(F.col("at") + 2, F.lit(FANOUT)).alias("after"))
        path = F.concat(F.array(step), "path").alias("path")
        if k:
            above = members.select("tree", "own.place", "top", path).union(of_level(k))
        else:
            below = members.select("own.item", "own.hash", "top", path)
    alone = forest.nodes.where("left = 1").join(of_level(0), ["tree", "place"]).select("item", "hash", "top", "path")
    return below.union(alone) if forest.runs else alone


def folded(leaf: Column, path: Column) -> Column:
    """The root that a leaf's hash and its path lead to."""
    return F.aggregate(path, leaf, lambda own, step: F.sha2(F.concat(step["before"], own, step["after"]), 256))


def manifest(entries: DataFrame) -> DataFrame:
    """``id, leaf, subroot, root, path, other`` for rows ``tree, id, leaf, other``.

    ``tree`` is any text or null; ``leaf`` is a row's hash and ``other`` a second hash that is handed through.  Of rows
    with the same tree and id the one with the smallest hash is the leaf, and the others are left out, as are rows without an id.
    An empty table gives an empty result.
    """
    # Null gets a key of its own, which sorts before all texts.
    tree = F.coalesce(F.concat(F.lit("1"), "tree"), F.lit("0"))
    entries = (entries.where("id is not null").groupBy(tree.alias("tree"), F.col("id").cast("long").alias("id"))
               .agg(F.min(F.struct("leaf", "other")).alias("own")))
    nodes = id_ranks(entries).select("tree", "place", "left", F.col("own.leaf").alias("hash"), F.struct("id", "own.other").alias("item"))
    groups = grow(nodes)
    trees = text_ranks(groups.tops.select("tree", F.col("top").alias("hash")), "tree")
    dataset = grow(trees.select(F.lit("").alias("tree"), "place", F.lit(trees.count()).cast("long").alias("left"), "hash", F.struct("tree").alias("item")))
    end = dataset.tops.select("tree", F.array().cast("array<struct<before:string,after:string>>").alias("onward"))
    onward = proofs(dataset, end).select("item.tree", F.col("path").alias("onward"), F.col("top").alias("root")).checkpoint()
    root = onward.select("root").first()
    return (proofs(groups, onward.select("tree", "onward"))
            .select("item.id", F.col("hash").alias("leaf"), F.col("top").alias("subroot"), F.lit(root and root[0]).cast("string").alias("root"), "path", "item.other"))
