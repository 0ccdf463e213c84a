"""Connected components of a link table, as DataFrame joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of the links ``a, b``; the root is the component's smallest node.

    Each round hangs a node's larger neighbours on its smallest neighbour and
    then its smaller ones too (alternating star contraction), which takes a number of rounds
    logarithmic in the component's size in practice.  Every round is written to the
    session's checkpoint folder, so a lost executor costs one round at most.
    Links with a null end are ignored; an empty table gives an empty result.
    """
    links = (links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
             .where(F.col("a") < F.col("b")).distinct().checkpoint())
    before = None
    while True:
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % 1000003), F.sum(F.xxhash64("b") % 998244353)).first()
        if now == before or now[0] == 0:
            break
        before = now
        both = links.union(links.select("b", "a")).toDF("node", "other")
        least = both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("root"))
        larger = (both.where("other > node").join(least, "node")
                  .select(F.col("root").alias("a"), F.col("other").alias("b")).distinct())
        root = larger.groupBy("b").agg(F.min("a").alias("root"))
        smaller = larger.join(root, "b")
        links = (smaller.select(F.col("root").alias("a"), F.col("a").alias("b"))
                 .union(root.select(F.col("root").alias("a"), "b"))
                 .where("a < b").distinct().checkpoint())
    return (links.select(F.col("b").alias("node"), F.col("a").alias("root"))
            .union(links.select("a", "a")).groupBy("node").agg(F.min("root").alias("root")))
