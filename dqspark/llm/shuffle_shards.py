"""Documents in random order over a fixed number of shards, by a two-pass external shuffle.

First pass: seeded hashes of the id scatter the records over shards and, inside
a shard, over buckets that fit in memory.  Second pass: each bucket is put in a fixed order,
shuffled by Fisher and Yates' method and numbered.  All steps are DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

BUCKET_BYTES = 16 << 20
SEED = 17


def shard_of(key: Column, shards: int, seed: int) -> Column:
    """The shard with the highest hash for the key: one more shard takes keys only into itself."""
    drawn = F.transform(F.sequence(F.lit(0), F.lit(shards - 1)), lambda k: F.struct(F.xxhash64(key, k, F.lit(seed)).alias("draw"), k.alias("shard")))
    return F.array_max(drawn)["shard"]


def shuffled_shards(docs: DataFrame, size: Column, shards: int = 16, id_col: str = "doc_id",
                    seed: int = SEED, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """All rows and columns of ``docs`` with ``shard`` and ``slot``, the place in the shard from 0.

    The shard depends on the id and on ``shards`` alone.  ``size`` states a row's bytes, from which the number of
    buckets follows.  Rows with equal ids, repeated ones too, share a shard and each have a slot;
    null ids count as one id.  Columns named shard or slot are replaced.
    """
    total = docs.agg(F.sum(size)).first()[0] or 0
    buckets = max(1, -(-int(total) // (shards * bucket_bytes)))
    key = F.col(id_col)
    place = [shard_of(key, shards, seed).alias("shard"), F.pmod(F.xxhash64(key, F.lit(seed + 1)), F.lit(buckets)).alias("bucket")]
    before = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (docs.select(*place).groupBy("shard", "bucket").count()
              .select("shard", "bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start")))
    kept = [c for c in docs.columns if c.lower() not in ("shard", "slot")]
    record = F.struct(F.xxhash64(key, F.lit(seed + 2)).alias("order"), F.struct(*kept).alias("record"))
    filled = docs.select(*place, record.alias("entry")).groupBy("shard", "bucket").agg(F.sort_array(F.collect_list("entry")).alias("entries"))
    # A seeded shuffle repeats itself if it meets the same rows in the same order, as after a lost executor.
    ordered = filled.join(starts, ["shard", "bucket"]).sortWithinPartitions("shard", "bucket")
    dealt = ordered.select("shard", "start", F.shuffle("entries", F.lit(seed)).alias("entries"))
    return (dealt.select("shard", "start", F.posexplode("entries").alias("at", "entry"))
            .select("entry.record.*", "shard", (F.col("start") + F.col("at")).alias("slot")))


def write_shards(docs: DataFrame, size: Column, folder: str, shards: int = 16) -> DataFrame:
    """Write :func:`shuffled_shards` as Parquet, each shard to a folder of its own below ``folder``, and return the stored rows."""
    dealt = shuffled_shards(docs, size, shards)
    dealt.write.partitionBy("shard").parquet(folder)
    # Without rows there are no files that could tell the columns.
    return docs.sparkSession.read.schema(dealt.schema).parquet(folder)
