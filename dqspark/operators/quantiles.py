"""Exact and approximate per-group quantiles without one task per group.

Exact quantiles use linear interpolation between order statistics:
for ``n`` sorted values and quantile ``q``, ``h = (n - 1) q`` and the result is
``v[floor h] + (h - floor h) (v[ceil h] - v[floor h])`` (just ``v[floor h]``
when the fraction is 0).

A group's values are never gathered into one task.  Values are first reduced
to distinct values with multiplicities (map-side combined), then placed into
monotone logarithmic buckets.  Bucket sizes per group form a small table
(bounded by the bucket count, independent of the data size) from which the
bucket holding each needed rank is found; only the distinct values of those
few buckets are ranked, per (group, bucket).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Sub-buckets per power of two of |v| + 1: bounds the distinct values ranked together.
BUCKETS_PER_OCTAVE = 64
_INF_BUCKET = 1 << 40


def _qname(q: float) -> str:
    return "p" + f"{q * 100:g}".replace(".", "_")


def _bucket(v: Column) -> Column:
    mag = F.floor(F.log2(F.abs(v) + F.lit(1.0)) * F.lit(BUCKETS_PER_OCTAVE))
    finite = F.signum(v).cast("long") * mag.cast("long")
    return (F.when(v == F.lit(float("inf")), F.lit(_INF_BUCKET))
            .when(v == F.lit(float("-inf")), F.lit(-_INF_BUCKET))
            .otherwise(finite))


def exact_quantiles(df: DataFrame, group_cols: Sequence[str], value: str,
                    quantiles: Sequence[float] = (0.5, 0.95)) -> DataFrame:
    """One row per group with a group that has values: ``group_cols`` + ``p50``...

    Nulls are ignored; repeated values all count.  Column names are
    ``p<100 q>`` (``p50``, ``p95``).
    """
    g = list(group_cols)
    # Both readers of the counted values need the same rows, so that Spark shuffles these only once.
    hist = (df.where(F.col(value).isNotNull())
            .groupBy(*g, F.col(value).alias("_v"))
            .agg(F.count(F.lit(1)).alias("_n"))
            .withColumn("_b", _bucket(F.col("_v")))
            .where(F.col("_b").isNotNull()))
    group = Window.partitionBy(*g)
    upto = group.orderBy("_b").rowsBetween(Window.unboundedPreceding, 0)
    buckets = (hist.groupBy(*g, "_b").agg(F.sum("_n").alias("_bn"))
               .select(*g, "_b", (F.sum("_bn").over(upto) - F.col("_bn")).alias("_start"), "_bn", F.sum("_bn").over(group).alias("_total")))

    place = lambda q: (F.col("_total") - 1) * F.lit(float(q))
    ranks = F.array(*[F.struct(F.lit(f"{side}{i}").alias("name"), rank(place(q)).cast("long").alias("rank"))
                      for i, q in enumerate(quantiles) for side, rank in (("lo", F.floor), ("hi", F.ceil))])
    within = lambda ranks, start, n: F.filter(ranks, lambda r: (r["rank"] >= start) & (r["rank"] < start + n))
    needed = (buckets.withColumn("_ranks", within(ranks, F.col("_start"), F.col("_bn"))).where(F.size("_ranks") > 0)
              .select(*g, "_b", "_start", "_total", "_ranks"))
    before = Window.partitionBy(*g, "_b").orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    picked = (hist.join(needed, [*g, "_b"])
              .withColumn("_first", F.col("_start") + F.sum("_n").over(before) - F.col("_n"))
              .select(*g, "_v", "_total", F.explode(within(F.col("_ranks"), F.col("_first"), F.col("_n"))["name"]).alias("_name"))
              .groupBy(*g).agg(F.max("_total").alias("_total"), *[
                  F.max(F.when(F.col("_name") == f"{side}{i}", F.col("_v"))).alias(f"_{side}{i}")
                  for i in range(len(quantiles)) for side in ("lo", "hi")]))

    def interpolated(i: int, q: float) -> Column:
        low, high, share = F.col(f"_lo{i}"), F.col(f"_hi{i}"), place(q) - F.floor(place(q))
        return F.when((share == 0) | (low == high), low).otherwise(low + share * (high - low)).alias(_qname(q))

    return picked.select(*g, *[interpolated(i, q) for i, q in enumerate(quantiles)])


def approx_quantiles(df: DataFrame, group_cols: Sequence[str], value: str,
                     quantiles: Sequence[float] = (0.5, 0.95), accuracy: int = 10_000) -> DataFrame:
    """Greenwald-Khanna style approximate quantiles (rank error about 1/accuracy)."""
    p = F.percentile_approx(F.col(value), [float(q) for q in quantiles], accuracy)
    out = (df.where(F.col(value).isNotNull()).groupBy(*group_cols).agg(p.alias("_p")))
    return out.select(*group_cols, *[F.col("_p")[i].alias(_qname(q)) for i, q in enumerate(quantiles)])
