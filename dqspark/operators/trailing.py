"""Exact counts of active customers and approximate percentiles over any range of days.

Neither can be added up or averaged from daily figures.  Each day therefore stores a bitmap of the customers seen and a sketch of the
values seen; a range of days merges these few small rows and never reads events or orders again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..feeds import DAY

SPANS = (7, 28)
#: Size of a quantile sketch; in 99 of 100 cases its ranks are off by less than 0.3 % of the values.
SKETCH_SIZE = 1000


def customer_bitmaps(clean_events: DataFrame, clean_orders: DataFrame) -> DataFrame:
    """``ingest_date, feed, bucket, bits``: which customer numbers are active, at most four rows for each day and feed."""
    number = F.substring("customer_id", 2, 5).cast("long")
    seen = (clean_events.select(DAY, F.lit("events").alias("feed"), number.alias("number"))
            .union(clean_orders.select(DAY, F.lit("orders"), number)).where("number is not null"))
    return (seen.groupBy(DAY, "feed", F.bitmap_bucket_number("number").alias("bucket"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position("number")).alias("bits")))


def value_sketches(clean_events: DataFrame, clean_orders: DataFrame) -> DataFrame:
    """``ingest_date, metric, n, sketch`` of each day's durations and amounts."""
    values = (clean_events.select(DAY, F.lit("duration_ms").alias("metric"), F.col("duration_ms").alias("value"))
              .union(clean_orders.select(DAY, F.lit("amount"), "amount")).where("value is not null"))
    return values.groupBy(DAY, "metric").agg(F.count("*").alias("n"), F.kll_sketch_agg_double("value", F.lit(SKETCH_SIZE)).alias("sketch"))


def _spans(days: DataFrame, spans: Sequence[int]) -> DataFrame:
    return days.select(DAY, F.explode(F.array(*map(F.lit, spans)).cast("array<long>")).alias("span_days"))


def _in_spans(stored: DataFrame, spans: Sequence[int]) -> DataFrame:
    """Each stored row once for every day and span that looks back at it."""
    each = _spans(stored.select(DAY).distinct(), spans).withColumn("seen_on", F.col(DAY))
    later = F.explode(F.sequence("seen_on", F.date_add("seen_on", F.col("span_days").cast("int") - 1)))
    return each.select("seen_on", "span_days", later.alias(DAY)).join(stored.withColumnRenamed(DAY, "seen_on"), "seen_on")


def trailing_active_customers(days: DataFrame, bitmaps: DataFrame, spans: Sequence[int] = SPANS) -> DataFrame:
    """For each day and span: distinct customers active in events, in orders and in either; 0 without any."""
    feeds = F.explode(F.array(F.col("feed"), F.lit("any")))
    merged = (_in_spans(bitmaps, spans).select(DAY, "span_days", "bucket", "bits", feeds.alias("of"))
              .groupBy(DAY, "span_days", "of", "bucket").agg(F.bitmap_count(F.bitmap_or_agg("bits")).alias("n")))
    names = {name: f"active_customers_{name}" for name in ("events", "orders", "any")}
    counts = merged.groupBy(DAY, "span_days").agg(*(F.sum(F.when(F.col("of") == k, F.col("n"))).alias(c) for k, c in names.items()))
    return _spans(days, spans).join(counts, [DAY, "span_days"], "left").fillna(0, list(names.values()))


def trailing_percentiles(days: DataFrame, sketches: DataFrame, spans: Sequence[int] = SPANS) -> DataFrame:
    """For each day and span: the number of values, and the approximate median and 95th percentile, of durations and amounts; 0 without any."""
    merged = (_in_spans(sketches, spans).groupBy(DAY, "span_days", "metric")
              .agg(F.sum("n").alias("values"), F.kll_merge_agg_double("sketch", F.lit(SKETCH_SIZE)).alias("sketch"))
              .select(DAY, "span_days", "metric", "values", *(F.kll_sketch_get_quantile_double("sketch", F.lit(q)).alias(p) for p, q in (("p50", 0.5), ("p95", 0.95)))))
    names = [(metric, column) for metric in ("duration_ms", "amount") for column in ("values", "p50", "p95")]
    wide = merged.groupBy(DAY, "span_days").agg(*(F.max(F.when(F.col("metric") == m, F.col(c))).alias(f"{m}_{c}") for m, c in names))
    return _spans(days, spans).join(wide, [DAY, "span_days"], "left").fillna(0, [f"{m}_{c}" for m, c in names])
