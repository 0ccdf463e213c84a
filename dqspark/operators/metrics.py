"""Per-day volume and quality metrics.

Every aggregate groups by ``ingest_date`` (plus a category where stated) and
is partially aggregated map-side, so a hot day or customer never gathers its
rows into one task.  Metrics that must exist for every run day are
left-joined onto the day spine and default to ``0``, ``0.0`` or ``{}``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..feeds import DAY, REJECT_REASON, FeedSpec
from ..functions.text import is_missing_text
from .quantiles import approx_quantiles, exact_quantiles

COUNT_MAP = T.MapType(T.StringType(), T.LongType())


def rate(num: Column, den: Column) -> Column:
    """num / den as double, 0.0 when den is 0 or null."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def on_days(days: DataFrame, metrics: DataFrame, defaults: dict[str, Column]) -> DataFrame:
    """Left-join per-day metrics onto the day spine, filling defaults."""
    joined = days.join(metrics, DAY, "left")
    return joined.withColumns({c: F.coalesce(F.col(c), v) for c, v in defaults.items()})


def share_true(pred: Column) -> Column:
    return F.avg(pred.cast("double"))


# ------------------------------------------------------------------ volumes

def feed_volume(validated: DataFrame, prefix: str) -> DataFrame:
    clean = F.col(REJECT_REASON).isNull()
    return validated.groupBy(DAY).agg(
        F.count(F.lit(1)).alias(f"{prefix}_total"),
        F.count_if(clean).alias(f"{prefix}_clean"),
        F.count_if(~clean).alias(f"{prefix}_quarantine"))


def volume_counts(days: DataFrame, customers: DataFrame, events: DataFrame,
                  orders: DataFrame) -> DataFrame:
    """Total (after dedupe), clean and quarantine rows per feed and run day."""
    out = days
    cols = [DAY]
    for prefix, v in (("customers", customers), ("events", events), ("orders", orders)):
        names = [f"{prefix}_{k}" for k in ("total", "clean", "quarantine")]
        out = on_days(out, feed_volume(v, prefix), {n: F.lit(0).cast("long") for n in names})
        cols += names
    return out.select(*cols)


def quarantine_rates(volumes: DataFrame) -> DataFrame:
    return volumes.select(DAY, *[
        rate(F.col(f"{f}_quarantine"), F.col(f"{f}_total")).alias(f"quarantine_rate_{f}")
        for f in ("customers", "events", "orders")])


def split_counts(validated: DataFrame, feed: str) -> DataFrame:
    """total, clean and quarantine per day present in the feed."""
    clean = F.col(REJECT_REASON).isNull()
    return validated.groupBy(DAY).agg(
        F.count(F.lit(1)).alias("total"), F.count_if(clean).alias("clean"),
        F.count_if(~clean).alias("quarantine")).select(F.lit(feed).alias("feed"), DAY, "total",
                                                         "clean", "quarantine")


# ------------------------------------------------------------------ reasons

def reject_reason_counts(validated: DataFrame, feed: str) -> DataFrame:
    return (validated.where(F.col(REJECT_REASON).isNotNull())
            .groupBy(DAY, REJECT_REASON).agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(feed).alias("feed"), DAY, REJECT_REASON, "rows"))


def reject_token_counts(validated: DataFrame, feed: str) -> DataFrame:
    """Quarantined rows per single token, with their share of the day's rows."""
    # The rest works on the few rows of a count by whole reason.
    reasons = (validated.groupBy(DAY, REJECT_REASON).agg(F.count(F.lit(1)).alias("_n"))
               .withColumn("_total", F.sum("_n").over(Window.partitionBy(DAY))))
    tokens = (reasons.where(F.col(REJECT_REASON).isNotNull())
              .select(DAY, "_n", "_total", F.explode(F.array_distinct(F.split(REJECT_REASON, r"\|"))).alias("token"))
              .groupBy(DAY, "token").agg(F.sum("_n").alias("rows"), F.max("_total").alias("_total")))
    return (tokens
            .select(F.lit(feed).alias("feed"), DAY, "token", "rows",
                    rate(F.col("rows"), F.col("_total")).alias("share")))


def volume_by_reason(validated: DataFrame) -> DataFrame:
    """Per day: total, clean and quarantine rows, and a map of whole reason string to count."""
    failed = F.col(REJECT_REASON).isNotNull()
    count = lambda rows: F.coalesce(F.sum(rows), F.lit(0).cast("long"))
    return (validated.groupBy(DAY, REJECT_REASON).agg(F.count(F.lit(1)).alias("n")).groupBy(DAY)
            .agg(count("n").alias("total"), count(F.when(~failed, F.col("n"))).alias("clean"),
                 count(F.when(failed, F.col("n"))).alias("quarantine"),
                 F.map_from_entries(F.collect_list(F.when(failed, F.struct(REJECT_REASON, "n")))).alias("by_reason")))


# --------------------------------------------------------------- duplicates

def _involved(grouped_counts: Column) -> Column:
    return F.coalesce(F.sum(F.when(grouped_counts > 1, grouped_counts)), F.lit(0)).cast("long")


def full_row_involved(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per day: rows whose values in ``columns`` occur in more than one row."""
    cols = [c for c in columns if c != DAY]
    per = df.groupBy(DAY, *cols).agg(F.count(F.lit(1)).alias("_n"))
    return per.groupBy(DAY).agg(F.sum("_n").alias("rows"), _involved(F.col("_n")).alias("full_row_rows"))


def id_involved(df: DataFrame, spec: FeedSpec) -> DataFrame:
    """Per day: rows whose id occurs in more than one row; missing ids excluded."""
    key = F.col(spec.key)
    if spec.name == "customers":
        keep = ~is_missing_text(spec.key)
    else:
        keep = key.isNotNull() & (key != "")
    per = df.where(keep).groupBy(DAY, spec.key).agg(F.count(F.lit(1)).alias("_n"))
    return per.groupBy(DAY).agg(_involved(F.col("_n")).alias("id_rows"))


def duplicate_counts(standardized: DataFrame, spec: FeedSpec) -> DataFrame:
    full = full_row_involved(standardized, spec.value_columns(standardized))
    ids = id_involved(standardized, spec)
    return (full.join(ids, DAY, "left")
            .select(F.lit(spec.name).alias("feed"), DAY, "rows", "full_row_rows",
                    F.coalesce("id_rows", F.lit(0).cast("long")).alias("id_rows")))


def duplicate_id_rate(df: DataFrame, id_col: str) -> DataFrame:
    """Per day: share of rows whose id occurs at least twice (nulls equal)."""
    per = df.groupBy(DAY, id_col).agg(F.count(F.lit(1)).alias("_n"))
    return per.groupBy(DAY).agg(rate(_involved(F.col("_n")), F.sum("_n")).alias("rate"))


def duplicate_row_rate(df: DataFrame, columns: Sequence[str] | None) -> DataFrame | None:
    """Per day: share of rows equal to another row on ``columns`` (absent ones ignored).

    Returns None when no requested column exists (the rate is then 0.0).
    """
    cols = [c for c in (df.columns if columns is None else columns) if c in df.columns and c != DAY]
    if not cols:
        return None
    per = df.groupBy(DAY, *cols).agg(F.count(F.lit(1)).alias("_n"))
    return per.groupBy(DAY).agg(rate(_involved(F.col("_n")), F.sum("_n")).alias("rate"))


# ------------------------------------------------------------ hourly counts

def hourly_event_counts(clean_events: DataFrame) -> DataFrame:
    """Clean events per ingest date and UTC hour; sparse, no zero rows."""
    return (clean_events.where(F.col("event_time_utc").isNotNull())
            .groupBy(DAY, F.date_trunc("hour", "event_time_utc").alias("hour_utc"))
            .agg(F.count(F.lit(1)).alias("event_count")))


# ----------------------------------------------------------- other metrics

def active_customers(days: DataFrame, clean_events: DataFrame, clean_orders: DataFrame,
                     approximate: bool = False, rsd: float = 0.01) -> DataFrame:
    def distinct(df: DataFrame, name: str) -> DataFrame:
        c = F.col("customer_id")
        agg = F.approx_count_distinct(c, rsd) if approximate else F.count_distinct(c)
        return df.groupBy(DAY).agg(agg.alias(name))
    zero = F.lit(0).cast("long")
    out = on_days(days, distinct(clean_events, "active_customers_events"), {"active_customers_events": zero})
    out = on_days(out, distinct(clean_orders, "active_customers_orders"), {"active_customers_orders": zero})
    return out.select(DAY, "active_customers_events", "active_customers_orders")


def null_shares(validated: DataFrame, feed: str, columns: Sequence[str]) -> DataFrame:
    """Per day: share of nulls in each column, as ``clean_<feed>_<column>`` over clean rows and ``all_...`` over all."""
    clean = F.col(REJECT_REASON).isNull()
    return validated.groupBy(DAY).agg(
        *[F.avg(F.when(clean, F.col(c).isNull().cast("double"))).alias(f"clean_{feed}_{c}") for c in columns],
        *[share_true(F.col(c).isNull()).alias(f"all_{feed}_{c}") for c in columns])


def orphan_rate(rows: DataFrame, clean_customers: DataFrame) -> DataFrame:
    """Per day present in ``rows``: rows, unmatched (null or unknown id), rate.

    Ids are compared as they are.  With no clean customers that day, every
    row is unmatched.
    """
    keys = (clean_customers.select(DAY, F.col("customer_id").alias("_cid"))
            .where(F.col("_cid").isNotNull()).distinct().withColumn("_hit", F.lit(True)))
    joined = rows.select(DAY, F.col("customer_id").alias("_cid")).join(keys, [DAY, "_cid"], "left")
    return joined.groupBy(DAY).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("_hit").isNull()).alias("unmatched")
    ).withColumn("orphan_rate", rate(F.col("unmatched"), F.col("rows")))


def percentiles_by_day(clean_events: DataFrame, clean_orders: DataFrame, approximate: bool = False) -> DataFrame:
    """p50 and p95 of clean durations and amounts per day that has any of these values.

    Both value columns go through one quantile plan, keyed by a metric name.
    """
    q = approx_quantiles if approximate else exact_quantiles
    values = (clean_events.select(DAY, F.lit("duration_ms").alias("_metric"), F.col("duration_ms").alias("_x"))
              .unionByName(clean_orders.select(DAY, F.lit("amount").alias("_metric"),
                                               F.col("amount").alias("_x"))))
    res = q(values, [DAY, "_metric"], "_x")
    return res.groupBy(DAY).agg(*[
        F.max(F.when(F.col("_metric") == m, F.col(p))).alias(f"{m}_{p}")
        for m in ("duration_ms", "amount") for p in ("p50", "p95")])


def percentiles(days: DataFrame, clean_events: DataFrame, clean_orders: DataFrame,
                approximate: bool = False) -> DataFrame:
    """As :func:`percentiles_by_day` for every run day, 0.0 without values."""
    wide = percentiles_by_day(clean_events, clean_orders, approximate)
    names = ["duration_ms_p50", "duration_ms_p95", "amount_p50", "amount_p95"]
    out = on_days(days, wide, {n: F.lit(0.0) for n in names})
    return out.select(DAY, *names)


def category_counts(df: DataFrame, column: str, breakdown: str) -> DataFrame:
    """Rows per day and standardized category; null is keyed as 'NULL'."""
    return (df.groupBy(DAY, F.coalesce(F.col(column), F.lit("NULL")).alias("category"))
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(DAY, F.lit(breakdown).alias("breakdown"), "category", "rows"))


def category_breakdowns(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """As :func:`category_counts` for each ``breakdown -> column``, in one pass over the rows."""
    each = [F.struct(F.lit(b).alias("breakdown"), F.coalesce(F.col(c), F.lit("NULL")).alias("category"))
            for b, c in columns.items()]
    return (df.select(DAY, F.explode(F.array(*each)).alias("_each")).select(DAY, "_each.*")
            .groupBy(DAY, "breakdown", "category").agg(F.count(F.lit(1)).alias("rows")))


def category_map(counts: DataFrame, name: str) -> DataFrame:
    return counts.groupBy(DAY).agg(
        F.map_from_entries(F.collect_list(F.struct("category", "rows"))).alias(name))


def empty_count_map() -> Column:
    return F.create_map().cast(COUNT_MAP)
