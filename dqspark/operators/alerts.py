"""Partial-load alerts: hour coverage and volume drop against trailing days.

Both checks read small per-day tables (hourly counts, one metrics row per
day), so their windows are cheap even over a long backfill.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..feeds import DAY

MISSING_HOURS_THRESHOLD = 4
EXPECTED_HOURS = 24
TRAILING_DAYS = 7
VOLUME_DROP_PCT = 0.50
EMPTY_HOURLY_REASON = "hourly_events is empty for ingest_date"

DETAILS = T.StructType([
    T.StructField("reason", T.StringType()),
    T.StructField("zero_hours", T.LongType()),
    T.StructField("missing_hours", T.LongType()),
    T.StructField("total_bad_hours", T.LongType()),
    T.StructField("threshold", T.LongType()),
    T.StructField("expected_hours", T.LongType()),
    T.StructField("today_events_clean", T.DoubleType()),
    T.StructField("trailing_days_used", T.LongType()),
    T.StructField("trailing_median_events_clean", T.DoubleType()),
    T.StructField("drop_ratio", T.DoubleType()),
    T.StructField("threshold_drop_pct", T.DoubleType()),
])
FLAG = T.StructType([T.StructField("type", T.StringType()), T.StructField("severity", T.StringType()),
                     T.StructField("details", DETAILS)])


def hour_coverage(days: DataFrame, hourly: DataFrame, threshold: int = MISSING_HOURS_THRESHOLD,
                  expected_hours: int = EXPECTED_HOURS) -> DataFrame:
    """Coverage check per run day (all days; ``severity`` null when healthy).

    Bad hours are rows with a zero or null count plus the hours absent from
    the day's rows, whatever date those hours fall on.  A day without hourly
    rows is ``high``; more bad hours than ``threshold`` is ``medium``.
    """
    per = hourly.groupBy(DAY).agg(
        F.count_if(F.coalesce(F.col("event_count"), F.lit(0)) == 0).alias("_zero"),
        F.count_distinct("hour_utc").alias("_present"))
    j = days.join(per, DAY, "left")
    has_rows = F.col("_present").isNotNull()
    missing = F.greatest(F.lit(0), F.lit(expected_hours) - F.col("_present")).cast("long")
    bad = F.col("_zero") + missing
    severity = F.when(~has_rows, "high").when(bad > threshold, "medium")
    return j.select(
        DAY, severity.alias("severity"),
        F.when(~has_rows, F.lit(EMPTY_HOURLY_REASON)).alias("reason"),
        F.when(has_rows, F.col("_zero")).cast("long").alias("zero_hours"),
        F.when(has_rows, missing).otherwise(F.lit(expected_hours)).cast("long").alias("missing_hours"),
        F.when(has_rows, bad).cast("long").alias("total_bad_hours"),
        F.when(has_rows, F.lit(threshold)).cast("long").alias("threshold"),
        F.lit(expected_hours).cast("long").alias("expected_hours"))


def _median_of_sorted(arr: Column) -> Column:
    """Median of a sorted numeric array (mean of the middle two); null when empty."""
    n = F.size(arr)
    lo = F.element_at(arr, F.floor((n + 1) / 2).cast("int")).cast("double")
    hi = F.element_at(arr, F.floor(n / 2).cast("int") + 1).cast("double")
    return F.when(n > 0, (lo + hi) / 2)


def trailing_volume(history: DataFrame, trailing_days: int = TRAILING_DAYS) -> DataFrame:
    """Per history day: events_clean, the number and median of up to N earlier days.

    "Earlier days" are the previous rows of the history (available days, not
    calendar days).  The window has no partition key, but it sees exactly one
    row per day.
    """
    w = Window.orderBy(DAY).rowsBetween(-trailing_days, -1)
    prior = F.sort_array(F.collect_list(F.col("events_clean").cast("long")).over(w))
    h = history.select(DAY, F.col("events_clean").cast("long").alias("events_clean")).withColumn("_prior", prior)
    median = _median_of_sorted(F.col("_prior"))
    drop = F.when(median != 0, (median - F.col("events_clean")) / median)
    return h.select(DAY, "events_clean", F.size("_prior").cast("long").alias("trailing_days_used"),
                    median.alias("trailing_median"), drop.alias("drop_ratio"))


def volume_drop(history: DataFrame, trailing_days: int = TRAILING_DAYS,
                drop_pct: float = VOLUME_DROP_PCT) -> DataFrame:
    """Flagged days: median of prior days > 0 and the drop ratio above ``drop_pct``."""
    t = trailing_volume(history, trailing_days)
    flagged = t.where((F.col("trailing_days_used") > 0) & (F.col("trailing_median") > 0)
                      & (F.col("drop_ratio") > drop_pct))
    return flagged.select(
        DAY, F.lit("high").alias("severity"),
        F.col("events_clean").cast("double").alias("today_events_clean"),
        "trailing_days_used",
        F.col("trailing_median").alias("trailing_median_events_clean"), "drop_ratio",
        F.lit(float(drop_pct)).alias("threshold_drop_pct"))


def partial_load_alerts(days: DataFrame, hourly: DataFrame, history: DataFrame,
                        threshold: int = MISSING_HOURS_THRESHOLD, expected_hours: int = EXPECTED_HOURS,
                        trailing_days: int = TRAILING_DAYS, drop_pct: float = VOLUME_DROP_PCT) -> DataFrame:
    """Per run day: ``flags`` array (coverage flag first, then volume flag; [] if healthy)."""
    cov = hour_coverage(days, hourly, threshold, expected_hours)
    vol = volume_drop(history, trailing_days, drop_pct)
    j = cov.join(vol.withColumnRenamed("severity", "_vsev"), DAY, "left")
    null_l, null_d = F.lit(None).cast("long"), F.lit(None).cast("double")
    cov_flag = F.when(F.col("severity").isNotNull(), F.struct(
        F.lit("missing_hour_coverage").alias("type"), F.col("severity").alias("severity"),
        F.struct(F.col("reason"), F.col("zero_hours"), F.col("missing_hours"), F.col("total_bad_hours"),
                 F.col("threshold"), F.col("expected_hours"), null_d.alias("today_events_clean"),
                 null_l.alias("trailing_days_used"), null_d.alias("trailing_median_events_clean"),
                 null_d.alias("drop_ratio"), null_d.alias("threshold_drop_pct")).alias("details")))
    vol_flag = F.when(F.col("_vsev").isNotNull(), F.struct(
        F.lit("volume_drop_vs_trailing_median").alias("type"), F.col("_vsev").alias("severity"),
        F.struct(F.lit(None).cast("string").alias("reason"), null_l.alias("zero_hours"),
                 null_l.alias("missing_hours"), null_l.alias("total_bad_hours"), null_l.alias("threshold"),
                 null_l.alias("expected_hours"), F.col("today_events_clean"), F.col("trailing_days_used"),
                 F.col("trailing_median_events_clean"), F.col("drop_ratio"),
                 F.col("threshold_drop_pct")).alias("details")))
    flags = F.array_compact(F.array(cov_flag, vol_flag)).cast(T.ArrayType(FLAG))
    return j.select(DAY, flags.alias("flags"))


@dataclass(frozen=True)
class AlertSetting:
    """Named thresholds of both checks; a day with fewer than ``min_history_days`` earlier days gets no volume flag."""

    name: str
    missing_hours_threshold: int = MISSING_HOURS_THRESHOLD
    trailing_days: int = TRAILING_DAYS
    volume_drop_pct: float = VOLUME_DROP_PCT
    min_history_days: int = 1


def replay_thresholds(days: DataFrame, hourly: DataFrame, history: DataFrame, settings: Sequence[AlertSetting]) -> DataFrame:
    """``setting, ingest_date, type, severity, measure`` of every flag that each setting would have raised.

    ``measure`` is the number of bad hours or the drop ratio.  Coverage and the earlier days' volumes are computed
    once; each setting takes from them what its own window covers.
    """
    each = F.explode(F.array(*[F.struct(F.lit(s.name).alias("setting"), F.lit(s.missing_hours_threshold).alias("hours"),
                                        F.lit(s.trailing_days).alias("span"), F.lit(float(s.volume_drop_pct)).alias("drop"),
                                        F.lit(s.min_history_days).alias("least")) for s in settings]))
    bad = F.coalesce("total_bad_hours", "expected_hours")
    coverage = (hour_coverage(days, hourly, threshold=0).select("*", each.alias("s"))
                .where((F.col("severity") == "high") | (bad > F.col("s.hours")))
                .select("s.setting", DAY, F.lit("missing_hour_coverage").alias("type"), "severity", bad.cast("double").alias("measure")))
    # One row for each day of the history.
    earlier = F.collect_list(F.col("events_clean").cast("long")).over(Window.orderBy(DAY).rowsBetween(Window.unboundedPreceding, -1))
    volumes = history.select(DAY, "events_clean", earlier.alias("earlier")).select("*", each.alias("s"))
    n = F.size("earlier")
    recent = F.sort_array(F.slice("earlier", F.greatest(n - F.col("s.span"), F.lit(0)) + 1, F.col("s.span")))
    median = F.col("median")
    dropped = (volumes.where(n >= F.col("s.least")).withColumn("median", _median_of_sorted(recent)).where(median > 0)
               .withColumn("measure", (median - F.col("events_clean")) / median).where(F.col("measure") > F.col("s.drop"))
               .select("s.setting", DAY, F.lit("volume_drop_vs_trailing_median").alias("type"), F.lit("high").alias("severity"), "measure"))
    return coverage.union(dropped)
