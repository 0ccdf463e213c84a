"""Named reports over a folder of staged raw feed tables.

Each function takes ``(spark, root)``, where ``root`` holds
``customers_raw.parquet``, ``events_raw.parquet``, ``orders_raw.parquet``
(and ``orders_redelivery.parquet``), and returns a lazy DataFrame computed
over the whole tables: every day, every row.
"""

from __future__ import annotations

import datetime as _dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..feeds import (CUSTOMERS, CUSTOMERS_EMAIL_FIRST, DAY, EVENTS, FEEDS, ORDERS, PARTITION_DATE,
                     RAW_INGEST_DATE, REJECT_REASON, Options, standardize)
from ..functions.categories import CUSTOMER_STATUS_LABELS
from ..functions.fuzzy import status_scores
from ..functions.identifiers import extract_customer_id
from ..functions.text import has_text, is_missing_text, strip, strip_lower
from ..functions.timestamps import parse_utc_timestamp
from ..functions.numeric import coerce_numeric
from ..functions import categories as C
from ..functions.identifiers import is_valid_email
from ..operators import alerts as A
from ..operators import daily as D
from ..operators import dedupe as DD
from ..operators import episodes as E
from ..operators import metrics as M
from ..operators import trailing as TR
from ..operators import validate as V
from ..session import configure, fresh_output_root
from ..sources.raw import RawFeeds, load_raw_feeds
from ..sources.store import OutputStore
from .stages import FeedStages

FEED_NAMES = ("customers", "events", "orders")


def stages(spark: SparkSession, root: str, **kw) -> FeedStages:
    configure(spark)
    return FeedStages(load_raw_feeds(spark, root), **kw)


def _union(frames):
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


# ------------------------------------------------------------------ sources

def scan_date_range(spark: SparkSession, root: str, start="2026-03-20", end="2026-03-28") -> DataFrame:
    """Rows per feed and partition date within [start, end] (start > end: none)."""
    configure(spark)
    raw = load_raw_feeds(spark, root)
    s, e = _dt.date.fromisoformat(str(start)), _dt.date.fromisoformat(str(end))
    return _union([raw.feed(n).where(F.col(PARTITION_DATE).between(s, e))
                   .groupBy(PARTITION_DATE).agg(F.count(F.lit(1)).alias("rows"))
                   .select(F.lit(n).alias("feed"), PARTITION_DATE, "rows") for n in FEED_NAMES])


# ----------------------------------------------------------- cleaned feeds

def clean_customers(spark, root):
    return stages(spark, root).cleaned("customers")


def clean_events(spark, root):
    return stages(spark, root).cleaned("events")


def clean_orders(spark, root):
    return stages(spark, root).cleaned("orders")


def dedupe_customers_email_first(spark, root):
    return stages(spark, root, customer_spec=CUSTOMERS_EMAIL_FIRST).cleaned("customers")


def dedupe_full_row(spark, root):
    st = stages(spark, root)
    parts = []
    for feed in ("events", "orders"):
        std = st.standardized(feed)
        spec = FEEDS[feed]
        total = std.groupBy(DAY).agg(F.count(F.lit(1)).alias("rows"))
        distinct = DD.distinct_rows(std, spec).groupBy(DAY).agg(F.count(F.lit(1)).alias("distinct_rows"))
        parts.append(total.join(distinct, DAY).select(F.lit(feed).alias("feed"), DAY, "rows", "distinct_rows"))
    return _union(parts)


def _audit(spark, root, feed):
    st = stages(spark, root)
    return DD.dedupe_audit(st.standardized(feed), st.specs[feed])


def dedupe_customers(spark, root):
    return _audit(spark, root, "customers")


def dedupe_events(spark, root):
    return _audit(spark, root, "events")


def dedupe_orders(spark, root):
    return _audit(spark, root, "orders")


# --------------------------------------------------------------- validation

def _stored_feeds(spark: SparkSession, root: str, feeds) -> list[DataFrame]:
    """Validate feeds and write their clean and quarantine tables by day; all rows of each feed, as stored."""
    st = stages(spark, root)
    store = OutputStore(spark, fresh_output_root(spark, "validated"))
    out = []
    for feed in feeds:
        validated = st.validated(feed).persist(StorageLevel.MEMORY_AND_DISK)
        clean, quarantine = V.split(validated)
        stored = V.union_clean_quarantine(store.replace(f"clean/{feed}", clean), store.replace(f"quarantine/{feed}", quarantine))
        validated.unpersist()
        out.append(stored.select(*validated.columns))
    return out


def validate_customers(spark, root):
    return _stored_feeds(spark, root, ["customers"])[0]


def validate_events(spark, root):
    return _stored_feeds(spark, root, ["events"])[0]


def validate_orders(spark, root):
    return _stored_feeds(spark, root, ["orders"])[0]


def union_clean_quarantine(spark, root):
    st = stages(spark, root)
    return V.union_clean_quarantine(st.clean("events"), st.quarantine("events"))


def split_clean_quarantine(spark, root):
    return _union([M.split_counts(stored, f) for f, stored in zip(FEED_NAMES, _stored_feeds(spark, root, FEED_NAMES))])



def tag_reject_reasons(spark, root):
    """Order rules on every raw order line, before dedupe."""
    st = stages(spark, root)
    std = st.standardized("orders")
    tagged = V.tag(std, ORDERS, st.customers_clean, st.options)
    return tagged.select("file_name", "line_no", DAY, "order_id", REJECT_REASON)


def keep_null_key_rows(spark, root):
    st = stages(spark, root, keep_null_keys=True)
    parts = []
    for feed in ("events", "orders"):
        key = FEEDS[feed].key
        v = st.validated(feed).where(F.col(key).isNull() | (F.col(key) == ""))
        parts.append(v.select(F.lit(feed).alias("feed"), DAY, "file_name", "line_no", REJECT_REASON))
    return _union(parts)


def flag_orphans(spark, root):
    return flag_orphans_of(stages(spark, root))


def flag_orphans_of(st: FeedStages) -> DataFrame:
    parts = []
    for feed in ("events", "orders"):
        m = V.attach_customer_match(st.cleaned(feed), st.customers_clean)
        parts.append(m.select(F.lit(feed).alias("feed"), DAY, F.col(FEEDS[feed].key).alias("id"),
                              "customer_id",
                              (has_text("customer_id") & F.col("_known_customer").isNull()).alias("is_orphan")))
    return _union(parts)


def orphan_rate(spark, root):
    st = stages(spark, root)
    return _union([M.orphan_rate(st.cleaned(f), st.customers_clean)
                   .select(F.lit(f).alias("feed"), DAY, "rows", "unmatched", "orphan_rate")
                   for f in ("events", "orders")])


def check_ranges(spark, root):
    st = stages(spark, root)
    o = st.options
    ev = st.cleaned("events").groupBy(DAY).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("duration_ms") < 0).alias("below_min"),
        F.count_if(F.col("duration_ms") > o.max_duration_ms).alias("above_max"))
    cu = st.cleaned("customers").groupBy(DAY).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.year("created_at_utc") < o.min_year).alias("below_min"),
        F.count_if(F.year("created_at_utc") > o.max_year).alias("above_max"))
    return _union([ev.select(F.lit("events").alias("feed"), DAY, "rows", "below_min", "above_max"),
                   cu.select(F.lit("customers").alias("feed"), DAY, "rows", "below_min", "above_max")])


def check_amount_status(spark, root):
    o = stages(spark, root).cleaned("orders")
    a, s = F.col("amount"), F.col("status")
    policy = (((s == "paid") & (a <= 0)) | ((s == "failed") & (a > 0))
              | (s.isin("refunded", "chargeback") & (a <= 0)))
    return o.groupBy(DAY, "status").agg(
        F.count(F.lit(1)).alias("orders"), F.count_if(a.isNull()).alias("missing_amount"),
        F.count_if(a < 0).alias("negative_amount"),
        F.count_if(F.coalesce(policy, F.lit(False))).alias("policy_violations"))


def check_partition_date(spark, root):
    st = stages(spark, root)
    parts = []
    for feed in FEED_NAMES:
        d = st.deduped(feed)
        tokens = F.array_compact(F.array(*[F.when(p, F.lit(t)) for t, p in V.partition_date_rules(FEEDS[feed])]))
        parts.append(d.select(DAY, F.explode(tokens).alias("token")).groupBy(DAY, "token")
                     .agg(F.count(F.lit(1)).alias("rows"))
                     .select(F.lit(feed).alias("feed"), DAY, "token", "rows"))
    return _union(parts)


def gate_required_columns_on(spark, raw: RawFeeds) -> DataFrame:
    """Totals and reason per feed and day for events and orders deliveries."""
    configure(spark)
    st = FeedStages(raw)
    parts = []
    for feed in ("events", "orders"):
        v = st.validated(feed)
        parts.append(v.groupBy(DAY).agg(
            F.count(F.lit(1)).alias("total"), F.count_if(F.col(REJECT_REASON).isNull()).alias("clean"),
            F.count_if(F.col(REJECT_REASON).isNotNull()).alias("quarantine"),
            F.max(REJECT_REASON).alias(REJECT_REASON))
            .select(F.lit(feed).alias("feed"), DAY, "total", "clean", "quarantine", REJECT_REASON))
    return _union(parts)


# ------------------------------------------------------------------ metrics

def volume_counts(spark, root):
    st = stages(spark, root)
    return M.volume_counts(st.run_days(), *[st.validated(f) for f in FEED_NAMES])


def quarantine_rates(spark, root):
    return M.quarantine_rates(volume_counts(spark, root))


def reject_reason_counts(spark, root):
    st = stages(spark, root)
    return _union([M.reject_reason_counts(st.validated(f), f) for f in FEED_NAMES])


def reject_token_counts(spark, root):
    st = stages(spark, root)
    return _union([M.reject_token_counts(st.validated(f), f) for f in FEED_NAMES])


def duplicate_counts(spark, root):
    st = stages(spark, root)
    return _union([M.duplicate_counts(st.standardized(f), st.specs[f]) for f in FEED_NAMES])


def hourly_event_counts(spark, root):
    hourly = M.hourly_event_counts(stages(spark, root).clean("events"))
    return OutputStore(spark, fresh_output_root(spark, "hourly")).replace("metrics/hourly_events", hourly)


def active_customers(spark, root):
    st = stages(spark, root)
    return M.active_customers(st.run_days(), st.clean("events"), st.clean("orders"))


def approx_active_customers(spark, root):
    st = stages(spark, root)
    return M.active_customers(st.run_days(), st.clean("events"), st.clean("orders"), approximate=True)


def invalid_timestamp_rates(spark, root):
    st = stages(spark, root)
    ev = st.validated("events").groupBy(DAY).agg(
        M.share_true(F.col("event_time_utc").isNull()).alias("invalid_event_timestamp_rate"))
    od = st.validated("orders").groupBy(DAY).agg(
        M.share_true(F.col("order_time_utc").isNull()).alias("invalid_order_timestamp_rate"))
    zero = F.lit(0.0)
    out = M.on_days(st.run_days(), ev, {"invalid_event_timestamp_rate": zero})
    return M.on_days(out, od, {"invalid_order_timestamp_rate": zero}).select(
        DAY, "invalid_event_timestamp_rate", "invalid_order_timestamp_rate")


def duplicate_id_rates(spark, root):
    st = stages(spark, root)
    out = st.run_days()
    for feed in ("events", "orders"):
        r = M.duplicate_id_rate(st.standardized(feed), FEEDS[feed].key)
        out = M.on_days(out, r.withColumnRenamed("rate", f"duplicate_id_rate_{feed}"),
                        {f"duplicate_id_rate_{feed}": F.lit(0.0)})
    return out.select(DAY, "duplicate_id_rate_events", "duplicate_id_rate_orders")


def duplicate_row_rates(spark, root, subset: list[str] | None = None):
    st = stages(spark, root)
    out = st.run_days()
    for feed in ("events", "orders"):
        std = st.standardized(feed)
        cols = subset if subset is not None else FEEDS[feed].value_columns(std)
        r = M.duplicate_row_rate(std, cols)
        name = f"duplicate_fullrow_rate_{feed}"
        if r is None:
            out = out.withColumn(name, F.lit(0.0))
        else:
            out = M.on_days(out, r.withColumnRenamed("rate", name), {name: F.lit(0.0)})
    return out.select(DAY, "duplicate_fullrow_rate_events", "duplicate_fullrow_rate_orders")


def null_rates(spark, root):
    st = stages(spark, root)
    out = st.run_days()
    for feed, columns in (("customers", ("email", "country")), ("orders", ("amount", "currency"))):
        shares = M.null_shares(st.validated(feed), feed, columns)
        out = M.on_days(out, shares, {n: F.lit(0.0) for n in shares.columns if n != DAY})
    return out.select(DAY, "clean_customers_email", "clean_customers_country", "clean_orders_amount",
                      "clean_orders_currency", "all_customers_email", "all_customers_country",
                      "all_orders_amount", "all_orders_currency")


def numeric_percentiles(spark, root):
    st = stages(spark, root)
    events, orders = st.checkpointed("events", "duration_ms"), st.checkpointed("orders", "amount")
    return M.percentiles(st.run_days(), V.split(events)[0], V.split(orders)[0])


def approx_numeric_percentiles(spark, root):
    st = stages(spark, root)
    return M.percentiles(st.run_days(), st.clean("events"), st.clean("orders"), approximate=True)


def category_breakdowns(spark, root):
    st = stages(spark, root)
    return _union([M.category_breakdowns(st.clean("events"), {"event_type": "event_type", "platform": "platform"}),
                   M.category_breakdowns(st.clean("orders"), {"order_status": "status"})])


def customer_breakdowns(spark, root):
    c = stages(spark, root).clean("customers")
    return _union([M.category_counts(c.where(F.col(col).isNotNull()), col, col) for col in ("country", "status")])


def daily_metrics(spark, root):
    st = stages(spark, root)
    daily = D.daily_metrics(
        st.run_days(), st.validated("customers"),
        st.checkpointed("events", "customer_id", "event_time_utc", "event_type", "platform", "duration_ms"),
        st.checkpointed("orders", "customer_id", "order_time_utc", "amount", "currency", "status"))
    return OutputStore(spark, fresh_output_root(spark, "daily")).replace("metrics/daily_metrics", daily)


def validation_report(spark, root):
    st = stages(spark, root)
    return D.validation_report(st.run_days(), {f: st.validated(f) for f in FEED_NAMES})


def _clean_volume(st: FeedStages) -> DataFrame:
    ev = st.validated("events").groupBy(DAY).agg(F.count_if(F.col(REJECT_REASON).isNull()).alias("events_clean"))
    return M.on_days(st.run_days(), ev, {"events_clean": F.lit(0).cast("long")})


def alert_hour_coverage(spark, root):
    st = stages(spark, root)
    cov = A.hour_coverage(st.run_days(), M.hourly_event_counts(st.clean("events")))
    return cov.where(F.col("severity").isNotNull())


def alert_volume_drop(spark, root):
    return A.volume_drop(_clean_volume(stages(spark, root)))


def partial_load_alerts(spark, root):
    """The flags of every day, as the daily job's alerts documents hold them."""
    st = stages(spark, root)
    return A.partial_load_alerts(st.run_days(), M.hourly_event_counts(st.clean("events")), _clean_volume(st))


#: Thresholds to compare before the daily job uses them.
ALERT_SETTINGS = (A.AlertSetting("default"), A.AlertSetting("full_history", min_history_days=7),
                  A.AlertSetting("sensitive", missing_hours_threshold=2, trailing_days=3, volume_drop_pct=0.25, min_history_days=3))


def replay_alert_thresholds(spark, root, settings=ALERT_SETTINGS):
    """Every flag that each setting would have raised on all days."""
    st = stages(spark, root)
    return A.replay_thresholds(st.run_days(), M.hourly_event_counts(st.clean("events")), _clean_volume(st), settings)


def trailing_volume_medians(spark, root):
    t = A.trailing_volume(_clean_volume(stages(spark, root)))
    return t.select(DAY, "events_clean", "trailing_days_used", F.col("trailing_median"), "drop_ratio")


def own_day_hour_coverage(spark, root, threshold: int = A.MISSING_HOURS_THRESHOLD):
    st = stages(spark, root)
    hourly = M.hourly_event_counts(st.clean("events"))
    per = hourly.groupBy(DAY).agg(
        F.count_distinct(F.when(F.to_date("hour_utc") == F.col(DAY), F.col("hour_utc"))).alias("own_hours"),
        F.count(F.lit(1)).alias("_rows"))
    j = st.run_days().join(per, DAY, "left")
    own = F.coalesce(F.col("own_hours"), F.lit(0)).cast("long")
    missing = (F.lit(A.EXPECTED_HOURS) - own).cast("long")
    sev = F.when(F.col("_rows").isNull(), "high").when(missing > threshold, "medium")
    return j.select(DAY, own.alias("own_hours"), missing.alias("missing_hours"), sev.alias("severity"))


def trailing_active_customers(spark, root):
    """Distinct customers active in the last 7 and 28 days, merged from each day's stored bitmap."""
    st = stages(spark, root)
    store = OutputStore(spark, fresh_output_root(spark, "active"))
    stored = store.replace("metrics/customer_bitmaps", TR.customer_bitmaps(st.clean("events"), st.clean("orders")))
    return TR.trailing_active_customers(st.run_days(), stored)


def trailing_percentiles(spark, root):
    """Approximate percentiles of durations and amounts over the last 7 and 28 days, merged from each day's stored sketch."""
    st = stages(spark, root)
    store = OutputStore(spark, fresh_output_root(spark, "sketches"))
    return TR.trailing_percentiles(st.run_days(), store.replace("metrics/value_sketches", TR.value_sketches(st.clean("events"), st.clean("orders"))))


def unmapped_category_values(spark, root):
    """Category texts that standardization doesn't know, with the rows each one quarantines, to decide which aliases to add."""
    st = stages(spark, root)
    parts = []
    for feed, columns in (("customers", ("country", "status")), ("events", ("platform",)), ("orders", ("currency", "status"))):
        # Copies of a delivered line are equal, so any of them tells the line's raw cells.
        lines = st.raw.feed(feed).groupBy(F.col(PARTITION_DATE).alias(DAY), "file_name", "line_no").agg(
            *(F.first(F.nullif(strip_lower(c), F.lit(""))).alias(f"_raw_{c}") for c in columns))
        unknown = [F.when(F.col(c).isNull(), F.struct(F.lit(c).alias("column_name"), F.col(f"_raw_{c}").alias("value"))) for c in columns]
        rows = (st.validated(feed).join(lines, [DAY, "file_name", "line_no"])
                .select(DAY, REJECT_REASON, F.explode(F.array_compact(F.array(*unknown))).alias("_each")))
        parts.append(rows.groupBy(F.lit(feed).alias("feed"), "_each.column_name", "_each.value").agg(
            F.count("*").alias("rows"), F.count_if(~F.contains(REJECT_REASON, F.lit("|"))).alias("only_reason"),
            F.min(DAY).alias("first_date"), F.max(DAY).alias("last_date")))
    return _union(parts)


def missing_hours_list(spark, root):
    st = stages(spark, root)
    ev = st.clean("events").where(F.to_date("event_time_utc") == F.col(DAY))
    covered = ev.groupBy(DAY).agg(F.collect_set(F.hour("event_time_utc")).alias("_h"))
    j = st.run_days().join(covered, DAY, "left")
    hours = F.sequence(F.lit(0), F.lit(23))
    return j.select(DAY, F.filter(hours, lambda h: ~F.coalesce(F.array_contains(F.col("_h"), h),
                                                               F.lit(False))).alias("missing_hours"))


# ------------------------------------------------------- cross-day reports

def late_event_counts(spark, root):
    ev = stages(spark, root).cleaned("events")
    d = F.to_date("event_time_utc")
    return ev.groupBy(DAY).agg(
        F.count(F.lit(1)).alias("events"), F.count_if(d < F.col(DAY)).alias("earlier_day"),
        F.count_if(d == F.col(DAY)).alias("on_day"), F.count_if(d > F.col(DAY)).alias("later_day"),
        F.count_if(d.isNull()).alias("no_time"))


def late_order_counts(spark, root):
    """Per day, deduped orders whose UTC order date lies before, on or after the ingest date, or is unknown."""
    orders = stages(spark, root).cleaned("orders")
    date = F.to_date("order_time_utc")
    return orders.groupBy(DAY).agg(
        F.count(F.lit(1)).alias("orders"), F.count_if(date < F.col(DAY)).alias("earlier_day"),
        F.count_if(date == F.col(DAY)).alias("on_day"), F.count_if(date > F.col(DAY)).alias("later_day"),
        F.count_if(date.isNull()).alias("no_time"))


def session_event_counts(spark, root):
    """Rows, distinct events and repeats per session and day, to find sessions split across days or delivered twice.

    Events are counted first, so a session is only ever a few partial counts in one task.
    """
    configure(spark)
    events = load_raw_feeds(spark, root).events.where(has_text("session_id"))
    event_id = F.when(has_text("event_id"), strip("event_id"))
    per_event = events.groupBy(strip("session_id").alias("session_id"), F.col(PARTITION_DATE).alias(DAY), event_id.alias("_event")).count()
    per_day = per_event.groupBy("session_id", DAY).agg(
        F.sum("count").alias("rows"), F.count("_event").alias("events"),
        F.coalesce(F.sum(F.when(F.col("_event").isNotNull(), F.col("count") - 1)), F.lit(0)).alias("repeated_rows"))
    dates = F.count(F.lit(1)).over(Window.partitionBy("session_id"))
    return per_day.withColumn("ingest_dates", dates)


def orphan_customer_ids(spark, root):
    """Unknown customer ids of each day with their event and order rows, and whether the day's snapshot had them at all."""
    st = stages(spark, root)
    rows = flag_orphans_of(st).where("is_orphan").groupBy(DAY, "customer_id").agg(
        F.count_if(F.col("feed") == "events").alias("event_rows"), F.count_if(F.col("feed") == "orders").alias("order_rows"))
    delivered = (st.validated("customers").where(has_text("customer_id")).select(DAY, "customer_id").distinct()
                 .withColumn("_delivered", F.lit(True)))
    return rows.join(delivered, [DAY, "customer_id"], "left").select(
        DAY, "customer_id", "event_rows", "order_rows", F.coalesce("_delivered", F.lit(False)).alias("in_snapshot"))


def delivery_file_audit(spark, root):
    """Account for every delivered row of a file: repeated, clean, quarantined, or superseded by another line with its id."""
    st = stages(spark, root)
    parts = []
    for feed in FEED_NAMES:
        lines = st.raw.feed(feed).groupBy(F.col(PARTITION_DATE).alias(DAY), "file_name", "line_no").count()
        files = lines.groupBy(DAY, "file_name").agg(F.sum("count").alias("rows"), F.sum(F.col("count") - 1).alias("repeated"))
        clean = F.col(REJECT_REASON).isNull()
        kept = st.validated(feed).groupBy(DAY, "file_name").agg(F.count_if(clean).alias("clean"), F.count_if(~clean).alias("quarantined"))
        both = files.join(kept, [DAY, "file_name"], "left").fillna(0, ["clean", "quarantined"])
        parts.append(both.select(F.lit(feed).alias("feed"), DAY, "file_name", "rows", "repeated", "clean", "quarantined",
                                 (F.col("rows") - F.col("repeated") - F.col("clean") - F.col("quarantined")).alias("superseded")))
    return _union(parts)


def cross_day_duplicate_ids(spark, root):
    ev = stages(spark, root).cleaned("events").where(has_text("event_id"))
    t = F.col("event_time_utc")
    g = ev.groupBy("event_id").agg(
        F.count_distinct(DAY).alias("days"), F.min(DAY).alias("first_ingest_date"),
        F.max(DAY).alias("last_ingest_date"), F.count_if(t.isNull()).alias("_nulls"),
        F.count(F.lit(1)).alias("_rows"), F.min(t).alias("_tmin"), F.max(t).alias("_tmax"))
    same = (F.col("_nulls") == F.col("_rows")) | ((F.col("_nulls") == 0) & (F.col("_tmin") == F.col("_tmax")))
    return g.where(F.col("days") >= 2).select("event_id", "days", "first_ingest_date", "last_ingest_date",
                                               same.alias("same_time"))


def customer_snapshot_changes(spark, root):
    c = stages(spark, root).clean("customers")
    w = Window.partitionBy("customer_id").orderBy(DAY)
    cols = ("email", "country", "status")
    prev = c.select("customer_id", DAY, *cols, F.lag(DAY).over(w).alias("previous_ingest_date"),
                    *[F.lag(x).over(w).alias(f"_p_{x}") for x in cols])
    changed = F.array_compact(F.array(*[F.when(~F.col(x).eqNullSafe(F.col(f"_p_{x}")), F.lit(x)) for x in cols]))
    return (prev.where(F.col("previous_ingest_date").isNotNull())
            .select("customer_id", DAY, "previous_ingest_date", changed.alias("changed_columns"))
            .where(F.size("changed_columns") > 0))


def current_customers(spark, root):
    c = stages(spark, root).clean("customers")
    row = F.struct(DAY, "email", "country", "status", "created_at_utc")
    g = c.groupBy("customer_id").agg(F.max_by(row, DAY).alias("_r"), F.count(F.lit(1)).alias("clean_days"))
    return g.select("customer_id", F.col("_r.ingest_date").alias("last_clean_date"), "_r.email", "_r.country",
                    "_r.status", "_r.created_at_utc", "clean_days")


def customer_quarantine_episodes(spark, root):
    """Each period for which a customer was quarantined, why, and the events and orders that it held back."""
    st = stages(spark, root)
    return E.quarantine_episodes(*(st.validated(feed) for feed in FEED_NAMES))


def clean_order_amounts(spark, root):
    o = stages(spark, root).clean("orders")
    return o.groupBy(DAY, "currency", "status").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("amount").alias("amount_sum"), F.max("amount").alias("amount_max"))


def customer_id_repairs(spark, root):
    configure(spark)
    raw = load_raw_feeds(spark, root)
    parts = []
    for feed in FEED_NAMES:
        c = F.col("customer_id")
        x = extract_customer_id(c)
        kind = (F.when(x.isNull(), "unusable").when(c == x, "canonical")
                .when(strip_lower(c) == x, "normalized").otherwise("extracted"))
        parts.append(raw.feed(feed).groupBy(PARTITION_DATE, kind.alias("kind")).agg(F.count(F.lit(1)).alias("rows"))
                     .select(F.lit(feed).alias("feed"), PARTITION_DATE, "kind", "rows"))
    return _union(parts)


# --------------------------------------------------- column-level reports

def standardize_text(spark, root):
    configure(spark)
    raw = load_raw_feeds(spark, root)
    ev = raw.events.select(F.lit("events").alias("feed"), "file_name", "line_no", strip("event_id").alias("id"),
                           strip("session_id").alias("session_id"), strip_lower("event_type").alias("event_type"))
    od = raw.orders.select(F.lit("orders").alias("feed"), "file_name", "line_no", strip("order_id").alias("id"),
                           F.lit(None).cast("string").alias("session_id"),
                           F.lit(None).cast("string").alias("event_type"))
    return ev.unionByName(od)


def flag_missing_text(spark, root):
    configure(spark)
    ev = load_raw_feeds(spark, root).events
    cols = ("customer_id", "event_type", "session_id")
    return ev.select("file_name", "line_no", *[is_missing_text(c).alias(f"{c}_missing") for c in cols],
                     *[has_text(c).alias(f"has_{c}") for c in cols])


def flag_valid_email(spark, root):
    configure(spark)
    c = load_raw_feeds(spark, root).customers
    return c.select("file_name", "line_no", strip("email").alias("email"), is_valid_email("email").alias("email_valid"))


def _mapped(spark, root, feed, column, fn):
    configure(spark)
    df = load_raw_feeds(spark, root).feed(feed)
    return df.select("file_name", "line_no", F.col(column).alias(f"raw_{column}"), fn(column).alias(column))


def standardize_currency(spark, root):
    return _mapped(spark, root, "orders", "currency", C.standardize_currency)


def standardize_platform(spark, root):
    return _mapped(spark, root, "events", "platform", C.standardize_platform)


def standardize_country(spark, root):
    return _mapped(spark, root, "customers", "country", C.standardize_country)


def standardize_order_status(spark, root):
    return _mapped(spark, root, "orders", "status", C.standardize_order_status)


def fuzzy_standardize_status(spark, root, threshold: float = 0.80):
    configure(spark)
    v = load_raw_feeds(spark, root).customers.select(F.col("status").alias("raw_status")).distinct()
    scored = v.withColumn("_s", status_scores("raw_status"))
    names = [f"score_{lab}" for lab in CUSTOMER_STATUS_LABELS]
    best = None
    for lab, n in reversed(list(zip(CUSTOMER_STATUS_LABELS, names))):
        others = [F.col(f"_s.{m}") for m in names]
        cond = F.col(f"_s.{n}") >= F.greatest(*others)
        best = F.when(cond, F.lit(lab)) if best is None else F.when(cond, F.lit(lab)).otherwise(best)
    top = F.greatest(*[F.col(f"_s.{n}") for n in names])
    status = F.when(top >= threshold, best)
    return scored.select("raw_status", status.alias("status"), *[F.col(f"_s.{n}").alias(n) for n in names])


def extract_customer_id_values(spark, root):
    configure(spark)
    raw = load_raw_feeds(spark, root)
    ids = _union([raw.feed(f).select(F.col("customer_id").alias("raw_customer_id")) for f in FEED_NAMES]).distinct()
    return ids.select("raw_customer_id", extract_customer_id("raw_customer_id").alias("customer_id"))


def standardize_timestamps(spark, root, max_year: int | None = None):
    configure(spark)
    raw = load_raw_feeds(spark, root)
    vals = _union([raw.customers.select(F.col("created_at").alias("raw_time")),
                   raw.events.select(F.col("event_time").alias("raw_time")),
                   raw.orders.select(F.col("order_time").alias("raw_time"))]).distinct()
    return vals.select("raw_time", parse_utc_timestamp("raw_time", max_year).alias("time_utc"))


def coerce_numeric_values(spark, root):
    configure(spark)
    raw = load_raw_feeds(spark, root)
    vals = raw.events.select(F.col("duration_ms").alias("raw_value")).unionByName(
        raw.orders.select(F.col("amount").alias("raw_value"))).distinct()
    return vals.select("raw_value", coerce_numeric("raw_value").alias("value"))


def stamp_ingest_date(spark, root):
    configure(spark)
    raw = load_raw_feeds(spark, root)
    parts = []
    for feed in FEED_NAMES:
        df = raw.feed(feed)
        parts.append(df.select(
            F.lit(feed).alias("feed"), "file_name", "line_no", F.col(PARTITION_DATE).alias(DAY),
            F.col("ingest_date").alias("raw_ingest_date"),
            F.coalesce(strip("ingest_date") == F.date_format(PARTITION_DATE, "yyyy-MM-dd"),
                       F.lit(False)).alias("date_matches")))
    return _union(parts)
