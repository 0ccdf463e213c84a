"""The daily metrics row and the validation report, composed from metrics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..feeds import DAY, REJECT_REASON, FeedSpec
from . import metrics as M

DAILY_METRICS_COLUMNS = (
    "ingest_date", "customers_total", "customers_clean", "customers_quarantine",
    "events_total", "events_clean", "events_quarantine", "orders_total", "orders_clean",
    "orders_quarantine", "active_customers_events", "active_customers_orders",
    "quarantine_rate_customers", "quarantine_rate_events", "quarantine_rate_orders",
    "invalid_event_timestamp_rate", "invalid_order_timestamp_rate",
    "orphan_customer_rate_events", "orphan_customer_rate_orders",
    "duplicate_id_rate_events", "duplicate_id_rate_orders",
    "duplicate_fullrow_rate_events", "duplicate_fullrow_rate_orders",
    "null_rate_customers_email", "null_rate_customers_country",
    "null_rate_orders_amount", "null_rate_orders_currency",
    "duration_ms_p50", "duration_ms_p95", "amount_p50", "amount_p95",
    "events_by_event_type", "events_by_platform", "orders_by_status",
)

DAILY_METRICS_SCHEMA = T.StructType(
    [T.StructField("ingest_date", T.DateType())]
    + [T.StructField(c, T.LongType()) for c in DAILY_METRICS_COLUMNS[1:12]]
    + [T.StructField(c, T.DoubleType()) for c in DAILY_METRICS_COLUMNS[12:31]]
    + [T.StructField(c, M.COUNT_MAP) for c in DAILY_METRICS_COLUMNS[31:]])


def _clean(v: DataFrame) -> DataFrame:
    return v.where(F.col(REJECT_REASON).isNull())


def feed_pass(validated: DataFrame, prefix: str, extra: dict) -> DataFrame:
    """One aggregation pass per feed: volumes plus feed-specific shares."""
    clean = F.col(REJECT_REASON).isNull()
    aggs = [F.count(F.lit(1)).alias(f"{prefix}_total"), F.count_if(clean).alias(f"{prefix}_clean"),
            F.count_if(~clean).alias(f"{prefix}_quarantine")]
    aggs += [a.alias(n) for n, a in extra.items()]
    return validated.groupBy(DAY).agg(*aggs)


def daily_metrics(days: DataFrame, customers: DataFrame, events: DataFrame, orders: DataFrame,
                  approximate: bool = False,
                  duplicate_sources: tuple[DataFrame, DataFrame] | None = None,
                  known_customers: bool = True) -> DataFrame:
    """One 34-column row per run day from the validated feeds.

    Orphan rates are measured on clean rows.  Validation leaves none there, so they are 0.0 without a look at the rows; turn
    ``known_customers`` off for rows that became clean in another way.

    Duplicate rates are measured on the deduped rows, where each id occurs
    once per day, so they are 0.0; pass ``duplicate_sources`` (standardized
    events and orders before dedupe) to measure them there instead.
    """
    clean = F.col(REJECT_REASON).isNull()
    zero_l, zero_d = F.lit(0).cast("long"), F.lit(0.0)

    def clean_null_share(c):
        return F.coalesce(F.try_divide(F.count_if(clean & F.col(c).isNull()).cast("double"),
                                       F.count_if(clean).cast("double")), zero_d)

    def share_all(pred):
        return F.coalesce(F.avg(pred.cast("double")), zero_d)

    c = feed_pass(customers, "customers", {
        "null_rate_customers_email": clean_null_share("email"),
        "null_rate_customers_country": clean_null_share("country")})
    e = feed_pass(events, "events", {
        "active_customers_events": F.count_distinct(F.when(clean, F.col("customer_id"))),
        "invalid_event_timestamp_rate": share_all(F.col("event_time_utc").isNull())})
    o = feed_pass(orders, "orders", {
        "active_customers_orders": F.count_distinct(F.when(clean, F.col("customer_id"))),
        "invalid_order_timestamp_rate": share_all(F.col("order_time_utc").isNull()),
        "null_rate_orders_amount": clean_null_share("amount"),
        "null_rate_orders_currency": clean_null_share("currency")})
    if approximate:
        e = e.drop("active_customers_events")
        o = o.drop("active_customers_orders")

    clean_c, clean_e, clean_o = _clean(customers), _clean(events), _clean(orders)
    parts = [c, e, o]
    if approximate:
        parts.append(M.active_customers(days, clean_e, clean_o, approximate=True))
    if not known_customers:
        parts += [M.orphan_rate(rows, clean_c).select(DAY, F.col("orphan_rate").alias(f"orphan_customer_rate_{name}"))
                  for name, rows in (("events", clean_e), ("orders", clean_o))]

    if duplicate_sources is not None:
        std_e, std_o = duplicate_sources
        for name, df, key in (("events", std_e, "event_id"), ("orders", std_o, "order_id")):
            parts.append(M.duplicate_id_rate(df, key).withColumnRenamed("rate", f"duplicate_id_rate_{name}"))
            full = M.duplicate_row_rate(df, [x for x in df.columns if x not in ("file_name", "line_no", "_raw_ingest_date")])
            parts.append(full.withColumnRenamed("rate", f"duplicate_fullrow_rate_{name}"))

    parts.append(M.percentiles_by_day(clean_e, clean_o, approximate))
    for rows, columns in ((clean_e, {"events_by_event_type": "event_type", "events_by_platform": "platform"}),
                          (clean_o, {"orders_by_status": "status"})):
        counts = M.category_breakdowns(rows, columns)
        entry = lambda name: F.when(F.col("breakdown") == name, F.struct("category", "rows"))
        parts.append(counts.groupBy(DAY).agg(*(F.map_from_entries(F.collect_list(entry(name))).alias(name) for name in columns)))

    # Each part has at most one row per day, so one small shuffle puts them side by side.
    stacked = days.select(DAY, F.lit(True).alias("_run"))
    for part in parts:
        stacked = stacked.unionByName(part, allowMissingColumns=True)
    out = stacked.groupBy(DAY).agg(*[F.first(name, ignorenulls=True).alias(name) for name in stacked.columns if name != DAY]).where("_run")

    def value(field: T.StructField) -> Column:
        if field.name.startswith("quarantine_rate_"):
            feed = field.name.removeprefix("quarantine_rate_")
            return M.rate(F.col(f"{feed}_quarantine"), F.col(f"{feed}_total"))
        none = zero_l if isinstance(field.dataType, T.LongType) else zero_d if isinstance(field.dataType, T.DoubleType) else M.empty_count_map()
        return F.coalesce(field.name, none) if field.name in stacked.columns else none

    return out.select(DAY, *[value(f).cast(f.dataType).alias(f.name) for f in DAILY_METRICS_SCHEMA.fields[1:]])


REPORT_COLUMNS = ("ingest_date", "feed", "total", "clean", "quarantine", "by_reason", "dup_full_row", "dup_id")


def validation_report(days: DataFrame, validated: dict[str, DataFrame],
                      duplicate_sources: dict[str, tuple[DataFrame, FeedSpec]] | None = None) -> DataFrame:
    """Per run day and feed: volumes, counts by whole reason, duplicate counts.

    Duplicate counts are measured on the deduped rows (hence 0) unless
    ``duplicate_sources`` maps a feed to its standardized rows and spec.
    """
    parts = []
    for feed in ("customers", "events", "orders"):
        v = validated[feed]
        r = days.join(M.volume_by_reason(v), DAY, "left")
        if duplicate_sources and feed in duplicate_sources:
            std, spec = duplicate_sources[feed]
            r = r.join(M.duplicate_counts(std, spec).select(
                DAY, F.col("full_row_rows").alias("dup_full_row"), F.col("id_rows").alias("dup_id")), DAY, "left")
        else:
            r = r.withColumns({"dup_full_row": F.lit(0).cast("long"), "dup_id": F.lit(0).cast("long")})
        parts.append(r.select(
            DAY, F.lit(feed).alias("feed"),
            *[F.coalesce(F.col(k), F.lit(0).cast("long")).alias(k) for k in ("total", "clean", "quarantine")],
            F.coalesce(F.col("by_reason"), M.empty_count_map()).alias("by_reason"),
            F.coalesce("dup_full_row", F.lit(0).cast("long")).alias("dup_full_row"),
            F.coalesce("dup_id", F.lit(0).cast("long")).alias("dup_id")))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def report_documents(report: DataFrame, dup_names: dict[str, tuple[str, str]]) -> DataFrame:
    """One JSON validation-report document per day from :func:`validation_report` rows."""
    def section(feed):
        full, ident = dup_names[feed]
        r = F.col(f"_{feed}")
        return F.struct(r.total.alias("total"), r.clean.alias("clean"), r.quarantine.alias("quarantine"),
                        r.by_reason.alias("by_reason"),
                        F.struct(r.dup_full_row.alias(full), r.dup_id.alias(ident)).alias("duplicates")).alias(feed)
    per = report.groupBy(DAY).agg(*[
        F.first(F.when(F.col("feed") == f, F.struct("total", "clean", "quarantine", "by_reason",
                                                     "dup_full_row", "dup_id")), ignorenulls=True).alias(f"_{f}")
        for f in ("customers", "events", "orders")])
    doc = F.struct(F.date_format(DAY, "yyyy-MM-dd").alias("ingest_date"),
                   *[section(f) for f in ("customers", "events", "orders")])
    return per.select(DAY, F.to_json(doc).alias("document"))


def alert_documents(alerts: DataFrame) -> DataFrame:
    """One JSON alerts document per day; null detail fields are omitted."""
    doc = F.struct(F.date_format(DAY, "yyyy-MM-dd").alias("ingest_date"), F.col("flags"))
    return alerts.select(DAY, F.to_json(doc).alias("document"))
