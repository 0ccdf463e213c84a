"""The daily job: raw feeds of one or many ingest dates to every stored output.

``process_days`` is one plan over all requested days: each feed is cleaned,
de-duplicated and validated once, written, and read back (a written table cuts
the lineage).  Customers come first, as events and orders check orphans against
them; hourly and daily metrics, the validation report and the alerts come last.  Alerts read the stored
metrics history after the day's upsert, so earlier runs' days count.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..feeds import CUSTOMERS, DAY, EVENTS, FEEDS, ORDERS, PARTITION_DATE, REJECT_REASON, Options
from ..operators import alerts as A
from ..operators import daily as D
from ..operators import metrics as M
from ..operators import validate as V
from ..session import configure
from ..sources.raw import RawFeeds
from ..sources.store import DOCUMENT_SCHEMA, OutputStore
from .stages import FeedStages

DUP_NAMES = {s.name: s.duplicate_fields for s in (CUSTOMERS, EVENTS, ORDERS)}
HOURLY_SCHEMA = T.StructType([T.StructField(DAY, T.DateType()), T.StructField("hour_utc", T.TimestampType()),
                              T.StructField("event_count", T.LongType())])


def _to_date(d) -> _dt.date:
    return d if isinstance(d, _dt.date) else _dt.date.fromisoformat(str(d))


def resolve_days(date=None, start=None, end=None) -> list[_dt.date]:
    """A single date wins; else the inclusive calendar range start..end.

    Raises before anything is written when only one range end is given.
    """
    if date is not None:
        return [_to_date(date)]
    if start is None or end is None:
        raise ValueError("give either a date or both start and end")
    s, e = _to_date(start), _to_date(end)
    return [s + _dt.timedelta(days=i) for i in range((e - s).days + 1)]


def days_with_deliveries(raw: RawFeeds, days: Sequence[_dt.date] | None = None) -> list[_dt.date]:
    """Days, of the requested ones or of all, for which at least one feed delivered rows (small result)."""
    if days is not None and not days:
        return []
    r = raw if days is None else raw.for_days(days)
    found = (r.customers.select(PARTITION_DATE).unionByName(r.events.select(PARTITION_DATE))
             .unionByName(r.orders.select(PARTITION_DATE)).distinct().collect())
    return sorted(row[0] for row in found)


def table_schema(df: DataFrame) -> T.StructType:
    return df.schema


def process_days(spark: SparkSession, raw: RawFeeds, out_root: str, days: Sequence[_dt.date],
                 options: Options | None = None, feeds: Sequence[str] = tuple(FEEDS)) -> DataFrame:
    """Run the job for ``days`` (each treated as a delivery; empty feeds allowed).

    ``feeds`` names the feeds to process; of the others the stored rows stay and are counted as they are.  New customers
    change which events and orders are orphans, so they can't be processed alone.  Rows of erased customers are not stored again.
    Returns the validation report rows of those days, read back from the store.
    """
    configure(spark)
    if "customers" in feeds and set(feeds) != set(FEEDS):
        raise ValueError("customers can only be processed together with events and orders")
    days = sorted({_to_date(d) for d in days})
    store = OutputStore(spark, out_root)
    if not days:
        return _read_report(store, days)
    raw_days = raw.for_days(days)
    stages = FeedStages(raw_days, options, days_in_plan=len(days))

    validated, clean_customers = {}, None
    for feed in ("customers", "events", "orders"):
        if feed in feeds:
            tagged = stages.customers_validated if feed == "customers" else with_all_columns(stages._tag(feed, clean_customers), feed)
            tagged = store.without_erased(tagged).persist(StorageLevel.MEMORY_AND_DISK)
            write_split(store, feed, tagged, days, row_counts(tagged))
            tagged.unpersist()
            schema = V.split(tagged)[0].schema
        else:
            schema = stages.cleaned(feed).schema
        # What follows reads the stored rows: few columns of them, and nothing is computed again if an executor is lost.
        validated[feed] = stored_rows(store, feed, schema).where(F.col(DAY).isin(days))
        if feed == "customers":
            clean_customers = store.read("clean/customers", schema).where(F.col(DAY).isin(days))

    # Stored rows may have been released for a customer of a later day.
    write_metrics(store, days, validated, known_customers=set(feeds) == set(FEEDS))
    write_alerts(store, days)
    return _read_report(store, days)


def quarantine_schema(clean: T.StructType) -> T.StructType:
    """The columns of a feed's quarantine table, whose clean table has those of ``clean``."""
    return T.StructType([*clean.fields, T.StructField(REJECT_REASON, T.StringType())])


def stored_rows(store: OutputStore, feed: str, schema: T.StructType) -> DataFrame:
    """All stored rows of a feed, whose clean table has ``schema``; clean ones have no reject reason."""
    return V.union_clean_quarantine(store.read(f"clean/{feed}", schema), store.read(f"quarantine/{feed}", quarantine_schema(schema)))


def with_all_columns(rows: DataFrame, feed: str) -> DataFrame:
    """The rows with nulls in place of columns that a delivery lacked, so that all days are stored and counted alike."""
    kinds = {"email_valid": "boolean", "duration_ms": "double", "amount": "double"}
    absent = [c for c in FEEDS[feed].columns if c not in rows.columns]
    rows = rows.withColumns({c: F.lit(None).cast("timestamp" if c.endswith("_utc") else kinds.get(c, "string")) for c in absent})
    return rows.select(*FEEDS[feed].output_columns(rows), REJECT_REASON)


def write_metrics(store: OutputStore, days: Sequence[_dt.date], validated: dict[str, DataFrame], known_customers: bool = True) -> None:
    """Hourly counts, the daily row and the validation report of ``days`` from the tagged rows of all three feeds.

    ``known_customers`` says that every clean event and order has a clean customer of its own day.
    """
    spine = store.spark.createDataFrame([(d,) for d in days], T.StructType([T.StructField(DAY, T.DateType())]))
    hourly = M.hourly_event_counts(V.split(validated["events"])[0]).checkpoint()
    store.write_days("metrics/hourly_events", hourly, days, [r[0] for r in hourly.select(DAY).distinct().collect()])
    daily = D.daily_metrics(spine, validated["customers"], validated["events"], validated["orders"], known_customers=known_customers)
    store.write_days("metrics/daily_metrics", daily, days, days)
    report = D.validation_report(spine, validated)
    store.write_days("reports/validation_report", D.report_documents(report, DUP_NAMES), days, days)


def write_alerts(store: OutputStore, days: Sequence[_dt.date], only_changed: bool = False) -> None:
    """The alerts documents of ``days`` from the stored metrics of these and all earlier days.

    With ``only_changed``, documents that equal the stored ones are not written again.
    """
    spine = store.spark.createDataFrame([(d,) for d in days], T.StructType([T.StructField(DAY, T.DateType())]))
    history = store.read("metrics/daily_metrics", D.DAILY_METRICS_SCHEMA).select(DAY, "events_clean")
    stored_hourly = store.read("metrics/hourly_events", HOURLY_SCHEMA).where(F.col(DAY).isin(list(days)))
    documents = D.alert_documents(A.partial_load_alerts(spine, stored_hourly, history))
    if only_changed:
        stored = store.read("reports/alerts", DOCUMENT_SCHEMA).withColumnRenamed("value", "document")
        documents = documents.join(stored, [DAY, "document"], "left_anti").checkpoint()
        days = [r[0] for r in documents.select(DAY).collect()]
    store.write_days("reports/alerts", documents, days, days)


def row_counts(validated: DataFrame) -> dict[_dt.date, tuple[int, int]]:
    """(quarantine, clean) rows per day; a small driver-side result."""
    rows = validated.groupBy(DAY).agg(F.count_if(F.col(REJECT_REASON).isNotNull()).alias("q"),
                                      F.count_if(F.col(REJECT_REASON).isNull()).alias("c")).collect()
    return {r[DAY]: (r["q"], r["c"]) for r in rows}


def write_split(store: OutputStore, feed: str, validated: DataFrame, days, counts) -> None:
    store.write_split(feed, *V.split(validated), days, counts)


REPORT_DOC_SCHEMA = T.StructType([
    T.StructField("ingest_date", T.StringType()),
    *[T.StructField(f, T.StructType([
        T.StructField("total", T.LongType()), T.StructField("clean", T.LongType()),
        T.StructField("quarantine", T.LongType()),
        T.StructField("by_reason", T.MapType(T.StringType(), T.LongType())),
        T.StructField("duplicates", T.MapType(T.StringType(), T.LongType()))]))
      for f in ("customers", "events", "orders")]])


def report_rows(documents: DataFrame) -> DataFrame:
    """Validation report documents back to one row per day and feed."""
    parsed = documents.select(DAY, F.from_json("value", REPORT_DOC_SCHEMA).alias("r"))
    parts = []
    for feed in ("customers", "events", "orders"):
        full, ident = DUP_NAMES[feed]
        s = F.col(f"r.{feed}")
        parts.append(parsed.select(
            DAY, F.lit(feed).alias("feed"), s.total.alias("total"), s.clean.alias("clean"),
            s.quarantine.alias("quarantine"), s.by_reason.alias("by_reason"),
            s.duplicates[full].alias("dup_full_row"), s.duplicates[ident].alias("dup_id")))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def _read_report(store: OutputStore, days) -> DataFrame:
    docs = store.read("reports/validation_report", DOCUMENT_SCHEMA)
    if days:
        docs = docs.where(F.col(DAY).isin(list(days)))
    return report_rows(docs)


def process_day(spark: SparkSession, raw: RawFeeds, out_root: str, ingest_date,
                options: Options | None = None) -> DataFrame:
    """One ingest date (an empty feed is a zero-row delivery, not an error)."""
    return process_days(spark, raw, out_root, [_to_date(ingest_date)], options)


def backfill_range(spark: SparkSession, raw: RawFeeds, out_root: str, date=None, start=None, end=None,
                   options: Options | None = None) -> DataFrame:
    """Every calendar day of the range that has deliveries, as one job.

    Returns one row per processed day: clean counts per feed and the types
    of the day's alert flags in order.
    """
    calendar = resolve_days(date, start, end)
    days = days_with_deliveries(raw, calendar)
    process_days(spark, raw, out_root, days, options)
    return backfill_summary(OutputStore(spark, out_root), days)


def backfill_summary(store: OutputStore, days) -> DataFrame:
    daily = store.read("metrics/daily_metrics", D.DAILY_METRICS_SCHEMA).where(F.col(DAY).isin(list(days)))
    alerts = store.read("reports/alerts", DOCUMENT_SCHEMA).where(F.col(DAY).isin(list(days)))
    flags = alerts.select(DAY, F.from_json("value", "flags array<struct<type string>>").alias("a")).select(
        DAY, F.transform(F.col("a.flags"), lambda f: f["type"]).alias("flag_types"))
    return daily.select(DAY, "customers_clean", "events_clean", "orders_clean").join(flags, DAY, "left")
