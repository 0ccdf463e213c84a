"""Reports and jobs over small raw tables made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from dqspark.feeds import FEEDS
from dqspark.plans import queries as Q
from dqspark.plans.pipeline import days_with_deliveries
from dqspark.plans.stages import FeedStages
from dqspark.session import fresh_output_root
from dqspark.sources.raw import load_raw_feeds

D1, D2 = dt.date(2025, 12, 31), dt.date(2026, 1, 1)
CUSTOMER = dict(customer_id="c00001", email="a@b.example", created_at="2024-05-01", country="US", status="active")
EVENT = dict(event_id="e1", customer_id="c00001", event_time="2025-12-31 10:00:00", event_type="login", platform="web", session_id="s1", duration_ms="5")
ORDER = dict(order_id="o1", customer_id="c00001", order_time="2025-12-31 11:00:00", amount="5.00", currency="USD", status="paid")
ROWS = {
    "customers": [(D1, 1, CUSTOMER), (D1, 2, CUSTOMER | {"customer_id": "c00002", "email": "no address"}), (D2, 1, CUSTOMER)],
    "events": [(D1, 1, EVENT), (D1, 1, EVENT), (D1, 2, EVENT | {"event_time": "soon"}), (D1, 3, EVENT | {"event_id": None}),
               (D1, 4, EVENT | {"event_id": "e2", "customer_id": "c00002"}), (D2, 1, EVENT | {"event_id": "e3"}),
               (D2, 2, EVENT | {"event_id": "e4", "customer_id": "c00009", "session_id": "null"})],
    "orders": [(D1, 1, ORDER), (D1, 2, ORDER | {"order_id": "o2", "order_time": "2025-12-31T21:30:00-05:00", "customer_id": "c00002"}),
               (D2, 1, ORDER | {"order_id": "o3"}), (D2, 2, ORDER | {"order_id": "o4", "order_time": "never"})],
}


@pytest.fixture(scope="module")
def root(spark):
    folder = fresh_output_root(spark, "raw")
    for feed, rows in ROWS.items():
        columns = FEEDS[feed].raw_columns
        values = [tuple(r.get(c, str(day)) for c in columns) + (day, f"{feed}-{day}.csv", line) for day, line, r in rows]
        schema = ", ".join(f"{c} string" for c in columns) + ", partition_date date, file_name string, line_no long"
        spark.createDataFrame(values, schema).write.parquet(f"{folder}/{feed}_raw.parquet")
    return folder


def rows_of(frame):
    return sorted(map(tuple, frame.collect()), key=str)


def test_late_orders_count_by_utc_date(spark, root):
    assert rows_of(Q.late_order_counts(spark, root)) == [(D1, 2, 0, 1, 1, 0), (D2, 2, 1, 0, 0, 1)]


def test_sessions_count_events_and_repeats(spark, root):
    assert rows_of(Q.session_event_counts(spark, root)) == [("s1", D1, 5, 2, 2, 2), ("s1", D2, 1, 1, 0, 2)]


def test_orphan_ids_tell_quarantined_from_unknown_customers(spark, root):
    assert rows_of(Q.orphan_customer_ids(spark, root)) == [(D1, "c00002", 1, 1, True), (D2, "c00009", 1, 0, False)]


def test_file_audit_accounts_for_every_row(spark, root):
    got = {r[:2]: r[3:] for r in rows_of(Q.delivery_file_audit(spark, root))}
    assert got["events", D1] == (5, 1, 1, 2, 1)
    assert got["customers", D1] == (2, 0, 1, 1, 0)
    assert all(r[0] == sum(r[1:]) for r in got.values()) and len(got) == 6


@pytest.mark.parametrize("feed", ["customers", "events", "orders"])
def test_a_delivery_without_its_id_column_is_quarantined_whole(spark, root, feed):
    raw = load_raw_feeds(spark, root)
    key = FEEDS[feed].key
    found = FeedStages(raw.with_feed(feed, raw.feed(feed).drop(key))).validated(feed)
    assert {r.reject_reason for r in found.collect()} == {f"missing_required_columns:{key}"}


def test_duplicate_rate_over_no_columns_is_zero(spark, root):
    rates = Q.duplicate_row_rates(spark, root, subset=[])
    assert rows_of(rates) == [(D1, 0.0, 0.0), (D2, 0.0, 0.0)]


def test_a_small_day_is_one_file_per_table(spark, root):
    from dqspark.sources.store import OutputStore
    store = OutputStore(spark, fresh_output_root(spark, "files"))
    frame = spark.range(100, numPartitions=8).withColumn("ingest_date", F.lit(D1))
    store.write_days("clean/events", frame, [D1], [D1])
    stored = store.read("clean/events", frame.schema)
    assert stored.count() == 100 and len(stored.inputFiles()) == 1


@pytest.mark.parametrize("feed", ["customers", "events", "orders"])
def test_dedupe_audit_names_the_rows_that_cleaning_keeps(spark, root, feed):
    key = FEEDS[feed].key
    audit = getattr(Q, f"dedupe_{feed}")(spark, root)
    kept = getattr(Q, f"clean_{feed}")(spark, root).select("ingest_date", key, "file_name", "line_no")
    assert rows_of(audit.select("ingest_date", key, "winner_file_name", "winner_line_no")) == rows_of(kept)
    assert "Window" not in audit._jdf.queryExecution().executedPlan().toString()


def test_reject_tokens_with_their_share_of_the_day(spark, root):
    got = {r[1:4]: r[4] for r in rows_of(Q.reject_token_counts(spark, root)) if r[0] == "events"}
    assert got == {(D1, "missing_event_id", 1): 1 / 3, (D1, "orphan_customer_id", 1): 1 / 3, (D2, "orphan_customer_id", 1): 1 / 2}


def test_hourly_counts_are_read_back_from_the_store(spark, root):
    hourly = Q.hourly_event_counts(spark, root)
    hour = dt.datetime(2025, 12, 31, 10)
    assert rows_of(hourly) == [(D1, hour, 1), (D2, hour, 1)]
    assert all("metrics/hourly_events" in name for name in hourly.inputFiles())
