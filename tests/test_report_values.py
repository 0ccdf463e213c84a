"""Every value of the daily reports on two small days made up for the test, worked out by hand."""

import datetime as dt

import pytest

from dqspark.feeds import DAY, FEEDS
from dqspark.operators.daily import DAILY_METRICS_COLUMNS
from dqspark.plans import queries
from dqspark.session import fresh_output_root

D1, D2 = dt.date(2026, 3, 2), dt.date(2026, 3, 3)
TEXT = "2026-03-02"

CUSTOMERS = [
    ("c00001", "a@example.org", "2025-01-01", "US", "active", TEXT, D1),
    ("c00002", "b@example.org", "2025-01-01", "uk", "inactive", None, D1),
    ("c00003", "no address", "2025-01-01", "IN", "banned", "2099-01-01", D1),
    ("c00001", "a@example.org", "2025-01-01", "Mars", "active", "2026-03-03", D2),
]
EVENTS = [
    ("e1", "c00001", "2026-03-02 10:00:00", "login", "web", None, "100", TEXT, D1),
    ("e2", "c00001", "2026-03-02 11:00:00", "LOGIN", "iPhone", None, "300", None, D1),
    ("e3", "c00002", "2026-03-02 11:30:00", "error", "web", None, None, TEXT, D1),
    ("e4", "c00009", "2026-03-02 12:00:00", "login", "web", None, "5", TEXT, D1),
    ("e5", "c00001", "bad-ts", "login", "web", None, "5", TEXT, D1),
    ("e1", "c00001", "2026-03-02 10:00:00", "login", "web", None, "100", TEXT, D1),
]
ORDERS = [
    ("o1", "c00001", "2026-03-02 10:00:00", "10.00", "$", "paid", TEXT, D1),
    ("o2", "c00002", "2026-03-02 10:00:00", "20.00", "eur", "failed", TEXT, D1),
    ("o3", "c00001", "2026-03-02 10:00:00", "30", "USD", "refunded", TEXT, D1),
    ("o4", "c00001", "2026-03-02 10:00:00", None, "USD", "paid", TEXT, D1),
]


@pytest.fixture(scope="module")
def folder(spark):
    root = fresh_output_root(spark, "values")
    for feed, rows in (("customers", CUSTOMERS), ("events", EVENTS), ("orders", ORDERS)):
        schema = ", ".join(f"{c} string" for c in FEEDS[feed].raw_columns) + ", partition_date date, file_name string, line_no long"
        spark.createDataFrame([(*r, f"{feed}.csv", k) for k, r in enumerate(rows, 1)], schema).write.parquet(f"{root}/{feed}_raw.parquet")
    return root


def by_day(df):
    return {r[DAY]: r.asDict() for r in df.collect()}


def test_all_columns_of_the_daily_metrics(spark, folder):
    first = [D1, 3, 2, 1, 5, 3, 2, 4, 2, 2, 2, 1, 1 / 3, 2 / 5, 2 / 4, 1 / 5, 0.0, *[0.0] * 10, 200.0, 290.0, 20.0, 29.0,
             {"login": 2, "error": 1}, {"web": 2, "ios": 1}, {"paid": 1, "refunded": 1}]
    second = [D2, 1, 0, 1, *[0] * 8, 1.0, *[0.0] * 18, {}, {}, {}]
    got = by_day(queries.daily_metrics(spark, folder))
    assert len(first) == len(second) == len(DAILY_METRICS_COLUMNS) == 34
    for day, values in ((D1, first), (D2, second)):
        assert list(got[day]) == list(DAILY_METRICS_COLUMNS)
        for name, value in zip(DAILY_METRICS_COLUMNS, values):
            assert got[day][name] == (pytest.approx(value) if isinstance(value, float) else value), name


def test_all_fields_of_the_validation_report(spark, folder):
    got = {(r[DAY], r.feed): tuple(r)[2:] for r in queries.validation_report(spark, folder).collect()}
    assert got == {
        (D1, "customers"): (3, 2, 1, {"invalid_email": 1}, 0, 0), (D2, "customers"): (1, 0, 1, {"invalid_country": 1}, 0, 0),
        (D1, "events"): (5, 3, 2, {"orphan_customer_id": 1, "invalid_event_time": 1}, 0, 0), (D2, "events"): (0, 0, 0, {}, 0, 0),
        (D1, "orders"): (4, 2, 2, {"failed_should_not_have_positive_amount": 1, "missing_amount": 1}, 0, 0), (D2, "orders"): (0, 0, 0, {}, 0, 0)}


def test_rows_of_a_date_range(spark, folder):
    rows = lambda start, end: sorted(map(tuple, queries.scan_date_range(spark, folder, start, end).collect()))
    assert rows("2026-03-02", "2026-03-02") == [("customers", D1, 3), ("events", D1, 6), ("orders", D1, 4)]
    assert rows("2026-03-03", "2026-03-09") == [("customers", D2, 1)] and rows("2026-03-09", "2026-03-02") == []


def test_dates_in_rows_are_compared_with_the_delivery(spark, folder):
    assert sorted(map(tuple, queries.check_partition_date(spark, folder).collect())) == [
        ("customers", D1, "ingest_date_mismatch", 1), ("customers", D1, "missing_ingest_date", 1), ("events", D1, "ingest_date_mismatch", 1)]
    stamped = queries.stamp_ingest_date(spark, folder).collect()
    assert len(stamped) == 14 and {(r.feed, r.line_no) for r in stamped if not r.date_matches} == {("customers", 2), ("customers", 3), ("events", 2)}


def test_rates_before_and_after_dedupe(spark, folder):
    assert sorted(map(tuple, queries.orphan_rate(spark, folder).collect())) == [("events", D1, 5, 1, 0.2), ("orders", D1, 4, 0, 0.0)]
    ids, rows = by_day(queries.duplicate_id_rates(spark, folder)), by_day(queries.duplicate_row_rates(spark, folder))
    assert ids[D1] == {DAY: D1, "duplicate_id_rate_events": pytest.approx(1 / 3), "duplicate_id_rate_orders": 0.0}
    assert rows[D1] == {DAY: D1, "duplicate_fullrow_rate_events": pytest.approx(1 / 3), "duplicate_fullrow_rate_orders": 0.0}
    assert set(list(ids[D2].values())[1:]) == set(list(rows[D2].values())[1:]) == {0.0}
    nulls = by_day(queries.null_rates(spark, folder))
    assert {k: v for k, v in nulls[D1].items() if v and k != DAY} == {"all_orders_amount": 0.25}
    assert {k: v for k, v in nulls[D2].items() if v and k != DAY} == {"all_customers_country": 1.0}


def test_category_texts_without_an_alias(spark, folder):
    assert list(map(tuple, queries.unmapped_category_values(spark, folder).collect())) == [("customers", "country", "mars", 1, 1, D2, D2)]
