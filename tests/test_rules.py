"""Validation rules, dedupe ranking and the required-column gate on built rows.

All customer, event and order rows here (ids, emails, times) are made up for the tests.
"""

import datetime as dt

from pyspark.sql import functions as F

from dqspark.feeds import CUSTOMERS, EVENTS, ORDERS, Options, standardize
from dqspark.operators import dedupe, validate
from dqspark.sources.raw import RawFeeds, prepare_raw
from dqspark.plans.stages import FeedStages

D1 = dt.date(2026, 3, 2)
OPTS = Options(max_year=2028)


def raw_rows(spark, feed, rows):
    spec = {"customers": CUSTOMERS, "events": EVENTS, "orders": ORDERS}[feed]
    cols = list(spec.raw_columns)
    schema = ", ".join(f"{c} string" for c in cols) + ", partition_date date, file_name string, line_no long"
    full = [tuple(r.get(c) for c in cols) + (r.get("partition_date", D1), r.get("file_name", "f.csv"),
                                             r.get("line_no", i + 1)) for i, r in enumerate(rows)]
    return prepare_raw(spark.createDataFrame(full, schema), feed)


GOOD_CUSTOMER = {"customer_id": "c00001", "email": "a.b1@example.com", "created_at": "2025-01-01 00:00:00",
                 "country": "US", "status": "active", "ingest_date": "2026-03-02"}


def test_customer_reasons(spark):
    rows = [dict(GOOD_CUSTOMER),
            {**GOOD_CUSTOMER, "customer_id": None},
            {**GOOD_CUSTOMER, "customer_id": "c00003", "created_at": "junk"},
            {**GOOD_CUSTOMER, "customer_id": "c00004", "email": "nope"},
            {**GOOD_CUSTOMER, "customer_id": "c00005", "status": "enabled"},
            {**GOOD_CUSTOMER, "customer_id": "c00006", "country": "Mars"},
            {**GOOD_CUSTOMER, "customer_id": "c00007", "email": " "},
            {**GOOD_CUSTOMER, "customer_id": "c00008", "email": "x", "country": "BR"}]
    std = standardize(raw_rows(spark, "customers", rows), CUSTOMERS, OPTS)
    got = {r.customer_id: r.reject_reason for r in validate.tag(std, CUSTOMERS, None, OPTS).collect()}
    assert got == {"c00001": None, None: "missing_customer_id", "c00003": "missing_created_at",
                   "c00004": "invalid_email", "c00005": "invalid_status", "c00006": "invalid_country",
                   "c00007": "missing_email", "c00008": "invalid_email|invalid_country"}


def test_customer_rules_on_unstandardized_values(spark):
    df = spark.createDataFrame([("ingest", "customer_123", "a@b.co", True, dt.datetime(1850, 1, 1), "active", "US")],
                               "x string, customer_id string, email string, email_valid boolean, "
                               "created_at_utc timestamp, status string, country string")
    df = df.withColumn("ingest_date", F.lit(D1))
    r = validate.tag(df, CUSTOMERS, None, OPTS).collect()[0]
    assert r.reject_reason == "invalid_customer_id|created_at_out_of_range"


def _order(**kw):
    base = {"order_id": "o1", "customer_id": "c00001", "order_time": "2026-03-02T10:00:00+00:00",
            "amount": "10.00", "currency": "USD", "status": "paid", "ingest_date": "2026-03-02"}
    return {**base, **kw}


def test_order_policy_rules(spark):
    cust = raw_rows(spark, "customers", [GOOD_CUSTOMER])
    orders = raw_rows(spark, "orders", [
        _order(order_id="o1"), _order(order_id="o2", amount="0.00"), _order(order_id="o3", status="failed"),
        _order(order_id="o4", status="refunded", amount="-5"), _order(order_id="o5", status="failed", amount=None),
        _order(order_id="o6", currency="???", customer_id="c99999"), _order(order_id="o7", status="processing"),
        _order(order_id="o8", amount="inf", status="failed")])
    st = FeedStages(RawFeeds(cust, raw_rows(spark, "events", []), orders), OPTS)
    got = {r.order_id: r.reject_reason for r in st.validated("orders").collect()}
    assert got == {
        "o1": None, "o2": "paid_requires_positive_amount",
        "o3": "failed_should_not_have_positive_amount",
        "o4": "negative_amount|refund_requires_positive_amount", "o5": "missing_amount",
        "o6": "unknown_currency|orphan_customer_id", "o7": "missing_status",
        "o8": "failed_should_not_have_positive_amount"}


def _event(**kw):
    base = {"event_id": "e1", "customer_id": "c00001", "event_time": "2026-03-02 10:00:00", "event_type": "login",
            "platform": "ios", "session_id": "s1", "duration_ms": "100", "ingest_date": "2026-03-02"}
    return {**base, **kw}


def test_event_rules_and_orphans(spark):
    quarantined_customer = {**GOOD_CUSTOMER, "customer_id": "c00002", "country": "Mars"}
    cust = raw_rows(spark, "customers", [GOOD_CUSTOMER, quarantined_customer])
    events = raw_rows(spark, "events", [
        _event(event_id="e1"), _event(event_id="e2", duration_ms="-0"), _event(event_id="e3", duration_ms="-1"),
        _event(event_id="e4", duration_ms="86400001"), _event(event_id="e5", duration_ms="86400000"),
        _event(event_id="e6", customer_id="c00002"), _event(event_id="e7", customer_id="unknown_c00001"),
        _event(event_id="e8", platform="smart_tv", event_type=" NULL ", event_time="bad-ts"),
        _event(event_id="e9", customer_id="N/A"), _event(event_id="e10", duration_ms="-inf")])
    st = FeedStages(RawFeeds(cust, events, raw_rows(spark, "orders", [])), OPTS)
    got = {r.event_id: r.reject_reason for r in st.validated("events").collect()}
    assert got == {"e1": None, "e2": None, "e3": "negative_duration", "e4": "duration_exceeds_max", "e5": None,
                   "e6": "orphan_customer_id", "e7": None,
                   "e8": "missing_event_type|missing_platform|invalid_event_time",
                   "e9": "missing_customer_id", "e10": "negative_duration"}


def test_event_dedupe_ranking_levels(spark):
    rows = [_event(event_id="e1", line_no=1, event_time="bad-ts"),
            _event(event_id="e1", line_no=2, customer_id=None),
            _event(event_id="e1", line_no=3),
            _event(event_id="e1", line_no=4, session_id="nan"),
            _event(event_id="e2", line_no=5, event_time="2026-03-02 10:00:00"),
            _event(event_id="e2", line_no=6, event_time="2026-03-02 09:00:00"),
            _event(event_id="e3", line_no=7), _event(event_id="e3", line_no=8),
            _event(event_id=None, line_no=9), _event(event_id=None, line_no=10),
            _event(event_id=" ", line_no=11)]
    std = standardize(raw_rows(spark, "events", rows), EVENTS, OPTS)
    won = {(r.event_id, r.line_no) for r in dedupe.best_row(std, EVENTS).collect()}
    assert won == {("e1", 3), ("e2", 5), ("e3", 8), (None, 10), ("", 11)}
    kept = dedupe.best_row_keep_missing(std, EVENTS).where(F.col("event_id").isNull()).count()
    assert kept == 2


def test_customer_dedupe_ranking(spark):
    rows = [{**GOOD_CUSTOMER, "line_no": 1, "created_at": "2025-02-01 00:00:00", "email": "bad"},
            {**GOOD_CUSTOMER, "line_no": 2, "created_at": "2025-01-01 00:00:00"},
            {**GOOD_CUSTOMER, "line_no": 3, "created_at": "not a date"}]
    std = standardize(raw_rows(spark, "customers", rows), CUSTOMERS, OPTS)
    assert dedupe.best_row(std, CUSTOMERS).collect()[0].line_no == 1


def test_required_column_gate(spark):
    cust = raw_rows(spark, "customers", [GOOD_CUSTOMER])
    events = raw_rows(spark, "events", [_event(event_id="e1"), _event(event_id="e2")]).drop("platform", "event_time")
    st = FeedStages(RawFeeds(cust, events, raw_rows(spark, "orders", [])), OPTS)
    reasons = {r.reject_reason for r in st.validated("events").collect()}
    assert reasons == {"missing_required_columns:event_time_utc,platform"}


def test_reasons_are_joined_without_interpreted_steps(spark):
    columns = "event_id string, customer_id string, event_type string, platform string, event_time_utc timestamp, duration_ms double"
    rows = [("e1", "c00001", "login", "ios", dt.datetime(2026, 3, 2), 5.0), (None, None, "nan", None, None, -5.0)]
    tagged = validate.tag(spark.createDataFrame(rows, columns), EVENTS, None, OPTS)
    assert [r.reject_reason for r in tagged.collect()] == [
        "orphan_customer_id", "missing_event_id|missing_customer_id|missing_event_type|missing_platform|invalid_event_time|negative_duration"]
    # Functions with a lambda are interpreted for each row.
    assert "lambda" not in tagged._jdf.queryExecution().optimizedPlan().toString()
