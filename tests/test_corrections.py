"""Corrections of stored outputs, the event history and order attribution on small rows made up for the tests."""

import datetime as dt
import random

import pytest

from dqspark.feeds import DAY, FEEDS
from dqspark.operators import alerts as A
from dqspark.operators import event_history as H
from dqspark.operators.episodes import quarantine_episodes
from dqspark.sources.raw import RawFeeds

D = [dt.date(2026, 3, d) for d in range(1, 8)]
EVENT = "event_id string, event_time_utc timestamp, customer_id string, event_type string, platform string, session_id string, duration_ms double, ingest_date date"


def event(key, day, at, customer="c00001", platform="web"):
    return key, at, customer, "login", platform, None, None, day


def noon(day, minutes=0):
    return dt.datetime(day.year, day.month, day.day, 12) + dt.timedelta(minutes=minutes)


def test_last_event_before_an_order_with_one_busy_customer(spark):
    rng = random.Random(3)
    customers = ["c00000"] * 8 + ["c00001", "c00002"]
    events = [event(f"e{k:04}", D[0], noon(D[0], rng.randrange(4000)), rng.choice(customers), f"p{k}") for k in range(1500)]
    orders = [(f"o{k}", rng.choice(customers + ["c00009"]), noon(D[0], rng.randrange(-100, 4100))) for k in range(200)]
    got = H.last_event_before(spark.createDataFrame(orders, "order_id string, customer_id string, order_time_utc timestamp"), spark.createDataFrame(events, EVENT))
    assert got.columns == ["order_id", "customer_id", "order_time_utc", "event_id", "platform"]
    want = {}
    for key, customer, at in orders:
        want[key] = max(((e[1], e[0], e[4]) for e in events if e[2] == customer and e[1] <= at), default=(None, None, None))[1:]
    assert {r.order_id: (r.event_id, r.platform) for r in got.collect()} == want


def raw_feeds(spark):
    """Two days; customer 2 arrives on the second one only."""
    customers = [(f"c0000{c}", f"a{c}@example.org", "2025-01-01", "US" if c < 3 else "BR", "active", None, D[k], f"f{k}", c) for k, cs in ((0, (1, 3)), (1, (1, 2, 3))) for c in cs]
    events = [(f"e{k}{c}", f"c0000{c}", f"2026-03-0{k + 1} 10:00:00", "login", "web", None, "5", None, D[k], f"f{k}", c) for k in (0, 1) for c in (1, 2, 3, 4)]
    orders = [(f"o{k}{c}", f"c0000{c}", f"2026-03-0{k + 1} 10:00:00", "9.50", "USD", "paid", None, D[k], f"f{k}", c) for k in (0, 1) for c in (1, 2)]
    frames = {}
    for feed, rows in (("customers", customers), ("events", events), ("orders", orders)):
        schema = ", ".join(f"{c} string" for c in FEEDS[feed].raw_columns) + ", partition_date date, file_name string, line_no long"
        frames[feed] = spark.createDataFrame(rows, schema)
    return RawFeeds(**frames)


def test_quarantine_episodes(spark):
    bad, worse = "invalid_email", "invalid_status|invalid_email"
    days = {"c1": [None, bad, worse, None, bad], "c2": [bad, "-", bad, "-", "-"], "c3": [None] * 5}
    customers = [(c, D[k], reason) for c, reasons in days.items() for k, reason in enumerate(reasons) if reason != "-"] + [(None, D[0], "missing_customer_id")]
    orphan = "orphan_customer_id"
    events = [("c1", D[1], orphan)] * 3 + [("c1", D[2], orphan), ("c1", D[2], "missing_platform|" + orphan), ("c2", D[1], orphan), ("c1", D[3], None), (None, D[0], orphan)]
    frame = lambda rows: spark.createDataFrame(rows, "customer_id string, ingest_date date, reject_reason string")
    got = sorted(map(tuple, quarantine_episodes(frame(customers), frame(events), frame([("c2", D[2], orphan)])).collect()))
    assert got == [("c1", D[1], D[2], 2, ["invalid_email", "invalid_status"], D[3], 4, 0), ("c1", D[4], D[4], 1, ["invalid_email"], None, 0, 0),
                   ("c2", D[0], D[2], 2, ["invalid_email"], None, 0, 1)]


def deliver(folder, day, files):
    path = folder / f"ingest_date={day}"
    path.mkdir(parents=True)
    for name, text in files.items():
        (path / name).write_text(text)


CUSTOMERS = "customer_id,email,created_at,country,status,ingest_date\nc00001,a@example.org,2025-01-01,US,active,\n"
EVENTS = "event_id,customer_id,event_time,event_type,platform,session_id,duration_ms,ingest_date\n"
ORDERS = "order_id,customer_id,order_time,amount,currency,status,ingest_date\no1,c00001,2026-03-01 10:00:00,5,USD,paid,\n"


def test_replayed_settings_use_their_own_windows(spark):
    volumes = [100, 100, 10, 10, 10, 70, 30]
    history = spark.createDataFrame(list(zip(D, volumes)), "ingest_date date, events_clean long")
    hourly = spark.createDataFrame([(d, noon(d, 60 * h), 5) for k, d in enumerate(D[1:]) for h in range(24 - k)], "ingest_date date, hour_utc timestamp, event_count long")
    settings = [A.AlertSetting("default"), A.AlertSetting("late", min_history_days=3), A.AlertSetting("short", 2, 1, 0.5, 1)]
    got = sorted((r.setting, r.type[:7], D.index(r[DAY]), r.severity, round(r.measure, 3)) for r in A.replay_thresholds(history.select(DAY), hourly, history, settings).collect())
    assert got == [("default", "missing", 0, "high", 24.0), ("default", "missing", 6, "medium", 5.0), ("default", "volume_", 2, "high", 0.9), ("default", "volume_", 3, "high", 0.9),
                   ("default", "volume_", 4, "high", 0.818), ("late", "missing", 0, "high", 24.0), ("late", "missing", 6, "medium", 5.0), ("late", "volume_", 3, "high", 0.9),
                   ("late", "volume_", 4, "high", 0.818), ("short", "missing", 0, "high", 24.0), ("short", "missing", 4, "medium", 3.0), ("short", "missing", 5, "medium", 4.0),
                   ("short", "missing", 6, "medium", 5.0), ("short", "volume_", 2, "high", 0.9), ("short", "volume_", 6, "high", 0.571)]
