"""Quantiles, metrics and alerts on built rows, checked against brute force."""

import datetime as dt
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from dqspark.operators import alerts as A
from dqspark.operators import metrics as M
from dqspark.operators.quantiles import approx_quantiles, exact_quantiles

D1, D2 = dt.date(2026, 3, 2), dt.date(2026, 3, 3)


def brute(values, q):
    v = sorted(values)
    h = (len(v) - 1) * q
    lo, hi = math.floor(h), math.ceil(h)
    frac = h - lo
    if frac == 0 or v[lo] == v[hi]:
        return v[lo]
    return v[lo] + frac * (v[hi] - v[lo])


def test_exact_quantiles_small(spark):
    df = spark.createDataFrame([(D1, 100.0), (D1, 200.0), (D1, 300.0), (D1, None)], "ingest_date date, x double")
    r = exact_quantiles(df, ["ingest_date"], "x").collect()[0]
    assert (r.p50, r.p95) == (200.0, 290.0)


def test_exact_quantiles_match_brute_force(spark):
    rng = random.Random(7)
    rows = []
    for day in (D1, D2):
        for _ in range(3000):
            rows.append((day, float(rng.choice([rng.expovariate(1 / 120000), -rng.random() * 1e4, 0.0, 42.0]))))
    rows += [(D2, math.inf), (D2, math.inf), (D1, -math.inf), (D1, 1e300), (D1, -0.0)]
    df = spark.createDataFrame(rows, "ingest_date date, x double")
    got = {r.ingest_date: (r.p50, r.p95) for r in exact_quantiles(df, ["ingest_date"], "x").collect()}
    for day in (D1, D2):
        vals = [x for d, x in rows if d == day]
        assert got[day] == pytest.approx((brute(vals, 0.5), brute(vals, 0.95)), rel=1e-12)


def test_exact_quantiles_fraction_zero_next_to_infinity(spark):
    df = spark.createDataFrame([(D1, 1.0), (D1, 2.0), (D1, math.inf)], "ingest_date date, x double")
    r = exact_quantiles(df, ["ingest_date"], "x", [0.5]).collect()[0]
    assert r.p50 == 2.0


def test_approx_quantiles_rank_bound(spark):
    rng = np.random.default_rng(3)
    vals = rng.exponential(120000, 20000).round(1).tolist()
    df = spark.createDataFrame([(D1, float(v)) for v in vals], "ingest_date date, x double")
    r = approx_quantiles(df, ["ingest_date"], "x").collect()[0]
    n = len(vals)
    for q, v in ((0.5, r.p50), (0.95, r.p95)):
        below = sum(1 for x in vals if x < v)
        at_or_below = sum(1 for x in vals if x <= v)
        assert v in vals and below <= q * n + 0.01 * n and at_or_below >= q * n - 0.01 * n


def test_hourly_counts_sparse(spark):
    df = spark.createDataFrame([(D1, dt.datetime(2026, 3, 2, 0, 10)), (D1, dt.datetime(2026, 3, 2, 0, 50)),
                                (D1, dt.datetime(2026, 3, 2, 1, 5)), (D1, None)],
                               "ingest_date date, event_time_utc timestamp")
    got = sorted((r.hour_utc.hour, r.event_count) for r in M.hourly_event_counts(df).collect())
    assert got == [(0, 2), (1, 1)]


def hourly(spark, rows):
    return spark.createDataFrame(rows, "ingest_date date, hour_utc timestamp, event_count long")


def days(spark, *ds):
    return spark.createDataFrame([(d,) for d in ds], "ingest_date date")


def test_coverage_alerts(spark):
    two = [(D1, dt.datetime(2026, 3, 2, h), 5) for h in (0, 1)]
    full = [(D2, dt.datetime(2026, 3, 3, h), 5) for h in range(20)] + [(D2, dt.datetime(2026, 3, 3, 20), 0)]
    d3 = dt.date(2026, 3, 4)
    cov = {r.ingest_date: r for r in A.hour_coverage(days(spark, D1, D2, d3), hourly(spark, two + full)).collect()}
    assert cov[D1].severity == "medium" and cov[D1].missing_hours == 22 and cov[D1].total_bad_hours == 22
    assert cov[D2].severity is None  # 3 missing + 1 zero hour = 4, not above the threshold
    assert cov[d3].severity == "high" and cov[d3].reason == A.EMPTY_HOURLY_REASON and cov[d3].missing_hours == 24


def test_volume_drop(spark):
    hist = spark.createDataFrame([(D1, 640), (D2, 160)], "ingest_date date, events_clean long")
    got = A.volume_drop(hist).collect()
    assert len(got) == 1 and got[0].ingest_date == D2 and got[0].drop_ratio == pytest.approx(0.75)
    healthy = spark.createDataFrame([(D1, 2300), (D2, 2400)], "ingest_date date, events_clean long")
    assert A.volume_drop(healthy).count() == 0


def test_trailing_median_uses_available_days(spark):
    base = dt.date(2026, 3, 1)
    rows = [(base + dt.timedelta(days=2 * i), v) for i, v in enumerate([10, 20, 30, 40, 50, 60, 70, 80, 90])]
    t = {r.ingest_date: r for r in A.trailing_volume(spark.createDataFrame(rows, "ingest_date date, events_clean long")).collect()}
    last = t[rows[-1][0]]
    assert last.trailing_days_used == 7 and last.trailing_median == 50.0
    assert t[rows[1][0]].trailing_median == 10.0 and t[rows[0][0]].trailing_median is None
    assert t[rows[2][0]].trailing_median == 15.0


def test_alert_flags_order_and_documents(spark):
    from dqspark.operators.daily import alert_documents
    hist = spark.createDataFrame([(D1, 640), (D2, 160)], "ingest_date date, events_clean long")
    h = hourly(spark, [(D1, dt.datetime(2026, 3, 2, h), 5) for h in range(24)])
    al = A.partial_load_alerts(days(spark, D1, D2), h, hist)
    flags = {r.ingest_date: [f.type for f in r.flags] for r in al.collect()}
    assert flags == {D1: [], D2: ["missing_hour_coverage", "volume_drop_vs_trailing_median"]}
    docs = {r.ingest_date: r.document for r in alert_documents(al).collect()}
    assert docs[D1] == '{"ingest_date":"2026-03-02","flags":[]}'
    assert '"reason":"hourly_events is empty for ingest_date"' in docs[D2] and "zero_hours" not in docs[D2]
