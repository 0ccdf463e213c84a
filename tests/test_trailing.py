"""Figures over ranges of days against plain Python on small rows made up for the tests."""

import datetime as dt
import math
import random

from dqspark.operators import trailing

START = dt.date(2026, 2, 20)
ROWS = "ingest_date date, customer_id string, duration_ms double, amount double"


def rows_of(seed, n, days):
    rng = random.Random(seed)
    value = lambda: rng.choice([None, math.inf, -1.0, round(rng.expovariate(0.001), 1), round(rng.expovariate(0.001), 1), 7.0])
    return [(START + dt.timedelta(days=rng.choice(days)), rng.choice([None, "c00000", f"c{rng.randrange(100000):05}"]), value(), value()) for _ in range(n)]


def in_span(rows, day, span):
    return [r for r in rows if 0 <= (day - r[0]).days < span]


def test_customers_and_percentiles_of_spans(spark):
    # No rows on some days; the second feed is small.
    events, orders = rows_of(1, 30_000, [0, 1, 2, 5, 6, 20, 33]), rows_of(2, 60, [1, 6, 21])
    frames = [spark.createDataFrame(r, ROWS) for r in (events, orders)]
    days = [START + dt.timedelta(days=k) for k in range(40)]
    run_days = spark.createDataFrame([(d,) for d in days], "ingest_date date")
    active = trailing.trailing_active_customers(run_days, trailing.customer_bitmaps(*frames)).collect()
    assert len(active) == 80
    for r in active:
        seen = [{x[1] for x in in_span(rows, r.ingest_date, r.span_days)} - {None} for rows in (events, orders)]
        assert tuple(r)[2:] == (len(seen[0]), len(seen[1]), len(seen[0] | seen[1]))
    found = trailing.trailing_percentiles(run_days, trailing.value_sketches(*frames)).collect()
    assert len(found) == 80
    for r in found:
        for name, rows, column in (("duration_ms", events, 2), ("amount", orders, 3)):
            values = [x[column] for x in in_span(rows, r.ingest_date, r.span_days) if x[column] is not None]
            n = len(values)
            assert r[f"{name}_values"] == n
            for q, v in ((0.5, r[f"{name}_p50"]), (0.95, r[f"{name}_p95"])):
                if not n:
                    assert v == 0.0
                    continue
                assert v in values and sum(x < v for x in values) <= (q + 0.01) * n and sum(x <= v for x in values) >= (q - 0.01) * n


def test_days_without_any_rows(spark):
    none, day = spark.createDataFrame([], ROWS), spark.createDataFrame([(START,)], "ingest_date date")
    assert sorted(map(tuple, trailing.trailing_active_customers(day, trailing.customer_bitmaps(none, none)).collect())) == [(START, 7, 0, 0, 0), (START, 28, 0, 0, 0)]
    assert {tuple(r)[2:] for r in trailing.trailing_percentiles(day, trailing.value_sketches(none, none)).collect()} == {(0, 0.0, 0.0, 0, 0.0, 0.0)}
