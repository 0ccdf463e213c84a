"""The daily job on the sf0.001 tables: reruns, empty deliveries, backfills."""

import datetime as dt

import pytest
from dqspark.plans import pipeline as P
from dqspark.sources.raw import load_raw_feeds

DAYS = [dt.date(2026, 3, 8), dt.date(2026, 3, 9), dt.date(2026, 3, 10)]


@pytest.fixture(scope="module")
def raw(spark, data_root):
    return load_raw_feeds(spark, f"{data_root}/sf0.001")


def test_backfill_requires_both_ends(spark, raw, out_root):
    with pytest.raises(ValueError):
        P.backfill_range(spark, raw, out_root, start="2026-03-02")
    assert P.resolve_days(date="2026-03-05", start="2026-03-01", end="2026-03-09") == [dt.date(2026, 3, 5)]
    assert P.resolve_days(start="2026-03-10", end="2026-03-05") == []
