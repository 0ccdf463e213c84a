"""CSV deliveries: header binding, quoting and the read rule, on files written by the test."""

import datetime as dt
import os

import pytest

from dqspark import session
from dqspark.sources.raw import spread


def write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


@pytest.fixture
def setting(spark):
    """Change settings of the session for one test."""
    before = {}

    def change(key, value):
        before.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)
    yield change
    for key, value in before.items():
        spark.conf.set(key, value)


def test_scan_tasks_are_bounded(spark, out_root, setting, monkeypatch):
    spark.range(0, 20_000, numPartitions=1).write.parquet(f"{out_root}/rows")
    setting("spark.sql.files.maxPartitionBytes", "128m")
    monkeypatch.setattr(session, "MAX_SCAN_PART_BYTES", 10_000)
    session.configure(spark)
    assert spark.read.parquet(f"{out_root}/rows").rdd.getNumPartitions() > 4
    setting("spark.sql.files.maxPartitionBytes", "5000")
    session.configure(spark)
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") == "5000"


def test_rows_are_spread_only_if_most_cores_would_idle(spark):
    cores = spark.sparkContext.defaultParallelism
    almost = spark.range(0, 100, numPartitions=cores // 2 + 1).selectExpr("string(id) file_name", "id line_no")
    assert spread(almost).rdd.getNumPartitions() == cores // 2 + 1
    assert spread(almost.coalesce(1)).rdd.getNumPartitions() == (cores if cores > 1 else 1)
