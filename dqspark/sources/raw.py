"""Raw feed tables: one row per delivered data line, every cell as text.

A staged raw table holds the feed's text columns plus the delivery columns
``partition_date`` (the day directory), ``file_name`` and ``line_no``.  The
read rule turns missing-value tokens into null, exactly as the CSV reader
does, so staged tables and CSV deliveries give the same rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..feeds import CUSTOMERS, EVENTS, FEEDS, FILE_NAME, LINE_NO, ORDERS, PARTITION_DATE
from ..functions.text import apply_read_rule

RAW_TABLES = {"customers": "customers_raw", "events": "events_raw", "orders": "orders_raw"}
REDELIVERY_TABLE = "orders_redelivery"


@dataclass(frozen=True)
class RawFeeds:
    """The three raw feeds of one or more delivery days (read rule applied)."""

    customers: DataFrame
    events: DataFrame
    orders: DataFrame

    def feed(self, name: str) -> DataFrame:
        return getattr(self, name)

    def with_feed(self, name: str, df: DataFrame) -> "RawFeeds":
        return replace(self, **{name: df})

    def for_days(self, days: Sequence[_dt.date]) -> "RawFeeds":
        """Only the given partition dates; the filter reaches the Parquet scan."""
        days = list(days)
        return RawFeeds(*[self.feed(n).where(F.col(PARTITION_DATE).isin(days))
                          for n in ("customers", "events", "orders")])


def prepare_raw(df: DataFrame, feed: str) -> DataFrame:
    """Apply the read rule to the feed's text columns."""
    return apply_read_rule(df, list(FEEDS[feed].raw_columns))


def spread(df: DataFrame) -> DataFrame:
    """Hash-spread rows by delivery position when the scan has too few splits.

    A feed staged as a few large, unsplittable files would otherwise run all
    row-level standardization in a handful of tasks.  Inputs that already
    keep more than half of the default parallelism busy are left untouched,
    so a large scan adds no shuffle: files are rarely packed into exactly as
    many splits as there are cores.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    if 2 * df.rdd.getNumPartitions() > target:
        return df
    return df.repartition(target, FILE_NAME, LINE_NO)


def read_raw_table(spark: SparkSession, path: str, feed: str,
                   days: Sequence[_dt.date] | None = None) -> DataFrame:
    """A staged raw table; ``days`` limits the partition dates read (pushed to the scan)."""
    df = spark.read.parquet(path)
    if days is not None:
        df = df.where(F.col(PARTITION_DATE).isin(list(days)))
    return prepare_raw(spread(df), feed)


def load_raw_feeds(spark: SparkSession, root: str, days: Sequence[_dt.date] | None = None) -> RawFeeds:
    """Staged raw tables ``<root>/<feed>_raw.parquet`` of the three feeds."""
    return RawFeeds(*[read_raw_table(spark, f"{root}/{RAW_TABLES[n]}.parquet", n, days)
                      for n in ("customers", "events", "orders")])


def load_redelivered_orders(spark: SparkSession, root: str) -> DataFrame:
    return read_raw_table(spark, f"{root}/{REDELIVERY_TABLE}.parquet", "orders")


def delivery_days(raw: RawFeeds) -> DataFrame:
    """Distinct partition dates found in any feed, as ``ingest_date``."""
    parts = [raw.feed(n).select(F.col(PARTITION_DATE).alias("ingest_date"))
             for n in ("customers", "events", "orders")]
    return parts[0].unionByName(parts[1]).unionByName(parts[2]).distinct()


__all__ = ["RawFeeds", "load_raw_feeds", "read_raw_table", "prepare_raw", "delivery_days",
           "load_redelivered_orders", "CUSTOMERS", "EVENTS", "ORDERS"]
