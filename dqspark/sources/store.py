"""The output store: day-partitioned tables, metrics and report documents.

Layout under one output root (partitioned by ``ingest_date`` unless stated)::

    clean/{customers,events,orders}/ingest_date=D/
    quarantine/{customers,events,orders}/ingest_date=D/
    metrics/hourly_events/ingest_date=D/
    metrics/daily_metrics/ingest_date=D/
    reports/validation_report/ingest_date=D/    (JSON text)
    reports/alerts/ingest_date=D/               (JSON text)
    history/events/event_date=D/                (by the day an event happened)
    deliveries/ingest_date=D/                   (what the day's stored outputs were made from)
    erased/customers/                           (ids that are kept out; not partitioned)
    stream/<name>/batch=N/ingest_date=D/        (what each batch of a stream brought)

Writes replace exactly the requested days: dynamic partition overwrite
replaces days that have rows, and each requested day without rows is
overwritten with an empty part so stale rows of an earlier run disappear.
Other days are never touched, which makes reruns and restarts idempotent.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from ..feeds import DAY

DATASETS = (
    "clean/customers", "quarantine/customers", "clean/events", "quarantine/events",
    "clean/orders", "quarantine/orders", "metrics/hourly_events", "metrics/daily_metrics",
    "reports/validation_report", "reports/alerts",
)
# Datasets that are partitioned by another date than the delivery's.
PARTITION_COLUMNS = {"history/events": "event_date"}
ERASED = "erased/customers"
DOCUMENT_SCHEMA = T.StructType([T.StructField("value", T.StringType()),
                                T.StructField(DAY, T.DateType())])


class OutputStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, dataset: str) -> str:
        return f"{self.root}/{dataset}"

    def _day_path(self, dataset: str, day: _dt.date) -> str:
        return f"{self.path(dataset)}/{self.partition_column(dataset)}={day.isoformat()}"

    @staticmethod
    def partition_column(dataset: str) -> str:
        return PARTITION_COLUMNS.get(dataset, DAY)

    @staticmethod
    def format(dataset: str) -> str:
        """Report documents are JSON text lines; every other dataset is Parquet."""
        return "text" if dataset.startswith("reports/") else "parquet"

    # -- writes ----------------------------------------------------------------
    def write_days(self, dataset: str, df: DataFrame, days: Iterable[_dt.date],
                   days_with_rows: Iterable[_dt.date] | None = None) -> None:
        """Replace the given days of ``dataset`` with ``df``'s rows.

        ``days_with_rows`` lists the days for which ``df`` has rows, when the
        caller knows it; requested days outside it are cleared.  Without it,
        every requested day is cleared first and the data written after.
        """
        days = sorted(set(days))
        if not days:
            return
        fmt = self.format(dataset)
        column = self.partition_column(dataset)
        writer = self._writer(df, column)
        empty = df.limit(0).drop(column)
        if days_with_rows is None:
            empties = days
        else:
            present = set(days_with_rows)
            empties = [d for d in days if d not in present]
        if days_with_rows is None:
            for d in empties:
                self._write_one(empty, self._day_path(dataset, d), fmt)
        if days_with_rows is None or set(days_with_rows) & set(days):
            getattr(writer, fmt)(self.path(dataset))
        if days_with_rows is not None:
            for d in empties:
                self._write_one(empty, self._day_path(dataset, d), fmt)

    def write_split(self, feed: str, clean: DataFrame, quarantine: DataFrame, days: Iterable[_dt.date],
                    counts: dict[_dt.date, tuple[int, int]]) -> None:
        """Replace the given days of a feed's clean and quarantine tables; ``counts`` has the (quarantine, clean) rows of each day.

        Both are written at the same time: a few days are written by a few tasks, which leave most cores idle.
        """
        days = list(days)
        writes = [(f"clean/{feed}", clean, [d for d, (_, c) in counts.items() if c]),
                  (f"quarantine/{feed}", quarantine, [d for d, (q, _) in counts.items() if q])]
        with ThreadPoolExecutor(max_workers=len(writes)) as pool:
            started = [pool.submit(inheritable_thread_target(self.spark)(self.write_days), dataset, df, days, present)
                       for dataset, df, present in writes]
        for write in started:
            write.result()

    def rewrite_days(self, dataset: str, rows: DataFrame, days: Iterable[_dt.date]) -> None:
        """Replace the given days of ``dataset`` with ``rows`` of these days, which may be read from the same dataset.

        Old files are removed only after all new ones are written, so the rows need no copy elsewhere.
        """
        days, column = list(days), self.partition_column(dataset)
        rows = rows.where(F.col(column).isin(days))
        self.write_days(dataset, rows, days, [r[0] for r in rows.select(column).distinct().collect()])

    def append(self, dataset: str, df: DataFrame) -> None:
        """Add rows to the days of ``dataset`` and leave its other rows in place."""
        self._writer(df, self.partition_column(dataset)).mode("append").format(self.format(dataset)).save(self.path(dataset))

    def replace(self, dataset: str, df: DataFrame) -> DataFrame:
        """Write ``df`` in place of the days it has rows for; returns the stored table."""
        getattr(self._writer(df, self.partition_column(dataset)), self.format(dataset))(self.path(dataset))
        return self.read(dataset, df.schema)

    def write_batch(self, dataset: str, df: DataFrame, batch: int) -> None:
        """Write one stream batch to a folder of its own; a repeated batch replaces it."""
        df.hint("rebalance", DAY).write.mode("overwrite").partitionBy(DAY).parquet(f"{self.path(dataset)}/batch={batch}")

    @staticmethod
    def _writer(df: DataFrame, column: str):
        # Few files for each day; adaptive execution splits a large day and merges small ones.
        return (df.hint("rebalance", column).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
                .partitionBy(column))

    @staticmethod
    def _write_one(df: DataFrame, path: str, fmt: str) -> None:
        getattr(df.coalesce(1).write.mode("overwrite"), fmt)(path)

    # -- erased customers --------------------------------------------------------
    def erased_customers(self) -> DataFrame | None:
        """The ids of customers whose rows must not be stored; nothing if there never were any."""
        ids = self._load(ERASED, T.StructType([T.StructField("customer_id", T.StringType())]))
        return None if ids is None else ids.distinct()

    def remember_erased(self, ids: DataFrame) -> None:
        ids.select("customer_id").write.mode("append").parquet(self.path(ERASED))

    def without_erased(self, rows: DataFrame) -> DataFrame:
        """The rows whose customer was not erased; rows without a customer stay."""
        ids = self.erased_customers()
        if ids is None or "customer_id" not in rows.columns:
            return rows
        return rows.join(ids, "customer_id", "left_anti").select(*rows.columns)

    # -- reads -----------------------------------------------------------------
    def read(self, dataset: str, schema: T.StructType) -> DataFrame:
        """The stored rows (``schema`` includes ``ingest_date``); empty if absent."""
        found = self._load(dataset, schema)
        return self.spark.createDataFrame([], schema) if found is None else found

    def _load(self, dataset: str, schema: T.StructType) -> DataFrame | None:
        fmt = self.format(dataset)
        try:
            df = (self.spark.read.schema(schema).option("basePath", self.path(dataset))
                  .format(fmt).load(self.path(dataset)))
            return df.select(*[f.name for f in schema.fields])
        except AnalysisException as err:
            if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
                return None
            raise
