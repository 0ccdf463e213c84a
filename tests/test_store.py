"""The output store and what is written to it, on rows made up for the test."""

import datetime as dt
import threading

from dqspark.feeds import DAY, ORDERS, REJECT_REASON
from dqspark.operators import dedupe
from dqspark.plans import pipeline as P
from dqspark.sources.store import OutputStore

D1, D2 = dt.date(2026, 3, 2), dt.date(2026, 3, 3)


def test_clean_and_quarantine_are_written_at_the_same_time(spark, out_root):
    both = threading.Barrier(2, timeout=60)

    class Meeting(OutputStore):
        def write_days(self, *args):
            both.wait()  # raises if the other table is only written afterwards
            super().write_days(*args)

    store = Meeting(spark, out_root)
    schema = f"{DAY} date, order_id string, {REJECT_REASON} string"
    for rows in ([(D1, "o1", None), (D1, "o2", "missing_status"), (D2, "o3", None)], [(D1, "o1", "missing_status"), (D2, "o3", None)]):
        tagged = spark.createDataFrame(rows, schema)
        P.write_split(store, "orders", tagged, [D1, D2], P.row_counts(tagged))
        stored = P.stored_rows(store, "orders", tagged.drop(REJECT_REASON).schema)
        assert sorted(map(tuple, stored.collect()), key=str) == sorted(rows, key=str)


def test_duplicates_are_sorted_by_a_selective_column_first(spark):
    columns = f"{DAY} date, order_id string, customer_id string, order_time_utc timestamp, amount double, currency string, status string, file_name string, line_no long"
    rows = [(day, key, None, None, amount, None, None, "f", line) for day in (D1, D2, None) for key in ("o1", None)
            for line, amount in ((1, 5.0), (2, None), (3, 5.0), (4, None))]
    best = dedupe.best_row(spark.createDataFrame(rows, columns), ORDERS)
    assert sorted(((r[DAY], r.order_id, r.line_no) for r in best.collect()), key=str) == sorted(((d, k, 3) for d in (D1, D2, None) for k in ("o1", None)), key=str)
    assert best.columns == [c.split()[0] for c in columns.split(", ")]
    plan = best._jdf.queryExecution().sparkPlan().toString()
    assert f"WindowGroupLimit [{DAY}" not in plan and "WindowGroupLimit [_group_hash" in plan


def test_days_are_rewritten_from_their_own_rows(spark, out_root):
    store = OutputStore(spark, out_root)
    stored = store.replace("clean/orders", spark.createDataFrame([(D1, "o1"), (D1, "o2"), (D2, "o3")], f"{DAY} date, order_id string"))
    store.rewrite_days("clean/orders", stored.where("order_id = 'o1'"), [D1, D2])
    store.append("clean/orders", spark.createDataFrame([(D1, "o4")], stored.schema))
    assert sorted(map(tuple, store.read("clean/orders", stored.schema).collect())) == [(D1, "o1"), (D1, "o4")]
