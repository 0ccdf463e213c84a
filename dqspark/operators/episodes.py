"""How long customers stay quarantined, and how many of their events and orders wait for them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..feeds import DAY, REJECT_REASON
from .validate import ORPHAN


def quarantine_episodes(customers: DataFrame, events: DataFrame, orders: DataFrame) -> DataFrame:
    """One row per longest run of dates on which a customer is quarantined.

    Takes the tagged rows of the three feeds.  Days on which the snapshot lacks the customer neither break nor lengthen a run.  ``held_back_*`` count
    the rows of the run's dates that are rejected for this customer only; they are counted by day and customer before
    the join, so a busy customer is one row.  Customers without an id are left out.
    """
    waiting = [feed.where(F.col(REJECT_REASON) == ORPHAN).groupBy(DAY, "customer_id").agg(F.count(F.lit(1)).alias(f"held_back_{name}"))
               for name, feed in (("events", events), ("orders", orders))]
    dates = Window.partitionBy("customer_id").orderBy(DAY)
    days = (customers.where("customer_id is not null").select("customer_id", DAY, REJECT_REASON)
            .withColumn("next_date", F.lead(DAY).over(dates))
            # Quarantined days between the same two clean ones have the same number of clean days before them.
            .withColumn("clean_before", F.count_if(F.col(REJECT_REASON).isNull()).over(dates))
            .where(F.col(REJECT_REASON).isNotNull()))
    for held_back in waiting:
        days = days.join(held_back, [DAY, "customer_id"], "left")
    tokens = F.array_sort(F.array_distinct(F.flatten(F.collect_set(F.split(REJECT_REASON, r"\|")))))
    return days.groupBy("customer_id", "clean_before").agg(
        F.min(DAY).alias("first_date"), F.max(DAY).alias("last_date"), F.count(F.lit(1)).alias("days"), tokens.alias("reject_tokens"),
        F.max_by("next_date", DAY).alias("resolved_date"),
        *(F.coalesce(F.sum(f"held_back_{name}"), F.lit(0)).alias(f"held_back_{name}") for name in ("events", "orders"))).drop("clean_before")
