"""Events across all days, and the last event before an order.

The clean event tables hold an event once for each day that delivered it.  The history keeps one row for each event and
files it under the day it happened.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..feeds import DAY

EVENT_DATE = "event_date"
#: The columns of an event in the history, besides its dates.
VALUES = ("event_time_utc", "customer_id", "event_type", "platform", "session_id", "duration_ms")


def latest_deliveries(clean_events: DataFrame) -> DataFrame:
    """One row per event id: the values of its latest delivery, the day it happened and all days that delivered it."""
    own = F.struct(DAY, *VALUES)
    return (clean_events.groupBy("event_id").agg(F.max_by(own, DAY).alias("own"), F.sort_array(F.collect_set(DAY)).alias("delivered_on"))
            .select("event_id", F.to_date("own.event_time_utc").alias(EVENT_DATE), *(f"own.{c}" for c in VALUES), f"own.{DAY}", "delivered_on"))


def last_event_before(orders: DataFrame, events: DataFrame) -> DataFrame:
    """``orders`` with ``event_id`` and ``platform`` of the customer's last event at or before the order, null without one.

    Of events at the same time the one with the greatest id counts.  Events and orders meet by customer and hour, so a customer with very many
    events is spread over many tasks; what earlier hours bring is one event for each hour.
    """
    hour = lambda time: F.date_trunc("hour", time).alias("hour")
    own = F.struct(F.col("event_time_utc").alias("time"), "event_id", "platform")
    known = events.where("customer_id is not null").select("customer_id", hour("event_time_utc"), own.alias("event"))
    placed = orders.select(F.struct("*").alias("order"), "customer_id", hour("order_time_utc"), F.col("order_time_utc").alias("time"))
    asked = placed.select("customer_id", "hour").distinct()

    hours = known.groupBy("customer_id", "hour").agg(F.max("event").alias("event"))
    none = F.lit(None).cast(hours.schema["event"].dataType).alias("event")
    until = Window.partitionBy("customer_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    before = (hours.join(asked.withColumn("asked", F.lit(True)), ["customer_id", "hour"], "full")
              .select("customer_id", "hour", "asked", F.last("event", ignorenulls=True).over(until).alias("earlier")).where("asked"))

    inside = (known.join(asked, ["customer_id", "hour"], "left_semi")
              .select("customer_id", "hour", "event.time", F.lit(0).alias("is_order"), "event", F.lit(None).cast(placed.schema["order"].dataType).alias("order"))
              .union(placed.select("customer_id", "hour", "time", F.lit(1), none, "order")))
    # Events come before orders of the same moment.
    sweep = (Window.partitionBy("customer_id", "hour").orderBy("time", "is_order", "event.event_id")
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    found = inside.withColumn("event", F.last("event", ignorenulls=True).over(sweep)).where("is_order = 1")
    last = F.coalesce("event", "earlier")
    return (found.join(before, ["customer_id", "hour"], "left")
            .select("order.*", last["event_id"].alias("event_id"), last["platform"].alias("platform")))
