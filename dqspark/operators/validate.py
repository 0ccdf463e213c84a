"""Validation: reject-reason tagging, required-column gate, orphans, split.

Every rule of a feed is evaluated on every row; the failing tokens are joined
with ``|`` in rule order.  A null reason means the row is clean.  The orphan
rule is a left join against the same day's clean customer ids, so rows are
kept and can collect other reasons too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..feeds import DAY, KNOWN_CUSTOMER, MAX_CUSTOMER_IDS_PER_DAY, REJECT_REASON, FeedSpec, Options
from ..functions.text import strip

# Broadcast the day's clean customer ids only while this many keys are proven
# possible at most (days in the plan times the id space of one day).
BROADCAST_KEY_LIMIT = 2_000_000
#: The reason of rows whose customer is not among the clean ones of their day.
ORPHAN = "orphan_customer_id"


def missing_required(df: DataFrame, spec: FeedSpec) -> list[str]:
    return [c for c in spec.required if c not in df.columns]


def customer_keys(clean_customers: DataFrame) -> DataFrame:
    """Distinct ``(ingest_date, customer id)`` of clean customers, with a marker."""
    return (clean_customers
            .select(DAY, strip("customer_id").alias("_customer_key"))
            .where(F.col("_customer_key").isNotNull())
            .distinct()
            .withColumn(KNOWN_CUSTOMER, F.lit(True)))


def attach_customer_match(df: DataFrame, clean_customers: DataFrame | None,
                          days_in_plan: int | None = None) -> DataFrame:
    """Left-join the marker column ``_known_customer`` (true when the id is known).

    With no customers at all every present id is unknown.  The key side is
    broadcast only when its size is bounded by ``days_in_plan`` times the id
    space of a day; otherwise the join shuffles and adaptive execution may
    still switch to a broadcast at run time or split a hot customer's
    partition (skew join).
    """
    if clean_customers is None or "customer_id" not in df.columns or "customer_id" not in clean_customers.columns:
        return df.withColumn(KNOWN_CUSTOMER, F.lit(None).cast("boolean"))
    keys = customer_keys(clean_customers)
    if days_in_plan is not None and days_in_plan * MAX_CUSTOMER_IDS_PER_DAY <= BROADCAST_KEY_LIMIT:
        keys = F.broadcast(keys)
    joined = df.withColumn("_customer_key", strip("customer_id")).join(
        keys, [DAY, "_customer_key"], "left")
    return joined.drop("_customer_key")


def reject_reason(df: DataFrame, spec: FeedSpec, options: Options | None = None):
    """Column of joined failing tokens, or the gate reason when columns are absent."""
    o = options or Options()
    absent = missing_required(df, spec)
    if absent:
        return F.lit("missing_required_columns:" + ",".join(absent))
    tokens = [F.when(pred(df, o), F.lit(tok)) for tok, pred in spec.rules]
    if o.check_partition_date:
        tokens += [F.when(pred, F.lit(tok)) for tok, pred in partition_date_rules(spec)]
    # Joining strings skips nulls; array functions would be interpreted for each row.
    joined = F.concat_ws("|", *tokens)
    return F.when(joined != "", joined)


def partition_date_rules(spec: FeedSpec):
    """Optional rules comparing the file's ingest_date text with the partition date."""
    from ..feeds import RAW_INGEST_DATE
    from ..functions.text import is_missing_text
    raw = strip(RAW_INGEST_DATE)
    expected = F.date_format(DAY, "yyyy-MM-dd")
    if spec.name == "customers":
        missing = is_missing_text(RAW_INGEST_DATE)
        return [("missing_ingest_date", missing),
                ("ingest_date_mismatch", ~missing & F.coalesce(raw != expected, F.lit(False)))]
    return [("ingest_date_mismatch", F.coalesce(raw != expected, F.lit(True)))]


def tag(df: DataFrame, spec: FeedSpec, clean_customers: DataFrame | None = None,
        options: Options | None = None, days_in_plan: int | None = None) -> DataFrame:
    """Add ``reject_reason`` to cleaned rows of a feed (keeps the spec's columns)."""
    needs_match = any(tok == ORPHAN for tok, _ in spec.rules) \
        and not missing_required(df, spec)
    work = attach_customer_match(df, clean_customers, days_in_plan) if needs_match else df
    return work.withColumn(REJECT_REASON, reject_reason(work, spec, options)).drop(KNOWN_CUSTOMER)


def split(tagged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Disjoint, exhaustive split; clean rows lose the reason column."""
    clean = tagged.where(F.col(REJECT_REASON).isNull()).drop(REJECT_REASON)
    quarantine = tagged.where(F.col(REJECT_REASON).isNotNull())
    return clean, quarantine


def union_clean_quarantine(clean: DataFrame, quarantine: DataFrame) -> DataFrame:
    """Stack the two splits by column name; clean rows get a null reason."""
    return clean.unionByName(quarantine, allowMissingColumns=True)
