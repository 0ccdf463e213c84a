"""Feed presets: raw columns, standardization, dedupe ranking and rules.

A feed is described by a :class:`FeedSpec`.  Operators in
:mod:`dqspark.operators` are generic over specs; the three presets below
describe the customer snapshot, the event stream and the order feed.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .functions.categories import (
    COUNTRY_ALIASES,
    CURRENCY_ALIASES,
    CUSTOMER_STATUS_LABELS,
    PLATFORM_ALIASES,
    standardize_country,
    standardize_currency,
    standardize_order_status,
    standardize_platform,
)
from .functions.fuzzy import DEFAULT_THRESHOLD, fuzzy_status
from .functions.identifiers import extract_customer_id, is_canonical_customer_id, is_valid_email
from .functions.numeric import coerce_numeric
from .functions.text import has_text, is_missing_text, strip, strip_lower
from .functions.timestamps import MIN_YEAR, bound_year, default_max_year, parse_stripped_timestamp

DAY = "ingest_date"
PARTITION_DATE = "partition_date"
FILE_NAME = "file_name"
LINE_NO = "line_no"
RAW_INGEST_DATE = "_raw_ingest_date"
REJECT_REASON = "reject_reason"
KNOWN_CUSTOMER = "_known_customer"
DELIVERY_COLUMNS = (PARTITION_DATE, FILE_NAME, LINE_NO)

# Longest valid event duration: 24 hours in milliseconds.
MAX_DURATION_MS = 24 * 60 * 60 * 1000
# Canonical ids are "c" + five digits, so a day holds at most this many customers.
MAX_CUSTOMER_IDS_PER_DAY = 100_000


@dataclass(frozen=True)
class Options:
    """Tunable values of standardization and validation."""

    max_year: int = field(default_factory=default_max_year)
    min_year: int = MIN_YEAR
    status_threshold: float = DEFAULT_THRESHOLD
    max_duration_ms: int = MAX_DURATION_MS
    check_partition_date: bool = False
    # Further aliases, keyed as those of functions.categories.
    currency_aliases: dict[str, str] = field(default_factory=dict)
    platform_aliases: dict[str, str] = field(default_factory=dict)
    country_aliases: dict[str, str] = field(default_factory=dict)


Rule = tuple[str, Callable[[DataFrame, Options], Column]]


@dataclass(frozen=True)
class FeedSpec:
    name: str
    raw_columns: tuple[str, ...]
    key: str
    columns: tuple[str, ...]
    required: tuple[str, ...]
    standardizers: dict[str, Callable[[Options], Column]]
    ranking: Callable[[DataFrame], list[Column]]
    rules: tuple[Rule, ...]
    duplicate_fields: tuple[str, str]
    time_column: str | None = None

    def output_columns(self, df: DataFrame) -> list[str]:
        """Cleaned columns present in ``df`` plus the delivery columns, in order."""
        return [c for c in (DAY, *self.columns, FILE_NAME, LINE_NO) if c in df.columns]

    def value_columns(self, df: DataFrame) -> list[str]:
        """Standardized value columns compared for full-row duplicates."""
        return [c for c in (DAY, *self.columns) if c in df.columns]


def _present(df: DataFrame, name: str) -> Column:
    return has_text(name) if name in df.columns else F.lit(False)


def _notnull(df: DataFrame, name: str) -> Column:
    return F.col(name).isNotNull() if name in df.columns else F.lit(False)


def _desc_time(df: DataFrame, name: str) -> Column:
    return F.col(name) if name in df.columns else F.lit(None).cast("timestamp")


# ---------------------------------------------------------------- customers

def _customer_ranking(df: DataFrame) -> list[Column]:
    return [_notnull(df, "created_at_utc"), _desc_time(df, "created_at_utc"),
            F.col("email_valid") if "email_valid" in df.columns else F.lit(False)]


def _customer_ranking_email_first(df: DataFrame) -> list[Column]:
    valid = F.col("email_valid") if "email_valid" in df.columns else F.lit(False)
    return [valid, _notnull(df, "created_at_utc"), _desc_time(df, "created_at_utc")]


def _year_below(df: DataFrame, o: Options) -> Column:
    return F.coalesce(F.year("created_at_utc") < o.min_year, F.lit(False))


def _year_above(df: DataFrame, o: Options) -> Column:
    return F.coalesce(F.year("created_at_utc") > o.max_year, F.lit(False))


CUSTOMER_RULES: tuple[Rule, ...] = (
    ("missing_customer_id", lambda df, o: is_missing_text("customer_id")),
    ("invalid_customer_id", lambda df, o: has_text("customer_id")
        & ~F.coalesce(is_canonical_customer_id("customer_id"), F.lit(False))),
    ("missing_created_at", lambda df, o: F.col("created_at_utc").isNull()),
    ("created_at_out_of_range", lambda df, o: _year_below(df, o) | _year_above(df, o)),
    ("missing_email", lambda df, o: is_missing_text("email")),
    ("invalid_email", lambda df, o: has_text("email") & ~F.coalesce(F.col("email_valid"), F.lit(False))),
    ("invalid_status", lambda df, o: F.coalesce(~F.col("status").isin(*CUSTOMER_STATUS_LABELS), F.lit(True))),
    ("invalid_country", lambda df, o: F.col("country").isNull()),
)

CUSTOMERS = FeedSpec(
    name="customers",
    raw_columns=("customer_id", "email", "created_at", "country", "status", "ingest_date"),
    key="customer_id",
    columns=("customer_id", "email", "email_valid", "created_at", "created_at_utc", "country", "status"),
    required=("customer_id", "email", "created_at_utc", "country", "status"),
    standardizers={
        "customer_id": lambda o: extract_customer_id("customer_id"),
        "email": lambda o: strip("email"),
        "email_valid": lambda o: is_valid_email("email"),
        "created_at": lambda o: F.col("created_at"),
        "created_at_utc": lambda o: parse_stripped_timestamp(F.col("_s_created_at")),
        "country": lambda o: standardize_country("country", COUNTRY_ALIASES | o.country_aliases),
        "status": lambda o: fuzzy_status("status", threshold=o.status_threshold),
    },
    ranking=_customer_ranking,
    rules=CUSTOMER_RULES,
    duplicate_fields=("full_row_dupes_rows_involved", "customer_id_dupes_rows_involved"),
    time_column="created_at_utc",
)

CUSTOMERS_EMAIL_FIRST = FeedSpec(**{**CUSTOMERS.__dict__, "ranking": _customer_ranking_email_first})

# ------------------------------------------------------------------- events

def _event_ranking(df: DataFrame) -> list[Column]:
    return [_notnull(df, "event_time_utc"), _notnull(df, "customer_id"),
            _present(df, "event_type"), _notnull(df, "platform"),
            _present(df, "session_id"), _notnull(df, "duration_ms"),
            _desc_time(df, "event_time_utc")]


def _orphan(df: DataFrame, o: Options) -> Column:
    return has_text("customer_id") & F.col(KNOWN_CUSTOMER).isNull()


def _optional(name: str, pred: Callable[[Options], Column]):
    return lambda df, o: F.coalesce(pred(o), F.lit(False)) if name in df.columns else F.lit(False)


EVENT_RULES: tuple[Rule, ...] = (
    ("missing_event_id", lambda df, o: is_missing_text("event_id")),
    ("missing_customer_id", lambda df, o: is_missing_text("customer_id")),
    ("missing_event_type", lambda df, o: is_missing_text("event_type")),
    ("missing_platform", lambda df, o: F.col("platform").isNull()),
    ("invalid_event_time", lambda df, o: F.col("event_time_utc").isNull()),
    ("negative_duration", _optional("duration_ms", lambda o: F.col("duration_ms") < 0)),
    ("duration_exceeds_max", _optional("duration_ms", lambda o: F.col("duration_ms") > o.max_duration_ms)),
    ("orphan_customer_id", _orphan),
)

EVENTS = FeedSpec(
    name="events",
    raw_columns=("event_id", "customer_id", "event_time", "event_type", "platform",
                 "session_id", "duration_ms", "ingest_date"),
    key="event_id",
    columns=("event_id", "customer_id", "event_time", "event_time_utc", "event_type",
             "platform", "session_id", "duration_ms"),
    required=("event_id", "customer_id", "event_time_utc", "event_type", "platform"),
    standardizers={
        "event_id": lambda o: strip("event_id"),
        "customer_id": lambda o: extract_customer_id("customer_id"),
        "event_time": lambda o: F.col("event_time"),
        "event_time_utc": lambda o: parse_stripped_timestamp(F.col("_s_event_time")),
        "event_type": lambda o: strip_lower("event_type"),
        "platform": lambda o: standardize_platform("platform", PLATFORM_ALIASES | o.platform_aliases),
        "session_id": lambda o: strip("session_id"),
        "duration_ms": lambda o: coerce_numeric("duration_ms"),
    },
    ranking=_event_ranking,
    rules=EVENT_RULES,
    duplicate_fields=("full_row", "event_id"),
    time_column="event_time_utc",
)

# ------------------------------------------------------------------- orders

def _order_ranking(df: DataFrame) -> list[Column]:
    return [_notnull(df, "order_time_utc"), _notnull(df, "customer_id"),
            _notnull(df, "amount"), _notnull(df, "currency"), _notnull(df, "status"),
            _desc_time(df, "order_time_utc")]


def _status_is(*values: str) -> Column:
    return F.coalesce(strip_lower("status").isin(*values), F.lit(False))


def _amount(pred: Callable[[Column], Column]) -> Column:
    return F.coalesce(pred(F.col("amount")), F.lit(False))


ORDER_RULES: tuple[Rule, ...] = (
    ("missing_order_id", lambda df, o: is_missing_text("order_id")),
    ("missing_customer_id", lambda df, o: is_missing_text("customer_id")),
    ("invalid_order_time", lambda df, o: F.col("order_time_utc").isNull()),
    ("unknown_currency", lambda df, o: F.col("currency").isNull()),
    ("missing_amount", lambda df, o: F.col("amount").isNull()),
    ("negative_amount", lambda df, o: _amount(lambda a: a < 0)),
    ("paid_requires_positive_amount", lambda df, o: _status_is("paid") & _amount(lambda a: a <= 0)),
    ("failed_should_not_have_positive_amount", lambda df, o: _status_is("failed") & _amount(lambda a: a > 0)),
    ("refund_requires_positive_amount",
     lambda df, o: _status_is("refunded", "chargeback") & _amount(lambda a: a <= 0)),
    ("missing_status", lambda df, o: is_missing_text("status")),
    ("orphan_customer_id", _orphan),
)

ORDERS = FeedSpec(
    name="orders",
    raw_columns=("order_id", "customer_id", "order_time", "amount", "currency", "status", "ingest_date"),
    key="order_id",
    columns=("order_id", "customer_id", "order_time", "order_time_utc", "amount", "currency", "status"),
    required=("order_id", "customer_id", "order_time_utc", "amount", "currency", "status"),
    standardizers={
        "order_id": lambda o: strip("order_id"),
        "customer_id": lambda o: extract_customer_id("customer_id"),
        "order_time": lambda o: F.col("order_time"),
        "order_time_utc": lambda o: parse_stripped_timestamp(F.col("_s_order_time")),
        "amount": lambda o: coerce_numeric("amount"),
        "currency": lambda o: standardize_currency("currency", CURRENCY_ALIASES | o.currency_aliases),
        "status": lambda o: standardize_order_status("status"),
    },
    ranking=_order_ranking,
    rules=ORDER_RULES,
    duplicate_fields=("full_row", "order_id"),
    time_column="order_time_utc",
)

FEEDS = {"customers": CUSTOMERS, "events": EVENTS, "orders": ORDERS}

# Source column each standardized column is derived from.
_SOURCES = {
    "email_valid": "email", "created_at_utc": "created_at",
    "event_time_utc": "event_time", "order_time_utc": "order_time",
}


def required_sources(spec: FeedSpec) -> list[str]:
    """The raw columns without which a delivery of the feed is quarantined whole."""
    return [_SOURCES.get(c, c) for c in spec.required]


def standardize(raw: DataFrame, spec: FeedSpec, options: Options | None = None) -> DataFrame:
    """Standardize a raw feed (after the read rule) into the spec's cleaned columns.

    ``ingest_date`` becomes the partition date; the file's own ingest_date text
    is kept as ``_raw_ingest_date`` for the optional date checks.  Standardized
    columns whose raw source column is absent are skipped.

    Time text is stripped in one projection, parsed in the next and bounded
    by year in a third, so the optimizer keeps each step computed once per row.
    """
    o = options or Options()
    times = {n: _SOURCES[n] for n in spec.columns if n.endswith("_utc") and _SOURCES[n] in raw.columns}
    staged = raw.select(*raw.columns, *[strip(src).alias(f"_s_{src}") for src in times.values()])
    cols = [F.col(PARTITION_DATE).alias(DAY)]
    for name in spec.columns:
        if _SOURCES.get(name, name) in raw.columns:
            cols.append(spec.standardizers[name](o).alias(name))
    cols += [F.col(FILE_NAME), F.col(LINE_NO)]
    cols.append((F.col("ingest_date") if "ingest_date" in raw.columns
                 else F.lit(None).cast("string")).alias(RAW_INGEST_DATE))
    parsed = staged.select(*cols)
    if not times:
        return parsed
    return parsed.withColumns({n: bound_year(F.col(n), o.max_year, o.min_year) for n in times})
