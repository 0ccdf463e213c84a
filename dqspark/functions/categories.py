"""Alias maps that standardize categorical columns; unknown values become null."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import strip, strip_lower

# Currency aliases, keyed by the stripped, lowercased value without inner spaces.
CURRENCY_ALIASES = {"usd": "USD", "$": "USD", "us$": "USD", "eur": "EUR", "€": "EUR"}

# Platform aliases, keyed by the stripped, lowercased value.
PLATFORM_ALIASES = {
    "ios": "ios", "iphone": "ios",
    "android": "android", "and": "android",
    "web": "web", "browser": "web",
}

# Country aliases, keyed by the stripped, uppercased value.
COUNTRY_ALIASES = {
    "UNITED STATES": "US", "USA": "US", "US": "US",
    "UNITED KINGDOM": "GB", "UK": "GB", "GB": "GB", "GREAT BRITAIN": "GB",
    "INDIA": "IN", "IN": "IN",
}

# Order status aliases, keyed by the stripped, lowercased value.
ORDER_STATUS_ALIASES = {
    "paid": "paid", "succeeded": "paid",
    "failed": "failed", "refunded": "refunded", "chargeback": "chargeback",
}

# Customer status labels, in tie-break order.
CUSTOMER_STATUS_LABELS = ("active", "inactive", "banned")


def lookup(mapping: dict[str, str], key: Column) -> Column:
    """Map ``key`` through a literal map; missing keys and null give null."""
    m = F.create_map(*chain.from_iterable((F.lit(k), F.lit(v)) for k, v in mapping.items()))
    return F.try_element_at(m, key)


def standardize_currency(c: Column | str, aliases: dict[str, str] = CURRENCY_ALIASES) -> Column:
    return lookup(aliases, F.regexp_replace(strip_lower(c), r"(?U)\s+", ""))


def standardize_platform(c: Column | str, aliases: dict[str, str] = PLATFORM_ALIASES) -> Column:
    return lookup(aliases, strip_lower(c))


def standardize_country(c: Column | str, aliases: dict[str, str] = COUNTRY_ALIASES) -> Column:
    return lookup(aliases, F.upper(strip(c)))


def standardize_order_status(c: Column | str, aliases: dict[str, str] = ORDER_STATUS_ALIASES) -> Column:
    return lookup(aliases, strip_lower(c))
