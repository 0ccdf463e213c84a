"""Column functions on small inputs built in the test (values are made up for the tests)."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from dqspark.functions import categories as C
from dqspark.functions.fuzzy import fuzzy_status, status_scores
from dqspark.functions.identifiers import extract_customer_id, is_valid_email
from dqspark.functions.numeric import coerce_numeric
from dqspark.functions.text import has_text, is_missing_text, read_rule, strip
from dqspark.functions.timestamps import parse_utc_timestamp


def values(spark, fn, inputs):
    df = spark.createDataFrame([(v,) for v in inputs], "v string")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_strip_unicode_space(spark):
    assert values(spark, strip, [" \t a b \n", " x　", None, "   "]) == ["a b", "x", None, ""]


def test_missing_text(spark):
    got = values(spark, is_missing_text, [None, "", "  ", "NaN", " none ", "NULL", "x", "nan1"])
    assert got == [True, True, True, True, True, True, False, False]
    assert values(spark, has_text, ["x", None]) == [True, False]


def test_read_rule(spark):
    got = values(spark, read_rule, ["", "N/A", "NA", "null", "NULL", "nan", " N/A", "na", "x"])
    assert got == [None, None, None, None, None, None, " N/A", "na", "x"]


@pytest.mark.parametrize("email,ok", [
    ("lena.k7@mail.example.org", True), ("lena.mail.example.org", False), ("lena@localhost", False), ("le na@example.org", False),
    ("lena@@example.org", False), ("\tlena@example.org ", True), ("jürgen@example.net", True), ("", False), (None, False)])
def test_valid_email(spark, email, ok):
    assert values(spark, is_valid_email, [email]) == [ok]


def test_currency(spark):
    got = values(spark, C.standardize_currency, ["uSd", "\t$", "eUR ", "€\n", "CHF", "yen", "us$ ", "$$", None, " "])
    assert got == ["USD", "USD", "EUR", "EUR", None, None, "USD", None, None, None]


def test_platform_country_status(spark):
    assert values(spark, C.standardize_platform, ["iPHONE ", "Browser", "fridge", "\tand", "WEB", "webb", None]) \
        == ["ios", "web", None, "android", "web", None, None]
    assert values(spark, C.standardize_country, ["UNITED states", " uk", "Narnia", "FR", "uSa", "India\t", "great britain"]) \
        == ["US", "GB", None, None, "US", "IN", "GB"]
    assert values(spark, C.standardize_order_status, ["Succeeded ", "on hold", "pAID", "\nrefunded", "CHARGEBACK", None]) \
        == ["paid", None, "paid", "refunded", "chargeback", None]


def test_customer_id(spark):
    got = values(spark, extract_customer_id, ["c40718", "40718", "client-407", "old_c40718", "C407189", "c4071", "\tC40718", "<c40718>", None, " "])
    assert got == ["c40718", None, None, "c40718", "c40718", None, "c40718", "c40718", None, None]


@pytest.mark.parametrize("raw,expected", [
    ("actve", "active"), ("acitve", "active"), ("activated", "active"), ("nactive", "inactive"),
    ("deactive", "active"), ("unbanned", "banned"), ("baned", "banned"), ("not active", None),
    ("enabled", None), ("Active", "active"), (" Banned\t", "banned"), ("", None), (None, None)])
def test_fuzzy_status(spark, raw, expected):
    assert values(spark, fuzzy_status, [raw]) == [expected]


def test_status_scores(spark):
    s = values(spark, status_scores, ["actve"])[0]
    assert round(s["score_active"], 3) == 0.909 and round(s["score_inactive"], 3) == 0.769
    assert round(s["score_banned"], 3) == 0.364


def ts(*a):
    return dt.datetime(*a)


@pytest.mark.parametrize("raw,expected", [
    ("2024-02-29T20:15:00-05:00", ts(2024, 3, 1, 1, 15)),
    ("2023-07-31T23:59:59Z", ts(2023, 7, 31, 23, 59, 59)),
    ("2026-03-04T21:30:00+05:30", ts(2026, 3, 4, 16, 0)),
    ("2026-03-02 18:38:34", ts(2026, 3, 2, 18, 38, 34)),
    ("2026-03-02", ts(2026, 3, 2)),
    ("20240229", ts(2024, 2, 29)),
    ("1700000000", ts(2023, 11, 14, 22, 13, 20)),
    ("1700000000500", ts(2023, 11, 14, 22, 13, 20, 500000)),
    ("0000000000001700000000", ts(2023, 11, 14, 22, 13, 20)),
    ("08/09/2024 07:06:05", ts(2024, 8, 9, 7, 6, 5)), ("8/9/2024 7:06:05", None), ("08/09/2024 7:06:05", None),
    ("Aug 9 2024 12:05AM", ts(2024, 8, 9, 0, 5)),
    ("Mar 2 2026 1:24AM", ts(2026, 3, 2, 1, 24)),
    ("soon", None), ("20240230", None), ("1999", None), ("240229", None), ("123456789", None),
    ("1899-11-30", None), ("99999999999", None), ("2026-02-30 10:00:00", None), ("25:61:00", None),
    ("2099-01-01", None), ("3024-01-01 00:00:00", None), ("", None), (" ", None), (None, None),
    ("0", None), ("12345", None), ("99999999999999999999999", None)])
def test_timestamps(spark, raw, expected):
    assert values(spark, lambda c: parse_utc_timestamp(c, max_year=2028), [raw]) == [expected]


@pytest.mark.parametrize("raw,expected", [
    ("12.5", 12.5), ("", None), ("abc", None), ("1e3", 1000.0), ("nan", None), ("NaN", None), ("1d", None),
    ("1,000", None), ("inf", math.inf), ("-Infinity", -math.inf), (" 42 ", 42.0), ("12.5.1", None),
    ("$15", None), ("12,50", None), (".5", 0.5), ("-0", 0.0), (None, None)])
def test_coerce_numeric(spark, raw, expected):
    assert values(spark, coerce_numeric, [raw]) == [expected]


def test_strip_equals_python_at_both_ends(spark):
    ends = ["", " ", "\t", " ", "　", "\x1f", "\x7f", "!", "~", "é", "​"]
    texts = [a + body + b for a in ends for b in ends for body in ("", "x", "x y")]
    rows = spark.createDataFrame([(t,) for t in [*texts, None]], "t string").select("t", strip("t").alias("s")).collect()
    assert all(r.s == (r.t if r.t is None else r.t.strip()) for r in rows) and len(rows) == len(texts) + 1
