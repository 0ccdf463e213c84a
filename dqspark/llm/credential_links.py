"""Credentials in texts, with the parts of multipart credentials linked.

Named secrets, access identifiers and long hexadecimal strings are reported wherever they
occur.  User names, short or unnamed secrets and endpoints alone prove little: they are
weak candidates, reported only if a complementary part lies within the same scope.
Parts and scopes are joined as intervals, by a sweep over each text's parts in order.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: Code points on either side of a part that belong to its scope.
SCOPE = 300
#: Kinds that are always reported, in the order in which spans with one start are listed.
BASE_KINDS = ("assign", "access", "hex")

_ANY_CASE = re.IGNORECASE | re.ASCII
_VALUE = r"""["']?\x20*[:=]\x20*["']?"""
ASSIGN = re.compile(r"(password|passwd|secret|token|api_?key)" + _VALUE + r"([A-Za-z0-9+/_.=-]+)", _ANY_CASE)
ASSIGN_NAMES = re.compile(r"passw|secret|token|api_?key", _ANY_CASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{16,}")
USER = re.compile(r"(?:user(?:_?name)?|login|client_?id|account)" + _VALUE + r"([A-Za-z0-9@._+-]{3,})", _ANY_CASE)
ENDPOINT = re.compile(r"[a-z][a-z0-9+.-]{1,15}://[^\s\"'<>|]+", _ANY_CASE)
HOST = re.compile(r"(?:host|endpoint|server)" + _VALUE + r"([A-Za-z0-9.-]+\.[A-Za-z0-9.-]+(?::\d+)?)", _ANY_CASE)
BARE = re.compile(r"(?<![A-Za-z0-9+/=_-])(?=[a-z0-9+/]*[A-Z])(?=[A-Za-z+/]*[0-9])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=_-])")


def credential_parts(text: str) -> list[tuple[str, str, int, int]]:
    """Kind, role, start and end of every part, weak candidates included."""
    parts = []
    if "=" in text or ":" in text:
        if ASSIGN_NAMES.search(text):
            for m in ASSIGN.finditer(text):
                size = m.end(2) - m.start(2)
                if size >= 12:
                    parts.append(("assign", "secret", *m.span()))
                elif size >= 6:
                    parts.append(("short", "secret", *m.span()))
        parts += [("user", "identifier", *m.span()) for m in USER.finditer(text)]
        parts += [("host", "endpoint", *m.span()) for m in HOST.finditer(text)]
        if "://" in text:
            parts += [("endpoint", "endpoint", *m.span()) for m in ENDPOINT.finditer(text)]
    if "AKIA" in text:
        parts += [("access", "identifier", *m.span()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 18]
    parts += [("hex", "secret", *m.span()) for m in HEX.finditer(text)]
    if parts:
        parts += [("bare", "secret", *m.span()) for m in BARE.finditer(text)]
    return parts


_PART = pa.struct([("kind", pa.string()), ("role", pa.string()), ("start", pa.int64()), ("stop", pa.int64())])


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [[dict(zip(("kind", "role", "start", "stop"), part)) for part in credential_parts(text.as_py() or "")] for text in batch.column(2)]
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(found, pa.list_(_PART))], ["doc_id", "text_id", "parts"])


def linked_credentials(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", scope: int = SCOPE) -> DataFrame:
    """``doc_id, spans`` for every document; a span has ``start, rank, kind, stop, linked``, in order of start.

    Starts and ends are code points, ends exclusive.  An identifier or endpoint is complemented by a secret,
    a secret by an identifier or endpoint; ``linked`` tells whether one lies within ``scope``.
    Null and empty texts have no spans.  Rows equal in id and text give one row; other columns are not read.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.xxhash64(text_col).alias("text_id"), F.col(text_col).alias("text"))
    parts = (texts.mapInArrow(_parts, "doc_id long, text_id long, parts array<struct<kind:string,role:string,start:long,stop:long>>")
             .select("doc_id", "text_id", F.inline_outer("parts")).distinct())
    document = Window.partitionBy("doc_id", "text_id")
    before = document.orderBy("start", "stop", "kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    after = document.orderBy(F.desc("start"), F.desc("stop"), F.desc("kind")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    secret = F.col("role") == "secret"

    def near(is_part: Column) -> Column:
        ends = F.max(F.when(is_part, F.col("stop"))).over(before) >= F.col("start") - scope
        starts = F.min(F.when(is_part, F.col("start"))).over(after) <= F.col("stop") + scope
        return F.coalesce(ends, F.lit(False)) | F.coalesce(starts, F.lit(False))

    rank = F.array_position(F.lit(list(BASE_KINDS)), F.col("kind"))
    linked = parts.withColumn("linked", F.when(secret, near(~secret)).otherwise(near(secret)))
    span = F.struct("start", F.when(rank > 0, rank).otherwise(len(BASE_KINDS) + 1).alias("rank"), "kind", "stop", "linked")
    return (linked.groupBy("doc_id", "text_id").agg(F.array_sort(F.collect_list(F.when((rank > 0) | F.col("linked"), span))).alias("spans"))
            .select("doc_id", "spans"))


def span_list(spans: Column) -> Column:
    """Spans as text: ``kind:start:stop``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")
