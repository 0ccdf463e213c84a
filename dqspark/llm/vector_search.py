"""Nearest neighbours by cosine, with randomly rotated one-bit codes.

Each unit vector is rotated at random and kept as the signs of its
components, 64 to a word, with one correction scalar.  Inner products with a
query are estimated from the packed bits; the estimate's error bound decides
which vectors could still be among the nearest and are measured exactly.
Stored vectors and queries are dealt to blocks; each pair of blocks gives every query's best, which Spark then merges.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

STORED_BLOCK = 16_384
QUERY_BLOCK = 1_024
#: Bits to which a rotated query's components are rounded.
QUERY_BITS = 8
#: Standard deviations of the estimate that its bound allows for.
CONFIDENCE = 3.0


def rotation(size: int, seed: int) -> np.ndarray:
    """A random orthogonal matrix, the same for the same arguments."""
    return np.linalg.qr(np.random.default_rng(seed).standard_normal((size, size)))[0]


def encode(unit: np.ndarray, rotate: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Packed signs of the rotated unit vectors and their inner products with those sign vectors."""
    turned = unit @ rotate
    bits = np.zeros((len(unit), -(-unit.shape[1] // 64) * 64), np.uint8)
    bits[:, :unit.shape[1]] = turned > 0
    return np.packbits(bits, axis=1, bitorder="little").view(np.uint64), np.abs(turned).sum(1) / np.sqrt(unit.shape[1])


def estimates(codes: np.ndarray, fit: np.ndarray, query: np.ndarray, rotate: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Estimated inner products of the coded unit vectors with a unit query, and their error bounds."""
    size = len(query)
    turned = query @ rotate
    low = turned.min()
    step = (turned.max() - low) / (2 ** QUERY_BITS - 1) or 1.0
    levels = np.rint((turned - low) / step).astype(np.int64)
    total = np.zeros(len(codes), np.int64)
    for bit in range(QUERY_BITS):
        plane = np.zeros(codes.shape[1] * 64, np.uint8)
        plane[:size] = levels >> bit & 1
        plane = np.packbits(plane, bitorder="little").view(np.uint64)
        total += np.bitwise_count(codes & plane).sum(1, dtype=np.int64) << bit
    ones = np.bitwise_count(codes).sum(1, dtype=np.int64)
    # Signs are 2 bit - 1, components low + step * level.
    product = (2 * (step * total + low * ones) - (step * levels + low).sum()) / np.sqrt(size)
    spread = np.sqrt(np.maximum(1 - fit ** 2, 0) / max(size - 1, 1)) + step / np.sqrt(12)
    return product / fit, CONFIDENCE * spread / fit


def cosines(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Exact cosines in double precision; equal vectors give equal values wherever they are stored."""
    return (vectors * query).sum(1) / (np.sqrt((vectors ** 2).sum(1)) * np.sqrt((query ** 2).sum()))


def _matrix(column: pa.ChunkedArray, rows: int) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(float).reshape(rows, -1)


def _search(nearest: int, seed: int):
    def run(stored: pa.Table, queries: pa.Table) -> pa.Table:
        out: list[tuple[np.ndarray, ...]] = []
        if len(stored) and len(queries):
            ids, vectors = stored["vec_id"].to_numpy(), _matrix(stored["vector"], len(stored))
            rotate = rotation(vectors.shape[1], seed)
            codes, fit = encode(vectors / np.sqrt((vectors ** 2).sum(1))[:, None], rotate)
            for own, query in zip(queries["vec_id"].to_numpy(), _matrix(queries["vector"], len(queries))):
                about, error = estimates(codes, fit, query / np.sqrt((query ** 2).sum()), rotate)
                other = ids != own
                about[~other] = -np.inf
                likely = np.argpartition(-about, min(nearest, len(about) - 1))[:nearest]
                reached = np.sort(cosines(vectors[likely], query)[other[likely]])
                least = reached[0] if len(reached) == nearest else -np.inf
                rerank = np.flatnonzero((about + error >= least) & other | np.isin(np.arange(len(ids)), likely) & other)
                exact = cosines(vectors[rerank], query)
                best = np.lexsort((ids[rerank], -exact))[:nearest]
                out.append((np.full(len(best), own), ids[rerank][best], exact[best]))
        columns = [np.concatenate(c) for c in zip(*out)] if out else [np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)]
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns)))
    return run


def usable_vectors(rows: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``vec_id, vector`` in double precision, scaled to a largest component of 1.

    Vectors that are null, zero or hold a null or non-finite component are left out, and so are
    those of another length than most have.
    """
    vector = F.col("vector")
    largest = F.array_max(F.transform(vector, F.abs))
    rows = (rows.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).cast("array<double>").alias("vector"))
            .where(F.col("vec_id").isNotNull() & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & (largest > 0)))
    usual = rows.groupBy(F.size(vector).alias("n")).count().orderBy(F.desc("count"), "n").first()
    # A power of two scales without rounding, so equal directions keep equal scores.
    scale = F.pow(F.lit(2.0), -F.floor(F.log2(largest)))
    return rows.where(F.size(vector) == (usual.n if usual else 0)).select("vec_id", F.when(
        largest.between(1e-100, 1e100), vector).otherwise(F.transform(vector, lambda x: x * scale)).alias("vector"))


def nearest_neighbours(stored: DataFrame, queries: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                       nearest: int = 5, seed: int = 11) -> DataFrame:
    """``query_id, rank, vec_id, score``: each query's nearest stored vectors but itself, ranked from 1.

    ``queries`` is a part of ``stored`` or has its columns.  Ties go to the smaller id.  Repeated
    rows count once.
    """
    stored, queries = (usable_vectors(x, id_col, vector_col).dropDuplicates(["vec_id"]) for x in (stored, queries))
    across, down = (max(1, -(-x.count() // size)) for x, size in ((stored, STORED_BLOCK), (queries, QUERY_BLOCK)))
    block = lambda n, seed: F.pmod(F.xxhash64("vec_id", F.lit(seed)), F.lit(n))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)).cast("array<bigint>"))
    left = stored.withColumn("across", block(across, 1)).withColumn("down", every(down)).groupBy("across", "down")
    right = queries.withColumn("down", block(down, 2)).withColumn("across", every(across)).groupBy("across", "down")
    found = left.cogroup(right).applyInArrow(_search(nearest, seed), "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= nearest).select("query_id", "rank", "vec_id", "score")
