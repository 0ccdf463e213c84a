"""The dataset's hash tree against plain Python on small rows made up for the tests."""

import random
import zlib
from hashlib import sha256

import pytest

from dqspark.llm import merkle_manifest, queries

FOLD = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
COLUMNS = "doc_id long, source string, lang string, n_chars long, text string"


def digest(*inputs):
    return sha256("".join(inputs).encode()).hexdigest()


def leaf_of(row):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def tree(hashes):
    """The root and every leaf's path of ``before, after``."""
    paths, at = [[] for _ in hashes], list(range(len(hashes)))
    while len(hashes) > 1:
        for path, k in zip(paths, at):
            low = k // 16 * 16
            path.append(("".join(hashes[low:k]), "".join(hashes[k + 1:low + 16])))
        hashes = [digest(*hashes[k:k + 16]) for k in range(0, len(hashes), 16)]
        at = [k // 16 for k in at]
    return hashes[0], paths


def expected(rows):
    groups = {}
    for row in sorted(rows):
        groups.setdefault(row[1], []).append(row)
    order = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: tree([leaf_of(r) for r in groups[s]]) for s in order}
    root, onward = tree([trees[s][0] for s in order])
    out = {}
    for source, more in zip(order, onward):
        for row, path in zip(groups[source], trees[source][1]):
            own = leaf_of(row)
            if zlib.crc32(str(row[0]).encode()) % 5 == 0 and row[4] is not None:
                own = leaf_of((*row[:4], row[4].translate(FOLD)))
            for before, after in path + more:
                own = digest(before, own, after)
            out[row[0]] = (leaf_of(row), trees[source][0], root, digest(*(b + a for b, a in path + more)), own, own == root)
    return out


@pytest.mark.parametrize("sources", [["one"], [None, "", "é", "z", "Z", "zz"] + [f"s{k}" for k in range(40)]])
def test_manifest_matches_plain_python(spark, out_root, sources):
    rng = random.Random(2)
    # The first source holds most rows; ids are near together, far apart and negative.
    ids = list(range(300)) + rng.sample(range(-10**15, 10**15), 200) + [2**63 - 1, -2**63, 2**40]
    rows = [(i, sources[0] if rng.random() < 0.6 else rng.choice(sources), rng.choice(["en", None]), rng.choice([1, None]),
             rng.choice([None, "", "Made Up", "made up", "É x" * 50])) for i in ids]
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{out_root}/documents.parquet")
    got = {r[0]: tuple(r)[1:] for r in queries.verified_manifest(spark, out_root).collect()}
    want = expected(rows)
    assert got == want
    assert {v[-1] for v in got.values()} == {True, False}


def test_repeated_ids_and_rows_without_one(spark):
    rows = [("a", 1, "cc", None), ("a", 1, "bb", "x"), ("a", None, "dd", None), ("b", 1, "ee", None), ("b", 1, "ee", None)]
    got = merkle_manifest.manifest(spark.createDataFrame(rows, "tree string, id long, leaf string, other string")).collect()
    assert sorted((r.id, r.leaf, r.subroot, r.other) for r in got if r.root == digest("bb", "ee")) == [(1, "bb", "bb", "x"), (1, "ee", "ee", None)]


def test_an_empty_table(spark):
    assert merkle_manifest.manifest(spark.createDataFrame([], "tree string, id long, leaf string, other string")).count() == 0
