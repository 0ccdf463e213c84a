"""The corpus pipeline and its stages on small rows made up for the tests: repeated rows, reused ids and missing values."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from dqspark.llm import decontaminate, jaccard_join, source_mixing

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, Shard string"


def words(seed, n=60):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(10**6)}" for _ in range(n))


def table(spark, rows):
    return spark.createDataFrame([(i, t, "en", s, None if t is None else len(t), "x") for i, t, s in rows], COLUMNS)


def kept(docs):
    return Counter((r.doc_id, r.text) for r in docs.collect())


def test_one_row_of_each_group_of_near_duplicates_stays(spark):
    a, b, c, d = map(words, range(4))
    rows = [(2, a), (2, a), (5, a), (7, a + " more"), (3, b), (3, c), (3, c), (None, d), (None, d), (4, ""), (4, ""), (6, None)]
    got = kept(jaccard_join.without_near_duplicates(table(spark, [(*r, "web") for r in rows])))
    assert got == Counter([(2, a), (3, b), (3, c), (None, d), (4, ""), (4, ""), (6, None)])


def test_contaminated_texts_go_whatever_their_id(spark):
    leak, clean = words(8), words(9)
    rows = [(1, leak), (1, clean), (None, leak), (None, clean), (2, None), (3, ""), (4, clean), (4, clean)]
    benchmark = spark.createDataFrame([("q1", " ".join(leak.split()[20:35]))], "item_id string, text string")
    got = kept(decontaminate.without_contaminated(table(spark, [(*r, "web") for r in rows]), benchmark))
    assert got == Counter(r for r in rows if r[1] != leak)


def test_the_sample_holds_what_the_plan_keeps(spark):
    docs = table(spark, [(None if k % 7 == 0 else k // 2, words(k, 10), random.Random(k).choice(["web", "book", None])) for k in range(300)])
    plan = Counter((r.doc_id, r.source) for r in source_mixing.sampling_plan(docs, keep=0.5).where("kept").collect())
    sample = Counter((r.doc_id, r.source or "(none)") for r in source_mixing.mixed_sample(docs, keep=0.5).collect())
    assert sample == plan and 0 < sum(plan.values()) < 300


@pytest.fixture
def folder(spark, out_root):
    leak = words(1000)
    rows = [(k, words(k), "web") for k in range(80)] + [(100 + k, words(k), "book") for k in range(20)]
    rows += [(200, leak, "web"), (201, None, None), (202, "", "web"), (5, words(5), "web")]
    rows += [(300 + k, f"you awful fool {words(2000 + k)} you fool", "web") for k in range(40)]
    table(spark, rows).write.parquet(f"{out_root}/documents.parquet")
    labels = [(i, int(i >= 300)) for i in {r[0] for r in rows}]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{out_root}/labels.parquet")
    spark.createDataFrame([("q1", leak)], "item_id string, text string").write.parquet(f"{out_root}/benchmark.parquet")
    return out_root


def test_the_pipeline_keeps_clean_rows_once(spark, folder):
    result = corpus_pipeline.run(spark, folder)
    got = result.collect()
    ids = Counter(r.doc_id for r in got)
    assert set(ids.values()) == {1} and 200 not in ids and not any(100 <= i < 200 or i >= 300 for i in ids)
    assert 40 < len(ids) <= 82 and {r.shard for r in got} <= set(range(16))
    assert {"doc_id", "text", "lang", "source", "n_chars", "shard", "slot"} == set(result.columns)
