"""Shingles, near duplicates, toxicity and decontamination against plain Python on small rows made up for the tests."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from dqspark.llm import decontaminate, jaccard_join, shingles, toxicity
from dqspark.llm.components import connected_components

FOLD = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
ODD_TEXTS = [None, "", " \n\t ", "one", "One two", "a b c d e", "A  b\nc d\x0be f", "É é ß x y z", "x" * 5000, "  nbsp joins", "w " * 4000]


def rows_of_words(seed=3, n=60):
    """Invented texts: each of a few originals with a growing number of changed words."""
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(3000)]
    texts = []
    for size in (7, 9, 12, 30, 80, 200, 700):
        words = rng.choices(vocabulary, k=size)
        for edits in range(n // 7):
            copy = list(words)
            for _ in range(edits):
                copy[rng.randrange(size)] = rng.choice(vocabulary)
            texts.append(" ".join(copy))
    return texts + texts[:9]


def shingle_set(text, width=5):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(FOLD))
    return {tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def expected_groups(texts, percent=75):
    sets = [shingle_set(t) for t in texts]
    root = list(range(len(texts)))

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a in range(len(sets)):
        for b in range(a):
            shared = len(sets[a] & sets[b])
            if shared and 100 * shared >= percent * (len(sets[a]) + len(sets[b]) - shared):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {i: (len(s), find(i)) for i, s in enumerate(sets)}


@pytest.mark.parametrize("block", [64, 1 << 21])
def test_shingle_sets_match_plain_python(monkeypatch, block):
    monkeypatch.setattr(shingles, "BLOCK_BYTES", block)
    shingles._powers.cache_clear()
    texts = ODD_TEXTS + rows_of_words()
    hashes, sizes = shingles.shingle_sets(pa.array(texts, pa.string()), 5)
    shingles._powers.cache_clear()
    sets = [shingle_set(t) for t in texts]
    assert sizes.tolist() == [len(s) for s in sets]
    ends = np.cumsum(sizes)
    known = {}
    for own, low, high in zip(sets, ends - sizes, ends):
        known[frozenset(own)] = found = set(hashes[low:high].tolist())
        for other, values in known.items():
            assert len(own & other) == len(found & values)


def test_near_duplicates_match_all_pairs(spark):
    texts = ODD_TEXTS + rows_of_words()
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(texts)], "doc_id long, text string, n long, set_id string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.near_duplicate_groups(docs).collect()}
    assert got == expected_groups(texts)


@pytest.mark.parametrize("block", [20, 4096])
def test_near_duplicates_in_a_crowd_match_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(jaccard_join, "CROWD", block)
    # Texts made up for the test: all share many words, and only some are similar enough to be linked.
    rng = random.Random(5)
    texts = [" ".join(f"x{rng.random()}" if rng.random() < rng.choice((0.01, 0.05, 0.1)) else f"w{k}" for k in range(120))
             for _ in range(150)]
    sets = [{tuple(t.split()[k:k + 5]) for k in range(116)} for t in texts]
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in jaccard_join.near_duplicate_groups(docs).collect()}
    assert got == dict(enumerate(group))


def test_links_between_texts_of_one_template_are_all_found(spark):
    # Texts made up for the test: four fifths are a common form, and few pairs also share enough of the rest.
    rng = random.Random(8)
    form = [f"form{k}" for k in range(160)]
    texts = []
    for _ in range(200):
        own = [f"own{rng.random()}" for _ in range(44)]
        texts.append(" ".join(form + own))
        if rng.random() < 0.2:
            texts.append(" ".join(form + own[:20] + [f"own{rng.random()}" for _ in range(24)]))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.near_duplicate_groups(docs).collect()}
    assert got == expected_groups(texts)


def test_near_duplicates_of_an_empty_table(spark):
    assert jaccard_join.near_duplicate_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_repeated_rows_give_repeated_results(spark):
    docs = spark.createDataFrame([(4, "a b c d e f"), (4, "a b c d e f"), (9, "A b c d e f")], "doc_id long, text string")
    assert sorted(map(tuple, jaccard_join.near_duplicate_groups(docs).collect())) == [(4, 2, 4), (4, 2, 4), (9, 2, 4)]


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 30)] + [(7, 7), (None, 3)]
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**dict.fromkeys(range(41), 0), **dict.fromkeys(range(100, 130), 100)}


def plain_contamination(text, items, width=10):
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    words, hit, names = word.findall((text or "").translate(FOLD)), set(), set()
    for name, item in items:
        own = word.findall((item or "").translate(FOLD))
        for i in range(max(1, len(own) - width + 1)) if own else ():
            window = own[i:i + width]
            for at in range(len(words) - len(window) + 1):
                if words[at:at + len(window)] == window:
                    hit.update(range(at, at + len(window)))
                    names.add(str(name))
    return len(words), len(hit), sorted(names)


def test_contamination_matches_plain_search(spark, monkeypatch):
    monkeypatch.setattr(decontaminate, "BLOCK", 16)
    rng = random.Random(1)
    items = [(i, " ".join(rng.choices("abcdefg", k=k))) for i, k in enumerate((3, 9, 10, 11, 25, 40))]
    items += [(10, None), (11, "..."), (12, items[4][1]), (13, "Ünï codé, words-joined 7x")]
    texts = [None, "", "?!", "abc", items[4][1].upper(), "x " * 30 + items[5][1] + " y" * 40, "ünï CODé Words joined 7X", "ÜNÏ codé words joined 7x"]
    texts += [" ".join(rng.choices("abcdefg", k=60)) for _ in range(20)]
    docs = spark.createDataFrame([(i, t, "extra") for i, t in enumerate(texts)], "doc_id long, text string, n_hit string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in decontaminate.contamination(docs, benchmark).collect()}
    expected = {i: plain_contamination(t, items) for i, t in enumerate(texts)}
    assert got == expected
    kept = decontaminate.without_contaminated(docs, benchmark)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, e in expected.items() if not e[1]}


def test_an_empty_benchmark_leaves_every_document(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert sorted(map(tuple, decontaminate.contamination(docs, none).collect())) == [(1, 2, 0, []), (2, 0, 0, [])]


def invented_labelled_texts(n=900):
    """Made-up texts in which a fifth hold one of two made-up insults."""
    rng = random.Random(5)
    vocabulary = [f"word{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(400)]
    rows = []
    for i in range(n):
        words, toxic = rng.choices(vocabulary, k=40), int(i % 5 == 0)
        if toxic:
            words[rng.randrange(40)] = rng.choice(["Blorgface", "snizzler,"])
        rows.append((i, " ".join(words), toxic))
    return rows


def test_toxicity_finds_held_out_insults(spark):
    rows = invented_labelled_texts()
    docs = spark.createDataFrame([(i, t, 0.5, "x") for i, t, _ in rows] + [(9001, None, 0.1, None), (9002, "", 0.1, None)],
                                 "doc_id long, text string, score double, features string")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows if i % 3], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(docs, labels)
    scores = {r.doc_id: r.score for r in model.score(docs).collect()}
    assert len(scores) == len(rows) + 2 and all(0 <= s <= 1 for s in scores.values())
    held_out = [(scores[i] >= 0.5) == bool(y) for i, _, y in rows if i % 3 == 0]
    assert sum(held_out) >= 0.97 * len(held_out)
    kept = model.harmless(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, s in scores.items() if s < 0.5}


def test_toxicity_without_both_classes_is_the_base_rate(spark):
    docs = spark.createDataFrame([(1, "a"), (2, "b")], "doc_id long, text string")
    for labels, score in (([], 0.0), ([(1, 1), (2, 1)], 1.0), ([(1, None), (2, 7)], 0.0)):
        model = toxicity.fit_toxicity(docs, spark.createDataFrame(labels, "doc_id long, toxic int"))
        assert [r.score for r in model.score(docs).collect()] == [score, score]


def test_features_tell_address_capitals_and_obfuscation():
    lexicon = toxicity._hashes(["fool"])
    rows = toxicity.text_features(pa.array(["you fool", "a b c d e f g fool", "F00L SH*UT", None]), lexicon, np.array([2.0]))
    named = [dict(zip(toxicity.FEATURES, row)) for row in rows]
    assert named[0]["lexicon density"] == 0.5 and named[0]["near address"] == 0.5 and named[0]["heaviest word"] == 2
    assert named[1]["near address"] == 0 and named[1]["lexicon density"] == 0.125
    assert named[2]["capitals"] == 1 and named[2]["obfuscated words"] > 0
    assert not rows[3].any()
