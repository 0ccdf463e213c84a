"""License notices against plain Python on small rows made up for the tests."""

import random
import re

import pytest

from dqspark.llm import queries
from dqspark.llm.license_notices import NOTICES, Template, find_notices

FOLD = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def expected(text, templates, percent=90):
    words = WORD.findall((text or "").translate(FOLD))
    phrases, notices = set(), set()
    for t in templates:
        own = t.text.split()
        if t.exact:
            phrases |= {(k, t.label) for k in range(len(words)) if words[k:k + len(own)] == own}
            continue
        for start in range(0, len(words), 16):
            shared = len(set(own) & set(words[start:start + 32]))
            if 100 * shared >= percent * len(set(own)):
                notices.add((start, t.label, shared / len(set(own))))
    return len(words), sorted(phrases), sorted(notices)


def texts():
    """Invented texts: notices whole, shortened, mixed with other words and cut apart."""
    rng = random.Random(4)
    filler = [f"word{k}" for k in range(50)] + ["license", "under", "the", "public", "cc", "by", "all", "rights"]
    out = [None, "", " .,\n", "CC BY", "cc-by cc BY, cc by", "All rights reserved.", "rights reserved all", "é " * 40 + "cc by",
           "x " * 15 + "all rights reserved", "x " * 30 + "general public license " * 3, "license " * 5000]
    for template in NOTICES * 4:
        own = template.text.split()
        for _ in range(rng.randrange(3)):
            own.pop(rng.randrange(len(own)))
        out.append(" ".join(rng.choices(filler, k=rng.randrange(60)) + own + rng.choices(filler, k=rng.randrange(60))))
    return out


@pytest.mark.parametrize("percent", [60, 90, 100])
def test_notices_match_a_comparison_of_all_blocks(spark, percent):
    templates = queries.LICENSE_PHRASES + NOTICES
    rows = texts()
    docs = spark.createDataFrame([(k, t, "x", 1) for k, t in enumerate(rows)], "doc_id long, text string, label string, token int")
    got = {r.doc_id: (r.n_words, [tuple(x) for x in r.phrases], [tuple(x) for x in r.notices])
           for r in find_notices(docs, templates, percent).collect()}
    assert got == {k: expected(t, templates, percent) for k, t in enumerate(rows)}


def test_labels_of_documents(spark, out_root):
    # Notices made up for the test.
    rows = [(1, "Licensed under CC BY-NC 4.0. All rights reserved."), (2, None), (3, "Released under the MIT License."), (3, "Released under the MIT License.")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{out_root}/documents.parquet")
    got = sorted(tuple(r) for r in queries.license_labels(spark, out_root).collect())
    assert got == [(1, 10, 2, 2, 7, "cc-by,reserved", "cc-by,cc-by-nc,reserved", 1.0), (2, 0, 0, None, None, "", "", 0.0),
                   (3, 5, 0, None, None, "", "mit", 1.0)]


def test_an_empty_table_and_a_template_that_is_too_long(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert find_notices(empty, NOTICES).count() == 0
    with pytest.raises(ValueError):
        find_notices(empty, [Template("long", "word " * 18)])
