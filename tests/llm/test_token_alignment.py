"""Alignment of two tokenizers against plain Python on small rows made up for the tests."""

import os
import random
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from dqspark.llm import token_alignment


@pytest.fixture(scope="module")
def files():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def texts():
    """Invented texts, with special tokens' strings, characters that a tokenizer changes, and white space of all kinds."""
    rng = random.Random(6)
    words = ["Water", "unbelievable", "naïve", "日本語", "👍🏽", "x1y2", "\n\n", "\t", "  ", "don't", "<|endoftext|>", "<s>", "</s>", "<0x41>", "ａｂｃ", "ß", "12345"]
    odd = [None, "", " ", "\n", "a", "▁", "a▁b", "\x00", "é", "ﬁ", "the " * 3000]
    return odd + [rng.choice(["", " "]).join(rng.choices(words, k=rng.randrange(1, 40))) for _ in range(120)] + ["the same text"] * 9


def expected(rows, files):
    first, second = Tokenizer.from_file(files[0]), sentencepiece.SentencePieceProcessor(model_file=files[1])
    first.encode_special_tokens = True
    letters = token_alignment.byte_letters()
    spans = lambda ids, own: [(i, len(b"".join(own[:k])), len(b"".join(own[:k + 1]))) for k, i in enumerate(ids)]

    def piece(i):
        p = second.id_to_piece(i)
        return bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode()

    documents, counts = {}, Counter()
    for key, text in enumerate(rows):
        documents[key] = [], [], [], 0
        if not text or len(text) > 5000:
            continue
        a, b = first.encode(" " + text, add_special_tokens=False).ids, second.encode(text)
        of_a, of_b = [bytes(letters[c] for c in first.id_to_token(i)) for i in a], [piece(i) for i in b]
        if not b"".join(of_a) == b"".join(of_b) == (" " + text).encode():
            continue
        a, b = spans(a, of_a), spans(b, of_b)
        links = [(x[0], y[0]) for x in a for y in b if x[1] < y[2] and y[1] < x[2]]
        ends = sorted({x[2] for x in a} & {y[2] for y in b})
        groups = [(",".join(str(x[0]) for x in a if low < x[2] <= high), ",".join(str(y[0]) for y in b if low < y[2] <= high)) for low, high in zip([0, *ends], ends)]
        documents[key] = a, b, links, groups
        counts.update(links)
    most = {}
    for (_, b), n in counts.items():
        most[b] = max(n, most.get(b, 0))
    return {key: (len(a), len(b), len(groups) if groups else 0, len(links), sum(counts[x] == most[x[1]] for x in links), sum(counts[x] for x in links),
                  sha256(";".join("|".join(g) for g in groups).encode()).hexdigest() if groups else "") for key, (a, b, links, groups) in documents.items()}


@pytest.mark.parametrize("run_links, fan_in", [(6_000_000, 64), (300, 2)])
def test_documents_match_plain_python(spark, out_root, files, run_links, fan_in):
    rows = [t for t in texts() if t is None or len(t) <= 5000]
    docs = spark.createDataFrame([(k, t, 1) for k, t in enumerate(rows)], "doc_id long, text string, part int").repartition(3)
    got = {r[0]: tuple(r)[1:] for r in token_alignment.aligned_documents(docs, out_root, *files, run_links=run_links, fan_in=fan_in).collect()}
    assert got == expected(rows, files)


def test_the_first_tokenizer_gives_the_ids_of_its_own_library(files):
    own = Tokenizer.from_file(files[0])
    own.encode_special_tokens = True
    for text in filter(None, texts()):
        assert token_alignment.tokenizer_pair(*files).a.encode_ordinary(" " + text) == own.encode(" " + text, add_special_tokens=False).ids


def test_merged_streams_add_up():
    rng = np.random.default_rng(1)
    whole, streams = Counter(), []
    for _ in range(7):
        keys = np.unique(rng.integers(0, 500, 200))
        counts = rng.integers(1, 9, len(keys))
        whole.update(dict(zip(keys.tolist(), counts.tolist())))
        cuts = np.sort(rng.integers(0, len(keys), 5))
        streams.append(iter(list(zip(np.split(keys, cuts), np.split(counts, cuts)))))
    merged = [x for keys, counts in token_alignment.merge(streams) for x in zip(keys.tolist(), counts.tolist())]
    assert merged == sorted(whole.items())


def test_frames_end_between_ids(monkeypatch):
    monkeypatch.setattr(token_alignment, "FRAME_PAIRS", 7)
    keys = np.unique(np.random.default_rng(2).integers(0, 900, 300))
    frames = list(token_alignment.in_frames(((k, k + 1) for k in np.array_split(keys, 40)), 30))
    assert np.array_equal(np.concatenate([k for k, _ in frames]), keys) and all(np.array_equal(k + 1, n) for k, n in frames)
    assert len(frames) > 5 and all(low[-1] // 30 < high[0] // 30 for (low, _), (high, _) in zip(frames, frames[1:]))


def test_an_empty_table(spark, out_root, files):
    assert token_alignment.aligned_documents(spark.createDataFrame([], "doc_id long, text string"), out_root, *files).count() == 0
