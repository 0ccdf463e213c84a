"""Shards, mixing, URL rules, credentials, surrogates, token files and vector search on small rows made up for the tests."""

import collections
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from dqspark.llm import credential_links, pii_surrogates, queries, shuffle_shards, source_mixing, token_files, url_rules, vector_search
from dqspark.session import fresh_output_root


# -- shards -----------------------------------------------------------------
def test_shards_are_whole_gapless_and_grow_only_into_the_new_one(spark):
    docs = spark.createDataFrame([(i // 2 * 2 if i < 20 else i, f"t{i}", i) for i in range(600)], "doc_id long, text string, slot int")
    size = F.octet_length("text")
    got = shuffle_shards.shuffled_shards(docs, size, 4, bucket_bytes=200)
    assert got.columns == ["doc_id", "text", "shard", "slot"]
    rows = got.collect()
    assert sorted(r.text for r in rows) == sorted(f"t{i}" for i in range(600))
    slots = collections.defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert set(slots) == set(range(4)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sorted(map(tuple, shuffle_shards.shuffled_shards(docs, size, 4, bucket_bytes=200).collect())) == sorted(map(tuple, rows))
    grown = {r.doc_id: r.shard for r in shuffle_shards.shuffled_shards(docs, size, 5).collect()}
    moved = [(r.shard, grown[r.doc_id]) for r in rows if grown[r.doc_id] != r.shard]
    assert moved and {to for _, to in moved} == {4}


def test_shards_of_an_empty_table_and_null_ids(spark):
    assert shuffle_shards.shuffled_shards(spark.createDataFrame([], "doc_id long, text string"), F.octet_length("text")).count() == 0
    nulls = spark.createDataFrame([(None, None), (None, "a")], "doc_id long, text string")
    assert sorted(r.slot for r in shuffle_shards.shuffled_shards(nulls, F.lit(1)).collect()) == [0, 1]


def test_described_shards_are_stored_with_whole_documents(spark, out_root, monkeypatch):
    texts = [None, "", "é\n", *(f"text {i}" for i in range(100))]
    spark.createDataFrame([(i, t, "en") for i, t in enumerate(texts)], "doc_id long, text string, lang string").write.parquet(f"{out_root}/documents.parquet")
    monkeypatch.setattr(queries, "fresh_output_root", lambda spark, label: f"{out_root}/{label}")
    got = {r.doc_id: r for r in queries.document_shards(spark, out_root).collect()}
    stored = spark.read.parquet(f"{out_root}/shards").collect()
    assert sorted((r.doc_id, r.text or "", r.lang) for r in stored) == [(i, t or "", "en") for i, t in enumerate(texts)]
    assert {r.doc_id: (r.shard, r.slot) for r in stored} == {i: (r.shard, r.slot) for i, r in got.items()}
    assert all((got[i].size, got[i].text_crc32) == (len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t in enumerate(texts))


def test_storing_an_empty_table_of_shards(spark, out_root):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert shuffle_shards.write_shards(docs, F.octet_length("text"), out_root).count() == 0


# -- mixing -----------------------------------------------------------------
def test_raking_meets_all_targets(spark):
    rng = random.Random(2)
    cells = [(s, l, t, float(rng.randint(10, 500))) for s in "abc" for l in ("en", "fr") for t in ("x", "y")]
    cells = spark.createDataFrame(cells, "source string, lang string, topic string, tokens double")
    cells = cells.crossJoin(F.broadcast(cells.agg(F.sum("tokens").alias("all_tokens"))))
    targets = {"source": {"a": 0.5, "b": 0.3, "c": 0.2}, "lang": {"en": 0.6, "fr": 0.4}, "topic": {"x": 0.1, "y": 0.9}}
    rows = source_mixing.rake(cells, targets, 1.0).collect()
    for name, wishes in targets.items():
        for value, share in wishes.items():
            assert sum(r.weight for r in rows if r[name] == value) == pytest.approx(share, rel=1e-3)


def test_sampling_keeps_the_wanted_share_and_evens_the_mix(spark):
    docs = spark.createDataFrame([(i, "word " * 9 + "end", "big" if i % 10 else "small", None if i % 7 else "en", "clash") for i in range(4000)],
                                 "doc_id long, text string, source string, lang string, tokens string")
    plan = source_mixing.sampling_plan(docs, evenness=0.5, keep=0.5)
    rows = plan.collect()
    assert len(rows) == 4000
    assert sum(r.tokens * r.probability for r in rows) == pytest.approx(0.5 * sum(r.tokens for r in rows))
    rates = {s: np.mean([r.kept for r in rows if r.source == s]) for s in ("big", "small")}
    assert rates["small"] > rates["big"] + 0.1
    kept = source_mixing.mixed_sample(docs, evenness=0.5, keep=0.5)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {r.doc_id for r in rows if r.kept}


def test_mixing_an_empty_table_and_null_texts(spark):
    schema = "doc_id long, text string, source string, lang string"
    assert source_mixing.sampling_plan(spark.createDataFrame([], schema)).count() == 0
    assert source_mixing.sampling_plan(spark.createDataFrame([(1, None, None, None), (2, "", "a", "b")], schema)).count() == 2


# -- URL rules --------------------------------------------------------------
RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.net", "/en/x", "block"), ("example.net", "/en/xy/z", "allow"), ("a.example.net", "/", "allow"), ("org", "", "block")]
URLS = [None, "", "no scheme/en/", "://", "http://NET/", "http://net", "http://xnet/", "https://w.example.net/en/x/1?q=/en/xy/z", "http://example.net/en/xy/z#t",
        "http://example.net/en/y", "http://example.net/e", "http://b.a.Example.net/en/x", "http://x.org", "x://y://example.net/", "http://org.com/", "http://" + "a." * 3000 + "net/", "http://..net/\nen"]


def plain_verdict(url):
    host, path = re.match(r"(?s)([^/?#]*)([^?#]*)", url.split("://", 1)[1]).groups() if url and "://" in url else ("", "")
    host = "".join(c.lower() if c.isascii() else c for c in host)
    fitting = [r for r in RULES if (host == r[0] or host.endswith("." + r[0])) and path.startswith(r[1])]
    best = max(fitting, key=lambda r: len(r[0] + r[1]), default=None)
    return host, path, best and best[0] + best[1], best[2] if best else "allow"


def test_url_rules_match_plain_search(spark):
    pages = spark.createDataFrame([(i, u, "x", "y") for i, u in enumerate(URLS)], "page_id long, url string, host string, site string")
    rules = spark.createDataFrame(RULES + [(None, "/", "block"), ("net", "/", "block")], "host string, path string, verdict string")
    got = {r.page_id: tuple(r)[1:] for r in url_rules.judge_urls(pages, rules, spread=3).collect()}
    assert got == {i: plain_verdict(u) for i, u in enumerate(URLS)}


def test_pages_of_a_dominant_domain_are_dealt_to_many_groups(spark, monkeypatch):
    monkeypatch.setattr(url_rules, "GROUP_PAGES", 10)
    urls = [f"http://h{i % 7}.net/{i}" for i in range(300)] + URLS
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    got = {r.page_id: tuple(r)[1:] for r in url_rules.judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), rules).collect()}
    assert got == {i: plain_verdict(u) for i, u in enumerate(urls)}


def test_url_rules_without_rules_or_pages(spark):
    rules, pages = spark.createDataFrame([], "host string, path string, verdict string"), spark.createDataFrame([(1, "http://a.b/c")], "page_id long, url string")
    assert [tuple(r) for r in url_rules.judge_urls(pages, rules, otherwise="block").collect()] == [(1, "a.b", "/c", None, "block")]
    assert url_rules.judge_urls(pages.limit(0), rules).count() == 0


# -- credentials (all made up) ----------------------------------------------
def spans_of(spark, texts, **options):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, spans string")
    rows = credential_links.linked_credentials(docs, **options).select("doc_id", credential_links.span_list(F.col("spans")).alias("s")).collect()
    return [r.s for r in sorted(rows)]


def test_weak_candidates_need_a_complementary_part(spark):
    secret = "Password = 'made-up-value-1'"
    texts = [None, "", "user: alice", "see https://made.up/x", f"user: alice {secret}", "user: alice " + "x " * 400 + secret, "é token=short78 https://made.up",
             "AKIAMADEUPMADEUP12 0123456789abcdef0", "AKIASHORT token: tiny"]
    assert spans_of(spark, texts) == [
        "", "", "", "", "user:0:11,assign:12:39", "assign:812:839", "short:2:15,endpoint:16:31", "access:0:18,hex:19:36", ""]


def test_credentials_of_an_empty_table(spark):
    assert spans_of(spark, []) == []


# -- surrogates (all personal data made up) ----------------------------------
def test_number_surrogates_are_permutations():
    surrogates = pii_surrogates.Surrogates(b"test key")
    for size in (2, 3):
        assert len({surrogates._permuted(f"{i:0{size}d}", "phone") for i in range(10 ** size)}) == 10 ** size
    card = surrogates.of("card", "4111 1111 1111 1111")
    assert re.fullmatch(r"\d{4}( \d{4}){3}", card) and pii_surrogates.check_digit(card.replace(" ", "")[:-1]) == int(card[-1])
    assert surrogates.of("ip", "10.1.2.3").startswith("10.") or surrogates.of("ip", "10.1.2.3").startswith(("172.", "192.168."))


def test_surrogates_keep_type_gender_script_and_coreference(spark):
    texts = ["Mail anna.b7@made.example.com or +1 (555) 555-0100.", "Dr. Anna Example met ANNA EXAMPLE, Иван Примеров and Mr Example at 10.0.0.1", None, "", "Plain text of 2026-03-02, 12345.",
             "again anna.b7@made.example.com"]
    docs = spark.createDataFrame([(i, t, []) for i, t in enumerate(texts)], "doc_id long, text string, entities array<string>")
    got = {r.doc_id: r for r in pii_surrogates.pseudonymised(docs, b"test key").collect()}
    cut = lambda i: [(e.kind, got[i].text[e.start:e.stop]) for e in got[i].entities]
    assert got[2].text is None and got[3].text == "" and got[4].text == texts[4]
    assert cut(0)[0] == cut(5)[0] and re.fullmatch(r"\+1 \(\d{3}\) \d{3}-\d{4}", cut(0)[1][1])
    kinds = [k for k, _ in cut(1)]
    assert kinds == ["given", "surname", "given", "surname", "given", "surname", "surname", "ip"]
    words = [w for _, w in cut(1)]
    assert words[0] in pii_surrogates.GIVEN_NAMES["latin", "f"] and words[2] == words[0].upper() and words[3] == words[1].upper() and words[6] == words[1]
    assert words[4] in pii_surrogates.GIVEN_NAMES["cyrillic", "m"] and re.fullmatch("[А-Я][а-я]+", words[5])
    for i in (0, 1, 5):
        assert "xample" not in re.sub(r"\.example", "", got[i].text) and "made" not in got[i].text


@pytest.mark.parametrize("text, names", [
    ("Anna Maria Schmidt kam. Schmidt ging.", "Anna Maria Schmidt Schmidt"),
    ("Maria García López y el señor Pérez Ruiz", "Maria García López Pérez Ruiz"),
    ("William Smith met John F. Kennedy. SMITH and Kennedy's friend left.", "William Smith John F Kennedy SMITH Kennedy"),
    ("Prof. Dr. Karl-Heinz Müller-Muster und Ursula von der Probe", "Karl Heinz Müller Muster Ursula Probe"),
    ("Yesterday Anna left. Apache License, The End", "")])
def test_all_words_of_a_name_are_found_and_lone_ones_again(text, names):
    found = pii_surrogates.find_entities(text)
    assert " ".join(text[start:end] for start, end, _ in found) == names
    new, _ = pii_surrogates.replace_entities(text, pii_surrogates.Surrogates(b"test key"))
    assert not set(names.split()) & set(re.findall(r"\w+", new)) - set(sum(pii_surrogates.GIVEN_NAMES.values(), [])) - set(pii_surrogates.LETTERS["latin"])
    of = {text[start:end].lower(): kind for start, end, kind in found}
    assert all(of[text[start:end].lower()] == kind for start, end, kind in found)


@pytest.mark.parametrize("number", [
    "06 12 34 56 78", "+33 6 12 34 56 78", "+33 (0)6 12 34 56 78", "0171 2345678", "0171/2345678", "(030) 123456", "+49 171 2345678",
    "612 345 678", "612 34 56 78", "+34 612 345 678", "5550271234", "(555) 027-1234", "1-800-555-0199", "+1 (555) 555-0100", "0033612345678"])
def test_phone_numbers_in_usual_formats_are_found_whole(number):
    text = f"Tel. {number}, 4111111111111111 or {number} 38.253.197.126."
    found = [(text[start:end], kind) for start, end, kind in pii_surrogates.find_entities(text)]
    assert found == [(number, "phone"), ("4111111111111111", "card"), (number, "phone"), ("38.253.197.126", "ip")]
    new = pii_surrogates.Surrogates(b"test key").of("phone", number)
    assert new != number and re.sub(r"\d", "9", new) == re.sub(r"\d", "9", number)


@pytest.mark.parametrize("value, kind", [
    ("DE89 3704 0044 0532 0130 00", "iban"), ("GB82WEST12345698765432", "iban"), ("DE88370400440532013000", "iban"), ("2001:db8::8a2e:370:7334", "ipv6"), ("fe80::1", "ipv6"),
    ("12 Old Mill Road", "street"), ("5, rue de la Paix", "street"), ("Musterstraße 112", "street"), ("Calle de Alcalá, 7", "street"), ("n" * 90 + ".b7@made.example.com", "email")])
def test_accounts_addresses_and_long_email_names_are_replaced_whole(value, kind):
    """All values are made up or taken from the formats' own documentation."""
    text = f"See {value} or 0171 2345678, at 10:00:00."
    assert [(text[start:end], k) for start, end, k in pii_surrogates.find_entities(text)] == [(value, kind), ("0171 2345678", "phone")]
    new = pii_surrogates.Surrogates(b"test key").of(kind, value)
    assert new != value and [e[2] for e in pii_surrogates.find_entities(new)] == [kind]
    if kind == "iban":
        valid = lambda iban: pii_surrogates.account_check(iban[:2], iban.replace(" ", "")[4:]) == iban[2:4]
        assert new[:2] == value[:2] and re.sub(r"\d", "9", new) == re.sub(r"\d", "9", value) and valid(new) == valid(value)


def test_dates_and_plain_numbers_stay():
    text = "2026-03-02 10:00:00, 02.03.2026 10:00, 20260302 100000, 3.141592653, 2 345 678 901, 1735689600, 1998-2004 and 100 000 000"
    assert pii_surrogates.find_entities(text) == []


def test_entities_that_drew_the_same_word_draw_again(spark):
    """One syllable allows 70 words, so 60 made-up surnames meet often."""
    names = ["Zz" + a + b for a in "bcdfghjklm" for b in "aeiouy"]
    docs = spark.createDataFrame([(i, f"Mr {n} left") for i, n in enumerate(names)], "doc_id long, text string")
    rows = pii_surrogates.pseudonymised(docs, b"k", syllables=1).collect()
    assert len({r.text for r in rows}) == len(names)


# -- token files ------------------------------------------------------------
@pytest.fixture
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_token_files_round_trip(spark, tokenizer):
    rng = random.Random(4)
    texts = [None, "", "  \n", "Don't stop... it's <|endoftext|> here", "ΑΣ ΌΣΟΣ é e\u0301 E\u0301! ½ ²", "a.b,c;d 12ab34 'tis rock'n'roll", "x" * 3000, "….… a…. \u00a0b\u2003c", "語り 한국 😀😀!"]
    texts += [" ".join(rng.choices(["The", "the,", "END.", "naïve", "co-op", "l'été", "#5"], k=200)) for _ in range(30)]
    docs = spark.createDataFrame([(i * 3, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, start string")
    files = token_files.write_token_files(docs, fresh_output_root(spark, "tokens"), tokenizer, 1, frame_tokens=500, file_bytes=4000)
    plain = token_files.Tokenizer.from_file(tokenizer)
    start, wanted = 0, {}
    for i, text in enumerate(texts):
        ids = np.array(plain.encode(text or "", add_special_tokens=False).ids + [1], "<u4")
        wanted[i * 3] = (start, len(ids), token_files.zlib.crc32(ids.tobytes()))
        start += len(ids)
    assert {r.doc_id: tuple(r)[1:] for r in token_files.token_digests(spark, files).collect()} == wanted
    path = files.orderBy("path").first().path
    assert {k: len(v) for k, v in token_files.read_documents(path, [0, 9, 10]).items()} == {0: 1, 9: wanted[9][1]}


def test_a_damaged_frame_is_an_error(tmp_path):
    name = tmp_path / "one.zst"
    with open(name, "wb") as out:
        writer = token_files.FrameWriter(out)
        writer.add(5, np.arange(100, dtype=np.uint32))
        writer.close()
    with token_files.pa.OSFile(str(name)) as source:
        (offset, size, checksum, first, before), = token_files.frame_table(source)
        assert (first, before) == (5, 0)
        assert [(i, t.tolist()) for i, t in token_files.read_frame(source, offset, size, checksum)] == [(5, list(range(100)))]
        with pytest.raises(ValueError):
            list(token_files.read_frame(source, offset, size, checksum ^ 1))


def test_token_files_of_an_empty_table(spark, tokenizer):
    files = token_files.write_token_files(spark.createDataFrame([], "doc_id long, text string"), fresh_output_root(spark, "tokens"), tokenizer, 1)
    assert token_files.token_digests(spark, files).count() == 0


# -- vector search ----------------------------------------------------------
def test_vector_search_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "STORED_BLOCK", 100)
    monkeypatch.setattr(vector_search, "QUERY_BLOCK", 10)
    rng = np.random.default_rng(0)
    vectors = rng.standard_normal((400, 70)).astype(np.float32)
    vectors[10:30] = vectors[5]
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    odd = [None, [0.0] * 70, [None] + [1.0] * 69, [float("nan")] * 70, [float("inf")] + [1.0] * 69, [1.0], []]
    rows += [(1000 + i * 50, v, "x") for i, v in enumerate(odd)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, score string")
    got = vector_search.nearest_neighbours(table, table.where("vec_id % 5 = 0")).collect()
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1)[:, None]
    found = total = 0
    by_query = collections.defaultdict(list)
    for r in sorted(got):
        by_query[r.query_id].append(r)
        assert r.score == pytest.approx(unit[r.query_id] @ unit[r.vec_id], abs=1e-12)
    assert set(by_query) == set(range(0, 400, 5))
    for query, best in by_query.items():
        exact = (unit @ unit[query]).round(12)
        exact[query] = -2
        wanted = np.lexsort((np.arange(400), -exact))[:5].tolist()
        assert [r.rank for r in best] == [1, 2, 3, 4, 5]
        found += len(set(wanted) & {r.vec_id for r in best})
        total += 5
    assert found >= 0.98 * total
    assert [r.vec_id for r in by_query[5]] == [10, 11, 12, 13, 14]


def test_vector_search_with_few_or_no_rows(spark):
    table = spark.createDataFrame([(1, [1.0, 0.0]), (2, [1.0, 1.0])], "vec_id long, embedding array<double>")
    assert [tuple(r)[:3] for r in vector_search.nearest_neighbours(table, table.where("vec_id = 1")).collect()] == [(1, 1, 2)]
    assert vector_search.nearest_neighbours(table.limit(0), table.limit(0)).count() == 0


@pytest.mark.parametrize("most_words", [3, 1_000_000])
def test_remembered_words_never_change_the_ids(tokenizer, most_words):
    # Words made up to have equal polynomial hashes: the letters follow the parity of their place's set bits.
    pair = ["".join("ab"[(k.bit_count() + swap) % 2] for k in range(4096)) for swap in (0, 1)]
    texts = [*pair, "one two three four", "Two five, six", None, pair[0] + " one", "seven eight nine ten", *pair]
    encoder = token_files.WordEncoder(tokenizer, most_words)
    own = encoder.tokenizer
    for low in range(0, len(texts), 2):
        part = texts[low:low + 2]
        ids, counts = encoder.encode(pa.array(part, pa.string()))
        wanted = [own.encode(t or "", add_special_tokens=False).ids for t in part]
        assert counts.tolist() == list(map(len, wanted)) and ids.tolist() == sum(wanted, [])
