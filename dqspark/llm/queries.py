"""Named corpus jobs over the tables ``documents``, ``embeddings``, ``pages``, ``benchmark`` and ``labels`` of a folder.

Each one reads whole tables and applies one operator of this package with its production parameters.
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import fresh_output_root
from . import (credential_links, decontaminate, jaccard_join, license_notices, merkle_manifest, pii_surrogates, shuffle_shards, source_mixing,
               token_alignment, token_files, toxicity, url_rules, vector_search)
from .license_notices import NOTICES, Template

URL_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]
LICENSE_PHRASES = (Template("cc-by", "cc by", exact=True), Template("gpl", "general public license", exact=True),
                   Template("reserved", "all rights reserved", exact=True))
SHARDS = 16
END_OF_DOCUMENT = 1


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents for toxicity by a model that never saw the labels of the held-out fifth."""
    docs = _table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = toxicity.fit_toxicity(docs, _table(spark, folder, "labels").where(~held_out))
    return model.score(docs).select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def credential_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Count and list the credentials of every document, linked parts included."""
    found = credential_links.linked_credentials(_table(spark, folder, "documents"))
    of = lambda *kinds: F.filter("spans", lambda s: s["kind"].isin(*kinds))
    return found.select(
        "doc_id", *(F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in credential_links.BASE_KINDS),
        F.sha2(credential_links.span_list(of(*credential_links.BASE_KINDS)), 256).alias("base_sha256"),
        credential_links.span_list(F.col("spans")).alias("spans"), F.size(F.filter("spans", lambda s: s["linked"])).cast("long").alias("n_linked"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth one."""
    vectors = _table(spark, folder, "embeddings")
    return vector_search.nearest_neighbours(vectors, vectors.where("vec_id % 50 = 0"))


def pseudonymised_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with personal data replaced by surrogates.

    The secret key is read from CORPUS_PII_KEY.  Without it a random one is drawn for this run, so surrogates then differ from run to run.
    """
    key = os.environ.get("CORPUS_PII_KEY", "").encode() or secrets.token_bytes(32)
    return pii_surrogates.pseudonymised(_table(spark, folder, "documents"), key)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents at random to 16 shards, read them back and describe each document; a 17th shard would take documents only into itself."""
    text = F.coalesce("text", F.lit(""))
    size = (F.octet_length(text) + 1).cast("long")
    stored = shuffle_shards.write_shards(_table(spark, folder, "documents"), size, fresh_output_root(spark, "shards"), SHARDS)
    grown = shuffle_shards.shard_of(F.col("doc_id"), SHARDS + 1, shuffle_shards.SEED)
    return stored.select("doc_id", size.alias("size"), F.crc32(text).alias("text_crc32"), F.lit("key").alias("law"), "shard", F.col("slot").cast("long").alias("slot"), grown.alias("grown_shard"))


def mixing_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """With which probability each document stays in a more even mix of sources, languages and forms, and whether it does."""
    return source_mixing.sampling_plan(_table(spark, folder, "documents"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold ten-word passages of the benchmark, and of which items."""
    found = decontaminate.contamination(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by its URL."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_rules.judge_urls(_table(spark, folder, "pages"), rules)


def token_files_digest(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files, read them back and describe each document's tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    files = token_files.write_token_files(_table(spark, folder, "documents"), fresh_output_root(spark, "tokens"), tokenizer, END_OF_DOCUMENT)
    return token_files.token_digests(spark, files)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents whose five-word shingle sets have a Jaccard similarity of 0.75 or more."""
    return jaccard_join.near_duplicate_groups(_table(spark, folder, "documents"))


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Which licenses every document names, by fixed phrases and by the sentences of known notices."""
    found = license_notices.find_notices(_table(spark, folder, "documents"), LICENSE_PHRASES + NOTICES)
    labels = lambda *columns: F.array_join(F.array_sort(F.array_distinct(F.concat(*(F.transform(c, lambda x: x["label"]) for c in columns)))), ",")
    return found.select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"), F.array_min("phrases")["at"].alias("first_word"),
        F.array_max("phrases")["at"].alias("last_word"), labels("phrases").alias("base_labels"), labels("phrases", "notices").alias("labels"),
        F.when(F.size("phrases") > 0, 1.0).otherwise(F.coalesce(F.array_max(F.transform("notices", lambda x: x["share"])), F.lit(0.0))).alias("score"))


def verified_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Prove every document against the root of its dataset; a fifth of the documents is checked with folded capitals, as if it had been altered."""
    docs = _table(spark, folder, "documents")
    leaf = lambda text: merkle_manifest.digest(*map(merkle_manifest.field, (F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), text)))
    altered = F.when(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, leaf(F.translate("text", decontaminate.UPPER, decontaminate.LOWER)))
    proved = merkle_manifest.manifest(docs.select(F.col("source").alias("tree"), F.col("doc_id").alias("id"), leaf(F.col("text")).alias("leaf"), altered.alias("other")))
    siblings = F.array_join(F.transform("path", lambda step: F.concat(step["before"], step["after"])), "")
    return (proved.select(F.col("id").alias("doc_id"), "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"),
                          merkle_manifest.folded(F.coalesce("other", "leaf"), F.col("path")).alias("folded_root"))
            .withColumn("verified", F.col("folded_root") == F.col("root")))


def token_alignment_counts(spark: SparkSession, folder: str) -> DataFrame:
    """How every document's tokens by a byte-level tokenizer correspond to those by a word-piece tokenizer."""
    files = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    return token_alignment.aligned_documents(_table(spark, folder, "documents"), fresh_output_root(spark, "alignment"), *files)
