"""Preparation of a training corpus: a table of documents becomes a clean, mixed and shuffled set of shards.

Each stage takes the documents that the one before kept.  ``run`` writes every stage's
result as Parquet and reads it again, so a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dqspark.llm import decontaminate, jaccard_join, shuffle_shards, source_mixing, toxicity
from dqspark.session import fresh_output_root


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows whose text scores 0.5 or more for toxicity; null and empty texts are scored like others."""
    return toxicity.fit_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")).harmless(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates, and one of repeated rows; null and blank texts stay."""
    return jaccard_join.without_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows whose text holds a passage of the benchmark, whatever their id; null and empty texts stay."""
    return decontaminate.without_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents so that frequent sources, languages and forms of text weigh less.

    Null sources and languages are values of their own; repeated ids of one source, language and form share their fate.
    """
    return source_mixing.mixed_sample(docs)


def deal_to_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the documents in random order in 16 shards; adds the columns ``shard`` and ``slot``.

    No row is lost, whether its id or text is null or repeated.
    """
    return shuffle_shards.shuffled_shards(docs, F.octet_length(F.coalesce("text", F.lit(""))) + 1)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", mix_sources),
    ("sharding", deal_to_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents`` of a folder; the result of the last."""
    docs, folder = spark.read.parquet(f"{sf_dir}/documents.parquet"), fresh_output_root(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
