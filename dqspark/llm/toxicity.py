"""Toxicity scores: boosted trees over dense text features, calibrated by isotonic regression.

The features are the density of words that labelled toxic texts favour, how near those stand to
words that address a reader, and rates of capitals, punctuation and obfuscated
words.  They are computed for whole Arrow batches; trees and calibration are Spark ML models.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .shingles import row_slices, text_bytes, word_hashes

#: Words that address the reader, in the corpus's languages.
SECOND_PERSON = ("you your yours yourself u ur du dich dir dein deine ihr euch sie ihnen tu te toi ton ta tes vous votre vos "
                 "ti tú usted ustedes vosotros os tus su").split()
NEAR_WORDS = 4
FEATURES = ("lexicon density", "lexicon weight", "heaviest word", "lexicon words", "near address", "address density",
            "capitals", "exclamations", "punctuation", "digits", "obfuscated words", "words")
#: At most so many labelled rows are used to fit, chosen by a hash of their id.
MOST_LABELLED = 20_000
MOST_LEXICON = 1_000

_BYTES = np.arange(256)
_LETTERS = ((_BYTES | 32) >= 97) & ((_BYTES | 32) <= 122) | (_BYTES >= 128)
_DIGITS = (_BYTES >= 48) & (_BYTES <= 57)
_SPACES = (_BYTES == 32) | (_BYTES >= 9) & (_BYTES <= 13)
_CAPITALS = (_BYTES >= 65) & (_BYTES <= 90)
_MARKS = ~(_LETTERS | _DIGITS | _SPACES) & (_BYTES > 32)
#: Signs that stand for a letter inside a word; apostrophes, hyphens and dots are left to ordinary spelling.
_MASKS = _DIGITS | np.isin(_BYTES, [ord(c) for c in "*@$!#%&+_|"])
_NOT_LETTERS = ~_LETTERS


def _hashes(words: list[str]) -> np.ndarray:
    return np.sort(word_hashes(*text_bytes(pa.array(words, pa.string())), _NOT_LETTERS)[0])


def _lookup(words: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.searchsorted(known, words)
    at[at == len(known)] = 0
    return at, (known[at] == words) if len(known) else np.zeros(len(words), bool)


def _per_text(marked: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Number of marked places between each text's offsets."""
    bounds = offsets.tolist()
    return np.array([np.count_nonzero(marked[a:b]) for a, b in zip(bounds, bounds[1:])], float)


def text_features(column: pa.Array, lexicon: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """A row of :data:`FEATURES` for each text; all are 0 for null and empty texts."""
    data, offsets = text_bytes(column)
    words, counts = word_hashes(data, offsets, _NOT_LETTERS)
    ends = np.cumsum(counts)
    bounds = np.concatenate([[0], ends])
    at, toxic = _lookup(words, lexicon)
    _, address = _lookup(words, _hashes(SECOND_PERSON))
    hits = np.flatnonzero(toxic)
    text = np.searchsorted(ends, hits, "right")
    weight = weights[at[hits]] if len(hits) else np.empty(0)
    spoken = np.concatenate([[0], np.cumsum(address)])
    near = spoken[np.minimum(hits + NEAR_WORDS + 1, ends[text])] > spoken[np.maximum(hits - NEAR_WORDS, bounds[text])]
    heaviest = np.zeros(len(counts))
    np.maximum.at(heaviest, text, weight)
    low = int(offsets[0])
    part, offsets = data[low:int(offsets[-1])], offsets - low
    letter, mask = _LETTERS[part], _MASKS[part]
    obfuscated = np.zeros(len(part), bool)
    obfuscated[1:-1] = mask[1:-1] & letter[:-2] & letter[2:]
    size, number = np.maximum(np.diff(offsets), 1), np.maximum(counts, 1)
    found = np.bincount(text, minlength=len(counts))
    return np.column_stack([
        found / number, np.bincount(text, weight, len(counts)) / number, heaviest, np.log1p(found),
        np.bincount(text, near, len(counts)) / number, _per_text(address, bounds) / number,
        _per_text(_CAPITALS[part], offsets) / np.maximum(_per_text(letter, offsets), 1),
        _per_text(part == ord("!"), offsets) / size, _per_text(_MARKS[part], offsets) / size, _per_text(_DIGITS[part], offsets) / size,
        _per_text(obfuscated, offsets) / number, np.log1p(counts)])


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows ``word, texts, toxic`` of batches ``text, label``: in how many texts, and toxic ones, a word occurs."""
    for batch in batches:
        words, counts = word_hashes(*text_bytes(batch.column(0)), _NOT_LETTERS)
        text = np.repeat(np.arange(len(counts)), counts)
        order = np.lexsort((text, words))
        words, text = words[order], text[order]
        new = np.ones(len(words), bool)
        new[1:] = (words[1:] != words[:-1]) | (text[1:] != text[:-1])
        label = np.asarray(batch.column(1))[text[new]]
        found, at = np.unique(words[new], return_inverse=True)
        yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(np.bincount(at, minlength=len(found))),
                                          pa.array(np.bincount(at, label, len(found)).astype(np.int64))], ["word", "texts", "toxic"])


def feature_column(text: Column, lexicon: np.ndarray, weights: np.ndarray) -> Column:
    """The :data:`FEATURES` of a text column as a vector."""
    @F.arrow_udf("array<double>")
    def features(column: pa.Array) -> pa.Array:
        rows = np.concatenate([np.empty((0, len(FEATURES))), *(text_features(part, lexicon, weights) for part in row_slices(column))])
        return pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1, dtype=np.int32) * len(FEATURES)), pa.array(rows.ravel()))
    return array_to_vector(features(text))


def learn_lexicon(texts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words that toxic texts favour, in ascending order, and their log odds.

    A word counts if a likelihood-ratio test of its share of toxic texts against the overall share passes 25.
    Copies of a text count once, or else their rare words would pass.
    """
    texts = texts.dropDuplicates(["text"])
    total, toxic = texts.agg(F.count("*"), F.sum("label")).first()
    base = toxic / total
    share = F.col("toxic") / F.col("texts")
    term = lambda part, p, q: F.when(part > 0, part * F.log(p / q)).otherwise(0.0)
    ratio = 2 * (term(F.col("toxic"), share, F.lit(base)) + term(F.col("texts") - F.col("toxic"), 1 - share, F.lit(1 - base)))
    odds = F.log((F.col("toxic") + base) / (F.col("texts") - F.col("toxic") + 1 - base)) - float(np.log(base / (1 - base)))
    found = (texts.select("text", "label").mapInArrow(_word_counts, "word long, texts long, toxic long").groupBy("word")
             .agg(F.sum("texts").alias("texts"), F.sum("toxic").alias("toxic")).where((share > base) & (ratio >= 25))
             .orderBy(ratio.desc(), "word").limit(MOST_LEXICON).select("word", odds.alias("odds")).collect())
    words = np.array([r.word for r in found], np.int64).view(np.uint64)
    order = np.argsort(words)
    return words[order], np.array([r.odds for r in found], float)[order]


@dataclass
class ToxicityModel:
    """``base`` is the score of every text if the labels didn't hold both classes."""
    base: float
    lexicon: np.ndarray | None = None
    weights: np.ndarray | None = None
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None

    def _scored(self, rows: DataFrame, text_col: str) -> DataFrame:
        """``record, score`` for rows of the one column ``record``."""
        if self.trees is None:
            return rows.select("record", F.lit(self.base).alias("score"))
        known = rows.withColumn("features", feature_column(F.col("record")[text_col], self.lexicon, self.weights))
        raw = self.trees.transform(known).select("record", vector_to_array("probability")[1].alias("raw"))
        return self.calibration.transform(raw).select("record", F.greatest(F.lit(0.0), F.least(F.lit(1.0), "score")).alias("score"))

    def score(self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
        """``doc_id, score`` for every row of ``docs``; null and empty texts are scored by their all-zero features."""
        rows = docs.select(F.struct(F.col(id_col).alias("id"), F.col(text_col).alias("text")).alias("record"))
        return self._scored(rows, "text").select(F.col("record.id").alias("doc_id"), "score")

    def harmless(self, docs: DataFrame, text_col: str = "text", below: float = 0.5) -> DataFrame:
        """The rows of ``docs``, with all their columns, whose score lies below ``below``."""
        return self._scored(docs.select(F.struct("*").alias("record")), text_col).where(F.col("score") < below).select("record.*")


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 label_col: str = "toxic", most_labelled: int = MOST_LABELLED) -> ToxicityModel:
    """Fit on at most ``most_labelled`` rows of ``labels`` whose label is 0 or 1.

    Four fifths of them give the lexicon and the trees, the rest the calibration.
    """
    chosen = (labels.where(F.col(label_col).isin(0, 1)).select(F.col(id_col).alias("doc_id"), F.col(label_col).cast("double").alias("label"))
              .dropDuplicates(["doc_id"]).withColumn("draw", F.xxhash64("doc_id", F.lit(5))).orderBy("draw").limit(most_labelled))
    # The rows chosen are few, so the texts need no shuffle.
    texts = (docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).join(F.broadcast(chosen), "doc_id")
             .withColumn("calibrate", F.pmod("draw", F.lit(5)) == 0).checkpoint())
    classes = {(r.calibrate, r.label): r["count"] for r in texts.groupBy("calibrate", "label").count().collect()}
    total = sum(classes.values())
    if len(classes) < 4:
        return ToxicityModel(sum(n for (_, label), n in classes.items() if label) / total if total else 0.0)
    model = ToxicityModel(0.0, *learn_lexicon(texts.where("not calibrate")))
    rows = (texts.select("label", "calibrate", feature_column(F.col("text"), model.lexicon, model.weights).alias("features"))
            .repartition(4).checkpoint())
    model.trees = GBTClassifier(labelCol="label", maxIter=20, maxDepth=3, stepSize=0.2, seed=1).fit(rows.where("not calibrate"))
    raw = model.trees.transform(rows.where("calibrate")).select("label", vector_to_array("probability")[1].alias("raw"))
    model.calibration = IsotonicRegression(featuresCol="raw", labelCol="label", predictionCol="score").fit(raw)
    return model
