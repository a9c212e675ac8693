"""Toxicity scores from a subsequence string kernel.

Two words are similar when they share letter triples, even with gaps between
the letters, so inserted characters and inflections do not hide an insult.  A
support vector machine on Nystroem landmarks of that kernel judges each word;
a document's score comes from its most suspicious words.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from heapq import nlargest
from itertools import batched, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paisaje.llm.columns import read_documents
from paisaje.llm.linear import fit_logistic, fit_svm
from paisaje.llm.packing import batch_type

#: Labelled documents the models are fitted on, per class, and words per class.
SAMPLE, WORDS = 5_000, 3_000
LANDMARKS = 400
DECAY, SPAN, PIECE = 0.7, 5, 40
#: Letters of the longest words that the models are fitted on; every word is judged, and judged whole.
LEARNED = 200
TOXIC_FROM = 0.7
#: A word is suspicious when at least this many toxic documents hold it, this much more often than others do.
LEAST_TOXIC, RATIO = 4, 8.0
TOP = 3
HARD_ROUNDS = 3
_GAPS = [(a, b) for a in range(1, SPAN) for b in range(1, SPAN - a)]
_SIZE = 1 << 18
_CACHED = 500_000
#: Documents whose new words are judged together.
TOGETHER = 256


def triples(words: Iterable[str]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(places in ``words``, codes, weights): all letter triples within SPAN letters, weighted DECAY ** span.

    Long words come in several rows, each with the triples that start in its
    PIECE letters, and rows of one length together, so that short words need
    no padding.
    """
    marked = ((i, f"^{w}$") for i, w in enumerate(words))
    rows = sorted(((i, w[at:at + PIECE + SPAN - 1]) for i, w in marked for at in range(0, len(w), PIECE)),
                  key=lambda row: len(row[1]))
    for length, same in groupby(rows, key=lambda row: len(row[1])):
        width = max(SPAN, length)
        for some in batched(same, 4096):
            places, parts = zip(*some)
            letters = np.array([w.ljust(width, "\0") for w in parts], dtype=f"<U{width}").view(np.uint32).reshape(-1, width)
            small = letters % np.uint32(61)  # keeps the Latin letters apart
            codes, weights = [], []
            for a, b in _GAPS:
                n = min(width - a - b, PIECE)
                codes.append((small[:, :n] << 12) | (small[:, a:a + n] << 6) | small[:, a + b:a + b + n])
                weights.append(np.where(letters[:, a + b:a + b + n] > 0, DECAY ** (a + b + 1), 0.0))
            yield np.array(places), np.concatenate(codes, axis=1), np.concatenate(weights, axis=1)


def products(parts: Iterable[tuple[np.ndarray, np.ndarray, np.ndarray]], n: int, vector: np.ndarray) -> np.ndarray:
    """Product of ``vector`` with the triples of each of ``n`` words, taken at unit length."""
    sums, squares = np.zeros(n), np.zeros(n)
    for places, codes, weights in parts:
        sums += np.bincount(places, (vector[codes] * weights).sum(axis=1), n)
        squares += np.bincount(places, (weights ** 2).sum(axis=1), n)
    return sums / np.sqrt(squares + 1e-12)


def _vector(word: str) -> np.ndarray:
    """The word's triples as one dense vector of unit length."""
    dense, square = np.zeros(_SIZE), 1e-12
    for _, codes, weights in triples([word]):
        dense += np.bincount(codes.ravel(), weights.ravel(), _SIZE)
        square += (weights ** 2).sum()
    return dense / np.sqrt(square)


def _kernel(words: list[str], landmarks: list[str]) -> np.ndarray:
    n, parts = len(words), list(triples(words))
    places = np.concatenate([some for some, _, _ in parts])
    squares = np.bincount(places, np.concatenate([(weights ** 2).sum(axis=1) for _, _, weights in parts]), n)
    out = np.empty((len(landmarks), n))
    for row, landmark in zip(out, landmarks):
        dense = _vector(landmark)
        row[:] = np.bincount(places, np.concatenate([(dense[codes] * weights).sum(axis=1) for _, codes, weights in parts]), n)
    return (out / np.sqrt(squares + 1e-12)).T.copy()


def fit_words(toxic: list[str], clean: list[str]) -> np.ndarray:
    """Weight of each letter triple, the intercept last, from an SVM on the landmarks' kernel values.

    The decision is a weighted sum of kernel values, and so one dot product with the word's triples.
    """
    half = LANDMARKS // 2
    landmarks = toxic[:half] + clean[-half:]
    values, vectors = np.linalg.eigh(_kernel(landmarks, landmarks))
    root = vectors / np.sqrt(np.maximum(values, 1e-3))
    words = toxic + clean
    y = np.array([1.0] * len(toxic) + [-1.0] * len(clean))
    cost = np.where(y > 0, len(words) / max(len(toxic), 1), len(words) / max(len(clean), 1)) / 2
    w = fit_svm(_kernel(words, landmarks) @ root, y, cost)
    dense = np.zeros(_SIZE + 1)
    for alpha, landmark in zip(root @ w[:-1], landmarks):
        dense[:-1] += alpha * _vector(landmark)
    dense[-1] = w[-1]
    return dense


class _Judge(dict):
    """Margin of each distinct word."""

    def __init__(self, model: np.ndarray):
        super().__init__()
        self._model = model

    def tops(self, texts: Iterable[str | None]) -> Iterator[list[float]]:
        """The TOP highest margins of each text's words; -2 where it has fewer."""
        for some in batched(texts, TOGETHER):
            words = [set((t or "").lower().split()) for t in some]
            new = [w for w in set().union(*words) if w not in self]
            if len(self) + len(new) > _CACHED:
                self.clear()
                new = list(set().union(*words))
            margins = products(triples(new), len(new), self._model) + self._model[-1]
            self.update(zip(new, margins.tolist()))
            for own in words:
                yield (nlargest(TOP, map(self.__getitem__, own)) + [-2.0] * TOP)[:TOP]


def _word_counts(sample: DataFrame) -> DataFrame:
    words = F.explode(F.array_distinct(F.split(F.lower("text"), r"\s+"))).alias("word")
    return sample.select(words, "toxic").where(F.length("word").between(1, LEARNED)).groupBy("word").agg(
        F.count_if(F.col("toxic") == 1).alias("bad"), F.count_if(F.col("toxic") == 0).alias("good"))


def fit(documents: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
        label: str = "toxic") -> tuple[np.ndarray, np.ndarray]:
    """(word model, document model) from at most SAMPLE labelled documents of either class.

    Without documents of both classes, or without suspicious words, nothing is toxic.
    """
    nothing = np.zeros(_SIZE + 1), np.array([0.0] * TOP + [-10.0])
    truth = labels.where(F.col(label).isin(0, 1) & F.col(key).isNotNull()).groupBy(key).agg(
        F.max(label).cast("int").alias("toxic"))
    known = documents.select(key).join(truth, key).orderBy(F.xxhash64(key))
    ids = known.where("toxic = 1").limit(SAMPLE).unionByName(known.where("toxic = 0").limit(SAMPLE))
    sample = documents.select(key, F.coalesce(F.col(text), F.lit("")).alias("text")).join(
        F.broadcast(ids), key).select("text", "toxic").checkpoint()
    sizes = {r.toxic: r["count"] for r in sample.groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        return nothing
    counts = _word_counts(sample).checkpoint()
    rate = (F.col("bad") / sizes[1]) / ((F.col("good") + 0.5) / sizes[0])
    suspicious = counts.where((F.col("bad") >= LEAST_TOXIC) & (rate >= RATIO)).orderBy(F.desc("bad"), "word")
    usual = counts.where((F.col("good") > 0) & (rate < RATIO / 2))
    toxic = [r.word for r in suspicious.limit(WORDS).collect()]
    often = [r.word for r in usual.orderBy(F.desc("good"), "word").limit(WORDS).collect()]
    seldom = [r.word for r in usual.orderBy(F.xxhash64("word")).limit(WORDS).collect()]
    if not toxic or not often:
        return nothing
    clean = list(dict.fromkeys(w for pair in zip(seldom, often) for w in pair))
    words = fit_words(toxic, clean)
    for _ in range(HARD_ROUNDS):  # innocent words that look worst so far become further examples
        hard = _with_top(usual.select("word"), "word", "word", words).orderBy(F.desc(F.col("top")[0]), "key")
        clean = list(dict.fromkeys(clean + [r.key for r in hard.select("key").limit(WORDS).collect()]))
        words = fit_words(toxic, clean)
    tops = _with_top(sample.withColumnRenamed("toxic", "key"), "key", "text", words).collect()
    y = np.array([float(r.key) for r in tops])
    weight = np.where(y > 0, len(y) / y.sum(), len(y) / (len(y) - y.sum())) / 2
    return words, fit_logistic(np.array([r.top for r in tops]), y, weight, ridge=1e-4)


def _with_top(documents: DataFrame, key: str, text: str, words: np.ndarray) -> DataFrame:
    """(key, top): the highest word margins of each document."""
    shared = documents.sparkSession.sparkContext.broadcast(words)  # fixed size
    schema = pa.schema([("key", batch_type(documents, key)), ("top", pa.list_(pa.float64()))])

    def judge(batches):
        judged = _Judge(shared.value)
        for batch in batches:
            tops = list(judged.tops(t.as_py() for t in batch.column(1)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(tops, schema[1].type)], schema=schema)

    return documents.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(
        judge, f"key {documents.schema[key].dataType.simpleString()}, top array<double>")


def score(documents: DataFrame, model: tuple[np.ndarray, np.ndarray], key: str = "doc_id",
          text: str = "text") -> DataFrame:
    """(key, score): the probability that each document is toxic.  Null and empty texts get the lowest score."""
    words, last = model
    votes = sum((F.col("top")[i] * float(w) for i, w in enumerate(last[:-1])), F.lit(float(last[-1])))
    return _with_top(documents, key, text, words).select(
        F.col("key").alias(key), (1 / (1 + F.exp(-F.greatest(F.lit(-35.0), F.least(F.lit(35.0), votes))))).alias("score"))


def score_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's toxicity, learned without the third of the documents that is held out."""
    documents = read_documents(spark, source_dir).select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = fit(documents.where(~held_out), spark.read.parquet(f"{source_dir}/labels.parquet"))
    return score(documents, model).select("doc_id", held_out.alias("held_out"), "score",
                                          (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))
