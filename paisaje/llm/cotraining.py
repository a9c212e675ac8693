"""Quality classifier trained on two views of a page (co-training).

One model sees the text's content, the other the page's metadata and layout.
In each round a view labels the unlabelled documents it is surest about for
the other one.  Their calibrated votes are then combined for every document.
"""

from __future__ import annotations

import math
import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paisaje.llm.columns import read_documents
from paisaje.llm.linear import fit_logistic, sigmoid

#: The models are fitted on at most this many labelled and as many unlabelled documents.
SAMPLE = 20_000
ROUNDS = 4
#: Documents a view labels for the other in a round, and how sure it must be.
EXCHANGED, SURE = 500, 0.95
KEEP_FROM = 0.5
N_CONTENT, N_PAGE = 9, 8

_LETTERS_UP = bytes(range(65, 91))
_SYMBOLS = b"#*$%&|<>{}[]=~^\\_@"
_DIGITS = b"0123456789"
_MARKS = b".,;:!?"


def _share(data: bytes, kinds: bytes) -> float:
    return (len(data) - len(data.translate(None, kinds))) / max(len(data), 1)


def content_features(text: str) -> list[float]:
    """Shares of character classes and the variety and length of the words."""
    data = text.encode("utf-8", "replace")
    words = data.lower().split()
    n = max(len(words), 1)
    return [_share(data, _LETTERS_UP), 3 * math.sqrt(_share(data, _SYMBOLS)), _share(data, _DIGITS),
            math.sqrt(_share(data, b"!")), _share(data, _MARKS), len(set(words)) / n,
            len(set(words)) / math.sqrt(n) / 10, sum(map(len, words)) / n / 10, math.log1p(len(words)) / 10]


def page_features(text: str, lang: str | None, source: str | None) -> list[float]:
    """Language, source (hashed), length and line layout."""
    lines = text.count("\n") + 1
    place = zlib.crc32((source or "").encode("utf-8", "replace")) % 3
    return [float(lang == "en"), float(lang is None), *(float(place == k) for k in range(3)),
            math.log1p(len(text)) / 10, math.log1p(len(text) / lines) / 10, math.log1p(lines) / 10]


@F.pandas_udf(T.ArrayType(T.DoubleType()))
def _features(text: pd.Series, lang: pd.Series, source: pd.Series) -> pd.Series:
    return pd.Series([content_features(t or "") + page_features(t or "", a, b)
                      for t, a, b in zip(text, lang, source)])


def _both_views(documents: DataFrame) -> DataFrame:
    given = [F.col(c).cast("string") if c in documents.columns else F.lit(None).cast("string")
             for c in ("text", "lang", "source")]
    return _features(*given)


def co_train(x: np.ndarray, y: np.ndarray, pool: np.ndarray) -> np.ndarray:
    """Weights of both views, side by side with one intercept, for the log odds of good quality."""
    views = (slice(0, N_CONTENT), slice(N_CONTENT, N_CONTENT + N_PAGE))
    held = np.arange(len(x)) % 4 == 0 if len(x) >= 40 else np.ones(len(x), dtype=bool)
    own = ~held if len(x) >= 40 else held
    rows, labels, free = [x[own], x[own]], [y[own], y[own]], [np.ones(len(pool), dtype=bool)] * 2
    models = [fit_logistic(r[:, v], l) for r, l, v in zip(rows, labels, views)]
    for _ in range(ROUNDS):
        for view, other in ((0, 1), (1, 0)):
            p = sigmoid(pool[:, views[view]] @ models[view][:-1] + models[view][-1])
            sure = np.flatnonzero(free[other] & (np.maximum(p, 1 - p) >= SURE))
            chosen = sure[np.argsort(-np.abs(p[sure] - 0.5), kind="stable")[:EXCHANGED]]
            free[other] = free[other].copy()
            free[other][chosen] = False
            rows[other] = np.vstack([rows[other], pool[chosen]])
            labels[other] = np.concatenate([labels[other], p[chosen] >= 0.5])
        models = [fit_logistic(r[:, v], l) for r, l, v in zip(rows, labels, views)]
    votes = np.column_stack([x[:, v] @ m[:-1] + m[-1] for v, m in zip(views, models)])
    a, b, c = fit_logistic(votes[held], y[held], ridge=1e-4)  # calibration on rows neither view was fitted on
    return np.concatenate([a * models[0][:-1], b * models[1][:-1], [a * models[0][-1] + b * models[1][-1] + c]])


def fit(documents: DataFrame, labels: DataFrame, key: str = "doc_id", label: str = "quality") -> np.ndarray:
    """Train on SAMPLE labelled and SAMPLE unlabelled documents, chosen by a hash of their key.

    Without any label every document counts as good.
    """
    spread = F.xxhash64(F.col(key))
    truth = labels.where(F.col(label).isNotNull() & F.col(key).isNotNull()).groupBy(key).agg(
        F.min(label).cast("double").alias("__y"))
    known = truth.orderBy(spread).limit(SAMPLE)  # bounded, so it may be broadcast
    rows = documents.join(F.broadcast(known), key).select(_both_views(documents).alias("x"), "__y").limit(SAMPLE).collect()
    if not rows:
        return np.concatenate([np.zeros(N_CONTENT + N_PAGE), [10.0]])
    ids = documents.select(key).where(F.col(key).isNotNull()).join(truth, key, "left_anti").orderBy(spread).limit(SAMPLE)
    pool = documents.join(F.broadcast(ids), key).select(_both_views(documents).alias("x")).limit(SAMPLE).collect()
    return co_train(np.array([r.x for r in rows]), np.array([r[1] for r in rows]),
                    np.array([r.x for r in pool]).reshape(-1, N_CONTENT + N_PAGE))


def score(documents: DataFrame, model: np.ndarray) -> DataFrame:
    """The documents with ``score``, the probability of good quality; null texts count as empty ones."""
    @F.pandas_udf(T.DoubleType())
    def odds(x: pd.Series) -> pd.Series:
        return pd.Series(sigmoid(np.array(x.tolist()).reshape(-1, len(model) - 1) @ model[:-1] + model[-1]))

    return documents.withColumn("score", odds(_both_views(documents)))


def score_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's quality score, and whether it is good enough to keep."""
    documents = read_documents(spark, source_dir)
    model = fit(documents, spark.read.parquet(f"{source_dir}/labels.parquet"))
    return score(documents, model).select("doc_id", "score", (F.col("score") >= KEEP_FROM).alias("kept"))
