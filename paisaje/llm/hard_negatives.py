"""Hard negatives for contrastive training: exact inner-product search with coordinate pruning.

Vectors are sorted by length and cut into blocks, and blocks into buckets of
similar length.  A bucket keeps, for each coordinate, its rows in the order of
that coordinate.  What an anchor still needs from a bucket bounds the angle to
it, and so the values that the anchor's largest coordinates may have there.
Only rows inside all these ranges are scored.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paisaje.session import checkpoint_root

#: Components are compared as floor(SCALE * x), so that scores are whole numbers.
SCALE = 256
BUCKET_ROWS = 2048
FOCUS = 4
#: Most rows of a block and most anchors searched together.
BLOCK_ROWS = 1 << 18
BLOCK_ANCHORS = 1 << 14
_LONG = 2 ** 63 - 1
_FOUND = pa.schema([("anchor", pa.int64()), ("positive", pa.int64()), ("other", pa.int64()), ("score", pa.int64())])


def _matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """floor(SCALE * x) of every component, as whole doubles; shorter vectors end in zeros."""
    vectors = vectors.combine_chunks()
    sizes = np.diff(vectors.offsets.to_numpy())
    values = np.floor(SCALE * vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64))
    rows = np.zeros((len(vectors), width))
    rows[np.arange(width) < sizes[:, None]] = values
    return rows


def _scores(rows: np.ndarray, anchor: np.ndarray) -> np.ndarray:
    """Exact inner products; those beyond a long become the nearest long."""
    if len(rows) and len(anchor) * np.abs(rows).max() * np.abs(anchor).max() < 2 ** 53:
        return (rows @ anchor).astype(np.int64)
    whole = [int(x) for x in anchor]
    return np.array([max(-_LONG, min(_LONG, sum(int(x) * y for x, y in zip(row, whole)))) for row in rows], dtype=np.int64)


class _Bucket:
    """Rows of similar length with their directions sorted by each coordinate."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, rows: np.ndarray, lengths: np.ndarray):
        self.ids, self.labels, self.rows, self.longest = ids, labels, rows, lengths.max()
        directions = rows / np.maximum(lengths, 1e-300)[:, None]
        self.order = np.argsort(directions, axis=0)
        self.sorted = np.take_along_axis(directions, self.order, axis=0)

    def feasible(self, direction: np.ndarray, focus: np.ndarray, cosine: float) -> np.ndarray:
        """The rows that may reach ``cosine`` with ``direction``, judged by its ``focus`` coordinates.

        Two directions at most an angle apart differ by at most that angle as
        seen from any axis.
        """
        seen, angle = np.arccos(np.clip(direction[focus], -1, 1)), math.acos(cosine)
        low, high = np.cos(np.minimum(seen + angle, np.pi)) - 1e-6, np.cos(np.maximum(seen - angle, 0)) + 1e-6
        ranges = [self.order[slice(*np.searchsorted(self.sorted[:, f], (a, b))), f] for f, a, b in zip(focus, low, high)]
        ranges.sort(key=len)
        rows = ranges[0]
        for other in ranges[1:]:
            inside = np.zeros(len(self.ids), dtype=bool)
            inside[other] = True
            rows = rows[inside[rows]]
        return rows


class _Best:
    """The ``most`` best (score, id) so far, higher scores and then smaller ids first."""

    def __init__(self, most: int, least: int = -_LONG, top: int = _LONG):
        self.most, self.least, self.top = most, least, top
        self.scores, self.ids = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        fits = (scores >= self.least) & (scores <= self.top)
        if fits.any():
            scores, ids = np.concatenate((self.scores, scores[fits])), np.concatenate((self.ids, ids[fits]))
            best = np.lexsort((ids, -scores))[:self.most]
            self.scores, self.ids = scores[best], ids[best]
            if len(best) == self.most:
                self.least = int(self.scores[-1])


def _search(width: int, want: Callable[[dict], dict[int | None, _Best]], same: bool) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Search one block of rows for one block of anchors; ``want`` gives what to look for by positive."""
    def search(block: pa.Table, anchors: pa.Table) -> pa.Table:
        found: list[tuple[int, int | None, int, int]] = []
        if len(block) and len(anchors):
            rows = _matrix(block["vector"], width)
            lengths = np.sqrt((rows ** 2).sum(axis=1))
            order = np.argsort(-lengths, kind="stable")
            ids, labels = block["id"].to_numpy()[order], block["label"].to_numpy()[order]
            buckets = [_Bucket(ids[i:i + BUCKET_ROWS], labels[i:i + BUCKET_ROWS], rows[order[i:i + BUCKET_ROWS]],
                               lengths[order[i:i + BUCKET_ROWS]]) for i in range(0, len(order), BUCKET_ROWS)]
            vectors = _matrix(anchors["vector"], width)
            for anchor, vector in zip(anchors.drop_columns(["vector"]).to_pylist(), vectors):
                best = want(anchor)
                for bucket in buckets if best else ():
                    _look(bucket, anchor, vector, list(best.values()), same)
                found += [(anchor["id"], positive, other, score) for positive, b in best.items()
                          for score, other in zip(b.scores.tolist(), b.ids.tolist())]
        return pa.Table.from_arrays([pa.array(c, f.type) for c, f in zip(list(zip(*found)) or [[]] * 4, _FOUND)], schema=_FOUND)

    return search


def _look(bucket: _Bucket, anchor: dict, vector: np.ndarray, best: list[_Best], same: bool) -> None:
    length = float(np.sqrt(vector @ vector))
    least = min(b.least for b in best)
    cosine = least / max(length * bucket.longest, 1e-300) * (1 - 1e-9) if least > 0 else -1.0
    if cosine > 1:
        return
    rows = np.arange(len(bucket.ids))
    if cosine > 0:
        rows = bucket.feasible(vector / length, np.argsort(-np.abs(vector))[:FOCUS], cosine)
    rows = rows[((bucket.labels[rows] == anchor["label"]) == same) & (bucket.ids[rows] != anchor["id"])]
    scores = _scores(bucket.rows[rows], vector)
    for b in best:
        b.add(scores, bucket.ids[rows])


def _blocks(vectors: DataFrame, length: Column, n: int) -> DataFrame:
    """The vectors by falling length in blocks that grow with the root of the table, up to BLOCK_ROWS."""
    parts = max(math.isqrt(n // 256), -(-n // BLOCK_ROWS), 1)
    return vectors.repartitionByRange(parts, length.desc(), "id").withColumn("block", F.spark_partition_id()).checkpoint()


def mine(vectors: DataFrame, anchor: Column, positives: int = 5, negatives: int = 5, percent: tuple[int, int] = (80, 100),
         key: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for every row where ``anchor`` holds.

    Scores are inner products of whole components floor(SCALE * x).  An
    anchor's positives are the ``positives`` best rows of its label; a
    positive's negatives the ``negatives`` best rows of other labels whose score
    is within ``percent`` of the positive's.  Ties go to the smaller key.
    Rows with a null key or label, or with a null vector or a null or
    non-finite component, take no part.  Rows that share a key count as one,
    the smallest.  Shorter vectors count as ending in zeros.  Columns beyond
    the three named ones are only read by ``anchor``.
    """
    checkpoint_root(vectors.sparkSession)
    whole = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    valid = vectors.where(F.col(key).isNotNull() & F.col(label).isNotNull() & F.col(vector).isNotNull() & whole)
    rows = valid.groupBy(F.col(key).cast("long").alias("id")).agg(F.min(F.struct(
        F.col(label).cast("long").alias("label"), F.col(vector).alias("vector"), F.coalesce(anchor, F.lit(False)).alias("anchor"))).alias("row")).select("id", "row.*")
    n, width = rows.agg(F.count("id"), F.max(F.size("vector"))).first()
    length = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x)
    blocks = _blocks(rows, length, n)
    asked = blocks.where("anchor").select("id", "label", "vector").checkpoint()
    groups = max(-(-asked.count() // BLOCK_ANCHORS), 1)
    n_blocks = (blocks.agg(F.max("block")).first()[0] or 0) + 1

    def searched(anchors: DataFrame, want: Callable[[dict], dict], same: bool) -> DataFrame:
        """Every block of rows meets every group of anchors once."""
        keys, parts = ["block", "part"], n_blocks * groups
        left = blocks.select("id", "label", "vector", "block", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("part"))
        right = anchors.toDF(*anchors.columns).withColumn("part", F.pmod(F.xxhash64("id"), F.lit(groups)).cast("int")).withColumn(
            "block", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))))
        return left.repartition(parts, *keys).groupBy(*keys).cogroup(right.repartition(parts, *keys).groupBy(*keys)).applyInArrow(
            _search(width or 0, want, same), "anchor long, positive long, other long, score long")

    order = F.desc("score"), F.col("other")
    near = searched(asked, lambda a: {None: _Best(positives)}, True).withColumn(
        "rank", F.row_number().over(Window.partitionBy("anchor").orderBy(*order))).where(F.col("rank") <= positives).select(
        "anchor", F.col("other").alias("positive"), F.col("score").alias("positive_score")).checkpoint()
    low, high = percent

    def wanted(anchor: dict) -> dict[int, _Best]:
        """Scores from low to high percent of the positive's; a negative score leaves none."""
        return {p["positive"]: _Best(negatives, -(-low * p["positive_score"] // 100), high * p["positive_score"] // 100)
                for p in anchor["near"] if low * p["positive_score"] <= high * p["positive_score"]}

    with_near = asked.join(near.groupBy(F.col("anchor").alias("id")).agg(
        F.collect_list(F.struct("positive", "positive_score")).alias("near")), "id")
    far = searched(with_near, wanted, False).withColumn("rank", F.row_number().over(
        Window.partitionBy("anchor", "positive").orderBy(*order))).where(F.col("rank") <= negatives)
    return far.join(near, ["anchor", "positive"]).select(
        F.col("anchor").alias("anchor_id"), F.col("positive").alias("positive_id"), "rank", F.col("other").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"))
