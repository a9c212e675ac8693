"""Rows that no other row of their group beats on every value (the skyline)."""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paisaje.session import checkpoint_root

#: Candidates compared in one task with as many others.
BLOCK = 5_000


def _beaten(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """For each point whether another one is nowhere higher and somewhere lower."""
    return np.array([bool(((others <= p).all(axis=1) & (others < p).any(axis=1)).any()) for p in points], dtype=bool)


def _unbeaten(points: np.ndarray) -> np.ndarray:
    """Indexes of the unbeaten points; in ascending order only an earlier point can beat a later one."""
    kept: list[int] = []
    for i in np.lexsort(points.T[::-1]).tolist():
        if not kept or not _beaten(points[i:i + 1], points[kept])[0]:
            kept.append(i)
    return np.array(kept, dtype=int)


def unbeaten(df: DataFrame, group: str, values: list[str], block: int = BLOCK) -> DataFrame:
    """The rows of ``df`` that no row of the same ``group`` beats: none of its ``values`` higher, at least one lower.

    Rows equal in all values stay or go together.  Rows with a null group or
    value neither stay nor beat any.  Every task first drops what its own rows
    beat; the few candidates left are then compared in blocks of bounded size,
    so no task holds a whole group.
    """
    checkpoint_root(df.sparkSession)
    sides = [f"__v{i}" for i in range(len(values))]
    rows = df.withColumns({s: F.col(v).cast("double") for s, v in zip(sides, values)}).withColumn(
        "__group", F.col(group))
    points = rows.select("__group", *sides).dropna().distinct()

    def best_of_batch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, part in batch.groupby("__group"):
                yield part.iloc[_unbeaten(part[sides].to_numpy())]

    candidates = points.mapInPandas(best_of_batch, points.schema).checkpoint()
    largest = candidates.groupBy("__group").count().agg(F.max("count")).first()[0] or 0
    blocks = max(ceil(largest / block), 1)
    every = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    own = F.pmod(F.xxhash64(*sides), F.lit(blocks)).cast("int")
    asked = candidates.select("*", own.alias("__own"), every.alias("__other"))
    others = candidates.select("*", every.alias("__own"), own.alias("__other"))

    def beaten(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        return left.loc[_beaten(left[sides].to_numpy(), right[sides].to_numpy()), ["__group", *sides]]

    keys = ["__group", "__own", "__other"]
    lost = asked.groupBy(*keys).cogroup(others.groupBy(*keys)).applyInPandas(beaten, points.schema)
    kept = candidates.join(lost, ["__group", *sides], "left_anti")
    return rows.join(kept, ["__group", *sides], "left_semi").drop("__group", *sides)
