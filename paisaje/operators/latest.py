"""Latest-row selection per key, skew-safe.

A ``max_by`` aggregate runs partially on the map side, so a hot key (one
country naming a third of all documents) is reduced to one candidate per
task before the shuffle instead of landing whole in one task, as a
``row_number`` window partitioned by the key would.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: str, order: list[Column], columns: list[str]) -> DataFrame:
    """Per non-null ``key`` keep the row with the greatest ``order`` tuple.

    ``order`` is compared lexicographically; put a unique column last to
    make the choice deterministic.  Returns ``key`` plus ``columns``.
    """
    payload = F.struct(*[F.col(c) for c in columns])
    ordering = F.struct(*order)
    picked = (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.max_by(payload, ordering).alias("__row"))
    )
    return picked.select(key, *[F.col("__row").getField(c).alias(c) for c in columns])


def nulls_last_desc(c: str) -> list[Column]:
    """Ordering tuple for "greatest value wins, null loses"."""
    return [F.col(c).isNotNull(), F.col(c)]
