"""As-of join: for each moment the latest record up to it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_before(moments: DataFrame, records: DataFrame, key: str, at: str, time: str, order: list[str],
                  columns: list[str]) -> DataFrame:
    """``moments`` joined to the record of the same ``key`` with the latest ``time`` not after ``at``.

    Of records with one time, the greatest ``order`` wins.  Moments without
    an earlier record are left out, as are null keys and times.

    For keys with few moments and any number of records: each record goes to
    the first moment that can see it, where only the latest is kept, and the
    winners are then carried on to the later moments.  No record meets more than
    one moment, and a key's records are reduced wherever they are.
    """
    seen = moments.select(key, at).distinct()
    dates = seen.groupBy(key).agg(F.collect_list(at).alias("__dates"))
    winner = F.max(F.struct(time, *order, *[c for c in columns if c not in (time, *order)]))
    first: Column = F.array_min(F.filter("__dates", lambda d: d >= F.col(time)))
    latest = records.where(F.col(time).isNotNull()).join(dates, key).withColumn(at, first).where(
        F.col(at).isNotNull()).groupBy(key, at).agg(winner.alias("__record"))
    up_to_now = Window.partitionBy(key).orderBy(at).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    carried = seen.join(latest, [key, at], "left").withColumn("__record", F.max("__record").over(up_to_now)).where(
        F.col("__record").isNotNull())
    return moments.join(carried, [key, at]).select(*moments.columns, *[F.col("__record")[c].alias(c) for c in columns])
