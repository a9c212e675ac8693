"""Similar names by a deletion index: no name is compared with all others."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paisaje.operators.quality import union_all

#: Two names are similar at up to MOST_SLIPS slips, and one slip for each SLIP_LENGTH letters of the longer one.
MOST_SLIPS, SLIP_LENGTH = 2, 4


def count_slips(a: str, b: str) -> int:
    """Typing slips between two words: letters lost, added, replaced or swapped with the next one."""
    while a and b and a[0] == b[0]:
        a, b = a[1:], b[1:]
    while a and b and a[-1] == b[-1]:
        a, b = a[:-1], b[:-1]
    before, last = [], list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row = [i]
        for j, y in enumerate(b, 1):
            best = min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y))
            if i > 1 and j > 1 and x == b[j - 2] and y == a[i - 2]:
                best = min(best, before[j - 2] + 1)
            row.append(best)
        before, last = last, row
    return last[-1]


def slips(a: Column, b: Column) -> Column:
    def count(left: pd.Series, right: pd.Series) -> pd.Series:
        return pd.Series([count_slips(x, y) for x, y in zip(left, right)], dtype="int32")

    return F.pandas_udf(count, "int")(a, b)


def _shortened(name: Column) -> Column:
    """``name`` without each of its letters in turn."""
    return F.transform(F.sequence(F.lit(1), F.char_length(name)), lambda i: F.concat(
        F.substring(name, F.lit(1), i - 1), F.substring(name, i + 1, F.char_length(name))))


def deletion_keys(name: Column, most: int = MOST_SLIPS) -> Column:
    """Hashes of ``name`` with up to ``most`` letters left out, as many as a similar name can ask for.

    Names that are some slips apart are equal once each has lost that many
    letters at the right places.  ``most`` is at most MOST_SLIPS.
    """
    allowed = F.least(F.lit(most), F.floor((F.char_length(name) + MOST_SLIPS) / SLIP_LENGTH))
    one = F.when(allowed >= 1, F.array_distinct(_shortened(name))).otherwise(F.array().cast("array<string>"))
    two = F.transform(F.array(one), lambda shorter: F.when(allowed >= 2, F.concat(
        shorter, F.flatten(F.transform(F.filter(shorter, lambda s: s != ""), _shortened)))).otherwise(shorter))[0]
    return F.array_distinct(F.transform(F.concat(F.array(name), two), lambda s: F.xxhash64(s)))


def similar_names(asked: DataFrame, known: DataFrame, name: str, most: int = MOST_SLIPS) -> DataFrame:
    """(name, similar, distance) for every pair of distinct, non-empty names that are similar at up to ``most`` slips.

    Both tables have a column ``name``.  Distance counts typing slips, see
    ``count_slips``; equal names are similar at distance 0.
    """
    # Names are few bytes but much work: a given number of partitions keeps them from being merged into one task.
    tasks = int(asked.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def index(df: DataFrame, column: str) -> DataFrame:
        names = df.select(F.col(name).alias(column)).where(F.col(column) != "").repartition(tasks, column).distinct()
        return names.select(column, F.explode(deletion_keys(F.col(column), most)).alias("__key"))

    longer = F.greatest(F.char_length("__name"), F.char_length("similar"))
    # The planner takes an index for as small as its names and would broadcast it; it has dozens of rows for each.
    pairs = index(asked, "__name").join(index(known, "similar").hint("merge"), "__key").select("__name", "similar").distinct()
    return pairs.withColumn("distance", slips(F.col("__name"), F.col("similar"))).where(
        (F.col("distance") <= most) & (SLIP_LENGTH * F.col("distance") <= longer)).withColumnRenamed("__name", name)


def nearest_names(asked: DataFrame, known: DataFrame, name: str) -> DataFrame:
    """The rows of ``similar_names`` at the least distance of each asked name.

    Only names without a nearer one are compared at more slips, so that the
    many distant pairs of a large table of names are never made.
    """
    names, found = asked.select(name).distinct(), []
    for most in range(MOST_SLIPS + 1):
        found.append(similar_names(names, known, name, most).checkpoint())
        names = names.join(found[-1], name, "left_anti")
    return union_all(found)
