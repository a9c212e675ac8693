"""Join forms that stay splittable under skew."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class AmbiguousLookup(RuntimeError):
    """The columns of a lookup name several rows of the table looked up."""


def lookup(df: DataFrame, table: DataFrame, on: list[str], key: str) -> DataFrame:
    """``df`` with the ``key`` of the one row of ``table`` that equals it in all columns ``on``, nulls included.

    Rows without such a row are left out.  The columns have to be unique in
    ``table``, so that no row of ``df`` multiplies; otherwise AmbiguousLookup
    is raised.
    """
    repeated = table.groupBy(*on).count().where("count > 1")
    if not repeated.isEmpty():
        raise AmbiguousLookup(f"{repeated.count()} combinations of {', '.join(on)} are not unique")
    named = table.select(F.col(key), *[F.col(c).alias(f"__{c}") for c in on])
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"__{c}")) for c in on])
    return df.join(named, same).drop(*[f"__{c}" for c in on])


def left_join_splittable(left: DataFrame, right: DataFrame, on: str) -> DataFrame:
    """``left LEFT JOIN right USING (on)``, written so that a hot key can be split.

    Adaptive execution splits skewed partitions on both sides of an inner
    join, but only on the left side of a left outer join; a key repeated on a
    large share of ``right`` rows would otherwise be joined in one task.  The
    rows are the matched pairs of an inner join plus the unmatched left rows
    (an anti join against the distinct right keys), with nulls for the right
    columns, which is exactly the left join.
    """
    matched = left.join(right, on, "inner")
    unmatched = left.join(right.select(on).distinct(), on, "left_anti")
    return matched.unionByName(unmatched, allowMissingColumns=True)
