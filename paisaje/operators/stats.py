"""Exact quantiles and box-plot statistics.

Exact quantiles use Spark's ``percentile`` aggregate: linear interpolation at
position (n-1)*p over the non-null values, matching pandas and SQL
``quantile_cont``.  It aggregates partially on the map side into value ->
count maps, so its memory per group is bounded by the number of distinct
values (prices and sums of prices have two decimals), not by row count, and
a hot group is combined before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def exact_quantiles(value: Column, probabilities: list[float]) -> Column:
    """Array of exact interpolated quantiles of ``value`` (as double)."""
    return F.percentile(value.cast("double"), [float(p) for p in probabilities])


def exact_median(value: Column) -> Column:
    """Exact median of ``value`` (as double); the mean of the two middle values for even counts."""
    return F.percentile(value.cast("double"), 0.5)


def box_stats(df: DataFrame, group: str, value: str) -> DataFrame:
    """Per group: n, q1, mediana, q3, iqr, whiskers and outlier count.

    The upper whisker is the largest value <= q3 + 1.5*iqr but never below
    q3; the lower whisker mirrors it.  No value lies between a whisker and
    its fence, so "beyond the whisker" equals "beyond the fence" and the
    whiskers and outliers come from one aggregation over the rows joined to
    their group's quartiles (one row per group).
    """
    rows = df.where(F.col(group).isNotNull() & F.col(value).isNotNull()).select(
        group, F.col(value).cast("double").alias("__v"))
    quartiles = rows.groupBy(group).agg(
        F.count(F.lit(1)).alias("n"),
        exact_quantiles(F.col("__v"), [0.25, 0.5, 0.75]).alias("__q"),
    ).select(
        group, "n",
        F.col("__q")[0].alias("q1"), F.col("__q")[1].alias("mediana"), F.col("__q")[2].alias("q3"),
    ).withColumn("iqr", F.col("q3") - F.col("q1"))
    hi_fence = F.col("q3") + 1.5 * F.col("iqr")
    lo_fence = F.col("q1") - 1.5 * F.col("iqr")
    v = F.col("__v")
    tails = rows.join(quartiles, group).groupBy(group, "n", "q1", "mediana", "q3", "iqr").agg(
        F.max(F.when(v <= hi_fence, v)).alias("__hi"),
        F.min(F.when(v >= lo_fence, v)).alias("__lo"),
        F.count(F.when((v > hi_fence) | (v < lo_fence), 1)).alias("atipicos"),
    )
    return tails.select(
        group, "n", "q1", "mediana", "q3", "iqr",
        F.least(F.col("__lo"), F.col("q1")).alias("bigote_inferior"),
        F.greatest(F.col("__hi"), F.col("q3")).alias("bigote_superior"),
        "atipicos",
    )


def exact_mean(value: Column) -> Column:
    """Mean of the non-null values, independent of partitioning and summation order.

    Values are summed as decimals with twelve places, far beyond what prices
    carry; groups with values too large for that get the plain mean.
    """
    exact = value.try_cast("decimal(38,12)")
    mean = F.try_divide(F.try_sum(exact).cast("double"), F.count(exact))
    return F.coalesce(F.when(F.count(exact) == F.count(value), mean), F.avg(value.cast("double")))


def flag_outliers(df: DataFrame, group: str, value: str) -> DataFrame:
    """Every row of ``df`` with its group's whiskers and an outlier flag (rows
    with a null group or value get null whiskers and no flag)."""
    stats = box_stats(df, group, value).select(group, "bigote_inferior", "bigote_superior")
    v = F.col(value).cast("double")
    return df.join(stats, group, "left").withColumn(
        "atipico", F.coalesce((v < F.col("bigote_inferior")) | (v > F.col("bigote_superior")), F.lit(False)))


def grouped_exact_quantiles(df: DataFrame, keys: list[str], value: str, probabilities: list[float],
                            output: str = "q", unbounded_values: bool = False) -> DataFrame:
    """Exact interpolated quantiles of ``value`` per group, built for huge groups.

    Rows are first counted per (group, value): a hash aggregate combined on
    the map side and spread over all reducers by value, so a group holding a
    third of the data is not merged in one task.  ``percentile`` then runs on
    the distinct values with their counts as frequencies, which gives the
    same exact result as over the rows.  Returns ``keys`` plus ``output``, an
    array with one quantile per probability.

    ``percentile`` keeps a group's distinct values in one task, which suits
    prices and other values with a bounded number of distinct amounts.  With
    ``unbounded_values`` the quantiles are found by rank instead
    (``rank_quantiles``), and no task ever holds a whole group.
    """
    # No null filter here: percentile skips null values by itself, and a filter
    # would be pushed below the caller's shared subplan and stop Spark from
    # reusing it between this aggregation and the caller's other ones.
    v = F.col(value).cast("double")
    counts = df.groupBy(*keys, v.alias("__v")).agg(F.count(F.lit(1)).alias("__c"))
    if unbounded_values:
        return rank_quantiles(counts, keys, probabilities, output)
    return counts.groupBy(*keys).agg(
        F.percentile(F.col("__v"), [float(p) for p in probabilities], F.col("__c")).alias(output))


def _same_keys(keys: list[str], left: str, right: str) -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(f"{left}.{k}").eqNullSafe(F.col(f"{right}.{k}"))
    return cond


def value_ranks(counts: DataFrame, keys: list[str]) -> DataFrame:
    """For (keys, ``__v``, ``__c``) value counts: the 0-based ranks each value covers in its group.

    The counts are range-partitioned on (keys, value) and checkpointed, so a
    group may span many partitions.  A table with one row per (partition,
    group) gives each slice the number of rows of its group in earlier
    partitions; a window over each slice (never a whole group) adds the
    running count inside it.  Returns keys, ``__v``, ``__first``, ``__last``.
    """
    from paisaje.session import checkpoint_root

    checkpoint_root(counts.sparkSession)
    present = counts.where(F.col("__v").isNotNull())
    stamped = (present.repartitionByRange(*keys, "__v").sortWithinPartitions(*keys, "__v")
               .withColumn("__part", F.spark_partition_id()).checkpoint(eager=True))
    blocks = stamped.groupBy("__part", *keys).agg(F.sum("__c").alias("__rows"))
    earlier = Window.partitionBy(*keys).orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.withColumn("__offset", F.coalesce(F.sum("__rows").over(earlier), F.lit(0)))
    inside = Window.partitionBy("__part", *keys).orderBy("__v").rowsBetween(Window.unboundedPreceding, -1)
    return stamped.withColumn("__before", F.coalesce(F.sum("__c").over(inside), F.lit(0))).alias("r").join(
        offsets.alias("o"), (F.col("r.__part") == F.col("o.__part")) & _same_keys(keys, "r", "o")).select(
        *[F.col(f"r.{k}").alias(k) for k in keys], F.col("r.__v").alias("__v"),
        (F.col("o.__offset") + F.col("r.__before")).alias("__first"),
        (F.col("o.__offset") + F.col("r.__before") + F.col("r.__c") - 1).alias("__last"))


def grouped_rank(df: DataFrame, keys: list[str], value: str, output: str) -> DataFrame:
    """``df`` with ``output`` = 1 + the number of rows of its group with a smaller ``value``.

    Equal values share a rank, as SQL ``rank()`` does, but no task holds a
    whole group: ranks come from ``value_ranks`` over per-value counts and are
    joined back by (group, value).  Rows with a null value get a null rank.
    """
    v = F.col(value).cast("double")
    counts = df.groupBy(*keys, v.alias("__v")).agg(F.count(F.lit(1)).alias("__c"))
    ranks = value_ranks(counts, keys).select(*[F.col(k).alias(f"__k_{k}") for k in keys], "__v",
                                             (F.col("__first") + 1).alias(output))
    cond = v.eqNullSafe(F.col("__v"))
    for k in keys:
        cond = cond & F.col(k).eqNullSafe(F.col(f"__k_{k}"))
    return df.join(ranks, cond, "left").drop("__v", *[f"__k_{k}" for k in keys])


def rank_quantiles(counts: DataFrame, keys: list[str], probabilities: list[float], output: str = "q") -> DataFrame:
    """Exact interpolated quantiles from (keys, ``__v``, ``__c``) value counts, found by rank.

    Every distinct value knows the ranks it covers (``value_ranks``); a join
    with the small table of wanted ranks (two per group and probability)
    picks the two neighbours to interpolate, at position (n-1)*p from 0 as in
    ``percentile``.
    """
    ranged = value_ranks(counts, keys)
    totals = counts.where(F.col("__v").isNotNull()).groupBy(*keys).agg(F.sum("__c").alias("__n"))
    probs = counts.sparkSession.createDataFrame([(i, float(p)) for i, p in enumerate(probabilities)],
                                                "__i int, __p double")
    targets = totals.crossJoin(F.broadcast(probs)).withColumn(
        "__pos", (F.col("__n") - 1) * F.col("__p")).withColumn("__lo", F.floor("__pos")).withColumn(
        "__hi", F.ceil("__pos"))
    # One row per group and probability: the two wanted ranks, looked up among the value ranges.
    t = targets.alias("t")
    lo = ranged.alias("a")
    hi = ranged.alias("b")
    picked = t.join(lo, _same_keys(keys, "t", "a") & (F.col("a.__first") <= F.col("t.__lo"))
                    & (F.col("t.__lo") <= F.col("a.__last"))).join(
        hi, _same_keys(keys, "t", "b") & (F.col("b.__first") <= F.col("t.__hi"))
        & (F.col("t.__hi") <= F.col("b.__last"))).select(
        *[F.col(f"t.{k}").alias(k) for k in keys], F.col("t.__i").alias("__i"),
        (F.col("a.__v") + (F.col("b.__v") - F.col("a.__v")) * (F.col("t.__pos") - F.col("t.__lo"))).alias("__q"))
    gathered = picked.groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct("__i", "__q"))).alias("__qs"))
    return gathered.select(*keys, F.transform("__qs", lambda x: x["__q"]).alias(output))
