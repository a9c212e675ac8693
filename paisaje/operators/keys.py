"""Gap-free surrogate keys without a single-partition window.

``row_number().over(Window.orderBy(...))`` moves every row to one task and
``monotonically_increasing_id`` leaves gaps.  ``dense_ids`` range-partitions
on the ordering, sorts inside each partition, stamps every row with its
(partition, position) and checkpoints that, so the counting job and the
numbering job see identical partitions even if executors are lost.  Ids are
then ``partition offset + position + 1`` where the offsets come from a table
with one row per partition (its size is bounded by the partition count, so it
is broadcast).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paisaje.session import checkpoint_root

_POSITION_BITS = 33  # monotonically_increasing_id keeps the row position in the low 33 bits


def dense_ids(df: DataFrame, order_by: list[str | Column], id_col: str,
              num_partitions: int | None = None, start: int | Column = 1) -> DataFrame:
    """Return ``df`` with ``id_col`` numbering rows start, start+1, ... in ``order_by`` order.

    Rows equal in every ordering column get distinct ids in an unspecified
    order.  ``start`` may be a literal or a one-value column expression such
    as a scalar subquery result joined in by the caller.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    # Without an explicit count adaptive execution may merge adjacent ranges,
    # which keeps the global order and avoids thousands of near-empty tasks.
    ranged = df.repartitionByRange(num_partitions, *order_by) if num_partitions else df.repartitionByRange(
        *order_by)
    stamped = (
        ranged
        .sortWithinPartitions(*order_by)
        .withColumn("__stamp", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    stamped = stamped.withColumn("__part", F.shiftright("__stamp", _POSITION_BITS)).withColumn(
        "__pos", F.col("__stamp").bitwiseAND(F.lit((1 << _POSITION_BITS) - 1))
    )
    offsets = (
        stamped.groupBy("__part").agg(F.count(F.lit(1)).alias("__rows"))
        .withColumn(
            "__offset",
            F.coalesce(
                F.sum("__rows").over(
                    Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)),
                F.lit(0),
            ),
        )
        .select("__part", "__offset")
    )
    start_col = start if isinstance(start, Column) else F.lit(start)
    numbered = stamped.join(F.broadcast(offsets), "__part").withColumn(
        id_col, (F.col("__offset") + F.col("__pos") + start_col).cast("bigint")
    )
    return numbered.drop("__stamp", "__part", "__pos", "__offset")
