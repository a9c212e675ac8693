"""Removing repeated rows without moving those that cannot have a copy.

``distinct`` holds every row in memory and shuffles it at full width, although
in most tables few rows repeat.  Copies agree in their key, so only rows whose
key occurs again have to be compared.  The repeated keys are marked in a bitmap
of fixed size, which every task can hold however many there are; a row that
shares a mark by chance is merely compared in vain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_MARKS = 1 << 25  # one bit each, 8 MB in memory


def distinct_by_key(df: DataFrame, key: list[str]) -> DataFrame:
    """The rows of ``df.distinct()``; fast where few rows agree in ``key``.

    Rows that agree in ``key`` but differ elsewhere all stay.  ``df`` is read
    three times, the first time only its key, so it should be a stored table.
    """
    hashed = df.withColumn("__hash", F.xxhash64(*key))
    slot = F.col("__hash").bitwiseAND(F.lit(_MARKS - 1)) + 1
    piece, place = F.bitmap_bucket_number(slot), F.bitmap_bit_position(slot)
    # As numbers of four bytes, since a task would copy a binary value for every row that looks into it.
    words = F.transform(F.sequence(F.lit(1), F.lit(4096), F.lit(4)), lambda at: F.conv(
        F.hex(F.substring("__bitmap", at, F.lit(4))), 16, 10).cast("long"))
    marks = hashed.groupBy("__hash").count().where("count > 1").groupBy(piece.alias("__piece")).agg(
        F.bitmap_construct_agg(place).alias("__bitmap")).select("__piece", words.alias("__words"))
    # The bitmap's first byte, with the lowest places, is the highest of its number.
    bit = place.bitwiseAND(F.lit(31)).bitwiseXOR(F.lit(24)).cast("int")
    repeats = F.coalesce(F.getbit(F.get("__words", F.shiftright(place, 5).cast("int")), bit) == 1, F.lit(False))
    rows = hashed.join(F.broadcast(marks), piece == F.col("__piece"), "left")
    return rows.where(~repeats).select(*df.columns).unionByName(rows.where(repeats).select(*df.columns).distinct())
