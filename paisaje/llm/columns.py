"""Column helpers shared by the operators that stay inside SQL expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: A run of blanks: space, tab, line feed, vertical tab, form feed, carriage return.
BLANKS = r"[ \t-\r]+"


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once per row, however often ``use`` refers to it."""
    return F.transform(F.array(value), use)[0]


def read_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/documents.parquet")


def row_identity(key: str, text: str) -> Column:
    """Tells rows apart by key and text, and orders them by key, null keys last; only repeated rows share one."""
    return F.struct(F.col(key).isNull().alias("unnamed"), F.col(key).alias("key"), F.sha2(F.col(text), 256).alias("text"))


def running(values: Column, start: int, merge: Callable[[Column, Column], Column]) -> Column:
    """For each element of an array of longs ``merge`` of those before it, beginning with ``start``.

    ``merge`` is associative and leaves its other argument as it is when given
    ``start``.  It runs within slices of 1,000 elements and then over the
    slices, as appending to one long array would copy it for every element.
    """
    none, first = F.array().cast("array<bigint>"), F.lit(start).cast("long")

    def scan(part: Column) -> Column:
        return F.aggregate(part, F.struct(first.alias("all"), none.alias("before")), lambda state, n: F.struct(
            merge(state["all"], n).alias("all"), F.array_append(state["before"], state["all"]).alias("before")))

    def over(numbers: Column) -> Column:
        slices = F.transform(F.sequence(F.lit(0), F.floor((F.size(numbers) - 1) / 1000).cast("int")),
                             lambda i: scan(F.slice(numbers, 1000 * i + 1, 1000)))
        return F.when(F.size(numbers) == 0, none).otherwise(let(slices, lambda parts: let(
            scan(F.transform(parts, lambda p: p["all"]))["before"], lambda earlier: F.flatten(
                F.transform(parts, lambda p, i: F.transform(p["before"], lambda n: merge(earlier[i], n)))))))

    return let(values, over)


def running_totals(numbers: Column) -> Column:
    """For each element of an array of longs the sum of those before it."""
    return running(numbers, 0, lambda a, b: a + b)


def matches(text: Column, pattern: str, group: int = 0) -> Column:
    """Every match as (start, end, part): code point offsets and the text of ``group``, left to right.

    ``split`` gives the text between the matches, so running lengths give the offsets.
    """
    none = F.array().cast("array<struct<start:int,end:int,part:string>>")
    parts = F.filter(F.arrays_zip(
        F.split(text, pattern, -1).alias("gap"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("all"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("part")), lambda p: p["all"].isNotNull())

    def placed(pieces: Column) -> Column:
        lengths = F.transform(pieces, lambda p: (F.char_length(p["gap"]) + F.char_length(p["all"])).cast("long"))
        return let(running_totals(lengths), lambda before: F.transform(pieces, lambda p, i: let(
            (before[i] + F.char_length(p["gap"])).cast("int"), lambda start: F.struct(
                start.alias("start"), (start + F.char_length(p["all"])).alias("end"), p["part"].alias("part")))))

    return F.when(text.rlike(pattern), let(parts, placed)).otherwise(none)


def wide(text: Column) -> Column:
    """``text`` as four bytes a character, so that ``cut`` need not count characters from its start."""
    return F.encode(text, "UTF-32")


def cut(wide_text: Column, start: Column, end: Column) -> Column:
    """Code points ``start`` to ``end``, exclusive, of a text made ``wide``."""
    return F.decode(F.substring(wide_text, (4 * start + 1).cast("int"), (4 * (end - start)).cast("int")), "UTF-32")
