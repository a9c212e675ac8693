"""Integrity rules as data-quality operators that return violations.

Spark's file tables do not enforce keys, NOT NULL or column widths, so each
rule becomes a job that lists offending rows; a load refuses to publish when
any list is non-empty.  Every check is a single aggregation or anti join.
"""

from __future__ import annotations

import hashlib

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def as_text(c: Column, dtype: T.DataType) -> Column:
    """Value as text; integers in plain decimal digits."""
    return c.cast(T.StringType())


def duplicate_values(df: DataFrame, table: str, column: str) -> DataFrame:
    """(tabla, columna, valor, veces) for each non-null value held by 2+ rows."""
    dtype = df.schema[column].dataType
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column).agg(F.count(F.lit(1)).alias("veces"))
        .where(F.col("veces") > 1)
        .select(F.lit(table).alias("tabla"), F.lit(column).alias("columna"),
                as_text(F.col(column), dtype).alias("valor"), "veces")
    )


def null_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """One row with the number of nulls per column, in a single pass."""
    return df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])


def orphans(child: DataFrame, parent: DataFrame, key: str, table: str, id_col: str) -> DataFrame:
    """Child rows whose non-null ``key`` has no parent: (tabla, id, id_pais)."""
    parent_keys = parent.select(key).where(F.col(key).isNotNull())
    return (
        child.where(F.col(key).isNotNull())
        .join(parent_keys, key, "left_anti")
        .select(F.lit(table).alias("tabla"), F.col(id_col).cast("bigint").alias("id"),
                F.col(key).cast("bigint").alias(key))
    )


def union_all(frames: list[DataFrame]) -> DataFrame:
    """Union of frames with the same columns, matched by name."""
    return reduce(lambda a, b: a.unionByName(b), frames)


#: Widths of the warehouse text columns, in code points.
TEXT_LIMITS = {"nombre_pais": 100, "capital": 100, "continente": 50, "region": 100}
#: Exclusive absolute bounds of the decimal warehouse columns after rounding.
DECIMAL_LIMITS = {
    "tasa_envejecimiento": 1000,
    "costo_hospedaje_promedio": 100_000_000,
    "costo_comida_promedio": 100_000_000,
    "costo_transporte_promedio": 100_000_000,
    "costo_entretenimiento_promedio": 100_000_000,
    "precio_big_mac": 100_000_000,
}
_LONG_MIN, _LONG_MAX = -(2 ** 63), 2 ** 63 - 1


def conform_violations(raw: DataFrame) -> DataFrame:
    """(nombre_pais, columna, motivo) for values that do not fit the warehouse types.

    ``raw`` holds integrated rows before casting: text, population as a wide
    decimal and money as rounded doubles.  'longitud' is a text over its
    width; 'desborde' a number outside its column's range.
    """
    checks = []
    for c, limit in TEXT_LIMITS.items():
        checks.append(F.when(F.char_length(F.col(c)) > limit,
                             F.struct(F.lit(c).alias("columna"), F.lit("longitud").alias("motivo"))))
    pop = F.col("poblacion")
    checks.append(F.when((pop < F.lit(_LONG_MIN).cast("decimal(30,0)")) | (pop > F.lit(_LONG_MAX).cast("decimal(30,0)")),
                         F.struct(F.lit("poblacion").alias("columna"), F.lit("desborde").alias("motivo"))))
    for c, limit in DECIMAL_LIMITS.items():
        v = F.round(F.col(c).cast(T.DoubleType()), 2)
        checks.append(F.when(F.abs(v) >= limit,
                             F.struct(F.lit(c).alias("columna"), F.lit("desborde").alias("motivo"))))
    found = raw.select("nombre_pais", F.explode(F.filter(F.array(*checks), lambda x: x.isNotNull())).alias("v"))
    return found.select("nombre_pais", "v.columna", "v.motivo").distinct()


def content_digest(df: DataFrame) -> str:
    """Digest of a table's rows, the same in any row order; repeated rows count."""
    cells = [F.col(f"`{c}`") for c in df.columns]
    row = [*cells, *[c.isNull() for c in cells]]  # hashing skips nulls, so their places are hashed too
    sums = [F.sum(F.xxhash64(F.lit(seed), *row).cast("decimal(38,0)")) for seed in (1, 2)]
    return hashlib.sha256(repr(tuple(df.agg(F.count(F.lit(1)), *sums).first())).encode()).hexdigest()[:32]
