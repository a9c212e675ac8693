"""Typed parsing of raw CSV batches, with per-line error lists.

A batch arrives as text columns: either a CSV file read with an all-string
schema (``read_csv_text``) or a table of raw lines.  ``parse_batch`` turns
every field into its declared type: an empty field is null; numbers may
carry surrounding white space; decimals round half away from zero to their
scale and must fit their precision; integers must be plain integers; text
is kept exactly but has a maximum length.  Each line keeps the list of the
columns that failed, so callers can quarantine instead of failing the load.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


@dataclass(frozen=True)
class Field:
    name: str
    kind: str                 # 'text', 'bigint' or 'decimal(p,s)'
    max_length: int | None = None


AGEING_FIELDS = (
    Field("id_pais", "bigint"),
    Field("nombre_pais", "text", 100),
    Field("capital", "text", 100),
    Field("continente", "text", 50),
    Field("region", "text", 100),
    Field("poblacion", "decimal(38,18)"),
    Field("tasa_de_envejecimiento", "decimal(5,2)"),
)

COST_FIELDS = (
    Field("_id", "text"),
    Field("continente", "text", 50),
    Field("pais", "text", 100),
    Field("poblacion", "bigint"),
    Field("costo_bajo_hospedaje", "decimal(10,2)"),
    Field("costo_promedio_comida", "decimal(10,2)"),
    Field("costo_bajo_transporte", "decimal(10,2)"),
    Field("costo_promedio_entretenimiento", "decimal(10,2)"),
)


def read_csv_text(spark: SparkSession, path: str, fields: tuple[Field, ...], multi_line: bool = False) -> DataFrame:
    """Read a headed CSV file positionally as text columns (header skipped, not matched).

    Empty fields stay empty strings so that parsing decides what is null.
    ``multi_line`` allows line breaks inside quotes; each file is then read by
    one task, as it can't be split at line ends.
    """
    schema = T.StructType([T.StructField(f.name, T.StringType()) for f in fields])
    return (spark.read.schema(schema).option("header", True).option("nullValue", "\u0000")
            .option("emptyValue", "").option("escape", '"')
            .option("multiLine", multi_line).option("mode", "FAILFAST").csv(path))


def _empty(raw: Column) -> Column:
    return raw.isNull() | (raw == F.lit(""))


def parsed_value(f: Field) -> Column:
    """The field in its declared type; null when empty or unparsable."""
    raw = F.col(f.name)
    if f.kind == "text":
        return F.when(~_empty(raw), raw)
    return F.when(~_empty(raw), F.expr(f"try_cast(trim(`{f.name}`) AS {f.kind})"))


def type_error(f: Field) -> Column:
    """True when a non-empty numeric field does not parse into its type."""
    if f.kind == "text":
        return F.lit(False)
    return ~_empty(F.col(f.name)) & parsed_value(f).isNull()


def length_error(f: Field) -> Column:
    """True when a text field exceeds its maximum length."""
    if f.max_length is None:
        return F.lit(False)
    return F.coalesce(F.char_length(F.col(f.name)) > f.max_length, F.lit(False))


def parse_batch(raw: DataFrame, fields: tuple[Field, ...]) -> DataFrame:
    """Typed columns plus ``__tipo`` and ``__longitud``: arrays of failing column names."""
    def failing(check) -> Column:
        return F.filter(F.array(*[F.when(check(f), F.lit(f.name)) for f in fields]), lambda x: x.isNotNull())

    return raw.select(
        *[parsed_value(f).alias(f.name) for f in fields],
        failing(type_error).alias("__tipo"),
        failing(length_error).alias("__longitud"),
        *[F.col(f.name).alias(f"__raw_{f.name}") for f in fields],
    )


def valid_rows(parsed: DataFrame, fields: tuple[Field, ...]) -> DataFrame:
    """Typed rows of the lines whose every field fits."""
    return parsed.where((F.size("__tipo") == 0) & (F.size("__longitud") == 0)).select(
        *[f.name for f in fields])


def quarantined_rows(parsed: DataFrame, fields: tuple[Field, ...]) -> DataFrame:
    """Failing lines as raw text with the failing column names."""
    return parsed.where((F.size("__tipo") > 0) | (F.size("__longitud") > 0)).select(
        *[F.col(f"__raw_{f.name}").alias(f.name) for f in fields],
        F.array_distinct(F.concat("__tipo", "__longitud")).alias("columnas_fallidas"))
