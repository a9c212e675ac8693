"""Data-quality jobs over the sources and the built warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paisaje.functions.names import translate_column
from paisaje.operators.quality import conform_violations, duplicate_values, orphans, union_all
from paisaje.plans.integrate import INTEGRATION_CTES, integrated_from
from paisaje.plans.warehouse import published_pair
from paisaje.sources.tables import SCHEMAS, Sources

#: Columns that must identify a row, per table.
KEY_COLUMNS = [
    ("paises", "id_pais"), ("paises", "nombre_pais"),
    ("indicadores_envejecimiento", "id_registro"), ("indicadores_poblacion_costos", "id_registro"),
    ("traducciones", "nombre_origen"), ("costos_turisticos", "_id"), ("indice_big_mac", "_id"),
]

#: Tables profiled by ``null_profile``.
PROFILED_TABLES = ("paises", "indicadores_envejecimiento", "indicadores_poblacion_costos",
                   "costos_turisticos", "indice_big_mac", "traducciones", "carga_envejecimiento",
                   "carga_poblacion")


def check_unique_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Values held by two or more rows in columns that must identify a row."""
    s = Sources(spark, source_dir)
    return union_all([duplicate_values(s.table(t).select(c), t, c) for t, c in KEY_COLUMNS])


def _leaves(schema: T.StructType, prefix: str = "") -> list[tuple[str, T.DataType]]:
    out = []
    for f in schema.fields:
        path = f"{prefix}{f.name}"
        if isinstance(f.dataType, T.StructType):
            out.extend(_leaves(f.dataType, path + "."))
        else:
            out.append((path, f.dataType))
    return out


def profile_table(df: DataFrame, table: str) -> DataFrame:
    """(tabla, columna, filas, nulos, nan, vacios) for every leaf column, in one scan."""
    leaves = _leaves(df.schema)
    aggs = [F.count(F.lit(1)).alias("__filas")]
    for i, (path, dtype) in enumerate(leaves):
        c = F.col(path)
        aggs.append(F.count_if(c.isNull()).alias(f"n{i}"))
        aggs.append((F.count_if(F.isnan(c)) if isinstance(dtype, (T.DoubleType, T.FloatType))
                     else F.lit(0).cast("bigint")).alias(f"x{i}"))
        aggs.append((F.count_if(c == F.lit("")) if isinstance(dtype, T.StringType)
                     else F.lit(0).cast("bigint")).alias(f"e{i}"))
    one = df.agg(*aggs)
    rows = F.explode(F.array(*[
        F.struct(F.lit(path).alias("columna"), F.col(f"n{i}").cast("bigint").alias("nulos"),
                 F.col(f"x{i}").cast("bigint").alias("nan"), F.col(f"e{i}").cast("bigint").alias("vacios"))
        for i, (path, _) in enumerate(leaves)
    ])).alias("r")
    return one.select(F.lit(table).alias("tabla"), F.col("__filas").cast("bigint").alias("filas"), rows).select(
        "tabla", "r.columna", "filas", "r.nulos", "r.nan", "r.vacios")


def null_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows, nulls, NaN values and empty strings of every source column."""
    s = Sources(spark, source_dir)
    return union_all([profile_table(s.table(t), t) for t in PROFILED_TABLES])


def check_foreign_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Child rows whose country key has no parent, in the sources and the warehouse."""
    s = Sources(spark, source_dir)
    dim, fact = published_pair(spark, source_dir)
    return union_all([
        orphans(s.indicadores_envejecimiento, s.paises, "id_pais", "indicadores_envejecimiento", "id_registro"),
        orphans(s.indicadores_poblacion_costos, s.paises, "id_pais", "indicadores_poblacion_costos",
                "id_registro"),
        orphans(fact, dim, "id_pais", "hechos_indicadores_pais", "id_hecho"),
    ])


def conform_warehouse_types(spark: SparkSession, source_dir: str) -> DataFrame:
    """Integrated values that would not fit the warehouse column types."""
    return conform_violations(integrated_from(Sources(spark, source_dir), typed=False))


def unmatchable_country_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Relational countries no cost or Big Mac document names after translation."""
    s = Sources(spark, source_dir)

    def names(df: DataFrame, flag: str) -> DataFrame:
        # Distinct spellings first: only they are translated, not every document.
        spellings = df.select("pais").where(F.col("pais").isNotNull()).distinct()
        tr = translate_column(spellings, "pais", s.traducciones)
        return tr.select(F.col("pais").alias("nombre_pais")).distinct().withColumn(flag, F.lit(True))

    joined = s.paises.select("id_pais", "nombre_pais").join(
        names(s.costos_turisticos, "__c"), "nombre_pais", "left").join(
        names(s.indice_big_mac, "__b"), "nombre_pais", "left")
    out = joined.select("id_pais", "nombre_pais", F.col("__c").isNull().alias("sin_costos"),
                        F.col("__b").isNull().alias("sin_big_mac"))
    return out.where(F.col("sin_costos") | F.col("sin_big_mac"))


# ------------------------------------------------------------ DuckDB checks

UNIQUE_KEYS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS tabla, '{c}' AS columna, CAST({c} AS VARCHAR) AS valor, count(*) AS veces "
    f"FROM {t} WHERE {c} IS NOT NULL GROUP BY {c} HAVING count(*) > 1"
    for t, c in KEY_COLUMNS)

FOREIGN_KEYS_SQL = "WITH " + INTEGRATION_CTES + """,
dim AS (
  SELECT row_number() OVER (ORDER BY nombre_pais, capital, continente, region) AS id_pais, nombre_pais
  FROM (SELECT DISTINCT nombre_pais, capital, continente, region FROM integrated)),
fact AS (SELECT row_number() OVER () AS id_hecho, d.id_pais FROM integrated i JOIN dim d USING (nombre_pais))
SELECT 'indicadores_envejecimiento' AS tabla, id_registro AS id, id_pais FROM indicadores_envejecimiento e
WHERE id_pais IS NOT NULL AND id_pais NOT IN (SELECT id_pais FROM paises)
UNION ALL
SELECT 'indicadores_poblacion_costos', id_registro, id_pais FROM indicadores_poblacion_costos
WHERE id_pais IS NOT NULL AND id_pais NOT IN (SELECT id_pais FROM paises)
UNION ALL
SELECT 'hechos_indicadores_pais', id_hecho, id_pais FROM fact WHERE id_pais NOT IN (SELECT id_pais FROM dim)"""

CONFORM_TYPES_SQL = "WITH " + INTEGRATION_CTES.replace(
    "CAST(round(hospedaje, 2) AS DECIMAL(10,2))", "round(hospedaje, 2)").replace(
    "COALESCE(CAST(round(comida, 2) AS DECIMAL(10,2)), costo_promedio_comida)",
    "COALESCE(round(comida, 2), CAST(costo_promedio_comida AS DOUBLE))").replace(
    "CAST(round(transporte, 2) AS DECIMAL(10,2))", "round(transporte, 2)").replace(
    "COALESCE(CAST(round(entretenimiento, 2) AS DECIMAL(10,2)), costo_promedio_entretenimiento)",
    "COALESCE(round(entretenimiento, 2), CAST(costo_promedio_entretenimiento AS DOUBLE))").replace(
    "CAST(round(precio_big_mac_usd, 2) AS DECIMAL(10,2))", "round(precio_big_mac_usd, 2)") + """,
v AS (
  SELECT nombre_pais, 'nombre_pais' AS columna, 'longitud' AS motivo FROM integrated WHERE length(nombre_pais) > 100
  UNION ALL SELECT nombre_pais, 'capital', 'longitud' FROM integrated WHERE length(capital) > 100
  UNION ALL SELECT nombre_pais, 'continente', 'longitud' FROM integrated WHERE length(continente) > 50
  UNION ALL SELECT nombre_pais, 'region', 'longitud' FROM integrated WHERE length(region) > 100
  UNION ALL SELECT nombre_pais, 'tasa_envejecimiento', 'desborde' FROM integrated WHERE abs(tasa_envejecimiento) >= 1000
  UNION ALL SELECT nombre_pais, 'costo_hospedaje_promedio', 'desborde' FROM integrated WHERE abs(costo_hospedaje_promedio) >= 100000000
  UNION ALL SELECT nombre_pais, 'costo_comida_promedio', 'desborde' FROM integrated WHERE abs(costo_comida_promedio) >= 100000000
  UNION ALL SELECT nombre_pais, 'costo_transporte_promedio', 'desborde' FROM integrated WHERE abs(costo_transporte_promedio) >= 100000000
  UNION ALL SELECT nombre_pais, 'costo_entretenimiento_promedio', 'desborde' FROM integrated WHERE abs(costo_entretenimiento_promedio) >= 100000000
  UNION ALL SELECT nombre_pais, 'precio_big_mac', 'desborde' FROM integrated WHERE abs(precio_big_mac) >= 100000000)
SELECT DISTINCT * FROM v"""

UNMATCHABLE_NAMES_SQL = """
WITH c AS (SELECT DISTINCT CASE WHEN t.nombre_origen IS NOT NULL THEN t.nombre_destino ELSE d.pais END AS n
           FROM costos_turisticos d LEFT JOIN traducciones t ON d.pais = t.nombre_origen),
b AS (SELECT DISTINCT CASE WHEN t.nombre_origen IS NOT NULL THEN t.nombre_destino ELSE d.pais END AS n
      FROM indice_big_mac d LEFT JOIN traducciones t ON d.pais = t.nombre_origen),
f AS (SELECT p.id_pais, p.nombre_pais,
             p.nombre_pais NOT IN (SELECT n FROM c WHERE n IS NOT NULL) AS sin_costos,
             p.nombre_pais NOT IN (SELECT n FROM b WHERE n IS NOT NULL) AS sin_big_mac
      FROM paises p)
SELECT * FROM f WHERE sin_costos OR sin_big_mac"""


def _profile_sql(table: str) -> str:
    parts = []
    for path, dtype in _leaves(SCHEMAS[table]):
        c = f"{table}.{path}" if "." in path else path
        nan = f"count(*) FILTER (WHERE isnan({c}))" if isinstance(dtype, T.DoubleType) else "0"
        empty = f"count(*) FILTER (WHERE {c} = '')" if isinstance(dtype, T.StringType) else "0"
        parts.append(f"SELECT '{table}' AS tabla, '{path}' AS columna, count(*) AS filas, "
                     f"count(*) FILTER (WHERE {c} IS NULL) AS nulos, {nan} AS nan, {empty} AS vacios FROM {table}")
    return " UNION ALL ".join(parts)


NULL_PROFILE_SQL = " UNION ALL ".join(_profile_sql(t) for t in PROFILED_TABLES)
