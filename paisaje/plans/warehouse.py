"""Star-schema build: country dimension, fact table and the validated refresh.

``dim_pais`` holds the distinct (nombre_pais, capital, continente, region)
sets of the integrated rows, numbered 1..N by code-point order of those four
columns.  ``hechos_indicadores_pais`` pairs every integrated row with every
dimension row of the same name (lookup on the name alone) and numbers the
result 1..M by dimension key and measures.  Ids are dense at any partition
count (see ``operators.keys``).

``refresh_warehouse`` validates everything before publishing both tables as
one unit through ``sources.warehouse_store``; a refresh that builds the rows
already published adds nothing.  Reports read the published pair.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paisaje.functions.numeric import money, sum_strict
from paisaje.operators.joins import lookup
from paisaje.operators.keys import dense_ids
from paisaje.operators.quality import conform_violations, content_digest, duplicate_values, orphans, union_all
from paisaje.plans.integrate import INTEGRATION_CTES, MONEY_COLUMNS, integrated_from
from paisaje.session import job_folder
from paisaje.sources.tables import Sources
from paisaje.sources.warehouse_store import DIMENSION, FACT, WarehouseStore

DIMENSION_COLUMNS = ["nombre_pais", "capital", "continente", "region"]
MEASURES = ["poblacion", "tasa_envejecimiento", "costo_hospedaje_promedio", "costo_comida_promedio",
            "costo_transporte_promedio", "costo_entretenimiento_promedio", "precio_big_mac"]
COST_COLUMNS = MEASURES[2:6]


# ------------------------------------------------------------------ frames

def to_warehouse_types(raw: DataFrame) -> DataFrame:
    """Cast raw integrated rows to the warehouse column types (ANSI: overflow fails)."""
    return raw.select(
        *DIMENSION_COLUMNS,
        F.col("poblacion").cast(T.LongType()).alias("poblacion"),
        F.col("tasa_envejecimiento").cast(T.DecimalType(5, 2)).alias("tasa_envejecimiento"),
        *[money(F.col(c)).alias(c) for c in MONEY_COLUMNS],
    )


def dimension_from(integrated: DataFrame) -> DataFrame:
    """Distinct attribute sets of the integrated rows with dense ids in code-point order."""
    distinct = integrated.select(*DIMENSION_COLUMNS).distinct()
    return dense_ids(distinct, DIMENSION_COLUMNS, "id_pais").select("id_pais", *DIMENSION_COLUMNS)


def fact_from(integrated: DataFrame, dimension: DataFrame, exact: bool = False) -> DataFrame:
    """Integrated rows keyed by every dimension row of the same name, with dense fact ids.

    With ``exact`` each row is keyed by its own dimension row, the one with all
    its attributes, and so gives exactly one fact.
    """
    keyed = lookup(integrated, dimension, DIMENSION_COLUMNS, "id_pais") if exact else integrated.join(
        dimension.select("nombre_pais", "id_pais"), "nombre_pais")
    keyed = keyed.select("id_pais", *MEASURES)
    return dense_ids(keyed, ["id_pais", *MEASURES], "id_hecho").select("id_hecho", "id_pais", *MEASURES)


def star_from(dimension: DataFrame, fact: DataFrame) -> DataFrame:
    """Each fact with its country's name and continent and its daily tourist cost."""
    return fact.join(dimension.select("id_pais", "nombre_pais", "continente"), "id_pais").select(
        "id_hecho", "nombre_pais", "continente", "poblacion", "precio_big_mac",
        sum_strict(*[F.col(c) for c in COST_COLUMNS]).alias("costo_turistico_diario"),
    )


def built_integration(s: Sources) -> DataFrame:
    """Typed integrated rows, checkpointed: both dimension and fact read them."""
    return integrated_from(s).checkpoint(eager=True)


# ------------------------------------------------------------------- jobs

def _build_folder(spark: SparkSession, source_dir: str) -> str:
    return job_folder(spark, "build", source_dir)


def build_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build and write ``dim_pais`` from the integrated rows; returns the written table."""
    dim = dimension_from(built_integration(Sources(spark, source_dir)))
    path = f"{_build_folder(spark, source_dir)}/{DIMENSION}"
    dim.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def build_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build and write ``dim_pais`` then ``hechos_indicadores_pais``; returns the facts."""
    integrated = built_integration(Sources(spark, source_dir))
    folder = _build_folder(spark, source_dir)
    dimension_from(integrated).write.mode("overwrite").parquet(f"{folder}/{DIMENSION}")
    dim = spark.read.parquet(f"{folder}/{DIMENSION}")
    fact_from(integrated, dim).write.mode("overwrite").parquet(f"{folder}/{FACT}")
    return spark.read.parquet(f"{folder}/{FACT}")


class RefreshRejected(RuntimeError):
    """A refresh found a problem before publishing; the old pair stays published."""


def _reject_any(problems: DataFrame, store: WarehouseStore, what: str) -> None:
    """Stop the refresh when there are problems; all of them are written beside the warehouse."""
    if problems.isEmpty():
        return
    path = f"{store.root}/rejected/{uuid.uuid4().hex}"
    problems.write.parquet(path)
    raise RefreshRejected(f"{what}: {problems.sparkSession.read.parquet(path).count()} problems, listed in {path}")


def warehouse_checks(dim: DataFrame, fact: DataFrame) -> DataFrame:
    """Key and reference violations of a staged pair (empty when it may be published)."""
    null_keys = union_all([
        dim.where(F.col("id_pais").isNull()).select(
            F.lit(DIMENSION).alias("tabla"), F.lit("id_pais").alias("columna"),
            F.lit(None).cast("string").alias("valor"), F.lit(1).cast("bigint").alias("veces")),
        fact.where(F.col("id_hecho").isNull()).select(
            F.lit(FACT).alias("tabla"), F.lit("id_hecho").alias("columna"),
            F.lit(None).cast("string").alias("valor"), F.lit(1).cast("bigint").alias("veces")),
    ])
    dupes = union_all([duplicate_values(dim, DIMENSION, "id_pais"),
                       duplicate_values(fact, FACT, "id_hecho")])
    missing = orphans(fact, dim, "id_pais", FACT, "id_hecho").select(
        "tabla", F.lit("id_pais").alias("columna"), F.col("id_pais").cast("string").alias("valor"),
        F.lit(1).cast("bigint").alias("veces"))
    return union_all([null_keys, dupes, missing])


def refresh(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None,
            unify_names: bool = False) -> DataFrame:
    """Run the ETL and publish ``dim_pais`` and ``hechos_indicadores_pais`` together.

    ``unify_names`` translates relational names like document names and ties
    each fact to its exact dimension row.

    Order: refuse empty sources; integrate once (checkpointed); check target
    types; build and stage both tables in a new version folder; check keys and
    references on the staged files; publish with one commit record, unless the
    published pair already has the same rows.  Any failure raises before the
    commit, leaving the previous pair published.
    """
    s = Sources(spark, source_dir)
    store = WarehouseStore(spark, warehouse_dir or job_folder(spark, "warehouse", source_dir))
    required = ("paises", "indicadores_envejecimiento", "indicadores_poblacion_costos",
                "costos_turisticos", "indice_big_mac")
    # One job reads at most one row of each required source.
    probes = [s.table(name).limit(1).select(F.lit(name).alias("tabla")) for name in required]
    present = {r.tabla for r in union_all(probes).collect()}
    missing = [name for name in required if name not in present]
    if missing:
        raise RefreshRejected(f"sources {missing} are empty; the warehouse was not replaced")
    raw = integrated_from(s, typed=False, unify_names=unify_names).checkpoint(eager=True)
    _reject_any(conform_violations(raw), store, "integrated rows do not fit the warehouse types")
    integrated = to_warehouse_types(raw)

    version = store.new_version("build")
    dim = store.write_table(version, DIMENSION, dimension_from(integrated))
    facts = fact_from(integrated, dim, exact=True) if unify_names else fact_from(integrated, dim)
    fact = store.write_table(version, FACT, facts)
    _reject_any(warehouse_checks(dim, fact), store, "staged warehouse breaks key rules")
    store.publish(version, f"{content_digest(dim)}-{content_digest(fact)}")
    return store.read(FACT)


def refresh_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validated, all-or-nothing replacement of the warehouse; returns the published facts."""
    return refresh(spark, source_dir)


def refresh_unified_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """A warehouse of its own in which both languages meet; returns its facts with their countries' attributes."""
    folder = job_folder(spark, "unified-warehouse", source_dir)
    refresh(spark, source_dir, folder, unify_names=True)
    dim, fact = WarehouseStore(spark, folder).read_pair()
    return fact.join(dim, "id_pais").select("id_hecho", "id_pais", *DIMENSION_COLUMNS, *MEASURES)


def refresh_restart(spark: SparkSession, source_dir: str) -> DataFrame:
    """Resume a refresh that may have been stopped at any point.

    Unfinished version folders of a stopped run are never published; the
    rerun stages a fresh version and publishes it once.  When the stopped run
    got past its commit, the same rows are not published again.  Returns the
    published facts.
    """
    return refresh(spark, source_dir)


def published_pair(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame]:
    """The published (dimension, fact) pair; only a warehouse never published before is built first."""
    store = WarehouseStore(spark, job_folder(spark, "warehouse", source_dir))
    if store.latest_commit() is None:
        refresh(spark, source_dir)
    return store.read_pair()


def star_cost_extract(spark: SparkSession, source_dir: str) -> DataFrame:
    """Star query over the published warehouse: facts with name, continent and daily cost."""
    dim, fact = published_pair(spark, source_dir)
    return star_from(dim, fact)


# ------------------------------------------------------------ DuckDB checks

WAREHOUSE_CTES = INTEGRATION_CTES + """,
dim AS (
  SELECT row_number() OVER (ORDER BY nombre_pais, capital, continente, region) AS id_pais,
         nombre_pais, capital, continente, region
  FROM (SELECT DISTINCT nombre_pais, capital, continente, region FROM integrated)),
fact AS (
  SELECT row_number() OVER (ORDER BY d.id_pais, i.poblacion, i.tasa_envejecimiento,
           i.costo_hospedaje_promedio, i.costo_comida_promedio, i.costo_transporte_promedio,
           i.costo_entretenimiento_promedio, i.precio_big_mac) AS id_hecho,
         d.id_pais, i.poblacion, i.tasa_envejecimiento, i.costo_hospedaje_promedio,
         i.costo_comida_promedio, i.costo_transporte_promedio, i.costo_entretenimiento_promedio,
         i.precio_big_mac
  FROM integrated i JOIN dim d ON i.nombre_pais = d.nombre_pais),
star AS (
  SELECT f.id_hecho, d.nombre_pais, d.continente, f.poblacion, f.precio_big_mac,
         f.costo_hospedaje_promedio + f.costo_comida_promedio + f.costo_transporte_promedio
           + f.costo_entretenimiento_promedio AS costo_turistico_diario
  FROM fact f JOIN dim d ON f.id_pais = d.id_pais)
"""

DIMENSION_SQL = "WITH " + WAREHOUSE_CTES + "SELECT * FROM dim"
FACT_SQL = "WITH " + WAREHOUSE_CTES + "SELECT * FROM fact"
STAR_EXTRACT_SQL = "WITH " + WAREHOUSE_CTES + "SELECT * FROM star"

UNIFIED_FACT_SQL = """
WITH unified AS (
  SELECT id_pais, coalesce(nombre_destino, nombre_pais) AS nombre_pais, capital, continente, region
  FROM paises LEFT JOIN traducciones ON nombre_pais = nombre_origen),
""" + WAREHOUSE_CTES.replace("FROM paises p", "FROM unified p") + """
SELECT row_number() OVER (ORDER BY id_pais, poblacion, tasa_envejecimiento, costo_hospedaje_promedio, costo_comida_promedio,
         costo_transporte_promedio, costo_entretenimiento_promedio, precio_big_mac) AS id_hecho, id_pais,
       nombre_pais, capital, continente, region, poblacion, tasa_envejecimiento, costo_hospedaje_promedio,
       costo_comida_promedio, costo_transporte_promedio, costo_entretenimiento_promedio, precio_big_mac
FROM integrated JOIN dim USING (nombre_pais, capital, continente, region)"""
