"""Adding CSV batches to relational source tables that are already in use.

Every load keeps the ``_id`` of the cost lines it took in, in the same commit
as the rows themselves.  Lines loaded before are therefore known for good, also
when a load is repeated after a failure or its lines come back in another batch.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paisaje.operators.keys import dense_ids
from paisaje.plans.bootstrap import judged_ageing_lines, judged_cost_lines
from paisaje.session import job_folder
from paisaje.sources.csv_batch import AGEING_FIELDS, COST_FIELDS
from paisaje.sources.table_batches import BatchTableStore
from paisaje.sources.tables import SCHEMAS, Sources

AGEING, COSTS = "indicadores_envejecimiento", "indicadores_poblacion_costos"
LOADED, QUARANTINE = "lineas_cargadas", "cuarentena"


class SourceTables:
    """The relational tables of a source folder together with the batches added to them since."""

    def __init__(self, spark: SparkSession, source_dir: str, store_dir: str):
        self.first, self.store = Sources(spark, source_dir), BatchTableStore(spark, store_dir)

    def read(self, table: str) -> DataFrame:
        return self.first.table(table).unionByName(self.store.read(table, SCHEMAS[table]))


def _also(rule: str, breaks: Column) -> Column:
    return F.when(breaks, F.array_append("reglas", F.lit(rule))).otherwise(F.col("reglas"))


def _check_known(lines: DataFrame, column: str, known: DataFrame, rule: str, allowed: bool) -> DataFrame:
    """``lines`` with ``rule`` broken where ``column`` is among the ``known`` values, or is not, if that is ``allowed``."""
    marked = lines.join(known.select(F.col(known.columns[0]).alias(column)).distinct().withColumn("__known", F.lit(True)),
                        column, "left")
    found = F.col("__known").isNotNull()
    return marked.withColumn("reglas", _also(rule, ~found if allowed else found)).drop("__known")


def _quarantined(lines: DataFrame, table: str, fields: tuple) -> DataFrame:
    raw = F.to_json(F.struct(*[F.col(f"__raw_{f.name}").alias(f.name) for f in fields]))
    return lines.where(F.size("reglas") > 0).select(F.lit(table).alias("tabla"), raw.alias("linea"), "reglas")


def _additions(tables: SourceTables, ageing_raw: DataFrame, costs_raw: DataFrame) -> dict[str, DataFrame]:
    """The rows that a batch adds to every table, the faulty lines among them."""
    stored = tables.read("paises").select("id_pais", "nombre_pais")
    ageing = judged_ageing_lines(ageing_raw)
    for column, rule in (("id_pais", "id_existente"), ("nombre_pais", "nombre_existente")):
        ageing = _check_known(ageing, column, stored.select(column), rule, allowed=False)
    ageing = ageing.checkpoint()
    new = ageing.where(F.size("reglas") == 0)
    names = stored.unionByName(new.select("id_pais", "nombre_pais"))
    costs = _check_known(judged_cost_lines(costs_raw), "pais", names.select("nombre_pais"), "pais_desconocido",
                         allowed=True).checkpoint()
    values = [f for f in SCHEMAS[COSTS].fieldNames() if f not in ("id_registro", "id_pais")]
    lines = costs.where(F.size("reglas") == 0).groupBy("_id").agg(F.min(F.struct("pais", *values)).alias("line")).select(
        "_id", "line.*").join(tables.store.read(LOADED, "_id string"), "_id", "left_anti").checkpoint()

    def numbered(rows: DataFrame, table: str, order: list[str]) -> DataFrame:
        last = tables.read(table).agg(F.coalesce(F.max("id_registro"), F.lit(0))).first()[0]
        return dense_ids(rows, order, "id_registro", start=last + 1).select(*SCHEMAS[table].fieldNames())

    return {
        "paises": new.select(*SCHEMAS["paises"].fieldNames()),
        AGEING: numbered(new.select("id_pais", "poblacion", "tasa_de_envejecimiento"), AGEING, ["id_pais"]),
        COSTS: numbered(lines.join(names, F.col("pais") == F.col("nombre_pais")), COSTS, ["id_pais", "_id"]),
        LOADED: lines.select("_id"),
        QUARANTINE: _quarantined(ageing, "envejecimiento", AGEING_FIELDS).unionAll(
            _quarantined(costs, "poblacion", COST_FIELDS)),
    }


def append_batches(tables: SourceTables, ageing_raw: DataFrame, costs_raw: DataFrame) -> DataFrame:
    """Load the sound lines of both batches and return what each country gained.

    A line is faulty when it breaks a rule of ``judged_ageing_lines`` or
    ``judged_cost_lines``, when it brings an id or name that is already taken,
    or a cost for a country that is neither stored nor new.  Faulty lines are
    kept in the table ``cuarentena`` with their rules.  All tables change with
    one commit; when another load commits first, this one is judged and
    numbered anew.  Cost lines with a known ``_id`` add nothing.
    """
    store = tables.store
    while True:
        seen = len(store.committed_batches())
        added = _additions(tables, ageing_raw, costs_raw)
        key = f"append-{uuid.uuid4().hex}"
        if store.append(key, added, after=seen):
            break

    def loaded(table: str) -> DataFrame:
        return store.read_batch(key, table, SCHEMAS[table])

    gains = loaded(AGEING).select("id_pais", F.lit(1).alias("ageing"), F.lit(0).alias("cost")).unionAll(
        loaded(COSTS).select("id_pais", F.lit(0), F.lit(1))).groupBy("id_pais").agg(
        F.sum("ageing").alias("registros_envejecimiento"), F.sum("cost").alias("registros_costos"))
    new = loaded("paises").select("id_pais", F.lit(True).alias("nuevo"))
    return gains.join(tables.read("paises").select("id_pais", "nombre_pais"), "id_pais").join(new, "id_pais", "left").select(
        "id_pais", "nombre_pais", F.coalesce("nuevo", F.lit(False)).alias("nuevo"), "registros_envejecimiento",
        "registros_costos")


def append_source_batches(spark: SparkSession, source_dir: str, store_dir: str | None = None) -> DataFrame:
    """Add the two CSV batches of a source folder to its relational tables.

    Without ``store_dir`` the additions go to a new folder, so that each call
    starts from the tables as they are in ``source_dir``.
    """
    folder = store_dir or f"{job_folder(spark, 'append', source_dir)}/{uuid.uuid4().hex}"
    tables = SourceTables(spark, source_dir, folder)
    return append_batches(tables, tables.first.carga_envejecimiento, tables.first.carga_poblacion)


APPENDED_RECORDS_SQL = """
WITH typed AS (
  SELECT *, TRY_CAST(trim(id_pais) AS BIGINT) AS id,
         (id_pais <> '' AND TRY_CAST(trim(id_pais) AS BIGINT) IS NULL)
           OR (poblacion <> '' AND TRY_CAST(trim(poblacion) AS DECIMAL(38,18)) IS NULL)
           OR (tasa_de_envejecimiento <> '' AND TRY_CAST(trim(tasa_de_envejecimiento) AS DECIMAL(5,2)) IS NULL)
           OR nombre_pais = '' OR length(nombre_pais) > 100 OR length(capital) > 100 OR length(region) > 100
           OR length(continente) > 50 AS faulty
  FROM carga_envejecimiento),
counted AS (
  SELECT *, count(*) OVER (PARTITION BY id) AS id_n, count(*) OVER (PARTITION BY nombre_pais) AS name_n FROM typed),
new AS (
  SELECT id AS id_pais, nombre_pais FROM counted
  WHERE NOT faulty AND (id IS NULL OR id_n = 1) AND name_n = 1
    AND (id IS NULL OR id NOT IN (SELECT id_pais FROM paises)) AND nombre_pais NOT IN (SELECT nombre_pais FROM paises)),
names AS (SELECT id_pais, nombre_pais, false AS nuevo FROM paises UNION ALL SELECT id_pais, nombre_pais, true FROM new),
costs AS (
  SELECT DISTINCT _id, pais FROM carga_poblacion
  WHERE (poblacion = '' OR TRY_CAST(trim(poblacion) AS BIGINT) IS NOT NULL)
    AND (costo_bajo_hospedaje = '' OR TRY_CAST(trim(costo_bajo_hospedaje) AS DECIMAL(10,2)) IS NOT NULL)
    AND (costo_promedio_comida = '' OR TRY_CAST(trim(costo_promedio_comida) AS DECIMAL(10,2)) IS NOT NULL)
    AND (costo_bajo_transporte = '' OR TRY_CAST(trim(costo_bajo_transporte) AS DECIMAL(10,2)) IS NOT NULL)
    AND (costo_promedio_entretenimiento = ''
         OR TRY_CAST(trim(costo_promedio_entretenimiento) AS DECIMAL(10,2)) IS NOT NULL)
    AND length(pais) <= 100 AND length(continente) <= 50),
gained AS (
  SELECT n.id_pais, count(c._id) AS costs FROM names n LEFT JOIN costs c ON c.pais = n.nombre_pais GROUP BY n.id_pais)
SELECT n.id_pais, n.nombre_pais, n.nuevo, CASE WHEN n.nuevo THEN 1 ELSE 0 END AS registros_envejecimiento,
       g.costs AS registros_costos
FROM names n JOIN gained g ON g.id_pais = n.id_pais WHERE n.nuevo OR g.costs > 0"""
