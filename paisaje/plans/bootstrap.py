"""Loading raw CSV batches into the three relational source tables.

The ageing batch feeds ``paises`` and ``indicadores_envejecimiento``; the
population-and-cost batch feeds ``indicadores_poblacion_costos`` after its
country names are resolved to ids by exact match against the ageing batch.
Every line is validated first; the three tables are appended only when no
line breaks a rule, and then as one unit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paisaje.operators.keys import dense_ids
from paisaje.operators.quality import content_digest, union_all
from paisaje.session import job_folder
from paisaje.sources.csv_batch import AGEING_FIELDS, COST_FIELDS, parse_batch, quarantined_rows, valid_rows
from paisaje.sources.table_batches import BatchTableStore
from paisaje.sources.tables import SCHEMAS, Sources


def _quarantine(spark: SparkSession, source_dir: str, name: str, parsed: DataFrame, fields) -> None:
    path = f"{job_folder(spark, 'quarantine', source_dir)}/{name}"
    quarantined_rows(parsed, fields).write.mode("overwrite").parquet(path)


def csv_load_ageing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed staging rows of the ageing batch; failing lines go to a quarantine folder."""
    parsed = parse_batch(Sources(spark, source_dir).carga_envejecimiento, AGEING_FIELDS).checkpoint(eager=True)
    _quarantine(spark, source_dir, "carga_envejecimiento", parsed, AGEING_FIELDS)
    return valid_rows(parsed, AGEING_FIELDS)


def csv_load_costs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed staging rows of the population-and-cost batch; failing lines are quarantined."""
    parsed = parse_batch(Sources(spark, source_dir).carga_poblacion, COST_FIELDS).checkpoint(eager=True)
    _quarantine(spark, source_dir, "carga_poblacion", parsed, COST_FIELDS)
    return valid_rows(parsed, COST_FIELDS)


def resolve_ids(costs: DataFrame, ageing: DataFrame, first_id: int = 1) -> DataFrame:
    """Cost rows with their country name replaced by the ageing line's id (exact match).

    Unknown names are dropped; a name on several ageing lines matches each.
    Record ids are dense from ``first_id``.
    """
    names = ageing.select(F.col("nombre_pais").alias("pais"), "id_pais").where(F.col("pais").isNotNull())
    matched = costs.join(names, "pais").select(
        "_id", "id_pais", "poblacion", "costo_bajo_hospedaje", "costo_promedio_comida",
        "costo_bajo_transporte", "costo_promedio_entretenimiento")
    keyed = dense_ids(matched, ["id_pais", "_id", "poblacion"], "id_registro", start=first_id)
    return keyed.select("id_registro", "id_pais", "poblacion", "costo_bajo_hospedaje", "costo_promedio_comida",
                        "costo_bajo_transporte", "costo_promedio_entretenimiento")


def resolve_cost_batch_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cost lines keyed by the id of the ageing line with the same exact name."""
    return resolve_ids(csv_load_costs(spark, source_dir), csv_load_ageing(spark, source_dir))


def _fold(c):
    return F.lower(F.regexp_replace(c, r"^\s+|\s+$", ""))


def unmatched_cost_batch_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cost-batch names that match no ageing name exactly, with a near-match hint."""
    costs = csv_load_costs(spark, source_dir).where(F.col("pais").isNotNull())
    ageing = csv_load_ageing(spark, source_dir).where(F.col("nombre_pais").isNotNull())
    exact = ageing.select(F.col("nombre_pais").alias("pais")).distinct()
    folded = ageing.select(_fold(F.col("nombre_pais")).alias("__k")).distinct().withColumn("casi", F.lit(True))
    missing = costs.join(exact, "pais", "left_anti").groupBy("pais").agg(F.count(F.lit(1)).alias("lineas"))
    return missing.join(folded, _fold(F.col("pais")) == F.col("__k"), "left").select(
        "pais", "lineas", F.coalesce(F.col("casi"), F.lit(False)).alias("casi"))


def _broken(*rules: Column) -> Column:
    return F.array_compact(F.array(*rules))


def judged_ageing_lines(raw: DataFrame) -> DataFrame:
    """The parsed ageing lines with ``reglas``, the rules that each one breaks."""
    a = parse_batch(raw, AGEING_FIELDS)
    # Repeats are counted per key with aggregations joined back, not a window,
    # so a key repeated on a huge number of lines never lands whole in one task.
    id_counts = a.where(F.col("id_pais").isNotNull()).groupBy("id_pais").agg(F.count(F.lit(1)).alias("__id_n"))
    name_counts = a.where(F.col("nombre_pais").isNotNull()).groupBy("nombre_pais").agg(
        F.count(F.lit(1)).alias("__name_n"))
    return a.join(id_counts, "id_pais", "left").join(name_counts, "nombre_pais", "left").withColumn("reglas", _broken(
        F.when(F.size("__tipo") > 0, F.lit("tipo")),
        F.when(F.col("nombre_pais").isNull(), F.lit("nulo")),
        F.when(F.size("__longitud") > 0, F.lit("longitud")),
        F.when(F.col("__id_n") > 1, F.lit("id_repetido")),
        F.when(F.col("__name_n") > 1, F.lit("nombre_repetido")),
    )).drop("__id_n", "__name_n")


def judged_cost_lines(raw: DataFrame) -> DataFrame:
    """The parsed population-and-cost lines with ``reglas``, the rules that each one breaks."""
    return parse_batch(raw, COST_FIELDS).withColumn("reglas", _broken(
        F.when(F.size("__tipo") > 0, F.lit("tipo")),
        F.when(F.size("__longitud") > 0, F.lit("longitud"))))


def batch_rejections(ageing_raw: DataFrame, costs_raw: DataFrame) -> DataFrame:
    """(tabla, clave, regla, lineas) for every rule a line breaks."""
    both = union_all([
        judged_ageing_lines(ageing_raw).select(
            F.lit("envejecimiento").alias("tabla"), F.col("__raw_id_pais").alias("clave"), F.explode("reglas").alias("regla")),
        judged_cost_lines(costs_raw).select(
            F.lit("poblacion").alias("tabla"), F.col("__raw__id").alias("clave"), F.explode("reglas").alias("regla")),
    ])
    return both.groupBy("tabla", "clave", "regla").agg(F.count(F.lit(1)).alias("lineas"))


class LoadRejected(RuntimeError):
    """A batch names countries that are already stored; nothing was written."""


def load_source_tables(spark: SparkSession, ageing_raw: DataFrame, costs_raw: DataFrame,
                       target_dir: str) -> DataFrame:
    """Validate both batches; append the three source tables only when nothing is rejected.

    Returns the rejection report (empty when the load happened).  Record ids
    continue after the current maximum of each target table.  Loading the same
    lines again changes nothing; another batch that reuses a stored country id
    or name raises LoadRejected.  When another load commits first, this one
    is numbered and checked anew.
    """
    report = batch_rejections(ageing_raw, costs_raw).checkpoint(eager=True)
    if not report.isEmpty():
        return report
    store = BatchTableStore(spark, target_dir)
    key = f"{content_digest(ageing_raw)}-{content_digest(costs_raw)}"
    ageing = valid_rows(parse_batch(ageing_raw, AGEING_FIELDS), AGEING_FIELDS)
    costs = valid_rows(parse_batch(costs_raw, COST_FIELDS), COST_FIELDS)
    done = False
    while not done:
        seen = len(store.committed_batches())
        done = store.holds(key) or store.append(key, _new_rows(store, ageing, costs), after=seen)
    return report


def _new_rows(store: BatchTableStore, ageing: DataFrame, costs: DataFrame) -> dict[str, DataFrame]:
    """The rows a batch adds to each source table, numbered after the stored ones."""
    def stored(table: str) -> DataFrame:
        return store.read(table, SCHEMAS[table])

    def next_id(table: str) -> int:
        return stored(table).agg(F.coalesce(F.max("id_registro"), F.lit(0)) + 1).first()[0]

    paises = ageing.select("id_pais", "nombre_pais", "capital", "continente", "region")
    for column in ("id_pais", "nombre_pais"):
        reused = paises.join(stored("paises"), column, "left_semi").count()
        if reused:
            raise LoadRejected(f"{reused} lines reuse a stored {column}; nothing was loaded")
    records = dense_ids(ageing.select("id_pais", "poblacion", "tasa_de_envejecimiento"),
                        ["id_pais", "poblacion", "tasa_de_envejecimiento"], "id_registro",
                        start=next_id("indicadores_envejecimiento"))
    cost_records = resolve_ids(costs, ageing, first_id=next_id("indicadores_poblacion_costos"))
    return {"paises": paises,
            "indicadores_envejecimiento": records.select("id_registro", "id_pais", "poblacion", "tasa_de_envejecimiento"),
            "indicadores_poblacion_costos": cost_records.select(*SCHEMAS["indicadores_poblacion_costos"].fieldNames())}


def bootstrap_source(spark: SparkSession, source_dir: str, target_dir: str | None = None) -> DataFrame:
    """Load the two raw CSV batches into the relational source tables, all or nothing."""
    s = Sources(spark, source_dir)
    target = target_dir or job_folder(spark, "bootstrap", source_dir)
    return load_source_tables(spark, s.carga_envejecimiento, s.carga_poblacion, target)


# ------------------------------------------------------------ DuckDB checks

def _typed(field_sql: str, kind: str) -> str:
    return f"CASE WHEN {field_sql} = '' THEN NULL ELSE TRY_CAST(trim({field_sql}) AS {kind}) END"


AGEING_BATCH_SQL = f"""
WITH p AS (
  SELECT {_typed('id_pais', 'BIGINT')} AS id_pais, NULLIF(nombre_pais, '') AS nombre_pais,
         NULLIF(capital, '') AS capital, NULLIF(continente, '') AS continente, NULLIF(region, '') AS region,
         {_typed('poblacion', 'DECIMAL(38,18)')} AS poblacion,
         {_typed('tasa_de_envejecimiento', 'DECIMAL(5,2)')} AS tasa_de_envejecimiento,
         id_pais AS r_id, poblacion AS r_p, tasa_de_envejecimiento AS r_t,
         length(nombre_pais) <= 100 AND length(capital) <= 100 AND length(continente) <= 50
           AND length(region) <= 100 AS fits
  FROM carga_envejecimiento)
SELECT id_pais, nombre_pais, capital, continente, region, poblacion, tasa_de_envejecimiento FROM p
WHERE fits AND (r_id = '' OR id_pais IS NOT NULL) AND (r_p = '' OR poblacion IS NOT NULL)
  AND (r_t = '' OR tasa_de_envejecimiento IS NOT NULL)"""

COST_BATCH_SQL = f"""
WITH p AS (
  SELECT NULLIF(_id, '') AS _id, NULLIF(continente, '') AS continente, NULLIF(pais, '') AS pais,
         {_typed('poblacion', 'BIGINT')} AS poblacion,
         {_typed('costo_bajo_hospedaje', 'DECIMAL(10,2)')} AS costo_bajo_hospedaje,
         {_typed('costo_promedio_comida', 'DECIMAL(10,2)')} AS costo_promedio_comida,
         {_typed('costo_bajo_transporte', 'DECIMAL(10,2)')} AS costo_bajo_transporte,
         {_typed('costo_promedio_entretenimiento', 'DECIMAL(10,2)')} AS costo_promedio_entretenimiento,
         poblacion = '' AS e1, costo_bajo_hospedaje = '' AS e2, costo_promedio_comida = '' AS e3,
         costo_bajo_transporte = '' AS e4, costo_promedio_entretenimiento = '' AS e5,
         length(pais) <= 100 AND length(continente) <= 50 AS fits
  FROM carga_poblacion)
SELECT _id, continente, pais, poblacion, costo_bajo_hospedaje, costo_promedio_comida, costo_bajo_transporte,
       costo_promedio_entretenimiento FROM p
WHERE fits AND (e1 OR poblacion IS NOT NULL) AND (e2 OR costo_bajo_hospedaje IS NOT NULL)
  AND (e3 OR costo_promedio_comida IS NOT NULL) AND (e4 OR costo_bajo_transporte IS NOT NULL)
  AND (e5 OR costo_promedio_entretenimiento IS NOT NULL)"""

UNMATCHED_BATCH_NAMES_SQL = f"""
WITH a AS ({AGEING_BATCH_SQL}), c AS ({COST_BATCH_SQL})
SELECT c.pais, count(*) AS lineas,
       EXISTS (SELECT 1 FROM a WHERE lower(trim(a.nombre_pais, ' \t\n\r')) = lower(trim(c.pais, ' \t\n\r'))) AS casi
FROM c WHERE c.pais IS NOT NULL AND c.pais NOT IN (SELECT nombre_pais FROM a WHERE nombre_pais IS NOT NULL)
GROUP BY c.pais"""

RESOLVED_BATCH_IDS_SQL = f"""
WITH a AS ({AGEING_BATCH_SQL}), c AS ({COST_BATCH_SQL})
SELECT row_number() OVER (ORDER BY a.id_pais, c._id, c.poblacion) AS id_registro, a.id_pais, c.poblacion,
       c.costo_bajo_hospedaje, c.costo_promedio_comida, c.costo_bajo_transporte, c.costo_promedio_entretenimiento
FROM c JOIN a ON c.pais = a.nombre_pais"""

BATCH_REJECTIONS_SQL = f"""
WITH a AS (
  SELECT id_pais AS clave, NULLIF(nombre_pais, '') AS nombre,
         {_typed('id_pais', 'BIGINT')} AS id,
         (id_pais <> '' AND {_typed('id_pais', 'BIGINT')} IS NULL)
           OR (poblacion <> '' AND {_typed('poblacion', 'DECIMAL(38,18)')} IS NULL)
           OR (tasa_de_envejecimiento <> '' AND {_typed('tasa_de_envejecimiento', 'DECIMAL(5,2)')} IS NULL) AS tipo,
         length(nombre_pais) > 100 OR length(capital) > 100 OR length(continente) > 50
           OR length(region) > 100 AS longitud
  FROM carga_envejecimiento),
ar AS (
  SELECT a.*, count(*) OVER (PARTITION BY id) AS id_n, count(*) OVER (PARTITION BY nombre) AS nombre_n FROM a),
c AS (
  SELECT _id AS clave,
         (poblacion <> '' AND {_typed('poblacion', 'BIGINT')} IS NULL)
           OR (costo_bajo_hospedaje <> '' AND {_typed('costo_bajo_hospedaje', 'DECIMAL(10,2)')} IS NULL)
           OR (costo_promedio_comida <> '' AND {_typed('costo_promedio_comida', 'DECIMAL(10,2)')} IS NULL)
           OR (costo_bajo_transporte <> '' AND {_typed('costo_bajo_transporte', 'DECIMAL(10,2)')} IS NULL)
           OR (costo_promedio_entretenimiento <> ''
               AND {_typed('costo_promedio_entretenimiento', 'DECIMAL(10,2)')} IS NULL) AS tipo,
         length(pais) > 100 OR length(continente) > 50 AS longitud
  FROM carga_poblacion),
r AS (
  SELECT 'envejecimiento' AS tabla, clave, 'tipo' AS regla FROM ar WHERE tipo
  UNION ALL SELECT 'envejecimiento', clave, 'nulo' FROM ar WHERE nombre IS NULL
  UNION ALL SELECT 'envejecimiento', clave, 'longitud' FROM ar WHERE longitud
  UNION ALL SELECT 'envejecimiento', clave, 'id_repetido' FROM ar WHERE id IS NOT NULL AND id_n > 1
  UNION ALL SELECT 'envejecimiento', clave, 'nombre_repetido' FROM ar WHERE nombre IS NOT NULL AND nombre_n > 1
  UNION ALL SELECT 'poblacion', clave, 'tipo' FROM c WHERE tipo
  UNION ALL SELECT 'poblacion', clave, 'longitud' FROM c WHERE longitud)
SELECT tabla, clave, regla, count(*) AS lineas FROM r GROUP BY ALL"""
