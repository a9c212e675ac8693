"""Streaming document jobs; each returns its final table after the available input."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paisaje.functions.calendar import utc_date, utc_week_monday
from paisaje.functions.documents import cost_prices
from paisaje.functions.names import translate_column
from paisaje.functions.numeric import nan_to_null
from paisaje.plans.documents import FLAT_DOCS_CTE as _FLAT
from paisaje.session import job_folder
from paisaje.sources.tables import COST_CATEGORIES, Sources
from paisaje.streaming.io import (AppendOnlyTable, KeyedTable, append_batches, document_stream,
                                  keyed_upsert, run_to_completion)

APPROX_ACCURACY = 10_000
PRICES = [T.StructField(c, T.DoubleType()) for c in COST_CATEGORIES]


def _folder(spark: SparkSession, name: str, source_dir: str) -> str:
    return job_folder(spark, f"stream/{name}", source_dir)


def _run_keyed(spark: SparkSession, name: str, source_dir: str, aggregated: DataFrame,
               schema: T.StructType, keys: list[str]) -> KeyedTable:
    folder = _folder(spark, name, source_dir)
    table = KeyedTable(spark, f"{folder}/table", schema, keys)
    writer = aggregated.writeStream.outputMode("update").foreachBatch(keyed_upsert(table))
    run_to_completion(writer, f"{folder}/checkpoint")
    return table


def _translated_cost_stream(spark: SparkSession, source_dir: str, max_files: int | None = None) -> DataFrame:
    docs = document_stream(spark, source_dir, "costos_turisticos", max_files)
    return translate_column(docs, "pais", Sources(spark, source_dir).traducciones)


def stream_latest_cost_per_country(spark: SparkSession, source_dir: str,
        max_files_per_trigger: int | None = None) -> DataFrame:
    """Latest cost document per translated name, kept as documents stream in."""
    docs = _translated_cost_stream(spark, source_dir, max_files_per_trigger).where(F.col("pais").isNotNull())
    latest = docs.groupBy("pais").agg(F.max(F.struct(
        F.col("registrado_en").isNotNull().alias("o1"), F.col("registrado_en").alias("o2"),
        F.col("_id").alias("o3"), *cost_prices())).alias("__r"))
    out = latest.select("pais", F.col("__r.o3").alias("_id"), F.col("__r.o2").alias("registrado_en"),
                        *[F.col(f"__r.{c}").alias(c) for c in COST_CATEGORIES])
    schema = T.StructType([T.StructField("pais", T.StringType()), T.StructField("_id", T.StringType()),
                           T.StructField("registrado_en", T.TimestampType()), *PRICES])
    return _run_keyed(spark, "latest_cost", source_dir, out, schema, ["pais"]).read()


def stream_big_mac_upsert(spark: SparkSession, source_dir: str,
        max_files_per_trigger: int | None = None) -> DataFrame:
    """Most recent Big Mac price per translated name, merged from the document stream."""
    docs = document_stream(spark, source_dir, "indice_big_mac", max_files_per_trigger)
    docs = translate_column(docs, "pais", Sources(spark, source_dir).traducciones).withColumn(
        "precio_big_mac_usd", nan_to_null(F.col("precio_big_mac_usd")))
    docs = docs.where(F.col("pais").isNotNull() & F.col("fecha_publicacion").isNotNull()
                      & F.col("precio_big_mac_usd").isNotNull())
    latest = docs.groupBy("pais").agg(F.max(F.struct("fecha_publicacion", "_id", "precio_big_mac_usd")).alias("__r"))
    out = latest.select("pais", "__r.precio_big_mac_usd", "__r.fecha_publicacion", "__r._id")
    schema = T.StructType([T.StructField("pais", T.StringType()), T.StructField("precio_big_mac_usd", T.DoubleType()),
                           T.StructField("fecha_publicacion", T.TimestampType()),
                           T.StructField("_id", T.StringType())])
    return _run_keyed(spark, "big_mac_upsert", source_dir, out, schema, ["pais"]).read()


def stream_country_doc_counts(spark: SparkSession, source_dir: str,
        max_files_per_trigger: int | None = None) -> DataFrame:
    """Running distinct-document counts per translated name (null names form one row)."""
    docs = _translated_cost_stream(spark, source_dir, max_files_per_trigger).dropDuplicates(["_id"])
    counts = docs.groupBy("pais").agg(F.count(F.lit(1)).alias("documentos"),
                                      F.max("registrado_en").alias("ultimo"))
    schema = T.StructType([T.StructField("pais", T.StringType()), T.StructField("documentos", T.LongType()),
                           T.StructField("ultimo", T.TimestampType())])
    return _run_keyed(spark, "country_counts", source_dir, counts, schema, ["pais"]).read()


def stream_continent_daily_counts(spark: SparkSession, source_dir: str,
        max_files_per_trigger: int | None = None) -> DataFrame:
    """Distinct documents per continent and UTC day; late rows update their own day."""
    docs = document_stream(spark, source_dir, "costos_turisticos", max_files_per_trigger).where(
        F.col("registrado_en").isNotNull()).dropDuplicates(["_id"])
    complete = F.lit(True)
    for p in cost_prices():
        complete = complete & p.isNotNull()
    counts = docs.groupBy("continente", utc_date(F.col("registrado_en")).alias("dia")).agg(
        F.count(F.lit(1)).alias("documentos"), F.count_if(complete).alias("completos"))
    schema = T.StructType([T.StructField("continente", T.StringType()), T.StructField("dia", T.DateType()),
                           T.StructField("documentos", T.LongType()), T.StructField("completos", T.LongType())])
    return _run_keyed(spark, "continent_daily", source_dir, counts, schema, ["continente", "dia"]).read()


def stream_weekly_continent_median(spark: SparkSession, source_dir: str,
        max_files_per_trigger: int | None = None) -> DataFrame:
    """Approximate weekly median daily cost per continent over the document stream."""
    docs = document_stream(spark, source_dir, "costos_turisticos", max_files_per_trigger).dropDuplicates(
        ["_id"]).select("continente", "registrado_en", *cost_prices())
    daily = F.col("hospedaje") + F.col("comida") + F.col("transporte") + F.col("entretenimiento")
    rows = docs.where(F.col("registrado_en").isNotNull() & daily.isNotNull()).withColumn("diario", daily)
    weekly = rows.groupBy("continente", utc_week_monday(F.col("registrado_en")).alias("semana")).agg(
        F.count(F.lit(1)).alias("documentos"),
        F.percentile_approx("diario", 0.5, APPROX_ACCURACY).alias("mediana_diaria"))
    schema = T.StructType([T.StructField("continente", T.StringType()), T.StructField("semana", T.DateType()),
                           T.StructField("documentos", T.LongType()),
                           T.StructField("mediana_diaria", T.DoubleType())])
    return _run_keyed(spark, "weekly_median", source_dir, weekly, schema, ["continente", "semana"]).read()


CLEAN_SCHEMA = T.StructType([
    T.StructField("_id", T.StringType()), T.StructField("pais", T.StringType()),
    T.StructField("registrado_en", T.TimestampType()), *PRICES, T.StructField("diario", T.DoubleType())])
QUARANTINE_SCHEMA = T.StructType([
    T.StructField("_id", T.StringType()), T.StructField("pais", T.StringType()),
    T.StructField("problemas", T.ArrayType(T.StringType()))])


def stream_clean_documents(spark: SparkSession, source_dir: str,
        max_files_per_trigger: int | None = None) -> DataFrame:
    """Route each streamed cost document once to the clean table or the quarantine."""
    from paisaje.plans.documents import _issues
    from paisaje.sources.tables import COST_ROOT, PRICE_LEAF
    from functools import reduce

    s = Sources(spark, source_dir)
    raw = document_stream(spark, source_dir, "costos_turisticos", max_files_per_trigger).dropDuplicates(["_id"])
    docs = translate_column(raw, "pais", s.traducciones, output="__traducido")
    known = s.paises.select(F.col("nombre_pais").alias("__known")).distinct()
    docs = docs.join(known, F.col("__traducido") == F.col("__known"), "left")
    root = F.col(COST_ROOT)
    cats = [root.getField(c) for c in COST_CATEGORIES]
    prices = [cat.getField(PRICE_LEAF) for cat in cats]
    problems = _issues([
        ("pais_nulo", F.col("pais").isNull()),
        ("pais_espacios", F.col("pais").rlike(r"^\s|\s$")),
        ("pais_desconocido", F.col("__traducido").isNotNull() & F.col("__known").isNull()),
        ("raiz_nula", root.isNull()),
        ("categoria_nula", root.isNotNull() & reduce(lambda a, b: a | b, [c.isNull() for c in cats])),
        ("precio_nulo", reduce(lambda a, b: a | b, [c.isNotNull() & p.isNull() for c, p in zip(cats, prices)])),
        ("precio_nan", reduce(lambda a, b: a | b, [F.isnan(p) for p in prices])),
        ("precio_no_positivo", reduce(lambda a, b: a | b, [p <= 0 for p in prices])),
    ])
    clean = F.col("pais").isNotNull()
    for p in prices:
        clean = clean & p.isNotNull() & ~F.isnan(p) & (p > 0)
    routed = docs.select("_id", "pais", "__traducido", "registrado_en", *cost_prices(),
                         clean.alias("__clean"), problems.alias("problemas"))

    def route(batch: DataFrame) -> dict[str, DataFrame]:
        good = batch.where("__clean").select(
            "_id", F.col("__traducido").alias("pais"), "registrado_en", *COST_CATEGORIES,
            (F.col("hospedaje") + F.col("comida") + F.col("transporte") + F.col("entretenimiento")).alias("diario"))
        bad = batch.where(~F.col("__clean")).select("_id", "pais", "problemas")
        return {"clean": good, "quarantine": bad}

    folder = _folder(spark, "clean_documents", source_dir)
    tables = {"clean": AppendOnlyTable(spark, f"{folder}/clean", CLEAN_SCHEMA),
              "quarantine": AppendOnlyTable(spark, f"{folder}/quarantine", QUARANTINE_SCHEMA)}
    writer = routed.writeStream.outputMode("append").foreachBatch(append_batches(tables, route))
    run_to_completion(writer, f"{folder}/checkpoint")
    return tables["clean"].read()


# ------------------------------------------------------------ DuckDB checks
# The final state of each stream equals a batch rule over the whole table.


LATEST_COST_SQL = """
WITH t AS (SELECT CASE WHEN r.nombre_origen IS NOT NULL THEN r.nombre_destino ELSE c.pais END AS pais,
                  c._id, c.registrado_en,
                  CASE WHEN isnan(c.costos_diarios_estimados_en_dolares.hospedaje.precio_promedio_usd) THEN NULL ELSE c.costos_diarios_estimados_en_dolares.hospedaje.precio_promedio_usd END AS hospedaje,
                  CASE WHEN isnan(c.costos_diarios_estimados_en_dolares.comida.precio_promedio_usd) THEN NULL ELSE c.costos_diarios_estimados_en_dolares.comida.precio_promedio_usd END AS comida,
                  CASE WHEN isnan(c.costos_diarios_estimados_en_dolares.transporte.precio_promedio_usd) THEN NULL ELSE c.costos_diarios_estimados_en_dolares.transporte.precio_promedio_usd END AS transporte,
                  CASE WHEN isnan(c.costos_diarios_estimados_en_dolares.entretenimiento.precio_promedio_usd) THEN NULL ELSE c.costos_diarios_estimados_en_dolares.entretenimiento.precio_promedio_usd END AS entretenimiento
           FROM costos_turisticos c LEFT JOIN traducciones r ON c.pais = r.nombre_origen)
SELECT pais, _id, registrado_en, hospedaje, comida, transporte, entretenimiento FROM t WHERE pais IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY pais ORDER BY registrado_en DESC NULLS LAST, _id DESC) = 1"""

BIG_MAC_UPSERT_SQL = """
WITH t AS (SELECT CASE WHEN r.nombre_origen IS NOT NULL THEN r.nombre_destino ELSE b.pais END AS pais,
                  b.precio_big_mac_usd, b.fecha_publicacion, b._id
           FROM indice_big_mac b LEFT JOIN traducciones r ON b.pais = r.nombre_origen)
SELECT pais, precio_big_mac_usd, fecha_publicacion, _id FROM t
WHERE pais IS NOT NULL AND fecha_publicacion IS NOT NULL AND precio_big_mac_usd IS NOT NULL
  AND NOT isnan(precio_big_mac_usd)
QUALIFY row_number() OVER (PARTITION BY pais ORDER BY fecha_publicacion DESC, _id DESC) = 1"""

COUNTRY_DOC_COUNTS_SQL = """
WITH c AS (SELECT DISTINCT ON (_id) _id, pais, registrado_en FROM costos_turisticos),
t AS (SELECT CASE WHEN r.nombre_origen IS NOT NULL THEN r.nombre_destino ELSE c.pais END AS pais, c.registrado_en
      FROM c LEFT JOIN traducciones r ON c.pais = r.nombre_origen)
SELECT pais, count(*) AS documentos, max(registrado_en) AS ultimo FROM t GROUP BY pais"""

CONTINENT_DAILY_COUNTS_SQL = "WITH " + _FLAT + """
SELECT continente, CAST(registrado_en AT TIME ZONE 'UTC' AS DATE) AS dia, count(*) AS documentos,
       count(*) FILTER (WHERE hospedaje IS NOT NULL AND comida IS NOT NULL AND transporte IS NOT NULL
                        AND entretenimiento IS NOT NULL) AS completos
FROM flat WHERE registrado_en IS NOT NULL GROUP BY ALL"""

CLEAN_DOCUMENTS_SQL = "WITH " + _FLAT + """,
t AS (SELECT f.*, CASE WHEN r.nombre_origen IS NOT NULL THEN r.nombre_destino ELSE f.pais END AS tr
      FROM flat f LEFT JOIN traducciones r ON f.pais = r.nombre_origen)
SELECT _id, tr AS pais, registrado_en, hospedaje, comida, transporte, entretenimiento,
       hospedaje + comida + transporte + entretenimiento AS diario
FROM t WHERE pais IS NOT NULL AND hospedaje > 0 AND comida > 0 AND transporte > 0 AND entretenimiento > 0"""
