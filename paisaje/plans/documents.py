"""Jobs over the exported document collections (cost and Big Mac documents).

Document exports replay some rows (same ``_id``, same content), so jobs that
count documents first keep one row per ``_id``.  Because replays are exact
copies, that is a ``distinct`` over ``_id`` and just the columns the job
needs: a hash aggregate with partial de-duplication before the shuffle (a
``dropDuplicates(["_id"])`` would plan a sort-based ``first()`` aggregate).
Aggregations then run with map-side partial aggregation, which keeps the hot
country (a large share of all documents) from overloading one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paisaje.functions.calendar import utc_month_start, utc_wall_clock
from paisaje.functions.documents import flatten_cost_documents as flatten
from paisaje.functions.names import translate_column
from paisaje.functions.numeric import nan_to_null, sum_strict
from paisaje.operators.stats import exact_mean, grouped_exact_quantiles
from paisaje.session import job_folder
from paisaje.sources.tables import COST_CATEGORIES, COST_ROOT, PRICE_LEAF, Sources

FLAT_COLUMNS = ["_id", "pais", "capital", "continente", "region", "poblacion",
                *COST_CATEGORIES, "registrado_en"]


def distinct_cost_documents(costos: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Flattened cost documents, one row per ``_id`` (replays removed).

    ``columns`` limits the flattened columns kept beside ``_id``; only those
    take part in the de-duplicating shuffle.
    """
    keep = [c for c in (columns or FLAT_COLUMNS) if c != "_id"]
    return flatten(costos).select("_id", *keep).distinct()


def daily_cost(prefix: str = "") -> Column:
    """Sum of the four category prices; null when any is null."""
    return sum_strict(*[F.col(prefix + c) for c in COST_CATEGORIES])


def category_rows(docs: DataFrame, keep: list[str]) -> DataFrame:
    """One row per (document, category) with a non-null price."""
    pairs = F.explode(F.array(*[
        F.struct(F.lit(c).alias("categoria"), F.col(c).alias("precio")) for c in COST_CATEGORIES
    ])).alias("__p")
    return docs.select(*keep, pairs).select(*keep, "__p.categoria", "__p.precio").where(
        F.col("precio").isNotNull())


# --------------------------------------------------------------------- jobs

def flatten_cost_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cost documents read with their nested schema, flattened to one row per ``_id``."""
    return distinct_cost_documents(Sources(spark, source_dir).costos_turisticos)


def translate_document_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct document with its country name and its one-pass translation."""
    s = Sources(spark, source_dir)
    docs = s.costos_turisticos.select(F.lit("costos").alias("coleccion"), "_id", "pais").unionByName(
        s.indice_big_mac.select(F.lit("big_mac").alias("coleccion"), "_id", "pais")
    ).distinct().withColumnRenamed("pais", "pais_original")
    return translate_column(docs, "pais_original", s.traducciones, output="pais_traducido")


def continent_category_medians(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact median price of each cost category per stored continent.

    Medians come from per-(continent, category, price) counts, so each
    continent's millions of prices are counted across all reducers.
    """
    docs = distinct_cost_documents(Sources(spark, source_dir).costos_turisticos, ["continente", *COST_CATEGORIES])
    docs = docs.where(F.col("continente").isNotNull())
    medians = grouped_exact_quantiles(category_rows(docs, ["continente"]), ["continente", "categoria"],
                                      "precio", [0.5])
    wide = medians.groupBy("continente").pivot("categoria", list(COST_CATEGORIES)).agg(
        F.first(F.col("q")[0]))
    counts = docs.groupBy("continente").agg(F.count(F.lit(1)).alias("documentos"))
    return counts.join(wide, "continente", "left").select(
        "continente", "documentos", *[F.col(c).alias(f"mediana_{c}") for c in COST_CATEGORIES])


def country_cost_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per translated country: documents, observation span, mean prices, median daily cost."""
    s = Sources(spark, source_dir)
    docs = translate_column(
        distinct_cost_documents(s.costos_turisticos, ["pais", "registrado_en", *COST_CATEGORIES]),
        "pais", s.traducciones)
    docs = docs.where(F.col("pais").isNotNull())
    summary = docs.groupBy("pais").agg(
        F.count(F.lit(1)).alias("documentos"),
        F.min("registrado_en").alias("primera"), F.max("registrado_en").alias("ultima"),
        *[exact_mean(F.col(c)).alias(f"media_{c}") for c in COST_CATEGORIES])
    # The de-duplicated documents feed both aggregations; Spark reuses their shuffle.
    medians = grouped_exact_quantiles(docs.withColumn("diario", daily_cost()), ["pais"], "diario", [0.5])
    return summary.join(medians, "pais", "left").select(
        "pais", "documentos", "primera", "ultima", *[f"media_{c}" for c in COST_CATEGORIES],
        F.col("q")[0].alias("mediana_diaria"))


def big_mac_edition_change(spark: SparkSession, source_dir: str) -> DataFrame:
    """Median Big Mac price per country and half-year edition, and its change."""
    s = Sources(spark, source_dir)
    bm = s.indice_big_mac.select(
        "_id", "pais", nan_to_null(F.col("precio_big_mac_usd")).alias("precio"), "fecha_publicacion").distinct()
    bm = translate_column(bm, "pais", s.traducciones).where(
        F.col("pais").isNotNull() & F.col("fecha_publicacion").isNotNull() & F.col("precio").isNotNull())
    wall = utc_wall_clock(F.col("fecha_publicacion"))
    bm = bm.select("pais", "precio", F.year(wall).alias("anio"),
                   F.when(F.month(wall) <= 6, 1).otherwise(2).alias("semestre"))
    keys = ["pais", "anio", "semestre"]
    editions = bm.groupBy(*keys).agg(F.count(F.lit(1)).alias("documentos")).join(
        grouped_exact_quantiles(bm, keys, "precio", [0.5]), keys).withColumn(
        "precio_mediano", F.col("q")[0])
    # A country has a handful of editions, so this window's partitions stay small.
    previous = F.lag("precio_mediano").over(Window.partitionBy("pais").orderBy("anio", "semestre"))
    return editions.select(
        "pais", F.col("anio").cast("int"), F.col("semestre").cast("int"), "documentos", "precio_mediano",
        (F.try_divide("precio_mediano", previous) - 1).alias("cambio_relativo"))


def monthly_cost_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Median and mean daily cost per continent and UTC observation month."""
    docs = distinct_cost_documents(Sources(spark, source_dir).costos_turisticos,
                                   ["continente", "registrado_en", *COST_CATEGORIES])
    rows = docs.where(F.col("registrado_en").isNotNull()).withColumn("diario", daily_cost()).where(
        F.col("diario").isNotNull())
    rows = rows.withColumn("mes", utc_month_start(F.col("registrado_en")))
    keys = ["continente", "mes"]
    stats = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("documentos"),
                                    exact_mean(F.col("diario")).alias("media_diaria"))
    medians = grouped_exact_quantiles(rows, keys, "diario", [0.5])
    return stats.join(medians, [stats[k].eqNullSafe(medians[k]) for k in keys]).select(
        stats["continente"], stats["mes"], "documentos", F.col("q")[0].alias("mediana_diaria"), "media_diaria")


def document_country_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per relational country: cost and Big Mac documents naming it, and its span.

    Documents are counted per stored spelling first (one row per spelling
    after the document-scale aggregation); only those rows are translated
    and summed per translated name.
    """
    s = Sources(spark, source_dir)
    cost_spellings = s.costos_turisticos.select("_id", "pais", "registrado_en").distinct().where(
        F.col("pais").isNotNull()).groupBy("pais").agg(
        F.count(F.lit(1)).alias("__n"), F.min("registrado_en").alias("__lo"), F.max("registrado_en").alias("__hi"))
    cost_counts = translate_column(cost_spellings, "pais", s.traducciones).groupBy(
        F.col("pais").alias("nombre_pais")).agg(
        F.sum("__n").alias("documentos_costos"),
        F.min("__lo").alias("primera_observacion"),
        F.max("__hi").alias("ultima_observacion"))
    bm_spellings = s.indice_big_mac.select("_id", "pais").distinct().where(F.col("pais").isNotNull()).groupBy(
        "pais").agg(F.count(F.lit(1)).alias("__n"))
    bm_counts = translate_column(bm_spellings, "pais", s.traducciones).groupBy(
        F.col("pais").alias("nombre_pais")).agg(F.sum("__n").alias("documentos_big_mac"))
    return s.paises.select("id_pais", "nombre_pais").join(cost_counts, "nombre_pais", "left").join(
        bm_counts, "nombre_pais", "left").select(
        "id_pais", "nombre_pais",
        F.coalesce("documentos_costos", F.lit(0)).cast("bigint").alias("documentos_costos"),
        F.coalesce("documentos_big_mac", F.lit(0)).cast("bigint").alias("documentos_big_mac"),
        "primera_observacion", "ultima_observacion")


def document_price_anomalies(spark: SparkSession, source_dir: str, threshold: float = 3.5) -> DataFrame:
    """Prices far from their (continent, category) median by robust z-score."""
    docs = distinct_cost_documents(Sources(spark, source_dir).costos_turisticos,
                                   ["continente", *COST_CATEGORIES]).where(F.col("continente").isNotNull())
    prices = category_rows(docs, ["_id", "continente"])
    keys = ["continente", "categoria"]
    med = grouped_exact_quantiles(prices, keys, "precio", [0.5]).select(*keys, F.col("q")[0].alias("med"))
    dev = prices.join(med, keys).withColumn("__dev", F.abs(F.col("precio") - F.col("med")))
    mad = grouped_exact_quantiles(dev, keys, "__dev", [0.5], unbounded_values=True).select(*keys, F.col("q")[0].alias("mad"))
    scored = dev.join(mad, keys).where(F.col("mad") > 0).withColumn(
        "z", (F.col("precio") - F.col("med")) / (F.lit(1.4826) * F.col("mad")))
    return scored.where(F.abs(F.col("z")) > threshold).select("_id", "continente", "categoria", "precio", "z")


def dedupe_cost_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per group of documents equal in everything but ``_id`` and ``registrado_en``.

    Grouping keys treat null = null and NaN = NaN.  The representative is
    the earliest observation (nulls last, ties by smallest ``_id``).
    """
    c = Sources(spark, source_dir).costos_turisticos
    content = ["pais", "capital", "continente", "region", "poblacion", COST_ROOT]
    # Replays share _id and content, so one row per (content, _id) carries the
    # replay count; counting those rows per content group gives the distinct
    # copies without the row-expanding plan of count(DISTINCT).
    per_document = c.groupBy(*content, "_id", "registrado_en").agg(F.count(F.lit(1)).alias("__rows"))
    order = F.struct(F.col("registrado_en").isNull(), F.col("registrado_en"), F.col("_id"))
    picked = per_document.groupBy(*content).agg(
        F.min_by(F.struct("_id", "pais", "registrado_en"), order).alias("__first"),
        F.count(F.lit(1)).alias("copias"),
        F.sum("__rows").alias("filas"))
    return picked.select(F.col("__first._id").alias("_id"), F.col("__first.pais").alias("pais"),
                         F.col("__first.registrado_en").alias("registrado_en"), "copias", "filas")


#: Rows per arrival chunk; the running maximum is computed inside chunks and
#: carried across them, so no window ever holds more than this many rows.
ARRIVAL_CHUNK_ROWS = 1 << 20


def late_document_report(spark: SparkSession, source_dir: str, tolerance_days: int = 7,
                         chunk_rows: int = ARRIVAL_CHUNK_ROWS) -> DataFrame:
    """Cost documents observed more than ``tolerance_days`` before the running maximum.

    Arrival order is (file name, row index in file).  Rows are cut into
    fixed-size chunks; each chunk's maximum and row count go to a small
    table whose prefix max/sum gives every chunk its carried-in front and
    position offset; inside a chunk a window over at most ``chunk_rows``
    rows finishes the running maximum.
    """
    c = Sources(spark, source_dir).costos_turisticos.select(
        "_id", "registrado_en", F.col("_metadata.file_name").alias("__file"),
        F.col("_metadata.row_index").alias("__row"))
    c = c.withColumn("__chunk", F.floor(F.col("__row") / chunk_rows))
    chunks = c.groupBy("__file", "__chunk").agg(
        F.max("registrado_en").alias("__cmax"), F.count(F.lit(1)).alias("__n"),
        F.min("__row").alias("__first_row"))
    before = Window.orderBy("__file", "__chunk").rowsBetween(Window.unboundedPreceding, -1)
    carried = chunks.select(
        "__file", "__chunk", "__first_row",
        F.max("__cmax").over(before).alias("__carried_front"),
        F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__offset"))
    inside = Window.partitionBy("__file", "__chunk").orderBy("__row").rowsBetween(Window.unboundedPreceding, -1)
    rows = c.join(F.broadcast(carried), ["__file", "__chunk"]).select(
        "_id", "registrado_en",
        (F.col("__offset") + F.col("__row") - F.col("__first_row")).alias("posicion"),
        F.greatest(F.col("__carried_front"), F.max("registrado_en").over(inside)).alias("frente"))
    late = rows.where(F.col("registrado_en").isNotNull() & F.col("frente").isNotNull()
                      & (F.col("registrado_en") < F.col("frente") - F.expr(f"INTERVAL {tolerance_days} DAYS")))
    hours = (F.unix_micros(F.col("frente")) - F.unix_micros(F.col("registrado_en"))).cast("double") / 3.6e9
    return late.select(F.col("posicion").cast("bigint"), "_id", "registrado_en", "frente",
                       hours.alias("retraso_horas"))


def _issues(flags: list[tuple[str, Column]]) -> Column:
    return F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in flags]), lambda x: x.isNotNull())


def document_quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with structural or value problems, with the problem codes."""
    s = Sources(spark, source_dir)
    known = s.paises.select(F.col("nombre_pais").alias("__known")).distinct()
    padded = F.col("pais").rlike(r"^\s|\s$")

    costs = translate_column(s.costos_turisticos.select("_id", "pais", COST_ROOT).distinct(), "pais", s.traducciones,
                             output="__traducido")
    costs = costs.join(known, F.col("__traducido") == F.col("__known"), "left")
    root = F.col(COST_ROOT)
    cats = [root.getField(c) for c in COST_CATEGORIES]
    prices = [cat.getField(PRICE_LEAF) for cat in cats]
    cost_flags = _issues([
        ("pais_nulo", F.col("pais").isNull()),
        ("pais_espacios", padded),
        ("pais_desconocido", F.col("__traducido").isNotNull() & F.col("__known").isNull()),
        ("raiz_nula", root.isNull()),
        ("categoria_nula", root.isNotNull() & reduce(lambda a, b: a | b, [c.isNull() for c in cats])),
        ("precio_nulo", reduce(lambda a, b: a | b, [c.isNotNull() & p.isNull() for c, p in zip(cats, prices)])),
        ("precio_nan", reduce(lambda a, b: a | b, [F.isnan(p) for p in prices])),
        ("precio_no_positivo", reduce(lambda a, b: a | b, [p <= 0 for p in prices])),
    ])
    cost_rows = costs.select(F.lit("costos").alias("coleccion"), "_id", cost_flags.alias("problemas"))

    bm = translate_column(s.indice_big_mac.select("_id", "pais", "precio_big_mac_usd").distinct(), "pais", s.traducciones,
                          output="__traducido")
    bm = bm.join(known, F.col("__traducido") == F.col("__known"), "left")
    price = F.col("precio_big_mac_usd")
    bm_flags = _issues([
        ("pais_nulo", F.col("pais").isNull()),
        ("pais_espacios", padded),
        ("pais_desconocido", F.col("__traducido").isNotNull() & F.col("__known").isNull()),
        ("precio_nulo", price.isNull()),
        ("precio_nan", F.isnan(price)),
        ("precio_no_positivo", price <= 0),
    ])
    bm_rows = bm.select(F.lit("big_mac").alias("coleccion"), "_id", bm_flags.alias("problemas"))
    both = cost_rows.unionByName(bm_rows)
    return both.where(F.size("problemas") > 0)


EXPORT_SCHEMA = T.StructType([
    *[f for f in T.StructType([
        T.StructField("_id", T.StringType()), T.StructField("pais", T.StringType()),
        T.StructField("capital", T.StringType()), T.StructField("region", T.StringType()),
        T.StructField("poblacion", T.LongType()),
        *[T.StructField(c, T.DoubleType()) for c in COST_CATEGORIES],
        T.StructField("registrado_en", T.TimestampType()),
        T.StructField("continente_escrito", T.StringType()),
        T.StructField("continente", T.StringType()), T.StructField("mes", T.DateType()),
    ])],
])


def export_cost_documents(docs: DataFrame, path: str) -> None:
    """Write flattened documents partitioned by (continente, mes), replacing only touched partitions.

    Rows are range-partitioned on (continente, mes, _id): each task writes a
    contiguous slice, so a busy month is split across tasks by ``_id`` rather
    than landing in one task, and each task opens few partition folders.
    """
    # Folder names cannot tell an empty continent from a null one, so the rows keep the value too.
    out = docs.withColumn("mes", utc_month_start(F.col("registrado_en"))).withColumn(
        "continente_escrito", F.col("continente"))
    n = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (out.repartitionByRange(n, "continente", "mes", "_id")
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy("continente", "mes").parquet(path))


def export_documents_partitioned(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Export flattened cost documents as a continent/month partitioned dataset; returns the written partitions read back."""
    path = output_dir or f"{job_folder(spark, 'export', source_dir)}/costos_planos"
    docs = distinct_cost_documents(Sources(spark, source_dir).costos_turisticos)
    export_cost_documents(docs, path)
    touched = docs.select(F.nullif("continente", F.lit("")).alias("__continente"),
                          utc_month_start(F.col("registrado_en")).alias("__mes")).distinct()
    back = spark.read.schema(EXPORT_SCHEMA).parquet(path)
    written = back.join(touched, F.col("continente").eqNullSafe(F.col("__continente"))
                        & F.col("mes").eqNullSafe(F.col("__mes")), "left_semi")
    return written.withColumn("continente", F.col("continente_escrito")).select(*FLAT_COLUMNS, "mes")


def sample_cost_documents(spark: SparkSession, source_dir: str, fraction: float = 0.01,
                          seed: int = 17) -> DataFrame:
    """Per-continent one-percent sample: each document kept independently by a seeded hash of its ``_id``.

    The same seed keeps the same documents whatever the partitioning, and
    every stratum is sampled at the same rate, so strata need no listing.
    """
    docs = distinct_cost_documents(Sources(spark, source_dir).costos_turisticos)
    buckets = 1_000_000
    draw = F.pmod(F.xxhash64(F.col("_id"), F.lit(seed)), F.lit(buckets))
    return docs.where(draw < F.lit(int(round(fraction * buckets)))).select(*FLAT_COLUMNS)


# ------------------------------------------------------------ DuckDB checks

_PRICE = ("CASE WHEN isnan(costos_diarios_estimados_en_dolares.{c}.precio_promedio_usd) THEN NULL "
          "ELSE costos_diarios_estimados_en_dolares.{c}.precio_promedio_usd END AS {c}")

#: Flattened cost documents, one row per _id, as DuckDB SQL.
FLAT_DOCS_CTE = ("flat AS (SELECT DISTINCT ON (_id) _id, pais, capital, continente, region, poblacion, "
                 + ", ".join(_PRICE.format(c=c) for c in COST_CATEGORIES)
                 + ", registrado_en FROM costos_turisticos)")

FLATTENED_DOCUMENTS_SQL = "WITH " + FLAT_DOCS_CTE + " SELECT * FROM flat"

TRANSLATED_NAMES_SQL = """
WITH d AS (SELECT DISTINCT 'costos' AS coleccion, _id, pais FROM costos_turisticos
           UNION ALL SELECT DISTINCT 'big_mac', _id, pais FROM indice_big_mac)
SELECT DISTINCT d.coleccion, d._id, d.pais AS pais_original,
       CASE WHEN t.nombre_origen IS NOT NULL THEN t.nombre_destino ELSE d.pais END AS pais_traducido
FROM d LEFT JOIN traducciones t ON d.pais = t.nombre_origen"""

CONTINENT_CATEGORY_MEDIANS_SQL = "WITH " + FLAT_DOCS_CTE + """
SELECT continente, count(*) AS documentos, median(hospedaje) AS mediana_hospedaje,
       median(comida) AS mediana_comida, median(transporte) AS mediana_transporte,
       median(entretenimiento) AS mediana_entretenimiento
FROM flat WHERE continente IS NOT NULL GROUP BY continente"""

COUNTRY_COST_SUMMARY_SQL = "WITH " + FLAT_DOCS_CTE + """,
tr AS (SELECT f.*, CASE WHEN t.nombre_origen IS NOT NULL THEN t.nombre_destino ELSE f.pais END AS nombre
       FROM flat f LEFT JOIN traducciones t ON f.pais = t.nombre_origen)
SELECT nombre AS pais, count(*) AS documentos, min(registrado_en) AS primera, max(registrado_en) AS ultima,
       CAST(avg(CAST(hospedaje AS DECIMAL(38,10))) AS DOUBLE) AS media_hospedaje,
       CAST(avg(CAST(comida AS DECIMAL(38,10))) AS DOUBLE) AS media_comida,
       CAST(avg(CAST(transporte AS DECIMAL(38,10))) AS DOUBLE) AS media_transporte,
       CAST(avg(CAST(entretenimiento AS DECIMAL(38,10))) AS DOUBLE) AS media_entretenimiento,
       median(hospedaje + comida + transporte + entretenimiento) AS mediana_diaria
FROM tr WHERE nombre IS NOT NULL GROUP BY nombre"""

BIG_MAC_EDITIONS_SQL = """
WITH b AS (SELECT DISTINCT ON (_id) _id, pais, fecha_publicacion,
                  CASE WHEN isnan(precio_big_mac_usd) THEN NULL ELSE precio_big_mac_usd END AS precio
           FROM indice_big_mac),
tr AS (SELECT CASE WHEN t.nombre_origen IS NOT NULL THEN t.nombre_destino ELSE b.pais END AS pais,
              b.precio, b.fecha_publicacion
       FROM b LEFT JOIN traducciones t ON b.pais = t.nombre_origen),
e AS (SELECT pais, CAST(year(fecha_publicacion AT TIME ZONE 'UTC') AS INTEGER) AS anio,
             CAST(CASE WHEN month(fecha_publicacion AT TIME ZONE 'UTC') <= 6 THEN 1 ELSE 2 END AS INTEGER) AS semestre,
             count(*) AS documentos, median(precio) AS precio_mediano
      FROM tr WHERE pais IS NOT NULL AND fecha_publicacion IS NOT NULL AND precio IS NOT NULL
      GROUP BY ALL)
SELECT *, precio_mediano / lag(precio_mediano) OVER (PARTITION BY pais ORDER BY anio, semestre) - 1
          AS cambio_relativo
FROM e"""

MONTHLY_COST_TREND_SQL = "WITH " + FLAT_DOCS_CTE + """
SELECT continente, CAST(date_trunc('month', registrado_en AT TIME ZONE 'UTC') AS DATE) AS mes,
       count(*) AS documentos,
       median(hospedaje + comida + transporte + entretenimiento) AS mediana_diaria,
       CAST(avg(CAST(hospedaje + comida + transporte + entretenimiento AS DECIMAL(38,10))) AS DOUBLE) AS media_diaria
FROM flat
WHERE registrado_en IS NOT NULL AND hospedaje IS NOT NULL AND comida IS NOT NULL
  AND transporte IS NOT NULL AND entretenimiento IS NOT NULL
GROUP BY ALL"""

COVERAGE_SQL = """
WITH c AS (SELECT DISTINCT ON (_id) _id, pais, registrado_en FROM costos_turisticos),
ct AS (SELECT CASE WHEN t.nombre_origen IS NOT NULL THEN t.nombre_destino ELSE c.pais END AS nombre,
              c.registrado_en FROM c LEFT JOIN traducciones t ON c.pais = t.nombre_origen),
cc AS (SELECT nombre, count(*) AS n, min(registrado_en) AS lo, max(registrado_en) AS hi FROM ct GROUP BY nombre),
b AS (SELECT DISTINCT ON (_id) _id, pais FROM indice_big_mac),
bt AS (SELECT CASE WHEN t.nombre_origen IS NOT NULL THEN t.nombre_destino ELSE b.pais END AS nombre
       FROM b LEFT JOIN traducciones t ON b.pais = t.nombre_origen),
bc AS (SELECT nombre, count(*) AS n FROM bt GROUP BY nombre)
SELECT p.id_pais, p.nombre_pais, COALESCE(cc.n, 0) AS documentos_costos, COALESCE(bc.n, 0) AS documentos_big_mac,
       cc.lo AS primera_observacion, cc.hi AS ultima_observacion
FROM paises p LEFT JOIN cc ON cc.nombre = p.nombre_pais LEFT JOIN bc ON bc.nombre = p.nombre_pais"""

PRICE_ANOMALIES_SQL = "WITH " + FLAT_DOCS_CTE + """,
p AS (SELECT _id, continente, 'hospedaje' AS categoria, hospedaje AS precio FROM flat
      UNION ALL SELECT _id, continente, 'comida', comida FROM flat
      UNION ALL SELECT _id, continente, 'transporte', transporte FROM flat
      UNION ALL SELECT _id, continente, 'entretenimiento', entretenimiento FROM flat),
q AS (SELECT * FROM p WHERE continente IS NOT NULL AND precio IS NOT NULL),
m AS (SELECT continente, categoria, median(precio) AS med FROM q GROUP BY ALL),
d AS (SELECT q.*, m.med, abs(q.precio - m.med) AS dev FROM q JOIN m USING (continente, categoria)),
a AS (SELECT continente, categoria, median(dev) AS mad FROM d GROUP BY ALL),
z AS (SELECT d._id, d.continente, d.categoria, d.precio, (d.precio - d.med) / (1.4826 * a.mad) AS z
      FROM d JOIN a USING (continente, categoria) WHERE a.mad > 0)
SELECT * FROM z WHERE abs(z) > 3.5"""

DEDUPED_DOCUMENTS_SQL = """
WITH g AS (
  SELECT pais, capital, continente, region, poblacion, costos_diarios_estimados_en_dolares AS k,
         arg_min(_id, (registrado_en IS NULL, registrado_en, _id)) AS _id,
         arg_min(registrado_en, (registrado_en IS NULL, registrado_en, _id)) AS registrado_en,
         count(DISTINCT _id) AS copias, count(*) AS filas
  FROM costos_turisticos GROUP BY ALL)
SELECT _id, pais, registrado_en, copias, filas FROM g"""

QUALITY_SQL = """
WITH known AS (SELECT DISTINCT nombre_pais FROM paises),
c AS (SELECT DISTINCT ON (_id) * FROM costos_turisticos),
ct AS (SELECT c.*, CASE WHEN t.nombre_origen IS NOT NULL THEN t.nombre_destino ELSE c.pais END AS tr
       FROM c LEFT JOIN traducciones t ON c.pais = t.nombre_origen),
cf AS (
  SELECT 'costos' AS coleccion, _id, list_filter([
    CASE WHEN pais IS NULL THEN 'pais_nulo' END,
    CASE WHEN regexp_matches(pais, '^\\s|\\s$') THEN 'pais_espacios' END,
    CASE WHEN tr IS NOT NULL AND tr NOT IN (SELECT nombre_pais FROM known) THEN 'pais_desconocido' END,
    CASE WHEN costos_diarios_estimados_en_dolares IS NULL THEN 'raiz_nula' END,
    CASE WHEN costos_diarios_estimados_en_dolares IS NOT NULL AND (
           costos_diarios_estimados_en_dolares.hospedaje IS NULL OR costos_diarios_estimados_en_dolares.comida IS NULL
        OR costos_diarios_estimados_en_dolares.transporte IS NULL
        OR costos_diarios_estimados_en_dolares.entretenimiento IS NULL) THEN 'categoria_nula' END,
    CASE WHEN (costos_diarios_estimados_en_dolares.hospedaje IS NOT NULL AND costos_diarios_estimados_en_dolares.hospedaje.precio_promedio_usd IS NULL)
           OR (costos_diarios_estimados_en_dolares.comida IS NOT NULL AND costos_diarios_estimados_en_dolares.comida.precio_promedio_usd IS NULL)
           OR (costos_diarios_estimados_en_dolares.transporte IS NOT NULL AND costos_diarios_estimados_en_dolares.transporte.precio_promedio_usd IS NULL)
           OR (costos_diarios_estimados_en_dolares.entretenimiento IS NOT NULL AND costos_diarios_estimados_en_dolares.entretenimiento.precio_promedio_usd IS NULL)
         THEN 'precio_nulo' END,
    CASE WHEN COALESCE(isnan(costos_diarios_estimados_en_dolares.hospedaje.precio_promedio_usd), false)
           OR COALESCE(isnan(costos_diarios_estimados_en_dolares.comida.precio_promedio_usd), false)
           OR COALESCE(isnan(costos_diarios_estimados_en_dolares.transporte.precio_promedio_usd), false)
           OR COALESCE(isnan(costos_diarios_estimados_en_dolares.entretenimiento.precio_promedio_usd), false)
         THEN 'precio_nan' END,
    CASE WHEN COALESCE(NOT isnan(costos_diarios_estimados_en_dolares.hospedaje.precio_promedio_usd) AND costos_diarios_estimados_en_dolares.hospedaje.precio_promedio_usd <= 0, false)
           OR COALESCE(NOT isnan(costos_diarios_estimados_en_dolares.comida.precio_promedio_usd) AND costos_diarios_estimados_en_dolares.comida.precio_promedio_usd <= 0, false)
           OR COALESCE(NOT isnan(costos_diarios_estimados_en_dolares.transporte.precio_promedio_usd) AND costos_diarios_estimados_en_dolares.transporte.precio_promedio_usd <= 0, false)
           OR COALESCE(NOT isnan(costos_diarios_estimados_en_dolares.entretenimiento.precio_promedio_usd) AND costos_diarios_estimados_en_dolares.entretenimiento.precio_promedio_usd <= 0, false)
         THEN 'precio_no_positivo' END], lambda x: x IS NOT NULL) AS problemas
  FROM ct),
b AS (SELECT DISTINCT ON (_id) * FROM indice_big_mac),
bt AS (SELECT b.*, CASE WHEN t.nombre_origen IS NOT NULL THEN t.nombre_destino ELSE b.pais END AS tr
       FROM b LEFT JOIN traducciones t ON b.pais = t.nombre_origen),
bf AS (
  SELECT 'big_mac' AS coleccion, _id, list_filter([
    CASE WHEN pais IS NULL THEN 'pais_nulo' END,
    CASE WHEN regexp_matches(pais, '^\\s|\\s$') THEN 'pais_espacios' END,
    CASE WHEN tr IS NOT NULL AND tr NOT IN (SELECT nombre_pais FROM known) THEN 'pais_desconocido' END,
    CASE WHEN precio_big_mac_usd IS NULL THEN 'precio_nulo' END,
    CASE WHEN isnan(precio_big_mac_usd) THEN 'precio_nan' END,
    CASE WHEN NOT isnan(precio_big_mac_usd) AND precio_big_mac_usd <= 0 THEN 'precio_no_positivo' END],
    lambda x: x IS NOT NULL) AS problemas
  FROM bt)
SELECT * FROM (SELECT * FROM cf UNION ALL SELECT * FROM bf) WHERE len(problemas) > 0"""

EXPORTED_DOCUMENTS_SQL = "WITH " + FLAT_DOCS_CTE + """
SELECT *, CAST(date_trunc('month', registrado_en AT TIME ZONE 'UTC') AS DATE) AS mes FROM flat"""
