"""Prices over time: each Big Mac edition against the tourist costs of its day, and yearly inflation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paisaje.functions.calendar import utc_wall_clock
from paisaje.functions.documents import flatten_cost_documents
from paisaje.functions.names import translate_column
from paisaje.functions.numeric import money, nan_to_null, sum_strict
from paisaje.operators.asof import latest_before
from paisaje.operators.stats import grouped_exact_quantiles
from paisaje.plans.documents import category_rows, distinct_cost_documents
from paisaje.sources.tables import COST_CATEGORIES, Sources


def edition_prices(big_mac: DataFrame, dictionary: DataFrame) -> DataFrame:
    """(pais, anio, semestre, fecha_publicacion, precio_big_mac): the last price of each half-year edition."""
    priced = big_mac.select("_id", "pais", money(nan_to_null(F.col("precio_big_mac_usd"))).alias("precio_big_mac"),
                            "fecha_publicacion")
    wall = utc_wall_clock(F.col("fecha_publicacion"))
    return translate_column(priced, "pais", dictionary).dropna(
        subset=["pais", "precio_big_mac", "fecha_publicacion"]).groupBy(
        "pais", F.year(wall).alias("anio"), F.when(F.month(wall) <= 6, 1).otherwise(2).alias("semestre")).agg(
        F.max(F.struct("fecha_publicacion", "_id", "precio_big_mac")).alias("d")).select(
        "pais", "anio", "semestre", "d.fecha_publicacion", "d.precio_big_mac")


def discrepancies(costos: DataFrame, big_mac: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Each country's Big Mac price per edition beside the daily cost known on that day.

    ``destacado`` marks countries above the edition's median cost with a price
    below its median price.  Costs observed later do not count, so an edition
    never changes once its day has passed.
    """
    costs = flatten_cost_documents(costos).withColumn(
        "costo_diario", sum_strict(*[money(F.col(c)) for c in COST_CATEGORIES])).where(F.col("costo_diario").isNotNull())
    rows = latest_before(edition_prices(big_mac, dictionary), translate_column(costs, "pais", dictionary), "pais",
                         "fecha_publicacion", "registrado_en", ["_id"], ["registrado_en", "costo_diario"])
    edition = ["anio", "semestre"]
    medians = grouped_exact_quantiles(rows, edition, "costo_diario", [0.5], "cost").join(
        grouped_exact_quantiles(rows, edition, "precio_big_mac", [0.5], "price"), edition)
    return rows.join(medians, edition).select(
        "pais", "anio", "semestre", "fecha_publicacion", "registrado_en", "precio_big_mac",
        F.col("costo_diario").cast("decimal(13,2)").alias("costo_diario"), F.col("cost")[0].alias("mediana_costo"),
        F.col("price")[0].alias("mediana_big_mac"),
        ((F.col("costo_diario") > F.col("cost")[0]) & (F.col("precio_big_mac") < F.col("price")[0])).alias("destacado"))


def discrepancy_by_edition(spark: SparkSession, source_dir: str) -> DataFrame:
    """Countries that were expensive for tourists but had a cheap Big Mac, edition by edition."""
    s = Sources(spark, source_dir)
    return discrepancies(s.costos_turisticos, s.indice_big_mac, s.traducciones)


def inflation(costos: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Yearly inflation of each cost category from matched countries, chained to an index.

    A country counts in a year when it has prices in that year and the one
    before; its median price is then compared with its own.  The geometric
    mean gives every country the same weight.  Years without such countries
    leave the index as it is.
    """
    docs = translate_column(distinct_cost_documents(costos, ["pais", "registrado_en", *COST_CATEGORIES]), "pais", dictionary)
    dated = docs.dropna(subset=["pais", "registrado_en"]).withColumn("anio", F.year(utc_wall_clock(F.col("registrado_en"))))
    prices = category_rows(dated, ["pais", "anio"]).where(F.col("precio") > 0)
    levels = grouped_exact_quantiles(prices, ["pais", "categoria", "anio"], "precio", [0.5]).select(
        "pais", "categoria", "anio", F.ln(F.col("q")[0]).alias("nivel")).checkpoint()
    before = levels.select("pais", "categoria", (F.col("anio") + 1).alias("anio"), F.col("nivel").alias("anterior"))
    changes = levels.join(before, ["pais", "categoria", "anio"]).groupBy("categoria", "anio").agg(
        F.count("pais").alias("paises"), F.avg(F.col("nivel") - F.col("anterior")).alias("cambio"))
    years = levels.groupBy("categoria").agg(F.explode(F.sequence(F.min("anio"), F.max("anio"))).alias("anio"))
    so_far = Window.partitionBy("categoria").orderBy("anio")  # one row per year
    return years.join(changes, ["categoria", "anio"], "left").select(
        "categoria", "anio", F.coalesce("paises", F.lit(0)).cast("bigint").alias("paises"),
        F.expm1("cambio").alias("variacion"),
        (100 * F.exp(F.sum(F.coalesce("cambio", F.lit(0.0))).over(so_far))).alias("indice"))


def tourist_price_inflation(spark: SparkSession, source_dir: str) -> DataFrame:
    """How tourist costs rose from year to year, each country compared only with itself."""
    s = Sources(spark, source_dir)
    return inflation(s.costos_turisticos, s.traducciones)


_TRANSLATED_COSTS = """
c AS (SELECT DISTINCT ON (_id) _id, pais, registrado_en, costos_diarios_estimados_en_dolares AS p FROM costos_turisticos),
costs AS (
  SELECT _id, coalesce(t.nombre_destino, pais) AS pais, registrado_en,
         CASE WHEN isnan(p.hospedaje.precio_promedio_usd) THEN NULL ELSE p.hospedaje.precio_promedio_usd END AS hospedaje,
         CASE WHEN isnan(p.comida.precio_promedio_usd) THEN NULL ELSE p.comida.precio_promedio_usd END AS comida,
         CASE WHEN isnan(p.transporte.precio_promedio_usd) THEN NULL ELSE p.transporte.precio_promedio_usd END AS transporte,
         CASE WHEN isnan(p.entretenimiento.precio_promedio_usd) THEN NULL
              ELSE p.entretenimiento.precio_promedio_usd END AS entretenimiento
  FROM c LEFT JOIN traducciones t ON c.pais = t.nombre_origen)"""

DISCREPANCIES_SQL = "WITH " + _TRANSLATED_COSTS + """,
daily AS (
  SELECT _id, pais, registrado_en,
         round(hospedaje, 2)::DECIMAL(10,2) + round(comida, 2)::DECIMAL(10,2) + round(transporte, 2)::DECIMAL(10,2)
           + round(entretenimiento, 2)::DECIMAL(10,2) AS costo_diario
  FROM costs WHERE pais IS NOT NULL AND registrado_en IS NOT NULL),
prices AS (
  SELECT b._id, coalesce(t.nombre_destino, b.pais) AS pais, year(fecha_publicacion AT TIME ZONE 'UTC')::INT AS anio,
         CASE WHEN month(fecha_publicacion AT TIME ZONE 'UTC') <= 6 THEN 1 ELSE 2 END AS semestre, fecha_publicacion,
         round(precio_big_mac_usd, 2)::DECIMAL(10,2) AS precio_big_mac
  FROM indice_big_mac b LEFT JOIN traducciones t ON b.pais = t.nombre_origen
  WHERE b.pais IS NOT NULL AND precio_big_mac_usd IS NOT NULL AND NOT isnan(precio_big_mac_usd)
    AND fecha_publicacion IS NOT NULL),
editions AS (
  SELECT * FROM prices
  QUALIFY row_number() OVER (PARTITION BY pais, anio, semestre ORDER BY fecha_publicacion DESC, _id DESC) = 1),
rows_ AS (
  SELECT e.pais, e.anio, e.semestre, e.fecha_publicacion, d.registrado_en, e.precio_big_mac, d.costo_diario
  FROM editions e JOIN daily d ON d.pais = e.pais AND d.registrado_en <= e.fecha_publicacion AND d.costo_diario IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY e.pais, e.anio, e.semestre ORDER BY d.registrado_en DESC, d._id DESC) = 1),
medians AS (
  SELECT anio, semestre, median(costo_diario::DOUBLE) AS mediana_costo, median(precio_big_mac::DOUBLE) AS mediana_big_mac
  FROM rows_ GROUP BY ALL)
SELECT pais, anio, semestre, fecha_publicacion, registrado_en, precio_big_mac, costo_diario, mediana_costo, mediana_big_mac,
       costo_diario > mediana_costo AND precio_big_mac < mediana_big_mac AS destacado
FROM rows_ JOIN medians USING (anio, semestre)"""

INFLATION_SQL = "WITH " + _TRANSLATED_COSTS + """,
prices AS (
  UNPIVOT (SELECT pais, year(registrado_en AT TIME ZONE 'UTC')::INT AS anio, hospedaje, comida, transporte, entretenimiento
           FROM costs WHERE pais IS NOT NULL AND registrado_en IS NOT NULL)
  ON hospedaje, comida, transporte, entretenimiento INTO NAME categoria VALUE precio),
levels AS (SELECT pais, categoria, anio, median(precio) AS nivel FROM prices WHERE precio > 0 GROUP BY ALL),
changes AS (
  SELECT a.categoria, a.anio, count(*) AS paises, exp(avg(ln(a.nivel / b.nivel))) - 1 AS variacion
  FROM levels a JOIN levels b ON a.pais = b.pais AND a.categoria = b.categoria AND a.anio = b.anio + 1 GROUP BY ALL),
years AS (
  SELECT categoria, unnest(generate_series(min(anio), max(anio)))::INT AS anio FROM levels GROUP BY categoria)
SELECT categoria, anio, coalesce(paises, 0) AS paises, variacion,
       100 * exp(sum(ln(1 + coalesce(variacion, 0))) OVER (PARTITION BY categoria ORDER BY anio)) AS indice
FROM years LEFT JOIN changes USING (categoria, anio)"""
