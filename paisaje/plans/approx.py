"""Approximate statistics with bounded error, for data too large for exact quantiles.

Quantiles use ``percentile_approx`` (Greenwald-Khanna summaries merged
across tasks); with accuracy 10 000 the rank error is at most 1/10 000 of
the count, well inside the one-percent bound the reports need, and the
summary size is fixed whatever the row count.  Distinct counts use
HyperLogLog++ with a 1% standard error (near-exact linear counting below
about ten thousand distinct values per group).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paisaje.functions.names import translate_column
from paisaje.plans.documents import category_rows, distinct_cost_documents
from paisaje.plans.reports import COST, _star
from paisaje.sources.tables import COST_CATEGORIES, Sources

ACCURACY = 10_000
DISTINCT_RSD = 0.01


def approx_quantiles(col: str, probabilities: list[float]):
    """Approximate quantiles of a column with the module's fixed accuracy."""
    return F.percentile_approx(F.col(col).cast("double"), probabilities, ACCURACY)


def approx_cost_medians(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate medians of daily cost and Big Mac price, with exact counts."""
    star = _star(spark, source_dir)
    return star.agg(
        F.count(COST).alias("n_costo"), F.count("precio_big_mac").alias("n_big_mac"),
        approx_quantiles(COST, [0.5])[0].alias("mediana_costo"),
        approx_quantiles("precio_big_mac", [0.5])[0].alias("mediana_big_mac"))


def approx_cost_percentile_85(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate 85th percentile of daily cost and the exact number of rows above it."""
    star = _star(spark, source_dir)
    est = star.agg(F.count(COST).alias("n"), approx_quantiles(COST, [0.85])[0].alias("percentil_85"))
    above = star.crossJoin(F.broadcast(est)).agg(
        F.first("n").alias("n"), F.first("percentil_85").alias("percentil_85"),
        F.count_if(F.col(COST).cast("double") > F.col("percentil_85")).alias("por_encima"))
    return above.select(F.col("n").cast("bigint"), "percentil_85", F.col("por_encima").cast("bigint"))


def approx_continent_box_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate quartiles of daily cost per continent."""
    star = _star(spark, source_dir).where(F.col("continente").isNotNull() & F.col(COST).isNotNull())
    agg = star.groupBy("continente").agg(F.count(F.lit(1)).alias("n"),
                                         approx_quantiles(COST, [0.25, 0.5, 0.75]).alias("__q"))
    return agg.select("continente", "n", F.col("__q")[0].alias("q1"), F.col("__q")[1].alias("mediana"),
                      F.col("__q")[2].alias("q3"))


def approx_document_category_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate 10th, 50th and 90th percentiles of each cost category."""
    docs = distinct_cost_documents(Sources(spark, source_dir).costos_turisticos, list(COST_CATEGORIES))
    prices = category_rows(docs, [])
    agg = prices.groupBy("categoria").agg(F.count(F.lit(1)).alias("n"),
                                          approx_quantiles("precio", [0.1, 0.5, 0.9]).alias("__q"))
    return agg.select("categoria", "n", F.col("__q")[0].alias("p10"), F.col("__q")[1].alias("p50"),
                      F.col("__q")[2].alias("p90"))


def approx_distinct_names_per_continent(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per stored continent: exact distinct documents, approximate distinct spellings."""
    # Rows equal in _id are replays of one document, so after one de-duplicating
    # shuffle a plain count is the exact distinct-document count; this avoids
    # the row-expanding plan Spark uses for count(DISTINCT) beside another aggregate.
    c = Sources(spark, source_dir).costos_turisticos.select("_id", "continente", "pais").distinct()
    return c.groupBy("continente").agg(
        F.count(F.lit(1)).alias("documentos"),
        F.approx_count_distinct("pais", DISTINCT_RSD).alias("nombres"))


def approx_top_document_countries(spark: SparkSession, source_dir: str, k: int = 20) -> DataFrame:
    """Top translated country names by number of cost documents.

    Counting per stored spelling is a partially aggregated group-by (each
    task sends one partial count per spelling); only those counts are
    translated and summed, so the counts are exact, which is within any
    error bound; the top k come from a distributed top-k.
    """
    s = Sources(spark, source_dir)
    per_spelling = s.costos_turisticos.select("_id", "pais").distinct().where(F.col("pais").isNotNull()).groupBy(
        "pais").agg(F.count(F.lit(1)).alias("__n"))
    counts = translate_column(per_spelling, "pais", s.traducciones).groupBy("pais").agg(
        F.sum("__n").alias("documentos"))
    return counts.orderBy(F.col("documentos").desc(), F.col("pais")).limit(k)
