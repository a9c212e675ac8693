"""Predictive jobs: cost forecast, cost-profile clusters and price imputation.

All three are aggregations and joins over the documents or the warehouse;
clustering uses Spark ML's distributed k-means.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paisaje.functions.calendar import utc_month_start
from paisaje.functions.names import translate_column
from paisaje.operators.stats import exact_median, grouped_exact_quantiles
from paisaje.plans.documents import category_rows, daily_cost, distinct_cost_documents
from paisaje.plans.warehouse import COST_COLUMNS, published_pair
from paisaje.sources.tables import COST_CATEGORIES, Sources


def forecast_monthly_median(monthly: DataFrame) -> DataFrame:
    """Next month's value per continent from a least-squares trend over all months.

    ``monthly`` has (continente, mes, mediana_diaria).  Months are numbered
    by their distance from the continent's latest month; the fit is
    evaluated one month ahead.  With a single
    month of history the forecast is that month's value.
    """
    latest = monthly.groupBy(F.col("continente").alias("__cont")).agg(F.max("mes").alias("__last"))
    rows = monthly.join(latest, F.col("continente").eqNullSafe(F.col("__cont"))).select(
        "continente", "mes", "mediana_diaria", "__last",
        F.months_between("mes", "__last").cast("int").alias("t"))
    fit = rows.groupBy("continente", "__last").agg(
        F.count(F.lit(1)).alias("meses_historia"),
        F.regr_slope("mediana_diaria", "t").alias("pendiente_mensual"),
        F.regr_intercept("mediana_diaria", "t").alias("__b"),
        F.max_by("mediana_diaria", "t").alias("ultima_mediana"))
    forecast = F.when(F.col("pendiente_mensual").isNull(), F.col("ultima_mediana")).otherwise(
        F.col("__b") + F.col("pendiente_mensual"))
    return fit.select(
        "continente", F.add_months("__last", 1).alias("mes_pronostico"),
        forecast.alias("mediana_pronosticada"), "ultima_mediana", "pendiente_mensual",
        F.col("meses_historia").cast("bigint"))


def continent_cost_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Forecast of next month's median daily tourist cost per stored continent.

    Monthly exact medians of daily cost (documents with all four prices and
    a date), then a linear trend over all months per continent.
    """
    docs = distinct_cost_documents(Sources(spark, source_dir).costos_turisticos,
                                   ["continente", "registrado_en", *COST_CATEGORIES])
    rows = docs.where(F.col("registrado_en").isNotNull()).withColumn("diario", daily_cost()).where(
        F.col("diario").isNotNull()).withColumn("mes", utc_month_start(F.col("registrado_en")))
    monthly = grouped_exact_quantiles(rows, ["continente", "mes"], "diario", [0.5]).select(
        "continente", "mes", F.col("q")[0].alias("mediana_diaria"))
    return forecast_monthly_median(monthly)


def cluster_cost_profiles(rows: DataFrame, k: int = 5, seed: int = 7) -> DataFrame:
    """k-means on each row's cost profile: the four categories' shares of daily cost
    plus the log of the daily cost, so clusters separate both mix and level."""
    total = reduce(lambda a, b: a + b, [F.col(c).cast("double") for c in COST_COLUMNS])
    shares = [(F.col(c).cast("double") / total).alias(f"cuota_{c.split('_')[1]}") for c in COST_COLUMNS]
    prof = rows.where(total > 0).select("*", *shares, F.log(total).alias("log_diario"))
    features = [f"cuota_{c.split('_')[1]}" for c in COST_COLUMNS] + ["log_diario"]
    assembled = VectorAssembler(inputCols=features, outputCol="__features").transform(prof)
    model = KMeans(k=k, seed=seed, featuresCol="__features", predictionCol="cluster").fit(assembled)
    out = model.transform(assembled)
    centers = out.sparkSession.createDataFrame(
        [(i, [float(x) for x in c]) for i, c in enumerate(model.clusterCenters())], "cluster int, __c array<double>")
    dist = F.sqrt(F.aggregate(F.zip_with(vector_to_array("__features"), F.col("__c"), lambda a, b: (a - b) * (a - b)),
                              F.lit(0.0), lambda acc, x: acc + x))
    return out.join(F.broadcast(centers), "cluster").select(
        *rows.columns, *features, F.col("cluster").cast("int"), dist.alias("distancia_centro"))


def cost_profile_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Warehouse countries grouped into five clusters of similar cost profile."""
    dim, fact = published_pair(spark, source_dir)
    rows = fact.join(dim.select("id_pais", "nombre_pais", "continente"), "id_pais").select(
        "id_hecho", "id_pais", "nombre_pais", "continente", *COST_COLUMNS)
    return cluster_cost_profiles(rows)


def impute_prices(docs: DataFrame) -> DataFrame:
    """Predict each missing category price of a document.

    Prediction = the country's median price for that category times the
    document's price level, where the level is the median ratio of its
    present prices to the country's medians of those categories (1 when no
    price is present).  Countries without history in that category fall back
    to the continent's median, then the global median.  Returns (_id, pais,
    continente, categoria, precio_estimado, fuente, nivel).
    """
    present = category_rows(docs, ["_id", "pais", "continente"])
    by_country = grouped_exact_quantiles(present.where(F.col("pais").isNotNull()), ["pais", "categoria"],
                                         "precio", [0.5]).select("pais", "categoria", F.col("q")[0].alias("__mp"))
    # Null continents are left out by the join below: a filter here would keep Spark from reusing the documents' shuffle.
    by_continent = grouped_exact_quantiles(present, ["continente", "categoria"], "precio", [0.5]).select(
        F.col("continente").alias("__continente"), F.col("categoria").alias("__categoria"), F.col("q")[0].alias("__mc"))
    overall = grouped_exact_quantiles(present, ["categoria"], "precio", [0.5]).select(
        "categoria", F.col("q")[0].alias("__mg"))
    # Only documents that lack a price are joined, each once, with all medians of its country.
    countries = by_country.groupBy("pais").agg(
        F.map_from_entries(F.collect_list(F.struct("categoria", "__mp"))).alias("__medians"))
    incomplete = docs.where(reduce(lambda a, b: a | b, [F.col(c).isNull() for c in COST_CATEGORIES])).join(
        countries, "pais", "left")
    prices = incomplete.select("_id", "pais", "continente", "__medians", F.explode(F.array(*[
        F.struct(F.lit(c).alias("categoria"), F.col(c).alias("precio")) for c in COST_CATEGORIES])).alias("__p")).select(
        "_id", "pais", "continente", "__p.*", F.col("__medians")[F.col("__p.categoria")].alias("__mp"))
    missing = prices.groupBy("_id", "pais", "continente").agg(
        exact_median(F.when(F.col("__mp") > 0, F.col("precio") / F.col("__mp"))).alias("nivel"),
        F.collect_list(F.when(F.col("precio").isNull(), F.struct("categoria", "__mp"))).alias("__missing")).select(
        "_id", "pais", "continente", "nivel", F.inline("__missing"))
    same = F.col("continente").eqNullSafe(F.col("__continente")) & (F.col("categoria") == F.col("__categoria"))
    joined = missing.join(by_continent, same & F.col("continente").isNotNull(), "left").join(
        F.broadcast(overall), "categoria", "left")
    nivel = F.coalesce(F.col("nivel"), F.lit(1.0))
    return joined.select(
        "_id", "pais", "continente", "categoria",
        F.when(F.col("__mp").isNotNull(), F.col("__mp") * nivel)
        .when(F.col("__mc").isNotNull(), F.col("__mc") * nivel)
        .otherwise(F.col("__mg") * nivel).alias("precio_estimado"),
        F.when(F.col("__mp").isNotNull(), "pais").when(F.col("__mc").isNotNull(), "continente")
        .otherwise("global").alias("fuente"),
        nivel.alias("nivel"))


def impute_missing_document_costs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated values for the missing (null or NaN) category prices of cost documents."""
    s = Sources(spark, source_dir)
    docs = translate_column(
        distinct_cost_documents(s.costos_turisticos, ["pais", "continente", *COST_CATEGORIES]), "pais",
        s.traducciones)
    return impute_prices(docs)
