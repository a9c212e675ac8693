"""Reports over the published warehouse.

The three core reports answer the analysis questions of the project:

* ``quadrant_report``: countries expensive for tourists but with a cheap Big
  Mac (daily cost above its median and Big Mac price below its median);
* ``notable_report``: population against daily cost, flagging populous
  (> 100 million) or expensive (> 85th percentile) countries;
* ``group_distribution_report``: per-continent box statistics of daily cost.

Whole-table statistics are one-row aggregates joined to every row with an
explicit broadcast (the one-row size is the proven bound); per-group
statistics are joined back by group key.  Every other report here is one or
two aggregations over the star extract or the fact and dimension tables.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paisaje.functions.numeric import positive_log10, sum_strict
from paisaje.operators.skyline import unbeaten
from paisaje.operators.stats import box_stats, exact_median, exact_quantiles, flag_outliers, grouped_rank
from paisaje.plans.warehouse import (COST_COLUMNS, WAREHOUSE_CTES, published_pair, star_from)
from paisaje.session import job_folder

COST = "costo_turistico_diario"


# ----------------------------------------------------------- star reports

def quadrant(star: DataFrame) -> DataFrame:
    """Star rows with both medians and the expensive-but-cheap-Big-Mac flag."""
    stats = star.agg(exact_median(F.col(COST)).alias("mediana_costo"),
                     exact_median(F.col("precio_big_mac")).alias("mediana_big_mac"))
    flagged = (F.col(COST) > F.col("mediana_costo")) & (F.col("precio_big_mac") < F.col("mediana_big_mac"))
    return star.crossJoin(F.broadcast(stats)).select(
        "id_hecho", "nombre_pais", "continente", COST, "precio_big_mac", "mediana_costo",
        "mediana_big_mac", F.coalesce(flagged, F.lit(False)).alias("destacado"))


def notable(star: DataFrame, population_limit: int = 100_000_000, p: float = 0.85) -> DataFrame:
    """Star rows with log population, the cost percentile and the populous-or-expensive flag."""
    stats = star.agg(F.percentile(F.col(COST).cast("double"), p).alias("percentil_85"))
    both = F.col("poblacion").isNotNull() & F.col(COST).isNotNull()
    flagged = (F.col("poblacion") > population_limit) | (F.col(COST) > F.col("percentil_85"))
    return star.crossJoin(F.broadcast(stats)).select(
        "id_hecho", "nombre_pais", "poblacion", positive_log10(F.col("poblacion")).alias("log10_poblacion"),
        COST, "percentil_85", F.when(both, flagged).otherwise(F.lit(False)).alias("destacado"))


def group_distribution(star: DataFrame) -> DataFrame:
    """Per-continent box statistics of daily cost, ranked by median (ties by name)."""
    stats = box_stats(star, "continente", COST)
    # One row per continent: the ordering window runs over the grouped result only.
    order = Window.orderBy(F.col("mediana").desc(), F.col("continente").asc())
    return stats.select(
        "continente", F.row_number().over(order).cast(T.IntegerType()).alias("rango"),
        F.col("n").cast("bigint").alias("n"), "q1", "mediana", "q3",
        "bigote_inferior", "bigote_superior", F.col("atipicos").cast("bigint").alias("atipicos"))


def top_expensive(star: DataFrame, k: int = 10) -> DataFrame:
    """Rows whose cost reaches the k-th highest cost (ties kept), ranked.

    The boundary comes from a distributed top-k (each task keeps k values);
    at most k distinct costs lie at or above it, so ranking works on that
    tiny table.
    """
    costs = star.where(F.col(COST).isNotNull())
    top = costs.select(COST).orderBy(F.col(COST).desc()).limit(k)
    boundary = top.agg(F.min(COST).alias("__limit"))
    chosen = costs.crossJoin(F.broadcast(boundary)).where(F.col(COST) >= F.col("__limit"))
    per_value = chosen.groupBy(COST).agg(F.count(F.lit(1)).alias("__n"))
    ranks = per_value.select(
        COST,
        (F.coalesce(F.sum("__n").over(Window.orderBy(F.col(COST).desc())
                                      .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)) + 1)
        .cast(T.IntegerType()).alias("rango"))
    return chosen.join(F.broadcast(ranks), COST).select(
        "id_hecho", "nombre_pais", "continente", COST, "rango")


def affordability_rank(star: DataFrame) -> DataFrame:
    """Rank within continent by Big Mac price over daily cost (ties share a rank).

    Ranks come from per-(continent, ratio) counts with distributed running
    totals, so a continent holding a large share of the rows is never ranked
    inside one task.
    """
    rows = star.where(F.col("precio_big_mac").isNotNull() & (F.col(COST) > 0)).select(
        "id_hecho", "nombre_pais", "continente",
        (F.col("precio_big_mac").cast("double") / F.col(COST).cast("double")).alias("razon"))
    ranked = grouped_rank(rows, ["continente"], "razon", "rango_continente")
    return ranked.select("id_hecho", "nombre_pais", "continente", "razon",
                         F.col("rango_continente").cast(T.IntegerType()).alias("rango_continente"))


def population_weighted(star: DataFrame) -> DataFrame:
    """Per continent: rows, total population, population-weighted and plain mean cost."""
    rows = star.where(F.col("continente").isNotNull() & F.col("poblacion").isNotNull()
                      & F.col(COST).isNotNull())
    agg = rows.groupBy("continente").agg(
        F.count(F.lit(1)).alias("filas"),
        F.sum("poblacion").cast("bigint").alias("poblacion_total"),
        F.sum(F.col("poblacion").cast("decimal(20,0)") * F.col(COST)).alias("__pc"),
        F.avg(F.col(COST).cast("double")).alias("costo_medio"),
    )
    return agg.select(
        "continente", "filas", "poblacion_total",
        F.when(F.col("poblacion_total") != 0,
               F.col("__pc").cast("double") / F.col("poblacion_total").cast("double")).alias("costo_ponderado"),
        "costo_medio")


def cost_regression(star: DataFrame) -> DataFrame:
    """Least-squares line of Big Mac price on daily cost, with r squared."""
    x, y = F.col(COST).cast("double"), F.col("precio_big_mac").cast("double")
    rows = star.where(F.col(COST).isNotNull() & F.col("precio_big_mac").isNotNull()).select(
        x.alias("x"), y.alias("y"))
    agg = rows.agg(F.count(F.lit(1)).alias("n"), F.var_pop("x").alias("vx"), F.var_pop("y").alias("vy"),
                   F.covar_pop("x", "y").alias("cxy"), F.avg("x").alias("mx"), F.avg("y").alias("my"))
    fit = (F.col("n") >= 2) & (F.col("vx") > 0)
    slope = F.col("cxy") / F.col("vx")
    return agg.select(
        F.col("n").cast("bigint").alias("n"),
        F.when(fit, slope).alias("pendiente"),
        F.when(fit, F.col("my") - slope * F.col("mx")).alias("intercepto"),
        F.when(fit & (F.col("vy") > 0), (F.col("cxy") * F.col("cxy")) / (F.col("vx") * F.col("vy"))).alias("r2"),
    )


def iterative_trimming(star: DataFrame) -> DataFrame:
    """Per continent, drop values beyond the 1.5 IQR fences until none are left.

    All continents advance together, one Spark job per round; each round's
    survivors are checkpointed so lineage stays one round deep.  Only the
    total removed count (one number) reaches the driver per round.
    """
    current = star.where(F.col("continente").isNotNull() & F.col(COST).isNotNull()).select(
        "continente", F.col(COST).cast("double").alias("v")).checkpoint(eager=True)
    initial = current.groupBy("continente").agg(F.count(F.lit(1)).alias("n_inicial"))
    rounds = initial.select("continente", F.lit(0).alias("iteraciones"))
    while True:
        q = current.groupBy("continente").agg(exact_quantiles(F.col("v"), [0.25, 0.75]).alias("__q")).select(
            "continente", F.col("__q")[0].alias("q1"), F.col("__q")[1].alias("q3"))
        iqr = F.col("q3") - F.col("q1")
        flagged = current.join(q, "continente").withColumn(
            "__out", (F.col("v") < F.col("q1") - 1.5 * iqr) | (F.col("v") > F.col("q3") + 1.5 * iqr)
        ).checkpoint(eager=True)
        removed = flagged.groupBy("continente").agg(F.count_if("__out").alias("__removed"))
        if not removed.agg(F.sum("__removed")).first()[0]:  # nothing removed, or nothing left at all
            break
        rounds = rounds.unionByName(removed.select(
            "continente", (F.col("__removed") > 0).cast("int").alias("iteraciones")))
        current = flagged.where(~F.col("__out")).select("continente", "v").checkpoint(eager=True)
    final = current.groupBy("continente").agg(
        F.count(F.lit(1)).alias("n_final"),
        exact_quantiles(F.col("v"), [0.25, 0.5, 0.75]).alias("__q"))
    done = rounds.groupBy("continente").agg(F.sum("iteraciones").cast("int").alias("iteraciones"))
    return done.join(initial, "continente").join(final, "continente").select(
        "continente", "iteraciones", F.col("n_inicial").cast("bigint"), F.col("n_final").cast("bigint"),
        F.col("__q")[0].alias("q1"), F.col("__q")[1].alias("mediana"), F.col("__q")[2].alias("q3"))


# ------------------------------------------------------ fact+dim reports

def _facts_with_continent(dim: DataFrame, fact: DataFrame) -> DataFrame:
    return fact.join(dim.select("id_pais", "continente"), "id_pais").where(
        F.col("continente").isNotNull()).withColumn(
        "diario", sum_strict(*[F.col(c) for c in COST_COLUMNS]))


def ageing_correlation(dim: DataFrame, fact: DataFrame) -> DataFrame:
    """Per continent: rows and the Pearson correlation of ageing rate and daily cost."""
    rows = _facts_with_continent(dim, fact)
    x, y = F.col("tasa_envejecimiento").cast("double"), F.col("diario").cast("double")
    agg = rows.groupBy("continente").agg(
        F.count(F.lit(1)).alias("n"), F.corr(x, y).alias("__r"),
        F.var_pop(x).alias("__vx"), F.var_pop(y).alias("__vy"))
    ok = (F.col("n") >= 2) & (F.col("__vx") > 0) & (F.col("__vy") > 0)
    return agg.select("continente", F.col("n").cast("bigint"), F.when(ok, F.col("__r")).alias("correlacion"))


def ageing_band_quartiles(fact: DataFrame) -> DataFrame:
    """Daily-cost quartiles of the facts in each band of ageing rate."""
    t = F.col("tasa_envejecimiento")
    band = (F.when(t < 10, "<10").when(t < 15, "10-15").when(t < 20, "15-20").otherwise(">=20"))
    rows = fact.where(t.isNotNull()).select(
        band.alias("banda"), sum_strict(*[F.col(c) for c in COST_COLUMNS]).alias("diario"))
    agg = rows.groupBy("banda").agg(
        F.count(F.lit(1)).alias("n"),
        exact_quantiles(F.col("diario"), [0.25, 0.5, 0.75]).alias("__q"))
    return agg.select("banda", F.col("n").cast("bigint"), F.col("__q")[0].alias("q1"),
                      F.col("__q")[1].alias("mediana"), F.col("__q")[2].alias("q3"))


def category_share(dim: DataFrame, fact: DataFrame) -> DataFrame:
    """Per continent: total daily cost and each category's share of it."""
    rows = _facts_with_continent(dim, fact)
    agg = rows.groupBy("continente").agg(
        F.count(F.lit(1)).alias("filas"),
        F.sum("diario").cast("decimal(38,2)").alias("total_diario"),
        *[F.sum(c).alias(f"__{c}") for c in COST_COLUMNS])
    names = ["cuota_hospedaje", "cuota_comida", "cuota_transporte", "cuota_entretenimiento"]
    return agg.select(
        "continente", F.col("filas").cast("bigint"), "total_diario",
        *[F.when(F.col("total_diario") != 0,
                 F.col(f"__{c}").cast("double") / F.col("total_diario").cast("double")).alias(n)
          for c, n in zip(COST_COLUMNS, names)])


# ------------------------------------------------------------------- jobs

def _star(spark: SparkSession, source_dir: str) -> DataFrame:
    dim, fact = published_pair(spark, source_dir)
    return star_from(dim, fact)


def quadrant_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Expensive-for-tourists countries with a cheap Big Mac."""
    return quadrant(_star(spark, source_dir))


def notable_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Population against daily cost, flagging populous or expensive countries."""
    return notable(_star(spark, source_dir))


def group_distribution_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily-cost box statistics per continent, ranked by median."""
    return group_distribution(_star(spark, source_dir))


def top_expensive_countries(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten costliest warehouse rows, boundary ties kept."""
    return top_expensive(_star(spark, source_dir))


def bigmac_affordability_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rank within continent by Big Mac price over daily tourist cost."""
    return affordability_rank(_star(spark, source_dir))


def population_weighted_continent_cost(spark: SparkSession, source_dir: str) -> DataFrame:
    """Population-weighted and plain mean daily cost per continent."""
    return population_weighted(_star(spark, source_dir))


def bigmac_cost_regression(spark: SparkSession, source_dir: str) -> DataFrame:
    """Least-squares line of Big Mac price against daily tourist cost."""
    return cost_regression(_star(spark, source_dir))


def iterative_outlier_trimming(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stable per-continent quartiles after repeated 1.5 IQR trimming."""
    return iterative_trimming(_star(spark, source_dir))


def ageing_cost_correlation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pearson correlation of ageing rate and daily cost per continent."""
    dim, fact = published_pair(spark, source_dir)
    return ageing_correlation(dim, fact)


def cost_quartiles_by_ageing_band(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily cost quartiles per band of ageing rate."""
    _, fact = published_pair(spark, source_dir)
    return ageing_band_quartiles(fact)


def cost_category_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of each cost category in the daily cost per continent."""
    dim, fact = published_pair(spark, source_dir)
    return category_share(dim, fact)


def quadrant_counts(star: DataFrame) -> DataFrame:
    """Rows per continent in each quadrant of daily cost against Big Mac price.

    Each side is 'alto' above its median, 'bajo' below it and 'mediana' on it
    (the comparisons of the quadrant report are strict); rows missing either
    value are left out.  Medians are those of the quadrant report.
    """
    flagged = quadrant(star).where(F.col(COST).isNotNull() & F.col("precio_big_mac").isNotNull())

    def side(value, median):
        return F.when(value > median, "alto").when(value < median, "bajo").otherwise("mediana")

    return flagged.groupBy(
        "continente",
        side(F.col(COST).cast("double"), F.col("mediana_costo")).alias("costo"),
        side(F.col("precio_big_mac").cast("double"), F.col("mediana_big_mac")).alias("big_mac"),
    ).agg(F.count(F.lit(1)).alias("paises"))


def quadrant_counts_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many warehouse rows of each continent fall in each cost / Big Mac quadrant."""
    return quadrant_counts(_star(spark, source_dir))


def continent_cost_points(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each star row with its continent's whiskers and an outlier flag: the
    individual points behind the per-continent box statistics."""
    star = _star(spark, source_dir)
    return flag_outliers(star, "continente", COST).select(
        "id_hecho", "nombre_pais", "continente", COST, "bigote_inferior", "bigote_superior", "atipico")


def analysis_entry(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Compute the three core reports from one star extract and write each to its folder.

    The star extract is checkpointed once, so the warehouse is read once for
    all reports.  Returns (informe, filas, destacados) read back from the
    written folders.
    """
    out = output_dir or job_folder(spark, "analysis", source_dir)
    star = _star(spark, source_dir).checkpoint(eager=True)
    reports = {
        "cuadrantes": quadrant(star),
        "notables": notable(star),
        "continentes": group_distribution(star),
    }
    summaries = []
    for name, df in reports.items():
        df.write.mode("overwrite").parquet(f"{out}/{name}")
        written = spark.read.parquet(f"{out}/{name}")
        flagged = F.sum("atipicos") if name == "continentes" else F.count_if(F.col("destacado"))
        summaries.append(written.agg(F.count(F.lit(1)).alias("filas"),
                                     F.coalesce(flagged, F.lit(0)).cast("bigint").alias("destacados"))
                         .select(F.lit(name).alias("informe"), "filas", "destacados"))
    result = summaries[0]
    for s in summaries[1:]:
        result = result.unionByName(s)
    return result


# ------------------------------------------------------------ DuckDB checks

QUADRANT_SQL = "WITH " + WAREHOUSE_CTES + """,
stats AS (SELECT median(CAST(costo_turistico_diario AS DOUBLE)) AS mediana_costo,
                 median(CAST(precio_big_mac AS DOUBLE)) AS mediana_big_mac FROM star)
SELECT s.id_hecho, s.nombre_pais, s.continente, s.costo_turistico_diario, s.precio_big_mac,
       t.mediana_costo, t.mediana_big_mac,
       COALESCE(CAST(s.costo_turistico_diario AS DOUBLE) > t.mediana_costo
                AND CAST(s.precio_big_mac AS DOUBLE) < t.mediana_big_mac, false) AS destacado
FROM star s CROSS JOIN stats t"""

NOTABLE_SQL = "WITH " + WAREHOUSE_CTES + """,
stats AS (SELECT quantile_cont(CAST(costo_turistico_diario AS DOUBLE), 0.85) AS percentil_85 FROM star)
SELECT s.id_hecho, s.nombre_pais, s.poblacion,
       CASE WHEN s.poblacion > 0 THEN log10(CAST(s.poblacion AS DOUBLE)) END AS log10_poblacion,
       s.costo_turistico_diario, t.percentil_85,
       CASE WHEN s.poblacion IS NOT NULL AND s.costo_turistico_diario IS NOT NULL
            THEN s.poblacion > 100000000 OR CAST(s.costo_turistico_diario AS DOUBLE) > t.percentil_85
            ELSE false END AS destacado
FROM star s CROSS JOIN stats t"""

GROUP_DISTRIBUTION_SQL = "WITH " + WAREHOUSE_CTES + """,
rows_ AS (SELECT continente, CAST(costo_turistico_diario AS DOUBLE) AS v FROM star
          WHERE continente IS NOT NULL AND costo_turistico_diario IS NOT NULL),
q AS (SELECT continente, count(*) AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS mediana,
             quantile_cont(v, 0.75) AS q3 FROM rows_ GROUP BY continente),
w AS (SELECT q.continente,
             greatest(max(CASE WHEN v <= q3 + 1.5 * (q3 - q1) THEN v END), q3) AS bigote_superior,
             least(min(CASE WHEN v >= q1 - 1.5 * (q3 - q1) THEN v END), q1) AS bigote_inferior
      FROM rows_ JOIN q USING (continente) GROUP BY q.continente, q1, q3),
o AS (SELECT r.continente, count(*) FILTER (WHERE r.v < w.bigote_inferior OR r.v > w.bigote_superior) AS atipicos
      FROM rows_ r JOIN w USING (continente) GROUP BY r.continente)
SELECT q.continente,
       CAST(row_number() OVER (ORDER BY q.mediana DESC, q.continente) AS INTEGER) AS rango,
       q.n, q.q1, q.mediana, q.q3, w.bigote_inferior, w.bigote_superior, o.atipicos
FROM q JOIN w USING (continente) JOIN o USING (continente)"""

TOP_EXPENSIVE_SQL = "WITH " + WAREHOUSE_CTES + """,
c AS (SELECT * FROM star WHERE costo_turistico_diario IS NOT NULL),
lim AS (SELECT min(costo_turistico_diario) AS v FROM
        (SELECT costo_turistico_diario FROM c ORDER BY costo_turistico_diario DESC LIMIT 10))
SELECT id_hecho, nombre_pais, continente, costo_turistico_diario,
       CAST(rank() OVER (ORDER BY costo_turistico_diario DESC) AS INTEGER) AS rango
FROM c, lim WHERE costo_turistico_diario >= lim.v"""

AFFORDABILITY_SQL = "WITH " + WAREHOUSE_CTES + """
SELECT id_hecho, nombre_pais, continente,
       CAST(precio_big_mac AS DOUBLE) / CAST(costo_turistico_diario AS DOUBLE) AS razon,
       CAST(rank() OVER (PARTITION BY continente
                         ORDER BY CAST(precio_big_mac AS DOUBLE) / CAST(costo_turistico_diario AS DOUBLE))
            AS INTEGER) AS rango_continente
FROM star WHERE precio_big_mac IS NOT NULL AND costo_turistico_diario > 0"""

WEIGHTED_COST_SQL = "WITH " + WAREHOUSE_CTES + """
SELECT continente, count(*) AS filas, CAST(sum(poblacion) AS BIGINT) AS poblacion_total,
       CASE WHEN sum(poblacion) <> 0
            THEN CAST(sum(CAST(poblacion AS DECIMAL(20,0)) * costo_turistico_diario) AS DOUBLE)
                 / CAST(sum(poblacion) AS DOUBLE) END AS costo_ponderado,
       avg(CAST(costo_turistico_diario AS DOUBLE)) AS costo_medio
FROM star WHERE continente IS NOT NULL AND poblacion IS NOT NULL AND costo_turistico_diario IS NOT NULL
GROUP BY continente"""

REGRESSION_SQL = "WITH " + WAREHOUSE_CTES + """,
p AS (SELECT CAST(costo_turistico_diario AS DOUBLE) AS x, CAST(precio_big_mac AS DOUBLE) AS y FROM star
      WHERE costo_turistico_diario IS NOT NULL AND precio_big_mac IS NOT NULL),
a AS (SELECT count(*) AS n, var_pop(x) AS vx, var_pop(y) AS vy, covar_pop(x, y) AS cxy,
             avg(x) AS mx, avg(y) AS my FROM p)
SELECT n,
       CASE WHEN n >= 2 AND vx > 0 THEN cxy / vx END AS pendiente,
       CASE WHEN n >= 2 AND vx > 0 THEN my - (cxy / vx) * mx END AS intercepto,
       CASE WHEN n >= 2 AND vx > 0 AND vy > 0 THEN (cxy * cxy) / (vx * vy) END AS r2
FROM a"""

AGEING_CORRELATION_SQL = "WITH " + WAREHOUSE_CTES + """,
r AS (SELECT d.continente, CAST(f.tasa_envejecimiento AS DOUBLE) AS x,
             CAST(f.costo_hospedaje_promedio + f.costo_comida_promedio + f.costo_transporte_promedio
                  + f.costo_entretenimiento_promedio AS DOUBLE) AS y
      FROM fact f JOIN dim d ON f.id_pais = d.id_pais WHERE d.continente IS NOT NULL)
SELECT continente, count(*) AS n,
       CASE WHEN count(*) >= 2 AND var_pop(x) > 0 AND var_pop(y) > 0 THEN corr(x, y) END AS correlacion
FROM r GROUP BY continente"""

AGEING_BAND_SQL = "WITH " + WAREHOUSE_CTES + """,
r AS (SELECT CASE WHEN tasa_envejecimiento < 10 THEN '<10' WHEN tasa_envejecimiento < 15 THEN '10-15'
                  WHEN tasa_envejecimiento < 20 THEN '15-20' ELSE '>=20' END AS banda,
             CAST(costo_hospedaje_promedio + costo_comida_promedio + costo_transporte_promedio
                  + costo_entretenimiento_promedio AS DOUBLE) AS d
      FROM fact WHERE tasa_envejecimiento IS NOT NULL)
SELECT banda, count(*) AS n, quantile_cont(d, 0.25) AS q1, quantile_cont(d, 0.5) AS mediana,
       quantile_cont(d, 0.75) AS q3
FROM r GROUP BY banda"""

CATEGORY_SHARE_SQL = "WITH " + WAREHOUSE_CTES + """,
r AS (SELECT d.continente, f.* FROM fact f JOIN dim d ON f.id_pais = d.id_pais WHERE d.continente IS NOT NULL),
a AS (SELECT continente, count(*) AS filas,
             CAST(sum(costo_hospedaje_promedio + costo_comida_promedio + costo_transporte_promedio
                      + costo_entretenimiento_promedio) AS DECIMAL(38,2)) AS total_diario,
             sum(costo_hospedaje_promedio) AS h, sum(costo_comida_promedio) AS c,
             sum(costo_transporte_promedio) AS t, sum(costo_entretenimiento_promedio) AS e
      FROM r GROUP BY continente)
SELECT continente, filas, total_diario,
       CASE WHEN total_diario <> 0 THEN CAST(h AS DOUBLE) / CAST(total_diario AS DOUBLE) END AS cuota_hospedaje,
       CASE WHEN total_diario <> 0 THEN CAST(c AS DOUBLE) / CAST(total_diario AS DOUBLE) END AS cuota_comida,
       CASE WHEN total_diario <> 0 THEN CAST(t AS DOUBLE) / CAST(total_diario AS DOUBLE) END AS cuota_transporte,
       CASE WHEN total_diario <> 0 THEN CAST(e AS DOUBLE) / CAST(total_diario AS DOUBLE) END AS cuota_entretenimiento
FROM a"""

CONTINENT_POINTS_SQL = GROUP_DISTRIBUTION_SQL.split("SELECT q.continente,\n       CAST(row_number()")[0] + """
SELECT s.id_hecho, s.nombre_pais, s.continente, s.costo_turistico_diario, w.bigote_inferior, w.bigote_superior,
       COALESCE(CAST(s.costo_turistico_diario AS DOUBLE) < w.bigote_inferior
                OR CAST(s.costo_turistico_diario AS DOUBLE) > w.bigote_superior, false) AS atipico
FROM star s LEFT JOIN w ON s.continente = w.continente"""

ANALYSIS_SUMMARY_SQL = f"""
SELECT 'cuadrantes' AS informe, count(*) AS filas, count(*) FILTER (WHERE destacado) AS destacados
FROM ({QUADRANT_SQL}) q
UNION ALL
SELECT 'notables', count(*), count(*) FILTER (WHERE destacado) FROM ({NOTABLE_SQL}) n
UNION ALL
SELECT 'continentes', count(*), COALESCE(sum(atipicos), 0) FROM ({GROUP_DISTRIBUTION_SQL}) g"""

QUADRANT_COUNTS_SQL = "WITH q AS (" + QUADRANT_SQL + """)
SELECT continente,
       CASE WHEN CAST(costo_turistico_diario AS DOUBLE) > mediana_costo THEN 'alto'
            WHEN CAST(costo_turistico_diario AS DOUBLE) < mediana_costo THEN 'bajo' ELSE 'mediana' END AS costo,
       CASE WHEN CAST(precio_big_mac AS DOUBLE) > mediana_big_mac THEN 'alto'
            WHEN CAST(precio_big_mac AS DOUBLE) < mediana_big_mac THEN 'bajo' ELSE 'mediana' END AS big_mac,
       count(*) AS paises
FROM q WHERE costo_turistico_diario IS NOT NULL AND precio_big_mac IS NOT NULL
GROUP BY ALL"""


def unbeaten_destinations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per continent the destinations that no other beats on all four travel costs, whichever matters most to a traveller."""
    dim, fact = published_pair(spark, source_dir)
    priced = fact.join(dim.select("id_pais", "nombre_pais", "continente"), "id_pais").where(
        reduce(and_, [F.col(c) > 0 for c in COST_COLUMNS])).select("id_hecho", "nombre_pais", "continente", *COST_COLUMNS)
    return unbeaten(priced, "continente", COST_COLUMNS)


UNBEATEN_SQL = "WITH " + WAREHOUSE_CTES + """, r AS (
  SELECT f.id_hecho, d.nombre_pais, d.continente, f.costo_hospedaje_promedio AS h, f.costo_comida_promedio AS c,
         f.costo_transporte_promedio AS t, f.costo_entretenimiento_promedio AS e
  FROM fact f JOIN dim d USING (id_pais)
  WHERE d.continente IS NOT NULL AND h > 0 AND c > 0 AND t > 0 AND e > 0)
SELECT * FROM r WHERE NOT EXISTS (
  SELECT 1 FROM r o WHERE o.continente = r.continente AND o.h <= r.h AND o.c <= r.c AND o.t <= r.t AND o.e <= r.e
    AND (o.h < r.h OR o.c < r.c OR o.t < r.t OR o.e < r.e))"""
