"""Dimension evolution across builds: stable keys, yearly history, version diffs.

``integrate_by_year`` rebuilds the integration "as of" the end of each year
in a single plan: per (stored spelling, year) the latest document is a
partial aggregate; each such row is repeated for the later years it stays
visible in (at most nine copies of a small table) and reduced again per
(name, year); the relational rows are paired with the small year list.  No
document is read more than once, however many years are built.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paisaje.functions.calendar import utc_wall_clock
from paisaje.operators.keys import dense_ids
from paisaje.functions.documents import flatten_cost_documents
from paisaje.functions.names import translate_column
from paisaje.functions.numeric import nan_to_null
from paisaje.plans.integrate import _reconciled_columns, complete, integrate, relational_rows
from paisaje.plans.warehouse import DIMENSION_COLUMNS, MEASURES, dimension_from
from paisaje.session import job_folder
from paisaje.sources.tables import Sources

FIRST_YEAR, LAST_YEAR = 2018, 2026
SPLIT_DATE = dt.datetime(2023, 1, 1, tzinfo=dt.timezone.utc)


def _visible_year(ts: Column, first: int, last: int) -> Column:
    """First yearly build that sees a document: its UTC year (not before ``first``);
    undated documents only in the last build; documents after ``last`` never."""
    y = F.greatest(F.year(utc_wall_clock(ts)), F.lit(first))
    return F.when(ts.isNull(), F.lit(last)).when(y <= last, y)


def _latest_as_of(docs: DataFrame, dictionary: DataFrame, date_col: str, fields: list[str],
                  first: int, last: int) -> DataFrame:
    """Per (translated pais, anio) the latest document visible in that year's build.

    Documents are reduced per (stored spelling, first visible year) on the
    map side; only those rows are translated.  Each reduced row then stands
    for every later build it is visible in (at most ``last - first + 1``
    copies), and one small aggregation keeps the latest per name and year.
    """
    ordering = [F.col(date_col).isNotNull(), F.col(date_col), F.col("_id")]
    row = F.struct(*[c.alias(f"__o{i}") for i, c in enumerate(ordering)], *[F.col(f) for f in fields])
    per_spelling = (docs.where(F.col("pais").isNotNull())
                    .withColumn("anio", _visible_year(F.col(date_col), first, last))
                    .where(F.col("anio").isNotNull())
                    .groupBy("pais", "anio").agg(F.max(row).alias("__row")))
    visible = translate_column(per_spelling, "pais", dictionary).select(
        "pais", F.explode(F.sequence(F.col("anio"), F.lit(last))).alias("anio"), "__row")
    latest = visible.groupBy("pais", "anio").agg(F.max("__row").alias("__row"))
    return latest.select("pais", "anio", *[F.col("__row").getField(f).alias(f) for f in fields])


def integrate_by_year(s: Sources, first: int = FIRST_YEAR, last: int = LAST_YEAR) -> DataFrame:
    """Typed integrated rows of every yearly build, with an ``anio`` column."""
    spark = s.spark
    years = spark.range(first, last + 1).select(F.col("id").cast("int").alias("anio"))
    cost = _latest_as_of(flatten_cost_documents(s.costos_turisticos), s.traducciones, "registrado_en",
                         ["_id", "capital", "continente", "region", "poblacion", "hospedaje", "comida",
                          "transporte", "entretenimiento"], first, last)
    bm_docs = s.indice_big_mac.select("_id", "pais", nan_to_null(F.col("precio_big_mac_usd")).alias(
        "precio_big_mac_usd"), "fecha_publicacion")
    bm = _latest_as_of(bm_docs, s.traducciones, "fecha_publicacion",
                       ["_id", "precio_big_mac_usd"], first, last)
    rel = relational_rows(s.paises, s.indicadores_envejecimiento, s.indicadores_poblacion_costos).crossJoin(
        F.broadcast(years))
    cd = cost.select(F.col("pais").alias("__pais_c"), F.col("anio").alias("__anio_c"),
                     *[F.col(c).alias(f"{c}_doc") for c in ("capital", "continente", "region", "poblacion",
                                                             "hospedaje", "comida", "transporte",
                                                             "entretenimiento")])
    b = bm.select(F.col("pais").alias("__pais_b"), F.col("anio").alias("__anio_b"), "precio_big_mac_usd")
    j = rel.join(cd, (F.col("nombre_pais") == F.col("__pais_c")) & (F.col("anio") == F.col("__anio_c")), "full")
    j = j.withColumn("pais", F.coalesce("nombre_pais", "__pais_c")).withColumn(
        "anio", F.coalesce("anio", "__anio_c"))
    j = j.join(b, (F.col("pais") == F.col("__pais_b")) & (F.col("anio") == F.col("__anio_b")), "full")
    j = j.withColumn("pais", F.coalesce("pais", "__pais_b")).withColumn("anio", F.coalesce("anio", "__anio_b"))
    return j.select("anio", *_reconciled_columns(typed=True)).where(complete())


def _before(df: DataFrame, col: str, when: dt.datetime) -> DataFrame:
    return df.where(F.col(col) < F.lit(when))


def merge_dimension(existing: DataFrame, attributes: DataFrame) -> DataFrame:
    """Merge a new build's attribute sets into an existing dimension, keeping keys.

    Sets already present keep their id; new sets get ids after the current
    maximum in code-point order; sets missing from the new build stay with
    ``vigente`` false.
    """
    current = attributes.select(*DIMENSION_COLUMNS).distinct().withColumn("__seen", F.lit(True))
    kept = existing.select("id_pais", *DIMENSION_COLUMNS).join(current, DIMENSION_COLUMNS, "left").select(
        "id_pais", *DIMENSION_COLUMNS, F.coalesce("__seen", F.lit(False)).alias("vigente"))
    fresh = current.join(existing.select(*DIMENSION_COLUMNS), DIMENSION_COLUMNS, "left_anti").select(
        *DIMENSION_COLUMNS)
    start = existing.agg(F.coalesce(F.max("id_pais"), F.lit(0)) + 1).first()[0]
    added = dense_ids(fresh, DIMENSION_COLUMNS, "id_pais", start=start).select(
        "id_pais", *DIMENSION_COLUMNS, F.lit(True).alias("vigente"))
    return kept.unionByName(added)


def upsert_dimension_stable_keys(spark: SparkSession, source_dir: str, table_dir: str | None = None) -> DataFrame:
    """Two builds (documents before 2023, then all) merged so existing countries keep their keys.

    The first build is written as the dimension table; the second is merged
    into it and written as its next version.
    """
    s = Sources(spark, source_dir)
    folder = table_dir or job_folder(spark, "stable_dimension", source_dir)
    first = integrate(s.paises, s.indicadores_envejecimiento, s.indicadores_poblacion_costos,
                      _before(s.costos_turisticos, "registrado_en", SPLIT_DATE),
                      _before(s.indice_big_mac, "fecha_publicacion", SPLIT_DATE), s.traducciones)
    dimension_from(first).withColumn("vigente", F.lit(True)).write.mode("overwrite").parquet(f"{folder}/v1")
    existing = spark.read.parquet(f"{folder}/v1")
    second = integrate(s.paises, s.indicadores_envejecimiento, s.indicadores_poblacion_costos,
                       s.costos_turisticos, s.indice_big_mac, s.traducciones)
    merge_dimension(existing, second).write.mode("overwrite").parquet(f"{folder}/v2")
    return spark.read.parquet(f"{folder}/v2")


def dimension_history(spark: SparkSession, source_dir: str, table_dir: str | None = None) -> DataFrame:
    """Yearly builds 2018-2026 kept as a type-2 history of attribute sets.

    The yearly attribute sets come from one plan; the history table is then
    advanced year by year: versions absent from a year are closed (``hasta``
    = previous year) and new ones appended (``desde`` = that year), each step
    written as the table's next version.
    """
    s = Sources(spark, source_dir)
    folder = table_dir or job_folder(spark, "dimension_history", source_dir)
    yearly = integrate_by_year(s).select("anio", *DIMENSION_COLUMNS).distinct().checkpoint(eager=True)
    history = None
    for year in range(FIRST_YEAR, LAST_YEAR + 1):
        build = yearly.where(F.col("anio") == year).select(*DIMENSION_COLUMNS).withColumn("__in", F.lit(True))
        if history is None:
            history = build.select(*DIMENSION_COLUMNS, F.lit(year).alias("desde"),
                                   F.lit(None).cast("int").alias("hasta"))
        else:
            open_ = history.where(F.col("hasta").isNull())
            closed = history.where(F.col("hasta").isNotNull())
            still = open_.join(build, DIMENSION_COLUMNS, "left").select(
                *DIMENSION_COLUMNS, "desde",
                F.when(F.col("__in").isNull(), F.lit(year - 1)).cast("int").alias("hasta"))
            new = build.join(open_.select(*DIMENSION_COLUMNS), DIMENSION_COLUMNS, "left_anti").select(
                *DIMENSION_COLUMNS, F.lit(year).alias("desde"), F.lit(None).cast("int").alias("hasta"))
            history = closed.unionByName(still).unionByName(new)
        history.write.mode("overwrite").parquet(f"{folder}/v{year}")
        history = spark.read.parquet(f"{folder}/v{year}")
    return history.select(*DIMENSION_COLUMNS, F.col("desde").cast("int"), F.col("hasta").cast("int"))


def _fact_rows_by_name(integrated: DataFrame) -> DataFrame:
    return integrated.select("nombre_pais", F.to_json(F.struct(*DIMENSION_COLUMNS[1:], *MEASURES)).alias("fila"))


def warehouse_snapshot_diff(spark: SparkSession, source_dir: str) -> DataFrame:
    """Countries and facts added, removed or changed between two warehouse builds.

    The two builds stand for consecutive loads: documents before 2023, then
    all documents.  Countries compare by name (their attribute sets); facts
    compare as multisets of rows per name, so fan-out repeats count.
    Columns: entidad ('pais' or 'hecho'), nombre_pais, cambio ('agregado',
    'eliminado' or 'modificado'), antes and despues as JSON text, veces.
    """
    s = Sources(spark, source_dir)
    old = integrate(s.paises, s.indicadores_envejecimiento, s.indicadores_poblacion_costos,
                    _before(s.costos_turisticos, "registrado_en", SPLIT_DATE),
                    _before(s.indice_big_mac, "fecha_publicacion", SPLIT_DATE), s.traducciones)
    new = integrate(s.paises, s.indicadores_envejecimiento, s.indicadores_poblacion_costos,
                    s.costos_turisticos, s.indice_big_mac, s.traducciones)

    def attrs(df: DataFrame, name: str) -> DataFrame:
        return df.select("nombre_pais", F.to_json(F.struct(*DIMENSION_COLUMNS[1:])).alias("a")).distinct().groupBy(
            "nombre_pais").agg(F.to_json(F.array_sort(F.collect_list("a"))).alias(name))

    countries = attrs(old, "antes").join(attrs(new, "despues"), "nombre_pais", "full").where(
        ~F.col("antes").eqNullSafe(F.col("despues"))).select(
        F.lit("pais").alias("entidad"), "nombre_pais",
        F.when(F.col("antes").isNull(), "agregado").when(F.col("despues").isNull(), "eliminado")
        .otherwise("modificado").alias("cambio"), "antes", "despues", F.lit(1).cast("bigint").alias("veces"))

    def counted(df: DataFrame, name: str) -> DataFrame:
        return _fact_rows_by_name(df).groupBy("nombre_pais", "fila").agg(F.count(F.lit(1)).alias(name))

    facts = counted(old, "__a").join(counted(new, "__d"), ["nombre_pais", "fila"], "full").select(
        "nombre_pais", "fila", F.coalesce("__a", F.lit(0)).alias("__a"), F.coalesce("__d", F.lit(0)).alias("__d")
    ).where(F.col("__a") != F.col("__d")).select(
        F.lit("hecho").alias("entidad"), "nombre_pais",
        F.when(F.col("__d") > F.col("__a"), "agregado").otherwise("eliminado").alias("cambio"),
        F.when(F.col("__a") > F.col("__d"), F.col("fila")).alias("antes"),
        F.when(F.col("__d") > F.col("__a"), F.col("fila")).alias("despues"),
        F.abs(F.col("__d") - F.col("__a")).cast("bigint").alias("veces"))
    return countries.unionByName(facts)


def _split_ctes() -> str:
    from paisaje.plans.integrate import INTEGRATION_CTES
    return (INTEGRATION_CTES
            .replace("FROM costos_turisticos c LEFT JOIN",
                     "FROM (SELECT * FROM costos_turisticos WHERE registrado_en < TIMESTAMPTZ '2023-01-01 00:00:00+00') c "
                     "LEFT JOIN")
            .replace("FROM indice_big_mac b LEFT JOIN",
                     "FROM (SELECT * FROM indice_big_mac WHERE fecha_publicacion < TIMESTAMPTZ '2023-01-01 00:00:00+00') b "
                     "LEFT JOIN"))


def _stable_keys_sql() -> str:
    from paisaje.plans.integrate import INTEGRATION_CTES
    attrs = "nombre_pais, capital, continente, region"
    return f"""
WITH r1 AS (
  SELECT row_number() OVER (ORDER BY {attrs}) AS id_pais, {attrs}
  FROM (WITH {_split_ctes()} SELECT DISTINCT {attrs} FROM integrated)),
r2 AS (WITH {INTEGRATION_CTES} SELECT DISTINCT {attrs} FROM integrated),
kept AS (
  SELECT r1.id_pais, r1.nombre_pais, r1.capital, r1.continente, r1.region,
         EXISTS (SELECT 1 FROM r2 WHERE r2.nombre_pais = r1.nombre_pais AND r2.capital = r1.capital
                 AND r2.continente = r1.continente AND r2.region = r1.region) AS vigente
  FROM r1),
fresh AS (
  SELECT * FROM r2 WHERE NOT EXISTS (
    SELECT 1 FROM r1 WHERE r2.nombre_pais = r1.nombre_pais AND r2.capital = r1.capital
      AND r2.continente = r1.continente AND r2.region = r1.region))
SELECT * FROM kept
UNION ALL
SELECT (SELECT COALESCE(max(id_pais), 0) FROM r1) + row_number() OVER (ORDER BY {attrs}) AS id_pais,
       {attrs}, true AS vigente
FROM fresh"""


STABLE_KEYS_SQL = _stable_keys_sql()


def _yearly_ctes(year: int) -> str:
    from paisaje.plans.integrate import INTEGRATION_CTES
    end = f"TIMESTAMPTZ '{year + 1}-01-01 00:00:00+00'"
    undated = " OR {c} IS NULL" if year == LAST_YEAR else ""
    return (INTEGRATION_CTES
            .replace("FROM costos_turisticos c LEFT JOIN",
                     f"FROM (SELECT * FROM costos_turisticos WHERE registrado_en < {end}"
                     f"{undated.format(c='registrado_en')}) c LEFT JOIN")
            .replace("FROM indice_big_mac b LEFT JOIN",
                     f"FROM (SELECT * FROM indice_big_mac WHERE fecha_publicacion < {end}"
                     f"{undated.format(c='fecha_publicacion')}) b LEFT JOIN"))


def _history_sql() -> str:
    attrs = "nombre_pais, capital, continente, region"
    years = " UNION ALL ".join(
        f"SELECT * FROM (WITH {_yearly_ctes(y)} SELECT DISTINCT {y} AS anio, {attrs} FROM integrated)"
        for y in range(FIRST_YEAR, LAST_YEAR + 1))
    return f"""
WITH built AS ({years}),
runs AS (SELECT *, anio - row_number() OVER (PARTITION BY {attrs} ORDER BY anio) AS grp FROM built)
SELECT {attrs}, CAST(min(anio) AS INTEGER) AS desde,
       CAST(CASE WHEN max(anio) = {LAST_YEAR} THEN NULL ELSE max(anio) END AS INTEGER) AS hasta
FROM runs GROUP BY {attrs}, grp"""


#: Yearly builds as nine filtered integrations, then maximal runs of years.
DIMENSION_HISTORY_SQL = _history_sql()
