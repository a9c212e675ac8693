"""Integration of relational country rows with translated cost and Big Mac documents.

Rules (per column source priority):

* Documents: the country name is translated through the alias dictionary in
  one exact pass; per translated non-null name only the latest cost document
  (``registrado_en``, nulls last, ties by greatest ``_id``) and the latest Big
  Mac document (``fecha_publicacion``, same ties) take part.  NaN is missing.
* Relational rows: each ``paises`` row with each of its ageing records and
  each of its population-and-cost records (left joins; repeats multiply).
* The three sides are full-outer joined on the country name.
* ``capital``, ``continente``, ``region``: relational, else the document.
  ``poblacion``: mean of the present relational populations rounded half to
  even, else the document.  Lodging and transport come from the document;
  food and entertainment from the document, else the relational record.
  Money is rounded half away from zero to cents.
* A row is kept only when all eleven warehouse columns are present.

Plan shape: the document sides are reduced to one row per name with a
partial (map-side) ``max_by`` aggregate, so a country that dominates the
collections never lands whole in one task; the relational side joins on
``id_pais`` twice with one shared partitioning; the completeness filter lets
Catalyst turn both outer joins into inner joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paisaje.functions.documents import flatten_cost_documents
from paisaje.functions.names import translate_column
from paisaje.functions.numeric import mean_present, money, nan_to_null
from paisaje.operators.joins import left_join_splittable
from paisaje.operators.latest import latest_per_key, nulls_last_desc
from paisaje.sources.tables import Sources

#: Warehouse columns of an integrated row, in output order; all are required.
INTEGRATED_COLUMNS = (
    "nombre_pais", "capital", "continente", "region", "poblacion", "tasa_envejecimiento",
    "costo_hospedaje_promedio", "costo_comida_promedio", "costo_transporte_promedio",
    "costo_entretenimiento_promedio", "precio_big_mac",
)
#: The required columns other than the name, in the order diagnostics list them.
REQUIRED_VALUES = INTEGRATED_COLUMNS[1:]
MONEY_COLUMNS = INTEGRATED_COLUMNS[6:]

_COST_DOC_FIELDS = ["_id", "capital", "continente", "region", "poblacion",
                    "hospedaje", "comida", "transporte", "entretenimiento", "registrado_en"]


# ---------------------------------------------------------------- documents

def translated_cost_documents(costos: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Flattened cost documents with ``pais`` translated (one row per stored row)."""
    return translate_column(flatten_cost_documents(costos), "pais", dictionary)


def translated_big_mac_documents(big_mac: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Big Mac documents with ``pais`` translated and NaN prices as null."""
    bm = big_mac.select("_id", "pais", nan_to_null(F.col("precio_big_mac_usd")).alias(
        "precio_big_mac_usd"), "fecha_publicacion")
    return translate_column(bm, "pais", dictionary)


def _latest_translated(docs: DataFrame, dictionary: DataFrame, date_col: str, fields: list[str]) -> DataFrame:
    """Latest document per translated name, translating only one row per spelling.

    Translation is a function of the stored name, so the latest document of
    a translated name is the latest among the latest documents of the
    spellings that translate to it.  The document-scale work is a partial
    aggregate by stored name; the dictionary join and the second aggregate
    then run on one row per spelling.
    """
    order = [*nulls_last_desc(date_col), F.col("_id")]
    per_spelling = latest_per_key(docs, "pais", order, fields)
    return latest_per_key(translate_column(per_spelling, "pais", dictionary), "pais", order, fields)


def latest_cost_documents(costos: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Per translated name, the cost document with the latest ``registrado_en``."""
    return _latest_translated(flatten_cost_documents(costos), dictionary, "registrado_en", _COST_DOC_FIELDS)


def latest_big_mac_documents(big_mac: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Per translated name, the Big Mac document with the latest ``fecha_publicacion``."""
    bm = big_mac.select("_id", "pais", nan_to_null(F.col("precio_big_mac_usd")).alias(
        "precio_big_mac_usd"), "fecha_publicacion")
    return _latest_translated(bm, dictionary, "fecha_publicacion",
                              ["_id", "precio_big_mac_usd", "fecha_publicacion"])


# --------------------------------------------------------------- relational

def relational_rows(paises: DataFrame, ageing: DataFrame, costs: DataFrame) -> DataFrame:
    """Each country with each ageing and each cost record, and its reconciled population.

    ``poblacion_pg`` is the mean of the present populations of the two
    records, rounded half to even; null when both are null.
    """
    a = ageing.select(
        "id_pais",
        F.col("id_registro").alias("id_registro_envejecimiento"),
        F.col("poblacion").alias("poblacion_env"),
        "tasa_de_envejecimiento",
    )
    c = costs.select(
        "id_pais",
        F.col("id_registro").alias("id_registro_costos"),
        F.col("poblacion").alias("poblacion_costos"),
        "costo_promedio_comida",
        "costo_promedio_entretenimiento",
    )
    rel = left_join_splittable(left_join_splittable(paises, a, "id_pais"), c, "id_pais")
    wide = T.DecimalType(38, 18)
    mean = mean_present(F.col("poblacion_env").cast(wide), F.col("poblacion_costos").cast(wide))
    return rel.withColumn("poblacion_pg", F.bround(mean, 0))


def reconcile_population(paises: DataFrame, ageing: DataFrame, costs: DataFrame) -> DataFrame:
    """Relational rows with their reconciled population as ``bigint``."""
    return relational_rows(paises, ageing, costs).select(
        "id_pais", "id_registro_envejecimiento", "id_registro_costos",
        F.col("poblacion_pg").cast(T.LongType()).alias("poblacion_pg"),
    )


# -------------------------------------------------------------- outer join

def outer_join_by_name(rel: DataFrame, cost_docs: DataFrame, big_mac_docs: DataFrame) -> DataFrame:
    """Full outer join of relational rows and chosen documents on the name.

    ``pais`` is the merged join name.  Document columns carry a ``_doc``
    suffix; ``id_costos`` and ``id_big_mac`` are the chosen documents' ids.
    """
    cd = cost_docs.select(
        F.col("pais").alias("__pais_c"),
        F.col("_id").alias("id_costos"),
        *[F.col(c).alias(f"{c}_doc") for c in ("capital", "continente", "region", "poblacion",
                                                 "hospedaje", "comida", "transporte",
                                                 "entretenimiento")],
    )
    bm = big_mac_docs.select(
        F.col("pais").alias("__pais_b"),
        F.col("_id").alias("id_big_mac"),
        "precio_big_mac_usd",
    )
    j = rel.join(cd, F.col("nombre_pais") == F.col("__pais_c"), "full")
    j = j.withColumn("pais", F.coalesce(F.col("nombre_pais"), F.col("__pais_c")))
    j = j.join(bm, F.col("pais") == F.col("__pais_b"), "full")
    return j.withColumn("pais", F.coalesce(F.col("pais"), F.col("__pais_b"))).drop(
        "__pais_c", "__pais_b")


def _reconciled_columns(typed: bool) -> list[Column]:
    """Source-priority rules; ``typed`` casts to warehouse types (ANSI casts fail on overflow)."""
    if typed:
        def cash(c: str) -> Column:
            return money(F.col(c))
        poblacion = F.coalesce(F.col("poblacion_pg").cast(T.LongType()), F.col("poblacion_doc"))
        food_rel = F.col("costo_promedio_comida")
        fun_rel = F.col("costo_promedio_entretenimiento")
    else:
        def cash(c: str) -> Column:
            return F.round(F.col(c), 2)
        poblacion = F.coalesce(F.col("poblacion_pg"), F.col("poblacion_doc").cast(T.DecimalType(30, 2)))
        food_rel = F.col("costo_promedio_comida").cast(T.DoubleType())
        fun_rel = F.col("costo_promedio_entretenimiento").cast(T.DoubleType())
    return [
        F.col("pais").alias("nombre_pais"),
        F.coalesce(F.col("capital"), F.col("capital_doc")).alias("capital"),
        F.coalesce(F.col("continente"), F.col("continente_doc")).alias("continente"),
        F.coalesce(F.col("region"), F.col("region_doc")).alias("region"),
        poblacion.alias("poblacion"),
        F.col("tasa_de_envejecimiento").alias("tasa_envejecimiento"),
        cash("hospedaje_doc").alias("costo_hospedaje_promedio"),
        F.coalesce(cash("comida_doc"), food_rel).alias("costo_comida_promedio"),
        cash("transporte_doc").alias("costo_transporte_promedio"),
        F.coalesce(cash("entretenimiento_doc"), fun_rel).alias("costo_entretenimiento_promedio"),
        cash("precio_big_mac_usd").alias("precio_big_mac"),
    ]


def complete(c: list[str] = list(INTEGRATED_COLUMNS)) -> Column:
    """All listed columns non-null; empty strings count as values."""
    cond = F.lit(True)
    for name in c:
        cond = cond & F.col(name).isNotNull()
    return cond


def joined_sources(s: Sources) -> DataFrame:
    """The outer join by name of a source folder's relational rows and chosen documents."""
    rel = relational_rows(s.paises, s.indicadores_envejecimiento, s.indicadores_poblacion_costos)
    return outer_join_by_name(
        rel,
        latest_cost_documents(s.costos_turisticos, s.traducciones),
        latest_big_mac_documents(s.indice_big_mac, s.traducciones),
    )


def integrate(paises: DataFrame, ageing: DataFrame, costs: DataFrame, costos: DataFrame,
              big_mac: DataFrame, dictionary: DataFrame, typed: bool = True) -> DataFrame:
    """Complete, reconciled rows ready for the warehouse (the eleven columns)."""
    rel = relational_rows(paises, ageing, costs)
    joined = outer_join_by_name(rel, latest_cost_documents(costos, dictionary),
                                latest_big_mac_documents(big_mac, dictionary))
    return joined.select(*_reconciled_columns(typed)).where(complete())


def integrated_from(s: Sources, typed: bool = True, unify_names: bool = False) -> DataFrame:
    """Integrated rows of a source folder (``typed`` casts to warehouse types).

    ``unify_names`` translates the relational names as well, so that names in
    both languages meet; relational rows that end in one name all stay.
    """
    paises = translate_column(s.paises, "nombre_pais", s.traducciones) if unify_names else s.paises
    return integrate(paises, s.indicadores_envejecimiento, s.indicadores_poblacion_costos,
                     s.costos_turisticos, s.indice_big_mac, s.traducciones, typed=typed)


# --------------------------------------------------------------------- jobs

def integrate_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """Complete, reconciled country rows from the six sources."""
    return integrated_from(Sources(spark, source_dir))


def integration_lineage(spark: SparkSession, source_dir: str) -> DataFrame:
    """The records behind each integrated row, and the source of every value that two sources can give."""
    def origin(column: str, first: str, source: str) -> Column:
        other = "documento" if source == "relacional" else "relacional"
        return F.when(F.col(first).isNotNull(), source).otherwise(other).alias(f"origen_{column}")

    records = ["id_pais", "id_registro_envejecimiento", "id_registro_costos", "id_costos", "id_big_mac"]
    origins = [origin(c, c, "relacional") for c in ("capital", "continente", "region")] + [
        origin("poblacion", "poblacion_pg", "relacional"), origin("comida", "comida_doc", "documento"),
        origin("entretenimiento", "entretenimiento_doc", "documento")]
    joined = joined_sources(Sources(spark, source_dir)).select(*records, *_reconciled_columns(typed=True), *origins)
    return joined.where(complete()).drop(*INTEGRATED_COLUMNS)


def reconcile_population_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each relational row with its two populations combined into one."""
    s = Sources(spark, source_dir)
    return reconcile_population(s.paises, s.indicadores_envejecimiento, s.indicadores_poblacion_costos)


def outer_integrate_by_name(spark: SparkSession, source_dir: str) -> DataFrame:
    """The full outer join by name, before reconciliation and the completeness filter."""
    j = joined_sources(Sources(spark, source_dir))
    return j.select("pais", "id_pais", "id_registro_envejecimiento", "id_registro_costos",
                    "id_costos", "id_big_mac")


def incomplete_rows_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Joined rows the completeness filter drops, with the required values each lacks."""
    j = joined_sources(Sources(spark, source_dir))
    rec = j.select("id_pais", "id_registro_envejecimiento", "id_registro_costos",
                   *_reconciled_columns(typed=False))
    missing = F.filter(
        F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in REQUIRED_VALUES]),
        lambda x: x.isNotNull(),
    )
    dropped = rec.where(~complete()).withColumn("faltantes", missing)
    # A null join name alone cannot happen (every side carries one), so faltantes is non-empty.
    return dropped.select(F.col("nombre_pais").alias("pais"), "id_pais",
                          "id_registro_envejecimiento", "id_registro_costos", "faltantes")


def source_conflict_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Attributes where the relational row and the chosen cost document disagree."""
    j = joined_sources(Sources(spark, source_dir)).where(
        F.col("id_pais").isNotNull() & F.col("id_costos").isNotNull())
    pairs = F.explode(F.array(*[
        F.struct(F.lit(c).alias("columna"), F.col(c).alias("valor_relacional"),
                 F.col(f"{c}_doc").alias("valor_documento"))
        for c in ("capital", "continente", "region")
    ])).alias("p")
    exploded = j.select("id_pais", pairs).select("id_pais", "p.*")
    return exploded.where(
        F.col("valor_relacional").isNotNull() & F.col("valor_documento").isNotNull()
        & (F.col("valor_relacional") != F.col("valor_documento"))
    ).distinct()  # fan-out repeats are identical rows


def population_source_gap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Relational population against the chosen cost document's, flagging gaps over 10%."""
    s = Sources(spark, source_dir)
    rel = relational_rows(s.paises, s.indicadores_envejecimiento, s.indicadores_poblacion_costos)
    docs = latest_cost_documents(s.costos_turisticos, s.traducciones).where(
        F.col("poblacion").isNotNull()).select(
        F.col("pais").alias("nombre_pais"), F.col("poblacion").alias("poblacion_documento"))
    pairs = rel.where(F.col("poblacion_pg").isNotNull()).select(
        "id_pais", "nombre_pais", F.col("poblacion_pg").cast(T.LongType()).alias("poblacion_pg"),
    ).distinct().join(docs, "nombre_pais")
    gap = F.when(
        F.col("poblacion_pg") != 0,
        F.abs(F.col("poblacion_documento") - F.col("poblacion_pg")).cast(T.DoubleType())
        / F.col("poblacion_pg").cast(T.DoubleType()),
    )
    return pairs.select(
        "id_pais", "poblacion_pg", "poblacion_documento", gap.alias("diferencia_relativa"),
    ).withColumn("alerta", F.coalesce(F.col("diferencia_relativa") > 0.1, F.lit(False)))


# ------------------------------------------------------------ DuckDB checks

#: Integration rules as DuckDB SQL over the source tables (views named like
#: the tables).  Shared CTEs; the per-job SQL below selects from them.
INTEGRATION_CTES = """
cost_docs AS (
  SELECT COALESCE(t.nombre_destino, c.pais) AS pais, c._id, c.capital, c.continente, c.region,
         c.poblacion, c.registrado_en,
         CASE WHEN isnan(c.costos_diarios_estimados_en_dolares.hospedaje.precio_promedio_usd) THEN NULL
              ELSE c.costos_diarios_estimados_en_dolares.hospedaje.precio_promedio_usd END AS hospedaje,
         CASE WHEN isnan(c.costos_diarios_estimados_en_dolares.comida.precio_promedio_usd) THEN NULL
              ELSE c.costos_diarios_estimados_en_dolares.comida.precio_promedio_usd END AS comida,
         CASE WHEN isnan(c.costos_diarios_estimados_en_dolares.transporte.precio_promedio_usd) THEN NULL
              ELSE c.costos_diarios_estimados_en_dolares.transporte.precio_promedio_usd END AS transporte,
         CASE WHEN isnan(c.costos_diarios_estimados_en_dolares.entretenimiento.precio_promedio_usd) THEN NULL
              ELSE c.costos_diarios_estimados_en_dolares.entretenimiento.precio_promedio_usd END AS entretenimiento
  FROM costos_turisticos c LEFT JOIN traducciones t ON c.pais = t.nombre_origen),
chosen_cost AS (
  SELECT * FROM cost_docs WHERE pais IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY pais ORDER BY registrado_en DESC NULLS LAST, _id DESC) = 1),
big_mac_docs AS (
  SELECT COALESCE(t.nombre_destino, b.pais) AS pais, b._id, b.fecha_publicacion,
         CASE WHEN isnan(b.precio_big_mac_usd) THEN NULL ELSE b.precio_big_mac_usd END AS precio_big_mac_usd
  FROM indice_big_mac b LEFT JOIN traducciones t ON b.pais = t.nombre_origen),
chosen_big_mac AS (
  SELECT * FROM big_mac_docs WHERE pais IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY pais ORDER BY fecha_publicacion DESC NULLS LAST, _id DESC) = 1),
relational AS (
  SELECT p.id_pais, p.nombre_pais, p.capital, p.continente, p.region,
         e.id_registro AS id_registro_envejecimiento, e.tasa_de_envejecimiento,
         k.id_registro AS id_registro_costos, k.costo_promedio_comida, k.costo_promedio_entretenimiento,
         CAST(round_even(
           (COALESCE(CAST(e.poblacion AS DOUBLE), 0) + COALESCE(CAST(k.poblacion AS DOUBLE), 0))
           / NULLIF((CASE WHEN e.poblacion IS NULL THEN 0 ELSE 1 END)
                    + (CASE WHEN k.poblacion IS NULL THEN 0 ELSE 1 END), 0), 0) AS BIGINT) AS poblacion_pg
  FROM paises p
  LEFT JOIN indicadores_envejecimiento e ON e.id_pais = p.id_pais
  LEFT JOIN indicadores_poblacion_costos k ON k.id_pais = p.id_pais),
joined AS (
  SELECT COALESCE(r.nombre_pais, c.pais, b.pais) AS pais, r.*,
         c._id AS id_costos, c.capital AS capital_doc, c.continente AS continente_doc,
         c.region AS region_doc, c.poblacion AS poblacion_doc, c.hospedaje, c.comida, c.transporte,
         c.entretenimiento, b._id AS id_big_mac, b.precio_big_mac_usd
  FROM relational r
  FULL OUTER JOIN chosen_cost c ON r.nombre_pais = c.pais
  FULL OUTER JOIN chosen_big_mac b ON COALESCE(r.nombre_pais, c.pais) = b.pais),
reconciled AS (
  SELECT pais AS nombre_pais, id_pais, id_registro_envejecimiento, id_registro_costos, id_costos,
         COALESCE(capital, capital_doc) AS capital,
         COALESCE(continente, continente_doc) AS continente,
         COALESCE(region, region_doc) AS region,
         COALESCE(poblacion_pg, poblacion_doc) AS poblacion,
         tasa_de_envejecimiento AS tasa_envejecimiento,
         CAST(round(hospedaje, 2) AS DECIMAL(10,2)) AS costo_hospedaje_promedio,
         COALESCE(CAST(round(comida, 2) AS DECIMAL(10,2)), costo_promedio_comida) AS costo_comida_promedio,
         CAST(round(transporte, 2) AS DECIMAL(10,2)) AS costo_transporte_promedio,
         COALESCE(CAST(round(entretenimiento, 2) AS DECIMAL(10,2)), costo_promedio_entretenimiento)
           AS costo_entretenimiento_promedio,
         CAST(round(precio_big_mac_usd, 2) AS DECIMAL(10,2)) AS precio_big_mac
  FROM joined),
integrated AS (
  SELECT nombre_pais, capital, continente, region, poblacion, tasa_envejecimiento,
         costo_hospedaje_promedio, costo_comida_promedio, costo_transporte_promedio,
         costo_entretenimiento_promedio, precio_big_mac
  FROM reconciled
  WHERE nombre_pais IS NOT NULL AND capital IS NOT NULL AND continente IS NOT NULL
    AND region IS NOT NULL AND poblacion IS NOT NULL AND tasa_envejecimiento IS NOT NULL
    AND costo_hospedaje_promedio IS NOT NULL AND costo_comida_promedio IS NOT NULL
    AND costo_transporte_promedio IS NOT NULL AND costo_entretenimiento_promedio IS NOT NULL
    AND precio_big_mac IS NOT NULL)
"""

INTEGRATED_ROWS_SQL = "WITH " + INTEGRATION_CTES + "SELECT * FROM integrated"

LINEAGE_SQL = ("WITH " + INTEGRATION_CTES + """
SELECT j.id_pais, j.id_registro_envejecimiento, j.id_registro_costos, j.id_costos, j.id_big_mac,
       CASE WHEN j.capital IS NULL THEN 'documento' ELSE 'relacional' END AS origen_capital,
       CASE WHEN j.continente IS NULL THEN 'documento' ELSE 'relacional' END AS origen_continente,
       CASE WHEN j.region IS NULL THEN 'documento' ELSE 'relacional' END AS origen_region,
       CASE WHEN j.poblacion_pg IS NULL THEN 'documento' ELSE 'relacional' END AS origen_poblacion,
       CASE WHEN j.comida IS NULL THEN 'relacional' ELSE 'documento' END AS origen_comida,
       CASE WHEN j.entretenimiento IS NULL THEN 'relacional' ELSE 'documento' END AS origen_entretenimiento
FROM joined j
WHERE j.pais IS NOT NULL AND coalesce(j.capital, j.capital_doc) IS NOT NULL
  AND coalesce(j.continente, j.continente_doc) IS NOT NULL AND coalesce(j.region, j.region_doc) IS NOT NULL
  AND coalesce(j.poblacion_pg, j.poblacion_doc) IS NOT NULL AND j.tasa_de_envejecimiento IS NOT NULL
  AND j.hospedaje IS NOT NULL AND j.transporte IS NOT NULL AND j.precio_big_mac_usd IS NOT NULL
  AND (j.comida IS NOT NULL OR j.costo_promedio_comida IS NOT NULL)
  AND (j.entretenimiento IS NOT NULL OR j.costo_promedio_entretenimiento IS NOT NULL)""")

RECONCILED_POPULATION_SQL = ("WITH " + INTEGRATION_CTES + """
SELECT id_pais, id_registro_envejecimiento, id_registro_costos, poblacion_pg FROM relational""")

OUTER_JOIN_BY_NAME_SQL = ("WITH " + INTEGRATION_CTES + """
SELECT pais, id_pais, id_registro_envejecimiento, id_registro_costos, id_costos, id_big_mac FROM joined""")

SOURCE_CONFLICTS_SQL = ("WITH " + INTEGRATION_CTES + """,
pairs AS (
  SELECT id_pais, 'capital' AS columna, capital AS valor_relacional, capital_doc AS valor_documento
    FROM joined WHERE id_pais IS NOT NULL AND id_costos IS NOT NULL
  UNION ALL
  SELECT id_pais, 'continente', continente, continente_doc
    FROM joined WHERE id_pais IS NOT NULL AND id_costos IS NOT NULL
  UNION ALL
  SELECT id_pais, 'region', region, region_doc
    FROM joined WHERE id_pais IS NOT NULL AND id_costos IS NOT NULL)
SELECT DISTINCT id_pais, columna, valor_relacional, valor_documento FROM pairs
WHERE valor_relacional IS NOT NULL AND valor_documento IS NOT NULL
  AND valor_relacional <> valor_documento""")

POPULATION_GAP_SQL = ("WITH " + INTEGRATION_CTES + """,
pairs AS (
  SELECT DISTINCT r.id_pais, r.poblacion_pg, c.poblacion AS poblacion_documento
  FROM relational r JOIN chosen_cost c ON r.nombre_pais = c.pais
  WHERE r.poblacion_pg IS NOT NULL AND c.poblacion IS NOT NULL)
SELECT id_pais, poblacion_pg, poblacion_documento,
       CASE WHEN poblacion_pg <> 0
            THEN abs(CAST(poblacion_documento AS DOUBLE) - CAST(poblacion_pg AS DOUBLE))
                 / CAST(poblacion_pg AS DOUBLE) END AS diferencia_relativa,
       COALESCE(CASE WHEN poblacion_pg <> 0
            THEN abs(CAST(poblacion_documento AS DOUBLE) - CAST(poblacion_pg AS DOUBLE))
                 / CAST(poblacion_pg AS DOUBLE) END > 0.1, false) AS alerta
FROM pairs""")

INCOMPLETE_ROWS_SQL = ("WITH " + INTEGRATION_CTES + """
SELECT nombre_pais AS pais, id_pais, id_registro_envejecimiento, id_registro_costos,
       list_filter([CASE WHEN capital IS NULL THEN 'capital' END,
                    CASE WHEN continente IS NULL THEN 'continente' END,
                    CASE WHEN region IS NULL THEN 'region' END,
                    CASE WHEN poblacion IS NULL THEN 'poblacion' END,
                    CASE WHEN tasa_envejecimiento IS NULL THEN 'tasa_envejecimiento' END,
                    CASE WHEN costo_hospedaje_promedio IS NULL THEN 'costo_hospedaje_promedio' END,
                    CASE WHEN costo_comida_promedio IS NULL THEN 'costo_comida_promedio' END,
                    CASE WHEN costo_transporte_promedio IS NULL THEN 'costo_transporte_promedio' END,
                    CASE WHEN costo_entretenimiento_promedio IS NULL THEN 'costo_entretenimiento_promedio' END,
                    CASE WHEN precio_big_mac IS NULL THEN 'precio_big_mac' END], lambda x: x IS NOT NULL) AS faltantes
FROM reconciled
WHERE NOT (nombre_pais IS NOT NULL AND capital IS NOT NULL AND continente IS NOT NULL
    AND region IS NOT NULL AND poblacion IS NOT NULL AND tasa_envejecimiento IS NOT NULL
    AND costo_hospedaje_promedio IS NOT NULL AND costo_comida_promedio IS NOT NULL
    AND costo_transporte_promedio IS NOT NULL AND costo_entretenimiento_promedio IS NOT NULL
    AND precio_big_mac IS NOT NULL)""")
