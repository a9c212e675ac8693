"""Jobs that audit the alias dictionary and the spelling of country names."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paisaje.functions.names import name_key, translate_column
from paisaje.operators.graph import connected_components, follow_chains
from paisaje.operators.similar import nearest_names, slips
from paisaje.session import job_folder
from paisaje.sources.tables import Sources


def dictionary_collisions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Destinations reached from several origins: translations that merge countries."""
    t = Sources(spark, source_dir).traducciones
    return t.groupBy("nombre_destino").agg(
        F.array_sort(F.collect_list("nombre_origen")).alias("origenes"),
        F.count(F.lit(1)).alias("n"),
    ).where(F.col("n") >= 2)


def names_translated_away(spark: SparkSession, source_dir: str) -> DataFrame:
    """Relational names the dictionary maps to another name, so no document can match them."""
    s = Sources(spark, source_dir)
    return s.paises.select("id_pais", "nombre_pais").join(
        s.traducciones, F.col("nombre_pais") == F.col("nombre_origen")).where(
        F.col("nombre_destino") != F.col("nombre_pais")).select("id_pais", "nombre_pais", "nombre_destino")


def resolve_alias_chains(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each dictionary entry followed to its final name, with cycle detection."""
    t = Sources(spark, source_dir).traducciones
    walks = follow_chains(t, "nombre_origen", "nombre_destino")
    return walks.select(F.col("start").alias("nombre_origen"), F.col("final").alias("nombre_final"),
                        F.col("steps").cast("int").alias("pasos"), F.col("cycle").alias("ciclo"))


def alias_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Connected components of the undirected alias graph."""
    t = Sources(spark, source_dir).traducciones
    names = t.select(F.col("nombre_origen").alias("vertex")).unionByName(
        t.select(F.col("nombre_destino").alias("vertex"))).distinct()
    edges = t.where(F.col("nombre_origen") != F.col("nombre_destino"))
    labelled = connected_components(edges, "nombre_origen", "nombre_destino")
    everyone = names.join(labelled, "vertex", "left").select(
        "vertex", F.coalesce(F.col("component"), F.col("vertex")).alias("component"))
    sizes = everyone.groupBy("component").agg(F.count(F.lit(1)).alias("tamano"))
    return everyone.join(sizes, "component").select(
        F.col("vertex").alias("nombre"), F.col("component").alias("componente"),
        F.col("tamano").cast("bigint"))


def all_source_names(s: Sources) -> DataFrame:
    """Every distinct non-null country spelling of the sources and the dictionary."""
    return (s.paises.select(F.col("nombre_pais").alias("nombre"))
            .unionByName(s.costos_turisticos.select(F.col("pais").alias("nombre")))
            .unionByName(s.indice_big_mac.select(F.col("pais").alias("nombre")))
            .unionByName(s.traducciones.select(F.col("nombre_origen").alias("nombre")))
            .unionByName(s.traducciones.select(F.col("nombre_destino").alias("nombre")))
            .where(F.col("nombre").isNotNull()).distinct())


def name_variant_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Names that differ only by case, accents, Unicode form or white space.

    The folding key is computed once per distinct spelling (an Arrow-batched
    UDF over the de-duplicated names), then spellings are grouped by key.
    """
    names = all_source_names(Sources(spark, source_dir))
    keyed = names.withColumn("clave", name_key(F.col("nombre")))
    return keyed.groupBy("clave").agg(
        F.array_sort(F.collect_list("nombre")).alias("variantes"),
        F.count(F.lit(1)).alias("n"),
    ).where(F.col("n") >= 2)


DICTIONARY_COLLISIONS_SQL = """
SELECT nombre_destino, list_sort(list(nombre_origen)) AS origenes, count(*) AS n
FROM traducciones GROUP BY nombre_destino HAVING count(*) >= 2"""

NAMES_TRANSLATED_AWAY_SQL = """
SELECT p.id_pais, p.nombre_pais, t.nombre_destino
FROM paises p JOIN traducciones t ON t.nombre_origen = p.nombre_pais
WHERE t.nombre_destino <> p.nombre_pais"""

ALIAS_CHAINS_SQL = """
WITH RECURSIVE walk(start, cur, visited, steps, cycle, done) AS (
  SELECT nombre_origen, nombre_origen, [nombre_origen], 0, false, false FROM traducciones
  UNION ALL
  SELECT w.start,
         CASE WHEN t.nombre_origen IS NULL THEN w.cur ELSE t.nombre_destino END,
         list_append(w.visited, t.nombre_destino),
         CASE WHEN t.nombre_origen IS NULL OR list_contains(w.visited, t.nombre_destino)
              THEN w.steps ELSE w.steps + 1 END,
         t.nombre_origen IS NOT NULL AND list_contains(w.visited, t.nombre_destino),
         t.nombre_origen IS NULL OR list_contains(w.visited, t.nombre_destino)
  FROM walk w LEFT JOIN traducciones t ON t.nombre_origen = w.cur
  WHERE NOT w.done)
SELECT start AS nombre_origen, CASE WHEN cycle THEN NULL ELSE cur END AS nombre_final,
       CAST(steps AS INTEGER) AS pasos, cycle AS ciclo
FROM walk WHERE done"""


def _tokens(key):
    return F.array_distinct(F.filter(F.split(key, " "), lambda t: F.length(t) > 0))


def name_match_suggestions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Best relational country for each translated document name that matches none exactly.

    Candidates never come from all pairs.  A document name is paired with the
    relational names that differ from it by case, accents or white space
    (method 'forma') or by up to two typing slips ('errata').  A name without
    any is paired with those containing its rarest word, the one shared by the
    fewest relational names ('token'); they score less than any similar name.
    The score is 1 - slips / longer length of the folded names.
    Returns (pais_documento, documentos, id_pais, nombre_pais, puntaje, metodo)
    for the best candidate of each name (ties: smallest id_pais).
    """
    s = Sources(spark, source_dir)
    spellings = s.costos_turisticos.select("_id", "pais").unionByName(
        s.indice_big_mac.select("_id", "pais")).where(F.col("pais").isNotNull()).groupBy("pais").agg(
        F.count(F.lit(1)).alias("__n"))
    translated = translate_column(spellings, "pais", s.traducciones).groupBy("pais").agg(
        F.sum("__n").alias("documentos"))
    names = s.paises.select("id_pais", "nombre_pais")
    unmatched = translated.join(names, F.col("pais") == F.col("nombre_pais"), "left_anti")
    asked = unmatched.withColumn("clave", name_key(F.col("pais"))).checkpoint()
    known = names.withColumn("similar", name_key(F.col("nombre_pais"))).checkpoint()
    near = nearest_names(asked, known.select(F.col("similar").alias("clave")), "clave").withColumn(
        "metodo", F.when(F.col("distance") == 0, "forma").otherwise("errata"))

    words = known.select("similar", F.explode(_tokens(F.col("similar"))).alias("__t")).distinct()
    frequency = words.groupBy("__t").agg(F.count(F.lit(1)).alias("__f"))
    others = asked.join(near, "clave", "left_anti")
    rarest = others.select("clave", F.explode(_tokens(F.col("clave"))).alias("__t")).distinct().join(frequency, "__t").groupBy(
        "clave").agg(F.min(F.struct("__f", "__t"))["__t"].alias("__t"))
    by_word = rarest.join(words, "__t").select("clave", "similar").withColumn(
        "distance", slips(F.col("clave"), F.col("similar"))).withColumn("metodo", F.lit("token"))
    score = 1 - F.col("distance") / F.greatest(F.char_length("clave"), F.char_length("similar"))
    order = F.struct(-score, "metodo", "id_pais")
    best = near.unionByName(by_word).join(known, "similar").groupBy("clave").agg(F.min_by(
        F.struct("id_pais", "nombre_pais", score.alias("puntaje"), "metodo"), order).alias("best"))
    return asked.join(best, "clave").select(F.col("pais").alias("pais_documento"), "documentos", "best.*")


def resolve_names(received: DataFrame, paises: DataFrame, dictionary: DataFrame) -> DataFrame:
    """The country meant by each hand-typed name, with its distance and the number of countries in question.

    A name stands for the country that bears it or that an alias of that
    spelling leads to.  An identical name wins over a similar one, fewer
    slips over more, and a country's own name over an alias.  Where several
    countries are left, none is chosen.
    """
    own = paises.select(F.col("nombre_pais").alias("conocido"), "id_pais", F.lit(False).alias("alias"))
    aliases = dictionary.join(paises, F.col("nombre_destino") == F.col("nombre_pais")).select(
        F.col("nombre_origen"), "id_pais", F.lit(True))
    known = own.unionAll(aliases).withColumn("similar", name_key(F.col("conocido"))).checkpoint()
    names = received.select("nombre").where(F.col("nombre").isNotNull()).distinct().withColumn(
        "clave", name_key(F.col("nombre"))).checkpoint()
    near = nearest_names(names, known.select(F.col("similar").alias("clave")), "clave")
    order = ["distinto", "distance", "alias"]
    best = names.join(near, "clave").join(known, "similar").withColumn(
        "distinto", F.col("nombre") != F.col("conocido")).groupBy("nombre", *order).agg(
        F.count_distinct("id_pais").alias("candidatos"), F.min("id_pais").alias("id_pais")).groupBy("nombre").agg(
        F.min(F.struct(*order, "candidatos", "id_pais")).alias("best"))
    found = F.coalesce("best.candidatos", F.lit(0).cast("bigint"))
    return received.join(best, "nombre", "left").select(
        "id_nombre", "nombre", F.when(found == 1, F.col("best.id_pais")).alias("id_pais"),
        F.col("best.distance").alias("distancia"), found.alias("candidatos"),
        F.when(found == 1, "asignado").when(found > 1, "ambiguo").otherwise("desconocido").alias("estado"))


def resolve_received_names(spark: SparkSession, source_dir: str, review_dir: str | None = None) -> DataFrame:
    """Every received name with its country; ambiguous and unknown ones also go to a review list."""
    s = Sources(spark, source_dir)
    resolved = resolve_names(s.nombres_recibidos, s.paises, s.traducciones).checkpoint()
    folder = review_dir or f"{job_folder(spark, 'name-review', source_dir)}/{uuid.uuid4().hex}"
    resolved.where(F.col("estado") != "asignado").write.parquet(folder)
    return resolved


ALIAS_COMPONENTS_SQL = """
WITH RECURSIVE e AS (
  SELECT nombre_origen AS a, nombre_destino AS b FROM traducciones WHERE nombre_origen <> nombre_destino
  UNION SELECT nombre_destino, nombre_origen FROM traducciones WHERE nombre_origen <> nombre_destino),
v AS (SELECT nombre_origen AS n FROM traducciones UNION SELECT nombre_destino FROM traducciones),
reach(n, m) AS (SELECT n, n FROM v UNION SELECT r.n, e.b FROM reach r JOIN e ON r.m = e.a)
SELECT n AS nombre, min(m) AS componente, count(*) AS tamano FROM reach GROUP BY n"""


#: A country is proven for a name by this many documents, and by more than half of the name's documents.
LEAST_PROOF = 3


def repair_dictionary(documents: DataFrame, paises: DataFrame, dictionary: DataFrame) -> DataFrame:
    """The dictionary corrected and completed: a name belongs to the country whose places its documents state.

    A document supports every country with its capital, continent and region.
    The country proven for a name is the one most of its documents support,
    see LEAST_PROOF.  Entries without proof stay as they are.
    """
    places = ["capital", "continente", "region"]
    stated = documents.select("_id", "pais", *places).dropna(subset=["pais", *places]).distinct().groupBy(
        "pais", *places).agg(F.count(F.lit(1)).alias("n")).checkpoint()
    totals = stated.groupBy("pais").agg(F.sum("n").alias("documentos"))
    support = stated.join(paises.select("nombre_pais", *places).distinct(), places).where(
        F.col("nombre_pais").isNotNull()).groupBy("pais", "nombre_pais").agg(F.sum("n").alias("apoyo")).checkpoint()
    # A country supported by more than half may still share its place with another one.
    proven = support.join(totals, "pais").where((F.col("apoyo") >= LEAST_PROOF) & (2 * F.col("apoyo") > F.col("documentos")))
    leading = proven.groupBy("pais", "apoyo").agg(F.count(F.lit(1)).alias("n"), F.min("nombre_pais").alias("probado")).groupBy(
        "pais").agg(F.max_by(F.struct("n", "probado"), "apoyo").alias("best")).where("best.n = 1").select(
        F.col("pais").alias("nombre_origen"), F.col("best.probado").alias("probado"))

    entries = dictionary.select("nombre_origen", F.col("nombre_destino").alias("anterior")).join(
        leading, "nombre_origen", "full").where(F.col("anterior").isNotNull() | (F.col("probado") != F.col("nombre_origen")))
    change = F.when(F.col("probado").isNull(), "sin prueba").when(F.col("anterior").isNull(), "nueva").when(
        F.col("probado") == F.col("anterior"), "confirmada").otherwise("corregida")
    repaired = entries.select("nombre_origen", "anterior", F.coalesce("probado", "anterior").alias("nombre_destino"),
                              change.alias("cambio"))
    none = F.lit(0).cast("bigint")
    return repaired.join(totals.withColumnRenamed("pais", "nombre_origen"), "nombre_origen", "left").join(
        support.select(F.col("pais").alias("nombre_origen"), F.col("nombre_pais").alias("nombre_destino"), "apoyo"),
        ["nombre_origen", "nombre_destino"], "left").select(
        "nombre_origen", "anterior", "nombre_destino", "cambio", F.coalesce("documentos", none).alias("documentos"),
        F.coalesce("apoyo", none).alias("apoyo"))


def repair_name_dictionary(spark: SparkSession, source_dir: str, repaired_dir: str | None = None) -> DataFrame:
    """Every entry of the repaired dictionary with its evidence.

    The dictionary itself is written as ``traducciones.parquet`` into a new
    folder, in the form in which a refresh reads it from a source folder.
    """
    s = Sources(spark, source_dir)
    repaired = repair_dictionary(s.costos_turisticos, s.paises, s.traducciones).checkpoint()
    folder = repaired_dir or f"{job_folder(spark, 'repaired-dictionary', source_dir)}/{uuid.uuid4().hex}"
    repaired.select("nombre_origen", "nombre_destino").write.parquet(f"{folder}/traducciones.parquet")
    return repaired


REPAIRED_DICTIONARY_SQL = """
WITH d AS (SELECT DISTINCT _id, pais, capital, continente, region FROM costos_turisticos
           WHERE pais IS NOT NULL AND capital IS NOT NULL AND continente IS NOT NULL AND region IS NOT NULL),
total AS (SELECT pais, count(*) AS documentos FROM d GROUP BY pais),
s AS (SELECT d.pais, p.nombre_pais, count(DISTINCT d._id) AS apoyo FROM d JOIN paises p USING (capital, continente, region)
      WHERE p.nombre_pais IS NOT NULL GROUP BY ALL),
proven AS (SELECT s.pais, s.nombre_pais FROM s JOIN total USING (pais)
           WHERE apoyo >= 3 AND 2 * apoyo > documentos AND NOT EXISTS (
             SELECT 1 FROM s o WHERE o.pais = s.pais AND o.nombre_pais <> s.nombre_pais AND o.apoyo >= s.apoyo)),
e AS (SELECT coalesce(t.nombre_origen, p.pais) AS nombre_origen, t.nombre_destino AS anterior, p.nombre_pais AS probado
      FROM traducciones t FULL JOIN proven p ON p.pais = t.nombre_origen
      WHERE t.nombre_origen IS NOT NULL OR p.pais <> p.nombre_pais)
SELECT e.nombre_origen, anterior, coalesce(probado, anterior) AS nombre_destino,
       CASE WHEN probado IS NULL THEN 'sin prueba' WHEN anterior IS NULL THEN 'nueva'
            WHEN probado = anterior THEN 'confirmada' ELSE 'corregida' END AS cambio,
       coalesce(documentos, 0) AS documentos, coalesce(apoyo, 0) AS apoyo
FROM e LEFT JOIN total ON total.pais = e.nombre_origen
LEFT JOIN s ON s.pais = e.nombre_origen AND s.nombre_pais = coalesce(probado, anterior)"""
