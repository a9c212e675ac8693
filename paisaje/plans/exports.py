"""Loading raw exports of the document source into typed collections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paisaje.functions.documents import cost_prices
from paisaje.functions.numeric import nan_to_null
from paisaje.operators.copies import distinct_by_key
from paisaje.sources.tables import COST_CATEGORIES, read_document_export, read_table, table_path


def load_document_exports(spark: SparkSession, costs: str, big_mac: str, target_dir: str) -> DataFrame:
    """Write both exports as the typed tables that integration reads, and return their documents.

    ``costs`` and ``big_mac`` are files or folders with one JSON object per
    line; the tables go to ``target_dir``, which must not hold them yet.
    Replayed documents stay in the tables, as integration allows for them, and
    appear once in the result: one row per collection and ``_id`` with the
    fields of both collections, prices flat and NaN as null.
    """
    for table, path in (("costos_turisticos", costs), ("indice_big_mac", big_mac)):
        read_document_export(spark, path, table).write.parquet(table_path(target_dir, table))
    costos = read_table(spark, target_dir, "costos_turisticos").select(
        F.lit("costos").alias("coleccion"), "_id", "pais", "capital", "continente", "region", "poblacion",
        *cost_prices(), F.col("registrado_en").alias("fecha"))
    precios = read_table(spark, target_dir, "indice_big_mac").select(
        F.lit("big_mac").alias("coleccion"), "_id", "pais",
        nan_to_null(F.col("precio_big_mac_usd")).alias("precio_big_mac_usd"), F.col("fecha_publicacion").alias("fecha"))
    documents = costos.unionByName(precios, allowMissingColumns=True).select(
        "coleccion", "_id", "pais", "capital", "continente", "region", "poblacion", *COST_CATEGORIES,
        "precio_big_mac_usd", "fecha")
    return distinct_by_key(documents, ["coleccion", "_id"])
