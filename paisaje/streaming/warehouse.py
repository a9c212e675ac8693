"""Incremental warehouse maintenance from the two document streams.

Both collections are read as one stream (a tagged union).  Each micro-batch:

1. folds its documents into two state tables holding the latest cost and
   Big Mac document per translated name;
2. re-integrates only the names the batch touched (relational rows of those
   names with their latest documents);
3. replaces those names' dimension and fact rows, numbering new rows after
   the current maximum ids, and publishes dimension and fact together as
   one version, so readers never see a fact without its dimension row.

A batch replayed after a restart finds its commit and is skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paisaje.functions.documents import cost_prices
from paisaje.functions.names import translate_column
from paisaje.functions.numeric import nan_to_null
from paisaje.operators.keys import dense_ids
from paisaje.operators.latest import latest_per_key
from paisaje.plans.integrate import (INTEGRATED_ROWS_SQL, _reconciled_columns, complete, outer_join_by_name,
                                     relational_rows)
from paisaje.plans.warehouse import DIMENSION_COLUMNS, MEASURES
from paisaje.session import job_folder
from paisaje.sources.tables import COST_CATEGORIES, Sources
from paisaje.sources.warehouse_store import DIMENSION, FACT, WarehouseStore
from paisaje.streaming.io import KeyedTable, document_stream, run_to_completion

COST_STATE = T.StructType([
    T.StructField("pais", T.StringType()), T.StructField("_id", T.StringType()),
    T.StructField("registrado_en", T.TimestampType()),
    *[T.StructField(c, T.StringType() if c in ("capital", "continente", "region") else T.LongType())
      for c in ("capital", "continente", "region", "poblacion")],
    *[T.StructField(c, T.DoubleType()) for c in COST_CATEGORIES]])
BIG_MAC_STATE = T.StructType([
    T.StructField("pais", T.StringType()), T.StructField("_id", T.StringType()),
    T.StructField("precio_big_mac_usd", T.DoubleType()), T.StructField("fecha_publicacion", T.TimestampType())])

_COST_FIELDS = ["_id", "registrado_en", "capital", "continente", "region", "poblacion", *COST_CATEGORIES]
_BM_FIELDS = ["_id", "precio_big_mac_usd", "fecha_publicacion"]


def _tagged_stream(spark: SparkSession, source_dir: str, max_files: int | None = None) -> DataFrame:
    s = Sources(spark, source_dir)
    costs = document_stream(spark, source_dir, "costos_turisticos", max_files).select(
        F.lit("costos").alias("coleccion"), "_id", "pais", "registrado_en", "capital", "continente", "region",
        "poblacion", *cost_prices(), F.lit(None).cast("double").alias("precio_big_mac_usd"),
        F.lit(None).cast("timestamp").alias("fecha_publicacion"))
    bms = document_stream(spark, source_dir, "indice_big_mac", max_files).select(
        F.lit("big_mac").alias("coleccion"), "_id", "pais", F.lit(None).cast("timestamp").alias("registrado_en"),
        *[F.lit(None).cast("string").alias(c) for c in ("capital", "continente", "region")],
        F.lit(None).cast("bigint").alias("poblacion"),
        *[F.lit(None).cast("double").alias(c) for c in COST_CATEGORIES],
        nan_to_null(F.col("precio_big_mac_usd")).alias("precio_big_mac_usd"), "fecha_publicacion")
    return translate_column(costs.unionByName(bms), "pais", s.traducciones).where(F.col("pais").isNotNull())


def _fold_state(table: KeyedTable, batch_rows: DataFrame, date_col: str, fields: list[str],
                batch_id: int) -> DataFrame:
    """Fold a batch into the latest documents; one that was folded before its warehouse commit failed is skipped."""
    def latest(current: DataFrame, new: DataFrame) -> DataFrame:
        return latest_per_key(current.unionByName(new), "pais",
                              [F.col(date_col).isNotNull(), F.col(date_col), F.col("_id")], fields)

    table.update(batch_id, batch_rows.select("pais", *fields), latest)
    return table.read(batch_rows.sparkSession)


def _apply_batch(spark: SparkSession, source_dir: str, folder: str):
    cost_state = KeyedTable(spark, f"{folder}/state_costos", COST_STATE, ["pais"])
    bm_state = KeyedTable(spark, f"{folder}/state_big_mac", BIG_MAC_STATE, ["pais"])
    store = WarehouseStore(spark, f"{folder}/warehouse")

    def apply(batch: DataFrame, batch_id: int) -> None:
        run_key = f"batch-{batch_id:012d}"
        if store.commit_for(run_key) is not None:
            return
        batch = batch.checkpoint(eager=True)
        s = Sources(batch.sparkSession, source_dir)
        costs = _fold_state(cost_state, batch.where(F.col("coleccion") == "costos"), "registrado_en",
                            _COST_FIELDS, batch_id)
        bms = _fold_state(bm_state, batch.where(F.col("coleccion") == "big_mac"), "fecha_publicacion",
                          _BM_FIELDS, batch_id)
        touched = batch.select("pais").distinct()
        rel = relational_rows(s.paises, s.indicadores_envejecimiento, s.indicadores_poblacion_costos).join(
            touched, F.col("nombre_pais") == F.col("pais"), "left_semi")
        joined = outer_join_by_name(rel, costs.join(touched, "pais", "left_semi"),
                                    bms.join(touched, "pais", "left_semi"))
        fresh = joined.select(*_reconciled_columns(typed=True)).where(complete())

        if store.latest_commit() is None:
            old_dim = spark.createDataFrame([], "id_pais bigint, nombre_pais string, capital string, "
                                                "continente string, region string")
            old_fact = spark.createDataFrame([], "id_hecho bigint, id_pais bigint, poblacion bigint, "
                                                 "tasa_envejecimiento decimal(5,2), "
                                                 "costo_hospedaje_promedio decimal(10,2), "
                                                 "costo_comida_promedio decimal(10,2), "
                                                 "costo_transporte_promedio decimal(10,2), "
                                                 "costo_entretenimiento_promedio decimal(10,2), "
                                                 "precio_big_mac decimal(10,2)")
        else:
            old_dim, old_fact = store.read_pair()
        kept_dim = old_dim.join(touched, F.col("nombre_pais") == F.col("pais"), "left_anti")
        kept_fact = old_fact.join(kept_dim.select("id_pais"), "id_pais", "left_semi")
        dim_start = old_dim.agg(F.coalesce(F.max("id_pais"), F.lit(0)) + 1).first()[0]
        fact_start = old_fact.agg(F.coalesce(F.max("id_hecho"), F.lit(0)) + 1).first()[0]
        new_dim = dense_ids(fresh.select(*DIMENSION_COLUMNS).distinct(), DIMENSION_COLUMNS, "id_pais",
                            start=dim_start).select("id_pais", *DIMENSION_COLUMNS)
        new_fact = dense_ids(fresh.join(new_dim.select("nombre_pais", "id_pais"), "nombre_pais").select(
            "id_pais", *MEASURES), ["id_pais", *MEASURES], "id_hecho", start=fact_start).select(
            "id_hecho", "id_pais", *MEASURES)
        version = store.new_version(run_key)
        store.write_table(version, DIMENSION, kept_dim.unionByName(new_dim))
        store.write_table(version, FACT, kept_fact.unionByName(new_fact))
        store.publish(version, run_key)

    return apply


def stream_incremental_warehouse(spark: SparkSession, source_dir: str,
                                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the warehouse current from the document streams; returns facts with their dimension rows."""
    folder = job_folder(spark, "stream/incremental_warehouse", source_dir)
    writer = _tagged_stream(spark, source_dir, max_files_per_trigger).writeStream.outputMode("append").foreachBatch(
        _apply_batch(spark, source_dir, folder))
    run_to_completion(writer, f"{folder}/checkpoint")
    dim, fact = WarehouseStore(spark, f"{folder}/warehouse").read_pair()
    return fact.join(dim, "id_pais").select(*DIMENSION_COLUMNS, *MEASURES)


#: Once the streams are drained the warehouse holds exactly the integrated rows.
INCREMENTAL_WAREHOUSE_SQL = INTEGRATED_ROWS_SQL
