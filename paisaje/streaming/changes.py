"""Keeping the cost document collection current from a stream of changes.

The stored collection is the documents as they were at first, and for each
document changed since then one net change: the effect of all its changes.  A
delivery stores the net changes of the documents that it touches and leaves all
others as they are, so it costs what it brings and not what the collection
holds.  The same log gives the same documents in whatever order, and however
often, its changes arrived.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paisaje.functions.documents import flatten_cost_documents
from paisaje.functions.numeric import nan_to_null
from paisaje.session import job_folder
from paisaje.sources.tables import COST_CATEGORIES, SCHEMAS, Sources
from paisaje.streaming.io import AppendOnlyTable, document_stream, run_to_completion

FIELDS = ("pais", *COST_CATEGORIES)
LOG = T.StructType([SCHEMAS["cambios_costos"][c] for c in ("id_documento", "version", "id_cambio", "operacion", "campos", *FIELDS)])
FIRST = T.StructType([T.StructField("_id", T.StringType()), *[LOG[c] for c in FIELDS]])
NET = T.StructType([*FIRST, *[LOG[c] for c in ("version", "operacion", "campos")], T.StructField("paso", T.LongType())])
#: Updates that one micro-batch may make, one for each delivery in it.
_STEPS = 10_000


def net_changes(log: DataFrame) -> DataFrame:
    """One change per document with the effect of all its changes in the log.

    Of several changes with one version, the one with the greatest id counts.
    """
    rest = [c for c in LOG.fieldNames() if c not in ("id_documento", "version")]
    counting = log.groupBy("id_documento", "version").agg(F.max_by(F.struct(*rest), "id_cambio").alias("c")).select(
        "id_documento", "version", "c.*")
    whole = F.col("operacion") == "alta"

    def named(field: str) -> Column:
        return F.coalesce(F.array_contains("campos", field), F.lit(False))

    def latest(field: str) -> Column:
        value = F.when(named(field), F.col(field) if field == "pais" else nan_to_null(F.col(field)))
        return F.max_by(value, F.when(whole | ((F.col("operacion") == "cambio") & named(field)), F.col("version"))).alias(field)

    # Without a whole document or a deletion, only the fields that some change names differ from the first document.
    changed = F.array_compact(F.array(*[F.when(F.max(named(f)), F.lit(f)) for f in FIELDS]))
    last = F.max_by("operacion", F.when(F.col("operacion") != "cambio", F.col("version")))
    return counting.groupBy(F.col("id_documento").alias("_id")).agg(
        *[latest(f) for f in FIELDS], F.max("version").alias("version"),
        F.coalesce(last, F.lit("cambio")).alias("operacion"), changed.alias("campos"))


def current_documents(first: DataFrame, net: DataFrame) -> DataFrame:
    """(_id, pais, prices, version) of the documents that exist after the latest net change of each."""
    rest = [c for c in NET.fieldNames() if c not in ("_id", "paso")]
    latest = net.groupBy("_id").agg(F.max_by(F.struct(*rest), "paso").alias("net"))
    # Dealt out by id once, for removing the replays and for the join.
    documents = first.repartition("_id").distinct().withColumn("version", F.lit(0).cast("long"))
    whole = F.coalesce(F.col("net.operacion") == "alta", F.lit(False))
    kept = F.col("version").isNotNull() & F.coalesce(F.col("net.operacion") == "cambio", F.lit(True))
    fields = [F.when(whole | F.array_contains("net.campos", f), F.col(f"net.{f}")).otherwise(F.col(f)).alias(f) for f in FIELDS]
    return documents.join(latest, "_id", "full_outer").where(whole | kept).select(
        "_id", *fields, F.coalesce("net.version", "version").alias("version"))


def follow_changes(spark: SparkSession, documents: DataFrame, changes: DataFrame, folder: str) -> DataFrame:
    """Apply a stream of changes to ``documents`` and return the collection after the available ones.

    Log and collection are stored under ``folder`` and brought up to date after
    every delivery.  A restart with the same folder goes on where the last run
    stopped.  Unknown operations and field names do nothing.
    """
    first = AppendOnlyTable(spark, f"{folder}/first_documents", FIRST)
    log = AppendOnlyTable(spark, f"{folder}/received_changes", LOG)
    net = AppendOnlyTable(spark, f"{folder}/net_changes", NET)

    def step(number: int, new: DataFrame) -> None:
        if net.committed(number):
            return
        if not log.committed(number):
            log.append(number, new.select(*LOG.fieldNames()))
        touched = new.select("id_documento").distinct()
        history = log.read(new.sparkSession).join(touched, "id_documento", "left_semi")
        net.append(number, net_changes(history).withColumn("paso", F.lit(number).cast("long")))

    def apply(batch: DataFrame, batch_id: int) -> None:
        batch = batch.where(F.col("operacion").isin("alta", "cambio", "baja")).persist()
        for i, (delivery,) in enumerate(batch.select("entrega").distinct().orderBy("entrega").collect()):
            step(1 + batch_id * _STEPS + i, batch.where(F.col("entrega") == delivery))
        batch.unpersist()

    if not first.committed(0):
        first.append(0, flatten_cost_documents(documents).select(*FIRST.fieldNames()))
    run_to_completion(changes.writeStream.foreachBatch(apply), f"{folder}/progress")
    return current_documents(first.read(), net.read())


def stream_document_changes(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The cost documents after all deliveries of their change log."""
    changes = document_stream(spark, source_dir, "cambios_costos", max_files_per_trigger)
    return follow_changes(spark, Sources(spark, source_dir).costos_turisticos, changes,
                          job_folder(spark, "stream/document-changes", source_dir))
