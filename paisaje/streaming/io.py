"""Stream sources and exactly-once table sinks."""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paisaje.sources import fs
from paisaje.sources.tables import SCHEMAS


def document_stream(spark: SparkSession, source_dir: str, table: str,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the files of one source table, with its declared schema.

    The path is a glob matching exactly the table's dataset, so files that
    land later under the same name pattern are picked up as new input.
    """
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # A bracket class makes the path a glob without matching anything else.
    return reader.parquet(f"{source_dir.rstrip('/')}/{table}.parque[t]")


class KeyedTable:
    """A table split by the hash of its keys, of which an update writes only the parts it touches.

    Every update adds a commit record with the folder of each part, so readers
    see all of its changes or none.  ``parts`` has to stay the same for a table.
    """

    PART = "__part"

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, keys: list[str], parts: int = 16):
        self.spark, self.root, self.schema = spark, root.rstrip("/"), schema
        self.keys, self.number = keys, F.pmod(F.xxhash64(*keys), F.lit(parts)).cast("int")

    def committed(self, batch_id: int) -> bool:
        return fs.exists(self.spark, f"{self.root}/_commits/{batch_id:012d}.json")

    def folders(self) -> dict[str, str]:
        """The current folder of each part that has rows."""
        names = [n for n in fs.list_names(self.spark, f"{self.root}/_commits")
                 if n.endswith(".json") and not n.startswith(".")]
        return json.loads(fs.read_text(self.spark, f"{self.root}/_commits/{names[-1]}")) if names else {}

    def read(self, spark: SparkSession | None = None, parts: list[str] | None = None) -> DataFrame:
        """The table, or only some of its parts."""
        spark = spark or self.spark
        folders = [f for part, f in self.folders().items() if parts is None or part in parts]
        return spark.read.schema(self.schema).parquet(*folders) if folders else spark.createDataFrame([], self.schema)

    def update(self, batch_id: int, rows: DataFrame, merge: Callable[[DataFrame, DataFrame], DataFrame]) -> None:
        """Replace the parts that the keys of ``rows`` belong to by ``merge(their current rows, rows)``, once per batch."""
        if self.committed(batch_id):
            return
        rows = rows.persist()  # read for its parts and for its values
        touched = [str(r[0]) for r in rows.select(self.number).distinct().collect()]  # at most all part numbers
        merged = merge(self.read(rows.sparkSession, touched), rows).select(*self.schema.fieldNames())
        folder = f"{self.root}/versions/{batch_id:012d}-{uuid.uuid4().hex[:8]}"
        merged.withColumn(self.PART, self.number).repartition(self.PART).write.partitionBy(self.PART).parquet(folder)
        rows.unpersist()
        written = {n.partition("=")[2]: f"{folder}/{n}" for n in fs.list_names(self.spark, folder) if "=" in n}
        kept = {part: f for part, f in self.folders().items() if part not in touched}
        fs.write_text_atomically(self.spark, f"{self.root}/_commits/{batch_id:012d}.json", json.dumps(kept | written))


def _same_key(keys: list[str]):
    return reduce(lambda a, b: a & b, [F.col(f"__old.{k}").eqNullSafe(F.col(f"__new.{k}")) for k in keys])


def keyed_upsert(table: KeyedTable):
    """foreachBatch function replacing rows by key (null keys match null keys)."""
    def merge(current: DataFrame, new: DataFrame) -> DataFrame:
        kept = current.alias("__old").join(new.alias("__new"), _same_key(table.keys), "left_anti")
        return kept.unionByName(new)

    def apply(batch: DataFrame, batch_id: int) -> None:
        table.update(batch_id, batch.select(*table.schema.fieldNames()), merge)
    return apply


class AppendOnlyTable:
    """A table grown by micro-batches: each batch writes only its own rows as a
    part and then a commit record naming that part, so a batch costs its own
    size, not the table's; readers take the parts of all commit records."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema

    def _commits(self) -> list[str]:
        return [n for n in fs.list_names(self.spark, f"{self.root}/_commits")
                if n.endswith(".json") and not n.startswith(".")]

    def committed(self, batch_id: int) -> bool:
        return fs.exists(self.spark, f"{self.root}/_commits/{batch_id:012d}.json")

    def parts(self) -> list[str]:
        # Commit records are named by batch id; each covers exactly its own part.
        return [f"{self.root}/parts/{name[:-len('.json')]}" for name in self._commits()]

    def read(self, spark: SparkSession | None = None) -> DataFrame:
        spark = spark or self.spark
        parts = self.parts()
        if not parts:
            return spark.createDataFrame([], self.schema)
        return spark.read.schema(self.schema).parquet(*parts)

    def append(self, batch_id: int, df: DataFrame) -> None:
        path = f"{self.root}/parts/{batch_id:012d}"
        df.write.mode("overwrite").parquet(path)
        fs.write_text_atomically(self.spark, f"{self.root}/_commits/{batch_id:012d}.json",
                                 json.dumps({"part": path, "batch": batch_id}))


def append_batches(tables: dict[str, AppendOnlyTable], route):
    """foreachBatch function appending each routed part of a batch to its table, once."""
    def apply(batch: DataFrame, batch_id: int) -> None:
        parts = route(batch)
        for name, table in tables.items():
            if not table.committed(batch_id):
                table.append(batch_id, parts[name])
    return apply


def run_to_completion(stream_writer, checkpoint: str) -> None:
    """Process everything available now, then stop (restartable from ``checkpoint``)."""
    query = stream_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
