"""Append-only table sets whose loads are published all or nothing.

Each load writes its rows for every table under ``batches/<batch>/<table>``
and then adds one commit record listing all committed batches.  A table is
the union of its committed batch folders, so a load that stops half-way adds
nothing visible, and appends never rewrite earlier data.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession

from paisaje.sources import fs


class BatchTableStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _commit_dir(self) -> str:
        return f"{self.root}/_commits"

    def _records(self) -> list[str]:
        return [n for n in fs.list_names(self.spark, self._commit_dir())
                if n.endswith(".json") and not n.startswith(".")]

    def committed_batches(self) -> list[str]:
        return self._batches(self._records())

    def _batches(self, names: list[str]) -> list[str]:
        if not names:
            return []
        return json.loads(fs.read_text(self.spark, f"{self._commit_dir()}/{names[-1]}"))["batches"]

    def read(self, table: str, schema) -> DataFrame:
        paths = [f"{self.root}/batches/{b}/{table}" for b in self.committed_batches()]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def read_batch(self, key: str, table: str, schema) -> DataFrame:
        """One table of the committed batch with this key."""
        batch = next(b for b in self.committed_batches() if b.startswith(f"{key}-"))
        return self.spark.read.schema(schema).parquet(f"{self.root}/batches/{batch}/{table}")

    def holds(self, key: str) -> bool:
        """Whether a batch with this key was committed."""
        return any(b.startswith(f"{key}-") for b in self.committed_batches())

    def append(self, key: str, tables: dict[str, DataFrame], after: int) -> bool:
        """Add a batch as commit number ``after``; False, adding nothing, when another load took that number."""
        batch = f"{key}-{uuid.uuid4().hex}"
        for name, df in tables.items():
            df.write.mode("errorifexists").parquet(f"{self.root}/batches/{batch}/{name}")
        names = self._records()
        if len(names) != after:
            return False
        record = json.dumps({"batches": self._batches(names) + [batch]})
        return fs.write_text_atomically(self.spark, f"{self._commit_dir()}/{after:012d}.json", record)
