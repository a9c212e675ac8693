"""Versioned storage for the two warehouse tables, published as one unit.

Layout under a warehouse folder::

    versions/<version>/dim_pais/                  Parquet
    versions/<version>/hechos_indicadores_pais/   Parquet
    _commits/<sequence>.json                      {"version": ..., "run_key": ...}

A refresh writes both tables into a new version folder, validates them there
and only then adds the next commit record.  Readers resolve the latest
commit record, so they see the previous pair or the new pair, never a mix,
and a refresh that stops at any point (even mid-write) leaves the published
pair untouched.  Commit records are created with an atomic rename and never
overwritten, so two refreshes racing for the same sequence cannot both win.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession

from paisaje.sources import fs

DIMENSION = "dim_pais"
FACT = "hechos_indicadores_pais"


class WarehouseStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # ---- commits
    def _commit_dir(self) -> str:
        return f"{self.root}/_commits"

    def _records(self) -> list[str]:
        return [n for n in fs.list_names(self.spark, self._commit_dir()) if n.endswith(".json")
                and not n.startswith(".")]

    def commits(self) -> list[dict]:
        """Every commit record, oldest first (for audits; readers need only the latest)."""
        return [json.loads(fs.read_text(self.spark, f"{self._commit_dir()}/{n}")) for n in self._records()]

    def latest_commit(self) -> dict | None:
        names = self._records()
        if not names:
            return None
        return json.loads(fs.read_text(self.spark, f"{self._commit_dir()}/{names[-1]}"))

    def commit_for(self, run_key: str) -> dict | None:
        latest = self.latest_commit()
        return latest if latest and latest.get("run_key") == run_key else None

    # ---- versions
    def new_version(self, run_key: str) -> str:
        return f"{run_key}-{uuid.uuid4().hex[:12]}"

    def table_path(self, version: str, table: str) -> str:
        return f"{self.root}/versions/{version}/{table}"

    def write_table(self, version: str, table: str, df: DataFrame) -> DataFrame:
        path = self.table_path(version, table)
        df.write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)

    def publish(self, version: str, run_key: str) -> bool:
        """Make ``version`` the published pair by adding the next commit record.

        Returns False, publishing nothing, when the latest commit already holds
        ``run_key`` (a concurrent or earlier run of the same input won).
        """
        for table in (DIMENSION, FACT):
            if not fs.exists(self.spark, f"{self.table_path(version, table)}/_SUCCESS"):
                raise RuntimeError(f"table {table} of version {version} is not completely written")
        while True:
            if self.commit_for(run_key) is not None:
                return False
            seq = len(self._records())
            record = json.dumps({"version": version, "run_key": run_key, "sequence": seq})
            if fs.write_text_atomically(self.spark, f"{self._commit_dir()}/{seq:012d}.json", record):
                return True

    # ---- readers
    def read(self, table: str) -> DataFrame:
        commit = self.latest_commit()
        if commit is None:
            raise RuntimeError(f"no published warehouse under {self.root}")
        return self.spark.read.parquet(self.table_path(commit["version"], table))

    def read_pair(self) -> tuple[DataFrame, DataFrame]:
        """Dimension and fact of one and the same published version."""
        commit = self.latest_commit()
        if commit is None:
            raise RuntimeError(f"no published warehouse under {self.root}")
        v = commit["version"]
        return (self.spark.read.parquet(self.table_path(v, DIMENSION)),
                self.spark.read.parquet(self.table_path(v, FACT)))
