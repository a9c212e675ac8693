"""Relational sources and sinks through Spark's JDBC connector.

Reads are split into parallel range scans on a numeric key, so a large
source table is fetched by many tasks instead of one connection.  Queries
can be pushed to the database (for example the star join of a warehouse
that lives there).  Writes replace a table's rows while keeping its
definition (``truncate``), optionally cascading to tables that reference it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None,
               partition_column: str | None = None, num_partitions: int = 1,
               fetch_size: int = 10_000) -> DataFrame:
    """Whole-table scan; with ``partition_column`` the key range is split into parallel scans.

    The bounds come from one ``min``/``max`` query pushed to the database, so
    every row is read exactly once whatever its key distribution.
    """
    props = {"fetchsize": str(fetch_size), **(properties or {})}
    if partition_column is None or num_partitions <= 1:
        return spark.read.jdbc(url, table, properties=props)
    bounds = read_query(spark, url, f"SELECT MIN({partition_column}) AS lo, MAX({partition_column}) AS hi "
                                    f"FROM {table}", props).first()
    if bounds is None or bounds["lo"] is None:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(url, table, column=partition_column, lowerBound=int(bounds["lo"]),
                           upperBound=int(bounds["hi"]) + 1, numPartitions=num_partitions, properties=props)


def read_query(spark: SparkSession, url: str, query: str, properties: dict[str, str] | None = None) -> DataFrame:
    """Run ``query`` in the database and read its result."""
    reader = spark.read.format("jdbc").option("url", url).option("query", query)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    return reader.load()


def replace_rows(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
                 cascade: bool = False, batch_size: int = 10_000) -> None:
    """Empty ``table`` (keeping its definition and constraints) and insert ``df``.

    ``cascade`` also empties tables whose foreign keys reference it, as a
    dimension refresh needs for its fact table.
    """
    (df.write.format("jdbc").option("url", url).option("dbtable", table)
       .option("truncate", "true").option("cascadeTruncate", str(cascade).lower())
       .option("batchsize", str(batch_size)).options(**(properties or {}))
       .mode("overwrite").save())


def append_rows(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
                batch_size: int = 10_000) -> None:
    """Insert ``df`` into an existing table by column name."""
    (df.write.format("jdbc").option("url", url).option("dbtable", table)
       .option("batchsize", str(batch_size)).options(**(properties or {})).mode("append").save())


def publish_warehouse(dim: DataFrame, fact: DataFrame, url: str, properties: dict[str, str] | None = None) -> None:
    """Load a validated warehouse pair into database tables, dimension first.

    Both frames should be materialised and checked beforehand (as the file
    refresh does): the database offers no transaction across two Spark
    writes, so only the order (dimension, then facts) is guaranteed.
    """
    replace_rows(fact.limit(0), url, "hechos_indicadores_pais", properties)
    replace_rows(dim, url, "dim_pais", properties, cascade=True)
    append_rows(fact, url, "hechos_indicadores_pais", properties)


def next_serial(spark: SparkSession, url: str, table: str, column: str,
                properties: dict[str, str] | None = None) -> int:
    """First free value of a serial ``column``: current maximum plus one."""
    row = read_query(spark, url, f"SELECT MAX({column}) AS m FROM {table}", properties).select(
        F.coalesce(F.col("m"), F.lit(0)).cast("long")).first()
    return int(row[0]) + 1
