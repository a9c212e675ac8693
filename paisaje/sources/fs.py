"""Small file-system helpers over the Hadoop FileSystem of the session.

They work on any storage Spark can write to (local, HDFS, object stores) and
are used only for markers and listings, never for data rows.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists."""
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty when it is missing)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(st.getPath().getName()) for st in fs.listStatus(p))


def read_text(spark: SparkSession, path: str) -> str:
    """Contents of a small UTF-8 file."""
    fs, p = _fs(spark, path)
    stream = fs.open(p)
    try:
        jvm = spark.sparkContext._jvm
        data = jvm.org.apache.commons.io.IOUtils.toByteArray(stream)
    finally:
        stream.close()
    return bytes(data).decode("utf-8")


def write_text_atomically(spark: SparkSession, path: str, text: str) -> bool:
    """Create ``path`` holding ``text`` unless it already exists.

    The bytes go to a hidden sibling first and are renamed into place, so a
    reader never sees a partial file.  Returns False when ``path`` already
    existed (someone else published first).
    """
    fs, final = _fs(spark, path)
    if fs.exists(final):
        return False
    jvm = spark.sparkContext._jvm
    tmp = jvm.org.apache.hadoop.fs.Path(final.getParent(), f".{final.getName()}.{uuid.uuid4().hex}.tmp")
    out = fs.create(tmp, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    renamed = bool(fs.rename(tmp, final))
    if not renamed:
        fs.delete(tmp, False)
    return renamed
