"""Country-name rules: exact dictionary translation and a folding key."""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def translate_column(df: DataFrame, column: str, dictionary: DataFrame,
                     output: str | None = None) -> DataFrame:
    """Translate ``column`` through ``dictionary`` (nombre_origen -> nombre_destino).

    One exact pass: the value is replaced when it equals an origin byte for
    byte; a destination that is itself an origin is not translated again;
    unknown names and nulls pass through.  The dictionary is joined, not
    collected: the planner broadcasts it when its measured size is below the
    broadcast threshold and falls back to a shuffle join (with adaptive skew
    splitting for hot names) otherwise.
    """
    output = output or column
    d = dictionary.select(
        F.col("nombre_origen").alias("__origen"), F.col("nombre_destino").alias("__destino")
    )
    joined = df.join(d, F.col(column) == F.col("__origen"), "left")
    translated = F.when(F.col("__origen").isNotNull(), F.col("__destino")).otherwise(F.col(column))
    return joined.withColumn(output, translated).drop("__origen", "__destino")


def _make_name_key_udf():
    # The body is defined inside this factory so it is shipped to the Python
    # workers by value: they need no access to this package.
    def fold_all(names: pd.Series) -> pd.Series:
        spaces = re.compile(r"\s+")

        def fold(name: str) -> str:
            decomposed = unicodedata.normalize("NFKD", name)
            stripped = "".join(ch for ch in decomposed if not unicodedata.combining(ch))
            return spaces.sub(" ", stripped.lower().strip())

        return names.map(fold, na_action="ignore")

    return F.pandas_udf(fold_all, T.StringType())


def name_key(c: Column) -> Column:
    """Folding key: compatibility decomposition, no combining marks, lower
    case, trimmed, inner white space collapsed to one space.

    Spark has no Unicode normalisation function, so this is an Arrow-batched
    pandas UDF; callers apply it to distinct names only.
    """
    return _make_name_key_udf()(c)
