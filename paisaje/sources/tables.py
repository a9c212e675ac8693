"""Declared schemas and typed readers for the source tables.

Sources are a folder holding one Parquet dataset per table
(``<root>/<table>.parquet``).  Every read declares its schema, so a file that
drifts from it fails loudly instead of silently changing types, and Catalyst
prunes columns and pushes filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MONEY = T.DecimalType(10, 2)
RATE = T.DecimalType(5, 2)
WIDE_DECIMAL = T.DecimalType(38, 18)

#: The four cost categories of a cost document, in warehouse order.
COST_CATEGORIES = ("hospedaje", "comida", "transporte", "entretenimiento")
#: Root field that nests the category prices in a cost document.
COST_ROOT = "costos_diarios_estimados_en_dolares"
#: Leaf holding the price inside each category.
PRICE_LEAF = "precio_promedio_usd"


def _struct(*fields: tuple[str, T.DataType, bool]) -> T.StructType:
    return T.StructType([T.StructField(n, t, nullable) for n, t, nullable in fields])


_CATEGORY = _struct((PRICE_LEAF, T.DoubleType(), True))

SCHEMAS: dict[str, T.StructType] = {
    "paises": _struct(
        ("id_pais", T.LongType(), False),
        ("nombre_pais", T.StringType(), False),
        ("capital", T.StringType(), True),
        ("continente", T.StringType(), True),
        ("region", T.StringType(), True),
    ),
    "indicadores_envejecimiento": _struct(
        ("id_registro", T.LongType(), False),
        ("id_pais", T.LongType(), False),
        ("poblacion", WIDE_DECIMAL, True),
        ("tasa_de_envejecimiento", RATE, True),
    ),
    "indicadores_poblacion_costos": _struct(
        ("id_registro", T.LongType(), False),
        ("id_pais", T.LongType(), False),
        ("poblacion", T.LongType(), True),
        ("costo_bajo_hospedaje", MONEY, True),
        ("costo_promedio_comida", MONEY, True),
        ("costo_bajo_transporte", MONEY, True),
        ("costo_promedio_entretenimiento", MONEY, True),
    ),
    "costos_turisticos": _struct(
        ("_id", T.StringType(), False),
        ("pais", T.StringType(), True),
        ("capital", T.StringType(), True),
        ("continente", T.StringType(), True),
        ("region", T.StringType(), True),
        ("poblacion", T.LongType(), True),
        (COST_ROOT, _struct(*[(c, _CATEGORY, True) for c in COST_CATEGORIES]), True),
        ("registrado_en", T.TimestampType(), True),
    ),
    "indice_big_mac": _struct(
        ("_id", T.StringType(), False),
        ("pais", T.StringType(), True),
        ("precio_big_mac_usd", T.DoubleType(), True),
        ("fecha_publicacion", T.TimestampType(), True),
    ),
    "traducciones": _struct(
        ("nombre_origen", T.StringType(), False),
        ("nombre_destino", T.StringType(), False),
    ),
    "cambios_costos": _struct(
        ("id_cambio", T.LongType(), False),
        ("entrega", T.IntegerType(), False),
        ("id_documento", T.StringType(), False),
        ("version", T.LongType(), False),
        ("operacion", T.StringType(), False),
        ("campos", T.ArrayType(T.StringType()), True),
        ("pais", T.StringType(), True),
        *[(c, T.DoubleType(), True) for c in COST_CATEGORIES],
        ("emitido_en", T.TimestampType(), True),
    ),
    "nombres_recibidos": _struct(
        ("id_nombre", T.LongType(), False),
        ("nombre", T.StringType(), True),
    ),
    "carga_envejecimiento": _struct(
        *[(c, T.StringType(), True) for c in (
            "id_pais", "nombre_pais", "capital", "continente", "region", "poblacion",
            "tasa_de_envejecimiento")]
    ),
    "carga_poblacion": _struct(
        *[(c, T.StringType(), True) for c in (
            "_id", "continente", "pais", "poblacion", "costo_bajo_hospedaje",
            "costo_promedio_comida", "costo_bajo_transporte", "costo_promedio_entretenimiento")]
    ),
}

#: Field names of the document source that differ from ours.
EXPORT_NAMES = {
    "país": "pais",
    "población": "poblacion",
    "región": "region",
    "costos_diarios_estimados_en_dólares": COST_ROOT,
}

#: Tables the warehouse refresh reads.
WAREHOUSE_SOURCES = (
    "paises", "indicadores_envejecimiento", "indicadores_poblacion_costos",
    "costos_turisticos", "indice_big_mac", "traducciones",
)


def table_path(root: str, name: str) -> str:
    """Location of a table's dataset inside a source folder."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one source table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def _decoded(value: Column, kind: T.DataType, names: dict[str, str]) -> Column:
    """JSON text as ``kind``; whatever does not fit it is null and costs its neighbours nothing."""
    if not isinstance(kind, T.StructType):
        return value.try_cast(kind)
    def fields(found: Column) -> Column:
        return F.when(found.isNotNull(), F.struct(*[
            _decoded(F.coalesce(*[F.try_element_at(found, F.lit(n)) for n in (f.name, *names) if names.get(n, n) == f.name]),
                     f.dataType, names).alias(f.name) for f in kind]))

    # A one-element array, so that each object is parsed once however many fields it has.
    return F.transform(F.array(F.from_json(value, "map<string,string>")), fields)[0]


def read_document_export(spark: SparkSession, path: str, table: str,
                         names: dict[str, str] | None = None) -> DataFrame:
    """An exported document collection, one JSON object per line, in the types of ``table``.

    Every field is decoded by itself: one that is absent, or holds another
    kind of value than declared, is null and leaves the others as they are.
    ``names`` maps the export's field names to the table's; the table's own
    names are read as well.
    """
    lines = spark.read.option("lineSep", "\n").text(path)
    document = _decoded(F.col("value"), SCHEMAS[table], EXPORT_NAMES if names is None else names)
    return lines.select(document.alias("document")).where(F.col("document").isNotNull()).select("document.*")


class Sources:
    """Lazy, typed access to every table of a source folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)
