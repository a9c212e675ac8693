"""Streams of document changes and tables split by key, on small made-up rows."""

from __future__ import annotations

import random

import pyarrow.parquet as pq
import pytest

from paisaje.sources.tables import COST_ROOT, SCHEMAS
from paisaje.streaming.changes import follow_changes
from paisaje.streaming.io import KeyedTable, keyed_upsert


def change(key, version, operation, number=None, **fields):
    values = [fields.get(c) for c in ("pais", "hospedaje", "comida", "transporte", "entretenimiento")]
    return (number or 100 * version, 1, key, version, operation, list(fields) or None, *values, None)


# A document that is deleted and comes back, a change before its document exists, one version written twice,
# a price set to null, and unknown operations and fields.
CHANGES = [
    change("a", 1, "cambio", pais="Beta", comida=7.0), change("a", 2, "cambio", hospedaje=None),
    change("b", 1, "baja"), change("b", 2, "cambio", comida=3.0), change("b", 3, "alta", pais="Nuevo"),
    change("b", 4, "cambio", transporte=1.5), change("c", 1, "cambio", comida=3.0), change("c", 2, "baja"),
    change("d", 1, "cambio", comida=3.0), change("d", 2, "alta", pais="Delta", comida=float("nan")),
    change("a", 3, "cambio", 301, comida=8.0), change("a", 3, "cambio", 302, transporte=9.0), change("a", 4, "otra", comida=1.0),
    change("a", 5, "cambio", moneda=1.0),
]
WANT = {("a", "Beta", None, 7.0, 9.0, None, 5), ("b", "Nuevo", None, None, 1.5, None, 4), ("d", "Delta", None, None, None, None, 2)}


@pytest.fixture(scope="module")
def documents(spark):
    def document(key, pais):
        return (key, pais, None, None, None, None, {"hospedaje": {"precio_promedio_usd": 5.0}}, None)

    assert SCHEMAS["costos_turisticos"].fieldNames()[6] == COST_ROOT
    return spark.createDataFrame([document("a", "Alfa"), document("b", "Beta"), document("a", "Alfa")], SCHEMAS["costos_turisticos"])


@pytest.mark.parametrize("seed", [0, 1])
def test_any_order_and_any_repeats_give_the_same_documents(spark, documents, tmp_path, seed):
    rows = CHANGES + CHANGES[:5]
    random.Random(seed).shuffle(rows)
    folder = tmp_path / "changes"
    for i, part in enumerate((rows[:8], rows[8:])):
        spark.createDataFrame([(r[0], i, *r[2:]) for r in part], SCHEMAS["cambios_costos"]).coalesce(1).write.mode(
            "append").parquet(str(folder))
        stream = spark.readStream.schema(SCHEMAS["cambios_costos"]).parquet(str(folder))
        result = follow_changes(spark, documents, stream, str(tmp_path / "state"))  # goes on where the last run stopped
    assert {tuple(r) for r in result.collect()} == WANT


def test_a_delivery_stores_only_the_documents_it_touches(spark, tmp_path):
    price = {"hospedaje": {"precio_promedio_usd": 5.0}}
    many = spark.createDataFrame([(str(i), "Alfa", None, None, None, None, price, None) for i in range(500)],
                                 SCHEMAS["costos_turisticos"])
    made_up = [change("7", 1, "cambio", comida=2.0), change("8", 1, "baja"), change("7", 2, "cambio", pais="Beta")]
    rows = [(r[0], delivery, *r[2:]) for delivery, r in enumerate(made_up, 1)]
    spark.createDataFrame(rows, SCHEMAS["cambios_costos"]).coalesce(1).write.parquet(str(tmp_path / "changes"))
    stream = spark.readStream.schema(SCHEMAS["cambios_costos"]).parquet(str(tmp_path / "changes"))
    result = {r._id: tuple(r)[1:] for r in follow_changes(spark, many, stream, str(tmp_path / "state")).collect()}
    assert len(result) == 499 and result["7"] == ("Beta", 5.0, 2.0, None, None, 2) and result["9"][-1] == 0
    written = [pq.ParquetFile(f).metadata.num_rows for f in (tmp_path / "state").rglob("*.parquet")]
    assert sum(written) == 500 + 2 * len(rows)  # the first documents once; each change, and the document it touches


def test_an_update_writes_only_the_parts_of_its_keys(spark, tmp_path):
    df = spark.createDataFrame([(str(i), i) for i in range(100)], "k string, v long")
    table = KeyedTable(spark, str(tmp_path / "t"), df.schema, ["k"])
    upsert = keyed_upsert(table)
    upsert(df, 0)
    before = table.folders()
    upsert(spark.createDataFrame([("7", -7), (None, 1)], df.schema), 1)
    upsert(spark.createDataFrame([("7", 0)], df.schema), 1)  # a batch that was done before
    changed = [p for p, f in table.folders().items() if before.get(p) != f]
    assert 1 <= len(changed) <= 2 < len(before)
    rows = {r.k: r.v for r in table.read().collect()}
    assert rows == {str(i): i for i in range(100)} | {"7": -7, None: 1}
