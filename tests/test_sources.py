"""Readers for exported files: JSON document exports and headed CSV batches."""

from __future__ import annotations

import json
import os
import tempfile

from pyspark.sql import functions as F

from paisaje.functions.documents import flatten_cost_documents
from paisaje.sources.csv_batch import AGEING_FIELDS, parse_batch, read_csv_text, valid_rows
from paisaje.sources.tables import read_document_export


def test_json_export_with_irregular_documents(spark):
    # Made-up documents: one well formed, one whose cost root is a string, one
    # with a missing category and a NaN price, one without a country.
    docs = [
        {"_id": "a" * 24, "pais": "Alfa", "costos_diarios_estimados_en_dolares": {
            "hospedaje": {"precio_promedio_usd": 10.0}, "comida": {"precio_promedio_usd": 5.5},
            "transporte": {"precio_promedio_usd": 2.0}, "entretenimiento": {"precio_promedio_usd": 1.0}},
         "registrado_en": "2020-01-02T03:04:05Z"},
        {"_id": "b" * 24, "pais": "Beta", "costos_diarios_estimados_en_dolares": "sin datos"},
        {"_id": "c" * 24, "pais": "Gama", "costos_diarios_estimados_en_dolares": {
            "hospedaje": {"precio_promedio_usd": "NaN"}, "comida": None}},
        {"_id": "d" * 24, "poblacion": 12},
    ]
    path = os.path.join(tempfile.mkdtemp(prefix="paisaje-json-"), "costos.json")
    with open(path, "w", encoding="utf-8") as out:
        for d in docs:
            out.write(json.dumps(d).replace('"NaN"', "NaN") + "\n")
    df = read_document_export(spark, path, "costos_turisticos").withColumn("pais", F.col("pais"))
    got = {r._id[0]: r for r in flatten_cost_documents(df).collect()}
    assert got["a"].hospedaje == 10.0 and got["a"].comida == 5.5 and got["a"].registrado_en is not None
    assert got["b"].pais == "Beta" and got["b"].hospedaje is None and got["b"].comida is None
    assert got["c"].hospedaje is None and got["c"].comida is None and got["c"].transporte is None
    assert got["d"].pais is None and got["d"].poblacion == 12


def test_headed_csv_is_read_by_position(spark):
    # Made-up batch: the header names differ from the schema on purpose and are skipped.
    text = ("identificador,nombre,cap,cont,reg,pob,tasa\n"
            "1,Alfa,,,,1906800.0,5.11\n"
            "2,Beta,B,Europa,Sur,,24.745\n"
            "3,Gama,,,,n/d,7\n")
    path = os.path.join(tempfile.mkdtemp(prefix="paisaje-csv-"), "envejecimiento.csv")
    with open(path, "w", encoding="utf-8") as out:
        out.write(text)
    rows = valid_rows(parse_batch(read_csv_text(spark, path, AGEING_FIELDS), AGEING_FIELDS),
                      AGEING_FIELDS).orderBy("id_pais").collect()
    assert [r.id_pais for r in rows] == [1, 2]
    assert rows[0].capital is None and float(rows[0].poblacion) == 1906800.0
    assert str(rows[1].tasa_de_envejecimiento) == "24.75" and rows[1].capital == "B"
