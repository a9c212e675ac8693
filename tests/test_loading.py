"""Raw exports and CSV batches brought into tables, on small made-up rows."""

from __future__ import annotations

import json

import pytest

from paisaje.operators.joins import AmbiguousLookup, lookup
from paisaje.plans.append import AGEING, COSTS, QUARANTINE, SourceTables, append_batches
from paisaje.plans.exports import load_document_exports
from paisaje.sources.csv_batch import AGEING_FIELDS, read_csv_text
from paisaje.sources.tables import SCHEMAS, table_path


def test_accented_and_plain_exports_give_the_same_rows(spark, tmp_path):
    odd = 'Isla "Nueva"\r\n del\tSur ñ '
    price = {"precio_promedio_usd": 10.25}
    costs = [
        {"_id": "1", "país": odd, "población": 5, "región": "", "costos_diarios_estimados_en_dólares": {
            "hospedaje": price, "comida": 0, "transporte": {"precio_promedio_usd": "caro"}, "entretenimiento": None},
         "registrado_en": "2024-02-03T04:05:06.123456Z"},
        {"_id": "2", "país": "Alfa", "población": "n/d", "costos_diarios_estimados_en_dólares": "n/d"},
        {"_id": "2", "país": "Alfa", "población": "n/d", "costos_diarios_estimados_en_dólares": "n/d"},
        {"_id": "3", "capital": "Solo", "costos_diarios_estimados_en_dólares": [1, 2]},
    ]
    prices = [{"_id": "1", "país": "Beta", "precio_big_mac_usd": 4.5, "fecha_publicacion": "2024-01-15T00:00:00Z"}]
    plain = {"país": "pais", "población": "poblacion", "región": "region",
             "costos_diarios_estimados_en_dólares": "costos_diarios_estimados_en_dolares"}
    loaded = []
    for name, names in (("accented", {}), ("plain", plain)):
        for table, docs in (("costs", costs), ("prices", prices)):
            lines = [json.dumps({names.get(k, k): v for k, v in d.items()}, ensure_ascii=False) for d in docs]
            (tmp_path / f"{name}-{table}").write_text("\n".join(lines), encoding="utf-8")
        df = load_document_exports(spark, str(tmp_path / f"{name}-costs"), str(tmp_path / f"{name}-prices"), str(tmp_path / name))
        loaded.append({(r.coleccion, r._id): r.asDict() for r in df.collect()})
    assert loaded[0] == loaded[1] and len(loaded[0]) == 4
    first, second = loaded[0]["costos", "1"], loaded[0]["costos", "2"]
    assert (first["pais"], first["region"], first["poblacion"], first["hospedaje"]) == (odd, "", 5, 10.25)
    assert first["comida"] is first["transporte"] is first["entretenimiento"] is None and first["fecha"].microsecond == 123456
    assert (second["pais"], second["poblacion"], second["hospedaje"]) == ("Alfa", None, None)
    assert loaded[0]["costos", "3"]["capital"] == "Solo" and loaded[0]["big_mac", "1"]["precio_big_mac_usd"] == 4.5


def test_exports_compare_only_documents_whose_id_repeats(spark, tmp_path):
    for name in ("costs", "prices"):
        lines = [json.dumps({"_id": str(i), "pais": "Alfa"}) for i in [*range(50), 7]]
        (tmp_path / name).write_text("\n".join(lines), encoding="utf-8")
    df = load_document_exports(spark, str(tmp_path / "costs"), str(tmp_path / "prices"), str(tmp_path / "tables"))
    assert df.count() == 100
    plan = df._jdf.queryExecution().optimizedPlan().toString().splitlines()
    whole = next(i for i, step in enumerate(plan) if "Aggregate [" in step and "hospedaje" in step)
    assert any("Filter" in step and "getbit" in step for step in plan[whole + 1:whole + 3])


def test_csv_fields_may_hold_line_breaks(spark, tmp_path):
    (tmp_path / "batch.csv").write_text('a,b,c,d,e,f,g\n1,"Alfa\ndel ""Sur""",,,,5.0,7\n2,Beta,,,,,\n', encoding="utf-8")
    rows = read_csv_text(spark, str(tmp_path / "batch.csv"), AGEING_FIELDS, multi_line=True).collect()
    assert [r.nombre_pais for r in rows] == ['Alfa\ndel "Sur"', "Beta"]


@pytest.fixture
def tables(spark, tmp_path):
    rows = {"paises": [(1, "Alfa", None, None, None), (2, "Beta", None, None, None)],
            AGEING: [(40, 1, None, None)], COSTS: [(9, 1, 5, None, None, None, None)]}
    for table, stored in rows.items():
        spark.createDataFrame(stored, SCHEMAS[table]).write.parquet(table_path(str(tmp_path / "source"), table))
    return SourceTables(spark, str(tmp_path / "source"), str(tmp_path / "store"))


def batches(spark, ageing, costs):
    return (spark.createDataFrame([(*a, "", "", "", "", "") for a in ageing], SCHEMAS["carga_envejecimiento"]),
            spark.createDataFrame([(k, "", pais, *["1"] * 5) for k, pais in costs], SCHEMAS["carga_poblacion"]))


def test_batches_are_appended_once(spark, tables):
    first = batches(spark, [("3", "Gama"), ("4", "Alfa"), ("2", "Delta"), ("x", "Eta"), ("5", "")],
                    [("c1", "Alfa"), ("c1", "Alfa"), ("c2", "Gama"), ("c3", "Nadie"), ("c4", "Alfa"), ("c5", "Delta")])
    gained = {tuple(r) for r in append_batches(tables, *first).collect()}
    assert gained == {(1, "Alfa", False, 0, 2), (3, "Gama", True, 1, 1)}
    assert sorted(r.id_registro for r in tables.read(AGEING).collect()) == [40, 41]
    assert sorted(r.id_registro for r in tables.read(COSTS).collect()) == [9, 10, 11, 12]
    faulty = tables.store.read(QUARANTINE, "tabla string, linea string, reglas array<string>").collect()
    found = {(r.tabla, json.loads(r.linea).get("nombre_pais", json.loads(r.linea).get("pais")), *r.reglas) for r in faulty}
    assert found == {
        ("envejecimiento", "Alfa", "nombre_existente"), ("envejecimiento", "Delta", "id_existente"),
        ("envejecimiento", "Eta", "tipo"), ("envejecimiento", "", "nulo"), ("poblacion", "Nadie", "pais_desconocido"),
        ("poblacion", "Delta", "pais_desconocido")}
    before = {t: tables.read(t).count() for t in ("paises", AGEING, COSTS)}
    assert append_batches(tables, *first).count() == 0
    later = batches(spark, [("2000", "Delta")], [("c5", "Delta"), ("c2", "Gama")])  # c5 was refused, c2 was loaded
    assert {tuple(r) for r in append_batches(tables, *later).collect()} == {(2000, "Delta", True, 1, 1)}
    assert {t: tables.read(t).count() for t in before} == {t: n + 1 for t, n in before.items()}


def test_an_interrupted_load_changes_no_table(spark, tables, monkeypatch):
    before = {t: tables.read(t).count() for t in ("paises", AGEING, COSTS)}
    monkeypatch.setattr("paisaje.sources.fs.write_text_atomically", lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        append_batches(tables, *batches(spark, [("3", "Gama")], [("c1", "Gama")]))
    assert {t: tables.read(t).count() for t in before} == before


def test_lookup_matches_nulls_and_refuses_ambiguous_columns(spark):
    table = spark.createDataFrame([(1, "a", None), (2, "a", "x"), (3, None, None)], "id int, p string, q string")
    rows = spark.createDataFrame([("a", None, 7), (None, None, 8), ("b", "x", 9)], "p string, q string, v int")
    assert {(r.v, r.id) for r in lookup(rows, table, ["p", "q"], "id").collect()} == {(7, 1), (8, 3)}
    with pytest.raises(AmbiguousLookup):
        lookup(rows, table, ["p"], "id")
