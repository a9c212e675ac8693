"""Unbeaten rows and dictionary repair on small made-up tables."""

from __future__ import annotations

import random

from paisaje.operators.skyline import unbeaten
from paisaje.plans.dictionary import repair_dictionary


def test_unbeaten_rows_match_all_pairs(spark):
    rng = random.Random(3)
    rows = [(i, rng.choice(["a", "a", "b", None]), *[rng.choice([None, *range(1, 9), *range(1, 9)]) for _ in range(3)])
            for i in range(400)]
    rows += [(1000 + i, "line", i, 50 - i, 1) for i in range(50)] + [(2000, "line", 3, 47, 1), (2001, "line", 3, 48, 1)]
    full = [r for r in rows if None not in r]
    want = {r for r in full if not any(
        o[1] == r[1] and all(x <= y for x, y in zip(o[2:], r[2:])) and o[2:] != r[2:] for o in full)}
    df = spark.createDataFrame(rows, "id long, g string, x int, y int, z int").repartition(5)
    for block in (7, 5_000):
        got = [tuple(r) for r in unbeaten(df, "g", ["x", "y", "z"], block).select(df.columns).collect()]
        assert len(got) == len(want) and set(got) == want
    assert unbeaten(df.limit(0), "g", ["x", "y", "z"]).count() == 0


def test_dictionary_is_repaired_from_stated_places(spark):
    paises = spark.createDataFrame([("Norte", "N", "C", "R"), ("Sur", "S", "C", "R"), ("Gemelo", "G", "C", "R"),
                                    ("Gemela", "G", "C", "R")], "nombre_pais string, capital string, continente string, region string")
    said = [("North", "N", 3), ("South", "S", 2), ("South", "N", 2), ("Nord", "N", 4), ("Nord", "S", 3), ("Sur", "S", 5),
            ("Twin", "G", 9), ("Few", "N", 2), ("Nowhere", None, 9)]
    documents = [(f"{name}{capital}{i}", name, capital, "C", "R") for name, capital, n in said for i in range(n)]
    documents = spark.createDataFrame(documents + documents[:3], "_id string, pais string, capital string, continente string, region string")
    old = spark.createDataFrame([("North", "Sur"), ("South", "Sur"), ("Twin", "Gemelo"), ("Unseen", "Norte")],
                                "nombre_origen string, nombre_destino string")
    repaired = repair_dictionary(documents, paises, old)
    assert {tuple(r) for r in repaired.collect()} == {
        ("North", "Sur", "Norte", "corregida", 3, 3), ("South", "Sur", "Sur", "sin prueba", 4, 2),
        ("Twin", "Gemelo", "Gemelo", "sin prueba", 9, 9), ("Unseen", "Norte", "Norte", "sin prueba", 0, 0),
        ("Nord", None, "Norte", "nueva", 7, 4)}
    again = repair_dictionary(documents, paises, repaired.select("nombre_origen", "nombre_destino"))
    assert {r[0]: r[2] for r in again.collect()} == {r[0]: r[2] for r in repaired.collect()}
