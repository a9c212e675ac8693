"""A hand-made case that exercises every integration rule, with its expected warehouse and reports.

All names and values are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal as D

import pytest

from paisaje.plans import integrate, reports, warehouse
from paisaje.sources.tables import SCHEMAS

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def _costs(h, c, t, e):
    return {"hospedaje": {"precio_promedio_usd": h}, "comida": {"precio_promedio_usd": c},
            "transporte": {"precio_promedio_usd": t}, "entretenimiento": {"precio_promedio_usd": e}}


@pytest.fixture(scope="module")
def golden_dir(spark):
    folder = tempfile.mkdtemp(prefix="paisaje-golden-")
    tables = {
        "traducciones": [("Japan", "Japón"), ("Spain", "España")],
        "paises": [
            (1, "Alfa", "A", "Europa", "Norte"), (2, "Beta", None, None, None), (3, "Japón", None, None, None),
            (4, "Delta", "D", "Asia", "Este"), (5, "Spain", "M", "Europa", "Sur"), (6, "Eco", "E", "Asia", "Este"),
            (7, "Fox", "F", "Asia", "Este"), (8, "Golf", "G", "Asia", "Este"), (9, "Iota", None, None, None)],
        "indicadores_envejecimiento": [
            (1, 1, D(100), D(10)), (2, 2, None, D(11)), (3, 3, None, D(12)), (4, 4, None, D(13)),
            (5, 5, None, D(14)), (6, 6, None, D(15)), (7, 7, None, D(16)), (8, 8, None, None), (9, 9, None, D(17))],
        "indicadores_poblacion_costos": [
            (1, 1, 101, None, D(1), None, D(2)), (2, 2, 200, None, D(21), None, D(22)),
            (3, 3, 126000000, None, D(1), None, D(2))],
        "costos_turisticos": [
            ("c1", "Alfa", "X", "Asia", "X", 999, _costs(10.0, 10.0, 10.0, 10.0), T0),
            ("c2", "Beta", "B", "Europa", "Sur", 999, _costs(30.0, None, 7.0, None), T0),
            ("c3", "Japan", "T", "Asia", "Este", 999, _costs(20.0, 10.0, 10.0, 10.0), T0),
            ("c4", "Delta", "X", "Asia", "X", 400, _costs(50.0, 30.0, 20.0, 20.0), T0),
            ("c5", "Spain", "X", "Europa", "X", 999, _costs(1.0, 1.0, 1.0, 1.0), T0),
            ("c6", "Eco", "X", "Asia", "X", 999, _costs(1.0, 1.0, 1.0, 1.0), T0),
            ("c7", "Fox", "X", "Asia", "X", 999, None, T0),  # its cost field was not an object
            ("c8", "Golf", "X", "Asia", "X", 999, _costs(1.0, 1.0, 1.0, 1.0), T0),
            ("c9", "Zeta", "X", "Asia", "X", 999, _costs(1.0, 1.0, 1.0, 1.0), T0)],
        "indice_big_mac": [
            ("b1", "Alfa", 5.0, T0), ("b2", "Beta", 2.0, T0), ("b3", "Japan", 3.0, T0), ("b4", "Delta", 6.0, T0),
            ("b5", "Spain", 4.0, T0), ("b7", "Fox", 4.0, T0), ("b8", "Golf", 4.0, T0), ("b9", "Zeta", 4.0, T0),
            ("b10", "Iota", 4.0, T0)],
    }
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def test_integration_keeps_four_reconciled_rows(spark, golden_dir):
    rows = {r.nombre_pais: r for r in integrate.integrate_sources(spark, golden_dir).collect()}
    assert set(rows) == {"Alfa", "Beta", "Delta", "Japón"}
    alfa, beta, delta, japon = rows["Alfa"], rows["Beta"], rows["Delta"], rows["Japón"]
    assert (alfa.capital, alfa.continente, alfa.region, alfa.poblacion) == ("A", "Europa", "Norte", 100)
    assert (beta.capital, beta.continente, beta.region) == ("B", "Europa", "Sur")
    assert (beta.costo_comida_promedio, beta.costo_entretenimiento_promedio) == (D("21.00"), D("22.00"))
    assert (delta.poblacion, japon.poblacion, japon.capital) == (400, 126000000, "T")


def test_warehouse_and_reports(spark, golden_dir):
    dim = {r.nombre_pais: r.id_pais for r in warehouse.build_dimension(spark, golden_dir).collect()}
    assert dim == {"Alfa": 1, "Beta": 2, "Delta": 3, "Japón": 4}
    quad = {r.nombre_pais: r for r in reports.quadrant_report(spark, golden_dir).collect()}
    assert {n: float(r.costo_turistico_diario) for n, r in quad.items()} == {
        "Alfa": 40.0, "Beta": 80.0, "Delta": 120.0, "Japón": 50.0}
    assert {r.mediana_costo for r in quad.values()} == {65.0}
    assert {r.mediana_big_mac for r in quad.values()} == {4.0}
    assert {n for n, r in quad.items() if r.destacado} == {"Beta"}
    notable = {r.nombre_pais: r for r in reports.notable_report(spark, golden_dir).collect()}
    assert [r.percentil_85 for r in notable.values()] == pytest.approx([102.0] * 4)
    assert {n for n, r in notable.items() if r.destacado} == {"Delta", "Japón"}
    groups = {r.continente: r for r in reports.group_distribution_report(spark, golden_dir).collect()}
    assert (groups["Asia"].rango, groups["Europa"].rango) == (1, 2)
    assert (groups["Asia"].q1, groups["Asia"].mediana, groups["Asia"].q3) == (67.5, 85.0, 102.5)
    assert (groups["Europa"].q1, groups["Europa"].mediana, groups["Europa"].q3) == (50.0, 60.0, 70.0)
