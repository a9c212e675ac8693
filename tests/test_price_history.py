"""Prices by edition and year, on small made-up documents."""

from __future__ import annotations

from datetime import UTC, datetime

import pytest

from paisaje.plans.integrate import INTEGRATED_COLUMNS, integrate_sources, integration_lineage
from paisaje.plans.price_history import discrepancies, inflation
from paisaje.sources.tables import COST_CATEGORIES, SCHEMAS, Sources


def day(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def costs(spark, rows, factor=1.0):
    return spark.createDataFrame([
        (str(i), pais, None, None, None, None, {c: {"precio_promedio_usd": price * factor} for c in COST_CATEGORIES}, day(at))
        for i, (pais, at, price) in enumerate(rows)], SCHEMAS["costos_turisticos"])


@pytest.fixture(scope="module")
def dictionary(spark):
    return spark.createDataFrame([("Alpha", "Alfa")], SCHEMAS["traducciones"])


def test_late_observations_do_not_change_earlier_editions(spark, dictionary):
    big_mac = spark.createDataFrame([
        (str(i), pais, price, day(at)) for i, (pais, price, at) in enumerate([
            ("Alfa", 3.0, "2020-01-15"), ("Beta", 5.0, "2020-01-15"), ("Alpha", 4.0, "2020-07-15"), ("Beta", 9.0, "2020-02-01"),
            ("Gama", 4.0, "2019-07-15"), ("Beta", float("nan"), "2020-03-01")])], SCHEMAS["indice_big_mac"])
    rows = [("Alpha", "2019-12-01", 10.0), ("Alfa", "2020-01-15", 20.0), ("Beta", "2019-01-01", 5.0), ("Gama", "2020-01-01", 1.0)]

    def found(observed):
        return {(r.pais, r.anio, r.semestre): (float(r.costo_diario), r.mediana_costo, r.destacado)
                for r in discrepancies(costs(spark, observed), big_mac, dictionary).collect()}

    first = found(rows)
    assert first == {("Alfa", 2020, 1): (80.0, 50.0, True), ("Beta", 2020, 1): (20.0, 50.0, False),
                     ("Alfa", 2020, 2): (80.0, 80.0, False)}
    later = found(rows + [("Alfa", "2020-07-01", 1.0), ("Beta", "2020-02-02", 99.0)])
    assert later == first | {("Alfa", 2020, 2): (4.0, 4.0, False)}


def test_inflation_chains_matched_years(spark, dictionary):
    rows = [("Alfa", "2018-05-01", 10.0), ("Alpha", "2019-05-01", 20.0), ("Beta", "2018-01-01", 8.0), ("Beta", "2019-01-01", 4.0),
            ("Beta", "2019-06-01", 4.0), ("Gama", "2019-06-01", 500.0), ("Gama", "2021-06-01", 5.0), ("Gama", "2022-06-01", 6.0)]
    want = [(2018, 0, None, 100.0), (2019, 2, 0.0, 100.0), (2020, 0, None, 100.0), (2021, 0, None, 100.0), (2022, 1, 0.2, 120.0)]
    for factor in (1.0, 3.7):
        got = inflation(costs(spark, rows, factor), dictionary).where("categoria = 'comida'").orderBy("anio").collect()
        assert [(r.anio, r.paises) for r in got] == [w[:2] for w in want]
        assert [r.variacion for r in got] == [pytest.approx(w[2], abs=1e-12) for w in want]
        assert [r.indice for r in got] == [pytest.approx(w[3]) for w in want]


def test_lineage_leads_back_to_the_integrated_values(spark, small_dir):
    s = Sources(spark, small_dir)
    traced = integration_lineage(spark, small_dir).join(s.paises, "id_pais").join(
        s.costos_turisticos.dropDuplicates(["_id"]).selectExpr("_id id_costos", "capital capital_doc", "region region_doc"), "id_costos")
    values = [(r.capital if r.origen_capital == "relacional" else r.capital_doc,
               r.region if r.origen_region == "relacional" else r.region_doc) for r in traced.collect()]
    integrated = integrate_sources(spark, small_dir).select(*INTEGRATED_COLUMNS).collect()
    assert sorted(values) == sorted((r.capital, r.region) for r in integrated) and values
