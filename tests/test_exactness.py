"""Hand-made cases where an early stop, a cut value or a lost distinction would show."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from paisaje.operators.graph import connected_components, follow_chains
from paisaje.operators.stats import exact_mean
from paisaje.plans.documents import big_mac_edition_change, export_documents_partitioned
from paisaje.plans.integrate import reconcile_population
from paisaje.plans.modeling import forecast_monthly_median
from paisaje.sources.csv_batch import AGEING_FIELDS, read_csv_text


def test_long_chain_is_one_component(spark):
    names = [f"n{i:02d}" for i in range(50)]
    edges = spark.createDataFrame(list(zip(names[1:], names)), "a string, b string")
    found = connected_components(edges).collect()
    assert len(found) == 50 and {r.component for r in found} == {"n00"}
    ends = follow_chains(edges.where("a < 'n08'"), "a", "b").collect()
    assert len(ends) == 7 and {r.final for r in ends} == {"n00"}


def test_population_is_rounded_once(spark):
    paises = spark.createDataFrame([(i,) for i in range(4)], "id_pais long")
    values = ["100.501", "100.5", "101.5", "0.499999999999999999"]
    ageing = spark.createDataFrame([(i, i, Decimal(v), None) for i, v in enumerate(values)],
                                   "id_registro long, id_pais long, poblacion decimal(38,18), "
                                   "tasa_de_envejecimiento decimal(5,2)")
    costs = spark.createDataFrame([], "id_registro long, id_pais long, poblacion long, costo_promedio_comida "
                                      "decimal(10,2), costo_promedio_entretenimiento decimal(10,2)")
    found = {r.id_pais: r.poblacion_pg for r in reconcile_population(paises, ageing, costs).collect()}
    assert found == {0: 101, 1: 100, 2: 102, 3: 0}


def test_means_keep_small_and_large_values(spark):
    df = spark.createDataFrame([("a", 0.00004), ("b", 1e15)], "k string, v double")
    assert {r.k: r.m for r in df.groupBy("k").agg(exact_mean(F.col("v")).alias("m")).collect()} == {
        "a": 0.00004, "b": 1e15}


def test_zero_earlier_median_gives_no_change(spark, tmp_path):
    day = dt.datetime(2020, 1, 15)
    rows = [("a", "X", 0.0, day), ("b", "X", 3.0, day.replace(month=7)), ("c", "X", 6.0, day.replace(year=2021))]
    spark.createDataFrame(rows, "_id string, pais string, precio_big_mac_usd double, fecha_publicacion timestamp"
                          ).write.parquet(f"{tmp_path}/indice_big_mac.parquet")
    spark.createDataFrame([], "nombre_origen string, nombre_destino string").write.parquet(
        f"{tmp_path}/traducciones.parquet")
    found = big_mac_edition_change(spark, str(tmp_path)).orderBy("anio", "semestre").collect()
    assert [r.cambio_relativo for r in found] == [None, None, 1.0]


def test_export_keeps_empty_continents_and_returns_what_it_wrote(spark, tmp_path):
    def write(folder: str, rows: list) -> str:
        price = "struct<precio_promedio_usd:double>"
        spark.createDataFrame(
            [(i, "X", None, c, None, None, None, dt.datetime(2020, m, 5)) for i, c, m in rows],
            "_id string, pais string, capital string, continente string, region string, poblacion long, "
            f"costos_diarios_estimados_en_dolares struct<hospedaje:{price},comida:{price},transporte:{price},"
            f"entretenimiento:{price}>, registrado_en timestamp").write.parquet(f"{folder}/costos_turisticos.parquet")
        return str(folder)

    out = str(tmp_path / "out")
    first = export_documents_partitioned(spark, write(tmp_path / "a", [("1", "", 1), ("2", None, 1), ("3", "Asia", 1)]), out)
    assert {r._id: r.continente for r in first.collect()} == {"1": "", "2": None, "3": "Asia"}
    second = export_documents_partitioned(spark, write(tmp_path / "b", [("4", "Asia", 2)]), out)
    assert [r._id for r in second.collect()] == ["4"]


def test_forecast_uses_every_month(spark):
    months = [("X", dt.date(2018 + i // 12, i % 12 + 1, 1), float(i)) for i in range(40)]
    found = forecast_monthly_median(spark.createDataFrame(months, "continente string, mes date, mediana_diaria double"))
    row = found.first()
    assert row.meses_historia == 40 and abs(row.mediana_pronosticada - 40) < 1e-6


def test_doubled_quotes_in_csv_fields(spark, tmp_path):
    (tmp_path / "b.csv").write_text('h1,h2,h3,h4,h5,h6,h7\n1,"La ""Isla"", Norte",c,e,r,5,2.5\n', encoding="utf-8")
    row = read_csv_text(spark, str(tmp_path / "b.csv"), AGEING_FIELDS).first()
    assert row.nombre_pais == 'La "Isla", Norte'
