"""Predictive and matching jobs: properties checked against brute force."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from paisaje.plans import dictionary, history, integrate, modeling
from paisaje.sources.tables import SCHEMAS, Sources
from tests.conftest import rows_of


def test_forecast_extends_a_linear_trend(spark):
    # Made-up monthly medians: a straight line for one continent, one month for another.
    rows = [("Asia", dt.date(2024, m, 1), 100.0 + 2.0 * m) for m in range(1, 13)]
    rows += [(None, dt.date(2024, 5, 1), 50.0)]
    monthly = spark.createDataFrame(rows, "continente string, mes date, mediana_diaria double")
    got = {r.continente: r for r in modeling.forecast_monthly_median(monthly).collect()}
    assert got["Asia"].mes_pronostico == dt.date(2025, 1, 1)
    assert got["Asia"].mediana_pronosticada == pytest.approx(126.0)
    assert got["Asia"].pendiente_mensual == pytest.approx(2.0)
    assert got[None].mediana_pronosticada == 50.0 and got[None].meses_historia == 1


def test_clusters_assign_each_row_to_its_nearest_center(spark, small_dir):
    out = modeling.cost_profile_clusters(spark, small_dir).toPandas()
    feats = ["cuota_hospedaje", "cuota_comida", "cuota_transporte", "cuota_entretenimiento", "log_diario"]
    centers = out.groupby("cluster")[feats].mean()
    assert set(out["cluster"]) <= set(range(5)) and len(out) > 0
    assert (out[feats[:4]].sum(axis=1) - 1).abs().max() < 1e-9
    # k-means converges to a fixed point: every row is closest to its own cluster's mean.
    for _, r in out.iterrows():
        d = ((centers - r[feats].astype(float)) ** 2).sum(axis=1)
        assert d.idxmin() == r["cluster"] or d.min() == pytest.approx(d[r["cluster"]])
    again = modeling.cost_profile_clusters(spark, small_dir).toPandas()
    assert list(again.sort_values("id_hecho")["cluster"]) == list(out.sort_values("id_hecho")["cluster"])


def _write(spark, folder, name, rows):
    spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(os.path.join(folder, f"{name}.parquet"))


def test_name_suggestions_use_folding_and_rare_tokens(spark):
    folder = tempfile.mkdtemp(prefix="paisaje-names-")
    # Made-up countries and document names, including padded, upper-case and alias spellings.
    _write(spark, folder, "paises", [(1, "Ostrevania", None, None, None), (2, "Villa Zorán", None, None, None),
                                     (3, "Villa Nube", None, None, None)])
    _write(spark, folder, "traducciones", [("Ostrevanie", "Ostrevania")])
    root = None
    _write(spark, folder, "costos_turisticos", [
        ("a1", "OSTREVANIA ", None, None, None, None, root, None),
        ("a2", "Republic of Zoran", None, None, None, None, root, None),
        ("a3", "Ostrevanie", None, None, None, None, root, None),
        ("a4", "Qqq", None, None, None, None, root, None),
        ("a5", None, None, None, None, None, root, None),
    ])
    _write(spark, folder, "indice_big_mac", [("b1", "villa  nube", 3.0, None)])
    got = {r.pais_documento: r for r in dictionary.name_match_suggestions(spark, folder).collect()}
    assert got["OSTREVANIA "].nombre_pais == "Ostrevania" and got["OSTREVANIA "].metodo == "forma"
    assert got["villa  nube"].nombre_pais == "Villa Nube" and got["villa  nube"].puntaje == 1.0
    assert got["Republic of Zoran"].nombre_pais == "Villa Zorán" and got["Republic of Zoran"].metodo == "token"
    assert "Ostrevanie" not in got and "Qqq" not in got  # translated exactly; no shared token


def test_snapshot_diff_matches_the_two_builds(spark, small_dir):
    s = Sources(spark, small_dir)
    split = history.SPLIT_DATE
    old = integrate.integrate(s.paises, s.indicadores_envejecimiento, s.indicadores_poblacion_costos,
                              s.costos_turisticos.where(F.col("registrado_en") < F.lit(split)),
                              s.indice_big_mac.where(F.col("fecha_publicacion") < F.lit(split)), s.traducciones)
    new = integrate.integrate(s.paises, s.indicadores_envejecimiento, s.indicadores_poblacion_costos,
                              s.costos_turisticos, s.indice_big_mac, s.traducciones)
    old_names = {r.nombre_pais for r in old.select("nombre_pais").distinct().collect()}
    new_names = {r.nombre_pais for r in new.select("nombre_pais").distinct().collect()}
    diff = history.warehouse_snapshot_diff(spark, small_dir).where(F.col("entidad") == "pais").collect()
    assert {r.nombre_pais for r in diff if r.cambio == "agregado"} == new_names - old_names
    assert {r.nombre_pais for r in diff if r.cambio == "eliminado"} == old_names - new_names
    facts = history.warehouse_snapshot_diff(spark, small_dir).where(F.col("entidad") == "hecho")
    added = facts.where(F.col("cambio") == "agregado").agg(F.sum("veces")).first()[0] or 0
    removed = facts.where(F.col("cambio") == "eliminado").agg(F.sum("veces")).first()[0] or 0
    assert new.count() - old.count() == added - removed
    assert rows_of(old) != rows_of(new) or (added == 0 and removed == 0)


def test_imputation_reads_all_documents_only_to_find_medians(spark, capsys):
    docs = spark.createDataFrame([("a", "Alfa", "Asia", 1.0, 2.0, None, 4.0), ("b", "Alfa", "Asia", 2.0, 4.0, 6.0, 8.0),
                                  ("c", None, None, None, 3.0, None, None)],
                                 "_id string, pais string, continente string, hospedaje double, comida double, "
                                 "transporte double, entretenimiento double")
    guesses = modeling.impute_prices(docs)
    got = {(r._id, r.categoria): (r.precio_estimado, r.fuente, r.nivel) for r in guesses.collect()}
    assert got["a", "transporte"] == (pytest.approx(6 * 2 / 3), "pais", pytest.approx(2 / 3))
    assert got["c", "hospedaje"] == (1.5, "global", 1.0) and len(got) == 4
    modeling.impute_prices(docs).explain()
    # Once for each kind of median, and once for the documents that lack a price.
    assert capsys.readouterr().out.count("Scan ExistingRDD") == 4
