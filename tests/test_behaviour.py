"""Behaviour that SQL cannot state: publication, restarts, streams, loads and estimates."""

from __future__ import annotations

import math
import os
import tempfile
import unicodedata

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from paisaje.plans import approx, dictionary, documents, history, integrate, modeling, warehouse
from paisaje.plans.bootstrap import LoadRejected, load_source_tables
from paisaje.sources.table_batches import BatchTableStore
from paisaje.sources.tables import SCHEMAS, WAREHOUSE_SOURCES, read_table
from paisaje.sources.warehouse_store import DIMENSION, FACT, WarehouseStore
from paisaje.streaming import jobs as streaming
from tests.conftest import assert_same, rows_of


def _copy_sources(spark, src, names, transform=None):
    """Write a private copy of some source tables (optionally changed) to a new folder."""
    dst = tempfile.mkdtemp(prefix="paisaje-src-")
    for name in names:
        df = read_table(spark, src, name)
        if transform and name in transform:
            df = transform[name](df)
        df.write.parquet(os.path.join(dst, f"{name}.parquet"))
    return dst


# ------------------------------------------------------------------ refresh

def test_refresh_publishes_once_and_is_repeatable(spark, small_dir):
    target = tempfile.mkdtemp(prefix="paisaje-wh-")
    first = rows_of(warehouse.refresh(spark, small_dir, target))
    second = rows_of(warehouse.refresh(spark, small_dir, target))
    store = WarehouseStore(spark, target)
    assert first == second
    assert len(store.commits()) == 1


def test_reports_read_the_published_pair_only(spark, small_dir, monkeypatch):
    first = rows_of(warehouse.star_cost_extract(spark, small_dir))
    monkeypatch.setattr(warehouse, "refresh", None)  # a second report must not refresh
    assert rows_of(warehouse.star_cost_extract(spark, small_dir)) == first


def test_changed_build_rule_takes_effect_at_the_next_refresh(spark, small_dir, monkeypatch):
    target = tempfile.mkdtemp(prefix="paisaje-wh-")
    before = warehouse.refresh(spark, small_dir, target).count()
    build = warehouse.fact_from
    monkeypatch.setattr(warehouse, "fact_from", lambda rows, dim: build(rows, dim).where("id_hecho > 1"))
    assert warehouse.refresh(spark, small_dir, target).count() == before - 1
    assert len(WarehouseStore(spark, target).commits()) == 2


def test_failed_refresh_keeps_previous_pair(spark, small_dir):
    target = tempfile.mkdtemp(prefix="paisaje-wh-")
    good = rows_of(warehouse.refresh(spark, small_dir, target))
    empty = _copy_sources(spark, small_dir, WAREHOUSE_SOURCES,
                          {"indice_big_mac": lambda df: df.where(F.lit(False))})
    with pytest.raises(warehouse.RefreshRejected):
        warehouse.refresh(spark, empty, target)
    store = WarehouseStore(spark, target)
    assert rows_of(store.read(FACT)) == good
    assert len(store.commits()) == 1


def test_interrupted_refresh_is_invisible_then_redone(spark, small_dir):
    target = tempfile.mkdtemp(prefix="paisaje-wh-")
    store = WarehouseStore(spark, target)
    # A stopped run: the dimension was staged, the fact and the commit never happened.
    version = store.new_version("stopped")
    store.write_table(version, DIMENSION, spark.range(3).withColumnRenamed("id", "id_pais"))
    assert store.latest_commit() is None
    facts = rows_of(warehouse.refresh(spark, small_dir, target))
    dim, fact = store.read_pair()
    assert rows_of(fact) == facts
    assert dim.count() == dim.select("id_pais").distinct().count()
    assert fact.join(dim, "id_pais", "left_anti").count() == 0


def test_dense_keys_cover_one_to_n(spark, small_dir):
    fact = warehouse.build_fact(spark, small_dir)
    ids = sorted(r.id_hecho for r in fact.select("id_hecho").collect())
    assert ids == list(range(1, len(ids) + 1))


# ---------------------------------------------------------------- streaming

def _split_documents(spark, src, parts):
    """A source folder whose cost export arrives as several files, in arrival order."""
    dst = tempfile.mkdtemp(prefix="paisaje-stream-")
    for name in ("traducciones", "paises"):
        read_table(spark, src, name).write.parquet(os.path.join(dst, f"{name}.parquet"))
    pdf = pq.read_table(os.path.join(src, "costos_turisticos.parquet")).to_pandas()
    folder = os.path.join(dst, "costos_turisticos.parquet")
    os.makedirs(folder)
    size = math.ceil(len(pdf) / parts)
    for i in range(parts):
        chunk = pq.read_table(os.path.join(src, "costos_turisticos.parquet")).slice(i * size, size)
        pq.write_table(chunk, os.path.join(folder, f"part-{i:03d}.parquet"))
    return dst, folder


def test_stream_counts_over_batches_survive_restart_and_replays(spark, small_dir, duck):
    src, folder = _split_documents(spark, small_dir, 4)
    first = rows_of(streaming.stream_country_doc_counts(spark, src, max_files_per_trigger=1))
    assert_same(streaming.stream_country_doc_counts(spark, src, max_files_per_trigger=1), duck,
                streaming.COUNTRY_DOC_COUNTS_SQL)
    # A replayed export file (same documents again) must not change any count.
    replay = pq.read_table(os.path.join(folder, "part-001.parquet"))
    pq.write_table(replay, os.path.join(folder, "part-999.parquet"))
    again = rows_of(streaming.stream_country_doc_counts(spark, src, max_files_per_trigger=1))
    assert again == first


def test_stream_latest_cost_over_batches(spark, small_dir, duck):
    src, _ = _split_documents(spark, small_dir, 3)
    assert_same(streaming.stream_latest_cost_per_country(spark, src, max_files_per_trigger=1), duck,
                streaming.LATEST_COST_SQL)


# ---------------------------------------------------------------- bootstrap

def _batch(spark, rows, name):
    cols = SCHEMAS[name].fieldNames()
    return spark.createDataFrame(rows, ", ".join(f"`{c}` string" for c in cols))


def test_bootstrap_loads_clean_batches_and_continues_ids(spark):
    # Made-up batch lines for the test; padded numbers and an exponent are valid input.
    ageing = _batch(spark, [("1", "Alfa", "A", "Europa", "Norte", "100.0", "10"),
                            ("2", "Beta", "", "", "", "", " 11.5 "),
                            ("3", "Gama", "G", "Asia", "Este", "2.5E2", "12.345")], "carga_envejecimiento")
    costs = _batch(spark, [("a1", "Europa", "Alfa", "101", "1", "2", "3", "4"),
                           ("a2", "Asia", "Gama", "300", "1.5", "", "3", "4"),
                           ("a3", "Asia", "Nadie", "1", "1", "1", "1", "1")], "carga_poblacion")
    target = tempfile.mkdtemp(prefix="paisaje-load-")
    report = load_source_tables(spark, ageing, costs, target)
    assert report.count() == 0
    store = BatchTableStore(spark, target)
    rec = store.read("indicadores_envejecimiento", SCHEMAS["indicadores_envejecimiento"])
    assert sorted(r.id_registro for r in rec.collect()) == [1, 2, 3]
    assert {(r.id_pais, str(r.tasa_de_envejecimiento)) for r in rec.collect()} == {
        (1, "10.00"), (2, "11.50"), (3, "12.35")}
    cost = store.read("indicadores_poblacion_costos", SCHEMAS["indicadores_poblacion_costos"])
    assert sorted((r.id_registro, r.id_pais) for r in cost.collect()) == [(1, 1), (2, 3)]
    load_source_tables(spark, ageing, costs, target)  # the same lines again
    assert len(store.committed_batches()) == 1
    for again in ("1", "Nueva", "", "", "", "", "1"), ("9", "Alfa", "", "", "", "", "1"):
        with pytest.raises(LoadRejected):
            load_source_tables(spark, _batch(spark, [again], "carga_envejecimiento"), costs, target)
    assert len(store.committed_batches()) == 1
    more = _batch(spark, [("4", "Delta", "", "", "", "", "7")], "carga_envejecimiento")
    load_source_tables(spark, more, costs.where("_id = 'a1'"), target)
    rec = store.read("indicadores_envejecimiento", SCHEMAS["indicadores_envejecimiento"])
    assert sorted((r.id_registro, r.id_pais) for r in rec.collect()) == [(1, 1), (2, 2), (3, 3), (4, 4)]


def test_load_that_commits_second_is_not_lost(spark):
    store = BatchTableStore(spark, tempfile.mkdtemp(prefix="paisaje-load-"))
    assert store.append("a", {"t": spark.range(1)}, after=0)
    assert not store.append("b", {"t": spark.range(2)}, after=0)
    assert store.append("b", {"t": spark.range(2)}, after=1)
    assert store.read("t", "id long").count() == 3


def test_bootstrap_rejects_and_writes_nothing(spark):
    # Made-up lines: a bad rate, a repeated id and an over-long continent.
    ageing = _batch(spark, [("1", "Alfa", "", "", "", "", "1000"), ("1", "Beta", "", "", "", "", "1"),
                            ("2", "", "", "", "", "", "2")], "carga_envejecimiento")
    costs = _batch(spark, [("a1", "E" * 51, "Alfa", "1 000", "1", "1", "1", "1")], "carga_poblacion")
    target = tempfile.mkdtemp(prefix="paisaje-load-")
    got = {(r.tabla, r.clave, r.regla): r.lineas for r in load_source_tables(spark, ageing, costs, target).collect()}
    assert got == {("envejecimiento", "1", "tipo"): 1, ("envejecimiento", "1", "id_repetido"): 2,
                   ("envejecimiento", "2", "nulo"): 1, ("poblacion", "a1", "tipo"): 1,
                   ("poblacion", "a1", "longitud"): 1}
    assert BatchTableStore(spark, target).committed_batches() == []


# ------------------------------------------------------------ brute forces

def test_yearly_builds_match_filtered_integrations(spark, small_dir):
    from paisaje.sources.tables import Sources
    s = Sources(spark, small_dir)
    yearly = history.integrate_by_year(s).checkpoint(eager=True)
    for year in (2019, 2023, 2026):
        end = pd.Timestamp(f"{year + 1}-01-01", tz="UTC").to_pydatetime()
        costs, bms = s.costos_turisticos, s.indice_big_mac
        if year < 2026:
            costs = costs.where(F.col("registrado_en") < F.lit(end))
            bms = bms.where(F.col("fecha_publicacion") < F.lit(end))
        else:
            costs = costs.where(F.col("registrado_en").isNull() | (F.col("registrado_en") < F.lit(end)))
            bms = bms.where(F.col("fecha_publicacion").isNull() | (F.col("fecha_publicacion") < F.lit(end)))
        want = integrate.integrate(s.paises, s.indicadores_envejecimiento, s.indicadores_poblacion_costos,
                                   costs, bms, s.traducciones)
        got = yearly.where(F.col("anio") == year).drop("anio")
        assert rows_of(got) == rows_of(want), year


def test_late_documents_match_a_sequential_scan(spark, small_dir):
    pdf = pq.read_table(os.path.join(small_dir, "costos_turisticos.parquet"),
                        columns=["_id", "registrado_en"]).to_pandas()
    front, want = None, set()
    for pos, (doc, ts) in enumerate(zip(pdf["_id"], pdf["registrado_en"])):
        if ts is not pd.NaT and front is not None and not pd.isna(ts) and ts < front - pd.Timedelta(days=7):
            want.add((pos, doc))
        if not pd.isna(ts):
            front = ts if front is None else max(front, ts)
    got = documents.late_document_report(spark, small_dir, chunk_rows=97).select("posicion", "_id").collect()
    assert {(r.posicion, r._id) for r in got} == want


def test_name_variant_groups_brute_force(spark, small_dir):
    from paisaje.sources.tables import Sources
    names = {r.nombre for r in dictionary.all_source_names(Sources(spark, small_dir)).collect()}

    def key(n):
        d = "".join(c for c in unicodedata.normalize("NFKD", n) if not unicodedata.combining(c))
        return " ".join(d.lower().split())

    groups = {}
    for n in names:
        groups.setdefault(key(n), set()).add(n)
    want = {k: sorted(v, key=lambda x: x.encode()) for k, v in groups.items() if len(v) > 1}
    got = {r.clave: list(r.variantes) for r in dictionary.name_variant_groups(spark, small_dir).collect()}
    assert got == want


def test_sample_is_reproducible_and_near_one_percent(spark):
    small = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    a = rows_of(documents.sample_cost_documents(spark, small, seed=5))
    b = rows_of(documents.sample_cost_documents(spark, small, seed=5))
    assert a == b
    strata = documents.distinct_cost_documents(read_table(spark, small, "costos_turisticos")).groupBy(
        "continente").count().collect()
    kept = documents.sample_cost_documents(spark, small, seed=5).groupBy("continente").count().collect()
    kept = {r.continente: r["count"] for r in kept}
    for r in strata:
        k, n = kept.get(r.continente, 0), r["count"]
        assert abs(k - 0.01 * n) <= 3 * math.sqrt(0.01 * n) + 1


def _rank_bounds_hold(values, p, estimate):
    xs = sorted(values)
    n = len(xs)
    lo = xs[max(1, math.floor((p - 0.01) * n)) - 1]
    hi = xs[min(n, math.ceil((p + 0.01) * n)) - 1]
    return lo <= estimate <= hi


def test_approximate_quartiles_within_rank_error(spark, small_dir):
    star = warehouse.star_cost_extract(spark, small_dir).where(
        F.col("continente").isNotNull() & F.col("costo_turistico_diario").isNotNull()).collect()
    by = {}
    for r in star:
        by.setdefault(r.continente, []).append(float(r.costo_turistico_diario))
    for r in approx.approx_continent_box_stats(spark, small_dir).collect():
        assert r.n == len(by[r.continente])
        for p, est in ((0.25, r.q1), (0.5, r.mediana), (0.75, r.q3)):
            assert _rank_bounds_hold(by[r.continente], p, est)


def test_imputation_beats_global_median_on_held_out_prices(spark):
    small = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs = documents.distinct_cost_documents(read_table(spark, small, "costos_turisticos"))
    full = docs.where(F.col("hospedaje").isNotNull() & F.col("comida").isNotNull()
                      & F.col("transporte").isNotNull() & F.col("entretenimiento").isNotNull()
                      & F.col("pais").isNotNull())
    hidden = F.pmod(F.xxhash64("_id"), F.lit(5)) == 0
    masked = full.withColumn("comida", F.when(hidden, F.lit(None).cast("double")).otherwise(F.col("comida")))
    guesses = modeling.impute_prices(masked).where(F.col("categoria") == "comida")
    truth = full.where(hidden).select("_id", F.col("comida").alias("verdad"))
    scored = guesses.join(truth, "_id")
    overall = full.where(~hidden).agg(F.percentile("comida", 0.5)).first()[0]
    mae = scored.agg(F.avg(F.abs(F.col("precio_estimado") - F.col("verdad")))).first()[0]
    base = scored.agg(F.avg(F.abs(F.lit(overall) - F.col("verdad")))).first()[0]
    assert scored.count() == truth.count()
    assert mae < base


def test_approximate_distinct_names_within_two_percent(spark, duck):
    small = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    path = os.path.join(small, "costos_turisticos.parquet")
    exact = {r[0]: (r[1], r[2]) for r in duck.execute(
        f"SELECT continente, count(DISTINCT _id), count(DISTINCT pais) FROM read_parquet('{path}') "
        "GROUP BY continente").fetchall()}
    got = {r.continente: (r.documentos, r.nombres) for r in approx.approx_distinct_names_per_continent(
        spark, small).collect()}
    assert set(got) == set(exact)
    for cont, (docs, names) in exact.items():
        assert got[cont][0] == docs
        assert abs(got[cont][1] - names) <= 0.02 * names


def test_iterative_trimming_matches_a_pandas_loop(spark, small_dir):
    from paisaje.plans import reports
    star = warehouse.star_cost_extract(spark, small_dir).where(
        F.col("continente").isNotNull() & F.col("costo_turistico_diario").isNotNull()).toPandas()
    got = {r.continente: r for r in reports.iterative_outlier_trimming(spark, small_dir).collect()}
    for cont, grp in star.groupby("continente"):
        values = grp["costo_turistico_diario"].astype(float)
        rounds = 0
        while True:
            q1, q3 = values.quantile(0.25), values.quantile(0.75)
            keep = values[(values >= q1 - 1.5 * (q3 - q1)) & (values <= q3 + 1.5 * (q3 - q1))]
            if len(keep) == len(values):
                break
            rounds, values = rounds + 1, keep
        r = got[cont]
        assert (r.iteraciones, r.n_inicial, r.n_final) == (rounds, len(grp), len(values))
        assert (r.q1, r.mediana, r.q3) == pytest.approx(
            (values.quantile(0.25), values.quantile(0.5), values.quantile(0.75)))


def test_approximate_percentile_and_medians_within_rank_error(spark, small_dir):
    star = warehouse.star_cost_extract(spark, small_dir).collect()
    costs = [float(r.costo_turistico_diario) for r in star if r.costo_turistico_diario is not None]
    prices = [float(r.precio_big_mac) for r in star if r.precio_big_mac is not None]
    p85 = approx.approx_cost_percentile_85(spark, small_dir).first()
    assert p85.n == len(costs) and _rank_bounds_hold(costs, 0.85, p85.percentil_85)
    assert p85.por_encima == sum(c > p85.percentil_85 for c in costs)
    med = approx.approx_cost_medians(spark, small_dir).first()
    assert (med.n_costo, med.n_big_mac) == (len(costs), len(prices))
    assert _rank_bounds_hold(costs, 0.5, med.mediana_costo) and _rank_bounds_hold(prices, 0.5, med.mediana_big_mac)


def test_approximate_category_quantiles_within_rank_error(spark, small_dir):
    docs = documents.flatten_cost_documents(spark, small_dir).toPandas()
    for r in approx.approx_document_category_quantiles(spark, small_dir).collect():
        values = docs[r.categoria].dropna().tolist()
        assert r.n == len(values) and r.p10 <= r.p50 <= r.p90
        for p, est in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
            assert _rank_bounds_hold(values, p, est)


def test_top_document_countries_within_count_bound(spark, small_dir, duck):
    exact = dict(duck.execute(
        "WITH d AS (SELECT DISTINCT _id, pais FROM costos_turisticos) "
        "SELECT CASE WHEN t.nombre_origen IS NOT NULL THEN t.nombre_destino ELSE d.pais END AS p, count(*) "
        "FROM d LEFT JOIN traducciones t ON d.pais = t.nombre_origen WHERE d.pais IS NOT NULL GROUP BY p").fetchall())
    total = sum(exact.values())
    c20 = sorted(exact.values(), reverse=True)[min(19, len(exact) - 1)]
    got = {r.pais: r.documentos for r in approx.approx_top_document_countries(spark, small_dir).collect()}
    assert len(got) == min(20, len(exact))
    for name, est in got.items():
        assert abs(est - exact[name]) <= 0.001 * total
        assert exact[name] >= c20 - 0.002 * total
    for name, c in exact.items():
        if c > c20 + 0.002 * total:
            assert name in got


def test_stream_weekly_median_within_rank_error(spark, small_dir):
    docs = documents.flatten_cost_documents(spark, small_dir).toPandas().dropna(
        subset=["registrado_en", "hospedaje", "comida", "transporte", "entretenimiento"])
    docs["diario"] = docs[["hospedaje", "comida", "transporte", "entretenimiento"]].sum(axis=1)
    ts = pd.to_datetime(docs["registrado_en"], utc=True)
    docs["semana"] = (ts.dt.tz_convert("UTC").dt.normalize() - pd.to_timedelta(ts.dt.weekday, unit="D")).dt.date
    missing = "<sin continente>"
    groups = {(None if c == missing else c, w): g["diario"].tolist()
              for (c, w), g in docs.groupby([docs["continente"].fillna(missing), "semana"])}
    rows = streaming.stream_weekly_continent_median(spark, small_dir).collect()
    assert len(rows) == len(groups)
    for r in rows:
        values = sorted(groups[(r.continente, r.semana)])
        n = len(values)
        assert r.documentos == n
        lo, hi = values[max(1, math.floor(0.49 * n)) - 1], values[min(n, math.ceil(0.51 * n)) - 1]
        assert lo <= r.mediana_diaria <= hi


def test_clean_stream_routes_each_document_once_over_batches(spark, small_dir, duck):
    src, folder = _split_documents(spark, small_dir, 3)
    clean = streaming.stream_clean_documents(spark, src, max_files_per_trigger=1)
    assert_same(clean, duck, streaming.CLEAN_DOCUMENTS_SQL)
    replay = pq.read_table(os.path.join(folder, "part-000.parquet"))
    pq.write_table(replay, os.path.join(folder, "part-999.parquet"))
    again = streaming.stream_clean_documents(spark, src, max_files_per_trigger=1)
    assert again.count() == again.select("_id").distinct().count() == clean.count()


def test_incremental_warehouse_over_batches_equals_a_full_build(spark, small_dir, duck):
    from paisaje.plans.integrate import INTEGRATED_ROWS_SQL
    from paisaje.sources.warehouse_store import WarehouseStore
    from paisaje.streaming import warehouse as stream_warehouse
    from paisaje.session import job_folder

    src = tempfile.mkdtemp(prefix="paisaje-incr-")
    for name in ("paises", "indicadores_envejecimiento", "indicadores_poblacion_costos", "traducciones"):
        read_table(spark, small_dir, name).write.parquet(os.path.join(src, f"{name}.parquet"))
    for name, parts in (("costos_turisticos", 3), ("indice_big_mac", 2)):
        whole = pq.read_table(os.path.join(small_dir, f"{name}.parquet"))
        folder = os.path.join(src, f"{name}.parquet")
        os.makedirs(folder)
        size = math.ceil(whole.num_rows / parts)
        for i in range(parts):
            pq.write_table(whole.slice(i * size, size), os.path.join(folder, f"part-{i:03d}.parquet"))
    got = stream_warehouse.stream_incremental_warehouse(spark, src, max_files_per_trigger=1)
    assert_same(got, duck, INTEGRATED_ROWS_SQL)
    store = WarehouseStore(spark, f"{job_folder(spark, 'stream/incremental_warehouse', src)}/warehouse")
    assert len(store.commits()) >= 3
    dim, fact = store.read_pair()
    assert fact.join(dim, "id_pais", "left_anti").count() == 0
    assert dim.count() == dim.select("id_pais").distinct().count()
    assert fact.count() == fact.select("id_hecho").distinct().count()


def test_second_publish_of_the_same_input_is_refused(spark, small_dir):
    target = tempfile.mkdtemp(prefix="paisaje-wh-")
    warehouse.refresh(spark, small_dir, target)
    store = WarehouseStore(spark, target)
    first = store.latest_commit()
    # A racing run that staged its own copy of the same input must not publish it again.
    version = store.new_version(first["run_key"])
    dim, fact = store.read_pair()
    store.write_table(version, DIMENSION, dim)
    store.write_table(version, FACT, fact)
    assert store.publish(version, first["run_key"]) is False
    assert store.commits() == [first]


def test_incremental_warehouse_replay_after_a_stop_before_publishing(spark, small_dir, duck, monkeypatch):
    from paisaje.plans.integrate import INTEGRATED_ROWS_SQL
    from paisaje.streaming import warehouse as stream_warehouse

    src = _copy_sources(spark, small_dir, WAREHOUSE_SOURCES)

    def stop(*args, **kwargs):
        raise RuntimeError("stopped before publishing")

    # First run: the batch folds its state, then the process "stops" before the commit.
    monkeypatch.setattr(WarehouseStore, "publish", stop)
    with pytest.raises(Exception):
        stream_warehouse.stream_incremental_warehouse(spark, src)
    monkeypatch.undo()
    # Restart: Spark replays the unfinished batch; its state is reused, the warehouse published once.
    got = stream_warehouse.stream_incremental_warehouse(spark, src)
    assert_same(got, duck, INTEGRATED_ROWS_SQL)


def test_changed_inputs_are_published_again(spark, small_dir):
    src = _copy_sources(spark, small_dir, WAREHOUSE_SOURCES)
    target = tempfile.mkdtemp(prefix="paisaje-wh-")
    warehouse.refresh(spark, src, target)
    # A new Big Mac edition arrives: the same table folder gets one more file.
    extra = read_table(spark, small_dir, "indice_big_mac").withColumns({
        "_id": F.reverse("_id"), "precio_big_mac_usd": F.col("precio_big_mac_usd") + 1,
        "fecha_publicacion": F.col("fecha_publicacion") + F.expr("INTERVAL 1 DAY")})
    extra.write.mode("append").parquet(os.path.join(src, "indice_big_mac.parquet"))
    warehouse.refresh(spark, src, target)
    commits = WarehouseStore(spark, target).commits()
    assert len(commits) == 2 and commits[0]["run_key"] != commits[1]["run_key"]
