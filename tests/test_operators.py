"""Operators on small frames built here, against brute-force Python versions."""

from __future__ import annotations

import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from paisaje.operators import copies
from paisaje.operators.graph import connected_components, follow_chains
from paisaje.operators.keys import dense_ids
from paisaje.operators.stats import box_stats, exact_quantiles


@pytest.mark.parametrize("partitions", [1, 3, 7])
def test_dense_ids_are_gap_free_and_ordered(spark, partitions):
    rng = random.Random(partitions)
    rows = [(rng.choice(["b", "a", "Á", "z", "B", None]), rng.randint(0, 5)) for _ in range(400)]
    df = spark.createDataFrame(rows, "k string, v int")
    out = dense_ids(df, ["k", "v"], "id", num_partitions=partitions).toPandas()
    assert sorted(out["id"]) == list(range(1, len(rows) + 1))
    ordered = out.sort_values("id")
    keys = [((k is not None and k == k), k if k == k else "", v) for k, v in zip(ordered["k"], ordered["v"])]
    # nulls first, then code-point order, then v
    assert keys == sorted(keys, key=lambda t: (t[0], t[1].encode("utf-8") if t[1] else b"", t[2]))


def test_dense_ids_start_offset(spark):
    df = spark.range(10).withColumnRenamed("id", "x")
    out = dense_ids(df, ["x"], "id", start=101).orderBy("x").collect()
    assert [r.id for r in out] == list(range(101, 111))


def _pandas_quantile(values, p):
    return float(pd.Series(values).quantile(p))


def test_exact_quantiles_match_pandas(spark):
    rng = random.Random(3)
    values = [round(rng.uniform(0, 100), 2) for _ in range(257)] + [None, None]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = df.agg(exact_quantiles(F.col("v"), [0.25, 0.5, 0.75, 0.85])).first()[0]
    present = [v for v in values if v is not None]
    want = [_pandas_quantile(present, p) for p in (0.25, 0.5, 0.75, 0.85)]
    assert got == pytest.approx(want)


def test_box_stats_whiskers_end_on_data(spark):
    # 1,2,3,4,100: quartiles 2,3,4; whiskers 1 and 4; 100 is an outlier.
    # 1,1,1,100: q3 = 25.75 is also the upper whisker; 100 is an outlier.
    rows = [("a", v) for v in (1.0, 2.0, 3.0, 4.0, 100.0)] + [("b", v) for v in (1.0, 1.0, 1.0, 100.0)]
    rows += [(None, 5.0), ("c", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: r for r in box_stats(df, "g", "v").collect()}
    assert set(got) == {"a", "b"}
    a, b = got["a"], got["b"]
    assert (a.q1, a.mediana, a.q3, a.bigote_inferior, a.bigote_superior, a.atipicos) == (2, 3, 4, 1, 4, 1)
    assert b.q3 == pytest.approx(25.75) and b.bigote_superior == pytest.approx(25.75) and b.atipicos == 1
    assert b.bigote_inferior == 1


def _components_brute(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for v in list(parent):
        groups.setdefault(find(v), []).append(v)
    return {v: min(g) for g in groups.values() for v in g}


def test_connected_components_brute_force(spark):
    rng = random.Random(5)
    names = [f"n{i:02d}" for i in range(40)]
    edges = [(rng.choice(names), rng.choice(names)) for _ in range(35)] + [("x1", "x2"), ("x2", "x3")]
    df = spark.createDataFrame(edges, "a string, b string")
    got = {r.vertex: r.component for r in connected_components(df).collect()}
    want = _components_brute([e for e in edges if e[0] != e[1]])
    assert got == want


def _walk_brute(mapping, start):
    seen, cur, steps = {start}, start, 0
    while cur in mapping:
        nxt = mapping[cur]
        if nxt in seen:
            return None, steps, True
        cur, steps = nxt, steps + 1
        seen.add(cur)
    return cur, steps, False


def test_follow_chains_brute_force(spark):
    mapping = {"a": "b", "b": "c", "c": "d", "s": "s", "p": "q", "q": "p", "x": "y", "m": "q"}
    df = spark.createDataFrame(list(mapping.items()), "o string, d string")
    got = {r.start: (r.final, r.steps, r.cycle) for r in follow_chains(df, "o", "d").collect()}
    assert got == {k: _walk_brute(mapping, k) for k in mapping}


def test_grouped_exact_quantiles_with_a_hot_group(spark):
    from paisaje.operators.stats import grouped_exact_quantiles
    rng = random.Random(11)
    # One group holds most rows, values repeat, some values and one key are null.
    rows = [("hot", round(rng.uniform(0, 50), 1)) for _ in range(3000)]
    rows += [("cold", float(rng.randint(0, 9))) for _ in range(40)] + [("cold", None), (None, 4.0), (None, 8.0)]
    rows += [("empty", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: r.q for r in grouped_exact_quantiles(df, ["g"], "v", [0.1, 0.5, 0.85]).collect()}
    pdf = pd.DataFrame(rows, columns=["g", "v"])
    for g in ("hot", "cold"):
        want = [float(pdf[pdf.g == g].v.dropna().quantile(p)) for p in (0.1, 0.5, 0.85)]
        assert got[g] == pytest.approx(want)
    assert got[None] == pytest.approx([4.4, 6.0, 7.4])
    assert got["empty"] is None


def test_dense_ids_on_empty_input(spark):
    df = spark.createDataFrame([], "k string, v int")
    assert dense_ids(df, ["k", "v"], "id").count() == 0


def test_integration_with_no_documents_is_empty_not_an_error(spark, small_dir):
    from paisaje.plans.integrate import integrate
    from paisaje.sources.tables import read_table

    def t(name, keep=True):
        df = read_table(spark, small_dir, name)
        return df if keep else df.where(F.lit(False))

    rows = integrate(t("paises"), t("indicadores_envejecimiento"), t("indicadores_poblacion_costos"),
                     t("costos_turisticos", False), t("indice_big_mac", False), t("traducciones"))
    assert rows.count() == 0


def test_iterative_trimming_on_no_rows_stops_at_once(spark):
    from paisaje.plans.reports import iterative_trimming
    star = spark.createDataFrame([("Asia", None), (None, 3.0)], "continente string, costo_turistico_diario double")
    assert iterative_trimming(star).count() == 0


def test_rank_quantiles_when_groups_span_many_partitions(spark):
    from paisaje.operators.stats import grouped_exact_quantiles
    rng = random.Random(23)
    rows = [("hot", float(rng.randint(0, 5000))) for _ in range(4000)] + [("cold", float(v)) for v in (3, 1, 2)]
    rows += [(None, 7.0), ("hot", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    previous = {k: spark.conf.get(k) for k in ("spark.sql.adaptive.coalescePartitions.enabled",
                                               "spark.sql.shuffle.partitions")}
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    spark.conf.set("spark.sql.shuffle.partitions", "9")
    try:
        probs = [0.0, 0.33, 0.5, 0.99, 1.0]
        got = {r.g: r.q for r in grouped_exact_quantiles(df, ["g"], "v", probs, unbounded_values=True).collect()}
    finally:
        for k, v in previous.items():
            spark.conf.set(k, v)
    pdf = pd.DataFrame(rows, columns=["g", "v"])
    for g in ("hot", "cold"):
        assert got[g] == pytest.approx([float(pdf[pdf.g == g].v.dropna().quantile(p)) for p in probs])
    assert got[None] == pytest.approx([7.0] * len(probs))


@pytest.mark.parametrize("marks", [copies._MARKS, 64])
def test_distinct_by_key_drops_whole_copies_only(spark, monkeypatch, marks):
    monkeypatch.setattr(copies, "_MARKS", marks)
    rng = random.Random(marks)
    rows = [(rng.choice(["b", None]), k, rng.choice([1.5, None])) for k in [*range(3000), *range(0, 3000, 3), *[7] * 200]]
    rows += rows[:1500] + [(None, None, None)] * 3
    df = spark.createDataFrame(rows, "a string, k int, v double")
    found = [tuple(r) for r in copies.distinct_by_key(df, ["a", "k"]).collect()]
    assert len(found) == len(set(found)) and set(found) == set(rows)
