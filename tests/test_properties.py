"""Property-based checks of the core operators on generated frames."""

from __future__ import annotations

import pandas as pd
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from paisaje.functions.names import translate_column
from paisaje.operators.keys import dense_ids
from paisaje.operators.stats import grouped_exact_quantiles

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
names = st.sampled_from(["a", "B", "á", "Á", "a ", " a", "z", "ñ", None])


@SETTINGS
@given(rows=st.lists(st.tuples(names, st.integers(-3, 3)), max_size=60), parts=st.integers(1, 6))
def test_dense_ids_number_every_row_once_in_order(spark, rows, parts):
    df = spark.createDataFrame(rows, "k string, v int")
    out = dense_ids(df, ["k", "v"], "id", num_partitions=parts).collect()
    assert sorted(r.id for r in out) == list(range(1, len(rows) + 1))
    ordered = [(r.k, r.v) for r in sorted(out, key=lambda r: r.id)]

    def key(t):
        return (t[0] is not None, (t[0] or "").encode("utf-8"), t[1])

    assert [key(t) for t in ordered] == sorted(key(t) for t in ordered)


@SETTINGS
@given(rows=st.lists(st.tuples(st.sampled_from(["x", "y", None]),
                               st.one_of(st.none(), st.integers(0, 20).map(lambda i: i / 4))),
                     min_size=1, max_size=80),
       p=st.sampled_from([0.0, 0.1, 0.5, 0.85, 1.0]))
def test_grouped_quantiles_equal_pandas(spark, rows, p):
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: (r.q[0] if r.q is not None else None)
           for r in grouped_exact_quantiles(df, ["g"], "v", [p]).collect()}
    pdf = pd.DataFrame(rows, columns=["g", "v"])
    for g in {r[0] for r in rows}:
        values = pdf[pdf.g.isna()].v if g is None else pdf[pdf.g == g].v
        values = values.dropna()
        want = float(values.quantile(p)) if len(values) else None
        assert (got[g] is None and want is None) or got[g] == pytest.approx(want)


@SETTINGS
@given(pairs=st.dictionaries(st.sampled_from(["a", "b", "c", "A", "a "]), st.sampled_from(["a", "b", "x"]),
                             max_size=5),
       values=st.lists(names, max_size=20))
def test_translation_is_one_exact_pass(spark, pairs, values):
    dictionary = spark.createDataFrame(list(pairs.items()) or [("\u0000none", "\u0000none")],
                                       "nombre_origen string, nombre_destino string")
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, pais string")
    got = {r.i: r.pais for r in translate_column(df, "pais", dictionary).collect()}
    assert got == {i: (pairs.get(v, v) if v is not None else None) for i, v in enumerate(values)}


@SETTINGS
@given(rows=st.lists(st.tuples(st.sampled_from(["x", "y", None]),
                               st.one_of(st.none(), st.integers(0, 40).map(lambda i: i / 8))),
                     min_size=1, max_size=120),
       probs=st.lists(st.sampled_from([0.0, 0.1, 0.25, 0.5, 0.85, 1.0]), min_size=1, max_size=3, unique=True))
def test_rank_quantiles_equal_percentile(spark, rows, probs):
    df = spark.createDataFrame(rows, "g string, v double")
    by_rank = {r.g: r.q for r in grouped_exact_quantiles(df, ["g"], "v", probs, unbounded_values=True).collect()}
    by_map = {r.g: r.q for r in grouped_exact_quantiles(df, ["g"], "v", probs).collect() if r.q is not None}
    assert set(by_rank) == set(by_map)
    for g, q in by_map.items():
        assert by_rank[g] == pytest.approx(q)


@SETTINGS
@given(rows=st.lists(st.tuples(st.sampled_from(["x", "y", None]),
                               st.one_of(st.none(), st.integers(0, 6).map(float))), max_size=60))
def test_grouped_rank_equals_sql_rank(spark, rows):
    from paisaje.operators.stats import grouped_rank
    df = spark.createDataFrame([(i, g, v) for i, (g, v) in enumerate(rows)], "i int, g string, v double")
    previous = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = {r.i: r.rk for r in grouped_rank(df, ["g"], "v", "rk").collect()}
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", previous)
    pdf = pd.DataFrame(rows, columns=["g", "v"])
    pdf["key"] = pdf["g"].fillna("<ninguno>")
    want = pdf.groupby("key")["v"].rank(method="min")
    for i in range(len(rows)):
        expected = None if pd.isna(want.iloc[i]) else int(want.iloc[i])
        assert got[i] == expected


@SETTINGS
@given(left=st.lists(st.tuples(st.one_of(st.none(), st.integers(0, 4)), st.integers(0, 9)), max_size=20),
       right=st.lists(st.tuples(st.one_of(st.none(), st.integers(0, 4)), st.integers(0, 9)), max_size=30))
def test_splittable_left_join_equals_left_join(spark, left, right):
    from collections import Counter

    from paisaje.operators.joins import left_join_splittable
    lf = spark.createDataFrame(left, "k int, a int")
    rf = spark.createDataFrame(right, "k int, b int")
    got = Counter(tuple(r) for r in left_join_splittable(lf, rf, "k").select("k", "a", "b").collect())
    want = Counter(tuple(r) for r in lf.join(rf, "k", "left").select("k", "a", "b").collect())
    assert got == want
