"""Misspelt names and alias chains, on small made-up names."""

from __future__ import annotations

import random
from functools import cache

from paisaje.operators.graph import follow_chains
from paisaje.operators.similar import count_slips, nearest_names, similar_names
from paisaje.plans.dictionary import resolve_names


def slips(a: str, b: str) -> int:
    """Plain recursion over the last letters."""
    @cache
    def best(i: int, j: int) -> int:
        if not i or not j:
            return i + j
        options = [best(i - 1, j) + 1, best(i, j - 1) + 1, best(i - 1, j - 1) + (a[i - 1] != b[j - 1])]
        if i > 1 and j > 1 and a[i - 1] == b[j - 2] and a[i - 2] == b[j - 1]:
            options.append(best(i - 2, j - 2) + 1)
        return min(options)

    return best(len(a), len(b))


def misspell(rng: random.Random, name: str) -> str:
    i = rng.randrange(len(name) - 1)
    return rng.choice([name[:i] + name[i + 1:], name[:i] + name[i] + name[i:], name[:i] + "x" + name[i + 1:],
                       name[:i] + name[i + 1] + name[i] + name[i + 2:]])


def test_similar_names_match_brute_force(spark):
    rng = random.Random(7)
    names = {"".join(rng.choices("abcd", k=rng.randint(1, 12))) for _ in range(150)} | {"república del norte de ab"}
    asked = names | {misspell(rng, misspell(rng, n)) for n in names if len(n) > 4} | {""}
    got = similar_names(spark.createDataFrame([(n,) for n in asked], "n string"),
                        spark.createDataFrame([(n,) for n in names], "n string"), "n")
    want = {(a, b, slips(a, b)) for a in asked for b in names
            if a and slips(a, b) <= min(2, max(len(a), len(b)) // 4)}
    assert {tuple(r) for r in got.collect()} == want
    assert all(count_slips(a, b) == slips(a, b) for a in list(asked)[:60] for b in list(names)[:60])


def test_nearest_names_are_the_similar_ones_at_least_distance(spark):
    rng = random.Random(5)
    names = {"".join(rng.choices("abc", k=rng.randint(4, 10))) for _ in range(120)}
    asked = spark.createDataFrame([(misspell(rng, misspell(rng, n)),) for n in names], "n string")
    known = spark.createDataFrame([(n,) for n in names], "n string")
    pairs = [tuple(r) for r in similar_names(asked, known, "n").collect()]
    least = {a: min(d for x, _, d in pairs if x == a) for a, _, _ in pairs}
    assert {tuple(r) for r in nearest_names(asked, known, "n").collect()} == {p for p in pairs if p[2] == least[p[0]]}


def test_index_of_names_is_never_broadcast(spark, tmp_path):
    # The names are a small file, from which the planner would take their far larger index to be small too.
    spark.createDataFrame([(f"name{i:06d}",) for i in range(500)], "n string").write.parquet(f"{tmp_path}/names")
    names = spark.read.parquet(f"{tmp_path}/names")
    plan = similar_names(names, names, "n")._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_planted_slips_find_their_country(spark):
    rng = random.Random(11)
    countries = sorted({"".join(rng.choice("bdfglmnprst") + rng.choice("aeiou") for _ in range(rng.randint(4, 7))).title()
                        for _ in range(300)})
    typed = [(i, misspell(rng, c if i % 2 else misspell(rng, c)), c) for i, c in enumerate(countries)]
    paises = spark.createDataFrame(list(enumerate(countries)), "id_pais long, nombre_pais string")
    aliases = spark.createDataFrame([("Nowhere", "Nada")], "nombre_origen string, nombre_destino string")
    got = {r.id_nombre: r for r in resolve_names(
        spark.createDataFrame([t[:2] for t in typed], "id_nombre long, nombre string"), paises, aliases).collect()}
    right = sum(got[i].id_pais == i for i, _, _ in typed)
    assigned = sum(r.estado == "asignado" for r in got.values())
    assert right / len(typed) > 0.95 and right / assigned > 0.98
    assert all(got[i].candidatos for i, name, c in typed if slips(name.lower(), c.lower()) <= 2 and len(c) >= 8)


def test_received_names_by_hand(spark):
    paises = spark.createDataFrame([(1, "Ostrevania"), (2, "Lorania"), (3, "Loranía"), (4, "Moravel")],
                                   "id_pais long, nombre_pais string")
    aliases = spark.createDataFrame([("Ostrevan", "Ostrevania"), ("Morawell", "Moravel"), ("Lost", "Nowhere"),
                                     ("Moravel", "Lorania")], "nombre_origen string, nombre_destino string")
    typed = ["Ostrevnia", "ostrevania ", "Ostrevan", "Lorania", "lorania", "Moravel", "Morawel", "Lost", None, "  ", "Ostrevnia"]
    rows = spark.createDataFrame(list(enumerate(typed)), "id_nombre long, nombre string")
    got = [tuple(r)[2:] for r in resolve_names(rows, paises, aliases).orderBy("id_nombre").collect()]
    unknown = (None, None, 0, "desconocido")
    assert got == [(1, 1, 1, "asignado"), (1, 0, 1, "asignado"), (1, 0, 1, "asignado"), (2, 0, 1, "asignado"),
                   (None, 0, 2, "ambiguo"), (4, 0, 1, "asignado"), (4, 1, 1, "asignado"), unknown, unknown, unknown,
                   (1, 1, 1, "asignado")]


def test_long_chains_and_cycles(spark):
    edges = [(f"n{i}", f"n{i + 1}") for i in range(1000)] + [("self", "self"), ("tail", "self")]
    edges += [(f"c{i}", f"c{(i + 1) % 6}") for i in range(6)] + [(f"t{i}", f"t{i + 1}" if i < 40 else "c2") for i in range(41)]
    got = {r.start: (r.final, r.steps, r.cycle) for r in follow_chains(
        spark.createDataFrame(edges, "a string, b string"), "a", "b").collect()}
    want = {f"n{i}": ("n1000", 1000 - i, False) for i in range(1000)}
    want |= {"self": (None, 0, True), "tail": (None, 1, True)} | {f"c{i}": (None, 5, True) for i in range(6)}
    assert got == want | {f"t{i}": (None, 41 - i + 5, True) for i in range(41)}
