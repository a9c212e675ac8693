"""Benchmark passages in documents, compared with a search that aligns every document with every item."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np

from paisaje.llm.spaced_seeds import MIN_EQUAL, MIN_TOKENS, SEEDS, find_contamination, remove_contaminated, tokens

DOCUMENTS, ITEMS = "doc_id long, text string, item string, start long", "item_id long, text string, row string"


def test_every_allowed_substitution_leaves_a_seed_untouched():
    for n in range(MIN_TOKENS, 2 * MIN_TOKENS):
        places = [sum(1 << at + k for k in seed) for seed in SEEDS for at in range(n - seed[-1])]
        for changed in combinations(range(n), int(n * (1 - MIN_EQUAL) + 1e-9)):
            lost = sum(1 << k for k in changed)
            assert any(not lost & place for place in places), (n, changed)


def longest_passages(documents, items) -> dict:
    """{(document, item): (start, tokens, equal)} by trying every alignment and every start and end."""
    found = {}
    for key, text in documents:
        for name, other in items:
            left, right = tokens(text), tokens(other)
            for shift in range(-len(right) + 1, len(left)):
                first, last = max(shift, 0), min(len(left), shift + len(right))
                equal = np.array([left[i] == right[i - shift] for i in range(first, last)], dtype=int)
                if len(right) < MIN_TOKENS:
                    options = [(0, len(right))] if equal.sum() == len(right) else []
                else:
                    options = [(a, b) for a in range(len(equal)) for b in range(a + MIN_TOKENS, len(equal) + 1)
                               if 5 * equal[a:b].sum() >= 4 * (b - a)]
                for a, b in options:
                    passage = (b - a, -first - a, int(equal[a:b].sum()))
                    found[key, name] = max(found.get((key, name), passage), passage)
    return {pair: (-start, n, equal) for pair, (n, start, equal) in found.items()}


def test_passages_match_brute_force(spark):
    """Texts made up from few words, so that chance hits and overlapping passages occur."""
    rng = random.Random(5)
    words = [f"w{i}" for i in range(60)]
    items = [(i, " ".join(rng.choices(words, k=n))) for i, n in enumerate([1, 4, 7, 11, 12, 13, 17, 25, 40])]
    documents = [(900, None), (901, ""), (902, "., !"), (903, items[5][1]), (904, items[8][1] + " " + items[8][1])]
    for key in range(60):
        copied = rng.choice(items)[1].split()
        for at in rng.sample(range(len(copied)), len(copied) // 5):
            copied[at] = "changed"
        text = rng.choices(words, k=rng.randint(0, 30)) + copied + rng.choices(words, k=rng.randint(0, 30))
        documents.append((key, ", ".join(text).upper()))
    rows = spark.createDataFrame([(k, t, "own", 1) for k, t in documents], DOCUMENTS).repartition(3)
    bench = spark.createDataFrame([(k, t, "own") for k, t in items + [(50, None), (51, ""), items[4]]], ITEMS)
    found = find_contamination(rows, bench).collect()
    assert {(r.doc_id, r.item_id): tuple(r)[2:] for r in found} == longest_passages(documents, items)
    assert len(found) == len({(r.doc_id, r.item_id) for r in found})


def test_short_questions_are_removed_and_everyday_phrases_stay(spark):
    rows = [(1, "One: what is the tallest tower of Ostrevania? Two", None, 1), (2, "yes it is", None, 1), (2, None, None, 1),
            (None, "what is the tallest tower", None, 1)]
    documents = spark.createDataFrame(rows, DOCUMENTS)
    bench = spark.createDataFrame([(1, "What is the tallest tower of Ostrevania?", None), (2, "yes", None)], ITEMS)
    assert sorted(remove_contaminated(documents, bench).collect(), key=str) == sorted(rows[1:], key=str)
    assert {(r.doc_id, r.item_id) for r in find_contamination(documents, bench).collect()} == {(1, 1), (2, 2)}
    assert remove_contaminated(documents, bench.limit(0)).count() == 4


def test_a_text_of_several_megabytes(spark):
    item = " ".join(f"question{i}" for i in range(30))
    text = "filler words of a long text " * 200_000 + item + " end" * 100_000
    found = find_contamination(spark.createDataFrame([(1, text, None, 1)], DOCUMENTS),
                               spark.createDataFrame([(7, item, None)], ITEMS)).collect()
    assert [tuple(r) for r in found] == [(1, 7, 1_200_000, 30, 30)]
