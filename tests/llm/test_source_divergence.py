"""Vocabulary distances between sources, against exact brute force on small made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pyarrow as pa

from paisaje.llm import source_divergence as divergence

TERM = re.compile("[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def brute_force(rows: list[tuple], least: int) -> set[tuple]:
    documents, groups = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        terms = TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        documents[lang or ""].update(set(terms))
        groups[lang or "", source or ""].update(terms)
    found = set()
    for lang, source in groups:
        kept = [t for t, n in documents[lang].items() if n >= least]
        counts = {s: c for (of, s), c in groups.items() if of == lang}
        everywhere = sum(counts.values(), Counter())

        def shares(c: Counter) -> list[int]:
            return [1 + 10 ** 9 * (c[t] + 2) // (sum(c[u] for u in kept) + 2 * len(kept)) for t in kept]

        own = shares(counts[source])
        pairs = [(-sum((p - q) ** 2 // (p + q) for p, q in zip(own, shares(c))), s) for s, c in counts.items() if s != source]
        terms = [(-((p - q) ** 2 // (p + q)), t) for t, p, q in zip(kept, own, shares(everywhere))
                 if counts[source][t] and p > q]
        for part, values in (("pair", sorted(pairs)), ("term", sorted(terms)[:10])):
            found |= {(lang, source, part, item, -v, i + 1) for i, (v, item) in enumerate(values)}
    return found


def test_distances_match_brute_force_in_one_and_in_many_passes(spark):
    rng = random.Random(3)
    words = ["Ñandú", "casa", "CASA", "el", "la", "río", "x1y", "日本", "a-b", "sol\x00mar"] + [f"w{chr(97 + i)}" for i in range(20)]
    rows = [(" ".join(rng.choices(words, k=rng.randint(0, 30))), rng.choice(["es", "en"]), rng.choice("abc")) for _ in range(120)]
    rows += [(None, "es", "a"), ("", None, None), ("solo", None, "a"), ("casa " * 5000, "es", "b"), rows[0], rows[0], ("...", "es", "new")]
    df = spark.createDataFrame([(*r, 0, "own") for r in rows], "text string, lang string, source string, value int, item string")
    want = brute_force(rows, 5)
    assert {tuple(r) for r in divergence.compare_sources(df, 5).collect()} == want
    assert {tuple(r) for r in divergence.compare_sources(df, 5, broadcast_bytes=1).collect()} == want
    assert divergence.compare_sources(df.limit(0)).count() == 0


def test_perfect_hash_has_a_slot_for_each_term_and_none_for_others():
    terms = [f"term{i}".encode() for i in range(5000)]
    shards = [divergence.build_hash(terms[:3000]), divergence.build_hash([]), divergence.build_hash(terms[3000:])]
    joined = divergence.join_hashes(shards)
    import numpy as np

    shard = np.repeat([0, 2], [3000, 2000])
    slots = joined.slots(shard, pa.array(terms, pa.large_binary()))
    assert sorted(slots) == [*range(3000), *range(2 * divergence.WIDTH, 2 * divergence.WIDTH + 2000)]
    others = pa.array([f"other{i}".encode() for i in range(5000)], pa.large_binary())
    assert (joined.slots(shard, others) == -1).all()


def test_shares_are_exact_for_large_counts():
    import numpy as np

    count, total = 8_999_999_999_999_998, 9_000_000_000_000_000
    assert divergence.share(np.array([count]), total)[0] == 10 ** 9 * count // total
