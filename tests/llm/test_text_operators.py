"""The text operators on small made-up rows, against brute force, round trips or held-out labels."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from paisaje.llm import (context_tree, cotraining, credentials, packing, pseudonyms, quality_rules, simhash,
                         spaced_seeds, suffix_dedup, toxicity)

SCHEMA = "doc_id long, text string, score string, kept string, component string, row string"


def made_up_words(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdeilnorst", k=rng.randint(2, 9))) for _ in range(n))


@pytest.fixture(scope="module")
def texts() -> dict:
    """Invented texts: copies, a shared passage, blanks only, an empty text, a null and a long one."""
    shared = made_up_words(1, 60)
    return {0: made_up_words(2, 80), 1: made_up_words(2, 80), 2: made_up_words(3, 40) + " " + shared,
            3: shared + " " + made_up_words(4, 50), 4: "", 5: None, 6: " \n\t ", 7: made_up_words(5, 6000),
            8: "ñandú " * 90, 9: made_up_words(6, 5)}


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(k, t, "own", "own", "own", "own") for k, t in texts.items()]
    return spark.createDataFrame(rows + [(None, "no key", None, None, None, None), rows[0]], SCHEMA)


@pytest.fixture(scope="module")
def empty(docs):
    return docs.limit(0)


def test_rules_match_brute_force(docs, empty):
    for r in quality_rules.apply_rules(docs).collect():
        text, q = r.text or "", r.quality
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        twice = {w for w, n in Counter(windows).items() if n > 1}
        covered = {j for i, w in enumerate(windows) if w in twice for j in range(i, i + 8)}
        assert (q.n_words, q.word_chars, q.n_repeat_words) == (len(words), sum(map(len, words)), len(covered))
        assert q.base_failed == (len(words) < 20 or 100 * len(covered) > 30 * len(words))
    assert quality_rules.apply_rules(empty).count() == 0


def test_one_stop_word_does_not_save_a_keyword_list(spark):
    # Invented texts.
    keywords = " ".join(f"{a}{b}" for a in ("cheap", "hotel", "flight", "beach", "offer") for b in "abcdefghijklmnop")
    prose = "The owner of the house went to the market and came back with a basket of apples for the children. " \
            "It was late in the day."
    df = spark.createDataFrame([(keywords + " de",), (prose,)], "text string")
    listed, told = (r.quality for r in quality_rules.apply_rules(df).collect())
    assert (listed.n_stop_words, listed.failed, listed.kept) == (1, ["stop_words"], False)
    assert (told.n_stop_words, told.failed, told.kept) == (14, [], True)


def test_secrets_are_found_linked_and_masked(spark, empty):
    # Invented credentials.
    key, token = "AKIA" + "Q7" * 8, "Zk9" * 12
    rows = [(1, f'x password = "hunter22" {key}'), (2, f"login=maria {'word ' * 10}{token}"), (3, f"only {token} here"),
            (4, "login=maria and nothing else"), (5, None), (6, "token=abc")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: [(s.kind, s.start, s.end) for s in r.secrets] for r in credentials.find_secrets(df).collect()}
    assert found[1] == [("assign", 2, 22), ("access", 24, 44)]
    assert [k for k, *_ in found[2]] == ["identifier", "opaque"]
    assert found[3] == found[4] == found[5] == found[6] == []
    masked = {r.doc_id: r.text for r in credentials.mask_secrets(df).collect()}
    assert masked[1] == 'x [secret]" [secret]' and masked[3] == rows[2][1] and masked[5] is None
    assert credentials.find_secrets(empty).count() == 0


def test_near_duplicates_match_all_pairs(docs, empty):
    found = simhash.near_duplicates(docs).collect()
    assert len(found) == docs.count()
    for a in found:
        near = [b.component for b in found if bin((a.fingerprint ^ b.fingerprint) & (1 << 64) - 1).count("1") <= 2]
        assert set(near) == {a.component}
    assert {r.component for r in found if r.doc_id in (0, 1)} == {0}
    assert simhash.near_duplicates(empty).count() == 0


def test_different_texts_stay_under_null_and_repeated_keys(spark):
    a, b, c, d, leak = (made_up_words(seed, 60) for seed in range(20, 25))
    rows = [(None, a), (None, b), (1, c), (1, d), (1, d), (2, a), (None, leak), (1, leak)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    kept = simhash.keep_one_of_each(df)
    assert Counter(map(tuple, kept.collect())) == Counter([(2, a), (None, b), (1, c), (1, d), (1, leak)])
    bench = spark.createDataFrame([(7, leak)], "item_id long, text string")
    assert Counter(map(tuple, spaced_seeds.remove_contaminated(df, bench).collect())) == Counter(rows[:6])


def test_probe_thresholds_cover_the_distance():
    cost, chosen = simhash.allocate([[0, 5, 9, 90], [0, 1, 2, 50]], 2)
    assert sum(chosen) == 2 - 2 + 1 and cost == 7


def _check_repeats(docs):
    rows = [(r.text or "").encode() for r in docs.collect()]
    count = Counter(t[i:i + 200] for t in rows for i in range(len(t) - 199))
    for r in suffix_dedup.remove_repeats(docs).collect():
        data = (r.text or "").encode()
        gone = {j for i in range(len(data) - 199) if count[data[i:i + 200]] > 1 for j in range(i, i + 200)}
        assert bytes(r.kept.bytes) == bytes(c for i, c in enumerate(data) if i not in gone)


def test_repeated_strings_match_brute_force(docs, empty):
    _check_repeats(docs)
    assert suffix_dedup.remove_repeats(empty).count() == 0


def test_passage_shared_by_copies_and_other_texts_is_removed_everywhere(spark):
    rng = random.Random(3)

    def letters(n):
        return "".join(rng.choices("abcdefgh ", k=n))

    passage = letters(700)
    texts = [letters(rng.randint(0, 300)) + passage + letters(50) for _ in range(60)] + [passage] * 40 + [letters(900)]
    _check_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4))


def test_loser_tree_merges_front_coded_runs():
    rng = random.Random(0)
    runs = [sorted("".join(rng.choices("ab", k=rng.randint(0, 9))).encode() for _ in range(n)) for n in (5, 0, 17, 1, 8)]
    merged = list(suffix_dedup.merge_runs([suffix_dedup.front_code(r) for r in runs]))
    strings = [s for *_, s in merged]
    assert strings == sorted(s for r in runs for s in r)
    assert all(n == len(os.path.commonprefix([a, b])) for a, b, (_, _, n, _) in zip(strings, strings[1:], merged[1:]))


def test_tree_counts_and_beats_token_frequencies(spark, docs, empty):
    many = spark.createDataFrame([(i, "the cat sat on the mat " * (i % 5 + 1), i % 4 > 0) for i in range(200)],
                                 "doc_id long, text string, learn boolean")
    held = context_tree.score(many, "learn").collect()
    assert len(held) == 200 and all(r.score > r.base_score for r in held)
    assert {r.train_tokens for r in held} == {sum(6 * (i % 5 + 1) + 1 for i in range(200) if i % 4)}
    odd = context_tree.score(docs.selectExpr("doc_id", "text", "doc_id > 2 learn"), "learn").collect()
    assert len(odd) == docs.count() and all(r.score < 0 for r in odd)
    assert context_tree.score(empty.selectExpr("doc_id", "text", "true learn"), "learn").count() == 0


def test_tree_leaves_no_shuffle_files_of_its_counts(spark, docs, monkeypatch):
    setting, seen = "spark.sql.classic.shuffleDependency.fileCleanup.enabled", []
    before, collect = spark.conf.get(setting), type(docs).collect
    monkeypatch.setattr(type(docs), "collect", lambda df: seen.append(spark.conf.get(setting)) or collect(df))
    context_tree.score(docs.selectExpr("doc_id", "text", "true learn"), "learn")
    assert seen == ["true"] and spark.conf.get(setting) == before


def test_distinct_codes_are_sorted_and_give_all_codes_back():
    codes = np.array([7, 2 ** 63 + 1, 7, 0, 5, 0], np.uint64)
    distinct, place = context_tree._distinct(codes)
    assert distinct.tolist() == [0, 5, 7, 2 ** 63 + 1] and (distinct[place] == codes).all()


def test_tree_probabilities_sum_to_one():
    data = np.frombuffer(b"abracadabra abracadabra\n", np.uint8)
    seen, counts = np.unique(context_tree.strings_at(data), return_counts=True)
    every = np.unique(np.concatenate([seen, (seen[3] & ~np.uint64(255)) + np.arange(256, dtype=np.uint64)]))
    times = np.zeros(len(every))
    times[np.searchsorted(every, seen)] = counts
    levels, _, _ = context_tree._deep_levels(every, times, 0)
    chance = np.prod(context_tree._mix(levels, None, None), axis=0)
    assert chance[every >> np.uint64(8) == seen[3] >> np.uint64(8)].sum() == pytest.approx(1)


def test_substituted_benchmark_passages_are_found(spark, docs, empty):
    item = made_up_words(11, 40).split()
    changed = [w if i % 9 else "changed" for i, w in enumerate(item)]
    bench = spark.createDataFrame([(7, " ".join(item)), (8, None), (9, "too short")], "item_id long, text string")
    leaked = spark.createDataFrame([(100, made_up_words(12, 30) + " " + " ".join(changed).upper())],
                                   "doc_id long, text string").unionByName(docs.select("doc_id", "text"))
    assert [(r.doc_id, r.item_id) for r in spaced_seeds.find_contamination(leaked, bench).collect()] == [(100, 7)]
    assert spaced_seeds.remove_contaminated(leaked, bench).count() == docs.count()
    assert spaced_seeds.find_contamination(empty, bench).count() == 0


def test_pseudonyms_keep_format_and_links(spark, empty):
    # Invented numbers.
    texts = ["pay 4111 1111 1111 1111 now", "4111 1111 1111 1111", "on 1999-12-31", "10.20.30.40", "1999-13-31", None]
    df = spark.createDataFrame([(t, 5) for t in texts], "text string, n_replaced int")
    new = [r.text for r in pseudonyms.pseudonymise(df, "k").collect()]
    assert new[0] == f"pay {new[1]} now" and re.fullmatch(r"\d{4} \d{4} \d{4} \d{4}", new[1]) and new[1] != texts[1]
    assert re.fullmatch(r"on \d{4}-\d\d-\d\d", new[2]) and new[2] != texts[2] and new[4:] == texts[4:]
    pairs = spark.range(1000).selectExpr("lpad(id, 3, '0') d")
    assert pairs.select(pseudonyms.permute_digits("k", "t", pairs.d)).distinct().count() == 1000
    assert pseudonyms.pseudonymise(empty, "k").count() == 0


def test_mail_addresses_need_no_digit(spark):
    # Invented addresses.
    texts = ["write to anna.meier@example.org", "Anna.Meier@example.org or no one", "at @ noon"]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    new = pseudonyms.pseudonymise(df, "k").collect()
    name = re.fullmatch(r"write to (user\d{19}@example\.invalid)", new[0].text)[1]
    assert [r.text for r in new[1:]] == [f"{name} or no one", texts[2]]
    assert [r.n_replaced for r in new] == [1, 1, 0]


def test_packing_round_trip(docs, texts, empty):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer, places = Tokenizer.from_file(path), {}
    packed = packing.pack(packing.token_pieces(docs, path, size=512), size=512).collect()
    for r in packed:
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
        if r.key is not None:
            ids = np.array(tokenizer.encode(texts[r.key] or "", add_special_tokens=False).ids + [1], dtype="<u4")
            assert r.ids_crc32 == zlib.crc32(ids[r.start:r.start + r.length].tobytes())
    for own in places.values():
        ends = np.cumsum([n for _, n in sorted(own)])
        assert [o for o, _ in sorted(own)] == [0, *ends[:-1]] and ends[-1] <= 512
    # Large pieces may not fit together, so one more sequence than the token count needs can be the best there is.
    assert len(places) <= -(-sum(r.length for r in packed) // 512) + 1
    assert packing.pack(packing.token_pieces(empty, path)).count() == 0


def test_bin_completion_uses_every_piece():
    counts = dict(Counter(random.Random(3).choices(range(1, 400), k=3000)))
    plan = packing.complete_bins(counts, 1000)
    used = Counter()
    for lengths, times in plan:
        assert sum(lengths) <= 1000
        used.update({n: k * times for n, k in Counter(lengths).items()})
    assert used == counts and sum(t for _, t in plan) == -(-sum(n * k for n, k in counts.items()) // 1000)


def test_bin_completion_tries_small_pieces_beside_large_ones():
    plan = packing.complete_bins(Counter([3000, 1396, 1000, 900, 800, 548, 548]), 4096)
    assert sorted(plan) == [((1396, 1000, 900, 800), 1), ((3000, 548, 548), 1)]


def test_unlimited_bin_completion_finds_the_fewest_sequences():
    def fewest(pieces: list[int], rooms: tuple[int, ...] = ()) -> int:
        if not pieces:
            return len(rooms)
        first, *others = pieces
        fits = {r: i for i, r in enumerate(rooms) if r >= first}
        return min([fewest(others, (*rooms, 100 - first))]
                   + [fewest(others, (*rooms[:i], r - first, *rooms[i + 1:])) for r, i in fits.items()])

    rng = random.Random(1)
    for _ in range(200):
        pieces = [rng.randint(5, 60) for _ in range(rng.randint(1, 8))]
        plan = packing.complete_bins(Counter(pieces), 100, branches=10**9, tries=10**9)
        assert sum(times for _, times in plan) == fewest(pieces)


def test_quality_on_held_out_labels(spark, small_dir, docs, empty):
    held = cotraining.score_documents(spark, small_dir).join(spark.read.parquet(f"{small_dir}/labels.parquet"), "doc_id")
    right = held.selectExpr("avg(cast(kept = (quality = 1) as int))").first()[0]
    assert right > 0.9
    none = spark.createDataFrame([], "doc_id long, quality int")
    model = cotraining.fit(docs, none)
    assert cotraining.score(docs, model).where("score > 0.5").count() == docs.count()
    assert cotraining.score(empty, model).count() == 0


def test_toxicity_finds_gapped_insults(spark, docs, empty):
    # Invented sentences; the insults carry inserted characters in the unseen ones.
    rows = [(i, made_up_words(i, 30) + (" you idiot moron" if i % 3 == 0 else " you friend"), int(i % 3 == 0))
            for i in range(240)]
    df = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit(df.drop("toxic"), df.drop("text"))
    new = spark.createDataFrame([(1, "what an id-iot he is"), (2, "what a friend he is"), (3, None)],
                                "doc_id long, text string")
    scores = {r.doc_id: r.score for r in toxicity.score(new, model).collect()}
    assert scores[1] > max(scores[2], scores[3])
    assert toxicity.score(docs, toxicity.fit(docs, df.limit(0))).where("score < 0.5").count() == docs.count()
    assert toxicity.score(empty, model).count() == 0
