"""How far each source's vocabulary lies from the others, by recounting through minimal perfect hashes.

The first pass counts in how many texts each term occurs and keeps the frequent
ones.  They are dealt to shards, and each shard gets a perfect hash that gives
every kept term its own slot.  The second pass reads the texts again and adds
to dense counts, one slot per kept term for each group, so that no term travels
with its counts.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paisaje.llm.columns import read_documents
from paisaje.session import checkpoint_root

MIN_DOCUMENTS = 10
TOP_TERMS = 10
#: Slots of a shard; its terms fill about SHARD_TERMS of them.
WIDTH = 8192
SHARD_TERMS = 7000
#: Slots that share a row of counts.
SLOTS = 64
#: Bytes of hashes and terms that one pass over the texts broadcasts.
BROADCAST_BYTES = 128 << 20
#: Terms that a task gathers before it adds them up or sends them on.
PENDING = 500_000
#: Slots that a task fills before it sends them on.
DENSE = 1 << 24

#: Keeps letters, lower-cases the ASCII ones and blanks everything else; non-ASCII characters are letters.
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
_COUNTS = [f"c{i}" for i in range(SLOTS)]


def terms_of(text: bytes | None) -> list[bytes]:
    """Runs of ASCII letters and non-ASCII characters."""
    return (text or b"").translate(_FOLD).split()


class PerfectHash(NamedTuple):
    """Slots for the terms of several shards.

    A term has a place at each level of its shard: ``sizes[shard, level]`` bits
    from ``first[shard, level]`` on.  The first set bit it meets is its own,
    and the number of set bits before that one is its slot.  ``terms`` holds
    the terms in slot order, to tell foreign terms apart.
    """

    sizes: np.ndarray
    first: np.ndarray
    words: np.ndarray
    before: np.ndarray
    terms: pa.Array

    def slots(self, shard: np.ndarray, terms: pa.Array) -> np.ndarray:
        """shard * WIDTH + slot of each term, or -1 where its shard does not hold it."""
        one, two = _hashes(terms.to_pylist())
        at = np.full(len(terms), -1, dtype=np.int64)
        left = np.arange(len(terms))
        for level in range(self.sizes.shape[1]):
            left = left[self.sizes[shard[left], level] > 0]
            bit = self.first[shard[left], level] + _place(one[left], two[left], level, self.sizes[shard[left], level])
            word, bit = bit >> 6, (bit & 63).astype(np.uint64)
            own = (self.words[word] >> bit & np.uint64(1)) == 1
            below = np.bitwise_count(self.words[word] & ((np.uint64(1) << bit) - np.uint64(1)))
            at[left[own]] = (self.before[word] + below)[own]
            left = left[~own]
        held = np.flatnonzero(at >= 0)
        same = pc.equal(self.terms.take(pa.array(at[held])), terms.take(pa.array(held)))
        held = held[same.to_numpy(zero_copy_only=False)]
        slots = np.full(len(terms), -1, dtype=np.int64)
        slots[held] = shard[held] * WIDTH + at[held] - self.before[self.first[shard[held], 0] >> 6]
        return slots


def _hashes(terms: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    both = np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, terms)), dtype="<u8").reshape(-1, 2)
    return both[:, 0], both[:, 1]


def _place(one: np.ndarray, two: np.ndarray, level: int, size: np.ndarray | int) -> np.ndarray:
    """A place below ``size``, drawn anew at each level."""
    x = one + np.uint64(level) * two
    x = (x ^ x >> np.uint64(31)) * np.uint64(0xBF58476D1CE4E5B9)
    return ((x ^ x >> np.uint64(29)) % np.asarray(size).astype(np.uint64)).astype(np.int64)


def build_hash(terms: list[bytes]) -> tuple[list[int], bytes, list[bytes]]:
    """(bits per level, the bits, the terms by slot) for up to WIDTH distinct terms.

    Each level has about two bits per term left. Terms alone at their place
    stay there; the others go on to the next level.
    """
    if len(terms) > WIDTH:
        raise ValueError(f"{len(terms)} terms do not fit a shard of {WIDTH}")
    one, two = _hashes(terms)
    left, sizes, bits, order = np.arange(len(terms)), [], b"", []
    while len(left):
        size = -(-2 * len(left) // 64) * 64
        at = _place(one[left], two[left], len(sizes), size)
        alone = np.bincount(at, minlength=size) == 1
        settled = left[alone[at]]
        order += settled[np.argsort(at[alone[at]])].tolist()
        bits += np.packbits(alone, bitorder="little").tobytes()
        sizes.append(size)
        left = left[~alone[at]]
        if len(sizes) > 200:
            raise ValueError("two terms share all their hashes")
    return sizes, bits, [terms[i] for i in order]


def join_hashes(shards: list[tuple[list[int], bytes, list[bytes]]]) -> PerfectHash:
    sizes = np.zeros((len(shards), max(len(s[0]) for s in shards)), dtype=np.int64)
    for i, (levels, _, _) in enumerate(shards):
        sizes[i, :len(levels)] = levels
    words = np.frombuffer(b"".join(s[1] for s in shards), dtype="<u8")
    before = np.concatenate(([0], np.cumsum(np.bitwise_count(words), dtype=np.int64)))
    first = (np.cumsum(sizes) - sizes.ravel()).reshape(sizes.shape)
    return PerfectHash(sizes, first, words, before, pa.array([t for s in shards for t in s[2]], pa.large_binary()))


def _count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(lang, term, number of texts); a task may name a term several times."""
    seen: dict[str, Counter] = {}

    def counted() -> Iterator[pa.RecordBatch]:
        for lang, terms in seen.items():
            yield pa.RecordBatch.from_arrays([
                pa.array([lang] * len(terms), pa.string()), pa.array(list(terms), pa.binary()),
                pa.array(list(terms.values()), pa.int64())], ["lang", "term", "documents"])
        seen.clear()

    for batch in batches:
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"]):
            seen.setdefault(lang, Counter()).update(set(terms_of(text.as_py())))
            if len(seen[lang]) > PENDING:
                yield from counted()
    yield from counted()


def frequent_terms(texts: DataFrame, min_documents: int) -> DataFrame:
    """(lang, term) for the terms in at least ``min_documents`` texts of the lang."""
    found = texts.select("lang", "text").mapInArrow(_count_documents, "lang string, term binary, documents long")
    return found.groupBy("lang", "term").agg(F.sum("documents").alias("documents")).where(
        F.col("documents") >= min_documents).select("lang", "term")


def _hash_shard(shard: pa.Table) -> pa.Table:
    sizes, bits, terms = build_hash(shard["term"].to_pylist())
    return pa.table({
        "shard": shard["shard"][:1], "lang": shard["lang"][:1], "sizes": pa.array([sizes], pa.list_(pa.int32())),
        "bits": pa.array([bits], pa.binary()), "terms": pa.array([terms], pa.list_(pa.binary()))})


def _blocks(hashes: DataFrame, most: int) -> list[tuple[int, int]]:
    """Ranges of shards whose hashes and terms take at most ``most`` bytes, or a single shard."""
    size = 3 * F.octet_length("bits") + F.aggregate("terms", F.lit(0), lambda n, t: n + F.octet_length(t) + 8)
    blocks, room = [], 0
    for shard, taken in hashes.select("shard", size).orderBy("shard").collect():
        if not blocks or taken > room:
            blocks.append((shard, shard + 1))
            room = most
        blocks[-1] = (blocks[-1][0], shard + 1)
        room -= taken
    return blocks


def _recount(texts: DataFrame, hashes: DataFrame, langs: dict[str, tuple[int, int]], low: int, high: int) -> DataFrame:
    """(row, source, c0, ...): how often the terms of shards ``low`` to ``high`` occur, SLOTS slots to a row."""
    held = {r.shard: (r.sizes, r.bits, r.terms) for r in hashes.where(F.col("shard").between(low, high - 1)).collect()}
    known = texts.sparkSession.sparkContext.broadcast(join_hashes([held.get(i, ([], b"", [])) for i in range(low, high)]))
    langs = {lang: (first, n) for lang, (first, n) in langs.items() if first < high and first + n > low}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[tuple[str, str], Counter] = {}
        dense: dict[tuple[str, str], np.ndarray] = {}

        def add_up() -> None:
            for group, terms in seen.items():
                first, n = langs[group[0]]
                start, end = max(first, low), min(first + n, high)
                shard = first + np.fromiter(map(crc32, terms), np.int64, len(terms)) % n
                here = np.flatnonzero((shard >= start) & (shard < end))
                names = pa.array(list(terms), pa.large_binary()).take(pa.array(here))
                slot = known.value.slots(shard[here] - low, names) - (start - low) * WIDTH
                kept = slot >= 0
                if group not in dense:
                    dense[group] = np.zeros((end - start) * WIDTH, dtype=np.int64)
                dense[group][slot[kept]] += np.fromiter(terms.values(), np.int64, len(terms))[here][kept]
            seen.clear()

        def counted() -> Iterator[pa.RecordBatch]:
            for (lang, source), counts in dense.items():
                counts = counts.reshape(-1, SLOTS)
                row = np.flatnonzero(counts.any(axis=1))
                columns = np.ascontiguousarray(counts[row].T)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row + max(langs[lang][0], low) * (WIDTH // SLOTS)), pa.array([source] * len(row), pa.string()),
                     *map(pa.array, columns)], ["row", "source", *_COUNTS])
            dense.clear()

        for batch in batches:
            for lang, source, text in zip(batch["lang"].to_pylist(), batch["source"].to_pylist(), batch["text"]):
                if lang in langs:
                    seen.setdefault((lang, source), Counter()).update(terms_of(text.as_py()))
            if sum(map(len, seen.values())) > PENDING:
                add_up()
                if sum(map(len, dense.values())) > DENSE:
                    yield from counted()
        add_up()
        yield from counted()

    found = texts.mapInArrow(count, "row long, source string, " + ", ".join(f"{c} long" for c in _COUNTS))
    return found.groupBy("row", "source").agg(*[F.sum(c).alias(c) for c in _COUNTS])


def share(count: np.ndarray, total: np.ndarray | int) -> np.ndarray:
    """floor(10^9 * count / total), exact for totals up to 9 * 10^15: long division by three digits at a time."""
    result, rest = 0, count
    for _ in range(3):
        result, rest = 1000 * result + 1000 * rest // total, 1000 * rest % total
    return result


def distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """One term's part of the triangular discrimination of two distributions, rounded down."""
    return (p - q) ** 2 // (p + q)


def _compare(counts: pa.Table, shard: pa.Table) -> pa.Table:
    """The distances of each two sources over a shard's terms, and the terms that each source uses most."""
    if not len(shard):
        return pa.Table.from_pylist([], _COMPARED)
    lang, terms, groups, kept = (shard[c][0].as_py() for c in ("lang", "terms", "groups", "kept"))
    names, totals = [g["source"] for g in groups], np.array([g["total"] for g in groups])
    number = {name: i for i, name in enumerate(names)}
    amount = np.zeros((len(names), WIDTH // SLOTS, SLOTS), dtype=np.int64)
    at = [number[s] for s in counts["source"].to_pylist()], counts["row"].to_numpy() % (WIDTH // SLOTS)
    amount[at] = np.column_stack([counts[c].to_numpy() for c in _COUNTS])
    amount = amount.reshape(len(names), WIDTH)[:, :len(terms)]
    p = 1 + share(amount + 2, totals[:, None] + 2 * kept)
    q = 1 + share(amount.sum(axis=0) + 2, totals.sum() + 2 * kept)
    rows = []
    for i, name in enumerate(names):
        apart = distance(p[i], p).sum(axis=1)
        rows += [(lang, name, "pair", other, int(apart[j])) for j, other in enumerate(names) if j != i]
        value = distance(p[i], q)
        own = np.flatnonzero((amount[i] > 0) & (p[i] > q))
        if len(own) > TOP_TERMS:
            own = own[value[own] >= np.partition(value[own], -TOP_TERMS)[-TOP_TERMS]]
        best = sorted((-int(value[k]), terms[k]) for k in own)[:TOP_TERMS]
        rows += [(lang, name, "term", term.decode("utf-8", "replace"), -v) for v, term in best]
    return pa.Table.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _COMPARED)], schema=_COMPARED) \
        if rows else pa.Table.from_pylist([], _COMPARED)


_COMPARED = pa.schema([("lang", pa.string()), ("source", pa.string()), ("part", pa.string()), ("item", pa.string()),
                       ("value", pa.int64())])


def compare_sources(documents: DataFrame, min_documents: int = MIN_DOCUMENTS, broadcast_bytes: int = BROADCAST_BYTES,
                    text: str = "text", lang: str = "lang", source: str = "source") -> DataFrame:
    """(lang, source, part, item, value, rank): a source's distance to the others of its lang, and its own terms.

    A lang's vocabulary are the terms in at least ``min_documents`` of its
    texts.  ``part`` 'pair' ranks all other sources by their distance, 'term'
    the TOP_TERMS terms that the source uses more than its lang does; ties go by
    name.  Null texts, langs and sources count as empty strings; repeated rows
    count each time; sources without terms and langs without vocabulary still
    get their pairs.  An empty table gives no rows.  One pass over the texts
    recounts as many terms as ``broadcast_bytes`` hold.
    """
    checkpoint_root(documents.sparkSession)
    texts = documents.select(*[F.coalesce(F.col(c), F.lit("")).alias(name)
                               for c, name in ((lang, "lang"), (source, "source"))], F.col(text).cast("binary").alias("text"))
    groups = texts.select("lang", "source").distinct().checkpoint()
    terms = frequent_terms(texts, min_documents).checkpoint()
    first, langs = 0, {}
    for name, kept in terms.groupBy("lang").count().orderBy("lang").collect():
        langs[name] = (first, -(-kept // SHARD_TERMS), kept)
        first += langs[name][1]
    vocabulary = documents.sparkSession.createDataFrame(
        [(k, *v) for k, v in langs.items()], "lang string, first int, shards int, kept long")
    hashes = terms.join(F.broadcast(vocabulary), "lang").select(
        "lang", "term", (F.col("first") + F.pmod(F.crc32("term"), F.col("shards"))).cast("int").alias("shard")).groupBy(
        "shard").applyInArrow(_hash_shard, "shard int, lang string, sizes array<int>, bits binary, terms array<binary>"
                              ).checkpoint()
    pairs = groups.join(groups.withColumnRenamed("source", "item"), "lang").where(F.col("source") != F.col("item")).select(
        "lang", "source", F.lit("pair").alias("part"), "item", F.lit(0).cast("long").alias("value"))
    found = pairs
    if langs:
        places = {k: v[:2] for k, v in langs.items()}
        counts = None
        for low, high in _blocks(hashes, broadcast_bytes):
            block = _recount(texts, hashes, places, low, high)
            counts = counts.unionAll(block) if counts else block
        counts = counts.withColumn("shard", F.expr(f"int(row div {WIDTH // SLOTS})")).checkpoint()
        totals = counts.groupBy("shard", "source").agg(F.sum(sum(map(F.col, _COUNTS))).alias("n")).join(
            hashes.select("shard", "lang"), "shard").groupBy("lang", "source").agg(F.sum("n").alias("n"))
        sources = groups.join(totals, ["lang", "source"], "left").groupBy("lang").agg(F.sort_array(F.collect_list(
            F.struct("source", F.coalesce("n", F.lit(0).cast("long")).alias("total")))).alias("groups"))
        shards = hashes.select("shard", "lang", "terms").join(vocabulary.select("lang", "kept"), "lang").join(sources, "lang")
        found = pairs.unionAll(counts.groupBy("shard").cogroup(shards.groupBy("shard")).applyInArrow(
            _compare, "lang string, source string, part string, item string, value long"))
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    return found.groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value")).withColumn(
        "rank", F.row_number().over(order)).where((F.col("part") == "pair") | (F.col("rank") <= TOP_TERMS))


def audit_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every source of ``documents`` against the others of its language."""
    return compare_sources(read_documents(spark, source_dir))
