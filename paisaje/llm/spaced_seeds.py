"""Benchmark decontamination with spaced seeds.

A seed is a mask over token positions: its hash covers only the positions it
selects, so a copied passage is still found when other positions were
substituted.  The hashes of both tables are joined, and every hit is verified
by comparing the aligned tokens around it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from paisaje.llm.columns import read_documents, row_identity
from paisaje.llm.packing import batch_type
from paisaje.session import checkpoint_root

#: A passage is contaminated from this many aligned tokens, of which this share are equal.
MIN_TOKENS = 12
MIN_EQUAL = 0.8
#: Selected positions.  Every passage that counts as contaminated holds one of these at equal tokens: one of 24 tokens or
#: more has a half that counts too, and the tests try all substitutions in shorter ones.
SEEDS = ((0, 1, 2, 3, 5, 6), (0, 1, 2, 4, 5, 6), (0, 1, 2, 6, 8, 9), (0, 1, 7, 9, 10, 11))
#: Shorter items are everyday phrases: they are reported, but no reason to remove a document.
LEAST_REMOVED = 5
#: The filter of benchmark hashes takes 2 ** bits bits, at most 64 MB; a fuller one lets more hashes through to the join.
LEAST_BITS, MOST_BITS = 16, 29
#: Each hash sets the filter's bits that its own bits from these places on name.
PROBES = range(0, 36, 7)
_FACTORS = [np.uint64(pow(0x9E3779B97F4A7C15, k, 1 << 64) | 1) for k in range(1, MIN_TOKENS + 1)]
_BLANKED = bytes(c if chr(c).isalnum() or c >= 128 else 32 for c in range(256))
_CACHED = 500_000


def tokens(text: str | None) -> list[bytes]:
    """Words without case (ASCII) and punctuation."""
    return (text or "").encode("utf-8", "surrogatepass").lower().translate(_BLANKED).split()


class _Codes(dict):
    """64-bit codes of words, computed once per word."""

    def __missing__(self, word: bytes) -> int:
        code = self[word] = xxh3_64_intdigest(word)
        return code

    def of(self, text: str | None) -> np.ndarray:
        if len(self) > _CACHED:
            self.clear()
        return np.fromiter(map(self.__getitem__, tokens(text)), dtype=np.uint64)


def seeds_for(n_tokens: int) -> tuple[tuple[int, ...], ...]:
    """The seeds of a benchmark item: a short one is found as a whole only."""
    return SEEDS if n_tokens >= MIN_TOKENS else (tuple(range(n_tokens)),) if n_tokens else ()


def seed_hashes(codes: np.ndarray, seeds: tuple[tuple[int, ...], ...]) -> Iterator[np.ndarray]:
    """For each seed its hash at every position where it fits."""
    for seed in seeds:
        n = max(len(codes) - seed[-1], 0)
        total = np.full(n, len(seed), dtype=np.uint64)
        for factor, k in zip(_FACTORS, seed):
            part = codes[k:k + n]
            total += (part ^ (part >> np.uint64(29))) * factor
        yield total


def _rows(schema: pa.Schema, rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


def _whole_items(schema: pa.Schema) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """(row, item, text) to (row, item, codes, hashes, places)."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _Codes()
        for batch in batches:
            rows = []
            for row, name, text in zip(*batch.columns):
                codes = words.of(text.as_py())
                hashes = list(seed_hashes(codes, seeds_for(len(codes))))
                if hashes:
                    rows.append((row.as_py(), name.as_py(), codes.view(np.int64), np.concatenate(hashes).view(np.int64),
                                 np.concatenate([np.arange(len(h)) for h in hashes])))
            if rows:
                yield _rows(schema, rows)
    return encode


def _regions(schema: pa.Schema, seeds: tuple[tuple[int, ...], ...], widest: int, bits: int,
             known) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """(row, key, text) to (row, key, start, codes, hashes, places) of the parts around hashes that pass the filter.

    A part reaches ``widest`` tokens beyond its hits, so an item aligned with any of them lies inside.
    """
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, bitmap = _Codes(), np.frombuffer(known.value, dtype=np.uint8)
        for batch in batches:
            for row, name, text in zip(*batch.columns):
                codes, hashes, places = words.of(text.as_py()), [], []
                for found in seed_hashes(codes, seeds):
                    at = np.arange(len(found))
                    for place in PROBES:
                        slot = found[at] >> np.uint64(place) & np.uint64((1 << bits) - 1)
                        at = at[(bitmap[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8) & 1).astype(bool)]
                    hashes.append(found[at])
                    places.append(at)
                at = np.concatenate(places)
                if not len(at):
                    continue
                order = np.argsort(at, kind="stable")
                at, found = at[order], np.concatenate(hashes)[order].view(np.int64)
                edges = [0, *(np.flatnonzero(np.diff(at) > 2 * widest) + 1).tolist(), len(at)]
                for a, b in zip(edges, edges[1:]):
                    start = max(int(at[a]) - widest, 0)
                    yield _rows(schema, [(row.as_py(), name.as_py(), start, codes[start:at[b - 1] + widest].view(np.int64),
                                          found[a:b], at[a:b])])
    return search


def _longest_similar(equal: np.ndarray) -> tuple[int, int, int] | None:
    """(start, length, equal tokens) of the longest run of MIN_TOKENS or more with a share MIN_EQUAL equal."""
    total = np.concatenate(([0], np.cumsum(equal)))
    score = total - MIN_EQUAL * np.arange(len(total))
    best = None
    lowest = np.minimum.accumulate(score)
    for end in range(len(score) - 1, MIN_TOKENS - 1, -1):
        start = int(np.searchsorted(-lowest, -(score[end] + 1e-9)))
        if end - start >= MIN_TOKENS and (best is None or end - start > best[1]):
            best = (start, end - start, int(total[end] - total[start]))
    return best


def _passage(document: pd.Series, item: pd.Series, whole: pd.Series) -> pd.DataFrame:
    """The longest similar passage of aligned tokens; ``whole`` items count only when all tokens are equal."""
    found = []
    for left, right, short in zip(document, item, whole):
        equal = left == right
        found.append(_longest_similar(equal) if not short else (0, len(equal), len(equal)) if equal.all() else None)
    return pd.DataFrame([f or (None, None, None) for f in found], columns=["start_token", "n_tokens", "n_equal"],
                        dtype="Int64")


def _filter(seeds: DataFrame, bits: int) -> bytes:
    """A Bloom filter of all hashes with 2 ** ``bits`` bits, put together by Spark in pieces of 4 KB."""
    slots = seeds.select(F.explode(F.array(*[
        F.shiftrightunsigned("hash", place).bitwiseAND((1 << bits) - 1) for place in PROBES])).alias("slot"))
    slot = F.col("slot") + 1
    pieces = slots.groupBy(F.bitmap_bucket_number(slot).alias("piece")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bitmap"))
    bitmap = bytearray(1 << (bits - 3))
    for piece, part in pieces.toLocalIterator():
        bitmap[4096 * (piece - 1):4096 * piece] = part
    return bytes(bitmap)


def find_contamination(documents: DataFrame, benchmark: DataFrame, key: str = "doc_id", item: str = "item_id",
                       text: str = "text") -> DataFrame:
    """(key, item, start_token, n_tokens, n_equal): benchmark passages in documents, substitutions tolerated.

    Per document and item the longest passage is reported, of equally long
    ones the first.  Items shorter than MIN_TOKENS are found as whole, unchanged
    sequences.  Clean documents, null and empty texts give no rows.  Repeated
    documents are reported once each, repeated benchmark items once.

    Documents are read once.  Only the parts around hashes that pass a filter
    of the benchmark's hashes, whose size is bounded, are kept and joined; Spark
    splits the join where one hash is very frequent.
    """
    spark = documents.sparkSession
    checkpoint_root(spark)
    key_type, item_type = documents.schema[key].dataType.simpleString(), benchmark.schema[item].dataType.simpleString()
    lists = [("codes", pa.list_(pa.int64())), ("hashes", pa.list_(pa.int64())), ("places", pa.list_(pa.int64()))]
    ddl = "codes array<long>, hashes array<long>, places array<long>"

    items = benchmark.select(item, text).distinct().select(F.monotonically_increasing_id(), item, text).mapInArrow(
        _whole_items(pa.schema([("item_row", pa.int64()), ("item", batch_type(benchmark, item)), *lists])),
        f"item_row long, item {item_type}, {ddl}").checkpoint()
    size = F.size("codes")
    widest, n_hashes, short = items.agg(F.max(size), F.sum(F.size("hashes")), F.collect_set(
        F.when(size < MIN_TOKENS, size))).first()
    seeds = tuple(s for n in [*sorted(short), MIN_TOKENS] for s in seeds_for(n))
    bits = min(max((32 * (n_hashes or 0)).bit_length(), LEAST_BITS), MOST_BITS)

    def hits(table: DataFrame, *columns: str) -> DataFrame:
        return table.select(*columns, F.explode(F.arrays_zip("hashes", "places")).alias("hit")).select(
            *columns, F.col("hit.hashes").alias("hash"), F.col("hit.places").alias("place"))

    asked = hits(items, "item_row").withColumnRenamed("place", "item_place")
    regions = documents.select(F.monotonically_increasing_id(), key, text).mapInArrow(
        _regions(pa.schema([("row", pa.int64()), ("key", batch_type(documents, key)), ("start", pa.int64()), *lists]),
                 seeds, widest or 0, bits, spark.sparkContext.broadcast(_filter(asked, bits))),
        f"row long, key {key_type}, start long, {ddl}").checkpoint()
    pairs = hits(regions, "row", "start").join(asked, "hash").select(
        "row", "start", "item_row", (F.col("place") - F.col("item_place")).alias("shift")).distinct()

    known = items.select("item_row", "item", F.col("codes").alias("item_codes"))
    first = F.greatest(F.col("shift"), F.lit(0))
    length = F.least(F.col("shift") + F.size("item_codes"), F.col("start") + F.size("codes")) - first
    aligned = pairs.join(regions.select("row", "start", "key", "codes"), ["row", "start"]).join(known, "item_row").select(
        "row", "key", "item_row", "item", first.alias("first"),
        F.slice("codes", (first - F.col("start") + 1).cast("int"), length.cast("int")).alias("left"),
        F.slice("item_codes", (first - F.col("shift") + 1).cast("int"), length.cast("int")).alias("right"),
        (F.size("item_codes") < MIN_TOKENS).alias("whole"))
    longest = F.pandas_udf(_passage, "start_token long, n_tokens long, n_equal long")
    passages = aligned.withColumn("passage", longest("left", "right", "whole")).where("passage.n_tokens is not null")
    start = F.col("first") + F.col("passage.start_token")
    best = passages.groupBy("row", "item_row").agg(
        F.first("key").alias(key), F.first("item").alias(item),
        F.max(F.struct(F.col("passage.n_tokens"), (-start).alias("before"), F.col("passage.n_equal"))).alias("best"))
    return best.select(key, item, (-F.col("best.before")).alias("start_token"), "best.n_tokens", "best.n_equal")


def remove_contaminated(documents: DataFrame, benchmark: DataFrame, key: str = "doc_id",
                        text: str = "text") -> DataFrame:
    """The documents without a benchmark passage of LEAST_REMOVED tokens or more; others with the same or a null key stay."""
    rows = documents.withColumn("__row", row_identity(key, text))
    found = find_contamination(rows, benchmark, "__row", text=text).where(F.col("n_tokens") >= LEAST_REMOVED)
    return rows.join(found.select("__row").distinct(), "__row", "left_anti").drop("__row")


def find_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Benchmark passages found in the documents."""
    return find_contamination(read_documents(spark, source_dir), spark.read.parquet(f"{source_dir}/benchmark.parquet"))
