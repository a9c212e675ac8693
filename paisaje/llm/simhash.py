"""Near-duplicate detection on 64-bit SimHash fingerprints (generalised pigeonhole search)."""

from __future__ import annotations

import math
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paisaje.llm.columns import read_documents, row_identity
from paisaje.operators.graph import connected_components
from paisaje.session import checkpoint_root

BITS = 64


def fingerprint(text: str | None, shingle: int) -> int:
    """Majority bits of the XXH64 hashes (seed 42) of the text's word shingles; 0 without words."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()  # bytes: ASCII letters and blanks only
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    span = min(shingle, len(words))
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], 42) for a, b in
                       zip(starts[:len(words) - span + 1].tolist(), ends[span - 1:].tolist())], dtype=">u8")
    ones = np.zeros(BITS, dtype=np.int64)
    for at in range(0, len(hashes), 1 << 16):
        ones += np.unpackbits(hashes[at:at + (1 << 16)].view(np.uint8)).reshape(-1, BITS).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


@F.pandas_udf(T.LongType())
def _fingerprints(texts: pd.Series, shingle: pd.Series) -> pd.Series:
    found = [fingerprint(t, n) for t, n in zip(texts, shingle)]
    return pd.Series(np.array(found, dtype=np.uint64).view(np.int64))


def _bit_correlation(fingerprints: DataFrame) -> tuple[int, np.ndarray, np.ndarray]:
    """Rows, share of ones per bit and the correlation of each two bits, from 64 partial sums per task."""
    def add(batches):
        both = np.zeros((BITS, BITS), dtype=np.int64)
        for batch in batches:
            values = np.asarray(batch.column(0)).astype(">i8").view(np.uint8)
            ones = np.unpackbits(values).reshape(-1, BITS)[:, ::-1].astype(np.float32)
            both += (ones.T @ ones).astype(np.int64)
        yield pa.RecordBatch.from_pydict({"bit": np.arange(BITS), "both": list(both)},
                                         pa.schema([("bit", pa.int64()), ("both", pa.list_(pa.int64()))]))

    sums = [F.sum(F.col("both")[i]).alias(str(i)) for i in range(BITS)]
    rows = fingerprints.select("fingerprint").mapInArrow(add, "bit long, both array<long>").groupBy("bit").agg(*sums)
    both = np.array([r[1:] for r in sorted(rows.collect())], dtype=float).reshape(-1, BITS)
    n = fingerprints.count()
    share = np.diag(both) / max(n, 1) if len(both) else np.zeros(BITS)
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-9))
    joint = both / max(n, 1) if len(both) else np.zeros((BITS, BITS))
    return n, share, np.abs(joint - np.outer(share, share)) / np.outer(spread, spread)


def _group_bits(correlation: np.ndarray, parts: int) -> list[list[int]]:
    """Parts of equal width; each starts at the free bit with the strongest ties and takes its closest bits."""
    free, groups = set(range(BITS)), []
    for k in range(parts):
        width = len(free) // (parts - k)
        group = [max(free, key=lambda b: (sum(correlation[b, j] for j in free), -b))]
        free.remove(group[0])
        while len(group) < width:
            closest = max(free, key=lambda b: (correlation[b, group].sum(), -b))
            group.append(closest)
            free.remove(closest)
        groups.append(group)
    return groups


def _mask(bits: list[int] | tuple[int, ...]) -> int:
    value = sum(1 << b for b in bits)
    return value - (1 << BITS) if value >> (BITS - 1) else value


def allocate(costs: list[list[float]], distance: int) -> tuple[float, list[int]]:
    """Thresholds t >= -1 with sum distance - parts + 1 and least total cost; costs[i][t + 1] is part i's at t.

    Two fingerprints within ``distance`` bits are then within t_i bits in some part i (pigeonhole).
    """
    best = {0: (0.0, [])}
    for part in costs:
        step: dict[int, tuple[float, list[int]]] = {}
        for spent, (cost, chosen) in best.items():
            for t, extra in enumerate(part, start=-1):
                option = (cost + extra, [*chosen, t])
                if spent + t not in step or option < step[spent + t]:
                    step[spent + t] = option
        best = step
    return best[distance - len(costs) + 1]


def plan_probes(fingerprints: DataFrame, distance: int) -> list[tuple[int, int, list[int]]]:
    """(part number, bit mask, flips to probe) for the cheapest partitioning.

    A part's candidates at threshold 0 are counted over all fingerprints; for
    higher thresholds the count is scaled by the odds that further bits differ.
    """
    n, share, correlation = _bit_correlation(fingerprints)
    options = [_group_bits(correlation, parts) for parts in range(2, distance + 2)] or [[list(range(BITS))]]
    every = [(k, i, group) for k, groups in enumerate(options) for i, group in enumerate(groups)]
    keys = F.explode(F.array(*[F.struct(F.lit(j).alias("j"), F.col("fingerprint").bitwiseAND(F.lit(_mask(g))).alias("v"))
                               for j, (_, _, g) in enumerate(every)])).alias("key")
    same = fingerprints.select(keys).groupBy("key").count().groupBy("key.j").agg(
        F.sum(F.col("count").cast("double") * (F.col("count") - 1) / 2).alias("pairs"))
    pairs = {r.j: r.pairs for r in same.collect()}
    differ = 2 * share * (1 - share)
    odds = differ / np.maximum(1 - differ, 1e-9)
    plans = []
    for k, groups in enumerate(options):
        costs = []
        for j, (of, _, group) in enumerate(every):
            if of == k:
                more = np.array([1.0])
                for o in odds[group]:  # elementary symmetric sums: exactly 0, 1, 2, ... further bits differ
                    more = np.convolve(more, [1.0, o])[:distance + 1]
                costs.append([0.0] + [max(pairs.get(j, 0.0), n * n / 2.0 ** (len(group) + 1)) * more[:t + 1].sum()
                                      + n * sum(math.comb(len(group), f) for f in range(t + 1))
                                      for t in range(distance + 1)])
        plans.append((*allocate(costs, distance), groups))
    _, thresholds, groups = min(plans, key=lambda p: p[0])
    return [(i, _mask(g), [_mask(c) for f in range(t + 1) for c in combinations(g, f)])
            for i, (t, g) in enumerate(zip(thresholds, groups)) if t >= 0]


def link_fingerprints(fingerprints: DataFrame, distance: int) -> DataFrame:
    """(a, b) with a < b for distinct fingerprints at most ``distance`` bits apart; a pair may repeat."""
    probes = plan_probes(fingerprints, distance)
    value = F.col("fingerprint")
    index = fingerprints.select(value.alias("b"), F.explode(F.array(*[
        F.struct(F.lit(i).alias("part"), value.bitwiseAND(F.lit(mask)).alias("value"))
        for i, mask, _ in probes])).alias("key")).select("b", "key.*")
    asked = fingerprints.select(value.alias("a"), F.explode(F.array(*[
        F.struct(F.lit(i).alias("part"), value.bitwiseAND(F.lit(mask)).alias("value"),
                 F.array(*[F.lit(f) for f in flips]).alias("flips"))
        for i, mask, flips in probes])).alias("key")).select(
        "a", "key.part", F.col("key.value"), F.explode("key.flips").alias("flip")).select(
        "a", "part", F.col("value").bitwiseXOR(F.col("flip")).alias("value"))
    close = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance
    return asked.join(index, ["part", "value"]).where((F.col("a") < F.col("b")) & close).select("a", "b")


def near_duplicates(documents: DataFrame, shingle: int = 3, distance: int = 2,
                    key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row (key, fingerprint, component) per document, linked by fingerprints up to ``distance`` bits apart.

    ``component`` is the smallest key reachable over links.  Null and empty
    texts have fingerprint 0 and are linked like any other; copies and
    repeated rows share a fingerprint, so only distinct fingerprints are
    searched.  Null keys never name a component unless all its keys are null.
    """
    checkpoint_root(documents.sparkSession)
    prints = documents.select(F.col(key).alias("key"), _fingerprints(F.col(text), F.lit(shingle)).alias(
        "fingerprint")).checkpoint()
    distinct = prints.groupBy("fingerprint").agg(F.min("key").alias("first")).checkpoint()
    linked = connected_components(link_fingerprints(distinct, distance))
    member = distinct.join(linked.withColumnRenamed("vertex", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("root"))
    names = member.groupBy("root").agg(F.min("first").alias("component"))
    named = member.join(names, "root").select("fingerprint", "component")
    return prints.join(named, "fingerprint").select(F.col("key").alias(key), "fingerprint", "component")


def group_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each document's fingerprint and near-duplicate group: three-word shingles, two bits of difference."""
    found = near_duplicates(read_documents(spark, source_dir), shingle=3, distance=2)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                        F.col("component").alias("component_id"))


def keep_one_of_each(documents: DataFrame, shingle: int = 3, distance: int = 2, key: str = "doc_id",
                     text: str = "text") -> DataFrame:
    """The documents without near duplicates: of each group the one with the smallest key stays.

    Rows are told apart by key and text, so different texts stay although
    their key is null or the same.
    """
    rows = documents.withColumn("__row", row_identity(key, text))
    found = near_duplicates(rows, shingle, distance, "__row", text)
    first = found.where(F.col("__row") == F.col("component")).select("__row").distinct()
    return rows.join(first, "__row", "left_semi").dropDuplicates(["__row"]).drop("__row")
