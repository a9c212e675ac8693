"""Language-model scores by context-tree weighting.

A byte is eight binary decisions.  Each decision is predicted from the bytes
before it at every depth from 0 to DEPTH: a node holds the Krichevsky-
Trofimov estimate of its own counts, and the tree weights all depths by how
well they coded the training text.

Texts are read once, in blocks.  A block sends the distinct byte strings it
needs, with their training counts, to the partition that owns their nearest
context bytes, and gets each string's log probability back; no task holds the
whole model, and no text is sent to the tree.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paisaje.llm.columns import read_documents
from paisaje.session import checkpoint_root, shuffle_files_removed

#: Context bytes, and bytes of text per block.
DEPTH = 6
BLOCK_BYTES = 9_000_000
#: Contexts are spread over this many owners by their two nearest bytes.
OWNERS = 64
END = b"\n"
_SHARED = 1  # context bytes of the levels that all owners share


def token_bytes(text: str | None) -> bytes:
    """Words without ASCII case, one blank after each, and an end mark."""
    return b"".join(w + b" " for w in (text or "").encode("utf-8", "replace").lower().split()) + END


def strings_at(data: np.ndarray) -> np.ndarray:
    """For each byte: its context, the nearest byte first, and the byte itself, as one number."""
    padded = np.concatenate([np.full(DEPTH, END[0], dtype=np.uint64), data.astype(np.uint64)])
    n, code = len(data), np.zeros(len(data), dtype=np.uint64)
    for back in range(1, DEPTH + 1):
        code = (code << np.uint64(8)) | padded[DEPTH - back:DEPTH - back + n]
    return (code << np.uint64(8)) | padded[DEPTH:]


def _owner(codes: np.ndarray) -> np.ndarray:
    nearest = codes >> np.uint64(8 * (DEPTH - 1))
    return ((nearest * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(40)) % np.uint64(OWNERS)


_LOG_GAMMA = np.array([math.lgamma(k + 0.5) for k in range(256)]), np.array([math.lgamma(k + 1.0) for k in range(256)])


def _log_gamma(n: np.ndarray, shift: float) -> np.ndarray:
    """log gamma(n + shift) for shift 0.5 or 1: a table for small n, Stirling's series beyond."""
    x = np.maximum(n, 200) + shift
    series = (x - 0.5) * np.log(x) - x + 0.9189385332046727 + 1 / (12 * x) - 1 / (360 * x ** 3)
    return np.where(n < 256, _LOG_GAMMA[int(shift == 1.0)][np.minimum(n, 255).astype(np.int64)], series)


def log_estimate(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log of the Krichevsky-Trofimov probability of a sequence with these counts."""
    return _log_gamma(zeros, 0.5) + _log_gamma(ones, 0.5) - _log_gamma(zeros + ones, 1.0) - math.log(math.pi)


class Level:
    """The nodes of one depth: sorted strings (context of that depth and byte) and their counts."""

    def __init__(self, codes: np.ndarray, counts: np.ndarray):
        self.codes, self.counts = codes, counts
        self.node, self.zeros, self.ones = [], [], []
        for bit in range(8):
            prefix = codes >> np.uint64(8 - bit)
            new = np.concatenate(([True], prefix[1:] != prefix[:-1]))
            node = np.cumsum(new) - 1
            one = (codes >> np.uint64(7 - bit)) & np.uint64(1) > 0
            self.node.append(node)
            self.zeros.append(np.bincount(node, weights=counts * ~one))
            self.ones.append(np.bincount(node, weights=counts * one))

    def shorter(self, depth: int) -> tuple[Level, np.ndarray]:
        """The level above (``depth`` context bytes) and, for each string here, its place there."""
        context = self.codes >> np.uint64(16)
        codes, place = np.unique((context << np.uint64(8)) | (self.codes & np.uint64(255)), return_inverse=True)
        return Level(codes, np.bincount(place, weights=self.counts)), place

    def weigh(self, below: list[np.ndarray] | None) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Per bit: log weighted probability of each node, and the odds of its own estimate against its children's."""
        weighted, odds = [], []
        for bit in range(8):
            own = log_estimate(self.zeros[bit], self.ones[bit])
            if below is None:
                weighted.append(own)
                odds.append(np.full(len(own), np.inf))
            else:
                weighted.append(np.logaddexp(own, below[bit]) - math.log(2))
                odds.append(np.exp(np.clip(own - below[bit], -600, 600)))
        return weighted, odds

    def children_sum(self, place: np.ndarray, upper: Level, weighted: list[np.ndarray]) -> list[np.ndarray]:
        """Sum of the nodes' log weighted probabilities per node of the level above."""
        total = []
        for bit in range(8):
            first = np.searchsorted(self.node[bit], np.arange(len(weighted[bit])))
            total.append(np.bincount(upper.node[bit][place[first]], weights=weighted[bit],
                                     minlength=len(upper.zeros[bit])))
        return total


def _deep_levels(codes: np.ndarray, counts: np.ndarray, down_to: int):
    """Levels from DEPTH to ``down_to`` with places and odds, and the sums for the level above."""
    levels, depth, below = [], DEPTH, None
    level = Level(codes, counts)
    while True:
        weighted, odds = level.weigh(below)
        if depth == 0:
            levels.append((level, None, odds))
            return levels, None, None
        upper, place = level.shorter(depth - 1)
        levels.append((level, place, odds))
        below = level.children_sum(place, upper, weighted)
        if depth == down_to:
            return levels, upper, below
        level, depth = upper, depth - 1


def _mix(levels: list, bits_below: list[np.ndarray] | None, place: np.ndarray | None) -> list[np.ndarray]:
    """Probability of each string's bits, mixed from the deepest level up to the last of ``levels``."""
    for level, up, odds in levels:
        mixed = []
        for bit in range(8):
            node = level.node[bit] if place is None else level.node[bit][place]
            codes = level.codes if place is None else level.codes[place]
            one = (codes >> np.uint64(7 - bit)) & np.uint64(1) > 0
            zeros, ones = level.zeros[bit][node], level.ones[bit][node]
            own = (np.where(one, ones, zeros) + 0.5) / (zeros + ones + 1)
            share = 1 / (1 + 1 / np.maximum(odds[bit][node], 1e-300))
            mixed.append(own if bits_below is None else share * own + (1 - share) * bits_below[bit])
        bits_below = mixed
        if up is not None:
            place = up if place is None else up[place]
    return bits_below


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, list[bool], list[bytes]]]:
    keys, training, texts, size = [], [], [], 0
    for batch in batches:
        for key, learn, text in zip(*(batch.column(i) for i in range(3))):
            keys.append(key.as_py())
            training.append(bool(learn.as_py()))
            texts.append(token_bytes(text.as_py()))
            size += len(texts[-1])
            if size >= BLOCK_BYTES:
                yield keys, training, texts
                keys, training, texts, size = [], [], [], 0
    if texts:
        yield keys, training, texts


def _word_codes(data: bytes) -> np.ndarray:
    """One number per token; the end mark of a text is a token too."""
    words = data.replace(END, b"\n ").split(b" ")[:-1]
    return pd.util.hash_array(np.array(words, dtype=object), categorize=True) >> np.uint64(1)  # a bit is left for _counted


def _counted(codes: np.ndarray, learn: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct codes and how often each occurs where ``learn`` holds."""
    codes = np.sort(codes << np.uint64(1) | learn.astype(np.uint64))
    first = np.flatnonzero(np.concatenate(([True], codes[1:] >> np.uint64(1) != codes[:-1] >> np.uint64(1))))
    return codes[first] >> np.uint64(1), np.add.reduceat((codes & np.uint64(1)).astype(np.int64), first)


def _packed(numbers: np.ndarray) -> bytes:
    """Numbers, compressed byte place by byte place: the high ones hardly change."""
    return zstandard.compress(np.ascontiguousarray(numbers.view(np.uint8).reshape(-1, numbers.itemsize).T).tobytes(), 1)


def _unpacked(data: bytes, kind: type = np.uint64) -> np.ndarray:
    places = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(places.T).view(kind).ravel()


def _pack_sorted(codes: np.ndarray) -> bytes:
    """Sorted numbers by their differences."""
    return _packed(np.diff(codes, prepend=np.uint64(0)))


def _unpack_sorted(data: bytes) -> np.ndarray:
    return np.cumsum(_unpacked(data), dtype=np.uint64)


def _owned(strings: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Owner of each string, and of each word (numbered after the strings' owners)."""
    return _owner(strings).astype(np.int64), (words % np.uint64(OWNERS)).astype(np.int64) + OWNERS


def _distinct(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct codes, and the place of each code among them; hashing beats sorting as most codes repeat."""
    found, distinct = pd.factorize(codes)
    order = np.argsort(distinct)
    place = np.empty(len(order), dtype=np.int64)
    place[order] = np.arange(len(order))
    return distinct[order], place[found]


def _by_owner(owners: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each owner with the places of what it owns, in order."""
    places = np.argsort(owners.astype(np.uint16), kind="stable")
    ends = np.cumsum(np.bincount(owners))
    for owner, (start, end) in enumerate(zip(np.append(0, ends[:-1]), ends)):
        if end > start:
            yield owner, places[start:end]


def _ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row per block with its texts (owner -1), and a row per owner with the codes it is asked for."""
    task = TaskContext.get().partitionId()
    for number, (keys, training, texts) in enumerate(_blocks(batches)):
        block, every = (task << 24) + number, b"".join(texts)
        codes = np.concatenate([strings_at(np.frombuffer(t, np.uint8)) for t in texts])
        found = [_counted(codes, np.repeat(training, [len(t) for t in texts])),
                 _counted(_word_codes(every), np.repeat(training, [t.count(b" ") + 1 for t in texts]))]
        rows = [(block, -1, keys, zstandard.compress(every), b"")]
        for (distinct, counts), owner in zip(found, _owned(found[0][0], found[1][0])):
            for o, mine in _by_owner(owner):
                rows.append((block, o, None, _pack_sorted(distinct[mine]), _packed(counts[mine])))
        yield pd.DataFrame(rows, columns=["block", "owner", "keys", "codes", "counts"])


def _merge(asks: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    codes = np.concatenate([_unpack_sorted(c) for c in asks["codes"]])
    counts = np.concatenate([_unpacked(c, np.int64) for c in asks["counts"]])
    distinct, place = np.unique(codes, return_inverse=True)
    return distinct, np.bincount(place, weights=counts)


def _upper_part(asks: pd.DataFrame) -> pd.DataFrame:
    """What an owner adds to the level all owners share: counts, and sums per node; for words their totals."""
    codes, counts = _merge(asks)
    owner = int(asks["owner"].iloc[0])
    if owner >= OWNERS:
        return pd.DataFrame([(owner, b"", np.array([counts.sum(), (counts > 0).sum()]).tobytes(), b"")],
                            columns=["owner", "codes", "counts", "sums"])
    _, upper, below = _deep_levels(codes, counts, _SHARED + 1)
    return pd.DataFrame([(owner, upper.codes.tobytes(), upper.counts.tobytes(), np.concatenate(below).tobytes())],
                        columns=["owner", "codes", "counts", "sums"])


def _shared_levels(parts: list) -> list:
    """The levels of one and no context byte; at most 65,536 strings."""
    parts = [(np.frombuffer(p.codes, np.uint64), np.frombuffer(p.counts), np.frombuffer(p.sums)) for p in parts]
    codes, place = np.unique(np.concatenate([p[0] for p in parts]), return_inverse=True)
    level = Level(codes, np.bincount(place, weights=np.concatenate([p[1] for p in parts])))
    below = [np.zeros(len(z)) for z in level.zeros]
    for own, counts, sums in parts:
        part, at = Level(own, counts), 0
        for bit in range(8):
            size = len(part.zeros[bit])
            first = np.searchsorted(part.node[bit], np.arange(size))
            np.add.at(below[bit], level.node[bit][np.searchsorted(codes, own[first])], sums[at:at + size])
            at += size
    _, odds = level.weigh(below)
    weighted, _ = level.weigh(below)
    top, up = level.shorter(0)
    _, top_odds = top.weigh(level.children_sum(up, top, weighted))
    return [(level, up, odds), (top, None, top_odds)]


def score(documents: DataFrame, learn: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, n_tokens, n_known, train_tokens, base_score, score, bits_per_byte) per document.

    The boolean column ``learn`` marks the documents to learn from.  ``score``
    is the tree's log10 probability of the document's tokens and their end,
    ``base_score`` that of smoothed token frequencies.  Null and empty texts
    are one end mark.  Repeated rows are scored, and learned from, once each.
    """
    spark = documents.sparkSession
    checkpoint_root(spark)
    kind = documents.schema[key].dataType.simpleString()

    def ask(batches):
        for frame in _ask(batches):
            yield pa.RecordBatch.from_pandas(frame, schema, preserve_index=False)

    from paisaje.llm.packing import batch_type

    schema = pa.schema([("block", pa.int64()), ("owner", pa.int64()), ("keys", pa.list_(batch_type(documents, key))),
                        ("codes", pa.binary()), ("counts", pa.binary())])
    table = documents.select(key, F.coalesce(learn, F.lit(False)), text).mapInArrow(
        ask, f"block long, owner long, keys array<{kind}>, codes binary, counts binary").checkpoint()
    asks = table.where("owner >= 0").drop("keys")
    with shuffle_files_removed(spark):  # the answers below deal the same rows out again
        parts = asks.groupBy("owner").applyInPandas(
            _upper_part, "owner long, codes binary, counts binary, sums binary").collect()  # bounded by two-byte strings
    totals = np.sum([np.frombuffer(p.counts) for p in parts if p.owner >= OWNERS] or [np.zeros(2)], axis=0)
    strings = [p for p in parts if p.owner < OWNERS]
    shared = spark.sparkContext.broadcast(_shared_levels(strings) if strings else [])

    def answer(group: pd.DataFrame) -> pd.DataFrame:
        codes, counts = _merge(group)
        if group["owner"].iloc[0] < OWNERS:
            levels, upper, _ = _deep_levels(codes, counts, _SHARED + 1)
            place = np.arange(len(codes))
            for _, up, _ in levels:
                place = up[place]
            bits = _mix(levels, None, None)
            bits = _mix(shared.value, bits, np.searchsorted(shared.value[0][0].codes, upper.codes)[place])
            counts = sum(np.log10(b) for b in bits)
        form = np.float32 if group["owner"].iloc[0] < OWNERS else np.float64
        values = [_packed(counts[np.searchsorted(codes, _unpack_sorted(c))].astype(form)) for c in group["codes"]]
        return pd.DataFrame({"block": group["block"], "owner": group["owner"], "found": values})

    answers = asks.groupBy("owner").applyInPandas(answer, "block long, owner long, found binary")
    n, v = float(totals[0]), float(totals[1])

    def total(texts: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        data = zstandard.decompress(texts["codes"].iloc[0])
        raw = np.frombuffer(data, np.uint8)
        ends = np.flatnonzero(raw == END[0]) + 1
        codes = np.concatenate([strings_at(raw[a:b]) for a, b in zip(np.concatenate(([0], ends[:-1])), ends)])
        words = _word_codes(data)
        (distinct_codes, code_at), (distinct_words, word_at) = map(_distinct, (codes, words))
        replies = dict(zip(found["owner"], found["found"]))
        values = []
        for own, owner, form in zip(
                (distinct_codes, distinct_words), _owned(distinct_codes, distinct_words), (np.float32, np.float64)):
            value = np.empty(len(own))
            for o, mine in _by_owner(owner):
                value[mine] = _unpacked(replies[o], form)
            values.append(value)
        logs = values[0][code_at]
        known = values[1][word_at]
        starts = np.concatenate(([0], ends[:-1]))
        blanks = np.cumsum((raw == 32) | (raw == END[0]))
        first = np.concatenate(([0], blanks[ends[:-1] - 1]))
        log = np.add.reduceat(logs, starts)
        return pd.DataFrame({
            key: list(texts["keys"].iloc[0]), "n_tokens": np.diff(np.append(first, len(words))),
            "n_known": np.add.reduceat((known > 0).astype(np.int64), first), "train_tokens": int(n),
            "base_score": np.add.reduceat(np.log10((known + 0.1) / (n + 0.1 * (v + 1))), first), "score": log,
            "bits_per_byte": -log / math.log10(2) / (ends - starts)})

    return table.where("owner < 0").groupBy("block").cogroup(answers.groupBy("block")).applyInPandas(
        total, f"{key} {kind}, n_tokens long, n_known long, train_tokens long, base_score double, score double, "
               "bits_per_byte double")


def score_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score every document, learning from nine tenths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    documents = read_documents(spark, source_dir).select("doc_id", "text", (~held_out).alias("learn"))
    return score(documents, "learn").select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score",
        "bits_per_byte")
