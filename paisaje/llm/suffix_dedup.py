"""Remove long strings that the corpus holds more than once.

Every LENGTH-byte window has an anchor, the byte string of GRAM bytes in it
with the smallest hash, so equal windows have equal anchors.  Only suffixes
that start at an anchor found twice are sorted: tasks sort their own, keep equal
ones once with their places, send them front-coded (shared prefixes once), and a
loser tree merges the runs.
The tree carries the known common prefixes along and compares strings only
beyond them; the common prefixes of neighbours then show the repeated windows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paisaje.llm.columns import read_documents
from paisaje.session import checkpoint_root

LENGTH, GRAM = 200, 64
_REACH = LENGTH - GRAM  # an anchor starts at most so many bytes into its window
_CHUNK = 1 << 23
_PLACE = np.uint64((1 << 24) - 1)
_BASE = 0x9E3779B97F4A7C15
#: Suffixes merged by one task, about.
PER_BUCKET = 50_000


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    return h ^ (h >> np.uint64(29))


def _gram_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the GRAM bytes from each position on, by doubling."""
    h, size = data.astype(np.uint64) + np.uint64(1), 1
    while size < GRAM:
        h = _mixed(h[:-size] * np.uint64(_BASE) + h[size:])
        size *= 2
    return h


def _window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest value of each ``width`` in a row (running minima from both ends of blocks)."""
    n = len(values) - width + 1
    padded = np.concatenate([values, np.full(-len(values) % width, np.iinfo(np.uint64).max, dtype=np.uint64)])
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n], ahead[width - 1:width - 1 + n])


def anchors(data: bytes) -> np.ndarray:
    """Rows (hash, anchor, first window, last window): runs of windows that share an anchor."""
    found = []
    for at in range(0, max(len(data) - LENGTH + 1, 0), _CHUNK):
        part = np.frombuffer(data, np.uint8)[at:at + _CHUNK + LENGTH - 1]
        hashes = _gram_hashes(part)
        ranked = (hashes & ~_PLACE) | np.arange(len(hashes), dtype=np.uint64)  # the first of equals wins
        place = (_window_minima(ranked, _REACH + 1) & _PLACE).astype(np.int64)
        first = np.flatnonzero(np.concatenate(([True], place[1:] != place[:-1])))
        last = np.append(first[1:], len(place)) - 1
        found.append(np.column_stack([hashes[place[first]].view(np.int64), place[first] + at, first + at, last + at]))
    return np.concatenate(found) if found else np.zeros((0, 4), dtype=np.int64)


def common_prefix(a: bytes, b: bytes, known: int) -> int:
    """Length of the common prefix of two strings that agree on ``known`` bytes."""
    end = min(len(a), len(b))
    if a[known:end] == b[known:end]:
        return end
    low, high = known, end
    while high - low > 1:
        middle = (low + high) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle
    return low


def front_code(strings: list[bytes]) -> tuple[list[int], list[bytes]]:
    """For sorted strings: bytes shared with the one before, and the rest."""
    shared = [0] + [common_prefix(a, b, 0) for a, b in zip(strings, strings[1:])]
    return shared[:len(strings)], [s[n:] for s, n in zip(strings, shared)]


def merge_runs(runs: list[tuple[list[int], list[bytes]]]) -> Iterator[tuple[int, int, int, bytes]]:
    """(run, index, bytes shared with the string before, string) in sorted order, by a loser tree.

    ``known[k]`` is what run k's head shares with the last string given out.
    The head that shares more is smaller; only equals are compared, from there on.
    """
    size = 1 << max(len(runs) - 1, 0).bit_length()
    heads: list[bytes | None] = [r[1][0] if r[1] else None for r in runs] + [None] * (size - len(runs))
    known, index = [0] * size, [0] * size

    def play(a: int, b: int) -> tuple[int, int]:
        x, y = heads[a], heads[b]
        if y is None or x is None:
            return (a, b) if y is None else (b, a)
        if known[a] != known[b]:
            return (a, b) if known[a] > known[b] else (b, a)
        n = common_prefix(x, y, known[a])
        winner, loser = (a, b) if x[n:n + 1] < y[n:n + 1] or (x[n:n + 1] == y[n:n + 1] and a < b) else (b, a)
        known[loser] = n
        return winner, loser

    losers, winners = [0] * size, list(range(size))
    level = size
    while level > 1:
        level //= 2
        played = [play(winners[2 * i], winners[2 * i + 1]) for i in range(level)]
        losers[level:2 * level] = [loser for _, loser in played]
        winners = [winner for winner, _ in played]
    top = winners[0]
    while heads[top] is not None:
        yield top, index[top], known[top], heads[top]
        shared, rest = runs[top]
        index[top] += 1
        if index[top] < len(rest):
            known[top] = shared[index[top]]
            heads[top] = heads[top][:known[top]] + rest[index[top]]
        else:
            heads[top] = None
        node = (top + size) // 2
        while node:
            top, losers[node] = play(top, losers[node])
            node //= 2


def repeated_windows(shared: np.ndarray, right: np.ndarray, left: list[bytes],
                     copies: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """(bytes before the anchor, suffixes whose window starting there occurs twice) for sorted suffixes.

    ``copies`` says how often the corpus holds each suffix together with the bytes before it.
    """
    before = np.zeros((len(left), _REACH), dtype=np.uint8)
    for i, text in enumerate(left):
        before[i, :len(text)] = np.frombuffer(text, np.uint8)[::-1]
    sizes = np.array([len(t) for t in left])
    hashed = np.zeros(len(left), dtype=np.uint64)
    for back in range(_REACH + 1):
        if back:
            hashed = _mixed(hashed * np.uint64(_BASE) + before[:, back - 1] + np.uint64(1))
        own = np.flatnonzero((sizes >= back) & (right >= LENGTH - back))
        group = np.cumsum(shared < LENGTH - back).astype(np.uint64)[own]
        _, place = np.unique(_mixed(group * np.uint64(_BASE)) ^ hashed[own], return_inverse=True)
        yield back, own[np.bincount(place, weights=copies[own])[place] > 1]


def _packed(row: tuple, schema: pa.Schema) -> bytes:
    """One row, compressed: runs are mostly text and make up a good part of what is shuffled."""
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
        out.write_batch(pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(row, schema)], schema=schema))
    return sink.getvalue().to_pybytes()


@F.pandas_udf(T.BinaryType())
def _compressed(texts: pd.Series) -> pd.Series:
    """Texts as compressed UTF-8; they are shuffled twice."""
    return texts.map(lambda t: zstandard.compress(t.encode("utf-8", "surrogatepass"), 1))


def _find(documents: DataFrame) -> DataFrame:
    """(row, start, end) of the repeated strings; ``documents`` has row (a long), text and packed, the same compressed."""
    def list_anchors(batches):
        for batch in batches:
            for row, text in zip(batch.column(0), batch.column(1)):
                found = np.unique(anchors(text.as_py().encode("utf-8", "surrogatepass"))[:, :2], axis=0)
                if len(found):
                    hashes, times = np.unique(found[:, 0], return_counts=True)
                    yield pa.RecordBatch.from_pydict(
                        {"row": np.full(len(hashes), row.as_py()), "anchor": hashes, "times": times})

    listed = documents.select("row", "text").mapInArrow(list_anchors, "row long, anchor long, times long").checkpoint()
    repeated = listed.groupBy("anchor").agg(F.sum("times").alias("n")).where("n > 1").checkpoint()
    buckets = max(1, -(-(repeated.agg(F.sum("n")).first()[0] or 0) // PER_BUCKET))
    wanted = listed.join(repeated, "anchor").groupBy("row").agg(F.collect_set("anchor").alias("anchors"))

    def sort_suffixes(batches):
        for batch in batches:
            items: dict[int, list] = {}
            for row, text, chosen in zip(*(batch.column(i) for i in range(3))):
                data, row = zstandard.decompress(text.as_py()), row.as_py()
                found = anchors(data)
                for h, a, first, last in found[np.isin(found[:, 0], chosen.values.to_numpy())].tolist():
                    first = max(first, a - _REACH)
                    items.setdefault(h % buckets, []).append((data[a:last + LENGTH], data[first:a], row, a))
            rows = []
            for bucket, own in items.items():
                own.sort()
                same = [(text, before, list(copies)) for (text, before), copies in groupby(own, key=itemgetter(0, 1))]
                shared, rest = front_code([i[0] for i in same])
                rows.append((bucket, _packed((shared, rest, [i[1] for i in same], [len(i[2]) for i in same],
                                              [i[2] for i in own], [i[3] for i in own]), runs)))
            if rows:
                yield pa.RecordBatch.from_pydict(dict(zip(("bucket", "run"), zip(*rows))), pa.schema(
                    [("bucket", pa.int64()), ("run", pa.binary())]))

    runs = pa.schema([("shared", pa.list_(pa.int32())), ("rest", pa.list_(pa.binary())),
                      ("before", pa.list_(pa.binary())), ("copies", pa.list_(pa.int64())), ("row", pa.list_(pa.int64())), ("anchor", pa.list_(pa.int64()))])

    def merge(packed: pd.DataFrame) -> pd.DataFrame:
        group = pa.concat_tables([pa.ipc.open_stream(run).read_all() for run in packed["run"]]).to_pandas()
        offsets = np.concatenate(([0], np.cumsum([len(r) for r in group["rest"]])))
        before = [text for run in group["before"] for text in run]
        every_copies, row, anchor = (np.concatenate(group[c].tolist()) for c in ("copies", "row", "anchor"))
        order, shared, right = [], [], []
        for run, i, known, text in merge_runs([(s.tolist(), list(r)) for s, r in zip(group["shared"], group["rest"])]):
            order.append(offsets[run] + i)
            shared.append(known)
            right.append(len(text))
        copies, first_copy = every_copies[order], (np.cumsum(every_copies) - every_copies)[order]
        windows = repeated_windows(np.array(shared), np.array(right), [before[i] for i in order], copies)
        every = np.concatenate([np.column_stack([own, np.full(len(own), -back)]) for back, own in windows])
        every = every[np.lexsort((every[:, 1], every[:, 0]))]
        if not len(every):
            return pd.DataFrame({"row": [], "start": [], "end": []}, dtype="int64")
        new = np.concatenate(([True], (np.diff(every[:, 0]) != 0) | (np.diff(every[:, 1]) > 1)))
        first = np.flatnonzero(new)
        last = np.append(first[1:], len(every)) - 1
        times = copies[every[first, 0]]  # a span holds for every copy of its suffix
        copy = np.arange(times.sum()) + np.repeat(first_copy[every[first, 0]] - (np.cumsum(times) - times), times)
        return pd.DataFrame({"row": row[copy], "start": anchor[copy] + np.repeat(every[first, 1], times),
                             "end": anchor[copy] + np.repeat(every[last, 1], times) + LENGTH})

    return documents.join(wanted, "row").select("row", "packed", "anchors").mapInArrow(
        sort_suffixes, "bucket long, run binary").groupBy("bucket").applyInPandas(merge, "row long, start long, end long")


def remove_spans(data: bytes, starts: np.ndarray, ends: np.ndarray) -> tuple[bytes, int]:
    """What is left of ``data`` without the spans, and the number of gaps."""
    kept, at, gaps = [], 0, 0
    for start, end in sorted(zip(starts.tolist(), ends.tolist())):
        if start > at or not gaps:
            kept.append(data[at:start])
            gaps += 1
        at = max(at, end)
    return b"".join(kept) + data[at:], gaps


def remove_repeats(documents: DataFrame, text: str = "text") -> DataFrame:
    """The documents with a struct column ``kept``: bytes (binary), n_bytes and n_spans removed.

    A byte goes when a LENGTH-byte string over it also starts elsewhere in the
    table, in the same document or another; all occurrences go.  Repeated rows
    are copies of each other, null texts are empty, short texts stay whole.
    """
    checkpoint_root(documents.sparkSession)
    row = F.xxhash64(*[F.col(c) for c in documents.columns]) if documents.columns else F.lit(0)
    whole = F.coalesce(F.col(text), F.lit(""))
    rows = documents.select(row.alias("__row"), F.struct("*").alias("__own"), whole.alias("__text"),
                            _compressed(whole).alias("__packed"))
    spans = _find(rows.select(*[F.col(f"__{c}").alias(c) for c in ("row", "text", "packed")])).groupBy(
        F.col("row").alias("__row")).agg(F.collect_set(F.struct("start", "end")).alias("__spans"))

    @F.pandas_udf(T.StructType([T.StructField("bytes", T.BinaryType()), T.StructField("n_bytes", T.LongType()),
                                T.StructField("n_spans", T.LongType())]))
    def cut(texts: pd.Series, found: pd.Series) -> pd.DataFrame:
        out = []
        for t, spans in zip(texts, found):
            data, left, gaps = zstandard.decompress(t), None, 0
            if spans is not None and len(spans):
                pairs = np.array([(s["start"], s["end"]) for s in spans])
                left, gaps = remove_spans(data, pairs[:, 0], pairs[:, 1])
            left = data if left is None else left
            out.append((left, len(data), gaps))
        return pd.DataFrame(out, columns=["bytes", "n_bytes", "n_spans"])

    own = [F.col("__own")[c].alias(c) for c in documents.columns if c != "kept"]
    return rows.join(spans, "__row", "left").select(*own, cut("__packed", "__spans").alias("kept"))


def dedup_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document, how many bytes repeated strings took, and the digest of the rest."""
    found = remove_repeats(read_documents(spark, source_dir).select("doc_id", "text"))
    return found.select("doc_id", "kept.n_bytes", (F.col("kept.n_bytes") - F.octet_length("kept.bytes")).cast("long").alias(
        "n_removed"), "kept.n_spans", F.sha2("kept.bytes", 256).alias("kept_sha256"))
