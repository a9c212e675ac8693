"""Pack tokenised documents into as few fixed-size training sequences as possible.

Documents are tokenised in parallel; only the number of pieces of each length
(a table no longer than a sequence) reaches the driver, where bin completion
chooses how lengths share sequences.  Each piece then finds its place from
its length and its rank among the pieces of that length.
"""

from __future__ import annotations

import os
import re
import zlib
from bisect import bisect_right, insort
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paisaje.llm.columns import read_documents
from paisaje.session import checkpoint_root

SEQUENCE = 4096
END_ID = 1
#: Words whose ids a Python worker remembers.
CACHED_WORDS = 1_000_000
#: Descents of the packing search before the best solution so far is taken.
BRANCHES = 30
#: Other fillings tried on the way back before the search ends likewise.
TRIES = 20_000
#: Punctuation after a word, and words the tokenizer never splits before merging (Latin letters only).
ENDING = re.compile(r"(?<=[a-zÀ-ÖØ-öø-ÿ])([.,;:!?#*$%&]+)(?=\s|$)")
PLAIN = re.compile("[a-zÀ-ÖØ-öø-ÿ]+")
#: Unicode white space as the tokenizer sees it; str.split() also splits at \x1c-\x1f.
SPACES = re.compile(r"[^\S\x1c-\x1f]+")


class _Encoder:
    """Token ids of a text as little-endian 32-bit bytes, encoding each distinct word once.

    The tokenizer ignores case, splits at white space and drops it, so a
    text's ids are its words' ids in a row.  It also splits letters from
    punctuation, so an ending comma or full stop is looked up on its own.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core
        self._tokenizer = Tokenizer.from_file(path)
        self._known: dict[str, bytes] = {}
        vocabulary = self._tokenizer.get_vocab()
        self._last = np.zeros(max(vocabulary.values()) + 1, dtype=bool)  # tokens that end a word
        self._last[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True

    def _learn(self, words: Iterable[str]) -> None:
        """Remember the words' ids; plain ones are encoded as one text, as each ends with its only word-end token."""
        plain, other = [], []
        for word in words:
            (plain if PLAIN.fullmatch(word) else other).append(word)
        if plain:
            ids = np.array(self._tokenizer.encode_batch_fast([" ".join(plain)], add_special_tokens=False)[0].ids, "<u4")
            ends = (4 * np.flatnonzero(self._last[ids]) + 4).tolist()
            data = ids.tobytes()
            self._known.update(zip(plain, map(data.__getitem__, map(slice, [0, *ends], ends)), strict=True))
        for word, found in zip(other, self._tokenizer.encode_batch_fast(other, add_special_tokens=False)):
            self._known[word] = np.array(found.ids, dtype="<u4").tobytes()

    def __call__(self, text: str) -> bytes:
        text = text.encode("utf-8", "replace").lower().decode()  # ASCII letters only; the tokenizer does the rest
        text = ENDING.sub(r" \1", text)
        words = text.split()
        if any(c in text for c in "\x1c\x1d\x1e\x1f"):
            words = [w for w in SPACES.split(text) if w]
        new = set(words).difference(self._known)
        if len(self._known) + len(new) > CACHED_WORDS:
            self._known.clear()
            new = set(words)
        self._learn(new)
        return b"".join(map(self._known.__getitem__, words))


@cache
def _encoder(path: str) -> _Encoder:
    """One encoder per Python worker: its later tasks find the tokenizer loaded and the common words known."""
    return _Encoder(path)


def token_pieces(documents: DataFrame, tokenizer: str, size: int = SEQUENCE, key: str = "doc_id",
                 text: str = "text", with_ids: bool = False) -> DataFrame:
    """(key, piece, start, length, ids_crc32[, ids], task, rank): each document's ids, ended by END_ID, cut at ``size``.

    A null text counts as empty and gives one piece holding END_ID alone.
    ``rank`` numbers the pieces of one length within a task.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, seen, task = _encoder(tokenizer), Counter(), TaskContext.get().partitionId()
        for batch in batches:
            rows = []
            for name, value in zip(batch.column(0), batch.column(1)):
                ids = encode(value.as_py() or "") + np.array([END_ID], dtype="<u4").tobytes()
                for piece, start in enumerate(range(0, len(ids), 4 * size)):
                    part = ids[start:start + 4 * size]
                    length = len(part) // 4
                    row = (name.as_py(), piece, start // 4, length, zlib.crc32(part), task, seen[length])
                    rows.append((*row, np.frombuffer(part, "<u4").astype(np.int64)) if with_ids else row)
                    seen[length] += 1
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    fields = [("key", batch_type(documents, key)), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()),
              ("ids_crc32", pa.int64()), ("task", pa.int32()), ("rank", pa.int64())]
    schema = pa.schema(fields + ([("ids", pa.list_(pa.int64()))] if with_ids else []))
    kind = documents.schema[key].dataType.simpleString()
    ddl = f"key {kind}, piece int, start long, length long, ids_crc32 long, task int, rank long"
    return documents.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(
        cut, ddl + (", ids array<long>" if with_ids else ""))


def batch_type(df: DataFrame, column: str) -> pa.DataType:
    from pyspark.sql.pandas.types import to_arrow_type

    return to_arrow_type(df.schema[column].dataType)


def _near(sums: int, waste: int) -> int:
    """Bits 1 to ``waste`` places above any bit of ``sums``."""
    found, width = sums << 1 if waste else 0, 1
    while width < waste:
        step = min(width, waste - width)
        found |= found << step
        width += step
    return found


def _fillings(lengths: list[int], left: dict[int, int], room: int, size: int, free: int,
              sums: list[int], most: int) -> Iterator[tuple[int, ...] | None]:
    """Every undominated filling of ``room`` wasting up to ``most``, by increasing waste; the larger pieces first.

    ``sums[i]`` has a bit for each sum up to ``size`` that the i smallest
    lengths give; the list is continued as needed.  ``free`` has a bit for
    each length left.  A filling is dominated when one piece left could take
    the place of some of its pieces, or of waste.  None stands for a dominated
    try, so that callers can count them; the first is never one.
    """
    top = bisect_right(lengths, room)
    for n in lengths[len(sums) - 1:top]:
        reached, copies, step = sums[-1], min(left[n], size // n), 1
        while copies:
            step = min(step, copies)
            reached |= reached << step * n
            copies -= step
            step *= 2
        sums.append(reached & ((2 << size) - 1))

    def fill(rest: int, below: int, chosen: tuple[int, ...], own: int, near: int, joint: int,
             free: int) -> Iterator[tuple[int, ...] | None]:
        """``own`` and ``joint``: sums of any and of several chosen pieces; ``near``: what could replace them."""
        if not rest:
            yield None if (near | joint) & free else chosen
            return
        for k in range(bisect_right(lengths, rest, 0, below) - 1, -1, -1):
            if not sums[k + 1] >> rest & 1:
                return
            n = lengths[k]
            for copies in range(min(left[n], rest // n), 0, -1):
                if sums[k] >> (rest - copies * n) & 1:
                    a, b, c = own, near, joint
                    for _ in range(copies):
                        a, b, c = a | a << n, b | b << n, c | (a & ~1) << n
                    others = free & ~(1 << n) if copies == left[n] else free
                    if ((b | c) & others) >> (n + 1):
                        yield None
                    else:
                        yield from fill(rest - copies * n, k, chosen + (n,) * copies, a, b, c, others)

    reachable = sums[top] & ((2 << room) - 1)
    while reachable and room - (filled := reachable.bit_length() - 1) <= most:
        reachable ^= 1 << filled
        yield from fill(filled, top, (), 1, _near(1, room - filled), 0, free & ((2 << room) - 1))


class _Pieces:
    """The pieces not packed yet: ``left`` counts them by length, ``lengths`` has the lengths in order."""

    def __init__(self, counts: dict[int, int], size: int):
        self.size, self.left = size, {n: k for n, k in counts.items() if k}
        self.lengths, self._sums = sorted(self.left), [1]
        self._free = sum(1 << n for n in self.left)

    def fillings(self, sums: list[int], most: int) -> Iterator[tuple[int, ...] | None]:
        """Sequences around the largest piece."""
        largest = self.lengths[-1]
        others = self.left | {largest: self.left[largest] - 1}
        free = self._free if others[largest] else self._free ^ 1 << largest
        for filling in _fillings(self.lengths.copy(), others, self.size - largest, self.size, free, sums, most):
            yield filling if filling is None else (largest, *filling)

    def best(self) -> tuple[int, ...]:
        """The filling with the least waste; the sums of lengths that stay are kept for the next one."""
        chosen = next(self.fillings(self._sums, self.size))
        del self._sums[len(self.lengths):]  # made with one piece less of the largest length
        return chosen

    def times(self, chosen: tuple[int, ...]) -> int:
        return min(self.left[n] // k for n, k in Counter(chosen).items())

    def options(self, most: int) -> Iterator[tuple[tuple[int, ...], int] | None]:
        """Every filling as often as possible, then every one once less often, and so on."""
        fewer, more = 0, True
        while more:
            more = False
            for chosen in self.fillings([1], most):
                times = self.times(chosen) - fewer if chosen else 0
                more |= times > 1
                yield (chosen, times) if times > 0 else None
            fewer += 1

    def take(self, chosen: tuple[int, ...], times: int) -> None:
        """Pack ``chosen`` so many times; a negative number takes that back."""
        for n, k in Counter(chosen).items():
            if not self.left[n]:
                insort(self.lengths, n)
                self._free ^= 1 << n
            at, before = bisect_right(self.lengths, n), self.left[n]
            self.left[n] -= times * k
            if min(before, self.left[n]) < self.size // n:  # more pieces than fit give no more sums
                del self._sums[at:]
            if not self.left[n]:
                del self.lengths[at - 1]
                self._free ^= 1 << n


def complete_bins(counts: dict[int, int], size: int = SEQUENCE, branches: int = BRANCHES,
                  tries: int = TRIES) -> list[tuple[tuple[int, ...], int]]:
    """[(lengths sharing a sequence, number of such sequences)], found by bin completion.

    Each step takes the largest piece left and fills the room around it, as
    often as the pieces allow.  The first descent, always by the best fit,
    becomes the incumbent.  The search then goes back step by step and tries
    every other undominated filling and number of times, dropping each branch
    whose waste so far leaves no room for fewer sequences than the incumbent.
    It ends when none is left, at the volume bound, after ``branches``
    descents or ``tries`` fillings tried on the way back.
    """
    total = sum(n * k for n, k in counts.items())
    bound, fewest, best = -(-total // size), sum(counts.values()) + 1, []
    pieces, steps, waste = _Pieces(counts, size), [], 0
    while True:
        branches -= 1
        while pieces.lengths and waste <= (fewest - 1) * size - total:
            chosen = pieces.best()
            steps.append((chosen, pieces.times(chosen), None))
            pieces.take(*steps[-1][:2])
            waste += steps[-1][1] * (size - sum(chosen))
        if not pieces.lengths and (used := sum(times for _, times, _ in steps)) < fewest:
            best, fewest = [step[:2] for step in steps], used
        if fewest <= bound or branches <= 0:
            return best
        option = None
        while option is None:
            if not steps or tries <= 0:
                return best
            chosen, times, options = steps.pop()
            pieces.take(chosen, -times)
            waste -= times * (size - sum(chosen))
            spare = (fewest - 1) * size - total - waste
            if options is None:
                options = pieces.options(spare)
                next(options, None)  # the one just taken back
            for option in options:
                tries -= 1
                if option and option[1] * (size - sum(option[0])) <= spare:
                    break
                option = None
                if tries <= 0:
                    break
        steps.append((*option, options))
        pieces.take(*option)
        waste += option[1] * (size - sum(option[0]))


def _slots(plan: list[tuple[tuple[int, ...], int]]) -> dict[str, np.ndarray]:
    """For each length, rank ranges with the first sequence and the offset of their pieces."""
    rows, given, sequence = [], Counter(), 0
    for chosen, times in plan:
        offset = 0
        for length in chosen:
            rows.append((length, given[length], sequence, offset))
            given[length] += times
            offset += length
        sequence += times
    length, rank, first, offset = np.array(sorted(rows) or np.zeros((0, 4)), dtype=np.int64).reshape(-1, 4).T
    return {"at": (length << 48) + rank, "rank": rank, "first": first, "offset": offset}


def pack(pieces: DataFrame, size: int = SEQUENCE) -> DataFrame:
    """The pieces with ``sequence_id`` and ``offset``; sequences are filled from 0 without gaps."""
    checkpoint_root(pieces.sparkSession)
    pieces = pieces.checkpoint()
    counts = pieces.groupBy("length", "task").count()
    plan = complete_bins({r.length: r.n for r in counts.groupBy("length").agg(F.sum("count").alias("n")).collect()}, size)
    slots = pieces.sparkSession.sparkContext.broadcast(_slots(plan))  # bounded by the sequence size
    before = counts.withColumn("before", F.coalesce(F.sum("count").over(
        Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    ranked = pieces.join(before.drop("count"), ["length", "task"]).withColumn(
        "rank", F.col("rank") + F.col("before")).drop("before", "task")

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        s = slots.value
        k = np.searchsorted(s["at"], (length.to_numpy() << 48) + rank.to_numpy(), side="right") - 1
        return pd.DataFrame({"sequence_id": s["first"][k] + rank.to_numpy() - s["rank"][k], "offset": s["offset"][k]})

    return ranked.withColumn("slot", place("length", "rank")).select("*", "slot.*").drop("slot", "rank")


def pack_documents(documents: DataFrame, tokenizer_dir: str | None = None, size: int = SEQUENCE) -> DataFrame:
    """One row per piece of ``documents`` (doc_id, text): its ids' place in the packed sequences.

    Only documents of over ``size`` tokens are cut.  Repeated rows are packed
    once each; an empty table gives no rows.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack(token_pieces(documents, path, size), size).select(
        F.col("key").alias("doc_id"), "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def pack_corpus(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents packed into sequences of SEQUENCE tokens."""
    return pack_documents(read_documents(spark, source_dir))
