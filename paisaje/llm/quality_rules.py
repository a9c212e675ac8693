"""Rule-based quality filter: a table of thresholds compiled into one projection.

Every measure and every rule is a built-in expression, so the filter runs in
the scan's own stage, without user functions or a shuffle.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paisaje.llm.columns import BLANKS, let, read_documents

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the", "of", "and", "to", "in", "is", "that", "for", "it", "as", "with", "be", "on", "by", "this", "are", "was",
    "der", "die", "und", "das", "von", "zu", "den", "dem", "des", "ein", "mit", "auf", "für", "ist", "nicht",
    "le", "la", "les", "des", "et", "un", "une", "du", "que", "qui", "dans", "pour", "par", "sur", "est",
    "el", "los", "las", "y", "en", "de", "se", "del", "por", "con", "para", "su", "al", "lo", "no",
)


class Rule(NamedTuple):
    """A document fails when ``measure`` leaves [low, high]."""

    name: str
    measure: str
    low: float
    high: float


RULES = (
    Rule("word_length", "word_chars / n_words", 2.0, 16.0),
    Rule("symbols", "n_symbols / n_words", 0.0, 0.25),
    Rule("repeated_lines", "n_dup_lines / n_lines", 0.0, 0.5),
    Rule("stop_words", "n_stop_words / n_words", 0.05, 1.0),
)
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
WINDOW = 8


def _repeated_words(words: Column) -> Column:
    """Words inside a window of WINDOW words that the text holds at least twice."""
    def covered(windows: Column) -> Column:
        pairs = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        twice = let(pairs, lambda s: F.sort_array(F.transform(
            F.filter(s, lambda p, i: F.get(s, i + 1)["h"].eqNullSafe(p["h"])
                     | F.get(s, i - 1)["h"].eqNullSafe(p["h"])),
            lambda p: p["i"])))
        steps = let(twice, lambda at: F.transform(
            at, lambda p, i: F.least(F.lit(WINDOW), F.coalesce(F.get(at, i + 1) - p, F.lit(WINDOW)))))
        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(
            F.aggregate(steps, F.lit(0), lambda a, b: a + b))

    hashed = F.transform(words, lambda w: F.xxhash64(w))
    windows = let(hashed, lambda h: F.transform(
        F.sequence(F.lit(1), F.size(h) - (WINDOW - 1)), lambda i: F.xxhash64(F.slice(h, i, WINDOW))))
    return F.when(F.size(words) < WINDOW, 0).otherwise(let(windows, covered))


def measures(text: Column) -> Column:
    """Struct of the counts that the rules use; a null text counts as empty."""
    text = F.coalesce(text, F.lit(""))
    symbols = F.char_length(text) - F.char_length(F.regexp_replace(text, r"[#*$%&|<>]+", ""))

    def counts(words: Column, lines: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.char_length(F.array_join(words, "")).cast("long").alias("word_chars"),
            symbols.cast("long").alias("n_symbols"),
            (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
            _repeated_words(words).cast("long").alias("n_repeat_words"),
            F.size(lines).cast("long").alias("n_lines"),
            F.size(F.filter(words, lambda w: F.lower(w).isin(*STOP_WORDS))).cast("long").alias("n_stop_words"))

    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^ \t-\r]"))
    return let(F.array_remove(F.split(text, BLANKS), ""), lambda w: let(lines, lambda x: counts(w, x)))


def apply_rules(documents: DataFrame, rules: tuple[Rule, ...] = RULES, text: str = "text") -> DataFrame:
    """The documents with a struct column ``quality``: the counts, ``base_failed``, ``failed`` and ``kept``.

    ``base_failed`` marks texts under MIN_WORDS words or with over
    MAX_REPEATED_PERCENT % of their words in repeated windows; ``failed``
    lists the broken rules.  Null and empty texts fail.  Rows are judged one
    by one, so repeated rows get equal verdicts; other columns pass through
    (an existing ``quality`` column is replaced).
    """
    def verdict(m: Column) -> Column:
        base = (m["n_words"] < MIN_WORDS) | (100 * m["n_repeat_words"] > MAX_REPEATED_PERCENT * m["n_words"])
        broken = []
        for rule in rules:
            above, _, below = rule.measure.partition(" / ")
            value = F.try_divide(m[above], m[below]) if below else m[above].cast("double")
            broken.append(F.when(value.isNull() | ~value.between(rule.low, rule.high), F.lit(rule.name)))
        return let(F.array_compact(F.array(*broken)), lambda failed: F.struct(
            *[m[c].alias(c) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                                      "n_lines", "n_stop_words")],
            base.alias("base_failed"), failed.alias("failed"), (~base & (F.size(failed) == 0)).alias("kept")))

    return documents.withColumn("quality", let(measures(F.col(text)), verdict))


def judge_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per document: its counts, whether the base rules failed, and whether it is kept."""
    judged = apply_rules(read_documents(spark, source_dir).select("doc_id", "text"))
    return judged.select("doc_id", "quality.*")
