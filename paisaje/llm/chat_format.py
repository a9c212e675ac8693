"""Chat conversations as training strings with a loss mask, in Spark expressions alone."""

from __future__ import annotations

import re
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paisaje.llm.columns import cut, let, running_totals, wide

#: Strings that public chat models read as controls; texts never keep them as they are.
CONTROLS = ("<s>", "</s>", "<|endoftext|>", "<|im_start|>", "<|im_end|>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")


class Template(NamedTuple):
    """``start`` role ``message`` text ``end`` is a turn; ``message`` also parts the texts of a merged turn.

    Each mark has to be a string that neither begins nor ends with another's
    end or beginning.  ``learned`` is the role whose texts carry the loss.
    """

    start: str = "<|start|>"
    message: str = "<|message|>"
    end: str = "<|end|>"
    learned: str = "assistant"
    controls: tuple[str, ...] = CONTROLS


def escape(text: Column, template: Template) -> Column:
    """``text`` with a backslash inside every mark and control string, and backslashes doubled."""
    strings = dict.fromkeys([template.start, template.message, template.end, *template.controls])
    broken = "|".join(f"{re.escape(s[0])}(?={re.escape(s[1:])})" for s in strings)
    return F.regexp_replace(text, r"\\|" + broken, r"$0\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def _merge(turns: Column) -> Column:
    """Neighbouring turns of one role as one (role, texts)."""
    starts = F.filter(F.transform(turns, lambda t, i: F.when(
        (i == 0) | (F.get(turns, i - 1)["role"] != t["role"]), i)), lambda i: i.isNotNull())
    return let(starts, lambda at: F.transform(at, lambda i, k: F.struct(
        turns[i]["role"].alias("role"), F.transform(
            F.slice(turns, i + 1, F.coalesce(F.get(at, k + 1), F.size(turns)) - i), lambda t: t["text"]).alias("texts"))))


def _loss(turns: Column, template: Template) -> Column:
    """(start, end) of every learned text in the formatted string, in code points."""
    marks = len(template.start) + len(template.message)

    def before(t: Column, i: Column) -> Column:
        again = (i > 0) & F.get(turns, i - 1)["role"].eqNullSafe(t["role"])
        return F.when(again, len(template.message)).otherwise(
            F.char_length(t["role"]) + marks + F.when(i > 0, len(template.end)).otherwise(0))

    heads = F.transform(turns, before)
    return let(heads, lambda head: let(
        running_totals(F.transform(turns, lambda t, i: (head[i] + F.char_length(t["text"])).cast("long"))),
        lambda at: F.transform(
            F.filter(F.transform(turns, lambda t, i: F.struct(
                t["role"].alias("role"), (at[i] + head[i]).alias("start"), F.char_length(t["text"]).alias("length"))),
                lambda s: s["role"] == template.learned),
            lambda s: F.struct(s["start"].alias("start"), (s["start"] + s["length"]).alias("end")))))


def format_conversations(turns: DataFrame, template: Template = Template(), key: str = "conv_id", order: str = "turn",
                         role: str = "role", text: str = "text") -> DataFrame:
    """One row (key, formatted, loss) per conversation; ``loss`` has the spans of the learned role's texts.

    Turns are sorted by ``order``, ties by role and text, null orders first;
    repeated rows are turns of their own.  Neighbouring turns of one role share
    their marks.  Null roles and texts count as empty; rows without a key form
    one conversation.  An empty table gives no rows, and columns beyond the
    four named ones are left out.
    """
    def part(column: str) -> Column:
        return escape(F.coalesce(F.col(column), F.lit("")), template)

    sorted_ = turns.groupBy(F.col(key).alias(key)).agg(F.sort_array(F.collect_list(F.struct(
        F.col(order).alias("order"), part(role).alias("role"), part(text).alias("text")))).alias("turns"))
    formatted = F.array_join(F.transform(_merge(F.col("turns")), lambda t: F.concat(
        F.lit(template.start), t["role"], F.lit(template.message), F.array_join(t["texts"], template.message),
        F.lit(template.end))), "")
    return sorted_.select(key, formatted.alias("formatted"), _loss(F.col("turns"), template).alias("loss"))


def read_turns(formatted: Column, template: Template = Template()) -> Column:
    """The (role, text) turns that a formatted string was made of."""
    def turns(block: Column) -> Column:
        return let(F.split(F.substr(block, F.lit(len(template.start) + 1)), re.escape(template.message)), lambda parts: F.transform(
            F.slice(parts, F.lit(2), F.size(parts)),
            lambda text: F.struct(unescape(parts[0]).alias("role"), unescape(text).alias("text"))))

    return F.flatten(F.transform(F.filter(F.split(formatted, re.escape(template.end)), lambda b: b != ""), turns))


def read_loss(formatted: Column, loss: Column) -> Column:
    """The texts under the loss mask."""
    return let(wide(formatted), lambda text: F.transform(loss, lambda s: unescape(cut(text, s["start"], s["end"]))))
