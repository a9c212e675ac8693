"""Secret scan that links the parts of a credential.

Strong secrets (assigned passwords, access keys, long hex strings) are
reported wherever they stand.  Weak candidates, such as a user name, a random
looking token or an endpoint, mean little alone: they are reported only when
a complementary part lies within ``REACH`` characters of them.  The interval
join runs between the candidates of one document, inside its row, so nothing
is shuffled and every row keeps its other columns.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paisaje.llm.columns import cut, let, matches, read_documents, running, wide


class Part(NamedTuple):
    """One kind of finding: ``role`` is what it contributes to a credential."""

    kind: str
    role: str
    pattern: str
    group: int
    min_length: int
    strong: bool


PARTS = (
    Part("assign", "secret",
         r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6, True),
    Part("access", "identifier", r"AKIA[A-Z0-9]{16,}", 0, 20, True),
    Part("hex", "secret", r"[0-9a-f]{24,}+", 0, 24, True),
    Part("identifier", "identifier",
         r"\b(?:user(?:name)?|login|account|client_id|access_?key(?:_?id)?)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9._@-]{3,})",
         1, 3, False),
    Part("opaque", "secret", r"(?<![A-Za-z0-9+/_-])(?=[a-zA-Z+/_-]*[0-9])[A-Za-z0-9+/_-]{32,}={0,2}", 0, 32, False),
    Part("endpoint", "endpoint", r"\b(?:https?|jdbc:\w+|postgres(?:ql)?|mysql|mongodb|redis|amqp|s3)://[^\x20\t-\r\"'<>]+",
         0, 8, False),
)
REACH = 200
_FAR = 1 << 40  # beyond any text
MASK = "[secret]"


def _spans_of(text: Column, rank: int, part: Part) -> Column:
    found = F.filter(matches(text, part.pattern, part.group), lambda m: F.char_length(m["part"]) >= part.min_length)
    return F.transform(found, lambda m: F.struct(
        m["start"].alias("start"), F.lit(rank).alias("rank"), m["end"].alias("end"), F.lit(part.kind).alias("kind"),
        F.lit(part.role).alias("role"), F.lit(part.strong).alias("strong")))


def _spans(text: Column) -> Column:
    return F.sort_array(F.concat(*[_spans_of(text, rank, part) for rank, part in enumerate(PARTS)]))


def _linked(spans: Column) -> Column:
    """Strong spans, and weak ones near a part with another role that includes or completes a secret.

    Spans are in the order of their starts.  One that starts earlier is near
    if the furthest end so far is, and one that starts later if the next start is.
    """
    def sides(secret: bool) -> Column:
        """For each span the furthest end before it and the next start after it, over secrets or over all others."""
        def only(spans: Column, value: str) -> Column:
            return F.transform(spans, lambda s: F.when((s["role"] == "secret") == secret, s[value].cast("long")))

        return F.struct(running(only(spans, "end"), -REACH - 1, F.greatest).alias("ends"), F.reverse(
            running(only(F.reverse(spans), "start"), _FAR, F.least)).alias("starts"))

    def kept(secrets: Column, others: Column) -> Column:
        def near(sides: Column, s: Column, i: Column) -> Column:
            return (s["start"] <= sides["ends"][i] + REACH) | (sides["starts"][i] <= s["end"] + REACH)

        marked = F.transform(spans, lambda s, i: F.when(
            s["strong"] | F.when(s["role"] == "secret", near(others, s, i)).otherwise(near(secrets, s, i)), s))
        return F.array_compact(marked)

    weak = F.exists(spans, lambda s: ~s["strong"])
    return F.when(weak, let(sides(True), lambda secrets: let(sides(False), lambda others: kept(secrets, others)))).otherwise(spans)


def find_secrets(documents: DataFrame, text: str = "text") -> DataFrame:
    """The documents with an array column ``secrets`` of (start, end, kind, strong), in text order.

    Offsets are code points, the end exclusive.  Null and empty texts have no
    secrets.  Rows are scanned one by one: repeated rows and null keys do not
    matter, other columns pass through, an existing ``secrets`` column is
    replaced.
    """
    spans = let(_spans(F.coalesce(F.col(text), F.lit(""))), _linked)
    return documents.withColumn("secrets", F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"), s["strong"].alias("strong"))))


def mask_secrets(documents: DataFrame, text: str = "text", mask: str = MASK) -> DataFrame:
    """The documents with each secret (overlapping ones as one) replaced by ``mask``; columns stay as they were."""
    scanned = find_secrets(documents.select(F.struct("*").alias("__row"), F.col(text).alias("__text")), "__text")
    ends = F.transform("secrets", lambda s: s["end"].cast("long"))

    def replaced(letters: Column, before: Column) -> Column:
        """The text between the secrets; ``before`` has the furthest end so far."""
        parts = F.transform("secrets", lambda s, i: F.when(
            s["start"] >= before[i], F.concat(cut(letters, before[i], s["start"]), F.lit(mask))).otherwise(""))
        return F.concat(F.array_join(parts, ""), cut(letters, F.array_max(ends), F.char_length("__text")))

    masked = let(wide(F.col("__text")), lambda letters: let(running(ends, 0, F.greatest), lambda before: replaced(letters, before)))
    return scanned.select(*[
        F.when(F.size("secrets") > 0, masked).otherwise(F.col("__text")).alias(c) if c == text
        else F.col("__row")[c].alias(c) for c in documents.columns])


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _count(kind: str) -> Column:
    return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")


def scan_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per document: strong secrets counted by kind, their digest, and every reported span."""
    found = find_secrets(read_documents(spark, source_dir).select("doc_id", "text")).select("doc_id", "secrets")
    strong = F.filter("secrets", lambda s: s["strong"])
    return found.select("doc_id", _count("assign"), _count("access"), _count("hex"),
                        F.sha2(_joined(strong), 256).alias("base_sha256"), _joined(F.col("secrets")).alias("spans"))
