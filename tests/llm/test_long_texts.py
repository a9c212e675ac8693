"""Texts of several hundred thousand characters, made up to be hard for patterns and arrays."""

from __future__ import annotations

import time

from pyspark.sql import functions as F

from paisaje.llm import credentials, pseudonyms


def test_dotted_domains_return(spark):
    texts = ["x@" + "a." * 200_000, "x@" + "a." * 200_000 + "org", "a.b@c.de " * 2000]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = pseudonyms.pseudonymise(df, "a made-up key").orderBy("doc_id").collect()
    assert rows[0].text == texts[0] and rows[1].text != texts[1] and "a.b@c.de" not in rows[2].text


def test_many_secrets_take_time_in_proportion(spark):
    # Invented credentials: a weak token with its login, a password, and a token without partner far behind them.
    token = "Zk9" * 12
    unit = f"login=maria {token} password=hunter22é "
    seconds = []
    for n in (2_000, 2_000, 20_000):
        text = unit * n + " " * 300 + token
        df = spark.createDataFrame([(1, text)], "doc_id long, text string")
        started = time.monotonic()
        found = credentials.find_secrets(df).select(F.size("secrets")).first()[0]
        masked = credentials.mask_secrets(df).first().text
        seconds.append(time.monotonic() - started)
        assert found == 3 * n and masked == "[secret] [secret] [secret]é " * n + " " * 300 + token
    assert seconds[2] < 30 * max(seconds[1], 0.5)


def test_links_match_brute_force(spark):
    import random

    rng = random.Random(2)
    parts = ["login=maria", "Zk9" * 12, "https://example.org/x", "password=hunter22", "a" * 30, "word " * 30, " " * 80]
    texts = [" ".join(rng.choices(parts, k=rng.randint(1, 12))) for _ in range(300)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    every = {r.doc_id: r.spans for r in df.select("doc_id", credentials._spans(F.col("text")).alias("spans")).collect()}
    for r in credentials.find_secrets(df).collect():
        spans = every[r.doc_id]
        want = [s for s in spans if s.strong or any(
            q.start <= s.end + credentials.REACH and s.start <= q.end + credentials.REACH and q.role != s.role
            and "secret" in (q.role, s.role) for q in spans)]
        assert [(s.start, s.end, s.kind) for s in r.secrets] == [(s.start, s.end, s.kind) for s in want]
