"""Replace personal numbers and dates by keyed pseudonyms of the same format.

Each value is permuted within its own format by a Feistel network, so equal
values stay equal in every document while different values never collide.
Everything is an SQL expression on the text column.
"""

from __future__ import annotations

from collections.abc import Callable
from secrets import token_hex

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paisaje.llm.columns import let, read_documents

KEY_SETTING = "spark.paisaje.pseudonymKey"
ROUNDS = 8
#: Days from 1800-01-01 on that dates are permuted within: 400 years, 27 * 5411 days.
FIRST_DAY, DAY_MODULI = "1800-01-01", (27, 5411)

EMAIL = r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-][A-Za-z0-9.-]*\.[A-Za-z]{2,}"
ADDRESS = r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\d.]*\d)"
DATE = r"(?<![\d-])(?:18|19|20|21)\d\d-(?:0[1-9]|1[0-2])-(?:0[1-9]|[12]\d|3[01])(?![\d-])"
PHONE = r"(?<![\d+])\+?\d{0,3}[ .-]?\(?\d{3}\)?[ .-]\d{3}[ .-]\d{4}(?!\d)"
CARD = r"(?<![\d-])\d(?:[ -]?\d){12,18}(?![\d-]*\d)"
ANY = "|".join((EMAIL, ADDRESS, DATE, PHONE, CARD))


def _keyed(key: str, *parts: Column) -> Column:
    """A number below 2**60 that depends on the key and every part."""
    return F.conv(F.substring(F.sha2(F.concat_ws(":", F.lit(key), *parts), 256), 1, 15), 16, 10).cast("long")


def _feistel(key: str, label: str, left: Column, right: Column, low: Column, high: Column) -> Column:
    """A permutation of the pairs (left < low, right < high): each round shifts one half by a hash of the other."""
    def mix(s: Column, i: Column) -> Column:
        a = F.pmod(s["a"] + F.pmod(_keyed(key, F.lit(label), low, high, i, s["b"]), low), low)
        return let(a, lambda x: F.struct(
            x.alias("a"), F.pmod(s["b"] + F.pmod(_keyed(key, F.lit(label), high, low, i, x), high), high).alias("b")))

    start = F.struct(left.cast("long").alias("a"), right.cast("long").alias("b"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS // 2)), start, mix)


def permute_digits(key: str, label: str, digits: Column) -> Column:
    """Another digit string of the same length (2 to 36 digits), one to one."""
    def power(n: Column) -> Column:
        return F.rpad(F.lit("1"), n + 1, "0").cast("long")

    def run(size: Column) -> Column:
        half = F.floor(size / 2).cast("int")
        halves = _feistel(key, label, F.substring(digits, F.lit(1), half), F.substring(digits, half + 1, size - half),
                          power(half), power(size - half))
        return let(halves, lambda s: F.concat(F.lpad(s["a"].cast("string"), half, "0"),
                                              F.lpad(s["b"].cast("string"), size - half, "0")))
    return let(F.char_length(digits), run)


def _luhn(digits: Column) -> Column:
    """Sum of the digits with every second one, from the last but one on, doubled (Luhn)."""
    return F.aggregate(F.transform(F.split(F.reverse(digits), ""), lambda c, i: let(
        c.cast("int") * (1 + i % 2), lambda d: F.when(d > 9, d - 9).otherwise(d))), F.lit(0), lambda a, b: a + b)


def _refill(value: Column, digits: Column) -> Column:
    """``value`` with its digits replaced, in order, by ``digits``; separators stay."""
    def put(s: Column, c: Column) -> Column:
        number = c.rlike("[0-9]")
        return F.struct((s["at"] + number.cast("int")).alias("at"), F.concat(
            s["out"], F.when(number, F.substring(digits, s["at"], F.lit(1))).otherwise(c)).alias("out"))
    return F.aggregate(F.split(value, ""), F.struct(F.lit(1).alias("at"), F.lit("").alias("out")), put,
                       lambda s: s["out"])


def _card(key: str, value: Column) -> Column:
    """A valid card number (Luhn) becomes another valid one; other long numbers stay."""
    def change(digits: Column) -> Column:
        payload = permute_digits(key, "card", F.substring(digits, F.lit(1), F.char_length(digits) - 1))
        valid = let(payload, lambda p: F.concat(p, F.pmod(-_luhn(F.concat(p, F.lit("0"))), F.lit(10)).cast("string")))
        return F.when(_luhn(digits) % 10 == 0, let(valid, lambda v: _refill(value, v))).otherwise(value)
    return let(F.regexp_replace(value, "[^0-9]", ""), change)


def _phone(key: str, value: Column) -> Column:
    """The last ten digits are permuted, the country code stays."""
    def change(digits: Column) -> Column:
        code = F.char_length(digits) - 10
        return let(F.concat(F.substring(digits, F.lit(1), code),
                            permute_digits(key, "phone", F.substring(digits, code + 1, F.lit(10)))),
                   lambda d: _refill(value, d))
    return let(F.regexp_replace(value, "[^0-9]", ""), change)


def _address(key: str, value: Column) -> Column:
    def change(o: Column) -> Column:
        pair = _feistel(key, "address", o[0].cast("long") * 256 + o[1].cast("long"),
                        o[2].cast("long") * 256 + o[3].cast("long"), F.lit(65536), F.lit(65536))
        return let(pair, lambda s: F.concat_ws(".", F.shiftright(s["a"], 8), s["a"] % 256,
                                               F.shiftright(s["b"], 8), s["b"] % 256))
    return let(F.split(value, r"\."), change)


def _date(key: str, value: Column) -> Column:
    """A real date becomes another real date; impossible ones, such as 30 February, stay."""
    first, (low, high) = F.to_date(F.lit(FIRST_DAY)), DAY_MODULI

    def change(day: Column) -> Column:
        number = F.datediff(day, first)
        pair = _feistel(key, "date", F.floor(number / high), number % high, F.lit(low), F.lit(high))
        return let(pair, lambda s: F.date_format(F.date_add(first, (s["a"] * high + s["b"]).cast("int")), "yyyy-MM-dd"))
    return let(F.try_to_date(value, "yyyy-MM-dd"), lambda d: F.when(d.isNull(), value).otherwise(change(d)))


def _email(key: str, value: Column) -> Column:
    """Mail addresses have no numeric format: their name becomes a keyed number and their domain a reserved one."""
    return F.concat(F.lit("user"), F.lpad(_keyed(key, F.lit("email"), F.lower(value)).cast("string"), 19, "0"),
                    F.lit("@example.invalid"))


def _pseudonym(key: str) -> Callable[[Column], Column]:
    kinds = ((EMAIL, _email), (ADDRESS, _address), (DATE, _date), (PHONE, _phone))

    def change(value: Column) -> Column:
        chosen = F.when(F.lit(False), value)
        for pattern, to in kinds:
            chosen = chosen.when(value.rlike(f"^(?:{pattern})$"), to(key, value))
        return chosen.otherwise(_card(key, value))
    return change


def pseudonymise(documents: DataFrame, key: str, text: str = "text") -> DataFrame:
    """The documents with personal values in ``text`` replaced and counted in ``n_replaced``.

    Card numbers (valid by Luhn), phone numbers, IP addresses and dates keep
    their format; mail addresses become keyed names.  The same ``key`` gives
    the same pseudonyms in every run; keep it secret.  Null texts stay null
    with a count of 0, and rows do not affect each other.
    """
    column = F.col(text)

    def rebuild(found: Column) -> Column:
        new = F.transform(found, _pseudonym(key))
        return let(new, lambda n: F.struct(
            F.array_join(F.flatten(F.transform(F.split(column, ANY, -1), lambda gap, i: F.array(
                gap, F.coalesce(F.get(n, i), F.lit(""))))), "").alias("text"),
            F.size(F.filter(F.arrays_zip(found.alias("old"), n.alias("new")), lambda p: p["old"] != p["new"])).alias("n")))

    changed = F.when(column.rlike("[0-9@]") & column.rlike(ANY),
                     let(F.regexp_extract_all(column, F.lit(ANY), F.lit(0)), rebuild))
    done = documents.select(F.struct("*").alias("__row"), changed.alias("__new"))
    kept = [F.coalesce("__new.text", F.col("__row")[c]).alias(c) if c == text else F.col("__row")[c].alias(c)
            for c in documents.columns if c != "n_replaced"]
    return done.select(*kept, F.coalesce("__new.n", F.lit(0)).alias("n_replaced"))


def pseudonymise_documents(spark: SparkSession, source_dir: str, key: str | None = None) -> DataFrame:
    """Every document's text with its personal values replaced.

    The key comes from the setting KEY_SETTING unless it is given.  Without
    either, each run has a key of its own, and only its own pseudonyms agree.
    """
    key = key or spark.conf.get(KEY_SETTING, None) or token_hex(32)
    return pseudonymise(read_documents(spark, source_dir).select("doc_id", "text"), key)
