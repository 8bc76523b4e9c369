"""Keyed, format-preserving pseudonyms for personal data in texts.

E-mail addresses, IPv4 addresses, dates, US social security numbers, phone numbers and payment card
numbers are found by their written form and, where the kind has one, checked by its rule (octets,
calendar, issued ranges, Luhn digit). A Feistel network over mixed radices then permutes each value
within its own kind: a card number becomes another valid card number, a date another date. Equal
values get equal pseudonyms in all documents, and whoever has the key can restore them.

An e-mail address keeps its domain, a phone number its country code, a card number its first digit,
and everything its punctuation. Dates move within 1800 to 2199, one whole calendar cycle.

Defined results: a NULL text stays NULL and an empty one empty; what fails its kind's check stays as
it is; ids may be NULL or repeated, further columns are kept. The key is part of the query plan, so
keep plans and event logs as safe as the key, or set `spark.redaction.string.regex`.
"""

from __future__ import annotations

import secrets
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.sources.tables import read_table

ROUNDS = 10
OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
MONTH, DAY, YEAR = r"(?:0[1-9]|1[0-2])", r"(?:0[1-9]|[12]\d|3[01])", r"(?:18|19|20|21)\d\d"
EMAIL = r"(?<![\w.%+-])[A-Za-z0-9._%+-]{1,64}+@(?:[A-Za-z0-9-]{1,63}+\.){1,8}[A-Za-z]{2,24}(?![A-Za-z0-9])"
IPV4 = rf"(?<![\w.]){OCTET}(?:\.{OCTET}){{3}}(?!\w|\.\d)"
DATES = {"yyyy-MM-dd": f"{YEAR}-{MONTH}-{DAY}", "dd.MM.yyyy": rf"{DAY}\.{MONTH}\.{YEAR}", "MM/dd/yyyy": f"{MONTH}/{DAY}/{YEAR}"}
SSN = r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}"
# A number behind '+' has 8 to 15 digits. Once 8 are read, a date, social security, phone or card number
# after a separator is a value of its own. Only shapes are compared, so pseudonyms are found in the same places.
APART = r"[ .()/-]{0,2}"
NEXT_VALUE = (r"[ .(/-]{1,2}(?:(?:\d{4}-\d\d-\d\d|\d\d[./]\d\d[./]\d{4}|\d{3}-\d\d-\d{4}|\d{3}(?:\) ?|[ .-])\d{3}[ .-]\d{4})(?!\d)"
              r"|\d{4}(?:[ -]\d{4}){3}(?![ -]?\d))")
PHONE = (r"(?<!\w)(?:(?:1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}"
         rf"|\+1(?:{APART}\d){{10}}|\+[2-9](?:{APART}\d){{7}}(?:(?!{NEXT_VALUE}){APART}\d){{0,7}})(?!\w)")
COUNTRY = r"\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"
CARD = r"[2-6](?:\d{12,18}|\d{3}(?:[ -]\d{4}){3}|\d{3}[ -]\d{6}[ -]\d{5})"
ALONE = r"(?<![\w-])(?:{})(?![\w-])"
DAY_OF_TIME = rf"(?<![\w-]){DATES['yyyy-MM-dd']}(?=[Tt]\d\d)"
PERSONAL = "|".join([EMAIL, IPV4, ALONE.format("|".join([*DATES.values(), SSN])), DAY_OF_TIME, PHONE, ALONE.format(CARD)])

CYCLE_START = "1800-01-01"
CYCLE = (189, 773)  # their product is the 146,097 days of a calendar cycle
LETTERS_AND_DIGITS = "[A-Za-z0-9]"


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)` with `value` computed once, however often `use` refers to it."""
    return F.transform(F.array(value), use)[0]


def _refill(text: Column, pattern: str, values: Column) -> Column:
    """`text` with its matches of `pattern` replaced by the elements of `values` in order."""
    return F.array_join(F.zip_with(F.split(text, pattern), values, lambda gap, v: F.concat(gap, F.coalesce(v, F.lit("")))), "")


def permute(values: Column, radices: Column, key: str, tweak: Column, restore: bool = False) -> Column:
    """Permute an array of numbers, each below its radix. Each round shifts the numbers at odd or at
    even places by amounts that depend on the key, the tweak and the numbers at the other places."""
    def one_round(state: Column, number: Column) -> Column:
        others = F.filter(state, lambda _, i: i % 2 != number % 2)
        digest = F.sha2(F.concat_ws("|", F.lit(key), tweak, number.cast("string"), F.array_join(others.cast("array<string>"), ",")), 512)

        def shifted(digest: Column) -> Column:
            def shift(x: Column, i: Column) -> Column:
                part = F.substring(digest, F.floor(i / 2).cast("int") % 16 * 8 + 1, F.lit(8))
                amount = F.conv(part, 16, 10).cast("long")
                radix = F.get(radices, i)
                return F.when(i % 2 == number % 2, F.pmod(x - amount if restore else x + amount, radix)).otherwise(x)
            return F.transform(state, shift)
        return _let(digest, shifted)

    rounds = range(ROUNDS)
    order = F.array(*[F.lit(n) for n in (reversed(rounds) if restore else rounds)])
    return F.aggregate(order, values.cast("array<bigint>"), one_round)


def _numbers(values: list[Column], radices: tuple[int, ...], key: str, kind: str, restore: bool) -> Column:
    return permute(F.array(*values), F.array(*[F.lit(r).cast("long") for r in radices]), key, F.lit(kind), restore)


def _characters(text: Column, key: str, tweak: Column, restore: bool) -> Column:
    """Permute the ASCII letters and digits of `text`; each stays a digit, a small or a capital letter."""
    def inner(signs: Column) -> Column:
        first = F.transform(signs, lambda c: F.when(c <= "9", 48).when(c <= "Z", 65).otherwise(97))
        radices = F.transform(signs, lambda c: F.when(c <= "9", 10).otherwise(26).cast("long"))
        values = F.zip_with(signs, first, lambda c, low: F.ascii(c) - low)
        return _refill(text, LETTERS_AND_DIGITS, F.zip_with(
            permute(values, radices, key, tweak, restore), first, lambda x, low: F.char(x + low)))
    return _let(F.regexp_extract_all(text, F.lit(LETTERS_AND_DIGITS), F.lit(0)), inner)


def luhn_digit(body: Column) -> Column:
    """The check digit that belongs behind the digits of `body`."""
    weighted = F.transform(F.split(F.reverse(body), ""), lambda d, i: F.when(
        i % 2 == 0, d.cast("int") * 2 - F.when(d >= "5", 9).otherwise(0)).otherwise(d.cast("int")))
    return F.pmod(-F.aggregate(weighted, F.lit(0), lambda a, b: a + b), F.lit(10)).cast("string")


def _email(value: Column, key: str, restore: bool) -> Column:
    name, domain = F.substring_index(value, "@", 1), F.substring_index(value, "@", -1)
    return F.concat(_characters(name, key, F.concat(F.lit("email "), F.lower(domain)), restore), F.lit("@"), domain)


def _ipv4(value: Column, key: str, restore: bool) -> Column:
    octets = F.split(value, r"\.").cast("array<bigint>")
    moved = permute(octets, F.array_repeat(F.lit(256).cast("long"), 4), key, F.lit("ipv4"), restore)
    return F.array_join(moved.cast("array<string>"), ".")


def _date(value: Column, pattern: str, key: str, restore: bool) -> Column:
    day = F.date_diff(F.try_to_timestamp(value, F.lit(pattern)).cast("date"), F.lit(CYCLE_START).cast("date"))
    moved = _numbers([F.floor(day / CYCLE[1]), day % CYCLE[1]], CYCLE, key, "date", restore)
    text = _let(moved, lambda m: F.date_format(
        F.date_add(F.lit(CYCLE_START).cast("date"), (m[0] * CYCLE[1] + m[1]).cast("int")), pattern))
    return F.when(day.isNull(), value).otherwise(text)


def _ssn(value: Column, key: str, restore: bool) -> Column:
    """Areas 001 to 899 without 666, groups 01 to 99, serials 0001 to 9999."""
    area, group, serial = (F.split(value, "-")[i].cast("int") for i in range(3))
    moved = _numbers([area - 1 - (area > 666).cast("int"), group - 1, serial - 1], (898, 99, 9999), key, "ssn", restore)
    return _let(moved, lambda m: F.format_string("%03d-%02d-%04d", m[0] + 1 + (m[0] >= 665).cast("int"), m[1] + 1, m[2] + 1))


def _card(value: Column, key: str, restore: bool) -> Column:
    def inner(digits: Column) -> Column:
        first, body = F.substring(digits, 1, 1), F.substring(digits, F.lit(2), F.length(digits) - 2)
        moved = F.concat(first, _characters(body, key, F.concat(F.lit("card "), first), restore))
        number = _let(moved, lambda m: F.split(F.concat(m, luhn_digit(m)), ""))
        return F.when(luhn_digit(F.concat(first, body)) == F.right(digits, F.lit(1)), _refill(value, "[0-9]", number)).otherwise(value)
    return _let(F.regexp_replace(value, "[^0-9]", ""), inner)


def _phone(value: Column, key: str, restore: bool) -> Column:
    """Permute what follows the country code, the same way however the number is punctuated."""
    code = F.regexp_extract(value, rf"^(?:{COUNTRY}|1[ .-]?(?=\(|\d{{3}}[ .-]))", 0)
    rest = F.substring(value, F.length(code) + 1, F.length(value))
    digits = _characters(F.regexp_replace(rest, "[^0-9]", ""), key, F.lit("phone"), restore)
    return F.concat(code, _refill(rest, "[0-9]", F.split(digits, "")))


def pseudonym(value: Column, key: str, restore: bool = False) -> Column:
    """The pseudonym of one found value, or with `restore` the value of a pseudonym."""
    whole = lambda pattern: value.rlike(rf"\A(?:{pattern})\z")
    result = F.when(F.contains(value, F.lit("@")), _email(value, key, restore)).when(whole(IPV4), _ipv4(value, key, restore))
    for written, pattern in DATES.items():
        result = result.when(whole(pattern), _date(value, written, key, restore))
    return (result.when(whole(SSN), _ssn(value, key, restore)).when(whole(CARD), _card(value, key, restore))
            .otherwise(_phone(value, key, restore)))


def pseudonymise(docs: DataFrame, key: str, restore: bool = False) -> DataFrame:
    """`docs` with the personal data in `text` replaced, or with `restore` put back."""
    found = F.regexp_extract_all("text", F.lit(PERSONAL), F.lit(0))
    replaced = _let(found, lambda values: F.when(F.size(values) == 0, F.col("text")).otherwise(
        _refill(F.col("text"), PERSONAL, F.transform(values, lambda value: pseudonym(value, key, restore)))))
    return docs.withColumn("text", replaced)


def pseudonymous_documents(spark: SparkSession, tables_dir: str, key: str | None = None) -> DataFrame:
    """Every document with pseudonyms for personal data. Without a `key` a new one is drawn, so that
    values are linked within this result only and nobody can restore them."""
    docs = read_table(spark, tables_dir, "documents")
    return pseudonymise(docs, key or secrets.token_hex(32)).select("doc_id", "text")
