import re

import pytest
from pyspark.sql import functions as F

from ledgerlake.llm.pseudonyms import luhn_digit, permute, pseudonymise

# All names, numbers and addresses here are made up for the test.
KEY = "made-up test key"
TEXTS = [
    "Mail ann.lee7@mail.example.org or call +1 (217) 555-0143, card 4539578763621486.",
    "ann.lee7@mail.example.org again; 217.555.0143 is the same phone; 4539 5787 6362 1486 too.",
    "From 10.20.30.40 on 2024-02-29, that is 29.02.2024 or 02/29/2024; SSN 123-45-6789.",
    "+44 20 7946 0991 and x@y.example.com",
    "Not valid: 4539578763621487, 300.1.1.1, 2023-02-30, 000-12-3456, v1.2.3, 12345.",
    "", None, "no data at all", "1" * 5_000 + " " + "a" * 50_000 + "@", "a." * 20_000,
]


@pytest.fixture(scope="module")
def texts(spark):
    docs = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(TEXTS)] + [(None, TEXTS[0], None)],
                                 "doc_id long, text string, found string")
    return docs, [r.text for r in pseudonymise(docs, KEY).orderBy(F.col("doc_id").asc_nulls_last()).collect()]


def luhn_valid(number: str) -> bool:
    digits = [int(d) for d in reversed(number)]
    return sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits)) % 10 == 0


def test_values_change_within_their_format(texts):
    _, (first, second, third, fourth, *_) = texts
    name, phone, card = re.fullmatch(
        r"Mail ([a-z]{3}\.[a-z]{3}\d)@mail\.example\.org or call \+1 (\(\d{3}\) \d{3}-\d{4}), card (4\d{15})\.", first).groups()
    assert name != "ann.lee7" and phone != "(217) 555-0143" and card != "4539578763621486" and luhn_valid(card)
    digits = re.sub(r"\D", "", phone)
    assert second == (f"{name}@mail.example.org again; {digits[:3]}.{digits[3:6]}.{digits[6:]} is the same phone; "
                      f"{card[:4]} {card[4:8]} {card[8:12]} {card[12:]} too.")
    ip, y, m, d, *other, ssn = re.fullmatch(
        r"From ([\d.]+) on (\d{4})-(\d\d)-(\d\d), that is (\S+) or (\S+); SSN (\d{3}-\d\d-\d{4})\.", third).groups()
    assert other == [f"{d}.{m}.{y}", f"{m}/{d}/{y}"] and (y, m, d) != ("2024", "02", "29")
    assert ip != "10.20.30.40" and all(int(o) < 256 for o in ip.split(".")) and ssn != "123-45-6789"
    assert re.fullmatch(r"\+44 \d\d \d{4} \d{4} and [a-z]@y\.example\.com", fourth) and fourth != TEXTS[3]


def test_phone_numbers_in_common_spellings(spark):
    # Made-up numbers; the blanks, brackets and country codes are what is tested.
    same = ["217 555 0143", "+1 217 555 0143", "+12175550143", "1-217-555-0143", "+1 (217) 555-0143", "(217) 555-0143"]
    others = ["+7 495 123-45-67", "+74951234567", "+353 1 496 0123", "+442079460991", "+49 (0)30 1234567", "+47 22 12 34 56"]
    behind = [" 2024-02-29", " 02/29/2024", " 217 555 0143", " 123-45-6789", " 4539 5787 6362 1486", " 5"]
    written = same + others + ["+47 22 12 34 56" + b for b in behind]
    docs = spark.createDataFrame(list(enumerate(f"Call {t}, please" for t in written)), "doc_id long, text string")
    hidden = pseudonymise(docs, KEY)
    got = [r.text[5:-8] for r in hidden.orderBy("doc_id").collect()]
    assert [re.sub(r"\d", "0", t) for t in got] == [re.sub(r"\d", "0", t) for t in written]
    assert len({re.sub(r"\D", "", t)[-10:] for t in got[:6]}) == 1 and got[0] != same[0]
    assert [t.startswith(c) for t, c in zip(got[6:12], ["+7 ", "+7", "+353 ", "+44", "+49 ", "+47 "])] == [True] * 6
    assert got[6].replace(" ", "").replace("-", "") == got[7] and all(a != b for a, b in zip(got, written))
    assert all(t.startswith(got[11] + " ") and t[len(got[11]):] != b for t, b in zip(got[12:17], behind))
    assert sorted(pseudonymise(hidden, KEY, restore=True).collect()) == sorted(docs.collect())


def test_date_before_a_time(spark):
    times = ["2024-02-29T10:15:00Z", "2024-02-29t10:15+01:00", "2024-02-29 10:15", "2024-02-30T10:15:00Z"]
    docs = spark.createDataFrame(list(enumerate(times)), "doc_id long, text string")
    got = [r.text for r in pseudonymise(docs, KEY).orderBy("doc_id").collect()]
    assert got[0][:10] == got[1][:10] == got[2][:10] != "2024-02-29" and [t[10:] for t in got] == [t[10:] for t in times]
    assert got[3:] == times[3:]


def test_other_texts_stay(texts):
    assert texts[1][4:10] == TEXTS[4:] and texts[1][10] == texts[1][0]


def test_key_restores_everything(texts):
    docs, _ = texts
    back = pseudonymise(pseudonymise(docs, KEY), KEY, restore=True)
    assert back.columns == docs.columns
    assert sorted(back.collect(), key=str) == sorted(docs.collect(), key=str)


def test_permutation_hits_every_value_once(spark):
    cells = spark.range(7 * 11).select(F.array(F.floor(F.col("id") / 11), F.col("id") % 11).alias("v"))
    radices = F.array(F.lit(7).cast("long"), F.lit(11).cast("long"))
    got = {tuple(r.v) for r in cells.select(permute(F.col("v"), radices, KEY, F.lit("t")).alias("v")).collect()}
    assert got == {(a, b) for a in range(7) for b in range(11)}


def test_luhn_digit(spark):
    bodies = spark.range(200).select((F.col("id") * 7_919 + 1_000).cast("string").alias("body"))
    assert all(luhn_valid(r.body + r.digit) for r in bodies.select("body", luhn_digit(F.col("body")).alias("digit")).collect())


def test_empty_table(spark):
    assert pseudonymise(spark.createDataFrame([], "doc_id long, text string"), KEY).count() == 0
