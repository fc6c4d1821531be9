"""Duplicate customers against every pair of accounts, compared one by one; the accounts are made up for the test."""

from __future__ import annotations

import datetime as dt
import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from shoplake.plans.duplicates import duplicate_customers, letters_used, meeting_places

ACCOUNT = "customer_id long, first_name string, last_name string, customer_street string, date_of_birth date"


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def all_pairs(accounts):
    """(first_id, second_id, name_edits, street_edits) of every matching pair."""
    found = []
    whole = [(n, f"{a} {b}".lower(), s.lower(), (d.day, d.month, d.year)) for n, a, b, s, d in accounts if None not in (n, a, b, s, d)]
    for (n, name, street, born), (m, other, way, day) in combinations(sorted(whole), 2):
        if sum(x == y for x, y in zip(born, day, strict=True)) >= 2:
            apart = edits(name, other), edits(street, way)
            if max(apart) <= 2:
                found.append((n, m, *apart))
    return found


def misspelt(text: str, chance: random.Random) -> str:
    for _ in range(chance.randint(0, 3)):
        at = chance.randint(0, len(text))
        text = text[:at] + chance.choice(["", "é", "x"]) + text[at + chance.randint(0, 1) :]
    return text


@pytest.mark.parametrize("crowd", [1000, 3])
def test_like_all_pairs(spark, crowd):
    chance = random.Random(4)
    people = [("Ann", "Lee", "Elm Rd 5"), ("Zoë", "Muñoz", "Calle Mayor 12"), ("Bartholomew", "Fitzgerald", "Long Station Road 118"), ("A", "B", "C")]
    rows = []
    for n in range(240):
        first, last, street = (misspelt(t, chance) for t in people[n % 4])
        rows.append((n, first, last, street.upper() if n % 5 == 0 else street, dt.date(chance.choice([1980, 1981]), chance.choice([1, 2]), chance.choice([3, 4]))))
    rows += [(500, None, "Lee", "Elm Rd 5", dt.date(1980, 1, 3)), (501, "Ann", "Lee", "Elm Rd 5", None), (None, "Ann", "Lee", "Elm Rd 5", dt.date(1980, 1, 3))]
    expected = all_pairs(rows)
    assert len(expected) > 100
    assert sorted(map(tuple, duplicate_customers(spark.createDataFrame(rows, ACCOUNT), crowd).collect())) == expected


def test_texts_are_not_copied_to_every_meeting_place(spark):
    rows = spark.createDataFrame([(1, "ann lee", "elm rd 5", dt.date(1980, 1, 3))], "id long, name string, street string, born date")
    rows = rows.withColumn("letters", letters_used(F.col("name"), F.col("street")))
    for side in meeting_places(rows, 1000):
        assert side.count() >= 9
        assert side.dtypes == [("key", "bigint"), ("id", "bigint"), ("letters", "bigint")]
