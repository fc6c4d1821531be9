"""Customers who probably have two accounts: alike in name, street and birth date but for typos."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.functions.typed import clean_text, parse_day_first
from shoplake.operators.dedup import first_row_per_key
from shoplake.session import checkpoint_root

# Texts at most this many edits apart match. The cuts below rest on it.
EDITS = 2


def typed_accounts(shopper: DataFrame) -> DataFrame:
    """One row per customer id with names, street and birth date."""
    texts = ["first_name", "last_name", "customer_street"]
    rows = shopper.where(F.col("customer_id").isNotNull()).select("customer_id", "line_no", *texts, "date_of_birth")
    first = first_row_per_key(rows, ["customer_id"])
    return first.select("customer_id", *[clean_text(c).alias(c) for c in texts], parse_day_first("date_of_birth").alias("date_of_birth"))


def _piece(text: Column, length: Column, part: int, shift: int = 0) -> Column:
    """A hash of one third of a text of ``length``, looked for ``shift`` places further right."""
    begin, end = (F.floor(length * n / 3).cast("int") for n in (part, part + 1))
    return F.xxhash64(length, F.lit(part), F.substring(text, begin + shift + 1, end - begin))


def thirds(text: Column) -> Column:
    """The three pieces of a text under which it is found."""
    return F.array(*[_piece(text, F.length(text), part) for part in range(3)])


def places_to_look(text: Column) -> Column:
    """The pieces of all texts up to two letters shorter that can be two edits away.

    Two edits leave one third untouched. If that is the first, it stands where it was;
    if only the last, it is as far from the end as before; if the middle one, at
    most one edit lies on either side of it.
    """
    looks = []
    for longer in range(EDITS + 1):
        shifts = [(0, 0), *[(1, s) for s in (-1, 0, 1) if abs(s - longer) <= 1], (2, longer)]
        looks += [_piece(text, F.length(text) - longer, part, shift) for part, shift in shifts]
    return F.array(*looks)


def letters_used(name: Column, street: Column) -> Column:
    """The different letters of both texts, one bit each. An edit changes two bits at most."""

    def bits(text: Column, first: int, number: int) -> Column:
        letters = F.filter(F.split(text, ""), lambda c: c != "")
        one = F.lit(1).cast("long")
        return F.aggregate(letters, F.lit(0).cast("long"), lambda all_, c: all_.bitwiseOR(F.call_function("shiftleft", one, F.ascii(c) % number + first)))

    return bits(name, 0, 27).bitwiseOR(bits(street, 27, 37))


def _marked(pieces: Column, way: int) -> Column:
    return F.transform(pieces, lambda piece: F.xxhash64(F.lit(way), piece))


def meeting_places(rows: DataFrame, crowd: int) -> tuple[DataFrame, DataFrame]:
    """The places where accounts are found, and those where they look for others: key, id, letters.

    An account has dozens of them, so its texts stay behind.
    """
    parts = [F.dayofmonth("born"), F.month("born"), F.year("born")]
    dates = F.array(*[F.xxhash64(F.lit(n), *two) for n, two in enumerate(combinations(parts, 2))])
    name, street = F.col("name"), F.col("street")

    def keyed(pieces: Column, *further: Column) -> DataFrame:
        streets = F.concat(*map(_marked, further, range(2))).alias("streets")
        places = rows.select("id", "letters", dates.alias("dates"), pieces.alias("pieces"), streets)
        places = places.withColumn("date", F.explode("dates")).withColumn("piece", F.explode("pieces"))
        return places.select(F.xxhash64("date", "piece").alias("key"), "id", "letters", "streets")

    # Either street may be the longer one, so each side is found by the other and looks for it.
    found_under = keyed(thirds(name), thirds(street), places_to_look(street))
    looking = keyed(places_to_look(name), places_to_look(street), thirds(street))
    # At most one key in a hundredth as many as accounts is crowded, so all tasks can hold them.
    crowded = F.broadcast(found_under.groupBy("key").count().where(F.col("count") > crowd).select("key", F.lit(True).alias("crowded")))

    def spread(side: DataFrame) -> DataFrame:
        keys = F.when(F.col("crowded"), F.transform("streets", lambda s: F.xxhash64("key", s))).otherwise(F.array("key"))
        return side.join(crowded, "key", "left").select(F.explode(keys).alias("key"), "id", "letters")

    return spread(found_under), spread(looking)


def duplicate_customers(accounts: DataFrame, crowd: int = 1000) -> DataFrame:
    """All pairs of accounts with names and streets at most two edits apart and two of day, month and year of birth in common.

    Accounts meet only where they share a third of a name and two parts of the birth
    date. Where more than ``crowd`` do, as under a common placeholder, they must also
    share a third of the street. Those that meet and use nearly the same letters are
    compared. No matching pair is missed. Case doesn't matter; accounts that miss a value match none.
    Columns: first_id (the smaller), second_id, name_edits, street_edits.
    """
    checkpoint_root(accounts.sparkSession)
    name = F.lower(F.concat(F.col("first_name"), F.lit(" "), F.col("last_name")))
    rows = accounts.select(F.col("customer_id").alias("id"), name.alias("name"), F.lower("customer_street").alias("street"), F.col("date_of_birth").alias("born"))
    rows = rows.dropna().withColumn("letters", letters_used(F.col("name"), F.col("street"))).checkpoint()

    found, looking = (side.alias(way) for side, way in zip(meeting_places(rows, crowd), "ab", strict=True))
    alike = F.bit_count(F.col("a.letters").bitwiseXOR(F.col("b.letters"))) <= 2 * 2 * EDITS
    # Planned by the size of the table, either side could be taken for small enough to send to all tasks.
    met = found.hint("merge").join(looking, (F.col("a.key") == F.col("b.key")) & (F.col("a.id") != F.col("b.id")) & alike)
    met = met.select(F.least("a.id", "b.id").alias("first_id"), F.greatest("a.id", "b.id").alias("second_id")).distinct()

    a, b = (rows.select(*[F.col(c).alias(f"{way}_{c}") for c in ("id", "name", "street", "born")]) for way in "ab")
    pairs = met.join(a, F.col("first_id") == F.col("a_id")).join(b, F.col("second_id") == F.col("b_id"))
    shared = sum(F.when(part("a_born") == part("b_born"), 1).otherwise(0) for part in (F.dayofmonth, F.month, F.year))
    edits = [F.levenshtein(f"a_{c}", f"b_{c}", EDITS) for c in ("name", "street")]
    pairs = pairs.where((shared >= 2) & (edits[0] >= 0) & (edits[1] >= 0))
    return pairs.select("first_id", "second_id", edits[0].alias("name_edits"), edits[1].alias("street_edits")).distinct()
