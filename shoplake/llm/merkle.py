"""Document fingerprints as Merkle trees over paragraphs and sections.

A text is cut after each line break, after each sentence that a space follows,
and after each full-width sentence mark. What is then still long is cut where its words
say so, and what has no spaces, such as code or logs in one line, where its letters do:
equal stretches are cut alike wherever they stand. Every such paragraph has a hash. A
section ends after a paragraph whose hash is divisible by ``SECTION_SIZE``, so text put in
or taken out leaves all other sections as they are. A section hashes its paragraphs, and
the root hashes the sections. Equal roots mean equal texts; where roots differ, the
differing sections and paragraphs show where the texts do.

Everything is a DataFrame expression: no text leaves the JVM.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PARAGRAPH_END = r"(?<=\n|[.!?] |[。！？｡])"
LONGEST = 128
BLOCK = 1 << 15
SECTION_SIZE = 16


def tree(text: Column) -> Column:
    """The struct of root, sections and paragraphs of a whole text; a null text is empty and has no paragraphs."""
    cut = F.filter(F.split(F.coalesce(text, F.lit("")), PARAGRAPH_END, -1), lambda p: p != "")
    short = _shortened(_shortened(cut, cut_at_words), cut_by_content)
    return F.transform(F.array(F.transform(short, lambda p: F.xxhash64(p))), _above)[0]


def _shortened(pieces: Column, cut: Callable[[Column], Column]) -> Column:
    return F.flatten(F.transform(pieces, lambda p: F.when(F.length(p) > LONGEST, cut(p)).otherwise(F.array(p))))


def cut_at_words(paragraph: Column) -> Column:
    """A long paragraph in pieces that begin with a word whose hash says so, one of six."""
    words = F.split(paragraph, "(?<= )", -1)
    marked = F.transform(words, lambda w: F.when((w != "") & (F.xxhash64(w) % 6 == 0), F.concat(F.lit("\n"), w)).otherwise(w))
    # A paragraph has no line break of its own but at its end.
    return F.regexp_extract_all(F.array_join(marked, ""), F.lit(r"[^\n]+(?:\n\z)?|\n\z"), F.lit(0))


def cut_by_content(paragraph: Column) -> Column:
    """A long paragraph in pieces of at most ``LONGEST`` characters.

    A cut stands where the hash of the four letters before it says so, in one
    place of 32, unless another such place is less than 16 letters ahead of it.
    Letters are looked at in blocks, so a very long paragraph needs little memory.
    """

    def marked(letters: Column) -> Column:
        # A line break marks a cut, as a paragraph has none of its own but at its end.
        def mark(letter: Column, at: Column) -> Column:
            chosen = F.xxhash64(*[F.when(at >= back, F.get(letters, at - back)) for back in range(1, 5)]) % 32 == 0
            return F.when(chosen, F.concat(F.lit("\n"), letter)).otherwise(letter)

        return F.array_join(F.transform(letters, mark), "")

    def pieces(block: Column) -> Column:
        every = F.transform(F.array(F.split(block, "", -1)), marked)[0]
        spaced = F.regexp_replace(every, r"\n(?!\z)(?<=\n[^\n]{0,15}\n)", "")
        return F.regexp_extract_all(spaced, F.lit(rf"[^\n]{{1,{LONGEST - 1}}}(?:\n\z)?|\n\z"), F.lit(0))

    return F.flatten(F.transform(F.regexp_extract_all(paragraph, F.lit(rf"(?s).{{1,{BLOCK}}}"), F.lit(0)), pieces))


def _above(paragraphs: Column) -> Column:
    ended = F.transform(paragraphs, lambda p: F.concat(p.cast("string"), F.when(p % SECTION_SIZE == 0, ";").otherwise(",")))
    sections = F.transform(F.filter(F.split(F.array_join(ended, ""), ";"), lambda s: s != ""), lambda s: F.md5(s.cast("binary")))
    return F.struct(F.md5(F.array_join(sections, ",").cast("binary")).alias("root"), sections.alias("sections"), paragraphs.alias("paragraphs"))


def as_text(fingerprint: Column) -> Column:
    """A fingerprint as ``root/sections/paragraphs``, hashes separated by commas."""
    paragraphs = F.transform(fingerprint["paragraphs"], lambda p: F.hex(p))
    return F.concat_ws("/", fingerprint["root"], F.array_join(fingerprint["sections"], ","), F.array_join(paragraphs, ","))


def likeness(a: Column, b: Column) -> Column:
    """1 for equal roots, else twice the shared distinct paragraphs over the distinct paragraphs of both."""
    sizes = F.size(F.array_distinct(a["paragraphs"])) + F.size(F.array_distinct(b["paragraphs"]))
    shared = F.size(F.array_intersect(a["paragraphs"], b["paragraphs"]))
    return F.when(a["root"] == b["root"], F.lit(1.0)).otherwise(F.coalesce(F.try_divide(2.0 * shared, sizes), F.lit(0.0)))


def changed_paragraphs(a: Column, b: Column) -> Column:
    """Positions (from 0) in ``b`` of the paragraphs that ``a`` doesn't have."""
    new = F.array_except(b["paragraphs"], a["paragraphs"])
    marked = F.transform(b["paragraphs"], lambda p, at: F.when(F.array_contains(new, p), at))
    return F.filter(marked, lambda at: at.isNotNull())


def with_next_text(docs: DataFrame, *, key: str = "doc_id") -> DataFrame:
    """``key``, ``text``, its ``tree``, ``next_text`` and ``next_tree`` in descending order of ``key``; the last row is followed by the first.

    Rows go to ranges of ``key`` whose borders are keys themselves. The row at
    the top of a range also visits the range above it, as the one that follows
    its last row, so no task needs to see all rows.
    """
    ranges = max(2, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    shares = [i / ranges for i in range(1, ranges)]
    found = docs.agg(F.percentile_approx(key, shares, 10 * ranges).alias("borders"), F.max(key).alias("top")).first()
    top = found["top"]
    borders = sorted({b for b in found["borders"] or [] if b < top})
    all_borders = F.array(*[F.lit(b) for b in borders]) if borders else F.array().cast("array<long>")
    own = F.size(F.filter(all_borders, lambda b: b < F.col("key")))
    above = F.when(F.array_contains(all_borders, F.col("key")), own + 1)
    around = F.when(F.col("key").eqNullSafe(F.lit(top)), F.lit(0))
    visits = F.array(*[F.struct(r.cast("int").alias("range"), F.lit(guest).alias("guest")) for r, guest in ((own, False), (above, True), (around, True))])
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(F.col(key).alias("key"), text.alias("text"), tree(text).alias("tree"))
    visiting = rows.select("key", "text", "tree", F.explode(F.filter(visits, lambda v: v["range"].isNotNull())).alias("visit"))
    descending = Window.partitionBy("visit.range").orderBy("visit.guest", F.desc_nulls_last("key"), "text")
    following = visiting.withColumn("next", F.lead(F.struct("text", "tree")).over(descending)).filter("not visit.guest")
    return following.select(F.col("key").alias(key), "text", "tree", F.col("next.text").alias("next_text"), F.col("next.tree").alias("next_tree"))


def compare_with_edits(docs: DataFrame, *, key: str = "doc_id") -> DataFrame:
    """Fingerprints of every whole text and of an edited one, and how alike they are.

    The edit replaces the last third of a text by as many characters from the
    start of the next text in descending order of ``key``. Returns ``key``,
    n_chars, edited (text), fingerprint, edited_fingerprint and next_fingerprint
    (trees). Null texts are empty; repeated rows follow each other.
    """
    pairs = with_next_text(docs, key=key)
    n_chars = F.length("text")
    third = F.floor(n_chars / 3).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n_chars - third), F.substring("next_text", F.lit(1), third))
    rows = pairs.select(key, n_chars.cast("long").alias("n_chars"), edited.alias("edited"), F.col("tree").alias("fingerprint"), "next_tree")
    return rows.select(
        key, "n_chars", "edited", "fingerprint", tree(F.col("edited")).alias("edited_fingerprint"), F.col("next_tree").alias("next_fingerprint")
    )
