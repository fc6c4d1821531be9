"""Secrets in texts, told apart by how many owners and documents share them.

Patterns find candidates in every text. Over the whole corpus, each candidate's
hash is then counted by distinct documents and distinct owners. A credential
that many owners publish, or one owner in very many documents, is an example that
people copy; one that few documents of a single owner hold looks live.

Everything is a DataFrame expression: no text leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.session import checkpoint_root

ASSIGNMENT = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""

# Kind, whether it is always reported, pattern, group that holds the secret, and the fewest characters of that group.
# Tokens with a provider's prefix are reported only if owner-specific.
KINDS = (
    ("assign", True, ASSIGNMENT, 2, 6),
    ("access", True, r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", True, r"[0-9a-f]+", 0, 24),
    ("provider", False, r"(?:gh[opsru]_|glpat-|xox[abprs]-|sk-|sk_live_|AIza)[A-Za-z0-9_-]+", 0, 20),
)
# A text without this has no match of the kind, which is quicker to see than to list all short matches.
HINTS = {
    "assign": r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]""",
    "access": r"AKIA[A-Z0-9]{16}",
    "hex": r"[0-9a-f]{24}",
    "provider": r"(?:gh[opsru]_|glpat-|xox[abprs]-|sk-|sk_live_|AIza)[A-Za-z0-9_-]{12}",
}
SPAN = "array<struct<start:int,rank:int,end:int,kind:string,base:boolean,secret_start:int,hash:bigint>>"


def spans_of(text: Column, rank: int) -> Column:
    """The spans of one kind in a text, leftmost and non-overlapping, in code points."""
    kind, base, pattern, group, least = KINDS[rank]
    between, found = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), 0)
    secret = F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    pieces = F.arrays_zip(between.alias("between"), found.alias("found"), secret.alias("secret"))

    def step(state: Column, piece: Column) -> Column:
        start = state["at"] + F.length(piece["between"])
        end = start + F.length(piece["found"])
        span = F.struct(
            start.alias("start"),
            F.lit(rank).alias("rank"),
            end.alias("end"),
            F.lit(kind).alias("kind"),
            F.lit(base).alias("base"),
            (end - F.length(piece["secret"])).alias("secret_start"),
            F.xxhash64(piece["secret"]).alias("hash"),
        )
        long_enough = F.length(piece["secret"]) >= least
        return F.struct(end.alias("at"), F.when(long_enough, F.concat(state["spans"], F.array(span))).otherwise(state["spans"]).alias("spans"))

    empty = F.from_json(F.lit("[]"), SPAN)
    whole = F.filter(pieces, lambda p: p["found"].isNotNull())
    listed = F.aggregate(whole, F.struct(F.lit(0).alias("at"), empty.alias("spans")), step)["spans"]
    return F.when(text.rlike(HINTS[kind]), listed).otherwise(empty)


def find_secrets(docs: DataFrame, *, key: str = "doc_id", owner: str = "source", example_owners: int = 5, example_documents: int = 1000) -> DataFrame:
    """``key`` and all ``spans`` of every row: start, end, kind, secret_start, owners, documents and live.

    A secret with fewer than ``example_owners`` owners and ``example_documents``
    documents is ``live``; others are copied examples. Provider tokens are listed only if live. Null texts have no
    spans, a null owner counts as one owner, and repeated rows each get their
    spans but count as one document. Other columns of ``docs`` are ignored.
    """
    checkpoint_root(docs.sparkSession)
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        F.monotonically_increasing_id().alias("row"),
        F.col(key).alias("key"),
        F.coalesce(F.col(owner).cast("string"), F.lit("")).alias("owner"),
        F.concat(*[spans_of(text, rank) for rank in range(len(KINDS))]).alias("found"),
    ).checkpoint()
    found = rows.select("row", "key", "owner", F.explode("found").alias("span"))
    # Distinct at each step, so a secret copied a million times is folded before the shuffle that counts it.
    held = found.groupBy(F.col("span.hash").alias("hash"), "owner", "key").agg(F.lit(1).alias("n"))
    by_owner = held.groupBy("hash", "owner").agg(F.sum("n").alias("documents"))
    owners = by_owner.groupBy("hash").agg(F.count("*").alias("owners"), F.sum("documents").alias("documents"))
    live = (F.col("owners") < example_owners) & (F.col("documents") < example_documents)
    span = F.struct("span.start", "span.rank", "span.end", "span.kind", "span.base", "span.secret_start", "owners", "documents", live.alias("live"))
    rated = found.join(owners, found["span.hash"] == owners["hash"]).select("row", span.alias("span")).filter("span.base or span.live")
    listed = rated.groupBy("row").agg(F.sort_array(F.collect_list("span")).alias("spans"))
    return rows.select("row", "key").join(listed, "row", "left").select(F.col("key").alias(key), F.coalesce("spans", F.array()).alias("spans"))


def redact(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """The text with the secret of each live span replaced; ``spans`` are in order of their start."""

    def step(state: Column, span: Column) -> Column:
        start = F.greatest(span["secret_start"], state["at"])
        more = F.concat(state["out"], F.substring(text, state["at"] + 1, start - state["at"]), F.lit(mark))
        return F.when(span["end"] > state["at"], F.struct(span["end"].alias("at"), more.alias("out"))).otherwise(state)

    live = F.sort_array(F.transform(F.filter(spans, lambda s: s["live"]), lambda s: F.struct(s["secret_start"].alias("secret_start"), s["end"].alias("end"))))
    done = F.aggregate(live, F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), step)
    return F.when(F.size(live) > 0, F.concat(done["out"], F.substring(text, done["at"] + 1, F.length(text)))).otherwise(text)
