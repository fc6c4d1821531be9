"""What customers buy together: frequent sets of products, and the products at the centre."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplake.session import checkpoint_root, partitions_for

# One task of a walk holds the scores or orders that this many order lines refer to.
LINES_PER_TASK = 1_000_000


def baskets_of(order_line: DataFrame) -> DataFrame:
    """Each order's different products, from lines with both ids."""
    return order_line.select("order_id", "product_id").dropna().distinct()


class PrefixTree:
    """Baskets as paths that share their beginnings, each node with the number of baskets through it."""

    def __init__(self, paths: Iterable[tuple[list[int], int]]):
        self.items, self.parents, self.counts = [-1], [-1], [0]
        self.nodes: dict[int, list[int]] = defaultdict(list)
        children: dict[tuple[int, int], int] = {}
        for path, count in paths:
            at = 0
            for item in path:
                node = children.setdefault((at, item), len(self.items))
                if node == len(self.items):
                    self.items.append(item)
                    self.parents.append(at)
                    self.counts.append(0)
                    self.nodes[item].append(node)
                self.counts[node] += count
                at = node

    def above(self, node: int) -> list[int]:
        """The items before a node, from the root down."""
        path = []
        while (node := self.parents[node]) > 0:
            path.append(self.items[node])
        return path[::-1]

    def frequent(self, need: int) -> Iterator[tuple[list[int], int]]:
        """Every set of items that at least ``need`` baskets hold, with their number."""
        totals = {item: sum(self.counts[n] for n in nodes) for item, nodes in self.nodes.items()}
        for item, total in totals.items():
            if total >= need:
                yield [item], total
                before = (([i for i in self.above(n) if totals[i] >= need], self.counts[n]) for n in self.nodes[item])
                for others, count in PrefixTree(before).frequent(need):
                    yield [*others, item], count


def product_sets(order_line: DataFrame, min_share: float = 0.001) -> DataFrame:
    """All sets of two or more products that at least ``min_share`` of all orders contain.

    Only products that are frequent themselves can be in such a set; there are at most
    as many as an order's average lines divided by ``min_share``. A basket keeps these, the most
    frequent first, and equal baskets are counted together. Each product then gets the
    beginnings of its baskets, without products that it seldom meets, and a task grows
    a tree from them. A set is found at its least frequent product alone, so best-sellers
    give no large trees.
    Columns: product_ids (ascending), orders, share.
    """
    baskets = baskets_of(order_line)
    total = baskets.agg(F.count_distinct("order_id")).first()[0]
    need = max(1, math.ceil(Fraction(str(min_share)) * total))
    products = baskets.groupBy("product_id").agg(F.count("*").alias("orders")).where(F.col("orders") >= need)
    ranked = products.select("product_id", F.row_number().over(Window.orderBy(F.desc("orders"), "product_id")).alias("nth"))
    kept = baskets.join(ranked, "product_id").groupBy("order_id").agg(F.array_sort(F.collect_set(F.struct("nth", "product_id"))).alias("items"))
    equal = kept.groupBy(F.col("items.product_id").alias("items")).agg(F.count("*").alias("orders"))
    paths = equal.select("items", "orders", F.posexplode("items").alias("at", "item")).where("at > 0")
    paths = paths.select("item", F.slice("items", F.lit(1), F.col("at")).alias("path"), "orders")
    pairs = paths.select("item", F.explode("path").alias("other"), "orders").groupBy("item", "other").agg(F.sum("orders").alias("orders"))
    partners = pairs.where(F.col("orders") >= need).groupBy("item").agg(F.collect_set("other").alias("partners"))
    narrow = paths.join(partners, "item").select("item", F.array_intersect("path", "partners").alias("path"), "orders").where(F.size("path") > 0)
    beginnings = narrow.groupBy("item", "path").agg(F.sum("orders").alias("orders"))

    def grow(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        item = key[0].as_py()
        tree = PrefixTree((path, n) for batch in batches for path, n in zip(batch["path"].to_pylist(), batch["orders"].to_pylist(), strict=True))
        for others, count in tree.frequent(need):
            yield pa.RecordBatch.from_pydict({"product_ids": [sorted([*others, item])], "orders": [count]})

    found = beginnings.groupBy("item").applyInArrow(grow, "product_ids array<long>, orders long")
    return found.withColumn("share", F.col("orders") / F.lit(total))


def one_step(by_product: DataFrame, by_order: DataFrame, scores: DataFrame, tasks: int) -> DataFrame:
    """What each product gets when all give their score to their orders in equal parts, and these to their products.

    The order lines are given twice, kept in ``tasks`` partitions by product and by order, and are not moved.
    """
    given = by_product.join(scores.hint("shuffle_hash"), "product_id").select("order_id", (F.col("score") / F.col("orders")).alias("given"))
    per_order = given.repartition(tasks, "order_id").groupBy("order_id").agg((F.sum("given") / F.count("*")).alias("passed"))
    return by_order.join(per_order.hint("shuffle_hash"), "order_id").groupBy("product_id").agg(F.sum("passed").alias("walked"))


def central_products(order_line: DataFrame, damping: float = 0.85, tolerance: float = 0.001) -> DataFrame:
    """How often an endless walk over shared orders visits each product, relative to the average product.

    A step goes to any product of any order of the last one, or with a chance of 1 -
    ``damping`` to any product at all. Scores solve a linear system whose steps have
    real eigenvalues between 0 and ``damping``, so the rounds are combined by Chebyshev's rule,
    which needs a fifth of them. They end when no score can be off by more than its ``tolerance``.
    Order lines stay where they are, once by product and once by order; only scores move between the two.
    Columns: product_id, score.
    """
    checkpoint_root(order_line.sparkSession)
    edges = baskets_of(order_line).checkpoint()
    scores = edges.groupBy("product_id").agg(F.count("*").alias("orders"))
    scores = scores.select("product_id", "orders", F.lit(1.0).alias("score"), F.lit(1.0).alias("before")).checkpoint()
    tasks = partitions_for(edges, LINES_PER_TASK)
    by_product, by_order = (edges.repartition(tasks, c).persist() for c in ("product_id", "order_id"))
    reach = damping / (2 - damping)
    weight = 1.0
    while True:
        walked = one_step(by_product, by_order, scores, tasks)
        step = 1 - damping + damping * F.col("walked")
        rounds = scores.join(walked, "product_id").withColumn("step", step).withColumn("next", (2 * F.col("step") - damping * F.col("score")) / (2 - damping))
        combined = weight * (F.col("next") - F.col("before")) + F.col("before")
        rounds = rounds.select("product_id", "orders", combined.alias("new"), "score", "step").checkpoint()
        # Measured per order of a product, a step shrinks every error by the damping at least.
        off = F.max(F.abs(F.col("step") - F.col("score")) / F.col("orders")) / (1 - damping)
        error, least = rounds.agg(off, F.min(F.col("score") / F.col("orders"))).first()
        if error is None or error <= tolerance * (least - error):
            by_product.unpersist()
            by_order.unpersist()
            return rounds.select("product_id", "score")
        weight = 2 / (2 - reach**2) if weight == 1 else 1 / (1 - reach**2 * weight / 4)
        scores = rounds.select("product_id", "orders", F.col("new").alias("score"), F.col("score").alias("before"))
