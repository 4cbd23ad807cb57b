"""Mix sources to target weights by fitting each source's budget with whole documents.

A source's budget is a number of words. Whole repeats of the source cover most of it. The rest
is a subset-sum problem over the source's documents, counted by exact length: every length gives
the same share of its documents, and a bounded knapsack over the lengths closes the gap. Of each
length, the documents with the smallest seeded hashes are taken.

Memory: a source's table of lengths has at most sqrt(2 * words) rows, because distinct lengths
add up to no more than the words; the knapsack needs one entry per word of the longest document.

Defined results: a null text has size 0 and takes part without words; null is a source of its
own and comes last; rows that repeat a doc_id are taken or left together; ties of the hash are
settled by doc_id; an empty table gives no rows; an existing column of a new column's name is
replaced, other columns are kept.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.llm.text import documents, saved, words

MOST_REPEATS = 3
WEIGHTS = (1, 2, 3)
# Documents of one source and length that are ranked together.
RANKED_TOGETHER = 10_000


def subset_sum(sizes: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many items of each size to take so that their sum comes closest to budget."""
    taken, gap_items = np.zeros(len(sizes), np.int64), int(sizes.max(initial=0))
    for i in np.argsort(-sizes, kind="stable"):
        # Large sizes first, until one longest document's worth is left for the knapsack.
        if sizes[i]:
            taken[i] = min(counts[i], max(0, budget - gap_items) // sizes[i])
            budget -= taken[i] * sizes[i]
    # items[a] is the last item of a sum of a; sums are reached by items in their order.
    limit, parts = 2 * budget, []
    items = np.full(limit + 1, -1, np.int64)
    items[0] = 0
    for i in np.flatnonzero((sizes > 0) & (sizes <= limit) & (counts > taken)):
        left, times = min(counts[i] - taken[i], limit // sizes[i]), 1
        while left and items[budget] < 0:
            times = min(times, left)
            parts.append((i, times))
            step = times * sizes[i]
            if step <= limit:
                new = (items[step:] < 0) & (items[:-step] >= 0)
                items[step:][new] = len(parts)
            left, times = left - times, times * 2
        if items[budget] >= 0:
            break
    sums = np.flatnonzero(items >= 0)
    at = int(sums[np.abs(sums - budget).argmin()])
    while at:
        i, times = parts[items[at] - 1]
        taken[i] += times
        at -= times * sizes[i]
    return taken


def fit_budget(sizes: np.ndarray, counts: np.ndarray, target: float) -> tuple[int, np.ndarray]:
    """Whole repeats of a source, and how many documents of each size to take once more."""
    total = int((sizes * counts).sum())
    if not total:
        return 0, np.zeros(len(sizes), np.int64)
    repeats = min(MOST_REPEATS, int(target / total + 1e-12))
    budget = max(0, round(target) - repeats * total) if repeats < MOST_REPEATS else 0
    even = (counts * (budget / total)).astype(np.int64)
    return repeats, even + subset_sum(sizes, counts - even, budget - int((even * sizes).sum()))


def source_targets(sizes: DataFrame) -> DataFrame:
    """Words and target of each source.

    A target is its weight's share of all words but at most MOST_REPEATS times the source. What
    that leaves over goes to the others by weight. With sources ordered by limit over weight, and
    the first k at their limits, the others get x[k] words per unit of weight; the x that holds
    for all sources is the largest of these. The windows see one row per source.
    """
    each = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    order = Window.orderBy(F.col("source").asc_nulls_last())
    each = each.withColumn("source_key", F.row_number().over(order)).withColumn(
        "weight", F.array(*map(F.lit, WEIGHTS))[(F.col("source_key") - 1) % len(WEIGHTS)].cast("double"))
    limit = F.col("source_size") * F.lit(float(MOST_REPEATS))
    before = Window.orderBy(limit / F.col("weight"), "source_key").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy()
    left = F.sum("source_size").over(whole) - F.coalesce(F.sum(limit).over(before), F.lit(0.0))
    weights = F.sum("weight").over(whole) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    return each.withColumn("per_weight", left / weights).withColumn(
        "target", F.least(limit, F.max("per_weight").over(whole) * F.col("weight"))).drop("per_weight", "weight")


def mix(docs: DataFrame, seed: int = 7) -> DataFrame:
    """docs with size, source_size, target and repeats: how often the mix takes each document."""
    docs = docs.drop("size", "source_size", "target", "repeats")
    size, order = F.size(words(F.col("text"))).cast("bigint"), F.xxhash64(F.lit(seed), "doc_id")
    sizes = saved(docs.select("doc_id", "source", size.alias("size"), order.alias("order")), "sizes")
    targets = saved(source_targets(sizes), "targets")
    by_size = sizes.groupBy("source", "size").agg(F.count("*").alias("n"))

    def fitted(part: pd.DataFrame) -> pd.DataFrame:
        repeats, more = fit_budget(part["size"].to_numpy(), part["n"].to_numpy(), part["target"].iloc[0])
        return part[["source_key", "size", "n"]].assign(base=repeats, more=more)

    same = lambda a, b: a["source"].eqNullSafe(b["source"])
    plan = saved(by_size.join(targets, same(by_size, targets)).select("source_key", "size", "n", "target")
                 .groupBy("source_key").applyInPandas(
                     fitted, "source_key int, size bigint, n bigint, base int, more bigint")
                 .join(targets, "source_key"), "plan")

    # The hash up to which documents of a source and size are taken once more. Large groups are
    # ranked in parts of even width in the hash, each behind the number of documents before it.
    some = plan.where("more > 0").select("source", "size", "n", "more")
    share = F.col("order") / F.lit(2.0 ** 64) + 0.5
    ranked = sizes.join(some, same(sizes, some) & (sizes["size"] == some["size"])).select(
        some["source"], some["size"], "more", "order",
        F.floor(share * F.ceil(F.col("n") / RANKED_TOGETHER)).alias("part"))
    group = ["source", "size"]
    parts = ranked.groupBy(*group, "more", "part").agg(F.count("*").alias("n"))
    upto = F.sum("n").over(Window.partitionBy(*group).orderBy("part"))
    cut = parts.withColumn("upto", upto).where("upto >= more AND upto - n < more").select(
        *group, "part", (F.col("more") - F.col("upto") + F.col("n")).alias("rank"))
    within = ranked.alias("r").join(cut.alias("c"), F.expr(
        "r.source <=> c.source AND r.size = c.size AND r.part = c.part")).select("r.*", "c.rank")
    last = within.withColumn("place", F.row_number().over(Window.partitionBy(*group, "part").orderBy("order"))) \
        .where("place = rank").select(*group, F.col("order").alias("last"))
    plan = saved(plan.alias("p").join(last.alias("l"), F.expr("p.source <=> l.source AND p.size = l.size"), "left")
                 .select("p.source", "p.size", "source_size", "target", "base", "last"), "cuts").alias("p")

    return docs.select(F.struct("*").alias("row"), "source", size.alias("size"), order.alias("order")).alias("d").join(
        plan, F.expr("d.source <=> p.source AND d.size = p.size")).select(
        "d.row", "d.size", "source_size", "target",
        (F.col("base") + F.coalesce((F.col("d.order") <= F.col("last")).cast("int"), F.lit(0))).alias("repeats")).select(
        "row.*", "size", "source_size", "target", "repeats")


def mixed_rows(docs: DataFrame, seed: int = 7) -> DataFrame:
    """Each row of docs as often as the mix takes it."""
    return mix(docs.select("doc_id", "source", "text", F.struct("*").alias("row")), seed).select(
        "row", F.explode(F.expr("array_repeat(0, repeats)"))).select("row.*")


def mixed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each document the mix of all documents takes."""
    return mix(documents(spark, sf_dir).select("doc_id", "source", "text")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("repeats")).alias("taken"))
