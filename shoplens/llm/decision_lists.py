"""Quality rules learnt from labels and written as one Spark conditional expression.

Sequential covering: grow a conjunction of thresholds that separates one class, condition by
condition, on two thirds of the examples still uncovered; prune it on the other third; keep it
if it holds there; take the examples it covers away; repeat. The ordered rules become
CASE WHEN ... THEN false ... ELSE true, which people can read and Spark runs without Python.

Defined results: null and empty texts have no words and fail the base rules; null labels are
ignored; a missing or one-sided set of labels gives no rules, so every document that passes
the base rules is kept; repeated rows are judged each for itself; an empty table gives no rows.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.statistics import document_counts, features
from shoplens.llm.text import documents, saved

# A condition: name of a statistic, ">=" or "<=", threshold. A rule: conditions that all hold.
Condition = tuple[str, str, float]


def holds(x: dict[str, np.ndarray], rule: list[Condition]) -> np.ndarray:
    """Which examples a rule covers."""
    out = np.ones(len(next(iter(x.values()))), bool)
    for name, sign, at in rule:
        out &= x[name] >= at if sign == ">=" else x[name] <= at
    return out


def precision(bad: np.ndarray, covered: np.ndarray) -> float:
    """Share of the class among covered examples, drawn towards a half for few of them."""
    return (bad[covered].sum() + 1) / (covered.sum() + 2)


def grow(x: dict[str, np.ndarray], bad: np.ndarray, longest: int, cuts: int) -> list[Condition]:
    """Add the condition with the largest information gain until only the class is covered."""
    rule: list[Condition] = []
    covered = np.ones(len(bad), bool)
    while len(rule) < longest and not bad[covered].all():
        base, best = np.log2(precision(bad, covered)), (0.0, None)
        for name, values in x.items():
            own = np.unique(values[covered])
            middles = (own[1:] + own[:-1]) / 2
            for at in np.unique(np.quantile(middles, np.linspace(0, 1, cuts))) if len(middles) else ():
                for sign in (">=", "<="):
                    now = covered & (values >= at if sign == ">=" else values <= at)
                    gain = bad[now].sum() * (np.log2(precision(bad, now)) - base)
                    if gain > best[0] + 1e-9:
                        best = (gain, (name, sign, float(at)))
        if best[1] is None:
            break
        rule.append(best[1])
        covered &= holds(x, rule[-1:])
    return rule


def prune(rule: list[Condition], x: dict[str, np.ndarray], bad: np.ndarray) -> list[Condition]:
    """Drop the last conditions as long as the rule then does no worse on examples it has not seen."""
    worth = lambda r: 2 * bad[c].sum() - c.sum() if (c := holds(x, r)).any() else 0
    return max((rule[:n] for n in range(len(rule), 0, -1)), key=worth, default=[])


def learn_rules(x: dict[str, np.ndarray], bad: np.ndarray, least_precision: float = 0.9, longest: int = 4,
                cuts: int = 32, most_rules: int = 20, seed: int = 7) -> list[list[Condition]]:
    """Ordered rules for the examples marked bad."""
    rng, rules, left = np.random.default_rng(seed), [], np.ones(len(bad), bool)
    while len(rules) < most_rules and bad[left].any() and not bad[left].all():
        growing = left & (rng.random(len(bad)) < 2 / 3)
        part = lambda own: ({name: v[own] for name, v in x.items()}, bad[own])
        if not bad[growing].any():
            break
        rule = prune(grow(*part(growing), longest, cuts), *part(left & ~growing))
        covered = left & holds(x, rule) if rule else np.zeros(len(bad), bool)
        if not covered.any() or precision(bad, covered) < least_precision:
            break
        rules.append(rule)
        left &= ~covered
    return rules


def rules_expression(rules: list[list[Condition]]) -> str:
    """The rules in order as SQL: false for a text that one of them covers, true for others."""
    lines = [" AND ".join(f"{name} {sign} {at!r}D" for name, sign, at in rule) for rule in rules]
    return f"CASE {' '.join(f'WHEN {x} THEN false' for x in lines)} ELSE true END" if lines else "true"


def fit_rules(counts: DataFrame, labels: DataFrame, most_examples: int = 20_000) -> str:
    """Learn from the labelled rows of counts, of which a hash picks about most_examples."""
    labelled = labels.where(F.col("quality").isin(0, 1)).select("doc_id", "quality")
    share = int(min(1.0, most_examples / max(1, labelled.count())) * (1 << 30))
    picked = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < share)
    stats = features()
    rows = counts.join(picked, "doc_id").select("doc_id", "quality", *(c.alias(n) for n, c in stats.items())) \
        .toPandas().sort_values(["doc_id", "quality"])
    if not len(rows):
        return rules_expression([])
    return rules_expression(learn_rules({n: rows[n].to_numpy(float) for n in stats},
                                        rows["quality"].to_numpy() == 0))


def base_failed() -> Column:
    """Fewer than 50 words, or more than half of them in repeated three-word windows."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def judged_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Base counts of all documents, and whether the base rules and the learnt rules keep them."""
    counts = saved(document_counts(documents(spark, sf_dir)), "counts")
    keep = fit_rules(counts, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    judged = counts.select("*", *(c.alias(n) for n, c in features().items()))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         base_failed().alias("base_failed"), (~base_failed() & F.expr(keep)).alias("kept"))
