"""Score documents for quality with a kernel ridge model over text statistics.

Random Fourier features approximate a Gaussian kernel over the standardised statistics. Each
partition sums its part of the normal equations, Spark adds the parts up, and the driver solves
one small system. The sums are kept by fold, so leaving a fold out is a subtraction: scores of
rows the solution has not seen then fit the isotonic curve that turns scores into probabilities.

Defined results: null and empty texts are scored like any text without words; labels other than
0 and 1 are ignored; repeated rows count each for itself; without any label, or with one kind
only, every score is the share of label 1 (0.5 without labels); an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.statistics import document_counts, features, text_features
from shoplens.llm.text import documents, held_out, saved

ACCEPTED_FROM = 0.7


@dataclass
class QualityModel:
    """Solved weights of the Fourier features, and the isotonic curve as points."""

    mean: np.ndarray
    scale: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    raw: np.ndarray
    calibrated: np.ndarray

    @property
    def learnt(self) -> bool:
        """False without labels of both kinds: all texts then have one score."""
        return bool(self.weights.any())

    def fourier(self, x: np.ndarray) -> np.ndarray:
        z = np.cos((x - self.mean) / self.scale @ self.directions + self.phases)
        return np.hstack([z * np.sqrt(2 / len(self.phases)), np.ones((len(x), 1))])

    def score(self, x: np.ndarray) -> np.ndarray:
        return np.interp(self.fourier(x) @ self.weights, self.raw, self.calibrated)


def isotonic(raw: np.ndarray, rows: np.ndarray, ones: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Never-falling shares of label 1 over ascending raw scores, by pooling adjacent violators."""
    blocks: list[list[float]] = []
    for x, n, k in zip(raw, rows, ones):
        blocks.append([x, x, n, k])
        while len(blocks) > 1 and blocks[-2][3] * blocks[-1][2] >= blocks[-1][3] * blocks[-2][2]:
            _, last, n, k = blocks.pop()
            blocks[-1][1:] = [last, blocks[-1][2] + n, blocks[-1][3] + k]
    points = [(x, k / n) for first, last, n, k in blocks for x in dict.fromkeys((first, last))]
    return np.array([p[0] for p in points]), np.array([p[1] for p in points])


def fit_quality_model(counts: DataFrame, labels: DataFrame, n_features: int = 128, width: float = 2.0,
                      ridge: float = 0.01, folds: int = 4, bins: int = 1000, seed: int = 7) -> QualityModel:
    """Fit on every row of counts whose doc_id has a label in labels (doc_id, quality).

    width is the kernel's, in standard deviations of the statistics; ridge is per labelled row.
    """
    stats = features()
    rows = saved(counts.join(labels.where(F.col("quality").isin(0, 1)).select("doc_id", "quality"), "doc_id")
                 .select(F.array(*stats.values()).alias("x"), F.col("quality").cast("double").alias("y"),
                         F.pmod(F.xxhash64("doc_id"), F.lit(folds)).cast("int").alias("fold")), "labelled")
    size = len(stats)
    moments = rows.agg(F.count("y"), F.avg("y"), *(F.avg(F.col("x")[i]) for i in range(size)),
                       *(F.stddev_pop(F.col("x")[i]) for i in range(size))).first()
    rng = np.random.default_rng(seed)
    model = QualityModel(np.array(moments[2:2 + size], float), np.array(moments[2 + size:], float),
                         rng.normal(size=(size, n_features)) / width / np.sqrt(size / 4),
                         rng.uniform(0, 2 * np.pi, n_features), np.zeros(n_features + 1),
                         np.zeros(1), np.array([0.5 if moments[1] is None else moments[1]]))
    if moments[1] in (None, 0.0, 1.0):
        model.mean, model.scale = np.zeros(size), np.ones(size)
        return model
    model.scale = np.where(model.scale > 1e-9, model.scale, 1.0)

    def summed(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((folds, n_features + 1, n_features + 2))
        for part in parts:
            z = model.fourier(np.stack(part["x"]))
            for k in range(folds):
                own = (part["fold"] == k).to_numpy()
                total[k] += z[own].T @ np.column_stack([z[own], part["y"].to_numpy()[own]])
        yield pd.DataFrame({"fold": np.repeat(np.arange(folds), n_features + 1),
                            "line": np.tile(np.arange(n_features + 1), folds),
                            "sums": list(total.reshape(-1, n_features + 2))})

    def added(part: pd.DataFrame) -> pd.DataFrame:
        return part.iloc[:1].assign(sums=[np.sum(np.stack(part["sums"]), axis=0)])

    kind = "fold int, line int, sums array<double>"
    # One row per fold and feature, whatever the number of documents.
    lines = rows.mapInPandas(summed, kind).groupBy("fold", "line").applyInPandas(added, kind).collect()
    equations = np.zeros((folds, n_features + 1, n_features + 2))
    for line in lines:
        equations[line.fold, line.line] = line.sums
    solve = lambda a: np.linalg.solve(a[:, :-1] + np.eye(len(a)) * ridge * max(1.0, a[-1, -2]) / n_features, a[:, -1])
    unseen = np.stack([solve(equations.sum(axis=0) - equations[k]) for k in range(folds)])
    model.weights = solve(equations.sum(axis=0))

    def binned(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            raw = (model.fourier(np.stack(part["x"])) * unseen[part["fold"]]).sum(axis=1)
            yield pd.DataFrame({"bin": np.round(np.clip(raw, -1, 2) * bins).astype(int), "y": part["y"]})

    curve = rows.mapInPandas(binned, "bin int, y double").groupBy("bin").agg(
        F.count("y").alias("n"), F.sum("y").alias("ones")).orderBy("bin").collect()
    model.raw, model.calibrated = isotonic(*(np.array([r[i] for r in curve], float) for i in range(3)))
    model.raw = model.raw / bins
    return model


def quality_score(model: QualityModel) -> Column:
    """The probability of label 1, for a table with the counts of its texts."""
    @F.pandas_udf("double")
    def score(x: pd.Series) -> pd.Series:
        return pd.Series(model.score(np.stack(x)) if len(x) else np.zeros(0))

    return score(F.array(*features().values()))


def accepted(docs: DataFrame, model: QualityModel) -> DataFrame:
    """The rows of docs whose text scores at least ACCEPTED_FROM.

    Python gets the texts alone and gives back one flag for each.
    """
    @F.arrow_udf("boolean")
    def good(text: pa.Array) -> pa.Array:
        return pa.array(model.score(text_features(text)) >= ACCEPTED_FROM)

    return docs.where(good("text"))


def scored_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality scores of all documents, learnt from three quarters of the labelled ones."""
    counts = saved(document_counts(documents(spark, sf_dir)), "counts")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    model = fit_quality_model(counts, labels.where(~held_out(F.col("doc_id"), 4, 2)))
    return counts.select("doc_id", held_out(F.col("doc_id"), 4, 2).alias("held_out"),
                         quality_score(model).alias("score")).withColumn(
        "predicted", F.when(F.col("score") >= ACCEPTED_FROM, 1).otherwise(0))
