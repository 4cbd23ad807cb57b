"""Identify languages in two steps: first the family, then the language within it.

Texts become shares of hashed runs of one to three letters. Linear support vector machines, one
for each pair of families, vote for a family; those of each pair of its languages then vote for
a language. All machines are applied in one pass over the texts.

Defined results: und for a null text, a text without letters, or when nothing could be learnt,
with score 0; ties in votes go to the larger sum of margins; rows with a null lang or text are
not learnt from; repeated rows are judged each for itself; an empty table gives no rows.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.text import documents, held_out

# Families of languages by ISO 639-1 code; a language that is not listed is its own family.
FAMILIES = {
    "germanic": "af da de en is nl no sv", "romance": "ca es fr gl it pt ro",
    "slavic": "be bg cs hr mk pl ru sk sl sr uk", "baltic": "lt lv", "uralic": "et fi hu",
    "indo_aryan": "bn gu hi mr ne pa ur", "dravidian": "kn ml ta te", "semitic": "ar he mt", "turkic": "az kk tr uz",
}
FAMILY = {lang: family for family, langs in FAMILIES.items() for lang in langs.split()}
SIZE, SLICE_CHARS = 2048, 1 << 21


@lru_cache(maxsize=1)
def letters() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(sys.maxunicode + 1)), bool, sys.maxunicode + 1)


def letter_runs(texts: pa.Array) -> Iterator[np.ndarray]:
    """Rows of SIZE shares for slices of the texts; a text without letters has zeros only."""
    texts = pc.utf8_lower(pc.fill_null(texts, "").cast(pa.large_string()))
    slices = np.cumsum(pc.utf8_length(texts).to_numpy() + 2) // SLICE_CHARS
    for rows in np.split(np.arange(len(texts)), np.flatnonzero(np.diff(slices)) + 1):
        own = [f" {x} " for x in texts.take(pa.array(rows)).to_pylist()]
        chars = np.frombuffer("".join(own).encode("utf-32-le", "replace"), np.uint32)
        doc = np.repeat(np.arange(len(own)), [len(x) for x in own])
        letter = letters()[chars]
        # All other characters are one mark for a word's edge. Runs hold a letter, those of three in the middle.
        runs = chars = np.where(letter, chars, 0).astype(np.uint64) + np.uint64(1)
        counts = np.zeros(len(own) * SIZE)
        for n, wanted in enumerate((letter, letter[1:] | letter[:-1], letter[1:-1])):
            runs = runs[:-1] * np.uint64(0x9E3779B97F4A7C15) + chars[n:] if n else runs
            place = (runs[wanted] * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(53)).astype(np.int64)
            counts += np.bincount(doc[:len(runs)][wanted] * SIZE + place, minlength=len(counts))
        counts = counts.reshape(-1, SIZE)
        yield np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))


def support_vectors(x: np.ndarray, y: np.ndarray, penalty: float = 1e-4, steps: int = 150) -> np.ndarray:
    """Weights (the last one is the offset) of least squared hinge loss, by accelerated descent."""
    x = np.hstack([x, np.ones((len(x), 1))])
    weight = np.where(y > 0, 0.5 / (y > 0).sum(), 0.5 / (y < 0).sum())
    rate = 1 / (2 * np.linalg.norm(x, axis=1).max() ** 2 + penalty)
    w = ahead = np.zeros(x.shape[1])
    for k in range(steps):
        slack = np.maximum(0, 1 - y * (x @ ahead))
        new = ahead - rate * (penalty * ahead - 2 * x.T @ (weight * y * slack))
        w, ahead = new, new + k / (k + 3) * (new - w)
    return w


def machines(x: np.ndarray, names: np.ndarray) -> tuple[list[str], np.ndarray]:
    """One machine for each pair of names, in the order of combinations()."""
    known = sorted(set(names))
    rows = [support_vectors(x[own := (names == a) | (names == b)], np.where(names[own] == a, 1.0, -1.0))
            for a, b in combinations(known, 2)]
    return known, np.array(rows).reshape(-1, SIZE + 1)


def vote(x: np.ndarray, known: list[str], weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The index with most votes for each row, and how sure its closest duel was (0.5 to 1)."""
    margins = x @ weights[:, :-1].T + weights[:, -1]
    votes, closest = np.zeros((len(x), len(known))), np.full((len(x), len(known)), np.inf)
    for k, (a, b) in enumerate(combinations(range(len(known)), 2)):
        for name, margin in ((a, margins[:, k]), (b, -margins[:, k])):
            votes[:, name] += (margin > 0) + 1e-3 * np.tanh(margin)
            closest[:, name] = np.minimum(closest[:, name], margin)
    best = votes.argmax(axis=1)
    margin = closest[np.arange(len(x)), best]
    return best, 1 / (1 + np.exp(-np.clip(4 * margin, 0, 50)))


def fit_languages(docs: DataFrame, most_examples: int = 4000) -> dict:
    """Machines for families and for languages, from about most_examples rows of text and lang.

    A hash of doc_id picks the same number of documents of each language where there are enough.
    """
    usable = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("doc_id", "text", "lang")
    sizes = {r.lang: r.n for r in usable.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    share = F.create_map(*(F.lit(v) for lang, n in sizes.items()
                           for v in (lang, min(1.0, most_examples / len(sizes) / n)))) if sizes else None
    picked = usable.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / (1 << 30) < share[F.col("lang")]) \
        if sizes else usable

    def shares(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for x in letter_runs(batch.column("text")) if len(batch) else ():
                yield pa.RecordBatch.from_arrays(
                    [batch.column("lang").slice(at, len(x)), pa.array([r.tobytes() for r in x.astype("f4")])],
                    names=["lang", "x"])
                at += len(x)

    rows = picked.mapInArrow(shares, "lang string, x binary").toPandas()
    x = np.frombuffer(b"".join(map(bytes, rows["x"])), "f4").reshape(-1, SIZE).astype(float)
    langs = rows["lang"].to_numpy()[x.any(axis=1)]
    x = x[x.any(axis=1)]
    families = np.array([FAMILY.get(v, v) for v in langs])
    model = {"families": machines(x, families), "languages": {}}
    for family in model["families"][0]:
        model["languages"][family] = machines(x[families == family], langs[families == family])
    return model


def identify(x: np.ndarray, model: dict) -> tuple[np.ndarray, np.ndarray]:
    """Language and score of each row of letter shares."""
    langs, scores = np.full(len(x), "und", object), np.zeros(len(x))
    rows = np.flatnonzero(x.any(axis=1))
    if not model["families"][0] or not len(rows):
        return langs, scores
    family, sure = vote(x[rows], *model["families"])
    for k, name in enumerate(model["families"][0]):
        own = rows[family == k]
        best, score = vote(x[own], *model["languages"][name])
        langs[own] = np.array(model["languages"][name][0], object)[best]
        scores[own] = score * sure[family == k]
    return langs, scores


def with_language(docs: DataFrame, model: dict) -> DataFrame:
    """doc_id, lang_pred and score for every row."""
    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [identify(x, model) for x in letter_runs(batch.column("text"))] if len(batch) else []
            if found:
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), pa.array(np.concatenate([f[0] for f in found]), pa.string()),
                     pa.array(np.concatenate([f[1] for f in found]))], names=["doc_id", "lang_pred", "score"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        judged, "doc_id bigint, lang_pred string, score double")


def identified_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of all documents, learnt from four fifths of those that name theirs."""
    docs = documents(spark, sf_dir)
    model = fit_languages(docs.where(~held_out(F.col("doc_id"), 5, 0)))
    return with_language(docs, model).select("doc_id", held_out(F.col("doc_id"), 5, 0).alias("held_out"),
                                             "lang_pred", "score")
