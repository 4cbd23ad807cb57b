"""Mine the phrases of each language whose words stand together more often than apart.

Each word occurrence gives one window: the word and the three that follow it in its piece of
text, padded at the piece's end. Only these longest windows are counted; ROLLUP then sums them
over ever shorter prefixes, which gives the frequency of every phrase of one to four words, and
of all words together, without counting each length by itself.

A phrase cannot be frequent if a part of it is rare. Two first passes count the hashes of words
and pairs, then those of triples of marked pairs, and mark the frequent ones in tables of fixed
size. Windows end before a word that is not marked, or that makes no marked pair or triple with
those before, and most of them thus become equal. A mark set by chance costs a few more windows,
never a wrong count.

A phrase's score compares its frequency with those of its two parts, at the cut where they bind
least. Phrases that stand mostly inside a longer frequent phrase are dropped.

Defined results: a null or empty text has no words; a null lang is und; repeated rows count each
for itself; equal scores are ranked by frequency, then by the phrase's bytes; an empty table
gives no rows; further columns are ignored.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pandas.util import hash_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.llm.substring_dedup import mixed
from shoplens.llm.text import Marks, documents, saved, sliced

LONGEST = 4
# Bytes of text that are counted together.
TOGETHER = 1 << 21
# The part of a hash that is counted. The marks use its first 26 bits; zeros at its end compress well.
COUNTED = np.uint64(0xFFFFFFFF00000000)
WORDS = [f"w{i}" for i in range(1, LONGEST + 1)]
# Ends of pieces. The first one also stands for them among the words: none contains it.
ENDS, END = r"[.,;:!?\n-\r]", "."


def piece_words(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The distinct words of a batch of texts, their hashes, the words in a row as codes, and each one's row.

    Code 0 stands for the end of a piece; every text ends with one.
    """
    text = pc.replace_substring_regex(pc.ascii_lower(pc.fill_null(batch.column("text"), "")), ENDS, f" {END} ")
    split = pc.ascii_split_whitespace(pc.binary_join_element_wise(text, END, " "))
    row, coded = pc.list_parent_indices(split).to_numpy(), split.flatten().dictionary_encode()
    distinct = np.array(coded.dictionary.to_pylist() or [END], object)
    codes = coded.indices.to_numpy(zero_copy_only=False)
    real = (distinct != "")[codes]
    # The end of a piece changes places with the word of code 0.
    end = int(np.flatnonzero(distinct == END)[0])
    swap = np.arange(len(distinct))
    swap[[0, end]] = end, 0
    distinct = distinct[swap]
    return distinct, hash_array(distinct, categorize=False), swap[codes[real]], row[real]


class MarkedWords:
    """The words of a batch of texts in a row, and which of them a frequent phrase can have.

    marks holds the frequent words and pairs, triples the frequent triples, as far as known.
    """

    def __init__(self, batch: pa.RecordBatch, marks: Marks | None = None, triples: Marks | None = None):
        self.distinct, hashes, self.codes, row = piece_words(batch)
        coded = batch.column("lang").dictionary_encode()
        self.names, self.lang = coded.dictionary, coded.indices.to_numpy(zero_copy_only=False)[row]
        lang = hash_array(np.array(self.names.to_pylist(), object), categorize=False)[self.lang]
        self.is_word = self.codes > 0
        # Hashes of each word in its language, of its pair with the next word, and of its triple with the next two.
        self.words = mixed(hashes[self.codes] + lang)
        self.pairs = mixed(self.words[:-1] * np.uint64(0x9E3779B97F4A7C15) + self.words[1:])
        self.triples = mixed(self.pairs[:-1] * np.uint64(0x9E3779B97F4A7C15) + self.words[2:])
        self.known = self.is_word if marks is None else self.is_word & marks.has(self.words)
        self.paired = self.known[:-1] & self.known[1:]
        if marks is not None:
            self.paired &= marks.has(self.pairs)
        self.tripled = self.paired[:-1] & self.paired[1:]
        if triples is not None:
            self.tripled &= triples.has(self.triples)


def counted_keys(keys: np.ndarray) -> pa.RecordBatch:
    """key and n: how often each of the hashes stands there, cut to their counted part."""
    key, n = np.unique(keys & COUNTED, return_counts=True)
    return pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), pa.array(n)], names=["key", "n"])


def words_and_pairs(batch: pa.RecordBatch) -> pa.RecordBatch:
    """key and n: how often each word and each pair of words stands in the texts."""
    found = MarkedWords(batch)
    return counted_keys(np.concatenate([found.words[found.known], found.pairs[found.paired]]))


def frequent_keys(docs: DataFrame, least: int, count: Callable[[pa.RecordBatch], pa.RecordBatch]) -> DataFrame:
    """The hashes that count finds at least so often in all documents."""
    return docs.mapInArrow(lambda batches: map(count, sliced(batches, TOGETHER)), "key bigint, n bigint").groupBy(
        "key").agg(F.sum("n").alias("n")).where(F.col("n") >= least).select("key")


def count_windows(batch: pa.RecordBatch, marks: Marks, triples: Marks) -> pa.RecordBatch:
    """lang, window and n: how often each longest window stands in the texts, as far as its parts are marked.

    A window is its four words with spaces between them; those after its end are empty.
    """
    found = MarkedWords(batch, marks, triples)
    size, distinct = len(found.codes), found.distinct
    # Each word's followers as further columns: the row of words moved up by one, two and three places.
    up = lambda x, places: np.append(x[places:], np.zeros(size - max(0, len(x) - places), x.dtype))
    window, open_ = [np.where(found.known, found.codes, 0)], found.known
    for i in range(1, LONGEST):
        open_ = open_ & (up(found.paired, 0) if i == 1 else up(found.tripled, i - 2))
        window.append(np.where(open_, up(found.codes, i), 0))
    window = np.stack([found.lang, *window])[:, found.is_word]
    # Two numbers name a window: one for its language and first two words, one for the others.
    start = (window[0].astype(np.int64) * len(distinct) + window[1]) * len(distinct) + window[2]
    rest = window[3].astype(np.int64) * len(distinct) + window[4]
    order = np.lexsort((rest, start))
    start, rest = start[order], rest[order]
    first = np.flatnonzero(np.append(True, (start[1:] != start[:-1]) | (rest[1:] != rest[:-1]))[:len(start)])
    text = pa.array(np.where(distinct == END, "", distinct), pa.string())
    window = window[:, order[first]]
    return pa.RecordBatch.from_arrays(
        [found.names.take(pa.array(window[0])), pc.binary_join_element_wise(*(text.take(pa.array(w)) for w in window[1:]), " "),
         pa.array(np.diff(np.append(first, len(start))))], names=["lang", "window", "n"])


def longest_windows(docs: DataFrame, least: int) -> DataFrame:
    """lang, w1 to w4 and n: count_windows over all documents, for phrases that occur at least so often."""
    marks = Marks(frequent_keys(docs, least, words_and_pairs))

    def marked_triples(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = MarkedWords(batch, marks)
        return counted_keys(found.triples[found.tripled])

    triples = Marks(frequent_keys(docs, least, marked_triples))
    return docs.mapInArrow(lambda batches: (count_windows(b, marks, triples) for b in sliced(batches, TOGETHER)),
                           "lang string, window string, n bigint").groupBy("lang", "window").agg(F.sum("n").alias("n")).select(
        "lang", *(F.split_part("window", F.lit(" "), F.lit(i)).alias(w) for i, w in enumerate(WORDS, 1)), "n")


def phrase_counts(docs: DataFrame, least: int) -> DataFrame:
    """lang, phrase (array of words) and f for all phrases that occur at least so often.

    The empty phrase stands for all words of a language.
    """
    docs = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    windows = longest_windows(docs, least)
    phrase = F.array_compact(F.array(*WORDS))
    return windows.rollup("lang", *WORDS).agg(F.sum("n").alias("f")).where(
        F.col("lang").isNotNull() & ~F.array_contains(phrase, "")).select("lang", phrase.alias("phrase"), "f").where(
        (F.col("f") >= least) | (F.size("phrase") == 0))


def collocations(docs: DataFrame, least: int = 30, most: int = 2000, inside_percent: int = 80) -> DataFrame:
    """The best phrases of each language: lang, rank, phrase, a, l, r (frequency of it and its parts), n and score.

    least is the frequency that a phrase needs, most the number of phrases per language. A phrase
    is dropped if a longer one that contains it has inside_percent of its frequency.
    """
    counts = saved(phrase_counts(docs, least), "phrases")
    phrases = counts.where(F.size("phrase") > 1).withColumnRenamed("f", "a")

    # Every part of a longer phrase, with the highest frequency of a phrase around it.
    spans = F.expr("filter(flatten(transform(sequence(2, size(phrase) - 1), k -> transform("
                   "sequence(1, size(phrase) - k + 1), i -> slice(phrase, i, k)))), x -> size(x) > 1)")
    around = phrases.where(F.size("phrase") > 2).select("lang", "a", F.explode(spans).alias("phrase")).groupBy(
        "lang", "phrase").agg(F.max("a").alias("around"))
    share = lambda n, percent: F.col(n).cast("decimal(20,0)") * percent
    own = phrases.join(around, ["lang", "phrase"], "left").where(
        F.col("around").isNull() | (share("around", 100) < share("a", inside_percent)))

    cuts = own.select("lang", "phrase", "a", F.explode(F.expr("sequence(1, size(phrase) - 1)")).alias("k")).withColumns({
        "left": F.expr("slice(phrase, 1, k)"), "right": F.expr("slice(phrase, k + 1, size(phrase))")})
    left, right = (counts.select("lang", F.col("phrase").alias(side), F.col("f").alias(name))
                   for side, name in (("left", "l"), ("right", "r")))
    score = F.expr("CAST(2000000 * CAST(a AS DECIMAL(20,0)) DIV (CAST(l AS DECIMAL(20,0)) + r) AS BIGINT)")
    weakest = cuts.join(left, ["lang", "left"]).join(right, ["lang", "right"]).groupBy("lang", "phrase", "a").agg(
        F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    order = Window.partitionBy("lang").orderBy(F.col("score").desc(), F.col("a").desc(), "phrase")
    ranked = weakest.select("lang", F.array_join("phrase", " ").alias("phrase"), "a", "cut.*").withColumn(
        "rank", F.row_number().over(order)).where(F.col("rank") <= most)
    total = counts.where(F.size("phrase") == 0).select("lang", F.col("f").alias("n"))
    return ranked.join(total, "lang").select(
        "lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def mined_phrases(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 2000 best phrases of two to four words in each language of all documents."""
    return collocations(documents(spark, sf_dir))
