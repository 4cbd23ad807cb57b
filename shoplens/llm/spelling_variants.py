"""Group words with their misspellings: words one edit apart, of which one is far more common.

The vocabulary is scanned as a sorted list by dynamic programming. Words that begin alike stand
together in it, and how far each shares the beginning of the one before (their longest common
prefix) tells for which words a row of the edit matrix is the same. Each row is therefore
computed once for a whole range of words, only for the three places around the diagonal that one
edit can reach, and ranges whose beginning is already more than one edit away are skipped. All
words that look for neighbours in a list go down its ranges together, as NumPy columns.

Two words one edit apart share the first or the last half of the shorter one's letters. Lists
therefore hold words with one such half in common, sorted forwards or backwards, so that Spark
can deal them to many tasks. A search begins below the shared half.

Defined results: a null or empty text has no words; a null doc_id counts as empty text in the
choice of dropped letters; repeated rows count each for itself; of equally common neighbours the
one first in code-point order is taken; an empty table gives no rows; further columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.text import documents, saved, sliced
from shoplens.llm.tokenize import ranges

NO_LETTERS = r"[^A-Za-z\x{C0}-\x{FF}]+"
NEIGHBOURS = "backwards boolean, size int, letters string, n bigint, near string, near_n bigint"


def word_counts(docs: DataFrame, drop_one_in: int, least_letters: int, least: int) -> DataFrame:
    """word and n for the words of at least so many letters that occur at least so often.

    To have misspellings of a known kind, one in drop_one_in pairs of a document and a word loses
    a letter, chosen by a checksum of both.
    """
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            text = pc.ascii_lower(pc.replace_substring_regex(pc.fill_null(batch.column("text"), ""), NO_LETTERS, " "))
            split = pc.ascii_split_whitespace(text.cast(pa.large_string()))
            row, coded = pc.list_parent_indices(split).to_numpy(), split.flatten().dictionary_encode()
            words, code = coded.dictionary.to_pylist(), coded.indices.to_numpy(zero_copy_only=False)
            long = (np.fromiter(map(len, words), np.int64, len(words)) >= least_letters)[code]
            pair, n = np.unique(row[long] * len(words) + code[long], return_counts=True)
            row, code = np.divmod(pair, max(1, len(words)))
            begins = [crc32(f"{'' if i is None else i}:".encode()) for i in batch.column("doc_id").to_pylist()]
            utf8 = [w.encode() for w in words]
            sums = np.fromiter((crc32(utf8[w], begins[i]) for i, w in zip(row.tolist(), code.tolist())), np.int64, len(code))
            whole = sums % drop_one_in != 0
            counts = np.bincount(code[whole], n[whole], len(words)).astype(np.int64)
            shorter = [(words[w], at % len(words[w])) for w, at in zip(code[~whole].tolist(), sums[~whole].tolist())]
            yield pa.RecordBatch.from_arrays(
                [pa.array(words + [w[:at] + w[at + 1:] for w, at in shorter], pa.string()),
                 pa.array(np.concatenate([counts, n[~whole]]))], names=["word", "n"])

    return docs.select(F.col("doc_id").cast("string"), "text").mapInArrow(counted, "word string, n bigint").where(
        (F.length("word") >= least_letters) & (F.col("n") > 0)).groupBy("word").agg(F.sum("n").alias("n")).where(
        F.col("n") >= least)


class SortedWords:
    """Sorted words with the ranges that share a beginning, by the number of letters shared.

    Range i holds the words from starts[i] on that share its depth[i] first letters; letter[i] is
    the last of them, and word[i] the word that ends there (-1: none). alone[i] tells that the
    range is a single word. The ranges one letter deeper inside it are inner[i] to
    inner[i] + n_inner[i].
    """

    def __init__(self, words: list[str]):
        self.lengths = np.fromiter(map(len, words), np.int64, len(words))
        self.begins = np.cumsum(self.lengths) - self.lengths
        # Two zeros at the end: rows of the edit matrix look up to two letters ahead.
        self.letters = np.frombuffer(("".join(words) + "\0\0").encode("utf-32-le", "surrogatepass"), np.uint32)
        common = np.fromiter((shared(a, b) for a, b in zip([""] + words, words)), np.int64, len(words))
        # A word opens one range for each letter beyond those it shares with the word before.
        starts = np.repeat(np.arange(len(words)), self.lengths - common)
        depth = ranges(common + 1, self.lengths - common)
        self.key = depth * (len(words) + 1) + starts
        order = np.argsort(self.key)
        self.key, self.starts, self.depth = self.key[order], starts[order], depth[order]
        self.letter = self.letters[self.begins[self.starts] + self.depth - 1]
        self.word = np.where(self.lengths[self.starts] == self.depth, self.starts, -1)
        self.alone = np.append(common[1:], 0)[self.starts] < self.depth
        # A range ends where the next one of at most its depth starts; deeper ones begin inside it.
        last = np.append(self.starts[1:], len(words))
        last[np.append(np.diff(self.depth) > 0, True)] = len(words)
        below = (self.depth + 1) * (len(words) + 1)
        self.inner = np.searchsorted(self.key, below + self.starts)
        self.n_inner = np.searchsorted(self.key, below + last) - self.inner

    def range_of(self, word: np.ndarray, depth: np.ndarray) -> np.ndarray:
        """The range that holds a word and shares its first depth letters."""
        return np.searchsorted(self.key, depth * (len(self.lengths) + 1) + word, "right") - 1


def shared(a: str, b: str) -> int:
    """Number of letters that two words share at the beginning."""
    n = 0
    for x, y in zip(a, b):
        if x != y:
            break
        n += 1
    return n


def one_edit_apart(words: list[str], known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (i, j) of places in a sorted list of words that are one edit apart, in both orders.

    Word i is compared with the words that share its known[i] first letters.
    """
    listed = SortedWords(words)
    seeker, at = np.arange(len(words)), listed.range_of(np.arange(len(words)), known)
    # Edits between the beginning of a word of the list and the seeker's beginning of the same
    # length, of one letter less and of one letter more; 2 stands for two or more.
    less, same, more = (np.full(len(words), n, np.int8) for n in (1, 0, 1))
    found = []
    while len(seeker):
        ends = listed.word[at]
        gap = listed.lengths[seeker] - listed.depth[at]
        edits = np.select([gap == -1, gap == 0, gap == 1], [less, same, more], 2)
        hit = (ends >= 0) & (edits == 1)
        found.append((seeker[hit], ends[hit]))

        n = listed.n_inner[at]
        at, place = ranges(listed.inner[at], n), np.repeat(np.arange(len(seeker)), n)
        seeker, less, same, more = seeker[place], less[place], same[place], more[place]
        begin, length, depth = listed.begins[seeker], listed.lengths[seeker], listed.depth[at]
        differs = [((depth + k > length) | (listed.letters[begin + np.minimum(depth + k, length) - 1] != listed.letter[at]))
                   .astype(np.int8) for k in (-1, 0, 1)]
        less, old_same, old_more = np.minimum(less + differs[0], same + 1), same, more
        same = np.minimum(np.minimum(old_same + differs[1], old_more + 1), less + 1)
        more = np.minimum(old_more + differs[2], same + 1)
        near = (np.minimum(np.minimum(less, same), more) <= 1) & ~(listed.alone[at] & (listed.starts[at] == seeker))
        seeker, at, less, same, more = (x[near] for x in (seeker, at, less, same, more))
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, int), np.zeros(0, int))


def changes(table: pa.Table) -> np.ndarray:
    """Whether each row but the first belongs to another list than the one before."""
    lists = [table.column(c).to_numpy() for c in ("backwards", "size", "half")]
    return np.any([x[1:] != x[:-1] for x in lists], axis=0)


def neighbours(words: DataFrame) -> DataFrame:
    """word, n, near and near_n for each two words (word, n) that are one edit apart, in both orders."""
    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Search each list; rows come sorted, and the last list of a batch may go on in the next one."""
        kept = []
        for batch in batches:
            table = pa.Table.from_batches([*kept, batch])
            new = np.flatnonzero(changes(table)) + 1
            end = int(new[-1]) if len(new) else 0
            yield from searched(table.slice(0, end))
            kept = table.slice(end).to_batches()
        if kept:
            yield from searched(pa.Table.from_batches(kept))

    def searched(table: pa.Table) -> Iterator[pa.RecordBatch]:
        if not len(table):
            return
        # Sorted by list and then by letters: a mark for the list in front of the word keeps that order.
        which = np.cumsum(np.append(0, changes(table)))
        letters = table.column("letters").to_pylist()
        words = [chr(k // 50_000 + 1) + chr(k % 50_000 + 1) + w for k, w in zip(which.tolist(), letters)]
        a, b = one_edit_apart(words, table.column("size").to_numpy().astype(np.int64) // 2 + 2)
        one, two = table.take(pa.array(a)), table.take(pa.array(b))
        yield from pa.table([*(one.column(c) for c in ("backwards", "size", "letters", "n")), two.column("letters"),
                             two.column("n")], names=["backwards", "size", "letters", "n", "near", "near_n"]).to_batches()

    # size is the number of letters of the shorter word of a pair: the word's own, or one less.
    size = F.length("letters")
    listed = words.select(F.explode(F.expr(
        "array(struct(false AS backwards, word AS letters), struct(true AS backwards, reverse(word) AS letters))")).alias("x"),
        "n").select("x.*", "n").withColumn("size", F.explode(F.array(size, size - 1))).withColumn(
        "half", F.expr("left(letters, size DIV 2)")).select("backwards", "size", "half", "letters", "n")
    lists = ["backwards", "size", "half"]
    pairs = listed.repartition(*lists).sortWithinPartitions(*lists, "letters").mapInArrow(found, NEIGHBOURS)
    # A list also compares words that are both longer than its size, and words that share both
    # halves meet forwards and backwards: each pair is kept where it belongs, and once.
    back = lambda c: F.when(F.col("backwards"), F.reverse(c)).otherwise(F.col(c))
    return pairs.where(F.least(F.length("letters"), F.length("near")) == F.col("size")).select(
        "backwards", "size", back("letters").alias("word"), "n", back("near").alias("near"), "near_n").where(
        "NOT backwards OR left(word, size DIV 2) <> left(near, size DIV 2)").drop("backwards", "size")


def spelling_variants(docs: DataFrame, drop_one_in: int = 199, least_letters: int = 6, least: int = 5,
                      times: int = 5) -> DataFrame:
    """All words with their counts, neighbours and forms: word, form, root, n, n_near and form_n.

    A word's form is its most common neighbour, if that is at least so many times as common. The
    root is where the forms of forms end.
    """
    words = saved(word_counts(docs, drop_one_in, least_letters, least), "words")
    nearest = neighbours(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    best = -F.col("best.less")
    formed = saved(words.join(nearest, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
        F.when(best >= F.col("n") * times, F.struct(F.col("best.near").alias("form"), best.alias("form_n"))).alias("form"))
        .select("word", "n", "n_near", "form.form", "form.form_n"), "forms")

    # Each round doubles the steps towards the root. A form is several times as common as its
    # word, so chains are short.
    roots = formed.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:
        roots = saved(roots, "roots")
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if not roots.join(further, "root", "left_semi").head(1):
            break
        roots = roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"))
    return formed.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def grouped_spellings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words of all documents with their likely correct spellings."""
    return spelling_variants(documents(spark, sf_dir))
