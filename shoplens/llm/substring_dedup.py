"""Remove passages that an earlier document already has: seed and extend.

Seeds: the hashes of all SEED-word runs are winnowed, so that every window of the least length
has the smallest hash inside it as its anchor. Equal windows have equal anchors. Neighbouring
windows with one anchor form a stretch, stored as (anchor, hash of all its words, doc_id).

Join: stretches with equal anchor and words are matched as a whole: all but the earliest
document's are repeats. Only where one anchor stands in different surroundings, and in more than
one document, is the earliest stretch of each surrounding looked at more closely.

Extend: a window reaches at least half of its other words beyond its anchor to the left or to the
right. So the anchor is first extended by that many words both ways, and stretches in which
neither extension stands in another document are dropped: a table of marks tells, so that the rows
of a very common passage stay where they are. The windows of the others are compared one by one, so
a mark set by chance changes no result. Overlapping and adjacent matches are merged into maximal
repeats, which are cut out.

The windows of very common passages are looked up in a table of bounded size that every task has, so
each document finds and merges its own matches in place. Only the other shared windows are joined,
and each of those has a small part of the rows.

Everything is counted per anchor before it is joined, pairs of documents are never formed, and a
passage in any number of documents costs one row in each. Two 64-bit hashes identify a window.
Only texts that need it are shuffled: which ones, a table of marked hashes of fixed size tells.

Defined results: a null or empty text has no words, and its cleaned text is empty; texts shorter
than the window never change; repeats inside one document stay; rows that share a doc_id are
cleaned alike only if their texts are equal, and are never compared with each other; a null
doc_id is neither a source nor a target of matches; an empty table gives no rows; other columns
are kept, and existing columns of the new columns' names are replaced.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.llm.text import Marks, documents, saved, sliced, word_hashes, words

SEED = 10
STRETCHES = "doc_id bigint, text_hash bigint, anchor bigint, content bigint, start int, n int, sides array<int>"
WINDOWS = "doc_id bigint, text_hash bigint, anchor bigint, content bigint, start int"
# Windows looked up instead of joined: fewer than this, each with more than this part of all rows of shared windows.
COMMON = 1 << 16
FACTOR = 0x9E3779B97F4A7C15
INVERSE = pow(FACTOR, -1, 1 << 64)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread hashes evenly over 64 bits."""
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(31)


def powers(base: int, n: int) -> np.ndarray:
    """base ** 0, base ** 1, ... modulo 2 ** 64."""
    return np.concatenate([np.ones(1, np.uint64), np.cumprod(np.full(max(0, n - 1), base, np.uint64))])[:n]


class RunHashes:
    """Hashes of any run of one text's words, from running sums of the words' hashes."""

    def __init__(self, hashes: np.ndarray):
        n = len(hashes)
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * powers(FACTOR, n))])
        self.undo = powers(INVERSE, n + 1)

    def of(self, starts: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        return mixed((self.sums[starts + length] - self.sums[starts]) * self.undo[starts] + np.uint64(1))


def anchors(runs: RunHashes, n_words: int, window: int) -> tuple[np.ndarray, np.ndarray]:
    """The smallest seed hash inside each window of the text, and where it first stands there."""
    low, at = runs.of(np.arange(n_words - SEED + 1), SEED), np.arange(n_words - SEED + 1)
    left, width = window - SEED + 1, 1
    while width < left:
        step = min(width, left - width)
        later = low[step:] < low[:-step]
        low, at = np.where(later, low[step:], low[:-step]), np.where(later, at[step:], at[:-step])
        width += step
    return low, at


def stretches(hashes: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
    """Anchor, hash of the words, first window and number of windows of each stretch, and its extended anchors.

    The last two arrays hold, for each place of an anchor, the number of its stretch and the
    hashes of the anchor extended to the left and to the right.
    """
    runs = RunHashes(hashes)
    low, at = anchors(runs, len(hashes), window)
    starts = np.concatenate([[0], np.flatnonzero(low[1:] != low[:-1]) + 1])
    n = np.diff(np.append(starts, len(low)))
    places = np.concatenate([[0], np.flatnonzero(at[1:] != at[:-1]) + 1])
    at, beyond = at[places], (window - SEED) // 2
    before = np.maximum(at - beyond, 0)
    sides = np.stack([runs.of(before, at + SEED - before),
                      runs.of(at, np.minimum(SEED + beyond, len(hashes) - at))], axis=1)
    return (low[starts], runs.of(starts, n + window - 1) + n.astype(np.uint64), starts, n,
            np.searchsorted(starts, places, "right") - 1, (sides >> np.uint64(32)).astype(np.uint32).view(np.int32))


class CommonWindows:
    """The first documents of the windows that have the most rows, for lookups inside tasks."""

    def __init__(self, shared: DataFrame):
        total = shared.agg(F.sum("rows")).first()[0] or 0
        found = shared.where(F.col("rows") * COMMON > total).select("content", "anchor", "first").toArrow().sort_by("content")
        # One more row, for hashes beyond the last.
        table = [np.append(found[c].to_numpy(), 0) for c in found.column_names]
        self.table = shared.sparkSession.sparkContext.broadcast(table)

    def find(self, anchor: np.ndarray, content: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Whether each window is in the table, and its first document if so."""
        contents, seeds, first = self.table.value
        at = np.searchsorted(contents[:-1], content)
        return (at < len(contents) - 1) & (contents[at] == content) & (seeds[at] == anchor), first[at]


def repeated_spans(docs: DataFrame, window: int) -> DataFrame:
    """Spans (doc_id, text_hash, start, end) of words whose windows start in an earlier document too."""
    # A text of window words has at least one character of each and a space between two.
    texts = docs.select(F.col("doc_id").cast("bigint"), F.xxhash64("text").alias("text_hash"), "text") \
        .where(F.col("doc_id").isNotNull() & (F.length("text") >= 2 * window - 1))

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            hashes, at = word_hashes(batch.column("text"))
            rows = np.flatnonzero(np.diff(at) >= window)
            parts = [stretches(hashes[at[i]:at[i + 1]], window) for i in rows]
            if parts:
                row = pa.array(np.repeat(rows, [len(p[0]) for p in parts]))
                anchor, content, start, n = (np.concatenate([p[i] for p in parts]) for i in range(4))
                n_sides = np.concatenate([np.bincount(p[4], minlength=len(p[0])) for p in parts]) * 2
                sides = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(n_sides)).astype(np.int32)),
                                                 pa.array(np.concatenate([p[5].ravel() for p in parts])))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(row), batch.column("text_hash").take(row),
                     pa.array(anchor.view(np.int64)), pa.array(content.view(np.int64)),
                     pa.array(start.astype(np.int32)), pa.array(n.astype(np.int32)), sides],
                    names=["doc_id", "text_hash", "anchor", "content", "start", "n", "sides"])

    seeds = saved(texts.mapInArrow(found, STRETCHES), "stretches")
    one = ["anchor", "content"]
    first = saved(seeds.groupBy(*one).agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")), "first")
    # Anchors whose surroundings differ between documents.
    surrounded = first.groupBy("anchor").agg(F.count("*").alias("kinds"), F.min("first").alias("a"), F.max("first").alias("b")) \
        .where("kinds > 1 AND a < b").select("anchor", F.lit(True).alias("open"))
    matched = saved(seeds.join(first.join(surrounded, "anchor", "left").where("first < last OR open"), one).where(
        "doc_id > first OR open AND doc_id = first"), "matched")
    whole = matched.where("doc_id > first").select(
        "doc_id", "text_hash", "start", (F.col("start") + F.col("n") + window - 1).alias("end"))

    # The earliest stretch of each surrounding, if an extended anchor in it also stands in another document.
    stretch = ["doc_id", "text_hash", "anchor", "start", "n"]
    sides = matched.where("open AND doc_id = first").select(*stretch, F.explode("sides").alias("side")).withColumn(
        "side", F.xxhash64("anchor", "side"))
    shared = Marks(sides.groupBy("side").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b")).where("a < b").select("side"))
    open_stretches = saved(sides.where(shared.column(F.col("side"))).select(*stretch).distinct().groupBy(
        "doc_id", "text_hash").agg(F.collect_list(F.struct("anchor", "start", "n")).alias("open")), "open")

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            hashes, at = word_hashes(batch.column("text"))
            (anchor, start, n), own = lists_of_structs(batch, "open")
            starts = np.repeat(start - np.cumsum(n) + n, n) + np.arange(n.sum())
            # Windows of row i are those of its stretches own[i] to own[i + 1].
            ends = np.concatenate([[0], np.cumsum(n)])[own]
            content = [RunHashes(hashes[at[i]:at[i + 1]]).of(starts[ends[i]:ends[i + 1]], window)
                       for i in range(len(batch))]
            if content:
                row = pa.array(np.repeat(np.arange(len(batch)), np.diff(ends)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(row), batch.column("text_hash").take(row),
                     pa.array(np.repeat(anchor, n)), pa.array(np.concatenate(content).view(np.int64)),
                     pa.array(starts.astype(np.int32))],
                    names=["doc_id", "text_hash", "anchor", "content", "start"])

    marked = Marks(open_stretches.select("text_hash")).column(F.col("text_hash"))
    single = saved(texts.where(marked).join(open_stretches, ["doc_id", "text_hash"]).select(
        "doc_id", "text_hash", "text", "open").mapInArrow(compared, WINDOWS), "windows")
    shared = saved(single.groupBy(*one).agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"), F.count("*").alias("rows"))
                   .where("first < last"), "shared")
    common = CommonWindows(shared)
    marks = Marks(shared.select("content"))

    def looked_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_id, text_hash, anchor, content, start = (c.to_numpy() for c in batch.columns)
            known, first = common.find(anchor, content)
            i = np.flatnonzero(known & (doc_id > first))
            # Matches that follow each other in a text make one span.
            step = start[i][1:] - start[i][:-1]
            begins = np.append(True, (doc_id[i][1:] != doc_id[i][:-1]) | (text_hash[i][1:] != text_hash[i][:-1])
                               | (step < 0) | (step > window))[:len(i)]
            a, b = i[begins], i[np.append(begins[1:], True)[:len(i)]]
            none = pa.nulls(len(a), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(doc_id[a]), pa.array(text_hash[a]), none, none, pa.array(start[a]), pa.array(start[b] + np.int32(window))],
                names=[*batch.schema.names, "end"])
            rest = batch.filter(pa.array(~known & marks.has(content)))
            yield pa.RecordBatch.from_arrays([*rest.columns, pa.array(rest.column("start").to_numpy() + np.int32(window))],
                                             names=[*batch.schema.names, "end"])

    spans = saved(single.mapInArrow(looked_up, WINDOWS + ", end int"), "spans")
    span = ["doc_id", "text_hash", "start", "end"]
    parts = spans.where("anchor IS NULL").select(*span).unionByName(
        spans.join(shared, one).where("doc_id > first").select(*span))
    return whole.unionByName(parts)


def lists_of_structs(batch: pa.RecordBatch, name: str) -> tuple[list[np.ndarray], np.ndarray]:
    """Each field's values of an array of structs, and where each row's begin."""
    column = batch.column(name)
    return [x.to_numpy() for x in column.values.flatten()], column.offsets.to_numpy()


def kept_spans(spans: DataFrame) -> DataFrame:
    """Per text: removed (number of words) and repeats, the maximal spans in order."""
    key = ["doc_id", "text_hash"]
    order = Window.partitionBy(*key).orderBy("start", "end")
    reach = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    fresh = F.coalesce(F.col("start") > reach, F.lit(True)).cast("int")
    return spans.distinct().withColumn("fresh", fresh).withColumn("repeat", F.sum("fresh").over(order)) \
        .groupBy(*key, "repeat").agg(F.min("start").alias("start"), F.max("end").alias("end")) \
        .groupBy(*key).agg(F.sum(F.col("end") - F.col("start")).alias("removed"),
                           F.array_sort(F.collect_list(F.struct("start", "end"))).alias("repeats"))


def without_repeats(own: Column, repeats: Column) -> Column:
    """The words outside the repeats, joined by single spaces."""
    before = F.concat(F.array(F.lit(0)), F.transform(repeats, lambda r: r["end"]))
    after = F.concat(F.transform(repeats, lambda r: r["start"]), F.array(F.size(own)))
    gaps = F.zip_with(before, after, lambda a, b: F.slice(own, a + 1, b - a))
    return F.array_join(F.when(repeats.isNull(), own).otherwise(F.flatten(gaps)), " ")


def remove_repeats(docs: DataFrame, window: int = 50) -> DataFrame:
    """docs with n_words, n_removed, repeats (spans of words) and kept_text."""
    spans = saved(kept_spans(repeated_spans(docs, window)), "repeats")
    rows = docs.drop("n_words", "n_removed", "repeats", "kept_text").select(F.struct("*").alias("row"))
    text_hash = F.xxhash64("row.text")
    marked = Marks(spans.select("text_hash")).column(text_hash)
    cut = rows.where(marked).join(spans, (F.col("row.doc_id") == F.col("doc_id")) & (text_hash == F.col("text_hash")), "left")
    whole = rows.where(~marked).select("row", *(F.lit(None).cast(spans.schema[c].dataType).alias(c) for c in ("removed", "repeats")))
    own = words(F.col("row.text"))
    return cut.select("row", "removed", "repeats").unionByName(whole).select(
        "row", F.size(own).cast("bigint").alias("n_words"), F.coalesce("removed", F.lit(0)).cast("bigint").alias("n_removed"),
        "repeats", without_repeats(own, F.col("repeats")).alias("kept_text")).select(
        "row.*", "n_words", "n_removed", "repeats", "kept_text")


def without_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """docs with the texts that remove_repeats leaves, and n_chars counted anew."""
    cleaned = remove_repeats(docs.select("doc_id", "text", F.struct("*").alias("row")), window)
    text = F.when(F.col("n_removed") > 0, F.col("kept_text")).otherwise(F.col("text"))
    new = {"text": text, "n_chars": F.length(text).cast(docs.schema["n_chars"].dataType)}
    return cleaned.select(F.struct(*(new.get(c, F.col("row")[c]).alias(c) for c in docs.columns)).alias("row")).select("row.*")


def deduplicated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of all documents without passages of 50 words that earlier documents have."""
    return remove_repeats(documents(spark, sf_dir).select("doc_id", "text")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
