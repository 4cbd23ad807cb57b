"""Pack whole documents into as few token sequences as possible, by patterns of lengths.

Which documents fit together depends on their lengths alone. Spark counts the pieces of each
length over the whole table, at most one row per length. Patterns of a few lengths that fill a
sequence are listed, and non-negative least squares finds how often to repeat each so that
together they use up the counts. The repeats are rounded down, and what is left is packed by
best fit, the longest pieces first.

Spark then numbers the pieces of each length, and a piece's number tells its place: the first
ones go to the first pattern with that length, and so on. Nothing but counts is collected, and
no task has to see the pieces of a sequence together.

Only documents longer than a sequence are cut: their first piece takes what full ones leave.

Defined results: a null or empty text is the end token alone; repeated rows are packed each for
itself; an empty table gives no pieces; further columns of the input are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.llm.text import documents, saved, sliced
from shoplens.llm.tokenize import encode_spaced, load, ranges, tokenizer_file

PIECES = "doc_id bigint, piece int, start bigint, length int, ids binary, part int, place bigint"


def list_patterns(counts: np.ndarray, each: int = 24, unused: int = 3) -> np.ndarray:
    """Patterns of up to three lengths that fill a sequence but for so many tokens; 0 stands for no piece.

    Every length is the longest one of at most so many patterns (rows).
    """
    longest = len(counts) - 1
    # For each length the largest one up to it that has pieces.
    below = np.maximum.accumulate(np.where(counts > 0, np.arange(longest + 1), 0))
    found = []
    for a in np.flatnonzero(counts):
        b = np.flatnonzero(counts[:min(a, longest - a) + 1])
        b = np.append(b, 0)
        c = np.minimum(below[longest - a - b], below[b])
        full = np.flatnonzero(longest - a - b - c <= unused)
        # Evenly spread over the second lengths, so that no length is in very many patterns.
        best = np.unique(full[np.linspace(0, len(full) - 1, each).astype(int)]) if len(full) else full
        found.append(np.stack([np.full(len(best), a), b[best], c[best]], axis=1))
    return np.unique(np.concatenate(found), axis=0) if found else np.zeros((0, 3), np.int64)


def fit_repeats(patterns: np.ndarray, counts: np.ndarray, steps: int = 2000) -> np.ndarray:
    """Repeats of each pattern, none negative, that come nearest to the counts in least squares.

    Found by accelerated steps along the gradient, back to zero where they go below it.
    """
    size = len(counts)
    # Long pieces are hardest to place later, so a miss there weighs more.
    weight = (np.arange(size) / size) ** 2
    used = lambda x: np.bincount(patterns.ravel(), np.repeat(x, patterns.shape[1]), size)
    reach = (weight * used(np.ones(len(patterns))))[patterns].sum(axis=1).max(initial=1e-9)
    x = ahead = np.zeros(len(patterns))
    for k in range(steps):
        new = np.maximum(0, ahead - (weight * (used(ahead) - counts))[patterns].sum(axis=1) / reach)
        x, ahead = new, new + k / (k + 3) * (new - x)
    return x


def best_fit(counts: np.ndarray) -> list[tuple[list[int], int]]:
    """Patterns and their repeats by best fit: the longest pieces first, each where least room is left.

    Equal sequences are handled as one, so the work depends on the number of lengths alone.
    """
    longest = len(counts) - 1
    by_room: list[list[tuple[list[int], int]]] = [[] for _ in range(longest + 1)]
    for length in np.flatnonzero(counts)[::-1].tolist():
        left = int(counts[length])
        while left:
            room = next((r for r in range(length, longest + 1) if by_room[r]), longest)
            pattern, times = by_room[room].pop() if by_room[room] else ([], -(-left // (longest // length)))
            # A sequence keeps the least room while more of these pieces go into it.
            each = min(room // length, left)
            filled = min(times, left // each)
            by_room[room - each * length].append((pattern + [length] * each, filled))
            if times > filled:
                by_room[room].append((pattern, times - filled))
            left -= each * filled
    return [group for groups in by_room for group in groups]


def plan_sequences(counts: np.ndarray) -> list[tuple[list[int], int]]:
    """Patterns of lengths and how many sequences each fills, for so many pieces of each length."""
    counts = counts.astype(np.int64).copy()
    patterns = list_patterns(counts)
    out = []
    for pattern, times in zip(patterns, fit_repeats(patterns, counts).astype(np.int64)):
        lengths, mult = np.unique(pattern[pattern > 0], return_counts=True)
        times = min(int(times), int((counts[lengths] // mult).min()))
        if times:
            counts[lengths] -= mult * times
            out.append((pattern[pattern > 0].tolist(), times))
    return out + best_fit(counts)


class Places:
    """Where the pieces of each length go, by their number among all of that length."""

    def __init__(self, plan: list[tuple[list[int], int]], longest: int):
        first, runs = 0, []
        for pattern, times in plan:
            runs += [(n, times, first, offset) for n, offset in zip(pattern, np.cumsum([0, *pattern]).tolist())]
            first += times
        length, times, self.sequence, self.offset = np.array(sorted(runs), np.int64).reshape(-1, 4).T
        before = np.cumsum(times) - times
        self.number = before - before[np.searchsorted(length, length)]
        self.key = (length << 48) + self.number

    def of(self, length: np.ndarray, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        run = np.searchsorted(self.key, (length.astype(np.int64) << 48) + number, "right") - 1
        return self.sequence[run] + number - self.number[run], self.offset[run]


def cut_documents(docs: DataFrame, path: str, end_id: int, longest: int) -> DataFrame:
    """Pieces of at most longest ids, with the task that made each and its number among those of its length there."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, seen = TaskContext.get().partitionId(), np.zeros(longest + 1, np.int64)
        for batch in sliced(batches):
            ids, begins = encode_spaced(load(path), batch.column("text"), end_id)
            n = -(-np.diff(begins) // longest)
            doc = np.repeat(np.arange(len(n)), n)
            piece = ranges(np.zeros(len(n), np.int64), n)
            first = np.diff(begins) - (n - 1) * longest
            length = np.where(piece > 0, longest, first[doc])
            start = np.where(piece > 0, first[doc] + (piece - 1) * longest, 0)
            order = np.argsort(length, kind="stable")
            place = np.empty(len(length), np.int64)
            place[order] = np.arange(len(length)) - np.searchsorted(length[order], length[order])
            place += seen[length]
            seen += np.bincount(length, minlength=longest + 1)
            at = begins[doc] + start
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(doc)), pa.array(piece.astype(np.int32)), pa.array(start),
                 pa.array(length.astype(np.int32)), pa.array([ids[a:a + k].tobytes() for a, k in zip(at, length)], pa.binary()),
                 pa.array(np.full(len(doc), part, np.int32)), pa.array(place)],
                names=["doc_id", "piece", "start", "length", "ids", "part", "place"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(cut, PIECES)


def pack_by_patterns(docs: DataFrame, tokenizer: str | None = None, end_id: int = 2, longest: int = 1024) -> DataFrame:
    """One row per piece: doc_id, piece, start, length, sequence_id, offset, ids and their checksum ids_crc32.

    ids are little-endian unsigned 32-bit integers. The checksum is there for readers that do not
    need the ids: Spark then leaves them on disk.
    """
    cut = cut_documents(docs, tokenizer_file(tokenizer, "byte_bpe_50k.json"), end_id, longest)
    pieces = saved(cut.withColumn("ids_crc32", F.crc32("ids")), "pieces")
    shorter = pieces.where(F.col("length") < longest)
    numbers = saved(shorter.groupBy("length", "part").agg(F.count("*").alias("n")).withColumn(
        "before", F.sum("n").over(Window.partitionBy("length").orderBy("part")) - F.col("n")), "numbers")
    counts = np.zeros(longest + 1, np.int64)
    for row in numbers.groupBy("length").agg(F.sum("n").alias("n")).collect():
        counts[row.length] = row.n
    places = Places(plan_sequences(counts), longest)

    @F.arrow_udf("sequence_id bigint, offset bigint")
    def put(length: pa.Array, number: pa.Array) -> pa.Array:
        found = places.of(length.to_numpy(), number.to_numpy())
        return pa.StructArray.from_arrays([pa.array(x) for x in found], names=["sequence_id", "offset"])

    columns = ["doc_id", "piece", "start", "length", "ids", "ids_crc32"]
    packed = shorter.join(numbers, ["length", "part"]).select(
        *columns, put("length", F.col("place") + F.col("before")).alias("put")).select(*columns, "put.*")
    # A full piece is a sequence of its own; their ids are negative.
    alone = pieces.where(F.col("length") == longest).select(
        *columns, (-1 - F.shiftleft(F.col("part").cast("bigint"), 40) - F.col("place")).alias("sequence_id"),
        F.lit(0).cast("bigint").alias("offset"))
    return packed.unionByName(alone).withColumn("length", F.col("length").cast("bigint"))


def best_packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document in sequences of at most 1024 tokens, few of them, with a checksum of each piece's ids."""
    return pack_by_patterns(documents(spark, sf_dir)).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
