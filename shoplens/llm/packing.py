"""Pack documents into token sequences of fixed length at balanced attention cost.

Each task packs its own documents in groups of about group_tokens tokens, so nothing is
shuffled and a lost task repeats only its own work. The cost of a document in a sequence is
estimated as length + length ** 2 / quadratic_at: linear layers plus attention within the
document. Documents go, longest first, to the sequence of lowest cost that has room.

A group's sequences hold exactly its tokens: full ones, and for the rest sequences whose
lengths are different powers of two. Documents longer than a sequence are cut at multiples of
its length; a document that fits nowhere whole fills the gaps of the cheapest sequences.

Defined results: a null or empty text is the end token alone; repeated rows are packed each
for itself; equal lengths keep their order; an empty table gives no pieces; further columns
of the input are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.text import documents, sliced
from shoplens.llm.tokenize import encode_column, load, tokenizer_file

PIECES = ("doc_id bigint, start bigint, length bigint, doc_tokens bigint, "
          "sequence_id bigint, offset bigint, ids binary")


def sequence_lengths(total: int, longest: int) -> np.ndarray:
    """Lengths of the sequences that hold total tokens without padding."""
    rest = total % longest
    powers = [1 << k for k in range(rest.bit_length() - 1, -1, -1) if rest >> k & 1]
    return np.array([longest] * (total // longest) + powers, np.int64)


def pack(lengths: np.ndarray, longest: int, quadratic_at: float) -> list[tuple[int, int, int, int, int]]:
    """Pieces (document, start, length, sequence, offset) for documents of these lengths."""
    room = sequence_lengths(int(lengths.sum()), longest)
    full, cost, pieces = room.copy(), np.zeros(len(room)), []

    def put(doc: int, start: int, size: int, to: int) -> None:
        pieces.append((doc, start, size, to, int(full[to] - room[to])))
        room[to] -= size
        cost[to] += size + size * size / quadratic_at

    whole = [(longest, doc, at) for doc, n in enumerate(lengths) for at in range(0, n - longest + 1, longest)]
    rest = [(int(n % longest), doc, int(n - n % longest)) for doc, n in enumerate(lengths) if n % longest]
    for size, doc, start in whole + sorted(rest, key=lambda x: -x[0]):
        fits = np.flatnonzero(room >= size)
        if len(fits):
            put(doc, start, size, fits[cost[fits].argmin()])
            continue
        while size:
            fits = np.flatnonzero(room)
            to = fits[cost[fits].argmin()]
            part = min(size, int(room[to]))
            put(doc, start, part, to)
            start, size = start + part, size - part
    return pieces


def pack_documents(docs: DataFrame, tokenizer: str | None = None, end_id: int = 2, longest: int = 4096,
                   quadratic_at: float = 4096.0, group_tokens: int = 1 << 20) -> DataFrame:
    """One row per piece of a document, with its ids as little-endian unsigned 32-bit integers.

    longest has to be a power of two. Sequence ids are unique over the table.
    """
    path = tokenizer_file(tokenizer)

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_id = TaskContext.get().partitionId() << 40
        for batch in sliced(batches):
            ids, begins = encode_column(load(path), batch.column("text"), end_id)
            doc_ids, sizes = batch.column("doc_id"), np.diff(begins)
            group = (begins[1:] - 1) // group_tokens
            for rows in np.split(np.arange(len(sizes)), np.flatnonzero(np.diff(group)) + 1):
                if not len(rows):
                    continue
                doc, start, size, to, offset = np.array(pack(sizes[rows], longest, quadratic_at)).T
                doc = rows[doc]
                at = begins[doc] + start
                yield pa.RecordBatch.from_arrays(
                    [doc_ids.take(pa.array(doc)), *map(pa.array, (start, size, sizes[doc], to + first_id, offset)),
                     pa.array([ids[a:a + n].tobytes() for a, n in zip(at, size)], pa.binary())],
                    names=["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])
                first_id += int(to.max()) + 1

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(packed, PIECES)


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document in sequences of at most 4096 tokens, with a checksum of each piece's ids."""
    return pack_documents(documents(spark, sf_dir)).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
