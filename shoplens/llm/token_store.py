"""Token ids on disk: one zstandard frame per document, all with one shared dictionary.

A store is a Parquet table of blocks. A block holds the frames of consecutive documents in
ascending doc_id order, the offset of each frame, and the hash of the dictionary, so that a
short document is read by slicing one block and unpacking one frame. Spark writes and reads
the tables, so a store can lie wherever Spark can read, and a lost task writes its blocks anew.

Folders of a store: "blocks", and "dictionary" (one row: hash, bytes, width of an id).

Defined results: a null or empty text is the end token alone; rows with one doc_id lie next to
each other, in order of their text; a null doc_id comes first; an empty table gives an empty
store; further columns are ignored. A store whose dictionary does not match is refused.
"""

from __future__ import annotations

import hashlib
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.llm.text import documents
from shoplens.llm.tokenize import encode_column, load, tokenizer_file
from shoplens.session import checkpoint_dir

BLOCKS = ("shard int, block int, start_in_shard bigint, n_tokens bigint, dictionary_hash string, "
          "doc_ids array<bigint>, counts array<bigint>, offsets array<bigint>, frames binary")
DOCUMENTS = "doc_id bigint, start bigint, n_tokens bigint, ids binary"


def train_dictionary(samples: list[bytes], size: int) -> bytes:
    """A shared dictionary; too few samples for training serve as its content as they are."""
    try:
        return zstandard.train_dictionary(size, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[:size]


def training_pieces(ids: np.ndarray, length: int, count: int = 10) -> list[np.ndarray]:
    """The ids of a short text as one piece; of a longer one, a piece at a hashed place in each of count equal parts."""
    if len(ids) <= length * count:
        return [ids]
    edges = np.arange(count + 1) * len(ids) // count
    starts = np.random.default_rng(zlib.crc32(ids)).integers(edges[:-1], edges[1:] - length, endpoint=True)
    return [ids[a:a + length] for a in starts]


def write_token_store(docs: DataFrame, path: str, tokenizer: str | None = None, end_id: int = 1,
                      sample_documents: int = 1000, dictionary_bytes: int = 1 << 16,
                      block_tokens: int = 1 << 20, level: int = 3, piece_ids: int = 1000) -> None:
    """Encode all documents and write them as a store to path.

    The dictionary is trained on about sample_documents documents picked by a hash of doc_id,
    of each on all ids or, if it is long, on ten pieces of piece_ids ids from all over the text.
    """
    spark, file = docs.sparkSession, tokenizer_file(tokenizer)
    width = "<u2" if load(file).get_vocab_size() <= 1 << 16 else "<u4"
    docs = docs.select(F.col("doc_id").cast("bigint"), "text")

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, begins = encode_column(load(file), batch.column("text"), end_id)
            yield pa.RecordBatch.from_arrays(
                [pa.array([x.astype(width).tobytes() for a, b in zip(begins, begins[1:])
                           for x in training_pieces(ids[a:b], piece_ids)], pa.binary())], names=["ids"])

    share = max(1, int(sample_documents / max(1, docs.count()) * (1 << 30)))
    picked = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < share)
    samples = [bytes(r.ids) for r in picked.mapInArrow(pieces, "ids binary").collect()]
    shared = train_dictionary(samples, dictionary_bytes)
    mark = hashlib.sha256(shared).hexdigest()
    spark.createDataFrame([(mark, shared, width)], "hash string, dictionary binary, width string") \
        .coalesce(1).write.parquet(f"{path}/dictionary")

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        shard, block, start = TaskContext.get().partitionId(), 0, 0
        packer = zstandard.ZstdCompressor(level=level, dict_data=zstandard.ZstdCompressionDict(shared))
        for batch in batches:
            ids, begins = encode_column(load(file), batch.column("text"), end_id)
            group = (begins[1:] - 1) // block_tokens
            for rows in np.split(np.arange(len(group)), np.flatnonzero(np.diff(group)) + 1):
                if not len(rows):
                    continue
                frames = [packer.compress(ids[begins[i]:begins[i + 1]].astype(width).tobytes()) for i in rows]
                counts = np.diff(begins)[rows]
                offsets = np.cumsum([0, *map(len, frames)])
                yield pa.RecordBatch.from_pylist(
                    [{"shard": shard, "block": block, "start_in_shard": start, "n_tokens": int(counts.sum()),
                      "dictionary_hash": mark, "doc_ids": batch.column("doc_id").take(pa.array(rows)).to_pylist(),
                      "counts": counts.tolist(), "offsets": offsets.tolist(), "frames": b"".join(frames)}],
                    schema=BLOCK_SCHEMA)
                block, start = block + 1, start + int(counts.sum())

    ordered = docs.repartitionByRange("doc_id", F.xxhash64("text")).sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(blocks, BLOCKS).write.parquet(f"{path}/blocks")


BLOCK_SCHEMA = pa.schema([
    ("shard", pa.int32()), ("block", pa.int32()), ("start_in_shard", pa.int64()), ("n_tokens", pa.int64()),
    ("dictionary_hash", pa.string()), ("doc_ids", pa.list_(pa.int64())), ("counts", pa.list_(pa.int64())),
    ("offsets", pa.list_(pa.int64())), ("frames", pa.binary())])


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """One row per document: doc_id, ids of all documents before it, its ids (unsigned 32-bit)."""
    kept = spark.read.parquet(f"{path}/dictionary").first()
    mark, shared, width = kept.hash, bytes(kept.dictionary), kept.width
    stored = spark.read.parquet(f"{path}/blocks")
    # One row per task of the writer: the tokens of all shards before it.
    shards = stored.groupBy("shard").agg(F.sum("n_tokens").alias("tokens")).select(
        "shard", (F.sum("tokens").over(Window.orderBy("shard")) - F.col("tokens")).alias("before"))

    def unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(shared))
        for batch in batches:
            for row in (r for i in range(len(batch)) for r in batch.slice(i, 1).to_pylist()):
                if row["dictionary_hash"] != mark:
                    raise ValueError("a block was written with another dictionary than the store's")
                ids = [np.frombuffer(reader.decompress(row["frames"][a:b]), width).astype("<u4").tobytes()
                       for a, b in zip(row["offsets"], row["offsets"][1:])]
                counts = np.array(row["counts"], np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array(row["start"] + np.cumsum(counts) - counts),
                     pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary())],
                    names=["doc_id", "start", "n_tokens", "ids"])

    return stored.join(F.broadcast(shards), "shard").select(
        (F.col("before") + F.col("start_in_shard")).alias("start"), "dictionary_hash", "doc_ids", "counts",
        "offsets", "frames").mapInArrow(unpacked, DOCUMENTS)


def stored_token_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents to a new store, read it back and return each document's checksum."""
    path = f"{checkpoint_dir(spark).rstrip('/')}/token-store-{uuid.uuid4().hex}"
    write_token_store(documents(spark, sf_dir), path)
    return read_token_store(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
