"""Columns shared by the text operators, and tables saved between their steps."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pandas.util import hash_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.session import checkpoint_dir

# Words are runs of anything but the ASCII white space characters.
SPACES = r"[\x20\x09-\x0D]+"
# Bytes of text that Python code works on at once.
SLICE_BYTES = 1 << 22


def documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The table of documents in a folder of tables."""
    return spark.read.parquet(f"{sf_dir}/documents.parquet")


def words(text: Column) -> Column:
    """The words of a text as an array; null counts as an empty text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACES), "")


def slices(texts: pa.Array, size: int = SLICE_BYTES) -> list[np.ndarray]:
    """The rows of a column of texts in groups of about size bytes."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    return np.split(np.arange(len(sizes)), np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // size)) + 1)


def sliced(batches: Iterator[pa.RecordBatch], size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of all batches in batches of about size bytes of text: bounds the memory of a task."""
    for batch in batches:
        parts = slices(batch.column("text"), size)
        yield from (batch.take(pa.array(rows)) for rows in parts) if len(parts) > 1 else [batch]


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of each word of all texts in a row, and where each text's words begin.

    Each distinct word is hashed once. The second array has one more entry than there are texts.
    """
    split = pc.ascii_split_whitespace(pc.fill_null(texts, "").cast(pa.large_string()))
    coded = split.flatten().dictionary_encode()
    distinct = np.array(coded.dictionary.to_pylist(), object)
    code = coded.indices.to_numpy(zero_copy_only=False)
    # White space at the ends of a text leaves empty strings, which are no words.
    real = (distinct != "")[code]
    ends = np.cumsum(pc.list_value_length(split).to_numpy(zero_copy_only=False))
    begins = np.concatenate([[0], np.cumsum(real)])[np.concatenate([[0], ends]).astype(np.int64)]
    return hash_array(distinct, categorize=False)[code[real]], begins


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write df once to the shared checkpoint folder and read it back.

    Cuts the lineage: later steps read the files, whichever executors are left.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/llm-{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def held_out(doc_id: Column, folds: int, fold: int) -> Column:
    """True for the fixed share of documents that models never learn from."""
    return F.crc32(doc_id.cast("string")) % folds == fold


class Marks:
    """A set of 64-bit hashes in a fixed number of bits: finds every member, and some others by chance.

    At most 2 ** (size - 6) rows go to the driver, and 2 ** (size - 3) bytes to each executor,
    whatever the number of hashes.
    """

    def __init__(self, hashes: DataFrame, size: int = 26):
        place = f"shiftrightunsigned({hashes.columns[0]}, {64 - size})"
        lanes = hashes.groupBy(F.expr(f"shiftright({place}, 6)").alias("lane")).agg(
            F.bit_or(F.expr(f"shiftleft(1L, CAST({place} & 63 AS INT))")).alias("bits")).where("lane IS NOT NULL").toArrow()
        table = np.zeros(1 << size - 6, np.int64)
        table[lanes["lane"].to_numpy()] = lanes["bits"].to_numpy()
        self.size, self.table = size, hashes.sparkSession.sparkContext.broadcast(table)

    def has(self, hashes: np.ndarray) -> np.ndarray:
        place = hashes.view(np.uint64) >> np.uint64(64 - self.size)
        return (self.table.value.view(np.uint64)[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1)) > 0

    def column(self, hashes: Column) -> Column:
        """True where a hash is in the set; null counts as 0."""
        @F.arrow_udf("boolean")
        def has(x: pa.Array) -> pa.Array:
            return pa.array(self.has(pc.fill_null(x, 0).to_numpy(zero_copy_only=False)))

        return has(hashes)
