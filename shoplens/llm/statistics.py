"""Counts that describe a text: words, symbols, repeated lines and repeated passages.

Everything is counted over whole texts, a few megabytes of them at a time. A null text counts as empty.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from shoplens.llm.text import slices

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines",
          "n_distinct_words", "n_capitals", "n_digits", "n_marks", "n_bars")
# Characters of single bytes that are counted, by the name of their count.
BYTES = {"n_symbols": b"#*$%&|<>", "n_capitals": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "n_digits": b"0123456789",
         "n_marks": b"!?.,;:", "n_bars": b"|"}


def repeats(words: np.ndarray, window: int = 3) -> tuple[int, int]:
    """Distinct words, and words inside windows that are found twice or more, of one text."""
    found, codes = np.unique(words, return_inverse=True)
    if len(words) <= window:
        return len(found), 0
    keys = np.zeros(len(words) - window + 1, np.int64)
    for i in range(window):
        keys = keys * len(found) + codes[i:len(keys) + i]
    _, at, times = np.unique(keys, return_inverse=True, return_counts=True)
    covered, twice = np.zeros(len(words), bool), times[at] > 1
    for i in range(window):
        covered[i:len(keys) + i] |= twice
    return len(found), int(covered.sum())


def text_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    """Each of COUNTS for each text."""
    parts = [slice_counts(texts.take(pa.array(rows))) for rows in slices(texts)]
    return {name: np.concatenate([part[name] for part in parts]) for name in COUNTS}


def slice_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    """text_counts for texts that are worked on at once."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    n = len(texts)
    out = {name: np.zeros(n, np.int64) for name in COUNTS}
    if not n:
        return out
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + n + 1]
    raw = np.frombuffer(data or b"", np.uint8)[:ends[-1]]
    for name, chars in BYTES.items():
        wanted = np.zeros(256, bool)
        wanted[list(chars)] = True
        out[name] = np.diff(np.searchsorted(np.flatnonzero(wanted[raw]), ends))

    split = pc.ascii_split_whitespace(texts)
    row, word = pc.list_parent_indices(split), split.flatten()
    real = pc.greater(pc.binary_length(word), 0)
    row, word = row.filter(real).to_numpy(), word.filter(real)
    out["n_words"] = np.bincount(row, minlength=n)
    out["word_chars"] = np.bincount(row, pc.utf8_length(word).to_numpy(), minlength=n).astype(np.int64)
    codes = word.dictionary_encode().indices.to_numpy()
    begins = np.searchsorted(row, np.arange(n + 1))
    for i in np.flatnonzero(out["n_words"]):
        out["n_distinct_words"][i], out["n_repeat_words"][i] = repeats(codes[begins[i]:begins[i + 1]])

    split = pc.split_pattern(texts, "\n")
    row, line = pc.list_parent_indices(split), split.flatten()
    real = pc.match_substring_regex(line, r"[^\x20\x09-\x0D]")
    row, line = row.filter(real).to_numpy(), line.filter(real).dictionary_encode().indices.to_numpy()
    out["n_lines"] = np.bincount(row, minlength=n)
    own = np.unique(row.astype(np.int64) * (len(line) + 1) + line)
    out["n_dup_lines"] = out["n_lines"] - np.bincount(own // (len(line) + 1), minlength=n)
    return out


def with_counts(docs: DataFrame) -> DataFrame:
    """row (all columns of docs as a struct) and the counts of each row's text."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = batch.column("row")
            counts = text_counts(row.field("text"))
            yield pa.RecordBatch.from_arrays(
                [row, *(pa.array(counts[name], pa.int64()) for name in COUNTS)], names=["row", *COUNTS])

    rows = docs.select(F.struct("*").alias("row"))
    return rows.mapInArrow(counted, StructType([*rows.schema, *(StructField(n, LongType()) for n in COUNTS)]))


def document_counts(docs: DataFrame) -> DataFrame:
    """doc_id and the counts of each row's text."""
    return with_counts(docs.select(F.col("doc_id").cast("bigint"), "text")).select("row.doc_id", *COUNTS)


def features(count: Callable[[str], Any] = F.col, log1p: Callable[[Any], Any] = F.log1p,
             greatest: Callable[[Any, Any], Any] = lambda a, b: F.greatest(a, F.lit(b)),
             least: Callable[[Any, Any], Any] = lambda a, b: F.least(a, F.lit(b))) -> dict[str, Column]:
    """Shares made from the counts, which do not depend on a text's length, and the length itself.

    Columns for a table with the counts, unless other functions are given.
    """
    per = lambda part, whole: count(part) / greatest(count(whole), 1)
    return {
        "log_words": log1p(count("n_words")),
        "word_length": least(per("word_chars", "n_words"), 100.0),
        "symbol_share": per("n_symbols", "word_chars"),
        "bar_share": per("n_bars", "n_words"),
        "capital_share": per("n_capitals", "word_chars"),
        "digit_share": per("n_digits", "word_chars"),
        "mark_share": per("n_marks", "word_chars"),
        "dup_line_share": per("n_dup_lines", "n_lines"),
        "repeat_share": per("n_repeat_words", "n_words"),
        "distinct_share": per("n_distinct_words", "n_words"),
    }


def text_features(texts: pa.Array) -> np.ndarray:
    """The features of each text, one row each, for use within Python code."""
    found = features(text_counts(texts).__getitem__, np.log1p, np.maximum, np.minimum)
    return np.column_stack(list(found.values()))
