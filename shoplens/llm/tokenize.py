"""Token ids of whole Arrow columns of text, from a tokenizer file.

No token spans two words, so a text's ids are its words' ids in a row. Each distinct
word is therefore encoded once and its ids are copied to every place where the word
stands. A Python worker keeps the ids of its words for the batches that follow.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Words in one string for the tokenizer, and strings handed to it at once.
LINE_WORDS, SLICE_LINES = 400, 100
# Words whose ids a Python worker keeps; with more, it starts anew.
KEPT_WORDS = 1 << 19


def tokenizer_file(path: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """The given file, or the one of this name in the folder TOKENIZER_DIR."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], name)


@lru_cache(maxsize=2)
def load(path: str):
    """The tokenizer of a file, loaded once in each Python worker."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path)


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indices start, start + 1, ... of each range, one range after the other."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - lengths), lengths)


def encode_lines(tokenizer, lines: list[list[str]], between: str) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all words of all lines in a row, and the number of ids of each word.

    The words of a line are encoded as one string, with between among them.
    """
    ids, counts = [np.zeros(0, np.uint32)], [np.zeros(0, np.int64)]
    for at in range(0, len(lines), SLICE_LINES):
        part = lines[at:at + SLICE_LINES]
        for line, found in zip(part, tokenizer.encode_batch([between.join(x) for x in part], add_special_tokens=False)):
            ends = np.cumsum([len(w) + len(between) for w in line])
            begins = np.fromiter((a for a, _ in found.offsets), np.int64, len(found.ids))
            ids.append(np.array(found.ids, np.uint32))
            counts.append(np.bincount(np.searchsorted(ends, begins, "right"), minlength=len(line)))
    return np.concatenate(ids), np.concatenate(counts)


def in_lines(words: list[str]) -> list[list[str]]:
    """The words in lines of LINE_WORDS."""
    return [words[i:i + LINE_WORDS] for i in range(0, len(words), LINE_WORDS)]


class KnownWords:
    """The ids of words that were encoded before, in a row, and the number of ids of each word."""

    def __init__(self):
        self.place: dict[str, int] = {}
        self.ids, self.counts = np.zeros(0, np.uint32), np.zeros(0, np.int64)

    def find(self, tokenizer, words: list[str], lines: Callable[[list[str]], list[list[str]]],
             between: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """ids and counts, and each word's place in counts; lines says which new words are encoded together."""
        if len(self.place) > KEPT_WORDS:
            self.__init__()
        new = lines([w for w in words if w not in self.place])
        ids, counts = encode_lines(tokenizer, new, between)
        self.place.update(zip(chain.from_iterable(new), range(len(self.counts), len(self.counts) + len(counts))))
        self.ids, self.counts = np.append(self.ids, ids), np.append(self.counts, counts)
        return self.ids, self.counts, np.fromiter(map(self.place.__getitem__, words), np.int64, len(words))


@lru_cache(maxsize=2)
def known_words(tokenizer, between: str) -> KnownWords:
    """The words that this Python worker has encoded with a tokenizer."""
    return KnownWords()


def encode_column(tokenizer, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts in a row, each text's followed by end_id, and where each text begins.

    The second array has one more entry than there are texts. A null text has the end id alone.
    """
    split = pc.ascii_split_whitespace(pc.fill_null(texts, "").cast(pa.large_string()))
    n_words = pc.list_value_length(split).to_numpy(zero_copy_only=False).astype(np.int64)
    coded = split.flatten().dictionary_encode()
    ids, counts, place = known_words(tokenizer, " ").find(tokenizer, coded.dictionary.to_pylist(), in_lines, " ")
    return joined_ids(ids, counts, place[coded.indices.to_numpy(zero_copy_only=False)], n_words, end_id)


def joined_ids(ids: np.ndarray, counts: np.ndarray, codes: np.ndarray, n_words: np.ndarray,
               end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """The ids of texts that consist of words known by code, with counts[code] ids each."""
    firsts = np.cumsum(counts) - counts
    # One further "word" closes each text: the end id, put behind the ids of all words.
    ids = np.append(ids, np.uint32(end_id))
    closes = np.cumsum(n_words + 1) - 1
    at = np.ones(int((n_words + 1).sum()), bool)
    at[closes] = False
    code = np.full(len(at), len(counts), np.int64)
    code[at] = codes
    firsts, counts = np.append(firsts, len(ids) - 1), np.append(counts, 1)
    sizes = counts[code]
    begins = np.concatenate([[0], np.cumsum(sizes)[closes]]).astype(np.int64)
    return ids[ranges(firsts[code], sizes)], begins


def spaced_parts(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Texts cut before white space that follows a character of another kind, and each text's number of parts.

    A byte-level tokenizer never joins such a character and what comes after it into one token,
    so a text's ids are those of its parts in a row. Where white space outside ASCII may stand
    before the cut, there is none.
    """
    texts = pa.concat_arrays([pc.fill_null(texts, "").cast(pa.large_string())])
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = np.frombuffer(data or b"", np.uint8)[:ends[-1]]
    space = (raw == 0x20) | (raw >= 0x09) & (raw <= 0x0D)
    # Before the white space: a visible ASCII character, or one of two bytes that is no space.
    plain = (raw > 0x20) & (raw < 0x7F)
    plain[1:] |= (raw[1:] >= 0x80) & (raw[:-1] > 0xC2) & (raw[:-1] < 0xE0)
    cut = np.zeros(len(raw) + 1, bool)
    cut[1:-1] = space[1:] & plain[:-1]
    cut[ends] = True
    at = np.flatnonzero(cut)
    parts = pa.Array.from_buffers(pa.large_string(), max(0, len(at) - 1), [None, pa.py_buffer(at.astype(np.int64)), data])
    return parts, np.diff(np.searchsorted(at, ends))


def spaced_lines(parts: list[str]) -> list[list[str]]:
    """Parts that begin and end as at a cut in lines, the others (at ends of texts) one by one."""
    is_cut = lambda p: p[0] in " \t\n\v\f\r" and ("!" <= p[-1] <= "~" or "\xc0" <= p[-1] <= "\u07ff")
    return in_lines([p for p in parts if is_cut(p)]) + [[p] for p in parts if not is_cut(p)]


def encode_spaced(tokenizer, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """As encode_column, for a byte-level tokenizer: white space belongs to its tokens."""
    parts, n_parts = spaced_parts(texts)
    coded = parts.dictionary_encode()
    ids, counts, place = known_words(tokenizer, "").find(tokenizer, coded.dictionary.to_pylist(), spaced_lines, "")
    return joined_ids(ids, counts, place[coded.indices.to_numpy(zero_copy_only=False)], n_parts, end_id)
