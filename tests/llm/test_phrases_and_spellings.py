"""Collocations, spelling variants and pattern packing against brute-force versions, on texts made up here."""

from __future__ import annotations

import random
import re
import string
from collections import Counter
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest

from shoplens.llm import collocations, pattern_packing, spelling_variants
from shoplens.llm.tokenize import encode_spaced, load, tokenizer_file

SCHEMA = "doc_id bigint, text string, lang string, w1 string, n bigint, phrase string, length string, ids string"
LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def table(spark, texts: list[tuple]):
    return spark.createDataFrame([(*t, "x", 1, None, "y", "z") for t in texts], SCHEMA).repartition(4)


@pytest.fixture(scope="module")
def texts() -> list[tuple]:
    """Few words in many orders, with set phrases, copies, nulls, odd spaces and very long words."""
    rng = random.Random(6)
    words = ["the", "of", "New", "York", "Zoo", "a", "cat", "été", "Öl", "x y", "\x1c"]
    sets = ["new York zoo", "of the", "as far as we know", "a a a a a"]
    out = []
    for i in range(150):
        parts = rng.choices(words, k=rng.randint(0, 60)) + rng.choices(sets, k=4)
        rng.shuffle(parts)
        text = "".join(w + rng.choice([" ", " ", " ", "  ", "\t", ", ", ".\n", "!?"]) for w in parts)
        out.append((i * 7, text, rng.choice(["en", "fr", None, "und"])))
    return out + [(2000, None, "en"), (2001, "", None), (2002, " ., \r", "de"), out[3], out[3],
                  (2003, "new york " * 4000, "en"), (2004, "ab" * 50_000, "fr")]


def best_phrases(texts: list[tuple], least: int, most: int, percent: int) -> set[tuple]:
    counts = {}
    for _, text, lang in texts:
        own = counts.setdefault(lang or "und", Counter())
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            own[()] += len(words)
            own.update(tuple(words[i:i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    out = set()
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        around = Counter()
        for p, a in candidates.items():
            for k in range(2, len(p)):
                for i in range(len(p) - k + 1):
                    around[p[i:i + k]] = max(around[p[i:i + k]], a)
        rows = []
        for p, a in candidates.items():
            if 100 * around[p] < percent * a:
                score, k = min((2000000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
                rows.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(rows)[:most], 1):
            out.add((lang, rank, phrase.decode(), -a, l, r, f[()], -score))
    return out


def test_collocations_match_counting_every_phrase(spark, texts):
    for least, most, percent in ((5, 40, 80), (30, 2000, 80), (2, 2000, 50)):
        found = collocations.collocations(table(spark, texts), least, most, percent)
        assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
        assert {tuple(r) for r in found.collect()} == best_phrases(texts, least, most, percent)
    assert collocations.collocations(table(spark, texts[:0])).count() == 0


def test_marks_set_by_chance_do_not_change_the_counts(spark, texts, monkeypatch):
    """With a table far too small for them, nearly every word looks frequent."""
    marks = collocations.Marks
    monkeypatch.setattr(collocations, "Marks", lambda hashes: marks(hashes, 7))
    found = collocations.collocations(table(spark, texts), 5, 40, 80)
    assert {tuple(r) for r in found.collect()} == best_phrases(texts, 5, 40, 80)


def test_counted_hashes_are_cut():
    """Counts are shuffled with 32 bits of each hash, which add up over all hashes that share them."""
    hashes = np.array([1 << 40, (1 << 40) + 5, 3 << 62 & (1 << 64) - 1, 7], np.uint64)
    counted = collocations.counted_keys(hashes)
    assert dict(zip(counted["key"].to_pylist(), counted["n"].to_pylist())) == {1 << 40: 2, -(1 << 62): 1, 0: 1}


def spellings(texts: list[tuple], one_in: int, letters: int, least: int, times: int) -> dict[str, tuple]:
    n = Counter()
    for doc_id, text in texts:
        for word in re.findall(r"[A-Za-zÀ-ÿ]+", text or ""):
            word = word.translate(LOWER)
            h = crc32(f"{doc_id}:{word}".encode())
            n[word[:h % len(word)] + word[h % len(word) + 1:] if h % one_in == 0 else word] += 1
    n = {w: k for w, k in n.items() if len(w) >= letters and k >= least}

    def near(a: str, b: str) -> bool:
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        a, b = sorted((a, b), key=len)
        return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))

    out = {}
    for w in n:
        around = sorted((-n[v], v) for v in n if near(w, v))
        form = around[0][1] if around and n[around[0][1]] >= times * n[w] else None
        out[w] = (form, n[w], len(around), n[form] if form else None)
    for w in out:
        root = w
        while out[root][0]:
            root = out[root][0]
        out[w] = (out[w][0], root, *out[w][1:])
    return out


def test_spellings_match_comparing_every_pair(spark):
    rng = random.Random(11)
    letters = "abcÀé÷"
    words = ["".join(rng.choices(letters, k=rng.randint(4, 9))) for _ in range(60)]
    for w in words[:40]:
        at = rng.randrange(len(w))
        words += [w[:at] + w[at + 1:], w[:at] + rng.choice(letters) + w[at:], w[:at] + "b" + w[at + 1:]]
    common = [k ** 3 for k in range(1, len(words) + 1)]
    rows = [(i, rng.choice([" ", "-", "1"]).join(rng.choices(words, common, k=200))) for i in range(120)]
    rows += [(500, None), (501, ""), (None, "abcabc " * 9), (502, "ABCabc " * 70 + "a" * 30_000), (502, ("b" * 3000 + " ") * 6), rows[0]]
    # A misspelling of a misspelling.
    rows += [(503, "caacaac " * 600 + "caacaacb " * 60 + "caacaacbb " * 6)]
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id bigint, text string, word string, n bigint").repartition(3)
    rows = [("" if i is None else i, t) for i, t in rows]
    for one_in, least_letters, least, times in ((199, 6, 5, 5), (9, 4, 1, 2)):
        found = spelling_variants.spelling_variants(docs, one_in, least_letters, least, times).collect()
        expected = spellings(rows, one_in, least_letters, least, times)
        assert {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in found} == expected
        assert len(found) == len(expected) > 50 and any(r.root not in (r.word, r.form) for r in found)
    assert spelling_variants.spelling_variants(docs.limit(0)).count() == 0


def test_ids_of_texts_with_any_white_space():
    rng = random.Random(2)
    pieces = ["a", "été", " ", "  ", "\n", "\t\r", " ", "　", " ", "\x85", "\x1f", "語", "😀", "it's", "42", "<|endoftext|>", "-"]
    texts = ["".join(rng.choices(pieces, k=rng.randint(0, 40))) for _ in range(3000)] + [None, "", " "]
    tokenizer = load(tokenizer_file(None, "byte_bpe_50k.json"))
    ids, begins = encode_spaced(tokenizer, pa.array(texts), 2)
    for text, a, b in zip(texts, begins, begins[1:]):
        assert ids[a:b].tolist() == tokenizer.encode(text or "", add_special_tokens=False).ids + [2]


def test_patterns_pack_every_document_whole(spark):
    rng = random.Random(3)
    texts = [(i, " ".join(rng.choices(["one", "zwei", "trois"], k=int(rng.lognormvariate(3.5, 1))))) for i in range(1500)]
    texts += [(5000, None), (5001, ""), (5002, "long " * 900), (5003, "a" * 4000), texts[8], texts[8]]
    longest = 128
    docs = spark.createDataFrame([(*t, 1, "x") for t in texts], "doc_id bigint, text string, length int, part string").repartition(5)
    found = pattern_packing.pack_by_patterns(docs, longest=longest).toPandas()
    tokenizer = load(tokenizer_file(None, "byte_bpe_50k.json"))
    expected = Counter()
    for doc_id, text in texts:
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [2], "<u4")
        ends = list(range(len(ids), 0, -longest))[::-1]
        expected.update((doc_id, i, a, b - a, ids[a:b].tobytes(), crc32(ids[a:b].tobytes()))
                        for i, (a, b) in enumerate(zip([0, *ends], ends)))
    assert Counter(zip(found.doc_id, found.piece, found.start, found.length, map(bytes, found.ids), found.ids_crc32)) == expected
    found = found.sort_values(["sequence_id", "offset"])
    placed = found.groupby("sequence_id").length
    assert (found.offset == placed.cumsum() - found.length).all() and placed.sum().max() <= longest
    assert placed.ngroups <= -(-found.length.sum() // longest) + 3
    assert pattern_packing.pack_by_patterns(docs.limit(0)).count() == 0


@pytest.mark.parametrize("lengths", [[], [1024], [600] * 50 + [424] * 30, list(range(1, 1025)) * 40, [30] * 999])
def test_plans_use_each_piece_once(lengths):
    counts = np.bincount(lengths, minlength=1025)
    plan = pattern_packing.plan_sequences(counts)
    used = np.zeros(1025, int)
    for pattern, times in plan:
        assert sum(pattern) <= 1024
        np.add.at(used, pattern, times)
    assert (used == counts).all()
    best = max(-(-sum(lengths) // 1024), sum(n > 512 for n in lengths))
    assert sum(times for _, times in plan) <= best * 1.01 + 1
