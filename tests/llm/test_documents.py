"""Each corpus operator against a brute-force version, on small tables made up for these tests."""

from __future__ import annotations

import hashlib
import random
import re
import string
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from shoplens.llm import (decision_lists, fingerprints, jaccard_join, language_id, mixing, packing, preferences,
                          quality_classifier, substring_dedup, token_store, tokenize)
from shoplens.llm.components import connected_components
from shoplens.llm.statistics import document_counts
from shoplens.llm.text import word_hashes
from shoplens.llm.tokenize import load, tokenizer_file

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, size string, key string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def invented(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(1, 5))) for _ in range(n))


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Made-up texts with copies, near copies, shared passages, nulls, empty and very long ones."""
    rng = random.Random(3)
    texts = [invented(rng, rng.randint(1, 300)) for _ in range(40)]
    passage = invented(rng, 70)
    texts += [f"{invented(rng, 20)} {passage} {invented(rng, 9)}" for _ in range(6)]
    texts += [texts[3]] * 4 + [texts[5].upper(), texts[7] + " end", " ".join(texts[9].split()[1:])]
    for _ in range(12):
        words = texts[0].split()
        words[rng.randrange(len(words))] = "changed"
        texts.append(" ".join(words))
    texts += [None, None, "", " \t\n", "a", "one\n\ntwo\ntwo\n", invented(rng, 9000), " xİ ퟿ <|endoftext|>"]
    rng.shuffle(texts)
    table = [(i * 3, t, rng.choice(["en", "fr", None]), rng.choice(["b", "a", None, "é"]), 0, "x", None)
             for i, t in enumerate(texts)]
    return table


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def ids_of(text: str | None, end: int) -> np.ndarray:
    return np.array(load(tokenizer_file()).encode(text or "", add_special_tokens=False).ids + [end], "<u4")


def test_packed_pieces_hold_every_token_once(docs, none, rows):
    found = packing.pack_documents(docs, group_tokens=5000).toPandas().sort_values(["doc_id", "start"])
    for doc_id, text, *_ in rows:
        own = found[found.doc_id == doc_id]
        assert b"".join(map(bytes, own.ids)) == ids_of(text, 2).tobytes()
        assert (own.start == own.length.cumsum() - own.length).all()
    found = found.sort_values(["sequence_id", "offset"])
    placed = found.groupby("sequence_id").length
    assert (found.offset == placed.cumsum() - found.length).all()
    assert all(n == 4096 or n & (n - 1) == 0 for n in placed.sum())
    assert packing.pack_documents(none).count() == 0


def test_token_store_gives_back_what_was_written(spark, docs, none, rows, tmp_path):
    for name, table in (("full", docs), ("empty", none)):
        token_store.write_token_store(table, f"{tmp_path}/{name}", block_tokens=3000)
    start = 0
    for row, (doc_id, text, *_) in zip(token_store.read_token_store(spark, f"{tmp_path}/full").orderBy("doc_id").collect(),
                                       rows, strict=True):
        own = ids_of(text, 1)
        assert (row.doc_id, row.start, row.n_tokens, bytes(row.ids)) == (doc_id, start, len(own), own.tobytes())
        start += len(own)
    assert token_store.read_token_store(spark, f"{tmp_path}/empty").count() == 0


def test_token_store_learns_from_whole_texts(spark, tmp_path, monkeypatch):
    """Long texts that begin alike: the dictionary's samples also hold what comes later."""
    seen, train = [], token_store.train_dictionary
    monkeypatch.setattr(token_store, "train_dictionary", lambda samples, size: seen.extend(samples) or train(samples, size))
    texts = [(i, "a " * 15_000 + f"{i} later " * 15_000) for i in range(3)]
    token_store.write_token_store(spark.createDataFrame(texts, "doc_id bigint, text string"), f"{tmp_path}/long")
    later = ids_of(" later", 1)[:-1].astype("<u2").tobytes()
    assert sum(later in s for s in seen) >= 3
    assert max(map(len, seen)) <= 2 * 10_000


def test_mix_comes_near_its_targets(docs, none, rows):
    found = mixing.mix(docs).toPandas()
    sizes = {r[0]: len(WORD.findall(r[1] or "")) for r in rows}
    assert dict(zip(found.doc_id, found["size"])) == sizes
    assert found.repeats.between(0, 3).all()
    taken = (found["size"] * found.repeats).groupby(found.source, dropna=False).sum()
    target = found.groupby("source", dropna=False).target.first()
    assert target.sum() == pytest.approx(sum(sizes.values()))
    assert ((taken - target).abs() <= 1 + found.groupby("source", dropna=False)["size"].max() / 2).all()
    assert mixing.mix(none).count() == 0


def test_subset_sum_is_exact_where_a_sum_exists():
    rng = np.random.default_rng(1)
    for _ in range(50):
        sizes, counts = rng.choice(np.arange(1, 60), 6, replace=False), rng.integers(0, 5, 6)
        sums = {0}
        for size, count in zip(sizes, counts):
            sums = {s + size * k for s in sums for k in range(count + 1)}
        budget = int(rng.integers(0, (sizes * counts).sum() + 1))
        taken = mixing.subset_sum(sizes, counts, budget)
        assert (taken <= counts).all()
        if budget <= sizes.max():
            assert abs((taken * sizes).sum() - budget) == min(abs(s - budget) for s in sums)


def test_repeated_windows_are_removed(docs, none, rows):
    seen, expected = {}, {}
    for doc_id, text, *_ in sorted(rows, key=lambda r: r[0]):
        own, gone = WORD.findall(text or ""), set()
        windows = [tuple(own[i:i + 50]) for i in range(len(own) - 49)]
        for i, w in enumerate(windows):
            if seen.get(w, doc_id) < doc_id:
                gone.update(range(i, i + 50))
            seen.setdefault(w, doc_id)
        expected[doc_id] = (len(own), len(gone), " ".join(w for i, w in enumerate(own) if i not in gone))
    found = substring_dedup.remove_repeats(docs).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in found} == expected
    assert sum(n for _, n, _ in expected.values()) > 300
    assert substring_dedup.remove_repeats(none).count() == 0


def test_rows_of_a_common_passage_are_not_gathered(docs, monkeypatch):
    """Neither a join nor a shuffle by the anchor brings all its surroundings into one task."""
    plans, saved = {}, substring_dedup.saved

    def noted(df, name):
        plans[name] = df._jdf.queryExecution().optimizedPlan().toString()
        return saved(df, name)

    monkeypatch.setattr(substring_dedup, "saved", noted)
    assert substring_dedup.remove_repeats(docs).where("n_removed > 0").count() > 0
    assert "Join" not in plans["open"]


def test_a_common_passage_costs_few_rows_in_each_document(spark, monkeypatch):
    """However many windows the passage has; with or without lookups, the same words are removed."""
    rng = random.Random(5)
    passage = invented(rng, 120)
    texts = [(i, f"{invented(rng, 30 + i)} {passage} {rng.choice('abc')} {invented(rng, 40)}") for i in range(30)]
    table = spark.createDataFrame(texts, "doc_id bigint, text string")
    spans = substring_dedup.repeated_spans(table, 50).collect()
    assert {s.doc_id for s in spans} == set(range(1, 30))
    assert len(spans) < 10 * 29
    found = []
    for common in (1 << 16, 60, 0):
        monkeypatch.setattr(substring_dedup, "COMMON", common)
        found.append(sorted(substring_dedup.remove_repeats(table).collect()))
    assert found[0] == found[1] == found[2]
    assert all(r.n_removed >= 120 for r in found[0][1:])


@pytest.mark.parametrize("size,percent", [(4, 85), (5, 80)])
def test_near_duplicates_match_all_pairs(docs, none, rows, size, percent):
    lower = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    sets = {}
    for doc_id, text, *_ in rows:
        own = WORD.findall((text or "").translate(lower))
        sets[doc_id] = {tuple(own[i:i + size]) for i in range(max(1, len(own) - size + 1))} if own else set()
    root = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= percent * (len(sets[a]) + len(sets[b]) - both):
                low, high = sorted((root[a], root[b]))
                root = {i: low if r == high else r for i, r in root.items()}
    found = jaccard_join.near_duplicates(docs, size, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {i: (len(s), root[i]) for i, s in sets.items()}
    assert jaccard_join.near_duplicates(none, size, percent).count() == 0


def test_one_of_each_group_judges_rows_that_share_a_doc_id(spark):
    """Clashing ids of merged sources: only near copies go, each text keeps one row."""
    rng = random.Random(8)
    a, b, c, d = (invented(rng, 60) for _ in range(4))
    table = [(1, a), (2, a + " end"), (2, b), (3, c), (3, d), (4, c), (5, b), (6, d), (6, d), (7, None), (7, ""), (None, a)]
    docs = spark.createDataFrame(table, "doc_id bigint, text string")
    kept = [tuple(r) for r in jaccard_join.one_of_each_group(docs).collect()]
    assert sorted(kept, key=str) == sorted([(1, a), (2, b), (3, c), (3, d), (7, None), (7, ""), (None, a)], key=str)


def test_operators_and_stages_keep_all_columns(spark, rows, tmp_path):
    """Columns of any name come back as they were, also those that the steps use themselves."""
    names = ["base", "last", "order", "removed", "span_doc", "own_words", "node", "size", "copy", "row", "open", "part", "repeat"]
    table = [(*r[:5], *(f"{n}-{r[0]}" for n in names)) for r in rows]
    docs = spark.createDataFrame(table, ", ".join([SCHEMA.split(", size")[0], *(f"{n} string" for n in names)]))
    labelled(spark)[1].write.parquet(f"{tmp_path}/labels.parquet")
    results = [mixing.mix(docs.drop("size")), substring_dedup.remove_repeats(docs)]
    for name, stage in corpus_pipeline.STAGES[:4]:
        results.append(stage(spark, docs, str(tmp_path)))
        assert results[-1].columns == docs.columns, name
    for found in results:
        found = found.collect()
        assert found and all(r[n] == f"{n}-{r.doc_id}" for r in found for n in names if n != "size" or "target" not in r)


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(60) if i != 30] + [(7, 7)], "a bigint, b bigint")
    assert {r.node: r.component for r in connected_components(edges).collect()} == {
        i: 0 if i <= 30 else 31 for i in range(61)}


def test_fingerprints_estimate_jaccard_similarity(spark, rows):
    table = spark.createDataFrame([(r[0], r[1], (r[1] or "")[:len(r[1] or "") // 2]) for r in rows],
                                  "doc_id bigint, text string, half string")
    found = fingerprints.fingerprints(table, ["doc_id"], ["text", "half"], shingle_words=2)
    found = {r.doc_id: r for r in found.withColumn("near", fingerprints.likeness("text", "half")).collect()}
    errors, same = [], {}
    for doc_id, text, *_ in rows:
        own, half = WORD.findall(text or ""), WORD.findall((text or "")[:len(text or "") // 2])
        if len(own) > 100:
            errors.append(found[doc_id].near - max(0, len(half) - 1) / len(own))
        same.setdefault(" ".join(own), set()).add(tuple(found[doc_id].text))
    assert max(map(len, same.values())) == 1
    assert np.abs(errors).mean() < 0.08 and abs(np.mean(errors)) < 0.04


def test_fingerprints_weigh_repeated_lines(spark):
    """A line that makes up most of a text counts as often as it stands there."""
    rng = random.Random(4)
    line = invented(rng, 5)
    texts = [(i, *("\n".join([line] * 200 + [invented(rng, 400)]) for _ in range(2))) for i in range(8)]
    texts += [(i, "\n".join([line] * 90), "\n".join([line] * 30)) for i in range(8, 10)]
    found = fingerprints.fingerprints(spark.createDataFrame(texts, "doc_id bigint, a string, b string"), ["doc_id"], ["a", "b"])
    for r in found.select("doc_id", fingerprints.likeness("a", "b").alias("near")).collect():
        a, b = (Counter(tuple(w[i:i + 5]) for i in range(len(w) - 4)) for w in map(WORD.findall, texts[r.doc_id][1:]))
        assert r.near == pytest.approx((a & b).total() / (a | b).total(), abs=0.16)


def test_fingerprints_draw_by_weight(spark):
    """Samples of texts with many different weights agree as often as their generalised Jaccard similarity says."""
    rng = random.Random(1)
    texts, errors = [], []
    for i in range(300):
        a, b = ({f"w{i}x{w}": rng.choice(weights) for w in range(60)} for weights in ([1, 1, 2, 3, 9, 40], [0, 1, 1, 2, 5, 30]))
        texts.append((i, *(" ".join(Counter(x).elements()) for x in (a, b))))
    found = fingerprints.fingerprints(spark.createDataFrame(texts, "doc_id int, a string, b string"), ["doc_id"], ["a", "b"], 1)
    for r in found.select("doc_id", fingerprints.likeness("a", "b").alias("near")).collect():
        a, b = (Counter(text.split()) for text in texts[r.doc_id][1:])
        errors.append(r.near - (a & b).total() / (a | b).total())
    assert abs(np.mean(errors)) < 0.01 and np.abs(errors).mean() < 0.05 and np.abs(errors).max() < 0.16


def test_fingerprints_of_edited_documents(spark, rows, tmp_path):
    """The last third of a text gives way to the beginning of the next document."""
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    found = {r.doc_id: r for r in fingerprints.fingerprinted_documents(spark, str(tmp_path)).collect()}
    order = sorted(((r[0], r[1] or "") for r in rows), reverse=True)
    assert len(found) == len(rows)
    for (doc_id, text), (next_id, following) in zip(order, order[1:] + order[:1]):
        r, cut = found[doc_id], len(text) // 3
        edited = text[:len(text) - cut] + following[:cut]
        assert (r.n_chars, r.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        a, b, c = (Counter(tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4)) if w)
                   for w in map(WORD.findall, (text, edited, following)))
        for near, other in ((r.near_edited, b), (r.near_next, c)):
            assert near == pytest.approx((a & other).total() / (a | other).total() if a | other else 1, abs=0.2)
        assert (r.fingerprint == found[next_id].fingerprint) == (WORD.findall(text) == WORD.findall(following))


def test_preferences_share_the_common_turns(spark):
    # Conversations made up for this test.
    turns = [(1, side, i, role, text) for side, last in (("chosen", "yes"), ("rejected", "no <|end|>"))
             for i, (role, text) in enumerate([("user", "hi"), ("assistant", "hello"), (None, None), ("assistant", last)])]
    turns += [(2, "chosen", 0, "user", "alone"), *turns[:1]]
    first, second = preferences.format_preferences(spark.createDataFrame(
        turns, "pair_id int, side string, turn int, role string, text string")).orderBy("pair_id").collect()
    assert first.prompt == "<|user|>\nhi<|end|>\n<|assistant|>\nhello<|end|>\n<|user|>\n<|end|>\n"
    assert (first.chosen, first.rejected) == ("<|assistant|>\nyes<|end|>\n", "<|assistant|>\nno < |end|><|end|>\n")
    assert [first.chosen[s.start:s.end] for s in first.chosen_spans] == ["yes<|end|>\n"]
    assert (second.prompt, second.chosen, second.rejected) == ("", "<|user|>\nalone<|end|>\n", "")


def test_languages_of_unseen_texts(spark, none):
    # Invented words; each made-up language prefers its own letters.
    rng, letters = random.Random(5), {"en": "thenosa", "de": "ichenuz", "fr": "oueaixl", "es": "ciondar"}
    table = spark.createDataFrame([(i, " ".join("".join(rng.choices(letters[lang], k=5)) for _ in range(20)), lang)
                                   for i in range(200) for lang in letters], "doc_id bigint, text string, lang string")
    model = language_id.fit_languages(table.where("doc_id < 150"))
    unseen = table.where("doc_id >= 150").withColumnRenamed("lang", "doc_lang")
    found = language_id.with_language(unseen.selectExpr("hash(doc_id, doc_lang) AS doc_id", "text"), model)
    right = found.join(unseen.selectExpr("hash(doc_id, doc_lang) AS doc_id", "doc_lang"), "doc_id").where("lang_pred = doc_lang")
    assert right.count() >= 190
    odd = spark.createDataFrame([(1, None), (2, "12 !?"), (3, "")], "doc_id bigint, text string")
    assert {r.lang_pred for r in language_id.with_language(odd, model).collect()} == {"und"}
    assert language_id.with_language(odd, language_id.fit_languages(none)).count() == 3


def labelled(spark):
    """Made-up texts of which every fourth is mostly symbols, with labels."""
    rng = random.Random(9)
    texts = [(i, invented(rng, 80) if i % 4 else " ".join(x + "$$#" for x in invented(rng, 80).split())) for i in range(400)]
    return (spark.createDataFrame([*texts, (900, None), (901, "")], "doc_id bigint, text string"),
            spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(300)] + [(5, None), (6, 7)], "doc_id bigint, quality int"))


def test_quality_scores_of_unseen_texts(spark):
    docs, labels = labelled(spark)
    model = quality_classifier.fit_quality_model(document_counts(docs), labels)
    kept = {r.doc_id for r in quality_classifier.accepted(docs, model).collect()} - {900, 901}
    assert kept == {i for i in range(400) if i % 4}
    unlabelled = quality_classifier.fit_quality_model(document_counts(docs), labels.limit(0))
    assert quality_classifier.accepted(docs, unlabelled).count() == 0


def test_documents_stay_where_no_quality_could_be_learnt(spark, tmp_path):
    docs, labels = labelled(spark)
    for name, given in (("none", labels.limit(0)), ("others", labels.selectExpr("doc_id + 5000 AS doc_id", "quality")),
                        ("one_kind", labels.where("quality = 0"))):
        given.write.parquet(f"{tmp_path}/{name}/labels.parquet")
        assert corpus_pipeline.good_documents(spark, docs, f"{tmp_path}/{name}").count() == docs.count()


def test_learnt_rules_reject_unseen_symbols(spark):
    docs, labels = labelled(spark)
    counts = document_counts(docs)
    keep = decision_lists.fit_rules(counts, labels)
    named = counts.select("*", *(c.alias(n) for n, c in decision_lists.features().items()))
    assert {r.doc_id for r in named.where(keep).collect()} >= {i for i in range(400) if i % 4}
    assert not {r.doc_id for r in named.where(keep).collect()} & set(range(0, 400, 4))
    assert decision_lists.fit_rules(counts, labels.limit(0)) == "true"


def test_text_counts(spark):
    text = "a b c a b c d\nx | y\n\nx | y\n Z#1"
    row = document_counts(spark.createDataFrame([(1, text)], "doc_id bigint, text string")).first()
    assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (14, 16, 3, 1, 12)


def test_words_are_split_at_ascii_white_space_only(rows):
    texts = [r[1] for r in rows] + [" a b c\x0b\x0cd\x1ce ", "  lead"]
    found, begins = word_hashes(pa.array(texts))
    known = {}
    for text, a, b in zip(texts, begins, begins[1:]):
        own = WORD.findall(text or "")
        assert b - a == len(own)
        assert all(known.setdefault(w, h) == h for w, h in zip(own, found[a:b]))
    assert len(set(known.values())) == len(known) > 1000
    assert [len(x) for x in word_hashes(pa.array([], pa.string()))] == [0, 1]


@pytest.mark.parametrize("kept", [0, 1 << 19])
def test_ids_do_not_depend_on_the_words_kept(rows, monkeypatch, kept):
    """Batches that follow each other get the tokenizer's own ids, also if the kept words start anew."""
    monkeypatch.setattr(tokenize, "KEPT_WORDS", kept)
    texts = [r[1] for r in rows]
    for name, encode in (("word_bpe_49k.json", tokenize.encode_column), ("byte_bpe_50k.json", tokenize.encode_spaced)):
        tokenizer = load(tokenizer_file(name=name))
        for part in (texts[:30], texts[20:], texts[:30]):
            ids, begins = encode(tokenizer, pa.array(part, pa.string()), 2)
            for text, a, b in zip(part, begins, begins[1:]):
                assert ids[a:b].tolist() == tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
