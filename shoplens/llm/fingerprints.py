"""Fingerprint documents by consistent weighted sampling, with built-in Spark functions only.

A text is a set of weighted terms: its shingles, each weighted by how often it stands there. Each
of the LANES * SLOTS samples gives every weighted term a value and keeps the smallest one. Two texts
agree in a sample with a probability equal to their generalised Jaccard similarity, the sum of the
smaller weights over the sum of the larger ones, and the likeness of two fingerprints is the share
of samples that agree.

The value of a term follows Ioffe's sampling: a gamma-distributed r(term, sample) cuts the logarithm
of the weight into steps, and all weights of one step have one value. A term of weight 1 always lies
in step 0, whose value is a plain hash, so r is only drawn for repeated shingles. Terms of weight 1
that all texts of a row share are tried once for all of them.

A term goes through the aggregation once for each lane, as Spark compiles SLOTS minima in a row into
faster code than all of them.

Defined results: a null text counts as empty; two texts without words have likeness 1, one
without and one with words 0; a text with fewer words than a shingle is one term; a null
likeness does not occur. Rows that repeat a doc_id are ordered by their text.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.llm.text import documents, words

LANES, SLOTS = 4, 32
# Values of terms lie below this bound.
BOUND = 2 ** 62


def shingle_hashes(text: Column, size: int) -> Column:
    """Hashes of all runs of size words, in ascending order, with repeats."""
    own = F.transform(words(text), lambda w: F.xxhash64(w))
    each = lambda w: F.transform(F.sequence(F.lit(1), F.greatest(F.size(w) - size + 1, F.lit(1))),
                                 lambda i: F.xxhash64(F.slice(w, i, size)))
    return F.sort_array(F.flatten(F.transform(F.array(own), lambda w: F.when(F.size(w) > 0, each(w)).otherwise(
        F.array().cast("array<bigint>")))))


def weighted_terms(terms: Column) -> Column:
    """(term, weight) for each distinct value of a sorted array; the weight is its number."""
    last = F.filter(F.transform(terms, lambda t, i: F.when(
        (i == F.size(terms) - 1) | (F.get(terms, i + 1) != t), i)), lambda i: i.isNotNull())
    return F.transform(F.array(last), lambda ends: F.transform(ends, lambda e, k: F.struct(
        F.get(terms, e).alias("term"), (e - F.coalesce(F.get(ends, k - 1), F.lit(-1))).alias("weight"))))[0]


def likeness(a: Column, b: Column) -> Column:
    """Share of equal samples among those that at least one of two fingerprints has."""
    pairs = F.zip_with(a, b, lambda x, y: F.when(x.isNull() & y.isNull(), None).otherwise(F.coalesce(x == y, F.lit(False))))
    known = F.size(F.filter(pairs, lambda p: p.isNotNull()))
    return F.when(known == 0, 1.0).otherwise(F.size(F.filter(pairs, lambda p: p)) / known)


def as_text(samples: Column) -> Column:
    """A fingerprint as text: eight hexadecimal digits for a sample, eight dashes for a missing one."""
    return F.array_join(F.transform(samples, lambda x: F.coalesce(
        F.lower(F.lpad(F.hex(x), 8, "0")), F.lit("-" * 8))), "")


def first_value(unit: Column, slot: Column) -> Column:
    """A term's value in step 0: a whole number, equally likely anywhere below BOUND."""
    return F.shiftrightunsigned(F.xxhash64(unit.bitwiseXOR(slot)), 2)


def with_weighted_value(terms: DataFrame) -> DataFrame:
    """Add value, that of a term (unit) of some weight in one sample (slot).

    As a share of BOUND, a value is the chance of an exponential variable to be smaller than x; x has
    rate 1 in step 0 and shrinks by the factor exp(-r) with each step. Given x, the sum of the two
    exponential variables below has the joint distribution that Ioffe's gamma variables have.
    """
    drawn = lambda i: -F.log((F.shiftrightunsigned(F.xxhash64("unit", "slot", F.lit(i)), 11) + 1) / F.lit(2.0 ** 53))
    x = -F.log1p(-(F.col("first") + 0.5) / F.lit(float(BOUND)))
    return terms.withColumn("first", first_value(F.col("unit"), F.col("slot"))) \
        .withColumns({"x": x, "offset": drawn(1)}) \
        .withColumn("r", F.log1p(drawn(2) / F.col("x")) + F.col("offset")) \
        .withColumn("step", F.floor((F.log("weight") + F.col("offset")) / F.col("r"))) \
        .withColumn("value", F.when(F.col("step") == 0, F.col("first")).otherwise(
            (-F.expm1(-F.col("x") * F.exp(-F.col("r") * F.col("step"))) * BOUND).cast("bigint"))) \
        .drop("first", "x", "offset", "r", "step")


def fingerprints(texts: DataFrame, key: list[str], names: list[str], shingle_words: int = 5) -> DataFrame:
    """One row per key: for each text column of names, an array of LANES * SLOTS samples (null: no words).

    key has to identify the rows. Texts already dealt out by a part of the key are not moved again.
    """
    everywhere = -1
    single, repeated = [f"single{i}" for i in range(len(names))], [f"repeated{i}" for i in range(len(names))]
    term = lambda text, t, weight: F.struct(F.lit(text).alias("text"), t.alias("term"), weight.cast("int").alias("weight"))
    once = lambda text, terms: F.transform(terms, lambda t: term(text, t, F.lit(1)))
    often = lambda text, terms: F.transform(terms, lambda t: term(text, t["term"], t["weight"]))
    terms = texts.select(*key, *(shingle_hashes(F.col(n), shingle_words).alias(n) for n in names)) \
        .select(*key, *(weighted_terms(F.col(n)).alias(n) for n in names)) \
        .select(*key, *(F.transform(F.filter(n, lambda t: t["weight"] == 1), lambda t: t["term"]).alias(one)
                        for n, one in zip(names, single)),
                *(F.filter(n, lambda t: t["weight"] > 1).alias(more) for n, more in zip(names, repeated))) \
        .withColumn("shared", reduce(F.array_intersect, map(F.col, single)))
    # A row without words keeps one row, whose text is null.
    terms = terms.select(*key, F.explode_outer(F.concat(
        once(everywhere, F.col("shared")),
        *(once(i, F.array_except(one, "shared")) for i, one in enumerate(single)),
        *(often(i, more) for i, more in enumerate(repeated)),
    )).alias("t")).select(*key, "t.*")
    # A single term needs one row for each lane, a repeated one for each sample.
    places = lambda slots: F.array(*(F.struct(F.lit(lane).alias("lane"), F.lit(slot).cast("int").alias("slot"))
                                     for lane in range(LANES) for slot in slots))
    units = terms.select("*", F.explode(F.when(F.col("weight") > 1, places(range(SLOTS))).otherwise(places([None]))).alias("at")) \
        .select(*key, "text", "weight", "at.*", F.xxhash64("term", "at.lane").alias("unit"))
    least = with_weighted_value(units).groupBy(*key, "text", "lane").agg(*(
        F.min(F.when(F.col("slot").isNull(), first_value(F.col("unit"), F.lit(k))).when(F.col("slot") == k, F.col("value")))
        .alias(f"s{k}") for k in range(SLOTS)))
    found = least.select(*key, F.struct("text", "lane", F.array(*(f"s{k}" for k in range(SLOTS))).alias("least")).alias("part")) \
        .groupBy(*key).agg(F.collect_list("part").alias("parts"))
    part = lambda text, lane: F.coalesce(
        F.get(F.filter("parts", lambda p: (p["text"] == text) & (p["lane"] == lane)), F.lit(0))["least"],
        F.array_repeat(F.lit(None).cast("bigint"), SLOTS))
    sample = lambda a, b: F.when(a.isNotNull() | b.isNotNull(), F.shiftrightunsigned(F.xxhash64(F.least(a, b)), 33).cast("int"))
    return found.select(*key, *(F.concat(*(F.zip_with(part(everywhere, lane), part(i, lane), sample) for lane in range(LANES)))
                                .alias(n) for i, n in enumerate(names)))


def with_next_text(docs: DataFrame) -> DataFrame:
    """doc_id, text and next_text in descending order of doc_id; after the last comes the first.

    Columns shard and place identify a row; closing rows (is_copy) repeat the first row of the
    next shard. Shards are ranges of doc_id, as many as spark.sql.shuffle.partitions.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("bigint"), F.coalesce("text", F.lit("")).alias("text"))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    edges = docs.agg(F.percentile_approx("doc_id", [k / parts for k in range(1, parts + 1)], 10 * parts)).first()[0]
    edges = sorted(set(edges or [0]), reverse=True)
    known, count = F.array(*map(F.lit, edges)), len(edges)
    # A shard begins with an edge: the number of edges not below doc_id tells it. A null doc_id comes last.
    shard = F.coalesce(F.size(F.filter(known, lambda e: e >= F.col("doc_id"))), F.lit(count)) - 1
    before = F.struct(F.pmod(F.col("shard") - 1, F.lit(count)).alias("shard"), F.lit(True).alias("is_copy"))
    own = F.struct("shard", F.lit(False).alias("is_copy"))
    rows = docs.withColumn("shard", shard).select("doc_id", "text", F.explode(F.when(
        F.col("doc_id").isin(edges), F.array(own, before)).otherwise(F.array(own))).alias("to")) \
        .select("doc_id", "text", "to.*")
    order = Window.partitionBy("shard").orderBy("is_copy", F.col("doc_id").desc_nulls_last(), "text")
    return rows.withColumns({"next_text": F.lead("text").over(order), "place": F.row_number().over(order)})


def fingerprinted_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprints of all texts and of edited copies, and how alike they and neighbouring texts are.

    In an edited copy, the last third of a text gives way to the beginning of the next document.
    """
    rows = with_next_text(documents(spark, sf_dir))
    n = F.length("text")
    edit = F.floor(n / 3).cast("int")
    rows = rows.withColumns({"n_chars": n.cast("bigint"), "edited": F.concat(
        F.substring("text", F.lit(1), n - edit), F.substring(F.coalesce("next_text", "text"), F.lit(1), edit))})
    rows = rows.withColumn("edited_sha256", F.sha2("edited", 256))
    key = ["shard", "place", "is_copy", "doc_id", "n_chars", "edited_sha256"]
    found = fingerprints(rows, key, ["text", "edited"])
    following = F.lead("text").over(Window.partitionBy("shard").orderBy("place"))
    return found.withColumn("following", following).where(~F.col("is_copy")).select(
        "doc_id", "n_chars", "edited_sha256", as_text(F.col("text")).alias("fingerprint"),
        as_text(F.col("edited")).alias("edited_fingerprint"), likeness(F.col("text"), F.col("edited")).alias("near_edited"),
        likeness(F.col("text"), F.coalesce("following", "text")).alias("near_next"))
