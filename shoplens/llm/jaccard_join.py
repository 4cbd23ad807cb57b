"""Join near-duplicate texts by the Jaccard similarity of their word shingles, with parity sketches.

A text is the set of its distinct shingles. Sets are sorted into bands by size, so that linked
texts lie in one band or in neighbouring ones. For a band, the shingles are dealt to lanes by
their hash, and each lane keeps the exclusive or of its shingles' hashes. A shingle that only one
of two sets has changes one lane, so the lanes that differ are at most the symmetric difference,
which the threshold bounds by some d. Linked texts thus agree in all lanes but d, and by the
pigeonhole principle the d + 1 rarest lanes of one text and of the other have a lane in common.
Those lanes are the keys of an equi-join. Lanes that hold nothing, or a passage that very many
texts share, come last in this order, and texts with more than d lanes of their own need no key.

Pairs with a key in common are compared by their bit sketches, into which every shingle has
flipped one bit: their Hamming distance is a lower bound of the symmetric difference, too. Pairs
that pass are verified on the full sets.

Equal sets are one node from the start. In a group of nodes with one key, each is first paired
with the one that shares most keys with others, and with its neighbour in that order. After their
links are merged, only pairs between different components are left to compare, so a large group
of copies never yields all its pairs.

Defined results: null and empty texts have no shingles and are linked with nothing, each its own
component; a text with fewer words than a shingle is one shingle; rows that repeat a doc_id with
equal texts are one node; an empty table gives no rows; further columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.llm.components import connected_components
from shoplens.llm.substring_dedup import mixed
from shoplens.llm.text import documents, saved, sliced, slices, word_hashes

def shingles(hashes: np.ndarray, size: int) -> np.ndarray:
    """The distinct shingles of a text's words as ascending hashes."""
    n = min(size, len(hashes))
    out = np.full(len(hashes) - n + 1 if n else 0, n, np.uint64)
    for i in range(n):
        out = mixed(out * np.uint64(0x9E3779B97F4A7C15) + hashes[i:i + len(out)])
    return np.unique(out)


def set_hash(found: np.ndarray) -> int:
    """A hash of a whole set; 0 for the empty set."""
    if not len(found):
        return 0
    return int(mixed(np.bitwise_xor.reduce(found, keepdims=True) + np.uint64(len(found))).view(np.int64)[0])


@lru_cache(maxsize=8)
def bands(percent: int) -> np.ndarray:
    """Smallest set size of each band: sets that can reach the threshold are at most one band apart."""
    out = [1]
    while out[-1] < 1 << 40:
        out.append(out[-1] * 100 // percent + 1)
    return np.array(out)


def lane_keys(found: np.ndarray, percent: int) -> list[tuple[np.ndarray, int]]:
    """The lanes of a set for its own band and for the one below, each with the number of keys needed."""
    limits, out, size = bands(percent), [], len(found)
    own = int(np.searchsorted(limits, size, "right")) - 1
    for band in range(max(0, own - 1), own + 1):
        # Largest difference between a linked pair: any pair of this band, and any with this set.
        largest = int(limits[band + 1]) - 1
        most = largest * (100 - percent) // percent
        needed = size * (100 - percent) // percent if band == own else \
            (size + largest) * (100 - percent) // (100 + percent)
        if not most:
            continue
        lanes = most * 8 // 5 + 2
        lane = (mixed(found + np.uint64(band)) % np.uint64(lanes)).astype(np.int64)
        order = np.argsort(lane, kind="stable")
        starts = np.flatnonzero(np.diff(lane[order], prepend=-1))
        parity = np.zeros(lanes, np.uint64)
        parity[lane[order][starts]] = np.bitwise_xor.reduceat(found[order], starts)
        place = np.arange(lanes, dtype=np.uint64) + (np.uint64(band) << np.uint64(44))
        out.append((mixed(parity + mixed(place)), min(needed, most) + 1))
    return out


def bit_sketch(found: np.ndarray) -> np.ndarray:
    """A power of two of 64-bit words, at least four bits per shingle; each shingle flips one bit."""
    words_needed = 1 << max(0, (4 * len(found) - 1) // 64).bit_length()
    place = found & np.uint64(64 * words_needed - 1)
    odd = (np.bincount(place.astype(np.int64), minlength=64 * words_needed) & 1).astype(np.uint8)
    return np.packbits(odd, bitorder="little").view(np.int64)


def sketch_distance(a: Column, b: Column) -> Column:
    """Hamming distance of two bit sketches; the longer one is folded to the length of the other."""
    fold = lambda long, short: F.when(F.size(long) > F.size(short), F.zip_with(
        F.slice(long, 1, F.size(short)), F.slice(long, F.size(short) + 1, F.size(short)),
        lambda x, y: x.bitwiseXOR(y))).otherwise(long)
    return F.aggregate(F.zip_with(fold(a, b), fold(b, a), lambda x, y: F.bit_count(x.bitwiseXOR(y))),
                       F.lit(0), lambda total, x: total + x)


def sets_of(docs: DataFrame, size: int) -> DataFrame:
    """doc_id, node (a hash of the text's set), n_shingles, bit sketch and the set itself, for each row."""
    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            values, at = word_hashes(pc.ascii_lower(batch.column("text")))
            own = [shingles(values[a:b], size) for a, b in zip(at, at[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([set_hash(x) for x in own], pa.int64()),
                 pa.array([len(x) for x in own], pa.int64()),
                 pa.array([bit_sketch(x) for x in own], pa.list_(pa.int64())),
                 pa.array([x.tobytes() for x in own], pa.binary())],
                names=["doc_id", "node", "n_shingles", "sketch", "members"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        found, "doc_id bigint, node bigint, n_shingles bigint, sketch array<bigint>, members binary")


def set_node(text: Column, size: int = 5) -> Column:
    """The hash of each text's set."""
    @F.arrow_udf("bigint")
    def node(text: pa.Array) -> pa.Array:
        nodes = []
        for rows in slices(text):
            values, at = word_hashes(pc.ascii_lower(text.take(pa.array(rows))))
            nodes += [set_hash(shingles(values[a:b], size)) for a, b in zip(at, at[1:])]
        return pa.array(nodes, pa.int64())

    return node(text)


def node_keys(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """(node, key) for the rarest lanes of each set, as far as other sets have them too."""
    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = {0}
        for batch in sliced(batches):
            values, at = word_hashes(pc.ascii_lower(batch.column("text")))
            nodes, keys, spare = [], [], []
            for a, b in zip(at, at[1:]):
                own = shingles(values[a:b], size)
                node = set_hash(own)
                if node not in seen:
                    seen.add(node)
                    for lanes, needed in lane_keys(own, percent):
                        nodes.append(node)
                        keys.append(lanes)
                        spare.append(len(lanes) - needed)
            if keys:
                repeat = [len(k) for k in keys]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(keys).view(np.int64)), pa.array(np.repeat(np.array(nodes), repeat)),
                     pa.array(np.repeat(np.array(spare, np.int32), repeat))], names=["key", "node", "spare"])

    # Tasks give the keys of equal sets once each, so a set can still come from several tasks.
    keys = docs.select("text").mapInArrow(
        found, "key bigint, node bigint, spare int").withColumns({
            "low": F.min("node").over(Window.partitionBy("key")), "high": F.max("node").over(Window.partitionBy("key")),
            "sets": F.count("*").over(Window.partitionBy("key"))}).where("low < high")
    # Lanes that only one set has are rarest. Of the others, the spare ones with most sets are left out.
    # Two bands of a set with equal numbers of spare lanes leave out that many together, which keeps more keys.
    last = Window.partitionBy("node", "spare").orderBy(F.col("sets").desc(), "key")
    return keys.distinct().withColumn("place", F.row_number().over(last)).where("place > spare").select("node", "key")


def verified(pairs: DataFrame, docs: DataFrame, nodes: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs (a, b) of nodes whose sets reach the threshold."""
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    picked = nodes.join(wanted, "node").groupBy("node").agg(F.min("doc_id").alias("doc_id"))
    texts = docs.select("doc_id", "text").join(picked.select("doc_id").distinct(), "doc_id")
    members = saved(sets_of(texts, size).join(wanted, "node").dropDuplicates(["node"]).select("node", "members"), "sets")

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("x"), batch.column("y")):
                x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y))
                both = len(x) + len(y) - len(np.union1d(x, y))
                keep.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    first, second = (members.select(F.col("node").alias(n), F.col("members").alias(m)) for n, m in ("ax", "by"))
    return pairs.join(first, "a").join(second, "b").select("a", "b", "x", "y").mapInArrow(linked, "a bigint, b bigint")


def alike(pairs: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose sizes and bit sketches allow the threshold."""
    one = nodes.dropDuplicates(["node"])
    first, second = (one.select(F.col("node").alias(x), F.col("n_shingles").alias(f"n{x}"),
                                F.col("sketch").alias(f"s{x}")) for x in "ab")
    most = F.floor((F.col("na") + F.col("nb")) * (100 - percent) / (100 + percent) + 1e-9)
    return pairs.join(first, "a").join(second, "b").where(
        (F.abs(F.col("na") - F.col("nb")) <= most) & (sketch_distance(F.col("sa"), F.col("sb")) <= most)).select("a", "b")


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles and component_id: the smallest doc_id that links lead to, for each row.

    Two texts are linked when their sets' Jaccard similarity is at least percent / 100. As a doc_id
    can stand for several texts, node is the hash of the row's own set (0: no words), and
    first_node that of the text that component_id stands for.
    """
    nodes = saved(sets_of(docs, shingle_words).drop("members"), "nodes")
    group = Window.partitionBy("key")
    shared = saved(node_keys(docs, shingle_words, percent), "keys")
    # The text that others were copied from shares most keys with the rest of its groups.
    ties = shared.withColumn("n", F.count("*").over(group)).groupBy("node").agg(F.sum("n").alias("ties"))
    order = group.orderBy(F.col("ties").desc(), "node")
    near = F.array(F.lag("node").over(order), F.first("node").over(order))
    tried = saved(shared.join(ties, "node").select(near.alias("near"), "node").select(
        F.explode("near").alias("near"), "node").where("near <> node").select(
        F.least("near", "node").alias("a"), F.greatest("near", "node").alias("b")).distinct(), "pairs")
    links = saved(verified(saved(alike(tried, nodes, percent), "alike"), docs, nodes, shingle_words, percent), "links")
    merged = connected_components(links)

    # Nodes that share a key and are not connected yet, without the pairs that were tried.
    placed = shared.join(merged, "node", "left").withColumn("component", F.coalesce("component", "node"))
    split = placed.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")) \
        .where("low < high").select("key")
    sizes = nodes.select("node", "n_shingles", "sketch").dropDuplicates(["node"])
    open_nodes = saved(placed.join(split, "key").join(sizes, "node"), "open")
    x, y = open_nodes.alias("x"), open_nodes.alias("y")
    most = F.floor((F.col("x.n_shingles") + F.col("y.n_shingles")) * (100 - percent) / (100 + percent) + 1e-9)
    left = saved(x.join(y, F.expr("x.key = y.key AND x.node < y.node AND x.component <> y.component") & (
        F.abs(F.col("x.n_shingles") - F.col("y.n_shingles")) <= most) & (
        sketch_distance(F.col("x.sketch"), F.col("y.sketch")) <= most)).select(
        F.col("x.node").alias("a"), F.col("y.node").alias("b")).distinct().join(tried, ["a", "b"], "left_anti"), "left")
    more = saved(verified(left, docs, nodes, shingle_words, percent), "links")
    stars = merged.where("component <> node").select(F.col("component").alias("a"), F.col("node").alias("b"))
    merged = connected_components(stars.unionByName(more))

    firsts = nodes.where("node <> 0").groupBy("node").agg(F.min("doc_id").alias("first")).join(merged, "node", "left") \
        .withColumn("component", F.coalesce("component", "node"))
    lowest = F.min(F.when(F.col("first").isNotNull(), F.struct("first", "node")))
    firsts = firsts.join(firsts.groupBy("component").agg(lowest.alias("lowest")), "component")
    return nodes.join(firsts.select("node", "lowest"), "node", "left").select(
        "doc_id", "n_shingles", F.coalesce("lowest.first", "doc_id").alias("component_id"), "node",
        F.coalesce("lowest.node", "node").alias("first_node"))


def one_of_each_group(docs: DataFrame) -> DataFrame:
    """The document with the smallest doc_id of each group of near duplicates.

    Rows that share a doc_id are judged by their own texts: each stays unless it is a near copy of
    another row that stays. Rows without a doc_id or without words all stay.
    """
    groups = saved(near_duplicates(docs), "groups")
    is_first = F.expr("component_id = doc_id AND node = first_node")
    others = groups.where(~is_first).select("doc_id").distinct()
    shared = groups.groupBy("doc_id").count().where("count > 1").select("doc_id")
    rows = docs.select("doc_id", F.struct("*").alias("row"))
    single = rows.join(others.unionByName(shared), "doc_id", "left_anti")
    several = rows.join(shared, "doc_id", "left_semi").withColumn("node", set_node(F.col("row.text")))
    firsts = several.where("node <> 0").join(
        groups.where(is_first).select("doc_id", "node"), ["doc_id", "node"], "left_semi")
    one = firsts.groupBy("doc_id", "node").agg(F.min_by("row", "row.text").alias("row"))
    return single.select("row.*").unionByName(one.select("row.*")).unionByName(several.where("node = 0").select("row.*"))


def joined_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents that share 85% of their four-word shingles."""
    return near_duplicates(documents(spark, sf_dir), shingle_words=4, percent=85).select(
        "doc_id", "n_shingles", "component_id")
