"""Stream operators that write one result per micro-batch (``foreachBatch``).

Every micro-batch writes its rows under ``.../batch=<id>`` with overwrite,
so a batch replayed after a restart replaces its own output instead of
adding to it. Merged state (the VIEWED edges) is compacted periodically
into a published snapshot that records the last batch it includes. Final
results are computed from the stored batches with the same operators as the
batch jobs, so the stream and batch answers agree.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoplens.functions.events import EVENT_COLUMNS
from shoplens.operators import graph
from shoplens.operators.activity import popularity_from_views, resolved_views
from shoplens.operators.lifecycle import cart_contents, count_earlier, lines_of_minutes
from shoplens.sources.tables import ShopTables
from shoplens.sources.writers import current_mark, new_version_path, path_exists, publish, read_current

EDGE_COLUMNS = ("edge_type", "user_id", "target", "event_id", "first_ts", "last_ts")


def _batch_path(base: str, batch_id: int) -> str:
    return f"{base.rstrip('/')}/batch={batch_id}"


def _start(df: DataFrame, handler, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = df.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


# --- graph edges ---------------------------------------------------------------------

def _event_edges(t: ShopTables) -> DataFrame:
    """ADDED_TO_CART, REMOVED_FROM_CART and SEARCHED edges of the events in ``t``."""
    added = graph.added_to_cart_edges(t).select(
        F.lit("ADDED_TO_CART").alias("edge_type"), "user_id", F.col("sku").alias("target"),
        "event_id", F.col("ts").alias("first_ts"), F.col("ts").alias("last_ts"))
    removed = graph.removed_from_cart_edges(t).select(
        F.lit("REMOVED_FROM_CART").alias("edge_type"), "user_id", F.col("sku").alias("target"),
        "event_id", F.col("ts").alias("first_ts"), F.col("ts").alias("last_ts"))
    searched = graph.searched_edges(t).select(
        F.lit("SEARCHED").alias("edge_type"), "user_id", F.col("term").alias("target"),
        "event_id", F.col("ts").alias("first_ts"), F.col("ts").alias("last_ts"))
    return added.unionByName(removed).unionByName(searched)


def _viewed_partials(t: ShopTables) -> DataFrame:
    """Per (user, product): the first and last view by event id, with their ids."""
    views = (t.event_log.filter(F.col("event_type") == "view")
             .select("event_id", "user_id", "sku", "created_at")
             .join(t.shoppers.select("user_id"), "user_id", "left_semi")
             .join(graph.of_product_edges(t), "sku"))
    return views.groupBy("user_id", "product_id").agg(
        F.min("event_id").alias("first_id"), F.min_by("created_at", "event_id").alias("first_ts"),
        F.max("event_id").alias("last_id"), F.max_by("created_at", "event_id").alias("last_ts"))


def merge_viewed(partials: DataFrame) -> DataFrame:
    """Combine VIEWED partials: earliest first id and latest last id win."""
    return partials.groupBy("user_id", "product_id").agg(
        F.min("first_id").alias("first_id"),
        F.min_by("first_ts", "first_id").alias("first_ts"),
        F.max("last_id").alias("last_id"),
        F.max_by("last_ts", "last_id").alias("last_ts"))


def graph_edges_batch(batch: DataFrame, batch_id: int, t: ShopTables, out: str,
                      compact_every: int = 10) -> None:
    """Store one batch's event edges and VIEWED partials under its batch id;
    every ``compact_every`` batches, merge the VIEWED partials into a new
    published VIEWED snapshot. A batch costs work in its own size; only the
    periodic merge touches the whole VIEWED set."""
    bt = t.with_tables(event_log=batch.select(*EVENT_COLUMNS))
    _event_edges(bt).write.mode("overwrite").parquet(_batch_path(f"{out}/event_edges", batch_id))
    _viewed_partials(bt).write.mode("overwrite").parquet(
        _batch_path(f"{out}/viewed_partials", batch_id))
    if (batch_id + 1) % compact_every == 0:
        compact_viewed(batch.sparkSession, out, batch_id)


def _viewed_since(spark: SparkSession, out: str, through: int | None,
                  upto: int | None = None) -> DataFrame | None:
    """VIEWED partials of batches after ``through`` (and up to ``upto``)."""
    if not path_exists(spark, f"{out}/viewed_partials"):
        return None
    partials = spark.read.parquet(f"{out}/viewed_partials")
    if through is not None:
        partials = partials.filter(F.col("batch") > through)
    if upto is not None:
        partials = partials.filter(F.col("batch") <= upto)
    return partials.drop("batch")


def _merged_viewed(spark: SparkSession, out: str, upto: int | None = None) -> DataFrame | None:
    through = current_mark(spark, f"{out}/viewed")
    parts = []
    if through is not None:
        parts.append(read_current(spark, f"{out}/viewed"))
    recent = _viewed_since(spark, out, through, upto)
    if recent is not None:
        parts.append(recent)
    if not parts:
        return None
    merged = parts[0]
    for part in parts[1:]:
        merged = merged.unionByName(part)
    return merge_viewed(merged)


def compact_viewed(spark: SparkSession, out: str, batch_id: int) -> None:
    """Merge the published VIEWED set with the partials of later batches up
    to ``batch_id`` into a new version. Re-running it gives the same rows."""
    merged = _merged_viewed(spark, out, upto=batch_id)
    if merged is None:
        return
    path = new_version_path(f"{out}/viewed")
    merged.write.mode("error").parquet(path)
    publish(spark, f"{out}/viewed", path, mark=batch_id)


def start_graph_edges(events: DataFrame, t: ShopTables, out: str, checkpoint: str,
                      available_now: bool = True, compact_every: int = 10) -> StreamingQuery:
    return _start(events, lambda df, bid: graph_edges_batch(df, bid, t, out, compact_every),
                  checkpoint, available_now)


def read_graph_edges(spark: SparkSession, out: str) -> DataFrame:
    """Final edge set: event edges once per event, VIEWED as merged from the
    published set and the partials of later batches."""
    events = (spark.read.parquet(f"{out}/event_edges").drop("batch")
              .dropDuplicates(["edge_type", "event_id"]))
    viewed = _merged_viewed(spark, out).select(
        F.lit("VIEWED").alias("edge_type"), "user_id",
        F.col("product_id").cast("string").alias("target"),
        F.lit(None).cast("bigint").alias("event_id"), "first_ts", "last_ts")
    return events.select(*EDGE_COLUMNS).unionByName(viewed)


# --- product popularity ------------------------------------------------------------

def popularity_batch(batch: DataFrame, batch_id: int, t: ShopTables, out: str) -> None:
    """Store one batch's resolved, de-duplicated views."""
    bt = t.with_tables(event_log=batch.select(*EVENT_COLUMNS))
    (resolved_views(bt).select("event_id", "user_id", "product_id").dropDuplicates(["event_id"])
     .write.mode("overwrite").parquet(_batch_path(out, batch_id)))


def start_product_popularity(events: DataFrame, t: ShopTables, out: str, checkpoint: str,
                             available_now: bool = True) -> StreamingQuery:
    return _start(events, lambda df, bid: popularity_batch(df, bid, t, out), checkpoint,
                  available_now)


def read_product_popularity(spark: SparkSession, t: ShopTables, out: str) -> DataFrame:
    """Counts over every stored view; copies across batches count once."""
    views = spark.read.parquet(out).drop("batch")
    return popularity_from_views(views, t.products)


# --- sinks for stateful streams ----------------------------------------------------

def start_append_sink(df: DataFrame, out: str, checkpoint: str,
                      available_now: bool = True) -> StreamingQuery:
    """Write each batch's rows under its batch id (idempotent on replay)."""
    def handler(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(_batch_path(out, batch_id))
    return _start(df, handler, checkpoint, available_now)


def read_latest_per_key(spark: SparkSession, out: str, *key: str) -> DataFrame:
    """The last row written for every key, across batches."""
    rows = spark.read.parquet(out)
    cols = [c for c in rows.columns if c not in (*key, "batch")]
    latest = F.max_by(F.struct(*cols), F.col("batch"))
    return rows.groupBy(*key).agg(latest.alias("r")).select(*key, *[f"r.{c}" for c in cols])


def read_cart_lines(spark: SparkSession, out: str) -> DataFrame:
    """Current lines of the carts whose changes ``stateful.cart_state_stream`` wrote."""
    closes = F.col("checkout").isNotNull()
    # A part's checkout comes last in it, so that every row counts the checkouts before its part.
    changes = count_earlier(spark.read.parquet(out).drop("batch"), ["session_id"], ["part", closes], "segment",
                            counted=closes)
    return cart_contents(None, lines_of_minutes(changes.drop("part")))
