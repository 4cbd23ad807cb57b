"""Multi-step jobs that write tables.

Each run writes into a fresh run folder under the cluster's checkpoint
folder (``shoplens.session.new_run_dir``): nothing is written over a table
being read, and a re-run on the same input writes the same rows. Snapshot
tables (inventory, specs, graph) are published through a pointer only when
completely written (``shoplens.sources.writers``).
"""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators import checkout, graph, lifecycle, quality, stock
from shoplens.operators.catalog import latest_spec_per_sku
from shoplens.session import ensure_utc, new_run_dir
from shoplens.sources.schemas import PRODUCT_SPECS
from shoplens.sources.tables import ShopTables
from shoplens.sources.writers import new_version_path, publish, read_current, write_snapshot

log = logging.getLogger(__name__)


class ValidationFailed(RuntimeError):
    """A post-load check did not pass; ``report`` holds every check."""

    def __init__(self, report: list[dict]):
        failed = [r["check"] for r in report if not r["passed"]]
        super().__init__(f"{len(failed)} check(s) failed: {', '.join(failed)}")
        self.report = report


def _write(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("error").parquet(path)
    return df.sparkSession.read.parquet(path)


# --- orders from activity --------------------------------------------------------

def run_orders_from_activity(t: ShopTables, out: str, tax_rate: str = "0.08",
                             shipping_option: str = "standard",
                             payment_type: str = "credit_card") -> DataFrame:
    """Carts, allocation, orders, lines, payments, shipments and the stock
    after sales, written under ``out``; returns the order headers.

    The replayed and the allocated lines are stored first and everything
    downstream reads them back, so the replay and the allocation run once and
    a lost executor never re-runs them.
    """
    lines = lifecycle.replayed_lines(t)
    allocated = _write(lifecycle.allocated_lines(t, lines), f"{out}/allocated_lines")
    accepted = allocated.filter(F.col("accepted"))

    _write(lifecycle.cart_lifecycle(t, allocated=allocated, lines=lines), f"{out}/carts")
    _write(lifecycle.cart_contents(t, lines), f"{out}/cart_lines")

    orders = checkout.price_orders(t, tax_rate=tax_rate, shipping_option=shipping_option,
                                   allocated=allocated)
    keys = checkout.assign_keys(t, orders=orders)
    headers = _write(orders.join(keys, ["session_id", "cart_seq"]).select(
        "order_id", "session_id", "cart_seq", "user_id", "status", "order_date",
        "shipping_option", "subtotal_amount", "tax_amount", "shipping_fee", "total_amount",
        "ship_street", "ship_city", "ship_state", "ship_country", "ship_zip"), f"{out}/orders")
    _write(accepted.join(keys, ["session_id", "cart_seq"])
           .select("order_id", "session_id", "cart_seq", "sku", "quantity"), f"{out}/order_lines")
    payments = checkout.payment_records(t, payment_type=payment_type, orders=headers)
    _write(payments.join(headers.select("session_id", "cart_seq", "order_id"),
                         ["session_id", "cart_seq"]), f"{out}/payments")
    _write(checkout.shipment_schedule(t, orders=headers), f"{out}/shipments")
    sold = (accepted.groupBy("sku").agg((-F.sum("quantity")).cast("bigint").alias("delta"))
            .filter(F.col("delta") != 0))
    after_sales = stock.apply_inventory(t.inventory, sold,
                                        as_of=headers.agg(F.max("order_date").cast("string")).first()[0]
                                        or "1970-01-01")
    _write(after_sales, f"{out}/inventory")
    log.info("orders_from_activity wrote %s", out)
    return headers


def orders_from_activity(spark: SparkSession, root: str) -> DataFrame:
    ensure_utc(spark)
    return run_orders_from_activity(ShopTables(spark, root), new_run_dir(spark, "orders"))


# --- returns and restock ---------------------------------------------------------

def run_returns_and_restock(t: ShopTables, out: str, since=None, until=None,
                            restock_statuses=stock.RESTOCK_STATUSES,
                            as_of: str = "2025-09-10") -> DataFrame:
    """Price return lines, net them against sales per SKU, and publish the new
    inventory snapshot; returns the snapshot."""
    refunds = stock.compute_refunds(t)
    _write(t.return_items.drop("refund_amount", "restocking_fee")
           .join(refunds.select("return_item_id", "refund_amount", "restocking_fee"),
                 "return_item_id"), f"{out}/return_items")
    deltas = stock.inventory_deltas(t, since=since, until=until,
                                    restock_statuses=restock_statuses)
    snapshot = stock.apply_inventory(t.inventory, deltas, as_of)
    write_snapshot(snapshot, f"{out}/inventory")
    return read_current(t.spark, f"{out}/inventory")


def returns_and_restock(spark: SparkSession, root: str) -> DataFrame:
    ensure_utc(spark)
    return run_returns_and_restock(ShopTables(spark, root), new_run_dir(spark, "restock"))


# --- graph export ------------------------------------------------------------------

VERTEX_BUILDERS = {
    "Customer": graph.customer_vertices,
    "Product": graph.product_vertices,
    "Variant": graph.variant_vertices,
    "SearchTerm": graph.search_term_vertices,
}
EDGE_BUILDERS = {
    "OF_PRODUCT": graph.of_product_edges,
    "VIEWED": graph.viewed_edges,
    "ADDED_TO_CART": graph.added_to_cart_edges,
    "REMOVED_FROM_CART": graph.removed_from_cart_edges,
    "SEARCHED": graph.searched_edges,
    "PURCHASED": graph.purchased_edges,
    "RETURNED": graph.returned_edges,
}


def run_graph_export(t: ShopTables, base: str, parallel_writes: int = 8) -> DataFrame:
    """Write every vertex label and edge type to its own folder in a new
    graph version, check vertex keys, then publish the version.

    The eleven writes are independent Spark jobs; they are submitted from a
    few driver threads so their stages share the cluster instead of queuing.
    """
    from concurrent.futures import ThreadPoolExecutor

    spark = t.spark
    version = new_version_path(base)
    plans = [(element, kind, build) for kind, builders in
             (("vertex", VERTEX_BUILDERS), ("edge", EDGE_BUILDERS))
             for element, build in builders.items()]

    def write(item):
        element, kind, build = item
        return element, (kind, _write(build(t), f"{version}/{element}"))

    with ThreadPoolExecutor(max_workers=parallel_writes) as pool:
        written = dict(pool.map(write, plans))
    vertices = {label: df for label, (kind, df) in written.items() if kind == "vertex"}
    dupes = quality.vertex_key_duplicates(vertices, graph.VERTEX_KEYS)
    if dupes is not None and not dupes.isEmpty():
        raise ValueError(f"duplicate vertex keys: {dupes.limit(5).collect()}")
    publish(spark, base, version)
    counts = [written[element][1].agg(F.count(F.lit(1)).alias("row_count"))
              .select(F.lit(element).alias("element"), F.lit(kind).alias("kind"), "row_count")
              for element, kind, _ in plans]
    out = counts[0]
    for df in counts[1:]:
        out = out.unionByName(df)
    return out


def graph_export(spark: SparkSession, root: str) -> DataFrame:
    ensure_utc(spark)
    return run_graph_export(ShopTables(spark, root), new_run_dir(spark, "graph"))


# --- post-load validation ---------------------------------------------------------

def validation_report(t: ShopTables, minimums: Mapping[str, int] | None = None) -> DataFrame:
    """One row per check: orphan keys, row minimums, cart statuses and the
    event time range, with its value as text and whether it passed."""
    minimums = dict(minimums or {})
    events = t.event_log
    items = t.carts.select(F.explode("items").alias("i")).select("i.sku")
    orphan_lines = items.filter(F.col("sku").isNotNull()).join(
        t.variants.select("sku"), "sku", "left_anti").agg(F.count(F.lit(1)).alias("n"))
    orphan_orders = t.order_items.filter(F.col("order_id").isNotNull()).join(
        t.shop_orders.select("order_id"), "order_id", "left_anti").agg(F.count(F.lit(1)).alias("n"))
    orphan_sessions = events.filter(F.col("session_id").isNotNull()).join(
        t.web_sessions.select("session_id"), "session_id", "left_anti").agg(
        F.count_distinct("event_id").alias("n"))

    def zero_check(name, df):
        return df.select(F.lit(name).alias("check"), F.col("n").cast("string").alias("value"),
                         (F.col("n") == 0).alias("passed"))

    frames = [zero_check("orphan_cart_lines", orphan_lines),
              zero_check("orphan_order_lines", orphan_orders),
              zero_check("orphan_event_sessions", orphan_sessions)]
    for name in quality.VOLUME_TABLES:
        least = int(minimums.get(name, 1))
        frames.append(quality.table_volume(t, name).select(
            F.lit(f"rows_{name}").alias("check"), F.col("row_count").cast("string").alias("value"),
            (F.col("row_count") >= least).alias("passed")))
    frames.append(quality.cart_status_breakdown(t).select(
        F.concat(F.lit("carts_"), F.coalesce(F.col("status"), F.lit("null"))).alias("check"),
        F.col("n").cast("string").alias("value"), F.lit(True).alias("passed")))
    iso = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
    span = quality.event_time_range(t)
    frames.append(span.select(F.lit("event_min_time").alias("check"),
                              F.date_format("min_created_at", iso).alias("value"),
                              F.lit(True).alias("passed")))
    frames.append(span.select(F.lit("event_max_time").alias("check"),
                              F.date_format("max_created_at", iso).alias("value"),
                              F.lit(True).alias("passed")))
    out = frames[0]
    for df in frames[1:]:
        out = out.unionByName(df)
    return out


def run_post_load_validation(t: ShopTables, minimums: Mapping[str, int] | None = None,
                             fail: bool = True) -> DataFrame:
    """Report every check, then raise ``ValidationFailed`` if any failed.

    The report has one row per check (a handful plus one per cart status),
    so it is materialised once and logged in full before failing.
    """
    report = validation_report(t, minimums)
    schema = report.schema
    rows = [r.asDict() for r in report.collect()]
    for row in rows:
        log.warning("check %-24s %-32s %s", row["check"], row["value"],
                    "ok" if row["passed"] else "FAILED")
    if fail and not all(r["passed"] for r in rows):
        raise ValidationFailed(rows)
    return t.spark.createDataFrame(rows, schema)


def post_load_validation(spark: SparkSession, root: str) -> DataFrame:
    """The validation report; raises ``ValidationFailed`` when a check does not pass."""
    ensure_utc(spark)
    return run_post_load_validation(ShopTables(spark, root))


# --- spec documents ---------------------------------------------------------------

def refreshed_specs(specs: DataFrame) -> DataFrame:
    """Documents with a SKU, missing attributes as an empty map."""
    empty = F.create_map().cast("map<string,string>")
    return (specs.filter(F.col("sku").isNotNull())
            .select("spec_id", "sku", "category",
                    F.coalesce(F.col("attributes"), empty).alias("attributes"), "updated_at"))


def run_spec_refresh(t: ShopTables, base: str) -> DataFrame:
    """Replace the spec collection with the current documents, published as
    one complete snapshot."""
    write_snapshot(refreshed_specs(t.product_specs), base, fmt="json")
    return read_current(t.spark, base, schema=PRODUCT_SPECS, fmt="json")


def spec_refresh(spark: SparkSession, root: str) -> DataFrame:
    ensure_utc(spark)
    return run_spec_refresh(ShopTables(spark, root), new_run_dir(spark, "specs"))


def upsert_latest(target: DataFrame, updates: DataFrame, key: str = "sku",
                  order: tuple[str, ...] = ("updated_at", "spec_id")) -> DataFrame:
    """Merge ``updates`` into ``target``: one row per key, the latest wins
    (greatest ``order``). Applying the same updates twice changes nothing."""
    both = target.unionByName(updates)
    cols = [c for c in both.columns if c != key]
    best = F.max_by(F.struct(*cols), F.struct(*order))
    return both.groupBy(key).agg(best.alias("doc")).select(key, *[f"doc.{c}" for c in cols])


def run_catalog_upsert(t: ShopTables, base: str, cutoff: str = "2025-01-01") -> DataFrame:
    """Split the documents at ``cutoff`` into a snapshot and updates, merge,
    and publish the merged snapshot as a new version."""
    docs = (t.product_specs.filter(F.col("sku").isNotNull() & F.col("updated_at").isNotNull())
            .select("sku", "spec_id", "category", "attributes", "updated_at"))
    at = F.lit(cutoff).cast("timestamp")
    target = latest_spec_per_sku(docs.filter(F.col("updated_at") < at)).select(
        "sku", "spec_id", "category", "attributes", "updated_at")
    write_snapshot(target, base)
    updates = docs.filter(F.col("updated_at") >= at)
    merged = upsert_latest(read_current(t.spark, base), updates)
    write_snapshot(merged, base)
    return read_current(t.spark, base)


def catalog_upsert(spark: SparkSession, root: str) -> DataFrame:
    ensure_utc(spark)
    return run_catalog_upsert(ShopTables(spark, root), new_run_dir(spark, "spec-snapshot"))
