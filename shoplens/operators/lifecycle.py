"""Cart replay and stock allocation over whole event tables.

Cart replay (``replayed_lines``, ``cart_contents``, ``cart_lifecycle``)
    A session's cart events are replayed in (created_at, event_id) order. A
    checkout closes the current cart; the next add opens a new one. An add
    increments its (cart, sku) line, a remove deletes the whole line.

    * segment   = number of checkouts strictly before the event in its session;
    * a line's quantity = sum of its adds after the last remove of that SKU
      in the segment;
    * cart_seq  = 1 + number of carts that the session opened before.

Stock allocation (``allocated_lines``, ``allocate_stock``)
    Per SKU, checkout lines are taken in checkout order and accepted while the
    remaining stock covers the whole line; a rejected line consumes nothing.
    This is not a running sum (stock 5 with requests 3, 4, 2 accepts the
    first and third). Lines of SKUs whose demand fits their stock are
    accepted by an expression; of the others only those that the stock could
    still cover are walked in order.

One session or SKU may hold a large share of all events. Everything that
needs an order is therefore counted per minute first (``count_earlier``), and
only the minutes' totals are added up per session or SKU.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.payload import cart_qty
from shoplens.sources.tables import ShopTables
from shoplens.sources.writers import write_work_table

CART_EVENT_TYPES = ("cart_add", "cart_remove", "checkout")


def _cart_events(t: ShopTables) -> DataFrame:
    """Distinct cart events of known sessions and times, partitioned by session and minute."""
    return (t.event_log
            .filter(F.col("session_id").isNotNull() & F.col("created_at").isNotNull()
                    & F.col("event_type").isin(*CART_EVENT_TYPES))
            .select("session_id", F.date_trunc("minute", "created_at").alias("minute"),
                    "event_id", "user_id", "event_type", "sku", "metadata_json", "created_at")
            .repartition("session_id", "minute")
            .dropDuplicates())


def count_earlier(rows: DataFrame, keys: Sequence[str], order: Sequence[str], name: str,
                  counted: Column | None = None) -> DataFrame:
    """Add ``name``: how many rows of the same ``keys`` come earlier in ``order``.

    ``rows`` has a column ``minute``, the minute of the first ordering column.
    Rows are ordered within their minute only; the rows of earlier minutes
    come from one total per minute, so a key with very many rows is spread
    over tasks. ``counted`` limits the count to rows that satisfy it.
    """
    one = (F.lit(True) if counted is None else counted).cast("bigint")
    within = (Window.partitionBy(*keys, "minute").orderBy(*order)
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    before = Window.partitionBy(*keys).orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    minutes = (rows.groupBy(*keys, "minute").agg(F.sum(one).alias("in_minute"))
               .select(*keys, "minute",
                       F.coalesce(F.sum("in_minute").over(before), F.lit(0)).alias("in_earlier_minutes")))
    return (rows.withColumn(name, F.sum(one).over(within) - one)
            .join(minutes, [*keys, "minute"], "left")
            .withColumn(name, F.col(name) + F.col("in_earlier_minutes"))
            .drop("in_earlier_minutes"))


def replayed_lines(t: ShopTables) -> DataFrame:
    """One row per (session_id, segment, sku) touched by an add, with the
    cart's number, its first add, its closing checkout and the line's final
    quantity (possibly 0).

    Events are first combined per minute, where the lists of adds are short;
    a line then adds up its minutes since the last remove. Both tables are
    written to the work folder, so the log is replayed once for all readers.
    """
    kind = F.col("event_type")
    events = count_earlier(_cart_events(t), ["session_id"], ["created_at", "event_id"], "segment",
                           counted=kind == "checkout")
    position = F.struct("created_at", "event_id", "user_id")
    last_remove = F.max(F.when((kind == "cart_remove") & F.col("sku").isNotNull(), position))
    adds = F.collect_list(F.when(kind == "cart_add", F.struct(
        position.alias("position"), cart_qty().alias("quantity"))))
    since_remove = F.filter("adds", lambda a: F.col("last_remove").isNull()
                            | (a["position"] > F.col("last_remove")))
    # A checkout counts only those before it, so it carries the segment that it closes.
    minutes = (events.groupBy("session_id", "minute", "segment", "sku")
               .agg(last_remove.alias("last_remove"), adds.alias("adds"),
                    F.min(F.when(kind == "cart_add", position)).alias("first_add"),
                    F.max(F.when(kind == "checkout", position)).alias("checkout"))
               .select("session_id", "minute", "segment", "sku", "first_add", "checkout",
                       F.col("last_remove").isNotNull().alias("removed"),
                       F.aggregate(since_remove, F.lit(0).cast("bigint"),
                                   lambda total, a: total + a["quantity"]).alias("quantity")))
    return lines_of_minutes(minutes)


def changes_in_minute(events: Column) -> Column:
    """The changes that the cart events of one session and minute make to its carts, one per
    part (between checkouts) and SKU, with the columns that ``lines_of_minutes`` adds up.

    ``events`` is an array of (position, event_type, sku, quantity). It is compared with itself,
    which is cheap for the events of a minute.
    """
    of_kind = lambda kind: lambda e: e["event_type"] == kind
    checkouts = F.transform(F.filter(events, of_kind("checkout")), lambda c: c["position"])
    parts = F.transform(events, lambda e: F.struct(
        F.size(F.filter(checkouts, lambda c: c < e["position"])).alias("part"), e["sku"].alias("sku"), e.alias("event")))

    def change(key: Column) -> Column:
        own = F.transform(F.filter(parts, lambda p: (p["part"] == key["part"]) & p["sku"].eqNullSafe(key["sku"])),
                          lambda p: p["event"])
        positions = lambda kind: F.transform(F.filter(own, of_kind(kind)), lambda e: e["position"])
        last_remove = F.when(key["sku"].isNotNull(), F.array_max(positions("cart_remove")))
        since = F.filter(own, lambda e: (e["event_type"] == "cart_add")
                         & (last_remove.isNull() | (e["position"] > last_remove)))
        return F.struct(
            key["part"].alias("part"), key["sku"].alias("sku"), F.array_min(positions("cart_add")).alias("first_add"),
            F.array_max(positions("checkout")).alias("checkout"), last_remove.isNotNull().alias("removed"),
            F.aggregate(since, F.lit(0).cast("bigint"), lambda total, e: total + e["quantity"]).alias("quantity"))

    return F.transform(F.array_distinct(F.transform(parts, lambda p: F.struct(p["part"], p["sku"]))), change)


def lines_of_minutes(minutes: DataFrame) -> DataFrame:
    """The lines of ``replayed_lines`` from the changes of each (session_id, minute, segment, sku)."""
    minutes = write_work_table(minutes, "cart-minutes")
    since_removal = F.filter("minutes", lambda m: F.col("last_removal").isNull()
                             | (m["minute"] >= F.col("last_removal")))
    lines = (minutes.groupBy("session_id", "segment", "sku")
             .agg(F.max(F.when(F.col("removed"), F.col("minute"))).alias("last_removal"),
                  F.collect_list(F.struct("minute", "quantity")).alias("minutes"),
                  F.count("first_add").alias("with_adds"))
             .filter(F.col("with_adds") > 0)
             .select("session_id", "segment", "sku",
                     F.aggregate(since_removal, F.lit(0).cast("bigint"),
                                 lambda total, m: total + m["quantity"]).alias("quantity")))
    carts = (minutes.groupBy("session_id", "segment")
             .agg(F.min("first_add").alias("first_add"), F.max("checkout").alias("checkout"))
             .filter(F.col("first_add").isNotNull())
             .withColumn("minute", F.date_trunc("minute", "first_add.created_at")))
    numbered = count_earlier(carts, ["session_id"], ["segment"], "earlier").select(
        "session_id", "segment", "first_add", "checkout",
        (F.col("earlier") + 1).cast("int").alias("cart_seq"))
    return write_work_table(lines.join(numbered, ["session_id", "segment"]), "cart-lines")


def cart_contents(t: ShopTables, lines: DataFrame | None = None) -> DataFrame:
    """Final lines of every replayed cart with quantity > 0, and whether a
    checkout closed the cart. ``lines`` may pass an already built
    ``replayed_lines``, here and below."""
    lines = lines if lines is not None else replayed_lines(t)
    return (lines.filter(F.col("quantity") > 0)
            .select("session_id", "cart_seq", "sku", "quantity",
                    F.col("checkout").isNotNull().alias("closed_by_checkout")))


_LINE_COLUMNS = ("session_id", "cart_seq", "sku", "quantity", "co_ts", "co_id", "co_user_id")
_WALKED = ("session_id bigint, cart_seq int, sku string, quantity bigint, co_ts timestamp, "
           "co_id bigint, co_user_id bigint, accepted boolean")


def _walk(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Accept or reject the lines of a partition sorted by (sku, checkout time,
    id). Only the current SKU's remaining stock is carried between batches."""
    current, remaining = None, 0
    for lines in batches:
        accepted = np.zeros(len(lines), bool)
        for i, (sku, quantity, stock) in enumerate(zip(lines["sku"], lines["quantity"], lines["stock"])):
            if sku != current:
                current, remaining = sku, stock
            if quantity <= remaining:
                remaining -= quantity
                accepted[i] = True
        yield lines[list(_LINE_COLUMNS)].assign(accepted=accepted)


def allocated_lines(t: ShopTables, lines: DataFrame | None = None) -> DataFrame:
    """Checkout lines with the allocation decision and their checkout's
    time, id and user (for pricing).

    Remaining stock only falls, so the accepted lines of one quantity q are
    the first ones in checkout order, at most floor(stock / q) of them. Lines
    behind those are rejected by position; at most about stock * (1 + ln
    stock) lines of a SKU are walked, however many it has.
    """
    lines = lines if lines is not None else replayed_lines(t)
    lines = (lines.filter((F.col("quantity") > 0) & F.col("checkout").isNotNull())
             .select("session_id", "cart_seq", "sku", "quantity",
                     F.col("checkout.created_at").alias("co_ts"),
                     F.col("checkout.event_id").alias("co_id"),
                     F.col("checkout.user_id").alias("co_user_id")))
    available = t.inventory.select(
        "sku", F.greatest(F.coalesce(F.col("qty_available"), F.lit(0)), F.lit(0))
        .cast("bigint").alias("stock"))
    per_sku = lines.groupBy("sku").agg(F.sum("quantity").alias("demand")).join(available, "sku")
    # A line without a SKU, or with one that has no stock row, is rejected.
    known = lines.join(per_sku, "sku", "left").withColumn("stock", F.coalesce("stock", F.lit(0)))
    fits = F.coalesce(F.col("demand") <= F.col("stock"), F.lit(False))
    possible = F.col("quantity") <= F.col("stock")
    clear = known.filter(fits | ~possible).select(*_LINE_COLUMNS, fits.alias("accepted"))

    scarce = count_earlier(
        known.filter(~fits & possible).withColumn("minute", F.date_trunc("minute", "co_ts")),
        ["sku", "quantity"], ["co_ts", "co_id"], "earlier")
    candidate = F.col("earlier") < F.floor(F.col("stock") / F.col("quantity"))
    behind = scarce.filter(~candidate).select(*_LINE_COLUMNS, F.lit(False).alias("accepted"))
    walked = (scarce.filter(candidate).select(*_LINE_COLUMNS, "stock")
              .repartition("sku").sortWithinPartitions("sku", "co_ts", "co_id")
              .mapInPandas(_walk, _WALKED))
    return clear.unionByName(behind).unionByName(walked)


def allocate_stock(t: ShopTables) -> DataFrame:
    """Accept or reject each checkout line against stock, per SKU in checkout order."""
    return allocated_lines(t).select("session_id", "cart_seq", "sku", "quantity", "accepted")


def cart_lifecycle(t: ShopTables, allocated: DataFrame | None = None,
                   lines: DataFrame | None = None) -> DataFrame:
    """Status, creation and last-update time of every replayed cart.

    converted: closed by a checkout with an accepted line; abandoned: closed
    with no accepted line, or still holding lines when the session's events
    end; active: not closed and emptied.
    """
    lines = lines if lines is not None else replayed_lines(t)
    carts = lines.groupBy("session_id", "cart_seq").agg(
        F.min("first_add").alias("first_add"),
        F.max("checkout").alias("checkout"),
        F.max(F.col("quantity") > 0).alias("has_lines"))
    decisions = allocated if allocated is not None else allocated_lines(t, lines)
    accepted = (decisions.groupBy("session_id", "cart_seq")
                .agg(F.max("accepted").alias("any_accepted")))
    session_end = (t.event_log
                   .filter(F.col("session_id").isNotNull() & F.col("created_at").isNotNull())
                   .groupBy("session_id").agg(F.max("created_at").alias("session_end")))
    closed = F.col("checkout").isNotNull()
    status = (F.when(closed & F.coalesce(F.col("any_accepted"), F.lit(False)), "converted")
              .when(closed, "abandoned")
              .when(F.col("has_lines"), "abandoned")
              .otherwise("active"))
    created = F.col("first_add.created_at")
    updated = (F.when(closed, F.col("checkout.created_at"))
               .when(F.col("has_lines"), F.col("session_end"))
               .otherwise(created))
    return (carts.join(accepted, ["session_id", "cart_seq"], "left")
            .join(session_end, "session_id", "left")
            .select("session_id", "cart_seq", F.col("first_add.user_id").alias("user_id"),
                    status.alias("status"), created.alias("created_at"), updated.alias("updated_at")))
