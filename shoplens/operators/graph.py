"""The customer-product property graph as DataFrames.

Four vertex labels (Customer, Product, Variant, SearchTerm) and seven edge
types. An edge exists only when both endpoints are vertices, which becomes a
semi join against the vertex key; no pair of rows is ever formed inside a
group. ``bought_together`` walks the four-hop path
Product <- Variant <- PURCHASED - Customer - PURCHASED -> Variant -> Product
as a semi join of order lines on the orders that hold a seed product.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.events import of_type, one_row_per_event
from shoplens.functions.payload import any_search_term
from shoplens.operators.catalog import attribute, latest_spec_per_sku
from shoplens.sources.tables import ShopTables

VERTEX_KEYS = {
    "Customer": ("user_id",),
    "Product": ("product_id",),
    "Variant": ("sku",),
    "SearchTerm": ("term",),
}

DEFAULT_KEYWORDS = ("headphones", "earbuds")


def _known_users(t: ShopTables) -> DataFrame:
    return t.shoppers.select("user_id")


def _active_skus(t: ShopTables) -> DataFrame:
    return t.variants.filter(F.col("status") == "active").select("sku")


def customer_vertices(t: ShopTables) -> DataFrame:
    """One Customer per shopper with name, city and state (NULL without address)."""
    return t.shoppers.select("user_id", "first_name", "last_name",
                             F.col("address.city").alias("city"),
                             F.col("address.state").alias("state"))


def product_vertices(t: ShopTables) -> DataFrame:
    """One Product per active product with a known category."""
    categories = F.broadcast(t.categories.select("category_id",
                                                 F.col("name").alias("category")))
    return (t.products.filter(F.col("status") == "active")
            .select("product_id", "name", "brand", "category_id")
            .join(categories, "category_id")
            .select("product_id", "name", "brand", "category"))


def variant_vertices(t: ShopTables, enrich: bool = True) -> DataFrame:
    """One Variant per active variant, with colour and size from its current
    spec document when ``enrich``."""
    active = t.variants.filter(F.col("status") == "active").select("sku", "currency")
    if not enrich:
        return active.select("sku", "currency", F.lit(None).cast("string").alias("color"),
                             F.lit(None).cast("string").alias("size"))
    docs = latest_spec_per_sku(t.product_specs).select("sku", "attributes")
    return (active.join(docs, "sku", "left")
            .select("sku", "currency", attribute("color").alias("color"),
                    attribute("size").alias("size")))


def of_product_edges(t: ShopTables) -> DataFrame:
    """Variant -OF_PRODUCT-> Product for active variants of Product vertices."""
    products = product_vertices(t).select("product_id")
    return (t.variants.filter(F.col("status") == "active").select("sku", "product_id")
            .join(products, "product_id", "left_semi")
            .select("sku", "product_id"))


def _graph_views(t: ShopTables) -> DataFrame:
    views = of_type(t.event_log, "view").select("event_id", "user_id", "sku", "created_at")
    return (views.join(_known_users(t), "user_id", "left_semi")
            .join(of_product_edges(t), "sku"))


def viewed_edges(t: ShopTables, order: str = "event_id") -> DataFrame:
    """Customer -VIEWED-> Product, one per pair.

    With ``order="event_id"`` the stamps are the times of the views with the
    smallest and largest event id (they may be inverted in time); with
    ``order="time"`` they are the true earliest and latest times. Both are
    partial aggregates, so a hot pair is combined map-side.
    """
    if order == "event_id":
        first = F.min_by("created_at", "event_id")
        last = F.max_by("created_at", "event_id")
    elif order == "time":
        first, last = F.min("created_at"), F.max("created_at")
    else:
        raise ValueError(f"order must be 'event_id' or 'time', not {order!r}")
    return (_graph_views(t).groupBy("user_id", "product_id")
            .agg(first.alias("first_ts"), last.alias("last_ts")))


def viewed_edges_by_time(t: ShopTables) -> DataFrame:
    """Customer -VIEWED-> Product stamped with the true first and last view times."""
    return viewed_edges(t, order="time")


def _cart_edges(t: ShopTables, event_type: str) -> DataFrame:
    events = (of_type(t.event_log, event_type)
              .select("event_id", "user_id", "sku", "created_at", "session_id", "device_id")
              .join(_known_users(t), "user_id", "left_semi")
              .join(_active_skus(t), "sku", "left_semi"))
    return (one_row_per_event(events)
            .select("event_id", "user_id", "sku", F.col("created_at").alias("ts"),
                    "session_id", "device_id"))


def added_to_cart_edges(t: ShopTables) -> DataFrame:
    """Customer -ADDED_TO_CART-> Variant, one per distinct cart_add event."""
    return _cart_edges(t, "cart_add")


def removed_from_cart_edges(t: ShopTables) -> DataFrame:
    """Customer -REMOVED_FROM_CART-> Variant, one per distinct cart_remove event."""
    return _cart_edges(t, "cart_remove")


def _graph_searches(t: ShopTables) -> DataFrame:
    return (of_type(t.event_log, "search")
            .select("event_id", "user_id", any_search_term().alias("term"), "created_at",
                    "session_id", "device_id")
            .filter(F.col("term").isNotNull())
            .join(_known_users(t), "user_id", "left_semi"))


def search_term_vertices(t: ShopTables) -> DataFrame:
    """One SearchTerm per distinct exact term searched by a known customer."""
    return _graph_searches(t).select("term").distinct()


def searched_edges(t: ShopTables) -> DataFrame:
    """Customer -SEARCHED-> SearchTerm, one per distinct search with a term."""
    return (one_row_per_event(_graph_searches(t))
            .select("event_id", "user_id", "term", F.col("created_at").alias("ts"),
                    "session_id", "device_id"))


def purchased_edges(t: ShopTables) -> DataFrame:
    """Customer -PURCHASED-> Variant, one per order line, any order status."""
    orders = (t.shop_orders.select("order_id", "user_id", "order_date")
              .join(_known_users(t), "user_id", "left_semi"))
    return (t.order_items.select("order_item_id", "order_id", "sku", "quantity")
            .join(orders, "order_id")
            .join(_active_skus(t), "sku", "left_semi")
            .select("order_item_id", "user_id", "sku", F.col("order_date").alias("ts"),
                    F.col("quantity").alias("qty"), "order_id"))


def returned_edges(t: ShopTables) -> DataFrame:
    """Customer -RETURNED-> Variant, one per returned line, any return status."""
    orders = (t.shop_orders.select("order_id", "user_id")
              .join(_known_users(t), "user_id", "left_semi"))
    lines = t.order_items.select("order_item_id", "sku")
    return (t.return_items.select("return_item_id", "return_id", "order_id", "order_item_id",
                                  "return_created_at", "quantity")
            .join(orders, "order_id")
            .join(lines, "order_item_id")
            .join(_active_skus(t), "sku", "left_semi")
            .select("return_item_id", "user_id", "sku", F.col("return_created_at").alias("ts"),
                    F.col("quantity").alias("qty"), "return_id"))


def bought_together(t: ShopTables, keywords: Sequence[str] = DEFAULT_KEYWORDS,
                    k: int = 3) -> DataFrame:
    """Top ``k`` product names by distinct orders shared with a seed product.

    A seed is a product whose lower-cased name contains a keyword. The
    purchased lines follow the graph: a known customer's order line of an
    active variant of a Product vertex. Orders holding a seed are found once
    and semi-joined back, so no pair of lines is ever formed.
    """
    products = product_vertices(t).select("product_id", "name")
    lowered = F.lower(F.col("name"))
    is_seed = F.lit(False)
    for word in keywords:
        is_seed = is_seed | lowered.contains(word.lower())
    edges = (purchased_edges(t).select("order_id", "sku")
             .join(of_product_edges(t), "sku")
             .join(products, "product_id")
             .withColumn("is_seed", is_seed))
    seed_orders = edges.filter("is_seed").select("order_id").distinct()
    return (edges.filter(~F.col("is_seed"))
            .join(seed_orders, "order_id", "left_semi")
            .groupBy("name").agg(F.count_distinct("order_id").alias("cnt"))
            .orderBy(F.col("cnt").desc(), F.col("name"))
            .limit(k))
