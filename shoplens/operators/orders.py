"""Order, cart and customer queries.

Orders per user are heavy-tailed, so per-user results are built from
aggregates that combine map-side (count, min, max, sum) rather than from
per-user windows: the average gap between consecutive orders telescopes to
``(last - first) / (n - 1)``, which needs no sort at all.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.money import SUM_TYPE
from shoplens.functions.timefmt import utc_day
from shoplens.sources.tables import ShopTables

DEFAULT_AS_OF = "2025-09-10"


def _date(value: str | dt.date) -> F.Column:
    return F.lit(str(value)).cast("date")


def order_history(t: ShopTables, user_id: int | None = None) -> DataFrame:
    """Every order line of known orders and products, once per payment of its
    order; an order without payments keeps its lines with NULL payment columns."""
    orders = t.shop_orders.select(
        "order_id", "user_id", "order_date", F.col("status").alias("order_status"),
        "shipping_option", "payments")
    if user_id is not None:
        orders = orders.filter(F.col("user_id") == user_id)
    lines = t.order_items.select("order_item_id", "order_id", "sku", "quantity")
    variants = t.variants.select("sku", "product_id")
    products = t.products.select("product_id", F.col("name").alias("product_name"), "brand")
    rows = (lines.join(orders, "order_id")
            .join(variants, "sku")
            .join(products, "product_id")
            .select("*", F.explode_outer("payments").alias("p")))
    return (rows.select(
        "user_id", "order_id", "order_date", "order_status", "shipping_option",
        F.col("p.payment_txn_id").alias("payment_txn_id"),
        F.col("p.payment_type").alias("payment_type"),
        F.col("p.status").alias("payment_status"),
        "order_item_id", "quantity", "product_name", "brand"))


def returned_items(t: ShopTables, user_id: int | None = None) -> DataFrame:
    """Every returned line of a known order, line and product."""
    orders = t.shop_orders.select("order_id", "user_id")
    if user_id is not None:
        orders = orders.filter(F.col("user_id") == user_id)
    returns = t.return_items.select(
        "return_item_id", "return_id", "order_id", F.col("return_status").alias("refund_status"),
        "return_created_at", "order_item_id", F.col("quantity").alias("returned_qty"),
        "refund_amount", "restocking_fee")
    lines = t.order_items.select("order_item_id", "sku")
    variants = t.variants.select("sku", "product_id")
    products = t.products.select("product_id", F.col("name").alias("product_name"), "brand")
    return (returns.join(orders, "order_id")
            .join(lines, "order_item_id")
            .join(variants, "sku")
            .join(products, "product_id")
            .select("user_id", "order_id", "return_id", "return_item_id", "refund_status",
                    "return_created_at", "product_name", "brand", "returned_qty",
                    "refund_amount", "restocking_fee"))


def _avg_gap(first_day: F.Column, last_day: F.Column, n_dated: F.Column) -> F.Column:
    """Mean gap in days between consecutive orders, rounded half up to 4 places."""
    days = F.datediff(last_day, first_day).cast("decimal(20,0)")
    gaps = (n_dated - 1).cast("decimal(20,0)")
    mean = F.when(n_dated >= 2, F.round(days / gaps, 4))
    return mean.cast("double")


def avg_days_between_orders(t: ShopTables, user_id: int | None = None) -> DataFrame:
    """Mean calendar-day gap between each user's consecutive orders; NULL for
    one order. A single-user request for a user without orders gives one
    NULL row."""
    orders = t.shop_orders.filter(F.col("order_date").isNotNull()).select(
        "user_id", utc_day("order_date").alias("day"))
    if user_id is not None:
        orders = orders.filter(F.col("user_id") == user_id)
    per_user = orders.groupBy("user_id").agg(
        F.min("day").alias("first_day"), F.max("day").alias("last_day"),
        F.count(F.lit(1)).alias("n"))
    result = per_user.select(
        "user_id",
        _avg_gap(F.col("first_day"), F.col("last_day"), F.col("n")).alias("avg_days_between_order"))
    if user_id is not None:
        asked = t.spark.range(1).select(F.lit(user_id).cast("bigint").alias("user_id"))
        result = asked.join(result, "user_id", "left")
    return result


def customer_recency(t: ShopTables, as_of: str | dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Days since the last order and distinct orders per known customer."""
    per_user = (t.shop_orders.select("user_id", "order_id", "order_date")
                .groupBy("user_id").agg(
                    F.min(F.datediff(_date(as_of), utc_day("order_date"))).alias(
                        "days_since_last_order"),
                    F.count_distinct("order_id").alias("total_orders")))
    return (per_user.join(t.shoppers.select("user_id"), "user_id", "left_semi")
            .select("user_id", F.col("days_since_last_order").cast("int"), "total_orders"))


def customer_recency_as_written(t: ShopTables,
                                as_of: str | dt.date = DEFAULT_AS_OF) -> DataFrame:
    """The recency query as originally written: each user is paired with the
    order whose *order id* equals the user id."""
    orders = t.shop_orders.select(F.col("order_id").alias("user_id"), "order_id", "order_date")
    return (t.shoppers.select("user_id").join(orders, "user_id")
            .groupBy("user_id").agg(
                F.min(F.datediff(_date(as_of), utc_day("order_date"))).cast("int").alias(
                    "days_since_last_order"),
                F.count_distinct("order_id").alias("total_orders")))


def customer_order_profile(t: ShopTables, as_of: str | dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Per known customer: orders, recency, mean gap, lifetime value and
    returned lines, from one aggregation over orders."""
    returned = (t.return_items.groupBy("order_id")
                .agg(F.count(F.lit(1)).alias("returned_lines")))
    orders = (t.shop_orders.select("order_id", "user_id", "order_date", "total_amount")
              .join(returned, "order_id", "left"))
    day = utc_day("order_date")
    per_user = orders.groupBy("user_id").agg(
        F.count_distinct("order_id").alias("total_orders"),
        F.min(F.datediff(_date(as_of), day)).cast("int").alias("days_since_last_order"),
        F.min(day).alias("first_day"), F.max(day).alias("last_day"),
        F.count("order_date").alias("n_dated"),
        F.sum("total_amount").cast(SUM_TYPE).alias("lifetime_value"),
        F.coalesce(F.sum("returned_lines"), F.lit(0)).cast("bigint").alias("returned_lines"))
    return (per_user.join(t.shoppers.select("user_id"), "user_id", "left_semi")
            .select("user_id", "total_orders", "days_since_last_order",
                    _avg_gap(F.col("first_day"), F.col("last_day"), F.col("n_dated"))
                    .alias("avg_days_between_order"),
                    "lifetime_value", "returned_lines"))


def _cart_lines_with_device(t: ShopTables) -> DataFrame:
    carts = (t.carts.select("cart_id", "session_id", F.explode("items").alias("item"))
             .select("cart_id", "session_id", "item.cart_item_id", "item.sku", "item.quantity"))
    sessions = t.web_sessions.select("session_id", "device_id").filter(
        F.col("device_id").isNotNull())
    devices = (t.shoppers.select(F.explode("devices").alias("d"))
               .select("d.device_id", "d.device_type").dropDuplicates())
    variants = t.variants.select("sku", "price")
    return (carts.join(sessions, "session_id")
            .join(devices, "device_id")
            .join(variants, "sku"))


def cart_summary(t: ShopTables, weight_by_quantity: bool = False) -> DataFrame:
    """Per cart and device type: distinct lines and the sum of unit prices
    (or of price times quantity when ``weight_by_quantity``)."""
    lines = _cart_lines_with_device(t)
    value = F.col("price") * F.col("quantity") if weight_by_quantity else F.col("price")
    return (lines.groupBy("cart_id", "device_type").agg(
        F.count_distinct("cart_item_id").alias("item_count"),
        F.sum(value).cast(SUM_TYPE).alias("total_price")))


def cart_summary_weighted(t: ShopTables) -> DataFrame:
    """Per cart and device type: distinct lines and the true basket value."""
    return cart_summary(t, weight_by_quantity=True)


def _pct(numerator: F.Column, denominator: F.Column) -> F.Column:
    """100 * n / d rounded half up to 2 places; NULL when d is 0."""
    exact = F.try_divide(numerator.cast("decimal(20,0)") * 100, denominator.cast("decimal(20,0)"))
    return F.round(exact, 2).cast("double")


def cart_abandonment_rate(t: ShopTables, as_of: str | dt.date = "2025-09-01",
                          days: int = 30) -> DataFrame:
    """Share of carts created in the window that did not convert, in percent.

    The window runs from midnight UTC of ``as_of - days`` through midnight at
    the start of ``as_of``, both inclusive. A NULL status counts only in the
    denominator.
    """
    end = F.to_timestamp(_date(as_of))
    start = F.to_timestamp(F.date_sub(_date(as_of), days))
    window = t.carts.filter(F.col("created_at").between(start, end))
    not_converted = F.when(F.col("status") != "converted", F.col("cart_id"))
    return window.agg(
        _pct(F.count_distinct(not_converted), F.count_distinct("cart_id")).alias("pct_abandoned"))


def user_directory(t: ShopTables) -> DataFrame:
    """Per shopper: contact, address and devices sorted by device id."""
    devices = F.sort_array(F.transform(
        F.col("devices"),
        lambda d: F.struct(d["device_id"].alias("device_id"),
                           d["device_type"].alias("device_type"))))
    return t.shoppers.select(
        "user_id", "email",
        F.col("address.street").alias("street"), F.col("address.city").alias("city"),
        F.col("address.state").alias("state"), F.col("address.country").alias("country"),
        F.col("address.zip").alias("zip"), devices.alias("devices"))


def repeat_purchase_rate(t: ShopTables, horizons: tuple[int, ...] = (30, 60, 90)) -> DataFrame:
    """Share of ordering customers (in percent, half up to 2 places) whose
    second order came within N calendar days of their first, per horizon.

    Each user's first two distinct order days come from a rank filter that
    Spark runs as a per-partition group limit, so a customer with very many
    orders sends two rows per map task, not all of them.
    """
    from pyspark.sql import Window

    days = (t.shop_orders.filter(F.col("order_date").isNotNull() & F.col("user_id").isNotNull())
            .select("user_id", "order_id", utc_day("order_date").alias("day")))
    first_two = (days.withColumn("rk", F.row_number().over(
        Window.partitionBy("user_id").orderBy("day", "order_id"))).filter(F.col("rk") <= 2))
    per_user = first_two.groupBy("user_id").agg(
        F.min("day").alias("first_day"),
        F.max(F.when(F.col("rk") == 2, F.col("day"))).alias("second_day"))
    gap = F.datediff(F.col("second_day"), F.col("first_day"))
    out = per_user.agg(F.count(F.lit(1)).alias("customers"), *[
        F.count_if(gap <= h).alias(f"within_{h}") for h in horizons])
    rows = [F.struct(F.lit(h).alias("horizon_days"),
                     _pct(F.col(f"within_{h}"), F.col("customers")).alias("pct_repeat"))
            for h in horizons]
    return (out.select("customers", F.explode(F.array(*rows)).alias("r"))
            .select(F.col("r.horizon_days").cast("int").alias("horizon_days"), "customers",
                    "r.pct_repeat"))
