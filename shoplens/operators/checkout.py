"""Orders built from replayed carts: pricing, lines, payments, shipments, keys.

Whatever the shop decides per order at checkout time (tax rate, shipping
option, payment type, delays) is a parameter or a rule on the order key, so
every run over the same input writes the same rows.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.money import SUM_TYPE, cents, money_literal
from shoplens.functions.timefmt import utc_day
from shoplens.operators.keys import dense_rank_by
from shoplens.operators.lifecycle import allocated_lines
from shoplens.sources.schemas import SHIPPING_FEES
from shoplens.sources.tables import ShopTables

# Carriers a shipment is assigned to, by order id.
COURIERS = ("UPS", "FedEx", "DHL")


def _accepted(t: ShopTables, allocated: DataFrame | None = None) -> DataFrame:
    lines = allocated if allocated is not None else allocated_lines(t)
    return lines.filter(F.col("accepted"))


def price_orders(t: ShopTables, tax_rate: float | str = "0.08",
                 shipping_option: str = "standard", paid_delay_minutes: int = 0,
                 allocated: DataFrame | None = None) -> DataFrame:
    """One paid order header per cart with an accepted line.

    subtotal = sum of current variant price times quantity (unknown SKUs add
    0); tax = subtotal * rate rounded half up to cents; total = subtotal +
    tax + shipping fee. The address is the checkout user's. ``allocated``
    may pass already allocated lines (see ``lifecycle.allocated_lines``).
    """
    if shipping_option not in SHIPPING_FEES:
        raise ValueError(f"unknown shipping option {shipping_option!r}")
    rate = F.lit(str(Decimal(str(tax_rate)))).cast("decimal(10,6)")
    fee = money_literal(SHIPPING_FEES[shipping_option])
    prices = t.variants.select("sku", "price")
    lines = _accepted(t, allocated).join(prices, "sku", "left")
    value = F.coalesce(F.col("price") * F.col("quantity"), F.lit(0))
    orders = lines.groupBy("session_id", "cart_seq").agg(
        F.first("co_ts").alias("order_date"),
        F.first("co_user_id").alias("user_id"),
        F.sum(value).cast(SUM_TYPE).alias("subtotal_amount"))
    address = t.shoppers.select("user_id", "address")
    tax = cents(F.col("subtotal_amount") * rate)
    return (orders.join(address, "user_id", "left")
            .select(
                "session_id", "cart_seq", "user_id", F.lit("paid").alias("status"),
                "order_date",
                F.timestamp_add("MINUTE", F.lit(paid_delay_minutes), F.col("order_date"))
                .alias("paid_at"),
                F.lit(shipping_option).alias("shipping_option"),
                "subtotal_amount", tax.alias("tax_amount"), fee.alias("shipping_fee"),
                (F.col("subtotal_amount") + tax + fee).cast(SUM_TYPE).alias("total_amount"),
                F.col("address.street").alias("ship_street"),
                F.col("address.city").alias("ship_city"),
                F.col("address.state").alias("ship_state"),
                F.col("address.country").alias("ship_country"),
                F.col("address.zip").alias("ship_zip")))


def order_lines_from_carts(t: ShopTables) -> DataFrame:
    """One order line per accepted checkout line."""
    return _accepted(t).select("session_id", "cart_seq", "sku", "quantity")


def provider_reference(*key: str) -> F.Column:
    """A repeatable, collision-resistant payment reference from the order key."""
    return F.concat(F.lit("PAY-"), F.substring(
        F.sha2(F.concat_ws("|", *[F.col(k).cast("string") for k in key]), 256), 1, 24))


def payment_records(t: ShopTables, payment_type: str = "credit_card",
                    status: str = "captured", orders: DataFrame | None = None) -> DataFrame:
    """One payment per new order for its total, stamped at checkout."""
    orders = orders if orders is not None else price_orders(t)
    return orders.select(
        "session_id", "cart_seq", F.lit(payment_type).alias("payment_type"),
        F.lit(status).alias("status"), F.col("total_amount").alias("amount"),
        F.col("order_date").alias("created_at"), F.col("order_date").alias("updated_at"),
        provider_reference("session_id", "cart_seq").alias("provider_ref"))


def shipment_schedule(t: ShopTables, orders: DataFrame | None = None) -> DataFrame:
    """A shipment per dated order: handling is ``order_id mod 3`` days and
    transit ``order_id mod 6 + 1`` days; the estimate window runs from the
    day after shipping for three more days."""
    orders = orders if orders is not None else t.shop_orders
    handling = F.pmod(F.col("order_id"), F.lit(3)).cast("int")
    transit = (F.pmod(F.col("order_id"), F.lit(6)) + 1).cast("int")
    shipped = F.timestamp_add("DAY", handling, F.col("order_date"))
    start = F.date_add(utc_day(shipped), 1)
    courier = F.element_at(F.array(*[F.lit(c) for c in COURIERS]),
                           (F.pmod(F.col("order_id"), F.lit(len(COURIERS))) + 1).cast("int"))
    return (orders.filter(F.col("order_date").isNotNull())
            .select("order_id",
                    shipped.alias("shipped_at"),
                    F.timestamp_add("DAY", transit, shipped).alias("delivered_at"),
                    start.alias("estimated_delivery_start"),
                    F.date_add(start, 3).alias("estimated_delivery_end"),
                    courier.alias("courier"),
                    F.format_string("TRK%012d", F.col("order_id")).alias("tracking_number")))


def next_order_key(t: ShopTables) -> int:
    """Largest existing order id plus one, or 1 for an empty table."""
    top = t.shop_orders.agg(F.max("order_id")).first()[0]
    return 1 if top is None else int(top) + 1


def assign_keys(t: ShopTables, start: int | None = None,
                orders: DataFrame | None = None) -> DataFrame:
    """Dense order keys for new orders, continuing after the existing ones, in
    (order_date, session_id, cart_seq) order with NULL dates last."""
    orders = orders if orders is not None else price_orders(t)
    first = next_order_key(t) if start is None else int(start)
    order = [F.col("order_date").asc_nulls_last(), F.col("session_id").asc_nulls_last(),
             F.col("cart_seq").asc_nulls_last()]
    ranked = dense_rank_by(orders.select("session_id", "cart_seq", "order_date"), order)
    return ranked.select("session_id", "cart_seq",
                         (F.lit(first) + F.col("rank") - 1).cast("bigint").alias("order_id"))


def sample_orders(t: ShopTables, rate: float | str = "0.10", seed: int = 42) -> DataFrame:
    """Exactly ``floor(n * rate)`` of the n distinct order ids, without
    replacement: those first in the order of a seeded hash of the id (ties
    by id), so the choice depends only on the seed and the ids."""
    ids = t.shop_orders.select("order_id").filter(F.col("order_id").isNotNull()).distinct()
    n = ids.count()
    k = int(Decimal(n) * Decimal(str(rate)))
    order = [F.xxhash64(F.lit(seed), F.col("order_id")).asc(), F.col("order_id").asc()]
    return dense_rank_by(ids, order).filter(F.col("rank") <= k).select("order_id")


def sample_order_lines(t: ShopTables, rate: float | str = "0.10", seed: int = 42) -> DataFrame:
    """Every line of the orders ``sample_orders`` picks."""
    chosen = sample_orders(t, rate, seed)
    return (t.order_items.join(chosen, "order_id", "left_semi")
            .select("order_item_id", "order_id", "sku", "quantity"))
