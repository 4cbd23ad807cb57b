"""Declared schemas of the twelve shop tables, plus their constraints as data.

Parquet enforces none of the keys, references or allowed values, so they are
kept here and drive the validators in ``shoplens.operators.quality``.
"""

from __future__ import annotations

from pyspark.sql.types import (ArrayType, BooleanType, DecimalType, IntegerType,
                               LongType, MapType, StringType, StructField,
                               StructType, TimestampType)

ID = LongType()
MONEY = DecimalType(10, 2)
TS = TimestampType()
STR = StringType()


def _struct(*fields: tuple) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


CATEGORIES = _struct(("category_id", ID), ("name", STR))

PRODUCTS = _struct(
    ("product_id", ID), ("category_id", ID), ("name", STR), ("description", STR),
    ("brand", STR), ("manufacturer", STR), ("status", STR),
    ("created_at", TS), ("updated_at", TS))

VARIANTS = _struct(
    ("sku", STR), ("product_id", ID), ("price", MONEY), ("currency", STR),
    ("status", STR), ("created_at", TS), ("updated_at", TS))

INVENTORY = _struct(
    ("sku", STR), ("qty_available", IntegerType()), ("qty_reserved", IntegerType()),
    ("updated_at", TS))

PRODUCT_SPECS = _struct(
    ("spec_id", STR), ("sku", STR), ("category", STR),
    ("attributes", MapType(STR, STR, True)), ("updated_at", TS))

ADDRESS = _struct(
    ("address_id", ID), ("street", STR), ("city", STR), ("state", STR),
    ("country", STR), ("zip", STR))

DEVICE = _struct(("device_id", ID), ("device_type", STR), ("last_seen_at", TS))

SHOPPERS = _struct(
    ("user_id", ID), ("email", STR), ("password_hash", STR), ("first_name", STR),
    ("last_name", STR), ("address", ADDRESS), ("devices", ArrayType(DEVICE, True)),
    ("created_at", TS), ("updated_at", TS))

WEB_SESSIONS = _struct(
    ("session_id", ID), ("user_id", ID), ("device_id", ID), ("created_at", TS),
    ("expires_at", TS), ("is_active", BooleanType()))

EVENT_LOG = _struct(
    ("event_id", ID), ("user_id", ID), ("session_id", ID), ("device_id", ID),
    ("event_type", STR), ("sku", STR), ("metadata_json", STR), ("created_at", TS))

CART_ITEM = _struct(
    ("cart_item_id", ID), ("sku", STR), ("quantity", IntegerType()),
    ("added_at", TS), ("updated_at", TS))

CARTS = _struct(
    ("cart_id", ID), ("user_id", ID), ("session_id", ID), ("status", STR),
    ("created_at", TS), ("updated_at", TS), ("items", ArrayType(CART_ITEM, True)))

PAYMENT = _struct(
    ("payment_txn_id", ID), ("payment_type", STR), ("status", STR), ("amount", MONEY),
    ("provider_ref", STR), ("created_at", TS), ("updated_at", TS))

SHOP_ORDERS = _struct(
    ("order_id", ID), ("user_id", ID), ("cart_id", ID), ("status", STR),
    ("order_date", TS), ("paid_at", TS), ("shipping_option", STR),
    ("subtotal_amount", MONEY), ("tax_amount", MONEY), ("shipping_fee", MONEY),
    ("total_amount", MONEY), ("ship_street", STR), ("ship_city", STR),
    ("ship_state", STR), ("ship_country", STR), ("ship_zip", STR),
    ("payments", ArrayType(PAYMENT, True)))

ORDER_ITEMS = _struct(
    ("order_item_id", ID), ("order_id", ID), ("sku", STR), ("quantity", IntegerType()))

RETURN_ITEMS = _struct(
    ("return_item_id", ID), ("return_id", ID), ("order_id", ID),
    ("return_status", STR), ("return_created_at", TS), ("return_updated_at", TS),
    ("order_item_id", ID), ("quantity", IntegerType()), ("reason", STR),
    ("refund_amount", MONEY), ("restocking_fee", MONEY))

# Table name -> declared schema, in the order the shop's stores list them.
SCHEMAS: dict[str, StructType] = {
    "categories": CATEGORIES,
    "products": PRODUCTS,
    "variants": VARIANTS,
    "inventory": INVENTORY,
    "product_specs": PRODUCT_SPECS,
    "shoppers": SHOPPERS,
    "web_sessions": WEB_SESSIONS,
    "event_log": EVENT_LOG,
    "carts": CARTS,
    "shop_orders": SHOP_ORDERS,
    "order_items": ORDER_ITEMS,
    "return_items": RETURN_ITEMS,
}

TABLE_NAMES = tuple(SCHEMAS)

# Allowed values of the enum columns, as the shop's DDL declares them.
PRODUCT_STATUSES = ("active", "discontinued", "draft")
VARIANT_STATUSES = ("active", "discontinued")
CART_STATUSES = ("active", "abandoned", "converted")
ORDER_STATUSES = ("placed", "paid", "shipped", "delivered", "cancelled", "refunded",
                  "partially_refunded")
PAYMENT_TYPES = ("credit_card", "bank_account")
PAYMENT_STATUSES = ("authorized", "captured", "declined", "refunded", "partially_refunded")
RETURN_STATUSES = ("initiated", "received", "refunded", "exchanged", "rejected")
EVENT_TYPES = ("view", "search", "cart_add", "cart_remove", "checkout")

# Shipping options and their flat fees.
SHIPPING_FEES = {"standard": "5.99", "expedited": "12.99", "overnight": "24.99"}
