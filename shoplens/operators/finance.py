"""Sales by month and category, and orders reconciled with their payments."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.sources.tables import ShopTables

AMOUNT = "decimal(20,2)"
# By grouping_id over (month, category): 1 for each column that a level sums over.
LEVELS = ("month_category", "month", "category", "total")
# Orders in these states are not to be paid (any more), and payments in these are charged.
NOT_DUE = ("placed", "cancelled", "refunded")
CHARGED = ("authorized", "captured", "partially_refunded")
REFUND_MARKS = ("refunded", "partially_refunded")
SALTS = 64


def sales_report(t: ShopTables) -> DataFrame:
    """Orders, units and revenue per currency, by month and category, with all subtotals.

    Lines are summed per order first, so each level counts an order's rows, not its lines.
    """
    orders = (t.shop_orders.filter(F.col("order_date").isNotNull() & (F.col("status") != "cancelled"))
              .select("order_id", F.trunc("order_date", "month").alias("month")))
    products = (t.products.select("product_id", "category_id")
                .join(t.categories.select("category_id", F.col("name").alias("category")), "category_id", "left"))
    variants = (t.variants.select("sku", "product_id", "price", F.upper(F.coalesce("currency", F.lit("USD"))).alias("currency"))
                .join(products, "product_id", "left").select("sku", "price", "currency", "category"))
    per_order = (t.order_items.select("order_id", "sku", "quantity").join(variants, "sku").join(orders, "order_id")
                 .groupBy("order_id", "currency", "month", "category")
                 .agg(F.sum("quantity").alias("units"), F.sum(F.col("price") * F.col("quantity")).alias("revenue")))
    columns = [F.col(c) for c in ("currency", "month", "category")]
    currency, month, category = columns
    # The level comes first: a null category is a group of its own, a summed-up one is null as well.
    return (per_order.groupingSets([columns, [currency, month], [currency, category], [currency]], *columns)
            .agg(F.grouping_id(*columns).alias("summed"), F.count_distinct("order_id").alias("orders"),
                 F.sum("units").alias("units"), F.sum("revenue").cast(AMOUNT).alias("revenue"))
            .select(F.get(F.array(*map(F.lit, LEVELS)), F.col("summed").cast("int")).alias("level"),
                    "currency", "month", "category", "orders", "units", "revenue"))


def shared_references(t: ShopTables) -> DataFrame:
    """Orders with a payment whose provider reference another payment, of any order, has too.

    A reference may stand in very many payments. They are counted before the shuffle, and the
    shared references are joined back under SALTS keys each.
    """
    payments = (t.shop_orders.select("order_id", F.explode("payments.provider_ref").alias("provider_ref"))
                .filter(F.col("provider_ref").isNotNull()))
    shared = (payments.groupBy("provider_ref").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
              .select("provider_ref", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt")))
    salted = payments.withColumn("salt", F.pmod(F.xxhash64("order_id"), F.lit(SALTS)).cast("int"))
    return salted.join(shared, ["provider_ref", "salt"], "left_semi").select("order_id").distinct()


def payment_reconciliation(t: ShopTables) -> DataFrame:
    """Per order: what it should have brought, what was charged and refunded, and whether all agrees."""
    def paid(statuses: tuple[str, ...]) -> Column:
        return F.filter("payments", lambda p: F.coalesce(p["status"].isin(*statuses), F.lit(False)))

    charged = F.aggregate(paid(CHARGED), F.lit(0).cast(AMOUNT),
                          lambda total, p: (total + F.coalesce(p["amount"], F.lit(0))).cast(AMOUNT))
    refunds = (t.return_items.filter(F.col("return_status") == "refunded")
               .groupBy("order_id").agg(F.sum("refund_amount").cast(AMOUNT).alias("refunds")))
    zero = F.lit(0).cast(AMOUNT)
    rows = (t.shop_orders.select(
                "order_id",
                F.when(F.col("status").isin(*NOT_DUE), F.lit(0)).otherwise(F.coalesce("total_amount", F.lit(0)))
                .cast("decimal(10,2)").alias("expected_amount"),
                F.coalesce(charged, zero).alias("charged_amount"),
                (F.coalesce(F.size(paid(REFUND_MARKS)), F.lit(0)) > 0).alias("refund_marked"))
            .join(refunds, "order_id", "left")
            .join(shared_references(t).withColumn("shared", F.lit(True)), "order_id", "left")
            .select("order_id", "expected_amount", "charged_amount", F.coalesce("refunds", zero).alias("refund_owed"),
                    "refund_marked", F.coalesce("shared", F.lit(False)).alias("shared_ref")))
    return rows.withColumn("agrees", F.expr(
        "charged_amount = expected_amount AND (refund_owed = 0 OR refund_marked) AND NOT shared_ref"))
