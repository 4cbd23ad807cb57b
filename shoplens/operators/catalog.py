"""Catalog and spec-document queries.

The catalog tables (categories, products, variants, inventory, specs) are
dimension-sized: they scale with the shop, not with traffic. Joins among
them are left to adaptive planning, which broadcasts a side only when its
measured size is under the broadcast threshold; only ``categories``, a fixed
handful of rows, carries an explicit broadcast hint.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.sources.tables import ShopTables

DEFAULT_CATEGORY = "Apparel"
DEFAULT_ANY_OF = (("color", "Blue"), ("size", "L"))


def attribute(name: str, attributes: str = "attributes") -> Column:
    """Value of one spec attribute; NULL when the key or the map is missing."""
    return F.try_element_at(F.col(attributes), F.lit(name))


def category_specs(t: ShopTables, category: str = DEFAULT_CATEGORY) -> DataFrame:
    """Every spec document in one category (exact match), attributes unchanged."""
    return (t.product_specs
            .filter(F.col("category") == category)
            .select("spec_id", "sku", "category", "attributes"))


def specs_matching_any(t: ShopTables, category: str = DEFAULT_CATEGORY,
                       any_of: Sequence[tuple[str, str]] = DEFAULT_ANY_OF) -> DataFrame:
    """Spec documents of a category holding at least one of the given
    (attribute, value) pairs, compared exactly."""
    match = F.lit(False)
    for key, value in any_of:
        match = match | F.coalesce(attribute(key) == F.lit(value), F.lit(False))
    return (t.product_specs
            .filter((F.col("category") == category) & match)
            .select("spec_id", "sku", "category",
                    attribute("color").alias("color"),
                    attribute("size").alias("size"),
                    attribute("material").alias("material")))


def low_stock(t: ShopTables, threshold: int = 5) -> DataFrame:
    """Active variants whose available stock is below ``threshold``,
    highest stock first; negative stock qualifies."""
    stock = t.inventory.filter(F.col("qty_available") < threshold).select("sku", "qty_available")
    active = t.variants.filter(F.col("status") == "active").select("sku", "product_id")
    products = t.products.select("product_id", "name", "brand", "manufacturer")
    return (stock.join(active, "sku")
            .join(products, "product_id")
            .select("sku", "name", "brand", "manufacturer", "qty_available")
            .orderBy(F.col("qty_available").desc(), F.col("sku")))


def sku_catalog(t: ShopTables) -> DataFrame:
    """One row per sellable SKU with product, category, price, stock and the
    standard code ``SKU-<product id, at least 7 digits>-<rank by sku>``."""
    from pyspark.sql import Window

    products = t.products.select("product_id", F.col("name").alias("product_name"),
                                 "category_id")
    categories = F.broadcast(t.categories.select("category_id",
                                                 F.col("name").alias("category")))
    stock = t.inventory.select("sku", "qty_available")
    rows = (t.variants.select("sku", "product_id", "price")
            .join(products, "product_id")
            .join(categories, "category_id")
            .join(stock, "sku"))
    rank = F.row_number().over(Window.partitionBy("product_id").orderBy("sku"))
    return rows.select(
        "sku", "product_id", "product_name", "category", "price", "qty_available",
        F.format_string("SKU-%07d-%d", F.col("product_id"), rank).alias("code"))


def spec_sku_orphans(t: ShopTables) -> DataFrame:
    """Spec documents whose non-null SKU names no variant."""
    return (t.product_specs.filter(F.col("sku").isNotNull())
            .join(t.variants.select("sku"), "sku", "left_anti")
            .select("spec_id", "sku"))


def latest_spec_per_sku(specs: DataFrame) -> DataFrame:
    """The current document of every SKU: greatest ``updated_at``, ties to the
    greatest ``spec_id``. One partial aggregation per SKU, no sort."""
    best = F.max_by(F.struct("spec_id", "category", "attributes", "updated_at"),
                    F.struct("updated_at", "spec_id"))
    return (specs.filter(F.col("sku").isNotNull())
            .groupBy("sku").agg(best.alias("doc"))
            .select("sku", "doc.spec_id", "doc.category", "doc.attributes", "doc.updated_at"))
