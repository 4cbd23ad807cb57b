"""Credit cart adds to the page surface where the shopper last saw the SKU.

This is an as-of join: each add takes the latest earlier view with its session
and SKU. Rows are ordered within their minute only, and each minute passes its
last view on to the later ones, so a busy session is spread over tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.events import of_type
from shoplens.functions.payload import payload_field
from shoplens.sources.tables import ShopTables


def views_before_adds(t: ShopTables) -> DataFrame:
    """One row per view or cart add, with ``last_view``: the latest earlier view of its session and SKU.

    Null for events without a session, SKU or time.
    """
    key = ["session_id", "sku"]
    events = (of_type(t.event_log, "view", "cart_add")
              .select(*key, F.date_trunc("minute", "created_at").alias("minute"),
                      "created_at", "event_id", "event_type", "metadata_json")
              .repartition(*key, "minute").dropDuplicates()
              .withColumn("surface", F.when(F.col("event_type") == "view", payload_field("surface")))
              .drop("metadata_json"))
    placed = events.filter("session_id IS NOT NULL AND sku IS NOT NULL AND created_at IS NOT NULL")
    view = F.when(F.col("event_type") == "view", F.struct("created_at", "event_id", "surface"))

    within = Window.partitionBy(*key, "minute").orderBy("created_at", "event_id").rowsBetween(
        Window.unboundedPreceding, -1)
    before = Window.partitionBy(*key).orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    minutes = (placed.groupBy(*key, "minute").agg(F.max(view).alias("last"))
               .select(*key, "minute", F.last("last", ignorenulls=True).over(before).alias("earlier")))
    found = (placed.withColumn("within", F.last(view, ignorenulls=True).over(within))
             .join(minutes, [*key, "minute"])
             .select("event_type", "surface", F.coalesce("within", "earlier").alias("last_view")))
    others = events.filter("session_id IS NULL OR sku IS NULL OR created_at IS NULL").select(
        "event_type", "surface", F.lit(None).cast(found.schema["last_view"].dataType).alias("last_view"))
    return found.unionByName(others)


def cart_add_attribution(t: ShopTables) -> DataFrame:
    """Views and credited cart adds per surface, and one row for adds without a preceding view."""
    is_view = F.col("event_type") == "view"
    return (views_before_adds(t)
            .select((is_view | F.col("last_view").isNotNull()).alias("seen"),
                    F.when(is_view, F.col("surface")).otherwise(F.col("last_view.surface")).alias("surface"),
                    is_view.cast("bigint").alias("view"))
            .groupBy("seen", "surface")
            .agg(F.sum("view").alias("views"), F.sum(1 - F.col("view")).alias("adds")))
