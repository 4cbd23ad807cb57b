"""Ready-to-run jobs: each takes a session and the folder holding the shop
tables, and returns the job's result as a DataFrame with its default
parameters. Jobs that write tables put them in a fresh run folder under the
cluster's checkpoint folder and return what they wrote.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from shoplens.operators import (activity, attribution, catalog, checkout, finance, graph, insights,
                                lifecycle, models, orders, quality, search, stock)
from shoplens.session import ensure_utc
from shoplens.sources.tables import ShopTables
from shoplens.sources.tables import typed_table_load as _typed_table_load


def tables(spark: SparkSession, root: str) -> ShopTables:
    ensure_utc(spark)
    return ShopTables(spark, root)


def _job(operator: Callable[[ShopTables], DataFrame]) -> Callable[[SparkSession, str], DataFrame]:
    """The operator as a job: it takes a session and the folder of the tables."""
    @wraps(operator, assigned=("__name__", "__qualname__", "__doc__"))
    def run(spark: SparkSession, root: str) -> DataFrame:
        return operator(tables(spark, root))

    return run


# --- catalog and documents ---------------------------------------------------
category_specs = _job(catalog.category_specs)
specs_matching_any = _job(catalog.specs_matching_any)
low_stock = _job(catalog.low_stock)
sku_catalog = _job(catalog.sku_catalog)
spec_sku_orphans = _job(catalog.spec_sku_orphans)

# --- clickstream ---------------------------------------------------------------
product_popularity = _job(activity.product_popularity)
last_viewed_products = _job(activity.last_viewed_products)
search_terms_by_daypart = _job(activity.search_terms_by_daypart)
recent_views = _job(activity.recent_views)
session_activity = _job(activity.session_activity)
scan_event_prefix = _job(activity.scan_event_prefix)
normalize_events = _job(activity.normalize_events)

# --- orders, carts, customers -------------------------------------------------
order_history = _job(orders.order_history)
returned_items = _job(orders.returned_items)
avg_days_between_orders = _job(orders.avg_days_between_orders)
customer_recency = _job(orders.customer_recency)
customer_recency_as_written = _job(orders.customer_recency_as_written)
customer_order_profile = _job(orders.customer_order_profile)
cart_summary = _job(orders.cart_summary)
cart_summary_weighted = _job(orders.cart_summary_weighted)
cart_abandonment_rate = _job(orders.cart_abandonment_rate)
user_directory = _job(orders.user_directory)

# --- graph -----------------------------------------------------------------------
customer_vertices = _job(graph.customer_vertices)
product_vertices = _job(graph.product_vertices)
variant_vertices = _job(graph.variant_vertices)
of_product_edges = _job(graph.of_product_edges)
viewed_edges = _job(graph.viewed_edges)
viewed_edges_by_time = _job(graph.viewed_edges_by_time)
added_to_cart_edges = _job(graph.added_to_cart_edges)
removed_from_cart_edges = _job(graph.removed_from_cart_edges)
search_term_vertices = _job(graph.search_term_vertices)
searched_edges = _job(graph.searched_edges)
purchased_edges = _job(graph.purchased_edges)
returned_edges = _job(graph.returned_edges)
bought_together = _job(graph.bought_together)

# --- cart replay, checkout, stock ----------------------------------------------
cart_contents = _job(lifecycle.cart_contents)
allocate_stock = _job(lifecycle.allocate_stock)
cart_lifecycle = _job(lifecycle.cart_lifecycle)
price_orders = _job(checkout.price_orders)
order_lines_from_carts = _job(checkout.order_lines_from_carts)
payment_records = _job(checkout.payment_records)
shipment_schedule = _job(checkout.shipment_schedule)
assign_keys = _job(checkout.assign_keys)
sample_order_lines = _job(checkout.sample_order_lines)
compute_refunds = _job(stock.compute_refunds)
inventory_deltas = _job(stock.inventory_deltas)
apply_inventory = _job(stock.apply_inventory_deltas)

# --- data quality ------------------------------------------------------------------
orphan_counts = _job(quality.orphan_counts)
volume_check = _job(quality.volume_check)
cart_status_breakdown = _job(quality.cart_status_breakdown)
event_time_range = _job(quality.event_time_range)
duplicate_keys = _job(quality.duplicate_keys)
domain_violations = _job(quality.domain_violations)
order_total_mismatches = _job(quality.order_total_mismatches)
chronology_violations = _job(quality.chronology_violations)
traffic_shape = _job(quality.traffic_shape)


def typed_table_load(spark: SparkSession, root: str) -> DataFrame:
    ensure_utc(spark)
    return _typed_table_load(spark, root)


# --- analytics ------------------------------------------------------------------------
product_funnel = _job(insights.product_funnel)
daily_shop_kpis = _job(insights.daily_shop_kpis)
approx_product_viewers = _job(insights.approx_product_viewers)
approx_daily_active_users = _job(insights.approx_daily_active_users)
order_total_quantiles = _job(insights.order_total_quantiles)
co_purchase_components = _job(insights.co_purchase_components)
product_rank = _job(insights.product_rank)
search_coverage = _job(search.search_coverage)
cart_add_attribution = _job(attribution.cart_add_attribution)
sales_report = _job(finance.sales_report)

# --- learned models -------------------------------------------------------------------
cart_conversion_model = _job(models.cart_conversion_model)
product_recommendations = _job(models.product_recommendations)
repeat_purchase_rate = _job(orders.repeat_purchase_rate)
