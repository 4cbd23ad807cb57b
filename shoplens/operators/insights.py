"""Shop analytics: funnels, daily KPIs, sketches, quantiles and graph ranks.

Sketch-based operators use Spark's built-in HyperLogLog sketches
(``hll_sketch_agg``), which merge map-side and are exact while a sketch is
still in its small-cardinality list mode. Co-purchase graph algorithms work
on the bipartite order-product graph, so no product pair of an order is ever
materialised: a hot order or product costs one row per line, not per pair.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.timefmt import utc_day
from shoplens.operators.activity import resolved_views
from shoplens.sources.tables import ShopTables

# log2 of HyperLogLog buckets: 2^12 gives ~1.6% standard error per product,
# 2^16 ~0.4% per day.
PRODUCT_SKETCH_LG_K = 12
DAY_SKETCH_LG_K = 16


def _sku_products(t: ShopTables) -> DataFrame:
    return (t.variants.select("sku", "product_id")
            .join(t.products.select("product_id"), "product_id", "left_semi"))


def product_funnel(t: ShopTables) -> DataFrame:
    """Per product: view and cart-add events, units sold and units returned."""
    skus = _sku_products(t)
    events = (t.event_log.filter(F.col("event_type").isin("view", "cart_add"))
              .select("event_id", "event_type", "sku").join(skus, "sku")
              .groupBy("product_id", "event_type")
              .agg(F.count_distinct("event_id").alias("n"))
              .groupBy("product_id").agg(
                  F.sum(F.when(F.col("event_type") == "view", F.col("n")).otherwise(0))
                  .alias("views"),
                  F.sum(F.when(F.col("event_type") == "cart_add", F.col("n")).otherwise(0))
                  .alias("adds"))
              .select("product_id", "views", "adds",
                      F.lit(0).cast("bigint").alias("units_sold"),
                      F.lit(0).cast("bigint").alias("units_returned")))
    sold = (t.order_items.select("sku", "quantity").join(skus, "sku")
            .groupBy("product_id").agg(F.sum(F.coalesce("quantity", F.lit(0))).alias("units_sold"))
            .select("product_id", F.lit(0).cast("bigint").alias("views"),
                    F.lit(0).cast("bigint").alias("adds"),
                    F.col("units_sold").cast("bigint"), F.lit(0).cast("bigint").alias("units_returned")))
    lines = t.order_items.select("order_item_id", "sku")
    returned = (t.return_items.select("order_item_id", "quantity").join(lines, "order_item_id")
                .join(skus, "sku")
                .groupBy("product_id")
                .agg(F.sum(F.coalesce("quantity", F.lit(0))).alias("units_returned"))
                .select("product_id", F.lit(0).cast("bigint").alias("views"),
                        F.lit(0).cast("bigint").alias("adds"), F.lit(0).cast("bigint").alias("units_sold"),
                        F.col("units_returned").cast("bigint")))
    combined = events.unionByName(sold).unionByName(returned).groupBy("product_id").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in ("views", "adds", "units_sold", "units_returned")])
    return combined.filter((F.col("views") != 0) | (F.col("adds") != 0)
                           | (F.col("units_sold") != 0) | (F.col("units_returned") != 0))


def daily_shop_kpis(t: ShopTables) -> DataFrame:
    """Per UTC day: active users, sessions, carts, orders, revenue and cart
    abandonment. Each source is aggregated per day on its own (map-side
    combined) and the small daily rows are merged by a union and a sum."""
    zero = F.lit(0).cast("bigint")
    no_money = F.lit(None).cast("decimal(20,2)")

    def shaped(df, **cols):
        base = {"active_users": zero, "sessions": zero, "carts": zero, "orders": zero,
                "revenue": no_money, "not_converted": zero, "carts_with_status": zero}
        base.update(cols)
        return df.select("day", *[v.alias(k) for k, v in base.items()])

    users = (t.event_log.filter(F.col("created_at").isNotNull() & F.col("user_id").isNotNull())
             .groupBy(utc_day("created_at").alias("day"))
             .agg(F.count_distinct("user_id").alias("n")))
    sessions = (t.web_sessions.filter(F.col("created_at").isNotNull())
                .groupBy(utc_day("created_at").alias("day")).agg(F.count(F.lit(1)).alias("n")))
    carts = (t.carts.filter(F.col("created_at").isNotNull())
             .groupBy(utc_day("created_at").alias("day")).agg(
                 F.count(F.lit(1)).alias("n"),
                 F.count_if(F.col("status") != "converted").alias("nc")))
    orders = (t.shop_orders.filter(F.col("order_date").isNotNull())
              .groupBy(utc_day("order_date").alias("day")).agg(
                  F.count(F.lit(1)).alias("n"),
                  F.sum(F.when(F.col("status") != "cancelled", F.col("total_amount")))
                  .alias("rev")))
    daily = (shaped(users, active_users=F.col("n"))
             .unionByName(shaped(sessions, sessions=F.col("n")))
             .unionByName(shaped(carts, carts=F.col("n"), not_converted=F.col("nc")))
             .unionByName(shaped(orders, orders=F.col("n"), revenue=F.col("rev").cast("decimal(20,2)")))
             .groupBy("day").agg(*[F.sum(c).alias(c) for c in
                                   ("active_users", "sessions", "carts", "orders", "revenue",
                                    "not_converted")]))
    pct = F.round(F.try_divide(F.col("not_converted").cast("decimal(20,0)") * 100,
                               F.col("carts").cast("decimal(20,0)")), 2).cast("double")
    return daily.select(
        "day", *[F.col(c).cast("bigint").alias(c) for c in ("active_users", "sessions", "carts",
                                                            "orders")],
        F.coalesce(F.col("revenue"), F.lit(0)).cast("decimal(20,2)").alias("revenue"),
        F.when(F.col("carts") > 0, pct).alias("pct_abandoned")
    ).filter((F.col("active_users") + F.col("sessions") + F.col("carts") + F.col("orders")) > 0)


def approx_product_viewers(t: ShopTables) -> DataFrame:
    """Exact views and sketched distinct viewers per viewed product.

    Views are counted as in ``product_popularity``; viewers are estimated by
    a per-product HyperLogLog sketch, so no (product, user) shuffle is paid.
    """
    views = resolved_views(t)
    per_product = views.groupBy("product_id").agg(
        F.count_distinct("event_id").alias("n_views"),
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", PRODUCT_SKETCH_LG_K))
        .alias("approx_n_user"))
    return (per_product.join(t.products.select("product_id"), "product_id", "left_semi")
            .select("product_id", "n_views", F.col("approx_n_user").cast("bigint")))


def approx_daily_active_users(t: ShopTables) -> DataFrame:
    """Sketched distinct active users per UTC day."""
    events = t.event_log.filter(F.col("created_at").isNotNull() & F.col("user_id").isNotNull())
    return (events.groupBy(utc_day("created_at").alias("day"))
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("user_id", DAY_SKETCH_LG_K))
                 .cast("bigint").alias("approx_users")))


def order_total_quantiles(t: ShopTables,
                          probabilities: Sequence[float] = (0.5, 0.9, 0.99),
                          accuracy: int = 10_000) -> DataFrame:
    """Approximate percentiles of order totals per shipping option (rank error
    at most 1/accuracy; exact for groups smaller than ``accuracy``)."""
    probs = [float(p) for p in probabilities]
    per_group = (t.shop_orders.filter(F.col("total_amount").isNotNull())
                 .groupBy("shipping_option")
                 .agg(F.percentile_approx(F.col("total_amount").cast("double"), probs, accuracy)
                      .alias("values")))
    pairs = F.arrays_zip(F.array(*[F.lit(p) for p in probs]).alias("p"), F.col("values"))
    return (per_group.select("shipping_option", F.explode(pairs).alias("q"))
            .select("shipping_option", F.col("q.p").alias("p"),
                    F.col("q.values").cast("double").alias("value")))


def _resolved_order_products(t: ShopTables) -> DataFrame:
    """Distinct (order_id, product_id) pairs of resolved order lines."""
    return (t.order_items.select("order_id", "sku")
            .join(_sku_products(t), "sku")
            .select("order_id", "product_id").distinct())


def co_purchase_components(t: ShopTables, max_iterations: int = 100) -> DataFrame:
    """Connected components of the co-purchase graph, labelled by their
    smallest product id.

    Min-label propagation on the bipartite order-product graph: an order takes
    the smallest label of its products, a product the smallest label of its
    orders, then jumps to its label's label, so long chains settle in about
    log(length) rounds. Each round is two grouped minima and a join with the
    catalog-sized label table; the labels are checkpointed each round to cut
    the lineage, and the loop stops when no label changes.
    """
    from shoplens.session import checkpoint_dir

    checkpoint_dir(t.spark)
    pairs = _resolved_order_products(t).checkpoint()
    labels = pairs.select("product_id").distinct().withColumn("label", F.col("product_id"))
    labels = labels.checkpoint()
    for _ in range(max_iterations):
        order_label = (pairs.join(labels, "product_id")
                       .groupBy("order_id").agg(F.min("label").alias("order_label")))
        proposed = (pairs.join(order_label, "order_id")
                    .groupBy("product_id").agg(F.min("order_label").alias("proposed")))
        spread = (labels.join(proposed, "product_id", "left")
                  .select("product_id", "label",
                          F.least("label", F.coalesce("proposed", "label")).alias("new")))
        # Pointer jumping: a product's label may itself have a smaller label.
        hop = spread.select(F.col("product_id").alias("new"), F.col("new").alias("hop"))
        updated = (spread.join(hop, "new", "left")
                   .select("product_id",
                           F.least("new", F.coalesce("hop", "new")).alias("next"), "label")
                   .select("product_id", F.col("next").alias("label"),
                           (F.col("next") < F.col("label")).alias("changed"))
                   .checkpoint())
        changed = updated.filter("changed").limit(1).count()
        labels = updated.select("product_id", "label")
        if changed == 0:
            break
    else:
        raise RuntimeError(f"labels still changed after {max_iterations} rounds")
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return (labels.join(sizes, "label")
            .select("product_id", F.col("label").alias("component_id"), "component_size"))


def product_rank(t: ShopTables, damping: float = 0.85, tolerance: float = 1e-6,
                 max_iterations: int = 300) -> DataFrame:
    """PageRank of products on the weighted co-purchase graph.

    w(p, q) is the number of orders holding both. The pair weights are never
    built: with x(q) = rank(q) / W(q) and S(o) the sum of x over the
    products of order o, the mass p receives is the sum over its orders of
    S(o) - x(p), and W(q) = sum over q's orders of (|P(o)| - 1).

    The order lines are partitioned by order once and checkpointed; each
    round then joins the catalog-sized rank vector to them, sums per order
    without a shuffle, and shuffles only per-product partial sums. Each
    round's rank vector is checkpointed, so lineage stays one round long and
    a lost executor re-runs at most one round. The loop stops when no rank
    changes by more than ``tolerance`` (relative), which bounds the distance
    to the fixed point by about 6x that.
    """
    from shoplens.session import checkpoint_dir

    checkpoint_dir(t.spark)
    pairs = _resolved_order_products(t)
    sizes = pairs.groupBy("order_id").agg(F.count(F.lit(1)).alias("size"))
    linked = (pairs.join(sizes.filter(F.col("size") >= 2), "order_id")
              .repartition("order_id").checkpoint())
    weight = linked.groupBy("product_id").agg(
        F.sum(F.col("size") - 1).alias("w_total"), F.count(F.lit(1)).alias("n_orders"))
    n = weight.count()
    if n == 0:
        return weight.select("product_id", F.lit(0.0).alias("rank"))
    # Start from the undamped walk's stationary vector, W(p) / sum(W): on an
    # undirected graph it is close to the damped fixed point, so few rounds
    # remain.
    total = weight.agg(F.sum("w_total")).first()[0]
    ranks = weight.select("product_id", "w_total", "n_orders",
                          (F.col("w_total") / F.lit(float(total))).alias("rank")).checkpoint()
    base = (1.0 - damping) / n
    lines = linked.select("order_id", "product_id")
    for _ in range(max_iterations):
        x = ranks.select("product_id", (F.col("rank") / F.col("w_total")).alias("x"))
        per_order = (lines.join(x, "product_id").groupBy("order_id")
                     .agg(F.sum("x").alias("s")))
        received = (lines.join(per_order, "order_id").groupBy("product_id")
                    .agg(F.sum("s").alias("s_total")))
        new = (ranks.join(received, "product_id", "left")
               .select("product_id", "w_total", "n_orders",
                       (F.lit(base) + damping * (F.coalesce("s_total", F.lit(0.0))
                                                 - F.col("n_orders") * F.col("rank")
                                                 / F.col("w_total"))).alias("rank"),
                       F.col("rank").alias("old"))
               .checkpoint())
        delta = new.agg(F.max(F.abs(F.col("rank") - F.col("old")) / F.col("rank"))).first()[0]
        ranks = new.select("product_id", "w_total", "n_orders", "rank")
        if delta is None or delta < tolerance:
            break
    else:
        raise RuntimeError(f"ranks still changed by {delta:g} after {max_iterations} rounds")
    return ranks.select("product_id", "rank")
