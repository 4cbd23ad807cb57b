"""Data-quality checks. Each returns a DataFrame of findings.

The stores enforce no key, reference, allowed value or range, so the rules
live here as data (``REFERENCES``, ``UNIQUE_KEYS``, enum lists in
``shoplens.sources.schemas``) and each check is one anti join or one
aggregation pass per table.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.sources import schemas as S
from shoplens.sources.tables import ShopTables


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for df in frames[1:]:
        out = out.unionByName(df)
    return out


# --- references ---------------------------------------------------------------

def _device_ids(t: ShopTables) -> DataFrame:
    return t.shoppers.select(F.explode("devices").alias("d")).select(
        F.col("d.device_id").alias("key"))


def _rows(t: ShopTables, table: str) -> DataFrame:
    """Rows of a table, or of the items nested in carts."""
    if table == "carts.items":
        return t.carts.select(F.explode("items").alias("i")).select("i.*")
    return t.table(table)


def _parents(t: ShopTables, parent: str) -> DataFrame:
    if parent == "devices":
        return _device_ids(t)
    table, column = parent.split(".")
    return t.table(table).select(F.col(column).alias("key"))


# child -> parent key, for every declared reference.
REFERENCES = (
    ("products.category_id", "categories.category_id"),
    ("variants.product_id", "products.product_id"),
    ("inventory.sku", "variants.sku"),
    ("web_sessions.user_id", "shoppers.user_id"),
    ("event_log.user_id", "shoppers.user_id"),
    ("carts.user_id", "shoppers.user_id"),
    ("shop_orders.user_id", "shoppers.user_id"),
    ("event_log.session_id", "web_sessions.session_id"),
    ("carts.session_id", "web_sessions.session_id"),
    ("web_sessions.device_id", "devices"),
    ("event_log.device_id", "devices"),
    ("carts.items.sku", "variants.sku"),
    ("order_items.sku", "variants.sku"),
    ("shop_orders.cart_id", "carts.cart_id"),
    ("order_items.order_id", "shop_orders.order_id"),
    ("return_items.order_id", "shop_orders.order_id"),
    ("return_items.order_item_id", "order_items.order_item_id"),
)


def _parent_table(parent: str) -> str:
    return "shoppers" if parent == "devices" else parent.split(".")[0]


def orphan_counts(t: ShopTables, references=REFERENCES) -> DataFrame:
    """Per reference: child rows whose non-null key matches no parent key.

    All references of a table whose keys have one type share one scan and one
    anti join. Child rows are first counted per key (copies of an event once),
    so a hot key -- a shopper with a large share of all events -- reaches the
    anti join as a single row.
    """
    groups: dict[tuple, list[tuple]] = {}
    for child, parent in references:
        table, _, column = child.rpartition(".")
        kind = _rows(t, table).schema[column].dataType.simpleString()
        groups.setdefault((table, kind), []).append((child, column, parent))
    frames = []
    for (table, _), members in groups.items():
        is_log = table == "event_log"
        keys = F.array(*(F.struct(F.lit(child).alias("child"), F.col(column).alias("key"))
                         for child, column, _ in members))
        per_key = (_rows(t, table).select(*(["event_id"] if is_log else []), F.explode(keys).alias("r"))
                   .filter(F.col("r.key").isNotNull()).groupBy("r.child", "r.key")
                   .agg((F.count_distinct("event_id") if is_log else F.count(F.lit(1))).alias("n")))
        parents = _union([_parents(t, parent).select(F.lit(child).alias("child"), "key")
                          for child, _, parent in members])
        orphans = per_key.join(parents, ["child", "key"], "left_anti")
        # One total for each reference, also for those without orphans.
        totals = F.array(*(F.struct(
            F.lit(child).alias("child"), F.lit(_parent_table(parent)).alias("parent"),
            F.coalesce(F.sum(F.when(F.col("child") == child, F.col("n"))), F.lit(0))
            .cast("bigint").alias("orphans")) for child, _, parent in members))
        frames.append(orphans.agg(totals.alias("totals")).select(F.inline("totals")))
    return _union(frames)


# --- volumes, statuses, time range ------------------------------------------

VOLUME_TABLES = ("shoppers", "products", "shop_orders", "event_log")


def table_volume(t: ShopTables, name: str) -> DataFrame:
    """Rows of a table; distinct events for the event log."""
    if name == "event_log":
        return t.event_log.agg(F.count_distinct("event_id").alias("row_count"))
    return t.table(name).agg(F.count(F.lit(1)).alias("row_count"))


def volume_check(t: ShopTables, minimums: Mapping[str, int] | None = None) -> DataFrame:
    """Row counts of the core tables against their minimums."""
    minimums = dict(minimums or {})
    frames = []
    for name in VOLUME_TABLES:
        least = int(minimums.get(name, 1))
        frames.append(table_volume(t, name).select(
            F.lit(name).alias("table_name"), "row_count",
            F.lit(least).cast("bigint").alias("minimum"),
            (F.col("row_count") >= least).alias("passed")))
    return _union(frames)


def non_empty_tables(t: ShopTables, names=S.TABLE_NAMES) -> list[str]:
    """Tables that already hold rows (a guard before a first load)."""
    return [name for name in names if not t.table(name).isEmpty()]


def cart_status_breakdown(t: ShopTables) -> DataFrame:
    """Carts per stored status, exactly as stored."""
    return t.carts.groupBy("status").agg(F.count(F.lit(1)).alias("n"))


def event_time_range(t: ShopTables) -> DataFrame:
    """Earliest and latest event time."""
    return t.event_log.agg(F.min("created_at").alias("min_created_at"),
                           F.max("created_at").alias("max_created_at"))


# --- keys ----------------------------------------------------------------------

def _key_rows(t: ShopTables, constraint: str) -> DataFrame:
    """The columns of one key constraint, in their stored types."""
    if constraint == "shoppers.email":
        return t.shoppers.select(F.lower("email").alias("email"))
    if constraint == "carts.items(cart_id,sku)":
        return t.carts.select("cart_id", F.explode("items.sku").alias("sku"))
    if constraint.startswith("shop_orders.payments."):
        field = constraint.rsplit(".", 1)[1]
        return t.shop_orders.select(F.explode(f"payments.{field}").alias(field))
    table, _, column = constraint.rpartition(".")
    return _rows(t, table).select(column)


UNIQUE_KEYS = tuple(f"{name}.{schema.fields[0].name}" for name, schema in S.SCHEMAS.items()) + (
    "categories.name",
    "shoppers.email",
    "carts.items.cart_item_id",
    "carts.items(cart_id,sku)",
    "shop_orders.payments.payment_txn_id",
    "shop_orders.payments.provider_ref",
)


def duplicate_keys(t: ShopTables, constraints=UNIQUE_KEYS) -> DataFrame:
    """Every non-null key value held by more than one row, per constraint."""
    frames = []
    for constraint in constraints:
        rows = _key_rows(t, constraint)
        frames.append(rows.dropna().groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("n"))
                      .filter(F.col("n") > 1)
                      .select(F.lit(constraint).alias("constraint"),
                              F.concat_ws("|", *(F.col(c).cast("string") for c in rows.columns)).alias("key_value"),
                              "n"))
    return _union(frames)


def vertex_key_duplicates(frames: Mapping[str, DataFrame],
                          keys: Mapping[str, tuple[str, ...]]) -> DataFrame | None:
    """Vertex keys held by more than one vertex of the same label."""
    found = []
    for label, df in frames.items():
        cols = list(keys[label])
        found.append(df.groupBy(*cols).agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
                     .select(F.lit(label).alias("label"),
                             F.concat_ws("|", *[F.col(c).cast("string") for c in cols])
                             .alias("key_value"), "n"))
    return _union(found) if found else None


# --- domains ---------------------------------------------------------------------

def _rule(table: str, column: str, rule: str, violated: Column) -> tuple:
    return (table, column, rule, violated)


def _enum(value: Column, allowed, required: bool) -> Column:
    bad = value.isNotNull() & ~value.isin(*allowed)
    return (bad | value.isNull()) if required else bad


def _too_long(value: Column, limit: int) -> Column:
    return F.length(value) > limit


def _rules(money: bool) -> dict[str, list[tuple]]:
    c = F.col
    rules = {
        "products": [
            _rule("products", "status", "enum", _enum(c("status"), S.PRODUCT_STATUSES, False))],
        "variants": [
            _rule("variants", "status", "enum", _enum(c("status"), S.VARIANT_STATUSES, False)),
            _rule("variants", "price", "not_null", c("price").isNull()),
            _rule("variants", "sku", "length", _too_long(c("sku"), 64)),
            _rule("variants", "currency", "length", _too_long(c("currency"), 3))],
        "inventory": [
            _rule("inventory", "sku", "length", _too_long(c("sku"), 64)),
            _rule("inventory", "qty_available", "check", c("qty_available") < 0),
            _rule("inventory", "qty_reserved", "check", c("qty_reserved") < 0)],
        "carts": [
            _rule("carts", "status", "enum", _enum(c("status"), S.CART_STATUSES, False))],
        "carts.items": [
            _rule("carts", "items.sku", "length", _too_long(c("sku"), 64)),
            _rule("carts", "items.quantity", "check", c("quantity") <= 0)],
        "shop_orders": [
            _rule("shop_orders", "status", "enum", _enum(c("status"), S.ORDER_STATUSES, False))],
        "shop_orders.payments": [
            _rule("shop_orders", "payments.payment_type", "enum",
                  _enum(c("payment_type"), S.PAYMENT_TYPES, True)),
            _rule("shop_orders", "payments.status", "enum",
                  _enum(c("status"), S.PAYMENT_STATUSES, True))],
        "order_items": [
            _rule("order_items", "sku", "not_null", c("sku").isNull()),
            _rule("order_items", "quantity", "not_null", c("quantity").isNull()),
            _rule("order_items", "sku", "length", _too_long(c("sku"), 64)),
            _rule("order_items", "quantity", "check", c("quantity") <= 0)],
        "return_items": [
            _rule("return_items", "return_status", "enum",
                  _enum(c("return_status"), S.RETURN_STATUSES, False)),
            _rule("return_items", "quantity", "check", c("quantity") <= 0)],
        "event_log": [
            _rule("event_log", "event_type", "enum", _enum(c("event_type"), S.EVENT_TYPES, True)),
            _rule("event_log", "event_type", "not_null", c("event_type").isNull()),
            _rule("event_log", "sku", "length", _too_long(c("sku"), 64))],
        "shoppers": [
            _rule("shoppers", "email", "not_null", c("email").isNull()),
            _rule("shoppers", "password_hash", "not_null", c("password_hash").isNull()),
            _rule("shoppers", "email", "length", _too_long(c("email"), 255))],
    }
    if money:
        rules["variants"].append(_rule("variants", "price", "check", c("price") < 0))
        rules["shop_orders"] += [
            _rule("shop_orders", col, "check", c(col) < 0)
            for col in ("subtotal_amount", "tax_amount", "shipping_fee", "total_amount")]
        rules["shop_orders.payments"].append(
            _rule("shop_orders", "payments.amount", "check", c("amount") < 0))
        rules["return_items"] += [
            _rule("return_items", col, "check", c(col) < 0)
            for col in ("refund_amount", "restocking_fee")]
    return rules


def _rows_of(t: ShopTables, source: str) -> DataFrame:
    if source == "carts.items":
        return t.carts.select(F.explode("items").alias("i")).select("i.*")
    if source == "shop_orders.payments":
        return t.shop_orders.select(F.explode("payments").alias("p")).select("p.*")
    return t.table(source)


def domain_violations(t: ShopTables, money: bool = False) -> DataFrame:
    """Rows breaking not-null, allowed-value, length and range rules, zeros
    included; one aggregation pass per table (or nested list)."""
    frames = []
    for source, rules in _rules(money).items():
        counts = _rows_of(t, source).agg(*[
            F.count_if(F.coalesce(violated, F.lit(False))).alias(f"r{i}")
            for i, (_, _, _, violated) in enumerate(rules)])
        stacked = [F.struct(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
                            F.lit(rule).alias("rule"), F.col(f"r{i}").alias("violations"))
                   for i, (table, column, rule, _) in enumerate(rules)]
        frames.append(counts.select(F.explode(F.array(*stacked)).alias("v")).select("v.*"))
    return _union(frames)


# --- consistency ---------------------------------------------------------------

def order_total_mismatches(t: ShopTables) -> DataFrame:
    """Orders whose total is not subtotal + tax + fee, or whose subtotal is not
    the sum of current price times quantity over their lines."""
    prices = t.variants.select("sku", "price")
    lines = t.order_items.select("order_id", "sku", "quantity").join(prices, "sku", "left")
    incomplete = F.max(F.when(F.col("price").isNull() | F.col("quantity").isNull(), 1)
                       .otherwise(0))
    per_order = lines.groupBy("order_id").agg(
        F.when(incomplete == 0, F.sum(F.col("price") * F.col("quantity")))
        .cast("decimal(20,2)").alias("line_total"),
        F.lit(True).alias("has_lines"))
    orders = t.shop_orders.select("order_id", "subtotal_amount", "tax_amount", "shipping_fee",
                                  "total_amount")
    joined = (orders.join(per_order, "order_id", "left")
              .withColumn("line_total",
                          F.when(F.col("has_lines").isNull(), F.lit(0).cast("decimal(20,2)"))
                          .otherwise(F.col("line_total"))))
    total_bad = ~(F.col("total_amount") == (F.col("subtotal_amount") + F.col("tax_amount")
                                            + F.col("shipping_fee"))).eqNullSafe(F.lit(True))
    sub_bad = ~(F.col("subtotal_amount") == F.col("line_total")).eqNullSafe(F.lit(True))
    reason = (F.when(total_bad & sub_bad, "both").when(total_bad, "total")
              .when(sub_bad, "subtotal"))
    return (joined.withColumn("reason", reason).filter(F.col("reason").isNotNull())
            .select("order_id", "subtotal_amount", "line_total", "tax_amount", "shipping_fee",
                    "total_amount", "reason"))


def chronology_violations(t: ShopTables, start: str | dt.date = "2025-02-01",
                          end: str | dt.date = "2025-09-10") -> DataFrame:
    """Events outside their session or the data window, and returns dated
    before their order."""
    events = t.event_log.select("event_id", "session_id", "created_at").filter(
        F.col("created_at").isNotNull())
    sessions = t.web_sessions.select("session_id", F.col("created_at").alias("s_start"),
                                     F.col("expires_at").alias("s_end"))
    outside_session = (events.join(sessions, "session_id")
                       .filter((F.col("created_at") < F.col("s_start"))
                               | (F.col("s_end").isNotNull()
                                  & (F.col("created_at") > F.col("s_end"))))
                       .select(F.lit("event_outside_session").alias("kind"),
                               F.col("event_id").alias("entity_id")))
    lo = F.lit(str(start)).cast("timestamp")
    hi = F.lit(str(end)).cast("timestamp")
    outside_window = (events.filter((F.col("created_at") < lo) | (F.col("created_at") >= hi))
                      .select(F.lit("event_outside_window").alias("kind"),
                              F.col("event_id").alias("entity_id")))
    orders = t.shop_orders.select("order_id", "order_date")
    early_returns = (t.return_items.select("return_id", "order_id", "return_created_at")
                     .join(orders, "order_id")
                     .filter(F.col("return_created_at") < F.col("order_date"))
                     .select(F.lit("return_before_order").alias("kind"),
                             F.col("return_id").alias("entity_id")))
    return outside_session.unionByName(outside_window).unionByName(early_returns).distinct()


def traffic_shape(t: ShopTables) -> DataFrame:
    """Views per cart add, adds per checkout, and the share of resolved views
    that go to the top tenth of viewed products."""
    from shoplens.operators.activity import resolved_views
    from shoplens.operators.keys import dense_rank_by

    typed = t.event_log.filter(F.col("event_type").isin("view", "cart_add", "checkout"))
    per_type = typed.groupBy("event_type").agg(F.count_distinct("event_id").alias("n"))
    totals = per_type.agg(
        F.coalesce(F.sum(F.when(F.col("event_type") == "view", F.col("n"))), F.lit(0)).alias("views"),
        F.coalesce(F.sum(F.when(F.col("event_type") == "cart_add", F.col("n"))), F.lit(0)).alias("adds"),
        F.coalesce(F.sum(F.when(F.col("event_type") == "checkout", F.col("n"))), F.lit(0)).alias("checkouts"))
    per_product = (resolved_views(t).groupBy("product_id")
                   .agg(F.count_distinct("event_id").alias("views")))
    # Rank products by views with range partitioning, not a one-task window.
    ranked = dense_rank_by(per_product, [F.col("views").desc(), F.col("product_id").asc()],
                           name="rk")
    n_products = ranked.agg(F.max("rk")).first()[0] or 0
    top_n = -(-n_products // 10)
    share = ranked.agg(F.try_divide(
        F.sum(F.when(F.col("rk") <= top_n, F.col("views"))).cast("double"),
        F.sum("views").cast("double")).alias("top_decile_view_share"))
    ratio = totals.select(
        F.try_divide(F.col("views").cast("double"), F.col("adds").cast("double"))
        .alias("views_per_add"),
        F.try_divide(F.col("adds").cast("double"), F.col("checkouts").cast("double"))
        .alias("adds_per_checkout"))
    # Both sides are single rows; a union and a max puts them side by side.
    both = ratio.withColumn("top_decile_view_share", F.lit(None).cast("double")).unionByName(
        share.select(F.lit(None).cast("double").alias("views_per_add"),
                     F.lit(None).cast("double").alias("adds_per_checkout"),
                     "top_decile_view_share"))
    return both.agg(F.max("views_per_add").alias("views_per_add"),
                    F.max("adds_per_checkout").alias("adds_per_checkout"),
                    F.max("top_decile_view_share").alias("top_decile_view_share"))
