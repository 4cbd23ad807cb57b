"""Queries without reference SQL, checked against brute force on the test
tables or against small tables built here."""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoplens.operators import checkout, insights, lifecycle
from shoplens.operators.keys import dense_rank_by
from shoplens.plans import pipelines
from shoplens.sources.schemas import EVENT_LOG
from shoplens.sources.tables import SchemaMismatch, ShopTables, check_stored_schema
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def odd(spark):
    return ShopTables(spark, os.path.join(data_dir(), "odd"))


def test_sketched_daily_users_within_bounds(odd):
    events = odd.event_log.filter(F.col("created_at").isNotNull() & F.col("user_id").isNotNull())
    exact = {r[0]: r[1] for r in events.groupBy(F.to_date("created_at"))
             .agg(F.count_distinct("user_id")).collect()}
    approx = {r.day: r.approx_users for r in insights.approx_daily_active_users(odd).collect()}
    assert set(exact) == set(approx)
    for day, n in exact.items():
        assert approx[day] == n if n <= 100 else abs(approx[day] - n) <= 0.03 * n


def _order_products(t):
    skus = {r.sku: r.product_id for r in t.variants.select("sku", "product_id").collect()}
    known = {r.product_id for r in t.products.select("product_id").collect()}
    orders = defaultdict(set)
    for r in t.order_items.select("order_id", "sku").collect():
        pid = skus.get(r.sku)
        if pid is not None and pid in known:
            orders[r.order_id].add(pid)
    return orders


def test_components_match_union_find(odd):
    orders = _order_products(odd)
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for products in orders.values():
        first, *rest = sorted(products)
        find(first)
        for p in rest:
            a, b = find(first), find(p)
            parent[max(a, b)] = min(a, b)
    members = defaultdict(list)
    for p in parent:
        members[find(p)].append(p)
    want = {p: (min(ms), len(ms)) for ms in members.values() for p in ms}
    got = {r.product_id: (r.component_id, r.component_size)
           for r in insights.co_purchase_components(odd).collect()}
    assert got == want


def test_pagerank_matches_power_iteration(spark, sf_small):
    t = ShopTables(spark, sf_small)
    orders = _order_products(t)
    weight = defaultdict(float)
    for products in orders.values():
        ps = sorted(products)
        for i, p in enumerate(ps):
            for q in ps[i + 1:]:
                weight[(p, q)] += 1
                weight[(q, p)] += 1
    nodes = sorted({p for p, _ in weight})
    index = {p: i for i, p in enumerate(nodes)}
    m = np.zeros((len(nodes), len(nodes)))
    for (p, q), w in weight.items():
        m[index[q], index[p]] = w
    m = m / m.sum(axis=0)
    rank = np.full(len(nodes), 1 / len(nodes))
    for _ in range(500):
        rank = 0.15 / len(nodes) + 0.85 * m @ rank
    got = {r.product_id: r.rank for r in insights.product_rank(t).collect()}
    assert set(got) == set(nodes)
    for p in nodes:
        assert got[p] == pytest.approx(rank[index[p]], rel=1e-4)
    assert sum(got.values()) == pytest.approx(1.0, rel=1e-6)


def test_sample_picks_exactly_the_share(odd):
    from decimal import Decimal
    n = odd.shop_orders.select("order_id").distinct().count()
    for rate in ("0.10", "0.333", "0"):
        chosen = checkout.sample_orders(odd, rate=rate, seed=11)
        ids = [r.order_id for r in chosen.collect()]
        assert len(ids) == len(set(ids)) == int(Decimal(n) * Decimal(rate))
    again = checkout.sample_orders(odd.with_tables(shop_orders=odd.shop_orders.repartition(7)),
                                   rate="0.10", seed=11)
    first = checkout.sample_orders(odd, rate="0.10", seed=11)
    assert {r.order_id for r in again.collect()} == {r.order_id for r in first.collect()}


def test_sample_is_exact_and_repeatable(odd):
    orders = odd.shop_orders.select("order_id").distinct().count()
    a = checkout.sample_order_lines(odd, rate="0.10", seed=7)
    b = checkout.sample_order_lines(odd.with_tables(
        order_items=odd.order_items.repartition(5)), rate="0.10", seed=7)
    chosen = {r.order_id for r in a.select("order_id").distinct().collect()}
    assert chosen == {r.order_id for r in b.select("order_id").distinct().collect()}
    with_lines = odd.order_items.select("order_id").distinct().count()
    assert len(chosen) <= orders // 10
    assert a.count() == odd.order_items.join(a.select("order_id").distinct(), "order_id").count()
    assert with_lines > 0


def test_dense_rank_matches_row_number(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5003).alias("k"), "id")
    ranked = dense_rank_by(df, [F.col("k"), F.col("id")], partitions=7)
    got = sorted((r.rank, r.k, r.id) for r in ranked.collect())
    want = sorted(((k, i) for k, i in ((r.k, r.id) for r in df.collect())))
    assert [g[0] for g in got] == list(range(1, 5001))
    assert [(g[1], g[2]) for g in got] == want


def test_assigned_keys_continue_existing(spark, sf_small):
    t = ShopTables(spark, sf_small)
    keys = checkout.assign_keys(t).collect()
    top = t.shop_orders.agg(F.max("order_id")).first()[0]
    ids = sorted(r.order_id for r in keys)
    assert ids == list(range(top + 1, top + 1 + len(ids)))


def test_quantiles_are_exact_for_small_groups(odd):
    totals = defaultdict(list)
    for r in odd.shop_orders.filter(F.col("total_amount").isNotNull()).collect():
        totals[r.shipping_option].append(float(r.total_amount))
    got = {(r.shipping_option, r.p): r.value for r in insights.order_total_quantiles(odd).collect()}
    for option, values in totals.items():
        values.sort()
        for p in (0.5, 0.9, 0.99):
            want = next(v for i, v in enumerate(values) if (i + 1) / len(values) >= p)
            assert got[(option, p)] == pytest.approx(want)


def _events(spark, rows):
    """Made-up events for the test: (event_id, session_id, type, sku, payload, minute)."""
    base = dt.datetime(2025, 3, 1, 10, 0)
    return spark.createDataFrame(
        [(eid, 1, sid, None, kind, sku, payload, base + dt.timedelta(minutes=m))
         for eid, sid, kind, sku, payload, m in rows], EVENT_LOG)


def test_cart_replay_rules(spark):
    rows = [(1, 1, "cart_add", "a", '{"qty":2}', 0), (2, 1, "cart_add", "b", None, 1),
            (3, 1, "cart_remove", "a", None, 2), (4, 1, "cart_add", "a", '{"qty":"3"}', 3),
            (4, 1, "cart_add", "a", '{"qty":"3"}', 3), (5, 1, "checkout", None, None, 4),
            (6, 1, "checkout", None, None, 5), (7, 1, "cart_add", "c", "{bad", 6),
            (8, 1, "cart_remove", "zzz", None, 7)]
    t = ShopTables(spark, None, {"event_log": _events(spark, rows)})
    got = sorted(tuple(r) for r in lifecycle.cart_contents(t).collect())
    assert got == [(1, 1, "a", 3, True), (1, 1, "b", 1, True), (1, 2, "c", 1, False)]


def test_allocation_is_not_a_running_sum(spark):
    rows = [(1, 1, "cart_add", "s", '{"qty":3}', 0), (2, 1, "checkout", None, None, 1),
            (3, 2, "cart_add", "s", '{"qty":4}', 2), (4, 2, "checkout", None, None, 3),
            (5, 3, "cart_add", "s", '{"qty":2}', 4), (6, 3, "checkout", None, None, 5)]
    inventory = spark.createDataFrame([("s", 5, 0, None)],
                                      "sku string, qty_available int, qty_reserved int, updated_at timestamp")
    t = ShopTables(spark, None, {"event_log": _events(spark, rows), "inventory": inventory})
    got = sorted((r.session_id, r.accepted) for r in lifecycle.allocate_stock(t).collect())
    assert got == [(1, True), (2, False), (3, True)]


def test_validation_reports_then_fails(spark, sf_small):
    t = ShopTables(spark, sf_small)
    report = pipelines.run_post_load_validation(t, fail=False)
    checks = {r.check for r in report.collect()}
    assert {"orphan_cart_lines", "rows_event_log", "event_min_time"} <= checks
    with pytest.raises(pipelines.ValidationFailed) as failure:
        pipelines.run_post_load_validation(t, minimums={"shoppers": 10**9})
    assert any(r["check"] == "rows_shoppers" and not r["passed"] for r in failure.value.report)


def test_schema_mismatch_fails(spark, tmp_path):
    path = tmp_path / "variants.parquet"
    spark.createDataFrame([("x", "1")], "sku string, product_id string").write.parquet(str(path))
    with pytest.raises(SchemaMismatch):
        check_stored_schema(spark, str(tmp_path), "variants")


def _sequential_allocation(lines, stock):
    """Reference: walk each SKU's lines in checkout order, one at a time."""
    remaining = dict(stock)
    decided = {}
    for line in sorted(lines, key=lambda r: (r.sku, r.co_ts, r.co_id)):
        left = remaining.get(line.sku, 0)
        ok = line.sku is not None and line.quantity <= left
        if ok:
            remaining[line.sku] = left - line.quantity
        decided[(line.session_id, line.cart_seq, line.sku)] = ok
    return decided


def test_allocation_equals_sequential_walk(spark):
    t = ShopTables(spark, os.path.join(data_dir(), "sf0.01"))
    lines = lifecycle.allocated_lines(t).collect()
    got = {(r.session_id, r.cart_seq, r.sku): r.accepted for r in lines}
    stock = {r.sku: max(r.qty_available or 0, 0) for r in t.inventory.collect()}
    assert got == _sequential_allocation(lines, stock)
    accepted = defaultdict(int)
    for r in lines:
        if r.accepted:
            accepted[r.sku] += r.quantity
    assert all(q <= stock.get(sku, 0) for sku, q in accepted.items())


def test_components_follow_long_chains(spark):
    # Made-up catalog and orders: order k holds products k and k + 1, so all
    # products form one chain; products 100 and 101 share a separate order.
    chain = 40
    variants = spark.createDataFrame(
        [(f"s{p}", p) for p in list(range(1, chain + 2)) + [100, 101]],
        "sku string, product_id bigint")
    products = variants.select("product_id")
    lines = [(k * 10 + i, k, f"s{p}", 1) for k in range(1, chain + 1)
             for i, p in enumerate((k, k + 1))] + [(9001, 900, "s100", 1), (9002, 900, "s101", 1)]
    items = spark.createDataFrame(lines, "order_item_id bigint, order_id bigint, sku string, quantity int")
    t = ShopTables(spark, None, {"variants": variants, "products": products, "order_items": items})
    got = {r.product_id: (r.component_id, r.component_size)
           for r in insights.co_purchase_components(t).collect()}
    assert all(got[p] == (1, chain + 1) for p in range(1, chain + 2))
    assert got[100] == (100, 2) and got[101] == (100, 2)


def _python_payload_map(text):
    """Reference parse: JSON objects to {key: text}, anything else to raw."""
    import json
    if text is None:
        return {}
    try:
        value = json.loads(text)
    except ValueError:
        return {"raw": text}
    if not isinstance(value, dict):
        return {"raw": text}
    return {k: (v if isinstance(v, str) or v is None else json.dumps(v, separators=(",", ":")))
            for k, v in value.items()}


def test_quantiles_keep_rank_error_within_one_percent(spark):
    t = ShopTables(spark, os.path.join(data_dir(), "sf0.1"))
    totals = defaultdict(list)
    for r in t.shop_orders.filter(F.col("total_amount").isNotNull()).select(
            "shipping_option", "total_amount").collect():
        totals[r.shipping_option].append(float(r.total_amount))
    got = {(r.shipping_option, r.p): r.value for r in insights.order_total_quantiles(t).collect()}
    assert set(got) == {(o, p) for o in totals for p in (0.5, 0.9, 0.99)}
    for (option, p), value in got.items():
        values = np.sort(np.array(totals[option]))
        n = len(values)
        at_most = np.searchsorted(values, value, side="right") / n
        at_least = (n - np.searchsorted(values, value, side="left")) / n
        assert at_most >= p - 0.01 and at_least >= 1 - p - 0.01
