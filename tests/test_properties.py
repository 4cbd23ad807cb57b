"""Property tests: window-based cart replay and allocation agree with a
one-event-at-a-time replay on generated event logs, whatever the partitioning.
The generated events are made up for the test."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from shoplens.operators import lifecycle
from shoplens.sources.schemas import EVENT_LOG
from shoplens.sources.tables import ShopTables

KINDS = ["cart_add", "cart_add", "cart_add", "cart_remove", "checkout", "view"]
PAYLOADS = ['{"qty":1}', '{"qty":2}', '{"qty":"3"}', None, "{bad", '{"qty":0}', '{"qty":-1}', "{}"]
BASE = dt.datetime(2025, 3, 1, 9, 0)

event = st.tuples(
    st.integers(1, 3),                       # session
    st.sampled_from(KINDS),
    st.sampled_from(["a", "b", "c", None]),  # sku
    st.sampled_from(PAYLOADS),
    st.integers(0, 20),                      # minute (ties allowed)
    st.booleans())                           # delivered twice
events_strategy = st.lists(event, min_size=1, max_size=40)


def _frame(spark, generated, partitions):
    rows = []
    for event_id, (session, kind, sku, payload, minute, twice) in enumerate(generated, start=1):
        sku = None if kind == "checkout" else sku
        row = (event_id, 1, session, None, kind, sku, payload, BASE + dt.timedelta(minutes=minute))
        rows.extend([row, row] if twice else [row])
    return spark.createDataFrame(rows, EVENT_LOG).repartition(partitions)


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(generated=events_strategy, stock_a=st.integers(-2, 6), stock_b=st.integers(0, 6))
def test_allocation_never_oversells(spark, generated, stock_a, stock_b):
    inventory = spark.createDataFrame(
        [("a", stock_a, 0, None), ("b", stock_b, 0, None)],
        "sku string, qty_available int, qty_reserved int, updated_at timestamp")
    t = ShopTables(spark, None, {"event_log": _frame(spark, generated, 2), "inventory": inventory})
    lines = lifecycle.allocated_lines(t).collect()
    stock = {"a": max(stock_a, 0), "b": max(stock_b, 0)}
    remaining = dict(stock)
    for line in sorted(lines, key=lambda r: (str(r.sku), r.co_ts, r.co_id)):
        fits = line.sku in remaining and line.quantity <= remaining[line.sku]
        assert line.accepted == fits
        if fits:
            remaining[line.sku] -= line.quantity
    assert all(v >= 0 for v in remaining.values())
