"""Physical plans stay on the scalable path: no Cartesian products, no
row-at-a-time Python, no window over the whole of a fact table, and the
event scans read only the columns they need with the type filter pushed."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from shoplens.operators import lifecycle
from shoplens.plans import jobs
from shoplens.sources.tables import ShopTables

WHOLE_TABLE_WINDOW_ALLOWED: set[str] = set()
# Iterative jobs run many plans; they are checked by their own tests.
SKIPPED = {"product_rank", "co_purchase_components", "cart_conversion_model",
           "product_recommendations", "assign_keys", "sample_order_lines", "tables",
           "typed_table_load"}
GLOBAL_WINDOW = re.compile(r"windowspecdefinition\((specifiedwindowframe|[^,()]+ (ASC|DESC) )")
JOBS = sorted(name for name in dir(jobs)
              if not name.startswith("_") and name not in SKIPPED
              and callable(getattr(jobs, name)) and getattr(jobs, name).__module__ == jobs.__name__)


def plan_text(df) -> str:
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain()
    return buffer.getvalue()


@pytest.mark.parametrize("name", JOBS)
def test_plan_has_no_unscalable_operator(spark, sf_small, name):
    plan = plan_text(getattr(jobs, name)(spark, sf_small))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert bad not in plan, f"{name} plans {bad}"
    if name not in WHOLE_TABLE_WINDOW_ALLOWED:
        # A window spec that starts with an ordering or a frame has no
        # partition columns, so it runs in one task.
        assert not GLOBAL_WINDOW.search(plan), f"{name} has a global window"


def test_event_scan_is_pruned_and_filtered(spark, sf_small):
    plan = plan_text(jobs.product_popularity(spark, sf_small))
    scan = next(line for line in plan.splitlines()
                if "ReadSchema" in line and "event_type" in line)
    assert "metadata_json" not in scan and "device_id" not in scan
    assert re.search(r"PushedFilters: \[[^\]]*EqualTo\(event_type,view\)", plan)


def test_global_window_is_detected(spark, sf_small):
    from pyspark.sql import Window
    from pyspark.sql import functions as F
    ranked = spark.range(10).withColumn("r", F.row_number().over(Window.orderBy("id")))
    assert GLOBAL_WINDOW.search(plan_text(ranked))
    assert not GLOBAL_WINDOW.search(plan_text(jobs.cart_contents(spark, sf_small)))


def test_cart_events_are_not_gathered_by_session(spark, sf_small):
    events = lifecycle._cart_events(ShopTables(spark, sf_small))
    plan = plan_text(lifecycle.count_earlier(events, ["session_id"], ["created_at", "event_id"],
                                             "earlier")).splitlines()
    by_session = [i for i, line in enumerate(plan) if re.search(r"hashpartitioning\(session_id#\w+, \d+\)", line)]
    # Only the totals per session and minute come together, never the events.
    assert by_session and all("HashAggregate(keys=[session_id" in plan[i + 1] for i in by_session)


@pytest.mark.parametrize("name", ["normalize_events", "session_activity"])
def test_copies_of_events_are_removed_without_sorting(spark, sf_small, name):
    plan = plan_text(getattr(jobs, name)(spark, sf_small))
    assert "HashAggregate" in plan and "SortAggregate" not in plan


def test_orphan_counts_read_the_event_log_once(spark, sf_small):
    plan = plan_text(jobs.orphan_counts(spark, sf_small))
    assert len(re.findall(r"FileScan parquet .*event_log\.parquet", plan)) == 1


def test_duplicate_keys_are_grouped_by_their_stored_type(spark, sf_small):
    plan = plan_text(jobs.duplicate_keys(spark, sf_small))
    # Numbers become text only for the duplicates that are left after the grouping.
    assert not re.search(r"HashAggregate\(keys=\[[^\]]*cast\(", plan)
    assert re.search(r"hashpartitioning\(event_id#\d+L, ", plan)
