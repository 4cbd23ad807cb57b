"""Round trips through the writers and scans."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from shoplens.plans import pipelines
from shoplens.sources.schemas import EVENT_LOG
from shoplens.sources.tables import ShopTables, scan_specs
from shoplens.sources.writers import append_table, current_version
from tests.compare import normalise, spark_rows
from tests.conftest import data_dir


def test_spec_snapshot_round_trip(spark, tmp_path):
    t = ShopTables(spark, os.path.join(data_dir(), "odd"))
    base = str(tmp_path / "specs")
    written = pipelines.run_spec_refresh(t, base)
    back = scan_specs(spark, current_version(spark, base))
    assert normalise(spark_rows(back)) == normalise(spark_rows(written))
    assert back.filter(F.col("attributes").isNull() | F.col("sku").isNull()).count() == 0
    expected = t.product_specs.filter(F.col("sku").isNotNull()).count()
    assert back.count() == expected


def test_append_fills_declared_defaults(spark, tmp_path):
    path = str(tmp_path / "events")
    now = dt.datetime(2025, 5, 1, 12, 0)
    # Made-up events for the test; the second batch omits created_at.
    first = spark.createDataFrame([(1, 7, 70, 700, "view", "SKU-1", None, now)], EVENT_LOG)
    second = spark.createDataFrame([(2, 7, 70, 700, "search", None, '{"term":"x"}')],
                                   "event_id bigint, user_id bigint, session_id bigint, "
                                   "device_id bigint, event_type string, sku string, "
                                   "metadata_json string")
    append_table(first, path)
    append_table(second, path, defaults={"created_at": F.lit(now).cast("timestamp")})
    stored = spark.read.schema(EVENT_LOG).parquet(path)
    assert stored.count() == 2
    assert stored.filter(F.col("created_at") == F.lit(now)).count() == 2


def test_guard_lists_tables_that_hold_rows(spark):
    from shoplens.operators.quality import non_empty_tables
    t = ShopTables(spark, os.path.join(data_dir(), "sf0.001"))
    assert len(non_empty_tables(t)) == 12
    emptied = t.with_tables(carts=t.carts.limit(0), event_log=t.event_log.limit(0))
    assert set(non_empty_tables(emptied)) == set(non_empty_tables(t)) - {"carts", "event_log"}
