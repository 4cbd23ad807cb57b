"""Published versions, ingest of redelivered events, and payloads with text behind them."""

from __future__ import annotations

import datetime as dt

import pytest

from shoplens.functions.payload import cart_qty, payload_map
from shoplens.operators.insights import co_purchase_components, product_rank
from shoplens.sources.schemas import EVENT_LOG
from shoplens.sources.tables import ShopTables
from shoplens.sources.writers import new_version_path, read_current, write_snapshot
from shoplens.streaming.ingest import ingest_batch, read_store, stored_events


def test_an_unpublished_version_is_not_read(spark, tmp_path):
    base = str(tmp_path / "specs")
    with pytest.raises(FileNotFoundError):
        read_current(spark, base)
    for n in (3, 4):
        write_snapshot(spark.range(n), base)
    spark.range(9).write.parquet(new_version_path(base))
    assert read_current(spark, base).count() == 4


def test_events_without_a_time_are_stored_once(spark, tmp_path):
    event = (1, 2, 3, None, "view", "SKU-0000001-1", None, None)
    batch = spark.createDataFrame([event, (2, *event[1:7], dt.datetime(2025, 3, 1)), (None, *event[1:])], EVENT_LOG)
    store, rejected = str(tmp_path / "log"), str(tmp_path / "rejected")
    for batch_id, day in ((0, "2025-03-02"), (1, "2025-04-02"), (1, "2025-04-03")):
        ingest_batch(batch, store, rejected, day, batch_id)
    assert sorted(r.event_id for r in read_store(spark, store).collect()) == [1, 2]
    assert spark.read.parquet(rejected).count() == 2


def test_a_batch_is_compared_with_its_own_days_only(spark, tmp_path):
    store, rejected = str(tmp_path / "log"), str(tmp_path / "rejected")
    event = (2, 3, None, "view", "SKU-0000001-1", None)
    days = [dt.datetime(2025, 3, day) for day in range(1, 6)]
    assert stored_events(spark, store, [days[0].date()]) is None
    for batch_id, times in enumerate([days, [None], [days[1], None]]):
        rows = [(0 if time is None else time.day, *event, time) for time in times]
        ingest_batch(spark.createDataFrame(rows, EVENT_LOG), store, rejected, "2025-03-04", batch_id)
    found = stored_events(spark, store, [days[1].date(), dt.date(2025, 9, 9)])
    assert sorted(r.event_id for r in found.collect()) == [0, 2]
    assert {path.split("event_date=")[1].split("/")[0] for path in found.inputFiles()} == {
        "2025-03-02", "__HIVE_DEFAULT_PARTITION__"}
    stored = {r.event_id: r.created_at for r in read_store(spark, store).collect()}
    assert len(stored) == read_store(spark, store).count() == 6 and stored[0] == days[3]


def test_text_behind_a_payload_makes_it_malformed(spark):
    # Payloads made up for this test, some deliberately broken.
    texts = ['{"qty":2} x', '{"qty":2},{"qty":3}', '{"qty":"4"}', '{"qty":-2}', "[1]", None, "{}"]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, metadata_json string")
    found = rows.select("i", cart_qty().alias("qty"), payload_map().alias("fields")).orderBy("i").collect()
    assert [r.qty for r in found] == [1, 1, 4, -2, 1, 1, 1]
    assert [r.fields for r in found] == [{"raw": texts[0]}, {"raw": texts[1]}, {"qty": "4"}, {"qty": "-2"},
                                         {"raw": "[1]"}, {}, {}]


def test_too_few_rounds_raise(spark, sf_small):
    for query in (co_purchase_components, product_rank):
        with pytest.raises(RuntimeError):
            query(ShopTables(spark, sf_small), max_iterations=1)
