"""Account merge, export without personal data, forecasts, payments and attribution."""

from __future__ import annotations

import datetime as dt
import hashlib
import hmac
import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from shoplens.operators import attribution, forecast
from shoplens.plans import accounts, reports
from shoplens.sources.schemas import EVENT_LOG, SCHEMAS
from shoplens.sources.tables import ShopTables
from shoplens.sources.writers import read_current
from tests.compare import normalise, spark_rows
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def odd(spark):
    return ShopTables(spark, os.path.join(data_dir(), "odd"))


def test_merging_accounts_again_changes_nothing(spark, odd, tmp_path):
    # Emails made up for this test: up to six accounts share one, in different cases.
    email = F.concat(F.when(F.col("user_id") % 2 == 0, "FAMILIE-Ä").otherwise("familie-ä"), F.floor(F.col("user_id") / 6))
    odd = odd.with_tables(shoppers=odd.shoppers.withColumn("email", email))
    first = accounts.run_account_merge(odd, f"{tmp_path}/once")
    assert first.agg(F.sum("accounts")).first()[0] == odd.shoppers.count()
    assert first.agg(F.max("accounts")).first()[0] > 1
    once = ShopTables(spark, f"{tmp_path}/once")
    again = accounts.run_account_merge(once, f"{tmp_path}/twice")
    assert normalise(spark_rows(again.drop("accounts"))) == normalise(spark_rows(first.drop("accounts")))
    twice = ShopTables(spark, f"{tmp_path}/twice")
    for name in ("shoppers", *accounts.ACTIVITY):
        assert normalise(spark_rows(twice.table(name))) == normalise(spark_rows(once.table(name))), name
    for name in accounts.ACTIVITY:
        same = [c for c in SCHEMAS[name].fieldNames() if c != "user_id"]
        assert normalise(spark_rows(once.table(name).select(same))) == normalise(spark_rows(odd.table(name).select(same)))


def test_export_holds_no_personal_data_and_no_secret(spark, odd, tmp_path):
    # A secret made up for this test.
    secret = "correct-horse-battery-staple"
    tables = accounts.run_anonymised_export(odd, str(tmp_path), secret)
    known = {r.user_id for r in odd.shoppers.select("user_id").collect()}
    keys = {i: hmac.new(secret.encode(), f"user_id:{i}".encode(), hashlib.sha256).hexdigest() for i in known}
    shoppers = odd.shoppers.collect()
    assert {r.shopper_key for r in tables["shoppers"].collect()} == set(keys.values())
    hidden = {v for r in shoppers for v in (r.email, r.password_hash, *(r.address and (r.address.street, r.address.zip) or ()))}
    hidden |= {p.provider_ref for r in odd.shop_orders.collect() for p in r.payments or ()}
    hidden = {v for v in hidden if v} | {secret}
    for name, table in tables.items():
        assert table.count() == odd.table(name).count()
        fields = table.schema.json()
        assert not any(f'"{c}"' in fields for c in accounts.PERSONAL | {"user_id", "device_id"})
        text = "\n".join(str(tuple(r)) for r in table.drop("metadata_json").collect())
        assert not [v for v in hidden if f"'{v}'" in text]
    users = {r.session_id: r.user_id for r in odd.web_sessions.collect()}
    assert all(r.shopper_key == hmac.new(secret.encode(), f"user_id:{users[r.session_id]}".encode(), hashlib.sha256).hexdigest()
               for r in tables["web_sessions"].collect())
    devices = {d.device_key for r in tables["shoppers"].collect() for d in r.devices or ()}
    assert {r.device_key for r in tables["web_sessions"].collect()} & devices - {None}


def test_secret_stands_in_no_plan(odd, capsys):
    secret = b"k" * 64
    for table in accounts.anonymised_tables(odd, secret.decode()).values():
        table.collect()
        table.explain("extended")
    plans = capsys.readouterr().out
    assert "sha2" in plans
    for mask in (0, 0x36, 0x5C):
        known = bytes(b ^ mask for b in secret[:16])
        assert known.hex() not in plans.lower() and known.decode() not in plans and str(list(known))[1:-1] not in plans


def test_forecast_beats_last_week_and_sees_only_the_past(spark, sf_mid, tmp_path):
    t = ShopTables(spark, sf_mid)
    made = reports.run_demand_forecast(t, str(tmp_path))
    error = read_current(spark, f"{tmp_path}/error").first()
    assert error.forecast_error < error.last_week_error
    assert error.forecast_error <= 1.05 * error.mean_error
    assert made.count() == t.variants.count()
    assert made.filter("forecast_units < 0 OR forecast_units IS NULL OR isnan(forecast_units)").count() == 0
    past = t.with_tables(shop_orders=t.shop_orders.filter(F.col("order_date") < forecast.DEFAULT_AS_OF))
    assert normalise(spark_rows(forecast.demand_forecast(past))) == normalise(spark_rows(made))
    never = t.with_tables(shop_orders=t.shop_orders.limit(0))
    assert forecast.demand_forecast(never).agg(F.sum("forecast_units")).first()[0] == 0


def test_exceptions_are_the_orders_that_disagree(spark, odd, tmp_path):
    orders = reports.run_payment_reconciliation(odd, str(tmp_path))
    exceptions = read_current(spark, f"{tmp_path}/exceptions")
    assert normalise(spark_rows(exceptions)) == normalise(r for r in spark_rows(orders) if not r[-1])
    assert 0 < exceptions.count() < orders.count() == odd.shop_orders.count()


def test_cart_adds_match_a_walk_through_the_log(spark):
    """A log made up here: few sessions and SKUs, equal times, copies, nulls."""
    rng = random.Random(7)
    start = dt.datetime(2025, 3, 1, 10)
    rows = []
    for i in range(900):
        kind = rng.choice(["view", "view", "cart_add", "search"])
        payload = rng.choice(['{"surface":"home"}', '{"surface":"search"}', "{}", None, "{bad", '["home"]'])
        at = rng.choice([start + dt.timedelta(seconds=rng.randrange(0, 4000, 20))] * 9 + [None])
        rows.append((i, 1, rng.choice([1, 2, None]), None, kind, rng.choice(["a", "b", "A", None]), payload, at))
    log = spark.createDataFrame(rows + rows[:50], EVENT_LOG).repartition(6)
    expected, last = Counter(), {}
    for event_id, _, session, _, kind, sku, payload, at in sorted(rows, key=lambda r: (r[7] or start, r[0])):
        surface = {'{"surface":"home"}': "home", '{"surface":"search"}': "search"}.get(payload)
        placed = None not in (session, sku, at)
        if kind == "view":
            expected[True, surface, "views"] += 1
            if placed:
                last[session, sku] = surface
        elif kind == "cart_add":
            seen = placed and (session, sku) in last
            expected[seen, last[session, sku] if seen else None, "adds"] += 1
    found = attribution.cart_add_attribution(ShopTables(spark, None, {"event_log": log})).collect()
    assert Counter({(r.seen, r.surface, c): r[c] for r in found for c in ("views", "adds") if r[c]}) == expected
