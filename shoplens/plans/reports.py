"""Jobs that write a second table beside their result: exceptions, or how good a forecast was."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from shoplens.operators import finance, forecast
from shoplens.session import ensure_utc, new_run_dir
from shoplens.sources.tables import ShopTables
from shoplens.sources.writers import read_current, write_snapshot


def run_payment_reconciliation(t: ShopTables, out: str) -> DataFrame:
    """Write all orders to ``out/orders`` and those that disagree to ``out/exceptions``; returns the former."""
    write_snapshot(finance.payment_reconciliation(t), f"{out}/orders")
    orders = read_current(t.spark, f"{out}/orders")
    write_snapshot(orders.filter("NOT agrees"), f"{out}/exceptions")
    return orders


def payment_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    ensure_utc(spark)
    return run_payment_reconciliation(ShopTables(spark, root), new_run_dir(spark, "payments"))


def run_demand_forecast(t: ShopTables, out: str, as_of: str | dt.date = forecast.DEFAULT_AS_OF) -> DataFrame:
    """Write the forecast to ``out/forecast`` and its error on the week it was made for, as far as
    that week's orders are known, to ``out/error``; returns the forecast."""
    write_snapshot(forecast.demand_forecast(t, as_of), f"{out}/forecast")
    made = read_current(t.spark, f"{out}/forecast")
    write_snapshot(forecast.forecast_error(t, made, as_of), f"{out}/error")
    return made


def demand_forecast(spark: SparkSession, root: str) -> DataFrame:
    ensure_utc(spark)
    return run_demand_forecast(ShopTables(spark, root), new_run_dir(spark, "demand"))
