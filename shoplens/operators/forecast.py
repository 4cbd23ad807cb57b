"""Forecast the units of each SKU that will be ordered in the coming week.

A linear model learns from past weeks how the next one follows from a SKU's
mean over all earlier weeks, its last four weeks and its last week.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.timefmt import utc_day
from shoplens.sources.tables import ShopTables
from shoplens.sources.writers import write_work_table

DEFAULT_AS_OF = "2025-09-02"
FEATURES = ("mean_units", "recent_units", "last_units")


def weekly_units(t: ShopTables, as_of: str | dt.date) -> DataFrame:
    """Units of each ordered SKU per week: week 0 holds the 7 days before ``as_of``, week -1 those from it on."""
    days = F.datediff(F.lit(str(as_of)).cast("date"), utc_day("order_date")) - 1
    orders = (t.shop_orders.filter(F.col("order_date").isNotNull())
              .select("order_id", F.floor(days / 7).cast("int").alias("week")))
    return (t.order_items.select("order_id", "sku", "quantity").join(orders, "order_id")
            .groupBy("sku", "week").agg(F.sum("quantity").alias("units")))


def week_histories(t: ShopTables, as_of: str | dt.date) -> DataFrame:
    """Per variant: ``weeks``, its units of each week before ``as_of``, the latest first, 0 where it sold none."""
    before = weekly_units(t, as_of).filter("week >= 0")
    n_weeks = (before.agg(F.max("week")).first()[0] or 0) + 1
    known = before.groupBy("sku").agg(F.map_from_entries(F.collect_list(F.struct("week", "units"))).alias("by_week"))
    units = F.transform(F.sequence(F.lit(0), F.lit(n_weeks - 1)),
                        lambda w: F.coalesce(F.try_element_at("by_week", w), F.lit(0)).cast("double"))
    return t.variants.select("sku").join(known, "sku", "left").select("sku", units.alias("weeks"))


def with_features(histories: DataFrame) -> DataFrame:
    """Mean units per week over all weeks of ``past``, the last four and the last one."""
    mean = lambda x: F.aggregate(x, F.lit(0.0), lambda a, b: a + b) / F.greatest(F.size(x), F.lit(1))
    return histories.withColumns({
        "mean_units": mean(F.col("past")), "recent_units": mean(F.slice("past", 1, 4)),
        "last_units": F.coalesce(F.get("past", F.lit(0)), F.lit(0.0))})


def demand_forecast(t: ShopTables, as_of: str | dt.date = DEFAULT_AS_OF, train_weeks: int = 12) -> DataFrame:
    """Per variant: units of the week before ``as_of`` and the forecast for the week from then on.

    The model learns from up to ``train_weeks`` past weeks, each forecast from the weeks before it.
    Without past orders every forecast is 0.
    """
    histories = write_work_table(week_histories(t, as_of), "week-histories")
    weeks = F.sequence(F.lit(1), F.least(F.lit(train_weeks), F.size("weeks") - 1))
    past = (histories.filter(F.size("weeks") > 1).select("weeks", F.explode(weeks).alias("week"))
            .select(F.element_at("weeks", F.col("week")).alias("units"),
                    F.expr("slice(weeks, week + 1, size(weeks))").alias("past")))
    features = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    now = features.transform(with_features(histories.select("sku", F.col("weeks").alias("past"))))
    train = with_features(past)
    if not train.head(1):
        return now.select("sku", F.col("last_units").cast("bigint").alias("units_last_week"),
                          F.col("mean_units").alias("forecast_units"))
    model = LinearRegression(featuresCol="features", labelCol="units", predictionCol="forecast",
                             regParam=1e-3, solver="normal").fit(features.transform(train))
    # Rounded, as sums of doubles depend on how the rows were spread over tasks.
    return model.transform(now).select("sku", F.col("last_units").cast("bigint").alias("units_last_week"),
                                       F.greatest(F.round("forecast", 4), F.lit(0.0)).alias("forecast_units"))


def forecast_error(t: ShopTables, forecast: DataFrame, as_of: str | dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Root mean square error over all variants in the week from ``as_of`` on: of the forecast, of last
    week's units and of the mean of all weeks, taken as forecasts."""
    actual = weekly_units(t, as_of).filter("week = -1").select("sku", F.col("units").alias("actual"))
    histories = with_features(week_histories(t, as_of).withColumnRenamed("weeks", "past")).select("sku", "mean_units")
    error = lambda c: F.sqrt(F.avg((F.col(c) - F.coalesce("actual", F.lit(0))) ** 2))
    return forecast.join(histories, "sku").join(actual, "sku", "left").agg(
        error("forecast_units").alias("forecast_error"), error("units_last_week").alias("last_week_error"),
        error("mean_units").alias("mean_error"))
