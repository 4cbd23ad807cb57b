"""Learned models over shop activity, with Spark MLlib.

* ``cart_conversion_model``: logistic regression that predicts from a cart's
  session activity and contents whether the cart converts, trained on carts
  that ended (converted or abandoned) and used to score open carts.
* ``product_recommendations``: implicit-feedback matrix factorisation (ALS)
  over customer-product affinities built from views, cart adds and
  purchases, giving the top products per customer.

Train/test splits hash the entity id with a seed, so they are repeatable and
independent of partitioning.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.money import SUM_TYPE
from shoplens.operators.keys import dense_rank_by
from shoplens.session import checkpoint_dir
from shoplens.sources.tables import ShopTables

CART_FEATURES = ("n_view", "n_search", "n_cart_add", "n_cart_remove", "n_items", "units",
                 "basket_value", "max_price", "inactive_items", "unknown_items",
                 "short_items", "min_stock", "session_minutes", "has_device")

_INT_MAX = 2**31 - 1

# Implicit-feedback weight of each interaction kind.
AFFINITY_WEIGHTS = {"view": 1.0, "cart_add": 3.0, "purchase": 5.0}


def _held_out(column: str, seed: int, share: float = 0.2) -> F.Column:
    bucket = F.pmod(F.xxhash64(F.lit(seed), F.col(column)), F.lit(1000))
    return bucket < int(share * 1000)


def cart_features(t: ShopTables) -> DataFrame:
    """One row per cart: session activity (without checkouts, which would
    give the answer away), cart contents and the stock behind them, with the
    stored status."""
    events = (t.event_log.filter(F.col("session_id").isNotNull())
              .select("session_id", "event_id", "event_type", "created_at"))

    def n_of(kind: str):
        return F.count_distinct(F.when(F.col("event_type") == kind, F.col("event_id"))).alias(
            f"n_{kind}")

    activity = events.groupBy("session_id").agg(
        n_of("view"), n_of("search"), n_of("cart_add"), n_of("cart_remove"),
        ((F.unix_seconds(F.max("created_at")) - F.unix_seconds(F.min("created_at"))) / 60.0)
        .alias("session_minutes"))
    prices = t.variants.select("sku", "price", "status")
    stock = t.inventory.select("sku", "qty_available")
    items = (t.carts.select("cart_id", F.explode("items").alias("i"))
             .select("cart_id", "i.sku", "i.quantity")
             .join(prices, "sku", "left")
             .join(stock, "sku", "left")
             .groupBy("cart_id").agg(
                 F.count(F.lit(1)).alias("n_items"),
                 F.sum(F.coalesce("quantity", F.lit(0))).alias("units"),
                 F.sum(F.coalesce(F.col("price") * F.col("quantity"), F.lit(0)))
                 .cast(SUM_TYPE).alias("basket_value"),
                 F.max("price").alias("max_price"),
                 F.count_if(F.col("status") != "active").alias("inactive_items"),
                 F.count_if(F.col("price").isNull()).alias("unknown_items"),
                 F.count_if(F.coalesce(F.col("qty_available"), F.lit(0)) < F.col("quantity"))
                 .alias("short_items"),
                 F.min(F.coalesce(F.col("qty_available"), F.lit(0))).alias("min_stock")))
    sessions = t.web_sessions.select("session_id", F.col("device_id").isNotNull()
                                     .cast("double").alias("has_device"))
    carts = t.carts.select("cart_id", "session_id", "status")
    joined = (carts.join(items, "cart_id", "left")
              .join(activity, "session_id", "left")
              .join(sessions, "session_id", "left"))
    return joined.select("cart_id", "status", *[
        F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in CART_FEATURES])


def train_cart_model(features: DataFrame, seed: int = 7):
    """Fit the conversion model on ended carts outside the held-out share.

    Returns the fitted pipeline and the held-out ended carts with labels.
    """
    ended = (features.filter(F.col("status").isin("converted", "abandoned"))
             .withColumn("label", (F.col("status") == "converted").cast("double")))
    test = ended.filter(_held_out("cart_id", seed))
    train = ended.filter(~_held_out("cart_id", seed))
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=list(CART_FEATURES), outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01)])
    return pipeline.fit(train), test


def _p_convert(scored: DataFrame) -> F.Column:
    from pyspark.ml.functions import vector_to_array
    return vector_to_array(scored["probability"])[1]


def cart_conversion_model(t: ShopTables, seed: int = 7) -> DataFrame:
    """Conversion probability of every open ('active') cart."""
    features = cart_features(t)
    model, _ = train_cart_model(features, seed)
    open_carts = features.filter(F.col("status") == "active")
    scored = model.transform(open_carts)
    return scored.select("cart_id", _p_convert(scored).alias("p_convert"))


def held_out_auc(t: ShopTables, seed: int = 7) -> float:
    """Area under the ROC curve of the conversion model on held-out carts."""
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    model, test = train_cart_model(cart_features(t), seed)
    return BinaryClassificationEvaluator(labelCol="label").evaluate(model.transform(test))


def affinities(t: ShopTables) -> DataFrame:
    """Customer-product affinity: weighted count of views, cart adds and
    purchased units, per (user_id, product_id)."""
    products = (t.variants.select("sku", "product_id")
                .join(t.products.select("product_id"), "product_id", "left_semi"))
    events = (t.event_log.filter(F.col("event_type").isin("view", "cart_add")
                                 & F.col("user_id").isNotNull())
              .select("user_id", "event_id", "event_type", "sku")
              .join(products, "sku")
              .groupBy("user_id", "product_id", "event_type")
              .agg(F.count_distinct("event_id").alias("n"))
              .select("user_id", "product_id",
                      (F.col("n") * F.when(F.col("event_type") == "view",
                                           AFFINITY_WEIGHTS["view"])
                       .otherwise(AFFINITY_WEIGHTS["cart_add"])).alias("w")))
    bought = (t.order_items.select("order_id", "sku", "quantity")
              .join(t.shop_orders.select("order_id", "user_id"), "order_id")
              .join(products, "sku")
              .select("user_id", "product_id",
                      (F.coalesce(F.col("quantity"), F.lit(0)) * AFFINITY_WEIGHTS["purchase"])
                      .alias("w")))
    return (events.unionByName(bought).filter(F.col("user_id").isNotNull())
            .groupBy("user_id", "product_id").agg(F.sum("w").alias("affinity")))


def fit_recommender(interactions: DataFrame, rank: int = 16, iterations: int = 10,
                    seed: int = 7):
    """Implicit ALS on log-damped affinities (a heavy user's thousands of
    views should not drown the signal of a purchase). ALS needs 32-bit ids;
    larger ids are refused rather than wrapped."""
    bounds = interactions.agg(F.max(F.abs("user_id")), F.max(F.abs("product_id"))).first()
    if any(v is not None and v > _INT_MAX for v in bounds):
        raise ValueError("user_id and product_id must fit in 32 bits for ALS")
    als = ALS(userCol="user_id", itemCol="product_id", ratingCol="affinity",
              implicitPrefs=True, rank=rank, maxIter=iterations, regParam=0.05, alpha=40.0,
              coldStartStrategy="drop", seed=seed)
    return als.fit(interactions.select(F.col("user_id").cast("int").alias("user_id"),
                                       F.col("product_id").cast("int").alias("product_id"),
                                       F.log1p("affinity").alias("affinity")))


def product_recommendations(t: ShopTables, k: int = 10, seed: int = 7) -> DataFrame:
    """Top ``k`` products per customer by learned affinity, with their scores.

    The model sees dense keys in place of the ids, which may need 64 bits."""
    interactions = affinities(t)
    checkpoint_dir(interactions.sparkSession)
    interactions = interactions.checkpoint()
    users, products = (
        dense_rank_by(interactions.select(name).distinct(), [F.col(name)], key)
        for name, key in (("user_id", "user_key"), ("product_id", "product_key")))
    keyed = (interactions.join(users, "user_id").join(products, "product_id")
             .select(F.col("user_key").alias("user_id"), F.col("product_key").alias("product_id"),
                     "affinity"))
    recs = fit_recommender(keyed, seed=seed).recommendForAllUsers(k)
    return (recs.select(F.col("user_id").cast("bigint").alias("user_key"),
                        F.posexplode("recommendations").alias("pos", "r"))
            .select("user_key", (F.col("pos") + 1).alias("rank"),
                    F.col("r.product_id").cast("bigint").alias("product_key"),
                    F.col("r.rating").cast("double").alias("score"))
            .join(users, "user_key").join(products, "product_key")
            .select("user_id", "rank", "product_id", "score"))
