"""Learned models are checked on held-out data."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from shoplens.operators import models
from shoplens.sources.tables import ShopTables
from tests.conftest import data_dir


def test_conversion_model_beats_chance_on_held_out_carts(spark):
    t = ShopTables(spark, os.path.join(data_dir(), "sf0.01"))
    # The stored statuses carry a weak signal (held-out AUC about 0.56 at
    # this size); the model must still beat a constant score clearly.
    assert models.held_out_auc(t) > 0.53
    scored = models.cart_conversion_model(t).collect()
    open_carts = t.carts.filter(F.col("status") == "active").count()
    assert len(scored) == open_carts
    assert all(0.0 <= r.p_convert <= 1.0 for r in scored)


def test_recommendations_recover_held_out_interests(spark):
    t = ShopTables(spark, os.path.join(data_dir(), "sf0.01"))
    interactions = models.affinities(t)
    held = F.pmod(F.xxhash64(F.lit(3), "user_id", "product_id"), F.lit(5)) == 0
    train, test = interactions.filter(~held), interactions.filter(held)
    model = models.fit_recommender(train)
    recs = (model.recommendForAllUsers(20)
            .select(F.col("user_id").cast("bigint").alias("user_id"),
                    F.explode("recommendations.product_id").alias("product_id")))
    seen = train.select("user_id", "product_id")
    hits = recs.join(test.select("user_id", "product_id"), ["user_id", "product_id"]).count()
    # Chance: 20 of the catalogue's products drawn at random per user.
    n_products = interactions.select("product_id").distinct().count()
    chance = test.count() * 20 / n_products
    assert hits > 2 * chance
    assert seen.count() > 0


def test_recommendations_for_ids_of_64_bits(spark, monkeypatch):
    # Made-up customers who like either even or odd products.
    big = 2**40
    liked = [(big + u, -big - p, 5.0) for u in range(20) for p in range(20)
             if p % 2 == u % 2 and (u + p) % 5]
    monkeypatch.setattr(models, "affinities", lambda t: spark.createDataFrame(
        liked, "user_id bigint, product_id bigint, affinity double"))
    found = models.product_recommendations(None, k=5).collect()
    assert {(r.user_id, r["rank"]) for r in found} == {(big + u, k) for u in range(20)
                                                       for k in range(1, 6)}
    assert all((r.user_id - big) % 2 == (-r.product_id - big) % 2 for r in found)
