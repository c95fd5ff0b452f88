"""Predicted minutes from order to delivery, learned from past orders."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Model
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.functions.time import utc_date, utc_hour

#: Orders placed before this moment are learned from, later ones are predicted.
CUTOFF = dt.datetime(2024, 6, 1, tzinfo=dt.timezone.utc)
#: What is known when an order is placed. Order status, ratings, reviews, pickup and delivery are not among it.
KNOWN = ["order_preparation_time", "distance_in_km", "market", "quantity", "order_total"]


def orders_with_features(order_lines: DataFrame) -> DataFrame:
    """One row per order: order_id, order_time, actual_minutes and the features to predict them from."""
    orders = order_lines.groupBy("order_id").agg(
        F.min("order_time").alias("order_time"), F.min("delivery_time").alias("delivered"),
        *(F.max(c).alias(c) for c in KNOWN)).where("order_time is not null")
    minutes = (F.unix_micros("delivered") - F.unix_micros("order_time")) / 60_000_000
    known = [F.coalesce(F.col(c).cast("double"), F.lit(-1.0)) for c in KNOWN]
    when = [utc_hour("order_time").cast("double"), F.dayofweek(utc_date("order_time")).cast("double")]
    return orders.select("order_id", "order_time", minutes.cast("bigint").alias("actual_minutes"),
                         array_to_vector(F.array(*known, *when)).alias("features"))


def fit_delivery_minutes(orders: DataFrame) -> Model | None:
    """Boosted trees on delivered orders; None when there is none. Large errors weigh no more than small ones."""
    delivered = orders.where("actual_minutes >= 0").select("features", F.col("actual_minutes").cast("double").alias("label"))
    if delivered.isEmpty():
        return None
    return GBTRegressor(maxIter=20, maxDepth=4, stepSize=0.3, lossType="absolute", seed=1,
                        predictionCol="minutes").fit(delivered)


def predict_delivery_minutes(order_lines: DataFrame, model_path: str, cutoff: dt.datetime = CUTOFF) -> DataFrame:
    """Predict the delivery minutes of orders placed from ``cutoff`` on, learning from those before it.

    The model is saved at ``model_path`` (``GBTRegressionModel.load`` reads it) and
    scores later orders alike. Without any earlier delivered order, 0 is predicted.
    """
    orders = orders_with_features(order_lines)
    recent = orders.where(F.col("order_time") >= F.lit(cutoff))
    model = fit_delivery_minutes(orders.where(F.col("order_time") < F.lit(cutoff)))
    if model is None:
        scored = recent.withColumn("minutes", F.lit(0.0))
    else:
        model.save(model_path)
        scored = GBTRegressionModel.load(model_path).transform(recent)
    return scored.select("order_id", "order_time", "actual_minutes",
                         F.greatest("minutes", F.lit(0.0)).alias("predicted_minutes"))
