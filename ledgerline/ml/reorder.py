"""Predict which customers will order again within 90 days, from their order history."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline import specs
from ledgerline.ml import registry
from ledgerline.ml import tree as TR
from ledgerline.ml.features import FEATURES
from ledgerline.ml.jobs import registry_root
from ledgerline.session import scratch_path
from ledgerline.sources.files import write_table
from ledgerline.sources.landed import latest_extract_time, read_landed, read_latest

MODEL_NAME = "reorder_tree_model"
HISTORY = ["orders", "total_due", "days_since_first", "days_since_last", "online_share"]
CLASSES = {"ml_attr": {"type": "nominal", "name": TR.LABEL_INDEX, "vals": ["0", "1"]}}  # both, even if all rows are alike


def _history(day: dt.date, prefix: str) -> list[Column]:
    """A customer's features as of ``day``, from earlier orders only."""
    date = F.to_date("OrderDate")
    past = lambda value: F.when(date < F.lit(day), value)
    values = [F.count(past(F.lit(1))), F.sum(past(F.col("TotalDue"))).cast("decimal(38,4)"), F.date_diff(F.lit(day), F.min(past(date))),
              F.date_diff(F.lit(day), F.max(past(date))), F.avg(past(F.col("OnlineOrderFlag").cast("double")))]
    return [value.alias(prefix + name) for name, value in zip(HISTORY, values)]


def customer_histories(headers: DataFrame, today: dt.date, days: int = 90) -> DataFrame:
    """Per customer, features ``days`` ago (``then_*``), whether an order followed since (``label``), and features today (``now_*``).

    All come from one pass over the orders, combined before the shuffle.
    """
    start = today - dt.timedelta(days=days)
    followed = F.max((F.to_date("OrderDate") >= F.lit(start)) & (F.to_date("OrderDate") < F.lit(today))).cast("double")
    return headers.groupBy(F.col("CustomerID").alias("customer_id")).agg(*_history(start, "then_"), *_history(today, "now_"), followed.alias(TR.LABEL_INDEX))


def _features(histories: DataFrame, prefix: str) -> DataFrame:
    """The customers with orders at that time, features under their plain names."""
    return histories.where(F.col(f"{prefix}orders") > 0).select("customer_id", *[F.col(prefix + c).alias(c) for c in HISTORY], F.col(TR.LABEL_INDEX).alias(TR.LABEL_INDEX, metadata=CLASSES))


def predict_reorders(headers: DataFrame, today: dt.date, registry_path: str) -> DataFrame:
    """Train on who ordered again in the last 90 days, save the model, and score all customers as of today.

    The probability is the share of customers in the same leaf who did; NULL if
    nobody had ordered before, as there is nothing to learn from.
    """
    spark = headers.sparkSession
    histories = write_table(customer_histories(headers, today), scratch_path(spark, "order-histories"))
    training, current = _features(histories, "then_"), _features(histories, "now_")
    if training.isEmpty():
        return current.select("customer_id", *HISTORY, F.lit(None).cast("double").alias("reorder_probability"))
    model = Pipeline(stages=[VectorAssembler(inputCols=HISTORY, outputCol=FEATURES), TR.tree()]).fit(training)
    registry.register(spark, model, registry_path, MODEL_NAME, dict(
        max_depth=TR.TREE_DEFAULTS["maxDepth"], tag=str(today), input_columns=",".join(HISTORY), output_column="reorder_probability"))
    return model.transform(current).select("customer_id", *HISTORY, vector_to_array("probability")[1].alias("reorder_probability"))


def run_customer_reorder_model(spark: SparkSession, root: str) -> DataFrame:
    taken = latest_extract_time(read_landed(spark, root, specs.ORDER_HEADER))
    scores = predict_reorders(read_latest(spark, root, specs.ORDER_HEADER), taken.date(), registry_root(spark))
    return write_table(scores, scratch_path(spark, "reorder-scores"))
