"""Purchase-amount model reports over ``purchases`` and ``customers``."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from tablewise.operators import model as ops
from tablewise.session import scratch_path
from tablewise.sources.tables import read_table


def _features(spark: SparkSession, root: str) -> DataFrame:
    return ops.spend_features(read_table(spark, root, "purchases"),
                              read_table(spark, root, "customers"))


def spend_features(spark: SparkSession, root: str) -> DataFrame:
    """Model input rows: each purchase with its buyer's age and salary and its item count."""
    return _features(spark, root).select("TransID", "Age", "Salary", "TransNumItems", "label")


def spend_split(spark: SparkSession, root: str) -> DataFrame:
    """Each model row's side, train or test, by a hash of the purchase id."""
    return ops.spend_split(_features(spark, root)).select("TransID", "side")


def spend_model(spark: SparkSession, root: str) -> DataFrame:
    """Held-out error of a depth-5 regression tree predicting purchase amount."""
    return ops.spend_model(_features(spark, root))[2]


def spend_tree_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Held-out purchases with the tree's predicted amount beside the true one."""
    return ops.spend_tree_predictions(_features(spark, root))


def spend_item_mean_baseline(spark: SparkSession, root: str) -> DataFrame:
    """Error of predicting by the mean amount per item count, as a yardstick."""
    return ops.spend_item_mean_baseline(_features(spark, root))


def spend_metric_lines(spark: SparkSession, root: str) -> DataFrame:
    """The model's held-out RMSE, R² and MAE as labelled lines."""
    return ops.spend_metric_lines(spend_model(spark, root))


def spend_tree_depth_sweep(spark: SparkSession, root: str) -> DataFrame:
    """Held-out and training error at tree depths 1 to 10 on one split."""
    return ops.spend_tree_depth_sweep(_features(spark, root))


def spend_model_customer_split(spark: SparkSession, root: str) -> DataFrame:
    """Held-out error when whole customers are held out."""
    return ops.spend_model_customer_split(_features(spark, root))


def spend_model_score_all(spark: SparkSession, root: str,
                          model_path: str | None = None) -> DataFrame:
    """Fit the spend tree, save it, load the saved model and score every purchase with it."""
    model_path = model_path or scratch_path(spark, "spend_model")
    model, _, _ = ops.spend_model(_features(spark, root))
    model.write().save(model_path)
    return ops.score_purchases(PipelineModel.load(model_path),
                               read_table(spark, root, "purchases"),
                               read_table(spark, root, "customers"))


def spend_model_cv(spark: SparkSession, root: str) -> DataFrame:
    """Tree depth chosen by three-fold cross-validation, with its held-out error."""
    return ops.spend_model_cv(_features(spark, root))


def spend_tree_rules(spark: SparkSession, root: str, model_path: str | None = None) -> DataFrame:
    """The fitted spend tree as one readable rule per leaf, read from the saved model."""
    model_path = model_path or scratch_path(spark, "spend_tree")
    model, _, _ = ops.spend_model(_features(spark, root))
    model.stages[-1].write().save(model_path)
    return ops.tree_rules(spark.read.parquet(f"{model_path}/data"))


SPEND_FEATURES_SQL = """
SELECT p.TransID, c.Age, c.Salary, p.TransNumItems, p.TransTotal AS label
FROM purchases p JOIN customers c ON p.CustID = c.CustID
WHERE c.Age IS NOT NULL AND c.Salary IS NOT NULL AND p.TransNumItems IS NOT NULL
  AND p.TransTotal IS NOT NULL
"""

SPEND_ITEM_MEAN_BASELINE_SQL = f"""
WITH f AS ({SPEND_FEATURES_SQL}),
s AS (SELECT f.label, avg(f.label) OVER (PARTITION BY f.TransNumItems) AS prediction FROM f)
SELECT count(*) AS n, sqrt(avg((label - prediction) ^ 2)) AS rmse,
       CASE WHEN var_pop(label) > 0 THEN 1 - avg((label - prediction) ^ 2) / var_pop(label) END AS r2,
       avg(abs(label - prediction)) AS mae
FROM s
"""
