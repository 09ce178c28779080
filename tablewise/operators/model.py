"""Regression of purchase amount on the buyer's age and salary and the basket's item count.

The model is MLlib's decision tree (distributed: tasks aggregate split statistics, the driver
only picks splits). Rows are split between training and held-out data by a hash of the seed and
the purchase id, so the split never depends on partitioning and every copy of a purchase lands
on one side. Error measures are computed in one aggregation over the predictions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewise.functions.formatting import plain_decimal
from tablewise.functions.hashing import bucket, uniform
from tablewise.operators.joins import join_small
from tablewise.session import scratch_path

FEATURES = ["Age", "Salary", "TransNumItems"]
LABEL = "label"


def spend_features(purchases: DataFrame, customers: DataFrame) -> DataFrame:
    """One row per purchase paired with its customer, with every feature and the label
    non-null: ``TransID, CustID, Age, Salary, TransNumItems, label``."""
    return (purchases.select("TransID", "CustID", "TransNumItems", "TransTotal")
            .join(customers.select("CustID", "Age", "Salary"), "CustID", "inner")
            .where(F.col("Age").isNotNull() & F.col("Salary").isNotNull()
                   & F.col("TransNumItems").isNotNull() & F.col("TransTotal").isNotNull())
            .select("TransID", "CustID", "Age", "Salary", "TransNumItems",
                    F.col("TransTotal").alias(LABEL)))


def split_side(key: Column | str, fraction: float = 0.8, seed: int = 42) -> Column:
    """``train`` with probability ``fraction``, else ``test``, decided by seed and key alone."""
    return F.when(uniform(key, seed, "split") < F.lit(fraction), F.lit("train")) \
        .otherwise(F.lit("test"))


def spend_split(features: DataFrame, fraction: float = 0.8, seed: int = 42,
                by: str = "TransID", method: str = "hash") -> DataFrame:
    """Add ``side``. ``method="hash"`` (the default) decides by seed and key alone;
    ``method="random"`` uses ``randomSplit``, whose rows depend on partitioning."""
    if method == "random":
        train, test = features.randomSplit([fraction, 1.0 - fraction], seed)
        return (train.withColumn("side", F.lit("train"))
                .unionByName(test.withColumn("side", F.lit("test"))))
    return features.withColumn("side", split_side(by, fraction, seed))


def tree_pipeline(max_depth: int = 5, seed: int = 42) -> Pipeline:
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features", handleInvalid="keep")
    tree = DecisionTreeRegressor(featuresCol="features", labelCol=LABEL, maxDepth=max_depth,
                                 seed=seed)
    return Pipeline(stages=[assembler, tree])


def fit_tree(train: DataFrame, max_depth: int = 5, seed: int = 42) -> PipelineModel:
    return tree_pipeline(max_depth, seed).fit(train)


def error_measures(predictions: DataFrame, *group: str) -> DataFrame:
    """``n, rmse, r2, mae`` of ``label`` against ``prediction`` in one aggregation; r2 is null
    when the labels do not vary."""
    e = F.col(LABEL) - F.col("prediction")
    stats = predictions.groupBy(*group).agg(
        F.count(F.lit(1)).alias("n"), F.avg(e * e).alias("_mse"), F.avg(F.abs(e)).alias("mae"),
        F.var_pop(LABEL).alias("_var"))
    return stats.select(*group, "n", F.sqrt("_mse").alias("rmse"),
                        F.when(F.col("_var") > 0, F.lit(1.0) - F.col("_mse") / F.col("_var"))
                        .alias("r2"), "mae")


def spend_model(features: DataFrame, max_depth: int = 5, fraction: float = 0.8,
                seed: int = 42, by: str = "TransID"):
    """Fit on the training side and score the held-out side.

    Returns ``(model, predictions, summary)``: the fitted pipeline, the held-out rows with
    ``prediction``, and the one-row :func:`held_out_summary`.
    """
    rows = spend_split(features, fraction, seed, by).persist()
    train = rows.where(F.col("side") == "train")
    model = fit_tree(train, max_depth, seed)
    scored = model.transform(rows)
    predictions = scored.where(F.col("side") == "test")
    return model, predictions, held_out_summary(scored, count_customers=(by == "CustID"))


def held_out_summary(scored: DataFrame, count_customers: bool = False) -> DataFrame:
    """One row ``rmse, r2, mae, n_train, n_test`` (and ``n_test_customers`` when asked) from
    predictions on both sides of a split, in a single aggregation; the errors cover held-out
    rows only."""
    test = F.col("side") == "test"
    e = F.col(LABEL) - F.col("prediction")
    aggregates = [
        F.avg(F.when(test, e * e)).alias("_mse"), F.avg(F.when(test, F.abs(e))).alias("mae"),
        F.var_pop(F.when(test, F.col(LABEL))).alias("_var"),
        F.count(F.when(~test, F.lit(1))).alias("n_train"),
        F.count(F.when(test, F.lit(1))).alias("n_test")]
    extra = []
    if count_customers:
        aggregates.append(F.count_distinct(F.when(test, F.col("CustID")))
                          .alias("n_test_customers"))
        extra = ["n_test_customers"]
    return scored.agg(*aggregates).select(
        F.sqrt("_mse").alias("rmse"),
        F.when(F.col("_var") > 0, F.lit(1.0) - F.col("_mse") / F.col("_var")).alias("r2"),
        "mae", "n_train", "n_test", *extra)


def spend_tree_predictions(features: DataFrame, max_depth: int = 5, seed: int = 42) -> DataFrame:
    _, predictions, _ = spend_model(features, max_depth=max_depth, seed=seed)
    return predictions.select("TransID", LABEL, "prediction")


def spend_metric_lines(summary: DataFrame) -> DataFrame:
    """The three error measures of a model summary as labelled lines, in a fixed order."""
    labelled = F.array(
        F.concat(F.lit("Root Mean Squared Error (RMSE): "), plain_decimal("rmse")),
        F.concat(F.lit("R² Score: "), plain_decimal("r2")),
        F.concat(F.lit("Mean Absolute Error (MAE): "), plain_decimal("mae")))
    return summary.select(F.explode(labelled).alias("line"))


def spend_item_mean_baseline(features: DataFrame) -> DataFrame:
    """Errors of predicting each row by the mean label of its item count. The means hold one
    row per distinct item count and are broadcast after a size check."""
    means = features.groupBy("TransNumItems").agg(F.avg(LABEL).alias("prediction"))
    scored = join_small(features, means, "TransNumItems").select(LABEL, "prediction")
    return error_measures(scored).select("n", "rmse", "r2", "mae")


def predictions_by_depth(nodes: DataFrame, depths: Sequence[int]) -> DataFrame:
    """What a saved regression tree predicts when it is cut off at each of ``depths``.

    One row per leaf: its number ``_leaf``, counted from the left, and a column ``_p<depth>`` per depth. The
    tree's depth bounds the number of nodes, so the paths are followed on the driver.
    """
    held = {row.id: row for row in nodes.select("id", "prediction", "leftChild", "rightChild").collect()}
    leaves, waiting = [], [(0, [])]
    while waiting:
        node, above = waiting.pop()
        row = held[node]
        path = [*above, row.prediction]
        if row.leftChild < 0:
            leaves.append((len(leaves), *(path[min(depth, len(path) - 1)] for depth in depths)))
        else:
            waiting += [(row.rightChild, path), (row.leftChild, path)]
    columns = ", ".join(f"_p{depth} double" for depth in depths)
    return nodes.sparkSession.createDataFrame(leaves, f"_leaf int, {columns}")


def spend_tree_depth_sweep(features: DataFrame, depths: Sequence[int] = range(1, 11),
                           fraction: float = 0.8, seed: int = 42) -> DataFrame:
    """Held-out and training error of trees of each maximum depth on one shared split.

    A tree grows level by level and a node's split depends on the node's own rows alone, so the tree
    of each depth is the deepest one cut off there. That one is fitted; it passes over the rows once per
    level and holds them once, where a fit per depth would repeat the upper levels every time.
    """
    depths = [int(depth) for depth in depths]
    rows = spend_split(features, fraction, seed).select("side", LABEL, *FEATURES).persist()
    assembler, tree = fit_tree(rows.where(F.col("side") == "train"), max(depths), seed).stages
    path = scratch_path(features.sparkSession, "spend_trees")
    tree.write().save(path)
    cut = predictions_by_depth(features.sparkSession.read.parquet(f"{path}/data"), depths)
    # Score every depth in one pass: find each row's leaf, look up what the trees predict there, then
    # compute all error measures in a single aggregation.
    leaf = F.col("_leaf").cast("int")
    scored = (tree.copy().setLeafCol("_leaf").transform(assembler.transform(rows))
              .withColumn("_leaf", leaf).join(F.broadcast(cut), "_leaf"))
    test = F.col("side") == "test"
    label = F.col(LABEL)
    aggregates = [F.var_pop(F.when(test, label)).alias("_var")]
    for depth in depths:
        e = label - F.col(f"_p{depth}")
        aggregates += [F.avg(F.when(test, e * e)).alias(f"_mse{depth}"),
                       F.avg(F.when(test, F.abs(e))).alias(f"_mae{depth}"),
                       F.avg(F.when(~test, e * e)).alias(f"_tmse{depth}")]
    stats = scored.agg(*aggregates)
    per_depth = F.array(*[F.struct(
        F.lit(int(depth)).alias("max_depth"),
        F.sqrt(f"_mse{depth}").alias("rmse"),
        F.when(F.col("_var") > 0, F.lit(1.0) - F.col(f"_mse{depth}") / F.col("_var"))
        .alias("r2"),
        F.col(f"_mae{depth}").alias("mae"),
        F.sqrt(f"_tmse{depth}").alias("train_rmse")) for depth in depths])
    return stats.select(F.explode(per_depth).alias("_d")).select("_d.*")


def spend_model_customer_split(features: DataFrame, max_depth: int = 5, fraction: float = 0.8,
                               seed: int = 42) -> DataFrame:
    """Hold out about ``1 - fraction`` of customers with all their purchases."""
    _, _, summary = spend_model(features, max_depth, fraction, seed, by="CustID")
    return summary


def score_purchases(model: PipelineModel, purchases: DataFrame,
                    customers: DataFrame) -> DataFrame:
    """``TransID, prediction`` for every purchase; null when its customer is unknown or a
    feature is null. One pass: the features are assembled with nulls kept and the prediction
    is blanked for incomplete rows."""
    joined = (purchases.select("TransID", "CustID", "TransNumItems")
              .join(customers.select("CustID", "Age", "Salary"), "CustID", "left"))
    complete = F.col("Age").isNotNull() & F.col("Salary").isNotNull() \
        & F.col("TransNumItems").isNotNull()
    scored = model.transform(joined.withColumn(LABEL, F.lit(None).cast("double")))
    return scored.select("TransID", F.when(complete, F.col("prediction")).alias("prediction"))


def spend_model_cv(features: DataFrame, depths: Sequence[int] = (2, 4, 6, 8), folds: int = 3,
                   fraction: float = 0.8, seed: int = 42,
                   parallelism: int | None = None) -> DataFrame:
    """Choose the depth by ``folds``-fold cross-validation over the training rows (folds by a
    hash of the purchase id), refit the chosen depth on all training rows and score it on the
    held-out rows. One row per candidate depth."""
    rows = spend_split(features, fraction, seed).withColumn(
        "_fold", bucket("TransID", seed, folds, "fold")).persist()
    train = rows.where(F.col("side") == "train")
    test = rows.where(F.col("side") == "test")
    pipeline = tree_pipeline(seed=seed)
    tree = pipeline.getStages()[1]
    grid = ParamGridBuilder().addGrid(tree.maxDepth, [int(d) for d in depths]).build()
    evaluator = RegressionEvaluator(labelCol=LABEL, predictionCol="prediction",
                                    metricName="rmse")
    cv = CrossValidator(estimator=pipeline, estimatorParamMaps=grid, evaluator=evaluator,
                        numFolds=folds, foldCol="_fold",
                        parallelism=parallelism or len(depths), seed=seed)
    fitted = cv.fit(train)
    metrics = [float(m) for m in fitted.avgMetrics]
    best = min(range(len(metrics)), key=lambda i: (metrics[i], int(depths[i])))
    test_rmse = error_measures(fitted.bestModel.transform(test)).select("rmse")
    spark = features.sparkSession
    table = spark.createDataFrame(
        [(int(d), m, i == best) for i, (d, m) in enumerate(zip(depths, metrics))],
        "max_depth int, cv_rmse double, chosen boolean")
    return (table.join(test_rmse.withColumn("chosen", F.lit(True)), "chosen", "left")
            .select("max_depth", "cv_rmse", "chosen", F.col("rmse").alias("test_rmse")))


def tree_rules(nodes: DataFrame) -> DataFrame:
    """The leaves of a saved tree as rules: bounds of each feature, training rows and prediction.

    ``nodes`` is the node table of a saved regression tree. A row belongs to the leaf whose bounds hold
    for all features: greater than ``over`` and at most ``upto``, null being no bound. The tree's depth
    bounds the number of nodes, so the paths are followed on the driver.
    """
    held = {row.id: row for row in nodes.select("id", "prediction", "rawCount", "leftChild", "rightChild",
                                                "split").collect()}
    names, leaves = [("age", "Age"), ("salary", "Salary"), ("items", "TransNumItems")], []
    waiting = [(0, {})]
    while waiting:
        node, bounds = waiting.pop()
        row = held[node]
        if row.leftChild < 0:
            sides = [bounds.get((feature, side)) for _, feature in names for side in ("over", "upto")]
            leaves.append((*sides, row.rawCount, row.prediction))
            continue
        feature, threshold = FEATURES[row.split.featureIndex], row.split.leftCategoriesOrThreshold[0]
        # Every split lies inside the bounds above it, so it replaces one of them.
        waiting.append((row.leftChild, bounds | {(feature, "upto"): threshold}))
        waiting.append((row.rightChild, bounds | {(feature, "over"): threshold}))
    columns = ", ".join(f"{name}_{side} double" for name, _ in names for side in ("over", "upto"))
    return nodes.sparkSession.createDataFrame(leaves, f"{columns}, train_rows bigint, prediction double")
