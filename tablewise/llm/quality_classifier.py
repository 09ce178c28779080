"""A quality classifier made of sparse rules.

Shallow trees, fitted to labelled documents' statistics, propose rules: every path from a root is
a conjunction of thresholds. A logistic model with a lasso penalty weighs the rules and drops
most of them. What remains is compiled into one Spark column expression over the statistics, so
scoring a corpus is a single pass without a model object.

Labels are learnt from a bounded sample. Without both labels in it, every score is the share of
positive labels, or one half if there are none. Null and empty texts are scored by their zeros.
"""

from __future__ import annotations

import math
import re
from functools import reduce

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewise.llm.labels import labelled_sample
from tablewise.llm.statistics import ratios, text_counts
from tablewise.llm.text import read, training_rows
from tablewise.session import scratch_path

#: One threshold: the feature's position, whether values up to the threshold pass, the threshold.
Condition = tuple[int, bool, float]

_BRANCH = re.compile(r"^( *)(If|Else) \(feature (\d+) (<=|>) ([^)]+)\)$")


def tree_rules(description: str) -> set[frozenset[Condition]]:
    """Every path of the trees in a model's text description, as sets of conditions."""
    rules, path = set(), []
    for line in description.splitlines():
        if re.match(r"^ *Tree \d+", line):
            path = []
        elif branch := _BRANCH.match(line):
            indent, _, feature, sign, value = branch.groups()
            path = [step for step in path if step[0] < len(indent)]
            path.append((len(indent), (int(feature), sign == "<=", float(value))))
            rules.add(frozenset(condition for _, condition in path))
    return rules


def rule_column(rule: frozenset[Condition], features: list[str]) -> Column:
    """1.0 where all conditions of a rule hold, else 0.0."""
    tests = [F.col(features[i]) <= value if upto else F.col(features[i]) > value
             for i, upto, value in sorted(rule)]
    return reduce(Column.__and__, tests).cast("double")


class RuleEnsemble:
    """Weighted rules over named feature columns."""

    def __init__(self, features: list[str], intercept: float,
                 weights: dict[frozenset[Condition], float]):
        self.features, self.intercept, self.weights = features, intercept, weights

    def score(self) -> Column:
        """The probability of label 1, as one expression over the feature columns."""
        total = F.lit(self.intercept)
        for rule, weight in self.weights.items():
            total = total + rule_column(rule, self.features) * F.lit(weight)
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-total))


def fit_rules(labelled: DataFrame, features: list[str], trees: int = 24, depth: int = 3,
              penalty: float = 0.002, seed: int = 7) -> RuleEnsemble:
    """Fit an ensemble to rows of ``label`` and feature columns."""
    seen = {row.label: row["count"] for row in labelled.groupBy("label").count().collect()}
    if len(seen) < 2:
        share = 0.5 if not seen else min(max(next(iter(seen)), 0.01), 0.99)
        return RuleEnsemble(features, math.log(share / (1 - share)), {})
    rows = VectorAssembler(inputCols=features, outputCol="_features").transform(labelled)
    rows = rows.withColumn("_weight", F.when(F.col("label") == 1, F.lit(1.0))
                           .otherwise(F.lit(min(seen[1.0] / seen[0.0], 5.0))))
    forest = RandomForestClassifier(featuresCol="_features", labelCol="label", weightCol="_weight",
                                    numTrees=trees, maxDepth=depth, minInstancesPerNode=3,
                                    featureSubsetStrategy="0.6", seed=seed).fit(rows)
    rules = sorted(tree_rules(forest.toDebugString), key=sorted)
    if not rules:
        share = seen[1.0] / (seen[0.0] + seen[1.0])
        return RuleEnsemble(features, math.log(share / (1 - share)), {})
    names = [f"_rule{i}" for i in range(len(rules))]
    applied = labelled.select("label", *(rule_column(rule, features).alias(name)
                                         for rule, name in zip(rules, names)))
    model = LogisticRegression(featuresCol="_features", labelCol="label", elasticNetParam=1.0,
                               regParam=penalty, standardization=False, maxIter=100).fit(
        VectorAssembler(inputCols=names, outputCol="_features").transform(applied))
    kept = {rule: float(weight) for rule, weight in zip(rules, model.coefficients) if weight}
    return RuleEnsemble(features, float(model.intercept), kept)


def quality_scores(docs: DataFrame, labels: DataFrame, folds: int = 3, held_out: int = 1,
                   fit_rows: int = 20_000, carried: tuple[str, ...] = ()) -> DataFrame:
    """Score every document; ``labels`` has ``doc_id, quality``.

    Returns ``doc_id, held_out, score, predicted`` and the ``carried`` columns. Statistics are taken once, written to the
    shared scratch folder and used for fitting (at most about ``fit_rows`` labelled rows) and
    scoring alike; texts are never shuffled.
    """
    spark = docs.sparkSession
    path = scratch_path(spark, "quality")
    docs.select(F.col("doc_id").alias("key"), *carried, text_counts("text").alias("counts")).write.parquet(path)
    measured = spark.read.parquet(path)
    rates = ratios("counts")
    measured = measured.select("key", *carried, *(rate.alias(name) for name, rate in rates.items()))
    sample = labelled_sample(labels, "quality", folds, held_out, fit_rows)
    fitted = f"{path}-labelled"
    measured.join(F.broadcast(sample), "key").drop("key", *carried).coalesce(1).write.parquet(fitted)
    ensemble = fit_rules(spark.read.parquet(fitted), list(rates))
    return (measured.withColumn("score", ensemble.score())
            .select(F.col("key").alias("doc_id"),
                    (~training_rows("key", folds, held_out)).alias("held_out"), "score",
                    (F.col("score") >= 0.5).cast("int").alias("predicted"), *carried))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score the quality of every document with rules learnt from the labelled ones."""
    return quality_scores(read(spark, folder, "documents").select("doc_id", "text"),
                          read(spark, folder, "labels").select("doc_id", "quality"))
