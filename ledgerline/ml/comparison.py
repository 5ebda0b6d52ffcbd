"""Compare kinds of classifier on the same folds, then refit and save the best."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier, LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.ml import registry
from ledgerline.ml import tree as TR
from ledgerline.ml.features import FEATURES, LABEL, _as_double, cast_flags, preparation_stages
from ledgerline.ml.jobs import read_train, registry_root
from ledgerline.operators.running import running_sums
from ledgerline.session import run_concurrently, scratch_path

MODEL_NAME = "best_compared_model"


def classifiers() -> dict:
    """The classifiers to compare; an earlier one wins a tie."""
    columns = dict(featuresCol=FEATURES, labelCol=TR.LABEL_INDEX)
    return {
        "decision_tree": TR.tree(),
        "logistic_regression": LogisticRegression(**columns, regParam=0.001),
        "random_forest": RandomForestClassifier(**columns, numTrees=30, maxDepth=7, seed=42),
        "boosted_trees": GBTClassifier(**columns, maxIter=15, maxDepth=4, seed=42),
    }


def held_out_scores(train: DataFrame, k: int = 5) -> DataFrame:
    """``model``, ``fold``, ``label``, ``probability`` and ``correct`` of every row, scored by a model fitted on the other folds.

    Preparation is fitted once per fold and shared by all classifiers.  Fits run
    as concurrent jobs, each of which writes the scores of its own fold.
    """
    spark = train.sparkSession
    folded = TR.stratified_folds(train, k).cache()
    prepared = TR._prepared_folds(folded, k)
    path = scratch_path(spark, "held-out")

    def write(name, classifier, fold):
        others, own = prepared[fold]
        p = vector_to_array("probability")
        classifier.fit(others).transform(own).select(
            F.col(TR.LABEL_INDEX).cast("int").alias("label"), p[1].alias("probability"),
            (F.when(p[1] > p[0], 1).otherwise(0) == F.col(TR.LABEL_INDEX)).alias("correct"),
        ).write.parquet(f"{path}/model={name}/fold={fold}")

    run_concurrently({(name, fold): lambda name=name, c=c, fold=fold: write(name, c, fold) for name, c in classifiers().items() for fold in prepared})
    for part in [folded, *(df for parts in prepared.values() for df in parts)]:
        part.unpersist()
    return spark.read.parquet(path)


def ranking_quality(scores: DataFrame) -> DataFrame:
    """Per model, the share of (true, false) row pairs in which the true row has the higher probability (``auc``).

    Ties count half; without a pair it is NULL.  Rows of equal probability are counted first.
    """
    counts = scores.groupBy("model", "probability").agg(F.sum("label").alias("true"), F.sum(1 - F.col("label")).alias("false"))
    whole = lambda c: c.cast("decimal(19,0)")
    # Twice the pairs won, so that half a pair stays a whole number.
    won = whole(F.col("true")) * whole(2 * F.col("false_upto") - F.col("false"))
    pairs = F.first("true_all").cast("double") * F.first("false_all")
    return running_sums(counts, "model", "probability", ["true", "false"]).groupBy("model").agg((F.sum(won).cast("double") / 2 / F.nullif(pairs, F.lit(0.0))).alias("auc"))


def compare_models(train: DataFrame, registry_path: str, k: int = 5) -> DataFrame:
    """One row per classifier; the most accurate one is refitted on all rows and saved as a new version."""
    spark = train.sparkSession
    scores = held_out_scores(train, k)
    folds = scores.groupBy("model", "fold").agg(F.avg(F.col("correct").cast("double")).alias("accuracy"), F.count(F.lit(1)).alias("n")).orderBy("fold").collect()
    auc = {r.model: r.auc for r in ranking_quality(scores).collect()}
    mean = {name: sum(r.accuracy for r in folds if r.model == name) / k for name in classifiers()}
    best = max(mean, key=mean.get)
    model = Pipeline(stages=[*preparation_stages(), TR.label_indexer(), classifiers()[best]]).fit(_as_double(cast_flags(train)))
    registry.register(spark, model, registry_path, MODEL_NAME, dict(
        cv_accuracy=mean[best], tag=best, input_columns=",".join(c for c in train.columns if c != LABEL), output_column=LABEL))
    return spark.createDataFrame([(name, sum(r.n for r in folds if r.model == name), mean[name], auc[name], name == best) for name in mean],
                                 "model string, test_rows bigint, mean_accuracy double, auc double, chosen boolean")


def run_ml_compare_models(spark: SparkSession, root: str) -> DataFrame:
    return compare_models(read_train(spark, root), registry_root(spark))
