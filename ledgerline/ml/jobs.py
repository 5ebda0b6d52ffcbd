"""Classifier jobs over the passenger tables: each reads, fits or loads, and returns a DataFrame."""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.ml import features as FE
from ledgerline.ml import registry
from ledgerline.ml import tree as TR
from ledgerline.session import scratch_path
from ledgerline.sources.files import write_csv

TRAIN_SCHEMA = T.StructType([
    T.StructField("PassengerId", T.StringType()), T.StructField("HomePlanet", T.StringType()),
    T.StructField("CryoSleep", T.BooleanType()), T.StructField("Destination", T.StringType()),
    T.StructField("Age", T.DoubleType()), T.StructField("VIP", T.BooleanType()),
    T.StructField("RoomService", T.DoubleType()), T.StructField("FoodCourt", T.DoubleType()),
    T.StructField("ShoppingMall", T.DoubleType()), T.StructField("Spa", T.DoubleType()),
    T.StructField("VRDeck", T.DoubleType()), T.StructField("Transported", T.BooleanType()),
])
TEST_SCHEMA = T.StructType(TRAIN_SCHEMA.fields[:-1])


def read_train(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(TRAIN_SCHEMA).parquet(f"{root.rstrip('/')}/passenger_train.parquet")


def read_test(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(TEST_SCHEMA).parquet(f"{root.rstrip('/')}/passenger_test.parquet")


def registry_root(spark: SparkSession) -> str:
    """The folder named by ``spark.ledgerline.registry``, else one in Spark's warehouse folder: both outlive a session."""
    default = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/model-registry"
    return spark.conf.get("spark.ledgerline.registry", default)


def run_ml_cast_flags(spark: SparkSession, root: str) -> DataFrame:
    return FE.cast_flags(read_train(spark, root))


def run_ml_profile(spark: SparkSession, root: str) -> DataFrame:
    cols = FE.NUMERIC + ["CryoSleep", "VIP", "Transported"]
    return FE.profile(FE.cast_flags(read_train(spark, root)), cols)


def run_ml_impute_mean(spark: SparkSession, root: str) -> DataFrame:
    df = FE._as_double(FE.cast_flags(read_train(spark, root)))
    return FE.imputer().fit(df).transform(df).select(FE.ID, *[FE.imputed(c) for c in FE.NUMERIC])


def run_ml_index_categories(spark: SparkSession, root: str) -> DataFrame:
    model = FE.indexer().fit(FE.cast_flags(read_train(spark, root)))
    return model.transform(FE.cast_flags(read_test(spark, root))).select(FE.ID, *[FE.indexed(c) for c in FE.CATEGORICAL])


def run_ml_one_hot(spark: SparkSession, root: str) -> DataFrame:
    prepared = FE.prepare(FE.fit_preparation(read_train(spark, root)), read_train(spark, root))
    return prepared.select(FE.ID, *[vector_to_array(FE.encoded(c)).alias(FE.encoded(c)) for c in FE.CATEGORICAL])


def run_ml_feature_table(spark: SparkSession, root: str) -> DataFrame:
    return FE.feature_table(read_train(spark, root))


def run_ml_assemble(spark: SparkSession, root: str) -> DataFrame:
    train = read_train(spark, root)
    return FE.features_array(FE.prepare(FE.fit_preparation(train), train))


def run_ml_preprocess(spark: SparkSession, root: str, save_to: str | None = None) -> DataFrame:
    model = FE.fit_preparation(read_train(spark, root))
    model.write().overwrite().save(save_to or scratch_path(spark, "preparation"))
    return FE.features_array(FE.prepare(model, read_test(spark, root)))


def run_ml_index_label(spark: SparkSession, root: str) -> DataFrame:
    return TR.index_label(read_train(spark, root))


def _fitted(spark: SparkSession, root: str, save: bool = True):
    train = read_train(spark, root)
    model = TR.fit_model(train)
    if save:
        model.write().overwrite().save(scratch_path(spark, "tree-model"))
    return model, train


def run_ml_train_tree(spark: SparkSession, root: str) -> DataFrame:
    model, train = _fitted(spark, root)
    return TR.tree_shape(model, train)


def run_ml_predict(spark: SparkSession, root: str) -> DataFrame:
    model, train = _fitted(spark, root, save=False)
    return TR.score(model, train)


def run_ml_tree_rules(spark: SparkSession, root: str) -> DataFrame:
    model, train = _fitted(spark, root, save=False)
    return TR.leaf_rules(model, train)


def run_ml_cross_validate(spark: SparkSession, root: str) -> DataFrame:
    return TR.cross_validate(read_train(spark, root))


def run_ml_tune(spark: SparkSession, root: str, n_trials: int = 100, seed: int = 42) -> DataFrame:
    return TR.tune(read_train(spark, root), n_trials=n_trials, seed=seed)


def refit_best(spark: SparkSession, train: DataFrame, trials: DataFrame, registry_path: str, name: str = registry.MODEL_NAME) -> DataFrame:
    """Refit the best trial on all rows and register it as the next version with its run facts."""
    best = trials.filter("is_best").first()
    params = TR.effective_params(best.asDict(), train.count())
    model = TR.fit_model(train, **params)
    facts = dict(
        max_depth=best.max_depth, min_split_fraction=best.min_split_fraction, min_leaf_fraction=best.min_leaf_fraction,
        cv_accuracy=best.cv_accuracy, tag=registry.TAG,
        input_columns=",".join(c for c in train.columns if c != FE.LABEL), output_column=FE.LABEL,
    )
    return registry.register(spark, model, registry_path, name, facts)


def run_ml_refit_best(spark: SparkSession, root: str, trials: DataFrame | None = None, n_trials: int = 100) -> DataFrame:
    train = read_train(spark, root)
    trials = trials if trials is not None else TR.tune(train, n_trials=n_trials)
    return refit_best(spark, train, trials, registry_root(spark))


def run_ml_tune_and_register(spark: SparkSession, root: str, n_trials: int = 100, seed: int = 42) -> DataFrame:
    train = read_train(spark, root)
    trials = TR.tune(train, n_trials=n_trials, seed=seed)
    trials.write.mode("overwrite").parquet(scratch_path(spark, "tuning-trials"))
    return refit_best(spark, train, trials, registry_root(spark))


def _saved_model(spark: SparkSession, root: str, version: int | None = None):
    """The registered model (latest version by default); an empty registry first gets one by the full tuning job."""
    reg = registry_root(spark)
    if not registry.versions(spark, reg, registry.MODEL_NAME):
        run_ml_refit_best(spark, root)
    return registry.load(spark, reg, registry.MODEL_NAME, version)


def run_ml_batch_score(spark: SparkSession, root: str, version: int | None = None) -> DataFrame:
    return TR.score(_saved_model(spark, root, version), read_test(spark, root))


def export_predictions(scored: DataFrame, path: str) -> DataFrame:
    out = scored.select(FE.ID, (F.col("prediction") == 1).alias("Transported"))
    write_csv(out, path)
    return out


def run_ml_export_predictions(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    path = path or scratch_path(spark, "predictions-csv")
    export_predictions(run_ml_batch_score(spark, root), path)
    return spark.read.schema("PassengerId string, Transported boolean").option("header", True).csv(path)


def run_ml_train_and_score(spark: SparkSession, root: str) -> DataFrame:
    train, test = read_train(spark, root), read_test(spark, root)
    model = TR.fit_model(train)
    model.write().overwrite().save(scratch_path(spark, "tree-model"))
    scored = TR.score(model, test)
    return _write_scores(spark, scored)


def _write_scores(spark, scored):
    path = scratch_path(spark, "predictions")
    scored.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
