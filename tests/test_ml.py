import csv
import glob
import math
import os

import pytest
from oracle import duck
from pyspark.sql import functions as F

from ledgerline.ml import features as FE
from ledgerline.ml import jobs


@pytest.fixture(scope="module")
def train(spark, sf001):
    return jobs.read_train(spark, sf001).cache()


def test_cast_flags_keeps_nulls_and_order(spark, sf001, train):
    out = jobs.run_ml_cast_flags(spark, sf001)
    assert out.columns == train.columns
    assert dict(out.dtypes)["VIP"] == "int" and dict(out.dtypes)["Transported"] == "int"
    assert out.filter(F.col("VIP").isNull()).count() == train.filter(F.col("VIP").isNull()).count()


def test_profile_matches_sql(spark, sf001):
    got = {r.column_name: r for r in jobs.run_ml_profile(spark, sf001).collect()}
    for col in FE.NUMERIC + ["CryoSleep", "VIP", "Transported"]:
        n, nulls, lo, hi, mean = duck(sf001).sql(
            f"SELECT count(*), count(*) - count({col}), min({col}::DOUBLE), max({col}::DOUBLE), avg({col}::DOUBLE) FROM passenger_train"
        ).fetchall()[0]
        r = got[col]
        assert (r.row_count, r.null_count) == (n, nulls)
        assert math.isclose(r.min_value, lo) and math.isclose(r.max_value, hi) and math.isclose(r.mean_value, mean)


def test_impute_mean_matches_sql(spark, sf001):
    got = {r.PassengerId: r for r in jobs.run_ml_impute_mean(spark, sf001).collect()}
    con = duck(sf001)
    for col in FE.NUMERIC:
        mean = con.sql(f"SELECT avg({col}) FROM passenger_train").fetchall()[0][0]
        for pid, v in con.sql(f"SELECT PassengerId, {col} FROM passenger_train").fetchall():
            assert math.isclose(getattr(got[pid], f"{col}_imputed"), mean if v is None else v)


def _ranks(con, col):
    expr = f"CAST(CAST({col} AS INTEGER) AS VARCHAR)" if col in FE.FLAGS else col
    rows = con.sql(f"SELECT {expr} AS v, count(*) AS n FROM passenger_train WHERE {col} IS NOT NULL GROUP BY 1 ORDER BY n DESC, v").fetchall()
    return {v: i for i, (v, _) in enumerate(rows)}


def test_index_categories_follow_training_frequency(spark, sf001):
    con = duck(sf001)
    got = {r.PassengerId: r for r in jobs.run_ml_index_categories(spark, sf001).collect()}
    for col in FE.CATEGORICAL:
        ranks = _ranks(con, col)
        expr = f"CAST(CAST({col} AS INTEGER) AS VARCHAR)" if col in FE.FLAGS else col
        for pid, v in con.sql(f"SELECT PassengerId, {expr} FROM passenger_test").fetchall():
            assert getattr(got[pid], f"{col}_indexed") == float(ranks.get(v, len(ranks)))


def test_one_hot_blocks(spark, sf001):
    con = duck(sf001)
    out = {r.PassengerId: r for r in jobs.run_ml_one_hot(spark, sf001).collect()}
    for col in FE.CATEGORICAL:
        ranks = _ranks(con, col)
        expr = f"CAST(CAST({col} AS INTEGER) AS VARCHAR)" if col in FE.FLAGS else col
        for pid, v in con.sql(f"SELECT PassengerId, {expr} FROM passenger_train").fetchall():
            vec = getattr(out[pid], f"{col}_ohe")
            assert len(vec) == len(ranks)
            want = [0.0] * len(ranks)
            if v is not None:
                want[ranks[v]] = 1.0
            assert list(vec) == want


def test_feature_table_long_form(spark, sf001, train):
    ft = jobs.run_ml_feature_table(spark, sf001)
    names = [r.feature for r in ft.select("position", "feature").distinct().orderBy("position").collect()]
    assert names[:6] == FE.NUMERIC
    assert "VIP_0.0" in names and "VIP_1.0" in names and "HomePlanet_nan" in names
    assert ft.count() == train.count() * len(names)
    # each categorical block has exactly one 1.0 per row
    cat = ft.filter(F.col("feature").startswith("HomePlanet_")).groupBy("PassengerId").agg(F.sum("value").alias("s"))
    assert cat.filter("s != 1.0").count() == 0


def test_preprocess_is_fitted_on_training_rows_only(spark, sf001, train):
    prep = FE.fit_preparation(train)
    test = jobs.read_test(spark, sf001)
    a = FE.features_array(FE.prepare(prep, test)).orderBy(FE.ID).collect()
    b = jobs.run_ml_preprocess(spark, sf001).orderBy(FE.ID).collect()
    assert a == b
    width = len(FE.NUMERIC) + sum(len(x) for x in next(s for s in prep.stages if hasattr(s, "labelsArray")).labelsArray)
    assert all(len(r.features) == width for r in b)


def test_label_index_round_trip(spark, sf001):
    out = jobs.run_ml_index_label(spark, sf001)
    assert out.filter(F.col("label") != F.col("Transported").cast("double")).count() == 0


def test_tree_laws(spark, sf001, train):
    shape = jobs.run_ml_train_tree(spark, sf001).first()
    assert shape.depth <= 3 and shape.leaf_count <= 8 and shape.train_rows == train.count()
    assert shape.train_accuracy >= 0.75
    rules = jobs.run_ml_tree_rules(spark, sf001).collect()
    assert sum(r.rows for r in rules) == train.count() and len(rules) == shape.leaf_count
    for r in rules:
        assert r.rows >= 10 and r.prediction == int(r.positives > r.rows - r.positives)
    pred = jobs.run_ml_predict(spark, sf001)
    assert pred.filter(F.abs(F.col("probability_0") + F.col("probability_1") - 1) > 1e-9).count() == 0
    acc = pred.join(FE.cast_flags(train).select(FE.ID, FE.LABEL), FE.ID).agg(
        F.avg((F.col("prediction") == F.col(FE.LABEL)).cast("double"))).first()[0]
    assert math.isclose(acc, shape.train_accuracy)


def test_cross_validation(spark, sf001):
    cv = {r.fold: r for r in jobs.run_ml_cross_validate(spark, sf001).collect()}
    assert set(cv) == {0, 1, 2, 3, 4, 5}
    assert cv[0].test_rows == sum(cv[f].test_rows for f in range(1, 6))
    assert math.isclose(cv[0].accuracy, sum(cv[f].accuracy for f in range(1, 6)) / 5) and cv[0].accuracy >= 0.72


def test_export_predictions_csv(spark, sf001, workdir):
    path = f"{workdir}/pred"
    scored = jobs.TR.score(jobs.TR.fit_model(jobs.read_train(spark, sf001)), jobs.read_test(spark, sf001))
    jobs.export_predictions(scored, path)
    jobs.export_predictions(scored, path)  # replaces the earlier export
    rows = []
    for f in glob.glob(os.path.join(path, "*.csv")):
        with open(f) as fh:
            r = list(csv.reader(fh))
            assert r[0] == ["PassengerId", "Transported"]
            rows += r[1:]
    assert len(rows) == jobs.read_test(spark, sf001).count()
