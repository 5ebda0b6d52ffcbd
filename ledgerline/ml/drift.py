"""Feature drift: how far the rows to score differ from the rows a model was trained on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.ml.features import CATEGORICAL, NUMERIC
from ledgerline.ml.jobs import read_test, read_train
from ledgerline.operators.running import running_sums


def _values(df: DataFrame, columns: list[str], dtype: str, side: str) -> DataFrame:
    """One row per non-NULL value: ``feature``, ``value`` and a count of one in column ``side``."""
    entry = lambda c: F.struct(F.lit(c).alias("feature"), F.col(c).cast(dtype).alias("value"))
    ones = [F.lit(int(s == side)).cast("long").alias(s) for s in ("train", "test")]
    return df.select(F.inline(F.array(*map(entry, columns))), *ones).where("value is not null")


def _counts(train: DataFrame, test: DataFrame, columns: list[str], dtype: str) -> DataFrame:
    """Rows of both tables per feature and value; common values are combined before the shuffle."""
    both = _values(train, columns, dtype, "train").unionByName(_values(test, columns, dtype, "test"))
    return both.groupBy("feature", "value").agg(F.sum("train").alias("train"), F.sum("test").alias("test"))


def greatest_gap(counts: DataFrame) -> DataFrame:
    """The greatest distance between the two distribution functions of each feature.

    ``counts`` has ``feature``, ``value``, ``train`` and ``test``.
    """
    share = lambda s: F.col(f"{s}_upto") / F.nullif(F.col(f"{s}_all"), F.lit(0))
    running = running_sums(counts, "feature", "value", ["train", "test"])
    return running.groupBy("feature").agg(F.max(F.abs(share("train") - share("test"))).alias("drift"))


def share_difference(counts: DataFrame) -> DataFrame:
    """Half the summed differences between the shares of each feature's values in the two tables."""
    totals = counts.groupBy("feature").agg(F.sum("train").alias("_train"), F.sum("test").alias("_test"))
    gap = F.abs(F.col("train") / F.nullif(F.col("_train"), F.lit(0)) - F.col("test") / F.nullif(F.col("_test"), F.lit(0)))
    return counts.join(F.broadcast(totals), "feature").groupBy("feature").agg((F.sum(gap) / 2).alias("drift"))


def feature_drift(train: DataFrame, test: DataFrame, numeric: list[str] = NUMERIC, categorical: list[str] = CATEGORICAL) -> DataFrame:
    """One row per feature: ``kind``, the share of missing values in both tables, and ``drift`` from 0 (alike) to 1.

    Drift compares the values that are there; it is NULL if either table has none.
    """
    features = [(c, "numeric") for c in numeric] + [(c, "categorical") for c in categorical]
    missing = lambda df, name: df.agg(*[F.avg(F.col(c).isNull().cast("double")).alias(c) for c, _ in features]).select(
        F.inline(F.array(*[F.struct(F.lit(c).alias("feature"), F.lit(kind).alias("kind"), F.col(c).alias(name)) for c, kind in features])))
    drift = greatest_gap(_counts(train, test, numeric, "double")).unionByName(share_difference(_counts(train, test, categorical, "string")))
    return (missing(train, "train_missing").join(missing(test, "test_missing"), ["feature", "kind"]).join(drift, "feature", "left")
            .select("feature", "kind", "train_missing", "test_missing", "drift"))


def run_ml_feature_drift(spark: SparkSession, root: str) -> DataFrame:
    return feature_drift(read_train(spark, root), read_test(spark, root))


def _gap_sql(column: str, numeric: bool) -> str:
    shares = " ".join(f"(SELECT count(*) FROM {t} WHERE {column} {'<=' if numeric else '='} v.value) / nullif((SELECT count({column}) FROM {t}), 0) {sign}"
                      for t, sign in (("passenger_train", "-"), ("passenger_test", "")))
    values = f"(SELECT {column} AS value FROM passenger_train UNION SELECT {column} FROM passenger_test)"
    return f"(SELECT {'max' if numeric else '0.5 * sum'}(abs({shares})) FROM {values} v WHERE value IS NOT NULL)"


FEATURE_DRIFT_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS feature, '{kind}' AS kind, (SELECT avg(({c} IS NULL)::INT) FROM passenger_train) AS train_missing,
    (SELECT avg(({c} IS NULL)::INT) FROM passenger_test) AS test_missing, {_gap_sql(c, kind == 'numeric')} AS drift"""
    for kind, columns in (("numeric", NUMERIC), ("categorical", CATEGORICAL)) for c in columns)
