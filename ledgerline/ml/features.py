"""Classifier input preparation with ``pyspark.ml``: casts, profile, imputation, encoding.

Everything that is learned (means, category ranks, vocabulary) is learned from
the training rows only and stored in a fitted ``PipelineModel`` that is then
applied unchanged to scoring rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import Imputer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ID = "PassengerId"
LABEL = "Transported"
FLAGS = ["CryoSleep", "VIP"]
NUMERIC = ["Age", "RoomService", "FoodCourt", "ShoppingMall", "Spa", "VRDeck"]
CATEGORICAL = ["HomePlanet", "Destination", "VIP", "CryoSleep"]
FEATURES = "features"


def cast_flags(df: DataFrame) -> DataFrame:
    """Id as text; boolean flags and the label (when present) as 0/1 integers, NULL kept."""
    casts = {ID: F.col(ID).cast("string")}
    for c in FLAGS + [LABEL]:
        if c in df.columns:
            casts[c] = F.col(c).cast("int")
    return df.withColumns(casts)


def profile(df: DataFrame, cols: list[str]) -> DataFrame:
    """Rows, NULLs, min, max and mean of each column, from one aggregate pass."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for c in cols:
        x = F.col(c).cast("double")
        aggs += [F.count(x).alias(f"{c}__n"), F.min(x).alias(f"{c}__min"), F.max(x).alias(f"{c}__max"), F.avg(x).alias(f"{c}__mean")]
    one = df.agg(*aggs)
    stacked = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__n").alias("n"), F.col(f"{c}__min").alias("min_value"),
                 F.col(f"{c}__max").alias("max_value"), F.col(f"{c}__mean").alias("mean_value"))
        for c in cols
    ])).alias("s")
    return one.select("_rows", stacked).select(
        "s.column_name", F.col("_rows").alias("row_count"), (F.col("_rows") - F.col("s.n")).alias("null_count"),
        "s.min_value", "s.max_value", "s.mean_value",
    )


def imputed(c: str) -> str:
    return f"{c}_imputed"


def indexed(c: str) -> str:
    return f"{c}_indexed"


def encoded(c: str) -> str:
    return f"{c}_ohe"


def imputer(cols: list[str] = NUMERIC) -> Imputer:
    """Mean of the non-NULL training values; inputs must be double (an integer column truncates the mean)."""
    return Imputer(strategy="mean", inputCols=cols, outputCols=[imputed(c) for c in cols])


def indexer(cols: list[str] = CATEGORICAL) -> StringIndexer:
    """Most frequent first, ties alphabetical; NULL and unseen values share the extra last index."""
    return StringIndexer(inputCols=cols, outputCols=[indexed(c) for c in cols], stringOrderType="frequencyDesc",
                         handleInvalid="keep")


def encoder(cols: list[str] = CATEGORICAL) -> OneHotEncoder:
    """k slots per column; the extra index (NULL or unseen) is the dropped last slot, so all zeros."""
    return OneHotEncoder(inputCols=[indexed(c) for c in cols], outputCols=[encoded(c) for c in cols], dropLast=True)


def assembler(numeric: list[str] = NUMERIC, categorical: list[str] = CATEGORICAL) -> VectorAssembler:
    return VectorAssembler(inputCols=[imputed(c) for c in numeric] + [encoded(c) for c in categorical], outputCol=FEATURES)


def _as_double(df: DataFrame) -> DataFrame:
    return df.withColumns({c: F.col(c).cast("double") for c in NUMERIC})


def preparation_stages() -> list:
    return [imputer(), indexer(), encoder(), assembler()]


def fit_preparation(train: DataFrame) -> PipelineModel:
    """Fit imputation, indexing, encoding and assembly once on training rows."""
    return Pipeline(stages=preparation_stages()).fit(_as_double(cast_flags(train)))


def prepare(model: PipelineModel, df: DataFrame) -> DataFrame:
    return model.transform(_as_double(cast_flags(df)))


def features_array(prepared: DataFrame) -> DataFrame:
    return prepared.select(ID, vector_to_array(FEATURES).alias(FEATURES))


def slot_names(model: PipelineModel) -> list[str]:
    """Name of each feature-vector slot: numerics, then 'column=value' per kept category."""
    idx = next(s for s in model.stages if hasattr(s, "labelsArray"))
    names = list(NUMERIC)
    for col, labels in zip(CATEGORICAL, idx.labelsArray):
        names += [f"{col}={v}" for v in labels]
    return names


def feature_table(train: DataFrame) -> DataFrame:
    """Long named feature table: imputed numerics, then one 0/1 column per category value.

    Category values are listed in ascending text order (flags as '0.0'/'1.0'),
    followed by '<column>_nan' when the column has NULLs in training.  The
    vocabulary is a small aggregate gathered once; the rows stay distributed.
    """
    df = _as_double(cast_flags(train))
    means = imputer().fit(df)
    filled = means.transform(df)
    as_text = {c: (F.col(c).cast("double").cast("string") if c in FLAGS else F.col(c)) for c in CATEGORICAL}
    vocab_rows = df.select([F.collect_set(as_text[c]).alias(c) for c in CATEGORICAL]
                           + [F.max(F.col(c).isNull().cast("int")).alias(f"{c}__nan") for c in CATEGORICAL]).first()
    entries = [(f"{c}", F.col(imputed(c))) for c in NUMERIC]
    for c in CATEGORICAL:
        for v in sorted(vocab_rows[c]):
            entries.append((f"{c}_{v}", F.when(as_text[c] == F.lit(v), 1.0).otherwise(0.0)))
        if vocab_rows[f"{c}__nan"]:
            entries.append((f"{c}_nan", F.when(F.col(c).isNull(), 1.0).otherwise(0.0)))
    cells = F.array(*[
        F.struct(F.lit(i + 1).alias("position"), F.lit(name).alias("feature"), expr.cast("double").alias("value"))
        for i, (name, expr) in enumerate(entries)
    ])
    return filled.select(ID, F.explode(cells).alias("c")).select(ID, "c.position", "c.feature", "c.value")


def all_null(cols: list[str]):
    return reduce(lambda a, b: a & b, [F.col(c).isNull() for c in cols])
