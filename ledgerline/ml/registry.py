"""A file-based model registry: models saved by name and version with their run facts.

Layout under a registry root (a shared folder): ``<root>/<name>/<version>/model``
holds the ``PipelineModel`` and ``<root>/<name>/<version>/facts`` a one-row
Parquet table of run facts.  A version folder is written once and never
replaced; a new save takes the next version number.
"""

from __future__ import annotations

import os

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

MODEL_NAME = "decision_tree_model"
TAG = "Simple Decision Tree Classifier"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def versions(spark: SparkSession, root: str, name: str, complete: bool = True) -> list[int]:
    """Saved versions; with ``complete=False`` also those whose save stopped half-way."""
    fs, p = _fs(spark, f"{root.rstrip('/')}/{name}")
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        last = st.getPath().getName()
        if last.isdigit() and (not complete or fs.exists(st.getPath().suffix("/facts/_SUCCESS"))):
            out.append(int(last))
    return sorted(out)


def model_path(root: str, name: str, version: int) -> str:
    return os.path.join(root.rstrip("/"), name, str(version), "model")


def facts_path(root: str, name: str, version: int) -> str:
    return os.path.join(root.rstrip("/"), name, str(version), "facts")


def register(spark: SparkSession, model: PipelineModel, root: str, name: str, facts: dict) -> DataFrame:
    """Save the model as the next version and its run facts beside it (facts last, as the commit mark)."""
    version = (versions(spark, root, name, complete=False) or [0])[-1] + 1
    model.write().save(model_path(root, name, version))
    row = {"model_name": name, "model_version": version, **facts}
    schema = ("model_name string, model_version int, max_depth int, min_split_fraction double, min_leaf_fraction double, "
              "cv_accuracy double, tag string, input_columns string, output_column string")
    df = spark.createDataFrame([tuple(row.get(f.split()[0]) for f in schema.split(", "))], schema)
    df.coalesce(1).write.mode("errorifexists").parquet(facts_path(root, name, version))
    return spark.read.parquet(facts_path(root, name, version))


def load(spark: SparkSession, root: str, name: str, version: int | None = None) -> PipelineModel:
    """Load a model by name and version; the latest version when none is given."""
    found = versions(spark, root, name)
    if not found:
        raise FileNotFoundError(f"no saved versions of {name} under {root}")
    return PipelineModel.load(model_path(root, name, version or found[-1]))
