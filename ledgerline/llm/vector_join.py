"""Exact near-duplicate links among embeddings by a metric range join.

Unit vectors at cosine c are sqrt(2 - 2c) apart, so the join looks for pairs
within that radius.  Pivots split the vectors of a label into cells, one per
nearest pivot.  By the triangle inequality a vector is copied to another cell only if a
member of that cell can lie within the radius.  Each cell then finds all
links of its own members by itself; large cells are dealt out as pairs of blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.common import materialize
from ledgerline.operators.components import connected_components

BLOCK = 2048  # most vectors of either side that one comparison holds


def _comparable(vector: Column) -> Column:
    sound = F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))), F.lit(False)))
    return F.coalesce(sound & F.exists(vector, lambda x: x != 0), F.lit(False))


def _unit(rows: pd.Series) -> np.ndarray:
    x = np.array(rows.tolist(), np.float64)
    x /= np.abs(x).max(1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _pivots(vectors: DataFrame, most: int) -> dict[tuple, np.ndarray]:
    """About sqrt(n) / 8 vectors of each label by hash, at most ``most`` in all; they decide speed, not results."""
    sizes = vectors.groupBy("label", "dim").agg(F.count(F.lit(1)).alias("size")).where("size >= 256")
    chance = F.pmod(F.xxhash64("first"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    chosen = vectors.join(sizes, ["label", "dim"]).where(chance < 1 / (8 * F.sqrt("size")))
    rows = chosen.orderBy(F.xxhash64("first"), "first").limit(most).select("label", "dim", "vector").toPandas()
    return {key: _unit(part.vector) for key, part in rows.groupby(["label", "dim"])}


def _place(vectors: DataFrame, pivots: dict[tuple, np.ndarray], radius: float) -> DataFrame:
    """Rows of each cell: its members (``home``) and the vectors that may link with one."""
    shared = vectors.sparkSession.sparkContext.broadcast(pivots)

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for key, rows in batch.groupby(["label", "dim"]):
                points = shared.value.get(key)
                if points is None:
                    yield rows.assign(cell=0, home=True)
                    continue
                away = np.sqrt(np.maximum(2 - 2 * _unit(rows.vector) @ points.T, 0))
                home = away.argmin(1)
                near = away[np.arange(len(rows)), home][:, None]
                between = np.linalg.norm(points[home][:, None] - points[None], axis=2)
                # Distance to the plane between two pivots: the sharper form for Euclidean distances.
                beyond = (away**2 - near**2) / np.maximum(2 * between, 1e-12)
                inside = (away <= near + 2 * radius) & (beyond <= radius)
                inside[np.arange(len(rows)), home] = True
                at, cell = np.nonzero(inside)
                yield rows.iloc[at].assign(cell=cell, home=home[at] == cell)

    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in vectors.schema)
    return vectors.mapInPandas(place, f"{columns}, cell long, home boolean")


def _compare(threshold: float):
    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        mine, others = rows[rows.home], rows[~rows.home]
        ids = np.r_[mine["first"].to_numpy(), others["first"].to_numpy()]
        if mine.empty or others.empty:
            return pd.DataFrame({"id": [], "links": [], "root": []})
        linked = _unit(mine.vector) @ _unit(others.vector).T >= threshold
        linked &= mine["first"].to_numpy()[:, None] != others["first"].to_numpy()[None]
        links = linked @ others["copies"].to_numpy()
        # Join linked vectors into trees: as connected as all links, but one row a vector.
        roots = ids.copy()
        for i in np.flatnonzero(links):
            touched = np.unique(np.r_[roots[i], roots[len(mine) + np.flatnonzero(linked[i])]])
            if len(touched) > 1:
                roots[np.isin(roots, touched)] = touched[0]
        found = pd.DataFrame({"id": ids, "links": np.r_[links, np.zeros(len(others), np.int64)], "root": roots})
        return found[(found.links > 0) | (found.id != found.root)]

    return compare


def embedding_links(embeddings: DataFrame, threshold: float = 0.98, max_pivots: int = 2048) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` of every row.

    Vectors link within a label at a cosine of at least ``threshold``, in
    double precision.  Null labels, and vectors that are null, empty, zero or
    hold null or non-finite parts, link with nothing; nor do vectors of
    different length.  Equal vectors are compared once and counted in full.
    """
    rows = embeddings.select("vec_id", F.col("label"), F.col("embedding").alias("vector")).withColumn("ok", _comparable(F.col("vector")) & F.col("label").isNotNull())
    sound = rows.where("ok")
    distinct = materialize(sound.groupBy("label", "vector").agg(F.min("vec_id").alias("first"), F.count(F.lit(1)).alias("copies")).withColumn("dim", F.size("vector")))
    placed = materialize(_place(distinct, _pivots(distinct, max_pivots), float(np.sqrt(2 - 2 * threshold)) + 1e-9))
    cell = ["label", "dim", "cell"]
    sizes = placed.groupBy(*cell).agg(F.ceil(F.count_if("home") / BLOCK).alias("home_blocks"), F.ceil(F.count(F.lit(1)) / BLOCK).alias("all_blocks"))
    dealt = placed.join(sizes, cell)
    block = lambda n: F.pmod(F.xxhash64("first"), F.greatest(F.col(n), F.lit(1)))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.greatest(F.col(n), F.lit(1)) - 1))
    left = dealt.where("home").select(*cell, "first", "copies", "vector", "home", block("home_blocks").alias("a"), every("all_blocks").alias("b"))
    right = dealt.select(*cell, "first", "copies", "vector", F.lit(False).alias("home"), every("home_blocks").alias("a"), block("all_blocks").alias("b"))
    found = materialize(left.unionByName(right).groupBy(*cell, "a", "b").applyInPandas(_compare(threshold), "id long, links long, root long"))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    groups = connected_components(found, "id", "root")
    named = distinct.join(links, distinct["first"] == links["id"], "left").join(groups, distinct["first"] == groups["node"], "left").select(
        "label", "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "first").alias("component_id"))
    joined = sound.join(named, ["label", "vector"]).select("vec_id", "n_links", "component_id")
    alone = rows.where("not ok").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return joined.unionByName(alone).withColumn("kept", F.col("vec_id") == F.col("component_id"))


def run_embedding_links(spark: SparkSession, root: str) -> DataFrame:
    return embedding_links(spark.read.parquet(f"{root}/embeddings.parquet"))
