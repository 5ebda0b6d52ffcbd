"""Quality rules: robust multivariate outliers among text statistics.

Each document becomes a vector of transformed statistics.  Per language and
source a minimum-covariance-determinant (MCD) estimate gives a centre and
scatter that outliers cannot pull; documents at a large Mahalanobis distance
are rejected.

The estimate runs as Spark aggregations over all documents.  One concentration
step bins the rows of a group by distance and sums moments per bin; the nearest
bins that hold the wanted share of rows give the next estimate.  A group never
reaches one task: only its bins do, whose number is bounded by the range of a
double.  Estimates are written after each step, so Spark knows how small they
are and sends them to the rows.  Two starts are concentrated and the one of
least determinant goes on.
"""

from __future__ import annotations

from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.common import map_texts, materialize
from ledgerline.session import scratch_path
from ledgerline.sources.files import write_table

SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\v\f\r"
STATS_SCHEMA = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, n_lines long"

# The vector, and the least standard deviation of each part that counts as spread.
FEATURES = ["log_words", "log_word_length", "symbol_rate", "duplicate_line_share", "repeated_word_share"]
FLOORS = [0.25, 0.05, 0.1, 0.1, 0.1]
DIM = len(FEATURES)
PAIRS = [(i, j) for i in range(DIM) for j in range(i, DIM)]
SHARE = 0.75  # of a group's rows, the nearest to its centre, that make its estimate
_MODEL = "grp string, n long, start int, centre array<double>, precision array<double>, logdet double"


def _stored(small: DataFrame) -> DataFrame:
    return write_table(small, scratch_path(small.sparkSession, "estimates"))


def text_statistics(text: str) -> tuple[int, ...]:
    """Counts over a whole text; words are runs without ASCII white space."""
    words = text.encode("utf-8", "surrogatepass").split()
    lines = [line for line in text.split("\n") if line.strip(SPACES)]
    windows = list(zip(words, words[1:], words[2:], strict=False))
    repeated = 0
    if len(set(windows)) < len(windows):
        first: dict[tuple, int] = {}
        inside = bytearray(len(words))
        for i, window in enumerate(windows):
            j = first.setdefault(window, i)
            if j != i:
                inside[i:i + 3] = inside[j:j + 3] = b"\1\1\1"
        repeated = sum(inside)
    return (len(words), len(text) - sum(map(text.count, SPACES)), sum(map(text.count, SYMBOLS)),
            len(lines) - len(set(lines)), repeated, len(lines))


def _features() -> Column:
    words, lines = F.greatest("n_words", F.lit(1)), F.greatest("n_lines", F.lit(1))
    return F.array(F.log1p("n_words"), F.log(F.greatest("word_chars", F.lit(1)) / words), F.sqrt(F.col("n_symbols") / words),
                   F.sqrt(F.col("n_dup_lines") / lines), F.sqrt(F.col("n_repeat_words") / words))


def _distance(x: str = "x") -> Column:
    """Squared Mahalanobis distance of a row to the estimate joined to it."""
    d = [F.col(x)[i] - F.col("centre")[i] for i in range(DIM)]
    terms = [F.col("precision")[k] * d[i] * d[j] * (1 if i == j else 2) for k, (i, j) in enumerate(PAIRS)]
    return sum(terms[1:], terms[0])


def _moments(x: list[Column]) -> list[Column]:
    return [F.count(F.lit(1)).alias("n"), F.array(*[F.sum(c) for c in x]).alias("s"),
            F.array(*[F.sum(x[i] * x[j]) for i, j in PAIRS]).alias("q")]


def _estimate(n: float, s: np.ndarray, q: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    mean, cov = s / n, np.zeros((DIM, DIM))
    for k, (i, j) in enumerate(PAIRS):
        cov[i, j] = cov[j, i] = q[k] / n - mean[i] * mean[j]
    return mean, cov


def _row(grp: str, n: int, start: int, centre: np.ndarray, cov: np.ndarray) -> dict:
    cov = cov + np.diag(np.square(FLOORS))
    inverse = np.linalg.inv(cov)
    return {"grp": grp, "n": int(n), "start": start, "centre": centre.tolist(),
            "precision": [float(inverse[i, j]) for i, j in PAIRS], "logdet": float(np.linalg.slogdet(cov)[1])}


def _concentrate(rows: DataFrame, models: DataFrame, share: float) -> DataFrame:
    """One step: re-estimate each model from the nearest ``share`` of its group."""
    binned = rows.join(models.drop("n"), "grp").withColumn("bin", F.floor(16 * F.log2(_distance() + 1e-9)).cast("int"))
    sums = binned.groupBy("grp", "start", "bin").agg(*_moments([F.col("x")[i] for i in range(DIM)]))

    def fit(key: tuple, bins: pd.DataFrame) -> pd.DataFrame:
        bins = bins.sort_values("bin")
        total = bins.n.cumsum().to_numpy()
        upto = int(np.searchsorted(total, share * total[-1])) + 1
        centre, cov = _estimate(total[upto - 1], np.sum(bins.s.tolist()[:upto], 0), np.sum(bins.q.tolist()[:upto], 0))
        # The inner share of a normal cloud is too narrow: widen it to the whole.
        return pd.DataFrame([_row(key[0], total[-1], int(key[1]), centre, cov / _inner_variance(share))])

    return _stored(sums.groupBy("grp", "start").applyInPandas(fit, _MODEL))


def distance_limit(n: Column, tail: float) -> Column:
    """The squared distance that a share ``tail`` of normal rows exceeds, for an estimate of ``n`` rows.

    An F quantile by Paulson's approximation; with many rows, the chi-squared
    one.  Estimates of few rows are uncertain, so the limit grows, and is null
    where they can prove no outlier.
    """
    z, used = NormalDist().inv_cdf(1 - tail), n * SHARE
    free = used - DIM + 1
    v, w = 2 / (9 * free), 2 / (9 * DIM)
    a, b, c = (1 - v) * (1 - v) - z * z * v, (1 - v) * (1 - w), (1 - w) ** 2 - z * z * w
    return F.when((free > 0) & (a > 0), DIM * used / free * F.pow((b + F.sqrt(b * b - a * c)) / a, F.lit(3)))


def _inner_variance(share: float) -> float:
    """Variance left per axis when only the nearest ``share`` of a normal cloud is kept."""
    draws = np.sort(np.random.default_rng(0).chisquare(DIM, 20_000))
    return float(draws[: int(share * len(draws))].mean() / DIM)


def mcd_outliers(vectors: DataFrame, share: float = SHARE, steps: int = 5) -> DataFrame:
    """Add ``distance`` (squared, robust) and the group's row count ``n`` to rows with ``grp`` and a vector ``x``."""
    axes = [F.col("x")[i] for i in range(DIM)]
    quantiles = _stored(vectors.groupBy("grp").agg(
        F.array(*[F.percentile_approx(c, F.lit([0.25, 0.5, 0.75]), F.lit(1000)) for c in axes]).alias("quartiles")))
    scaled = vectors.join(quantiles, "grp")
    squashed = [F.tanh((axes[i] - F.col("quartiles")[i][1])
                       / F.greatest((F.col("quartiles")[i][2] - F.col("quartiles")[i][0]) / 1.349, F.lit(FLOORS[i])))
                for i in range(DIM)]
    seeds = scaled.groupBy("grp").agg(F.first("quartiles").alias("quartiles"), *_moments(squashed))

    def begin(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        seed = rows.iloc[0]
        low, centre, high = np.array(seed.quartiles.tolist()).T
        scale = np.maximum((high - low) / 1.349, FLOORS)
        _, cov = _estimate(seed.n, np.array(seed.s), np.array(seed.q))
        deviation = np.sqrt(np.maximum(np.diag(cov), 1e-6))
        return pd.DataFrame([_row(key[0], seed.n, 0, centre, np.diag(scale**2)),
                             _row(key[0], seed.n, 1, centre, (cov / np.outer(deviation, deviation)) * np.outer(scale, scale))])

    models = _stored(seeds.groupBy("grp").applyInPandas(begin, _MODEL))
    for _ in range(2):
        models = _concentrate(vectors, models, share)
    models = _stored(models.groupBy("grp").agg(F.min_by(F.struct("n", "start", "centre", "precision", "logdet"), F.struct("logdet", "start")).alias("m"))
                     .select("grp", "m.*"))
    for _ in range(steps - 2):
        models = _concentrate(vectors, models, share)
    return vectors.join(models, "grp", "left").withColumn("distance", _distance()).drop("start", "centre", "precision", "logdet")


def quality_rules(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", groups: tuple[str, ...] = ("lang", "source"),
                  min_group: int = 200, tail: float = 1e-6) -> DataFrame:
    """Judge every document by its statistics; one row per input row.

    ``base_failed``: under 50 words, or over half of them in repeated
    three-word windows.  Others are kept unless their distance lies beyond the
    ``1 - tail`` quantile.  The estimate leaves base failures out.  Groups
    under ``min_group`` rows are pooled by the first group column, then
    altogether; a pool still smaller than that is judged by the estimate of all
    documents.  Null groups are groups of their own; null texts are empty.
    """
    keyed = docs.select(F.struct(F.col(id_col).alias("id"), *[F.col(g).cast("string").alias(f"g{i}") for i, g in enumerate(groups)]).alias("key"), text_col)
    stats = materialize(map_texts(keyed, "key", text_col, STATS_SCHEMA, lambda: text_statistics)
                        .withColumn("base_failed", (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words")))
                        .withColumn("x", _features()))
    # JSON leaves null fields out, so a null and the text "null" differ.
    fine, coarse = F.to_json(F.struct(*[f"key.g{i}" for i in range(len(groups))])), F.to_json(F.struct("key.g0"))
    named = stats.withColumns({"fine": fine, "coarse": F.concat(F.lit("all "), coarse)})
    sound = named.where(~F.col("base_failed"))
    sizes = sound.groupBy("fine", "coarse").agg(F.count(F.lit(1)).alias("n"))
    small = sizes.where(F.col("n") < min_group).groupBy("coarse").agg(F.sum("n").alias("pooled"))
    levels = _stored(sizes.join(small, "coarse", "left").select(
        "fine", "n", F.when(F.col("n") >= min_group, F.col("fine")).when(F.col("pooled") >= min_group, F.col("coarse")).otherwise("all").alias("own")))
    left_over = levels.where("own = 'all'").agg(F.sum("n")).first()[0] or 0
    # A row counts in its own pool, and in that of all documents if one is needed.
    pools = F.array_distinct(F.array("own", F.lit("all"))) if 0 < left_over < min_group else F.array("own")
    vectors = materialize(sound.join(levels.drop("n"), "fine").select("key", "x", "own", F.explode(pools).alias("grp")))
    far = mcd_outliers(vectors).where((F.col("own") == F.col("grp")) & (F.col("distance") > distance_limit(F.col("n"), tail)))
    rejected = far.groupBy("key").agg(F.max("distance").alias("outlier_distance"))
    return stats.join(rejected, stats.key.eqNullSafe(rejected.key), "left").select(
        stats.key["id"].alias(id_col), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & F.col("outlier_distance").isNull()).alias("kept"), "outlier_distance")


def run_quality_rules(spark: SparkSession, root: str) -> DataFrame:
    return quality_rules(spark.read.parquet(f"{root}/documents.parquet"))
