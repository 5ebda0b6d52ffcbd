import itertools

import pytest

from ledgerline.ml import comparison
from ledgerline.ml.jobs import read_train


def test_ranking_quality_against_all_pairs(spark):
    rows = [("a", y, p) for y, p in [(1, 0.9), (1, 0.5), (1, 0.5), (0, 0.5), (0, 0.1), (0, 0.95), (1, 0.0)]] + [("b", 1, 0.3), ("b", 1, 0.4)]
    got = {r.model: r.auc for r in comparison.ranking_quality(spark.createDataFrame(rows, "model string, label int, probability double")).collect()}
    true, false = ([p for m, y, p in rows if m == "a" and y == label] for label in (1, 0))
    assert got == {"a": pytest.approx(sum((t > f) + (t == f) / 2 for t, f in itertools.product(true, false)) / len(true) / len(false)), "b": None}
