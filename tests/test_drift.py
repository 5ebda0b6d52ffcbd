import math
import random

import pytest
from oracle import assert_same

from ledgerline.ml import drift


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_drift_matches_sql(spark, request, which):
    root = request.getfixturevalue(which)
    assert_same(drift.run_ml_feature_drift(spark, root), root, drift.FEATURE_DRIFT_SQL)


def plain_gap(train, test):
    key = lambda x: math.inf if math.isnan(x) else x
    share = lambda rows, x: sum(key(r) <= key(x) for r in rows) / len(rows)
    return max(abs(share(train, x) - share(test, x)) for x in [*train, *test])


def test_gap_over_many_partitions_keeps_the_laws(spark):
    draw = random.Random(5)
    train = [(draw.choice([0.0, 0.0, -0.0, draw.gauss(0, 1), math.nan]), "a") for _ in range(400)]
    test = [(draw.choice([0.0, draw.gauss(0.5, 2)]), draw.choice(["a", "A", None])) for _ in range(300)]
    frame = lambda rows: spark.createDataFrame(rows, "x double, c string")
    run = lambda a, b: {r.feature: r.drift for r in drift.feature_drift(frame(a), frame(b), ["x"], ["c"]).collect()}
    there, back = run(train, test), run(test, train)
    assert there["x"] == pytest.approx(plain_gap([x for x, _ in train], [x for x, _ in test]))
    assert there == pytest.approx(back) and 0 < there["c"] < 1
    assert run(train, train) == {"x": 0.0, "c": 0.0}


def test_tables_without_values_have_no_drift(spark):
    full, empty = spark.createDataFrame([(1.0, "a"), (None, "b")], "x double, c string"), spark.createDataFrame([(None, None)], "x double, c string")
    got = {r.feature: r for r in drift.feature_drift(full, empty, ["x"], ["c"]).collect()}
    assert (got["x"].train_missing, got["x"].test_missing, got["x"].drift, got["c"].drift) == (0.5, 1.0, None, None)
    none = {r.feature: r for r in drift.feature_drift(full, empty.limit(0), ["x"], ["c"]).collect()}
    assert (none["x"].test_missing, none["c"].drift) == (None, None)
