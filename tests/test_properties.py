"""Random extract sequences: the Spark history operators against a plain-Python model."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerline.operators.history import scd2_from_extracts, scd2_merge, with_history_ids
from ledgerline.operators.type1 import type1_fold

TIMES = [dt.datetime(2024, m, 1) for m in range(1, 6)]
SCHEMA = "k bigint, v string, w bigint, extracted_at timestamp_ntz"

extract = st.dictionaries(st.integers(1, 6), st.tuples(st.sampled_from(["a", "b", None]), st.sampled_from([1, 2, None])), max_size=6)
extracts = st.lists(extract, min_size=1, max_size=5)


def model_history(seq):
    """Versions as (k, v, w, from, to) by walking the extracts in order."""
    out, open_rows = [], {}
    for t, snap in zip(TIMES, seq):
        for k in list(open_rows):
            if k not in snap or snap[k] != open_rows[k][0]:
                vals, start = open_rows.pop(k)
                out.append((k, *vals, start, t))
        for k, vals in snap.items():
            if k not in open_rows:
                open_rows[k] = (vals, t)
    out += [(k, *vals, start, None) for k, (vals, start) in open_rows.items()]
    return sorted(out, key=repr)


def rows_for(seq):
    return [(k, v, w, t) for t, snap in zip(TIMES, seq) for k, (v, w) in snap.items()]


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(extracts)
def test_history_matches_model_and_laws(spark, seq):
    rows = spark.createDataFrame(rows_for(seq), SCHEMA)
    h = scd2_from_extracts(rows, ["k"], ["v", "w"], times=TIMES[:len(seq)])
    got = sorted(((r.k, r.v, r.w, r._tf_valid_from, r._tf_valid_to) for r in h.collect()), key=repr)
    assert got == model_history(seq)
    opened = [r for r in got if r[4] is None]
    assert len({r[0] for r in opened}) == len(opened)  # at most one open version per key
    last = seq[-1]
    assert {(r[0], r[1], r[2]) for r in opened} == {(k, *v) for k, v in last.items()}  # open rows equal the last extract


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(extracts)
def test_merges_equal_one_pass_and_rerun_changes_nothing(spark, seq):
    rows = spark.createDataFrame(rows_for(seq), SCHEMA)
    bulk = with_history_ids(scd2_from_extracts(rows, ["k"], ["v", "w"], times=TIMES[:len(seq)]), ["k"])
    first = rows.filter(F.col("extracted_at") == TIMES[0])
    hist = with_history_ids(scd2_from_extracts(first, ["k"], ["v", "w"], times=TIMES[:1]), ["k"]).checkpoint()
    for t in TIMES[1:len(seq)]:
        snap = rows.filter(F.col("extracted_at") == t).drop("extracted_at")
        hist = scd2_merge(hist, snap, ["k"], ["v", "w"], t).checkpoint()
    again = scd2_merge(hist, rows.filter(F.col("extracted_at") == TIMES[len(seq) - 1]).drop("extracted_at"),
                       ["k"], ["v", "w"], TIMES[len(seq) - 1])
    assert sorted(hist.collect()) == sorted(bulk.collect())
    assert sorted(again.collect()) == sorted(hist.collect())
    ids = [r._tf_id for r in bulk.collect()]
    assert sorted(ids) == list(range(1, len(ids) + 1))


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(extracts)
def test_type1_fold_matches_model(spark, seq):
    rows = spark.createDataFrame(rows_for(seq), SCHEMA).withColumnRenamed("extracted_at", "_load_t")
    got = {r.k: (r.v, r.w, r._tf_create_date, r._tf_update_date) for r in type1_fold(rows, ["k"], ["v", "w"]).collect()}
    want, last_vals = {}, {}
    for t, snap in zip(TIMES, seq):
        for k, vals in snap.items():
            if k not in want:
                want[k] = [vals, t, t]
            elif last_vals[k] != vals:
                want[k][0], want[k][2] = vals, t
            last_vals[k] = vals
    assert got == {k: (*v[0], v[1], v[2]) for k, v in want.items()}
