import datetime as dt
from pathlib import Path

from pyspark.sql import functions as F

from ledgerline.functions.columns import cast_or, date_key, ntz, trim_columns
from ledgerline.operators.history import scd2_merge, scd2_start
from ledgerline.operators.keys import assign_keys
from ledgerline.operators.rows import delete_where, diff, lookup_key, update_where
from ledgerline.operators.type1 import scd1_start, scd1_upsert, type1_fold, with_table_ids
from ledgerline.session import checkpoint_dir


def test_update_and_delete_where(spark):
    # made-up addresses for the test
    df = spark.createDataFrame([(1105, "Bothell", "98011"), (7, "Surrey", "V3T"), (8, None, "x")],
                               "address_id bigint, city string, postal_code string")
    up = update_where(df, F.col("city") == "Bothell", {"postal_code": F.lit("12345"), "address_id": F.col("address_id") + 10278})
    assert {(r.address_id, r.postal_code) for r in up.collect()} == {(11383, "12345"), (7, "V3T"), (8, "x")}
    kept = delete_where(df, F.col("city") == "Surrey")
    assert {r.address_id for r in kept.collect()} == {1105, 8}  # the NULL city row stays


def test_diff_classes(spark):
    a = spark.createDataFrame([(1, "a"), (2, None), (3, "c")], "k int, v string")
    b = spark.createDataFrame([(1, "a"), (2, "b"), (4, "d")], "k int, v string")
    got = {r.k: r.change for r in diff(a, b, ["k"], ["v"]).collect()}
    assert got == {1: "unchanged", 2: "changed", 3: "deleted", 4: "new"}
    loose = {r.k: r.change for r in diff(a, b, ["k"], ["v"], null_safe=False).collect()}
    assert loose[2] == "unchanged"


def test_lookup_key_misses_go_to_unknown(spark):
    dim = spark.createDataFrame([(-9, 0), (1, 10), (2, 20)], "_tf_dim_customer_id bigint, cust_customer_id bigint")
    facts = spark.createDataFrame([(100, 10), (101, 20), (102, 30), (103, None), (104, 0)], "id int, customer_id bigint")
    live = spark.createDataFrame([(10,)], "customer_id bigint")
    got = {r.id: r.k for r in lookup_key(facts, "customer_id", dim, "cust_customer_id", "_tf_dim_customer_id", "k", live, "customer_id").collect()}
    assert got == {100: 1, 101: -9, 102: -9, 103: -9, 104: -9}


def test_cast_or_trim_and_date_key(spark):
    df = spark.createDataFrame([("12", " en    ", dt.datetime(2024, 2, 29, 13))], "a string, c string, d timestamp_ntz")
    r = df.select(cast_or("a", "int", 0).alias("a"), cast_or(F.lit("x"), "int", 0).alias("b"), date_key("d").alias("k")).first()
    assert (r.a, r.b, r.k) == (12, 0, 20240229)
    assert trim_columns(df, ["c"]).first().c == "en"
    assert df.select(ntz(dt.datetime(2024, 9, 1, 3)).alias("t")).first().t == dt.datetime(2024, 9, 1, 3)


def test_assign_keys_dense_and_partition_independent(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7 % 5000).alias("k"))
    a = assign_keys(df.repartition(13), ["k"], "sk")
    b = assign_keys(df.repartition(3), ["k"], "sk", start=0)
    assert sorted((r.k, r.sk) for r in a.collect()) == sorted((r.k, r.sk) for r in b.collect())
    assert sorted(r.sk for r in a.collect()) == list(range(1, 5001))
    c = assign_keys(df, ["k"], "sk", start=100)
    assert c.agg(F.min("sk"), F.max("sk")).first() == (101, 5100)


def test_fold_equals_upserts(spark):
    t1, t2, t3 = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1), dt.datetime(2024, 3, 1)
    staged = spark.createDataFrame(
        [(1, "a", t1), (2, "b", t1), (1, "a", t2), (3, "c", t2), (1, "z", t3), (2, None, t3)],
        "k bigint, v string, _load_t timestamp_ntz")
    folded = with_table_ids(type1_fold(staged, ["k"], ["v"]), ["k"], "id")
    got = {r.k: (r.id, r.v, r._tf_create_date, r._tf_update_date) for r in folded.collect()}
    assert got == {1: (1, "z", t1, t3), 2: (2, None, t1, t3), 3: (3, "c", t2, t2)}
    table = None
    for t in (t1, t2, t3):
        load = staged.filter(F.col("_load_t") == t).drop("_load_t")
        if table is None:
            table = with_table_ids(type1_fold(staged.filter(F.col("_load_t") == t), ["k"], ["v"]), ["k"], "id")
        else:
            table = scd1_upsert(table, load, ["k"], ["v"], "id", t).checkpoint()
    assert {r.k: (r.id, r.v, r._tf_create_date, r._tf_update_date) for r in table.collect()} == got


def test_merging_a_load_stores_only_changed_rows_on_the_way(spark):
    folder = Path(checkpoint_dir(spark).removeprefix("file:"))
    stored = lambda: sum(f.stat().st_size for f in folder.rglob("*") if f.is_file())
    first, second = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)
    rows = spark.range(50_000).select(F.col("id").alias("k"), F.sha2(F.col("id").cast("string"), 256).alias("v")).localCheckpoint()
    changed = rows.where("k > 0").withColumn("v", F.when(F.col("k") == 7, "new").otherwise(F.col("v")))
    history = scd2_start(rows, ["k"], ["v"], first).localCheckpoint()
    table = scd1_start(rows, ["k"], ["v"], "id", first).localCheckpoint()
    before = stored()
    merged = scd2_merge(history, changed, ["k"], ["v"], second)
    upserted = scd1_upsert(table, changed, ["k"], ["v"], "id", second)
    assert stored() - before < 100_000  # all rows take megabytes
    assert merged.count() == 50_001 and merged.where("_tf_valid_to IS NULL").count() == 49_999
    assert upserted.count() == 50_000 and upserted.where("v = 'new'").select("k", "id").collect() == [(7, 8)]
