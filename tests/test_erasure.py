"""Erasing deleted customers: every version, only theirs, and safe to stop and repeat."""
import pytest
from oracle import assert_same, rows_of

from ledgerline.plans import erasure, warehouse

PERSONAL = ["first_name", "last_name", "email_address", "password_hash", "password_salt", "title", "middle_name", "suffix", "company_name", "phone"]
HIDDEN = ["REDACTED"] * 5 + [None] * 5


@pytest.mark.parametrize("which", ["tiny", "odd", "sf001"])
def test_history_matches_sql(spark, request, which):
    root = request.getfixturevalue(which)
    assert_same(erasure.run_customer_erasure(spark, root), root, erasure.CUSTOMER_ERASURE_SQL)


def test_only_customers_without_an_open_version_are_erased(spark):
    # Made-up people: 1 stayed, 2 was deleted after a change, 3 came back, 4 was deleted and had no e-mail.
    versions = [(1, "Ann", "a@x", 1, None), (2, "Bob", "b@x", 1, 2), (2, "Rob", "b@x", 2, 3), (3, "Cy", "c@x", 1, 2), (3, "Cy", "c@x", 3, None), (4, None, None, 1, 2)]
    history = spark.createDataFrame(versions, "customer_id long, first_name string, email_address string, _tf_valid_from int, _tf_valid_to int")
    erased, touched = erasure.erase_history(history)
    want = [(c, "REDACTED", "REDACTED", start, end) if c in (2, 4) else (c, name, mail, start, end) for c, name, mail, start, end in versions]
    assert sorted(map(tuple, erased.collect()), key=str) == sorted(want, key=str)
    assert touched.count() == 3 and erasure.erase_history(erased)[1].isEmpty()

    members = [(-9, 2, "N/A", "N/A"), (1, 1, "Ann", "Ltd"), (2, 2, "Rob", "Ltd"), (3, 3, "Cy", "N/A"), (4, 4, "N/A", "N/A")]
    dimension = spark.createDataFrame(members, "_tf_dim_customer_id long, cust_customer_id long, cust_first_name string, cust_company_name string")
    erased, touched = erasure.erase_dimension(dimension, history)
    assert sorted(map(tuple, erased.collect())) == [(k, c, "REDACTED", "N/A") if k in (2, 4) else (k, c, name, firm) for k, c, name, firm in members]
    assert touched.count() == 2 and erasure.erase_dimension(erased, history)[1].isEmpty()


def test_warehouse_erasure_survives_a_stop_a_rerun_and_later_loads(spark, tiny, workdir, monkeypatch):
    warehouse.apply_landed(spark, tiny, workdir, stop_after=3)
    before = {name: sorted(rows_of(table), key=str) for name, table in warehouse.load_tables(spark, workdir).items()}
    read = lambda name: sorted(rows_of(warehouse.load_tables(spark, workdir)[name]), key=str)

    with monkeypatch.context() as broken:  # stopped after the tables were written, before they took their place
        broken.setattr(type(spark), "createDataFrame", lambda *_: (_ for _ in ()).throw(OSError("stopped")))
        with pytest.raises(OSError, match="stopped"):
            erasure.erase_deleted_customers(spark, workdir)
    assert read("silver_customer") == before["silver_customer"] and read("dim_customer") == before["dim_customer"]

    assert erasure.erase_deleted_customers(spark, workdir)
    history = warehouse.load_tables(spark, workdir)["silver_customer"]
    still = {r.customer_id for r in history.where("_tf_valid_to is null").collect()}
    gone = [r for r in history.collect() if r.customer_id not in still]
    assert gone and all([r[c] for c in PERSONAL] == HIDDEN for r in gone)
    after = read("silver_customer")
    assert not erasure.erase_deleted_customers(spark, workdir) and read("silver_customer") == after
    for name in set(before) - {"silver_customer", "dim_customer"}:
        assert read(name) == before[name]

    warehouse.incremental_load(spark, tiny, workdir)
    later = warehouse.load_tables(spark, workdir)["silver_customer"].where("_tf_valid_to <= '2024-11-30'")
    ids = {r.customer_id for r in gone}
    kept = [r for r in later.collect() if r.customer_id in ids]
    assert len(kept) == len(gone) and all([r[c] for c in PERSONAL] == HIDDEN for r in kept)
