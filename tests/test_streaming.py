import os

from oracle import assert_same, rows_of

from ledgerline import specs
from ledgerline.plans import silver
from ledgerline.streaming import order_history, order_line_changes, revenue


def _split_landing(spark, root, out, spec, order):
    """Lay one landed table out as one file per extract, in the given landing order."""
    import pyarrow.compute as pc
    import pyarrow.parquet as pq

    table = pq.read_table(os.path.join(root, f"{spec.landed}.parquet"))
    times = sorted(set(table.column("extracted_at").to_pylist()))
    folder = os.path.join(out, f"{spec.landed}.parquet")
    os.makedirs(folder, exist_ok=True)
    for i, idx in enumerate(order):
        part = table.filter(pc.equal(table.column("extracted_at"), times[idx]))
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(part, path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))  # landing order = file order
    return out


def test_history_stream_with_late_extract_and_restart(spark, tiny, workdir):
    spec = specs.ORDER_HEADER
    landed = _split_landing(spark, tiny, f"{workdir}/landed", spec, [0, 1, 3, 2])  # the third extract lands last
    state = f"{workdir}/state"
    first = order_history.maintain_order_history(spark, landed, state, max_files_per_trigger=1)
    bulk = silver.build_silver(spark, tiny, spec)
    assert sorted(rows_of(first)) == sorted(rows_of(bulk))
    again = order_history.maintain_order_history(spark, landed, state, max_files_per_trigger=1)  # restart: nothing new
    assert sorted(rows_of(again)) == sorted(rows_of(bulk))


def test_history_stream_in_order_batches_merge_incrementally(spark, tiny, workdir):
    spec = specs.ORDER_HEADER
    landed = _split_landing(spark, tiny, f"{workdir}/landed_in_order", spec, [0, 1, 2, 3])
    out = order_history.maintain_order_history(spark, landed, f"{workdir}/state2", max_files_per_trigger=1)
    assert sorted(rows_of(out)) == sorted(rows_of(silver.build_silver(spark, tiny, spec)))


def test_line_change_feed_in_batches(spark, tiny, workdir):
    landed = _split_landing(spark, tiny, f"{workdir}/landed_lines", specs.ORDER_DETAIL, [0, 2, 1, 3])
    out = order_line_changes.stream_line_changes(spark, landed, f"{workdir}/feed2", max_files_per_trigger=1)
    assert_same(out, tiny, order_line_changes.ORDER_LINE_CHANGES_SQL)


def test_line_change_feed_matches_sql(spark, tiny, workdir):
    out = order_line_changes.stream_line_changes(spark, tiny, f"{workdir}/feed")
    assert_same(out, tiny, order_line_changes.ORDER_LINE_CHANGES_SQL)
    again = order_line_changes.stream_line_changes(spark, tiny, f"{workdir}/feed")
    assert again.count() == out.count()


def test_revenue_reflects_newest_extract_even_when_an_older_lands_last(spark, tiny, workdir):
    import shutil
    landed = _split_landing(spark, tiny, f"{workdir}/landed2", specs.ORDER_DETAIL, [0, 1, 3, 2])
    for s in specs.SOURCES:
        if s is not specs.ORDER_DETAIL:
            shutil.copy(os.path.join(tiny, f"{s.landed}.parquet"), os.path.join(landed, f"{s.landed}.parquet"))
    out = revenue.stream_revenue(spark, landed, f"{workdir}/rev", max_files_per_trigger=1)
    assert_same(out, tiny, revenue.STREAM_REVENUE_BY_CATEGORY_SQL)
