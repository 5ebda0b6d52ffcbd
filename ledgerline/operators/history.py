"""Type-2 history (SCD2): versions of keyed rows with validity intervals.

Two ways to the same table:

* :func:`scd2_from_extracts` builds the whole history from every extract in
  one pass: rows are hash-partitioned by key, ordered by extract, and a new
  version starts where the key was absent from the previous extract or any
  value differs (gaps and islands).  No per-extract loop, one shuffle.
* :func:`scd2_merge` applies one more snapshot to an existing history, as a
  scheduled load does: one full outer join of the open rows with the snapshot.

Both give versions ``[_tf_valid_from, _tf_valid_to)`` with ``NULL`` meaning
open; a load at time ``t`` closes changed and vanished keys at ``t`` and opens
new versions at ``t``.
"""

from __future__ import annotations

import datetime as dt

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.columns import differs, differs_cols, ntz
from ledgerline.operators.keys import assign_keys
from ledgerline.session import scratch_path
from ledgerline.sources.files import write_table
from ledgerline.specs import EXTRACTED_AT

VALID_FROM = "_tf_valid_from"
VALID_TO = "_tf_valid_to"
CREATED = "_tf_create_date"
UPDATED = "_tf_update_date"
HISTORY_ID = "_tf_id"


def extract_times(rows: DataFrame, time_col: str = EXTRACTED_AT) -> list:
    """The sorted distinct extract times: one value per whole-table copy."""
    return sorted(r[0] for r in rows.select(time_col).distinct().collect() if r[0] is not None)


def times_array(times: list):
    """The extract times as one array literal, for lookups without a join."""
    return F.array(*[ntz(t) for t in times]) if times else F.array().cast("array<timestamp_ntz>")


def extract_calendar(rows: DataFrame, time_col: str = EXTRACTED_AT, times: list | None = None) -> DataFrame:
    """One row per distinct extract time: its 0-based index and the previous and next time.

    The calendar is a local table of known size, so Spark broadcasts it while it
    is small, and the large side is not shuffled on a column with a handful of values.
    """
    times = sorted(times) if times is not None else extract_times(rows, time_col)
    stamp = pa.timestamp("us")
    data = pa.table({
        time_col: pa.array(times, stamp),
        "_idx": pa.array(range(len(times)), pa.int32()),
        "_prev_t": pa.array([None, *times[:-1]][:len(times)], stamp),
        "_next_t": pa.array([*times[1:], None][:len(times)], stamp),
    })
    schema = f"`{time_col}` timestamp_ntz, _idx int, _prev_t timestamp_ntz, _next_t timestamp_ntz"
    return rows.sparkSession.createDataFrame(data, schema)


def scd2_from_extracts(
    rows: DataFrame, keys: list[str], values: list[str], time_col: str = EXTRACTED_AT, null_safe: bool = True,
    times: list | None = None,
) -> DataFrame:
    """Versions of every key over all extracts in ``rows`` (one row per key and extract).

    A version is a maximal run of consecutive extracts holding the key with
    equal values.  Returns keys, values and the four ``_tf_`` stamps.  The
    extract times are those present in ``rows`` unless ``times`` lists them:
    an extract with no rows at all (which closes every version, as merging an
    empty snapshot does) can only be known that way.
    """
    cal = extract_calendar(rows, time_col, times)
    w = Window.partitionBy(*keys).orderBy("_idx")
    staged = rows.join(cal, time_col).withColumn("_vals", F.struct(*values))
    prev_idx = F.lag("_idx").over(w)
    prev_vals = F.lag("_vals").over(w)
    starts = (
        staged.withColumn(
            "_start",
            (prev_idx.isNull() | (prev_idx != F.col("_idx") - 1) | differs(prev_vals, "_vals", values, null_safe)).cast("int"),
        )
        .withColumn("_version", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    )
    # The window's hash partitioning on the key also serves this aggregate: no second shuffle.
    versions = starts.groupBy(*keys, "_version").agg(
        F.min(time_col).alias(VALID_FROM),
        F.max(F.struct("_idx", "_next_t")).getField("_next_t").alias(VALID_TO),
        F.first("_vals").alias("_vals"),
    )
    return versions.select(
        *keys,
        *[F.col("_vals").getField(v).alias(v) for v in values],
        VALID_FROM,
        VALID_TO,
        F.col(VALID_FROM).alias(CREATED),
        F.coalesce(F.col(VALID_TO), F.col(VALID_FROM)).alias(UPDATED),
    )


def with_history_ids(versions: DataFrame, keys: list[str], start: int = 0) -> DataFrame:
    """Number versions by start time then key, as loads in time order would; ``_tf_id`` first."""
    numbered = assign_keys(versions, [VALID_FROM, *keys], HISTORY_ID, start)
    return numbered.select(HISTORY_ID, *versions.columns)


def current(history: DataFrame) -> DataFrame:
    """Open versions only."""
    return history.filter(F.col(VALID_TO).isNull())


def versions_of(history: DataFrame, key_col: str, wanted: list) -> DataFrame:
    """Every version of the wanted keys, by key then start time."""
    wanted = sorted({k for k in wanted if k is not None})
    return history.filter(F.col(key_col).isin(wanted)).orderBy(key_col, VALID_FROM)


def as_of(history: DataFrame, when: dt.datetime) -> DataFrame:
    """The version of each key whose interval contains ``when``."""
    ts = ntz(when)
    return history.filter((F.col(VALID_FROM) <= ts) & (F.col(VALID_TO).isNull() | (ts < F.col(VALID_TO))))


def latest_stamp(history: DataFrame):
    return history.agg(F.greatest(F.max(VALID_FROM), F.max(VALID_TO))).first()[0]


def scd2_merge(
    history: DataFrame,
    snapshot: DataFrame,
    keys: list[str],
    values: list[str],
    load_ts: dt.datetime,
    null_safe: bool = True,
    close_missing: bool = True,
    validate: bool = True,
) -> DataFrame:
    """Apply one full snapshot to a history at ``load_ts``.

    Closed versions pass through untouched.  Open versions are full-outer
    joined to the snapshot on the key: equal rows stay, changed rows are
    closed at ``load_ts`` and reopened with the new values, keys missing from
    the snapshot are closed, new keys open a version.  New versions take ids
    above the highest in use, in key order.  A ``load_ts`` older than the
    history's newest stamp is refused; re-applying the newest snapshot
    changes nothing.  ``validate`` checks that snapshot keys are unique and
    not NULL (one shuffle of the snapshot); callers whose snapshot is
    deduplicated on the key by construction can skip it.
    """
    stats = history.agg(
        F.greatest(F.max(VALID_FROM), F.max(VALID_TO)).alias("newest"),
        F.max(F.when(F.col(HISTORY_ID) > 0, F.col(HISTORY_ID))).alias("top"),
    ).first()
    newest, top_id = stats["newest"], int(stats["top"] or 0)
    if newest is not None and load_ts < newest:
        raise ValueError(f"load time {load_ts} is older than the history's latest stamp {newest}")
    if validate:
        null_key = " OR ".join(f"`{k}` IS NULL" for k in keys)
        bad = snapshot.groupBy(*keys).count().filter(f"count > 1 OR {null_key}").limit(1).collect()
        if bad:
            raise ValueError("snapshot keys must be unique and not NULL")

    ts = ntz(load_ts)
    open_rows = current(history)
    cur = open_rows.select(*keys, *[F.col(c).alias(f"_o_{c}") for c in open_rows.columns if c not in keys], F.lit(True).alias("_in_old"))
    new = snapshot.select(*keys, *[F.col(v).alias(f"_n_{v}") for v in values], F.lit(True).alias("_in_new"))
    j = cur.join(new, keys, "full_outer")
    in_old = F.coalesce(F.col("_in_old"), F.lit(False))
    in_new = F.coalesce(F.col("_in_new"), F.lit(False))
    changed = in_old & in_new & differs_cols(values, "_o_", "_n_", null_safe)
    close_now = (in_old & ~in_new & F.lit(close_missing)) | changed
    open_now = (in_new & ~in_old) | changed
    # Only versions that close or open are written here; all others go straight from the old history to the new one.
    moved = j.withColumns({"_close": close_now, "_open": open_now}).filter("_close OR _open")
    moved = write_table(moved, scratch_path(history.sparkSession, "changed_versions"))

    old_cols = history.columns
    ended = moved.filter("_close").select(
        *[F.col(c) if c in keys else ts.alias(c) if c in (VALID_TO, UPDATED) else F.col(f"_o_{c}").alias(c) for c in old_cols]
    )
    kept = history.join(ended.select(HISTORY_ID), HISTORY_ID, "left_anti")
    opened = assign_keys(_opened(moved.filter("_open"), keys, {v: F.col(f"_n_{v}") for v in values}, ts), list(keys), HISTORY_ID, top_id)
    return kept.select(*old_cols).unionByName(ended).unionByName(opened.select(*old_cols))


def _opened(rows: DataFrame, keys: list[str], values: dict, ts) -> DataFrame:
    return rows.select(*keys, *[c.alias(v) for v, c in values.items()], ts.alias(VALID_FROM), F.lit(None).cast("timestamp_ntz").alias(VALID_TO),
                       ts.alias(CREATED), ts.alias(UPDATED))


def scd2_start(snapshot: DataFrame, keys: list[str], values: list[str], load_ts: dt.datetime) -> DataFrame:
    """The history after its first load: one open version per row of the snapshot, whose keys are unique."""
    return with_history_ids(_opened(snapshot, keys, {v: F.col(v) for v in values}, ntz(load_ts)), keys)
