"""Type-1 tables (SCD1): one row per key, overwritten in place, never deleted.

:func:`type1_fold` replays any number of loads at once: given the rows each
load staged (one per key and load time), it keeps the values of the key's last
load, the time of its first load as the create date and the time of the last
load that changed its values as the update date.  :func:`scd1_upsert` applies
a single load to an existing table, as a scheduled refresh does.  Both agree,
including the surrogate keys, which are handed out in (first load, key) order.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.columns import differs, differs_cols, ntz
from ledgerline.operators.history import CREATED, UPDATED
from ledgerline.operators.keys import assign_keys, max_key
from ledgerline.session import scratch_path
from ledgerline.sources.files import write_table

LOAD_TIME = "_load_t"
UNKNOWN_KEY = -9


def type1_fold(staged: DataFrame, keys: list[str], values: list[str], time_col: str = LOAD_TIME) -> DataFrame:
    """Fold per-load rows into one row per key: last values, create and update stamps."""
    w = Window.partitionBy(*keys).orderBy(time_col)
    prev = F.lag(F.struct(*values)).over(w)
    marked = staged.withColumn("_vals", F.struct(*values)).withColumn(
        "_changed", prev.isNotNull() & differs(prev, "_vals", values)
    )
    folded = marked.groupBy(*keys).agg(
        F.min(time_col).alias(CREATED),
        F.max(F.when(F.col("_changed"), F.col(time_col))).alias("_last_change"),
        F.max_by("_vals", time_col).alias("_vals"),
    )
    return folded.select(
        *keys,
        *[F.col("_vals").getField(v).alias(v) for v in values],
        CREATED,
        F.coalesce("_last_change", CREATED).alias(UPDATED),
    )


def with_table_ids(table: DataFrame, keys: list[str], id_col: str, start: int = 0) -> DataFrame:
    """Surrogate keys in (create date, key) order, as successive loads would assign them."""
    numbered = assign_keys(table, [CREATED, *keys], id_col, start)
    return numbered.select(id_col, *table.columns)


def scd1_upsert(
    target: DataFrame,
    staged: DataFrame,
    keys: list[str],
    values: list[str],
    id_col: str,
    load_ts: dt.datetime,
    null_safe: bool = True,
) -> DataFrame:
    """Apply one load: update keys whose values differ, insert new keys, keep the rest.

    The unknown member (negative key) never takes part in the match and is
    carried over as is.  New rows take ids above the highest in use, in key order.
    """
    ts = ntz(load_ts)
    real = target.filter(F.col(id_col) >= 0)
    old = real.select(*keys, *[F.col(c).alias(f"_o_{c}") for c in real.columns if c not in keys], F.lit(True).alias("_in_old"))
    new = staged.select(*keys, *[F.col(v).alias(f"_n_{v}") for v in values])
    j = new.join(old, keys, "left")
    # Only new and changed rows are written here; all others go straight from the old table to the new one.
    moved = j.filter(F.col("_in_old").isNull() | differs_cols(values, "_o_", "_n_", null_safe))
    moved = write_table(moved, scratch_path(target.sparkSession, "changed_rows"))
    cols = target.columns
    changed = moved.filter("_in_old").select(
        *[
            F.col(c) if c in keys
            else F.col(f"_n_{c}").alias(c) if c in values
            else ts.alias(c) if c == UPDATED
            else F.col(f"_o_{c}").alias(c)
            for c in cols
        ]
    )
    kept = target.join(changed.select(id_col), id_col, "left_anti")
    inserted = moved.filter("_in_old IS NULL").select(
        *keys, *[F.col(f"_n_{v}").alias(v) for v in values], ts.alias(CREATED), ts.alias(UPDATED)
    )
    inserted = assign_keys(inserted, list(keys), id_col, max_key(target, id_col))
    return kept.select(*cols).unionByName(changed).unionByName(inserted.select(*cols))


def scd1_start(staged: DataFrame, keys: list[str], values: list[str], id_col: str, load_ts: dt.datetime) -> DataFrame:
    """The table after its first load, whose keys are unique."""
    ts = ntz(load_ts)
    return with_table_ids(staged.select(*keys, *values, ts.alias(CREATED), ts.alias(UPDATED)), keys, id_col)


def unknown_row(template: DataFrame, id_col: str, natural_key: str, stamp, overrides: dict | None = None) -> DataFrame:
    """The unknown member: key -9, natural key 0, text 'N/A', numbers 0, dates and flags NULL."""
    spark = template.sparkSession
    ts = ntz(stamp)
    overrides = overrides or {}
    cols = []
    for f in template.schema.fields:
        name, dtype = f.name, f.dataType.simpleString()
        if name in overrides:
            c = F.lit(overrides[name])
        elif name == id_col:
            c = F.lit(UNKNOWN_KEY)
        elif name == natural_key:
            c = F.lit(0)
        elif name in (CREATED, UPDATED):
            c = ts
        elif dtype == "string":
            c = F.lit("N/A")
        elif dtype.startswith(("decimal", "int", "bigint", "smallint", "double", "float")):
            c = F.lit(0)
        else:
            c = F.lit(None)
        cols.append(c.cast(f.dataType).alias(name))
    return spark.range(1).select(*cols)


def with_unknown(dim: DataFrame, id_col: str, natural_key: str, stamp) -> DataFrame:
    """Add the unknown member unless the table already holds it."""
    return dim.filter(F.col(id_col) != UNKNOWN_KEY).unionByName(unknown_row(dim, id_col, natural_key, stamp))
