"""Surrogate keys: dense, ordered, partition-independent bigints.

A global ``row_number()`` runs in one task and ``monotonically_increasing_id``
alone leaves gaps that depend on partitioning.  Instead the rows are range
partitioned on the ordering columns and written once to the shared scratch
folder, so a lost executor cannot renumber them.  Each partition's row
count gives its offset; a row's key is ``start + offset + position``.  Only
one small row per partition ever reaches a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.session import scratch_path
from ledgerline.sources.files import write_table

_POS_BITS = 33  # monotonically_increasing_id keeps the row position in its low 33 bits


def assign_keys(df: DataFrame, order_by: list[str | Column], key_col: str, start: int = 0) -> DataFrame:
    """Add ``key_col`` = start + 1, start + 2, ... following ``order_by``.

    ``order_by`` must be a total order (end it with unique columns) for the
    keys to be reproducible.
    """
    order = [F.col(c) if isinstance(c, str) else c for c in order_by]
    placed = df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_lk_pos", F.monotonically_increasing_id())
    staged = write_table(placed, scratch_path(df.sparkSession, "numbered"))
    part = F.shiftright(F.col("_lk_pos"), _POS_BITS)
    counts = staged.groupBy(part.alias("_lk_part")).agg(F.count(F.lit(1)).alias("_lk_n"))
    # One row per partition: a single-task window here is bounded by the partition count.
    before = Window.orderBy("_lk_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_lk_part", F.coalesce(F.sum("_lk_n").over(before), F.lit(0)).alias("_lk_offset"))
    local = F.col("_lk_pos").bitwiseAND(F.lit((1 << _POS_BITS) - 1))
    return (
        staged.join(F.broadcast(offsets), part == F.col("_lk_part"))
        .withColumn(key_col, (F.lit(start) + F.col("_lk_offset") + local + F.lit(1)).cast("bigint"))
        .drop("_lk_pos", "_lk_part", "_lk_offset")
    )


def max_key(df: DataFrame, key_col: str) -> int:
    """Highest key in use, ignoring the negative unknown-member key; 0 if none."""
    value = df.agg(F.max(F.when(F.col(key_col) > 0, F.col(key_col)))).first()[0]
    return int(value or 0)
