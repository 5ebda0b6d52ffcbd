"""Look up rows by a key that a few values dominate."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MOST_HOT_KEYS = 1000


def join_spread(rows: DataFrame, lookup: DataFrame, key: str, spread_by: str, slices: int = 32, counted: DataFrame | None = None) -> DataFrame:
    """Left join ``rows`` with ``lookup`` (one row per ``key``), without sending a hot key's rows to one task.

    Keys that hold more than a thousandth of all rows, fewer than a thousand,
    are dealt into ``slices`` by a hash of the column ``spread_by``, and their
    lookup rows are copied to every slice.  ``counted`` may name a cheaper table
    with the same keys to count them in.  A ``lookup`` that Spark knows to be small
    is broadcast, and ``rows`` then stay partitioned as they are.
    """
    counted = rows if counted is None else counted
    counts = counted.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    total = counted.count()
    # Hashes stand for keys of any type; both sides hash the type that ``rows`` has.
    code = F.xxhash64(F.col(key).try_cast(rows.schema[key].dataType))
    hot = code.isin([r[0] for r in counts.where(F.col("_n") > total / MOST_HOT_KEYS).select(code).collect()])
    dealt = rows.withColumn("_slice", F.when(hot, F.pmod(F.xxhash64(spread_by), F.lit(slices))).otherwise(0).cast("int"))
    copied = lookup.withColumn("_slice", F.explode(F.sequence(F.lit(0), F.when(hot, slices - 1).otherwise(0))))
    return dealt.join(copied, [key, "_slice"], "left").drop("_slice")
