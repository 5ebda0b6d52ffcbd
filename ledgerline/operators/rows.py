"""Row changes on DataFrames: what UPDATE ... WHERE, DELETE ... WHERE and a snapshot diff do on a table.

Parquet tables cannot be changed in place, so these return the changed
DataFrame; callers write it to a new location (see ``sources.files.write_table``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.columns import differs_cols


def update_where(df: DataFrame, cond: Column, assignments: dict[str, Column]) -> DataFrame:
    """Set columns (keys too) on rows where ``cond`` is true; right-hand sides see the old row."""
    hit = F.coalesce(cond, F.lit(False))
    return df.withColumns({c: F.when(hit, value).otherwise(F.col(c)) for c, value in assignments.items()})


def delete_where(df: DataFrame, cond: Column) -> DataFrame:
    """Drop rows where ``cond`` is true; a NULL condition keeps the row, as SQL DELETE does."""
    return df.filter(~F.coalesce(cond, F.lit(False)))


def diff(current: DataFrame, snapshot: DataFrame, keys: list[str], tracked: list[str], null_safe: bool = True) -> DataFrame:
    """Class every key of either side as 'new', 'changed', 'unchanged' or 'deleted' (one full outer join)."""
    old = current.select(*keys, *[F.col(c).alias(f"_o_{c}") for c in tracked], F.lit(True).alias("_in_old"))
    new = snapshot.select(*keys, *[F.col(c).alias(f"_n_{c}") for c in tracked], F.lit(True).alias("_in_new"))
    j = old.join(new, keys, "full_outer")
    in_old, in_new = F.coalesce("_in_old", F.lit(False)), F.coalesce("_in_new", F.lit(False))
    change = (F.when(in_new & ~in_old, "new").when(in_old & ~in_new, "deleted")
              .when(differs_cols(tracked, "_o_", "_n_", null_safe), "changed").otherwise("unchanged"))
    return j.select(*keys, change.alias("change"))


def lookup_key(facts: DataFrame, on: str, dim: DataFrame, dim_natural: str, dim_key: str, as_col: str,
               live: DataFrame | None = None, live_key: str | None = None, unknown: int = -9) -> DataFrame:
    """Replace a natural key by the dimension's surrogate key; -9 when it misses.

    With ``live`` (current source rows), keys absent there also resolve to -9,
    even if the dimension still holds them.  The dimension's own unknown row
    never matches.
    """
    keys = dim.filter(F.col(dim_key) != unknown).select(F.col(dim_natural).alias("_lk_nat"), F.col(dim_key).alias("_lk_key"))
    if live is not None:
        keys = keys.join(live.select(F.col(live_key or dim_natural).alias("_lk_nat")).distinct(), "_lk_nat", "left_semi")
    out = facts.join(keys, F.col(on) == F.col("_lk_nat"), "left")
    return out.withColumn(as_col, F.coalesce(F.col("_lk_key"), F.lit(unknown)).cast("bigint")).drop("_lk_nat", "_lk_key")

