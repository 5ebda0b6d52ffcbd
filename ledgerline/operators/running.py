"""Running sums over a whole table, without sorting it in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.session import checkpoint_dir


def running_sums(rows: DataFrame, group: str, value: str, columns: list[str]) -> DataFrame:
    """Add ``<column>_upto``, the sum over the group's values up to this one, and ``<column>_all``.

    Each ``value`` must occur once per ``group``.  Values are range partitioned, so
    that each task sums up its own stretch of them; the sums of whole partitions,
    a row for each, tell where a stretch begins.
    """
    checkpoint_dir(rows.sparkSession)
    placed = rows.repartitionByRange(group, value).withColumn("_part", F.spark_partition_id()).checkpoint()
    parts = placed.groupBy(group, "_part").agg(*[F.sum(c).alias(c) for c in columns])
    before = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    begins = parts.select(group, "_part", *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"_{c}_before") for c in columns],
                          *[F.sum(c).over(Window.partitionBy(group)).alias(f"{c}_all") for c in columns])
    upto = Window.partitionBy(group, "_part").orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    summed = placed.withColumns({f"{c}_upto": F.sum(c).over(upto) for c in columns}).join(F.broadcast(begins), [group, "_part"])
    return summed.withColumns({f"{c}_upto": F.col(f"{c}_upto") + F.col(f"_{c}_before") for c in columns}).drop("_part", *[f"_{c}_before" for c in columns])
