"""Line dedup: delete later copies of line runs, found by prefix doubling.

The corpus is one long sequence of line ids.  Suffixes that share their first
lines form an interval of its suffix array.  Prefix doubling names these
intervals: the name of 2^(k+1) lines is made from the names of two neighbouring
stretches of 2^k, and is the earliest place where they occur.  Suffixes without
a partner drop out, so later rounds see repeated lines only.  A run long enough
to count that was named after an earlier place is a later copy.  Overlapping
copies join into maximal runs, which are deleted.

All steps are joins and aggregations; no document or line group reaches one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.common import UNSPACED, materialize

WORD = rf"[^\x20\x09-\x0D{UNSPACED}]+|[{UNSPACED}]"


def _repeated(places: DataFrame, key: list[str]) -> DataFrame:
    """Name each place after the earliest with the same key; drop keys that occur once."""
    names = places.groupBy(*key).agg(F.min(F.struct("doc_id", "pos")).alias("name"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    return places.join(names, key)


def _repeated_lines(lines: DataFrame, slices: int = 32) -> DataFrame:
    """Name each line after the earliest equal one; drop lines that occur once.

    A line that makes up over a thousandth of all repeated ones is looked up in several tasks.
    """
    key = ["high", "low"]
    names = materialize(lines.groupBy(*key).agg(F.min(F.struct("doc_id", "pos")).alias("name"), F.count(F.lit(1)).alias("n")).where("n > 1"))
    repeated = names.agg(F.sum("n")).first()[0] or 0
    common = F.broadcast(names.where(F.col("n") > repeated / 1000).select(*key, F.lit(slices).alias("slices")))  # under 1000 rows
    dealt = lines.join(common, key, "left").withColumn("slice", F.coalesce(F.pmod(F.xxhash64("doc_id", "pos"), "slices"), F.lit(0)).cast("int"))
    copied = names.join(common, key, "left").select(*key, "name", F.explode(F.sequence(F.lit(0), F.coalesce("slices", F.lit(1)) - 1)).alias("slice"))
    return dealt.join(copied, [*key, "slice"])


def _shortest_runs(lines: DataFrame, min_words: int) -> DataFrame:
    """Shortest runs of at least ``min_words`` words, from each repeated line on and up to each.

    Together they cover every longer run within an unbroken stretch of repeated lines.
    """
    by_place = Window.partitionBy("doc_id").orderBy("pos")
    island = lines.withColumn("island", F.col("pos") - F.row_number().over(by_place))
    upto = Window.partitionBy("doc_id", "island").orderBy("pos").rowsBetween(Window.unboundedPreceding, 0)
    summed = island.withColumn("upto", F.sum("words").over(upto)).withColumn("before", F.col("upto") - F.col("words"))
    # A line asks for the nearest one at which the running sum has moved far enough: sort lines and questions by that sum.
    # Looking back is looking ahead with all signs turned.
    row = lambda ahead, is_line, total, at: F.struct(F.lit(ahead).alias("ahead"), F.lit(is_line).alias("is_line"), total.alias("total"), at.cast("long").alias("at"))
    asked = summed.select("doc_id", "island", F.inline(F.array(
        row(True, 1, F.col("upto"), F.col("pos")), row(True, 0, F.col("before") + min_words, F.col("pos")),
        row(False, 1, -F.col("before"), -F.col("pos")), row(False, 0, min_words - F.col("upto"), -F.col("pos")))))
    before = Window.partitionBy("doc_id", "island", "ahead").orderBy(F.desc("total"), F.desc("is_line")).rowsBetween(Window.unboundedPreceding, 0)
    found = asked.withColumn("other", F.min(F.when(F.col("is_line") == 1, F.col("at"))).over(before)).where("is_line = 0 and other is not null")
    return found.select("doc_id", F.when(F.col("ahead"), F.col("at")).otherwise(-F.col("other")).alias("pos"), (F.col("other") - F.col("at") + 1).alias("length")).distinct()


def later_copies(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Maximal line runs that repeat an earlier place: ``doc_id``, ``first_line``, ``end_line`` (exclusive).

    A run counts from ``min_words`` words on, whatever its number of lines.  In
    scripts without spaces each character counts as a word.
    """
    lines = docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("pos", "line")).select(
        "doc_id", "pos", F.xxhash64("line").alias("high"), F.xxhash64(F.lit(1), "line").alias("low"), F.regexp_count("line", F.lit(WORD)).alias("words"))
    level = materialize(_repeated_lines(lines).select("doc_id", "pos", "words", "name").dropDuplicates(["doc_id", "pos"]))
    runs = materialize(_shortest_runs(level, min_words).withColumn("level", F.floor(F.log2("length") + 1e-9).cast("int")))
    deepest = runs.agg(F.max("level")).first()[0]
    copies = None
    for k in range(0 if deepest is None else deepest + 1):
        names = level.select("doc_id", "pos", "name")
        if k:
            half = names.select("doc_id", (F.col("pos") - (1 << (k - 1))).alias("pos"), F.col("name").alias("next"))
            names = level = materialize(_repeated(names.withColumnRenamed("name", "front").join(half, ["doc_id", "pos"]), ["front", "next"]).select("doc_id", "pos", "name"))
        # Two stretches of 2^k lines, overlapping, cover the run.
        tail = names.select("doc_id", F.col("pos").alias("tail"), F.col("name").alias("back"))
        spans = runs.where(F.col("level") == k).join(names.withColumnRenamed("name", "front"), ["doc_id", "pos"]).withColumn(
            "tail", F.col("pos") + F.col("length") - (1 << k)).join(tail, ["doc_id", "tail"])
        # Written per level: one plan over all levels would run dozens of joins at once and fill the driver.
        found = materialize(_repeated(spans, ["length", "front", "back"]).where(F.struct("doc_id", "pos") > F.col("name")).select(
            "doc_id", F.col("pos").alias("first_line"), (F.col("pos") + F.col("length")).alias("end_line")))
        copies = found if copies is None else copies.unionByName(found)
    if copies is None:
        return runs.select("doc_id", F.col("pos").alias("first_line"), F.col("pos").cast("long").alias("end_line"))
    order = Window.partitionBy("doc_id").orderBy("first_line", "end_line")
    reach = F.max("end_line").over(order.rowsBetween(Window.unboundedPreceding, -1))
    begun = copies.withColumn("new", (F.col("first_line") > F.coalesce(reach, F.lit(-1))).cast("int"))
    return begun.withColumn("run", F.sum("new").over(order.rowsBetween(Window.unboundedPreceding, 0))).groupBy("doc_id", "run").agg(
        F.min("first_line").alias("first_line"), F.max("end_line").alias("end_line")).drop("run")


def remove_repeated_runs(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Return all rows with later copies of line runs deleted from ``text``, and ``removed_runs``, their original lines.

    Every deleted line has an equal one left at an earlier place.  Null and
    empty texts stay; a text that is a copy throughout becomes empty.  Rows
    that repeat an id count as one document.
    """
    runs = later_copies(docs, min_words).groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("first_line", "end_line"))).alias("removed_runs"))
    # One flag a line up to the last deleted one: looking it up takes constant time.
    gaps = F.transform("removed_runs", lambda r, i: F.concat(
        F.array_repeat(F.lit(True), (r["first_line"] - F.when(i == 0, F.lit(0)).otherwise(F.get("removed_runs", i - 1)["end_line"])).cast("int")),
        F.array_repeat(F.lit(False), (r["end_line"] - r["first_line"]).cast("int"))))
    flags = runs.withColumn("_stays", F.flatten(gaps))
    left = F.filter(F.split("text", "\n"), lambda _, i: F.coalesce(F.get("_stays", i), F.lit(True)))
    return docs.join(flags, "doc_id", "left").withColumn("text", F.when(F.col("_stays").isNull(), F.col("text")).otherwise(F.array_join(left, "\n"))).drop("_stays")


def run_remove_repeated_runs(spark: SparkSession, root: str) -> DataFrame:
    return remove_repeated_runs(spark.read.parquet(f"{root}/documents.parquet")).select("doc_id", "text", "removed_runs")
