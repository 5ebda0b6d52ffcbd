"""Mix sources to target weights by temperature.

A source's weight is its share of all tokens raised to an exponent and
normalised.  The exponent is bisected until the weights reach a target entropy
or until no source repeats more than allowed.  Each source then fills its part
of the token budget with passes over its documents, block by block in an order
that differs from pass to pass.
"""

from __future__ import annotations

from math import log

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.common import materialize

BLOCKS = 1024  # most blocks of a source; blocks, not documents, are ordered and summed


def find_exponent(sources: DataFrame, max_repeats: float | None = None, entropy: float | None = None, points: int = 16, rounds: int = 6) -> float:
    """The exponent in [0, 1] nearest to 1 that meets a limit; ``sources`` has ``share``.

    ``entropy`` is the least wanted entropy as a share of the largest possible.
    Otherwise ``max_repeats`` bounds how often any source is repeated when the
    largest one is passed once.  Each round is one aggregation that tries
    several points of the interval at once, so the sources stay in Spark.
    """
    low, high = 0.0, 1.0
    for _ in range(rounds):
        grid = [low + (high - low) * i / points for i in range(points + 1)]
        raised = sources.select("share", F.explode(F.array(*map(F.lit, grid))).alias("exponent")).withColumn("p", F.pow("share", "exponent"))
        sums = raised.groupBy("exponent").agg(F.sum("p").alias("z"), F.sum(F.col("p") * F.log("p")).alias("plogp"), F.count(F.lit(1)).alias("n"),
                                              F.min("share").alias("least"), F.max("share").alias("most")).collect()
        rows = {r.exponent: r for r in sums}
        if not rows:
            return 1.0

        def fits(x: float) -> bool:
            r = rows[x]
            if entropy is not None:
                return r.n == 1 or float(-r.plogp / r.z + log(r.z)) >= entropy * log(r.n) - 1e-12
            return (r.least / r.most) ** (x - 1) <= (max_repeats or 1.0)

        # More entropy needs a smaller exponent, fewer repeats a larger one.
        if entropy is not None:
            good = [x for x in grid if fits(x)]
            low = max(good, default=0.0)
            high = min([x for x in grid if x > low], default=low)
        else:
            high = min([x for x in grid if fits(x)], default=1.0)
            low = max([x for x in grid if x < high], default=high)
        if low == high:
            break
    return low if entropy is not None else high


def mixture_plan(docs: DataFrame, max_repeats: float | None = 1.5, entropy: float | None = None, budget: float | None = None, seed: int = 7) -> DataFrame:
    """Plan the mixture: a row per copy of a document, with ``epoch`` and ``position`` in [0, 1).

    ``budget`` is in tokens (words, at least one a document); by default it lets every source be passed
    at least once, so no document is left out.  A last, partial pass takes whole
    blocks, then documents of one more block until the budget is met.  Reading
    by ``position`` shows all sources at their weights from start to end.  A null
    source is a source of its own.
    """
    words = F.greatest(F.regexp_count(F.coalesce("text", F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(1)).cast("long")
    sized = materialize(docs.select("doc_id", F.to_json(F.struct(F.col("source").cast("string").alias("s"))).alias("key"), words.alias("tokens"))
                        .withColumn("block", F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(BLOCKS)).cast("int")))
    blocks = materialize(sized.groupBy("key", "block").agg(F.sum("tokens").alias("block_tokens")))
    totals = blocks.groupBy("key").agg(F.sum("block_tokens").alias("source_tokens"))
    corpus = totals.agg(F.sum("source_tokens")).first()[0] or 1
    shares = materialize(totals.withColumn("share", F.col("source_tokens") / F.lit(float(corpus))))
    exponent = find_exponent(shares, max_repeats, entropy)
    raised = shares.withColumn("p", F.pow("share", F.lit(exponent)))
    norm, full = raised.agg(F.sum("p"), F.max(F.col("source_tokens") / F.col("p"))).first()
    budget = float(budget if budget is not None else (full or 0) * (norm or 0))
    wanted = raised.select("key", (F.col("p") / F.lit(norm or 1.0)).alias("weight"), "source_tokens").withColumn("wanted", F.col("weight") * F.lit(budget))
    passes = blocks.join(wanted, "key").withColumn("epoch", F.explode(F.sequence(F.lit(0), F.greatest(F.ceil(F.col("wanted") / F.col("source_tokens") - 1e-9), F.lit(1)).cast("int") - 1)))
    order = Window.partitionBy("key", "epoch").orderBy(F.xxhash64("key", "epoch", "block", F.lit(seed)), "block").rowsBetween(Window.unboundedPreceding, -1)
    placed = passes.withColumn("before", F.coalesce(F.sum("block_tokens").over(order), F.lit(0)) + F.col("epoch") * F.col("source_tokens")).where(F.col("before") < F.col("wanted") - 1e-6)
    copies = sized.join(placed, ["key", "block"])
    # Only the block in which the budget ends is cut, by documents in hashed order.
    cut = F.col("before") + F.col("block_tokens") > F.col("wanted") + 1e-6
    within = Window.partitionBy("key", "epoch", "block").orderBy(F.xxhash64("doc_id", "epoch"), "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    ended = copies.where(cut).withColumn("upto", F.coalesce(F.sum("tokens").over(within), F.lit(0)) + F.col("before")).where(F.col("upto") < F.col("wanted")).drop("upto")
    chance = F.pmod(F.xxhash64("doc_id", "epoch", F.lit(seed)), F.lit(1 << 20)) / F.lit(float(1 << 20))
    place = (F.col("before") + chance * F.col("block_tokens")) / F.greatest("wanted", F.lit(1.0))
    chosen = copies.where(~cut).unionByName(ended).select("doc_id", "key", "weight", "epoch", "block", F.least(place, F.lit(1 - 1e-9)).alias("position"))
    return chosen.withColumn("source", F.get_json_object("key", "$.s")).drop("key")


def mix_sources(docs: DataFrame, **limits) -> DataFrame:
    """Carry out the plan: the columns of ``docs``, a row per copy, written in mixing order."""
    plan = mixture_plan(docs, **limits).select("doc_id", F.col("position").alias("_position"))
    return docs.join(plan, "doc_id").repartitionByRange("_position").sortWithinPartitions("_position").select(*docs.columns)


def run_mixture_plan(spark: SparkSession, root: str) -> DataFrame:
    return mixture_plan(spark.read.parquet(f"{root}/documents.parquet"))
