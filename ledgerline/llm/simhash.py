"""SimHash near-duplicates through anchor points of a covering code.

Two fingerprints at most ``max_bits`` apart differ by at most half of that in
one of their 32-bit halves.  The anchors of a half are the words of the perfect
[31,26] Hamming code, which cover every 31-bit word within one bit.  Each
fingerprint lives at its nearest anchor and is copied to every anchor within
the covering radius plus the half's threshold, so that any two similar
fingerprints meet at an anchor.  Anchors are compared independently; their
number (2 x 2^26) keeps each small at any corpus size.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.common import map_texts, materialize
from ledgerline.operators.components import connected_components

CODE_BITS = 31
BLOCK = 1 << 16  # shingle hashes counted at once, which bounds memory on long texts


def fingerprint(text: str, size: int = 3) -> int:
    """64-bit SimHash of a text's word shingles, as a signed integer; zero without words."""
    words = text.encode("utf-8", "surrogatepass").lower().split()  # bytes: ASCII letters and white space only
    if not words:
        return 0
    digest, join = xxhash.xxh64_intdigest, b" ".join
    shingles = map(join, zip(*[words[i:] for i in range(size)], strict=False)) if len(words) > size else [join(words)]
    total, ones, block = max(1, len(words) - size + 1), np.zeros(64, np.int64), []
    for shingle in shingles:
        block.append(digest(shingle, 42))
        if len(block) == BLOCK:
            ones += _count_bits(block)
            block = []
    ones += _count_bits(block)
    return int(np.packbits(2 * ones > total).view(">i8")[0])


def _count_bits(hashes: list[int]) -> np.ndarray:
    return np.unpackbits(np.array(hashes, ">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)


def _patterns(radius: int) -> list[list[int]]:
    """Per syndrome, the bit patterns up to ``radius`` that lead from such a word to a codeword."""
    found: list[list[int]] = [[] for _ in range(CODE_BITS + 1)]
    for weight in range(radius + 1):
        for places in combinations(range(1, CODE_BITS + 1), weight):
            syndrome = pattern = 0
            for place in places:
                syndrome ^= place
                pattern |= 1 << (place - 1)
            found[syndrome].append(pattern)
    return found


def _syndrome(word: Column) -> Column:
    """Which bit, counted from 1, separates a word from its nearest anchor; 0 for none."""
    bits = [sum(1 << (place - 1) for place in range(1, CODE_BITS + 1) if place >> k & 1) for k in range(5)]
    parts = [F.bit_count(word.bitwiseAND(F.lit(mask))) % 2 * (1 << k) for k, mask in enumerate(bits)]
    return sum(parts[1:], parts[0])


def similar_fingerprints(prints: DataFrame, max_bits: int = 2) -> DataFrame:
    """Pairs ``a``, ``b`` of distinct ``fingerprint`` values at most ``max_bits`` apart, each pair once or more."""
    low = (1 << CODE_BITS) - 1
    halves = prints.select("fingerprint", F.posexplode(F.array(
        F.col("fingerprint").bitwiseAND(F.lit(low)), F.shiftrightunsigned("fingerprint", 32).bitwiseAND(F.lit(low)))).alias("half", "word"))
    placed = halves.withColumn("syndrome", _syndrome(F.col("word")))
    table = lambda radius: F.array(*[F.array(*[F.lit(p).cast("long") for p in row]) for row in _patterns(radius)])
    anchors = lambda radius, name: placed.select("half", F.explode(F.get(table(radius), F.col("syndrome"))).alias("pattern"), "word", F.col("fingerprint").alias(name)).select(
        "half", F.col("word").bitwiseXOR(F.col("pattern")).alias("anchor"), name)
    near = anchors(1 + max_bits // 2, "b")
    return anchors(1, "a").join(near, ["half", "anchor"]).where(
        (F.col("a") != F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)).select("a", "b")


def simhash_groups(docs: DataFrame, max_bits: int = 2, shingle: int = 3) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (hex) and ``component_id`` of every document.

    Documents link when their fingerprints differ in at most ``max_bits`` bits;
    ``component_id`` is the smallest id that links reach.  Texts without words,
    null ones too, share the fingerprint zero.  Copies share one fingerprint and
    are compared once.
    """
    prints = materialize(map_texts(docs, "doc_id", "text", "fingerprint long", lambda: lambda text: (fingerprint(text, shingle),)))
    distinct = materialize(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")))
    pairs = similar_fingerprints(distinct, max_bits).distinct()
    links = pairs.join(distinct.toDF("a", "first_a"), "a").join(distinct.toDF("b", "first_b"), "b")
    groups = connected_components(links, "first_a", "first_b")
    named = distinct.join(groups, distinct["first"] == groups["node"], "left").select("fingerprint", F.coalesce("component", "first").alias("component_id"))
    return prints.join(named, "fingerprint").select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def run_simhash_groups(spark: SparkSession, root: str) -> DataFrame:
    return simhash_groups(spark.read.parquet(f"{root}/documents.parquet"))
