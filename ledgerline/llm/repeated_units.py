"""Substring dedup by unit hashing.

Units are paragraphs, their lines, and the sentences of these.  They are
normalised, hashed and grouped over the whole corpus; the earliest ranked
occurrence stays and every later one is cut out, a repeated paragraph or line
complete with its short sentences.  The spans that were removed keep their
offsets in the original text.
"""

from __future__ import annotations

import re

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructType

from ledgerline.llm.common import UNSPACED, map_texts

SENTENCE = re.compile(r"[^.!?。！？]+[.!?。！？]*")
_UNSPACED = re.compile(f"[{UNSPACED}]")
_UNITS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("high", pa.int64()), ("low", pa.int64())]))
_SPANS = "array<struct<start:bigint,end:bigint,kept_in:bigint>>"


def hashed_units(text: str, min_words: int) -> list[dict]:
    """Units of at least ``min_words`` words with a 128-bit digest of their normal form (lower case, single spaces).

    A paragraph of one line, or a line of one sentence, is a unit once.
    """
    found = []
    spaced = not _UNSPACED.search(text)

    def size(words: list[str]) -> int:
        return len(words) if spaced else sum(len(_UNSPACED.findall(w)) + any(_UNSPACED.sub(" ", w).split()) for w in words)

    def add(start: int, end: int, normal: str, n_words: int) -> None:
        if n_words >= min_words:
            digest = xxhash.xxh3_128_digest(normal.encode("utf-8", "surrogatepass"))
            found.append({"start": start, "end": end, "high": int.from_bytes(digest[:8], "big", signed=True), "low": int.from_bytes(digest[8:], "big", signed=True)})

    at = begin = end = n_words = 0
    paragraph: list[str] = []
    for line in [*text.split("\n"), ""]:
        words = line.lower().split()
        if words:
            start, end = at + len(line) - len(line.lstrip()), at + len(line)
            if not paragraph:
                begin, n_words = start, 0
            paragraph.append(" ".join(words))
            n_line = size(words)
            n_words += n_line
            sentences = list(SENTENCE.finditer(line)) if n_line >= min_words else []
            if len(sentences) > 1:
                add(start, end, paragraph[-1], n_line)
            for m in sentences:
                own = m[0].lower().split()
                add(at + m.end() - len(m[0].lstrip()), at + m.end(), " ".join(own), size(own))
        elif paragraph:
            if len(paragraph) > 1:
                add(begin, end, "\n".join(paragraph), n_words)
            paragraph = []
        at += len(line) + 1
    return found


def repeated_units(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = 8) -> DataFrame:
    """Every later occurrence of a unit: id, ``start``, ``end`` and ``kept_in``, the id of the kept occurrence.

    Occurrences rank by id, then by offset.
    """
    units = map_texts(docs, id_col, text_col, "units array<struct<start:bigint,end:bigint,high:bigint,low:bigint>>",
                      lambda: lambda text: (pa.scalar(hashed_units(text, min_words), _UNITS),)).select(
        F.col(id_col).alias("id"), F.inline("units"))
    kept = units.groupBy("high", "low").agg(F.min(F.struct("id", "start")).alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    return units.join(kept, ["high", "low"]).where(F.struct("id", "start") > F.col("first")).select(
        F.col("id").alias(id_col), "start", "end", F.col("first.id").alias("kept_in"))


@F.arrow_udf(ArrayType(StructType().add("start", LongType()).add("end", LongType()).add("kept_in", LongType())))
def _outermost(removed: pa.Array) -> pa.Array:
    """Spans in order, without those inside another."""
    results = []
    for spans in removed:
        own, reach = [], 0
        for span in sorted(spans.as_py(), key=lambda x: (x["start"], -x["end"])):
            if span["end"] > reach:
                own.append(span)
                reach = span["end"]
        results.append(own)
    return pa.array(results, removed.type)


@F.arrow_udf(StringType())
def _cut(texts: pa.Array, removed: pa.Array) -> pa.Array:
    results = []
    for text, spans in zip(texts, removed, strict=True):
        if spans.is_valid and text.is_valid:
            text, at, parts = text.as_py(), 0, []
            for span in spans.as_py():
                parts.append(text[at:span["start"]])
                at = span["end"]
            results.append("".join([*parts, text[at:]]))
        else:
            results.append(text.as_py())
    return pa.array(results, pa.string())


def remove_repeated_units(docs: DataFrame, min_words: int = 8) -> DataFrame:
    """Return all rows with repeats cut out of ``text``, and ``removed``: their original spans, in order.

    ``removed`` is empty for untouched texts; null texts stay null.  Rows that
    repeat an id count as one document.
    """
    spans = repeated_units(docs, min_words=min_words).distinct().groupBy("doc_id").agg(F.collect_list(F.struct("start", "end", "kept_in")).alias("_found")).select(
        "doc_id", _outermost("_found").alias("_removed"))
    return docs.join(spans, "doc_id", "left").withColumn("text", F.when(F.col("_removed").isNull(), F.col("text")).otherwise(_cut("text", "_removed"))).withColumn(
        "removed", F.coalesce("_removed", F.array().cast(_SPANS))).drop("_removed")


def run_remove_repeated_units(spark: SparkSession, root: str) -> DataFrame:
    return remove_repeated_units(spark.read.parquet(f"{root}/documents.parquet")).select("doc_id", "text", "removed", F.size("removed").alias("n_removed"))
