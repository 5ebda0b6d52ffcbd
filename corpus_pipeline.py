"""Turn raw documents into tokenised training data, stage by stage.

Each stage takes (spark, docs, sf_dir), where ``sf_dir`` holds the landed tables,
and returns a DataFrame; its result is written before the next stage reads it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ledgerline.llm.byte_bpe import MULTILINGUAL, encode_texts
from ledgerline.llm.line_runs import remove_repeated_runs
from ledgerline.llm.mixing import mix_sources
from ledgerline.llm.simhash import simhash_groups
from ledgerline.llm.toxicity import score_toxicity
from ledgerline.session import scratch_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the toxicity classifier rejects."""
    scored = score_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.join(scored.where("predicted = 1").select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def dedupe_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Delete later copies of line runs from the texts."""
    return remove_repeated_runs(docs).select(*docs.columns)


def dedupe_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of every group of near-duplicates."""
    first = simhash_groups(docs).where("doc_id = component_id").select("doc_id").distinct()
    return docs.join(first, "doc_id", "left_semi").select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Bring the sources to their target weights, with every document at least once."""
    return mix_sources(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the texts as token ids."""
    return encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], MULTILINGUAL))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", dedupe_lines),
    ("SimHash near-dedup", dedupe_documents),
    ("mixing sources to target weights", mix),
    ("byte-level BPE encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        path = scratch_path(spark, "corpus")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
