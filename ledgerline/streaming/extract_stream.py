"""Landed extracts as a Structured Streaming source, with an exactly-once extract store.

Landed rows arrive as files in landing order, and an extract may land after a
newer one.  Each micro-batch is appended to an *extract store* (Parquet) under a
folder named by the batch id, so a
replayed batch overwrites its own folder instead of adding rows twice; exact
repeats are dropped when the store is read.  After each batch, the job's
result table is recomputed from the store and replaced whole, which makes the
final result independent of the landing order and of restarts.

The streaming checkpoint (offsets and commits) records consumed input, so a
restart resumes after the last committed batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ledgerline.sources.landed import extract_rows, landed_path
from ledgerline.specs import EXTRACTED_AT, SourceSpec


def read_landed_stream(spark: SparkSession, root: str, spec: SourceSpec, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(spec.landed_schema())
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # A one-character class turns the path into a glob, which the file source
    # accepts whether the landed table is one file or a folder of files.
    path = landed_path(root, spec)
    return reader.parquet(f"{path[:-1]}[{path[-1]}]")


def store_batch(batch: DataFrame, batch_id: int, store: str) -> None:
    """Write one micro-batch into the store, idempotently per batch id."""
    batch.write.mode("overwrite").parquet(f"{store}/batch={batch_id}")


def read_store(spark: SparkSession, spec: SourceSpec, store: str) -> DataFrame:
    """Every row stored so far, exact repeats (also across batches) counted once."""
    schema = spec.landed_schema()
    try:
        raw = spark.read.schema(schema).parquet(f"{store}/batch=*")
    except Exception:  # nothing stored yet
        raw = spark.createDataFrame([], schema)
    return extract_rows(raw.select(*[f.name for f in schema.fields]))


def run_extract_stream(
    spark: SparkSession,
    root: str,
    spec: SourceSpec,
    state_dir: str,
    rebuild: Callable[[DataFrame, list, int], None],
    max_files_per_trigger: int | None = None,
) -> None:
    """Consume every landed file available now, storing each batch and updating the result after it.

    ``rebuild(stored, batch_times, batch_id)`` receives every row stored so far
    and the extract times present in this batch.
    """
    store = f"{state_dir}/store"

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        store_batch(batch, batch_id, store)
        times = sorted(r[0] for r in batch.select(EXTRACTED_AT).distinct().collect() if r[0] is not None)
        rebuild(read_store(spark, spec, store), times, batch_id)

    query = (
        read_landed_stream(spark, root, spec, max_files_per_trigger)
        .writeStream.foreachBatch(on_batch)
        .option("checkpointLocation", f"{state_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


POINTER_SCHEMA = "batch_id long, max_t timestamp_ntz"


def read_pointer(spark: SparkSession, table: str):
    """(batch id, newest extract time) of the result version currently published, or None."""
    try:
        return spark.read.schema(POINTER_SCHEMA).parquet(f"{table}/_current").first()
    except Exception:  # nothing published yet
        return None


def publish_version(spark: SparkSession, table: str, df: DataFrame, batch_id: int, max_t) -> DataFrame:
    """Write a result version, then switch the pointer to it (the pointer write is the commit)."""
    df.write.mode("overwrite").parquet(f"{table}/v={batch_id}")
    spark.createDataFrame([(batch_id, max_t)], POINTER_SCHEMA).write.mode("overwrite").parquet(f"{table}/_current")
    return spark.read.parquet(f"{table}/v={batch_id}")


def read_published(spark: SparkSession, table: str) -> DataFrame:
    pointer = read_pointer(spark, table)
    return spark.read.parquet(f"{table}/v={pointer.batch_id}")
