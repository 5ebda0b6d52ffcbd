"""Reading landed extracts.

A landed table is an append-only log of whole-table extracts.  Jobs read it
with the declared schema (never inferred), drop exact repeated rows, and pick
either the newest extract or all of them.  Picking the newest extract turns
into a literal filter on ``extracted_at`` so that Parquet row groups of older
extracts are skipped at the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.columns import ntz
from ledgerline.specs import EXTRACTED_AT, LANDED_AT, SourceSpec


def landed_path(root: str, spec: SourceSpec) -> str:
    return f"{root.rstrip('/')}/{spec.landed}.parquet"


def read_landed(spark: SparkSession, root: str, spec: SourceSpec) -> DataFrame:
    """All landed rows of one source table, read with its declared schema."""
    return spark.read.schema(spec.landed_schema()).parquet(landed_path(root, spec))


def extract_rows(landed: DataFrame, keys: tuple[str, ...] | list[str] | None = None) -> DataFrame:
    """Source columns plus ``extracted_at``; an exact repeat within an extract counts once.

    ``landed_at`` is dropped first, so a copy landed twice is still one row.
    With ``keys``, rows are deduplicated on (keys, ``extracted_at``): the
    landed tables promise that rows equal there are copies, and deduplicating
    on a few columns lets Spark prune every column a query does not use from
    the scan and the shuffle.  Without ``keys`` whole rows are compared.
    """
    rows = landed.drop(LANDED_AT)
    if keys:
        return rows.dropDuplicates([*keys, EXTRACTED_AT])
    return rows.dropDuplicates()


def latest_extract_time(landed: DataFrame):
    """The greatest ``extracted_at`` (one scalar, computed from a single column)."""
    return landed.agg(F.max(EXTRACTED_AT)).first()[0]


def latest_extract(landed: DataFrame, keys: tuple[str, ...] | list[str] | None = None) -> DataFrame:
    """Rows of the newest extract (by ``extracted_at``, whatever the landing order), deduplicated.

    Keeps ``extracted_at``; callers drop it when they want the bronze shape.
    """
    newest = latest_extract_time(landed)
    if newest is None:
        return extract_rows(landed.limit(0), keys)
    return extract_rows(landed.filter(F.col(EXTRACTED_AT) == ntz(newest)), keys)


def read_all_extracts(spark: SparkSession, root: str, spec: SourceSpec) -> DataFrame:
    """Every extract, deduplicated; rows are hash-partitioned on the natural key first, so
    per-key work that follows (histories, change pairs) needs no second shuffle."""
    return extract_rows(read_landed(spark, root, spec).repartition(*spec.keys), spec.keys)


def read_latest_extract(spark: SparkSession, root: str, spec: SourceSpec) -> DataFrame:
    """The newest extract with ``extracted_at``, deduplicated on the natural key."""
    return latest_extract(read_landed(spark, root, spec), spec.keys)


def read_latest(spark: SparkSession, root: str, spec: SourceSpec) -> DataFrame:
    """The bronze view of a source table: its newest extract without landing columns."""
    return latest_extract(read_landed(spark, root, spec), spec.keys).drop(EXTRACTED_AT)
