"""Helpers shared by the training-data operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.session import checkpoint_dir

# Thai, Lao, Burmese, Khmer, Chinese and Japanese characters: their words are not set apart, so each character counts as one.
UNSPACED = "\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3005\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff"

FILTER_BITS = 25  # 4 MB, however many keys there are


def key_filter(keyed: DataFrame) -> np.ndarray:
    """A filter of fixed size for the column ``key`` (a 64-bit hash): one bit for each range of keys that holds any."""
    slot = F.shiftrightunsigned("key", 64 - FILTER_BITS + 6)
    bit = F.shiftrightunsigned("key", 64 - FILTER_BITS).bitwiseAND(F.lit(63)).cast("int")
    rows = keyed.groupBy(slot.alias("slot")).agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit)).alias("bits")).toArrow()
    bits = np.zeros(1 << (FILTER_BITS - 6), np.int64)
    bits[rows["slot"].to_numpy()] = rows["bits"].to_numpy()
    return bits.view(np.uint64)


def may_hold(known: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which keys the filter lets through: all that it was made of, and some others."""
    bits = keys.view(np.uint64) >> np.uint64(64 - FILTER_BITS)
    return known[bits >> np.uint64(6)] >> (bits & np.uint64(63)) & np.uint64(1) == 1


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it from there."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


_latest: dict = {}


def latest_model(build: Callable, data: Broadcast):
    """What ``build`` makes of a broadcast value, remembered until a worker needs another model.

    Workers outlive jobs, so models of earlier steps would add up.
    """
    if (build, data) not in _latest:
        _latest.clear()
        _latest[build, data] = build(data.value)
    return _latest[build, data]


def map_texts(docs: DataFrame, id_col: str, text_col: str, schema: str,
              score: Callable[[], Callable[[str], tuple]]) -> DataFrame:
    """Apply a function to every whole text; null counts as the empty text.

    ``score()`` runs once per task and returns the function; its tuple fills the
    columns of ``schema`` after the id.  Memory is bounded by one Arrow batch.
    """
    source = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    names = [part.split()[0] for part in schema.split(", ")]
    id_type = source.schema["id"].dataType.simpleString()

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        one = score()
        for batch in batches:
            for start in range(0, batch.num_rows, 512):
                part = batch.slice(start, 512)
                rows = [one(text.as_py()) for text in part.column(1)]
                columns = [pa.array(list(c)) for c in zip(*rows, strict=True)]
                yield pa.RecordBatch.from_arrays([part.column(0), *columns], names=[id_col, *names])

    return source.mapInArrow(apply, f"`{id_col}` {id_type}, {schema}")
