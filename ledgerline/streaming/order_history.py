"""Order-header history maintained from a stream of landed extracts.

When a batch brings only extract times newer than every stored one (the
usual case), each new extract is merged into the published history with
:func:`ledgerline.operators.history.scd2_merge`, so the work is proportional
to the open versions and the new extract.  When a batch holds an extract that
lands late (or completes one already seen), the history is rebuilt from all
stored extracts in one pass, which places the late extract by its
``extracted_at``: versions around it are split or closed exactly as if the
extracts had arrived in order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline import specs
from ledgerline.functions.columns import conform, ntz
from ledgerline.operators.history import scd2_merge
from ledgerline.plans.silver import silver_history
from ledgerline.session import scratch_path
from ledgerline.specs import EXTRACTED_AT
from ledgerline.streaming.extract_stream import publish_version, read_pointer, read_published, run_extract_stream

SPEC = specs.ORDER_HEADER


def maintain_order_history(spark: SparkSession, root: str, state_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the stream until the landed input is consumed; return the history table."""
    table = f"{state_dir}/history"

    def rebuild(stored: DataFrame, times: list, batch_id: int) -> None:
        pointer = read_pointer(spark, table)
        rows = conform(stored, SPEC)
        if not times:
            return
        if pointer is not None and pointer.max_t is not None and times[0] > pointer.max_t:
            history = spark.read.parquet(f"{table}/v={pointer.batch_id}")
            key = "spark.sql.constraintPropagation.enabled"
            before = spark.conf.get(key, "true")
            spark.conf.set(key, "false")  # wide merge plans; see warehouse.incremental_load
            try:
                for t in times:
                    snap = rows.filter(F.col(EXTRACTED_AT) == ntz(t)).drop(EXTRACTED_AT)
                    history = scd2_merge(history, snap, SPEC.silver_keys, SPEC.silver_values, t, validate=False).checkpoint()
                publish_version(spark, table, history, batch_id, times[-1])
            finally:
                spark.conf.set(key, before)
            return
        newest = rows.agg(F.max(EXTRACTED_AT)).first()[0]
        publish_version(spark, table, silver_history(rows, SPEC), batch_id, newest)

    run_extract_stream(spark, root, SPEC, state_dir, rebuild, max_files_per_trigger)
    return read_published(spark, table)


def run_stream_order_history(spark: SparkSession, root: str) -> DataFrame:
    return maintain_order_history(spark, root, scratch_path(spark, "order-history-stream"))
