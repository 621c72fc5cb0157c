"""Write a stream's micro-batches to a warehouse with exactly-once semantics."""

from collections.abc import Callable
from threading import Lock

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from filmloom.sinks.warehouse import Transaction, Warehouse
from filmloom.workspace import scratch_scope

STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_STATE_STORE = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

# A query copies the session config on start, so lock to keep overrides from leaking to others.
_STREAM_START_LOCK = Lock()


def start_stream(
    stream: DataFrame,
    warehouse: Warehouse,
    name: str,
    apply_batch: Callable[[DataFrame, Transaction], None],
    large_state: bool = False,
    **trigger,
) -> StreamingQuery:
    """Run ``apply_batch`` on each micro-batch's new or updated rows, with one commit per batch.

    The commit records the batch ID, making writes idempotent: if the query stops between that
    commit and Spark's own, the replayed batch is skipped. With ``large_state``, aggregation state
    is kept in RocksDB instead of on the heap, unless the session already sets a state store.
    Data staged by a batch is deleted after its commit, so the stream can run indefinitely.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        if warehouse.snapshot().has_batch(name, batch_id):
            # Stateful aggregations only commit their state if the batch is fully consumed.
            batch.write.format("noop").mode("overwrite").save()
            return
        with scratch_scope(warehouse.spark), warehouse.transaction() as changes:
            apply_batch(batch, changes)
            changes.mark_batch(name, batch_id)

    writer = (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", f"{warehouse.root}/_streams/{name}")
        .trigger(**(trigger or {"availableNow": True}))
        .foreachBatch(write_batch)
    )
    conf = stream.sparkSession.conf
    with _STREAM_START_LOCK:
        if not large_state or conf.get(STATE_STORE_SETTING, None):
            return writer.start()
        conf.set(STATE_STORE_SETTING, ROCKSDB_STATE_STORE)
        try:
            return writer.start()
        finally:
            conf.unset(STATE_STORE_SETTING)
