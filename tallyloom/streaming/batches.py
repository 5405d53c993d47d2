"""Write a stream to a warehouse in micro-batches with exactly-once semantics."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallyloom.sources.warehouse import MAX_PARTS, Transaction, Warehouse

BatchJob = Callable[[Transaction, DataFrame], object]


def start_micro_batches(
    stream_df: DataFrame,
    warehouse: Warehouse,
    name: str,
    batch_fn: BatchJob,
    every: str | None = None,
) -> StreamingQuery:
    """Start a streaming query that runs ``batch_fn`` on each micro-batch in its own warehouse transaction.

    Spark may replay a batch after a restart. The batch ID is committed atomically with the data, so batches that are
    already committed are skipped. If ``every`` is a trigger interval, such as ``"1 minute"``, the query keeps polling
    for input; otherwise it processes the data that has arrived since the last run and stops.
    """
    last_batch_marker = f"last batch of {name}"

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > warehouse.current().marks.get(last_batch_marker, -1):
            with warehouse.change() as txn:
                batch_fn(txn, batch_df)
                txn.marks[last_batch_marker] = batch_id
                txn.compact_fragmented(MAX_PARTS)

    writer = stream_df.writeStream.foreachBatch(commit_batch).option(
        "checkpointLocation", f"{warehouse.root.path}/streams/{name}"
    )
    return (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    ).start()
