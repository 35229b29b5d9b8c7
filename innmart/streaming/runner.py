"""Starts streaming jobs.

Each job writes its micro-batches to the warehouse under a name derived from the batch ID. Spark retries an
interrupted batch with the same ID and rows, and the warehouse commits each name once, so writes are idempotent.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from innmart.sources.warehouse import Warehouse


def start_streaming_job(
    warehouse: Warehouse,
    name: str,
    stream_df: DataFrame,
    batch_handler: Callable[[DataFrame, str], object],
    trigger_interval: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Pass each micro-batch of `stream_df` and its name to `batch_handler`, resuming from the job's checkpoint.

    With a `trigger_interval`, such as "1 minute", the job keeps running. Otherwise it stops once it has caught up.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_handler(batch_df, f"{name}_{batch_id:012d}")

    return (
        stream_df.writeStream.foreachBatch(process_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", f"{warehouse.streams_folder}/{name}")
        .trigger(
            **(
                {"processingTime": trigger_interval}
                if trigger_interval
                else {"availableNow": True}
            )
        )
        .start()
    )
