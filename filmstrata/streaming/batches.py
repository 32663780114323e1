"""Running a stream as a series of labelled batches."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from filmstrata.sources.scratch import scratch_scope


def start_foreach_batch(
    stream: DataFrame,
    checkpoint: str,
    process: Callable[[DataFrame, str], object],
    every: str | None = None,
) -> StreamingQuery:
    """Call `process(rows, label)` on what is new: once, or `every` interval such as `5 minutes` until stopped.

    Nothing is called when nothing is new. A batch that was interrupted comes again with the same rows and the
    same label, so a `process` that writes only under that label takes effect exactly once.
    """
    context = stream.sparkSession.sparkContext

    def labelled(rows: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            process(
                rows, f"{context.getLocalProperty('sql.streaming.queryId')}-{batch_id}"
            )

    writer = stream.writeStream.foreachBatch(labelled).option(
        "checkpointLocation", checkpoint
    )
    return (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    ).start()
