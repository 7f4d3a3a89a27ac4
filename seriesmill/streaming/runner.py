"""Start streaming queries that upsert each micro-batch into a table through ``foreachBatch``."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def start(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame], None],
    checkpoint_dir: str,
    trigger_interval: str | None = None,
    mode: str = "append",
) -> StreamingQuery:
    """Call ``process_batch`` on each micro-batch, checkpointing to the shared directory ``checkpoint_dir``.

    The query stops after processing all available data unless ``trigger_interval`` (e.g. '1 minute') is
    set. The last batch may be replayed after a restart, so ``process_batch`` must be idempotent.
    """
    writer = stream_df.writeStream.outputMode(mode).option(
        "checkpointLocation", checkpoint_dir
    )
    writer = (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )
    return writer.foreachBatch(lambda batch_df, _: process_batch(batch_df)).start()
