"""Reading a landing folder as a stream and writing micro-batches exactly once."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from adreach.sources.versioned import append_batch, committed_batches


# How much of a backlog one micro-batch takes in.
BATCH_BYTES = 256 << 20


def landing_stream(spark: SparkSession, path: str, schema: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the Parquet files landing under ``path``, oldest first.

    A file that lands alone is a batch of its own. Of a backlog, a batch takes
    files up to ``BATCH_BYTES`` together, so the number of batches follows the
    size of the files and not how many there are; ``max_files_per_trigger``
    bounds their number instead.
    """
    bound = ("maxBytesPerTrigger", BATCH_BYTES) if max_files_per_trigger is None else ("maxFilesPerTrigger", max_files_per_trigger)
    return spark.readStream.schema(schema).option(*bound).option("recursiveFileLookup", "true").parquet(path)


def start_batches(
    stream: DataFrame,
    process: Callable[[DataFrame, int], DataFrame],
    table: str,
    checkpoint: str,
    output_mode: str = "append",
    partition_by: list[str] | None = None,
    trigger: dict | None = None,
    name: str | None = None,
) -> StreamingQuery:
    """Start ``stream``; each micro-batch goes through ``process`` and is appended
    to ``table`` as one committed batch folder (skipped if already committed).

    ``trigger`` is passed to ``DataStreamWriter.trigger`` (default: process what
    is available, then stop).
    """

    # Batch ids already stored, read once; a replay can only follow a restart.
    done = committed_batches(stream.sparkSession, table)

    def write(batch: DataFrame, batch_id: int) -> None:
        if batch_id in done:
            # A replay of a stored batch: drain it so stateful operators still
            # commit their state for this batch, but store nothing.
            batch.write.format("noop").mode("overwrite").save()
            return
        append_batch(process(batch, batch_id), table, batch_id, partition_by, check=False)
        done.add(batch_id)

    writer = stream.writeStream.outputMode(output_mode).foreachBatch(write).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    return writer.trigger(**(trigger or {"availableNow": True})).start()
