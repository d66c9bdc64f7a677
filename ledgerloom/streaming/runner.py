"""Run a stream to the end of its available input, and read batch-keyed sinks back."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from ledgerloom.functions.ordering import keep_last


def drain(
    stream: DataFrame,
    handle: Callable[[DataFrame, int], None],
    checkpoint: str,
    name: str | None = None,
    output_mode: str = "append",
    timeout: float | None = None,
) -> None:
    """Process everything available now in bounded micro-batches, then stop.

    ``handle(batch, batch_id)`` runs once per micro-batch (again after a
    failure, with the same id).  Calling ``drain`` again with the same
    checkpoint resumes where the last call stopped.
    """
    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.outputMode(output_mode).trigger(availableNow=True)
    if name:
        writer = writer.queryName(name)
    query = writer.start()
    query.awaitTermination(timeout)
    if query.exception() is not None:
        raise query.exception()


def write_batch(df: DataFrame, folder: str, batch_id: int, fmt: str = "parquet") -> None:
    """Write one micro-batch's rows to ``folder/batch=<id>``, replacing an earlier attempt."""
    df.write.mode("overwrite").format(fmt).save(f"{folder}/batch={batch_id}")


def read_batches(spark: SparkSession, folder: str, schema: str | None = None) -> DataFrame | None:
    """All micro-batch outputs of a sink, with their ``batch`` id, or None if none was written."""
    try:
        reader = spark.read
        if schema:
            reader = reader.schema(schema + ", batch bigint")
        df = reader.parquet(folder)
        df.schema
        return df
    except AnalysisException:
        return None


def latest_per_key(batches: DataFrame, key: Sequence[str]) -> DataFrame:
    """The row of the latest micro-batch for each key (the sink's current state)."""
    return keep_last(batches, key, [F.col("batch")]).drop("batch")
