"""Cut lineage by writing a table to the session's shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerloom.session import run_folder


def saved(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a new folder of this run and read it back.

    What follows no longer depends on executors that computed ``df``: a lost
    one costs only the tasks that were reading the files.
    """
    path = run_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
