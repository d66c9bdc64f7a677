"""Jobs over files as they land: the universe list and the companies' filing histories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.operators.filings import explode_filings
from ledgerloom.session import prepare, run_folder
from ledgerloom.sources.landed import read_submissions_json, read_universe_csv, rejected_documents


def read_universe(spark: SparkSession, path: str) -> DataFrame:
    """The universe list of a landed CSV file, as written."""
    return read_universe_csv(prepare(spark), path)


def read_submissions(spark: SparkSession, path: str, rejects: str) -> DataFrame:
    """One row per filing of all readable filing histories under ``path``.

    Documents that are cut off or otherwise broken cost only their own
    filings, and are listed in a new table at ``rejects``.
    """
    saved = f"{run_folder(prepare(spark), 'landed')}/documents"
    read_submissions_json(spark, path).write.parquet(saved)  # files are opened once
    documents = spark.read.parquet(saved)
    rejected_documents(spark, path, documents).write.parquet(rejects)
    return explode_filings(documents.filter("not broken"))
