"""The filing store on plain Parquet: append-only writes, current versions on read.

A write appends the new rows, partitioned by family and report year, under
a folder named for the run; nothing is rewritten in place, so a failed run
leaves the store as it was, and a key written twice keeps both versions
until :func:`ledgerloom.operators.store.current_store` picks the latest.
``compact`` rewrites the current versions into a new folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pyspark.sql.utils import AnalysisException

from ledgerloom.operators.store import current_store
from ledgerloom.schemas import STORED_FILINGS
from ledgerloom.sources.versions import publish


def write_filings(rows: DataFrame, root: str, run_id: str, replace: bool = False) -> str:
    """Add store rows under ``root/run=<run_id>``, partitioned by family and report year.

    A run id is written once; ``replace`` lets a stream re-run of the same
    micro-batch (whose run id is the batch id) rewrite its own folder.
    """
    path = f"{root.rstrip('/')}/run={run_id}"
    rows.withColumn("report_year", F.year("report_date")).write.mode(
        "overwrite" if replace else "errorifexists"
    ).partitionBy("family", "report_year").parquet(path)
    return path


def read_filings(spark: SparkSession, root: str) -> DataFrame:
    """Every stored row under ``root`` in the declared store layout (all versions)."""
    schema = STORED_FILINGS + ", report_year int, run string"
    df = spark.read.schema(schema).option("basePath", root).parquet(f"{root.rstrip('/')}/run=*")
    return df.select(*[f.name for f in spark.createDataFrame([], STORED_FILINGS).schema.fields])


def has_filings(spark: SparkSession, root: str) -> bool:
    """Whether any run has written under ``root``."""
    try:
        return not read_filings(spark, root).isEmpty()
    except AnalysisException:
        return False


def compact(spark: SparkSession, root: str, target: str) -> str:
    """Publish the current version of every key as a new version of ``target``; returns its folder."""
    current = current_store(read_filings(spark, root)).withColumn("report_year", F.year("report_date"))
    return publish(current, target, ("family", "report_year"))
