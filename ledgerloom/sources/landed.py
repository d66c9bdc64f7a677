"""Readers for landed raw files: the universe CSV and per-company JSON documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.schemas import SUBMISSIONS

UNIVERSE_COLUMNS = ("cik", "ticker", "sic")


def read_universe_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the universe list from CSV by header name, every field as its exact text.

    Nothing is inferred or trimmed, so padded CIKs, white space and quotes
    stay as they are.  Extra columns are ignored; absent ones and empty fields
    are empty text, never null.  Bytes that are not valid UTF-8 are read as
    U+FFFD.  Quoted fields may hold line breaks, with a quote written twice.
    """
    options = {"header": True, "inferSchema": False, "encoding": "UTF-8", "multiLine": True, "quote": '"', "escape": '"'}
    raw = spark.read.options(**options).csv(path)
    found = {name: F.coalesce(F.col(f"`{name}`"), F.lit("")) for name in raw.columns}
    return raw.select(*[found.get(c, F.lit("")).alias(c) for c in UNIVERSE_COLUMNS])


def read_submissions_json(spark: SparkSession, path: str) -> DataFrame:
    """Read landed filing-history documents, one JSON document per file, plain or gzipped.

    Adds ``path`` (the document's file) and ``broken``.  A document that fails
    to parse gives one broken row without filings and never fails the run.
    Files that cannot even be read, such as gzip archives cut off on the way,
    are skipped here and named by :func:`rejected_documents`.
    """
    documents = (
        spark.read.schema(SUBMISSIONS + ", _corrupt_record string")
        .option("multiLine", True)
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", "_corrupt_record")
        .option("ignoreCorruptFiles", True)
        .option("recursiveFileLookup", True)
        .json(path)
    )
    broken = F.col("_corrupt_record").isNotNull() | F.col("cik").isNull()
    return documents.select(
        "cik", "name", "sic", F.when(~broken, F.col("filings")).alias("filings"), "fetched_at", broken.alias("broken"), F.col("_metadata.file_path").alias("path")
    )


def rejected_documents(spark: SparkSession, path: str, documents: DataFrame) -> DataFrame:
    """Files under ``path`` that gave no usable document, with a ``reason``: ``not_json`` or ``unreadable``.

    ``documents`` are the rows read from there.  Only the files' names are
    listed again, not their contents.  Spark does not list files of no bytes,
    so those are neither read nor rejected.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path).select(F.col("_metadata.file_path").alias("path"), "length")
    read = documents.groupBy("path").agg(F.max("broken").alias("broken"))
    reason = F.when(F.col("broken").isNull(), F.lit("unreadable")).when(F.col("broken"), F.lit("not_json"))
    return files.join(read, "path", "left").select("path", "length", reason.alias("reason")).filter("reason is not null")
