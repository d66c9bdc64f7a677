"""Versioned outputs: every recompute writes a new version folder; nothing is deleted.

A job's output folder holds ``v=000001``, ``v=000002``, ... and an
append-only ``_versions`` log naming each completed version.  Readers take
the newest logged version, so a failed run (whose version was never logged)
leaves the previous output in force, and earlier versions stay readable.
One writer per output folder is assumed.

A table that grows by date can be published in parts, such as months: a
version then holds only the parts that changed, and the log says for every
part which version holds it.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

_LOG_SCHEMA = "version int, path string"


def current_version(spark: SparkSession, output: str) -> tuple[int, str] | None:
    """The newest completed version of ``output`` as (number, folder), or None."""
    try:
        row = spark.read.schema(_LOG_SCHEMA).json(f"{output.rstrip('/')}/_versions").agg(
            F.max(F.struct("version", "path")).alias("v")
        ).first()
    except AnalysisException:
        return None
    if row is None or row["v"] is None:
        return None
    return row["v"]["version"], row["v"]["path"]


def publish(df: DataFrame, output: str, partition_by: tuple[str, ...] = (), fmt: str = "parquet") -> str:
    """Write ``df`` as the next version of ``output`` and log it; returns the version folder."""
    spark = df.sparkSession
    latest = current_version(spark, output)
    number = (latest[0] if latest else 0) + 1
    path = f"{output.rstrip('/')}/v={number:06d}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.format(fmt).save(path)
    spark.createDataFrame([(number, path)], _LOG_SCHEMA).write.mode("append").json(f"{output.rstrip('/')}/_versions")
    return path


def read_current(
    spark: SparkSession, output: str, schema: str | None = None, fmt: str = "parquet"
) -> DataFrame | None:
    """The newest completed version of ``output``, or None before its first run."""
    latest = current_version(spark, output)
    if latest is None:
        return None
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.format(fmt).load(latest[1])


_PART_SCHEMA = "version int, part string, path string"


def current_parts(spark: SparkSession, output: str) -> dict[str, tuple[int, str]]:
    """The newest version and folder of every part of ``output``: one entry per part."""
    try:
        log = spark.read.schema(_PART_SCHEMA).json(f"{output.rstrip('/')}/_parts")
        newest = log.groupBy("part").agg(F.max(F.struct("version", "path")).alias("v")).collect()
    except AnalysisException:
        return {}
    return {r["part"]: (r["v"]["version"], r["v"]["path"]) for r in newest}


def publish_parts(df: DataFrame, output: str, part: str) -> list[str]:
    """Write the parts that ``df`` holds, by its text column ``part``, as the next version; return them.

    Other parts stay in force where they are, and their files are not read.
    The log entry comes last and names all new parts at once, so readers see
    either none of them or all.
    """
    spark = df.sparkSession
    number = max((version for version, _ in current_parts(spark, output).values()), default=0) + 1
    path = f"{output.rstrip('/')}/v={number:06d}-{uuid.uuid4().hex[:8]}"
    df.write.mode("errorifexists").partitionBy(part).parquet(path)
    written = spark.read.schema(f"{part} string").parquet(path).select(part).distinct()
    entries = written.select(F.lit(number).alias("version"), F.col(part).alias("part"), F.concat(F.lit(f"{path}/{part}="), part).alias("path"))
    parts = sorted(r[0] for r in written.collect())
    if parts:
        entries.coalesce(1).write.mode("append").json(f"{output.rstrip('/')}/_parts")
    return parts


def read_parts(spark: SparkSession, output: str, wanted: Iterable[str] | None = None) -> DataFrame | None:
    """The current rows of all parts of ``output``, or of the ``wanted`` ones; None if there are none."""
    parts = current_parts(spark, output)
    paths = [path for name, (_, path) in sorted(parts.items()) if wanted is None or name in set(wanted)]
    return spark.read.parquet(*paths) if paths else None
