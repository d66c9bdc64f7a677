"""Read per-filing store files whose columns and types drifted between writes.

A column can be double in one file and text (even a null text) in another,
and older files can lack columns.  Declaring either type fails on the other
files, and so does schema merging.  So the files are grouped by the schema
in their Parquet footer (read by the executors, a few bytes per file), each
group is read with its own schema, cast to the declared type with
``try_cast`` and the groups are unioned by name.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _footer_schemas(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    import pyarrow.parquet as pq
    from pyarrow import fs

    for pdf in batches:
        out = []
        for path in pdf["path"]:
            uri = "file://" + path[5:] if path.startswith("file:") and not path.startswith("file://") else path
            filesystem, inner = fs.FileSystem.from_uri(uri)
            schema = pq.read_schema(inner, filesystem=filesystem)
            fields = [(f.name, str(f.type)) for f in schema if not f.name.startswith("__")]
            out.append(json.dumps(fields))
        yield pd.DataFrame({"path": pdf["path"], "layout": out})


def file_layouts(spark: SparkSession, root: str) -> DataFrame:
    """Each Parquet file under ``root`` with its footer's column layout (as JSON text)."""
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.parquet")
        .option("recursiveFileLookup", "true")
        .load(root)
        .select("path")
    )
    return files.mapInPandas(_footer_schemas, "path string, layout string")


def read_drifted(spark: SparkSession, root: str, schema: str | T.StructType) -> DataFrame:
    """Read every Parquet file under ``root`` into the declared ``schema``.

    Columns missing from a file are null; values that do not cast (such as
    the text ``"None"`` in a double column) become null.  Only the distinct
    layouts and their file lists reach the driver, as a plain file listing
    would.
    """
    target = schema if isinstance(schema, T.StructType) else T._parse_datatype_string(schema)
    groups = file_layouts(spark, root).groupBy("layout").agg(F.collect_list("path").alias("paths")).collect()
    parts = []
    for g in groups:
        present = {name for name, _ in json.loads(g["layout"])}
        df = spark.read.parquet(*g["paths"])
        cols = [
            (F.col(f.name).try_cast(f.dataType) if f.name in present else F.lit(None).cast(f.dataType)).alias(f.name)
            for f in target.fields
        ]
        parts.append(df.select(*cols))
    if not parts:
        return spark.createDataFrame([], target)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
