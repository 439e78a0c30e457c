"""Reading the input tables with declared schemas, and checking lap files.

``check_file_schemas`` inspects only the Parquet footer of each file, on the
executors, so a folder of many thousands of session files is validated in
parallel without reading any row data.
"""

from __future__ import annotations

import os

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitwall.session import ship_package
from pitwall.sources.schemas import TABLE_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def table_glob(data_dir: str, name: str) -> str:
    """Pattern that matches this one table: file streams take a single file only by a pattern."""
    return os.path.join(data_dir, f"{{{name}}}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table of ``data_dir`` with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_inputs(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, n) for n in names]


_ARROW_TO_SPARK = {
    "int64": T.LongType(), "int32": T.IntegerType(), "double": T.DoubleType(),
    "string": T.StringType(), "large_string": T.StringType(), "bool": T.BooleanType(),
    "timestamp[us]": T.TimestampNTZType(), "timestamp[ns]": T.TimestampNTZType(),
}

FILE_CHECK_SCHEMA = "path string, ok boolean, reason string"


def arrow_uri(path: str) -> str:
    """Hadoop object-store schemes under the name Arrow's file systems use."""
    for scheme in ("s3a://", "s3n://"):
        if path.startswith(scheme):
            return "s3://" + path[len(scheme):]
    return path


def _footer_matches(expected: T.StructType):
    import pyarrow.fs as pafs
    import pyarrow.parquet as pq

    def check(batches):
        for pdf in batches:
            rows = []
            for path in pdf["path"]:
                try:
                    fs, inner = pafs.FileSystem.from_uri(arrow_uri(path))
                    with fs.open_input_file(inner) as handle:
                        schema = pq.read_schema(handle)
                    found = {f.name: _ARROW_TO_SPARK.get(str(f.type)) for f in schema}
                    bad = [f.name for f in expected.fields
                           if f.name not in found or found[f.name] != f.dataType]
                    rows.append((path, not bad, ("mismatch: " + ",".join(bad)) if bad else None))
                except Exception as exc:
                    rows.append((path, False, f"unreadable: {type(exc).__name__}"))
            yield pd.DataFrame(rows, columns=["path", "ok", "reason"])
    return check


def check_file_schemas(spark: SparkSession, path: str, expected: T.StructType) -> DataFrame:
    """One row per Parquet file under ``path``: does its footer match ``expected``?

    File names come from a ``binaryFile`` listing that never reads file content;
    footers are then read by the executors, one batch of files per task.
    """
    ship_package(spark)
    listing = (spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet")
               .option("recursiveFileLookup", "true").load(path).select("path"))
    return listing.mapInPandas(_footer_matches(expected), FILE_CHECK_SCHEMA)


def accepted_files(checks: DataFrame) -> list[str]:
    """Paths that passed the footer check (a file list, not row data)."""
    return [r.path for r in checks.filter(F.col("ok")).select("path").collect()]
