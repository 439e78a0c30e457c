"""Feather (Arrow IPC file) tables as a Spark data source.

``spark.read.format("feather")`` reads a folder of Feather files in parallel:
the driver only lists file names, and each file is one input partition that an
executor streams record batch by record batch, so no file is ever loaded whole
and there is no per-file size limit. Durations (as pandas writes timedeltas)
are read as ``bigint`` microseconds (finer units truncated), and ``key=value`` folder names fill the
matching columns, so a season-partitioned folder reads back with its Season.

``df.write.format("feather")`` writes one Feather file per task and per value
of the optional ``partitionBy`` option. Each task writes its files into a
private attempt folder; the job commits by moving them into place only after
every task succeeded, so a retried or lost task never leaves half a table.
"""

from __future__ import annotations

import json
import os
import uuid
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.datasource import (DataSource, DataSourceArrowWriter, DataSourceReader, InputPartition,
                                    WriterCommitMessage)

from pitwall.session import ship_package

FORMAT = "feather"
SUFFIX = ".feather"
NULL_FOLDER = "__HIVE_DEFAULT_PARTITION__"


def _fs(path: str):
    import pyarrow.fs as pafs

    from pitwall.sources.tables import arrow_uri
    uri = arrow_uri(path)
    if not urlparse(uri).scheme:
        return pafs.LocalFileSystem(), os.path.abspath(uri)
    return pafs.FileSystem.from_uri(uri)


def _list_files(path: str) -> list[str]:
    import pyarrow.fs as pafs
    fs, root = _fs(path)
    info = fs.get_file_info(root)
    if info.type == pafs.FileType.File:
        return [root]
    found = fs.get_file_info(pafs.FileSelector(root, recursive=True, allow_not_found=True))
    names = [f.path for f in found if f.type == pafs.FileType.File and f.path.endswith(SUFFIX)
             and "/_attempt-" not in f.path]
    return sorted(names)


def _folder_values(path: str) -> dict[str, str]:
    """``key=value`` segments of a file's folder path."""
    out = {}
    for part in os.path.dirname(path).split("/"):
        if "=" in part:
            key, value = part.split("=", 1)
            out[key] = value
    return out


def _arrow_type(dtype: T.DataType):
    import pyarrow as pa
    simple = {T.LongType: pa.int64(), T.IntegerType: pa.int32(), T.ShortType: pa.int16(),
              T.DoubleType: pa.float64(), T.FloatType: pa.float32(), T.StringType: pa.string(),
              T.BooleanType: pa.bool_(), T.TimestampNTZType: pa.timestamp("us"),
              T.TimestampType: pa.timestamp("us", tz="UTC"), T.DateType: pa.date32(),
              T.DayTimeIntervalType: pa.duration("us")}
    return simple[type(dtype)]


def _conform(batch, schema: T.StructType, folder: dict[str, str]):
    """Reorder, fill and cast one record batch to the requested Spark schema."""
    import pyarrow as pa
    import pyarrow.compute as pc
    names = batch.schema.names
    arrays = []
    for field in schema.fields:
        target = _arrow_type(field.dataType)
        if field.name in names:
            col = batch.column(names.index(field.name))
            if pa.types.is_duration(col.type) and pa.types.is_integer(target):
                col = pc.cast(pc.cast(col, pa.duration("us"), safe=False), pa.int64())
            elif pa.types.is_timestamp(col.type) and pa.types.is_timestamp(target):
                col = pc.cast(col, target)
            elif col.type != target:
                col = pc.cast(col, target)
        elif field.name in folder:
            value = None if folder[field.name] == NULL_FOLDER else folder[field.name]
            col = pc.cast(pa.array([value] * batch.num_rows, pa.string()), target)
        else:
            col = pa.nulls(batch.num_rows, target)
        arrays.append(col)
    return pa.RecordBatch.from_arrays(arrays, names=schema.names)


class _FileReader(DataSourceReader):
    def __init__(self, path: str, schema: T.StructType, folders: list[str] | None = None):
        self.path = path
        self.schema = schema
        self.folders = folders

    def partitions(self):
        roots = [self.path] if self.folders is None else [f"{self.path}/{f}" for f in self.folders]
        return [InputPartition(name) for root in roots for name in _list_files(root)]

    def read(self, partition):
        import pyarrow as pa
        import pyarrow.feather as feather
        if partition is None:
            return
        fs, _ = _fs(self.path)
        name = partition.value
        folder = _folder_values(name)
        with fs.open_input_file(name) as handle:
            try:
                reader = pa.ipc.open_file(handle)
                batches = (reader.get_batch(i) for i in range(reader.num_record_batches))
            except pa.ArrowInvalid:
                handle.seek(0)
                batches = iter(feather.read_table(handle).to_batches())
            for batch in batches:
                yield _conform(batch, self.schema, folder)


class _Committed(WriterCommitMessage):
    def __init__(self, files: list[tuple[str, str]]):
        self.files = files


class _FileWriter(DataSourceArrowWriter):
    def __init__(self, path: str, partition_by: str | None):
        self.path = path
        self.partition_by = partition_by
        self.attempt = f"_attempt-{uuid.uuid4().hex}"

    def write(self, iterator):
        import pyarrow as pa
        import pyarrow.compute as pc
        fs, root = _fs(self.path)
        task = uuid.uuid4().hex
        writers, files = {}, []

        def writer_for(value, schema):
            if value not in writers:
                sub = "" if self.partition_by is None else f"{self.partition_by}={value}/"
                final = f"{root}/{sub}part-{task}{SUFFIX}"
                staged = f"{root}/{self.attempt}/{sub}part-{task}{SUFFIX}"
                fs.create_dir(os.path.dirname(staged), recursive=True)
                sink = fs.open_output_stream(staged)
                writers[value] = (sink, pa.ipc.new_file(sink, schema))
                files.append((staged, final))
            return writers[value][1]

        for batch in iterator:
            if batch.num_rows == 0:
                continue
            if self.partition_by is None:
                writer_for(None, batch.schema).write_batch(batch)
                continue
            key = batch.column(batch.schema.get_field_index(self.partition_by))
            data = batch.drop_columns([self.partition_by])
            for value in pc.unique(key).to_pylist():
                mask = pc.is_null(key) if value is None else pc.equal(key, pa.scalar(value, key.type))
                writer_for(NULL_FOLDER if value is None else value, data.schema).write_batch(data.filter(mask))
        for sink, writer in writers.values():
            writer.close()
            sink.close()
        return _Committed(files)

    def commit(self, messages):
        fs, root = _fs(self.path)
        for message in messages:
            for staged, final in (message.files if message else []):
                fs.create_dir(os.path.dirname(final), recursive=True)
                fs.move(staged, final)
        self._drop_attempt(fs, root)

    def abort(self, messages):
        fs, root = _fs(self.path)
        self._drop_attempt(fs, root)

    def _drop_attempt(self, fs, root):
        """Remove this job's own staging folder (never anything else under ``path``)."""
        import pyarrow.fs as pafs
        staging = f"{root}/{self.attempt}"
        if fs.get_file_info(staging).type == pafs.FileType.Directory:
            fs.delete_dir(staging)


class FeatherDataSource(DataSource):
    """Folders of Feather files. Options: ``path``; ``folders`` (a JSON list) to read only these of it; ``partitionBy`` (one column) when writing."""

    @classmethod
    def name(cls):
        return FORMAT

    def schema(self):
        raise ValueError("the feather source needs a schema: spark.read.format('feather').schema(...)")

    def reader(self, schema: T.StructType):
        folders = self.options.get("folders")
        return _FileReader(self.options["path"], schema, json.loads(folders) if folders else None)

    def writer(self, schema: T.StructType, overwrite: bool):
        if overwrite:
            raise ValueError("the feather sink only adds files; write to a new folder instead of overwriting")
        return _FileWriter(self.options["path"], self.options.get("partitionBy"))


def register(spark: SparkSession) -> None:
    ship_package(spark)
    spark.dataSource.register(FeatherDataSource)


def read_feather(spark: SparkSession, path: str, schema: T.StructType, folders: list[str] | None = None) -> DataFrame:
    """Read every Feather file under ``path``, or under these ``folders`` of it, with ``schema``; one input partition per file."""
    register(spark)
    reader = spark.read.format(FORMAT).schema(schema)
    return (reader if folders is None else reader.option("folders", json.dumps(folders))).load(path)


def write_feather(df: DataFrame, path: str, partition_by: str | None = None) -> None:
    """Add ``df`` to the Feather folder ``path``, one file per task (and per ``partition_by`` value).

    Rows are only sorted within their task by the partition column, never
    shuffled to it, so a season holding a third of all rows is still written by
    every task in parallel.
    """
    register(df.sparkSession)
    if partition_by is None:
        df.write.format(FORMAT).mode("append").save(path)
        return
    (df.sortWithinPartitions(partition_by).write.format(FORMAT).mode("append")
     .option("partitionBy", partition_by).save(path))
