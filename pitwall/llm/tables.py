"""Running Arrow functions over documents, and reading the text tables."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from pitwall.session import ship_package


def read_text_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def map_batches(df: DataFrame, step: Callable[[pa.RecordBatch], pa.RecordBatch | Iterator[pa.RecordBatch]],
                schema: str) -> DataFrame:
    """Apply ``step`` to every Arrow batch; it returns one batch or yields several."""
    ship_package(df.sparkSession)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                out = step(batch)
                if isinstance(out, pa.RecordBatch):
                    yield out
                else:
                    yield from out
    return df.mapInArrow(run, schema)


def batch_of(**columns) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns.values()],
                                      names=list(columns))


def lists_of(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """A list column over one flat array: row i has ``values[offsets[i]:offsets[i + 1]]``."""
    return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(values))


def complete_groups(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Tables that hold whole runs of equal ``key`` values, from batches sorted by it."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        last = int(np.flatnonzero(keys != keys[-1])[-1]) + 1 if (keys != keys[-1]).any() else 0
        if held and (last or held[-1].column(key)[-1].as_py() != keys[0]):
            head = [batch.slice(0, last)] if last and held[-1].column(key)[-1].as_py() == keys[0] else []
            if head:
                yield pa.Table.from_batches(held + head)
            else:
                yield pa.Table.from_batches(held)
                if last:
                    yield pa.Table.from_batches([batch.slice(0, last)])
            held = [batch.slice(last)]
        elif last:
            yield pa.Table.from_batches([batch.slice(0, last)])
            held = [batch.slice(last)]
        else:
            held.append(batch)
    if held:
        yield pa.Table.from_batches(held)
