"""Table profiles: column overview, distinct values and null shares.

Each profile is one aggregate pass (or one distinct) over the table, unpivoted
to one row per column; only the schema is read on the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _schema_frame(df: DataFrame) -> DataFrame:
    rows = [(f.name, i + 1, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)]
    return df.sparkSession.createDataFrame(rows, "column string, position int, type string")


def table_overview(df: DataFrame) -> DataFrame:
    """Per column: position, Spark type, non-null count, and the table's row count."""
    cols = df.columns
    counts = df.agg(F.count(F.lit(1)).alias("__rows"),
                    *[F.count(F.col(f"`{c}`")).alias(f"c{i}") for i, c in enumerate(cols)])
    long = counts.unpivot(["__rows"], [f"c{i}" for i in range(len(cols))], "_slot", "non_null")
    names = df.sparkSession.createDataFrame([(f"c{i}", c) for i, c in enumerate(cols)], "_slot string, column string")
    return (long.join(F.broadcast(names), "_slot").join(F.broadcast(_schema_frame(df)), "column")
            .select("column", "position", "type", F.col("non_null").cast("bigint"),
                    F.col("__rows").cast("bigint").alias("rows"))
            .orderBy("position"))


def distinct_values(df: DataFrame, exclude: list[str] | None = None) -> DataFrame:
    """Every distinct value (as text, null kept) of every column not excluded, with the column's count."""
    cols = [c for c in df.columns if c not in set(exclude or [])]
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(f"`{c}`").cast("string").alias("value")) for c in cols
    ])).alias("_e")).select("_e.column", "_e.value").distinct()
    counts = long.groupBy("column").agg(F.count(F.lit(1)).alias("n_distinct"))
    return long.join(F.broadcast(counts), "column").select("column", "value", "n_distinct")


def null_fractions(df: DataFrame) -> DataFrame:
    """Share of nulls per column, highest first."""
    cols = df.columns
    shares = df.agg(*[F.avg(F.col(f"`{c}`").isNull().cast("double")).alias(f"c{i}") for i, c in enumerate(cols)])
    long = shares.unpivot([], [f"c{i}" for i in range(len(cols))], "_slot", "null_fraction")
    names = df.sparkSession.createDataFrame([(f"c{i}", c) for i, c in enumerate(cols)], "_slot string, column string")
    return (long.join(F.broadcast(names), "_slot").select("column", "null_fraction")
            .orderBy(F.col("null_fraction").desc(), "column"))
