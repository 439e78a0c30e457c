"""Dense 0-based positions of rows in a global order, without a single-partition window."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.session import checkpoint_root


def with_ordinal(df: DataFrame, order_cols: list[str], name: str = "idx") -> DataFrame:
    """Add ``name`` = 0-based position of each row in ``order_cols`` order (keys assumed unique).

    Rows are range partitioned and numbered inside each sorted partition; only
    the per-partition counts are combined, and the numbered table is
    checkpointed so the sampled range bounds stay fixed.
    """
    checkpoint_root(df.sparkSession)
    ranked = (df.repartitionByRange(*order_cols).sortWithinPartitions(*order_cols)
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_mid", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    blocks = ranked.groupBy("_pid").agg(F.count(F.lit(1)).alias("_cnt"), F.min("_mid").alias("_base"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_offset", F.coalesce(F.sum("_cnt").over(before), F.lit(0)))
    return (ranked.join(F.broadcast(blocks), "_pid")
            .withColumn(name, (F.col("_offset") + F.col("_mid") - F.col("_base")).cast("bigint"))
            .drop("_pid", "_mid", "_cnt", "_base", "_offset"))
