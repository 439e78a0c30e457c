"""Exact quantiles and box-plot statistics.

``group_quantiles`` uses Spark's exact ``percentile`` aggregate, which keeps a
group's distinct values in memory: right for groups of bounded size such as a
stint, a driver's season or a team's pit stops.

``distributed_quantiles`` is exact for groups of any size. Values are range
partitioned on (group, value), so one huge group spreads over many tasks; each
partition is sorted and numbered, the numbered table is checkpointed so that
the sampled range bounds and row numbers stay fixed, and the rows at the two
ranks around each quantile position are fetched by an equi-join on their row
number. Only a table of (group, partition) counts is aggregated.

``counted_quantiles`` is exact for a fixed few groups of any size, and neither sorts
nor shuffles rows: it counts how many values fall into the buckets of a range, goes on
with the bucket that holds the wanted rank, and stops when only one value is left.
All interpolate linearly at position (n - 1) q of the sorted values.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.session import checkpoint_root


def _qname(p: float) -> str:
    return f"q{p:g}"


def group_quantiles(df: DataFrame, keys: list[str], value: str, probs: list[float],
                    names: list[str] | None = None) -> DataFrame:
    """Exact interpolated quantiles per group, for groups of bounded size."""
    names = names or [_qname(p) for p in probs]
    q = F.percentile(F.col(value), F.array(*[F.lit(float(p)) for p in probs]))
    out = df.filter(F.col(value).isNotNull()).groupBy(*keys).agg(q.alias("_q"))
    return out.select(*keys, *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def _narrow(df: DataFrame, keys: list[str], value: str, alias: str) -> DataFrame:
    """The non-null (keys, value) columns, checkpointed.

    Range partitioning samples its input in one job and the numbering runs in
    another; reading this narrow stored copy keeps both from recomputing the
    plan that produced ``df``.
    """
    checkpoint_root(df.sparkSession)
    narrow = df.select(*keys, F.col(value).alias(alias)).filter(F.col(alias).isNotNull())
    return narrow.checkpoint(eager=True)


def distributed_quantiles(df: DataFrame, keys: list[str], value: str, probs: list[float],
                          names: list[str] | None = None, partitions: int | None = None) -> DataFrame:
    """Exact interpolated quantiles per group, with no group held by one task."""
    names = names or [_qname(p) for p in probs]
    spark = df.sparkSession
    vals = _narrow(df, keys, value, "_v")
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranked = (vals.repartitionByRange(n_parts, *keys, "_v")
              .sortWithinPartitions(*keys, "_v")
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_mid", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    blocks = ranked.groupBy(*keys, "_pid").agg(F.count(F.lit(1)).alias("_cnt"), F.min("_mid").alias("_base"))
    before = Window.partitionBy(*keys).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumns({
        "_offset": F.coalesce(F.sum("_cnt").over(before), F.lit(0)),
        "_n": F.sum("_cnt").over(Window.partitionBy(*keys)),
    })
    prob_rows = F.explode(F.array(*[F.struct(F.lit(i).alias("qi"), F.lit(float(p)).alias("p"))
                                    for i, p in enumerate(probs)]))
    groups = blocks.select(*keys, "_n").distinct().withColumn("_q", prob_rows).select(*keys, "_n", "_q.*")
    groups = groups.withColumn("pos", (F.col("_n") - 1) * F.col("p")).withColumns({
        "lo": F.floor("pos").cast("long"), "hi": F.ceil("pos").cast("long"),
    })
    ends = groups.withColumn("rank", F.explode(F.array("lo", "hi"))).select(*keys, "rank").distinct()
    located = (ends.join(blocks, keys)
               .filter((F.col("rank") >= F.col("_offset")) & (F.col("rank") < F.col("_offset") + F.col("_cnt")))
               .select(*keys, "rank", (F.col("_base") + F.col("rank") - F.col("_offset")).alias("_mid")))
    values = located.join(ranked.select("_mid", "_v"), "_mid").select(*keys, "rank", "_v")
    lo_v = values.withColumnRenamed("rank", "lo").withColumnRenamed("_v", "v_lo")
    hi_v = values.withColumnRenamed("rank", "hi").withColumnRenamed("_v", "v_hi")
    interp = (groups.join(lo_v, keys + ["lo"]).join(hi_v, keys + ["hi"])
              .withColumn("qv", F.col("v_lo") + (F.col("pos") - F.col("lo")) * (F.col("v_hi") - F.col("v_lo"))))
    wide = interp.groupBy(*keys).pivot("qi", list(range(len(probs)))).agg(F.first("qv"))
    return wide.select(*keys, *[F.col(str(i)).alias(n) for i, n in enumerate(names)])


def counted_quantiles(df: DataFrame, key: str, value: str, probs: list[float], names: list[str], buckets: int = 256) -> DataFrame:
    """Exact interpolated quantiles of a few groups; null values and a null group are left out.

    Each round is one pass over the rows that combines counts within tasks, and
    returns at most ``buckets`` rows for each group and rank. Rounds end with a
    range of one value, at the latest once doubles can't part it any more.
    """
    spark, v = df.sparkSession, F.col(value)
    rows = df.filter(v.isNotNull()).select(key, value)
    groups = {r[0]: r for r in rows.groupBy(key).agg(F.count(v), F.min(v), F.max(v)).collect() if r[0] is not None}
    # For each group and rank: the range that holds it, and how many values lie below that range.
    found = {(g, rank): (lo, hi, 0) for g, (_, n, lo, hi) in groups.items()
             for p in probs for rank in (math.floor((n - 1) * p), math.ceil((n - 1) * p))}
    while True:
        ranges = sorted({(g, lo, hi) for (g, _), (lo, hi, _) in found.items() if lo < hi})
        if not ranges:
            break
        kind = f"_range int, {key} {df.schema[key].dataType.simpleString()}, _lo double, _hi double"
        wanted = F.broadcast(spark.createDataFrame([(i, *r) for i, r in enumerate(ranges)], kind))
        # Halves, so that the width of the widest range is still a number; that of the narrowest may be 0.
        share = F.coalesce(F.try_divide(v / 2 - F.col("_lo") / 2, F.col("_hi") / 2 - F.col("_lo") / 2), (v > F.col("_lo")).cast("double"))
        counts = (rows.join(wanted, key).filter(v.between(F.col("_lo"), F.col("_hi")))
                  .groupBy("_range", F.least(F.floor(share * buckets), F.lit(buckets - 1)).alias("_bucket"))
                  .agg(F.count(v).alias("n"), F.min(v).alias("lo"), F.max(v).alias("hi")).collect())
        parts = {r: [] for r in ranges}
        for c in sorted(counts, key=lambda c: c["_bucket"]):
            parts[ranges[c["_range"]]].append(c)
        for (g, rank), (lo, hi, below) in found.items():
            for c in parts.get((g, lo, hi), []):
                if rank < below + c.n:
                    found[g, rank] = (c.lo, c.hi, below)
                    break
                below += c.n

    def at(g, p: float) -> float:
        place = (groups[g][1] - 1) * p
        low, high = (found[g, rank(place)][0] for rank in (math.floor, math.ceil))
        return low + (place - math.floor(place)) * (high - low)
    return spark.createDataFrame([(g, *[float(at(g, p)) for p in probs]) for g in groups],
                                 f"{key} {df.schema[key].dataType.simpleString()}, " + ", ".join(f"{n} double" for n in names))


def box_stats(df: DataFrame, keys: list[str], value: str, distributed: bool = False, few_groups: bool = False) -> DataFrame:
    """Box-plot statistics per group: n, quartiles, whiskers at 1.5 IQR and outlier count.

    ``few_groups`` says that the one key has a fixed few values: their quartiles
    are counted and sent to the rows, which stay where they are.
    """
    if few_groups:
        df = _narrow(df, keys, value, value)
        q = F.broadcast(counted_quantiles(df, *keys, value, [0.25, 0.5, 0.75], ["q1", "median", "q3"]))
    elif distributed:
        df = _narrow(df, keys, value, value)
        q = distributed_quantiles(df, keys, value, [0.25, 0.5, 0.75], ["q1", "median", "q3"])
    else:
        q = group_quantiles(df, keys, value, [0.25, 0.5, 0.75], ["q1", "median", "q3"])
    q = q.withColumn("IQR", F.col("q3") - F.col("q1")).withColumns({
        "_lo": F.col("q1") - 1.5 * F.col("IQR"), "_hi": F.col("q3") + 1.5 * F.col("IQR"),
    })
    v = F.col(value)
    stats = (df.filter(v.isNotNull()).join(q, keys)
             .groupBy(*keys)
             .agg(F.count(F.lit(1)).alias("n"),
                  F.min(F.when(v >= F.col("_lo"), v)).alias("whisker_low"),
                  F.max(F.when(v <= F.col("_hi"), v)).alias("whisker_high"),
                  F.count_if((v < F.col("_lo")) | (v > F.col("_hi"))).alias("n_outliers")))
    return (stats.join(q, keys)
            .select(*keys, "n", "q1", "median", "q3", "whisker_low", "whisker_high", "n_outliers"))
