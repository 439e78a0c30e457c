"""Mixing sources to target weights, with DataFrame functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.functions.ordinal import with_ordinal
from pitwall.session import stored

WORD = r"[^\x20\x09-\x0D]+"
#: Seeds tried for each source; the one that comes nearest to its target is used.
SEEDS = 16


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: list[float], share: float, most: float) -> DataFrame:
    """Columns ``source``, ``source_size`` and ``target`` from one row per source with its ``source_size``.

    Sources in ascending order, null last, take the weights in turn. A target
    stops at ``most`` times its source's size; what is above goes to the others
    by weight, again and again until none is above. Only sums reach the driver.
    """
    ordered = with_ordinal(sizes.withColumn("missing", F.col("source").isNull()), ["missing", "source"], "place").drop("missing")
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.pmod("place", F.lit(len(weights))) + 1).cast("int"))
    rows = stored(ordered.select("source", "source_size", weight.alias("weight"), (most * F.col("source_size")).alias("top")), "sources")
    total = rows.agg(F.sum("source_size")).first()[0] or 0
    level, capped = 0.0, -1
    while True:
        above = F.col("weight") * level >= F.col("top")
        state = rows.agg(F.coalesce(F.sum(F.when(above, F.col("top"))), F.lit(0.0)), F.sum(F.when(~above, F.col("weight"))),
                         F.count(F.when(above, 1))).first()
        if state[2] == capped or not state[1]:
            break
        capped, level = state[2], (share * total - state[0]) / state[1]
    return rows.select("source", "source_size", F.least(F.col("weight") * level, "top").alias("target"))


def _copies(rate: Column, seed: Column) -> Column:
    draw = F.pmod(F.xxhash64(seed, "id"), F.lit(1 << 53)) / float(1 << 53)
    return (F.floor(rate) + F.when(draw < rate - F.floor(rate), 1).otherwise(0)).cast("long")


def nearest_seeds(sized: DataFrame, targets: DataFrame, seed: int) -> DataFrame:
    """The targets with ``rate`` and ``seed``: of ``SEEDS`` seeds the one whose draws come nearest to the source's target."""
    rate = F.coalesce(F.col("target") / F.nullif("source_size", F.lit(0)), F.lit(0.0))
    rated = targets.select(F.col("source").alias("name"), "source_size", "target", rate.alias("rate"))
    seeds = range(seed, seed + SEEDS)
    taken = (sized.join(rated, F.col("source").eqNullSafe(F.col("name"))).groupBy(*rated.columns)
             .agg(*[F.sum(F.col("size") * _copies(F.col("rate"), F.lit(s))).alias(f"taken_{s}") for s in seeds]))
    best = F.array_min(F.array(*[F.struct(F.abs(F.col(f"taken_{s}") - F.col("target")), F.lit(s).alias("seed")) for s in seeds]))
    return taken.select(*rated.columns, best["seed"].alias("seed"))


def mix_sources(documents: DataFrame, weights: list[float], share: float = 1.0, most: float = 2.0, seed: int = 42,
                id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """Columns id, ``size``, ``source_size``, ``target`` and ``copies``: how often the mix holds each document.

    Sizes are words. All targets together are ``share`` of all words. Each
    document is taken floor(rate) times, where the rate is its source's target
    over its size, and once more with the rest as the probability; that draw
    hashes the id with a seed, so reruns agree. As chance weighs heavily on
    sources of few documents, each source uses the best of several seeds. Null
    texts have size 0, a null source is a source of its own, rows that repeat an
    id draw alike, and other columns are ignored.
    """
    sized = stored(documents.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size")), "sizes")
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, most)
    rates = stored(nearest_seeds(sized, targets, seed), "rates")
    return (sized.join(rates, F.col("source").eqNullSafe(F.col("name")))
            .select(F.col("id").alias(id_col), "size", "source_size", "target", _copies(F.col("rate"), F.col("seed")).alias("copies")))


def repeat_documents(documents: DataFrame, mix: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The documents of a mix, each as often as its ``copies`` say, with their own columns."""
    times = mix.where("copies > 0").select(F.col(id_col).alias("_mix_id"), F.col("copies").alias("_mix_copies")).dropDuplicates(["_mix_id"])
    return (documents.join(times, F.col(id_col).eqNullSafe(F.col("_mix_id")))
            .withColumn("_mix_copy", F.explode(F.sequence(F.lit(1), F.col("_mix_copies")))).select(*documents.columns))
