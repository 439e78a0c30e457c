"""A Merkle manifest of a dataset: one digest for all rows, and a proof for each.

Rows are leaves of a tree per source, whose roots are the leaves of one more tree.
A tree is cut into aligned blocks of ``FAN ** LEVELS`` nodes. A block is one row that
keeps each of its levels as a single string of hex digests laid end to end: the parents
of a level are hashes of its substrings of ``FAN`` digests, and what stands left and
right of a digest within its substring is a step of its proof. The tops of all blocks
are the nodes of the next tier, until one is left.

Level strings are held as binary, where a substring costs the same wherever it starts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.functions.ordinal import with_ordinal
from pitwall.session import stored

FAN, LEVELS, DIGEST = 3, 6, 64
FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]
STEPS = "array<struct<left: binary, right: binary>>"


def row_digest(*fields: Column) -> Column:
    """Hash of a row: each field as its length in bytes and its value, so that no two rows read alike."""
    parts = [F.coalesce(F.concat(F.octet_length(f.cast("string")).cast("string"), F.lit(":"), f.cast("string")), F.lit("-")) for f in fields]
    return F.sha2(F.concat(*parts), 256)


def hashed(*parts: Column) -> Column:
    return F.sha2(F.concat(*parts), 256).cast("binary")


def digests(level: Column, start: Column, many: Column | int) -> Column:
    """Some digests of a level string, from the one at ``start`` on; fewer at its end."""
    return F.substring(level, (start * DIGEST + 1).cast("int"), (F.lit(many) * DIGEST).cast("int"))


def level_strings(leaves: Column, alone: Column) -> Column:
    """All levels of a block, lowest first; a block that is its whole tree ends with its root."""
    def next_level(levels: Column, _: Column) -> Column:
        last = F.element_at(levels, -1)
        runs = F.sequence(F.lit(0), F.ceil(F.octet_length(last) / (FAN * DIGEST)).cast("int") - 1)
        parents = F.array_join(F.transform(runs, lambda i: F.sha2(digests(last, i * FAN, FAN), 256)), "").cast("binary")
        return F.when(alone & (F.octet_length(last) == DIGEST), levels).otherwise(F.concat(levels, F.array(parents)))
    return F.aggregate(F.sequence(F.lit(1), F.lit(LEVELS)), F.array(leaves), next_level)


def steps_up(levels: Column, place: Column) -> Column:
    """For the leaf at ``place`` of a block: what stands left and right of its ancestor in each level below the top."""
    def step(level: Column, k: Column) -> Column:
        node = F.floor(place / F.pow(F.lit(FAN), k)).cast("int")
        run = node - node % FAN
        return F.struct(digests(level, run, node - run).alias("left"), digests(level, node + 1, run + FAN - 1 - node).alias("right"))
    return F.transform(F.slice(levels, 1, F.size(levels) - 1), step)


def fold(leaf: Column, steps: Column) -> Column:
    """The root that a leaf and its proof lead to."""
    return F.aggregate(steps, leaf.cast("binary"), lambda node, s: hashed(s["left"], node, s["right"])).cast("string")


def grow_trees(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Stored tiers of blocks, lowest first, and the root of each tree as columns ``tree`` and ``digest``.

    ``nodes`` has ``tree`` (never null), ``place`` (from 0 without gaps), ``digest`` and ``row``, which is carried along.
    """
    size, tiers, tops = FAN ** LEVELS, [], None
    while True:
        held = F.array_sort(F.collect_list(F.struct("place", "digest", "row")))
        blocks = nodes.groupBy("tree", F.floor(F.col("place") / size).alias("block")).agg(held.alias("nodes"))
        alone = nodes.groupBy("tree").agg((F.max("place") < size).alias("alone"))
        leaves = F.array_join(F.transform("nodes", lambda n: n["digest"]), "").cast("binary")
        tier = stored(blocks.join(alone, "tree").withColumn("levels", level_strings(leaves, F.col("alone"))), "merkle-blocks")
        top = tier.select("tree", "alone", F.col("block").alias("place"), F.element_at("levels", -1).cast("string").alias("digest"), F.lit(0).alias("row"))
        done = top.where("alone").select("tree", "digest")
        tiers, tops, nodes = [*tiers, tier], tops.union(done) if tops else done, top.where("not alone").drop("alone")
        if nodes.isEmpty():
            return tiers, tops


def prove(tiers: list[DataFrame], above: DataFrame) -> DataFrame:
    """Columns ``row``, ``digest``, ``steps`` and ``known`` of every leaf; ``above`` has the ``steps`` and ``known`` that follow each ``tree``'s root."""
    upper = None
    for tier in reversed(tiers):
        ends = tier.where("alone").select("tree", "block").join(above, "tree")
        following = ends.unionByName(upper.select("tree", F.col("place").alias("block"), "steps", "known")) if upper else ends
        places = F.sequence(F.lit(0), F.size("nodes") - 1)
        own = F.transform(places, lambda i: F.struct(F.get("nodes", i).alias("node"), steps_up(F.col("levels"), i).alias("steps")))
        upper = (tier.join(following, ["tree", "block"])
                 .select("tree", "known", F.col("steps").alias("later"), F.explode(own).alias("own"))
                 .select("tree", "own.node.*", F.concat("own.steps", "later").alias("steps"), "known"))
    return upper


def build_manifest(rows: DataFrame, fields: list[str] = FIELDS, id_col: str = "doc_id", source_col: str = "source",
                   carry: list[str] | None = None) -> DataFrame:
    """Columns id, ``leaf``, ``subroot``, ``root`` and ``steps`` for every row, and the ``carry`` columns as a struct ``carried``.

    A leaf hashes the row's ``fields``. The leaves of a source ascend by id, then
    by digest, missing ids first; the sources ascend by their bytes, a missing
    one first. Every ``FAN`` nodes in a row have one parent, the last run may be
    shorter. ``steps`` holds what stands left and right of the leaf and of each
    of its ancestors, so ``fold`` leads from leaf to root. Rows that repeat or
    lack an id are leaves of their own; an empty table has no rows and no root.
    """
    kept = F.struct(*[F.col(c) for c in carry]) if carry else F.lit(0)
    leaves = stored(rows.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), row_digest(*map(F.col, fields)).alias("digest"),
                                kept.alias("carried")), "leaves")
    placed = with_ordinal(leaves.withColumn("named", F.col("source").isNotNull()), ["named", "source", "id", "digest"], "place")
    sources = stored(placed.groupBy("source").agg(F.min("place").alias("tree")), "sources")
    own = (placed.join(sources.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
           .select("tree", (F.col("place") - F.col("tree")).alias("place"), "digest", F.struct("id", "carried").alias("row")))
    tiers, subroots = grow_trees(own)
    # The first place of a source tells its rank among the sources.
    ranked = with_ordinal(subroots, ["tree"], "place").select(F.lit(0).alias("tree"), "place", "digest", F.col("tree").alias("row"))
    top_tiers, root = grow_trees(ranked)
    end = root.select("tree", F.array().cast(STEPS).alias("steps"), F.col("digest").alias("known"))
    above = prove(top_tiers, end).select(F.col("row").alias("tree"), "steps", F.struct(F.col("digest").alias("subroot"), F.col("known").alias("root")).alias("known"))
    return prove(tiers, above).select(F.col("row.id").alias(id_col), F.col("digest").alias("leaf"), "known.*", "steps", *(["row.carried"] if carry else []))


def proof_digest(steps: Column) -> Column:
    """One hash over all siblings of a proof, bottom up and left to right."""
    return F.sha2(F.array_join(F.transform(steps, lambda s: F.concat(s["left"], s["right"]).cast("string")), ""), 256)
