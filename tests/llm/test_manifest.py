"""The manifest's trees and proofs against a direct version on whole lists."""

import hashlib

import pytest
from pyspark.sql import functions as F

from pitwall.llm import manifest

SCHEMA = "doc_id long, text string, source string, lang string, n_chars long, leaf string, place int, tree string"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_leaf(row):
    values = ["-" if row[c] is None else f"{len(str(row[c]).encode())}:{row[c]}" for c in manifest.FIELDS]
    return digest(*values)


def plain_tree(nodes):
    """The root, and for each node the siblings on its way up, in order."""
    siblings, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, place in enumerate(at):
            run = place // 3 * 3
            siblings[i] += nodes[run:place] + nodes[place + 1:run + 3]
        at = [place // 3 for place in at]
        nodes = [digest(*nodes[i:i + 3]) for i in range(0, len(nodes), 3)]
    return nodes[0], siblings


def plain_manifest(rows):
    sources = sorted({r["source"] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    trees = []
    for source in sources:
        mine = sorted([r for r in rows if r["source"] == source], key=lambda r: (r["doc_id"] is not None, r["doc_id"] or 0, plain_leaf(r)))
        trees.append((mine, *plain_tree([plain_leaf(r) for r in mine])))
    root, above = plain_tree([t[1] for t in trees])
    return [(r["doc_id"], plain_leaf(r), subroot, root, digest(*own, *top))
            for (mine, subroot, siblings), top in zip(trees, above, strict=True) for r, own in zip(mine, siblings, strict=True)]


@pytest.mark.parametrize("levels", [1, 2, 6])
def test_manifest_equals_a_direct_version(spark, monkeypatch, levels):
    monkeypatch.setattr(manifest, "LEVELS", levels)
    # Sizes around whole runs and blocks, texts with line breaks, missing values, and repeated and missing ids.
    sizes = {None: 10, "a": 1, "b": 3, "é": 9, "z": 28, "": 2, "Z": 82}
    rows = [(None if i == 5 else i // 2 * 2 if i % 10 == 1 else i, [None, "", "x\ny", "日本"][i % 4], s, None if i % 3 else "en", i, "x", 0, "x")
            for s, n in sizes.items() for i in range(n)]
    table = spark.createDataFrame(rows, SCHEMA).repartition(5)
    got = manifest.build_manifest(table, carry=["text", "leaf"])
    found = got.select("doc_id", "leaf", "subroot", "root", manifest.proof_digest(F.col("steps")), manifest.fold(F.col("leaf"), F.col("steps")).alias("folded"))
    want = plain_manifest([r.asDict() for r in table.collect()])
    assert sorted(map(tuple, found.collect()), key=str) == sorted([(*w, w[3]) for w in want], key=str)
    assert got.select("carried.*").columns == ["text", "leaf"]


def test_a_changed_row_leads_to_another_root(spark):
    table = spark.createDataFrame([(i, f"text {i}", "s", "en", 6, "x", 0, "x") for i in range(5)], SCHEMA)
    other = manifest.row_digest(F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), F.concat("text", F.lit("!")))
    got = manifest.build_manifest(table.withColumn("other", other), carry=["other"])
    assert got.where(manifest.fold(F.col("carried.other"), F.col("steps")) == F.col("root")).count() == 0


def test_no_rows(spark):
    assert manifest.build_manifest(spark.createDataFrame([], SCHEMA)).count() == 0
