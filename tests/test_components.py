"""Connected components: long chains, several groups, and links that say nothing."""

from pitwall.functions.components import connected_components
from pitwall.operators.telemetry import STYLE_MEASURES


def test_components_of_a_long_chain_and_a_pair(spark):
    links = [(i, i + 1) for i in range(300)] + [(900, 901), (901, 900), (5, 5), (None, 7), (950, None)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long"), "a", "b").collect()}
    assert {n: c for n, c in got.items() if n != c} == {**{i: 0 for i in range(1, 301)}, 901: 900}


def test_no_links_no_components(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long"), "a", "b").count() == 0
