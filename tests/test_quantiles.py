import numpy as np
import pytest

from pitwall.functions.quantiles import box_stats, counted_quantiles, distributed_quantiles


def test_distributed_quantiles_with_a_hot_group(spark):
    rng = np.random.default_rng(11)
    rows = []
    # Group "hot" holds a third of the rows; values repeat; some are null.
    for i in range(3000):
        g = "hot" if i % 3 == 0 else f"g{i % 7}"
        v = float(rng.integers(0, 200)) / 4 if i % 11 else None
        rows.append((g, v))
    rows.append(("single", 5.0))
    df = spark.createDataFrame(rows, "g string, v double")
    probs = [0.1, 0.25, 0.5, 0.9]
    got = {r.g: r for r in distributed_quantiles(df, ["g"], "v", probs, partitions=13).collect()}
    groups = {}
    for g, v in rows:
        if v is not None:
            groups.setdefault(g, []).append(v)
    assert set(got) == set(groups)
    for g, values in groups.items():
        for p in probs:
            assert got[g][f"q{p:g}"] == pytest.approx(np.quantile(values, p), abs=1e-12), (g, p)


def test_box_stats_methods_agree(spark):
    rng = np.random.default_rng(5)
    rows = [(f"k{i % 4}", float(rng.normal(0, 1)) * (10 if i % 97 == 0 else 1)) for i in range(2000)]
    df = spark.createDataFrame(rows, "k string, v double")
    a = {r.k: r for r in box_stats(df, ["k"], "v").collect()}
    b = {r.k: r for r in box_stats(df, ["k"], "v", distributed=True).collect()}
    c = {r.k: r for r in box_stats(df, ["k"], "v", few_groups=True).collect()}
    assert a.keys() == b.keys() == c.keys()
    for k in a:
        for col in ("n", "q1", "median", "q3", "whisker_low", "whisker_high", "n_outliers"):
            assert a[k][col] == pytest.approx(b[k][col], abs=1e-12)
            assert a[k][col] == pytest.approx(c[k][col], abs=1e-12)
    assert sum(r.n_outliers for r in a.values()) > 0


@pytest.mark.parametrize("buckets", [2, 256])
def test_counted_quantiles_are_exact(spark, buckets):
    rng = np.random.default_rng(9)
    groups = {"near": 1 + rng.integers(0, 50, 400) * 2.0 ** -52, "wide": np.array([-1.7e308, 0.0, 5e-324, 1.7e308]), "one": np.array([3.5]),
              "same": np.full(30, 0.1), "mixed": np.concatenate([rng.normal(size=999), [1e12]])}
    rows = [(g, float(v)) for g, values in groups.items() for v in values] + [("mixed", None), (None, 1.0), ("empty", None)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(4).cache()
    got = {r.g: r for r in counted_quantiles(df, "g", "v", [0.0, 0.25, 0.9], ["a", "b", "c"], buckets).collect()}
    assert got.keys() == groups.keys()
    for g, values in groups.items():
        ordered = np.sort(values)
        for name, p in (("a", 0.0), ("b", 0.25), ("c", 0.9)):
            place = (len(values) - 1) * p
            low, high = ordered[int(np.floor(place))], ordered[int(np.ceil(place))]
            assert got[g][name] == pytest.approx(low + (place - np.floor(place)) * (high - low), rel=1e-15), (g, name)
    assert counted_quantiles(df.where("v is null"), "g", "v", [0.5], ["m"]).count() == 0


def test_few_groups_move_no_rows(spark):
    df = spark.createDataFrame([("a", float(i)) for i in range(50)], "k string, v double")
    plan = box_stats(df, ["k"], "v", few_groups=True)._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    shuffles = [n for n in plan.split("\n\n") if ") Exchange" in n.split("\n")[0]]
    # What is shuffled has been counted before.
    assert shuffles and all("count#" in n for n in shuffles) and "SortMergeJoin" not in plan
