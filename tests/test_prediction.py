import math
import os
import tempfile

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from pitwall.operators import prediction as pr
from pitwall.operators import recurrent
from pitwall.plans.laps import load_features

KEY = ["event_id", "Driver", "LapNumber"]


def test_split_reads_its_windows_only_to_order_them(spark):
    """One pass samples the order and one sorts by it; the numbered windows are then counted. Null keys and repeats keep their place."""
    seen = spark.sparkContext.accumulator(0)

    def watched(batches):
        for batch in batches:
            seen.add(len(batch))
            yield batch

    keys = spark.range(40).selectExpr("id % 3 AS event_id", "if(id % 7 = 0, null, 'D') AS Driver", "int(id % 20) AS LapNumber")
    split = pr.sequence_split(keys.mapInPandas(watched, keys.schema)).cache()
    assert split.groupBy("role").count().collect() and seen.value == 2 * 40
    assert split.filter("role = 'validation'").count() == 8 and split.select(*KEY).exceptAll(keys).isEmpty() and split.count() == 40
    assert pr.sequence_split(keys.limit(0)).isEmpty()


def test_network_gradient_equals_differences():
    rng = np.random.default_rng(1)
    weights = rng.normal(0, 0.3, sum(int(np.prod(s)) for s in recurrent.shapes(3).values()))
    laps, target = rng.normal(size=(4, 5, 3)), rng.normal(size=4) + 5
    for i, slope in enumerate(recurrent.gradient(weights, laps, target)):
        step = np.eye(len(weights))[i] * 1e-6
        up, down = (np.abs(recurrent.forward(weights + s, laps)[0] - target).sum() for s in (step, -step))
        assert slope == pytest.approx((up - down) / 2e-6, abs=1e-5)


def test_network_gradient_in_single_precision():
    """Windows in single precision are worked in it, part by part, and the gradient stays close to that in double precision."""
    rng = np.random.default_rng(2)
    weights = rng.normal(0, 0.3, sum(int(np.prod(s)) for s in recurrent.shapes(3).values()))
    laps, target = rng.normal(size=(recurrent.AT_ONCE + 700, 5, 3)), rng.normal(size=recurrent.AT_ONCE + 700)
    single = laps.astype(np.float32)
    assert recurrent.forward(weights, single)[0].dtype == np.float32
    want = recurrent.gradient(weights, laps, target)
    assert np.abs(recurrent.gradient(weights, single, target) - want).max() < 1e-4 * np.abs(want).max()
