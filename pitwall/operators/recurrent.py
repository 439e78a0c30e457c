"""A recurrent network for next-lap times, trained by gradients that Spark sums over all partitions.

The network is a minimal gated unit (one gate decides what to forget and what to
take in) plus a direct term for the latest lap. Every step uses all rows, so its
result does not depend on how they are spread.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.session import ship_package, stored

HIDDEN, RATE, PATIENCE = 12, 0.03, 20
#: Errors below this share of the label's spread count less than their size, which smooths the absolute loss at zero.
SMOOTH = 0.02
#: Windows whose gradient is computed at once; their states should fit a core's cache.
AT_ONCE = 2000
#: Windows that are worth a task of their own in every step.
TASK_WINDOWS = 500_000


def shapes(features: int) -> dict[str, tuple[int, ...]]:
    return {"gate_x": (features, HIDDEN), "gate_h": (HIDDEN, HIDDEN), "gate": (HIDDEN,), "new_x": (features, HIDDEN),
            "new_h": (HIDDEN, HIDDEN), "new": (HIDDEN,), "out": (HIDDEN,), "latest": (features,), "level": (1,)}


def unpack(weights: np.ndarray, features: int) -> dict[str, np.ndarray]:
    """Named views of one flat vector of weights."""
    sizes = {k: int(np.prod(s)) for k, s in shapes(features).items()}
    parts = np.split(weights, np.cumsum(list(sizes.values()))[:-1])
    return {k: p.reshape(s) for (k, s), p in zip(shapes(features).items(), parts, strict=True)}


def forward(weights: np.ndarray, laps: np.ndarray) -> tuple[np.ndarray, list[tuple], np.ndarray]:
    """Predictions for ``laps`` by (row, lap, feature), the trace of every lap and the last state, both by (unit, row).

    Works in the precision of ``laps``.
    """
    w, trace = unpack(weights.astype(laps.dtype), laps.shape[2]), []
    from_lap = np.hstack([w["gate_x"], w["new_x"]]).T
    state = np.zeros((HIDDEN, len(laps)), laps.dtype)
    for x in np.ascontiguousarray(laps.transpose(1, 2, 0)):
        both = from_lap @ x
        gate, new = both[:HIDDEN], both[HIDDEN:]
        gate += w["gate_h"].T @ state + w["gate"][:, None]
        gate *= 0.5
        np.tanh(gate, out=gate)
        gate += 1
        gate *= 0.5
        held = gate * state
        new += w["new_h"].T @ held + w["new"][:, None]
        np.tanh(new, out=new)
        trace.append((x, state, gate, new, held))
        state = state + gate * (new - state)
    return w["out"] @ state + w["latest"] @ x + w["level"][0], trace, state


def gradient(weights: np.ndarray, laps: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Gradient of the summed loss by every weight."""
    total = np.zeros(len(weights))
    for first in range(0, len(laps), AT_ONCE):
        total += _gradient(weights, laps[first:first + AT_ONCE], target[first:first + AT_ONCE])
    return total


def _gradient(weights: np.ndarray, laps: np.ndarray, target: np.ndarray) -> np.ndarray:
    w, grad = unpack(weights.astype(laps.dtype), laps.shape[2]), np.zeros(len(weights), laps.dtype)
    g = unpack(grad, laps.shape[2])
    guess, trace, state = forward(weights, laps)
    error = np.clip((guess - target.astype(laps.dtype)) / SMOOTH, -1, 1)
    g["out"] += state @ error
    g["latest"] += trace[-1][0] @ error
    g["level"] += error.sum()
    flow = w["out"][:, None] * error
    for x, before, gate, new, held in reversed(trace):
        kept = 1 - gate
        by_new = flow * gate * (1 - new * new)
        through = w["new_h"] @ by_new
        by_gate = (flow * (new - before) + through * before) * gate * kept
        for name, by, state in (("new", by_new, held), ("gate", by_gate, before)):
            g[f"{name}_x"] += x @ by.T
            g[f"{name}_h"] += state @ by.T
            g[name] += by.sum(axis=1)
        flow = flow * kept + through * gate + w["gate_h"] @ by_gate
    return grad


@dataclass
class LapForecaster:
    weights: np.ndarray
    features: int
    mean: float
    spread: float

    def predict(self, frame: DataFrame, steps_col: str = "steps", output: str = "prediction") -> DataFrame:
        """``frame`` with the predicted label of each flattened window in ``steps_col``."""
        @F.pandas_udf("double")
        def score(steps: pd.Series) -> pd.Series:
            if not len(steps):
                return pd.Series([], dtype=float)
            laps = np.stack(steps.to_numpy()).reshape(len(steps), -1, self.features)
            return pd.Series(self.mean + self.spread * forward(self.weights, laps)[0])
        ship_package(frame.sparkSession)
        return frame.withColumn(output, score(steps_col))


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same windows with their steps as single-precision bytes."""
    for batch in batches:
        if batch.num_rows:
            steps = batch.column("steps").flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1).astype(np.float32)
            yield pa.RecordBatch.from_pydict({"steps": [s.tobytes() for s in steps], "label": batch.column("label"), "validation": batch.column("validation")})


def fit_forecaster(rows: DataFrame, features: int, seed: int = 42, max_iter: int = 200) -> LapForecaster | None:
    """Learn from ``rows`` (steps, label, validation); None without training rows.

    Training ends when the error on validation rows has not fallen for ``PATIENCE``
    steps, and the weights with the least such error are returned.
    """
    ship_package(rows.sparkSession)
    table = stored(rows.where("label is not null").select("steps", F.col("label").cast("double").alias("label"), "validation"), "lap-windows")
    known = table.where("not validation").agg(F.avg("label").alias("mean"), F.stddev_pop("label").alias("spread"), F.count("*").alias("rows")).first()
    if known["mean"] is None:
        return None
    mean, spread = known["mean"], known["spread"] or 1.0
    # Every step reads all windows, so they are packed once and spread over all cores.
    tasks = max(rows.sparkSession.sparkContext.defaultParallelism, known["rows"] // TASK_WINDOWS)
    table = stored(table.repartition(tasks).mapInArrow(_packed, "steps binary, label double, validation boolean"), "packed-windows")
    size = sum(int(np.prod(s)) for s in shapes(features).values())
    weights = np.random.default_rng(seed).normal(0, 0.2, size)
    unpack(weights, features)["latest"][:] = 0

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size + 3)
        for batch in batches:
            if batch.num_rows:
                laps = np.frombuffer(b"".join(batch.column("steps").to_pylist()), np.float32).reshape(batch.num_rows, -1, features)
                target = (batch.column("label").to_numpy() - mean) / spread
                held = batch.column("validation").to_numpy(zero_copy_only=False).astype(bool)
                total[:size] += gradient(weights, laps[~held], target[~held])
                missed = np.abs(forward(weights, laps[held])[0] - target[held]).sum()
                total[size:] += [(~held).sum(), missed, held.sum()]
        yield pa.RecordBatch.from_pydict({"slot": np.arange(size + 3, dtype=np.int32), "value": total})

    first, second, best, waited = np.zeros(size), np.zeros(size), (np.inf, weights.copy()), 0
    for number in range(1, max_iter + 1):
        # One number per weight comes back, however many rows and partitions there are.
        sums = table.mapInArrow(step, "slot int, value double").groupBy("slot").agg(F.sum("value")).collect()
        total = np.array([value for _, value in sorted(sums)])
        trained, missed, held = total[size:]
        waited += 1
        if not held or missed / held < best[0]:
            best, waited = (missed / held if held else np.inf, weights.copy()), 0
        if waited >= PATIENCE:
            break
        by = total[:size] / trained
        first, second = 0.9 * first + 0.1 * by, 0.99 * second + 0.01 * by ** 2
        weights = weights - RATE * (1 - number / (max_iter + 1)) * first / (1 - 0.9 ** number) / (np.sqrt(second / (1 - 0.99 ** number)) + 1e-8)
    return LapForecaster(best[1], features, mean, spread)
