"""Column expressions shared by the operators.

Keys: a race is (Season, GrandPrix); windows over laps are always keyed by a
race so that one hash partitioning on the race serves all of them.
"""

from __future__ import annotations

from pyspark.sql import Column, Window
from pyspark.sql import functions as F

RACE = ["Season", "GrandPrix"]
RACE_DRIVER = RACE + ["Driver"]
RACE_DRIVER_STINT = RACE_DRIVER + ["Stint"]
RACE_LAP = RACE + ["LapNumber"]

# Tyre compounds: the three dry slicks, and every compound a racing lap may use.
SLICKS = ["SOFT", "MEDIUM", "HARD"]
RACING_COMPOUNDS = ["SOFT", "MEDIUM", "HARD", "INTERMEDIATE", "WET"]

# Track-status digits that neutralise a lap: 4 safety car, 5 red flag,
# 6 virtual safety car, 7 virtual safety car ending.
NEUTRALISING_FLAGS = ["TS_4", "TS_5", "TS_6", "TS_7"]

MICROS = 1_000_000.0


def micros_to_seconds(col: str | Column) -> Column:
    """Microsecond durations as double seconds (null stays null)."""
    c = F.col(col) if isinstance(col, str) else col
    return c / F.lit(MICROS)


def flag(col: str) -> Column:
    """A nullable boolean read as false when null."""
    return F.coalesce(F.col(col), F.lit(False))


def any_flag(cols: list[str]) -> Column:
    out = F.lit(False)
    for c in cols:
        out = out | flag(c)
    return out


def neutralised() -> Column:
    return any_flag(NEUTRALISING_FLAGS)


def w(keys: list[str], *order) -> Window:
    spec = Window.partitionBy(*keys)
    return spec.orderBy(*order) if order else spec
