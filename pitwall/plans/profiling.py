"""Jobs profiling the raw lap table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitwall.operators import profile as pf
from pitwall.sources.tables import read_table


def table_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column overview of the lap table."""
    return pf.table_overview(read_table(spark, data_dir, "lap_times"))


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct values of every column of the lap table."""
    return pf.distinct_values(read_table(spark, data_dir, "lap_times"))


def null_fractions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null share of every column of the lap table."""
    return pf.null_fractions(read_table(spark, data_dir, "lap_times"))


# ---------------------------------------------------------------- reference SQL

_LAP_COLUMNS = [
    "event_id", "Time", "Driver", "DriverNumber", "LapTime", "LapNumber", "Stint", "PitOutTime", "PitInTime",
    "Sector1Time", "Sector2Time", "Sector3Time", "Sector1SessionTime", "Sector2SessionTime",
    "Sector3SessionTime", "SpeedI1", "SpeedI2", "SpeedFL", "SpeedST", "IsPersonalBest", "Compound",
    "TyreLife", "FreshTyre", "Team", "LapStartTime", "LapStartDate", "TrackStatus", "Position", "Deleted",
    "DeletedReason", "FeedGenerated", "IsAccurate",
]

NULL_FRACTIONS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column, avg(({c} IS NULL)::DOUBLE) AS null_fraction FROM lap_times" for c in _LAP_COLUMNS)

TABLE_OVERVIEW_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column, {i + 1} AS position, count({c})::BIGINT AS non_null, count(*)::BIGINT AS rows "
    f"FROM lap_times" for i, c in enumerate(_LAP_COLUMNS))
