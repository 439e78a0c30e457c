"""Jobs that store tables as season-partitioned Feather folders and read Feather input."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.plans.laps import load_ingested
from pitwall.plans.telemetry import load_best_lap_telemetry
from pitwall.session import scratch_path
from pitwall.sources.feather import FORMAT as FEATHER
from pitwall.sources.feather import read_feather
from pitwall.sources.schemas import LAP_SCHEMA
from pitwall.sources.season_table import SeasonTable


def store_by_season(tables: dict[str, DataFrame], root: str) -> DataFrame:
    """Write each table as Feather files partitioned by Season under ``root``, in place of what it held for these seasons.

    Returns the rows per table and season as read back from the written files,
    so the report states what storage holds, not what the plan meant to write.
    """
    counts = []
    for name, df in tables.items():
        table = SeasonTable(df.sparkSession, f"{root}/{name}", df.schema, FEATHER)
        table.replace(df)
        stored = table.read()
        counts.append(stored.groupBy("Season").agg(F.count(F.lit(1)).alias("rows"))
                      .select(F.lit(name).alias("table"), "Season", "rows"))
    out = counts[0]
    for more in counts[1:]:
        out = out.unionByName(more)
    return out.orderBy("table", "Season")


def season_sink(spark: SparkSession, data_dir: str, min_races: int = 15) -> DataFrame:
    """Store every season's laps and regular drivers' best-lap telemetry; rows per table and season."""
    root = scratch_path(spark, "season_sink")
    return store_by_season({"laps": load_ingested(spark, data_dir),
                            "best_lap_telemetry": load_best_lap_telemetry(spark, data_dir, min_races)}, root)


def scan_lap_feather(spark: SparkSession, path: str) -> DataFrame:
    """Lap records from a folder of Feather files, with durations as bigint microseconds."""
    return read_feather(spark, path, LAP_SCHEMA)


# ---------------------------------------------------------------- reference SQL
# Rows per table and season that the season store must hold (default cohort threshold).

def _season_sink_sql() -> str:
    from pitwall.plans.laps import INGESTED_CTE
    from pitwall.plans.telemetry import BEST_LAP_TELEMETRY_SQL
    return f"""WITH {INGESTED_CTE}
SELECT 'laps' AS "table", Season, count(*) AS rows FROM ingested GROUP BY Season
UNION ALL
SELECT 'best_lap_telemetry' AS "table", Season, count(*) AS rows FROM ({BEST_LAP_TELEMETRY_SQL}) GROUP BY Season"""


SEASON_SINK_SQL = _season_sink_sql()
