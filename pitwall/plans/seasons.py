"""Jobs over whole seasons: refreshing a season, driver form and scorecards, and lap-time forecasts."""

from __future__ import annotations

import uuid
from dataclasses import replace

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.operators import cleaning as cl
from pitwall.operators import forecast as fc
from pitwall.operators import pits, reports, telemetry, tyres
from pitwall.operators.features import scaled_lap_time
from pitwall.operators.prediction import LAP_COLUMNS, LAP_KEY, holdout_split, with_roles
from pitwall.session import materialize, scratch_path, stored
from pitwall.sources import season_store as store
from pitwall.sources.schemas import ANNOTATED_COLUMNS
from pitwall.sources.tables import read_inputs, read_table, table_glob
from pitwall.streaming.lap_stream import read_stream_store, start_stream_ingest


def season_refresh(spark: SparkSession, data_dir: str, year: int = 2024, store_path: str | None = None) -> DataFrame:
    """Laps of one season, ingested anew in place of those in the lap store.

    Without ``store_path`` a store of all seasons is made first. The season's
    events that gave no laps are written to a new folder under ``<store>-reports``.
    """
    laps, calendar = read_inputs(spark, data_dir, "season_laps", "season_calendar")
    if store_path is None:
        store_path = scratch_path(spark, "season_store")
        store.write_season_store(store.ingest_laps(laps, calendar), store_path)
    season = store.refresh_season(laps, calendar, store_path, year)
    missing = store.events_without_laps(season, calendar.filter(F.col("Season") == year))
    missing.write.parquet(f"{store_path}-reports/{uuid.uuid4().hex[:12]}/events_without_laps")
    return season


def _cleaning(ingested: DataFrame, columns: list[str] | None = None) -> cl.CleaningResult:
    """Cleaning result whose tagged laps are stored once; of a job that names its ``columns``, only the clean laps with these."""
    result = cl.clean_laps(cl.annotate_laps(ingested))
    if columns:
        return replace(result, clean=materialize(result.clean.select(*columns)))
    return cl.cleaning_from_tagged(materialize(result.tagged))


def race_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every driver's pace in each race and form before it."""
    laps, calendar = read_inputs(spark, data_dir, "season_laps", "season_calendar")
    return fc.race_form(_cleaning(store.ingest_laps(laps, calendar)).clean, calendar)


def _frame(ingested: DataFrame, calendar: DataFrame) -> DataFrame:
    clean = _cleaning(ingested, LAP_COLUMNS).clean
    return fc.forecast_frame(clean, fc.race_form(clean, calendar))


def forecast_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Laps with features that are known before they start."""
    laps, calendar = read_inputs(spark, data_dir, "season_laps", "season_calendar")
    return _frame(store.ingest_laps(laps, calendar), calendar)


def _split_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    frame = stored(forecast_frame(spark, data_dir), "forecast-frame")
    return with_roles(frame, holdout_split(frame))


def _train_and_save(rows: DataFrame) -> str:
    """Folder of a model trained on the tuning rows."""
    path = scratch_path(rows.sparkSession, "lap_time_model")
    fc.train_forecast(rows.filter(F.col("role") == "tune").drop("role")).save(path)
    return path


def lap_time_forecast(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Forecasts of all laps of the held-out races by a saved model, trained first if no path is given.

    Mean absolute errors of the model and of the previous-lap forecast are
    written to a new folder under ``<model>-errors``.
    """
    rows = _split_frame(spark, data_dir)
    path = model_path or _train_and_save(rows)
    held = PipelineModel.load(path).transform(rows.filter(F.col("role") == "holdout"))
    predictions = stored(held.select(*LAP_KEY, "label", F.col("LapTime_lag1").alias("previous"), "predicted"), "forecasts")
    fc.forecast_errors(predictions).write.parquet(f"{path}-errors/{uuid.uuid4().hex[:12]}")
    return predictions


def feature_importance(spark: SparkSession, data_dir: str, model_path: str | None = None, seed: int = 42) -> DataFrame:
    """How much each feature matters to the saved model on the held-out races."""
    rows = _split_frame(spark, data_dir)
    model = PipelineModel.load(model_path or _train_and_save(rows))
    return fc.feature_importance(rows.filter(F.col("role") == "holdout").drop("role"), model, seed)


def live_pace_watch(spark: SparkSession, data_dir: str, model_path: str | None = None, store_path: str | None = None) -> DataFrame:
    """Laps read as a stream, each with the saved model's expectation and the seconds it was slower.

    The stream adds to the store at ``store_path`` and goes on where it stopped.
    Expectations come from all laps in the store, so late laps correct earlier results.
    """
    calendar = read_table(spark, data_dir, "season_calendar")
    root = store_path or scratch_path(spark, "pace_watch")
    start_stream_ingest(spark, table_glob(data_dir, "season_laps"), calendar, f"{root}/laps", f"{root}/progress").awaitTermination()
    model = PipelineModel.load(model_path or _train_and_save(_split_frame(spark, data_dir)))
    expected = model.transform(_frame(read_stream_store(spark, f"{root}/laps"), calendar))
    return expected.select(*LAP_KEY, F.col("label").alias("actual"), F.col("predicted").alias("expected"),
                           (F.col("label") - F.col("predicted")).alias("excess"))


def driver_scorecard(spark: SparkSession, data_dir: str, min_races: int = 15) -> DataFrame:
    """One row per driver and season: results, pace, consistency, tyre care, pit stops and driving style."""
    laps, calendar, samples = read_inputs(spark, data_dir, "season_laps", "season_calendar", "season_telemetry")
    cleaning = _cleaning(store.ingest_laps(laps, calendar))
    every, clean = cleaning.tagged.select(*ANNOTATED_COLUMNS), cleaning.clean
    scaled = scaled_lap_time(clean)
    part = reports.participation(clean)
    slopes = stored(tyres.degradation_slopes(scaled), "slopes")
    best = telemetry.best_lap_telemetry(every, samples, min_races)
    stops = pits.pit_stops(every).groupBy("Season", "Driver").agg(
        F.count("*").alias("stops"), F.median("duration_s").alias("median_stop_s"))
    key = ["Season", "Driver"]
    columns = [
        (part, ["rounds", "part_season"]),
        (reports.average_finish(reports.finishing_order(reports.final_laps(every)), part), ["avg_finish"]),
        (reports.pace_percentiles(scaled, part), ["P50"]),
        (reports.driver_consistency(clean, part), ["mean_cv"]),
        (reports.stint_variability(scaled, part), ["std_scaled"]),
        (reports.laps_lost(every, clean), ["pct_lost"]),
        (tyres.driver_degradation(slopes).withColumnRenamed("season_avg", "tyre_care"), ["tyre_care"]),
        (stops, ["stops", "median_stop_s"]),
        (telemetry.driver_style(telemetry.race_zscores(telemetry.cohort_telemetry(best, clean, min_races))), telemetry.STYLE_MEASURES),
    ]
    card = every.select(*key).distinct()
    for report, names in columns:
        card = card.join(report.select(*key, *names).distinct(), key, "left")
    return card.fillna(0, ["stops"])
