"""Jobs over whole seasons, checked against plain pandas and by changing their input."""

import os
import tempfile

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from pitwall.operators import forecast as fc
from pitwall.plans import seasons as plan
from pitwall.sources import season_store as store
from pitwall.sources.tables import read_inputs

KEY = ["event_id", "Driver", "LapNumber"]


@pytest.fixture(scope="module")
def inputs(spark, tiny_dir):
    return read_inputs(spark, tiny_dir, "season_laps", "season_calendar")


@pytest.fixture(scope="module")
def frame(inputs):
    laps, calendar = inputs
    return plan._frame(store.ingest_laps(laps, calendar), calendar).toPandas().sort_values(KEY).reset_index(drop=True)


def test_refresh_replaces_only_its_season(spark, data_root):
    laps, calendar = read_inputs(spark, os.path.join(data_root, "sf0.01"), "season_laps", "season_calendar")
    path = tempfile.mkdtemp(prefix="store-") + "/laps"
    full = store.ingest_laps(laps, calendar)
    store.write_season_store(full, path)
    rows = {r.Season: r.rows for r in store.season_row_counts(full).collect()}
    fewer = laps.filter("LapNumber <= 3")
    season = store.refresh_season(fewer, calendar, path, 2024)
    want = full.filter("Season = 2024 AND LapNumber <= 3")
    assert season.exceptAll(want).isEmpty() and want.exceptAll(season).isEmpty()
    store.refresh_season(fewer, calendar, path, 2024)
    counts = {r.Season: r.rows for r in store.season_row_counts(store.read_season_store(spark, path)).collect()}
    assert counts == rows | {2024: want.count()} and len(counts) > 1
    assert store.refresh_season(laps.limit(0), calendar, path, 2024).isEmpty()


def test_form_is_the_mean_of_the_three_races_before(spark, tiny_dir):
    form = plan.race_form(spark, tiny_dir).toPandas().sort_values(["Driver", "race_date", "Season", "GrandPrix"])
    assert len(form) > 100
    for _, races in form.groupby("Driver"):
        pace = races.race_pace.to_list()
        want = [np.mean(pace[max(i - 3, 0):i]) if i else np.nan for i in range(len(pace))]
        np.testing.assert_allclose(races.form.astype(float), want, atol=1e-12)


def test_features_do_not_see_their_own_lap(inputs, frame):
    laps, calendar = inputs
    race = frame.groupby("event_id").size().idxmax()
    lap = int(frame[frame.event_id == race].LapNumber.median())
    slower = F.when((F.col("event_id") == int(race)) & (F.col("LapNumber") == lap), F.col("LapTime") + 1000 * F.length("Team")).otherwise(F.col("LapTime"))
    changed = plan._frame(store.ingest_laps(laps.withColumn("LapTime", slower), calendar), calendar)
    changed = changed.toPandas().sort_values(KEY).reset_index(drop=True)
    early = (frame.event_id == race) & (frame.LapNumber <= lap)
    assert not frame.label.equals(changed.label) and early.any()
    assert frame[early][fc.FEATURES].equals(changed[early][fc.FEATURES])


def test_frame_of_odd_laps_is_the_same_from_all_columns(inputs):
    """Missing values and repeated laps, made up for the test, count as they do with every column stored."""
    laps, calendar = inputs
    odd = laps.withColumns({c: F.when(F.xxhash64(F.lit(c), *KEY) % 9 != 0, F.col(c)) for c in
                            ["LapTime", "Stint", "Compound", "TyreLife", "Position", "Sector1SessionTime", "Sector3SessionTime", "TrackStatus", "Team"]})
    odd = odd.withColumn("Driver", F.when(F.xxhash64("Driver", "event_id") % 9 != 0, F.col("Driver")))
    for rows in (odd.union(odd.filter("LapNumber % 3 = 0")), odd.limit(0)):
        ingested = store.ingest_laps(rows, calendar)
        clean = plan._cleaning(ingested).clean
        frame, full = plan._frame(ingested, calendar), fc.forecast_frame(clean, fc.race_form(clean, calendar))
        assert frame.columns == full.columns and frame.isEmpty() == rows.isEmpty()
        assert frame.exceptAll(full).isEmpty() and full.exceptAll(frame).isEmpty()


def test_saved_model_beats_the_previous_lap_and_takes_unknown_values(spark, frame):
    races = sorted(frame.event_id.unique())
    rows = spark.createDataFrame(frame)
    path = tempfile.mkdtemp(prefix="model-") + "/model"
    fc.train_forecast(rows.filter(~F.col("event_id").isin([int(r) for r in races[-3:]]))).save(path)
    held = rows.filter(F.col("event_id").isin([int(r) for r in races[-3:]]))
    model = PipelineModel.load(path)
    errors = fc.forecast_errors(model.transform(held).withColumn("previous", F.col("LapTime_lag1"))).first()
    assert errors.predicted < errors.previous and errors.rows == held.count()
    odd = held.withColumns({"Driver": F.lit("ZZZ"), "Team": F.lit(None).cast("string"), "form": F.lit(None).cast("double"),
                            "Compound": F.lit("WET"), "TyreLife": F.lit(None).cast("int")})
    assert model.transform(odd).filter("predicted IS NULL OR isnan(predicted)").isEmpty()
    # One value in all rows: shuffling it changes nothing.
    table = {r.feature: r for r in fc.feature_importance(held.withColumn("Compound", F.lit("SOFT")), model).collect()}
    assert set(table) == set(fc.FEATURES) and table["Compound"].importance == 0
    assert max(table.values(), key=lambda r: r.importance).feature == "LapTime_lag1"


def test_model_without_training_rows_repeats_the_previous_lap(spark, frame):
    rows = spark.createDataFrame(frame.head(20))
    assert fc.train_forecast(rows.limit(0)).transform(rows).filter("predicted <> LapTime_lag1").isEmpty()


def test_watch_agrees_with_forecast(spark, tiny_dir):
    watch = plan.live_pace_watch(spark, tiny_dir).toPandas().set_index(KEY)
    forecast = plan.lap_time_forecast(spark, tiny_dir).toPandas().set_index(KEY)
    both = forecast.join(watch)
    assert len(both) > 0 and np.allclose(both.predicted, both.expected) and np.allclose(both.label, both.actual)


def test_scorecard_has_every_driver_once_with_style(spark, tiny_dir, inputs):
    card = plan.driver_scorecard(spark, tiny_dir).toPandas()
    drivers = store.ingest_laps(*inputs).select("Season", "Driver").distinct().count()
    assert len(card) == drivers == len(card.drop_duplicates(["Season", "Driver"]))
    assert card.MeanBrake.notna().sum() > 10 and (card.stops >= 0).all()
