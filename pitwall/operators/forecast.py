"""Lap-time forecasts from what is known before a lap starts, with a model that is saved and reused.

The model predicts how much the next lap differs from the driver's previous
clean lap. It is linear, so one pass over any number of laps fits it, and its
pipeline holds the encodings too: the saved folder is all a later job needs.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.functions.columns import RACE, RACE_DRIVER, w
from pitwall.functions.ordinal import with_ordinal
from pitwall.operators import features as ft
from pitwall.operators.prediction import LAP_KEY
from pitwall.sources.season_store import race_events

CARRIED = ["Position", "PrevLapDT", "PackCount_S3", "GapToLeader", "LeadLapTime"]
NUMBERS = ["RacePct", "TyreLife", "stint_lap", "IsFirstRaceOfSeason", "LapTime_lag1", "LapTime_lag2", "LapTime_lag3",
           "DirtyAir_lag1", *[f"{c}_lag1" for c in CARRIED], "form"]
CATEGORIES = ["Driver", "Compound", "Team"]
FEATURES = CATEGORIES[:1] + NUMBERS + CATEGORIES[1:]
FRAME_COLUMNS = ["event_id", *RACE, "Round", "Driver", "LapNumber", *NUMBERS, "Compound", "Team", "label"]


def race_form(clean: DataFrame, calendar: DataFrame, races_back: int = 3) -> DataFrame:
    """Each driver's mean scaled pace in a race, and over the ``races_back`` races driven before it.

    Races follow their calendar date across seasons; the first race has no form.
    """
    dates = (race_events(calendar).join(calendar.select("event_id", "EventDate"), "event_id")
             .groupBy(*RACE).agg(F.min("EventDate").alias("race_date")))
    pace = ft.scaled_lap_time(clean).groupBy(*RACE_DRIVER).agg(F.avg("y").alias("race_pace"))
    before = Window.partitionBy("Driver").orderBy("race_date", *RACE).rowsBetween(-races_back, -1)
    return (pace.join(dates, RACE).withColumn("form", F.avg("race_pace").over(before))
            .select(*RACE_DRIVER, "race_date", "race_pace", "form"))


def forecast_frame(clean: DataFrame, form: DataFrame) -> DataFrame:
    """Laps with three earlier clean laps in the race, their time as label, and features known before they start.

    What only the lap itself tells (position, gaps, traffic) comes from the driver's previous clean lap.
    """
    # First all that compares the cars on one lap number, then all that follows one driver: laps move once for each.
    laps = ft.gap_to_leader(ft.pack_count(ft.dirty_air(clean)))
    laps = ft.lag_features(ft.prev_lap_delta(laps))
    laps = laps.withColumns({f"{c}_lag1": F.lag(c).over(w(RACE_DRIVER, "LapNumber")) for c in CARRIED})
    laps = laps.withColumns({"IsFirstRaceOfSeason": (F.col("Round") == 1).cast("int"), "label": F.col("LapTimeSeconds")})
    known = laps.dropna(subset=["label", "LapTime_lag1", "LapTime_lag2", "LapTime_lag3", "DirtyAir_lag1"])
    return known.join(form.select(*RACE_DRIVER, "form"), RACE_DRIVER, "left").select(*FRAME_COLUMNS)


def train_forecast(tune: DataFrame, shrink: float = 0.001) -> PipelineModel:
    """Model that adds ``predicted`` to rows with the features of the forecast frame.

    A missing number counts as zero beside a mark that it is missing; a category
    unseen in training adds nothing. Without any training rows the model repeats
    the previous lap.
    """
    if tune.isEmpty():
        return PipelineModel([SQLTransformer(statement="SELECT *, LapTime_lag1 AS predicted FROM __THIS__")])
    numbers = ", ".join(f"coalesce(double({c}), 0D) AS _n_{c}, double({c} IS NULL) AS _m_{c}" for c in NUMBERS)
    texts = ", ".join(f"coalesce({c}, '') AS _t_{c}" for c in CATEGORIES)
    kept = ", ".join(["* EXCEPT (_features, _change", *[f"_{k}_{c}" for k in "nm" for c in NUMBERS],
                      *[f"_{k}_{c}" for k in "tiv" for c in CATEGORIES]]) + ")"
    stages = [
        SQLTransformer(statement=f"SELECT *, {numbers}, {texts} FROM __THIS__"),
        StringIndexer(inputCols=[f"_t_{c}" for c in CATEGORIES], outputCols=[f"_i_{c}" for c in CATEGORIES],
                      handleInvalid="keep", stringOrderType="alphabetAsc"),
        OneHotEncoder(inputCols=[f"_i_{c}" for c in CATEGORIES], outputCols=[f"_v_{c}" for c in CATEGORIES]),
        VectorAssembler(inputCols=[f"_{k}_{c}" for k in "nm" for c in NUMBERS] + [f"_v_{c}" for c in CATEGORIES],
                        outputCol="_features"),
        LinearRegression(featuresCol="_features", labelCol="_target", predictionCol="_change", regParam=shrink),
        SQLTransformer(statement=f"SELECT {kept}, LapTime_lag1 + _change AS predicted FROM __THIS__"),
    ]
    return Pipeline(stages=stages).fit(tune.withColumn("_target", F.col("label") - F.col("LapTime_lag1")))


def forecast_errors(predictions: DataFrame) -> DataFrame:
    """Mean absolute error of the model and of repeating the previous lap."""
    miss = lambda c: F.avg(F.abs(F.col(c) - F.col("label"))).alias(c)
    return predictions.agg(miss("predicted"), miss("previous"), F.count("*").alias("rows"))


def feature_importance(rows: DataFrame, model: PipelineModel, seed: int = 42) -> DataFrame:
    """How much the mean absolute error of ``model`` over ``rows`` grows when one feature is shuffled.

    All rows are put in one seeded random order, and each takes the feature's
    value from the next row in it (the last from the first). One pass scores
    every feature. A feature with a single value has importance 0.
    """
    miss = F.abs(F.col("predicted") - F.col("label"))
    scored = model.transform(rows).withColumn("_miss", miss).drop("predicted")
    ordered = with_ordinal(scored.withColumn("_random", F.xxhash64(F.lit(seed), *LAP_KEY)), ["_random", *LAP_KEY], "_place")
    n = ordered.count()
    givers = ordered.select(F.pmod(F.col("_place") - 1, F.lit(max(n, 1))).alias("_place"), F.struct(*FEATURES).alias("_giver"))
    every = ordered.join(givers, "_place").withColumn("feature", F.explode(F.array(*[F.lit(f) for f in FEATURES])))
    shuffled = every.withColumns({f: F.when(F.col("feature") == f, F.col(f"_giver.{f}")).otherwise(F.col(f)) for f in FEATURES})
    growth = model.transform(shuffled).groupBy("feature").agg(F.avg(miss - F.col("_miss")).alias("importance"))
    names = rows.sparkSession.createDataFrame([(f,) for f in FEATURES], "feature string")
    total = ordered.agg(F.avg("_miss")).first()[0]
    return (names.join(growth, "feature", "left").withColumn("mae", F.lit(total).cast("double"))
            .select("feature", "mae", (F.col("mae") + F.col("importance")).alias("mae_shuffled"), "importance")
            .orderBy(F.col("importance").desc(), "feature"))
