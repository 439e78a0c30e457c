"""Lap-time prediction: model frame, time-ordered validation, encodings, sequences and models.

Folds are rows of (lap key, fold, role) rather than index arrays, so one
persisted model frame serves every fold and candidate. A candidate's folds are
pooled across races: fold j of every race trains one distributed model, and
its error is still reported per race and fold.
"""

from __future__ import annotations

import itertools
import math
from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.functions.columns import RACE, RACE_DRIVER
from pitwall.functions.ordinal import with_ordinal
from pitwall.operators.boosting import STOP, TRAIN, VALIDATE, BoostedTrees, Encoding, Fit, Settings, binned, boost, validation_errors
from pitwall.operators.recurrent import LapForecaster, fit_forecaster

LAP_KEY = ["event_id", "Driver", "LapNumber"]
NUMERIC = ["RacePct", "Position", "TyreLife", "PrevLapDT", "stint_lap", "PackCount_S3", "GapToLeader",
           "LastRacePace", "IsFirstRaceOfSeason", "LapTime_lag1", "LapTime_lag2", "LapTime_lag3",
           "DirtyAir_lag1", "DirtyAir", "LeadLapTime"]
CATEGORICAL = ["Driver", "Compound", "Team"]
SEQUENCE_FEATURES = ["RacePct", "Position", "TyreLife", "PrevLapDT", "PackCount_S3", "GapToLeader",
                     "LapTime_lag1", "LapTime_lag2", "LapTime_lag3", "DirtyAir_lag1", "DirtyAir",
                     "Compound_code"]
# Columns of clean laps that the features and the model frame are made of.
LAP_COLUMNS = ["event_id", "Season", "GrandPrix", "Round", "Driver", "LapNumber", "LapTimeSeconds", "RacePct", "Position",
               "TyreLife", "stint_lap", "Compound", "Team", "Sector1SessionTime", "Sector2SessionTime", "Sector3SessionTime"]
MODEL_FRAME_COLUMNS = ["event_id", "Season", "GrandPrix", "Round", "Driver", "LapNumber", *NUMERIC,
                       "Compound", "Team", "label"]

# Search grids of the two boosted-tree models: one grows by levels, the other by its best leaf, up to a number of leaves.
DEPTH_GRID = {"rate": [0.05, 0.1], "depth": [4, 6], "rounds": [200, 300], "penalty": [0.0, 0.001, 0.01]}
CATEGORICAL_GRID = {"leaves": [31, 63], "min_rows": [20, 50], "feature_share": [0.8, 1.0]}


def model_frame(features: DataFrame) -> DataFrame:
    """Feature rows with all three time lags and the previous traffic flag, labelled with t.

    The features determine the label (LeadLapTime + GapToLeader = label).
    """
    need = ["LapTimeSeconds", "LapTime_lag1", "LapTime_lag2", "LapTime_lag3", "DirtyAir_lag1"]
    return (features.dropna(subset=need)
            .withColumn("IsFirstRaceOfSeason", (F.col("Round") == 1).cast("int"))
            .withColumn("label", F.col("LapTimeSeconds"))
            .select(*MODEL_FRAME_COLUMNS))


def holdout_split(frame: DataFrame, holdout_races: int = 3) -> DataFrame:
    """Role per row: 'holdout' for the last ``holdout_races`` races by (Season, Round), else 'tune'."""
    races = frame.select("Season", "Round", "GrandPrix").distinct()
    last = races.orderBy(F.col("Season").desc(), F.col("Round").desc(), F.col("GrandPrix").desc()) \
        .limit(holdout_races).withColumn("_held", F.lit(True))
    return (frame.join(F.broadcast(last), ["Season", "Round", "GrandPrix"], "left")
            .select(*LAP_KEY, F.when(F.col("_held"), "holdout").otherwise("tune").alias("role")))


def with_roles(frame: DataFrame, roles: DataFrame) -> DataFrame:
    return frame.join(roles, LAP_KEY)


def time_series_folds(tune: DataFrame, n_splits: int = 3) -> DataFrame:
    """Expanding folds inside each race: fold j validates the v rows from n - (n_splits - j) v."""
    order = Window.partitionBy(*RACE).orderBy("LapNumber", "Driver")
    rows = tune.withColumns({"_p": F.row_number().over(order) - 1,
                             "_n": F.count(F.lit(1)).over(Window.partitionBy(*RACE))})
    rows = rows.withColumn("_v", F.floor(F.col("_n") / 4))
    folds = []
    for j in range(n_splits):
        start = F.col("_n") - (n_splits - j) * F.col("_v")
        role = F.when(F.col("_p") < start, "train").when(F.col("_p") < start + F.col("_v"), "validation")
        folds.append(F.struct(F.lit(j).alias("fold"), role.alias("role")))
    return (rows.filter(F.col("_v") > 0).select(*LAP_KEY, *RACE, F.explode(F.array(*folds)).alias("_f"))
            .select(*LAP_KEY, *RACE, "_f.fold", "_f.role").filter(F.col("role").isNotNull()))


def _category_codes(tune: DataFrame, col: str) -> DataFrame:
    values = tune.select(col).distinct().filter(F.col(col).isNotNull())
    return values.withColumn(f"_{col}_code", (F.dense_rank().over(Window.orderBy(col)) - 1).cast("double"))


def feature_encoding(frame: DataFrame, roles: DataFrame) -> DataFrame:
    """Standardised numerics (fitted on tune rows, population std, 0 -> 1) and sorted category codes."""
    tune = with_roles(frame, roles).filter(F.col("role") == "tune")
    stats = tune.agg(*[F.avg(c).alias(f"m_{c}") for c in NUMERIC],
                     *[F.stddev_pop(c).alias(f"s_{c}") for c in NUMERIC]).first()
    scaled = []
    for c in NUMERIC:
        mean, sd = stats[f"m_{c}"], stats[f"s_{c}"]
        sd = 1.0 if sd is None or sd == 0 else sd
        value = (F.col(c) - F.lit(mean if mean is not None else 0.0)) / F.lit(sd)
        scaled.append(F.coalesce(value.cast("double"), F.lit(float("nan"))))
    out = frame
    # One row per distinct category value: Spark broadcasts it when its measured size is under
    # the broadcast threshold and shuffles both sides otherwise.
    for col in CATEGORICAL:
        out = out.join(_category_codes(tune, col), col, "left")
    codes = [F.coalesce(F.col(f"_{c}_code"), F.lit(-1.0)) for c in CATEGORICAL]
    return out.select(*LAP_KEY, F.array(*scaled, *codes).alias("features"))


def compound_codes(frame: DataFrame) -> DataFrame:
    """Code of each compound in order of its first row by (Driver, GrandPrix, LapNumber, Season)."""
    first = (frame.filter(F.col("Compound").isNotNull()).groupBy("Compound")
             .agg(F.min(F.struct("Driver", "GrandPrix", "LapNumber", "Season")).alias("_first")))
    return first.select("Compound", (F.dense_rank().over(Window.orderBy("_first")) - 1).cast("int")
                        .alias("Compound_code"))


def lap_sequences(frame: DataFrame, codes: DataFrame, steps: int = 5) -> DataFrame:
    """Windows of ``steps`` consecutive model rows per driver and race, labelled with the next t."""
    rows = frame.join(F.broadcast(codes), "Compound", "left")
    vec = F.array(*[F.col(c).cast("double") for c in SEQUENCE_FEATURES])
    window = Window.partitionBy(*RACE_DRIVER).orderBy("LapNumber").rowsBetween(-steps, -1)
    return (rows.withColumn("seq", F.collect_list(vec).over(window))
            .filter(F.size("seq") == steps)
            .select(*LAP_KEY, "seq", "label"))


def sequence_scaling(seqs: DataFrame, roles: DataFrame) -> DataFrame:
    """Standardise every step's features with statistics of all steps of all tune windows."""
    n = len(SEQUENCE_FEATURES)
    tune = seqs.join(roles.filter(F.col("role") == "tune"), LAP_KEY, "left_semi")
    steps = tune.select(F.explode("seq").alias("_s"))
    stats = steps.agg(*[F.avg(F.col("_s")[i]).alias(f"m{i}") for i in range(n)],
                      *[F.stddev_pop(F.col("_s")[i]).alias(f"s{i}") for i in range(n)]).first()
    means = [stats[f"m{i}"] if stats[f"m{i}"] is not None else 0.0 for i in range(n)]
    sds = [1.0 if not stats[f"s{i}"] else stats[f"s{i}"] for i in range(n)]
    m_arr = F.array(*[F.lit(float(v)) for v in means])
    s_arr = F.array(*[F.lit(float(v)) for v in sds])
    scaled = F.transform("seq", lambda step: F.transform(step, lambda v, i: (v - m_arr[i]) / s_arr[i]))
    return seqs.select(*LAP_KEY, scaled.alias("seq"), "label")


def sequence_split(tune_seqs: DataFrame, seed: int = 42, fraction: float = 0.2) -> DataFrame:
    """Exactly floor(fraction * n) windows for validation, chosen by a seeded hash of the key."""
    keyed = tune_seqs.select(*LAP_KEY).withColumn("_h", F.xxhash64(F.lit(seed), *LAP_KEY))
    ranked = with_ordinal(keyed, ["_h", *LAP_KEY], "_pos")
    n_val = math.floor(fraction * ranked.count())
    return ranked.select(*LAP_KEY, F.when(F.col("_pos") < n_val, "validation").otherwise("train").alias("role"))


# ---------------------------------------------------------------- boosted trees

def _grid(grid: dict, nominal: bool) -> dict[str, Settings]:
    named = [dict(zip(grid, values)) for values in itertools.product(*grid.values())]
    return {",".join(f"{k}={v}" for k, v in one.items()): Settings(nominal=nominal, **one) for one in named}


def _early_stop_flag(seed: int, fraction: float = 0.1):
    return F.pmod(F.xxhash64(F.lit(seed + 1), *LAP_KEY), F.lit(1000)) < int(fraction * 1000)


def _with_fold_roles(tune: DataFrame, n_splits: int, seed: int) -> DataFrame:
    """Tuning rows with ``roles``: what each fold does with the row, and last what the final fit on all rows does."""
    folds = time_series_folds(tune, n_splits).groupBy(*LAP_KEY).agg(*[
        F.max(F.when(F.col("fold") == j, F.when(F.col("role") == "train", TRAIN).otherwise(VALIDATE))).alias(f"_f{j}") for j in range(n_splits)])
    learn = F.when(_early_stop_flag(seed), STOP).otherwise(TRAIN)
    roles = [F.when(F.col(f"_f{j}") == TRAIN, learn).otherwise(F.coalesce(f"_f{j}", F.lit(0))) for j in range(n_splits)]
    return tune.join(folds, LAP_KEY, "left").withColumn("roles", F.array(*roles, learn)).withColumn("race", F.xxhash64(*RACE))


#: Up to so many rows times settings, a pass costs more than its work, so the final fits of all settings grow along with the folds.
ALONG_WORK = 1_000_000
SEARCH_SCHEMA = "setting string, mean_mae double, folds bigint, selected boolean"


def grid_search(frame: DataFrame, roles: DataFrame, grids: dict[str, dict] | None = None, seed: int = 42,
                n_splits: int = 3) -> dict[str, tuple[DataFrame, BoostedTrees | None]]:
    """Scores and refitted best model of each grid, by its kind: ``depth`` or ``categorical``.

    A setting's score is its mean error over races and folds. All settings and folds
    grow together, and so do the final fits if there are few rows; else only the
    best setting is fitted to all rows afterwards. Settings that differ only in their rounds share one fit, since a
    shorter model is the beginning of the longer one. Without validation rows there
    are no scores and no model.
    """
    spark = frame.sparkSession
    grids = grids or {"depth": DEPTH_GRID, "categorical": CATEGORICAL_GRID}
    tune = with_roles(frame, roles).filter(F.col("role") == "tune")
    encoding = Encoding.learn(tune, NUMERIC, CATEGORICAL)
    rows = binned(_with_fold_roles(tune, n_splits, seed), encoding, "race")
    folded = rows.where(F.substring("roles", 1, n_splits) != F.lit(bytes(n_splits)))
    start = rows.agg(F.avg("label")).first()[0]
    settings = {(kind, name): s for kind, grid in grids.items() for name, s in _grid(grid, kind == "categorical").items()}
    longest: dict[Settings, int] = {}
    for s in settings.values():
        base = replace(s, rounds=0)
        longest[base] = max(s.rounds, longest.get(base, 0))
    scores: dict[int, tuple[float, int]] = {}
    along: dict[Settings, Fit] = {}
    if start is not None and not folded.isEmpty():
        fits = {(base, j): Fit(replace(base, rounds=most), j) for base, most in longest.items() for j in range(n_splits)}
        if rows.count() * len(longest) <= ALONG_WORK:
            along = {base: Fit(replace(base, rounds=most), n_splits, seed) for base, most in longest.items()}
        boost(rows, [*fits.values(), *along.values()], encoding.nominal, start, seed)
        candidates = []
        for s in settings.values():
            for j in range(n_splits):
                fit = fits[replace(s, rounds=0), j]
                candidates.append((j, fit.trees[:fit.best_size(s.rounds)]))
        errors = validation_errors(rows, candidates, start).groupBy((F.col("candidate") / n_splits).cast("int").alias("setting"))
        scores = {r.setting: (r.mae, r.n) for r in errors.agg(F.avg("mae").alias("mae"), F.count(F.lit(1)).alias("n")).collect()}
    found = dict(zip(settings, (scores.get(i, (None, 0)) for i in range(len(settings)))))
    best = {kind: min(((v[0], name) for (k, name), v in found.items() if k == kind and v[0] is not None), default=(None, None))[1] for kind in grids}
    chosen = {kind: settings[kind, name] for kind, name in best.items() if name}
    final = {kind: along.get(replace(s, rounds=0)) or Fit(s, n_splits) for kind, s in chosen.items()}
    if final and not along:
        boost(rows, list(final.values()), encoding.nominal, start, seed)
    out = {}
    for kind in grids:
        table = [(name, *v, name == best[kind]) for (k, name), v in found.items() if k == kind]
        fit = final.get(kind)
        model = BoostedTrees(chosen[kind], encoding, start, fit.trees[:fit.best_size(chosen[kind].rounds)]) if fit else None
        out[kind] = spark.createDataFrame(table, SEARCH_SCHEMA), model
    return out


def holdout_scores(frame: DataFrame, roles: DataFrame, depth_model: BoostedTrees | None, categorical_model: BoostedTrees | None) -> DataFrame:
    """MAE on held-out races of both tree models, their 50/50 blend and a previous-lap baseline; without models the baseline alone."""
    held = with_roles(frame, roles).filter(F.col("role") == "holdout")
    guesses = {"previous_lap": F.col("LapTime_lag1")}
    if depth_model and categorical_model:
        held = categorical_model.predict(depth_model.predict(held, "_depth"), "_categorical")
        guesses = {"gbt_depth": F.col("_depth"), "gbt_categorical": F.col("_categorical"),
                   "blend": (F.col("_depth") + F.col("_categorical")) / 2, **guesses}
    each = F.array(*[F.struct(F.lit(name).alias("model"), F.abs(guess - F.col("label")).alias("missed")) for name, guess in guesses.items()])
    return (held.select(F.explode(each).alias("_m")).groupBy("_m.model")
            .agg(F.avg("_m.missed").alias("mae"), F.count(F.lit(1)).alias("rows")))


def sequence_forecast(scaled: DataFrame, roles: DataFrame, split: DataFrame, seed: int = 42,
                      max_iter: int = 200) -> tuple[DataFrame, LapForecaster | None]:
    """Errors of a recurrent next-lap-time model by split (train, validation, holdout), and the fitted model.

    Missing values of a window count as average ones. Without training windows there are no errors and no model.
    """
    steps = F.transform(F.flatten("seq"), lambda v: F.coalesce(F.nanvl(v, F.lit(0.0)), F.lit(0.0)))
    data = (scaled.join(roles, LAP_KEY).join(split.withColumnRenamed("role", "_split"), LAP_KEY, "left")
            .select(*LAP_KEY, "label", steps.alias("steps"), F.when(F.col("role") == "holdout", "holdout").otherwise(F.col("_split")).alias("split")))
    tune = data.where("split in ('train', 'validation')").withColumn("validation", F.col("split") == "validation")
    model = fit_forecaster(tune, len(SEQUENCE_FEATURES), seed, max_iter)
    if model is None:
        return scaled.sparkSession.createDataFrame([], "split string, mae double, rows bigint"), None
    missed = F.abs(F.col("prediction") - F.col("label"))
    return model.predict(data).groupBy("split").agg(F.avg(missed).alias("mae"), F.count(F.lit(1)).alias("rows")), model
