import math
import os

import numpy as np
import pandas as pd
import pytest

from pitwall.functions.special import betainc, f_sf, normal_two_sided_p
from pitwall.operators import stats as st
from pitwall.operators import tyres as ty
from pitwall.plans import laps as lap_plan
from pitwall.plans import models as plan
from tests.oracle import assert_same

R = ["Season", "GrandPrix"]


@pytest.fixture(scope="module")
def features(spark, small_dir):
    return lap_plan.load_features(spark, small_dir).cache()


@pytest.mark.parametrize("name,job,sql,key", [
    ("fuel_slope", plan.fuel_slope, plan.FUEL_SLOPE_SQL, R),
    ("fuel_adjusted_laps", plan.fuel_adjusted_laps, plan.FUEL_ADJUSTED_LAPS_SQL, ["event_id", "Driver", "LapNumber"]),
    ("compound_deltas", plan.compound_deltas, plan.COMPOUND_DELTAS_SQL, R),
    ("median_compound_deltas", plan.median_compound_deltas, plan.MEDIAN_COMPOUND_DELTAS_SQL, R),
])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_fuel_reports_match_sql(spark, data_root, name, job, sql, key, folder):
    d = os.path.join(data_root, folder)
    assert_same(job(spark, d), sql, d, key)


def test_special_functions():
    for x in (0.1, 0.5, 0.9):
        assert betainc(1, 1, x) == pytest.approx(x, abs=1e-12)
        assert betainc(3, 1, x) == pytest.approx(x ** 3, abs=1e-12)
        assert betainc(1, 4, x) == pytest.approx(1 - (1 - x) ** 4, abs=1e-12)
    # F(1, d) tail equals the two-sided t tail; for d = 1 that is the Cauchy tail.
    assert f_sf(1.0, 1, 1) == pytest.approx(0.5, abs=1e-12)
    assert f_sf(4.0, 2, 2) == pytest.approx(1 / 5, abs=1e-12)
    assert normal_two_sided_p(1.959963984540054) == pytest.approx(0.05, abs=1e-12)


def test_huber_recovers_planted_slope():
    rng = np.random.default_rng(7)
    n = 40
    tyre = np.arange(2, 2 + n, dtype=float)
    pct = rng.uniform(0, 1, n)
    y = 0.3 + 0.004 * tyre + 0.05 * pct + rng.normal(0, 0.002, n)
    y[[3, 17, 29]] += 0.5  # gross outliers
    x = np.column_stack([np.ones(n), tyre, pct])
    beta = ty.huber_fit(x, y)
    assert beta[1] == pytest.approx(0.004, abs=3e-4)
    ols = np.linalg.lstsq(x, y, rcond=None)[0]
    assert abs(ols[1] - 0.004) > abs(beta[1] - 0.004)


def test_degradation_slopes_match_numpy(features):
    got = ty.degradation_slopes(features).toPandas()
    pdf = features.select("Season", "GrandPrix", "Driver", "Compound", "stint_lap", "TyreLife",
                          "RacePct", "y").toPandas()
    pdf = pdf[pdf.Compound.isin(["SOFT", "MEDIUM", "HARD"]) & (pdf.stint_lap >= 2) & (pdf.stint_lap < 50)]
    assert len(got) == pdf.groupby(["Season", "GrandPrix", "Driver", "Compound"]).ngroups > 0
    for key, g in pdf.groupby(["Season", "GrandPrix", "Driver", "Compound"]):
        row = got[(got.Season == key[0]) & (got.GrandPrix == key[1]) & (got.Driver == key[2])
                  & (got.Compound == key[3])].iloc[0]
        assert row.N == len(g)
        many, g = len(g), g.dropna(subset=["TyreLife"])
        x = np.column_stack([np.ones(len(g)), g.TyreLife.astype(float), g.RacePct])
        assert bool(row.rank_deficient) == (np.linalg.matrix_rank(x) < 3)
        if many < 8:
            assert pd.isna(row.slope)
        else:
            assert row.slope == pytest.approx(ty.huber_fit(x, g.y.to_numpy())[1], abs=1e-9)


def _rss(design, y):
    beta = np.linalg.lstsq(design, y, rcond=None)[0]
    r = y - design @ beta
    return float(r @ r)


def test_compound_anova_matches_dense_fits(features):
    got = {r.term: r for r in st.compound_anova(features).collect()}
    pdf = features.select("Compound", "TyreLife", "y").toPandas().dropna()
    comps = sorted(pdf.Compound.unique())
    dummies = np.column_stack([(pdf.Compound == c).to_numpy(float) for c in comps])
    x = pdf.TyreLife.to_numpy(float)
    y = pdf.y.to_numpy()
    one = np.ones((len(y), 1))
    rss_full = _rss(np.column_stack([dummies, dummies * x[:, None]]), y)
    rss_add = _rss(np.column_stack([dummies, x]), y)
    rss_comp = _rss(dummies, y)
    rss_tyre = _rss(np.column_stack([one, x]), y)
    k, n = len(comps), len(y)
    assert got["Residual"].sum_sq == pytest.approx(rss_full, rel=1e-7)
    assert got["Compound"].sum_sq == pytest.approx(rss_tyre - rss_add, rel=1e-6, abs=1e-9)
    assert got["TyreLife"].sum_sq == pytest.approx(rss_comp - rss_add, rel=1e-6, abs=1e-9)
    assert got["Compound:TyreLife"].sum_sq == pytest.approx(rss_add - rss_full, rel=1e-6, abs=1e-9)
    assert got["Residual"].df == n - 2 * k
    f = ((rss_tyre - rss_add) / (k - 1)) / (rss_full / (n - 2 * k))
    assert got["Compound"].F == pytest.approx(f, rel=1e-6)
    assert 0 <= got["Compound"].p <= 1


def _dense_reml(pdf, lam):
    x = pdf.TyreLife.to_numpy(float)
    y = pdf.y.to_numpy()
    xm = np.column_stack([np.ones(len(y)), x])
    xtvx = np.zeros((2, 2))
    xtvy = np.zeros(2)
    yvy = 0.0
    logdet = 0.0
    for _, g in pdf.groupby("Driver"):
        idx = g.index.to_numpy()
        v = np.eye(len(idx)) + lam * np.ones((len(idx), len(idx)))
        vi = np.linalg.inv(v)
        logdet += np.linalg.slogdet(v)[1]
        xg, yg = xm[idx], y[idx]
        xtvx += xg.T @ vi @ xg
        xtvy += xg.T @ vi @ yg
        yvy += yg @ vi @ yg
    beta = np.linalg.solve(xtvx, xtvy)
    q = yvy - xtvy @ beta
    obj = (len(y) - 2) * math.log(q) + logdet + np.linalg.slogdet(xtvx)[1]
    return obj, beta, q / (len(y) - 2), xtvx


def test_mixed_model_matches_dense_reml(features):
    got = {r.term: r for r in st.driver_mixed_model(features).collect()}
    pdf = features.select("Driver", "TyreLife", "y").toPandas().dropna().reset_index(drop=True)
    grid = np.linspace(-6, 2, 81)
    objs = [_dense_reml(pdf, 10 ** g)[0] for g in grid]
    lam_grid = 10 ** grid[int(np.argmin(objs))]
    lam = got["group_var"].estimate / got["resid_var"].estimate
    # The fitted lambda must be at least as good as the best grid point.
    assert _dense_reml(pdf, lam)[0] <= min(objs) + 1e-6
    _, beta, s2, xtvx = _dense_reml(pdf, lam)
    assert got["Intercept"].estimate == pytest.approx(beta[0], rel=1e-6, abs=1e-9)
    assert got["TyreLife"].estimate == pytest.approx(beta[1], rel=1e-6, abs=1e-9)
    assert got["resid_var"].estimate == pytest.approx(s2, rel=1e-6)
    se = np.sqrt(np.diag(s2 * np.linalg.inv(xtvx)))
    assert got["TyreLife"].std_err == pytest.approx(se[1], rel=1e-5)
    assert got["Intercept"].std_err == pytest.approx(se[0], rel=1e-5)
    assert lam_grid >= 0


def _brute_lowess(x, y, x0, frac):
    n = len(x)
    k = int(math.floor(frac * n))
    d = np.abs(x - x0)
    h = np.sort(d)[k - 1]
    if h <= 0:
        return y[d == 0].mean()
    u = d / h
    wt = np.where(u < 1, (1 - u ** 3) ** 3, 0.0)
    xbar = (wt * x).sum() / wt.sum()
    ybar = (wt * y).sum() / wt.sum()
    vx = (wt * (x - xbar) ** 2).sum()
    if vx / wt.sum() <= 1e-24:
        return ybar
    slope = (wt * (x - xbar) * (y - ybar)).sum() / vx
    return ybar + slope * (x0 - xbar)


def test_pace_trend_matches_brute_force(features):
    got = st.pace_trend(features, chunks=5).toPandas()
    pdf = features.select("RacePct", "y").toPandas().dropna()
    x, y = pdf.RacePct.to_numpy(), pdf.y.to_numpy()
    assert len(got) == len(np.unique(x))
    for r in got.itertuples():
        assert r.fitted == pytest.approx(_brute_lowess(x, y, r.RacePct, 0.05), abs=1e-9)


def test_degradation_tables_match_pandas(features):
    slopes = ty.degradation_slopes(features).cache()
    pdf = slopes.toPandas()
    track = ty.track_degradation(slopes).toPandas()
    races = pdf[["Season", "GrandPrix"]].drop_duplicates()
    assert len(track) == 3 * len(races)
    for r in track.itertuples():
        cell = pdf[(pdf.Season == r.Season) & (pdf.GrandPrix == r.GrandPrix) & (pdf.Compound == r.Compound)]
        assert r.N == cell.N.sum()
        med = cell.slope.dropna().median() if cell.slope.notna().any() else None
        assert (pd.isna(r.median_slope) and med is None) or r.median_slope == pytest.approx(med, abs=1e-12)
    drivers = ty.driver_degradation(slopes).toPandas()
    for (season, driver), g in drivers.groupby(["Season", "Driver"]):
        assert sorted(g.Compound) == ["HARD", "MEDIUM", "SOFT"]
        mine = pdf[(pdf.Season == season) & (pdf.Driver == driver)]
        assert (g.total_N == mine.N.sum()).all()
        meds = [mine[mine.Compound == c].slope.dropna().median() for c in ["SOFT", "MEDIUM", "HARD"]]
        meds = [m for m in meds if pd.notna(m)]
        avg = g.season_avg.iloc[0]
        assert (not meds and pd.isna(avg)) or avg == pytest.approx(np.mean(meds), abs=1e-12)


def test_degradation_counts_laps_without_tyre_age(spark):
    rows = [(2024, "A", "AAA", "SOFT", i + 2, None if i == 3 else i + 2, i / 20, 0.5 + i / 100) for i in range(10)]
    rows += [(2024, "A", "BBB", "SOFT", i + 2, None, i / 20, 0.5) for i in range(9)]
    laps = spark.createDataFrame(rows, "Season int, GrandPrix string, Driver string, Compound string, stint_lap int, "
                                       "TyreLife int, RacePct double, y double")
    got = {r.Driver: r for r in ty.degradation_slopes(laps).collect()}
    assert got["AAA"].N == 10 and got["AAA"].slope is not None
    assert got["BBB"].N == 9 and got["BBB"].slope is None and got["BBB"].rank_deficient
