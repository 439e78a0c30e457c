"""Statistical models of scaled pace: compound ANOVA, driver mixed model, LOWESS trend.

Each model reduces the laps to small sufficient statistics with distributed
aggregates and solves the closed form (or a one-dimensional search) on those
statistics only: per compound for the ANOVA, per distinct driver lap count for
the mixed model, and per distinct race-progress value for the smoother.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.functions.special import f_sf, normal_two_sided_p
from pitwall.session import ship_package

ANOVA_SCHEMA = "term string, sum_sq double, df double, F double, p double"
MIXED_SCHEMA = "term string, estimate double, std_err double, z double, p double"


def compound_anova(features: DataFrame) -> DataFrame:
    """Type II ANOVA of y on Compound, TyreLife and their interaction."""
    spark = features.sparkSession
    data = (features.filter(F.col("y").isNotNull() & F.col("Compound").isNotNull() & F.col("TyreLife").isNotNull())
            .select("Compound", F.col("TyreLife").cast("double").alias("x"), "y"))
    stats = [F.count(F.lit(1)).alias("n"), F.regr_sxx("y", "x").alias("sxx"),
             F.regr_sxy("y", "x").alias("sxy"), F.regr_syy("y", "x").alias("syy")]
    per = data.groupBy("Compound").agg(*stats).collect()
    tot = data.agg(*stats).first()
    k, n = len(per), sum(r.n for r in per)
    if k == 0 or n - 2 * k <= 0:
        return spark.createDataFrame([], ANOVA_SCHEMA)

    def slope_rss(sxx, sxy, syy):
        return syy - sxy * sxy / sxx if sxx and sxx > 0 else syy

    rss_full = sum(slope_rss(r.sxx, r.sxy, r.syy) for r in per)
    rss_comp = sum(r.syy for r in per)
    rss_add = slope_rss(sum(r.sxx for r in per), sum(r.sxy for r in per), rss_comp)
    rss_tyre = slope_rss(tot.sxx, tot.sxy, tot.syy)
    resid_df = n - 2 * k
    terms = [("Compound", rss_tyre - rss_add, k - 1), ("TyreLife", rss_comp - rss_add, 1),
             ("Compound:TyreLife", rss_add - rss_full, k - 1)]
    rows = []
    for term, ss, df in terms:
        f = (ss / df) / (rss_full / resid_df) if df > 0 and rss_full > 0 else None
        f = float(f) if f is not None else None
        rows.append((term, float(ss), float(df), f, f_sf(f, df, resid_df) if f is not None else None))
    rows.append(("Residual", float(rss_full), float(resid_df), None, None))
    return spark.createDataFrame(rows, ANOVA_SCHEMA)


def _reml_terms(lam, n, zz, by_size):
    m = zz.copy()
    logdet_h = 0.0
    for size, groups, s in by_size:
        c = lam / (1.0 + size * lam)
        m -= c * s
        logdet_h += groups * math.log1p(size * lam)
    a, b, q = m[:2, :2], m[:2, 2], m[2, 2]
    beta = np.linalg.solve(a, b)
    big_q = q - b @ beta
    sign, logdet_a = np.linalg.slogdet(a)
    obj = (n - 2) * math.log(max(big_q, 1e-300)) + logdet_h + logdet_a
    return obj, beta, big_q, a


def driver_mixed_model(features: DataFrame) -> DataFrame:
    """REML fit of y = b0 + b1 TyreLife + u(Driver) + e with a random intercept per driver.

    x and y are centred on their means first; per driver only (n_g, sum x,
    sum y) matter, and the likelihood needs them summed by distinct n_g.
    """
    spark = features.sparkSession
    data = (features.filter(F.col("y").isNotNull() & F.col("TyreLife").isNotNull())
            .select("Driver", F.col("TyreLife").cast("double").alias("x"), "y"))
    means = data.agg(F.count(F.lit(1)).alias("n"), F.avg("x").alias("mx"), F.avg("y").alias("my")).first()
    n = means.n
    if n < 3:
        return spark.createDataFrame([], MIXED_SCHEMA)
    cen = data.select("Driver", (F.col("x") - means.mx).alias("x"), (F.col("y") - means.my).alias("y"))
    per = cen.groupBy("Driver").agg(
        F.count(F.lit(1)).alias("ng"), F.sum("x").alias("sx"), F.sum("y").alias("sy"),
        F.sum(F.col("x") * F.col("x")).alias("sxx"), F.sum(F.col("x") * F.col("y")).alias("sxy"),
        F.sum(F.col("y") * F.col("y")).alias("syy"))
    sizes = per.groupBy("ng").agg(
        F.count(F.lit(1)).alias("groups"), F.sum("sx").alias("sx"), F.sum("sy").alias("sy"),
        F.sum(F.col("sx") * F.col("sx")).alias("sx2"), F.sum(F.col("sx") * F.col("sy")).alias("sxsy"),
        F.sum(F.col("sy") * F.col("sy")).alias("sy2"), F.sum("sxx").alias("sxx"),
        F.sum("sxy").alias("sxy"), F.sum("syy").alias("syy")).collect()
    sx = sum(r.sx for r in sizes)
    sy = sum(r.sy for r in sizes)
    zz = np.array([[n, sx, sy],
                   [sx, sum(r.sxx for r in sizes), sum(r.sxy for r in sizes)],
                   [sy, sum(r.sxy for r in sizes), sum(r.syy for r in sizes)]], dtype=float)
    by_size = []
    for r in sizes:
        msz = float(r.ng)
        s = np.array([[msz * msz * r.groups, msz * r.sx, msz * r.sy],
                      [msz * r.sx, r.sx2, r.sxsy],
                      [msz * r.sy, r.sxsy, r.sy2]], dtype=float)
        by_size.append((msz, r.groups, s))

    def objective(log_lam):
        return _reml_terms(10.0 ** log_lam, n, zz, by_size)[0]

    grid = np.linspace(-10, 6, 161)
    vals = [objective(g) for g in grid]
    i = int(np.argmin(vals))
    lo, hi = grid[max(i - 1, 0)], grid[min(i + 1, len(grid) - 1)]
    gr = (math.sqrt(5) - 1) / 2
    c, d = hi - gr * (hi - lo), lo + gr * (hi - lo)
    for _ in range(200):
        if objective(c) < objective(d):
            hi = d
        else:
            lo = c
        c, d = hi - gr * (hi - lo), lo + gr * (hi - lo)
    best = (lo + hi) / 2
    lam = 10.0 ** best
    if _reml_terms(0.0, n, zz, by_size)[0] <= objective(best):
        lam = 0.0
    _, beta_c, big_q, a = _reml_terms(lam, n, zz, by_size)
    resid_var = big_q / (n - 2)
    cov_c = resid_var * np.linalg.inv(a)
    slope = beta_c[1]
    intercept = beta_c[0] - slope * means.mx + means.my
    g = np.array([1.0, -means.mx])
    var_b0 = float(g @ cov_c @ g)
    rows = []
    for term, est, var in (("Intercept", intercept, var_b0), ("TyreLife", slope, float(cov_c[1, 1]))):
        se = math.sqrt(var) if var > 0 else None
        z = float(est / se) if se else None
        rows.append((term, float(est), se, z, normal_two_sided_p(z) if z is not None else None))
    rows.append(("group_var", float(lam * resid_var), None, None, None))
    rows.append(("resid_var", float(resid_var), None, None, None))
    return spark.createDataFrame(rows, MIXED_SCHEMA)


TREND_SCHEMA = "RacePct double, fitted double"


def lowess_at(x: np.ndarray, counts: np.ndarray, sums: np.ndarray, targets: np.ndarray,
              frac: float) -> np.ndarray:
    """LOWESS (one local-linear pass, tricube weights) from per-distinct-x counts and y sums."""
    n = counts.sum()
    k = int(math.floor(frac * n))
    out = np.empty(len(targets))
    for j, x0 in enumerate(targets):
        d = np.abs(x - x0)
        order = np.argsort(d, kind="stable")
        cum = np.cumsum(counts[order])
        h = d[order][min(np.searchsorted(cum, k), len(cum) - 1)] if k >= 1 else 0.0
        if h <= 0:
            at = d == 0
            out[j] = sums[at].sum() / counts[at].sum()
            continue
        u = d / h
        wt = np.where(u < 1.0, (1.0 - u ** 3) ** 3, 0.0)
        wc = wt * counts
        total = wc.sum()
        xbar = (wc * x).sum() / total
        ybar = (wt * sums).sum() / total
        vx = (wc * (x - xbar) ** 2).sum()
        if vx <= 1e-300 or vx / total <= 1e-24:
            out[j] = ybar
            continue
        slope = (wt * (x - xbar) * (sums - counts * ybar)).sum() / vx
        out[j] = ybar + slope * (x0 - xbar)
    return out


def _trend_chunk(frac: float):
    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        table = pdf[pdf["_role"] == 0].sort_values("RacePct")
        targets = pdf[pdf["_role"] == 1]["RacePct"].to_numpy(float)
        fitted = lowess_at(table["RacePct"].to_numpy(float), table["_c"].to_numpy(float),
                           table["_sy"].to_numpy(float), targets, frac)
        return pd.DataFrame({"RacePct": targets, "fitted": fitted})
    return fit


def pace_trend(features: DataFrame, frac: float = 0.05, chunks: int = 16) -> DataFrame:
    """LOWESS of scaled pace on race progress over all clean laps, one row per distinct x.

    Laps reduce to (x, count, sum of y) per distinct x, which is exact for
    tricube weights. Targets are spread over ``chunks`` groups, each of which
    receives a copy of that summary table.
    """
    ship_package(features.sparkSession)
    summary = (features.filter(F.col("y").isNotNull() & F.col("RacePct").isNotNull())
               .groupBy("RacePct").agg(F.count(F.lit(1)).cast("double").alias("_c"), F.sum("y").alias("_sy")))
    copies = summary.withColumn("_chunk", F.explode(F.sequence(F.lit(0), F.lit(chunks - 1)))) \
        .withColumn("_role", F.lit(0))
    targets = summary.withColumn("_chunk", F.pmod(F.xxhash64("RacePct"), F.lit(chunks)).cast("int")) \
        .withColumn("_role", F.lit(1))
    both = copies.unionByName(targets)
    return both.groupBy("_chunk").applyInPandas(_trend_chunk(frac), TREND_SCHEMA)
