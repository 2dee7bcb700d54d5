"""Time-series diagnostics: autocorrelation, partial autocorrelation, unit-root test.

Autocorrelation is pure Spark: lag columns over one window spec and one
aggregation per key.  The partial autocorrelation recursion and the ADF
regressions run per key in ``applyInPandas`` over small inputs (41 numbers,
or one bounded daily series).
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barlake.operators.positions import lookback

Z95 = 1.96


def acf(df: DataFrame, x: str, key: str, order: str, nlags: int = 40) -> DataFrame:
    """Sample autocorrelation r[k] = sum (x_t - m)(x_{t-k} - m) / sum (x_t - m)^2, k = 0..min(nlags, n-1).

    The band is 0 at lag 0 and 1.96 sqrt((1 + 2 sum_{j<k} r_j^2) / n) beyond (Bartlett).
    A constant series has null autocorrelation.
    """
    vals = df.where(F.col(x).isNotNull()).select(key, order, x)
    # A constant series is its own mean, without the rounding of a sum.
    means = vals.groupBy(key).agg(F.when(F.min(x) == F.max(x), F.min(x)).otherwise(F.avg(x)).alias("_m"))
    lags = {f"_x{k}": (lambda w, k=k: F.lag(x, k).over(w)) for k in range(1, nlags + 1)}
    m = F.col("_m")
    lagged = lookback(vals, key, order, nlags, lags).join(means, key).select(
        key, (F.col(x) - m).alias("_d"), *[(F.col(f"_x{k}") - m).alias(f"_l{k}") for k in range(1, nlags + 1)])
    sums = lagged.groupBy(key).agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("_d") * F.col("_d")).alias("_c0"),
        *[F.sum(F.col("_d") * F.col(f"_l{k}")).alias(f"_c{k}") for k in range(1, nlags + 1)])
    r = F.array(*[F.col(f"_c{k}") / F.when(F.col("_c0") != 0, F.col("_c0"))
                  for k in range(0, nlags + 1)])
    rows = sums.select(key, "n", F.col("_c0"), F.posexplode(r).alias("lag", "acf"))
    rows = rows.where(F.col("lag") <= F.least(F.lit(nlags), F.col("n") - 1))
    lw = Window.partitionBy(key).orderBy("lag").rowsBetween(Window.unboundedPreceding, -1)
    prior = F.sum(F.when(F.col("lag") >= 1, F.col("acf") * F.col("acf"))).over(lw)
    band = (F.when(F.col("lag") == 0, F.lit(0.0))
             .when(F.col("lag") == 1, Z95 * F.sqrt(1.0 / F.col("n")))
             .when(F.col("_c0") != 0, Z95 * F.sqrt((1 + 2 * prior) / F.col("n"))))
    return rows.select(key, F.col("lag").cast("int").alias("lag"), "acf", band.alias("band"), "n")


def durbin_levinson(r: np.ndarray, nlags: int) -> np.ndarray:
    """Partial autocorrelations 0..nlags from autocorrelations by the Durbin-Levinson recursion."""
    out = np.full(nlags + 1, np.nan)
    if nlags < 0 or not np.all(np.isfinite(r[: nlags + 1])):
        return out[: max(nlags + 1, 0)]
    out[0] = 1.0
    phi = np.zeros(0)
    for k in range(1, nlags + 1):
        if k == 1:
            pk = r[1]
        else:
            num = r[k] - np.dot(phi, r[k - 1:0:-1])
            den = 1.0 - np.dot(phi, r[1:k])
            pk = num / den if den != 0 else np.nan
        phi = np.append(phi - pk * phi[::-1], pk)
        out[k] = pk
    return out


def pacf(acf_rows: DataFrame, key: str, nlags: int = 40) -> DataFrame:
    """Partial autocorrelation at lags 0..min(nlags, n // 2 - 1) with band 1.96 / sqrt(n)."""
    schema = f"{key} string, lag int, pacf double, band double"

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("lag")
        n = int(pdf["n"].iloc[0])
        top = min(nlags, n // 2 - 1)
        if top < 0:
            return pd.DataFrame(columns=[key, "lag", "pacf", "band"])
        r = np.full(nlags + 1, np.nan)
        r[pdf["lag"].to_numpy()] = pdf["acf"].to_numpy(dtype=float)
        p = durbin_levinson(r, top)
        return pd.DataFrame({key: pdf[key].iloc[0], "lag": np.arange(top + 1, dtype="int32"),
                             "pacf": np.where(np.isfinite(p), p, np.nan),
                             "band": Z95 / math.sqrt(n)})

    return acf_rows.groupBy(key).applyInPandas(solve, schema)


# MacKinnon (1994) p-value approximation for the ADF statistic, constant only, one series:
# below TAU_MIN p = 0, above TAU_MAX p = 1, and at or below TAU_STAR the small-p polynomial.
ADF_TAU_MAX = 2.74
ADF_TAU_MIN = -18.83
ADF_TAU_STAR = -1.61
ADF_SMALL_P = (2.1659, 1.4412, 0.038269)
ADF_LARGE_P = (1.7339, 0.93202, -0.12745, -0.010368)
# MacKinnon (2010) critical values, constant only: b0 + b1/N + b2/N^2 + b3/N^3 at 1%, 5%, 10%.
ADF_CRIT = {
    "crit_1": (-3.43035, -6.5393, -16.786, -79.433),
    "crit_5": (-2.86154, -2.8903, -4.234, -40.040),
    "crit_10": (-2.56677, -1.5384, -2.809, 0.0),
}


def _phi(z: float) -> float:
    return 0.5 * (1.0 + math.erf(z / math.sqrt(2.0)))


def adf_pvalue(stat: float) -> float:
    if stat > ADF_TAU_MAX:
        return 1.0
    if stat < ADF_TAU_MIN:
        return 0.0
    coef = ADF_SMALL_P if stat <= ADF_TAU_STAR else ADF_LARGE_P
    return _phi(sum(c * stat ** i for i, c in enumerate(coef)))


def adf_critical(nobs: int) -> dict[str, float]:
    return {k: b[0] + b[1] / nobs + b[2] / nobs ** 2 + b[3] / nobs ** 3 for k, b in ADF_CRIT.items()}


def _ols(X: np.ndarray, y: np.ndarray):
    beta, _, rank, _ = np.linalg.lstsq(X, y, rcond=None)
    resid = y - X @ beta
    return beta, float(resid @ resid), rank


def adf_test(x: np.ndarray) -> dict | None:
    """Augmented Dickey-Fuller test with a constant; lag order by AIC on a common sample."""
    x = np.asarray(x, dtype=float)
    n = len(x)
    if n < 10 or np.ptp(x) == 0:
        return None
    maxlag = min(int(math.ceil(12.0 * (n / 100.0) ** 0.25)), n // 2 - 2)
    dx = np.diff(x)

    def design(k: int, start: int):
        t = np.arange(start, len(dx))
        cols = [np.ones(len(t)), x[t]] + [dx[t - j] for j in range(1, k + 1)]
        return np.column_stack(cols), dx[t]

    best = None
    for k in range(0, maxlag + 1):
        X, y = design(k, maxlag)
        _, ssr, rank = _ols(X, y)
        m = len(y)
        if rank < X.shape[1] or ssr <= 0:
            continue
        aic = m * math.log(2 * math.pi) + m * math.log(ssr / m) + m + 2 * (k + 2)
        if best is None or aic < best[0]:
            best = (aic, k)
    if best is None:
        return None
    k = best[1]
    X, y = design(k, k)
    beta, ssr, rank = _ols(X, y)
    nobs, p = X.shape
    if rank < p or nobs <= p:
        return None
    cov = (ssr / (nobs - p)) * np.linalg.inv(X.T @ X)
    stat = float(beta[1] / math.sqrt(cov[1, 1]))
    return {"adf_stat": stat, "p_value": adf_pvalue(stat), "lags_used": k, "nobs": nobs,
            **adf_critical(nobs)}


ADF_SCHEMA = ("{key} string, series string, adf_stat double, p_value double, lags_used int, "
              "nobs int, crit_1 double, crit_5 double, crit_10 double")


def adf(df: DataFrame, x: str, key: str, order: str, label: str) -> DataFrame:
    """ADF test per key over the non-null values of ``x`` in ``order``."""
    cols = ["adf_stat", "p_value", "lags_used", "nobs", "crit_1", "crit_5", "crit_10"]

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(order)
        res = adf_test(pdf[x].to_numpy(dtype=float)) or dict.fromkeys(cols)
        row = {key: pdf[key].iloc[0], "series": label, **res}
        out = pd.DataFrame([row])
        return out.astype({"lags_used": "Int32", "nobs": "Int32"})

    vals = df.where(F.col(x).isNotNull()).select(key, order, x)
    return vals.groupBy(key).applyInPandas(run, ADF_SCHEMA.format(key=key))
