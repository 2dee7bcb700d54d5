"""The augmented Dickey-Fuller test computed from distributed cross-product sums.

For a series x (n values in time order) the test regresses dx[t] on a
constant, x[t] and the lagged differences dx[t-1..t-k].  Every regression
needed - each candidate k on the common sample, and the refit on all usable
rows - is solved from sums of outer products of the row vector
``z = [1, x[t], dx[t-1], ..., dx[t-K], dx[t]]``:

* Spark builds z per row with chunked look-backs (no series in one task);
* each partition sums z z' per series, so a long series is spread over all its
  partitions and sends one small matrix from each; rows t < K go as they are;
* a small per-series solve adds the matrices, picks k by AIC and returns the
  t-value of x[t].

Values are standardised per series first (the t-value and the AIC ranking
do not change), which keeps the sums well conditioned.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.operators.positions import POS, lookback
from barlake.operators.stats import ADF_SCHEMA, adf_critical, adf_pvalue

MIN_OBS = 10


def max_lag(n):
    """The largest lag tried: min(ceil(12 (n / 100)^0.25), n // 2 - 2)."""
    return F.least(F.ceil(F.lit(12.0) * F.pow(n / F.lit(100.0), F.lit(0.25))), F.floor(n / 2) - 2).cast("int")


def solve(key: str, label: str, dim: int):
    """Per-series solve: the matrices of the common sample plus the few early rows."""
    cols = ["adf_stat", "p_value", "lags_used", "nobs", "crit_1", "crit_5", "crit_10"]

    def run(summed: pd.DataFrame, early: pd.DataFrame) -> pd.DataFrame:
        if summed.empty:
            return pd.DataFrame(columns=[key, "series", *cols])
        name = summed[key].iloc[0]
        kk = int(summed["_k"].iloc[0])
        res = None
        if bool(summed["_ok"].iloc[0]):
            mats = {kk: np.zeros((dim, dim))}
            for m in summed["_m"].dropna():
                mats[kk] += np.asarray(m, dtype=float).reshape(dim, dim)
            for t, z in zip(early["_t"], early["_z"]):
                z = np.asarray(z, dtype=float)
                mats[int(t)] = np.outer(z, z)
            res = _select_and_refit(mats, kk, dim)
        row = {key: name, "series": label, **(res or dict.fromkeys(cols))}
        return pd.DataFrame([row]).astype({"lags_used": "Int32", "nobs": "Int32"})

    return run


def _fit(m: np.ndarray, k: int, dim: int):
    """OLS of y (last column) on the first k + 2 columns, from the cross-product matrix m."""
    idx = list(range(k + 2))
    A = m[np.ix_(idx, idx)]
    b = m[idx, dim - 1]
    yy = m[dim - 1, dim - 1]
    nobs = int(round(m[0, 0]))
    try:
        beta = np.linalg.solve(A, b)
        inv = np.linalg.inv(A)
    except np.linalg.LinAlgError:
        return None
    ssr = float(yy - beta @ b)
    return beta, inv, ssr, nobs


def _select_and_refit(mats: dict, kk: int, dim: int):
    common = mats[kk]
    best = None
    for k in range(kk + 1):
        fit = _fit(common, k, dim)
        if fit is None or fit[2] <= 0:
            continue
        _, _, ssr, m = fit
        aic = m * math.log(2 * math.pi) + m * math.log(ssr / m) + m + 2 * (k + 2)
        if best is None or aic < best[0]:
            best = (aic, k)
    if best is None:
        return None
    k = best[1]
    refit = sum(mats[b] for b in range(k, kk + 1))
    fit = _fit(refit, k, dim)
    if fit is None:
        return None
    beta, inv, ssr, nobs = fit
    p = k + 2
    if nobs <= p or ssr <= 0 or inv[1, 1] <= 0:
        return None
    stat = float(beta[1] / math.sqrt(ssr / (nobs - p) * inv[1, 1]))
    return {"adf_stat": stat, "p_value": adf_pvalue(stat), "lags_used": k, "nobs": nobs,
            **adf_critical(nobs)}


def partial_sums(key: str):
    """mapInPandas body: per series, the sum of z z' over this partition's rows."""
    def run(batches):
        acc: dict = {}
        for pdf in batches:
            for name, grp in pdf.groupby(key, sort=False):
                z = np.stack(grp["_z"].to_numpy()).astype(float)
                acc[name] = acc.get(name, 0) + z.T @ z
        if acc:
            yield pd.DataFrame({key: list(acc), "_m": [m.ravel().tolist() for m in acc.values()]})
    return run


def adf(df: DataFrame, x: str, key: str, order: str, label: str) -> DataFrame:
    """ADF test with a constant per key over the non-null values of ``x`` in ``order``.

    The regressions are solved from cross-product sums spread over all
    partitions, whatever the length of a series.  A key without any value has
    a row of nulls.
    """
    vals = df.where(F.col(x).isNotNull()).select(key, order, F.col(x).cast("double").alias("_x"))
    stats = df.select(key, F.col(x).cast("double").alias("_x")).groupBy(key).agg(
        F.count("_x").alias("_n"), F.avg("_x").alias("_mu"), F.stddev_pop("_x").alias("_sd"))
    stats = stats.withColumn("_k", max_lag(F.col("_n")))
    stats = stats.withColumn("_ok", (F.col("_n") >= MIN_OBS) & (F.col("_sd") > 0))
    top = stats.agg(F.max(F.when(F.col("_ok"), F.col("_k")))).first()
    k_max = int(top[0]) if top[0] is not None else 0
    dim = k_max + 3
    # Look back k_max values (for k_max lagged differences) and ahead one value per row.
    cols = {f"_p{j}": (lambda w, j=j: F.lag("_x", j).over(w)) for j in range(1, k_max + 1)}
    cols["_nx"] = lambda w: F.lead("_x", 1).over(w)
    scan = lookback(vals, key, order, k_max, cols, keep_position=True, ahead=1)
    u = lambda c: (F.col(c) - F.col("_mu")) / F.col("_sd")
    lagged = [F.coalesce(u(f"_p{j - 1}" if j > 1 else "_x") - u(f"_p{j}"), F.lit(0.0))
              for j in range(1, k_max + 1)]
    z = F.array(F.lit(1.0), u("_x"), *[F.when(F.col("_k") >= j, v).otherwise(0.0)
                                       for j, v in enumerate(lagged, 1)], u("_nx") - u("_x"))
    rows = (scan.join(stats.where("_ok"), key).where(F.col("_nx").isNotNull())
                .select(key, (F.col(POS) - 1).alias("_t"), "_k", z.alias("_z")))
    # Rows of the common sample (t >= k), summed partition by partition.
    partial = rows.where(F.col("_t") >= F.col("_k")).select(key, "_z").mapInPandas(
        partial_sums(key), f"{key} string, _m array<double>")
    summed = partial.join(stats.select(key, "_k", "_ok"), key, "right")
    # The few rows before it (t < k, at most k per series) go to the solve as they are.
    early = rows.where(F.col("_t") < F.col("_k")).select(key, "_t", "_z")
    return (summed.groupBy(key).cogroup(early.groupBy(key))
                  .applyInPandas(solve(key, label, dim), ADF_SCHEMA.format(key=key)))
