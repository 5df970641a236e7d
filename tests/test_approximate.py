"""Approximate reports stay within their stated error of exact answers."""

import numpy as np
from courtline.operators.features import KEY_METRICS
from courtline.plans.insights import approx_metric_quantiles
from courtline.plans.season import season_features


def test_quantiles_within_one_percent_of_rank(spark, sf01):
    got = {r["metric"]: r for r in approx_metric_quantiles(spark, sf01).collect()}
    f = season_features(spark, sf01).toPandas()
    for m in KEY_METRICS:
        v = np.sort(f[m].dropna().to_numpy())
        n = len(v)
        assert got[m]["n"] == n
        tol = max(1, 0.01 * n)
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            x = got[m][col]
            assert x in set(v)
            lo, hi = np.searchsorted(v, x, "left"), np.searchsorted(v, x, "right")
            assert lo - tol <= q * n <= hi + tol, (m, col, x, lo, hi, q * n)
