"""Estimating queries stay within their bounds of the exact answers."""

from __future__ import annotations

import math
from logweave.plans.run import LogRun
from logweave.plans.session_queries import approx_heavy_destinations


def test_heavy_destinations_bounds(spark, medium_folder):
    keyed = LogRun(spark, medium_folder).keyed
    counts = dict(keyed.groupBy("clear_names").count().collect())
    n = sum(counts.values())
    got = {r.clear_names: r.hits_estimate for r in approx_heavy_destinations(spark, medium_folder).collect()}
    for name, c in counts.items():
        if c > 0.01 * n:
            assert name in got
        if c < 0.005 * n:
            assert name not in got
    for name, est in got.items():
        assert abs(est - counts[name]) <= 0.001 * n
