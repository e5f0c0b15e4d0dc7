"""Sketch-based estimates against the exact jobs: within 2% relative error."""

from __future__ import annotations

import os

from nightowl.plans import record_jobs, text_jobs


def _within(est: dict, exact: dict, rel: float = 0.02) -> None:
    assert est.keys() == exact.keys()
    for label, n in exact.items():
        assert abs(est[label] - n) <= rel * n, (label, est[label], n)


def test_approx_distinct_posts_per_hour(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.1")
    est = {r.hour_bucket: r.n_est for r in text_jobs.approx_distinct_posts_per_hour(spark, folder).collect()}
    exact = {r.hour_bucket: r.n for r in record_jobs.deduplicated_posts_per_hour(spark, folder).collect()}
    _within(est, exact)
