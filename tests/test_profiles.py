"""Profiles, catalog, sampling and preprocessing against reference SQL and small known cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from earlysignal.config import DEFAULT_CONFIG
from earlysignal.operators import catalog, engagement, features
from earlysignal.sources import load_course_tables

FT = features.FEATURE_TABLE_SQL


def test_approximate_quantiles_within_bound(spark, sf01):
    ft = features.feature_table(load_course_tables(spark, sf01))
    approx = {(r.code_module, r.code_presentation): r for r in engagement.approx_click_quantiles(ft).collect()}
    for (m, p), r in approx.items():
        vals = sorted(x.total_clicks_w4 for x in ft.where((F.col("code_module") == m) &
                                                            (F.col("code_presentation") == p)).collect())
        n = len(vals)
        assert r.rows == n and r.q50 <= r.q90 <= r.q99
        for q, pct in ((r.q50, 50), (r.q90, 90), (r.q99, 99)):
            exact_rank = -(-(pct * n) // 100)
            ranks = [i + 1 for i, v in enumerate(vals) if v == q]
            assert ranks and min(abs(k - exact_rank) for k in ranks) <= 0.01 * n


def _drift_brute_force(rows, cols):
    import math

    import pandas as pd

    df = pd.DataFrame(rows, columns=["code_module", "code_presentation", *cols])
    out = {}
    for (m, p) in df[["code_module", "code_presentation"]].drop_duplicates().itertuples(index=False):
        mod = df[df.code_module == m]
        for c in cols:
            a = mod[mod.code_presentation == p][c].dropna().astype(float)
            b = mod[mod.code_presentation != p][c].dropna().astype(float)
            sd_a = a.std(ddof=1) if len(a) > 1 else None
            sd_b = b.std(ddof=1) if len(b) > 1 else None
            smd = None
            if sd_a is not None and sd_b is not None and len(a) and len(b):
                pooled = math.sqrt((sd_a ** 2 + sd_b ** 2) / 2)
                smd = (a.mean() - b.mean()) / pooled if pooled > 0 else None
            out[(m, p, c)] = (len(a), a.mean() if len(a) else None, len(b), b.mean() if len(b) else None, smd)
    return out
