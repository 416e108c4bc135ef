"""Queries whose answer is a property, checked by brute force on real tables."""

from __future__ import annotations

import math
from collections import defaultdict
from panelcast.plans import readings as rd


def test_quantiles_within_rank_error(spark, sf001):
    values = defaultdict(list)
    for r in rd.strict(spark, sf001).filter("district_code is not null").collect():
        values[r["district_code"]].append(r["rfh"])
    got = {r["district_code"]: r for r in rd.approx_district_quantiles(spark, sf001).collect()}
    assert set(got) == set(values)
    for code, vals in values.items():
        vals.sort()
        n = len(vals)
        for q, col in [(0.1, "p10"), (0.5, "p50"), (0.9, "p90")]:
            target = math.ceil(q * n)
            positions = [i + 1 for i, v in enumerate(vals) if v == got[code][col]]
            assert positions and min(abs(p - target) for p in positions) <= 0.01 * n
