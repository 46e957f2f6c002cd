"""The nearest-rank percentile equals a brute-force sort of each group."""

import math
import random

import pytest

from velodeck.operators.percentile import nearest_rank


@pytest.mark.parametrize("p", [0.5, 0.9, 0.95, 0.99, 1.0])
def test_nearest_rank_matches_sorting(spark, p):
    rng = random.Random(int(p * 100))
    rows = []
    for g in range(40):
        n = rng.randint(1, 300)
        levels = rng.randint(1, 50)
        rows += [(g, rng.randrange(levels) / 1000, rng.randint(1, 40)) for _ in range(n)]
    df = spark.createDataFrame(rows, "g int, v double, cap int")
    got = {r.g: (r.pct, r.n, r.cap) for r in nearest_rank(df, ["g"], "v", p, {"cap": "cap"}, out="pct").collect()}
    want = {}
    for g in {r[0] for r in rows}:
        values = sorted(v for gg, v, _ in rows if gg == g)
        k = math.ceil(p * len(values))
        want[g] = (values[k - 1], len(values), sum(c for gg, _, c in rows if gg == g))
    assert got == want
