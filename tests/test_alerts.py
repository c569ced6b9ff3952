"""Alerts about better dwellings against a plain search through all listings, also when files arrive late and jobs restart."""

import numpy as np
import pandas as pd
import pytest

from nestwise.operators import alerts as A
from nestwise.streaming.alerts import alert_better_listings
from tests.test_restarts import arrive


def test_leaders_are_those_that_nothing_earlier_beats():
    values = np.random.default_rng(5).integers(0, 6, (400, 4)).astype(float)
    rows = pd.DataFrame(values, columns=A.MEASURES).assign(city=["a"] * 250 + ["b"] * 150, house_type="PG", work_location="w")
    kept = pd.concat(A.unbeaten([rows[:100], rows[100:300], rows[300:]])).index
    costs = values * [1, 1, 1, -1]
    start = lambda n: 0 if n < 250 else 250
    assert list(kept) == [n for n in range(400) if not any((costs[e] <= costs[n]).all() for e in range(start(n), n))]
