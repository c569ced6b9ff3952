"""Each job with reference SQL returns exactly the rows DuckDB computes from the same tables."""

import os

import pytest

from nestwise.plans import models, preparation, search, serving
from nestwise.plans.reference_sql import reference_sql

from tests.helpers import duck, same_rows

JOBS = {}
for module in (preparation, serving, search, models):
    for name in dir(module):
        fn = getattr(module, name)
        if callable(fn) and getattr(fn, "__module__", "") == module.__name__:
            JOBS[name] = fn

SQL = reference_sql()
DATASETS = ["sf0.001", "odd"]


def _base(data_root, ds):
    base = os.path.join(data_root, ds)
    if not os.path.isdir(base):
        base = os.path.join(os.path.dirname(data_root.rstrip("/")), ds)
    return base


@pytest.mark.parametrize("ds", DATASETS)
@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql(spark, data_root, name, ds):
    base = _base(data_root, ds)
    if not os.path.isdir(base):
        pytest.skip(f"no {ds} tables")
    df = JOBS[name](spark, base)
    got = [tuple(r) for r in df.collect()]
    rel = duck(base).sql(SQL[name])
    want = rel.fetchall()
    assert [c.lower() for c in df.columns] == [c.lower() for c in rel.columns]
    ok, msg = same_rows(got, want)
    assert ok, f"{name} on {ds}: {msg}"
