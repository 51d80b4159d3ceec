"""Every job that has reference SQL returns the rows DuckDB computes from it."""

from __future__ import annotations

import os

import pytest

from shopsight.plans import cohorts, invoices, loyalty, products, profiling, rfm, segments
from shopsight.streaming import activity
from shopsight.streaming import jobs as streams
from tests.compare import assert_same_rows, duckdb_result

MODULES = [cohorts, invoices, loyalty, products, profiling, rfm, segments, streams, activity]


def _cases():
    for mod in MODULES:
        for attr in sorted(dir(mod)):
            if attr.endswith("_job"):
                name = attr[: -len("_job")]
                sql = getattr(mod, f"{name.upper()}_SQL", None)
                if sql is not None:
                    yield pytest.param(getattr(mod, attr), sql, id=name)


@pytest.mark.parametrize("job,sql", list(_cases()))
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_job_matches_sql(spark, test_data_dir, job, sql, folder):
    data_dir = os.path.join(test_data_dir, folder)
    if not os.path.isdir(data_dir):
        data_dir = os.path.join(os.path.dirname(test_data_dir.rstrip("/")), folder)
    if not os.path.isdir(data_dir):
        pytest.skip(f"no {folder} tables")
    got = job(spark, data_dir).toPandas()
    assert_same_rows(got, duckdb_result(data_dir, sql))
