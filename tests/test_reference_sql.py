"""Each job with reference SQL is compared with DuckDB over the same tables."""

import os

import duckdb
import pytest

from docsync import jobs
from docsync.reference_sql import ORACLES

SCALES = ["sf0.001", "sf0.01"]


def _norm(v):
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, float):
        return round(v, 9)
    return v


@pytest.fixture(scope="module")
def duck(data_dir):
    cons = {}
    for sf in SCALES:
        con = duckdb.connect()
        folder = f"{data_dir}/{sf}"
        for name in os.listdir(folder):
            if name.endswith(".parquet"):
                con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{folder}/{name}')")
        cons[sf] = con
    return cons


@pytest.mark.parametrize("sf", SCALES)
@pytest.mark.parametrize("name", sorted(ORACLES))
def test_job_equals_reference_sql(spark, data_dir, duck, name, sf):
    got = sorted((tuple(_norm(x) for x in r) for r in getattr(jobs, name)(spark, f"{data_dir}/{sf}").collect()), key=repr)
    want = sorted((tuple(_norm(x) for x in r) for r in duck[sf].execute(ORACLES[name]).fetchall()), key=repr)
    assert got == want
