"""Every query with DuckDB SQL stating its result equals that SQL on the sf0.01 tables and on the
small odd tables (nulls, repeated rows and repeated keys)."""

import pytest

from pricewire import jobs
from pricewire.operators.oracles import oracle_queries
from tests.compare import assert_same

ORACLES = oracle_queries()
JOB_NAMES = {"published_day": "published_day_job"}


@pytest.mark.parametrize("name", sorted(ORACLES))
def test_matches_sql_sf001(spark, sf001, name):
    job = getattr(jobs, JOB_NAMES.get(name, name))
    assert_same(job(spark, sf001), sf001, ORACLES[name])


@pytest.mark.parametrize("name", sorted(ORACLES))
def test_matches_sql_odd(spark, odd, name):
    job = getattr(jobs, JOB_NAMES.get(name, name))
    assert_same(job(spark, odd), odd, ORACLES[name])
