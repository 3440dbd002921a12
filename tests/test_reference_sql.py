"""Every job with reference SQL returns exactly the rows DuckDB computes from that SQL."""

import pytest

from stratum.plans import jobs
from stratum.plans.reference_sql import available, reference_sql
from tests.compare import assert_same_rows

JOB_FUNCTIONS = {name: getattr(jobs, name) for name in available() if hasattr(jobs, name)}
JOB_FUNCTIONS["positive_int_flag"] = jobs.positive_int_flag_job
SLOW = {"bookings_daily_replay"}


@pytest.mark.parametrize("name", sorted(set(JOB_FUNCTIONS) - SLOW))
def test_job_matches_reference_sql(spark, sf001, name):
    df = JOB_FUNCTIONS[name](spark, sf001)
    assert_same_rows(df, reference_sql(name), sf001)


@pytest.mark.parametrize("name", sorted(SLOW))
def test_replay_matches_closed_form(spark, sf0001, name):
    df = JOB_FUNCTIONS[name](spark, sf0001)
    assert_same_rows(df, reference_sql(name), sf0001)


def test_every_sql_file_has_a_job():
    assert set(available()) <= set(JOB_FUNCTIONS)
