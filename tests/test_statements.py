"""Tests that every job with a SQL equivalent matches its results and uses a scalable query plan."""

import pytest

from duebook.catalog import jobs, get_job_sql
from tests.support import (
    assert_matches_sql,
    checking_written_plans,
    get_data_folder,
    run_selected_jobs,
)

JOBS_WITH_SQL = [job for job in jobs().values() if get_job_sql(job)]
parametrize_sql_jobs = pytest.mark.parametrize(
    "job", JOBS_WITH_SQL, ids=lambda job: job.__name__
)


class TestOnTheSampleTables:
    @pytest.fixture(scope="class")
    @classmethod
    def results(cls, request, spark):
        yield from run_selected_jobs(request, spark, get_data_folder("sf0.01"))

    @parametrize_sql_jobs
    def test_matches_reference_sql(self, results, job):
        assert_matches_sql(
            results[job].result(), get_job_sql(job), get_data_folder("sf0.01")
        )


class TestOnAwkwardRowsWithHotKeysInAnotherTimeZone:
    @pytest.fixture(scope="class")
    @classmethod
    def results(cls, request, large, awkward):
        with checking_written_plans():
            yield from run_selected_jobs(request, large, awkward)

    @parametrize_sql_jobs
    def test_matches_reference_sql(self, results, job, awkward):
        assert_matches_sql(results[job].result(), get_job_sql(job), awkward)


class TestOnEmptyTables:
    @pytest.fixture(scope="class")
    @classmethod
    def results(cls, request, spark, empty):
        yield from run_selected_jobs(request, spark, empty)

    @parametrize_sql_jobs
    def test_matches_reference_sql(self, results, job, empty):
        assert_matches_sql(results[job].result(), get_job_sql(job), empty)
