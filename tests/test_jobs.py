"""Test each job's output against its reference SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import assert_matches_sql, assert_rows_equal
from vaultweave.jobs.index import get_batch_jobs, get_reference_sql
from vaultweave.jobs.steps import STORED_TABLES, read
from vaultweave.sources.table import Table

JOBS, SQL = get_batch_jobs(), get_reference_sql()


@pytest.fixture(scope="module", params=["sf0.01", "awkward"])
def data_dir(request, data_root, awkward_dir):
    return awkward_dir if request.param == "awkward" else str(data_root / request.param)


@pytest.fixture(scope="module")
def comparisons(request, spark, data_dir):
    """Compare the selected jobs with their SQL concurrently, since a single job on small data leaves most cores idle."""

    def assert_job_matches_sql(name):
        assert_matches_sql(JOBS[name](spark, data_dir), SQL[name], data_dir)

    selected_jobs = {
        test.callspec.params["name"]
        for test in request.session.items
        if "comparisons" in test.fixturenames
    }
    with ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(assert_job_matches_sql, name)
            for name in sorted(selected_jobs)
        }


@pytest.mark.parametrize("name", SQL)
def test_job_matches_reference_sql(comparisons, name):
    comparisons[name].result()


@pytest.mark.parametrize(
    "name",
    [
        *(
            "esat_load",
            "msat_load",
            "landing_csv_load",
            "business_sat_merge",
            "bridge_table",
        ),
        *("esat_delete_guard", "vault_catch_up_run", "vault_erase_personal_data"),
    ],
)
def test_job_is_idempotent(spark, awkward_dir, tmp_path, name):
    first_run_rows = JOBS[name](spark, awkward_dir, str(tmp_path)).collect()
    assert_rows_equal(JOBS[name](spark, awkward_dir, str(tmp_path)), first_run_rows)


def test_initial_build_matches_stored_vault_schema(spark, data_root, tmp_path):
    data_dir = str(data_root / "sf0.001")
    JOBS["vault_initial_build"](spark, data_dir, str(tmp_path))
    for table_name in STORED_TABLES:
        assert (
            Table(spark, str(tmp_path / table_name)).read().dtypes
            == read(spark, data_dir, table_name).dtypes
        )
