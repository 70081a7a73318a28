"""Compare each job with its equivalent DuckDB query on generated, messy and empty tables."""

import inspect
from concurrent.futures import ThreadPoolExecutor

import pytest

from pricepanel.jobs import JOBS, get_equivalent_sql
from tests.support import assert_same_rows, run_sql, get_sample_tables_path

JOBS_WITH_SQL = [name for name, job in JOBS.items() if get_equivalent_sql(job)]
JOBS_WITHOUT_SQL = [name for name in JOBS if name not in JOBS_WITH_SQL]


@pytest.fixture(scope="module")
def settings(standard_spark, slicing_spark, spark, messy, empty):
    return {
        "generated": (standard_spark, get_sample_tables_path("sf0.001")),
        "messy": (slicing_spark, messy),
        "empty": (spark, empty),
    }


@pytest.fixture(scope="module")
def results(request, settings):
    """Run all selected jobs concurrently, since a single job would leave most cores idle."""

    def run_case(name, dataset):
        (session, input_dir), options = settings[dataset], {}
        # Several jobs publish the same table names, so use a separate database for each.
        if "database" in inspect.signature(JOBS[name]).parameters:
            options["database"] = f"{name}_on_{dataset}"
            session.sql(f"CREATE DATABASE {options['database']}")
        return JOBS[name](session, input_dir, **options).toArrow()

    selected_items = [
        item for item in request.session.items if item.module is request.module
    ]
    cases = [
        (item.callspec.params["name"], item.callspec.params["tables"])
        for item in selected_items
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {case: pool.submit(run_case, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["generated", "messy", "empty"])
@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_equivalent_sql(results, settings, name, tables):
    _, input_dir = settings[tables]
    assert_same_rows(
        results[name, tables].result(),
        run_sql(input_dir, get_equivalent_sql(JOBS[name])),
    )
