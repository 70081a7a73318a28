"""Fixtures for small test cases with expected results calculated by hand from each job's rules."""

from datetime import date
from decimal import Decimal

import pytest

from pricepanel.jobs import JOBS
from tests.support import collect_sorted_tuples


@pytest.fixture
def run(spark, inputs):
    """Run a job on the given tables and return its sorted rows, optionally selecting columns.

    Numbers are rounded to six decimal places. Dates and timestamps are formatted as ISO
    strings, omitting the time at midnight.
    """

    def run_job(job: str, columns: str = "", **tables) -> list[tuple]:
        rows = collect_sorted_tuples(
            JOBS[job](spark, inputs(**tables)), *columns.split()
        )
        return [tuple(map(_normalize_value, row)) for row in rows]

    return run_job


def _normalize_value(value):
    if isinstance(value, float | Decimal):
        return round(float(value), 6)
    return str(value).removesuffix(" 00:00:00") if isinstance(value, date) else value
