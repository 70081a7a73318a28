"""Tests that streaming results are independent of micro-batch boundaries and restarts."""

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from pricepanel.jobs import JOBS, get_equivalent_sql
from pricepanel.sources.inputs import scan_table
from pricepanel.sources.loads import Delivery
from pricepanel.streaming.aggregates import FrequencyPick
from pricepanel.streaming.current_prices import CheapestOutlets, PriceJumpAlerts
from pricepanel.streaming.deduplication import DeduplicatedLoad
from pricepanel.streaming.revision_response import RevisionResponse
from pricepanel.streaming.sessions import ReportingSessions
from tests.support import (
    assert_same_rows,
    run_sql,
    stop_after_write,
    collect_sorted_tuples,
)

# The last table each job writes in a batch. A crash there leaves any other tables one batch ahead.
FINAL_TABLE_BY_JOB = {
    "stream_deduplicated_load": "reports",
    "stream_daily_price_summary": "days",
    "stream_frequency_pick": "picks",
    "stream_cheapest_outlets": "ranking",
    "stream_price_jump_alerts": "last_accepted",
    "stream_reporting_sessions": "sessions",
    "stream_revision_response": "responses",
}


@pytest.mark.parametrize("name", FINAL_TABLE_BY_JOB)
def test_mid_batch_crash_causes_no_data_loss_or_duplicates(spark, messy, output, name):
    job = JOBS[name]
    with stop_after_write(FINAL_TABLE_BY_JOB[name], after=2), pytest.raises(
        StreamingQueryException
    ):
        job(spark, messy, output, loads=4)
    assert_same_rows(
        job(spark, messy, output, loads=2), run_sql(messy, get_equivalent_sql(job))
    )


@pytest.mark.parametrize("name", FINAL_TABLE_BY_JOB)
def test_resume_ingests_remainder_of_partially_loaded_hour(spark, inputs, output, name):
    hour = "2020-01-03 10:00"
    tables = {
        "price_obs": [("A", "o1", 10, "2020-01-01", hour)],
        "products": [("A",), ("B",)],
        "outlet_groups": [("o1", "Cadena", "Inka", "Lima")],
        "crosswalk": [("A", "L")],
        "list_price_revisions": [(2, "L", 2020, 1, 100, None, False, "2019-12-31")],
    }
    job = JOBS[name]
    initial_result = job(spark, inputs(**tables), output).toArrow()
    tables["price_obs"] *= 2
    tables["price_obs"] += [
        ("A", "o1", 20, "2020-01-02", hour),
        ("B", "o1", 5, "2020-01-01"),
    ]
    tables["list_price_revisions"].append(
        (1, "L", 2020, 1, 90, None, False, "2019-12-30")
    )
    updated_input_dir = inputs(**tables)
    resumed_result = job(spark, updated_input_dir, output, loads=1).toArrow()
    assert_same_rows(
        resumed_result, run_sql(updated_input_dir, get_equivalent_sql(job))
    )
    assert collect_sorted_tuples(resumed_result) != collect_sorted_tuples(
        initial_result
    )


@pytest.mark.parametrize(
    ("kind", "tables"),
    [
        (DeduplicatedLoad, ["reports"]),
        (FrequencyPick, ["price_counts"]),
        (CheapestOutlets, ["current_prices"]),
        (PriceJumpAlerts, ["last_accepted"]),
        (RevisionResponse, ["prices", "watches"]),
    ],
)
def test_single_key_batch_prunes_unrelated_state_partitions(
    spark, inputs, tmp_path, kind, tables
):
    months = {n: (n - 1) % 12 + 1 for n in range(1, 121)}
    source = {
        "price_obs": [
            (f"P{n}", "o1", 10, f"2020-{m:02d}-15") for n, m in months.items()
        ],
        "products": [(f"P{n}",) for n in months],
        "outlet_groups": [("o1", "Cadena", "Inka", "Lima")],
        "crosswalk": [(f"P{n}", f"L{n}") for n in months],
        "list_price_revisions": [
            (n, f"L{n}", 2020, m, 100, None, False, f"2020-{m:02d}-14")
            for n, m in months.items()
        ],
    }
    kind.replay(spark, inputs(**source), str(tmp_path), loads=1)

    # Corrupt all state files outside the partitions for the product and the preceding month.
    files = [
        file
        for name in tables
        for file in (tmp_path / kind.name / name).rglob("*.parquet")
    ]
    required_keys = {("P5",), ("P6",)}
    required_dirs = {
        file.parent
        for file in files
        if required_keys & {*collect_sorted_tuples(pq.read_table(file), "product_id")}
    }
    unrelated_files = [file for file in files if file.parent not in required_dirs]
    for file in unrelated_files:
        file.write_bytes(b"spoiled for the test")
    source["price_obs"].append(("P6", "o1", 20, "2020-06-16", "2021-03-01"))
    kind.replay(spark, inputs(**source), str(tmp_path), loads=1)
    assert len(unrelated_files) >= 0.8 * len(files)
    assert (tmp_path / kind.name / "checkpoint" / "commits" / "1").exists()


def test_loads_are_deduplicated_by_number_not_content(spark, inputs, output):
    input_dir = inputs(price_obs=[("A", "o1", 10, "2020-01-01")])
    for load_number in (1, 2, 1):
        sessions_df = JOBS["stream_reporting_sessions"](
            spark, input_dir, output, 3, Delivery(load_number)
        )
    assert collect_sorted_tuples(sessions_df, "report_count") == [(2,)]


def test_totals_match_with_broadcast_joins_disabled(spark, messy):
    session = spark.newSession()
    job = JOBS["stream_daily_price_summary"]
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    assert_same_rows(
        job(session, messy, loads=1), run_sql(messy, get_equivalent_sql(job))
    )


@pytest.mark.parametrize(
    "name", ["stream_daily_price_summary", "stream_reporting_sessions"]
)
def test_replaying_completed_batch_is_idempotent(spark, messy, tmp_path, name):
    job = JOBS[name]
    initial_result = job(spark, messy, str(tmp_path), loads=2).toArrow()
    for commit_file in tmp_path.glob("*/checkpoint/commits/*1*"):
        commit_file.unlink()
    assert_same_rows(job(spark, messy, str(tmp_path), loads=2), initial_result)


def test_late_report_merges_two_sessions_in_running_stream(
    spark, inputs, output, tmp_path
):
    def append_reports(*times):
        input_dir = inputs(
            price_obs=[("A", "o1", 1, f"2020-01-01 {time}") for time in times]
        )
        df = scan_table(spark, input_dir, "price_obs")
        df.write.mode("append").parquet(str(tmp_path / "landing" / "price_obs"))

    job = ReportingSessions(spark, {}, output)
    append_reports("10:00", "11:00", "11:30:00.000001")
    query = job.start(str(tmp_path / "landing"), processingTime="0 seconds")
    try:
        query.processAllAvailable()
        assert collect_sorted_tuples(job.result(), "report_count") == [(1,), (1,), (1,)]
        append_reports("10:30")
        query.processAllAvailable()
        assert collect_sorted_tuples(job.result(), "report_count") == [(1,), (3,)]
    finally:
        query.stop()


def test_backlog_is_processed_one_file_per_batch(spark, messy, output, tmp_path):
    backlog_df = scan_table(spark, messy, "price_obs").repartition(3)
    backlog_df.write.parquet(str(tmp_path / "landing" / "price_obs"))
    job = ReportingSessions(spark, {}, output)
    query = job.start(str(tmp_path / "landing"), files_per_batch=1)
    query.awaitTermination()

    assert query.lastProgress["batchId"] == 2
    sql = get_equivalent_sql(JOBS["stream_reporting_sessions"])
    assert_same_rows(job.result(), run_sql(messy, sql))


def test_response_window_includes_start_and_excludes_end(spark, inputs):
    arrivals = {
        "2020-01-09 11:59:59.999999": "2020-01-10",
        "2020-01-09 12:00": "2020-01-10",
        "2020-01-16 11:59:59.999999": "2022-01-01",
        "2020-01-16 12:00": "2021-01-01",
    }
    revision = (2, "L", 2020, 1, 100, None, False, "2020-01-09 12:00")
    input_dir = inputs(
        price_obs=[
            ("A", "o1", n + 1, *times) for n, times in enumerate(arrivals.items())
        ],
        crosswalk=[("A", "L"), ("A", "L")],
        list_price_revisions=[
            (1, "L", 2019, 1, 5, None, True, "2019-01-01"),
            revision,
            revision,
        ],
    )
    responses_df = JOBS["stream_revision_response"](spark, input_dir)
    assert collect_sorted_tuples(
        responses_df, "observation_count", "min_amount", "max_amount"
    ) == [(2, 2, 3)]
