"""Tests for load jobs: persisted output, idempotent reruns and crash recovery."""

from datetime import date
from pathlib import Path

import pytest

from pricepanel.jobs import get_equivalent_sql
from pricepanel.plans.loads.archive import SORT_COLUMNS, observation_archive_refresh
from pricepanel.plans.loads.incremental_history import (
    price_history_incremental_refresh,
)
from pricepanel.plans.loads.incremental_medians import (
    trailing_median_incremental_refresh,
)
from pricepanel.plans.loads.revisions import list_price_update_from, list_price_upsert
from pricepanel.plans.quality.observations import (
    ScreenedObservations,
    observation_quarantine,
)
from pricepanel.sources.inputs import append_by_arrival, scan_arrivals, scan_table
from pricepanel.sources.loads import Delivery, split_into_loads, compute_yearly_cutoffs
from pricepanel.sources.tables import SnapshotTable
from tests.support import (
    SimulatedCrash,
    assert_same_rows,
    assert_stored_in_order,
    list_files_by_partition,
    run_sql,
    stop_after_write,
    collect_sorted_tuples,
)


def test_union_of_clean_and_quarantined_rows_equals_input(spark, messy, inputs, output):
    observation_quarantine(spark, inputs(price_obs=[("gone", "by the rerun")]), output)
    observation_quarantine(spark, messy, output)
    screened = ScreenedObservations(spark, output)
    combined_df = screened.clean().unionByName(screened.quarantine().drop("reason"))
    assert_same_rows(combined_df, scan_table(spark, messy, "price_obs"))


def test_archive_refresh_writes_sorted_copy_and_drops_stale_partitions(
    spark, messy, inputs, output
):
    observation_archive_refresh(
        spark, inputs(price_obs=[("A", "o1", 1, "1999-01-01")]), output
    )
    month_count = observation_archive_refresh(spark, messy, output).count()
    archive = SnapshotTable(spark, f"{output}/observation_archive")
    assert_same_rows(
        archive.read().drop("year", "month"), scan_table(spark, messy, "price_obs")
    )

    partition_dirs = list(Path(archive.location).glob("year=*/month=*"))
    assert len(partition_dirs) == month_count
    for partition_dir in partition_dirs:
        partition_df = spark.read.schema("amount decimal(18,4)").parquet(
            str(partition_dir)
        )
        assert_stored_in_order(partition_df, *SORT_COLUMNS)


def test_upsert_handles_out_of_order_and_replayed_revisions(spark, messy, output):
    revisions_df = scan_table(spark, messy, "list_price_revisions")
    source = {"list_prices": scan_table(spark, messy, "list_prices")}
    for batch_filter in (
        "issued_at >= '2020-09-01'",
        "issued_at < '2020-09-01'",
        "true",
    ):
        source["list_price_revisions"] = revisions_df.filter(batch_filter)
        files_before = list_files_by_partition(f"{output}/revised_list_prices")
        merged_df = list_price_upsert(spark, source, output)
    assert_same_rows(merged_df, run_sql(messy, get_equivalent_sql(list_price_upsert)))
    assert list_files_by_partition(f"{output}/revised_list_prices") == files_before


def test_upsert_merges_newly_published_list_prices(spark, inputs, output):
    revisions = [
        (1, "R", 2020, 1, 11, None, False, "2020-02-01"),
        (2, "W", 2020, 1, None, None, True, "2020-02-01"),
    ]
    initial_prices = [(code, 2020, 1, 10) for code in "KLRW"]
    list_price_upsert(
        spark,
        inputs(list_prices=initial_prices, list_price_revisions=revisions),
        output,
    )
    new_prices = [
        *[(code, 2020, 1, 12) for code in "LRW"],
        ("L", 2020, 2, 13),
        ("N", 2020, 2),
    ]
    merged_df = list_price_upsert(spark, inputs(list_prices=new_prices), output)
    assert collect_sorted_tuples(merged_df, "list_code", "month", "factory_price") == [
        ("K", 1, 10),
        ("L", 1, 12),
        ("L", 2, 13),
        ("N", 2, None),
        ("R", 1, 11),
    ]


def test_list_price_update_is_idempotent(spark, messy, output):
    with stop_after_write("repaired_list_prices", after=2), pytest.raises(
        SimulatedCrash
    ):
        list_price_update_from(spark, messy, output)
    first_result = list_price_update_from(spark, messy, output).toArrow()
    assert_same_rows(
        first_result, run_sql(messy, get_equivalent_sql(list_price_update_from))
    )
    files_before = list_files_by_partition(f"{output}/repaired_list_prices")
    assert any(first_result["updated"].to_pylist())
    assert_same_rows(list_price_update_from(spark, messy, output), first_result)
    assert list_files_by_partition(f"{output}/repaired_list_prices") == files_before


def test_incremental_updates_match_full_refresh_and_rewrite_only_changed_partitions(
    spark, inputs, output
):
    list_prices = [
        ("L", 2020, 1, 0),
        ("L", 2020, 2, None),
        ("L", 2020, 3, 7),
        ("L", 2020, 4, 7),
    ]
    revisions = [
        (month, "L", 2020, month, 9, None, False, "2020-06-01") for month in (1, 3)
    ]

    def update_and_get_rewritten_months() -> set[int]:
        files_before = list_files_by_partition(f"{output}/repaired_list_prices")
        input_dir = inputs(list_prices=list_prices, list_price_revisions=revisions)
        updated_df = list_price_update_from(spark, input_dir, output)
        assert_same_rows(
            updated_df, run_sql(input_dir, get_equivalent_sql(list_price_update_from))
        )
        files_after = list_files_by_partition(f"{output}/repaired_list_prices")
        changed_partitions = (
            name
            for name in {*files_before, *files_after}
            if files_before.get(name) != files_after.get(name)
        )
        return {
            int(name.removeprefix("period=")) % 12 + 1 for name in changed_partitions
        }

    assert update_and_get_rewritten_months() == {1, 2, 3, 4}
    revisions += [
        (month, "L", 2020, month, 9, 12, False, "2020-07-01") for month in (2, 4)
    ]
    assert update_and_get_rewritten_months() == {2}
    list_prices[-1] = ("L", 2020, 5, 8)
    assert update_and_get_rewritten_months() == {4, 5}
    revisions.append((9, "L", 2020, 1, None, None, True, "2020-08-01"))
    assert update_and_get_rewritten_months() == {1}


def test_late_observations_rewrite_only_affected_median_partitions(
    spark, inputs, output
):
    on_time_rows = [
        (p, "o1", m, f"2020-{m:02d}-15") for p in "AB" for m in (1, 2, 9, 10)
    ]
    late_rows = [
        ("A", "o1", 50, "2020-09-01", "2020-12-01"),
        ("B", "o2", 1, "2020-03-01", "2020-12-01"),
    ]
    outlets = [("o1", "cadena")]
    trailing_median_incremental_refresh(
        spark, inputs(price_obs=on_time_rows, outlets=outlets), output
    )

    input_dir = inputs(price_obs=on_time_rows + late_rows, outlets=outlets)
    files_before = list_files_by_partition(f"{output}/trailing_medians")
    with stop_after_write("trailing_medians"), pytest.raises(SimulatedCrash):
        trailing_median_incremental_refresh(spark, input_dir, output)
    for _ in range(2):
        medians_df = trailing_median_incremental_refresh(spark, input_dir, output)

    assert_same_rows(
        medians_df,
        run_sql(input_dir, get_equivalent_sql(trailing_median_incremental_refresh)),
    )
    files_after = list_files_by_partition(f"{output}/trailing_medians")
    changed_partitions = [
        name
        for name in sorted(files_after)
        if files_after[name] != files_before.get(name)
    ]
    assert changed_partitions == [f"period={2020 * 12 + 2}", f"period={2020 * 12 + 9}"]


def test_refresh_includes_rows_timestamped_at_or_before_last_load(
    spark, inputs, output
):
    def refresh(rows):
        input_dir = inputs(price_obs=rows, outlets=[("o1", "cadena")])
        medians_df = trailing_median_incremental_refresh(spark, input_dir, output)
        return collect_sorted_tuples(
            medians_df, "month", "price_count", "median_amount"
        )

    received_at = "2020-02-15 10:00"
    initial_rows = [
        ("A", "o1", 10, "2020-01-15", received_at),
        ("A", "o1", 1, "2020-02-15", received_at),
    ]
    assert refresh(initial_rows) == [(2, 1, 10)]
    assert refresh(
        [*initial_rows, initial_rows[0], ("A", "o1", 30, "2020-01-20", received_at)]
    ) == [(2, 3, 10)]
    assert refresh([("A", "o1", 50, "2019-12-20", "2019-12-21")]) == [
        (1, 1, 50),
        (2, 4, 20),
    ]


def test_numbered_load_is_applied_exactly_once_even_if_it_duplicates_existing_row(
    spark, inputs, output
):
    def refresh(rows, delivery):
        input_dir = inputs(price_obs=rows, outlets=[("o1", "cadena")])
        medians_df = trailing_median_incremental_refresh(
            spark, input_dir, output, delivery
        )
        return collect_sorted_tuples(medians_df, "price_count", "median_amount")

    initial_rows = [
        ("A", "o1", amount, f"2020-0{m}-15") for amount, m in ((10, 1), (30, 1), (1, 2))
    ]
    assert refresh(initial_rows, Delivery()) == [(2, 20)]
    assert (
        refresh(initial_rows[:1], Delivery(number=1))
        == [(3, 10)]
        == refresh(initial_rows[:1], Delivery(1))
    )
    assert refresh([*initial_rows, initial_rows[0]], Delivery()) == [(3, 10)]


def test_load_prunes_partitions_by_arrival_date(spark, inputs, output, tmp_path):
    days = ["2020-11-15", "2020-12-15", "2020-12-31", "2021-01-15"]
    input_dir = inputs(
        price_obs=[("A", "o1", 10, day) for day in days], outlets=[("o1", "cadena")]
    )
    observations_df = scan_table(spark, input_dir, "price_obs")
    partitioned_dir = str(tmp_path / "by_day")
    scan_table(spark, input_dir, "outlets").write.parquet(
        f"{partitioned_dir}/outlets.parquet"
    )
    append_by_arrival(
        observations_df.filter("year(received_at) = 2020"), partitioned_dir, "price_obs"
    )
    trailing_median_incremental_refresh(spark, partitioned_dir, output)
    append_by_arrival(
        observations_df.filter("year(received_at) = 2021"), partitioned_dir, "price_obs"
    )

    arrivals_df = scan_arrivals(spark, partitioned_dir, "price_obs")
    *_, latest_load_df = split_into_loads(
        arrivals_df, "received_at", compute_yearly_cutoffs(arrivals_df, "received_at")
    )
    old_files = [*tmp_path.glob("by_day/*/*=2020-12-15/*.parquet")]
    for file in [*old_files, *tmp_path.glob("output/loaded_observations/*/*.parquet")]:
        file.write_bytes(b"spoiled for the test")
    assert old_files and latest_load_df.count() == 1
    plan = latest_load_df._jdf.queryExecution().executedPlan().toString()
    assert "arrival_date" in plan.partition("PartitionFilters: [")[2].partition("]")[0]
    incremental_delivery = Delivery(since=date(2021, 1, 1))
    medians_df = trailing_median_incremental_refresh(
        spark, partitioned_dir, output, incremental_delivery
    )
    assert collect_sorted_tuples(medians_df, "month", "price_count") == [
        (1, 3),
        (12, 1),
    ]


def test_medians_are_recomputed_when_outlet_segments_change(spark, inputs, output):
    rows = [
        ("A", "o1", 10, "2020-01-15"),
        ("A", "o2", 30, "2020-01-20"),
        ("B", "o2", 5, None),
    ]
    rows += [("A", "o1", 1, "2020-02-15")]

    def refresh_and_verify(*chain_outlets: str) -> None:
        input_dir = inputs(
            price_obs=rows, outlets=[(outlet, "cadena") for outlet in chain_outlets]
        )
        expected = run_sql(
            input_dir, get_equivalent_sql(trailing_median_incremental_refresh)
        )
        assert_same_rows(
            trailing_median_incremental_refresh(spark, input_dir, output), expected
        )

    refresh_and_verify("o1")
    with stop_after_write("trailing_medians", after=1), pytest.raises(SimulatedCrash):
        refresh_and_verify("o1", "o2")
    refresh_and_verify("o1")
    refresh_and_verify()
