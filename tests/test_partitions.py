"""Tests for partitioned tables: partition pruning, selective rewrites and crash recovery."""

import shutil
from pathlib import Path

import pytest
from pyspark.sql.functions import least, lit

from pricepanel.sources.partitions import PartitionedTable
from tests.support import (
    SimulatedCrash,
    list_files_by_partition,
    make_df,
    stop_after_write,
    collect_sorted_tuples,
)

SCHEMA = "k string, period bigint, v bigint"
INITIAL_ROWS = [(None, None, 0), ("a", 1, 1), ("b", 1, 2), ("c", 2, 3), ("d", 3, 4)]
KEY = ["k", "period"]


@pytest.fixture
def table(spark, output) -> PartitionedTable:
    prices_table = PartitionedTable(spark, f"{output}/prices", SCHEMA)
    prices_table.create(make_df(spark, INITIAL_ROWS, SCHEMA))
    return prices_table


def get_changed_partitions(before: dict, after: dict) -> set[str]:
    return {
        name
        for name in before.keys() | after.keys()
        if before.get(name) != after.get(name)
    }


def test_table_is_empty_until_created_and_cannot_be_recreated(spark, output):
    table = PartitionedTable(spark, f"{output}/prices", SCHEMA)
    assert (
        not table.exists
        and collect_sorted_tuples(table.read()) == [] == table.partitions()
    )
    table.upsert(make_df(spark, INITIAL_ROWS, SCHEMA), KEY)
    assert collect_sorted_tuples(
        table.read()
    ) == INITIAL_ROWS and table.partitions() == [None, 1, 2, 3]
    with pytest.raises(FileExistsError):
        table.create(make_df(spark, [], SCHEMA))


def test_upsert_rewrites_only_affected_partitions_as_plain_parquet(spark, table):
    before = list_files_by_partition(table.folder.path)
    table.upsert(
        make_df(spark, [("a", 1, 9), (None, None, 9), ("e", 4, 9)], SCHEMA), KEY
    )
    rewritten = get_changed_partitions(
        before, list_files_by_partition(table.folder.path)
    )
    assert rewritten == {"period=1", "period=4", "period=__HIVE_DEFAULT_PARTITION__"}
    expected = [(None, None, 9), ("a", 1, 9), *INITIAL_ROWS[2:], ("e", 4, 9)]
    assert (
        collect_sorted_tuples(spark.read.parquet(table.folder.path), "k", "period", "v")
        == expected
    )
    assert not list(Path(table.folder.path).glob("_*/**/*.parquet"))


@pytest.mark.parametrize("chosen", [[None], [None, 2, 99], [1], [99], []], ids=str)
def test_read_lists_only_files_in_selected_partitions(table, chosen):
    df = table.current(chosen)
    assert collect_sorted_tuples(df) == [
        row for row in INITIAL_ROWS if row[1] in chosen
    ]
    partition_dirs = {Path(file).parent for file in df.inputFiles()}
    assert (
        len(partition_dirs) == len({*chosen} - {99})
        and df.dtypes == table.read().dtypes
    )


def test_update_skips_unchanged_partitions(table):
    before = list_files_by_partition(table.folder.path)
    table.update(lambda df: df.withColumn("v", least("v", lit(3))))
    assert get_changed_partitions(
        before, list_files_by_partition(table.folder.path)
    ) == {"period=3"}
    assert collect_sorted_tuples(table.read()) == [*INITIAL_ROWS[:-1], ("d", 3, 3)]


def test_mirror_drops_emptied_partitions(spark, table):
    table.mirror(
        make_df(spark, INITIAL_ROWS[1:4] + INITIAL_ROWS[3:4], SCHEMA), ["k", "v"]
    )
    assert collect_sorted_tuples(table.read()) == INITIAL_ROWS[1:4] + INITIAL_ROWS[
        3:4
    ] and table.partitions() == [1, 2]
    table.mirror(make_df(spark, [], SCHEMA), ["k", "v"])
    assert collect_sorted_tuples(table.read()) == []


def test_crash_before_staging_completes_leaves_table_unchanged(spark, table):
    with stop_after_write("prices"), pytest.raises(SimulatedCrash):
        table.upsert(make_df(spark, [("a", 1, 9)], SCHEMA), KEY)
    assert collect_sorted_tuples(table.current()) == INITIAL_ROWS


def test_crash_during_partition_swap_loses_no_rows(spark, table, tmp_path):
    replaced_keys_df = make_df(spark, [("a",), ("d",)], "k string")
    with stop_after_write("prices", after=1), pytest.raises(SimulatedCrash):
        table.merge(make_df(spark, [("a", 1, 9)], SCHEMA), replaced_keys_df, [1, 3])
    shutil.move(Path(table.folder.path, "period=1"), tmp_path / "lost")

    reopened = PartitionedTable(spark, table.folder.path, SCHEMA)
    assert collect_sorted_tuples(reopened.current()) == [
        INITIAL_ROWS[0],
        ("a", 1, 9),
        *INITIAL_ROWS[2:4],
    ]


def test_retried_append_adds_only_missing_rows(spark, table):
    before = list_files_by_partition(table.folder.path)
    new_rows = [(None, None, None), ("a", 1, 5)]
    table.append_missing(make_df(spark, new_rows[:1], SCHEMA))
    table.append_missing(make_df(spark, new_rows + INITIAL_ROWS, SCHEMA))
    assert collect_sorted_tuples(table.read()) == [
        new_rows[0],
        *INITIAL_ROWS[:2],
        new_rows[1],
        *INITIAL_ROWS[2:],
    ]
    after = list_files_by_partition(table.folder.path)
    assert all(files <= after[name] for name, files in before.items())
