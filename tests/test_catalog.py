"""Tests for catalog tables and the jobs that maintain them for SQL-only consumers."""

import uuid
from unittest.mock import patch

import pytest
from pyspark.errors import AnalysisException, PySparkException

from pricepanel.cli import run_job
from pricepanel.jobs import get_equivalent_sql
from pricepanel.plans.reports.calendar import CALENDAR_COLUMNS
from pricepanel.plans.reports.mart import FACT_KEY, price_mart_build
from pricepanel.plans.reports.reconciliation import (
    evolution_stage_reconciliation,
)
from pricepanel.sources.catalog import CatalogTable, register_snapshot_tables
from pricepanel.sources.tables import SnapshotTable
from tests.support import (
    SimulatedCrash,
    assert_same_rows,
    assert_stored_in_order,
    make_df,
    run_sql,
    stop_after_write,
    collect_sorted_tuples,
)

KEY_VALUE_SCHEMA = "k string, v bigint"
INPUT_TABLES = {
    "price_obs": [("A", "o1", -10, "2020-01-15")],
    "outlets": [("o1", "cadena")],
    "outlet_groups": [("o1", "Cadena", "X", "Lima")],
    "products": [("A",)],
    "crosswalk": [("A", "LA")],
}


@pytest.fixture
def database(spark) -> str:
    name = f"db_{uuid.uuid4().hex}"
    spark.sql(f"CREATE DATABASE {name}")
    return name


@pytest.fixture
def table(spark, tmp_path, database) -> CatalogTable:
    return CatalogTable(spark, "order", str(tmp_path / "it's 100% here"), database)


def test_duplicate_create_fails_and_preserves_data(spark, table):
    table.create(make_df(spark, [("a", 1)], KEY_VALUE_SCHEMA))
    with pytest.raises(AnalysisException, match="ALREADY_EXISTS"):
        table.create(make_df(spark, [("b", 2)], KEY_VALUE_SCHEMA))
    table.create_if_missing(make_df(spark, [("c", 3)], KEY_VALUE_SCHEMA))
    assert (
        collect_sorted_tuples(table.read())
        == [("a", 1)]
        == collect_sorted_tuples(table.files.read())
    )


def test_create_if_missing_reregisters_dropped_table_without_rewriting(spark, table):
    table.create(make_df(spark, [("a", 1)], KEY_VALUE_SCHEMA))
    original_files = table.read().inputFiles()
    spark.sql(f"DROP TABLE {table.name}")
    table.create_if_missing(make_df(spark, [("b", 2)], KEY_VALUE_SCHEMA))
    assert (
        collect_sorted_tuples(table.read()) == [("a", 1)]
        and table.read().inputFiles() == original_files
    )


def test_refresh_preserves_table_properties_and_column_order(spark, table):
    table.refresh(make_df(spark, [("a", 1)], KEY_VALUE_SCHEMA))
    spark.sql(f"ALTER TABLE {table.name} SET TBLPROPERTIES ('steward' = 'pricing')")
    table.refresh(make_df(spark, [(2, "b")], "v bigint, k string"))
    assert collect_sorted_tuples(spark.sql(f"SELECT * FROM {table.name}")) == [("b", 2)]
    assert collect_sorted_tuples(spark.sql(f"SHOW TBLPROPERTIES {table.name}")) == [
        ("steward", "pricing")
    ]
    assert spark.catalog.getTable(table.name).tableType == "EXTERNAL"


def test_failed_refresh_preserves_existing_rows(spark, table):
    table.refresh(spark.range(2))
    with pytest.raises(PySparkException):
        table.refresh(spark.range(9).filter("id < 8 OR raise_error('lost') IS NULL"))
    table.show_latest_files()
    assert collect_sorted_tuples(table.read()) == [(0,), (1,)]


@pytest.mark.parametrize("layout", ["", "PARTITIONED BY (k)"])
def test_refresh_overwrites_existing_managed_table(spark, table, layout):
    spark.sql(
        f"CREATE TABLE {table.name} USING parquet {layout} AS SELECT 1L AS v, 'a' AS k"
    )
    table.refresh(make_df(spark, [("b", 2)], KEY_VALUE_SCHEMA))
    assert collect_sorted_tuples(table.read()) == [(2, "b")]
    assert spark.catalog.getTable(table.name).tableType == "MANAGED"


def test_refresh_drops_stale_partitions_in_dynamic_overwrite_mode(
    spark, output, database
):
    session = spark.newSession()
    mode_key = "spark.sql.sources.partitionOverwriteMode"
    session.conf.set(mode_key, "dynamic")
    table = CatalogTable(session, "by_key", output, database)
    make_df(session, [("a", 1)], KEY_VALUE_SCHEMA).write.saveAsTable(
        table.name, "parquet", partitionBy="k"
    )
    table.refresh(make_df(session, [("b", 2)], KEY_VALUE_SCHEMA))
    assert (
        collect_sorted_tuples(table.read()) == [(2, "b")]
        and session.conf.get(mode_key).lower() == "dynamic"
    )


def test_superseded_folders_exclude_version_referenced_by_catalog(spark, table):
    for row_count in (1, 2):
        table.refresh(spark.range(row_count))
    with patch.object(
        spark, "sql", side_effect=SimulatedCrash("catalog")
    ), pytest.raises(SimulatedCrash):
        table.refresh(spark.range(3))
    assert table.read().count() == 2 and table.files.folder.numbers("version") == [
        1,
        2,
        3,
    ]
    assert [path[-9:] for path in table.files.superseded_folders()] == ["version=1"]


def test_registers_published_snapshots_missing_from_catalog(spark, output, database):
    df = make_df(spark, [(1, "a"), (2, None)], "v bigint, k string")
    for name, partition_by in {"plain": [], "by_key": ["k"], "taken": []}.items():
        SnapshotTable(spark, f"{output}/{name}", partition_by).replace(df)
    for name in ("plain", "unfinished"):
        SnapshotTable(spark, f"{output}/{name}").draft(df.limit(0))
    spark.sql(f"CREATE VIEW {database}.taken AS SELECT 7")

    assert register_snapshot_tables(spark, output, database) == ["by_key", "plain"]
    for name in ("by_key", "plain"):
        assert collect_sorted_tuples(
            spark.sql(f"SELECT * FROM {database}.{name}")
        ) == collect_sorted_tuples(df)
    assert collect_sorted_tuples(spark.table(f"{database}.taken")) == [(7,)]
    assert register_snapshot_tables(spark, output, database) == []


def test_refresh_replaces_views_with_same_name(spark, output):
    spark.sql("CREATE VIEW shadowed AS SELECT 1 AS id")
    spark.range(5).createTempView("shadowed")
    table = CatalogTable(spark, "shadowed", output)
    assert not table.exists
    table.refresh(spark.range(2))
    assert table.exists and collect_sorted_tuples(
        spark.sql("SELECT * FROM shadowed")
    ) == [(0,), (1,)]


def test_run_job_registers_result_in_catalog_when_supported(
    spark, inputs, output, database
):
    run_job(spark, "barcode_validation", inputs(**INPUT_TABLES), output, database)
    assert collect_sorted_tuples(
        spark.table(f"{database}.barcode_validation"), "product_id"
    ) == [("A",)]
    with pytest.raises(ValueError, match="takes no database"):
        run_job(spark, "list_price_upsert", inputs(), output, database)


def test_mart_rerun_replaces_all_tables_except_calendar(
    spark, messy, inputs, output, database
):
    def read_table(name: str):
        return spark.table(f"{database}.{name}")

    first_result = price_mart_build(
        spark, inputs(**INPUT_TABLES), output, database
    ).toArrow()
    calendar_files = read_table("calendar_dimension").inputFiles()
    with stop_after_write("daily_prices"), pytest.raises(SimulatedCrash):
        price_mart_build(spark, messy, output, database)
    assert collect_sorted_tuples(
        read_table("product_dimension"), "product_key", "product_id"
    ) == [(0, None), (1, "A")]
    assert collect_sorted_tuples(
        read_table("daily_prices"), *FACT_KEY
    ) == collect_sorted_tuples(first_result, *FACT_KEY)
    assert SnapshotTable(spark, f"{output}/product_dimension").location.endswith(
        "version=1"
    )

    mart_df = price_mart_build(spark, messy, output, database)
    assert_same_rows(mart_df, run_sql(messy, get_equivalent_sql(price_mart_build)))
    assert len(assert_stored_in_order(read_table("daily_prices"), *FACT_KEY)) > 1
    assert read_table("calendar_dimension").inputFiles() == calendar_files
    assert read_table("calendar_dimension").columns == CALENDAR_COLUMNS
