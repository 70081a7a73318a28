"""Tests for schema validation, staging and persisted tables."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from pricepanel.operators.panel import stage_with_months
from pricepanel.sources.inputs import scan_table
from pricepanel.sources.schemas import SCHEMAS, SchemaError
from pricepanel.sources.staging import (
    IterationState,
    Stages,
    get_shared_folder,
    stage_result,
    stage_with_cleanup,
    temporary_staging,
)
from pricepanel.sources.tables import LoadLog, SnapshotTable
from tests.support import (
    SimulatedCrash,
    make_df,
    stop_after_write,
    collect_sorted_tuples,
)

KEY_VALUE_SCHEMA = "k string, v long"


def test_schema_error_names_missing_or_mistyped_column(spark, empty):
    df = scan_table(spark, empty, "price_obs")
    with pytest.raises(SchemaError, match=r"price_obs\.outlet_id is missing"):
        scan_table(spark, {"price_obs": df.drop("outlet_id")}, "price_obs")
    for dtype in ("double", "string", "decimal(18,6)", "decimal(20,2)"):
        mistyped_df = df.withColumn("amount", col("amount").cast(dtype))
        with pytest.raises(SchemaError, match=r"price_obs\.amount is "):
            scan_table(spark, {"price_obs": mistyped_df}, "price_obs")


def test_catalog_tables_with_narrower_types_are_widened(spark):
    spark.sql(
        "SELECT 1 AS extra, 'a' AS Product_Id, 'b' AS outlet_id, 1.5 AS amount, "
        "DATE '2020-01-02' AS observed_at, DATE '2020-01-03' AS received_at"
    ).createOrReplaceTempView("reported_prices")
    df = scan_table(spark, {"price_obs": "reported_prices"}, "price_obs")
    assert df.dtypes == list(SCHEMAS["price_obs"].items())


def test_cluster_requires_shared_checkpoint_dir():
    def make_cluster_session(conf):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert (
        get_shared_folder(make_cluster_session({"spark.checkpoint.dir": "/shared/"}))
        == "/shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(make_cluster_session({}))


def get_first_input_file(df) -> Path:
    return Path(urlparse(df.inputFiles()[0]).path)


def test_iteration_cleans_up_intermediate_state_and_keeps_result(spark):
    files = []

    def iterate():
        state = IterationState("state")
        state_df = spark.range(1)
        for _ in range(3):
            state_df = state.advance(state_df.selectExpr("id + 1 AS id"))
            files.append(get_first_input_file(state_df))
        assert [file.exists() for file in files] == [False, False, True]
        return state_df

    assert collect_sorted_tuples(stage_with_cleanup(spark, "outcome", iterate)) == [
        (3,)
    ]
    assert not files[-1].exists()


def test_temporary_staging_deletes_only_its_own_results(spark):
    retained_df = stage_result(spark.range(3), "kept")
    with temporary_staging(spark):
        temp_file = get_first_input_file(stage_result(spark.range(3), "passing"))
        assert temp_file.exists()
    assert not temp_file.exists()
    assert get_first_input_file(retained_df).exists()


def test_staged_view_is_queryable_until_released(spark):
    with pytest.raises(SimulatedCrash), Stages(spark) as stages:
        numbers_file = get_first_input_file(stages.keep("numbers", spark.range(3)))
        total_file = get_first_input_file(
            stages.keep("total", spark.sql("SELECT sum(id) AS n FROM numbers"))
        )
        with pytest.raises(ValueError, match="not been released"):
            stages.keep("total", spark.range(1))
        stages.release("numbers")
        assert not numbers_file.exists() and not spark.catalog.tableExists("numbers")
        assert collect_sorted_tuples(spark.sql("SELECT n FROM total")) == [(3,)]
        raise SimulatedCrash
    assert not total_file.exists() and not spark.catalog.tableExists("total")


@pytest.mark.parametrize(("count", "months"), [(0, []), (90, [None, 0, 2])])
def test_staging_collects_months_without_extra_spark_job(spark, count, months):
    context = spark.sparkContext
    job_group = f"months of {count} rows"
    context.setJobGroup(job_group, job_group)
    staged_df, observed_months = stage_with_months(
        spark.range(count).selectExpr("nullif(id % 3, 1) period"), "x"
    )
    context.setJobGroup("other", "other")
    assert observed_months == months and staged_df.count() == count
    assert len(context.statusTracker().getJobIdsForGroup(job_group)) == 1


def test_months_are_recomputed_when_observed_metrics_are_missing(spark, monkeypatch):
    monkeypatch.setattr("pricepanel.sources.staging._arrives", lambda _: False)
    df = spark.range(90).selectExpr("nullif(id % 3, 1) AS period")
    assert stage_with_months(df, "x")[1] == [None, 0, 2]


def test_failed_replace_preserves_previous_snapshot(spark, output):
    def fail_validation(written_df):
        raise ValueError(f"{written_df.count()} rows are too many")

    table = SnapshotTable(spark, output)
    table.replace(spark.range(2))
    with pytest.raises(PySparkException):
        table.replace(spark.range(9).filter("id < 8 OR raise_error('lost') IS NULL"))
    with pytest.raises(ValueError, match="9 rows"):
        table.replace(spark.range(9), check=fail_validation)
    assert collect_sorted_tuples(SnapshotTable(spark, output).read()) == [(0,), (1,)]

    table.replace(spark.range(1))
    assert collect_sorted_tuples(spark.read.parquet(table.location)) == [(0,)]
    assert (
        len(table.superseded_folders()) == 3
        and table.location not in table.superseded_folders()
    )


def test_load_commits_atomically_and_exactly_once(spark, output):
    log = LoadLog(spark, f"{output}/log", KEY_VALUE_SCHEMA, ["k"])
    assert log.last == 0 and collect_sorted_tuples(log.read()) == []
    log.add(make_df(spark, [("007", 1)], KEY_VALUE_SCHEMA))
    with stop_after_write("log"), pytest.raises(SimulatedCrash):
        log.add(make_df(spark, [("x", 9)], KEY_VALUE_SCHEMA))
    with pytest.raises(FileExistsError):
        log.add(make_df(spark, [("x", 9)], KEY_VALUE_SCHEMA), load=1)
    assert log.add(make_df(spark, [], KEY_VALUE_SCHEMA)) == 2
    assert collect_sorted_tuples(
        log.read_load(log.add(make_df(spark, [(None, 2)], KEY_VALUE_SCHEMA)))
    ) == [(None, 2)]
    assert collect_sorted_tuples(log.read()) == [(None, 2, 3), ("007", 1, 1)]
