"""Incrementally maintained price history, with a change feed for each load.

A load recomputes a product's rows only if its inputs have changed, or if its tax flag is backfilled
from a product whose inputs have changed. For other products it only appends rows for new months,
forward-filling from their last stored values.
"""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    max_by,
    min_by,
    struct,
    when,
    xxhash64,
)

from pricepanel.functions.months import make_month_index
from pricepanel.functions.repeatable import checksum, row_hash
from pricepanel.operators.lookups import join_lookup, filter_by_keys
from pricepanel.operators.numbering import add_global_row_id
from pricepanel.operators.panel import MonthAxis, month_axis_array
from pricepanel.operators.running import (
    WindowFrame,
    RunningAggregate,
    in_slices,
    row_position,
    running_totals,
)
from pricepanel.plans.loads.incremental_medians import IncrementalMedians
from pricepanel.plans.loads.revisions import RevisedPriceList
from pricepanel.plans.reports.history import (
    CATALOGUE_COLUMNS,
    HISTORY_INPUTS,
    PRICE_COLUMNS,
    HistoryRules,
    describe_rows,
    filled_history,
    present_history,
    unfilled_history,
)
from pricepanel.plans.shared.observations import PRODUCT_MONTH_KEY
from pricepanel.plans.shared.tax import filter_valid_flags, build_tax_lookup_keys
from pricepanel.sources.inputs import Source, scan_arrivals, scan_tables
from pricepanel.sources.loads import (
    Delivery,
    split_into_loads,
    time_of_cut,
    compute_yearly_cutoffs,
)
from pricepanel.sources.partitions import PartitionedTable
from pricepanel.sources.schemas import SCHEMAS, TIME, columns_to_ddl
from pricepanel.sources.staging import (
    resolve_output_folder,
    stage_result,
    temporary_staging,
)
from pricepanel.sources.tables import LoadLog

# Adding a month shifts the report's sequential row numbers throughout, so they are not stored.
# Rows are keyed by product, month and position within that month.
ROW_KEY = ["product_id", "year", "month", "month_row"]

_RULES = HistoryRules()
_PRODUCT_KEY = ["product_id"]
_FINGERPRINT_COLUMN = "fingerprint"
_FORWARD_FILL_COLUMNS = ["factory_price", "retail_price", "median_amount", "taxable"]
# Sentinel period for inputs that apply to all months, and for the end of an empty month axis.
_MIN_PERIOD = -(2**62)
# Per-product state: a checksum of its inputs through its last month, the point where the tax flag
# backfill search stops for preceding products, and its last row's values for forward filling.
_STATE_COLUMN_TYPES = {
    "inputs": "bigint",
    "through": "bigint",
    "first_stop": "struct<taxable: int>",
    "last": "struct<factory_price: double, retail_price: double, median_amount: double, "
    "taxable: int>",
}
_HISTORY_COLUMN_TYPES = {
    "month_row": "bigint",
    **dict.fromkeys(["gtin", "product_id", "list_code"], "string"),
    **{name: SCHEMAS["products"][name] for name in CATALOGUE_COLUMNS},
    **dict.fromkeys(PRICE_COLUMNS, "double"),
    **dict.fromkeys(["taxable", "year", "month"], "int"),
    "condition_desc": "string",
    _FINGERPRINT_COLUMN: "bigint",
    "change": "string",
    "changed_at": TIME,
}


class IncrementalHistory:
    """Maintains the price history, its change feed, and the upstream medians and price list.

    A load publishes its changes, rewrites the affected month partitions, and finally checkpoints
    the per-product state. Changes without a matching checkpoint indicate an interrupted load.
    """

    def __init__(self, spark: SparkSession, output: str):
        self.spark = spark
        self.market = IncrementalMedians(spark, output)
        self.price_list = RevisedPriceList(spark, output)
        history_schema = columns_to_ddl(_HISTORY_COLUMN_TYPES)
        month_index = make_month_index()
        self.rows = PartitionedTable(
            spark, f"{output}/price_history_rows", history_schema, derived=month_index
        )
        self.feed = LoadLog(spark, f"{output}/price_history_changes", history_schema)
        state_schema = f"product_id string, {columns_to_ddl(_STATE_COLUMN_TYPES)}, recomputed_rows bigint"
        self.memory = LoadLog(spark, f"{output}/price_history_products", state_schema)

    def take_in(
        self, tables: Mapping[str, DataFrame], most_loads: int, delivery: Delivery
    ) -> None:
        """Ingest new data, one load per recent arrival year; the first includes all earlier years."""
        if most_loads < 1:
            raise ValueError("at least one load is needed")
        self.market.catch_up(tables["outlets"])
        revisions_df = tables["list_price_revisions"]
        with temporary_staging(self.spark):
            self.price_list.take_in(tables["list_prices"])
            new_observations_df = self.market.loaded.unseen(
                tables["price_obs"], delivery
            )
            revision_times_df = self.price_list.overriding(revisions_df).select(
                "issued_at"
            )
            cutoffs = compute_yearly_cutoffs(
                new_observations_df.select("received_at").union(revision_times_df),
                "received_at",
            )
            cutoffs = delivery.allowed(cutoffs[-most_loads:])
            for cutoff, batch_df in zip(
                cutoffs, split_into_loads(new_observations_df, "received_at", cutoffs)
            ):
                self.market.apply_load(batch_df, tables["outlets"], delivery)
                self.price_list.merge(
                    revisions_df.filter(col("issued_at") <= time_of_cut(cutoff))
                )
                self._refresh(tables, cutoff)
            if not cutoffs:
                self._refresh(tables, None)

    def report(self) -> DataFrame:
        """Return the report's 31 columns, then the type and timestamp of each row's last change."""
        numbered_df = add_global_row_id(
            self.rows.read(), _PRODUCT_KEY, ROW_KEY[1:], "product_row"
        )
        row_number_cols = ["id", "product_row"]
        other_cols = numbered_df.drop(
            *row_number_cols, "month_row", _FINGERPRINT_COLUMN
        ).columns
        return numbered_df.select(*row_number_cols, *other_cols)

    def changes(self) -> DataFrame:
        """Return each ``insert``, ``update`` and ``delete`` by ``load``; deletes have only a key."""
        return self.feed.read().drop(_FINGERPRINT_COLUMN)

    def recomputed(self) -> DataFrame:
        """Return the products recomputed by the latest load, with their ``recomputed_rows``."""
        state_df = self.memory.read_load(self.memory.last)
        return state_df.select("product_id", "recomputed_rows").dropna()

    def _refresh(self, tables: Mapping[str, DataFrame], cutoff: int | None) -> None:
        """Refresh the history from the stored medians, the stored price list and the given lookups."""
        if self.memory.last < self.feed.last:
            self._apply(self.feed.last)
        tables = {**tables, "list_prices": self.price_list.entries()}
        medians_df = self.market.medians.read()
        months = self.market.months()
        with temporary_staging(self.spark):
            plan_df = self._plan(_hash_input_rows(tables, medians_df), months)
            stale_df = plan_df.filter("is_due").select("product_id", "after")
            history_df = filled_history(
                unfilled_history(tables, medians_df, months, _RULES, stale_df), _RULES
            )
            history_df = _forward_fill_from_state(
                history_df, plan_df.filter("is_due AND after IS NOT NULL")
            )
            state_df = stage_result(
                _build_product_state(history_df, plan_df), "products"
            )

            changes_df = self._changes(
                _build_history_rows(history_df, state_df.filter("is_due"), tables),
                stale_df,
            )
            load_id = self.feed.add(
                changes_df.withColumn("changed_at", time_of_cut(cutoff))
            )
            self._apply(load_id)
            self.memory.add(state_df.filter("inputs IS NOT NULL"), load_id)

    def _apply(self, load_id: int) -> None:
        """Merge one load's changes into the stored history. This operation is idempotent."""
        changes_df = self.feed.read_load(load_id)
        months = self.rows.partitions_of(changes_df)
        self.rows.merge(
            changes_df.filter("change != 'delete'"), changes_df.select(ROW_KEY), months
        )

    def _plan(self, hashes_df: DataFrame, months: MonthAxis) -> DataFrame:
        """Return each product's state, whether to refresh it (``is_due``), and ``after`` which month.

        A product with no tax flag yet backfills it from later rows or products. It is fully
        recomputed when it gains a month, or when the backfill search reaches a changed product.
        """
        if self.memory.last == self.feed.last:
            state_df = self.memory.read_load(self.memory.last).select(
                *_PRODUCT_KEY, *_STATE_COLUMN_TYPES
            )
        else:
            null_state_cols = {
                name: lit(None).cast(data_type)
                for name, data_type in _STATE_COLUMN_TYPES.items()
            }
            state_df = (
                self.rows.read()
                .select(_PRODUCT_KEY)
                .distinct()
                .withColumns(null_state_cols)
            )

        def checksum_through(end_month: Column) -> Column:
            month_axis = F.filter(
                month_axis_array(months),
                lambda month: coalesce(month <= end_month, lit(True)),
            )
            input_checksum = checksum(when(col("period") <= end_month, col("hash")))
            return xxhash64(input_checksum, month_axis.cast("string"))

        last_month = lit(
            max((month for month in months if month is not None), default=_MIN_PERIOD)
        )
        checksums_df = (
            join_lookup(
                hashes_df, state_df.select(*_PRODUCT_KEY, "through"), _PRODUCT_KEY
            )
            .groupBy(*_PRODUCT_KEY, "through")
            .agg(
                checksum_through(col("through")).alias("before"),
                checksum_through(last_month).alias("now"),
            )
        )
        joined_df = state_df.join(checksums_df.drop("through"), _PRODUCT_KEY, "full")
        is_unchanged = coalesce(col("before") == col("inputs"), lit(False))
        is_flag_missing = col("last.taxable").isNull()
        has_new_months = col("through") != last_month
        marked_df = joined_df.withColumn(
            "whole", ~is_unchanged | (is_flag_missing & has_new_months)
        )
        is_backfill_boundary = col("whole") | col("first_stop").isNotNull()
        backfill_aggs = {
            "lender": RunningAggregate(
                "nearest", when(is_backfill_boundary, col("whole")), WindowFrame.AFTER
            )
        }
        needs_full_refresh = col("whole") | (
            is_flag_missing & coalesce("lender", lit(False))
        )
        plan_df = in_slices(marked_df, [], _PRODUCT_KEY, backfill_aggs).select(
            *_PRODUCT_KEY,
            (needs_full_refresh | has_new_months).alias("is_due"),
            when(~needs_full_refresh, col("through")).alias("after"),
            col("now").alias("inputs"),
            last_month.cast("long").alias("through"),
            "first_stop",
            "last",
        )
        return stage_result(plan_df, "plan")

    def _changes(self, recomputed_df: DataFrame, stale_df: DataFrame) -> DataFrame:
        """Detect changes by fingerprint, to avoid reading the full stored rows of stale products."""
        if not self.rows.exists:
            return recomputed_df.withColumn("change", lit("insert"))
        join_key = struct(*ROW_KEY).alias("key")
        existing_df = self.rows.read().transform(
            filter_by_keys(stale_df.filter("after IS NULL"), _PRODUCT_KEY)
        )
        existing_df = existing_df.select(
            join_key, col(_FINGERPRINT_COLUMN).alias("stored")
        )
        joined_df = recomputed_df.select("*", join_key).join(existing_df, "key", "full")
        change_type = (
            when(col("stored").isNull(), "insert")
            .when(col(_FINGERPRINT_COLUMN).isNull(), "delete")
            .otherwise("update")
        )
        changed_df = joined_df.filter(
            ~col(_FINGERPRINT_COLUMN).eqNullSafe(col("stored"))
        )
        key_cols = {name: col("key")[name] for name in ROW_KEY}
        return changed_df.withColumns({**key_cols, "change": change_type}).drop(
            "key", "stored"
        )


def price_history_incremental_refresh(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    most_loads: int = 2,
    delivery: Delivery = Delivery(),
) -> DataFrame:
    """Incrementally refresh the price history from new observations and list price revisions.

    ``delivery`` determines which observations are new to the tables in ``output``. These are
    ingested regardless of their timestamps, along with newly published list prices, lookup changes
    and outlet segment changes. Loads are batched by arrival year; if there are more years than
    ``most_loads``, the oldest are combined. Each load appends the changed report rows to the
    ``price_history_changes`` feed and rewrites only their month partitions.

    Returns the price history based on the revised list, plus each row's last ``change`` and
    ``changed_at``: the latest arrival time in that load, or null if only lookups changed.
    """
    tables = scan_tables(spark, source, *HISTORY_INPUTS, "list_price_revisions")
    tables["price_obs"] = scan_arrivals(spark, source, "price_obs", delivery.since)
    history = IncrementalHistory(spark, resolve_output_folder(spark, output))
    history.take_in(tables, most_loads, delivery)
    return history.report()


def _hash_input_rows(
    tables: Mapping[str, DataFrame], medians_df: DataFrame
) -> DataFrame:
    """Return a ``hash`` of each input row that affects a product, and the ``period`` it applies to."""
    products_df = tables["products"]
    crosswalk_df = tables["crosswalk"]
    list_prices_df = (
        tables["list_prices"]
        .drop("revision_id")
        .withColumn("period", make_month_index())
    )
    input_dfs = [
        join_lookup(products_df, tables["conditions"], ["condition_id"]),
        crosswalk_df,
        join_lookup(list_prices_df, crosswalk_df, ["list_code"], "inner"),
        join_lookup(
            filter_valid_flags(tables["tax_flags"]),
            build_tax_lookup_keys(products_df),
            ["tax_key"],
            "inner",
        ),
        medians_df.select(*PRODUCT_MONTH_KEY, "median_amount"),
    ]
    hashed_dfs = [
        df.select(
            *_PRODUCT_KEY,
            (col("period") if "period" in df.columns else lit(_MIN_PERIOD)).alias(
                "period"
            ),
            row_hash(df.columns).alias("hash"),
        )
        for df in input_dfs
    ]
    return reduce(DataFrame.union, hashed_dfs).filter(col("product_id").isNotNull())


def _forward_fill_from_state(history_df: DataFrame, state_df: DataFrame) -> DataFrame:
    """Forward-fill leading nulls in a product's appended rows from its last stored row."""
    joined_df = join_lookup(
        history_df, state_df.select(*_PRODUCT_KEY, "last"), _PRODUCT_KEY
    )
    filled_df = joined_df.withColumns(
        {name: coalesce(name, f"last.{name}") for name in _FORWARD_FILL_COLUMNS}
    )
    existing_stop = when(col("stop").isNotNull(), struct("stop.taxable"))
    backfill_stop = when(col("last").isNotNull(), struct("taxable")).otherwise(
        existing_stop
    )
    return filled_df.withColumn("stop", backfill_stop).drop("last")


def _build_product_state(history_df: DataFrame, plan_df: DataFrame) -> DataFrame:
    """Return each product's state after the load, with ``next_stop`` as its backfill source."""
    recomputed_df = history_df.groupBy(_PRODUCT_KEY).agg(
        count("*").alias("recomputed_rows"),
        min_by("stop", "product_row").alias("new_stop"),
        max_by(struct(*_FORWARD_FILL_COLUMNS), "product_row").alias("new_last"),
    )
    first_stop = when(col("after").isNull(), col("new_stop")).otherwise(
        col("first_stop")
    )
    last_values = when(col("is_due"), col("new_last")).otherwise(col("last"))
    state_df = plan_df.join(recomputed_df, _PRODUCT_KEY, "left")
    state_df = state_df.withColumns({"first_stop": first_stop, "last": last_values})
    next_stop = RunningAggregate("nearest", col("first_stop"), WindowFrame.AFTER)
    return in_slices(state_df, [], _PRODUCT_KEY, {"next_stop": next_stop})


def _build_history_rows(
    history_df: DataFrame, state_df: DataFrame, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Format recomputed rows for storage, with a row number per product-month and a fingerprint."""
    numbered_df = running_totals(
        history_df, PRODUCT_MONTH_KEY, ["product_row"], {"month_row": row_position()}
    )
    enriched_df = describe_rows(
        numbered_df, state_df.select(*_PRODUCT_KEY, "next_stop"), tables, _RULES
    )
    report_df = present_history(enriched_df, _RULES, numbers=["month_row"])
    return report_df.withColumn(_FINGERPRINT_COLUMN, row_hash(report_df.columns))
