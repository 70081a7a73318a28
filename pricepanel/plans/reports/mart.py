"""Star schema for analysts: a daily price fact table with date, product and outlet dimensions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from pricepanel.operators.lookups import join_lookup
from pricepanel.operators.ordering import sort_rows
from pricepanel.operators.running import in_slices, row_position
from pricepanel.plans.reports.calendar import get_or_create_calendar_table
from pricepanel.plans.shared.observations import ITEM_KEY
from pricepanel.sources.catalog import CatalogTable, resolve_catalog_folder
from pricepanel.sources.inputs import Source, scan_tables
from pricepanel.sources.staging import stage_result, temporary_staging

FACT_KEY = ["date", "product_key", "outlet_key"]
MEASURES = ["observation_count", "min_amount", "max_amount", "amount_sum"]

# Dimension name -> (source table, natural key, surrogate key)
_DIMENSIONS = {
    "product_dimension": ("products", "product_id", "product_key"),
    "outlet_dimension": ("outlets", "outlet_id", "outlet_key"),
}


def price_mart_build(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Load the observations and their dimensions into a star schema for SQL analysis.

    ``daily_prices`` aggregates observations by date, product and outlet, and is sorted in that
    order so that date filters skip most files. Unknown natural keys get placeholder rows in
    ``product_dimension`` and ``outlet_dimension``, so no observation is dropped; null maps to
    surrogate key 0. Each run regenerates the surrogate keys and overwrites these three tables,
    publishing only after all three are written. ``calendar_dimension`` is created only once.

    The tables are registered in ``database`` (default: the current database). Returns their join.
    """
    inputs = scan_tables(spark, source, "price_obs", "products", "outlets")
    output = resolve_catalog_folder(spark, output, database)
    calendar = get_or_create_calendar_table(spark, output, database)
    dimensions = [CatalogTable(spark, name, output, database) for name in _DIMENSIONS]
    daily_prices = CatalogTable(spark, "daily_prices", output, database)
    drafts = {}
    with temporary_staging(spark):
        facts = daily = stage_result(
            _aggregate_daily_measures(inputs["price_obs"]), "daily_figures"
        )
        for dimension, (input_name, natural_key, surrogate_key) in zip(
            dimensions, _DIMENSIONS.values()
        ):
            drafts[dimension] = dimension.files.draft(
                _build_dimension(inputs[input_name], daily, natural_key, surrogate_key)
            )
            key_lookup = drafts[dimension].read().select(natural_key, surrogate_key)
            facts = join_lookup(
                facts, key_lookup, [natural_key], "inner", match_nulls=True
            )
        sorted_facts = sort_rows(facts.select(*FACT_KEY, *MEASURES), FACT_KEY)
        drafts[daily_prices] = daily_prices.files.draft(sorted_facts)
    for table, draft in drafts.items():
        table.publish(draft)

    products, outlets = dimensions
    return spark.sql(f"""
        SELECT date, product_key, outlet_key, product_id, atc1, outlet_id, segment, week,
               day_of_week, {", ".join(MEASURES)}
        FROM {daily_prices.name}
        JOIN {products.name} USING (product_key)
        JOIN {outlets.name} USING (outlet_key)
        LEFT JOIN {calendar.name} USING (date)
    """)


def _aggregate_daily_measures(observations: DataFrame) -> DataFrame:
    agg_exprs = [count("*"), F.min("amount"), F.max("amount"), F.sum("amount")]
    grouped = observations.groupBy(
        col("observed_at").cast("date").alias("date"), *ITEM_KEY
    )
    return grouped.agg(*[expr.alias(name) for expr, name in zip(agg_exprs, MEASURES)])


def _build_dimension(
    source_df: DataFrame, facts: DataFrame, natural_key: str, surrogate_key: str
) -> DataFrame:
    """Add rows for unmatched fact keys and assign surrogate keys in order, with null first as 0."""
    null_key = facts.sparkSession.range(1, numPartitions=1).select(
        lit(None).cast("string")
    )
    members = source_df.join(
        facts.select(natural_key).union(null_key).distinct(), natural_key, "full"
    )
    numbered = in_slices(members, [], [natural_key], {surrogate_key: row_position()})
    return numbered.select(
        (col(surrogate_key) - 1).alias(surrogate_key), *source_df.columns
    )
