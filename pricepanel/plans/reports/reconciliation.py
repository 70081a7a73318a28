"""Per-product row count reconciliation across the stages of the price evolution report."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, when

from pricepanel.functions.months import make_month_index, year_and_month
from pricepanel.operators.frequencies import FREQUENCY_COL
from pricepanel.operators.lookups import join_lookup
from pricepanel.operators.ordering import sort_rows
from pricepanel.operators.panel import densify_panel, stage_with_months
from pricepanel.plans.reports.evolution import EVOLUTION_INPUTS, Evolution
from pricepanel.plans.reports.picks import (
    PICK_INPUTS,
    SERIES,
    competitor_observations,
    ranked_prices,
)
from pricepanel.plans.shared.observations import PRODUCT_MONTH_KEY, with_period
from pricepanel.plans.shared.outlets import (
    GROUP_KEY,
    get_competitor_groups,
    get_family_rollup_label,
)
from pricepanel.sources.catalog import CatalogTable, resolve_catalog_folder
from pricepanel.sources.inputs import Source, scan_tables
from pricepanel.sources.staging import Stages, stage_with_cleanup

# Output column -> SQL FROM clause whose rows are counted per product
_STAGE_COUNTS = {
    "subfamily_price_rows": "subfamily_prices",
    "family_price_rows": "family_prices",
    "pick_rows": "picks",
    "blank_pick_rows": "picks WHERE amount IS NULL",
    "series_rows": "series",
    "panel_rows": "panel",
}


def evolution_stage_reconciliation(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Reconcile each product's row counts, from raw observations to the price evolution report.

    Overwrites the catalog table ``price_evolution`` in ``database`` (default: the current
    database). Returns one row per observed product ID, including null and unknown IDs. If
    ``report_rows`` exceeds ``panel_rows``, duplicate lookup keys have caused join fan-out.
    """
    tables = scan_tables(spark, source, *EVOLUTION_INPUTS)
    folder = resolve_catalog_folder(spark, output, database)
    report = CatalogTable(spark, "price_evolution", folder, database)

    with Stages(spark) as stages:

        def reconcile() -> DataFrame:
            report.refresh(build_staged_evolution(tables, stages))
            return _query_stage_counts(spark, report.name)

        return stage_with_cleanup(spark, "reconciliation", reconcile)


def build_staged_evolution(
    tables: Mapping[str, DataFrame], stages: Stages
) -> DataFrame:
    """Build the price evolution report in stages that can be queried with SQL until released.

    * ``observed``: ``observation_rows`` and ``unused_rows`` per product and month.
    * ``subfamily_prices`` and ``family_prices``: the frequency and rank of each price per month.
    * ``picks``: the rank 1 prices, with family rollups under a placeholder subfamily.
    * ``series``: the distinct product, family and subfamily combinations in ``picks``.
    * ``months``: the distinct months of all observations.
    * ``panel``: one row per series and month.
    """
    observed, months = stage_with_months(_count_observations(tables), "observed")
    stages.keep("observed", observed.select("*", *year_and_month()).drop("period"))
    stages.keep("months", observed.select(*year_and_month()).distinct())

    df = competitor_observations(*[tables[name] for name in PICK_INPUTS])
    price_counts = ranked_prices(
        df, SERIES, "copies", drawn_from=with_period(tables["price_obs"])
    )
    by_subfamily = stages.keep("subfamily_prices", price_counts)
    family_keys = SERIES[:-1]
    with_family = _with_period(by_subfamily.filter("family IS NOT NULL"))
    by_family = stages.keep(
        "family_prices", ranked_prices(with_family, family_keys, FREQUENCY_COL)
    )

    ranked = by_subfamily.unionByName(
        by_family.withColumn("subfamily", get_family_rollup_label())
    )
    top_ranked = join_lookup(
        ranked.filter("price_rank = 1"), tables["products"], ["product_id"]
    )
    pick_columns = ["product_id", "gtin", *GROUP_KEY, "amount", "year", "month"]
    picks = stages.keep("picks", top_ranked.select(pick_columns).distinct())
    series = stages.keep("series", picks.select(SERIES).distinct())
    # Sorting co-locates each product's series, so its months are deduplicated before any shuffle.
    dense = densify_panel(sort_rows(series, SERIES), months)
    panel = stages.keep("panel", dense.select(*SERIES, *year_and_month()))

    evolution = Evolution(tables)
    enriched_series = evolution.with_partner_items(series)
    product_months = _with_period(panel).select(PRODUCT_MONTH_KEY).distinct()
    unfilled = evolution.with_prices_and_flags(
        enriched_series, product_months, _with_period(picks)
    )
    return evolution.report(unfilled)


def _with_period(df: DataFrame) -> DataFrame:
    return df.withColumn("period", make_month_index()).drop("year", "month")


def _count_observations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count total and unused (unknown product or non-competitor outlet) rows per product-month."""
    competitors = (
        get_competitor_groups(tables["outlet_groups"]).groupBy("outlet_id").count()
    )
    joined = join_lookup(with_period(tables["price_obs"]), competitors, ["outlet_id"])
    counts = joined.groupBy(PRODUCT_MONTH_KEY).agg(
        count("*").alias("observation_rows"), count("count").alias("at_competitors")
    )
    known_products = tables["products"].select(
        "product_id", lit(True).alias("is_known")
    )
    used_count = when(col("is_known"), col("at_competitors")).otherwise(0)
    return join_lookup(counts, known_products, ["product_id"]).select(
        *PRODUCT_MONTH_KEY,
        "observation_rows",
        (col("observation_rows") - used_count).alias("unused_rows"),
    )


def _query_stage_counts(spark: SparkSession, report_table: str) -> DataFrame:
    """Query per-product row counts from each stage and from the report table."""

    def agg_by_product(agg_sql: str, from_sql: str) -> DataFrame:
        return spark.sql(
            f"SELECT product_id, {agg_sql} FROM {from_sql} GROUP BY product_id"
        )

    observed_aggs = (
        "sum(observation_rows) AS observation_rows, sum(unused_rows) AS unused_rows"
    )
    report_aggs = "count(*) AS report_rows, min(id) AS first_id, max(id) AS last_id"
    counts = agg_by_product(observed_aggs, "observed")
    for column, from_sql in _STAGE_COUNTS.items():
        counts = counts.join(
            agg_by_product(f"count(*) AS {column}", from_sql), "product_id", "left"
        )
    counts = counts.join(
        agg_by_product(report_aggs, report_table), "product_id", "left"
    )
    return counts.fillna(0, [*_STAGE_COUNTS, "report_rows"])
