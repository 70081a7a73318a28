"""Price list jobs: unit prices, forward fill, gap detection and price changes."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    exp,
    explode,
    expr,
    lag,
    lead,
    log,
    lower,
    sequence,
    trim,
)

from pricepanel.functions.months import (
    month_start_date,
    make_month_index,
    year_and_month,
    year_of,
)
from pricepanel.functions.pricing import (
    impute_markup,
    is_missing_price,
    safe_divide,
    unit_price,
)
from pricepanel.operators.lookups import all_not_null, join_lookup
from pricepanel.operators.panel import scalar_aggregate
from pricepanel.plans.shared.price_list import (
    LIST_KEY,
    PACK_PRICE_COLUMNS,
    get_monthly_entries,
    get_positive_entries,
    filter_published,
)
from pricepanel.sources.inputs import Source, scan_table, scan_tables


def list_unit_prices(spark: SparkSession, source: Source) -> DataFrame:
    """Map list prices to catalogue products, impute missing retail prices and compute unit prices.

    Crosswalk mappings and list entries are not deduplicated, and no tax is removed.
    """
    tables = scan_tables(spark, source, "list_prices", "crosswalk", "products")
    mappings = join_lookup(
        tables["crosswalk"], tables["products"], ["product_id"], "inner"
    )
    entries = join_lookup(
        filter_published(tables["list_prices"]), mappings, ["list_code"], "inner"
    )
    imputed = entries.withColumns(
        {
            "retail_price": impute_markup("retail_price", "factory_price"),
            "retail_imputed": is_missing_price("retail_price"),
        }
    )
    units = col("units_per_pack")
    return imputed.select(
        "product_id",
        "gtin",
        *LIST_KEY,
        *[col(name).cast("double") for name in PACK_PRICE_COLUMNS],
        unit_price("factory_price", units).alias("factory_unit"),
        unit_price("retail_price", units).alias("retail_unit"),
        "retail_imputed",
    )


def list_price_forward_fill(spark: SparkSession, source: Source) -> DataFrame:
    """Forward-fill factory and retail prices together and report their age in months.

    Each list code is filled from its first entry to the latest month of the whole list.
    """
    intervals = _build_validity_intervals(scan_table(spark, source, "list_prices"))
    filled = intervals.withColumn("shown", explode(sequence("period", "until")))
    return filled.select(
        "list_code",
        *year_and_month("shown"),
        *PACK_PRICE_COLUMNS,
        (col("shown") - col("period")).cast("int").alias("age_months"),
    )


def list_price_gap_runs(spark: SparkSession, source: Source) -> DataFrame:
    """Find runs of consecutive months in which a list price would need to be forward-filled."""
    intervals = _build_validity_intervals(scan_table(spark, source, "list_prices"))
    return intervals.filter("until > period").select(
        "list_code",
        month_start_date(col("period") + 1).alias("gap_start"),
        month_start_date(col("until")).alias("gap_end"),
        (col("until") - col("period")).cast("int").alias("gap_months"),
        col("factory_price").alias("price_before"),
        col("next_price").alias("price_after"),
    )


def laboratory_list_price_moves(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize the count and size of list price increases and decreases per laboratory and year.

    A step compares two successive priced months of a list code, regardless of any gap between them.
    """
    tables = scan_tables(spark, source, "list_prices", "crosswalk", "products")
    product_labs = tables["products"].select(
        "product_id", lower(trim("laboratory")).alias("laboratory")
    )
    mappings = join_lookup(tables["crosswalk"], product_labs, ["product_id"], "inner")
    laboratories = mappings.select("list_code", "laboratory").dropna().distinct()

    old_price = lag("factory_price").over(
        Window.partitionBy("list_code").orderBy("period")
    )
    steps = get_positive_entries(tables["list_prices"]).withColumn(
        "old_price", old_price
    )
    step_ratio = safe_divide("factory_price", "old_price")
    per_code = (
        steps.filter(all_not_null("old_price"))
        .groupBy("list_code", year_of(col("period")).alias("year"))
        .agg(
            count("*").alias("steps"),
            count_if(expr("factory_price > old_price")).alias("rises"),
            count_if(expr("factory_price < old_price")).alias("cuts"),
            F.sum(log(step_ratio)).alias("log_change"),
            F.max(step_ratio).alias("largest"),
        )
    )
    return (
        join_lookup(laboratories, per_code, ["list_code"], "inner")
        .groupBy("laboratory", "year")
        .agg(
            count("*").alias("code_count"),
            F.sum("steps").alias("step_count"),
            F.sum("rises").alias("rise_count"),
            F.sum("cuts").alias("cut_count"),
            exp(F.sum("log_change") / F.sum("steps")).alias("mean_step_ratio"),
            F.max("largest").alias("max_step_ratio"),
        )
    )


def _build_validity_intervals(list_prices: DataFrame) -> DataFrame:
    """Return published entries with ``until``, the last month in which each is in effect."""
    entries = filter_published(list_prices).filter(all_not_null("list_code"))
    code_window = Window.partitionBy("list_code").orderBy("period")
    lead_columns = {
        "next_period": lead("period").over(code_window),
        "next_price": lead("factory_price").over(code_window),
    }
    valid_until = coalesce(
        col("next_period") - 1, scalar_aggregate(entries, F.max(make_month_index()))
    )
    return (
        get_monthly_entries(entries)
        .withColumns(lead_columns)
        .withColumn("until", valid_until)
    )
