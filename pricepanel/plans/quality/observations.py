"""Data quality checks for invalid and outlying price observations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, when

from pricepanel.functions.pricing import safe_divide
from pricepanel.operators.frequencies import FREQUENCY_COL
from pricepanel.operators.lookups import all_not_null, join_lookup
from pricepanel.operators.quantiles import group_median, median_and_deviation
from pricepanel.operators.running import join_large_lookup
from pricepanel.plans.shared.observations import (
    PRODUCT_MONTH_KEY,
    REPORT_COLUMNS,
    count_monthly_amounts,
    filter_priced,
)
from pricepanel.sources.inputs import Source, scan_table, scan_tables
from pricepanel.sources.schemas import get_schema_ddl
from pricepanel.sources.staging import resolve_output_folder, stage_result
from pricepanel.sources.tables import SnapshotTable

MIN_GROUP_ROWS = 5
MIN_PACK_UNITS = 5
OUTLIER_DEVIATIONS = 5
OUTLIER_FACTOR = 3


class ScreenedObservations:
    """Clean and quarantine partitions, written in one pass and published as one snapshot."""

    def __init__(self, spark: SparkSession, output: str):
        schema = f"{get_schema_ddl('price_obs')}, reason string, verdict string"
        self._table = SnapshotTable(
            spark, f"{output}/screened_observations", ["verdict"], schema
        )

    def replace(self, df: DataFrame, expected_rows: int) -> None:
        """Overwrite both partitions, aborting if their total row count is not ``expected_rows``."""

        def validate_row_count(written: DataFrame) -> None:
            counts = dict(written.groupBy("verdict").count().collect())
            if sum(counts.values()) != expected_rows:
                raise RuntimeError(f"wrote {counts} from {expected_rows} observations")

        status = when(col("reason").isNull(), "clean").otherwise("quarantine")
        self._table.replace(df.withColumn("verdict", status), check=validate_row_count)

    def clean(self) -> DataFrame:
        """Return the observations that passed validation."""
        return self._table.read().filter("verdict = 'clean'").drop("verdict", "reason")

    def quarantine(self) -> DataFrame:
        """Return the rejected observations, each with its rejection ``reason``."""
        return self._table.read().filter("verdict = 'quarantine'").drop("verdict")


def observation_quarantine(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write observations to the clean and quarantine partitions and return the quarantined rows."""
    tables = scan_tables(spark, source, "price_obs", "products", "outlets")
    observations = df = tables["price_obs"]
    for table_name, key in (("products", "product_id"), ("outlets", "outlet_id")):
        known_keys = tables[table_name].select(key, lit(True).alias(f"in_{table_name}"))
        df = join_lookup(df, known_keys, [key])
    reason = (
        when(~all_not_null("product_id", "outlet_id"), "missing_key")
        .when(col("observed_at").isNull(), "missing_time")
        .when(col("observed_at") > col("received_at"), "future_time")
        .when(col("amount").isNull(), "missing_amount")
        .when(col("amount") <= 0, "nonpositive_amount")
        .when(col("in_products").isNull(), "unknown_product")
        .when(col("in_outlets").isNull(), "unknown_outlet")
    )
    output_table = ScreenedObservations(spark, resolve_output_folder(spark, output))
    validation_results = df.select(*observations.columns, reason.alias("reason"))
    output_table.replace(validation_results, expected_rows=observations.count())
    return output_table.quarantine()


def price_outliers(spark: SparkSession, source: Source) -> DataFrame:
    """Detect price outliers within each product and month using robust statistics.

    An outlier is more than five median absolute deviations from the median, and also more than
    three times or less than a third of it. Product-months with fewer than five prices are skipped.
    """
    observations = scan_table(spark, source, "price_obs")
    stats = median_and_deviation(
        count_monthly_amounts(observations), PRODUCT_MONTH_KEY, "amount"
    )
    baselines = stage_result(
        stats.filter(col(FREQUENCY_COL) >= MIN_GROUP_ROWS), "monthly_spreads"
    )

    amount, median = col("amount"), col("median")
    exceeds_deviation = F.abs(amount - median) > OUTLIER_DEVIATIONS * col("deviation")
    exceeds_ratio = (amount > OUTLIER_FACTOR * median) | (
        OUTLIER_FACTOR * amount < median
    )
    joined = join_large_lookup(
        filter_priced(observations), baselines, PRODUCT_MONTH_KEY
    )
    return joined.filter(exceeds_ratio & exceeds_deviation).select(
        *REPORT_COLUMNS,
        median.cast("double").alias("month_median"),
        col("deviation").cast("double").alias("median_deviation"),
        when(amount > median, "high").otherwise("low").alias("direction"),
    )


def pack_price_entry_errors(spark: SparkSession, source: Source) -> DataFrame:
    """Find pack prices that were entered as unit prices, and suggest corrected amounts.

    An amount is flagged if it is between half and twice the product's quarterly median times its
    pack size. Packs of under five units and quarters with under five prices are skipped.
    """
    products = scan_table(spark, source, "products")
    pack_sizes = products.filter(col("units_per_pack") >= MIN_PACK_UNITS)
    pack_sizes = pack_sizes.select("product_id", "units_per_pack")
    keys = ["product_id", "quarter"]
    df = filter_priced(scan_table(spark, source, "price_obs"))
    df = df.withColumn("quarter", floor(col("period") / 3))

    medians = group_median(df, keys, "amount", "quarter_median", size="prices")
    expected = medians.filter(col("prices") >= MIN_GROUP_ROWS).join(
        pack_sizes, "product_id"
    )
    expected = expected.withColumn(
        "pack_price", col("quarter_median") * col("units_per_pack")
    )
    flagged = join_lookup(
        df, stage_result(expected, "pack_prices"), keys, "inner"
    ).filter("2 * amount >= pack_price AND amount <= 2 * pack_price")
    return flagged.select(
        *REPORT_COLUMNS,
        "units_per_pack",
        col("quarter_median").cast("double"),
        safe_divide("amount", "units_per_pack").alias("repaired_amount"),
    )
