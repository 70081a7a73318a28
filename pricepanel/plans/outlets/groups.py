"""Price aggregates by the partner's manually maintained outlet families and subfamilies."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    arrays_zip,
    col,
    collect_list,
    count,
    count_if,
    explode,
    get,
    grouping,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    when,
    year,
)

from pricepanel.functions.labels import label_in
from pricepanel.functions.months import year_and_month, year_of
from pricepanel.functions.pricing import safe_divide
from pricepanel.operators.frequencies import (
    FREQUENCY_COL,
    select_by_frequency,
    least_frequent,
    most_frequent,
    value_frequencies,
)
from pricepanel.operators.lookups import all_not_null, join_lookup
from pricepanel.operators.numbering import first_per_group
from pricepanel.operators.quantiles import (
    leave_one_out_medians,
    high_cardinality_median,
)
from pricepanel.plans.reports.picks import PICK_INPUTS, competitor_observations
from pricepanel.plans.shared.observations import (
    PRODUCT_MONTH_KEY,
    count_amounts,
    filter_priced,
)
from pricepanel.plans.shared.outlets import CHAIN_FAMILY, GROUP_KEY
from pricepanel.sources.inputs import Source, scan_table, scan_tables
from pricepanel.sources.staging import stage_result


def outlet_group_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each product's yearly modal price by subfamily, by family and overall.

    Observations are counted once, as ``subfamily_price_counts``, then rolled up to the other levels.
    """
    members = (
        scan_table(spark, source, "outlet_groups")
        .select("outlet_id", *GROUP_KEY)
        .distinct()
    )
    observations = _join_prices_to_members(spark, source, members).withColumn(
        "year", year("observed_at")
    )
    counts = value_frequencies(
        observations, ["product_id", "year", *GROUP_KEY], "amount"
    )
    counts = stage_result(counts, "subfamily_price_counts")

    keys = ["product_id", "year", "amount"]
    group_level = get(
        lit(["subfamily", "family", "all"]), sum(map(grouping, GROUP_KEY))
    )
    rollup = counts.groupingSets(
        [keys + GROUP_KEY, keys + GROUP_KEY[:1], keys], *keys, *GROUP_KEY
    ).agg(group_level.alias("group_level"), F.sum(FREQUENCY_COL).alias(FREQUENCY_COL))
    return rollup.groupBy("product_id", "year", "group_level", *GROUP_KEY).agg(
        F.sum(FREQUENCY_COL).alias("observation_count"),
        count("*").alias("price_count"),
        most_frequent("amount").alias("modal_amount"),
        F.max(FREQUENCY_COL).alias("modal_count"),
    )


def subfamily_price_matrix(spark: SparkSession, source: Source) -> DataFrame:
    """Pivot each product's modal price per subfamily into twelve monthly columns."""
    prices = _compute_subfamily_modes(
        spark, source, scan_table(spark, source, "outlet_groups")
    )
    month_columns = [
        F.max(when(col("month") == month, col("amount"))).alias(f"m{month:02d}")
        for month in range(1, 13)
    ]
    with_year_month = prices.select("*", *year_and_month())
    return with_year_month.groupBy("product_id", "subfamily", "year").agg(
        *month_columns
    )


def chain_price_matching(spark: SparkSession, source: Source) -> DataFrame:
    """Screen pairs of pharmacy chains for identical prices on the same products and months.

    Chains are ranked by modal price within each product-month, and identical rankings are
    aggregated. Chain pairs are then generated once per distinct ranking rather than once per
    product.
    """
    groups = scan_table(spark, source, "outlet_groups")
    prices = _compute_subfamily_modes(
        spark, source, groups.filter(label_in("family", CHAIN_FAMILY))
    )
    product_months = prices.groupBy(PRODUCT_MONTH_KEY).agg(
        sort_array(collect_list(struct("subfamily", "amount"))).alias("offers")
    )
    sorted_prices = sort_array("offers.amount")
    rankings = (
        product_months.filter(size("offers") > 1)
        .withColumn("ladder", sorted_prices)
        .groupBy(
            year_of(col("period")).alias("year"),
            col("offers.subfamily").alias("chain"),
            transform(
                "offers.amount", lambda amount: array_position("ladder", amount)
            ).alias("place"),
        )
        .count()
        .select("year", "count", arrays_zip("chain", "place").alias("chains"))
    )
    remaining_chains = F.slice("chains", col("index") + 2, size("chains"))
    pairs = rankings.select("*", posexplode("chains").alias("index", "a")).select(
        "year", "count", "a", explode(remaining_chains).alias("b")
    )

    def count_product_months(condition: str):
        return F.sum(when(F.expr(condition), col("count")).otherwise(0))

    chain_columns = [col("a.chain").alias("chain_a"), col("b.chain").alias("chain_b")]
    totals = pairs.groupBy(*chain_columns, "year").agg(
        F.sum("count").alias("shared_count"),
        count_product_months("a.place = b.place").alias("equal_count"),
        count_product_months("a.place < b.place").alias("a_cheaper_count"),
        count_product_months("a.place > b.place").alias("b_cheaper_count"),
    )
    return totals.withColumn("equal_share", safe_divide("equal_count", "shared_count"))


def rest_of_family_median(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each subfamily's monthly median with the leave-one-out median of its family.

    The evolution report's "Resto" rows cannot show this, as they include every subfamily. An
    outlet listed in several groups is assigned to the first one alphabetically.
    """
    groups = (
        scan_table(spark, source, "outlet_groups")
        .select("outlet_id", *GROUP_KEY)
        .dropna()
    )
    observations = _join_prices_to_members(
        spark, source, first_per_group(groups, ["outlet_id"], GROUP_KEY)
    )
    family_month_key = [*PRODUCT_MONTH_KEY, "family"]
    all_prices = filter_priced(scan_table(spark, source, "price_obs"))
    counts = count_amounts(
        observations, [*family_month_key, "subfamily"], drawn_from=all_prices
    )
    counts = stage_result(counts, "subfamily_price_counts")
    return leave_one_out_medians(
        counts, family_month_key, "subfamily", "amount"
    ).select(
        "product_id",
        *GROUP_KEY,
        *year_and_month(),
        "own_count",
        col("own_median").cast("double"),
        "rest_count",
        col("rest_median").cast("double"),
    )


def pick_rule_impact(spark: SparkSession, source: Source) -> DataFrame:
    """Measure how far the least frequent price deviates from the mode, per family and month.

    ``cell_count`` counts products; ``blanked_count`` counts those whose least frequent amount is null.
    """
    observations = competitor_observations(**scan_tables(spark, source, *PICK_INPUTS))
    family_month_key = ["family", "period"]
    keys = ["product_id", *family_month_key]
    counts = value_frequencies(
        observations.dropna(subset=family_month_key), keys, "amount", "copies"
    )
    prices = counts.groupBy(keys).agg(
        least_frequent("amount").alias("rarest"), most_frequent("amount").alias("modal")
    )
    rarest, modal = col("rarest"), col("modal")
    prices = prices.withColumn(
        "ratio", when((rarest > 0) & (modal > 0), safe_divide("rarest", "modal"))
    )
    count_exprs = {
        "cell_count": count("*"),
        "blanked_count": count_if(rarest.isNull()),
        "lower_count": count_if(rarest < modal),
        "equal_count": count_if(rarest == modal),
        "higher_count": count_if(rarest > modal),
    }
    impact = high_cardinality_median(
        stage_result(prices.drop("product_id"), "pick_cells"),
        family_month_key,
        "ratio",
        "median_ratio",
        also=[expr.alias(name) for name, expr in count_exprs.items()],
    )
    return impact.select("family", *year_and_month(), *count_exprs, "median_ratio")


def _join_prices_to_members(
    spark: SparkSession, source: Source, members: DataFrame
) -> DataFrame:
    """Inner join priced observations to ``members`` on outlet, producing one row per match."""
    observations = filter_priced(scan_table(spark, source, "price_obs"))
    return join_lookup(observations, members, ["outlet_id"], "inner")


def _compute_subfamily_modes(
    spark: SparkSession, source: Source, groups: DataFrame
) -> DataFrame:
    members = (
        groups.select("outlet_id", "subfamily")
        .filter(all_not_null("subfamily"))
        .distinct()
    )
    observations = _join_prices_to_members(spark, source, members)
    return select_by_frequency(
        observations, [*PRODUCT_MONTH_KEY, "subfamily"], "amount", "most"
    )
