"""Like-for-like price comparisons between outlet types."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    quarter,
    when,
    year,
)

from pricepanel.functions.labels import label_in
from pricepanel.functions.months import year_and_month, year_of
from pricepanel.functions.pricing import geometric_mean, safe_divide
from pricepanel.operators.lookups import all_not_null, join_lookup
from pricepanel.operators.quantiles import (
    CumulativeWeights,
    group_median,
    subset_medians,
    high_cardinality_median,
)
from pricepanel.operators.running import Scan, apply_per_series
from pricepanel.plans.shared import outlets
from pricepanel.plans.shared.observations import PRODUCT_MONTH_KEY, filter_priced
from pricepanel.sources.inputs import Source, scan_table, scan_tables
from pricepanel.sources.staging import stage_result


def chain_independent_gap(spark: SparkSession, source: Source) -> DataFrame:
    """Compare chain and independent prices for the same products, per condition and month.

    ``median_ratio`` is the median across products of the chain-to-independent median price ratio.
    """
    tables = scan_tables(
        spark, source, "price_obs", "outlets", "products", "conditions"
    )
    market_outlets = outlets.filter_market_outlets(tables["outlets"])
    observations = join_lookup(
        filter_priced(tables["price_obs"]), market_outlets, ["outlet_id"], "inner"
    )
    counts = observations.groupBy(*PRODUCT_MONTH_KEY, "amount").agg(
        count_if("is_chain").alias("chains"),
        count_if(~col("is_chain")).alias("independents"),
    )
    medians = subset_medians(
        counts,
        PRODUCT_MONTH_KEY,
        "amount",
        {"chain": "chains", "independent": "independents"},
    )
    conditions = join_lookup(tables["products"], tables["conditions"], ["condition_id"])
    gaps = (
        medians.filter(all_not_null("chain", "independent"))
        .join(conditions, "product_id")
        .select(
            "condition_desc",
            "period",
            safe_divide("chain", "independent").alias("ratio"),
            (col("chain") > col("independent")).alias("dearer"),
        )
    )
    summary = high_cardinality_median(
        stage_result(gaps, "chain_gaps"),
        ["condition_desc", "period"],
        "ratio",
        "median_ratio",
        size="product_count",
        also=[count_if("dearer").alias("chain_dearer_count")],
    )
    return summary.select(
        "condition_desc",
        *year_and_month(),
        "product_count",
        "chain_dearer_count",
        "median_ratio",
    )


def department_price_parities(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each department's yearly price level relative to Lima on matched product-months.

    ``parity`` is the geometric mean of the ratios of monthly medians.
    """
    departments = outlets.get_outlet_departments(
        scan_table(spark, source, "outlet_groups")
    )
    observations = filter_priced(scan_table(spark, source, "price_obs"))
    observations = join_lookup(observations, departments, ["outlet_id"], "inner")
    prices = group_median(
        observations, [*PRODUCT_MONTH_KEY, "department"], "amount", "price"
    )
    prices = stage_result(
        prices.withColumn("price", col("price").cast("double")), "local_prices"
    )
    baseline = prices.filter(col("department") == outlets.HOME_DEPARTMENT.lower())
    baseline = baseline.select(*PRODUCT_MONTH_KEY, col("price").alias("home_price"))
    return (
        join_lookup(prices, baseline, PRODUCT_MONTH_KEY, "inner")
        .groupBy("department", year_of(col("period")).alias("year"))
        .agg(
            count("*").alias("matched_cells"),
            count_distinct("product_id").alias("product_count"),
            geometric_mean(safe_divide("price", "home_price")).alias("parity"),
        )
    )


def partner_price_benchmark(spark: SparkSession, source: Source) -> DataFrame:
    """Benchmark the partner's own outlets against the other grouped Lima outlets, per quarter.

    ``cheaper_peer_count`` counts the peers' observations below the partner's median.
    """
    groups = scan_table(spark, source, "outlet_groups")
    ownership = (
        groups.filter(
            label_in("department", outlets.HOME_DEPARTMENT) & all_not_null("subfamily")
        )
        .groupBy("outlet_id")
        .agg(bool_or(label_in("subfamily", outlets.OWN_SUBFAMILY)).alias("own"))
    )
    observations = filter_priced(scan_table(spark, source, "price_obs"))
    observations = join_lookup(
        observations, ownership, ["outlet_id"], "inner"
    ).withColumns({"year": year("observed_at"), "quarter": quarter("observed_at")})
    keys = ["product_id", "year", "quarter"]
    counts = observations.groupBy(*keys, "amount").agg(
        count_if("own").alias("own_rows"), count_if(~col("own")).alias("peer_rows")
    )
    own_weights = CumulativeWeights("amount", "own_rows")
    peer_weights = CumulativeWeights("amount", "peer_rows")
    cheaper_peer_rows = when(
        col("amount") < col("own_median"), col("peer_rows")
    ).otherwise(0)

    def compute_benchmark(df: DataFrame, scan: Scan) -> DataFrame:
        cumulative = scan(
            df, keys, ["amount"], own_weights.totals() | peer_weights.totals()
        )
        with_median = own_weights.attach_median(cumulative, keys, "own_median", scan)
        return with_median.groupBy(keys).agg(
            F.sum("own_rows").alias("own_count"),
            F.sum("peer_rows").alias("peer_count"),
            F.max("own_median").cast("double").alias("own_median"),
            peer_weights.quantile(0.5).cast("double").alias("peer_median"),
            F.sum(cheaper_peer_rows).alias("cheaper_peer_count"),
        )

    benchmarks = apply_per_series(counts, keys, compute_benchmark, counted_by="amount")
    return benchmarks.filter("own_count > 0 AND peer_count > 0").select(
        *keys,
        "own_count",
        "peer_count",
        "own_median",
        "peer_median",
        safe_divide("own_median", "peer_median").alias("price_ratio"),
        "cheaper_peer_count",
    )
