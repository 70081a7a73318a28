"""Price comparisons across products, by drug class and among equivalent products."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    exp,
    explode,
    expr,
    from_json,
    get,
    lag,
    lit,
    log,
    quarter,
    size,
    to_json,
    trunc,
    try_divide,
    when,
    year,
    zeroifnull,
)

from pricepanel.functions.labels import compact_label
from pricepanel.functions.months import year_and_month
from pricepanel.functions.pricing import safe_divide
from pricepanel.operators.frequencies import FREQUENCY_COL, value_frequencies
from pricepanel.operators.lookups import hint_hash_join, join_lookup
from pricepanel.operators.quantiles import group_median, weighted_median
from pricepanel.operators.running import (
    WindowFrame,
    RunningAggregate,
    apply_with_shared_shuffle,
    row_position,
    running_totals,
)
from pricepanel.plans.shared.observations import (
    ITEM_KEY,
    compute_item_medians,
    filter_priced,
)
from pricepanel.sources.inputs import Source, scan_table
from pricepanel.sources.schemas import DRUG_CLASS_LEVELS
from pricepanel.sources.staging import stage_result

TOP_N_CHEAPEST = 3
EQUIVALENCE_KEYS = {
    "ingredient_key": "active_ingredient",
    "strength_key": "strength",
    "form_key": "dosage_form",
}


def drug_class_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Summarise quarterly prices at every level of the drug classification; level 0 is the total.

    Each level's median is computed from its observations. A null class forms a separate group.
    """
    # Serialise each class path to JSON to get a single non-null key at any depth.
    depths = range(len(DRUG_CLASS_LEVELS) + 1)
    paths = array(*[to_json(F.slice(array(*DRUG_CLASS_LEVELS), 1, n)) for n in depths])
    classes = scan_table(spark, source, "products").select(
        "product_id", "laboratory", paths.alias("paths")
    )
    rows = filter_priced(scan_table(spark, source, "price_obs"))
    rows = rows.withColumn(
        "quarter_start", trunc(col("observed_at").cast("date"), "quarter")
    )
    product_keys = ["product_id", "quarter_start"]
    class_keys = ["path", "quarter_start"]

    def explode_class_paths(product_rows: DataFrame) -> DataFrame:
        classified = join_lookup(product_rows, classes, ["product_id"], "inner")
        return classified.withColumn("path", explode("paths"))

    def count_prices(df: DataFrame) -> DataFrame:
        product_counts = explode_class_paths(
            value_frequencies(df, product_keys, "amount")
        )
        return value_frequencies(product_counts, class_keys, "amount", FREQUENCY_COL)

    # Partitioning by quarter and amount lets each task compute the final counts at every level.
    counts = apply_with_shared_shuffle(rows, ["quarter_start", "amount"], count_prices)
    medians = weighted_median(
        counts, class_keys, "amount", "median_amount", "observation_count"
    )
    member_counts = (
        explode_class_paths(rows.select(product_keys).distinct())
        .groupBy(class_keys)
        .agg(
            count("*").alias("product_count"),
            count_distinct("laboratory").alias("laboratory_count"),
        )
    )
    path = from_json("path", "array<string>")
    return medians.join(member_counts, class_keys).select(
        year("quarter_start").alias("year"),
        quarter("quarter_start").alias("quarter"),
        size(path).alias("class_level"),
        *[get(path, depth).alias(name) for depth, name in enumerate(DRUG_CLASS_LEVELS)],
        "product_count",
        "laboratory_count",
        "observation_count",
        col("median_amount").cast("double"),
    )


def chained_price_index(spark: SparkSession, source: Source) -> DataFrame:
    """Build a monthly price index per main drug class from prices matched by product and outlet.

    Each link is the geometric mean of the price changes since the class's previous priced month.
    A price that more than doubles or halves is treated as a data entry error and excluded.
    """
    classes = (
        scan_table(spark, source, "products").select("product_id", "atc1").dropna()
    )
    item_window = Window.partitionBy(ITEM_KEY).orderBy("period")
    price_pairs = compute_item_medians(
        scan_table(spark, source, "price_obs")
    ).withColumns(
        {
            "old_price": lag("price").over(item_window),
            "since": lag("period").over(item_window),
        }
    )
    is_plausible = expr("2 * price >= old_price AND price <= 2 * old_price")
    log_change = when(is_plausible, log(safe_divide("price", "old_price")))
    # Don't pre-aggregate by product: its items span all tasks, so the row count would barely drop.
    changes = price_pairs.select(
        "product_id", "period", "since", log_change.alias("change")
    )
    class_changes = (
        join_lookup(changes, hint_hash_join(classes), ["product_id"], "inner")
        .groupBy("atc1", "period", "since")
        .agg(count("change").alias("items"), F.sum("change").alias("change"))
    )

    class_window = Window.partitionBy("atc1").orderBy("period")
    previous_month = F.max("period").over(
        class_window.rangeBetween(Window.unboundedPreceding, -1)
    )

    def sum_consecutive(name: str):
        return zeroifnull(F.sum(when(col("since") == col("previous"), col(name))))

    links = (
        class_changes.withColumn("previous", previous_month)
        .groupBy("atc1", "period")
        .agg(
            sum_consecutive("items").alias("items"),
            sum_consecutive("change").alias("change"),
        )
    )
    log_link = zeroifnull(try_divide("change", "items"))
    return links.select(
        "atc1",
        *year_and_month(),
        col("items").alias("matched_items"),
        exp(log_link).alias("link_ratio"),
        (100 * exp(F.sum(log_link).over(class_window))).alias("price_index"),
    )


def cheapest_equivalents(spark: SparkSession, source: Source) -> DataFrame:
    """Return the three cheapest products per ingredient, strength, dosage form and year.

    The three attributes are compared in lower case and without spaces.
    """
    keys = [
        compact_label(column).alias(key) for key, column in EQUIVALENCE_KEYS.items()
    ]
    products = (
        scan_table(spark, source, "products").select("product_id", *keys).dropna()
    )
    rows = filter_priced(scan_table(spark, source, "price_obs")).withColumn(
        "year", year("observed_at")
    )
    medians = group_median(rows, ["product_id", "year"], "amount", "median_amount")
    yearly_medians = stage_result(
        medians.join(products, "product_id"), "yearly_medians"
    )

    group_keys = [*EQUIVALENCE_KEYS, "year"]
    window_aggs = {
        "price_rank": row_position(),
        "group_size": RunningAggregate("sum", lit(1), WindowFrame.WHOLE),
        "dearest": RunningAggregate("max", col("median_amount"), WindowFrame.WHOLE),
    }
    ranked = running_totals(
        yearly_medians, group_keys, ["median_amount", "product_id"], window_aggs
    )
    return ranked.filter(
        (col("price_rank") <= TOP_N_CHEAPEST) & (col("group_size") > 1)
    ).select(
        *group_keys,
        col("price_rank").cast("int"),
        "product_id",
        col("median_amount").cast("double"),
        "group_size",
        safe_divide("median_amount", "dearest").alias("ratio_to_dearest"),
    )
