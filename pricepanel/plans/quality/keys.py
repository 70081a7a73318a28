"""Data quality audits for the join keys of the report inputs."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    get,
    greatest,
    lit,
    when,
    zeroifnull,
)

from pricepanel.functions.months import make_month_index, year_and_month
from pricepanel.operators.lookups import all_not_null, join_lookup
from pricepanel.operators.panel import densify_panel, observed_months
from pricepanel.operators.running import apply_with_shared_shuffle
from pricepanel.plans.shared.observations import PRODUCT_MONTH_KEY
from pricepanel.plans.shared.price_list import LIST_KEY, filter_published
from pricepanel.plans.shared.tax import build_tax_lookup_keys
from pricepanel.sources.inputs import Source, scan_tables

EXPECTED_KEYS = {
    "price_obs": ["product_id", "outlet_id", "observed_at"],
    "outlets": ["outlet_id"],
    "outlet_groups": ["outlet_id"],
    "products": ["product_id"],
    "conditions": ["condition_id"],
    "crosswalk": ["product_id"],
    "list_prices": LIST_KEY,
    "tax_flags": ["tax_key", "year", "month"],
    "partner_codes": ["product_id"],
    "partner_items": ["partner_code"],
}

# (source table, source column, target table, target columns that the value may match)
FOREIGN_KEYS = [
    ("price_obs", "product_id", "products", ["product_id"]),
    ("price_obs", "outlet_id", "outlets", ["outlet_id"]),
    ("price_obs", "outlet_id", "outlet_groups", ["outlet_id"]),
    ("crosswalk", "product_id", "products", ["product_id"]),
    ("crosswalk", "list_code", "list_prices", ["list_code"]),
    ("partner_codes", "product_id", "products", ["product_id"]),
    ("partner_codes", "partner_code", "partner_items", ["partner_code"]),
    ("products", "condition_id", "conditions", ["condition_id"]),
    ("tax_flags", "tax_key", "products", ["product_id", "gtin"]),
]


def input_key_validation(spark: SparkSession, source: Source) -> DataFrame:
    """Validate each input's schema and count its null keys, duplicate rows and conflicting keys.

    A missing or mistyped column raises ``SchemaError``. A key conflicts if it contains no nulls
    and is shared by two or more distinct rows.
    """
    tables = scan_tables(spark, source, *EXPECTED_KEYS)
    stats = [
        _compute_key_stats(name, tables[name], keys)
        for name, keys in EXPECTED_KEYS.items()
    ]
    return reduce(DataFrame.unionByName, stats).fillna(0)


def unmatched_reference_audit(spark: SparkSession, source: Source) -> DataFrame:
    """List the foreign key values that have no match in the reports' joins, with row counts."""
    tables = scan_tables(spark, source, *EXPECTED_KEYS)
    key_dfs = []
    for fk_index, (table, column, target, target_columns) in enumerate(FOREIGN_KEYS):
        target_keys = tables[target].select(
            explode(array(*target_columns)).alias(column)
        )
        for df, is_target in ((tables[table], False), (target_keys, True)):
            code = col(column).cast("string").alias("code")
            key_dfs.append(
                df.select(
                    lit(fk_index).alias("link"), code, lit(is_target).alias("known")
                )
            )
    key_counts = (
        reduce(DataFrame.unionByName, key_dfs)
        .filter("code IS NOT NULL OR NOT known")
        .groupBy("link", "code")
        .agg(F.max("known").alias("known"), count("*").alias("row_count"))
    )
    return key_counts.filter("NOT known").select(
        get(lit([table for table, *_ in FOREIGN_KEYS]), "link").alias("source_table"),
        get(lit([target for _, _, target, _ in FOREIGN_KEYS]), "link").alias(
            "target_table"
        ),
        "code",
        "row_count",
    )


def report_fanout_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Find the product-months where duplicate lookup keys cause join fan-out in the price history.

    Fan-out is computed from row counts, so this is safe on inputs that would overload the report.
    """
    tables = scan_tables(
        spark, source, "price_obs", "products", "crosswalk", "list_prices", "tax_flags"
    )
    period = make_month_index().alias("period")
    links = (
        tables["crosswalk"]
        .groupBy("product_id", "list_code")
        .agg(count("*").alias("links"))
    )
    entry_counts = (
        filter_published(tables["list_prices"]).groupBy("list_code", period).count()
    )
    flag_counts = tables["tax_flags"].groupBy("tax_key", period).count()

    crosswalk_counts = links.groupBy("product_id").agg(
        F.sum("links").alias("crosswalk_rows")
    )
    crosswalk_counts = crosswalk_counts.join(
        tables["products"], "product_id", "left_semi"
    )
    panel = densify_panel(
        crosswalk_counts, observed_months(tables["price_obs"], "observed_at")
    )
    price_matches = join_lookup(links, entry_counts, ["list_code"], "inner").select(
        *PRODUCT_MONTH_KEY, (col("links") * col("count")).alias("price_matches")
    )
    flag_matches = join_lookup(
        build_tax_lookup_keys(tables["products"]), flag_counts, ["tax_key"], "inner"
    ).select(
        *PRODUCT_MONTH_KEY,
        when(col("by_barcode"), col("count")).alias("barcode_flags"),
        when(~col("by_barcode"), col("count")).alias("code_flags"),
    )

    factors = ["crosswalk_rows", "price_matches", "barcode_flags", "code_flags"]
    counts = _union_and_sum(
        PRODUCT_MONTH_KEY, factors, panel, price_matches, flag_matches
    ).filter("crosswalk_rows > 0")
    report_rows = reduce(
        lambda a, b: a * b, [greatest(name, lit(1)) for name in factors]
    )
    return counts.select(
        "product_id", *year_and_month(), *factors, report_rows.alias("report_rows")
    ).filter("report_rows > 1")


def product_source_coverage(spark: SparkSession, source: Source) -> DataFrame:
    """Report per-source coverage for every product ID found in any source."""
    tables = scan_tables(
        spark, source, "products", "price_obs", "crosswalk", "partner_codes"
    )
    metrics = {
        "in_catalogue": ("products", count("*")),
        "observation_count": ("price_obs", count("*")),
        "list_code_count": ("crosswalk", count_distinct("list_code")),
        "partner_code_count": ("partner_codes", count_distinct("partner_code")),
    }
    source_counts = [
        tables[table]
        .filter(all_not_null("product_id"))
        .groupBy("product_id")
        .agg(expr.alias(name))
        for name, (table, expr) in metrics.items()
    ]
    coverage = _union_and_sum(["product_id"], list(metrics), *source_counts)
    return coverage.withColumn("in_catalogue", col("in_catalogue") > 0)


def _compute_key_stats(table_name: str, df: DataFrame, keys: list[str]) -> DataFrame:
    def count_rows_per_key(subset: DataFrame) -> DataFrame:
        grouped = subset.groupBy(df.columns).count().groupBy(keys)
        return grouped.agg(F.sum("count").alias("copies"), count("*").alias("variants"))

    key_not_null = all_not_null(*keys)
    return apply_with_shared_shuffle(df, keys, count_rows_per_key).agg(
        lit(table_name).alias("table_name"),
        F.sum("copies").alias("row_count"),
        F.sum(when(~key_not_null, col("copies"))).alias("null_key_rows"),
        F.sum(col("copies") - col("variants")).alias("surplus_copies"),
        count_if(key_not_null & (col("variants") > 1)).alias("conflicting_keys"),
    )


def _union_and_sum(keys: list[str], columns: list[str], *dfs: DataFrame) -> DataFrame:
    """Union ``dfs`` and sum ``columns`` by key, using one shuffle instead of several joins."""
    unioned = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)
    return unioned.groupBy(keys).agg(
        *[zeroifnull(F.sum(name)).alias(name) for name in columns]
    )
