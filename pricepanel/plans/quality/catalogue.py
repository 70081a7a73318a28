"""Data quality checks for product identifiers."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    isnull,
    lit,
)

from pricepanel.functions.barcodes import barcode_status
from pricepanel.operators.components import connected_components
from pricepanel.operators.lookups import join_lookup
from pricepanel.sources.inputs import Source, scan_table, scan_tables
from pricepanel.sources.staging import stage_result

# Maps each table to its column of codes that multiple products may share.
SHARED_CODE_COLUMNS = {
    "products": "gtin",
    "crosswalk": "list_code",
    "partner_codes": "partner_code",
}


def barcode_validation(spark: SparkSession, source: Source) -> DataFrame:
    """Validate barcodes used in tax lookups: format, check digit, uniqueness and tax flag coverage."""
    products = scan_table(spark, source, "products")
    flags = scan_table(spark, source, "tax_flags")
    other_product_count = count("*") - 1
    duplicate_counts = (
        products.filter("gtin != ''")
        .groupBy("gtin")
        .agg(other_product_count.alias("other_products"))
    )
    flag_counts = flags.groupBy("tax_key").count().toDF("gtin", "flag_rows")
    usage = duplicate_counts.join(flag_counts, "gtin", "left")
    statuses = products.select(
        "product_id", "gtin", barcode_status(col("gtin")).alias("status")
    )
    return join_lookup(statuses, usage, ["gtin"]).fillna(0)


def product_code_clusters(spark: SparkSession, source: Source) -> DataFrame:
    """Cluster products linked by shared barcodes, list codes or partner codes.

    Links are transitive: each cluster is a connected component identified by its minimum product ID.
    """
    tables = scan_tables(spark, source, *SHARED_CODE_COLUMNS)
    catalogue = tables["products"].select("product_id")
    code_tables = [
        tables[table].select(
            "product_id", lit(column).alias("kind"), col(column).alias("code")
        )
        for table, column in SHARED_CODE_COLUMNS.items()
    ]
    codes = reduce(DataFrame.unionByName, code_tables).filter("code != ''")
    codes = stage_result(
        join_lookup(codes, catalogue, ["product_id"], "left_semi"), "codes"
    )

    # Linking to each code's minimum product ID connects its products with only one edge per product.
    min_product_ids = codes.groupBy("kind", "code").agg(
        F.min("product_id").alias("first_holder")
    )
    edges = join_lookup(codes, min_product_ids, ["kind", "code"], "inner")
    roots = connected_components(edges, "product_id", "first_holder").toDF(
        "product_id", "root"
    )

    def with_cluster_id(df: DataFrame) -> DataFrame:
        joined = join_lookup(df, roots, ["product_id"])
        return joined.withColumn("cluster_id", coalesce("root", "product_id"))

    list_codes = codes.filter("kind = 'list_code'")
    products_and_codes = with_cluster_id(
        catalogue.unionByName(list_codes, allowMissingColumns=True)
    )
    sizes = products_and_codes.groupBy("cluster_id").agg(
        count_if(isnull("code")).alias("cluster_size"),
        count_distinct("code").alias("list_code_count"),
    )
    return join_lookup(with_cluster_id(catalogue), sizes, ["cluster_id"]).select(
        "product_id", "cluster_id", "cluster_size", "list_code_count"
    )
