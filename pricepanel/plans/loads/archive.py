"""Archive of all observations, partitioned and sorted for queries by month and product."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, month, year

from pricepanel.operators.ordering import sort_rows
from pricepanel.sources.inputs import Source, scan_table
from pricepanel.sources.staging import resolve_output_folder
from pricepanel.sources.tables import SnapshotTable

PARTITION_COLUMNS = ["year", "month"]
SORT_COLUMNS = ["product_id", "observed_at", "outlet_id"]


def observation_archive_refresh(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Overwrite the archive with a sorted copy partitioned by month, and return control totals.

    Rows with no date go to a separate partition. Files in a large partition hold consecutive
    product ranges, so a query for one product reads only a few of them.
    """
    observations_df = scan_table(spark, source, "price_obs").withColumns(
        {"year": year("observed_at"), "month": month("observed_at")}
    )
    archive = SnapshotTable(
        spark,
        f"{resolve_output_folder(spark, output)}/observation_archive",
        PARTITION_COLUMNS,
    )
    archive.replace(sort_rows(observations_df, [*PARTITION_COLUMNS, *SORT_COLUMNS]))
    control_totals = [
        count("*").alias("row_count"),
        count_distinct("product_id").alias("product_count"),
        F.sum("amount").alias("amount_sum"),
        F.min("observed_at").alias("first_observed_at"),
        F.max("observed_at").alias("last_observed_at"),
    ]
    return archive.read().groupBy(PARTITION_COLUMNS).agg(*control_totals)
