"""Outlet classification and clustering based on prices relative to the market."""

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    avg,
    col,
    count,
    count_if,
    expr,
    greatest,
    lit,
    log,
    lower,
    nullif,
    sqrt,
    struct,
    trim,
    when,
)

from pricepanel.functions.pricing import clip, safe_divide
from pricepanel.functions.repeatable import deterministic_mean
from pricepanel.operators.lookups import join_lookup
from pricepanel.plans.models.holdout import is_holdout
from pricepanel.plans.shared.observations import (
    PRODUCT_MONTH_KEY,
    compute_monthly_medians,
    filter_priced_with_outlet,
)
from pricepanel.sources.inputs import Source, scan_table
from pricepanel.sources.staging import stage_result

NUM_CLUSTERS = 4
MIN_ROWS_TO_CLUSTER = 20
SHARE_COLUMNS = ["low_share", "high_share"]
# K-means initialization depends on partitioning, so the partition count is fixed for any input size.
# Each outlet has only two features, so a partition can hold many millions of outlets.
K_MEANS_PARTITIONS = 16

# Clip log ratios to the market median at this magnitude; larger ones are mostly data entry errors.
MAX_GAP = 0.6


def outlet_segment_prediction(spark: SparkSession, source: Source) -> DataFrame:
    """Predict each outlet's segment from its prices, so that unclassified outlets can be labelled.

    Trains Gaussian naive Bayes on labelled outlets that are not ``held_out``. The features are the
    mean and standard deviation of the log ratio to the market median, and the share of prices
    equal to that median.
    """
    log_ratio = clip(log(safe_divide("amount", "median_amount")), -MAX_GAP, MAX_GAP)
    mean = deterministic_mean(col("gap"))
    mean_square = deterministic_mean(col("gap") ** 2)
    features = {
        "level": mean,
        "spread": sqrt(greatest(mean_square - mean**2, lit(0.0))),
        "at_median": count_if(col("gap") == 0) / count("*"),
    }
    profiles = (
        _join_market_medians(spark, source)
        .withColumn("gap", log_ratio)
        .groupBy("outlet_id")
        .agg(*[feature.alias(name) for name, feature in features.items()])
    )
    segments = scan_table(spark, source, "outlets").select(
        "outlet_id",
        is_holdout("outlet_id").alias("held_out"),
        nullif(lower(trim("segment")), lit("")).alias("known_segment"),
    )
    outlets = stage_result(segments.join(profiles, "outlet_id"), "outlet_profiles")
    outlets = VectorAssembler(inputCols=list(features), outputCol="features").transform(
        outlets
    )

    training = outlets.filter("NOT held_out AND known_segment IS NOT NULL")
    if training.isEmpty():
        null_segment = lit(None).cast("string")
        return outlets.select(
            *segments.columns, null_segment.alias("predicted_segment")
        )
    indexer = StringIndexer(inputCol="known_segment", outputCol="label").fit(training)
    model = NaiveBayes(modelType="gaussian").fit(indexer.transform(training))
    decoder = IndexToString(
        inputCol="prediction", outputCol="predicted_segment", labels=indexer.labels
    )
    return decoder.transform(model.transform(outlets)).select(
        *segments.columns, "predicted_segment"
    )


def outlet_pricing_clusters(
    spark: SparkSession, source: Source, seed: int = 1
) -> DataFrame:
    """Cluster outlets by relative pricing to cross-check the manually maintained families.

    K-means builds four clusters from the shares of prices more than 10% below and more than 10%
    above the monthly median. Cluster 1 is the cheapest. Outlets with under 20 prices are excluded.
    """
    price_count = count("*")
    outlets = (
        _join_market_medians(spark, source)
        .groupBy("outlet_id")
        .agg(
            (count_if(expr("amount < 0.9 * median_amount")) / price_count).alias(
                "low_share"
            ),
            (count_if(expr("amount > 1.1 * median_amount")) / price_count).alias(
                "high_share"
            ),
            price_count.alias("prices"),
        )
    )
    outlets = stage_result(
        outlets.filter(col("prices") >= MIN_ROWS_TO_CLUSTER), "outlet_shares"
    )

    clustered, centroids = _fill_empty_clusters(_k_means(outlets, seed))
    ids_by_price = sorted(
        centroids, key=lambda c: (centroids[c][1] - centroids[c][0], centroids[c])
    )
    cluster_number = array_position(
        lit(ids_by_price).cast("array<int>"), col("cluster")
    ).cast("int")
    return clustered.select(
        "outlet_id", *SHARE_COLUMNS, cluster_number.alias("cluster_number")
    )


def _join_market_medians(spark: SparkSession, source: Source) -> DataFrame:
    """Join priced observations to the ``median_amount`` for their product and month."""
    observations = filter_priced_with_outlet(scan_table(spark, source, "price_obs"))
    return join_lookup(
        observations, compute_monthly_medians(observations), PRODUCT_MONTH_KEY
    )


def _k_means(outlets: DataFrame, seed: int) -> DataFrame:
    """Fit k-means and add a ``cluster`` column.

    Initialization depends on row order, so the input is hash-partitioned and sorted first.
    """
    if outlets.isEmpty():
        return outlets.withColumn("cluster", lit(0))
    points = VectorAssembler(inputCols=SHARE_COLUMNS, outputCol="features").transform(
        outlets
    )
    ordered = points.repartition(K_MEANS_PARTITIONS, "outlet_id").sortWithinPartitions(
        "outlet_id"
    )
    model = KMeans(k=NUM_CLUSTERS, seed=seed, maxIter=100, predictionCol="cluster").fit(
        ordered
    )
    return model.transform(points)


def _fill_empty_clusters(
    outlets: DataFrame,
) -> tuple[DataFrame, dict[int, tuple[float, float]]]:
    """Fill each empty cluster by reassigning a point from one with multiple distinct points.

    Returns the updated outlets and the centroid (mean shares) of each cluster.
    """
    point = struct(*SHARE_COLUMNS)
    while True:
        cluster_stats = (
            outlets.groupBy("cluster")
            .agg(
                *map(avg, SHARE_COLUMNS),
                F.min(point).alias("first"),
                F.max(point).alias("last")
            )
            .collect()
        )
        centroids = {row.cluster: tuple(row[1:3]) for row in cluster_stats}
        candidate_points = [row.last for row in cluster_stats if row.first != row.last]
        if len(centroids) == NUM_CLUSTERS or not candidate_points:
            return outlets, centroids
        low_share, high_share = max(candidate_points)
        should_reassign = (col("low_share") == low_share) & (
            col("high_share") == high_share
        )
        empty_cluster = min(set(range(NUM_CLUSTERS)) - set(centroids))
        outlets = outlets.withColumn(
            "cluster", when(should_reassign, empty_cluster).otherwise(col("cluster"))
        )
