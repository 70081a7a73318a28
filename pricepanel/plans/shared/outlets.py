"""Outlet filters and groupings used by the reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, explode, lit, when

from pricepanel.functions.labels import label_in, normalize_label, map_labels
from pricepanel.operators.lookups import hint_hash_join, join_lookup

# Labels in the outlets table and the partner's outlet groups that the reports filter on.
CHAIN_SEGMENT = "cadena"
INDEPENDENT_SEGMENT = "independiente"
CHAIN_FAMILY = "Cadena"
HOME_DEPARTMENT = "Lima"
OWN_SUBFAMILY = "Sanna"

# Subfamily labels for the family-level rollup rows in the price evolution report.
CHAIN_ROLLUP_LABEL = "Resto Farmacias"
NON_CHAIN_ROLLUP_LABEL = "Resto Clínicas"

GROUP_KEY = ["family", "subfamily"]


def filter_market_outlets(outlets: DataFrame) -> DataFrame:
    """Return the chain and independent outlets, whose prices are used for the market median."""
    in_market = label_in("segment", CHAIN_SEGMENT, INDEPENDENT_SEGMENT)
    is_chain = label_in("segment", CHAIN_SEGMENT).alias("is_chain")
    return outlets.filter(in_market).select("outlet_id", is_chain)


def filter_market_observations(
    observations: DataFrame, outlets: DataFrame
) -> DataFrame:
    """Return the observations from chain and independent outlets."""
    return join_lookup(
        observations,
        hint_hash_join(filter_market_outlets(outlets)),
        ["outlet_id"],
        "left_semi",
    )


def get_competitor_groups(outlet_groups: DataFrame) -> DataFrame:
    """Return the outlets in the home department with a subfamily other than the partner's own.

    Duplicate rows are collapsed to avoid join fan-out. Their count is returned as ``copies``,
    for use as an observation weight.
    """
    in_scope = label_in("department", HOME_DEPARTMENT) & ~label_in(
        "subfamily", OWN_SUBFAMILY
    )
    return (
        outlet_groups.filter(in_scope)
        .groupBy("outlet_id", *GROUP_KEY)
        .agg(count("*").alias("copies"))
    )


def get_family_rollup_label() -> Column:
    """Return an expression that maps ``family`` to the subfamily label of its rollup row."""
    return map_labels(
        "family", {CHAIN_FAMILY: CHAIN_ROLLUP_LABEL}, NON_CHAIN_ROLLUP_LABEL
    )


def add_family_rollup(groups: DataFrame) -> DataFrame:
    """Add a rollup row, flagged ``whole_family``, for each row with a non-null family."""
    exploded = groups.withColumn("whole_family", explode(lit([False, True])))
    label = when(col("whole_family"), get_family_rollup_label()).otherwise(
        col("subfamily")
    )
    return exploded.filter("NOT whole_family OR family IS NOT NULL").withColumn(
        "subfamily", label
    )


def get_outlet_departments(outlet_groups: DataFrame) -> DataFrame:
    """Return distinct outlet-department pairs, with departments lowercased and right-trimmed."""
    normalized = outlet_groups.select(
        "outlet_id", normalize_label("department").alias("department")
    )
    return normalized.dropna().distinct()
