"""Holdout split: products, outlets or items excluded from training and used for evaluation."""

from pyspark.sql import Column
from pyspark.sql.functions import substring


def is_holdout(id_col: str) -> Column:
    """Return whether the ID ends in 0 or 5, which selects about 20% of IDs."""
    return substring(id_col, -1, 1).isin("0", "5")
