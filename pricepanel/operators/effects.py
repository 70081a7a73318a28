"""Regression on categorical columns using only aggregations and joins.

Effects are stored in DataFrames, so a column's cardinality can be as high as the row count.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit, zeroifnull

from pricepanel.functions.repeatable import deterministic_mean, deterministic_sum
from pricepanel.operators.lookups import join_lookup
from pricepanel.sources.staging import stage_result


def predict_from_group_effects(
    df: DataFrame,
    target_col: str,
    groupings: Sequence[Sequence[str]],
    prior_rows: float,
    default: float,
) -> DataFrame:
    """Add a ``prediction`` of ``target_col`` to all rows, fitted on those with a non-null target.

    The baseline is the global mean, or ``default`` if every target is null. Each grouping in turn
    adds the group's mean residual, shrunk as if the group had ``prior_rows`` extra rows with zero
    residual. Small and unseen groups therefore stay close to the prediction of earlier groupings.
    """
    df = stage_result(df, "examples")
    global_mean = df.agg(deterministic_mean(col(target_col))).first()[0]
    df = df.withColumn(
        "prediction", lit(default if global_mean is None else global_mean)
    )
    residual = col(target_col) - col("prediction")
    for step, keys in enumerate(groupings):
        if step:
            df = stage_result(df, "examples")
        effect = deterministic_sum(residual) / (count(residual) + prior_rows)
        effects = df.groupBy(*keys).agg(effect.alias("_effect"))
        prediction = col("prediction") + zeroifnull("_effect")
        df = (
            join_lookup(df, effects, keys)
            .withColumn("prediction", prediction)
            .drop("_effect")
        )
    return df
