"""Mixing sources to target weights by Poisson replication, in built-in functions.

A source's rate is the number of times that its documents must appear, on average, for it to fill
its share of the mix. Each document draws its number of copies from a Poisson distribution with
that mean, on its own, so a source is never gathered, sorted or counted off, however large it is.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    exp,
    explode,
    length,
    lit,
    log,
    sequence,
    sqrt,
    struct,
    try_divide,
    when,
)

from pricepanel.llm.columns import (
    literal_table,
    add_lookup_column,
    uniform_hash,
    unique_column_name,
)
from pricepanel.session import get_shuffle_partitions
from pricepanel.sources.staging import stage_result


def compute_source_rates(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    temperature: float = 2.0,
    epochs: float = 1.0,
    source_col: str = "source",
    text_col: str = "text",
) -> DataFrame:
    """Each ``source`` with its ``n_chars``, its ``share`` of the mix and its repetition ``rate``.

    The mix has ``epochs`` times the characters of the input. Shares follow ``weights``, in which a
    missing source has weight 0; without them they follow size to the power ``1 / temperature``,
    which lifts small sources. Null is a source like any other. A source without characters has
    rate 0, and its weight goes to the others.
    """
    if temperature < 1 or epochs <= 0:
        raise ValueError("the temperature must be at least 1, and epochs positive")
    if weights is not None and not all(
        0 <= weight < math.inf for weight in weights.values()
    ):
        raise ValueError("weights must be finite and not negative")

    sizes = docs.groupBy(col(source_col).alias("source")).agg(
        coalesce(F.sum(length(text_col)), lit(0)).alias("n_chars")
    )
    if weights is None:
        weight = F.pow("n_chars", 1 / temperature)
    else:
        listed = [(source, float(weight)) for source, weight in weights.items()]
        table = literal_table(docs.sparkSession, listed, "source string, weight double")
        sizes, given = add_lookup_column(sizes, col("source"), table)
        weight = coalesce(when(col("n_chars") > 0, col(given)), lit(0.0))

    # Decimals add up alike in any order, so the rates, and with them the draws, are repeatable.
    weighted = sizes.select(
        "source", "n_chars", weight.cast("decimal(34,15)").alias("weight")
    )
    weighted = stage_result(weighted, "source_sizes")
    all_chars, all_weights = weighted.agg(F.sum("n_chars"), F.sum("weight")).first()
    share = col("weight").cast("double") / float(all_weights or 1)
    rate = coalesce(try_divide(share * epochs * (all_chars or 0), "n_chars"), lit(0.0))
    return weighted.select(
        "source", "n_chars", share.alias("share"), rate.alias("rate")
    )


def mix_sources(
    docs: DataFrame,
    rates: DataFrame,
    seed: int = 0,
    id_col: str = "doc_id",
    source_col: str = "source",
) -> DataFrame:
    """Repeat each document by its source's ``rate``, and return all copies in a random order.

    Adds ``copy``, counted from 0, and ``shuffle_key``, by which the result is sorted across its
    partitions; columns of those names are replaced. Counts and order depend only on the seed, the
    id and the rate. Rows with the same id, or with none, share one draw and are each repeated.
    Sources that ``rates`` lacks are left out. Texts pass through as they are, null or not, and an
    empty table gives no rows.
    """
    rated, rate = add_lookup_column(
        docs, col(source_col), rates.select("source", "rate")
    )
    count = unique_column_name(rated, "copies")
    draw = uniform_hash(lit("copies"), lit(seed), id_col)
    counted = rated.withColumn(count, poisson_quantile(draw, col(rate)))
    keyed = _replicate(counted.drop(rate), count, seed, id_col)

    # The keys are uniform, so equal ranges balance the tasks without a sampling pass.
    partitions = get_shuffle_partitions(docs)
    ranged = keyed.repartitionById(
        partitions, (col("shuffle_key") * partitions).cast("int")
    )
    return ranged.sortWithinPartitions("shuffle_key")


def restore_copy_columns(
    mixed: DataFrame, seed: int = 0, id_col: str = "doc_id"
) -> DataFrame:
    """Give a mix that was stored as plain documents its ``copy`` and ``shuffle_key`` again.

    Equal rows are combined before the shuffle, so a text is moved once however often it was drawn.
    """
    count = unique_column_name(mixed, "copies")
    counted = mixed.groupBy(*mixed.columns).agg(F.count("*").cast("int").alias(count))
    return _replicate(counted, count, seed, id_col)


def _replicate(docs: DataFrame, count: str, seed: int, id_col: str) -> DataFrame:
    numbers = when(col(count) > 0, sequence(lit(0), col(count) - 1))
    copies = docs.withColumn("copy", explode(numbers)).drop(count)
    return copies.withColumn("shuffle_key", uniform_hash(lit(seed), id_col, "copy"))


def poisson_quantile(probability: Column, mean: Column) -> Column:
    """The smallest count whose cumulative Poisson probability exceeds ``probability``.

    Terms are carried as logarithms, so large means do not underflow. The sum runs ten standard
    deviations past the mean, beyond which doubles see no mass. A zero or null mean gives 0.
    """

    def state(count: Column, log_mass: Column, cumulative: Column) -> Column:
        return struct(
            count.alias("count"), log_mass.alias("log_mass"), cumulative.alias("sum")
        )

    def advance(so_far: Column, count: Column) -> Column:
        log_mass = so_far["log_mass"] + log(mean / count)
        following = state(count, log_mass, so_far["sum"] + exp(log_mass))
        return when(so_far["sum"] > probability, so_far).otherwise(following)

    counts = sequence(lit(1), (mean + 10 * sqrt(mean) + 20).cast("int"))
    found = aggregate(counts, state(lit(0), -mean, exp(-mean)), advance)
    return when(mean > 0, found["count"]).otherwise(0)
