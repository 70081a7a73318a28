"""Test source mixing by Poisson resampling: inverse CDF, source proportions and output order."""

import math
import struct
from collections import Counter
from itertools import accumulate, count

import pytest
from pyspark.sql.functions import col, lit, when
from xxhash import xxh64_intdigest

from pricepanel.llm.mixing import mix_sources, poisson_quantile, compute_source_rates
from tests.llm.corpus import collect_by_id, get_physical_plan, table

SCHEMA = "doc_id bigint, text string, source string"


def reference_poisson_quantile(probability: float, mean: float) -> int:
    pmf = (math.exp(k * math.log(mean) - mean - math.lgamma(k + 1)) for k in count())
    return next(k for k, cdf in enumerate(accumulate(pmf)) if cdf > probability)


@pytest.fixture(scope="module")
def skewed(spark):
    source_col = when(col("id") < 8000, "hot").when(col("id") < 10_000, "small")
    return spark.range(10_500).select(
        col("id").alias("doc_id"),
        lit("ten chars.").alias("text"),
        source_col.alias("source"),
    )


def test_poisson_quantile_matches_reference(spark):
    cases = [
        (p, m)
        for p in (1e-9, 0.2, 0.5, 0.9, 1 - 1e-9)
        for m in (0.001, 1.0, 7.5, 2000.0)
    ]
    cases_df = table(spark, [*cases, (0.9, 0.0), (0.9, None)], "p double, m double")
    actual = [
        k for (k,) in cases_df.select(poisson_quantile(col("p"), col("m"))).collect()
    ]
    assert actual == [*(reference_poisson_quantile(*case) for case in cases), 0, 0]


def test_rates_are_derived_from_weights_or_temperature(skewed):
    rates_df = compute_source_rates(skewed, {"hot": 1, None: 1, "absent": 5}, epochs=2)
    assert collect_by_id(rates_df, "rate", "source") == pytest.approx(
        {"hot": 1.3125, "small": 0, None: 21}
    )
    shares = collect_by_id(compute_source_rates(skewed), "share", "source")
    assert shares == pytest.approx({"hot": 4 / 7, "small": 2 / 7, None: 1 / 7})
    with pytest.raises(ValueError):
        compute_source_rates(skewed, {"hot": -1})


def test_mix_matches_target_weights_with_poisson_counts(skewed):
    rates_df = compute_source_rates(skewed, {"hot": 0.5, "small": 0.3, None: 0.2})
    rows = mix_sources(skewed, rates_df).collect()
    shares = {
        source: n / 10_500 for source, n in Counter(row.source for row in rows).items()
    }
    assert shares == pytest.approx({"hot": 0.5, "small": 0.3, None: 0.2}, abs=0.025)
    sampled_ids = {row.doc_id for row in rows if row.source == "hot"}
    assert len(sampled_ids) / 8000 == pytest.approx(
        1 - math.exp(-5250 / 8000), abs=0.02
    )
    assert len({(row.doc_id, row["copy"]) for row in rows}) == len(rows)


def test_copy_count_is_determined_by_seeded_doc_id_hash(skewed):
    rates_df = compute_source_rates(skewed)
    rate_by_source = collect_by_id(rates_df, "rate", "source")
    hash_seed = xxh64_intdigest(struct.pack("<i", 7), xxh64_intdigest(b"copies", 42))
    expected = []
    for doc_id, source in sorted(collect_by_id(skewed, "source").items()):
        uniform = (xxh64_intdigest(struct.pack("<q", doc_id), hash_seed) >> 11) / 2**53
        expected += [
            (doc_id, copy)
            for copy in range(
                reference_poisson_quantile(uniform, rate_by_source[source])
            )
        ]
    assert (
        sorted(mix_sources(skewed, rates_df, seed=7).select("doc_id", "copy").collect())
        == expected
    )


def test_output_order_is_global_and_depends_only_on_seed(skewed):
    rates_df = compute_source_rates(skewed)
    mixed_df = mix_sources(skewed, rates_df)
    rows = mixed_df.collect()
    assert rows == sorted(rows, key=lambda row: row.shuffle_key)
    assert len({row.source for row in rows[:60]}) == 3
    assert rows == mix_sources(skewed.repartition(5), rates_df).collect()
    assert rows != mix_sources(skewed, rates_df, seed=1).collect()
    assert "Python" not in get_physical_plan(mixed_df)


def test_output_is_unchanged_after_shuffle_file_loss(spark, skewed):
    mixed_df = mix_sources(skewed.repartition(3), compute_source_rates(skewed))
    expected = mixed_df.collect()
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    rows = []
    for row in mixed_df.toLocalIterator():
        if len(rows) % 1000 == 0:
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        rows.append(row)
    assert rows == expected


def test_handles_edge_cases_empty_input_and_column_conflicts(spark):
    rows = [(1, "x" * 100_000, "a"), (2, None, "a"), (None, "", "a"), (3, "", "blank")]
    conflicting_columns = dict.fromkeys(
        ["rate", "copies", "copy", "n_chars", "listed_value"], lit("mine")
    )
    docs_df = table(spark, [*rows, rows[1]], SCHEMA).withColumns(conflicting_columns)
    mixed_df = mix_sources(docs_df, compute_source_rates(docs_df, epochs=20))
    assert mixed_df.columns == [*docs_df.columns, "shuffle_key"]
    first_copies = mixed_df.filter(
        "copy = 0 AND rate = 'mine' AND copies = 'mine'"
    ).collect()
    assert Counter(row.doc_id for row in first_copies) == {1: 1, 2: 2, None: 1}

    empty_df = table(spark, [], SCHEMA)
    assert mix_sources(empty_df, compute_source_rates(empty_df, {})).collect() == []
