"""Test the extendible-hash deduplication index against a dict keyed by full text."""

import hashlib
import random
import re
from collections import defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, input_file_name, lit, when

from pricepanel.llm.exact_dedup import (
    Directory,
    HashIndexConfig,
    build_index,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, random_text, table


def reference_duplicate_groups(texts: list[str | None]) -> list[tuple]:
    normalised_texts = [re.sub(r"[\x20\x09-\x0D]+", " ", text or "") for text in texts]
    ids_by_text = defaultdict(list)
    for doc_id, text in enumerate(normalised_texts):
        ids_by_text[text].append(doc_id)
    return [
        (
            doc_id,
            ids_by_text[text][0],
            len(ids_by_text[text]),
            ids_by_text[text][0] == doc_id,
            sha256_hex(text),
        )
        for doc_id, text in enumerate(normalised_texts)
    ]


def sha256_hex(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    rng = random.Random(1)
    chars = [
        "a",
        "A",
        "é",
        " ",
        " ",
        "\t",
        "\n",
        "\v",
        "\f",
        "\r",
        "\N{NO-BREAK SPACE}",
        "\x1c",
    ]
    short_texts = ["".join(rng.choices(chars, k=rng.randrange(7))) for _ in range(600)]
    long_text = random_text(100_000, seed=1)
    corpus = [
        *short_texts,
        *EDGE_CASE_TEXTS * 2,
        *[random_text(40, seed=2)] * 300,
        long_text,
        f"{long_text} ",
    ]
    return [*rng.sample(corpus, len(corpus)), long_text.replace(" ", " \n")]


@pytest.mark.parametrize(
    "key_bits", [63, 8, 1], ids=["no chains", "some chains", "only chains"]
)
def test_groups_are_exact_despite_hash_collisions(spark, texts, key_bits):
    groups_df = find_exact_duplicates(
        make_documents_df(spark, texts),
        HashIndexConfig(4000, max_depth=5, key_bits=key_bits),
    )
    assert sorted(groups_df.collect()) == reference_duplicate_groups(texts)


@given(st.dictionaries(st.integers(0, 63), st.integers(1, 30)), st.integers(1, 100))
def test_buckets_split_exactly_when_over_capacity(loads, capacity):
    directory = Directory.grown(loads, 6, capacity)
    assert len(directory.buckets) == 2**directory.depth
    prefixes_by_bucket = defaultdict(list)
    for prefix in range(64):
        prefixes_by_bucket[directory.buckets[prefix >> 6 - directory.depth]].append(
            prefix
        )
    assert min(map(len, prefixes_by_bucket.values())) == 64 >> directory.depth
    for prefixes in prefixes_by_bucket.values():
        assert (
            prefixes == list(range(prefixes[0], prefixes[-1] + 1))
            and prefixes[0] % len(prefixes) == 0
        )
        assert (
            len(prefixes) == 1
            or sum(loads.get(prefix, 0) for prefix in prefixes) <= capacity
        )
        load_with_buddy = sum(
            loads.get(prefix, 0) + loads.get(prefix ^ len(prefixes), 0)
            for prefix in prefixes
        )
        assert len(prefixes) == 64 or load_with_buddy > capacity


def test_each_bucket_is_one_file_with_disjoint_key_range_despite_skew(standard_spark):
    text_col = when(col("id") % 3 == 0, "crowd").otherwise(
        (col("id") % 2000).cast("string")
    )
    docs_df = standard_spark.range(6000).select(
        col("id").alias("doc_id"), text_col.alias("text")
    )
    index = build_index(docs_df, HashIndexConfig(bucket_bytes=10_000))
    agg_exprs = F.min("key"), F.max("key"), count_distinct("bucket"), count("*")
    entries_df = index.entries.withColumn("file", input_file_name())
    file_stats = sorted(
        row[1:] for row in entries_df.groupBy("file").agg(*agg_exprs).collect()
    )
    assert len(file_stats) == len(set(index.directory.buckets)) > 10
    assert all(
        previous[1] < current[0]
        for previous, current in zip(file_stats, file_stats[1:])
    )
    assert all(
        bucket_count == 1 and row_count < 200
        for _, _, bucket_count, row_count in file_stats
    )
    assert index.entries.filter("text IS NOT NULL OR link > 1").isEmpty()


def test_handles_null_ids_duplicate_rows_and_column_conflicts(spark):
    rows = [
        (None, "a"),
        (5, "a"),
        (None, "b"),
        (2, "c"),
        (2, "c"),
        (3, "c"),
        (3, "d"),
        (4, "d"),
    ]
    conflicting_columns = dict.fromkeys(
        ["id", "key", "kept", "keep_id", "bucket", "listed_value"], lit("mine")
    )
    docs_df = table(spark, rows, "doc_id bigint, text string").withColumns(
        conflicting_columns
    )
    groups_df = find_exact_duplicates(docs_df)
    expected = [
        (None, 5, 2, False),
        (5, 5, 2, True),
        (None, None, 1, True),
        (3, 2, 3, False),
    ]
    expected += [(2, 2, 3, True), (2, 2, 3, True), (3, 3, 2, True), (4, 3, 2, False)]
    assert sorted((row[:4] for row in groups_df.collect()), key=str) == sorted(
        expected, key=str
    )
    deduplicated_df = drop_exact_duplicates(docs_df, groups_df)
    assert deduplicated_df.columns == docs_df.columns
    assert [row[:2] for row in docs_df.exceptAll(deduplicated_df).collect()] == [
        (4, "d")
    ]


def test_empty_input_returns_no_groups(spark):
    assert find_exact_duplicates(make_documents_df(spark, [])).collect() == []
