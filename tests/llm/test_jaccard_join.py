"""Test the Chosen Path similarity join against a brute-force pairwise comparison."""

import random
from itertools import combinations

import pytest
from pyspark.sql.functions import col, lit

from pricepanel.llm import chosen_path, exact_links, sieve
from pricepanel.llm.chosen_path import SimilaritySearchConfig
from pricepanel.llm.exact_links import VerificationConfig
from pricepanel.llm.jaccard_join import drop_near_duplicates, jaccard_join
from pricepanel.llm.sieve import MAX_BITS, might_contain
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    get_physical_plan,
    random_text,
    table,
    random_chinese_text,
    random_words,
)
from tests.support import collect_sorted_tuples, written_plans


def brute_force_jaccard_join(texts: list[str]) -> list[tuple]:
    tokenised = [text.lower().split() for text in texts]
    shingles = [
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        for words in tokenised
    ]
    class_ids, link_counts = list(range(len(texts))), [0] * len(texts)
    for a, b in combinations(range(len(texts)), 2):
        if 5 * len(shingles[a] & shingles[b]) >= 4 * len(shingles[a] | shingles[b]):
            link_counts[a], link_counts[b] = link_counts[a] + 1, link_counts[b] + 1
            min_id, max_id = sorted((class_ids[a], class_ids[b]))
            class_ids = [
                min_id if class_id == max_id else class_id for class_id in class_ids
            ]
    return list(zip(range(len(texts)), class_ids, link_counts))


def apply_random_edits(words: list[str], num_edits: int, rng: random.Random) -> str:
    edited = list(words)
    for i in rng.sample(range(len(edited)), num_edits):
        edited[i] = f"edit{rng.random()}"
    return " ".join(edited)


@pytest.fixture
def rows_through(monkeypatch):
    """Spy on a module's function and record the output row count of each call."""

    def spy_on(module, name: str) -> list[int]:
        original, row_counts = getattr(module, name), []

        def record_row_count(*args):
            row_counts.append((df := original(*args)).count())
            return df

        monkeypatch.setattr(module, name, record_row_count)
        return row_counts

    return spy_on


@pytest.mark.parametrize("count_links", [True, False])
def test_classes_and_link_counts_are_exact(spark, count_links):
    rng = random.Random(1)
    chain_words = random_words(400, seed=2)
    large_cluster = [
        apply_random_edits(random_words(150, seed=1), rng.randint(0, 4), rng)
        for _ in range(160)
    ]
    chain = [" ".join(chain_words[i : i + 200]) for i in range(0, 200, 15)]
    templated = [
        f"{random_text(60, seed=3)} {random_text(25, seed=100 + n)}" for n in range(60)
    ]
    pairs = [
        apply_random_edits(random_words(90, seed=200 + n // 2), n % 3, rng)
        for n in range(80)
    ]
    threshold_cases = [
        random_text(54, seed=4),
        random_text(44, seed=4),
        random_text(54, seed=5),
        random_text(43, seed=5),
    ]
    texts = large_cluster + chain + templated + pairs + threshold_cases
    rng.shuffle(texts)
    options = {
        "checking": VerificationConfig(small_group=10, block_sets=40),
        "count_links": count_links,
    }
    classes_df = jaccard_join(
        make_documents_df(spark, texts),
        SimilaritySearchConfig(bucket_limit=8),
        **options,
    )
    assert sorted(classes_df.collect()) == [
        row[: 2 + count_links] for row in brute_force_jaccard_join(texts)
    ]


def test_near_identical_and_templated_documents_skip_pairwise_comparison(
    spark, rows_through
):
    rng = random.Random(1)
    near_duplicates = [
        apply_random_edits(random_words(150, seed=1), 1, rng) for _ in range(600)
    ] * 2
    templated = [
        f"{random_text(200, seed=2)} {random_text(32, seed=100 + n)}"
        for n in range(600)
    ]
    tile_counts = rows_through(exact_links, "_tiles")
    split_counts = rows_through(chosen_path, "_split")
    actual = sorted(
        jaccard_join(make_documents_df(spark, near_duplicates + templated)).collect()
    )
    assert actual == [(n, 0, 1199) if n < 1200 else (n, n, 0) for n in range(1800)]
    assert tile_counts == [0] and split_counts[1:] == [0]


@pytest.mark.parametrize("count_links", [True, False])
def test_tile_count_scales_linearly_with_loosely_similar_documents(
    standard_spark, rows_through, count_links
):
    rng = random.Random(1)
    original = random_words(300, seed=1)
    texts = [apply_random_edits(original, 4, rng) for _ in range(4000)]
    tile_counts = rows_through(exact_links, "_tiles")
    for size in (1000, 4000):
        jaccard_join(
            make_documents_df(standard_spark, texts[:size]), count_links=count_links
        )
    assert tile_counts[1] <= 4.2 * tile_counts[0] <= 4.2 * 2000 * count_links


def test_near_duplicates_without_spaces_are_linked(spark):
    text = random_chinese_text(500, seed=1)
    docs_df = make_documents_df(
        spark, [text, f"{text[:250]}改{text[251:]}", random_chinese_text(500, seed=2)]
    )
    assert sorted(jaccard_join(docs_df).collect()) == [(0, 0, 1), (1, 0, 1), (2, 2, 0)]


@pytest.mark.parametrize("recall", [0.6, 0.99])
def test_pairs_at_threshold_meet_target_recall(spark, recall):
    texts = [random_text(count, seed) for seed in range(500) for count in (54, 44)]
    classes_df = jaccard_join(
        make_documents_df(spark, texts), SimilaritySearchConfig(recall=recall)
    )
    assert classes_df.filter("n_links = 1").count() >= recall * len(texts)


def test_higher_recall_requires_more_runs():
    assert (
        SimilaritySearchConfig(threshold=1).runs
        == 1
        < SimilaritySearchConfig(recall=0.9).runs
        < SimilaritySearchConfig().runs
    )
    with pytest.raises(ValueError):
        SimilaritySearchConfig(threshold=0.1)


def test_handles_edge_cases_duplicate_rows_and_column_conflicts(spark):
    long_text = random_text(50_000, seed=1)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *[
            (20, "TWO\nwords"),
            (21, None),
            (None, "a"),
            (22, long_text),
            (22, long_text),
        ],
        *[(23, f"{long_text} more"), (24, "one text"), (24, "another text")],
    ]
    conflicting_columns = dict.fromkeys(
        ["id", "class_id", "digest", "listed_value"], lit("mine")
    )
    docs_df = table(spark, rows, "doc_id bigint, text string").withColumns(
        conflicting_columns
    )
    classes_df = jaccard_join(docs_df)
    linked = {(4, 4, 1), (20, 4, 1), (22, 22, 1), (23, 22, 1)}
    singletons = {(n, n, 0) for n in (0, 1, 2, 3, 5, 6, 7, 8, 9, 21, 24)}
    assert sorted(classes_df.collect()) == sorted(linked | singletons)
    deduplicated_df = drop_near_duplicates(docs_df, classes_df)
    assert deduplicated_df.columns == docs_df.columns
    assert {row.doc_id for row in docs_df.exceptAll(deduplicated_df).collect()} == {
        20,
        23,
    }


@pytest.mark.parametrize("max_bits, most_passed", [(MAX_BITS, 1400), (64, 10_000)])
def test_membership_filter_has_no_false_negatives_even_when_saturated(
    spark, max_bits, most_passed
):
    keys_df = spark.range(0, 10_000, 10)
    matches = (
        spark.range(10_000).filter(might_contain(keys_df, "id", max_bits)).collect()
    )
    assert set(keys_df.collect()) <= set(matches) and len(matches) <= most_passed


@pytest.mark.parametrize(("max_bits", "scans"), [(MAX_BITS, 2), (8, 1)])
def test_sparse_lookup_scans_twice_only_when_filter_is_selective(
    spark, monkeypatch, max_bits, scans
):
    monkeypatch.setattr(sieve, "MAX_BITS", max_bits)
    lookup_df = spark.range(0, 50, 10).selectExpr("id", "-id")
    result_df, _ = sieve.add_sparse_lookup_column(spark.range(50), col("id"), lookup_df)
    assert sorted(result_df.collect()) == [
        (n, None if n % 10 else -n) for n in range(50)
    ]
    assert get_physical_plan(result_df).count("Range (0, 50, step=1,") == scans


def test_empty_input_returns_no_classes(spark):
    assert jaccard_join(make_documents_df(spark, [])).collect() == []


def test_per_set_and_per_bucket_tables_are_not_broadcast(spark):
    rng = random.Random(3)
    original = [f"word{n}" for n in range(200)]
    texts = [apply_random_edits(original, n % 5, rng) for n in range(12)]
    docs_df = spark.createDataFrame(enumerate(texts), "doc_id long, text string")
    with written_plans() as plans:
        assert collect_sorted_tuples(jaccard_join(docs_df)) == brute_force_jaccard_join(
            texts
        )
    for name in ("sets", "buckets", "links", "candidates", "texts", "classes"):
        assert "BroadcastExchange" not in plans[name], name
