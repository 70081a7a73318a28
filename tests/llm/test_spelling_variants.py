"""Test spelling variant detection against a brute-force comparison of all word pairs."""

import random
import string
from itertools import combinations

import pytest
from pyspark.sql.functions import col, explode, length, lit

from pricepanel.llm.spelling_variants import (
    BloomFilterConfig,
    ascii_lower,
    extract_letter_runs,
    find_near_pairs,
    find_candidate_pairs,
    find_spelling_variants,
    count_words,
)
from tests.llm.corpus import make_documents_df, table, random_words

SCHEMA = "word string, n bigint"


def is_one_edit_apart(left: str, right: str) -> bool:
    shorter, longer = sorted((left, right), key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(shorter, longer)) == 1
    deletions = (longer[:i] + longer[i + 1 :] for i in range(len(longer)))
    return len(longer) - len(shorter) == 1 and shorter in deletions


def brute_force_spelling_variants(counts: dict[str, int]) -> list[tuple]:
    neighbors = {word: [] for word in counts}
    for left, right in combinations(counts, 2):
        if is_one_edit_apart(left, right):
            neighbors[left].append(right)
            neighbors[right].append(left)
    top_neighbors = {
        word: min(neighbors[word], key=lambda w: (-counts[w], w))
        for word in counts
        if neighbors[word]
    }
    preferred_forms = {
        word: form
        for word, form in top_neighbors.items()
        if counts[form] >= 10 * counts[word]
    }

    def find_root(word: str) -> str:
        return find_root(preferred_forms[word]) if word in preferred_forms else word

    return sorted(
        (
            word,
            preferred_forms.get(word),
            find_root(word),
            n,
            len(neighbors[word]),
            counts.get(preferred_forms.get(word)),
        )
        for word, n in counts.items()
    )


@pytest.mark.parametrize(
    "probing",
    [
        BloomFilterConfig(),
        BloomFilterConfig(bits_per_word=0.1),
        BloomFilterConfig(max_bytes=512),
    ],
    ids=["usual", "filters that pass all", "several broadcasts"],
)
def test_variants_match_brute_force_for_any_bloom_filter_config(spark, probing):
    rng = random.Random(1)
    characters = "aab\0é\N{GRINNING FACE}\N{REPLACEMENT CHARACTER}"
    words = ["".join(rng.choices(characters, k=rng.randint(1, 6))) for _ in range(1200)]
    words += [
        "x" * size + suffix for size in (62, 63, 64, 65, 3000) for suffix in ("", "y")
    ]
    counts = {word: rng.choice([1, 9, 10, 100, 1000]) for word in words}
    variants_df = find_spelling_variants(
        table(spark, list(counts.items()), SCHEMA), probing=probing
    )
    assert sorted(variants_df.collect()) == brute_force_spelling_variants(counts)


def test_resolves_long_variant_chain_to_root(spark):
    counts = {"z" * (30 - step): 10**step for step in range(17)}
    actual = find_spelling_variants(
        table(spark, list(counts.items()), SCHEMA)
    ).collect()
    assert {row.root for row in actual} == {"z" * 14} and sorted(
        actual
    ) == brute_force_spelling_variants(counts)


def test_bloom_filters_prune_candidates_and_join_removes_false_positives(spark):
    words = {"".join(random_words(3, seed)) for seed in range(5000)}
    vocabulary_df = table(spark, [(word, 1) for word in words], SCHEMA)
    candidates = find_candidate_pairs(vocabulary_df).collect()
    confirmed = find_near_pairs(vocabulary_df).collect()
    assert (
        len(confirmed)
        == sum(row.other in words for row in candidates)
        < len(candidates)
    )
    assert len(candidates) < len(words) / 5


def test_very_long_word_yields_no_false_positive_candidates(spark):
    rng = random.Random(2)
    sizes = [40_000, *[70] * 2000]
    long_word, *other_words = (
        "".join(rng.choices(string.ascii_lowercase, k=size)) for size in sizes
    )
    vocabulary_df = table(
        spark, [(word, 1) for word in (long_word, long_word[1:], *other_words)], SCHEMA
    )
    lengths_df = find_candidate_pairs(vocabulary_df).select(
        length("word"), length("other")
    )
    assert lengths_df.collect() == [(40_000, 39_999)]


def test_extracts_maximal_letter_runs_and_lowercases_only_ascii(spark):
    texts = [
        None,
        "",
        "ÉCOLIER Écolier écolier écolier, short short",
        "WORDING1wording×ā once",
    ]
    runs_df = make_documents_df(spark, texts).select(
        explode(extract_letter_runs(col("text"))).alias("run")
    )
    counts_df = count_words(
        runs_df.select(ascii_lower(col("run")).alias("word")), min_count=1
    )
    assert dict(counts_df.collect()) == {
        "Écolier": 2,
        "écolier": 2,
        "wording": 1,
        "wording×": 1,
    }


def test_handles_invalid_rows_duplicates_ties_and_column_collisions(spark):
    rows = [
        (None, 5),
        ("", 5),
        ("cut", None),
        ("cit", 0),
        ("cat", 1),
        ("cot", 10),
        ("bat", 5),
    ]
    extra_columns = dict.fromkeys(["form", "root", "other", "n_near"], lit("mine"))
    vocabulary_df = table(spark, [*rows, rows[-1]], SCHEMA).withColumns(extra_columns)
    assert sorted(find_spelling_variants(vocabulary_df).collect()) == [
        ("bat", None, "bat", 10, 1, None),
        ("cat", "bat", "bat", 1, 2, 10),
        ("cot", None, "cot", 10, 1, None),
    ]
    assert find_spelling_variants(table(spark, [], SCHEMA)).collect() == []
