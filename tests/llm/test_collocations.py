"""Test collocation mining against a brute-force phrase count."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from pricepanel.llm import collocations
from pricepanel.llm.collocations import (
    CollocationConfig,
    count_phrases,
    mine_collocations,
)
from pricepanel.llm.double_array import ROOT, DoubleArray
from pricepanel.llm.phrase_candidates import FrequentBuckets, hash_texts
from tests.llm.corpus import EDGE_CASE_TEXTS, random_text, table

SCHEMA = "lang string, text string"
PHRASE_KEY = ["lang", "phrase"]
KEYS_STRATEGY = st.lists(
    st.lists(st.integers(0, 300), min_size=1, max_size=3).map(tuple), min_size=1
)


def count_all_phrases(rows: list[tuple], max_words: int) -> dict[str, Counter]:
    counts = defaultdict(Counter)
    for lang, text in rows:
        for segment in re.split(
            r"[.,;:!?\x0A-\x0D]", (text or "").encode().lower().decode()
        ):
            words = tuple(re.findall(r"[^\x20\x09]+", segment))
            for size in range(1, max_words + 1):
                ngrams = (words[i : i + size] for i in range(len(words) - size + 1))
                counts["und" if lang is None else lang].update(ngrams)
    return counts


def reference_collocations(rows: list[tuple], config: CollocationConfig) -> list[tuple]:
    result = []
    for lang, freq in count_all_phrases(rows, config.max_words).items():
        n = sum(count for words, count in freq.items() if len(words) == 1)
        candidates = [
            words
            for words in freq
            if len(words) > 1 and freq[words] >= config.min_count
        ]
        subsumed = {
            longer[i : i + size]
            for longer in candidates
            for size in range(2, len(longer))
            for i in range(len(longer) - size + 1)
            if 100 * freq[longer]
            >= config.absorbed_percent * freq[longer[i : i + size]]
        }
        scored = []
        for words in set(candidates) - subsumed:
            splits = range(1, len(words))
            score, k = min(
                (1000 * freq[words] * n // (freq[words[:k]] * freq[words[k:]]), k)
                for k in splits
            )
            scored.append(
                (
                    " ".join(words),
                    freq[words],
                    freq[words[:k]],
                    freq[words[k:]],
                    n,
                    score,
                )
            )
        scored.sort(key=lambda row: (-row[-1], -row[1], row[0].encode()))
        result += [
            (lang, i + 1, *row) for i, row in enumerate(scored[: config.per_language])
        ]
    return sorted(result)


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(1)
    words = [
        "the",
        "The",
        "of",
        "É",
        "é",
        "en",
        "\N{GRINNING FACE}",
        "a-b",
        "new york city",
        "x",
    ]
    separators = [" "] * 30 + ["  ", "\t", "\N{NO-BREAK SPACE}", *".,;:!?\n\v\f\r"]

    def generate_text() -> str:
        return "".join(
            rng.choice(words) + rng.choice(separators) for _ in range(rng.randrange(80))
        )

    random_rows = [
        (rng.choice(["en", "en", "fr", "", None, "und"]), generate_text())
        for _ in range(300)
    ]
    edge_case_rows = [("odd", text) for text in EDGE_CASE_TEXTS * 5]
    return [*random_rows, *edge_case_rows, ("fr", "ha " * 50_000), ("rare", "a b")]


@pytest.mark.parametrize(
    "mining",
    [
        CollocationConfig(min_count=4),
        CollocationConfig(min_count=4, witnesses=1),
        CollocationConfig(
            max_words=3, min_count=1, absorbed_percent=60, per_language=25
        ),
        CollocationConfig(min_count=5, trie_bytes=25_000),
    ],
    ids=["usual", "too few witnesses", "other rules", "several tries"],
)
def test_collocations_match_reference(spark, rows, mining):
    conflicting_columns = dict.fromkeys(
        ["phrase", "a", "n", "rank", "score", "tokens"], lit("mine")
    )
    result_df = mine_collocations(
        table(spark, rows, SCHEMA).withColumns(conflicting_columns), mining
    )
    assert sorted(result_df.collect()) == reference_collocations(rows, mining)


def test_residual_bucket_counts_recover_phrases_missed_in_first_pass(spark):
    rows = [
        ("en", f"{random_text(200, seed)} {random_text(6, seed % 10)}")
        for seed in range(10, 210)
    ]
    texts_df = table(spark, rows, SCHEMA)
    buckets = FrequentBuckets.of(hash_texts(texts_df), max_words=5, min_count=20)
    likely_df = buckets.likely_phrases(texts_df, witnesses=1)
    counts_df = likely_df.join(
        count_phrases(texts_df, likely_df.select(PHRASE_KEY), 1 << 20), PHRASE_KEY
    )
    remaining_df = buckets.other_phrases(texts_df, counts_df)
    first_pass, second_pass = (
        {row.phrase for row in df.collect()} for df in (likely_df, remaining_df)
    )

    counts = count_all_phrases(rows, 5)["en"]
    frequent = {
        " ".join(words)
        for words, count in counts.items()
        if count >= 20 and len(words) > 1
    }
    assert frequent - first_pass and frequent <= first_pass | second_pass
    assert len(first_pass) + len(second_pass) < 2 * len(frequent)


@settings(deadline=None)
@given(KEYS_STRATEGY, KEYS_STRATEGY)
def test_trie_accepts_exactly_the_key_prefixes(keys, probe_keys):
    padded = np.array([[*key, 0, 0][:3] for key in keys])
    trie, accepting_states = DoubleArray.build(
        padded, np.array(list(map(len, keys))), 301
    )
    assert len(set(accepting_states)) == len(set(keys))
    for key in keys + probe_keys:
        states = np.array([ROOT])
        for symbol in key:
            _, states = trie.advance(states, np.full(len(states), symbol))
        assert len(states) == any(stored_key[: len(key)] == key for stored_key in keys)
        assert key not in keys or states[0] == accepting_states[keys.index(key)]


def test_scores_are_exact_beyond_64_bits(spark):
    phrase_count = 10**12 + 1
    left_count = 3 * 10**12 + 7
    right_count = 10**13 - 1
    total_words = 10**15 + 3
    counts = [
        ("en", "x y", phrase_count),
        ("en", "x", left_count),
        ("en", "y", right_count),
    ]
    counts = table(spark, counts, "lang string, phrase string, a bigint")
    totals_df = table(spark, [("en", total_words)], "lang string, n bigint")
    scored_df = collocations._score_weakest_splits(
        collocations._drop_subsumed_phrases(counts, 100), counts, totals_df
    )
    assert scored_df.first().score == 1000 * phrase_count * total_words // (
        left_count * right_count
    )


@pytest.mark.parametrize(
    "texts", [[], [None, "", "only once"]], ids=["empty", "nothing frequent"]
)
def test_returns_no_rows_without_candidates(spark, texts):
    assert (
        mine_collocations(
            table(spark, [("en", text) for text in texts], SCHEMA)
        ).collect()
        == []
    )
