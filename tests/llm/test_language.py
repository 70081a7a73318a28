"""Test language identification on held-out texts in synthetic languages."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit

from pricepanel.llm.language import fit_language_model, identify_languages
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_id, make_documents_df, table

SYLLABLES = {
    "soft": "la le li lo mi ma na ne sa si ra",
    "hard": "kr tz ach pf st ung ck br ter",
    "hard in another script": "кр тц ах пф ст унг бр тер",
    "unseen": "wy zx qu ju vo dy ja ma ter",
}
TRAINING_SCHEMA = "text string, lang string"


def generate_language_text(style: str, num_words: int, seed: int) -> str:
    rng = random.Random(seed)
    syllables = SYLLABLES[style].split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    )


@pytest.fixture(scope="module")
def training(spark):
    styles = ["soft", "hard", "hard in another script"]
    rows = [
        (generate_language_text(s, 2 + n, seed=n), s.split()[0])
        for s in styles
        for n in range(80)
    ]
    mislabelled_rows = [
        (generate_language_text("soft", 200, seed=n), "hard") for n in range(25)
    ]
    edge_case_rows = [(None, "soft"), ("12", "digits"), ("text", None)]
    return table(spark, rows + mislabelled_rows + edge_case_rows, TRAINING_SCHEMA)


@pytest.fixture(scope="module")
def model(training):
    return fit_language_model(training, texts_per_language=100)


def test_identifies_held_out_texts_across_lengths_and_scripts(spark, model):
    cases = [
        (style, count) for style in list(SYLLABLES)[:3] for count in (4, 30, 30_000)
    ]
    docs_df = make_documents_df(
        spark, [generate_language_text(*case, seed=999) for case in cases]
    )
    expected = {doc_id: style.split()[0] for doc_id, (style, _) in enumerate(cases)}
    assert collect_by_id(identify_languages(docs_df, model), "lang_pred") == expected
    assert (
        set(model.languages) == {"soft", "hard"} and model.languages.count("hard") > 1
    )


def test_unknown_language_is_rejected_by_distance(spark, model):
    (row,) = identify_languages(
        make_documents_df(spark, [generate_language_text("unseen", 80, seed=1)]), model
    ).collect()
    assert row.rejected and row.lang_pred == "und" != row.nearest_lang and row.score > 0


def test_model_is_independent_of_partitioning(training, model):
    refit_model = fit_language_model(training.repartition(3), texts_per_language=100)
    assert np.array_equal(refit_model.centroids.weight, model.centroids.weight)
    assert np.array_equal(refit_model.usual, model.usual)


def test_handles_edge_cases_duplicate_rows_and_column_conflicts(spark, model):
    docs_df = make_documents_df(spark, EDGE_CASE_TEXTS).withColumns(
        {"score": lit("x"), "lang_pred": lit(1)}
    )
    rows = identify_languages(docs_df.union(docs_df), model).collect()
    assert len(rows) == 20 and all(0 <= row.score <= 1 for row in rows)
    assert {row.doc_id for row in rows if row.nearest_lang == "und"} == {0, 1, 2, 5}


def test_scores_match_cosine_similarity_and_ties_break_alphabetically(spark):
    samples = {"b": "la mama", "c": "ach ter ster", "a": "la mama"}

    def count_ngrams(text: str) -> Counter:
        padded = f" {text} "
        return Counter(
            padded[i : i + n] for n in (1, 2, 3) for i in range(len(padded) - n + 1)
        )

    def compute_tfidf(text: str) -> dict[str, float]:
        doc_freqs = {
            ngram: sum(ngram in count_ngrams(sample) for sample in samples.values())
            for ngram in count_ngrams(text)
        }
        idf = {
            ngram: 1 + math.log(4 / (1 + doc_freq))
            for ngram, doc_freq in doc_freqs.items()
        }
        weights = {
            ngram: (1 + math.log(tf)) * idf[ngram]
            for ngram, tf in count_ngrams(text).items()
        }
        return {
            ngram: weight / math.hypot(*weights.values())
            for ngram, weight in weights.items()
        }

    def cosine_similarity(left: str, right: str) -> float:
        return sum(
            weight * compute_tfidf(right).get(ngram, 0)
            for ngram, weight in compute_tfidf(left).items()
        )

    texts = ["mala", "stach", "la ter ma"]
    model = fit_language_model(
        table(spark, [(text, lang) for lang, text in samples.items()], TRAINING_SCHEMA)
    )
    for row in identify_languages(make_documents_df(spark, texts), model).collect():
        expected_lang = max(
            sorted(samples), key=lambda lang: cosine_similarity(row.text, samples[lang])
        )
        assert row.nearest_lang == expected_lang
        assert row.score == pytest.approx(
            cosine_similarity(row.text, samples[expected_lang]), rel=1e-5
        )


def test_model_size_is_bounded_with_300_languages(spark):
    def generate_text(language: int, seed: int) -> str:
        alphabet = [chr(0x4E00 + 3 * language + offset) for offset in range(6)]
        return "".join(random.Random(seed).choices([*alphabet, " "], k=200))

    rows = [
        (generate_text(language, seed), str(language))
        for language in range(300)
        for seed in (1, 2)
    ]
    model = fit_language_model(table(spark, rows, TRAINING_SCHEMA), max_weights=60_000)
    docs_df = make_documents_df(
        spark, [generate_text(language, seed=3) for language in range(300)]
    )
    assert collect_by_id(identify_languages(docs_df, model), "nearest_lang") == {
        n: str(n) for n in range(300)
    }
    assert len(model.centroids.weight) <= 60_000


def test_empty_model_predicts_undetermined_language(spark):
    empty_model = fit_language_model(table(spark, [], TRAINING_SCHEMA))
    assert collect_by_id(
        identify_languages(make_documents_df(spark, ["text"]), empty_model), "lang_pred"
    ) == {0: "und"}
    assert identify_languages(make_documents_df(spark, []), empty_model).collect() == []
