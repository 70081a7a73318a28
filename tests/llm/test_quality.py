"""Test the quality classifier on held-out texts and against a reference FTRL implementation."""

import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import lit, xxhash64

from pricepanel.llm.quality import (
    TrainingConfig,
    classify_quality,
    fit_quality_model,
    extract_text_features,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    table,
    random_words,
)

LABELS_SCHEMA = "doc_id bigint, quality int"


def sample_text(number: int) -> str:
    # Every fourth text is a synthetic low-quality example.
    words = random_words(20 + number % 90, seed=number)
    low_quality_texts = [
        " | ".join(words),
        "!! ".join(words).upper(),
        " ".join(words[:1] * 50),
    ]
    return " ".join(words) if number % 4 else low_quality_texts[number % 3]


@pytest.fixture(scope="module")
def corpus(spark):
    labels_df = table(
        spark, [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(200)], LABELS_SCHEMA
    )
    return make_documents_df(spark, map(sample_text, range(400))), labels_df


def test_classifies_held_out_texts_correctly(corpus):
    docs_df, labels_df = corpus
    predictions = collect_by_id(
        classify_quality(docs_df, fit_quality_model(docs_df, labels_df)), "predicted"
    )
    assert predictions == {doc_id: int(doc_id % 4 > 0) for doc_id in range(400)}


def test_weights_match_reference_ftrl_on_capped_sample(corpus):
    docs_df, labels_df = corpus
    config = TrainingConfig(max_examples=25, hash_bits=10, epochs=2)
    sampled_labels = labels_df.orderBy(xxhash64(lit(config.seed), "doc_id")).take(
        config.max_examples
    )
    z, n = defaultdict(float), defaultdict(float)

    def compute_weight(i: int) -> float:
        soft_thresholded = math.copysign(max(abs(z[i]) - config.l1, 0), -z[i])
        return soft_thresholded / (
            (config.beta + math.sqrt(n[i])) / config.alpha + config.l2
        )

    for doc_id, label in sampled_labels * config.epochs:
        x = dict(
            zip(
                *(
                    part.tolist()
                    for part in extract_text_features(sample_text(doc_id), 10)
                )
            )
        )
        error = 1 / (1 + math.exp(-sum(compute_weight(i) * x[i] for i in x))) - label
        for i in x:
            updated_n = n[i] + (error * x[i]) ** 2
            z[i] += error * x[i] - (
                math.sqrt(updated_n) - math.sqrt(n[i])
            ) / config.alpha * compute_weight(i)
            n[i] = updated_n

    model = fit_quality_model(
        docs_df.union(docs_df).repartition(3), labels_df.union(labels_df), config
    )
    assert model.weights == pytest.approx(
        [compute_weight(i) for i in range(1025)], abs=1e-5
    )
    assert 0 < np.count_nonzero(model.weights) < 1025


def test_scores_edge_case_rows_and_ignores_invalid_labels(spark):
    docs_df = make_documents_df(spark, [*EDGE_CASE_TEXTS, "long " * 300_000])
    docs_df = docs_df.withColumns(
        dict.fromkeys(["score", "quality", "id", "order"], lit("mine"))
    )
    valid_labels = [(0, 0), (1, 1), (1, 0), (4, 1), (10, 0)]
    invalid_labels = [(None, 1), (3, None), (5, 7), (99, 0)]
    model = fit_quality_model(
        docs_df, table(spark, valid_labels + invalid_labels, LABELS_SCHEMA)
    )
    assert np.array_equal(
        model.weights,
        fit_quality_model(docs_df, table(spark, valid_labels, LABELS_SCHEMA)).weights,
    )
    rows = classify_quality(docs_df.union(docs_df), model).collect()
    assert len(rows) == 22
    assert all(
        0 < row.score < 1 and row.predicted == (row.score >= 0.5) for row in rows
    )
    assert len({row.score for row in rows if row.doc_id < 3}) == 1
    assert {row.quality for row in rows} == {"mine"}


def test_keeps_all_documents_without_labels(spark):
    model = fit_quality_model(
        make_documents_df(spark, []), table(spark, [], LABELS_SCHEMA)
    )
    assert classify_quality(make_documents_df(spark, []), model).collect() == []
    (row,) = classify_quality(make_documents_df(spark, ["any text"]), model).collect()
    assert (row.score, row.predicted) == (0.5, 1)
