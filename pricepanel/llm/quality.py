"""A quality classifier: logistic regression on hashed word n-grams.

It is fitted with per-coordinate follow-the-regularised-leader (FTRL) updates (McMahan et al., "Ad
Click Prediction: a View from the Trenches", 2013) and scores a text with one sparse dot product.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, broadcast, col, lit, xxhash64

from pricepanel.llm.batches import apply_per_text
from pricepanel.llm.text import (
    OTHER,
    code_points,
    classify_code_points,
    ngram_hashes,
    mix64,
    unique_counts,
    word_bounds,
    word_hashes,
)
from pricepanel.sources.staging import stage_result, temporary_staging


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for training the quality model.

    ``max_examples`` caps the number of labelled training documents, and ``2 ** hash_bits`` is the
    number of feature buckets. ``alpha`` and ``beta`` set the per-coordinate learning rate; ``l1``
    and ``l2`` are the regularisation strengths.
    """

    max_examples: int = 10_000
    hash_bits: int = 20
    epochs: int = 3
    alpha: float = 1.0
    beta: float = 0.1
    l1: float = 0.02
    l2: float = 0.01
    seed: int = 0


@dataclass(frozen=True, eq=False)
class QualityModel:
    """Logistic regression model with one weight per hash bucket, followed by the intercept."""

    weights: np.ndarray
    hash_bits: int

    def score(self, text: Column) -> Column:
        """Return the probability that a whole text has label 1. Null and blank texts score equally."""

        def predict_proba(doc_text: str) -> float:
            indices, values = extract_text_features(doc_text, self.hash_bits)
            return float(_sigmoid(self.weights[indices].astype(np.float64) @ values))

        return apply_per_text(predict_proba, "double", text)


def classify_quality(
    docs: DataFrame, model: QualityModel, text_col: str = "text"
) -> DataFrame:
    """Add or replace the ``score`` and ``predicted`` (1 if ``score >= 0.5``) columns."""
    scored_df = docs.withColumn("score", model.score(col(text_col)))
    return scored_df.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    config: TrainingConfig = TrainingConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
) -> QualityModel:
    """Train a model on at most ``max_examples`` labelled documents, sampled by id hash.

    Features are extracted in parallel; the updates are sequential and run in one task over the
    bounded sample. Labels other than 0 and 1, and labels with no matching document, are ignored.
    Rows are deduplicated and conflicting labels are averaged. With no labels, all scores are 0.5.
    """
    texts_df = docs.select(col(id_col).alias("id"), col(text_col).alias("text"))
    labels_df = labels.select(col(id_col).alias("id"), col(label_col).alias("label"))
    sort_key = xxhash64(lit(config.seed), "id").alias("order")
    sampled_labels_df = (
        labels_df.filter(col("label").isin(0, 1))
        .groupBy("id")
        .agg(avg("label").alias("label"))
        .join(texts_df.select("id").distinct(), "id")
        .orderBy(sort_key, "id")
        .limit(config.max_examples)
    )
    features = apply_per_text(
        lambda text: extract_text_features(text, config.hash_bits),
        "struct<index: array<int>, value: array<float>>",
        col("text"),
    )
    with temporary_staging(docs.sparkSession):
        broadcast_labels_df = broadcast(
            stage_result(sampled_labels_df, "chosen_labels")
        )
        examples_df = (
            texts_df.join(broadcast_labels_df, "id")
            .distinct()
            .withColumn("features", features)
        )
        sparse_weights = (
            examples_df.select(sort_key, "label", "features.*")
            .repartition(1)
            .sortWithinPartitions("order", "index")
            .mapInArrow(
                lambda batches: _train_weights(batches, config),
                "index long, weight double",
            )
            .toArrow()
        )
    weights = np.zeros((1 << config.hash_bits) + 1, np.float32)
    weights[sparse_weights["index"].to_numpy()] = sparse_weights["weight"].to_numpy()
    return QualityModel(weights, config.hash_bits)


def extract_text_features(text: str, hash_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Return sparse indices and values: L2-normalised square-root counts, then the intercept.

    Features are hashed unigrams and bigrams of words and word shapes. Shapes let the model
    generalise patterns such as all caps, symbols and repetition to unseen words.
    """
    words = word_hashes(text)
    shapes = _hash_word_shapes(text, words)
    ngrams = np.concatenate(
        [words, ngram_hashes(words, 2), shapes, ngram_hashes(shapes, 2)]
    )
    indices, counts = unique_counts((ngrams >> 64 - hash_bits).astype(np.int32))
    values = np.sqrt(counts / len(ngrams), dtype=np.float32)
    return np.append(indices, np.int32(1 << hash_bits)), np.append(
        values, np.float32(1)
    )


def _hash_word_shapes(text: str, words: np.ndarray) -> np.ndarray:
    """Hash each word's first and last character classes and whether it repeats the previous word."""
    codes = code_points(text)
    starts, ends = word_bounds(codes)
    shapes = np.zeros(len(words), np.uint64)
    shapes[1:] = words[1:] == words[:-1]
    for boundary_codes in (codes[starts], codes[ends - 1]):
        char_classes = classify_code_points(boundary_codes)
        shapes = shapes << 24 | np.where(
            char_classes == OTHER, boundary_codes << 3, char_classes
        )
    return mix64(shapes)


def _train_weights(
    batches: Iterator[pa.RecordBatch], config: TrainingConfig
) -> Iterator[pa.RecordBatch]:
    """Run FTRL updates over the examples in input order, and yield the non-zero weights."""
    examples = [
        (indices.values.to_numpy(), values.values.to_numpy(), label.as_py())
        for batch in batches
        for indices, values, label in zip(
            batch["index"], batch["value"], batch["label"]
        )
    ]

    def compute_weights(grad_sum: np.ndarray, grad_norm: np.ndarray) -> np.ndarray:
        """Return the weights that minimise the cumulative regularised loss."""
        soft_thresholded = np.clip(grad_sum, -config.l1, config.l1) - grad_sum
        return soft_thresholded / ((config.beta + grad_norm) / config.alpha + config.l2)

    # Per bucket: the adjusted sum of the gradients (z in the paper) and their L2 norm (sqrt(n)).
    grad_sums, grad_norms = np.zeros((2, (1 << config.hash_bits) + 1))
    for indices, values, label in examples * config.epochs:
        grad_sum, grad_norm = grad_sums[indices], grad_norms[indices]
        weights = compute_weights(grad_sum, grad_norm)
        gradient = (_sigmoid(weights @ values) - label) * values
        new_grad_norm = np.sqrt(grad_norm**2 + gradient**2)
        grad_sums[indices] = (
            grad_sum + gradient - (new_grad_norm - grad_norm) / config.alpha * weights
        )
        grad_norms[indices] = new_grad_norm

    weights = compute_weights(grad_sums, grad_norms)
    nonzero_idx = np.flatnonzero(weights)
    yield pa.record_batch({"index": nonzero_idx, "weight": weights[nonzero_idx]})


def _sigmoid(margin: float) -> float:
    return 0.5 + 0.5 * np.tanh(margin / 2)
