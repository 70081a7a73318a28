"""Nearest-centroid language identification with several centroids per language.

Each text is represented as a normalised TF-IDF vector of hashed letter n-grams. Spherical k-means
fits several centroids per language to cover different scripts or styles. A text is rejected if it
is much farther from its nearest centroid than is typical for that language.
"""

import json
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    count_if,
    from_json,
    get,
    lit,
    when,
)

from pricepanel.functions.repeatable import deterministic_sum
from pricepanel.llm.batches import apply_per_text
from pricepanel.llm.columns import uniform_hash
from pricepanel.llm.text import (
    LETTER,
    MARK,
    code_points,
    classify_code_points,
    concat_ranges,
    unique_counts,
)
from pricepanel.operators.lookups import join_lookup
from pricepanel.sources.staging import stage_result, temporary_staging

UNDETERMINED_LANG = "und"

_NUM_BUCKETS = 1 << 16
_MAX_NGRAM_LENGTH = 3
# Multiplier for the n-gram hash: 2^32 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# A text's length band is the bit length of its distinct n-gram count.
_NUM_LENGTH_BANDS = _NUM_BUCKETS.bit_length() + 1
_CENTROID_OVERLAP_THRESHOLD = 0.95

SparseVector = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True, eq=False)
class Centroids:
    """Inverted index of sparse unit vectors; bucket ``b`` spans ``starts[b] : starts[b + 1]``."""

    starts: np.ndarray
    centroid: np.ndarray
    weight: np.ndarray
    count: int

    @classmethod
    def of(cls, vectors: list[SparseVector]) -> "Centroids":
        """Build the index by sorting the vectors' entries by bucket."""
        empty_vector = np.empty(0, np.uint32), np.empty(0, np.float32)
        index, weight = map(np.concatenate, zip(empty_vector, *vectors))
        sizes = [len(buckets) for buckets, _ in vectors]
        order = np.argsort(index, kind="stable")
        centroid_ids = np.repeat(np.arange(len(vectors), dtype=np.int32), sizes)
        starts = np.searchsorted(index[order], np.arange(_NUM_BUCKETS + 1))
        return cls(starts, centroid_ids[order], weight[order], len(vectors))

    def cosines(self, index: np.ndarray, value: np.ndarray) -> np.ndarray:
        """Return the cosine similarity between a sparse unit vector and each centroid."""
        starts = self.starts.take(index)
        stops = self.starts[1:].take(index)
        entries = concat_ranges(starts, stops)
        products = self.weight.take(entries) * np.repeat(value, stops - starts)
        return np.bincount(self.centroid.take(entries), products, self.count)


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """Nearest-centroid classifier; ``languages`` holds the label of each of the ``centroids``.

    ``usual[centroid, band]`` is the mean cosine similarity of the language's texts in that length
    band. It is tracked per band because short texts are far from every centroid.
    """

    idf: np.ndarray
    centroids: Centroids
    languages: list[str]
    usual: np.ndarray

    def nearest(self, text: str) -> tuple[int, float, int] | None:
        """Return (nearest centroid, cosine, length band), or None without letters or centroids."""
        index, value = _tf_idf(text, self.idf)
        if not len(index) or not self.languages:
            return None
        cosines = self.centroids.cosines(index, value)
        centroid = int(cosines.argmax())
        return centroid, min(float(cosines[centroid]), 1.0), len(index).bit_length()


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    min_score_ratio: float = 0.6,
    text_col: str = "text",
) -> DataFrame:
    """Add or replace the ``nearest_lang``, ``score``, ``rejected`` and ``lang_pred`` columns.

    ``score`` is the cosine similarity to the nearest centroid, with ties broken by language name.
    A text is rejected if it scores below ``min_score_ratio`` times the mean for that language and
    length. ``lang_pred`` is ``und`` for rejected texts and the nearest language otherwise. Null
    texts and texts without letters are rejected with score 0 and nearest language ``und``, as are
    all texts if the model has no languages. All rows are kept, including duplicates, and empty
    input returns no rows.
    """

    def classify(text: str) -> tuple[str, float, bool]:
        nearest = model.nearest(text)
        if nearest is None:
            return UNDETERMINED_LANG, 0.0, True
        centroid, cosine, band = nearest
        rejected = cosine < min_score_ratio * float(model.usual[centroid, band])
        return model.languages[centroid], cosine, rejected

    return_type = "struct<lang: string, score: double, rejected: boolean>"
    result = col("lang_pred")
    return docs.withColumn(
        "lang_pred", apply_per_text(classify, return_type, col(text_col))
    ).withColumns(
        {
            "lang_pred": when(result["rejected"], UNDETERMINED_LANG).otherwise(
                result["lang"]
            ),
            "nearest_lang": result["lang"],
            "score": result["score"],
            "rejected": result["rejected"],
        }
    )


def fit_language_model(
    docs: DataFrame,
    centroids_per_language: int = 4,
    texts_per_language: int = 1000,
    text_col: str = "text",
    lang_col: str = "lang",
    max_weights: int = 1 << 23,
) -> LanguageModel:
    """Fit a model on the rows that have a language label and a text with at least one letter.

    Document frequencies and mean similarities are computed over all such rows. Only clustering
    uses a sample: at most ``texts_per_language`` distinct texts per language, selected by hash.
    Any number of languages is supported. The centroids share a budget of ``max_weights`` 8-byte
    entries, which bounds the data sent to tasks; if needed, each keeps only its largest weights.
    """
    labelled = docs.select(col(lang_col).alias("lang"), col(text_col).alias("text"))
    labelled = labelled.filter(col("lang").isNotNull())
    max_centroids = centroids_per_language * max(
        labelled.select("lang").distinct().count(), 1
    )
    weights_per_centroid = max(max_weights // max_centroids, 1)
    idf = _compute_idf(labelled)

    def fit_centroids(texts: pa.Table) -> pa.Table:
        vectors = [
            _tf_idf(text, idf) for text in texts.sort_by("draw")["text"].to_pylist()
        ]
        centroids = _spherical_k_means(
            [vec for vec in vectors if len(vec[0])], centroids_per_language
        )
        sparse = [
            _sparsify_centroid(centroid, weights_per_centroid) for centroid in centroids
        ]
        columns = {
            "lang": pa.repeat(texts["lang"][0], len(sparse)),
            "index": pa.array([index for index, _ in sparse], pa.list_(pa.int32())),
            "value": pa.array([value for _, value in sparse], pa.list_(pa.float32())),
        }
        return pa.table(columns)

    with temporary_staging(docs.sparkSession):
        sample = _sample_texts(labelled, texts_per_language).groupBy("lang")
        schema = "lang string, index array<int>, value array<float>"
        languages, *entries = (
            sample.applyInArrow(fit_centroids, schema).toArrow().sort_by("lang").columns
        )
    vectors = [
        (index.values.to_numpy(), value.values.to_numpy())
        for index, value in zip(*entries)
    ]
    return _calibrate_model(idf, vectors, languages.to_pylist(), labelled)


def _count_ngrams(text: str) -> SparseVector:
    """Count lower-cased n-grams per hash bucket, collapsing runs of non-letters to one space."""
    codes = code_points(f" {text.lower()} ")
    categories = classify_code_points(codes)
    if categories.max() < LETTER:
        return unique_counts(np.empty(0, np.uint32))
    in_word = categories >= MARK
    keep_mask = np.concatenate([[True], in_word[1:] | in_word[:-1]])
    letters = (codes * in_word)[keep_mask] + np.uint32(1)
    hashes = [letters * _HASH_MULTIPLIER]
    for offset in range(1, _MAX_NGRAM_LENGTH):
        hashes.append((hashes[-1][:-1] ^ letters[offset:]) * _HASH_MULTIPLIER)
    return unique_counts(np.concatenate(hashes) // np.uint32(2**32 // _NUM_BUCKETS))


def _tf_idf(text: str, idf: np.ndarray) -> SparseVector:
    index, counts = _count_ngrams(text)
    value = (1 + np.log(counts, dtype=np.float32)) * idf.take(index)
    return index, value / np.sqrt(value @ value)


def _compute_idf(labelled: DataFrame) -> np.ndarray:
    """Compute smoothed IDF per bucket. Each task emits per-bucket counts and its document total."""

    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_freqs = np.zeros(_NUM_BUCKETS + 1, np.int64)
        for batch in batches:
            for text in batch["text"]:
                index, _ = _count_ngrams(text.as_py() or "")
                doc_freqs[index.astype(np.intp)] += 1
                doc_freqs[_NUM_BUCKETS] += len(index) > 0
        buckets = np.flatnonzero(doc_freqs)
        yield pa.record_batch({"bucket": buckets, "texts": doc_freqs[buckets]})

    partial_counts = labelled.select("text").mapInArrow(
        count_doc_freqs, "bucket long, texts long"
    )
    totals = (
        partial_counts.groupBy("bucket").agg(F.sum("texts").alias("texts")).toArrow()
    )
    doc_freqs = np.zeros(_NUM_BUCKETS + 1)
    doc_freqs[totals["bucket"].to_numpy()] = totals["texts"].to_numpy()
    return (
        1 + np.log((1 + doc_freqs[_NUM_BUCKETS]) / (1 + doc_freqs[:_NUM_BUCKETS]))
    ).astype(np.float32)


def _sample_texts(labelled: DataFrame, limit: int) -> DataFrame:
    """Sample up to ``limit`` distinct texts per language, filtering by hash before the shuffle."""
    hashed = labelled.dropna().withColumn("draw", uniform_hash("text"))
    fractions = hashed.groupBy("lang").agg(
        (limit / approx_count_distinct("draw")).alias("share")
    )
    with_fractions = join_lookup(
        hashed, stage_result(fractions, "shares"), ["lang"], "inner"
    )
    sampled = with_fractions.filter("draw < share").drop("share").distinct()
    row_number = F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
    return sampled.withColumn("place", row_number).filter(col("place") <= limit)


def _spherical_k_means(
    vectors: list[SparseVector], n_clusters: int, max_iter: int = 10
) -> np.ndarray:
    """Return unit centroids as rows. Expects shuffled vectors, as the first ones are the seeds."""
    assignments = dict(enumerate(range(min(n_clusters, len(vectors)))))
    for _ in range(max_iter):
        sums = np.zeros((n_clusters, _NUM_BUCKETS), np.float32)
        for vector_idx, cluster in assignments.items():
            index, value = vectors[vector_idx]
            sums[cluster, index] += value
        sums = sums[sums.any(axis=1)]
        centroids = sums / np.linalg.norm(sums, axis=1, keepdims=True)
        nearest = (
            int((centroids[:, index] @ value).argmax()) for index, value in vectors
        )
        previous = assignments
        assignments = dict(enumerate(nearest))
        if assignments == previous:
            break
    return centroids


def _sparsify_centroid(centroid: np.ndarray, limit: int) -> SparseVector:
    """Return a dense centroid's largest entries as a sparse unit vector."""
    index = np.argsort(-centroid, kind="stable")[
        : min(limit, np.count_nonzero(centroid))
    ]
    return index.astype(np.int32), centroid[index] / np.linalg.norm(centroid[index])


def _calibrate_model(
    idf: np.ndarray,
    vectors: list[SparseVector],
    languages: list[str],
    labelled: DataFrame,
) -> LanguageModel:
    """Compute mean cosine similarities over all labelled texts and prune unreliable centroids.

    A centroid fitted to mislabelled texts mostly matches texts in other languages, or nearly
    duplicates another language's centroid with higher support. Each language keeps at least the
    centroid with the most correctly classified texts.
    """
    model = LanguageModel(
        idf,
        Centroids.of(vectors),
        languages,
        np.zeros((len(languages), _NUM_LENGTH_BANDS)),
    )
    if not languages:
        return model
    return_type = "struct<centroid: int, cosine: double, band: int>"
    predictions = labelled.select(
        "lang", apply_per_text(model.nearest, return_type, col("text")).alias("found")
    )
    centroid_langs = from_json(lit(json.dumps(languages)), "array<string>")
    is_correct = col("lang") == get(centroid_langs, col("found.centroid"))
    correct_cosine = when(is_correct, col("found.cosine")).otherwise(0.0)
    band_stats = predictions.groupBy("found.centroid", "found.band").agg(
        F.count("*"), count_if(is_correct), deterministic_sum(correct_cosine)
    )
    n_assigned, n_correct, cosine_sums = stats = np.zeros(
        (3, len(languages), _NUM_LENGTH_BANDS)
    )
    for centroid, band, *metrics in band_stats.collect():
        if centroid is not None:
            stats[:, centroid, band] = metrics

    labels = np.array(languages, object)
    support = n_correct.sum(axis=1)
    keep_mask = 2 * support > n_assigned.sum(axis=1)
    for centroid, vector in enumerate(vectors):
        overlaps = (model.centroids.cosines(*vector) > _CENTROID_OVERLAP_THRESHOLD) & (
            labels != labels[centroid]
        )
        keep_mask[centroid] &= not np.any(support[overlaps] > support[centroid])
    mean_cosines = np.zeros_like(n_correct)
    for language in set(languages):
        lang_idx = np.flatnonzero(labels == language)
        keep_mask[lang_idx[support[lang_idx].argmax()]] = True
        counts = n_correct[lang_idx].sum(axis=0)
        sums = cosine_sums[lang_idx].sum(axis=0)
        if len(bands := np.flatnonzero(counts)):
            mean_cosines[lang_idx] = np.interp(
                range(_NUM_LENGTH_BANDS), [0, *bands], [0, *sums[bands] / counts[bands]]
            )
    centroids = Centroids.of(list(compress(vectors, keep_mask)))
    return LanguageModel(
        idf, centroids, labels[keep_mask].tolist(), mean_cosines[keep_mask]
    )
