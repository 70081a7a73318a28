"""Generate frequent phrase candidates without shuffling every phrase in the corpus.

By the Apriori principle, a phrase of n words is frequent only if its prefix and suffix of n - 1
words are both frequent. A self-join of frequent phrases would pair every phrase ending in "the"
with every phrase starting with it. Instead, the texts are scanned once per length, at positions
where both subphrases passed the filter, and phrases are counted in hash buckets (Park, Chen and Yu,
1995). A bucket's count is an upper bound for each of its phrases, so every frequent phrase hashes
to a frequent bucket.

A small sample of a bucket's occurrences is nearly always enough to identify its phrases. Exact
counts verify this: if a bucket's remaining count could cover another frequent phrase, all of its
phrases are extracted. There are therefore no false negatives.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, greatest, lit, log2, zeroifnull
from xxhash import xxh32_intdigest

from pricepanel.llm.batches import split_batches
from pricepanel.llm.count_vectors import (
    VECTOR_PAGE_SCHEMA,
    CountVector,
    pack_binary,
    unpack_binary,
)
from pricepanel.llm.phrase_words import PhraseWords, read_words
from pricepanel.llm.sieve import MAX_BITS, build_bitmap
from pricepanel.llm.text import GOLDEN_GAMMA, mix64, unique_counts
from pricepanel.sources.staging import stage_result

_CHUNK_BYTES = 4 << 20
_BITMAP_BITS_PER_BUCKET = 32
_SLOTS_PER_BUCKET = 8
_MAX_SLOTS = 16 << 20
_SKIP_BUCKET = 63
_BUCKET_KEYS = ["length", "bucket"]


@dataclass(frozen=True)
class _Sieves:
    """Bitmap filters, one per phrase length, marking which of ``2 ** bits`` buckets are frequent."""

    bits: int
    bitmaps: tuple[np.ndarray, ...] = ()

    def passing(self, tokens: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the start positions and buckets of the phrases that pass the filters.

        Yields once per phrase length, from 2 up to the first length without a bitmap.
        """
        can_extend = (tokens & 1).astype(bool)
        word_hashes = (tokens >> 1).astype(np.uint64)
        starts = np.arange(len(tokens))
        hashes = word_hashes * GOLDEN_GAMMA
        for offset, bitmap in enumerate([*self.bitmaps, None], start=1):
            extend_idx = np.flatnonzero(
                (np.diff(starts) == 1) & can_extend[starts[:-1]]
            )
            starts = starts[extend_idx]
            hashes = (hashes[extend_idx] ^ word_hashes[starts + offset]) * GOLDEN_GAMMA
            buckets = hashes >> 64 - self.bits
            if bitmap is not None:
                bitmap_blocks = bitmap.take(
                    (buckets >> 6).view(np.int64) & len(bitmap) - 1
                )
                match_idx = np.flatnonzero(bitmap_blocks >> (buckets & 63) & 1)
                starts = starts[match_idx]
                hashes = hashes[match_idx]
                buckets = buckets[match_idx]
            yield starts, buckets.view(np.int64)

    def with_next_length(self, frequent_df: DataFrame) -> "_Sieves":
        """Add the next length's bitmap, capped at 16 MB; saturation only adds false positives."""
        target_bits = 1 << (_BITMAP_BITS_PER_BUCKET * frequent_df.count()).bit_length()
        n_bits = max(64, min(target_bits, MAX_BITS))
        bitmap = build_bitmap(frequent_df, col("bucket") % n_bits, n_bits // 64).view(
            np.uint64
        )
        return _Sieves(self.bits, (*self.bitmaps, bitmap))


def hash_texts(texts: DataFrame) -> DataFrame:
    """Stage each text's ``lang``, ``n_words`` and hashed ``tokens`` (four bytes per word)."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words in read_words(batches):
            columns = [
                words.languages,
                np.diff(words.first),
                pack_binary(_hash_tokens(words), words.first),
            ]
            yield pa.record_batch(columns, ["lang", "n_words", "tokens"])

    hashed_df = texts.mapInArrow(encode, "lang string, n_words long, tokens binary")
    return stage_result(hashed_df, "hashed_texts")


@dataclass(frozen=True)
class FrequentBuckets:
    """The ``totals`` of all frequent buckets, keyed by phrase ``length`` and ``bucket``."""

    totals: DataFrame
    min_count: int
    sieves: _Sieves

    @classmethod
    def of(
        cls, hashed_df: DataFrame, max_words: int, min_count: int
    ) -> "FrequentBuckets":
        """Count the phrases in the output of ``hash_texts``, in one pass per length."""
        n_words = hashed_df.agg(F.sum("n_words")).first()[0] or 0
        # With a bucket per corpus word, collisions add less than one to a count on average.
        filters = _Sieves(max(n_words.bit_length(), 1))
        frequent_dfs = []
        for length in range(2, max_words + 1):
            buckets_df = stage_result(
                _find_frequent_buckets(hashed_df, filters, min_count), "buckets"
            )
            filters = filters.with_next_length(buckets_df)
            frequent_dfs.append(buckets_df.withColumn("length", lit(length)))
        return cls(reduce(DataFrame.union, frequent_dfs), min_count, filters)

    def likely_phrases(self, texts: DataFrame, witnesses: int) -> DataFrame:
        """Sample phrases from about ``witnesses`` to ``2 * witnesses`` occurrences per bucket."""
        sampling_exponent = greatest(floor(log2(col("total") / witnesses)), lit(0))
        return _extract_bucket_phrases(
            texts, self.sieves, self.totals.withColumn("halvings", sampling_exponent)
        )

    def other_phrases(self, texts: DataFrame, counts_df: DataFrame) -> DataFrame | None:
        """Return all phrases in unresolved buckets, or None if there are no such buckets.

        A bucket is unresolved if at least ``min_count`` occurrences remain after subtracting the
        counts (column ``a``) of its known phrases.
        """
        known_df = counts_df.groupBy(_BUCKET_KEYS).agg(F.sum("a").alias("known"))
        is_unresolved = col("total") - zeroifnull("known") >= self.min_count
        unresolved_df = stage_result(
            self.totals.join(known_df, _BUCKET_KEYS, "left").filter(is_unresolved),
            "open",
        )
        if unresolved_df.isEmpty():
            return None
        return _extract_bucket_phrases(
            texts, self.sieves, unresolved_df.withColumn("halvings", lit(0))
        )


def _hash_tokens(words: PhraseWords) -> np.ndarray:
    """Encode each token as a 31-bit hash of language and word, plus a phrase continuation bit."""

    def hash_strings(values: pa.Array) -> np.ndarray:
        encoded = values.cast(pa.binary()).tolist()
        return np.fromiter(map(xxh32_intdigest, encoded), np.uint32, len(values))

    token_hashes = hash_strings(words.distinct)[words.word] + 3 * words.per_position(
        hash_strings(words.languages)
    )
    return token_hashes << 1 | words.runs_on


def _find_frequent_buckets(
    hashed_df: DataFrame, filters: _Sieves, min_count: int
) -> DataFrame:
    """Return each ``bucket`` of the next phrase length whose ``total`` is at least ``min_count``.

    Counts are pre-aggregated per chunk of texts, so hot phrases do not cause skew.
    """
    count_vector = CountVector.of_length(1 << filters.bits, np.uint32, hashed_df)

    def count_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches, "tokens", _CHUNK_BYTES):
            *_, (_, buckets) = filters.passing(
                unpack_binary(chunk["tokens"], np.uint32)
            )
            yield count_vector.parts(*unique_counts(buckets))

    frequent_df = count_vector.summed(
        hashed_df.select("tokens").mapInArrow(count_buckets, VECTOR_PAGE_SCHEMA),
        min_count,
    )
    return frequent_df.withColumnRenamed("place", "bucket")


def _extract_bucket_phrases(
    texts: DataFrame, filters: _Sieves, buckets_df: DataFrame
) -> DataFrame:
    """Stage ``lang``, ``phrase``, ``length`` and ``bucket`` for the phrases in the given buckets.

    Each bucket's occurrences are sampled at a rate of one in ``2 ** halvings``. Tasks read the rate
    from a lookup table of bounded size, where colliding buckets use the highest of their rates.
    """
    n_slots = min(
        1 << (_SLOTS_PER_BUCKET * buckets_df.count()).bit_length(), _MAX_SLOTS
    )
    slot = ((col("bucket") + col("length")) % n_slots).cast("int")
    slots, min_exponents = (
        buckets_df.groupBy(slot).agg(F.min("halvings").cast("byte")).toArrow().columns
    )
    sampling_exponents = np.full(n_slots, _SKIP_BUCKET, np.uint8)
    sampling_exponents[slots.to_numpy()] = min_exponents.to_numpy()

    def sample_phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words in read_words(batches):
            tokens = _hash_tokens(words)
            lengths = range(2, len(filters.bitmaps) + 2)
            for length, (starts, buckets) in zip(lengths, filters.passing(tokens)):
                random_bits = mix64(
                    starts.view(np.uint64) + tokens.sum(dtype=np.uint64)
                )
                inverse_rates = np.uint64(1) << sampling_exponents.take(
                    buckets + length & n_slots - 1
                )
                sample_idx = np.flatnonzero(random_bits & inverse_rates - 1 == 0)
                text_idx = words.first.searchsorted(starts[sample_idx], "right") - 1
                columns = {
                    "lang": words.languages.take(text_idx),
                    "phrase": words.spell(starts[sample_idx], length),
                    "length": np.full(len(sample_idx), length, np.int32),
                    "bucket": buckets[sample_idx],
                }
                grouped = pa.table(columns).group_by(list(columns), use_threads=False)
                yield from grouped.aggregate([]).to_batches()

    phrases_df = texts.mapInArrow(
        sample_phrases, "lang string, phrase string, length int, bucket long"
    )
    return stage_result(
        phrases_df.distinct().join(buckets_df, _BUCKET_KEYS, "left_semi"), "phrases"
    )
