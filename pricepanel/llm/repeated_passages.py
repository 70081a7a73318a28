"""Hash-based deduplication of lines, paragraphs and passages.

Texts are split into units, which are normalised and hashed. The digests are grouped across the
corpus; the first occurrence of each is kept, and all others are removed from their texts. Only
digests and offsets are grouped, using two-stage salted ranking, so that a line shared by half the
corpus does not cause skew.

Line matching misses passages that were pasted mid-line or rewrapped, so duplicate sliding windows
of the passage length are removed too. To avoid emitting a row per word, each window is assigned a
seed, its word n-gram with the smallest hash (winnowing; Schleimer et al., 2003), and adjacent
windows with the same seed are merged into one unit, a segment. Duplicate segments are removed
whole. A second pass compares individual windows only where different segments share a seed, such
as at the ends of a pasted passage. The result is equivalent to comparing all windows.
"""

from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    decode,
    encode,
    inline,
    length,
    lit,
    pmod,
    sort_array,
    struct,
    substring,
    when,
    zip_with,
)
from xxhash import xxh3_64_intdigest

from pricepanel.llm.batches import apply_per_chunk, apply_per_text
from pricepanel.llm.columns import bind_once
from pricepanel.llm.sieve import add_sparse_lookup_column, might_contain
from pricepanel.llm.text import (
    LETTER,
    code_points,
    classify_code_points,
    ngram_hashes,
    unique_counts,
    word_bounds,
    word_hashes,
)
from pricepanel.session import get_shuffle_partitions
from pricepanel.sources.staging import stage_result, stage_with_cleanup

_SPANS_SCHEMA = "array<struct<start: int, end: int>>"
_WINDOW_FIELDS = "digest: array<long>, start: array<int>, end: array<int>"
_UNIT_FIELDS = f"seed: array<long>, {_WINDOW_FIELDS}, is_short: array<boolean>"
_WINDOW_BATCH_SIZE = 1 << 16
_BYTE_ORDER_MARK = "\ufeff".encode("utf-32-be")


@dataclass(frozen=True)
class PassageConfig:
    """Settings for splitting texts into units, which are compared ignoring case and whitespace.

    Units are lines or, if ``paragraphs`` is set, blocks separated by blank lines. In scripts
    without spaces, each character counts as a word. A unit with fewer than ``min_words`` words and
    ``min_chars`` characters is short and may repeat by chance, so its duplicates are removed only
    if it is boilerplate: it contains a letter (unlike a brace or a horizontal rule) and occurs at
    least ``min_copies`` times in total and ``min_share`` times per document in the corpus. With
    ``min_words`` set to 1, all duplicates are removed.

    A duplicate passage of at least ``passage_words`` words is removed from its first word to its
    last, regardless of position. If it is None, only whole lines or paragraphs are compared.
    """

    paragraphs: bool = False
    min_words: int = 4
    passage_words: int | None = 50
    min_copies: int = 10
    min_share: float = 0.002
    min_chars: int = 100

    def __post_init__(self):
        if self.min_words < 1 or (
            self.passage_words is not None and self.passage_words < 2
        ):
            raise ValueError(
                "min_words must be at least 1, and passage_words at least 2"
            )
        if self.min_copies < 1 or self.min_share < 0:
            raise ValueError(
                "min_copies must be at least 1, and min_share not negative"
            )

    def of(self, text: str) -> tuple[np.ndarray, ...]:
        """Return each unit's 64-bit seed and digest, code point offsets and ``is_short`` flag."""
        codes = code_points(text)
        words = word_hashes(text)
        starts, ends = word_bounds(codes)
        line_numbers = np.searchsorted(np.flatnonzero(codes == ord("\n")), starts)
        field_pairs = zip(self._blocks(words, line_numbers), self._stretches(words))
        seeds, digests, first, stop, below_min_words = map(np.concatenate, field_pairs)
        starts, ends = starts[first], ends[stop - 1]
        is_short = below_min_words & (ends - starts < self.min_chars)
        columns = seeds.view(np.int64), digests.view(np.int64), starts, ends, is_short
        if not is_short.any():
            return columns
        letters = np.flatnonzero(classify_code_points(codes) >= LETTER)
        is_removable = ~is_short | (
            letters.searchsorted(starts) < letters.searchsorted(ends)
        )
        return tuple(column[is_removable] for column in columns)

    def windows(self, text: str, spans: list[dict]) -> tuple[np.ndarray, ...]:
        """Return the digest and offsets of each window inside one of the sorted, disjoint spans."""
        starts, ends = word_bounds(code_points(text))
        digests = ngram_hashes(word_hashes(text), self.passage_words).view(np.int64)
        starts = starts[: len(digests)]
        ends = ends[self.passage_words - 1 :]
        span_idx = np.searchsorted(
            [span["start"] for span in spans], starts, side="right"
        )
        in_span = ends <= np.array([0, *(span["end"] for span in spans)])[span_idx]
        return digests[in_span], starts[in_span], ends[in_span]

    def _blocks(
        self, words: np.ndarray, line_numbers: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        breaks = (
            np.flatnonzero(line_numbers[1:] - line_numbers[:-1] > self.paragraphs) + 1
        )
        bounds = np.concatenate([[0], breaks, [len(words)]])
        non_empty = np.flatnonzero(bounds[1:] > bounds[:-1])
        first = bounds[non_empty]
        stop = bounds[non_empty + 1]
        digests = _compute_digests(words, first, stop)
        return digests, digests, first, stop, stop - first < self.min_words

    def _stretches(self, words: np.ndarray) -> tuple[np.ndarray, ...]:
        if self.passage_words is None or len(words) < self.passage_words:
            empty_idx = np.empty(0, np.intp)
            return words[:0], words[:0], empty_idx, empty_idx, np.empty(0, bool)
        ngram_length = (self.passage_words + 1) // 2
        ngrams = ngram_hashes(words, ngram_length)
        windows = sliding_window_view(ngrams, self.passage_words - ngram_length + 1)
        batch_starts = range(0, len(windows), _WINDOW_BATCH_SIZE)
        min_offsets = np.concatenate(
            [windows[i : i + _WINDOW_BATCH_SIZE].argmin(1) for i in batch_starts]
        )
        seed_idx, n_windows = unique_counts(min_offsets + np.arange(len(min_offsets)))
        first = np.cumsum(n_windows) - n_windows
        stop = first + n_windows + self.passage_words - 1
        return (
            ngrams[seed_idx],
            _compute_digests(words, first, stop),
            first,
            stop,
            np.zeros(len(first), bool),
        )


def _compute_digests(
    words: np.ndarray, first: np.ndarray, stop: np.ndarray
) -> np.ndarray:
    digests = [
        xxh3_64_intdigest(words[a:b]) for a, b in zip(first.tolist(), stop.tolist())
    ]
    return np.array(digests, np.uint64)


def remove_repeated_passages(
    docs: DataFrame,
    config: PassageConfig = PassageConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
    rank_col: str | None = None,
) -> DataFrame:
    """Remove all but the first occurrence of each unit, both across and within texts.

    Occurrences are ordered by ``rank_col`` if given, then by id, then by offset, with nulls first.
    No rows are dropped. The ``removed`` column, overwritten if it exists, lists the ``start`` and
    ``end`` (exclusive) of each removed span as code point offsets into the original text. The rest
    of the text is preserved, including whitespace around removed spans. Null and blank texts are
    unchanged. Rows with the same id, rank and text count as one occurrence and have the same spans
    removed. Empty input returns no rows.
    """
    rank = [col(rank_col).alias("rank")] if rank_col else []
    # The text hash distinguishes different texts whose ids are equal or null.
    doc_key = struct(*rank, col(id_col).alias("id"), F.hash(text_col).alias("version"))
    texts = docs.select(doc_key.alias("owner"), col(text_col).alias("text"))
    spans = stage_with_cleanup(
        docs.sparkSession, "repeats", lambda: _find_repeated_spans(texts, config)
    )

    joined, spans_col = add_sparse_lookup_column(docs, doc_key, spans)
    deduped_text = when(
        col(spans_col).isNotNull(), _remove_spans(col(text_col), col(spans_col))
    )
    return joined.withColumns(
        {
            text_col: coalesce(deduped_text, col(text_col)),
            "removed": coalesce(col(spans_col), array().cast(_SPANS_SCHEMA)),
        }
    ).drop(spans_col)


def _find_repeated_spans(texts: DataFrame, config: PassageConfig) -> DataFrame:
    """Return the sorted spans of duplicate text for each ``owner`` that has any."""
    hashed = apply_per_text(config.of, f"struct<{_UNIT_FIELDS}>", col("text"))
    occurrences = stage_result(_explode_occurrences(texts, hashed), "units")

    # Nearly all seeds are unique. A cheap count filters most out before wider rows are shuffled.
    candidates = occurrences.filter(
        might_contain(_find_duplicate_seeds(occurrences), "seed")
    )
    ranked = _rank_occurrences(candidates)
    n_documents = occurrences.select("owner").distinct().count()
    min_copies = max(config.min_copies, config.min_share * n_documents)
    duplicates = _filter_significant_repeats(ranked, min_copies).select(
        "owner", "start", "end"
    )
    if config.passage_words is not None:
        windows = _rank_occurrences(
            _expand_candidate_windows(texts, ranked.filter("NOT is_later"), config)
        )
        duplicates = duplicates.union(
            windows.filter("is_later").select(duplicates.columns)
        )
    return _merge_overlapping_spans(duplicates)


def _explode_occurrences(texts: DataFrame, hashed: Column) -> DataFrame:
    """Explode each text's ``hashed`` arrays into one row per occurrence."""
    arrays = texts.select("owner", hashed.alias("hashed")).select("owner", "hashed.*")
    return arrays.select("owner", inline(arrays_zip(*arrays.columns[1:])))


def _find_duplicate_seeds(occurrences: DataFrame) -> DataFrame:
    return stage_result(
        occurrences.groupBy("seed").count().filter("count > 1"), "seeds"
    )


def _filter_significant_repeats(ranked: DataFrame, min_copies: float) -> DataFrame:
    """Return duplicate occurrences, excluding short units that are rare in the corpus."""
    short_counts = ranked.filter("is_short").groupBy("digest").count()
    frequent = stage_result(
        short_counts.filter(col("count") >= min_copies), "boilerplate"
    )
    boilerplate = ranked.filter("is_later AND is_short").join(
        frequent, "digest", "left_semi"
    )
    return ranked.filter("is_later AND NOT is_short").unionByName(boilerplate)


def _expand_candidate_windows(
    texts: DataFrame, earliest: DataFrame, config: PassageConfig
) -> DataFrame:
    """Expand segments that share a seed with a different segment into their windows.

    Identical windows have identical seeds, and a window first occurs in the earliest copy of a
    segment, so other copies do not need to be reread.
    """
    candidates = earliest.join(_find_duplicate_seeds(earliest), "seed", "left_semi")
    spans = stage_result(
        _merge_overlapping_spans(candidates.select("owner", "start", "end")), "forks"
    )

    def hash_windows(text_batch, spans_batch) -> list[tuple]:
        return list(
            map(config.windows, text_batch.to_pylist(), spans_batch.to_pylist())
        )

    hashed = apply_per_chunk(
        hash_windows, f"struct<{_WINDOW_FIELDS}>", col("text"), col("spans")
    )
    prefiltered = texts.filter(might_contain(spans, "owner") & col("text").isNotNull())
    return _explode_occurrences(prefiltered.join(spans, "owner"), hashed)


def _rank_occurrences(occurrences: DataFrame) -> DataFrame:
    """Return distinct occurrences, with ``is_later`` set on all but the first per digest."""
    # Salt to avoid skew on hot digests: rank within each bucket (at most one per task), then rank
    # the buckets' first occurrences.
    salt = pmod(F.hash("owner"), get_shuffle_partitions(occurrences))
    salted = occurrences.withColumn("part", salt)

    def rank_in_two_stages() -> DataFrame:
        partial = stage_result(
            _flag_repeats(salted, "digest", "part").distinct(), "heats"
        )
        return partial.filter("is_later").union(
            _flag_repeats(partial.filter("NOT is_later"), "digest")
        )

    return stage_with_cleanup(occurrences.sparkSession, "ranked", rank_in_two_stages)


def _flag_repeats(occurrences: DataFrame, *partition_cols: str) -> DataFrame:
    rank = F.rank().over(Window.partitionBy(*partition_cols).orderBy("owner", "start"))
    return occurrences.withColumn("is_later", rank > 1)


def _merge_overlapping_spans(spans: DataFrame) -> DataFrame:
    """Merge spans into one disjoint list per owner. Group size is bounded by the text length."""
    window = Window.partitionBy("owner").orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    island_start = when(col("start") > coalesce(prev_max_end, lit(-1)), col("start"))
    islands = spans.withColumn("opens", island_start).withColumn(
        "start", F.max("opens").over(window)
    )
    merged = islands.groupBy("owner", "start").agg(F.max("end").alias("end"))
    return merged.groupBy("owner").agg(
        sort_array(collect_list(struct("start", "end"))).alias("spans")
    )


def _remove_spans(text: Column, spans: Column) -> Column:
    """Remove the sorted, disjoint ``spans`` from the text.

    Slices the text as fixed-width UTF-32 to avoid scanning from the start for each offset.
    """
    starts = array_prepend(spans["end"], 0)
    stops = array_append(spans["start"], length(text))

    def concat_retained_slices(encoded: Column) -> Column:
        def decode_slice(start: Column, stop: Column) -> Column:
            slice_bytes = substring(encoded, 4 * start + 1, 4 * (stop - start))
            # The decoder strips a leading BOM, so prepend one to preserve any in the text itself.
            return decode(concat(lit(_BYTE_ORDER_MARK), slice_bytes), "UTF-32")

        return array_join(zip_with(starts, stops, decode_slice), "")

    return bind_once(encode(text, "UTF-32"), concat_retained_slices)
