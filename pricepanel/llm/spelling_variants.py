"""Map spelling variants to a much more frequent form at edit distance 1.

Each word's edits are hashed without materialising the strings, and the hashes are probed against
broadcast Bloom filters of the vocabulary. Only the hits are materialised and shuffled; an exact
join with the vocabulary then removes false positives. Bloom filters have no false negatives, so no
pair is missed.

Each pair is generated once, either by deleting a character from the longer word or by substituting
a higher code point. A word has at most two neighbours per position and character, so there are no
hot keys.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bit_or,
    coalesce,
    col,
    explode,
    least,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    split,
    stack,
    struct,
    translate,
    when,
    zeroifnull,
)

from pricepanel.llm.bloom import (
    NUM_LANES,
    MAX_SHARD_ID,
    BloomFilters,
    LengthShards,
    lane_bitmasks,
)
from pricepanel.llm.text import code_points, mix64
from pricepanel.operators.lookups import join_lookup
from pricepanel.sources.staging import IterationState, stage_result, stage_with_cleanup

# ASCII letters plus the upper quarter of Latin-1.
LATIN_LETTERS = r"A-Za-zÀ-ÿ"

_CHAR_BATCH_SIZE = 1 << 16


@dataclass(frozen=True)
class BloomFilterConfig:
    """Bloom filter size settings. Neither affects the results.

    With ``bits_per_word`` at 16, the false positive rate is about 0.1%. Filters larger than
    ``max_bytes`` are broadcast and probed one block range at a time.
    """

    bits_per_word: float = 16
    max_bytes: int = 32 << 20

    def __post_init__(self):
        if self.bits_per_word <= 0 or self.max_bytes < 1:
            raise ValueError("the filters need some bits")


def extract_letter_runs(
    text: Column, min_length: int = 1, letters: str = LATIN_LETTERS
) -> Column:
    """Extract all maximal runs of at least ``min_length`` letters. Null text returns null."""
    return regexp_extract_all(text, lit(f"[{letters}]{{{min_length},}}"), 0)


def ascii_lower(word: Column) -> Column:
    """Lowercase A to Z, leaving all other characters unchanged."""
    translated = translate(word, string.ascii_uppercase, string.ascii_lowercase)
    return when(octet_length(word) == F.length(word), lower(word)).otherwise(translated)


def count_words(
    occurrences: DataFrame,
    min_length: int = 7,
    min_count: int = 2,
    word_col: str = "word",
) -> DataFrame:
    """Return the row count ``n`` of each ``word`` that meets the length and count thresholds.

    Short words are excluded because nearly all of their edits are other real words.
    """
    words = occurrences.select(col(word_col).alias("word"))
    counts = words.groupBy("word").agg(F.count("*").alias("n"))
    return counts.filter((col("n") >= min_count) & (F.length("word") >= min_length))


def find_spelling_variants(
    vocabulary: DataFrame,
    min_count_ratio: int = 10,
    probing: BloomFilterConfig = BloomFilterConfig(),
    word_col: str = "word",
    count_col: str = "n",
) -> DataFrame:
    """Return ``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n`` per distinct word.

    Two words are neighbours if they differ by one inserted, deleted or substituted code point. A
    word's preferred ``form`` is its most frequent neighbour (lexicographically smallest on ties),
    provided it is at least ``min_count_ratio`` times as frequent; otherwise ``form`` and ``form_n``
    are null. ``root`` is the last word in the chain of preferred forms.

    Counts of duplicate words are summed. Rows with a null or empty word, or without a positive
    count, are dropped. Other columns are ignored, and empty input returns no rows.
    """
    if min_count_ratio < 2:
        raise ValueError("a form must be at least twice as frequent as its variant")
    renamed = vocabulary.select(col(word_col).alias("word"), col(count_col).alias("n"))
    word_counts = (
        renamed.filter("word != '' AND n > 0")
        .groupBy("word")
        .agg(F.sum("n").alias("n"))
    )

    def build_variants() -> DataFrame:
        words = stage_result(word_counts, "vocabulary")
        with_forms = stage_result(
            _add_preferred_forms(
                words, find_near_pairs(words, probing), min_count_ratio
            ),
            "forms",
        )
        with_roots = with_forms.join(_resolve_roots(with_forms), "word", "left")
        root = coalesce("root", "word").alias("root")
        return with_roots.select("word", "form", root, "n", "n_near", "form_n")

    return stage_with_cleanup(vocabulary.sparkSession, "variants", build_variants)


def find_near_pairs(
    words: DataFrame, probing: BloomFilterConfig = BloomFilterConfig()
) -> DataFrame:
    """Return each pair at edit distance 1 once, as ``word``, ``n``, ``other`` and ``other_n``."""
    others = words.select(col("word").alias("other"), col("n").alias("other_n"))
    return find_candidate_pairs(words, probing).join(others, "other")


def find_candidate_pairs(
    words: DataFrame, probing: BloomFilterConfig = BloomFilterConfig()
) -> DataFrame:
    """Pair each ``word`` and its ``n`` with every edit (``other``) passing the Bloom filters."""
    shard_sizes = words.groupBy(_shard_for_length(F.length("word"))).count().collect()
    shards = LengthShards.sized_for(dict(shard_sizes), probing.bits_per_word)
    # Safe to collect: the alphabet is bounded by Unicode, regardless of vocabulary size.
    characters = words.select(explode(array_distinct(split("word", "")))).distinct()
    alphabet = sorted(ord(character) for (character,) in characters.collect())
    candidate_dfs = [
        _probe_filters(words, alphabet, shards, block_range)
        for block_range in shards.stretches(probing.max_bytes)
    ]
    empty_df = words.select("word", "n", col("word").alias("other")).limit(0)
    return reduce(DataFrame.union, candidate_dfs, empty_df)


def _shard_for_length(length: Column) -> Column:
    return least(length, lit(MAX_SHARD_ID))


def _probe_filters(
    words: DataFrame, alphabet: list[int], shards: LengthShards, block_range: range
) -> DataFrame:
    """Build and broadcast one range of Bloom filter blocks, then stage the edits that pass it."""
    first, last = shards.shards_in(block_range)
    in_range = _shard_for_length(F.length("word")).between(first, last)
    deletion_in_range = _shard_for_length(F.length("word") - 1).between(first, last)
    blocks = words.sparkSession.sparkContext.broadcast(
        _build_filter_blocks(words.filter(in_range), shards, block_range)
    )

    def probe_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filters = BloomFilters(shards, block_range, blocks.value)
        for batch, codes in _batch_by_length(batches):
            hits = _probe_deletions(codes, filters), _probe_substitutions(
                codes, alphabet, filters
            )
            for rows, edits in hits:
                yield batch.take(rows).append_column(
                    "other", _decode_code_points(edits)
                )

    probe_words = words.filter(in_range | deletion_in_range).select(
        "word", col("n").cast("long")
    )
    candidates = stage_result(
        probe_words.mapInArrow(probe_batches, "word string, n long, other string"),
        "edits",
    )
    blocks.destroy()
    return candidates


def _build_filter_blocks(
    words: DataFrame, shards: LengthShards, block_range: range
) -> np.ndarray:
    """Build one range of blocks, aggregating bitmasks in Spark so each block is collected once."""
    lane_cols = [f"lane_{lane}" for lane in range(NUM_LANES)]

    def compute_bitmasks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, codes in _batch_by_length(batches):
            hashes = mix64(_hash_terms(codes).sum(axis=1))
            masks = [
                lane_bitmasks(hashes, lane).view(np.int64) for lane in range(NUM_LANES)
            ]
            block_ids = shards.blocks_of(hashes, codes.shape[1])
            yield pa.record_batch([block_ids, *masks], ["block", *lane_cols])

    schema = ", ".join(f"{name} long" for name in ["block", *lane_cols])
    word_masks = words.select("word").mapInArrow(compute_bitmasks, schema)
    range_masks = word_masks.filter(
        col("block").between(block_range[0], block_range[-1])
    )
    block_ids, *masks = (
        range_masks.groupBy("block").agg(*map(bit_or, lane_cols)).toArrow().columns
    )
    blocks = np.zeros((len(block_range), NUM_LANES), np.int64)
    blocks[block_ids.to_numpy() - block_range.start] = np.column_stack(masks)
    return blocks.view(np.uint64)


def _batch_by_length(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield batches of equal-length words, each with a matrix of their code points."""
    for batch in batches:
        lengths = pc.utf8_length(batch["word"]).to_numpy()
        for length in np.unique(lengths).tolist():
            rows = batch.filter(lengths == length)
            chunk_size = max(1, _CHAR_BATCH_SIZE // length)
            for offset in range(0, len(rows), chunk_size):
                chunk = rows.slice(offset, chunk_size)
                yield chunk, code_points("".join(chunk["word"].tolist())).reshape(
                    -1, length
                )


def _position_weights(length: int) -> np.ndarray:
    return mix64(np.arange(1, length + 1, dtype=np.uint64)) | np.uint64(1)


def _hash_terms(codes: np.ndarray) -> np.ndarray:
    """Return each character's additive hash term, so an edit can update the word's hash in O(1)."""
    return (codes + 1) * _position_weights(codes.shape[1])


def _probe_deletions(
    codes: np.ndarray, filters: BloomFilters
) -> tuple[np.ndarray, np.ndarray]:
    """Return row indices and code points of deletion hits, probing a repeated character once."""
    length = codes.shape[1]
    sums = np.zeros(codes.shape, np.uint64)
    sums[:, 1:] += _hash_terms(codes[:, :-1]).cumsum(axis=1)
    sums[:, :-1] += _hash_terms(codes[:, 1:])[:, ::-1].cumsum(axis=1)[:, ::-1]
    is_run_start = np.ones(codes.shape, bool)
    is_run_start[:, 1:] = codes[:, 1:] != codes[:, :-1]
    flat_idx = np.flatnonzero(is_run_start)
    hits = flat_idx[filters.positives(mix64(sums.take(flat_idx)), length - 1)]
    rows, positions = np.divmod(hits, length)
    remaining = codes[rows][np.arange(length) != positions[:, None]]
    return rows, remaining.reshape(len(rows), length - 1)


def _probe_substitutions(
    codes: np.ndarray, alphabet: list[int], filters: BloomFilters
) -> tuple[np.ndarray, np.ndarray]:
    """Return row indices and code points of substitution hits, probing only higher code points."""
    length, terms = codes.shape[1], _hash_terms(codes)
    partial_sums = (terms.sum(axis=1, keepdims=True) - terms).ravel()
    weights = np.tile(_position_weights(length), len(codes))
    hits = []
    for character in alphabet:
        flat_idx = np.flatnonzero(codes < character)
        hashes = mix64(
            partial_sums[flat_idx] + weights[flat_idx] * np.uint64(character + 1)
        )
        hits.append(flat_idx[filters.positives(hashes, length)])
    rows, positions = np.divmod(np.concatenate(hits), length)
    edits = codes[rows]
    edits[np.arange(len(rows)), positions] = np.repeat(alphabet, list(map(len, hits)))
    return rows, edits


def _decode_code_points(codes: np.ndarray) -> pa.Array:
    (count, length), text = codes.shape, codes.tobytes().decode("utf-32-le")
    return pa.array(
        [text[i * length : (i + 1) * length] for i in range(count)], pa.string()
    )


def _add_preferred_forms(
    words: DataFrame, pairs: DataFrame, min_count_ratio: int
) -> DataFrame:
    """Add each word's neighbour count ``n_near`` and, if it has one, ``form`` and ``form_n``."""
    directed_pairs = stack(lit(2), "word", "other", "other_n", "other", "word", "n")
    neighbours = pairs.select(directed_pairs.alias("word", "near", "near_n")).groupBy(
        "word"
    )
    most_frequent = F.min(struct(-col("near_n"), "near", "near_n")).alias("best")
    neighbour_stats = neighbours.agg(F.count("*").alias("n_near"), most_frequent)
    form = when(col("best.near_n") >= min_count_ratio * col("n"), col("best"))
    return words.join(neighbour_stats, "word", "left").select(
        "word",
        "n",
        zeroifnull("n_near").alias("n_near"),
        form["near"].alias("form"),
        form["near_n"].alias("form_n"),
    )


def _resolve_roots(with_forms: DataFrame) -> DataFrame:
    """Resolve the ``root`` of each ``word`` that has a preferred form, using pointer jumping.

    Each iteration doubles the number of hops, and counts at least double with each hop, so seven
    iterations suffice for any vocabulary.
    """
    state = IterationState("roots")
    roots = with_forms.filter("form IS NOT NULL").select(
        "word", col("form").alias("root")
    )
    while True:
        joined = state.advance(
            join_lookup(roots, roots.toDF("root", "beyond"), ["root"])
        )
        roots = joined.select("word", coalesce("beyond", "root").alias("root"))
        if joined.filter("beyond IS NOT NULL").isEmpty():
            return roots
