"""Collocation mining: find phrases whose parts co-occur far more often than expected by chance.

Candidate phrases are stored in a double-array trie, which is broadcast. Each task starts a trie
traversal at every position in its texts, advances all traversals one word at a time, and counts the
states visited. Only the per-task count vectors are shuffled and summed, so a hot phrase or language
causes no skew.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc,
    explode,
    expr,
    lit,
    octet_length,
    pmod,
    sequence,
    size,
    split,
    struct,
    xxhash64,
)

from pricepanel.llm.count_vectors import VECTOR_PAGE_SCHEMA, CountVector
from pricepanel.llm.double_array import ROOT, DoubleArray
from pricepanel.llm.phrase_candidates import FrequentBuckets, hash_texts
from pricepanel.llm.phrase_words import PhraseWords, read_words
from pricepanel.operators.lookups import join_lookup
from pricepanel.operators.numbering import top_per_group
from pricepanel.sources.staging import stage_result, stage_with_cleanup

UNDETERMINED_LANG = "und"

_PHRASE_KEYS = ["lang", "phrase"]
_TRIE_SCHEMA = "struct<symbols: array<string>, base: binary, check: binary>"
# Estimated size of one phrase's trie cells; the actual size is checked after the trie is built.
_CELL_BYTES = 32
# Salt buckets per language in each top-k round; each round ranks the previous round's top phrases.
_FREQUENCY_TIERS = (4096, 64, 1)


@dataclass(frozen=True)
class CollocationConfig:
    """Mining settings. Candidates have 2 to ``max_words`` words and at least ``min_count`` matches.

    A candidate is dropped if a longer one containing it covers at least ``absorbed_percent`` of its
    occurrences. ``trie_bytes`` caps the size of a broadcast trie, unless a single phrase exceeds
    it: larger candidate sets are sharded across several tries, each needing its own pass over the
    texts. About ``witnesses`` occurrences of a candidate are sampled to discover it. Neither
    ``trie_bytes`` nor ``witnesses`` affects the results.
    """

    max_words: int = 5
    min_count: int = 100
    absorbed_percent: int = 100
    per_language: int = 2000
    trie_bytes: int = 64 << 20
    witnesses: int = 6

    def __post_init__(self):
        positive_settings = (
            self.min_count,
            self.per_language,
            self.trie_bytes,
            self.witnesses,
        )
        if self.max_words < 2 or min(positive_settings) < 1:
            raise ValueError(
                "need phrases of two words or more, and positive counts and sizes"
            )


def mine_collocations(
    docs: DataFrame,
    config: CollocationConfig = CollocationConfig(),
    text_col: str = "text",
    lang_col: str = "lang",
) -> DataFrame:
    """Return the top-scoring collocations for each language.

    The output columns are ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``.

    Text is tokenised on spaces and tabs, with A to Z lowercased; phrases end at ``.,;:!?`` and at
    line breaks. ``a`` is the phrase count, including overlaps, and ``n`` is the language's total
    word count. A split into two parts with counts ``l`` and ``r`` scores ``1000 a n / (l r)``,
    computed exactly and rounded down. The lowest-scoring split is used, the earliest on ties.
    Phrases are ranked by score, then by ``a``, then in byte order.

    A null text is treated as empty and a null language as ``und``. Duplicate rows are each counted.
    Other columns are ignored, and empty input returns no rows.
    """
    texts = docs.select(
        coalesce(lang_col, lit(UNDETERMINED_LANG)).alias("lang"),
        coalesce(text_col, lit("")).alias("text"),
    )

    def compute_top_phrases() -> DataFrame:
        hashed = hash_texts(texts)
        counts = stage_result(
            _find_frequent_phrases(texts, hashed, config), "phrase_counts"
        )
        word_totals = stage_result(
            hashed.groupBy("lang").agg(F.sum("n_words").alias("n")), "sizes"
        )
        scored = _score_weakest_splits(
            _drop_subsumed_phrases(counts, config.absorbed_percent), counts, word_totals
        )
        return _rank_phrases(scored, config.per_language)

    return stage_with_cleanup(docs.sparkSession, "collocations", compute_top_phrases)


def _find_frequent_phrases(
    texts: DataFrame, hashed: DataFrame, config: CollocationConfig
) -> DataFrame:
    """Return the exact count ``a`` of every frequent phrase and of its constituent words."""

    def count_candidates(phrases: DataFrame) -> DataFrame:
        words = phrases.filter("length = 2").select(
            "lang", explode(split("phrase", " "))
        )
        candidates = phrases.select(_PHRASE_KEYS).union(words.distinct())
        return count_phrases(texts, candidates, config.trie_bytes)

    buckets = FrequentBuckets.of(hashed, config.max_words, config.min_count)
    likely_phrases = buckets.likely_phrases(texts, config.witnesses)
    counts = count_candidates(likely_phrases)
    remaining_phrases = buckets.other_phrases(
        texts, likely_phrases.join(counts, _PHRASE_KEYS)
    )
    if remaining_phrases is not None:
        counts = counts.union(count_candidates(remaining_phrases)).distinct()
    return counts.filter(col("a") >= config.min_count)


def count_phrases(texts: DataFrame, phrases: DataFrame, trie_bytes: int) -> DataFrame:
    """Return ``lang``, ``phrase`` and exact count ``a`` for the distinct ``phrases`` that occur."""
    tries, shards = _build_tries(stage_result(phrases, "candidates"), trie_bytes)
    empty_df = tries.select("shard", "state", lit(0).cast("long").alias("a")).limit(0)
    visits = reduce(
        DataFrame.union,
        (_count_state_visits(texts, tries, shard) for shard in shards),
        empty_df,
    )
    return tries.join(visits, ["shard", "state"]).select(*_PHRASE_KEYS, "a")


def _build_tries(phrases: DataFrame, max_bytes: int) -> tuple[DataFrame, list[int]]:
    """Return each phrase's ``shard`` and accepting ``state``, and the shards with a ``trie``."""
    estimated_bytes = (
        phrases.agg(F.sum(octet_length("phrase") + _CELL_BYTES)).first()[0] or 1
    )
    n_shards = math.ceil(estimated_bytes / max_bytes)
    schema = f"lang string, phrase string, shard long, state long, n_bytes long, trie {_TRIE_SCHEMA}"
    while True:
        sharded = phrases.withColumn("shard", pmod(xxhash64(*_PHRASE_KEYS), n_shards))
        tries = stage_result(
            sharded.groupBy("shard").applyInArrow(_build_trie, schema), "tries"
        )
        shard_sizes = (
            tries.groupBy("shard").agg(F.max("n_bytes"), F.count("*")).collect()
        )
        if all(n_bytes <= max_bytes or count == 1 for _, n_bytes, count in shard_sizes):
            return tries, sorted(shard for shard, _, _ in shard_sizes)
        n_shards *= 2


def _build_trie(phrases: pa.Table) -> pa.Table:
    """Build one shard's trie, stored in its first row. Keys are a language followed by words."""
    words = pc.split_pattern(phrases["phrase"].combine_chunks(), " ")
    tokens = pa.concat_arrays([phrases["lang"].combine_chunks(), words.flatten()])
    # The most frequent symbols get the lowest IDs, so their label prefixes share trie cells.
    symbols = pc.value_counts(tokens).sort("descending", by="counts").field("values")
    symbol_ids = _encode_symbols(tokens, symbols)
    lengths = pc.list_value_length(words).to_numpy()
    keys = np.zeros((len(lengths), lengths.max() + 1), np.int32)
    keys[:, 0] = symbol_ids[: len(lengths)]
    keys[:, 1:][np.arange(lengths.max()) < lengths[:, None]] = symbol_ids[
        len(lengths) :
    ]
    trie, states = DoubleArray.build(keys, lengths + 1, len(symbols) + 1)

    trie_fields = {
        "symbols": pa.ListArray.from_arrays([0, len(symbols)], symbols),
        "base": pa.array([trie.base.tobytes()]),
        "check": pa.array([trie.check.tobytes()]),
    }
    trie_struct = pa.StructArray.from_arrays(
        list(trie_fields.values()), list(trie_fields)
    )
    new_columns = {
        "state": pa.array(states),
        "n_bytes": pa.array(np.full(len(states), trie_struct.nbytes)),
        "trie": pa.chunked_array(
            [trie_struct, pa.nulls(len(states) - 1, trie_struct.type)]
        ),
    }
    return pa.table({**dict(zip(phrases.column_names, phrases.columns)), **new_columns})


def _encode_symbols(values: pa.Array, symbols: pa.Array) -> np.ndarray:
    """Map values to their index in ``symbols``; out-of-vocabulary values get ``len(symbols)``."""
    return pc.index_in(values, symbols).fill_null(len(symbols)).to_numpy()


def _count_state_visits(texts: DataFrame, tries: DataFrame, shard: int) -> DataFrame:
    """Broadcast one trie and stage the number of visits to each ``state`` at the end of a word."""
    trie_df = tries.filter((col("shard") == shard) & col("trie").isNotNull()).select(
        "trie.*"
    )
    vocabulary, *buffers = (column[0] for column in trie_df.toArrow().columns)
    trie_arrays = [np.frombuffer(buffer.as_py(), np.int32) for buffer in buffers]
    broadcast_trie = texts.sparkSession.sparkContext.broadcast(
        (vocabulary.values, *trie_arrays)
    )
    vector = CountVector.of_length(len(trie_arrays[0]), np.int64, texts)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        symbols, base, check = broadcast_trie.value
        trie = DoubleArray(base, check, len(symbols) + 1)
        totals = np.zeros(len(base), np.int64)
        for words in read_words(batches):
            totals += np.bincount(_walk(trie, symbols, words), minlength=len(totals))
        visited_states = np.flatnonzero(totals)
        yield vector.parts(visited_states, totals[visited_states])

    visits = stage_result(
        vector.summed(texts.mapInArrow(count_partition, VECTOR_PAGE_SCHEMA)), "visits"
    )
    broadcast_trie.destroy()
    return visits.select(lit(shard).cast("long"), "place", "total")


def _walk(trie: DoubleArray, symbols: pa.Array, words: PhraseWords) -> np.ndarray:
    """Traverse the trie from every position and return the states visited after each word."""
    start_states = np.full(len(words.languages), ROOT, np.int32)
    known_langs, states = trie.advance(
        start_states, _encode_symbols(words.languages, symbols)
    )
    start_states[known_langs] = states
    start_states = words.per_position(start_states)
    symbol_ids = _encode_symbols(words.distinct, symbols)[words.word]

    positions = np.flatnonzero((start_states != ROOT) & (symbol_ids < len(symbols)))
    states = start_states[positions]
    visited_states = [start_states[:0]]
    while len(positions):
        matched, states = trie.advance(states, symbol_ids[positions])
        visited_states.append(states)
        positions = positions[matched]
        continuing = np.flatnonzero(words.runs_on[positions])
        positions = positions[continuing] + 1
        states = states[continuing]
    return np.concatenate(visited_states)


def _drop_subsumed_phrases(counts: DataFrame, percent: int) -> DataFrame:
    """Return the phrases not subsumed by a longer phrase, with their ``length``.

    Extending a phrase never increases its count, so only one-word extensions need checking.
    """
    phrases = counts.withColumn("length", size(split("phrase", " "))).filter(
        "length > 1"
    )
    prefix_and_suffix = [
        expr(f"substring_index(phrase, ' ', {sign}(length - 1))") for sign in "+-"
    ]
    subphrases = phrases.filter("length > 2").select(
        "lang", explode(array(*prefix_and_suffix)), "a"
    )
    extension_counts = (
        subphrases.toDF(*_PHRASE_KEYS, "a")
        .groupBy(_PHRASE_KEYS)
        .agg(F.max("a").alias("around"))
    )
    not_subsumed = col("around").isNull() | (100 * col("around") < percent * col("a"))
    return (
        phrases.join(extension_counts, _PHRASE_KEYS, "left")
        .filter(not_subsumed)
        .drop("around")
    )


def _score_weakest_splits(
    phrases: DataFrame, counts: DataFrame, word_totals: DataFrame
) -> DataFrame:
    """Add ``score``, ``l`` and ``r`` of each phrase's weakest split, in exact decimal arithmetic."""
    splits = phrases.withColumn("k", explode(sequence(lit(1), col("length") - 1)))
    for count_col, n_words_expr in (("l", "k"), ("r", "k - length")):
        parts = splits.withColumn(
            "part", expr(f"substring_index(phrase, ' ', {n_words_expr})")
        )
        splits = join_lookup(
            parts, counts.toDF("lang", "part", count_col), ["lang", "part"], "inner"
        )
    score = expr("(1000 * a::decimal(19) * n) div (l::decimal(19) * r)").alias("score")
    weakest_split = F.min(struct(score, "k", "l", "r")).alias("cut")
    scored = (
        join_lookup(splits, word_totals, ["lang"], "inner")
        .groupBy(*_PHRASE_KEYS, "a", "n")
        .agg(weakest_split)
    )
    return scored.select(*_PHRASE_KEYS, "a", "cut.l", "cut.r", "n", "cut.score")


def _rank_phrases(scored: DataFrame, limit: int) -> DataFrame:
    order = [desc("score"), desc("a"), "phrase"]
    top_phrases = scored
    for n_buckets in _FREQUENCY_TIERS:
        salted = top_phrases.withColumn("heat", pmod(xxhash64("phrase"), n_buckets))
        top_phrases = top_per_group(salted, ["lang", "heat"], order, limit, "rank")
    return top_phrases.select("lang", col("rank").cast("long"), *scored.columns[1:])
