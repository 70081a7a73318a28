"""Sampled SentencePiece encoding and lossless decoding, without a shuffle.

A text's segmentation is sampled from all possible ones, with probability proportional to the
product of its piece probabilities raised to ``alpha`` (Kudo, "Subword Regularization", 2018).
Forward filtering sums the path weights into each lattice node; backward sampling then draws pieces
one at a time, starting from the end.
"""

import operator
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import lit, xxhash64

from pricepanel.llm.batches import apply_per_chunk
from pricepanel.llm.lattice import Lattice, TrieMatcher, WordBatch
from pricepanel.llm.text import GOLDEN_GAMMA, mix64
from pricepanel.llm.vocabulary import Vocabulary

_SAMPLING_BITS = 30
_NO_PIECE = -1
# Sampling needs roughly 60 times the chunk size in working memory.
_CHUNK_BYTES = 1 << 20


def sample_piece_ids(
    text: Column, key: Column, vocabulary: Vocabulary, alpha: float = 0.5, seed: int = 0
) -> Column:
    """Return the piece ids of one sampled segmentation of each whole text.

    Sampling is deterministic given the text, the row's ``key`` and ``seed``, so task retries and
    repartitioning give the same ids; vary the seed by epoch. Rows with equal texts and keys,
    including null keys, get equal ids. An ``alpha`` of 0 samples segmentations uniformly, and a
    large value selects a most likely one. Texts are not normalised. Null input returns null, and
    an empty text returns an empty array. The result is a column expression, so other columns and
    empty tables are unaffected.
    """
    encode = _make_encoder(vocabulary, alpha)
    row_seed = xxhash64(lit(seed), key)
    return apply_per_chunk(
        encode, "array<int>", text, row_seed, chunk_bytes=_CHUNK_BYTES
    )


def decode_piece_ids(piece_ids: Column, vocabulary: Vocabulary) -> Column:
    """Decode piece ids to the exact original text, whichever segmentation was sampled.

    Null input returns null. Control, null and out-of-vocabulary ids are skipped, and invalid UTF-8
    bytes are replaced with U+FFFD.
    """
    return apply_per_chunk(
        _make_decoder(vocabulary), "string", piece_ids.cast("array<int>")
    )


def sample_and_verify_pieces(
    text: Column, key: Column, vocabulary: Vocabulary, alpha: float = 0.5, seed: int = 0
) -> Column:
    """Return ``piece_ids`` as in ``sample_piece_ids``, plus a ``lossless`` round-trip flag.

    Encoding and decoding share one Python worker, which halves the memory they need per task.
    """
    encode = _make_encoder(vocabulary, alpha)
    decode = _make_decoder(vocabulary)

    def round_trip(texts: pa.Array, keys: pa.Array) -> pa.Array:
        ids = encode(texts, keys)
        is_lossless = pa.array(
            map(operator.eq, decode(ids), texts.tolist()), pa.bool_()
        )
        return pa.StructArray.from_arrays([ids, is_lossless], ["piece_ids", "lossless"])

    return_type = "struct<piece_ids: array<int>, lossless: boolean>"
    row_seed = xxhash64(lit(seed), key)
    return apply_per_chunk(
        round_trip, return_type, text, row_seed, chunk_bytes=_CHUNK_BYTES
    )


def _make_encoder(
    vocabulary: Vocabulary, alpha: float
) -> Callable[[pa.Array, pa.Array], pa.Array]:
    if alpha < 0:
        raise ValueError("alpha must not be negative")
    matcher = TrieMatcher(vocabulary)
    log_weights = alpha * vocabulary.scores.astype(np.float64)

    def encode(texts: pa.Array, keys: pa.Array) -> pa.Array:
        words = matcher.split(
            [vocabulary.prefix + text if text else "" for text in texts.tolist()]
        )
        lattice = matcher.lattice(words.distinct)
        sampling_tables = _filter_forward(lattice, log_weights)
        slots = _sample_backward(
            words, lattice, sampling_tables, keys.to_numpy(), vocabulary
        )
        filled_idx = np.flatnonzero(slots != _NO_PIECE)
        offsets = np.searchsorted(filled_idx, words.bounds[words.first_word]).astype(
            np.int32
        )
        return pa.ListArray.from_arrays(
            offsets, slots[filled_idx], mask=texts.is_null()
        )

    return encode


def _make_decoder(vocabulary: Vocabulary) -> Callable[[pa.Array], list[str | None]]:
    piece_bytes = pa.array([*vocabulary.spellings(), b""], pa.binary())
    empty_id = len(piece_bytes) - 1
    prefix = vocabulary.prefix

    def decode(id_lists: pa.Array) -> list[str | None]:
        ids = id_lists.flatten().fill_null(empty_id).to_numpy()
        parts = piece_bytes.take(np.where((ids >= 0) & (ids < empty_id), ids, empty_id))
        offsets = np.cumsum(
            [0, *pc.list_value_length(id_lists).fill_null(0).tolist()], dtype=np.int32
        )
        joined = pc.binary_join(
            pa.ListArray.from_arrays(offsets, parts, mask=id_lists.is_null()), b""
        )
        return [
            None if data is None else data.decode(errors="replace").removeprefix(prefix)
            for data in joined.tolist()
        ]

    return decode


def _filter_forward(
    lattice: Lattice, log_weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's first incoming edge and each edge's cumulative sampling threshold.

    Thresholds are integers, so a word's thresholds don't depend on the other words in its chunk.
    """
    node_log_weights = np.zeros(lattice.n_nodes)
    edge_log_weights = log_weights[lattice.piece]
    for edges, group_starts, nodes in lattice.layers():
        edge_log_weights[edges] += node_log_weights[lattice.source[edges]]
        node_log_weights[nodes] = np.logaddexp.reduceat(
            edge_log_weights[edges], group_starts
        )

    edge_log_weights -= node_log_weights[lattice.target]
    thresholds = (
        (np.exp(edge_log_weights, out=edge_log_weights) * 2**_SAMPLING_BITS)
        .astype(np.int64)
        .cumsum()
    )
    starts = lattice.target_bounds[:-1]
    stops = lattice.target_bounds[1:]
    thresholds -= np.repeat(
        np.where(starts > 0, thresholds[starts - 1], 0), stops - starts
    )
    thresholds[stops - 1] = 2**_SAMPLING_BITS
    first_edge = np.full(lattice.n_nodes, _NO_PIECE, np.int32)
    first_edge[lattice.target[starts]] = starts
    return first_edge, thresholds.astype(np.int32)


def _sample_backward(
    words: WordBatch,
    lattice: Lattice,
    sampling_tables: tuple[np.ndarray, np.ndarray],
    keys: np.ndarray,
    vocabulary: Vocabulary,
) -> np.ndarray:
    """Return one slot per text byte, with each sampled piece's id stored at its last byte.

    Sampling is vectorised across words. Each draw hashes the row's key and the offset in its text.
    """
    first_edge, thresholds = sampling_tables
    slots = np.full(len(words.data), _NO_PIECE, np.int32)
    text_starts = words.bounds[words.first_word[:-1]].view(np.uint64)
    seeds = np.repeat(
        keys.view(np.uint64) - text_starts * GOLDEN_GAMMA, np.diff(words.first_word)
    )
    last_byte_idx = words.bounds[1:] - 1
    edge = first_edge[lattice.word_ends][words.kind].astype(np.intp)
    while len(edge):
        draw = (
            mix64(seeds + last_byte_idx.view(np.uint64) * GOLDEN_GAMMA)
            >> 64 - _SAMPLING_BITS
        ).view(np.int64)
        pending_idx = np.flatnonzero(draw >= thresholds[edge])
        while len(pending_idx):
            edge[pending_idx] += 1
            pending_idx = pending_idx[
                draw[pending_idx] >= thresholds[edge[pending_idx]]
            ]

        piece_ids = lattice.piece[edge]
        n_bytes = lattice.n_bytes[edge]
        slots[last_byte_idx] = piece_ids
        unknown_idx = np.flatnonzero(piece_ids == vocabulary.unknown)
        for offset in range(n_bytes[unknown_idx].max(initial=0)):
            byte_idx = (
                last_byte_idx[unknown_idx[n_bytes[unknown_idx] > offset]] - offset
            )
            slots[byte_idx] = vocabulary.byte_ids[words.data[byte_idx]]

        edge = first_edge[lattice.source[edge]]
        active_idx = np.flatnonzero(edge != _NO_PIECE)
        edge = edge[active_idx].astype(np.intp)
        last_byte_idx = (last_byte_idx - n_bytes)[active_idx]
        seeds = seeds[active_idx]
    return slots
