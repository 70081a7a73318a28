"""Lattice of all possible segmentations of a batch of texts into vocabulary pieces.

Texts are first split at boundaries that no piece can span. The resulting words can be segmented
independently and repeat often, so the lattice is built only for the distinct words.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import chain, pairwise

import ahocorasick
import numpy as np
import pyarrow as pa

from pricepanel.llm.double_array import ROOT, DoubleArray
from pricepanel.llm.vocabulary import Vocabulary

# SentencePiece forbids this character in pieces, so matches never cross word boundaries.
_SEPARATOR = "\0"
# Bytes at or above this value never occur in UTF-8.
_UTF8_BYTES = 0xF5

# (source, target, score, number of token ids emitted)
Edge = tuple[int, int, float, int]


@dataclass(frozen=True)
class WordBatch:
    """Texts concatenated into one UTF-8 buffer, ``data``, and split into words.

    Word ``i`` spans ``bounds[i]`` to ``bounds[i + 1]`` and equals ``distinct[kind[i]]``. Text ``t``
    consists of the words ``first_word[t]`` up to ``first_word[t + 1]``.
    """

    data: np.ndarray
    bounds: np.ndarray
    first_word: np.ndarray
    kind: np.ndarray
    distinct: list[str]


@dataclass(frozen=True)
class Lattice:
    """Segmentation graph for a list of words; nodes are character boundaries, edges are pieces.

    Edges are sorted by depth (the offset of ``target`` within its word), then by target, then by
    ``source``. All edges at the same depth can therefore be relaxed at once.
    """

    source: np.ndarray
    target: np.ndarray
    piece: np.ndarray
    n_bytes: np.ndarray
    depth_bounds: np.ndarray
    word_ends: np.ndarray
    n_nodes: int

    @cached_property
    def target_bounds(self) -> np.ndarray:
        """Start offset of each target's edges, followed by the total edge count."""
        return np.flatnonzero(np.diff(self.target, prepend=-1, append=-1))

    def layers(self) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Yield (edge slice, per-target offsets within the slice, targets) for each depth."""
        starts = self.target_bounds
        targets = self.target[starts[:-1]]
        for first, stop in pairwise(
            np.searchsorted(starts, self.depth_bounds).tolist()
        ):
            edges = slice(starts.item(first), starts.item(stop))
            yield edges, starts[first:stop] - edges.start, targets[first:stop]


class PieceMatcher:
    """Finds vocabulary pieces in texts; lookup tables are built lazily, once per task."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary

    def split(self, texts: list[str]) -> WordBatch:
        """Split texts between characters whose adjacent bytes never occur together in a piece."""
        encoded = [text.encode() for text in texts]
        text_bounds = np.cumsum([0, *map(len, encoded)])
        data = np.frombuffer(b"".join(encoded), np.uint8)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = self._separable.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_boundary[text_bounds] = True
        bounds = np.flatnonzero(is_boundary)
        buffers = pa.py_buffer(bounds), pa.py_buffer(data)
        words = pa.LargeStringArray.from_buffers(
            len(bounds) - 1, *buffers
        ).dictionary_encode()
        first_word = np.searchsorted(bounds, text_bounds)
        distinct = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        return WordBatch(data, bounds, first_word, words.indices.to_numpy(), distinct)

    def lattice(self, words: list[str]) -> Lattice:
        """Build a lattice of all piece matches, with fallback edges for unknown characters."""
        joined = _SEPARATOR + _SEPARATOR.join(words)
        spans = np.fromiter(map(len, words), np.int64, len(words)) + 1
        word_ends = np.cumsum(spans) - 1
        depth = np.arange(spans.sum()) - np.repeat(word_ends - spans + 1, spans)

        target, piece = self.matches(joined)
        n_chars, n_bytes = self._piece_sizes
        is_unknown = depth > 0
        is_unknown[target[n_chars[piece] == 1]] = False
        unknown_idx = np.flatnonzero(is_unknown)
        insert_idx = np.searchsorted(target, unknown_idx, side="right")
        size = np.insert(
            n_bytes[piece], insert_idx, [len(joined[i].encode()) for i in unknown_idx]
        )
        piece = np.insert(piece, insert_idx, self.vocabulary.unknown)
        target = np.insert(target, insert_idx, unknown_idx)

        edge_depth = depth.astype(np.min_scalar_type(spans.max(initial=0)))[target]
        order = np.argsort(edge_depth, kind="stable")
        target = target[order]
        piece = piece[order]
        size = size[order]
        depth_bounds = np.cumsum(np.bincount(edge_depth))
        source = target - n_chars[piece]
        return Lattice(source, target, piece, size, depth_bounds, word_ends, len(depth))

    def matches(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return each match's inclusive end and piece id, sorted by end and then longest first."""
        matches = np.fromiter(chain.from_iterable(self._automaton.iter(text)), np.int32)
        return matches[::2], matches[1::2]

    def edges(self, word: str) -> list[Edge]:
        """Return a single word's lattice as an edge list, sorted by source and then by target."""
        n_chars, scores = self._as_lists
        piece_edges = [
            (end + 1 - n_chars[piece], end + 1, scores[piece], 1)
            for end, piece in self._automaton.iter(word)
        ]
        unknown = [
            (i, char)
            for i, char in enumerate(word)
            if char not in self.vocabulary.pieces
        ]
        fallback_edges = [
            (i, i + 1, scores[-1], len(char.encode())) for i, char in unknown
        ]
        return sorted(piece_edges + fallback_edges)

    @cached_property
    def _as_lists(self) -> tuple[list[int], list[float]]:
        return self._piece_sizes[0].tolist(), self.vocabulary.scores.tolist()

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for text, piece_id in self.vocabulary.pieces.items():
            automaton.add_word(text, piece_id)
        automaton.make_automaton()
        return automaton

    @cached_property
    def _piece_sizes(self) -> np.ndarray:
        """Length of each piece in characters and in bytes, indexed by piece id."""
        pieces = self.vocabulary.pieces
        sizes = np.ones((2, len(self.vocabulary.scores)), np.int16)
        sizes[0, list(pieces.values())] = [len(text) for text in pieces]
        sizes[1, list(pieces.values())] = [len(text.encode()) for text in pieces]
        return sizes

    @cached_property
    def _separable(self) -> np.ndarray:
        """Mask of the byte pairs that are never adjacent within a character or a piece."""
        piece_bytes = np.frombuffer(
            _SEPARATOR.join(self.vocabulary.pieces).encode(), np.uint8
        )
        separable = np.ones((256, 256), bool)
        separable[piece_bytes[:-1], piece_bytes[1:]] = False
        separable[ord(_SEPARATOR), :] = separable[:, ord(_SEPARATOR)] = True
        separable[:, 0x80:0xC0] = False
        return separable.ravel()


class TrieMatcher(PieceMatcher):
    """Vectorised ``PieceMatcher`` that avoids allocating a Python object per match.

    This is faster when the lattice is rebuilt for all words in every batch, as in sampling.
    """

    def matches(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Find matches by scanning backwards from all character ends at once, one byte per step."""
        trie, state_to_piece = self._reversed_pieces
        data = np.frombuffer((_SEPARATOR + text).encode(), np.uint8)
        offsets = np.flatnonzero(np.append(data[1:] & 0xC0 != 0x80, True))[1:]
        ends = np.arange(len(offsets), dtype=np.int32)
        states = np.full(len(offsets), ROOT, np.int32)
        matches = [(ends[:0], states[:0])]
        while len(offsets):
            active, states = trie.advance(states, data.take(offsets))
            offsets = offsets.take(active) - 1
            ends = ends.take(active)
            pieces = state_to_piece.take(states)
            accepted = np.flatnonzero(pieces != self.vocabulary.unknown)
            matches.append((ends.take(accepted), pieces.take(accepted)))
        ends, pieces = map(np.concatenate, zip(*reversed(matches)))
        order = np.argsort(ends, kind="stable")
        return ends.take(order), pieces.take(order)

    @cached_property
    def _reversed_pieces(self) -> tuple[DoubleArray, np.ndarray]:
        """Trie of the pieces' reversed bytes, and a mapping from trie state to piece id."""
        pieces = self.vocabulary.pieces
        reversed_bytes = np.array([text.encode()[::-1] for text in pieces])
        symbols = reversed_bytes.view(np.uint8).reshape(len(reversed_bytes), -1)
        trie, accepting = DoubleArray.build(
            symbols, np.count_nonzero(symbols, axis=1), _UTF8_BYTES
        )
        state_to_piece = np.full(len(trie.base), self.vocabulary.unknown, np.int32)
        state_to_piece[accepting] = list(pieces.values())
        return trie, state_to_piece
