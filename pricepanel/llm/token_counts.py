"""Count tokens under a unigram vocabulary, without materialising tokens or shuffling.

The Viterbi algorithm propagates only the best score and its piece count between nodes. Tie-breaking
matches SentencePiece: a path replaces an earlier one only if it scores strictly higher, so ties go
to the longest final piece.

Each distinct word is solved once, in a vectorised batch. However, SentencePiece accumulates scores
in single precision, so when a word's best paths are nearly tied, the result depends on the score
of the preceding text. Only these ambiguous words are recomputed, edge by edge, from that score.
"""

from array import array
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from sentencepiece import SentencePieceProcessor

from pricepanel.llm.batches import apply_per_chunk
from pricepanel.llm.lattice import Edge, Lattice, PieceMatcher, WordBatch
from pricepanel.llm.text import concat_ranges
from pricepanel.llm.vocabulary import SPACE_MARKER, Vocabulary

# SentencePiece stores path scores in single precision and recentres them to zero at this magnitude.
_RECENTRE_THRESHOLD = 100_000
# Two competing paths may each be rounded twice per character: on addition and on recentring.
_ROUNDING_ERROR_BOUND = 4 * 2.0**-24
_WORD_BATCH_SIZE = 1024
_NO_EDGE = -1
_REMEMBERED_PIECES = 1 << 21


class _ViterbiResult(NamedTuple):
    """Best-path token count (``n_ids``) and numerical stability bounds for each distinct word.

    ``reach`` bounds how far any score within the word deviates from the score before it. Rounding
    cannot change the path as long as no score exceeds ``safe_below`` in magnitude. ``steps`` holds
    the concatenated piece scores of all paths, with ``n_steps`` entries per word.
    """

    n_ids: np.ndarray
    reach: np.ndarray
    safe_below: np.ndarray
    n_steps: np.ndarray
    steps: np.ndarray


class _CachingSolver:
    """Caches Viterbi results across a task's chunks, clearing the cache when it grows too large."""

    def __init__(self, matcher: PieceMatcher):
        self._matcher = matcher
        self._places: dict[str, int] = {}
        self._solved: _ViterbiResult | None = None

    def solve(self, words: list[str]) -> tuple[_ViterbiResult, np.ndarray]:
        """Solve uncached words, then return all cached results and each input word's index."""
        if self._solved and len(self._solved.steps) > _REMEMBERED_PIECES:
            self._places, self._solved = {}, None
        word_to_idx = self._places
        uncached = [word for word in words if word not in word_to_idx]
        word_to_idx.update(
            zip(uncached, range(len(word_to_idx), len(word_to_idx) + len(uncached)))
        )
        result = _run_viterbi(self._matcher.lattice(uncached), self._matcher.vocabulary)
        if self._solved:
            result = _ViterbiResult(*map(np.concatenate, zip(self._solved, result)))
        self._solved = result
        return result, np.fromiter(map(word_to_idx.get, words), np.intp, len(words))


def token_count(text: Column, vocabulary: Vocabulary) -> Column:
    """Return the number of token ids SentencePiece's unigram encoder produces for each full text.

    The model's normalisation is applied, and out-of-vocabulary characters count once per UTF-8
    byte. Null and empty texts return 0. BOS and EOS tokens are not counted. As a column expression,
    it does not affect duplicate rows, other columns or empty tables.
    """
    matcher = PieceMatcher(vocabulary)
    solver = _CachingSolver(matcher)
    normaliser = SentencePieceProcessor(model_proto=vocabulary.model)

    def count_tokens(texts: pa.Array) -> np.ndarray:
        normalised = (normaliser.normalize(value or "") for value in texts.tolist())
        words = matcher.split(
            [value.replace(SPACE_MARKER, " ") for value in normalised]
        )
        counts = _count_tokens_in_context(words, *solver.solve(words.distinct), matcher)
        cum_counts = np.concatenate([[0], np.cumsum(counts)])
        return np.diff(cum_counts[words.first_word])

    return apply_per_chunk(count_tokens, "bigint", text)


def _run_viterbi(lattice: Lattice, vocabulary: Vocabulary) -> _ViterbiResult:
    """Find each word's best path in double precision, and its margin over competing paths."""
    ids_per_edge = np.where(lattice.piece == vocabulary.unknown, lattice.n_bytes, 1)
    scores = vocabulary.scores[lattice.piece]
    best = np.zeros(lattice.n_nodes)
    margin = np.full(lattice.n_nodes, np.inf)
    count, n_steps = np.zeros((2, lattice.n_nodes), np.int32)
    backpointers = np.full(lattice.n_nodes, _NO_EDGE)
    for edges, group_starts, nodes in lattice.layers():
        path_scores = best[lattice.source[edges]] + scores[edges]
        best[nodes] = max_scores = np.maximum.reduceat(path_scores, group_starts)
        (tied,) = (path_scores == best[lattice.target[edges]]).nonzero()
        best_edges = tied[tied.searchsorted(group_starts)]
        path_scores[best_edges] = -np.inf
        backpointers[nodes] = best_edges = edges.start + best_edges
        prev_nodes = lattice.source[best_edges]
        margin[nodes] = np.minimum(
            margin[prev_nodes],
            max_scores - np.maximum.reduceat(path_scores, group_starts),
        )
        count[nodes], n_steps[nodes] = (
            count[prev_nodes] + ids_per_edge[best_edges],
            n_steps[prev_nodes] + 1,
        )

    ends = lattice.word_ends
    bounds = np.concatenate([[0], np.cumsum(n_steps[ends])])
    steps = np.empty(bounds[-1], np.float32)
    positions = bounds[1:] - 1
    edge = backpointers[ends]
    while len(edge):
        steps[positions], edge = scores[edge], backpointers[lattice.source[edge]]
        positions = positions[edge != _NO_EDGE] - 1
        edge = edge[edge != _NO_EDGE]
    n_nodes = np.diff(ends, prepend=-1)
    max_delta = np.maximum.reduceat(np.abs(best), ends - n_nodes + 1)
    return _ViterbiResult(
        count[ends],
        max_delta,
        margin[ends] / (n_nodes * _ROUNDING_ERROR_BOUND),
        n_steps[ends],
        steps,
    )


def _count_tokens_in_context(
    words: WordBatch,
    result: _ViterbiResult,
    cache_idx: np.ndarray,
    matcher: PieceMatcher,
) -> np.ndarray:
    """Count each word's tokens in context, replaying each text up to its last ambiguous word."""
    result_idx = cache_idx[words.kind]
    counts = result.n_ids[result_idx]
    max_delta = result.reach[result_idx]
    n_steps = result.n_steps[result_idx]
    cum_delta = np.concatenate([[0], np.cumsum(max_delta)])
    prefix_bound = cum_delta[:-1] - np.repeat(
        cum_delta[words.first_word[:-1]], np.diff(words.first_word)
    )
    score_bound = (
        np.minimum(prefix_bound, _RECENTRE_THRESHOLD + max_delta.max(initial=0))
        + max_delta
    )
    ambiguous = np.flatnonzero(score_bound >= result.safe_below[result_idx])
    text_starts = words.first_word[
        np.searchsorted(words.first_word, ambiguous, "right") - 1
    ]

    stops = np.cumsum(result.n_steps)[result_idx]
    steps = np.append(
        np.float32(0), result.steps[concat_ranges(stops - n_steps, stops)]
    )
    bounds = np.concatenate([[0], np.cumsum(n_steps)])
    safe_score_limit = _RECENTRE_THRESHOLD - 2 * max_delta.max(initial=0)

    def accumulate_scores(score: float, start: int, stop: int) -> tuple[float, int]:
        """Sum unambiguous words' scores in float32, stopping at one that may trigger recentring."""
        first = bounds.item(start)
        steps[first] = score
        cum_scores = np.add.accumulate(steps[first : bounds.item(stop) + 1])
        if (
            abs(score) + 2 * (cum_delta.item(stop) - cum_delta.item(start))
            > safe_score_limit
        ):
            may_recentre = (
                np.abs(cum_scores[bounds[start:stop] - first])
                + 2 * max_delta[start:stop]
                > _RECENTRE_THRESHOLD
            )
            stop = start + int(may_recentre.argmax()) if may_recentre.any() else stop
        return cum_scores.item(bounds.item(stop) - first), stop

    get_edges, score, pos = cache(matcher.edges), 0.0, 0
    for word_idx, text_start in zip(ambiguous.tolist(), text_starts.tolist()):
        if pos <= text_start:
            score, pos = 0.0, text_start
        while pos <= word_idx:
            score, pos = accumulate_scores(
                score, pos, min(word_idx, pos + _WORD_BATCH_SIZE)
            )
            score, counts[pos] = _walk(
                get_edges(words.distinct[words.kind.item(pos)]), score
            )
            pos += 1
    return counts


def _walk(edges: list[Edge], initial_score: float) -> tuple[float, int]:
    """Return one word's final score and token count, matching the encoder's per-step rounding."""
    n_nodes = edges[-1][1] + 1
    best = array("f", [initial_score]) * n_nodes
    count = [0] * n_nodes
    rounded, frontier = array("f", [0]), 0
    for source, target, score, n_ids in edges:
        if abs(offset := best[source]) > _RECENTRE_THRESHOLD:
            for node in range(source, frontier + 1):
                best[node] -= offset
        rounded[0] = best[source] + score
        if not count[target] or rounded[0] > best[target]:
            best[target], count[target] = rounded[0], count[source] + n_ids
            frontier = max(frontier, target)
    return best[-1], count[-1]
