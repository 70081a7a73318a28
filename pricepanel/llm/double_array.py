"""A double-array trie over sequences of integer symbols, with vectorised traversal.

Each state is a cell index. A label transitions from ``state`` to cell ``base[state] + label`` if
that cell's ``check`` equals ``state`` (Aoe, "An Efficient Digital Search Algorithm by Using a
Double-Array Structure", 1989). Each symbol is encoded as a few 4-bit labels, which keeps a state's
children close together and the arrays dense, regardless of vocabulary size.
"""

from dataclasses import dataclass

import numpy as np

ROOT = 0

_BITS_PER_LABEL = 4
_NUM_LABELS = 1 << _BITS_PER_LABEL
_EMPTY_CELL = -1


@dataclass(frozen=True, eq=False)
class DoubleArray:
    """The ``base`` and ``check`` arrays of a trie whose symbol IDs are less than ``n_symbols``."""

    base: np.ndarray
    check: np.ndarray
    n_symbols: int

    @classmethod
    def build(
        cls, symbols: np.ndarray, lengths: np.ndarray, n_symbols: int
    ) -> tuple["DoubleArray", np.ndarray]:
        """Return a trie of each row's first ``lengths`` symbols, and each row's accepting state."""
        parents, labels, end_nodes = _build_edges(
            symbols, lengths, _label_shifts(n_symbols)
        )
        cells = np.concatenate([[ROOT], _assign_cells(parents, labels)])
        base = np.zeros(cells.max() + _NUM_LABELS, np.int32)
        check = np.full(len(base), _EMPTY_CELL, np.int32)
        base[cells[parents]], check[cells[1:]] = cells[1:] - labels, cells[parents]
        return cls(base, check, n_symbols), cells[end_nodes]

    def advance(
        self, states: np.ndarray, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Advance each state by its symbol; return valid transitions' indices and new states."""
        is_valid = np.ones(len(states), bool)
        for shift in _label_shifts(self.n_symbols):
            next_states = self.base.take(states) + (symbols >> shift & _NUM_LABELS - 1)
            is_valid &= self.check.take(next_states) == states
            states = next_states
        indices = np.flatnonzero(is_valid)
        return indices, states[indices]


def _label_shifts(n_symbols: int) -> range:
    """Return the bit offset of each label within a symbol, most significant first."""
    return range(0, n_symbols.bit_length(), _BITS_PER_LABEL)[::-1]


def _build_edges(
    symbols: np.ndarray, lengths: np.ndarray, shifts: range
) -> tuple[np.ndarray, ...]:
    """Return the parents and labels of the non-root nodes, in node order, and each row's end node."""
    nodes = np.zeros(len(symbols), np.int64)
    levels = [np.empty(0, np.int64)]
    n_nodes = 1
    for column in range(symbols.shape[1]):
        rows = np.flatnonzero(lengths > column)
        for shift in shifts:
            edge_keys = nodes[rows] * _NUM_LABELS + (
                symbols[rows, column] >> shift & _NUM_LABELS - 1
            )
            edges, child_idx = np.unique(edge_keys, return_inverse=True)
            nodes[rows], n_nodes = n_nodes + child_idx, n_nodes + len(edges)
            levels.append(edges)
    return *np.divmod(np.concatenate(levels), _NUM_LABELS), nodes


def _assign_cells(parents: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Assign each node a cell. Sibling groups are consecutive; nodes without siblings fill gaps."""
    _, first_child, sibling_group, sizes = np.unique(parents, True, True, True)
    min_labels = labels[first_child]
    max_labels = labels[first_child + sizes - 1]
    widths = np.where(sizes > 1, max_labels - min_labels + 1, 0)
    cells = (_NUM_LABELS + np.cumsum(widths) - widths - min_labels)[
        sibling_group
    ] + labels
    is_only_child = (sizes == 1)[sibling_group]
    is_free = np.ones(_NUM_LABELS + widths.sum() + is_only_child.sum(), bool)
    is_free[:_NUM_LABELS] = is_free[cells[~is_only_child]] = False
    cells[is_only_child] = np.flatnonzero(is_free)[: is_only_child.sum()]
    return cells
