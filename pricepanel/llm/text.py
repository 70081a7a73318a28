"""Characters, words and n-grams of one text as NumPy arrays, for use inside tasks."""

import re
import unicodedata

import numpy as np
from xxhash import xxh3_64_intdigest

OTHER, SPACE, DIGIT, MARK, LETTER, CAPITAL = range(6)

# 2^64 divided by the golden ratio: an odd multiplier that spreads small differences widely.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
# The two multipliers of the SplitMix64 finaliser.
_SPLITMIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
# Code points of the scripts that are written without spaces: Thai to Myanmar, Khmer, and the blocks
# of Chinese and Japanese with their punctuation. Each of these characters is a word of its own.
_UNSPACED_SCRIPT_RANGES = [
    range(0x0E00, 0x10A0),
    range(0x1780, 0x1800),
    range(0x2E80, 0xA4D0),
    range(0xF900, 0xFB00),
    range(0xFF00, 0xFFF0),
    range(0x20000, 0x40000),
]
_UNSPACED_BOUNDS = np.array(
    [(block.start, block.stop) for block in _UNSPACED_SCRIPT_RANGES]
).ravel()
_UNSPACED_RUN_PATTERN = re.compile(
    f"[{''.join(f'{chr(b[0])}-{chr(b[-1])}' for b in _UNSPACED_SCRIPT_RANGES)}]+"
)


def _classify_char(character: str) -> int:
    if character.isspace():
        return SPACE
    category = unicodedata.category(character)
    if category == "Lu":
        return CAPITAL
    return {"L": LETTER, "M": MARK, "N": DIGIT}.get(category[0], OTHER)


# Unicode's first four planes hold all its letters, digits and spaces.
_CHAR_CLASSES = np.fromiter(map(_classify_char, map(chr, range(4 << 16))), np.uint8)


def code_points(text: str) -> np.ndarray:
    """The text's characters as numbers."""
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def classify_code_points(codes: np.ndarray) -> np.ndarray:
    """``OTHER``, ``SPACE``, ``DIGIT``, ``MARK``, ``LETTER`` or ``CAPITAL`` per code point."""
    return _CHAR_CLASSES.take(codes, mode="clip")


def word_hashes(text: str) -> np.ndarray:
    """A 64-bit hash of each lower-cased word: what white space parts, or an unspaced character."""
    if not text.isascii() and code_points(text).max() >= _UNSPACED_BOUNDS[0]:
        text = _UNSPACED_RUN_PATTERN.sub(lambda run: f" {' '.join(run[0])} ", text)
    words = text.lower().split()
    return np.fromiter(
        map(xxh3_64_intdigest, map(str.encode, words)), np.uint64, len(words)
    )


def word_bounds(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each word starts, and where it ends (exclusive), in code points."""
    in_word = joins = classify_code_points(codes) != SPACE
    if codes.max(initial=0) >= _UNSPACED_BOUNDS[0]:
        joins = in_word & (_UNSPACED_BOUNDS.searchsorted(codes, "right") % 2 == 0)
    parted = np.ones(len(codes) + 1, bool)
    parted[1:-1] = ~(joins[:-1] & joins[1:])
    return (
        np.flatnonzero(in_word & parted[:-1]),
        np.flatnonzero(in_word & parted[1:]) + 1,
    )


def ngram_hashes(items: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of every run of ``length`` consecutive 64-bit items."""
    count = max(len(items) - length + 1, 0)
    hashes = np.full(count, length, np.uint64)
    for offset in range(length):
        hashes ^= items[offset : offset + count]
        hashes *= GOLDEN_GAMMA
    return hashes


def mix64(values: np.ndarray) -> np.ndarray:
    """Turn 64-bit numbers, however alike, into ones that look independent."""
    values = (values ^ (values >> 30)) * _SPLITMIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _SPLITMIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def unique_counts(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values in ascending order, and how often each occurs."""
    ordered = np.sort(values)
    borders = np.ones(len(ordered) + 1, bool)
    borders[1:-1] = ordered[1:] != ordered[:-1]
    starts = np.flatnonzero(borders)
    return ordered[starts[:-1]], starts[1:] - starts[:-1]


def concat_ranges(starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """The numbers from each start up to its stop, one range after another."""
    sizes = stops - starts
    return np.repeat(stops - np.cumsum(sizes), sizes) + np.arange(sizes.sum())
