"""The words of many texts at once, for counting phrases inside tasks."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pricepanel.llm.batches import split_batches

# Blanks part words. No phrase runs across punctuation or a line break.
_WORD_SEPARATORS = b" \t"
_PHRASE_DELIMITERS = b".,;:!?\n\v\f\r"

_WORD, _BLANK, _BREAK = range(3)
_BYTE_CLASSES = bytes(
    _BREAK if b in _PHRASE_DELIMITERS else _BLANK if b in _WORD_SEPARATORS else _WORD
    for b in range(256)
)
_CHUNK_BYTES = 4 << 20


@dataclass(frozen=True)
class PhraseWords:
    """Position ``i`` reads ``distinct[word[i]]``, with A to Z in lower case.

    ``runs_on[i]`` tells whether a phrase may go on to the next position. Text ``t`` is in
    ``languages[t]`` and has the positions from ``first[t]`` up to ``first[t + 1]``.
    """

    languages: pa.Array
    first: np.ndarray
    distinct: pa.Array
    word: np.ndarray
    runs_on: np.ndarray

    @classmethod
    def of(cls, languages: pa.Array, texts: pa.Array) -> "PhraseWords":
        """Cut whole texts, none of which is null, into words."""
        ended = pc.binary_join_element_wise(
            pc.ascii_lower(texts.cast(pa.string())), "", "\n"
        )
        bounds = np.frombuffer(ended.buffers()[1], np.int32, len(ended) + 1)
        data = ended.buffers()[2][: bounds[-1]].to_pybytes()
        kinds = np.frombuffer(data.translate(_BYTE_CLASSES), np.uint8)
        in_word = kinds == _WORD
        starts, ends = (
            np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2).T.copy()
        )

        offsets = np.concatenate([[0], np.cumsum(ends - starts)]).astype(np.int32)
        buffers = pa.py_buffer(offsets), pa.py_buffer(
            data.translate(None, _WORD_SEPARATORS + _PHRASE_DELIMITERS)
        )
        words = pa.StringArray.from_buffers(len(starts), *buffers).dictionary_encode()
        continues = np.ones(len(starts) + 1, bool)
        continues[np.searchsorted(starts, np.flatnonzero(kinds == _BREAK))] = False
        first = np.searchsorted(starts, bounds)
        return cls(
            languages, first, words.dictionary, words.indices.to_numpy(), continues[1:]
        )

    def per_position(self, of_texts: np.ndarray) -> np.ndarray:
        """Repeat each text's value for all its positions."""
        return np.repeat(of_texts, np.diff(self.first))

    def spell(self, starts: np.ndarray, length: int) -> pa.Array:
        """The phrases of ``length`` words that begin at these positions, joined by spaces."""
        words = [
            self.distinct.take(self.word[starts + offset]) for offset in range(length)
        ]
        return pc.binary_join_element_wise(*words, " ")


def read_words(batches: Iterator[pa.RecordBatch]) -> Iterator[PhraseWords]:
    """The words of rows of ``lang`` and ``text``, a few megabytes of whole texts at a time."""
    for chunk in split_batches(batches, "text", _CHUNK_BYTES):
        yield PhraseWords.of(chunk["lang"], chunk["text"])
