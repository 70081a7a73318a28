"""Distributed summation of large count vectors, partitioned into pages.

Each task emits a page's non-zero entries as two arrays, so Spark shuffles only a few bytes per
entry and avoids aggregating a row for each. Pages are bounded in size and summed by one task each.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pricepanel.llm.text import unique_counts
from pricepanel.session import get_shuffle_partitions

VECTOR_PAGE_SCHEMA = "page long, places binary, counts binary"

_MAX_PAGE_BITS = 20
_PAGES_PER_PARTITION = 4


@dataclass(frozen=True)
class CountVector:
    """Vector layout: ``2 ** page_bits`` entries per page; per-task counts must fit ``count_type``."""

    page_bits: int
    count_type: type

    @classmethod
    def of_length(cls, length: int, count_type: type, df: DataFrame) -> "CountVector":
        """Choose a page size that spreads work over all shuffle partitions of ``df``'s session."""
        page_size = length // (_PAGES_PER_PARTITION * get_shuffle_partitions(df))
        return cls(min(page_size.bit_length(), _MAX_PAGE_BITS), count_type)

    def parts(self, indices: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        """Encode the counts at ascending ``indices`` as rows of ``VECTOR_PAGE_SCHEMA``."""
        pages, sizes = unique_counts(indices >> self.page_bits)
        offsets = np.concatenate([[0], np.cumsum(sizes)])
        packed_indices = pack_binary(
            (indices & (1 << self.page_bits) - 1).astype(np.uint32), offsets
        )
        packed_counts = pack_binary(counts.astype(self.count_type), offsets)
        return pa.record_batch(
            {"page": pages, "places": packed_indices, "counts": packed_counts}
        )

    def summed(self, partial_counts: DataFrame, min_total: int = 1) -> DataFrame:
        """Sum the partial counts into a ``total`` per ``place``, dropping any below ``min_total``."""

        def sum_page(
            key: tuple, batches: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            totals = np.zeros(1 << self.page_bits, np.int64)
            for batch in batches:
                counts = unpack_binary(batch["counts"], self.count_type).astype(
                    np.int64
                )
                np.add.at(totals, unpack_binary(batch["places"], np.uint32), counts)
            indices = np.flatnonzero(totals >= min_total)
            page_start = key[0].as_py() << self.page_bits
            yield pa.record_batch(
                {"place": page_start + indices, "total": totals[indices]}
            )

        return partial_counts.groupBy("page").applyInArrow(
            sum_page, "place long, total long"
        )


def pack_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each slice of ``values`` between consecutive ``offsets`` into one binary value."""
    buffers = map(pa.py_buffer, [(offsets * values.itemsize).astype(np.int32), values])
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [None, *buffers])


def unpack_binary(packed: pa.Array, dtype: type) -> np.ndarray:
    """Concatenate the binary values and decode them as one array of ``dtype``."""
    return np.frombuffer(b"".join(packed.to_pylist()), dtype)
