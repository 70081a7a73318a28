"""Arrow UDF helpers that process their input in chunks of bounded size."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, struct
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

_CHUNK_BYTES = 2 << 20


def apply_per_chunk(
    func: Callable[..., object],
    return_type: str,
    *columns: Column,
    chunk_bytes: int = _CHUNK_BYTES,
) -> Column:
    """Apply ``func`` to Arrow arrays of ``columns``; it must return one value per row.

    Spark sizes batches mainly by row count. They are split further by the byte size of the first
    column (a string or list), so peak memory depends on the largest row, not on the whole batch.
    """
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for chunk in split_batches(
            map(pa.RecordBatch.from_struct_array, batches), "_0", chunk_bytes
        ):
            yield pa.array(func(*chunk.columns), arrow_type)

    input_struct = struct(*[column.alias(f"_{i}") for i, column in enumerate(columns)])
    return arrow_udf(process_batches, spark_type)(input_struct)


def apply_per_text(
    func: Callable[[str], object], return_type: str, text: Column
) -> Column:
    """Apply ``func`` to each text value; null is passed as an empty string."""
    return apply_per_chunk(
        lambda texts: [func(value or "") for value in texts.to_pylist()],
        return_type,
        text,
    )


def split_batches(
    batches: Iterator[pa.RecordBatch], column: str, chunk_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks holding about ``chunk_bytes`` of ``column``, or a single row."""
    for batch in batches:
        for start, stop in _chunk_bounds(batch[column], chunk_bytes):
            yield batch[start:stop]
        # Python workers are reused and would otherwise never free their largest batch's memory.
        pa.default_memory_pool().release_unused()


def _chunk_bounds(values: pa.Array, chunk_bytes: int) -> Iterator[tuple[int, int]]:
    if pa.types.is_list(values.type):
        row_bytes = pc.multiply(
            pc.list_value_length(values), values.type.value_type.byte_width
        )
    else:
        row_bytes = pc.binary_length(values)
    chunk_ids = np.cumsum(row_bytes.fill_null(0).to_numpy()) // chunk_bytes
    starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist()
    return zip(starts, [*starts[1:], len(values)])
