"""Bitmap prefilter that avoids shuffling wide rows whose join key cannot match."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, get, getbit, lit, pmod, shiftright, xxhash64

from pricepanel.llm.columns import add_lookup_column

_BITS_PER_KEY = 32
MAX_BITS = 1 << 27


def add_sparse_lookup_column(
    df: DataFrame, key: Column, lookup_df: DataFrame
) -> tuple[DataFrame, str]:
    """Like ``add_lookup_column``, but for sparse matches: most unmatched rows skip the shuffle.

    Prefiltering scans ``df`` twice, so it is skipped if ``lookup_df`` would saturate the bitmap.
    """
    if lookup_df.count() > MAX_BITS // 2:
        return add_lookup_column(df, key, lookup_df)
    might_match = might_contain(lookup_df, key)
    joined, value_col = add_lookup_column(df.filter(might_match), key, lookup_df)
    return (
        joined.union(df.filter(~might_match).withColumn(value_col, lit(None))),
        value_col,
    )


def might_contain(
    keys_df: DataFrame, key: Column | str, max_bits: int = MAX_BITS
) -> Column:
    """Test whether ``key`` may be in the first column of ``keys_df``.

    There are no false negatives and about 3% false positives. Keys are hashed into a bitmap of at
    most ``max_bits`` (16 MB by default). Above roughly four million keys the false positive rate
    rises. Callers must still apply an exact match downstream.
    """
    n_words = max(1, min(max_bits, _BITS_PER_KEY * keys_df.count()) // 64)
    probe_bit, build_bit = (
        pmod(xxhash64(col), 64 * n_words) for col in (key, keys_df[0])
    )
    words = build_bitmap(keys_df, build_bit, n_words)
    bitmap = keys_df.sparkSession.createDataFrame(pa.table({"words": [words]})).scalar()
    word = get(bitmap, shiftright(probe_bit, 6).cast("int"))
    return getbit(word, (probe_bit % 64).cast("int")) == 1


def build_bitmap(df: DataFrame, place: Column, n_words: int) -> np.ndarray:
    """Build a bitmap of ``n_words`` 64-bit words, setting the bit at index ``place`` per row."""
    nonzero_words = (
        df.select(place.alias("place"))
        .groupBy(shiftright("place", 6))
        .agg(expr("bit_or(shiftleft(1L, int(place % 64)))"))
        .toArrow()
    )
    words = np.zeros(n_words, np.int64)
    words[nonzero_words.column(0).to_numpy()] = nonzero_words.column(1).to_numpy()
    return words
