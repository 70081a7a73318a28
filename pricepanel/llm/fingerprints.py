"""Document fingerprints from closed syncmers, in built-in functions and without a shuffle.

A run of ``k`` words is a closed syncmer if, of its inner runs of ``s`` words, the one with the
smallest hash is the first or the last (Edgar, "Syncmers are more sensitive than minimizers",
2021). The choice depends on those ``k`` words alone, so a passage has the same anchors wherever it
is pasted. About 2 in ``k - s + 1`` runs are chosen, and at least one in any ``2k - s - 1`` words.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_join,
    array_union,
    coalesce,
    col,
    concat,
    least,
    lit,
    lower,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from pricepanel.llm.columns import bind_once

# A word is a run in the scripts that use spaces, or any other single character, such as a Chinese,
# Japanese or Thai one.
_WORD_PATTERN = r"[!-\x{0DFF}\x{10A0}-\x{1FFF}]+|\S"


def fingerprint_documents(
    docs: DataFrame, text_col: str = "text", k: int = 8, s: int = 2
) -> DataFrame:
    """Add each whole text's ``anchors`` and its ``fingerprint``, replacing columns of those names.

    Every row is kept, repeated ones too. A null or blank text has no anchors and the fingerprint
    ``""``.
    """
    anchored = docs.withColumn("anchors", syncmer_anchors(col(text_col), k, s))
    return anchored.withColumn("fingerprint", fingerprint(col("anchors")))


def syncmer_anchors(text: Column, k: int = 8, s: int = 2) -> Column:
    """The closed syncmers of a text in order, each as ``position`` (words from 0) and ``hash``.

    Case and spacing are ignored. Where inner runs tie for the smallest hash, one at an edge is
    enough. A text too short to hold a syncmer is anchored on its single words instead.
    """
    if not 1 <= s < k:
        raise ValueError("the inner length s must be at least 1 and less than k")
    last = k - s

    def is_closed(inner: Column, at: Column) -> Column:
        edge = least(inner[at], inner[at + last])
        closed = lit(True)
        for offset in range(1, last):
            closed &= edge <= inner[at + offset]
        return closed

    def syncmers(inner: Column) -> Column:
        covering = [*range(0, last, s), last]
        return transform(
            F.filter(_window_starts(inner, last + 1), lambda at: is_closed(inner, at)),
            lambda at: _make_anchor(
                at, xxhash64(*[inner[at + offset] for offset in covering])
            ),
        )

    def anchors(words: Column) -> Column:
        inner = transform(
            _window_starts(words, s),
            lambda at: xxhash64(*[words[at + i] for i in range(s)]),
        )
        single_words = transform(
            words, lambda word, at: _make_anchor(at, xxhash64(word))
        )
        return bind_once(
            bind_once(inner, syncmers),
            lambda found: when(size(found) > 0, found).otherwise(single_words),
        )

    folded = lower(coalesce(text, lit("")))
    return bind_once(regexp_extract_all(folded, lit(_WORD_PATTERN), 0), anchors)


def fingerprint(anchors: Column) -> Column:
    """The anchors' hashes as one string of hexadecimal numbers, in the order of the text."""
    return array_join(transform(anchors["hash"], lambda value: F.hex(value)), " ")


def anchor_similarity(left: Column, right: Column) -> Column:
    """The Jaccard similarity of two texts' sets of anchors; 1 if neither has any."""
    distinct = size(array_union(left["hash"], right["hash"]))
    shared = size(array_intersect(left["hash"], right["hash"]))
    return coalesce(try_divide(shared, distinct), lit(1.0))


def matching_positions(left: Column, right: Column) -> Column:
    """Where two texts share anchors: ``left`` and ``right`` word positions, ascending by ``left``.

    A copied passage shows as matches with one and the same difference of positions. An anchor that
    a text repeats is matched by its first occurrence.
    """

    def tagged(anchors: Column, side: int) -> Column:
        return transform(
            anchors,
            lambda anchor: struct(
                anchor["hash"].alias("hash"),
                lit(side).alias("side"),
                (anchor["position"] * side).alias("signed"),
            ),
        )

    def matches(merged: Column) -> Column:
        borders = F.filter(
            _window_starts(merged, 2),
            lambda at: (merged[at]["hash"] == merged[at + 1]["hash"])
            & (merged[at]["side"] < merged[at + 1]["side"]),
        )
        return transform(
            borders,
            lambda at: struct(
                (-merged[at]["signed"]).alias("left"),
                merged[at + 1]["signed"].alias("right"),
            ),
        )

    # Left positions are negated, which sorts both texts' first occurrences next to each other.
    return sort_array(
        bind_once(sort_array(concat(tagged(left, -1), tagged(right, 1))), matches)
    )


def _window_starts(items: Column, length: int) -> Column:
    """The indexes at which ``length`` consecutive items begin."""
    last = size(items) - length
    return when(last >= 0, sequence(lit(0), last)).otherwise(array())


def _make_anchor(position: Column, value: Column) -> Column:
    return struct(position.alias("position"), value.alias("hash"))
