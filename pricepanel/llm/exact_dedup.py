"""Exact duplicates, found through an extendible-hash index, in built-in functions.

A text's key is a hash of its bytes. The index's directory maps the leading bits of a key to a
bucket, so a bucket is a range of keys. An overfull bucket splits on its next bit, and the directory
doubles when it has no such bit yet (Fagin et al., "Extendible Hashing", 1979).

One task owns each bucket and writes its file in the shared folder. It compares the texts of a key
byte by byte and chains those that differ, so a collision never merges two texts. Only the texts
whose key occurs more than once are sent to their owner.
"""

import json
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    from_json,
    lead,
    lit,
    octet_length,
    regexp_replace,
    row_number,
    sha2,
    shiftright,
    shiftrightunsigned,
    when,
    xxhash64,
)

from pricepanel.llm.columns import add_lookup_column
from pricepanel.operators.lookups import join_lookup
from pricepanel.session import get_shuffle_partitions
from pricepanel.sources.staging import stage_result, stage_with_cleanup

# Every run of ASCII white space but a single space, which needs no replacing.
_WHITESPACE_PATTERN = r"[\t-\r][ \t-\r]*| [ \t-\r]+"
_ENTRY_BYTES = 32
# Keys are weighed by this many more bits than evenly filled buckets would need.
_EXTRA_DEPTH = 4


@dataclass(frozen=True)
class HashIndexConfig:
    """A bucket is overfull when its owner would have to read more than ``bucket_bytes``.

    Smaller corpora get smaller buckets, about one per shuffle partition. The directory never has
    more than ``2 ** max_depth`` slots. Fewer ``key_bits`` make longer chains, not other results.
    """

    bucket_bytes: int = 128 << 20
    max_depth: int = 20
    key_bits: int = 63

    def __post_init__(self):
        if self.bucket_bytes < 1 or self.max_depth < 0 or not 1 <= self.key_bits <= 63:
            raise ValueError(
                "need room in the buckets, a depth from 0 and keys of 1 to 63 bits"
            )

    def key_of(self, text: Column) -> Column:
        """A text's key, which is never negative."""
        return shiftrightunsigned(xxhash64(text), 64 - self.key_bits)

    def leading_bits(self, depth: int) -> Column:
        """The first ``depth`` bits of column ``key``."""
        return shiftright("key", self.key_bits - depth).cast("int")


@dataclass(frozen=True)
class Directory:
    """``buckets[slot]`` holds the keys whose first ``depth`` bits spell ``slot``."""

    depth: int
    buckets: tuple[int, ...]

    @classmethod
    def grown(cls, loads: Mapping[int, int], finest: int, capacity: int) -> "Directory":
        """Split one bucket until all fit, given the load of each prefix of ``finest`` bits."""
        running = [
            0,
            *accumulate(loads.get(prefix, 0) for prefix in range(1 << finest)),
        ]
        depth, buckets, count, unchecked = 0, [0], 1, [(0, 0)]
        while unchecked:
            prefix, local_depth = unchecked.pop()
            shift = finest - local_depth
            if (
                not shift
                or running[prefix + 1 << shift] - running[prefix << shift] <= capacity
            ):
                continue
            if local_depth == depth:
                depth, buckets = depth + 1, [
                    bucket for bucket in buckets for _ in range(2)
                ]
            width = 1 << depth - local_depth - 1
            upper_half = (2 * prefix + 1) * width
            buckets[upper_half : upper_half + width] = [count] * width
            count += 1
            unchecked += [
                (2 * prefix, local_depth + 1),
                (2 * prefix + 1, local_depth + 1),
            ]
        return cls(depth, tuple(buckets))

    def send_to_owners(self, rows: DataFrame, layout: HashIndexConfig) -> DataFrame:
        """Add the ``bucket`` of each row's ``key``, and give each bucket a task of its own."""
        slots = from_json(lit(json.dumps(self.buckets)), "array<int>")
        placed = rows.withColumn("bucket", slots[layout.leading_bits(self.depth)])
        return placed.repartitionById(max(self.buckets) + 1, "bucket")


@dataclass(frozen=True)
class HashIndex:
    """A corpus's distinct texts, as one shared file of ``entries`` per bucket, sorted by key.

    An entry has its ``bucket``, ``key``, ``link`` in the key's chain, ``keep_id``, ``group_size``
    and, only in a chain of several, its ``text``. ``rows`` lists each document's ``id``, ``key``
    and ``text_sha256``, and ``compared`` the ``text`` of those that share their key.
    """

    directory: Directory
    entries: DataFrame
    rows: DataFrame
    compared: DataFrame

    def resolve(self) -> DataFrame:
        """Each document with its entry: by key alone, or by its bytes where the key has a chain."""
        columns = ["id", "keep_id", "group_size", "text_sha256"]
        found = join_lookup(
            self.rows, self.entries.filter("text IS NULL"), ["key"], "inner"
        )
        chained = self.entries.filter("text IS NOT NULL")
        if chained.isEmpty():
            return found.select(columns)
        along_chains = join_lookup(self.compared, chained, ["key", "text"], "inner")
        digested = along_chains.withColumn("text_sha256", sha2("text", 256))
        return found.select(columns).union(digested.select(columns))


def find_exact_duplicates(
    docs: DataFrame,
    layout: HashIndexConfig = HashIndexConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per row: its id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are equal if they are identical once every run of ASCII white space is one space; the
    digest is that of this form. A null text counts as empty. Of equal texts the smallest id is
    kept, and a null id only if there is no other. Repeated rows each count, and share their fate.
    Other columns are ignored, and an empty table gives no rows.
    """

    def groups() -> DataFrame:
        return build_index(docs, layout, id_col, text_col).resolve()

    kept = col("id").eqNullSafe(col("keep_id")).alias("kept")
    return stage_with_cleanup(docs.sparkSession, "exact_groups", groups).select(
        col("id").alias(id_col), "keep_id", "group_size", kept, "text_sha256"
    )


def drop_exact_duplicates(
    docs: DataFrame, groups: DataFrame, id_col: str = "doc_id"
) -> DataFrame:
    """The rows of ``docs`` whose id is kept in the ``groups`` of ``exact_duplicates``."""
    fates = groups.groupBy(id_col).agg(F.max("kept").alias("kept"))
    marked, kept = add_lookup_column(docs, col(id_col), fates.filter("NOT kept"))
    return marked.filter(col(kept).isNull()).drop(kept)


def build_index(
    docs: DataFrame,
    layout: HashIndexConfig = HashIndexConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> HashIndex:
    """Index every row; the texts are read twice, for their keys and for the comparison."""
    normalised = regexp_replace(coalesce(text_col, lit("")), _WHITESPACE_PATTERN, " ")
    texts = docs.select(col(id_col).alias("id"), normalised.alias("text"))
    texts = texts.withColumn("key", layout.key_of(col("text")))
    figures = {
        "text_sha256": sha2("text", 256),
        "n_bytes": octet_length("text") + _ENTRY_BYTES,
    }
    rows = stage_result(texts.withColumns(figures).drop("text"), "text_keys")
    sizes = F.sum("n_bytes").alias("n_bytes"), F.max("n_bytes").alias("longest")
    keys = stage_result(rows.groupBy("key").agg(*_group_aggregates(), *sizes), "keys")

    is_shared = col("group_size") > 1
    to_read = when(is_shared, col("n_bytes")).otherwise(_ENTRY_BYTES)
    total = keys.agg(F.sum(to_read)).first()[0] or 0
    capacity = min(layout.bucket_bytes, total // get_shuffle_partitions(docs) + 1)
    # No split can part the copies of one text, so a crowd of them is combined before it is sent.
    is_crowd = is_shared & (col("n_bytes") > capacity)
    finest = min(
        (total // capacity).bit_length() + _EXTRA_DEPTH,
        layout.max_depth,
        layout.key_bits,
    )
    load = F.sum(when(is_crowd, col("longest")).otherwise(to_read))
    loads = dict(keys.groupBy(layout.leading_bits(finest)).agg(load).collect())
    directory = Directory.grown(loads, finest, capacity)

    shared = stage_result(
        keys.filter(is_shared).select("key", is_crowd.alias("crowd")), "shared"
    )
    compared = stage_result(join_lookup(texts, shared, ["key"], "inner"), "compared")
    crowds = compared.filter("crowd").groupBy("key", "text").agg(*_group_aggregates())
    others = compared.filter("NOT crowd").select("key", "text", "id", lit(1))
    lone = keys.filter(~is_shared).select("key", lit(None), "keep_id", "group_size")
    owned = directory.send_to_owners(crowds.union(others).union(lone), layout)
    return HashIndex(
        directory, stage_result(_build_hash_chains(owned), "hash_index"), rows, compared
    )


def _group_aggregates() -> tuple[Column, Column]:
    return F.min("id").alias("keep_id"), F.count("*").alias("group_size")


def _build_hash_chains(owned: DataFrame) -> DataFrame:
    """The owners' work, without a further shuffle: one entry per distinct text of each key."""
    entries = owned.groupBy("bucket", "key", "text").agg(
        F.min("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size")
    )
    chain = Window.partitionBy("bucket", "key").orderBy("text")
    linked = entries.withColumn("link", row_number().over(chain))
    in_chain = (col("link") > 1) | lead("link").over(chain).isNotNull()
    return linked.withColumn("text", when(in_chain, col("text")))
