"""Candidate generation for a set similarity join using the Chosen Path algorithm.

Follows Christiani, Pagh and Sivertsen, "Scalable and Robust Set Similarity Join" (2018). Each set
is reduced to a fixed-size MinHash sketch. A bucket picks one or more sketch positions at random and
partitions its sets by their values at those positions. Similar sets tend to stay in the same
bucket, while dissimilar ones separate quickly. Small buckets are compared by brute force, large
ones are split recursively, and the process is repeated in independent runs. Splitting would never
shrink a large bucket of mostly similar sets, so such a dense bucket is treated as a single
candidate group.

The positions are derived from a hash of the bucket's path, so each set computes its child buckets
independently and all runs share the same shuffles.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_xor,
    col,
    collect_list,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    substring,
    when,
    xxhash64,
)

from pricepanel.llm.batches import apply_per_chunk
from pricepanel.llm.columns import uniform_hash
from pricepanel.llm.text import mix64
from pricepanel.operators.lookups import join_lookup, disable_broadcast
from pricepanel.operators.skew import split_by_keys
from pricepanel.sources.staging import stage_result

SKETCH_SIZE = 128

_SKETCH_DTYPE = np.dtype(np.uint16)
_MINHASH_MULTIPLIERS = (
    mix64(np.arange(1, SKETCH_SIZE + 1, dtype=np.uint64)) | 1
).astype(np.uint32)[:, None]
_TOKEN_BATCH_SIZE = 2048
# Number of splits before each bucket size check; the first two splits give a 32-bit bucket key.
_STRIDES = (2, 2, 4)
_MAX_RUNS = 200
# A large bucket is dense if at least this fraction of its sets are candidate matches of its leader.
_DENSE_BUCKET_THRESHOLD = 0.75


@dataclass(frozen=True)
class SimilaritySearchConfig:
    """Parameters for the candidate search.

    A pair with Jaccard similarity ``threshold`` is found with probability at least ``recall``, and
    more similar pairs with higher probability. Buckets of up to ``bucket_limit`` sets are compared
    by brute force.
    """

    threshold: float = 0.8
    recall: float = 0.999
    bucket_limit: int = 64

    def __post_init__(self):
        if not (
            0.5 <= self.threshold <= 1
            and 0 < self.recall < 1
            and self.bucket_limit >= 2
        ):
            raise ValueError(
                "need a threshold of 0.5 to 1, a recall below 1 and buckets of two"
            )

    @property
    def min_agreement(self) -> int:
        """Minimum matching sketch positions for a candidate pair.

        This cutoff uses a tenth of the false negative budget, ``1 - recall``.
        """
        return int(
            np.searchsorted(np.cumsum(self._agreements()), (1 - self.recall) / 10)
        )

    @property
    def runs(self) -> int:
        """Number of runs needed to reach the target recall, even at the maximum split depth."""
        extra_child_prob, num_children = math.modf(1 / self.threshold)
        match_rate = np.arange(SKETCH_SIZE + 1) / SKETCH_SIZE
        collision_prob = np.ones(SKETCH_SIZE + 1)
        for _ in range(sum(_STRIDES)):
            collision_prob = 1 - (1 - match_rate * collision_prob) ** num_children * (
                1 - extra_child_prob * match_rate * collision_prob
            )
        collision_prob[: self.min_agreement] = 0
        for num_runs in range(1, _MAX_RUNS + 1):
            if (
                self._agreements() @ (1 - (1 - collision_prob) ** num_runs)
                >= self.recall
            ):
                return num_runs
        raise ValueError(f"a recall of {self.recall} takes more than {_MAX_RUNS} runs")

    def _agreements(self) -> np.ndarray:
        """Return the binomial PMF of the sketch match count for a pair at the threshold."""
        match_counts = np.arange(SKETCH_SIZE + 1)
        coefficients = np.array(
            [math.comb(SKETCH_SIZE, count) for count in match_counts], float
        )
        return (
            coefficients
            * self.threshold**match_counts
            * (1 - self.threshold) ** (SKETCH_SIZE - match_counts)
        )


def minhash_sketch(tokens: np.ndarray) -> bytes:
    """Compute a set's MinHash sketch: the low 16 bits of each of ``SKETCH_SIZE`` minimum hashes."""
    high_bits = (tokens >> 32).astype(np.uint32)
    min_hashes = np.full(SKETCH_SIZE, np.iinfo(np.uint32).max, np.uint32)
    for start in range(0, len(high_bits), _TOKEN_BATCH_SIZE):
        min_hashes = np.minimum(
            min_hashes,
            (_MINHASH_MULTIPLIERS * high_bits[start : start + _TOKEN_BATCH_SIZE]).min(
                axis=1
            ),
        )
    return min_hashes.astype(_SKETCH_DTYPE).tobytes()


def find_candidate_edges(sets: DataFrame, config: SimilaritySearchConfig) -> DataFrame:
    """Return edges (``id``, ``other``) that put each candidate pair in one connected component.

    ``sets`` must have ``id`` and ``sketch`` columns. A bucket emits fewer edges than it has sets,
    rather than all pairs. In dense buckets, and in buckets that are still large after the last
    split, every set is connected to the bucket's leader (its smallest id).
    """
    sketches = sets.select("id", "sketch")
    frontier = sketches.withColumn("path", explode(lit(list(range(config.runs)))))
    small_bucket_dfs, dense_bucket_dfs = [], []
    for stride in _STRIDES:
        assignments = _split(frontier, stride, config).join(
            disable_broadcast(sketches), "id"
        )
        staged = stage_result(assignments, "buckets")
        small_bucket_dfs.append(staged.filter("leader IS NULL"))
        frontier = staged.filter("leader IS NOT NULL")
        if frontier.isEmpty():
            break
        dense_paths = stage_result(
            _find_dense_buckets(frontier, config), "dense_buckets"
        )
        frontier, dense_members = split_by_keys(frontier, dense_paths)
        dense_bucket_dfs.append(dense_members)
        sketches = frontier.select("id", "sketch").distinct()

    members = reduce(DataFrame.union, small_bucket_dfs)
    buckets = members.groupBy("path").agg(
        collect_list(struct("id", "sketch")).alias("sets")
    )
    min_agreement = config.min_agreement
    forest_edges = buckets.select("sets").mapInArrow(
        lambda batches: _compare_within_buckets(batches, min_agreement),
        "id long, other long",
    )
    leader_edges = reduce(DataFrame.union, dense_bucket_dfs, frontier).select(
        "id", "leader"
    )
    # The spanning forest a task returns depends on row order. Stage it so that a later shuffle
    # cannot mix output from two task attempts after an executor is lost.
    return stage_result(forest_edges, "forests").union(leader_edges)


def _find_component_roots(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest node in each node's connected component, given the edge endpoints."""
    roots = np.arange(num_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
        unmerged = roots[left] != roots[right]
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
    return roots


def _split(
    frontier: DataFrame, stride: int, config: SimilaritySearchConfig
) -> DataFrame:
    """Split buckets ``stride`` times; return ``id`` and ``path`` for sets in non-singleton buckets.

    ``leader`` is set only for large buckets. Small buckets are keyed by a hash of their members
    instead of their path, so a bucket found by several runs is compared only once.
    """
    extra_child_prob, num_children = math.modf(1 / config.threshold)
    child_indices = sequence(
        lit(1),
        int(num_children) + (uniform_hash("path") < extra_child_prob).cast("int"),
    )
    byte_offset = pmod(F.hash("path", "pick"), SKETCH_SIZE) * _SKETCH_DTYPE.itemsize
    token = substring("sketch", byte_offset + 1, lit(_SKETCH_DTYPE.itemsize))
    assignments = frontier.select("id", "sketch", "path")
    for _ in range(stride):
        exploded = assignments.withColumn("pick", explode(child_indices))
        assignments = exploded.select(
            "id", "sketch", xxhash64("path", "pick", token).alias("path")
        )

    assignments = assignments.drop("sketch")
    buckets = assignments.groupBy("path").agg(
        F.count("*").alias("size"),
        F.min("id").alias("leader"),
        bit_xor(xxhash64("id")).alias("members"),
    )
    is_large = col("size") > config.bucket_limit
    bucket_key = when(is_large, col("path")).otherwise(col("members")).alias("path")
    non_singletons = join_lookup(
        assignments, disable_broadcast(buckets.filter("size > 1")), ["path"], "inner"
    )
    return non_singletons.select(
        "id", bucket_key, when(is_large, col("leader")).alias("leader")
    ).distinct()


def _find_dense_buckets(
    large_buckets: DataFrame, config: SimilaritySearchConfig
) -> DataFrame:
    """Return the ``path`` of each large bucket in which most sets are similar to the leader."""

    def count_matches(
        member_sketches: pa.Array, leader_sketches: pa.Array
    ) -> np.ndarray:
        return np.count_nonzero(
            _decode_sketches(member_sketches) == _decode_sketches(leader_sketches),
            axis=1,
        )

    leaders = large_buckets.filter("id = leader").select(
        "path", col("sketch").alias("of_leader")
    )
    agreement = apply_per_chunk(count_matches, "long", col("sketch"), col("of_leader"))
    scored = join_lookup(large_buckets, leaders, ["path"], "inner").withColumn(
        "agreement", agreement
    )
    candidate_share = avg((col("agreement") >= config.min_agreement).cast("int")).alias(
        "share"
    )
    return (
        scored.groupBy("path")
        .agg(candidate_share)
        .filter(col("share") >= _DENSE_BUCKET_THRESHOLD)
        .select("path")
    )


def _decode_sketches(sketches: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(sketches.tolist()), _SKETCH_DTYPE).reshape(
        -1, SKETCH_SIZE
    )


def _compare_within_buckets(
    batches: Iterator[pa.RecordBatch], min_agreement: int
) -> Iterator[pa.RecordBatch]:
    """Compare sketches pairwise within each small bucket and yield a spanning forest of matches."""
    for batch in batches:
        ids, sketches = batch["sets"].flatten().flatten()
        ids = ids.to_numpy()
        sketch_matrix = _decode_sketches(sketches)
        bucket_ids = np.append(pc.list_parent_indices(batch["sets"]).to_numpy(), -1)
        rows = np.arange(len(ids))
        pairs = [np.empty((2, 0), np.intp)]
        while len(rows := rows[bucket_ids[rows] == bucket_ids[rows + len(pairs)]]):
            offset = len(pairs)
            matched_rows = rows[
                np.count_nonzero(
                    sketch_matrix[rows] == sketch_matrix[rows + offset], axis=1
                )
                >= min_agreement
            ]
            pairs.append(np.stack([matched_rows, matched_rows + offset]))
        unique_ids, node_indices = np.unique(ids, return_inverse=True)
        roots = unique_ids[
            _find_component_roots(
                len(unique_ids), *node_indices[np.concatenate(pairs, axis=1)]
            )
        ]
        is_non_root = roots != unique_ids
        yield pa.record_batch(
            {"id": unique_ids[is_non_root], "other": roots[is_non_root]}
        )
