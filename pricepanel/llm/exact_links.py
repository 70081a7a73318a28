"""Exact similarity links within candidate groups, without enumerating all pairs in a group.

Each token set is represented by its *deviation*: its symmetric difference from the group's
consensus set. At a Jaccard threshold of ``p / q``, a set that lacks ``m`` of the ``c`` consensus
tokens and adds ``e`` others has an *excess* of ``2 (q m + p e) - (q - p) c``. Two sets are linked
if and only if their excesses sum to at most ``2 (p + q)`` times the number of tokens that their
deviations share.

In a large group, pairs whose excesses sum to zero or less are therefore linked regardless of
overlap, and are counted with a running sum. A set is compared pairwise only if enough of its
deviation recurs in other sets to offset its excess, and only those tokens are kept for comparison.
This holds for any consensus, so it is taken by majority vote over a small sample. Small groups use
an empty consensus.
"""

from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_agg,
    array_compact,
    ceil,
    col,
    count_if,
    explode,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh3_128_digest

from pricepanel.llm.batches import apply_per_chunk
from pricepanel.llm.text import concat_ranges, unique_counts
from pricepanel.operators.lookups import join_lookup, disable_broadcast
from pricepanel.operators.numbering import top_per_group
from pricepanel.sources.staging import stage_result

_MAX_BLOCK_TOKENS = 1_000_000
_CONSENSUS_SAMPLE_SIZE = 15
_COMPARISON_COLUMNS = ["id", "group", "copies", "excess", "deviation", "settled"]

# Converts a text to its sorted, distinct 64-bit tokens.
Tokeniser = Callable[[str], np.ndarray]


@dataclass(frozen=True)
class VerificationConfig:
    """Tuning settings for link verification; neither affects the results.

    Groups with more than ``small_group`` sets get a consensus. Each task compares two blocks of
    about ``block_sets`` sets, or fewer if the sets have many tokens.
    """

    small_group: int = 64
    block_sets: int = 8192


def verify_links(
    members: DataFrame,
    tokenise: Tokeniser,
    threshold: float,
    checking: VerificationConfig,
    count_links: bool,
) -> DataFrame:
    """Return rows of ``id``, a ``root`` that it is connected to, and a partial ``links`` count.

    ``members`` holds each set's ``id``, ``group``, ``text``, ``digest`` and ``copies``; a link to a
    set is weighted by its ``copies``. Rows whose text does not match their digest are ignored.
    Unless ``count_links`` is true, sets already known to be connected are not compared.
    """
    ratio = Fraction(threshold).limit_denominator()
    overlap_weight = 2 * (ratio.numerator + ratio.denominator)
    consensus = stage_result(
        _build_consensus(members, tokenise, checking.small_group), "consensus"
    )
    sets = stage_result(
        _compute_deviations(members, consensus, tokenise, ratio), "deviations"
    )
    small_groups = (
        sets.filter("NOT is_large")
        .withColumn("settled", lit(False))
        .select(_COMPARISON_COLUMNS)
    )
    if consensus.isEmpty():
        return _find_pairwise_links(small_groups, overlap_weight, checking)

    large_groups = _add_group_centres(sets.filter("is_large"), count_links)
    unresolved = stage_result(
        _filter_unresolved_sets(large_groups, overlap_weight).select(
            _COMPARISON_COLUMNS
        ),
        "undecided",
    )
    pairwise_links = _find_pairwise_links(
        small_groups.union(unresolved), overlap_weight, checking
    )
    return pairwise_links.union(_find_guaranteed_links(large_groups))


def _build_consensus(
    members: DataFrame, tokenise: Tokeniser, small_group: int
) -> DataFrame:
    """For each large ``group``, return the tokens found in a majority of its sampled members."""

    def majority_vote(sample: pa.Table) -> pa.Table:
        token_sets = [tokenise(text) for text in sample["text"].to_pylist()]
        tokens, counts = unique_counts(np.concatenate(token_sets))
        consensus_bytes = tokens[2 * counts > len(token_sets)].tobytes()
        return pa.table({"group": sample["group"][:1], "consensus": [consensus_bytes]})

    large_groups = members.groupBy("group").count().filter(col("count") > small_group)
    large_members = join_lookup(
        members, stage_result(large_groups, "large_groups"), ["group"], "left_semi"
    )
    sampled = top_per_group(
        large_members, ["group"], [xxhash64("id")], _CONSENSUS_SAMPLE_SIZE, "turn"
    )
    return sampled.groupBy("group").applyInArrow(
        majority_vote, "group long, consensus binary"
    )


def _compute_deviations(
    members: DataFrame, consensus: DataFrame, tokenise: Tokeniser, ratio: Fraction
) -> DataFrame:
    """Compute each member's ``excess`` and ``deviation``; later steps do not need its text."""
    p, q = ratio.as_integer_ratio()

    def compute_deviation(
        text: str, digest: bytes, consensus_bytes: bytes | None
    ) -> tuple[int, np.ndarray] | None:
        tokens = tokenise(text)
        consensus_tokens = np.frombuffer(consensus_bytes or b"", np.uint64)
        if xxh3_128_digest(tokens) != digest:
            return None
        deviation = np.setxor1d(tokens, consensus_tokens, assume_unique=True)
        n_added = (len(deviation) + len(tokens) - len(consensus_tokens)) // 2
        excess = 2 * (q * (len(deviation) - n_added) + p * n_added) - (q - p) * len(
            consensus_tokens
        )
        return excess, deviation.view(np.int64)

    deviation_struct = apply_per_chunk(
        lambda *columns: list(
            map(compute_deviation, *(column.tolist() for column in columns))
        ),
        "struct<excess: long, deviation: array<long>>",
        *map(col, ("text", "digest", "consensus")),
    )
    is_large = col("consensus").isNotNull().alias("is_large")
    with_deviation = join_lookup(members, consensus, ["group"]).withColumn(
        "described", deviation_struct
    )
    deviation_fields = inline(array_compact(array("described")))
    return with_deviation.select("id", "group", "copies", is_large, deviation_fields)


def _add_group_centres(sets: DataFrame, count_links: bool) -> DataFrame:
    """Add the group's minimum excess (``least``), the set with it (``centre``) and ``settled``.

    Settled sets do not need to be compared with each other.
    """
    min_set = F.min(struct("excess", "id"))
    centres = sets.groupBy("group").agg(
        min_set["id"].alias("centre"), min_set["excess"].alias("least")
    )
    partner_excess = col("excess" if count_links else "least")
    with_centre = join_lookup(
        sets, stage_result(centres, "centres"), ["group"], "inner"
    )
    return with_centre.withColumn("settled", col("excess") + partner_excess <= 0)


def _find_guaranteed_links(sets: DataFrame) -> DataFrame:
    """Count links that need no deviation overlap. Text length bounds the distinct excess values."""
    excess, copies = col("excess"), col("copies")
    linked = sets.filter(excess + col("least") <= 0)
    histogram = linked.groupBy("group", "excess").agg(F.sum(copies).alias("copies"))
    count_rows = histogram.withColumn("at", excess)
    probe_rows = histogram.withColumns({"copies": lit(0), "at": -excess})
    running_total = F.sum(copies).over(Window.partitionBy("group").orderBy("at"))
    partner_counts = (
        count_rows.union(probe_rows)
        .withColumn("partners", running_total)
        .filter(copies == 0)
    )
    self_links = when(excess <= 0, copies).otherwise(0)
    with_partners = join_lookup(
        linked, partner_counts.drop("copies"), ["group", "excess"], "inner"
    )
    return with_partners.select("id", "centre", col("partners") - self_links)


def _filter_unresolved_sets(sets: DataFrame, overlap_weight: int) -> DataFrame:
    """Return sets that deviation overlap could link, pruned to tokens shared with another set."""
    unsettled_groups = sets.filter("NOT settled").select("group").distinct()
    candidates = join_lookup(sets, unsettled_groups, ["group"], "left_semi")
    tokens = candidates.select("group", "id", explode("deviation").alias("token"))
    recurring_tokens = disable_broadcast(
        tokens.groupBy("group", "token").count().filter("count > 1")
    )
    shared_by_id = join_lookup(
        tokens, recurring_tokens, ["group", "token"], "left_semi"
    ).groupBy("id")
    shared_deviations = disable_broadcast(
        shared_by_id.agg(array_agg("token").alias("deviation"))
    )
    pruned = sets.drop("deviation").join(shared_deviations, "id")
    return pruned.filter(
        overlap_weight * size("deviation").cast("long") >= col("excess") + col("least")
    )


def _find_pairwise_links(
    sets: DataFrame, overlap_weight: int, checking: VerificationConfig
) -> DataFrame:
    tiles = _tiles(sets, checking).groupBy("group", "low", "high")
    return tiles.applyInArrow(
        lambda tile: _compare_tile(tile, overlap_weight),
        "id long, root long, links long",
    )


def _tiles(sets: DataFrame, checking: VerificationConfig) -> DataFrame:
    """Assign sets to blocks and replicate each set once per block it must be compared with.

    Settled sets (``core``) are compared only with unsettled sets (``rim``). A few unsettled sets
    are cheap to replicate to many tasks, so settled blocks are no larger than unsettled ones.
    """

    def count_blocks(condition: Column, block_sets: Column) -> Column:
        n_sets = count_if(condition)
        n_tokens = F.sum(when(condition, size("deviation")))
        return least(
            ceil(greatest(n_sets / block_sets, n_tokens / _MAX_BLOCK_TOKENS)), n_sets
        )

    settled = col("settled")
    unsettled_blocks = col("rim")
    settled_blocks = col("core")
    id_hash = xxhash64("id")
    max_block_size = lit(checking.block_sets)
    settled_block_size = least(
        greatest(count_if(~settled), lit(checking.small_group)), max_block_size
    )
    block_counts = sets.groupBy("group").agg(
        count_blocks(~settled, max_block_size).alias("rim"),
        count_blocks(settled, settled_block_size).alias("core"),
    )
    block = when(settled, unsettled_blocks + pmod(id_hash, settled_blocks)).otherwise(
        pmod(id_hash, unsettled_blocks)
    )
    target_blocks = sequence(
        lit(0),
        when(settled, unsettled_blocks).otherwise(unsettled_blocks + settled_blocks)
        - 1,
    )
    return (
        join_lookup(sets, block_counts.filter(unsettled_blocks > 0), ["group"], "inner")
        .select(
            *sets.columns, block.alias("block"), explode(target_blocks).alias("met")
        )
        .withColumns({"low": least("block", "met"), "high": greatest("block", "met")})
    )


def _compare_tile(tile: pa.Table, overlap_weight: int) -> pa.Table:
    """Count one tile's links using an inverted token index, excluding guaranteed links."""
    low, high, tile = (
        tile["low"][0].as_py(),
        tile["high"][0].as_py(),
        tile.sort_by("id"),
    )
    ids, copies, excess, block = (
        tile[name].to_numpy() for name in ("id", "copies", "excess", "block")
    )
    deviations = tile["deviation"].combine_chunks()
    tokens = deviations.flatten().to_numpy()
    token_rows = pc.list_parent_indices(deviations).to_numpy()
    positions = np.flatnonzero(block[token_rows] == high)
    positions = positions[np.argsort(tokens[positions])]
    index = tokens[positions]
    postings = token_rows[positions]

    roots = np.arange(len(ids))
    links = np.zeros(len(ids), np.int64)
    for row in np.flatnonzero(block == low):
        row_tokens = deviations[row].values.to_numpy()
        matches = postings[
            concat_ranges(
                index.searchsorted(row_tokens), index.searchsorted(row_tokens, "right")
            )
        ]
        pair_excess = excess + excess[row]
        linked = np.flatnonzero(
            (pair_excess > 0)
            & (overlap_weight * np.bincount(matches, None, len(ids)) >= pair_excess)
        )
        linked = linked[linked > row] if low == high else linked
        links[row] += copies[linked].sum()
        links[linked] += copies[row]
        merge_mask = np.zeros(len(ids), bool)
        merge_mask[roots[linked]] = merge_mask[roots[row]] = True
        roots[merge_mask[roots]] = merge_mask.argmax()
    return pa.table({"id": ids, "root": ids[roots], "links": links})
