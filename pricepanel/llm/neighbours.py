"""Approximate nearest neighbour search by inner product, using one HNSW graph per shard.

Vectors are clustered into cells around centroids. Cells too large for one shard are split by id
hash, so shard size stays bounded even with many duplicate vectors. The index is a regular table.
Each query probes the shards of its closest cells, and the per-shard candidates are merged.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    desc,
    exists,
    explode,
    forall,
    pmod,
    size,
    xxhash64,
)

from pricepanel.llm.hnsw import NO_NODE, Graph
from pricepanel.llm.routing import Router, to_matrix, sample_by_id
from pricepanel.llm.text import mix64
from pricepanel.operators.lookups import join_lookup
from pricepanel.operators.numbering import top_per_group
from pricepanel.session import get_shuffle_partitions
from pricepanel.sources.staging import stage_result, stage_with_cleanup

_SHARD_KEYS = ["cell", "part", "dims"]
_CELL_FILL_FACTOR = 0.85
_SAMPLE_PER_CELL = 256
_TASKS_PER_PARTITION = 2


@dataclass(frozen=True)
class HnswConfig:
    """Settings for building and searching the sharded HNSW index.

    ``shard_rows`` and ``block_rows`` bound the number of vectors and queries per task. Each node
    has ``degree`` links per layer, and twice as many in the base layer. ``build_width`` and
    ``search_width`` are candidate list sizes; larger values improve recall but are slower.

    At most ``max_cells`` centroids are fitted, on at most ``sample_rows`` vectors. The number of
    cells to probe is tuned to reach ``routing_recall`` on a sample of ``trial_queries`` queries;
    with a recall of 1, every query probes every shard.
    """

    shard_rows: int = 16_384
    block_rows: int = 16_384
    degree: int = 16
    build_width: int = 80
    search_width: int = 256
    max_cells: int = 2048
    sample_rows: int = 65_536
    trial_queries: int = 256
    routing_recall: float = 0.98

    def __post_init__(self):
        if (
            not 2 <= self.degree <= self.build_width
            or min(self.shard_rows, self.block_rows) < 1
        ):
            raise ValueError(
                "need a degree from 2 to build_width, and rows in shards and blocks"
            )


def build_index(
    vectors: DataFrame,
    config: HnswConfig = HnswConfig(),
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Index all valid vectors. The result can be written to Parquet and searched later.

    Returns one row per node: its shard key (``cell``, ``part`` and ``dims``), ``node``, ``vector``,
    the sorted ``ids`` in the shard that share this vector, and its ``neighbours`` across all layers
    as one flat array. One node per shard also stores the cell's ``centroid``.

    Rows with a null id are dropped, as are vectors that are null, empty, all zero or contain a null
    or non-finite component. Duplicate ids keep their smallest vector per dimensionality. Other
    columns are ignored, and empty input produces an empty index.
    """

    def build_graphs() -> DataFrame:
        valid_df = _stage_valid_vectors(vectors, id_col, vector_col)
        # Cell sizes are skewed, so target less than a full shard per cell.
        n_cells = min(
            math.ceil(valid_df.count() / (_CELL_FILL_FACTOR * config.shard_rows)),
            config.max_cells,
        )
        sample = sample_by_id(
            valid_df, min(config.sample_rows, _SAMPLE_PER_CELL * n_cells)
        )
        router = Router.fit(sample, n_cells)
        routed_df = stage_result(
            valid_df.withColumn("cell", router.route(col("vector"), 1)[0]), "cells"
        )
        schema = (
            f"cell int, part int, dims int, vector {dict(valid_df.dtypes)['vector']}, "
            "node long, degree long, ids array<long>, neighbours array<int>, centroid array<double>"
        )
        shards_df = _repartition_for_graphs(
            _split_cells(routed_df, "part", config.shard_rows), _SHARD_KEYS
        )
        return shards_df.groupBy(_SHARD_KEYS).applyInArrow(
            lambda shard: _build_shard_graph(shard, config, router), schema
        )

    return stage_with_cleanup(vectors.sparkSession, "graphs", build_graphs)


def find_nearest_neighbours(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    config: HnswConfig = HnswConfig(),
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    skip_own_id: bool = True,
) -> DataFrame:
    """Return the approximate ``k`` nearest neighbours of each query.

    Output columns are ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``. The score is the
    inner product of the original vectors in double precision; ties go to the smaller id. A query
    is compared only with vectors of the same dimensionality, and returns all of them if there are
    at most ``k``. Invalid and duplicate queries are handled as in ``build_index``.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    router = _load_router(index)

    def search_index() -> DataFrame:
        valid_df = _stage_valid_vectors(queries, id_col, vector_col)
        query_sample = sample_by_id(valid_df, config.trial_queries)
        n_probes = router.cells_needed(
            index, query_sample, k + 1, config.routing_recall
        )
        routed_df = valid_df.withColumn(
            "cell", explode(router.route(col("vector"), n_probes))
        )
        blocks_df = _split_cells(
            stage_result(routed_df, "visits"), "block", config.block_rows
        )
        block_keys_df = blocks_df.select("cell", "block").distinct()
        tiles_df = stage_result(
            index.select(_SHARD_KEYS).distinct().join(block_keys_df, "cell"), "tiles"
        )
        tile_keys = [*_SHARD_KEYS, "block"]
        tile_nodes_df = _repartition_for_graphs(
            join_lookup(index, tiles_df, _SHARD_KEYS, "inner"), tile_keys
        )
        tile_queries_df = _repartition_for_graphs(
            join_lookup(blocks_df, tiles_df, ["cell", "dims", "block"], "inner"),
            tile_keys,
        )
        cogrouped = tile_nodes_df.groupBy(tile_keys).cogroup(
            tile_queries_df.groupBy(tile_keys)
        )
        candidates_df = cogrouped.applyInArrow(
            lambda shard, block: _search_shard(
                shard, block, k, config.search_width, skip_own_id
            ),
            "query_id long, vec_id long, score double",
        )
        ranked_df = top_per_group(
            candidates_df, ["query_id"], [desc("score"), "vec_id"], k, "rank"
        )
        return ranked_df.select("query_id", "rank", "vec_id", "score")

    return stage_with_cleanup(index.sparkSession, "neighbours", search_index)


def _stage_valid_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Drop invalid vectors, deduplicate by ``id`` and ``dims``, and stage the result."""
    selected_df = df.select(
        col(id_col).cast("long").alias("id"), col(vector_col).alias("vector")
    )
    is_finite = forall("vector", lambda value: F.abs(value) < math.inf)
    is_non_zero = exists("vector", lambda value: value != 0)
    valid_df = selected_df.filter(col("id").isNotNull() & is_finite & is_non_zero)
    grouped = valid_df.groupBy("id", size("vector").alias("dims"))
    return stage_result(grouped.agg(F.min("vector").alias("vector")), "vectors")


def _load_router(index: DataFrame) -> Router:
    cells = (
        index.select("cell", "centroid").dropna().distinct().toArrow().sort_by("cell")
    )
    return Router(to_matrix(cells["centroid"]), cells["cell"].to_numpy())


def _split_cells(df: DataFrame, part_col: str, rows_per_part: int) -> DataFrame:
    """Hash-partition each cell by id into numbered parts of about ``rows_per_part`` rows."""
    part_counts_df = df.groupBy("cell").agg(
        ceil(count("*") / rows_per_part).alias(part_col)
    )
    joined_df = join_lookup(
        df, stage_result(part_counts_df, "parts"), ["cell"], "inner"
    )
    return joined_df.withColumn(part_col, pmod(xxhash64("id"), part_col).cast("int"))


def _repartition_for_graphs(df: DataFrame, keys: list[str]) -> DataFrame:
    """Repartition to a fixed count so AQE does not coalesce small but CPU-heavy graph tasks."""
    return df.repartition(_TASKS_PER_PARTITION * get_shuffle_partitions(df), *keys)


def _build_shard_graph(shard: pa.Table, config: HnswConfig, router: Router) -> pa.Table:
    """Build one shard's graph. Duplicate vectors share a node so they can't fill neighbour lists."""
    shard = shard.sort_by("id")
    ids = shard["id"].to_numpy()
    vectors = to_matrix(shard["vector"])
    _, unique_idx, inverse_idx = np.unique(
        vectors, axis=0, return_index=True, return_inverse=True
    )
    node_order = np.argsort(mix64(ids[unique_idx].view(np.uint64)))
    row_to_node = np.argsort(node_order)[inverse_idx.ravel()]
    grouped_ids = ids[np.argsort(row_to_node, kind="stable")]
    graph = Graph.build(
        vectors[unique_idx[node_order]], config.degree, config.build_width
    )

    nodes = np.arange(len(unique_idx))
    centroid = router.centroid_of(shard["cell"][0].as_py())
    neighbours = [
        np.concatenate(
            [layer[node] for layer in graph.layers if node < len(layer)], dtype=np.int32
        )
        for node in nodes
    ]
    columns = {
        "node": pa.array(nodes),
        "degree": pa.array(np.full(len(nodes), config.degree)),
        "ids": pa.ListArray.from_arrays(
            np.cumsum([0, *np.bincount(row_to_node)]), grouped_ids
        ),
        "neighbours": pa.array(neighbours, pa.list_(pa.int32())),
        "centroid": pa.array(
            [centroid, *[None] * (len(nodes) - 1)], pa.list_(pa.float64())
        ),
    }
    unique_rows = shard.select([*_SHARD_KEYS, "vector"]).take(unique_idx[node_order])
    return pa.table(
        {**dict(zip(unique_rows.column_names, unique_rows.columns)), **columns}
    )


def _search_shard(
    nodes: pa.Table, query_block: pa.Table, k: int, search_width: int, skip_own_id: bool
) -> pa.Table:
    """Return one shard's top ``k`` ids, with exact scores, for each query in a block."""
    results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    if nodes.num_rows and query_block.num_rows:
        nodes = nodes.sort_by("node")
        vectors = to_matrix(nodes["vector"])
        # Keep k + 1 candidates throughout, since one of them may be the query itself.
        ids_by_node = [ids.values.to_numpy()[: k + 1] for ids in nodes["ids"]]
        min_ids = np.array([ids[0] for ids in ids_by_node])
        query_ids = query_block["id"].to_numpy()
        queries = to_matrix(query_block["vector"])
        candidates_by_query = Graph.over(vectors, _unpack_layers(nodes)).search(
            queries, max(search_width, k + 1)
        )
        for query_id, query, candidates in zip(query_ids, queries, candidates_by_query):
            candidates = candidates[candidates != NO_NODE]
            scores = np.cumsum(vectors[candidates] * query, axis=1)[:, -1]
            top_idx = np.lexsort((min_ids[candidates], -scores))[: k + 1]
            id_groups = [ids_by_node[node] for node in candidates[top_idx]]
            ids, scores = np.concatenate(id_groups), np.repeat(
                scores[top_idx], list(map(len, id_groups))
            )
            order = np.lexsort((ids, -scores))
            order = (order[ids[order] != query_id] if skip_own_id else order)[:k]
            results.append((np.full(len(order), query_id), ids[order], scores[order]))
    return pa.table(
        list(map(np.concatenate, zip(*results))), ["query_id", "vec_id", "score"]
    )


def _unpack_layers(nodes: pa.Table) -> list[np.ndarray]:
    """Unpack a shard's flat neighbour arrays into layers. ``nodes`` must be sorted by node."""
    degree = nodes["degree"][0].as_py()
    neighbour_lists = nodes["neighbours"].combine_chunks()
    flat_neighbours = neighbour_lists.values.to_numpy().astype(np.intp)
    offsets = neighbour_lists.offsets.to_numpy()
    layers, start, stop = [], 0, 2 * degree + 1
    while len(node_offsets := offsets[:-1][np.diff(offsets) >= stop]):
        layers.append(flat_neighbours[node_offsets[:, None] + np.arange(start, stop)])
        start, stop = stop, stop + degree
    return layers
