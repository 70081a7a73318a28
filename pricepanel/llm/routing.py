"""Cluster vectors into index cells and estimate how many cells a query must probe.

Both steps are fitted on bounded samples. For clustered vectors, a query probes only a few cells
regardless of the total. For uniformly distributed vectors, calibration detects the lack of
structure and a query probes most cells.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, lit

from pricepanel.llm.batches import apply_per_chunk
from pricepanel.llm.columns import uniform_hash
from pricepanel.operators.numbering import top_per_group

_MISMATCHED_DIMS_CELL = -1
_KMEANS_ITERATIONS = 8
_ROW_BATCH_SIZE = 2048


@dataclass(frozen=True, eq=False)
class Router:
    """Routes vectors to cells. ``centroids`` has one L2-normalised row per entry of ``cells``.

    Vectors whose dimension differs from the centroids' go to an extra cell with no centroid.
    """

    centroids: np.ndarray
    cells: np.ndarray

    @classmethod
    def fit(cls, sample: pa.Table, n_cells: int) -> "Router":
        """Fit spherical k-means on the sampled vectors that have the most common dimension."""
        if not sample.num_rows:
            return cls(np.empty((0, 0)), np.arange(0))
        modal_dims = pc.mode(sample["dims"])[0]["mode"]
        points = _l2_normalize(
            to_matrix(sample.filter(pc.equal(sample["dims"], modal_dims))["vector"])
        )
        _, unique_idx = np.unique(points, axis=0, return_index=True)
        seeds = np.sort(unique_idx)[:n_cells]
        router = cls(points[seeds], np.arange(len(seeds)))
        for _ in range(_KMEANS_ITERATIONS):
            sums = router.centroids.copy()
            np.add.at(sums, router.best_cells(points, 1)[:, 0], points)
            router = cls(_l2_normalize(sums), router.cells)
        return router

    def centroid_of(self, cell: int) -> np.ndarray | None:
        """Return the cell's centroid, or None if it has none."""
        return (
            None
            if cell == _MISMATCHED_DIMS_CELL
            else self.centroids[self.cells.searchsorted(cell)]
        )

    def best_cells(self, points: np.ndarray, n_probes: int) -> np.ndarray:
        """Return each vector's top ``n_probes`` cells by cosine similarity, nearest first."""
        batches = np.array_split(points, len(points) // _ROW_BATCH_SIZE + 1)
        ranked = (
            np.argsort(-_l2_normalize(batch) @ self.centroids.T, kind="stable")
            for batch in batches
        )
        return np.concatenate([self.cells[order[:, :n_probes]] for order in ranked])

    def route(self, vector: Column, n_probes: int) -> Column:
        """Return an array column of each vector's ``n_probes`` nearest cells."""

        def assign_cells(vectors: pa.Array) -> list[list[int]]:
            dims_match = (
                pc.list_value_length(vectors).to_numpy() == self.centroids.shape[1]
            )
            points = to_matrix(vectors.filter(dims_match))
            assignments = iter(
                self.best_cells(points, n_probes).tolist() if len(points) else ()
            )
            return [
                next(assignments) if is_match else [_MISMATCHED_DIMS_CELL]
                for is_match in dims_match
            ]

        return apply_per_chunk(assign_cells, "array<int>", vector)

    def cells_needed(
        self, index: DataFrame, query_sample: pa.Table, k: int, recall: float
    ) -> int:
        """Return the number of cells to probe to reach the target ``recall`` on ``query_sample``.

        Ground-truth neighbours are found by brute force in a single pass over the index.
        """
        n_cells, dims = self.centroids.shape
        query_sample = query_sample.filter(pc.equal(query_sample["dims"], dims))
        if recall >= 1 or n_cells <= 1 or not query_sample.num_rows:
            return n_cells
        queries = _l2_normalize(to_matrix(query_sample["vector"]))

        def find_batch_top_k(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                scores = queries @ to_matrix(batch["vector"]).T
                top_idx = np.argpartition(-scores, min(k, len(batch)) - 1)[:, :k]
                columns = {
                    "query": np.repeat(np.arange(len(top_idx)), top_idx.shape[1]),
                    "cell": batch["cell"].take(top_idx.ravel()),
                    "score": np.take_along_axis(scores, top_idx, axis=1).ravel(),
                }
                yield pa.record_batch(columns)

        nodes = index.filter(col("dims") == dims).select("cell", "vector")
        candidates = nodes.mapInArrow(
            find_batch_top_k, "query long, cell int, score double"
        )
        ground_truth = top_per_group(
            candidates, ["query"], [desc("score"), "cell"], k, "rank"
        ).toArrow()
        if ground_truth.num_rows < k * len(queries):
            return n_cells
        cell_ranks = np.argsort(self.best_cells(queries, n_cells))
        probe_ranks = cell_ranks[
            ground_truth["query"].to_numpy(),
            self.cells.searchsorted(ground_truth["cell"]),
        ]
        return int(np.quantile(probe_ranks, recall, method="higher")) + 1


def sample_by_id(df: DataFrame, limit: int) -> pa.Table:
    """Sample up to ``limit`` rows, selected and ordered by the hash of their ``id``."""
    id_hash = uniform_hash(lit("sample"), "id")
    sampled = df.filter(id_hash < limit / max(df.count(), 1))
    return sampled.orderBy(id_hash, "dims").limit(limit).toArrow()


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length vectors to a float64 matrix with one row per vector."""
    flat = pc.list_flatten(vectors).to_numpy().astype(np.float64)
    return flat.reshape(len(vectors), len(flat) // max(len(vectors), 1))


def _l2_normalize(points: np.ndarray) -> np.ndarray:
    max_abs = np.abs(points).max(axis=1, keepdims=True)
    scaled = points / np.where(max_abs > 0, max_abs, 1)
    return scaled / np.maximum(np.linalg.norm(scaled, axis=1, keepdims=True), 1)
