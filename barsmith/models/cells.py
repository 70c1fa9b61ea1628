"""Inverted file (IVF) index cells over unit return vectors, used by executors on dense blocks."""

import sys
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

from barsmith.models.blocks import top_columns

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PROBES_SCHEMA = "array<struct<shelf long, cells array<long>>>"

# Scores are rounded so that identical vectors are assigned the same cell regardless of their block.
_DECIMALS = 12


class IvfCells:
    """IVF cells built from ``totals``, where each row is a cell's vector sum followed by its count.

    The market (overall mean) vector is subtracted before assigning cells. Otherwise the few cells
    nearest to the market would hold most instruments, and every query would probe them.
    """

    def __init__(self, totals: np.ndarray):
        totals = totals[totals[:, -1] > 0]
        self.sizes = totals[:, -1]
        self.means = totals[:, :-1] / self.sizes[:, None]
        self.market = self.sizes @ self.means / self.sizes.sum()
        # Sort by similarity to the market so the most probed cells are co-located in a few shards.
        order = np.argsort(-self.means @ self.market, kind="stable")
        self.sizes, self.means = self.sizes[order], self.means[order]

    def __len__(self) -> int:
        return len(self.sizes)

    @classmethod
    def around(cls, centroids: np.ndarray) -> Self:
        return cls(_append_count_column(centroids))

    def homes(self, block: np.ndarray) -> np.ndarray:
        """Return the index of the cell assigned to each vector."""
        directions = self.means - self.market
        norms = np.linalg.norm(directions, axis=1).clip(10.0**-_DECIMALS)
        return (
            ((block - self.market) @ directions.T / norms)
            .round(_DECIMALS)
            .argmax(axis=1)
        )

    def totals(self, block: np.ndarray) -> np.ndarray:
        """Return the block's per-cell sums and counts for the next k-means iteration."""
        totals = np.zeros((len(self), block.shape[1] + 1))
        np.add.at(totals, self.homes(block), _append_count_column(block))
        return totals

    def promise(self, block: np.ndarray) -> np.ndarray:
        """Return each vector's mean similarity to each cell's members; infinity for its own cell."""
        probe_scores = block @ self.means.T
        probe_scores[np.arange(len(block)), self.homes(block)] = np.inf
        return probe_scores

    def shelves(self, shard_size: int) -> np.ndarray:
        """Return each cell's shard, a contiguous cell range with about ``shard_size`` vectors."""
        return (np.cumsum(self.sizes) - self.sizes).astype(np.int64) // shard_size


def _append_count_column(vectors: np.ndarray) -> np.ndarray:
    return np.column_stack([vectors, np.ones(len(vectors))])


def group_probes_by_shard(
    probe_cells: np.ndarray, cell_to_shard: np.ndarray
) -> pa.ListArray:
    """Group each row of ``probe_cells`` by shard, as ``PROBES_SCHEMA`` (``shelf`` is the shard)."""
    cells = np.sort(probe_cells, axis=1)
    shards = cell_to_shard[cells]
    is_first = np.diff(shards, axis=1, prepend=-1) > 0
    shard_cells = pa.ListArray.from_arrays(
        np.append(np.flatnonzero(is_first), cells.size), cells.ravel()
    )
    probes = pa.StructArray.from_arrays(
        [shards[is_first], shard_cells], ["shelf", "cells"]
    )
    return pa.ListArray.from_arrays(np.append(0, is_first.sum(axis=1).cumsum()), probes)


def top_k_in_cells(
    queries: np.ndarray,
    probe_cells: pa.ListArray,
    candidates: np.ndarray,
    candidate_cells: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each query's top ``k`` positive similarities and candidate indices, padded with 0.

    A query is scored only against the candidates assigned to one of its ``probe_cells``.
    """
    query_indices = np.repeat(
        np.arange(len(queries)), probe_cells.value_lengths().to_numpy()
    )
    cells = probe_cells.flatten().to_numpy()
    top_scores = np.zeros((len(queries), k))
    top_indices = np.zeros((len(queries), k), np.int64)
    for cell in np.intersect1d(cells, candidate_cells):
        rows = query_indices[cells == cell]
        columns = np.flatnonzero(candidate_cells == cell)
        scores = np.hstack([top_scores[rows], queries[rows] @ candidates[columns].T])
        indices = np.hstack([top_indices[rows], np.tile(columns, (len(rows), 1))])
        top = top_columns(scores, k)
        top_scores[rows], top_indices[rows] = (
            np.take_along_axis(arr, top, axis=1) for arr in (scores, indices)
        )
    return top_scores, top_indices
