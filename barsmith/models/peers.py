"""Approximate nearest neighbours of each instrument by cosine similarity of returns.

Uses an inverted-file (IVF) index. Spherical k-means clusters the instruments into small cells, and
each instrument probes only its highest-scoring cells. The probe count is calibrated against exact
results for a sample. Neighbouring cells share a shard, so a query vector is shuffled once per
shard instead of once per cell.

When returns are clustered, the fraction of pairs scored falls as the number of clusters grows.
When the nearest neighbours are just noise, no index can help and the fraction stays constant.
"""

import logging
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window, WindowSpec
from pyspark.sql import functions as F

from barsmith.models.blocks import Batches, block_rows, dense_blocks, top_columns
from barsmith.models.cells import (
    PROBES_SCHEMA,
    IvfCells,
    top_k_in_cells,
    group_probes_by_shard,
)
from barsmith.models.return_matrix import day_axis, return_vectors, sum_over_blocks
from barsmith.schemas import DOUBLE, INT, STRING, define_table
from barsmith.sources.scratch import materialize
from barsmith.sources.tables import create_dataframe

logger = logging.getLogger(__name__)

PEERS = define_table(
    "peers", instrument_id=STRING, place=INT, peer_id=STRING, similarity=DOUBLE
)

# Multiplied by sqrt(instrument count), which balances the cost of selecting and probing cells.
_CELLS_PER_SQRT_ROWS = 4
_KMEANS_ITERATIONS = 3
_STANDARD_ERRORS = 3
_VECTOR_COLUMNS = ("instrument_id", "days", "returns")


@dataclass(frozen=True)
class _Vectors:
    """Unit return vectors, their count, and the axis of days shared by at least two of them."""

    rows: DataFrame
    count: int
    axis: np.ndarray

    def sample(self, size: int, seed: int) -> tuple[list[str], np.ndarray]:
        """Return the ids and dense vectors of the ``size`` instruments with the lowest hashes."""
        uniform_hash = (F.xxhash64(F.lit(seed), "instrument_id") / 2.0**63 + 1) / 2
        # Prefilter with a wide margin; otherwise every task would send its own ``size`` vectors.
        candidates = self.rows.filter(uniform_hash <= (2 * size + 50) / self.count)
        sampled = candidates.orderBy(uniform_hash).limit(size).toArrow()
        blocks = [block for _, block in dense_blocks(sampled.to_batches(), self.axis)]
        return sampled["instrument_id"].to_pylist(), np.vstack(blocks)


def correlated_peers(
    bars: DataFrame,
    peers: int = 5,
    target_share: float = 0.96,
    calibration_sample: int = 256,
    tile_rows: int | None = None,
) -> DataFrame:
    """Return up to ``peers`` neighbours per instrument, each with its exact, positive similarity.

    The returned similarities sum to at least ``target_share`` of the exhaustive-search total. The
    share is estimated on ``calibration_sample`` instruments with a margin of three standard
    errors, so a smaller sample means more probes rather than lower quality. Each task compares
    about ``tile_rows`` queries with as many candidates, by default one dense block of each.
    """
    unit_vectors = materialize(_unit_vectors(bars), "return-vectors")
    axis = day_axis(unit_vectors, min_instruments=2)
    if not len(axis):
        return create_dataframe(bars.sparkSession, PEERS, [])

    vectors = _Vectors(unit_vectors, unit_vectors.count(), axis)
    tile_rows = tile_rows or block_rows(len(axis))
    cells = _train_cells(vectors)
    num_probes = _calibrate_probe_count(
        vectors, cells, peers, target_share, calibration_sample
    )
    routed = materialize(
        _route_to_shards(vectors, cells, num_probes, tile_rows), "routed"
    )
    matches = _search_tiles(routed, axis, peers, tile_rows)
    rank_window = Window.partitionBy("instrument_id").orderBy(
        F.desc("similarity"), "peer_id"
    )
    return _top_n_per_group(matches, rank_window, peers).select(*PEERS.columns)


def _top_n_per_group(df: DataFrame, window: WindowSpec, n: int) -> DataFrame:
    return df.withColumn("place", F.row_number().over(window)).filter(
        F.col("place") <= n
    )


def _unit_vectors(bars: DataFrame) -> DataFrame:
    normalized = F.transform("returns", lambda value: value / F.sqrt("energy"))
    vectors = return_vectors(bars).filter("energy > 0")
    return vectors.select("instrument_id", "days", normalized.alias("returns"))


def _train_cells(vectors: _Vectors) -> IvfCells:
    _, seeds = vectors.sample(
        math.ceil(_CELLS_PER_SQRT_ROWS * math.sqrt(vectors.count)), seed=0
    )
    cells = IvfCells.around(seeds)
    for _ in range(_KMEANS_ITERATIONS):
        cells = IvfCells(sum_over_blocks(vectors.rows, vectors.axis, cells.totals))
    return cells


def _calibrate_probe_count(
    vectors: _Vectors,
    cells: IvfCells,
    peers: int,
    target_share: float,
    sample_size: int,
) -> int:
    """Return the smallest probe count at which a sample reaches ``target_share`` of its exact sum."""
    axis = vectors.axis
    steps = 3 * len(cells).bit_length()
    probe_counts = np.unique(
        np.geomspace(1, len(cells), steps).round().astype(np.int64)
    )
    ids, queries = vectors.sample(sample_size, seed=1)
    cell_ranks = np.argsort(np.argsort(-cells.promise(queries), axis=1), axis=1)

    def score_probe_counts(batches: Batches) -> Batches:
        top_scores = np.zeros((len(probe_counts), len(ids), peers))
        for batch, block in dense_blocks(batches, axis):
            similarities = queries @ block.T
            similarities[
                np.array(ids)[:, None] == np.array(batch["instrument_id"].to_pylist())
            ] = 0
            ranks = cell_ranks[:, cells.homes(block)]
            for i, num_probes in enumerate(probe_counts):
                candidate_scores = np.hstack(
                    [top_scores[i], similarities * (ranks < num_probes)]
                )
                top_scores[i] = np.partition(candidate_scores, -peers, axis=1)[
                    :, -peers:
                ]
        probe_idx, query_idx, _ = np.indices(top_scores.shape).reshape(3, -1)
        yield pa.record_batch(
            {
                "probes": probe_counts[probe_idx],
                "query": query_idx,
                "score": top_scores.ravel(),
            }
        )

    scores = vectors.rows.mapInArrow(
        score_probe_counts, "probes long, query long, score double"
    )
    rank_window = Window.partitionBy("probes", "query").orderBy(F.desc("score"))
    sums = (
        _top_n_per_group(scores, rank_window, peers)
        .groupBy("probes", "query")
        .agg(F.sum("score"))
        .collect()
    )
    score_matrix = np.array([total for *_, total in sorted(sums)]).reshape(
        len(probe_counts), -1
    )
    meets_target = _share_lower_bounds(score_matrix, vectors.count) >= target_share
    num_probes = int(probe_counts[meets_target].min(initial=len(cells)))
    scored_fraction = ((cell_ranks < num_probes) @ cells.sizes).mean() / vectors.count
    logger.info(
        "searching %d of %d cells, or %.1f%% of pairs",
        num_probes,
        len(cells),
        100 * scored_fraction,
    )
    return num_probes


def _share_lower_bounds(score_matrix: np.ndarray, population: int) -> np.ndarray:
    """Return a lower confidence bound on the ratio of each row's sum to the last (exact) row's."""
    exact = score_matrix[-1]
    sample_size = score_matrix.shape[1]
    if sample_size < 2 or not exact.any():
        return np.zeros(len(score_matrix))
    shares = score_matrix.sum(axis=1) / exact.sum()
    relative_std = (score_matrix - shares[:, None] * exact).std(
        axis=1, ddof=1
    ) / exact.mean()
    return shares - _STANDARD_ERRORS * relative_std * math.sqrt(
        (1 - sample_size / population) / sample_size
    )


def _route_to_shards(
    vectors: _Vectors, cells: IvfCells, num_probes: int, shard_rows: int
) -> DataFrame:
    """Add each instrument's assigned ``cell``, shard (``shelf``) and probes by shard (``visits``)."""
    axis = vectors.axis
    shards = cells.shelves(shard_rows)

    def route(batches: Batches) -> Batches:
        for batch, block in dense_blocks(batches, axis):
            probed_cells = top_columns(cells.promise(block), num_probes)
            routing_columns = [
                probed_cells[:, 0],
                shards[probed_cells[:, 0]],
                group_probes_by_shard(probed_cells, shards),
            ]
            yield pa.record_batch(
                [*batch.columns, *routing_columns],
                [*_VECTOR_COLUMNS, "cell", "shelf", "visits"],
            )

    vector_schema = "instrument_id string, days array<int>, returns array<double>"
    return vectors.rows.mapInArrow(
        route, f"{vector_schema}, cell long, shelf long, visits {PROBES_SCHEMA}"
    )


def _search_tiles(
    routed: DataFrame, axis: np.ndarray, peers: int, tile_rows: int
) -> DataFrame:
    """Find the top peers in each tile: one block of a shard's candidates by one of its queries.

    A large shard is split into many tiles, so no task holds more than about two blocks.
    """
    # Ties are broken by id, so among duplicate vectors only the lowest ids can be selected as peers.
    duplicate_window = Window.partitionBy(F.xxhash64("days", "returns")).orderBy(
        "instrument_id"
    )
    candidates_df = _top_n_per_group(routed, duplicate_window, peers + 1).select(
        *_VECTOR_COLUMNS, "shelf", "cell"
    )
    queries_df = routed.select(*_VECTOR_COLUMNS, F.inline("visits"))

    def count_blocks(df: DataFrame, count_col: str) -> DataFrame:
        return df.groupBy("shelf").agg(
            F.ceil(F.count("*") / tile_rows).alias(count_col)
        )

    def hash_to_block(count_col: str) -> Column:
        return F.pmod(F.xxhash64("instrument_id"), count_col) + 1

    def explode_blocks(count_col: str) -> Column:
        return F.explode(F.sequence(F.lit(1), count_col))

    # Small enough to broadcast: one row per shard, so at most one per cell.
    grid = F.broadcast(
        count_blocks(candidates_df, "across").join(
            count_blocks(queries_df, "down"), "shelf"
        )
    )

    def group_by_tile(
        df: DataFrame, query_block: Column, candidate_block: Column
    ) -> GroupedData:
        assigned = df.join(grid, "shelf").select(
            *df.columns, query_block, candidate_block
        )
        return assigned.toDF(*df.columns, "i", "j").groupBy("shelf", "i", "j")

    result_schema = pa.schema(
        [
            ("instrument_id", pa.string()),
            ("peer_id", pa.string()),
            ("similarity", pa.float64()),
        ]
    )

    def search_tile(tile_queries: pa.Table, tile_candidates: pa.Table) -> pa.Table:
        results = []
        for candidate_batch, candidates in dense_blocks(
            tile_candidates.to_batches(), axis
        ):
            candidate_cells = candidate_batch["cell"].to_numpy()
            for query_batch, queries in dense_blocks(tile_queries.to_batches(), axis):
                scores, indices = top_k_in_cells(
                    queries,
                    query_batch["cells"],
                    candidates,
                    candidate_cells,
                    peers + 1,
                )
                query_idx = np.nonzero(scores > 0)[0]
                candidate_idx = indices[scores > 0]
                ids = query_batch["instrument_id"].take(query_idx), candidate_batch[
                    "instrument_id"
                ].take(candidate_idx)
                results.append(
                    pa.record_batch([*ids, scores[scores > 0]], schema=result_schema)
                )
        return pa.Table.from_batches(results, result_schema)

    return (
        group_by_tile(queries_df, hash_to_block("down"), explode_blocks("across"))
        .cogroup(
            group_by_tile(
                candidates_df, explode_blocks("down"), hash_to_block("across")
            )
        )
        .applyInArrow(
            search_tile, "instrument_id string, peer_id string, similarity double"
        )
        .filter("instrument_id <> peer_id")
    )
