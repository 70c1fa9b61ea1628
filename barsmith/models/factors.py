"""Extract common factors from daily returns with a truncated SVD of the return matrix."""

import itertools

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith.models.blocks import BLOCK_CELLS, Batches, dense_blocks
from barsmith.models.return_matrix import (
    day_axis,
    collapse_unshared_days,
    return_vectors,
    sum_over_blocks,
)
from barsmith.schemas import DOUBLE, INT, STRING, define_table
from barsmith.sources.scratch import materialize
from barsmith.sources.tables import create_dataframe

FACTOR_LOADINGS = define_table(
    "factor_loadings",
    instrument_id=STRING,
    factor_no=INT,
    loading=DOUBLE,
    explained_share=DOUBLE,
)

# A squared singular value below this fraction of the largest is treated as rounding noise.
_RANK_TOLERANCE = 1e-12
_RESIDUAL_TOLERANCE = 1e-8
_PASSES_PER_WIDTH = 12


def return_factors(
    bars: DataFrame, num_factors: int = 3, max_cells: int = BLOCK_CELLS
) -> DataFrame:
    """Compute each instrument's factor loadings and each factor's explained share.

    Loadings are the entries of the leading left singular vectors. The right singular vectors are
    computed on the small day axis, and a final pass projects the returns onto them.
    """
    vectors = materialize(return_vectors(bars), "return-vectors")
    total_energy = vectors.agg(F.sum("energy")).first()[0]
    if not total_energy:
        return create_dataframe(bars.sparkSession, FACTOR_LOADINGS, [])

    axis = day_axis(vectors)
    if len(axis) ** 2 > max_cells:
        vectors = materialize(collapse_unshared_days(vectors), "return-vectors")
        axis = day_axis(vectors)
    eigenvalues, eigenvectors = _top_eigenpairs(vectors, axis, num_factors, max_cells)
    projection = eigenvectors / np.sqrt(eigenvalues)
    explained_shares = eigenvalues / total_energy
    factor_numbers = np.arange(1, len(eigenvalues) + 1, dtype=np.int32)

    def compute_loadings(batches: Batches) -> Batches:
        for batch, block in dense_blocks(batches, axis):
            row_indices = np.repeat(np.arange(len(block)), len(factor_numbers))
            yield pa.record_batch(
                {
                    "instrument_id": batch["instrument_id"].take(row_indices),
                    "factor_no": np.tile(factor_numbers, len(block)),
                    "loading": (block @ projection).ravel(),
                    "explained_share": np.tile(explained_shares, len(block)),
                }
            )

    return vectors.mapInArrow(compute_loadings, FACTOR_LOADINGS.schema)


def _top_eigenpairs(
    vectors: DataFrame, axis: np.ndarray, k: int, max_cells: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return up to ``k`` leading eigenvalues and eigenvectors of the day-by-day Gram matrix.

    Uses subspace iteration with a basis as wide as ``max_cells`` allows. For up to about eight
    years of trading days the basis spans the whole space, and the first pass is exact. Otherwise it
    iterates until convergence, doubling the basis width when convergence is slow.
    """
    width = min(len(axis), max(max_cells // len(axis), 4 * k))
    rng = np.random.default_rng(0)
    subspace = rng.standard_normal((len(axis), width))
    for iteration in itertools.count(1):
        basis = np.linalg.qr(subspace).Q
        subspace = sum_over_blocks(
            vectors, axis, lambda block, b=basis: (block @ b).T @ block
        ).T
        eigenvalues, rotation = np.linalg.eigh(basis.T @ subspace)
        leading = np.flatnonzero(eigenvalues > eigenvalues[-1] * _RANK_TOLERANCE)[::-1][
            :k
        ]
        eigenvalues = eigenvalues[leading]
        eigenvectors = basis @ rotation[:, leading]
        residuals = np.linalg.norm(
            subspace @ rotation[:, leading] - eigenvectors * eigenvalues, axis=0
        )
        if residuals.max() <= eigenvalues[0] * _RESIDUAL_TOLERANCE:
            return eigenvalues, eigenvectors
        if iteration % _PASSES_PER_WIDTH == 0:
            subspace = np.hstack([subspace, rng.standard_normal(subspace.shape)])
