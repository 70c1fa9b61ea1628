"""Second-moment aggregation for fitting small linear models."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def second_moments(df: DataFrame, columns: Sequence[Column]) -> np.ndarray:
    """Compute the matrix of mean pairwise products in one scan; all zeros if ``df`` is empty."""
    means = df.agg(*(F.avg(x * y) for x in columns for y in columns)).first()
    return np.nan_to_num(np.array(means, dtype=float)).reshape(len(columns), -1)
