"""Iterative array functions, implemented as Arrow UDFs vectorized with NumPy."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

_CLIPPED = (
    "array<struct<trade_date date, log_return double, round_no int, z_score double>>"
)


def sigma_clip(history: Column, sigmas: float, min_values: int) -> Column:
    """Return the outliers found by sigma clipping an array of ``(trade_date, log_return)``.

    Each round removes returns more than ``sigmas`` sample standard deviations from the mean of
    the remaining values, provided at least ``min_values`` remain and their variance is nonzero.
    Each outlier includes the round that removed it and its z-score in that round.
    """

    @F.arrow_udf(_CLIPPED)
    def clip(histories: pa.Array) -> pa.Array:
        entries = histories.flatten()
        values = entries.field("log_return").to_numpy(zero_copy_only=False)
        row_ids = np.repeat(
            np.arange(len(histories)), histories.value_lengths().to_numpy()
        )
        rounds = np.zeros(len(values), np.int32)
        z_scores = np.zeros(len(values))

        active, round_no = np.arange(len(values)), 0
        while len(active):
            round_no += 1
            row_id, value = row_ids[active], values[active]
            count = np.bincount(row_id)[row_id]
            deviation = value - np.bincount(row_id, value)[row_id] / count
            with np.errstate(divide="ignore", invalid="ignore"):
                z = deviation / np.sqrt(
                    np.bincount(row_id, deviation**2)[row_id] / (count - 1)
                )
            is_outlier = (count >= min_values) & (np.abs(z) > sigmas)
            rounds[active[is_outlier]], z_scores[active[is_outlier]] = (
                round_no,
                z[is_outlier],
            )
            active = active[~is_outlier & np.isin(row_id, row_id[is_outlier])]

        outlier_idx = np.flatnonzero(rounds)
        columns = [
            *entries.take(outlier_idx).flatten(),
            rounds[outlier_idx],
            z_scores[outlier_idx],
        ]
        outliers = pa.StructArray.from_arrays(
            columns, ["trade_date", "log_return", "round_no", "z_score"]
        )
        offsets = np.searchsorted(row_ids[outlier_idx], np.arange(len(histories) + 1))
        return pa.ListArray.from_arrays(offsets.astype(np.int32), outliers)

    return clip(history)


def minhash_bands(token_hashes: Column, bands: int, band_width: int) -> Column:
    """Return one LSH bucket per band for a non-empty array of well-mixed 64-bit token hashes.

    Two sets share a bucket in a given band with probability ``jaccard ** band_width``.
    """
    multipliers = np.random.default_rng(0).integers(2**63, size=(bands, band_width)) | 1

    @F.arrow_udf("array<long>")
    def compute_buckets(hash_sets: pa.Array) -> pa.Array:
        hashes = hash_sets.flatten().to_numpy()
        sizes = hash_sets.value_lengths().to_numpy()
        starts = np.cumsum(sizes) - sizes
        buckets = np.zeros((len(hash_sets), bands), np.int64)
        # Multiplying by an odd number, with wrap-around, permutes the hashes.
        for (band, _), multiplier in np.ndenumerate(multipliers):
            buckets[:, band] ^= np.minimum.reduceat(hashes * multiplier, starts)
        offsets = np.arange(len(hash_sets) + 1, dtype=np.int32) * bands
        return pa.ListArray.from_arrays(offsets, buckets.ravel())

    return compute_buckets(token_hashes)
