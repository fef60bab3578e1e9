"""Estimate a corpus's typical compression ratio range using robust statistics on a histogram."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat, log, log2, posexplode

# Lengths are binned on a log scale, and ratios at a resolution of 0.1%.
_STEPS_PER_DOUBLING, _CELLS = 8, 1000
_STEPS = np.arange(31 * _STEPS_PER_DOUBLING + 1)
_LEAST_REACH, _LEAST_TEXTS = 6, 40
# Cap on each length bin's total weight, raised if needed to reach the minimum sample size.
# Near-duplicates have similar lengths, so a large cluster cannot outweigh the neighbouring bins.
_STEP_WEIGHT = 10
_MIN_SPREAD = 0.015
# Converts a median absolute deviation to the standard deviation of a normal distribution.
_MAD_SCALE = 1.4826
_UNBOUNDED_BAND = 0.0, np.inf


@dataclass(frozen=True)
class RatioBands:
    """Lower and upper compression ratio bounds, or 0 and infinity if there were too few texts."""

    by_step: np.ndarray
    of_chunks: np.ndarray

    def of_texts(self, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the lower and upper bounds for full texts of the given byte lengths."""
        bin_positions = _STEPS_PER_DOUBLING * np.log2(np.maximum(lengths, 1))
        return tuple(
            np.interp(bin_positions, _STEPS, limit) for limit in self.by_step.T
        )


def fit_ratio_bands(
    ratios: DataFrame, spreads_below: float, spreads_above: float
) -> RatioBands:
    """Fit bands around the median of `ratios` (one row per text: n_bytes, ratio, chunk_ratios).

    Spark aggregates all texts and chunks into a histogram whose size is independent of row count.
    """
    length_bin = F.round(_STEPS_PER_DOUBLING * log2("n_bytes")).alias("step")
    exploded = ratios.select(
        length_bin, posexplode(concat(array("ratio"), "chunk_ratios"))
    )
    histogram = exploded.groupBy(
        col("pos") > 0, "step", F.round(_CELLS * log("col")) / _CELLS
    ).count()
    is_chunk, length_bins, log_ratios, counts = (
        np.array(sorted(histogram.collect()), float).reshape(-1, 4).T
    )
    length_bins, is_full_text = length_bins.astype(int), is_chunk == 0
    bin_weights = _cap_bin_counts(
        np.bincount(length_bins[is_full_text], counts[is_full_text])
    )

    def select_weighted(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        bins, n = length_bins[mask], counts[mask]
        return (
            bins,
            log_ratios[mask],
            n / np.bincount(bins, n)[bins] * bin_weights[bins],
        )

    def compute_band(centre: float, spread: float) -> np.ndarray:
        with np.errstate(over="ignore"):
            return np.exp(centre + spread * np.array([-spreads_below, spreads_above]))

    text_samples, (_, *chunk_samples) = select_weighted(is_full_text), select_weighted(
        ~is_full_text
    )
    bands_by_bin = np.array(
        [
            compute_band(*_estimate_centre_and_spread(bin_idx, *text_samples))
            for bin_idx in _STEPS
        ]
    )
    return RatioBands(bands_by_bin, compute_band(*_median_and_spread(*chunk_samples)))


def _cap_bin_counts(n_texts: np.ndarray) -> np.ndarray:
    candidates = (
        np.minimum(n_texts, cap) for cap in range(_STEP_WEIGHT, _LEAST_TEXTS + 1)
    )
    return next(
        (capped for capped in candidates if capped.sum() >= _LEAST_TEXTS), n_texts
    )


def _estimate_centre_and_spread(
    target_bin: int, length_bins: np.ndarray, values: np.ndarray, weights: np.ndarray
) -> tuple[float, float]:
    """Estimate the centre and spread at `target_bin` from a Theil-Sen fit to nearby bin medians."""
    offsets = length_bins - target_bin
    cumulative_weights = np.cumsum(np.bincount(np.abs(offsets), weights)).round()
    in_window = np.abs(offsets) <= max(
        np.searchsorted(cumulative_weights, _LEAST_TEXTS), _LEAST_REACH
    )
    offsets, values, weights = offsets[in_window], values[in_window], weights[in_window]
    bin_offsets = np.unique(offsets)
    if len(bin_offsets) < 2:
        return (
            _median_and_spread(values, weights)
            if np.all(np.abs(bin_offsets) <= 1)
            else _UNBOUNDED_BAND
        )
    medians = np.array(
        [
            _weighted_median(values[offsets == k], weights[offsets == k])
            for k in bin_offsets
        ]
    )
    sizes = np.array([weights[offsets == k].sum() for k in bin_offsets])
    i, j = np.triu_indices(len(bin_offsets), 1)
    slope = _weighted_median(
        (medians[j] - medians[i]) / (bin_offsets[j] - bin_offsets[i]),
        sizes[i] * sizes[j],
    )
    centre, spread = _median_and_spread(values - slope * offsets, weights)
    # Widen the spread when extrapolating, as uncertainty grows with distance from observed lengths.
    offset_mean = np.average(bin_offsets, weights=sizes)
    offset_std = np.sqrt(np.average((bin_offsets - offset_mean) ** 2, weights=sizes))
    return centre, spread * max(abs(offset_mean) / offset_std, 1)


def _median_and_spread(values: np.ndarray, weights: np.ndarray) -> tuple[float, float]:
    if round(weights.sum()) < _LEAST_TEXTS:
        return _UNBOUNDED_BAND
    centre = _weighted_median(values, weights)
    return centre, max(
        _MAD_SCALE * _weighted_median(np.abs(values - centre), weights), _MIN_SPREAD
    )


def _weighted_median(values: np.ndarray, weights: np.ndarray) -> float:
    order = np.argsort(values, kind="stable")
    cumulative_weights = np.cumsum(weights[order])
    return values[
        order[np.searchsorted(cumulative_weights, cumulative_weights[-1] / 2)]
    ]
