"""Expected compression ratio ranges for a corpus by script and text length, using outlier-robust median and MAD.

Ratios are aggregated into a histogram, so every document contributes while the data collected to the driver
does not grow with the corpus.
"""

from __future__ import annotations

import unicodedata
from collections import defaultdict
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, floor, log2

# (text length in bytes, min ratio, max ratio) tuples, sorted by ascending length.
Bands = tuple[tuple[float, float, float], ...]

_RATIO_SCALE = 2000
_BINS_PER_OCTAVE = 2
_SIGMA_PER_MAD = 1.4826
# Prevents a zero-width band when all texts have the same compression ratio.
_MIN_RELATIVE_SIGMA = 0.01


@dataclass(frozen=True)
class CorpusBands:
    """Per-script `fitted` bands that narrow the `outer` bands, which apply to every script."""

    outer: Bands
    fitted: dict[str, Bands] = field(default_factory=dict)

    def limits(
        self, scripts: np.ndarray, n_bytes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the minimum and maximum allowed ratio for each text.

        Above the fitted length range, the lower bound decreases in step with the outer one. Below that range
        ratios rise steeply, so the upper bound widens to the outer one within an octave.
        """
        lower, upper = interpolate_bands(self.outer, n_bytes)
        for script, bands in self.fitted.items():
            mask = scripts == script
            fitted_lower, fitted_upper = interpolate_bands(bands, n_bytes[mask])
            decrease = np.maximum(
                interpolate_bands(self.outer, bands[-1][0])[0] - lower[mask], 0
            )
            octaves_below = np.clip(
                np.log2(bands[0][0] / np.maximum(n_bytes[mask], 1)), 0, 1
            )
            lower[mask] = np.maximum(lower[mask], fitted_lower - decrease)
            upper[mask] = np.minimum(
                upper[mask], fitted_upper + octaves_below * (upper[mask] - fitted_upper)
            )
        return lower, upper


def interpolate_bands(
    bands: Bands, n_bytes: np.ndarray | int
) -> tuple[np.ndarray, np.ndarray]:
    lengths, lower, upper = np.transpose(bands)
    log_length = np.log(np.maximum(n_bytes, 1))
    return np.interp(log_length, np.log(lengths), lower), np.interp(
        log_length, np.log(lengths), upper
    )


def detect_script(text: bytes) -> str:
    """Return the Unicode script name of the text's median code point.

    Accented Latin is treated as separate from ASCII, since its larger alphabet makes short texts less compressible.
    """
    code_points = np.frombuffer(text.decode().encode("utf-32-le"), "<u4")
    n_non_ascii = np.count_nonzero(code_points > 127)
    if 2 * n_non_ascii <= len(code_points):
        return "LATIN" if 100 * n_non_ascii > len(code_points) else "ASCII"
    median = np.partition(code_points, len(code_points) // 2)[len(code_points) // 2]
    return unicodedata.name(chr(median), "UNNAMED").split()[0]


def fit_bands(
    ratios: DataFrame, outer: Bands, n_sigmas: float, min_texts: int
) -> CorpusBands:
    """Fit bands of `n_sigmas` robust standard deviations around the median `ratio`, by `script` and `n_bytes`.

    Texts in the same `family` and bin count once, so heavily duplicated texts do not bias the fit. Lengths are
    binned by half octaves, and sparse bins are merged until they contain `min_texts`. Scripts with fewer texts
    than that get no fitted band.
    """
    length_bin = floor(log2("n_bytes") * _BINS_PER_OCTAVE).alias("bin")
    scaled_ratio = (
        F.round(avg(F.round(col("ratio") * _RATIO_SCALE))).cast("int").alias("step")
    )
    family_ratios = ratios.groupBy("script", length_bin, "family").agg(scaled_ratio)
    histograms = defaultdict(list)
    for script, *entry in (
        family_ratios.groupBy("script", "bin", "step").count().collect()
    ):
        histograms[script].append(entry)

    fitted = {}
    for script, histogram in histograms.items():
        bins, scaled_ratios, counts = np.transpose(histogram)
        if counts.sum() >= min_texts:
            lengths, median, sigma = _stats_by_length(
                bins, scaled_ratios, counts, min_texts
            )
            fitted[script] = tuple(
                zip(lengths, median - n_sigmas * sigma, median + n_sigmas * sigma)
            )
    return CorpusBands(outer, fitted)


def _stats_by_length(
    bins: np.ndarray, scaled_ratios: np.ndarray, counts: np.ndarray, min_texts: int
) -> tuple[np.ndarray, ...]:
    """Return the median length, median ratio and sigma for each group of adjacent bins with at least `min_texts`."""
    starts = [bins.min()]
    group_size = 0
    remaining = counts.sum()
    for bin_id in np.unique(bins):
        if min(group_size, remaining) >= min_texts:
            starts, group_size = [*starts, bin_id], 0
        group_size = group_size + counts[bins == bin_id].sum()
        remaining = remaining - counts[bins == bin_id].sum()
    group_ids = np.searchsorted(starts, bins, "right")
    masks = [group_ids == group_id for group_id in np.unique(group_ids)]
    lengths = np.array(
        [
            2 ** ((_weighted_median(bins[mask], counts[mask]) + 0.5) / _BINS_PER_OCTAVE)
            for mask in masks
        ]
    )
    median, sigma = np.transpose(
        [_centre_and_sigma(scaled_ratios[mask], counts[mask]) for mask in masks]
    )
    # Floor sigma at its moving average: a few dozen texts often underestimate it, which would reject good texts.
    return (
        lengths,
        median,
        np.maximum(
            sigma, np.convolve(np.pad(sigma, 1, "edge"), np.ones(3) / 3, "valid")
        ),
    )


def _centre_and_sigma(
    scaled_ratios: np.ndarray, counts: np.ndarray
) -> tuple[float, float]:
    median = _weighted_median(scaled_ratios, counts)
    sigma = max(
        _SIGMA_PER_MAD * _weighted_median(np.abs(scaled_ratios - median), counts),
        _MIN_RELATIVE_SIGMA * median,
    )
    return median / _RATIO_SCALE, sigma / _RATIO_SCALE


def _weighted_median(values: np.ndarray, counts: np.ndarray) -> float:
    return float(np.quantile(values, 0.5, weights=counts, method="inverted_cdf"))
