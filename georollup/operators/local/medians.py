"""Exact medians for overlapping circles that share most of their prices.

The centres are bisected recursively. A price inside every circle of a partition is counted once
for the whole partition, and only boundary prices are passed to the next level. These can shift a
median's rank by at most their total weight, so prices outside that rank window are collapsed
into one histogram bin on each side.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from georollup.functions.geo import EARTH_RADIUS_KM
from georollup.operators.local.points import (
    codes,
    extract_coordinates,
    split_on_widest_axis,
    haversine_km,
    cogroup_indexes,
    to_cartesian_km,
    squared_length,
)
from georollup.operators.spatial import TOLERANCE_KM

# Below this many pairs or centres, brute force beats bisection, provided the pairs fit in memory.
_FEW_PAIRS = 20_000
_FEW_CENTRES = 32
_MOST_PAIRS = 2_000_000
# Fields of the points array after x, y and z. Duplicates (same item and price) share a positive
# group id in _TWIN.
_WEIGHT, _ROW, _TWIN = 3, 4, 5


def medians_in_cubes(
    centres: pa.Table, prices: pa.Table, cube: Sequence[str]
) -> pa.Table:
    """Return the median and total ``weight`` of the in-range prices in each centre's cube.

    A centre flagged as having ``several`` rows instead gets one row per price in range, excluding
    prices already covered by one of the row's ``_earlier`` circles.
    """
    solver = _RadiusMedianSolver(centres, prices)
    is_multi_row = centres["several"].to_numpy()
    pairs = [np.empty((2, 0), np.int64)]
    for centre_idx, candidates in cogroup_indexes(centres, prices, cube):
        solver.settle(
            centre_idx[~is_multi_row[centre_idx]], candidates, np.empty(0), np.empty(0)
        )
        if len(multi_row_idx := centre_idx[is_multi_row[centre_idx]]):
            matched_centres, matched_prices = solver.in_range(
                multi_row_idx, solver.points[:, candidates]
            ).nonzero()
            pairs.append(
                np.stack([multi_row_idx[matched_centres], candidates[matched_prices]])
            )
    pairs = np.hstack(pairs)
    matched_centres, matched_prices = pairs[:, ~solver.in_earlier_circle(*pairs)]
    matches = prices.select(["price", "weight", "_item"]).take(matched_prices)
    for name in ("_key", "several", "_copies"):
        matches = matches.append_column(name, centres[name].take(matched_centres))
    return pa.concat_tables([matches, solver.medians()], promote_options="default")


def medians_in_tile(centres: pa.Table, packs: pa.Table) -> pa.Table:
    """Compute one tile's medians from price arrays. Prices without coordinates always match."""

    def flatten_lists(table: pa.Table, *extra_columns: str) -> pa.Table:
        return pa.table(
            {
                name: pc.list_flatten(table[name])
                for name in ("price", "weight", *extra_columns)
            }
        )

    interior_prices = flatten_lists(packs.filter(packs["latitude"].is_null()))
    boundary_prices = flatten_lists(
        packs.filter(packs["latitude"].is_valid()), "latitude", "longitude", "_item"
    )
    solver = _RadiusMedianSolver(centres, boundary_prices)
    shared_arrays = [column.to_numpy() for column in interior_prices.columns]
    solver.settle(
        np.arange(len(centres)), np.arange(len(boundary_prices)), *shared_arrays
    )
    return solver.medians()


class _RadiusMedianSolver:
    def __init__(self, centres: pa.Table, prices: pa.Table):
        self._centres = centres
        self._radius = centres["_radius"].to_numpy()
        self._from = extract_coordinates(centres)
        self._to = extract_coordinates(prices)
        chord_radius = (
            2
            * EARTH_RADIUS_KM
            * np.sin(np.minimum(self._radius / EARTH_RADIUS_KM, np.pi) / 2)
        )
        self._circles = np.vstack([to_cartesian_km(self._from), chord_radius])
        self._without = centres["_without"].combine_chunks()
        self._left_out = self._without.value_lengths().fill_null(0).to_numpy()
        self._price = prices["price"].to_numpy()
        self._item = codes(prices["_item"])
        point_fields = [
            prices["weight"].to_numpy(),
            np.arange(len(prices)),
            np.zeros(len(prices)),
        ]
        self.points = np.vstack([to_cartesian_km(self._to), *point_fields])
        self._named = prices["_item"].is_valid().to_numpy()
        self._count = np.zeros(len(centres), np.int64)
        self._median = np.zeros(len(centres))

    def medians(self) -> pa.Table:
        columns = {name: self._centres[name] for name in ("_key", "several", "_copies")}
        columns |= {"price": self._median, "weight": self._count}
        return pa.table(columns).filter(self._count > 0)

    def settle(
        self,
        centre_idx: np.ndarray,
        candidates: np.ndarray,
        shared_prices: np.ndarray,
        shared_weights: np.ndarray,
    ) -> None:
        """Compute medians for the given centres, all of which have ``shared_prices`` in range."""
        if not len(centre_idx) or not len(candidates) + len(shared_prices):
            return
        candidates = candidates[
            np.lexsort((self._item[candidates], self._price[candidates]))
        ]
        values, bin_idx = np.unique(
            np.append(self._price[candidates], shared_prices), return_inverse=True
        )
        counts = np.bincount(bin_idx[len(candidates) :], shared_weights, len(values))
        points = self.points.take(candidates, axis=1)
        bin_idx = bin_idx[: len(candidates)]
        item_ids = self._item[candidates]
        is_duplicate = (
            (item_ids[1:] == item_ids[:-1])
            & (bin_idx[1:] == bin_idx[:-1])
            & self._named[candidates[1:]]
        )
        if is_duplicate.any():
            same_as_previous = np.append(False, is_duplicate)
            same_as_next = np.append(is_duplicate, False)
            points[_TWIN] = np.cumsum(~same_as_previous) * (
                same_as_previous | same_as_next
            )
        self._descend(centre_idx, points, bin_idx, values, counts)

    def in_range(self, centre_idx: np.ndarray, points: np.ndarray) -> np.ndarray:
        """Test each point against each circle by chord distance, or haversine if borderline."""
        origin = self._circles[:3, centre_idx[:1]]
        chord_radius = self._circles[3, centre_idx]
        centre_offsets = self._circles[:3, centre_idx] - origin
        point_offsets = points[:3] - origin
        coefficients = np.vstack(
            [
                -2 * centre_offsets,
                squared_length(centre_offsets) - chord_radius**2,
                np.ones(len(centre_idx)),
            ]
        )
        excess = coefficients.T @ np.vstack(
            [
                point_offsets,
                np.ones(point_offsets.shape[1]),
                squared_length(point_offsets),
            ]
        )
        tolerance = TOLERANCE_KM * (2 * chord_radius.max() + 1)
        is_in_range = excess <= tolerance
        if (is_borderline := is_in_range & (excess >= -tolerance)).any():
            centre, point = np.divmod(
                np.flatnonzero(is_borderline), is_borderline.shape[1]
            )
            endpoints = (
                self._from[:, centre_idx[centre]],
                self._to[:, points[_ROW, point].astype(np.int64)],
            )
            is_in_range[centre, point] = (
                haversine_km(*endpoints) <= self._radius[centre_idx[centre]]
            )
        return is_in_range

    def in_earlier_circle(
        self, centre_idx: np.ndarray, prices: np.ndarray
    ) -> np.ndarray:
        """Return whether each pair's price lies in one of its centre's ``_earlier`` circles."""
        earlier = self._centres["_earlier"].combine_chunks()
        lengths = earlier.value_lengths().fill_null(0).to_numpy()
        circles = pa.Table.from_struct_array(earlier.flatten())
        circle_centres = extract_coordinates(circles)
        radii = circles["_radius"].to_numpy()
        offsets = np.cumsum(lengths) - lengths
        is_covered = np.zeros(len(centre_idx), bool)
        for i in range(lengths.max()):
            pair_idx = np.flatnonzero(lengths[centre_idx] > i)
            circle_idx = offsets[centre_idx[pair_idx]] + i
            points = self._to[:, prices[pair_idx]]
            is_covered[pair_idx] |= (
                haversine_km(circle_centres[:, circle_idx], points) <= radii[circle_idx]
            )
        return is_covered

    def _descend(
        self,
        centre_idx: np.ndarray,
        points: np.ndarray,
        bin_idx: np.ndarray,
        values: np.ndarray,
        counts: np.ndarray,
    ) -> None:
        """Recursively bisect the centres, pruning points and histogram bins at each level.

        ``counts`` holds the shared weight of each price in ``values``, and ``bin_idx`` maps each
        point to its index in ``values``.
        """
        circles = self._circles[:, centre_idx]
        centroid = circles[:3].mean(axis=1, keepdims=True)
        centre_distances, point_distances = (
            np.sqrt(squared_length(array[:3] - centroid)) for array in (circles, points)
        )
        is_interior = (
            point_distances < (circles[3] - centre_distances).min() - TOLERANCE_KM
        ) & (points[_TWIN] == 0)
        boundary_idx = np.flatnonzero(
            ~is_interior
            & (point_distances <= (circles[3] + centre_distances).max() + TOLERANCE_KM)
        )
        cum_weights = np.cumsum(
            counts + np.bincount(bin_idx, points[_WEIGHT] * is_interior, len(values))
        )
        points, total = points.take(boundary_idx, axis=1), cum_weights[-1]

        uncertain_weight = points[_WEIGHT].sum() + self._left_out[centre_idx].max()
        first_bin = cum_weights.searchsorted((total - uncertain_weight) / 2)
        last_bin = min(
            cum_weights.searchsorted((total + uncertain_weight) / 2, "right"),
            len(values) - 1,
        )
        counts = np.diff(
            np.concatenate([[0.0], cum_weights[first_bin:last_bin], [total]])
        )
        bin_idx = bin_idx[boundary_idx].clip(first_bin, last_bin) - first_bin
        is_used = counts > 0
        is_used[bin_idx] = True
        bin_idx = np.cumsum(is_used)[bin_idx] - 1
        values = values[first_bin : last_bin + 1][is_used]
        counts = counts[is_used]
        if not len(values):
            return
        num_pairs = len(centre_idx) * (len(bin_idx) + len(values))
        if len(centre_idx) == 1 or num_pairs <= (
            _MOST_PAIRS if len(centre_idx) <= _FEW_CENTRES else _FEW_PAIRS
        ):
            self._test_pairs(centre_idx, points, bin_idx, values, counts)
            return
        for half in split_on_widest_axis(circles):
            self._descend(centre_idx[half], points, bin_idx, values, counts)

    def _test_pairs(
        self,
        centre_idx: np.ndarray,
        points: np.ndarray,
        bin_idx: np.ndarray,
        values: np.ndarray,
        counts: np.ndarray,
    ) -> None:
        histograms = np.repeat(counts[None], len(centre_idx), axis=0)
        if len(bin_idx):
            is_in_range = self.in_range(centre_idx, points)
            if len(duplicate_idx := np.flatnonzero(points[_TWIN])):
                run_starts = _find_run_starts(points[_TWIN, duplicate_idx])
                any_in_range = np.logical_or.reduceat(
                    is_in_range[:, duplicate_idx], run_starts, axis=1
                )
                is_in_range[:, duplicate_idx] = False
                is_in_range[:, duplicate_idx[run_starts]] = any_in_range
            run_starts = _find_run_starts(bin_idx)
            histograms[:, bin_idx[run_starts]] += np.add.reduceat(
                is_in_range * points[_WEIGHT], run_starts, axis=1
            )
        if len(
            exclusion_rows := np.repeat(
                np.arange(len(centre_idx)), self._left_out[centre_idx]
            )
        ):
            exclusion_bins = values.searchsorted(
                self._without.take(centre_idx).flatten().to_numpy()
            )
            np.subtract.at(
                histograms,
                (exclusion_rows, np.minimum(exclusion_bins, len(values) - 1)),
                1,
            )
        cum_weights = histograms.cumsum(axis=1)
        total = cum_weights[:, -1:]
        lower, upper = (
            values[(cum_weights > (total - n) // 2).argmax(axis=1)] for n in (1, 0)
        )
        self._count[centre_idx] = total[:, 0]
        self._median[centre_idx] = np.where(
            lower == upper, lower, 0.5 * lower + 0.5 * upper
        )


def _find_run_starts(values: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.append(True, values[1:] != values[:-1]))
