"""Task-local k-nearest-neighbour search over the targets in each cube and its halo."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from georollup.operators.local.points import (
    codes,
    extract_coordinates,
    split_on_widest_axis,
    cogroup_indexes,
    to_cartesian_km,
    squared_length,
)
from georollup.operators.spatial import CUBE_COLUMN, TOLERANCE_KM

_MAX_BRUTE_FORCE_PAIRS = 20_000


def closest_in_cubes(
    origins: pa.Table,
    targets: pa.Table,
    *,
    k: int,
    side_km: float,
    halo_km: float,
    max_km: float,
) -> pa.Table:
    """Return each origin with its k nearest ``_targets`` by chord distance, including ties.

    The targets extend ``halo_km`` beyond the cube. An origin whose search radius goes past the
    halo has ``_settled`` set to false and an empty target list.
    """
    origin_xyz = to_cartesian_km(extract_coordinates(origins))
    target_xyz = to_cartesian_km(extract_coordinates(targets))
    coverage_km = halo_km + np.minimum(origin_xyz % side_km, -origin_xyz % side_km).min(
        axis=0
    )
    target_ids = codes(targets["_target"])
    pairs = []
    is_resolved = np.zeros(len(origins), bool)
    for cube_origins, cube_targets in cogroup_indexes(origins, targets, [CUBE_COLUMN]):
        sorted_targets = cube_targets[np.argsort(target_ids[cube_targets])]
        for origin_idx, candidates in _partition_origins(
            origin_xyz, target_xyz, target_ids, cube_origins, sorted_targets, k, max_km
        ):
            distances = np.sqrt(
                squared_length(
                    origin_xyz[:, origin_idx, None] - target_xyz[:, None, candidates]
                )
            )
            search_radius = np.minimum(
                _kth_smallest_distance(distances, target_ids[candidates], k)
                + TOLERANCE_KM,
                max_km,
            )
            is_resolved[origin_idx] = search_radius <= coverage_km[origin_idx]
            matched_origins, matched_targets = (
                distances
                <= np.where(is_resolved[origin_idx], search_radius, -1)[:, None]
            ).nonzero()
            pairs.append(
                np.stack([origin_idx[matched_origins], candidates[matched_targets]])
            )
    matched_origins, matched_targets = np.hstack(pairs)
    neighbours = targets.select(["_target", "latitude", "longitude"]).take(
        matched_targets[np.argsort(matched_origins)]
    )
    fields = [column.combine_chunks() for column in neighbours.columns]
    offsets = np.append(
        0, np.bincount(matched_origins, minlength=len(origins)).cumsum()
    )
    target_lists = pa.ListArray.from_arrays(
        pa.array(offsets, pa.int32()),
        pa.StructArray.from_arrays(fields, neighbours.column_names),
    )
    return origins.append_column("_settled", pa.array(is_resolved)).append_column(
        "_targets", target_lists
    )


def _partition_origins(
    origin_xyz: np.ndarray,
    target_xyz: np.ndarray,
    target_ids: np.ndarray,
    origin_idx: np.ndarray,
    candidates: np.ndarray,
    k: int,
    max_km: float,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Recursively bisect the origins and prune their candidates until brute force is cheap."""
    if (
        len(origin_idx) == 1
        or len(origin_idx) * len(candidates) <= _MAX_BRUTE_FORCE_PAIRS
    ):
        yield origin_idx, candidates
        return
    for half in split_on_widest_axis(origin_xyz[:, origin_idx]):
        points = origin_xyz[:, origin_idx[half]]
        centroid = points.mean(axis=1, keepdims=True)
        bounding_radius = np.sqrt(squared_length(points - centroid).max())
        distances = np.sqrt(squared_length(target_xyz[:, candidates] - centroid))
        search_radius = min(
            _kth_smallest_distance(distances[None], target_ids[candidates], k)[0]
            + bounding_radius,
            max_km,
        )
        nearby_candidates = candidates[
            distances <= search_radius + bounding_radius + 2 * TOLERANCE_KM
        ]
        yield from _partition_origins(
            origin_xyz,
            target_xyz,
            target_ids,
            origin_idx[half],
            nearby_candidates,
            k,
            max_km,
        )


def _kth_smallest_distance(
    distances: np.ndarray, sorted_ids: np.ndarray, k: int
) -> np.ndarray:
    """Return each row's distance to its k-th nearest distinct target, or inf if fewer than k."""
    run_starts = np.flatnonzero(np.diff(sorted_ids, prepend=0))
    if len(run_starts) < k:
        return np.full(len(distances), np.inf)
    if len(run_starts) < len(sorted_ids):
        distances = np.minimum.reduceat(distances, run_starts, axis=1)
    return np.partition(distances, k - 1, axis=1)[:, k - 1]
