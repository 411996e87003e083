"""Helpers for processing Arrow tables of points as NumPy arrays with one column per point."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from georollup.functions.geo import EARTH_RADIUS_KM


def extract_coordinates(table: pa.Table) -> np.ndarray:
    return np.stack([table["latitude"].to_numpy(), table["longitude"].to_numpy()])


def to_cartesian_km(degrees: np.ndarray) -> np.ndarray:
    lat, lon = np.radians(degrees)
    unit_vectors = [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)]
    return EARTH_RADIUS_KM * np.stack(unit_vectors)


def haversine_km(start: np.ndarray, end: np.ndarray) -> np.ndarray:
    sin_half_dlat, sin_half_dlon = np.sin(np.radians(end - start) / 2)
    cos_lat_product = np.cos(np.radians(start[0])) * np.cos(np.radians(end[0]))
    haversine = np.clip(sin_half_dlat**2 + cos_lat_product * sin_half_dlon**2, 0, 1)
    return 2 * EARTH_RADIUS_KM * np.arctan2(np.sqrt(haversine), np.sqrt(1 - haversine))


def squared_length(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("i...,i...->...", vectors, vectors)


def split_on_widest_axis(coordinates: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Split the points at the median of their widest axis and return each half's indexes."""
    mid = coordinates.shape[1] // 2
    order = np.argpartition(coordinates[np.ptp(coordinates, axis=1).argmax()], mid)
    return order[:mid], order[mid:]


def codes(column: pa.ChunkedArray) -> np.ndarray:
    """Encode values as dense integer codes starting at 1; equal values share a code."""
    if pa.types.is_struct(column.type):
        return _encode_composite_keys(column.flatten(), len(column))
    return (
        pc.rank(column.combine_chunks(), tiebreaker="dense").to_numpy().astype(np.int64)
    )


def _encode_composite_keys(
    columns: Sequence[pa.ChunkedArray], num_rows: int
) -> np.ndarray:
    composite_codes = np.zeros(num_rows, np.int64)
    for column in columns:
        composite_codes = np.unique(
            composite_codes * (num_rows + 1) + codes(column), return_inverse=True
        )[1]
    return composite_codes + 1


def cogroup_indexes(
    left: pa.Table, right: pa.Table, keys: Sequence[str]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the left and right row indexes for each key in the left table."""
    key_columns = [
        pa.chunked_array(left[key].chunks + right[key].chunks, left[key].type)
        for key in keys
    ]
    group_ids = _encode_composite_keys(key_columns, len(left) + len(right))
    order = np.argsort(group_ids, kind="stable")
    for row_idx in np.split(order, np.flatnonzero(np.diff(group_ids[order])) + 1):
        if num_left := row_idx.searchsorted(len(left)):
            yield row_idx[:num_left], row_idx[num_left:] - len(left)
