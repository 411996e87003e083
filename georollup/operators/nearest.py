"""Exact k-nearest-neighbour join on the sphere.

The search radius adapts to target density: metres in a city, thousands of kilometres at sea.
Most points are resolved in a single task from their own cube and its halo. For the rest, a
multi-resolution grid samples a few targets per cube as landmarks. The k-th nearest landmark in the
cubes around a point gives an upper bound on the distance to its k-th nearest target. The point is
then joined with all targets within that bound, at the grid level that matches its search radius.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count,
    explode,
    first,
    floor,
    get,
    inline,
    least,
    lit,
    log,
    pmod,
    posexplode,
    sequence,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from georollup.functions import geo
from georollup.operators.local.closest import closest_in_cubes
from georollup.operators.ordering import top_k
from georollup.operators.skew import (
    SkewedKeys,
    block_join,
    cogroup_in_batches,
    join_sizes,
    bloom_semi_join,
    salted_join,
)
from georollup.operators.spatial import (
    CUBE_COLUMN,
    TOLERANCE_KM,
    WIDE_SIDE_IN_RADII,
    RadiusGrid,
    axis_columns,
    axis_names,
    explode_nearby_cubes,
    has_finite_coordinates,
    squared_chord,
    with_position,
)
from georollup.scratch import materialize
from georollup.session import GROUP_ROWS

_GRID_CUBE_KEYS = [CUBE_COLUMN, "_level"]
_EXTRA_LANDMARKS = 5
# Most points find their landmarks in cubes up to this size; only the rest search coarser grids.
_NEARBY_KM = 64.0
# Halo width as a multiple of the distance to the k-th target, assuming uniform target density.
_HALO_FACTOR = 5


def knn_join(
    origins: DataFrame,
    targets: DataFrame,
    keys: Sequence[str],
    target_id: str,
    *,
    k: int = 1,
    max_km: float = math.inf,
) -> DataFrame:
    """Join each origin to its ``k`` nearest targets within ``max_km``.

    Both inputs need a ``point`` column. An origin or target may have multiple points, in which
    case the minimum distance is used. Ties are broken by the smaller id. Returns the keys, the
    target id, ``distance_km`` and ``position``. The id may be a struct carrying extra target
    attributes, which avoids joining them back to the result.
    """
    if k < 1 or not max_km >= 0:
        raise ValueError(
            f"need k of at least 1 and no negative distance, got {k} and {max_km}"
        )
    # Among targets with identical coordinates, only the k smallest ids can rank in the top k.
    targets = targets.select(target_id, "point.*").distinct()
    targets = top_k(targets, ["latitude", "longitude"], [target_id], k)
    targets = materialize(targets.select(target_id, geo.point("target")))

    origins = origins.select(*dict.fromkeys([*keys, "point"]))
    resolved, unresolved = _find_targets_by_cubes(
        origins, targets, target_id, k, max_km
    )
    key_hash = xxhash64(*keys).alias("_code")
    point_counts = origins.groupBy(key_hash).agg(count("*").alias("size"))
    multi_point_keys = SkewedKeys(point_counts.filter("size > 1"), ["_code"])
    multi_point_origins, single_point_origins = multi_point_keys.split(
        resolved.select("*", key_hash)
    )
    pairs = multi_point_origins.select(*origins.columns, inline("_targets")).select(
        *origins.columns, col("_target").alias(target_id), geo.point("target")
    )
    if not unresolved.isEmpty():
        pairs = pairs.unionByName(
            _find_candidates_by_landmarks(unresolved, targets, target_id, k, max_km)
        )
    distance = geo.haversine_km(col("point"), col("target")).alias("distance_km")
    candidates = pairs.select(*keys, target_id, distance)
    if k > 1:
        # Only origins with multiple points can be skewed.
        skewed_keys = SkewedKeys.of(
            multi_point_keys.split(origins.select("*", key_hash))[0], keys
        )
        candidates = _min_distance_per_pair(candidates, keys, target_id, skewed_keys)
    return (
        top_k(candidates, keys, ["distance_km", target_id], k)
        .unionByName(_rank_without_shuffle(single_point_origins, keys, target_id, k))
        .filter(col("distance_km") <= max_km)
    )


def _rank_without_shuffle(
    origins: DataFrame, keys: Sequence[str], target_id: str, k: int
) -> DataFrame:
    """Rank the ``_targets`` of single-row origins with array functions, avoiding a shuffle."""

    def with_distance(target: Column) -> Column:
        distance = geo.haversine_km(col("point"), target).alias("distance_km")
        return struct(distance, target["_target"].alias("id"))

    nearest_match = F.filter("_ranked", lambda x: x["id"].eqNullSafe(col(target_id)))[0]
    top_ids = posexplode(F.slice(array_distinct("_ranked.id"), 1, k)).alias(
        "_at", target_id
    )
    return (
        origins.select(
            *keys, sort_array(transform("_targets", with_distance)).alias("_ranked")
        )
        .select("*", top_ids)
        .withColumns(
            {"distance_km": nearest_match["distance_km"], "position": col("_at") + 1}
        )
        .drop("_ranked", "_at")
    )


def _min_distance_per_pair(
    pairs: DataFrame,
    keys: Sequence[str],
    target_id: str,
    skewed_keys: SkewedKeys | None,
) -> DataFrame:
    """Deduplicate origin-target pairs, keeping the minimum distance between their points."""
    if skewed_keys is None:
        # Without skew every origin fits in one task, so the ranking can reuse this shuffle.
        pairs = pairs.repartition(*keys)
    return pairs.groupBy(*keys, target_id).agg(
        F.min("distance_km").alias("distance_km")
    )


def _find_targets_by_cubes(
    origins: DataFrame, targets: DataFrame, target_id: str, k: int, max_km: float
) -> tuple[DataFrame, DataFrame]:
    """Return resolved origins with their nearest ``_targets``, and the unresolved origins.

    An origin is unresolved if it is remote, lies in a skewed cube or lacks finite coordinates.
    """
    expected_kth_km = 2 * geo.EARTH_RADIUS_KM * math.sqrt(k / max(targets.count(), 1))
    grid = RadiusGrid(_HALO_FACTOR * expected_kth_km, WIDE_SIDE_IN_RADII)
    max_chord_km = geo.arc_to_chord_km(max_km) + TOLERANCE_KM
    halo_km = min(geo.arc_to_chord_km(grid.radius_km) + TOLERANCE_KM, max_chord_km)
    cube_origins = grid.place(origins.filter(has_finite_coordinates("point")), "point")
    cube_targets = with_position(
        targets.filter(has_finite_coordinates("target")), "target"
    )
    cube_targets = explode_nearby_cubes(cube_targets, "target", halo_km, grid.side_km)

    size = col("size")
    origin_struct = struct(*origins.columns).alias("_origin")
    estimated_size = (col("left_rows") * k + col("right_rows")).alias("size")
    cube_sizes = materialize(
        join_sizes(cube_origins, cube_targets, [CUBE_COLUMN]).select(
            CUBE_COLUMN, estimated_size
        )
    )
    is_skewed = size > GROUP_ROWS.of(origins.sparkSession)
    num_rows, has_skew = cube_sizes.agg(
        F.sum(when(~is_skewed, size)), F.max(is_skewed)
    ).first()
    unresolved = origins.filter(~has_finite_coordinates("point").eqNullSafe(True))
    if has_skew:
        skewed_cubes = SkewedKeys(cube_sizes.filter(is_skewed), [CUBE_COLUMN])
        (skewed_origins, cube_origins), cube_targets = (
            skewed_cubes.split(cube_origins),
            skewed_cubes.split(cube_targets)[1],
        )
        unresolved = unresolved.union(skewed_origins.select(*origins.columns))

    cube_origins = cube_origins.select(CUBE_COLUMN, origin_struct, "point.*")
    cube_targets = cube_targets.select(
        CUBE_COLUMN, col(target_id).alias("_target"), "target.*"
    )
    target_array = array(struct("_target", "latitude", "longitude")).alias("_targets")
    schema = cube_targets.select(lit(True).alias("_settled"), target_array).schema
    schema = schema.add(cube_origins.schema["_origin"])
    search_fn = partial(
        closest_in_cubes,
        k=k,
        side_km=grid.side_km,
        halo_km=halo_km,
        max_km=max_chord_km,
    )
    results = materialize(
        cogroup_in_batches(
            cube_origins, cube_targets, [CUBE_COLUMN], num_rows or 0, search_fn, schema
        )
    )
    resolved = results.filter("_settled").select("_origin.*", "_targets")
    return resolved, materialize(
        unresolved.union(results.filter("NOT _settled").select("_origin.*"))
    )


def _find_candidates_by_landmarks(
    origins: DataFrame, targets: DataFrame, target_id: str, k: int, max_km: float
) -> DataFrame:
    """Pair each origin with a small superset of its nearest targets, at any distance or density."""
    search_radius = col("_reach")
    max_chord_km = geo.arc_to_chord_km(max_km) + TOLERANCE_KM
    max_side_km = max(2 * max_chord_km, geo.MIN_CUBE_KM)
    fine_grids = _GridHierarchy(min(max_side_km, _NEARBY_KM), geo.MIN_CUBE_KM, step=8)
    queries = origins.withColumn("_reach", lit(max_chord_km))
    queries = _tighten_search_radius(queries, targets, target_id, k, fine_grids)
    if max_side_km > 2 * _NEARBY_KM:
        coarse_grids = _GridHierarchy(max_side_km, _NEARBY_KM, step=2)
        remote_queries = _tighten_search_radius(
            queries.filter(search_radius == max_chord_km),
            targets,
            target_id,
            k,
            coarse_grids,
        )
        queries = queries.filter(search_radius < max_chord_km).unionByName(
            remote_queries
        )

    grids = _GridHierarchy(max_side_km, geo.MIN_CUBE_KM, step=8)
    queries = grids.spread(queries, "point", search_radius)
    candidates = bloom_semi_join(
        grids.place(targets, "target"), queries, _GRID_CUBE_KEYS
    )
    return (
        block_join(queries, candidates, _GRID_CUBE_KEYS)
        .filter(squared_chord("point", "target") <= search_radius * search_radius)
        .select(*origins.columns, target_id, "target")
    )


class _GridHierarchy:
    """Multi-resolution grid whose cube side shrinks by a factor of ``step`` per ``_level``."""

    def __init__(self, max_side_km: float, min_side_km: float, step: int):
        self._widest_km, self._step = max_side_km, step
        self._finest = int(math.log(max_side_km / min_side_km, step))
        sides = [max_side_km / step**level for level in range(self._finest + 1)]
        self._side_km = get(lit(sides), "_level")

    def place(self, df: DataFrame, point_col: str) -> DataFrame:
        """Explode each row to one row per grid level, with the cube that contains its point."""
        return (
            with_position(df, point_col)
            .withColumn("_level", explode(sequence(lit(0), lit(self._finest))))
            .withColumn(
                CUBE_COLUMN,
                geo.position_to_cube_id(axis_columns(point_col), self._side_km),
            )
        )

    def spread(self, df: DataFrame, point_col: str, radius_km: Column) -> DataFrame:
        """Explode each row to the cubes in its radius, at the finest level fitting its diameter."""
        level = floor(log(float(self._step), self._widest_km / (2 * radius_km)))
        with_level = df.withColumn(
            "_level", least(level, lit(self._finest)).cast("int")
        )
        return explode_nearby_cubes(
            with_position(with_level, point_col), point_col, radius_km, self._side_km
        )


def _tighten_search_radius(
    queries: DataFrame,
    targets: DataFrame,
    target_id: str,
    k: int,
    grids: _GridHierarchy,
) -> DataFrame:
    """Cap ``_reach`` at the distance to the k-th nearest landmark in the point's cubes, if any."""
    # Targets are hash-bucketed by id, so landmarks from different buckets are distinct targets.
    num_buckets = k + _EXTRA_LANDMARKS
    cube_queries = grids.place(queries, "point")
    landmarks = materialize(
        bloom_semi_join(grids.place(targets, "target"), cube_queries, _GRID_CUBE_KEYS)
        .groupBy(
            *_GRID_CUBE_KEYS, pmod(xxhash64(target_id), num_buckets).alias("_hand")
        )
        .agg(*[first(axis).alias(axis) for axis in axis_names("target")])
    )
    bucket = col("_hand")
    squared_distance = col("_squared_chord")
    infinity = lit(math.inf)
    bucket_minimums = [
        coalesce(F.min(when(bucket == i, squared_distance)), infinity)
        for i in range(num_buckets)
    ]
    upper_bound = sqrt(get(sort_array(array(*bucket_minimums)), k - 1)) + TOLERANCE_KM
    return materialize(
        salted_join(cube_queries, landmarks, *_GRID_CUBE_KEYS)
        .withColumn("_squared_chord", squared_chord("point", "target"))
        .groupBy(*queries.drop("point").columns, "point.latitude", "point.longitude")
        .agg(upper_bound.alias("_bound"))
        .withColumns({"point": geo.point(), "_reach": least("_reach", "_bound")})
        .select(*queries.columns)
    )
