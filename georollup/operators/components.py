"""Connected components and distance-based clustering of places."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    when,
    xxhash64,
)

from georollup.functions import geo
from georollup.operators.ordering import top_k
from georollup.operators.skew import block_join, salted_join
from georollup.operators.spatial import TOLERANCE_KM, pairs_within
from georollup.scratch import iterate, materialize

# Cubes are subdivided into patches, and a few probe points are sampled from each to find links.
_PATCHES_PER_EDGE = 4
_PROBES_PER_PATCH = 8


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with the smallest node in its ``component``, omitting that node itself.

    ``edges`` has the columns ``node`` and ``other``. The algorithm alternates the large-star and
    small-star steps of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014),
    which never increase the edge count and shorten long paths geometrically.
    """
    node, other = col("node"), col("other")
    ordered_endpoints = [
        greatest(node, other).alias("node"),
        least(node, other).alias("other"),
    ]
    stars = iterate(
        edges.filter(node != other).select(*ordered_endpoints).distinct(),
        step=lambda current_edges: _small_star(materialize(_large_star(current_edges))),
        done=_is_star_forest,
    )
    return stars.withColumnRenamed("other", "component")


def _find_min_neighbours(edges: DataFrame, of: str) -> DataFrame:
    return materialize(
        edges.groupBy(col("node").alias(of)).agg(F.min("other").alias("least"))
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour."""
    joined = salted_join(edges, _find_min_neighbours(edges, of="other"), "other")
    return joined.select("node", coalesce("least", "other").alias("other")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    node = col("node")
    other = col("other")
    min_neighbour = col("least")
    source = when(other == min_neighbour, node).otherwise(other).alias("node")
    joined = edges.join(_find_min_neighbours(edges, of="node"), "node")
    return joined.select(source, min_neighbour.alias("other")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.select("node", lit(True).alias("upper")).unionByName(
        edges.select(col("other").alias("node"), lit(False).alias("upper"))
    )
    not_converged = (F.max("upper") & (count("*") > 1)).alias("unsettled")
    return endpoints.groupBy("node").agg(not_converged).filter("unsettled").isEmpty()


def cluster_by_distance(points: DataFrame, key: str, step_km: float) -> DataFrame:
    """Assign the same ``cluster`` label to keys connected by hops of at most ``step_km``.

    All points in a cube with a diagonal of one hop are connected, so cubes serve as graph nodes and
    the graph size is bounded by the area covered. A few probe points per patch find nearly all
    edges. The remaining points are compared only with patches still in a different cluster, which
    keeps the result exact without an all-pairs comparison in dense areas.
    """
    side_km = (geo.arc_to_chord_km(step_km) - TOLERANCE_KM) / math.sqrt(3)
    patch_km = side_km / _PATCHES_PER_EDGE
    if patch_km < geo.MIN_CUBE_KM:
        raise ValueError(f"a step of {step_km} km is finer than the grid")
    position = geo.to_cartesian_km(col("point"))
    indexed = materialize(
        points.select(
            key,
            "point",
            geo.position_to_cube_id(position, side_km).alias("node"),
            geo.position_to_cube_id(position, patch_km).alias("patch"),
        )
    )
    key_nodes = materialize(indexed.groupBy(key).agg(F.min("node").alias("node")))
    locations = materialize(indexed.drop(key).distinct())
    probes = top_k(
        locations, ["patch"], [xxhash64("point"), "point"], _PROBES_PER_PATCH
    )
    probes = materialize(probes)

    other_probes = probes.select("point", col("node").alias("other"))
    probe_edges = pairs_within(probes, other_probes, step_km).filter(
        col("node") > col("other")
    )
    same_key_edges = indexed.join(key_nodes.withColumnRenamed("node", "other"), key)
    edges = probe_edges.select("node", "other").unionByName(
        same_key_edges.select("node", "other")
    )
    initial_components = connected_components(edges)

    # A patch below the probe limit has already had all of its points sampled.
    patches = (
        _relabel_nodes(probes, initial_components)
        .groupBy("patch", "node")
        .agg(
            F.min("point").alias("point"),
            (count("*") == _PROBES_PER_PATCH).alias("dense"),
        )
    )
    merged_components = connected_components(
        _find_cross_cluster_edges(locations, materialize(patches), step_km)
    )
    return _relabel_nodes(
        _relabel_nodes(key_nodes, initial_components), merged_components
    ).withColumnRenamed("node", "cluster")


def _find_cross_cluster_edges(
    locations: DataFrame, patches: DataFrame, step_km: float
) -> DataFrame:
    """Find edges from any point in a dense patch to a nearby patch in a different cluster."""
    other_patches = patches.select(
        "point", col("patch").alias("other_patch"), col("node").alias("other")
    )
    margin_km = 2 * step_km / _PATCHES_PER_EDGE
    candidates = materialize(
        pairs_within(patches.filter("dense"), other_patches, step_km + margin_km)
        .filter(col("node") != col("other"))
        .select("patch", "other_patch", "node", "other")
    )
    other_locations = locations.select(
        col("patch").alias("other_patch"), col("point").alias("far")
    )
    pairs = block_join(
        locations.drop("node").join(candidates, "patch"),
        other_locations,
        ["other_patch"],
    )
    return pairs.filter(geo.haversine_km(col("point"), col("far")) <= step_km)


def _relabel_nodes(df: DataFrame, components: DataFrame) -> DataFrame:
    labelled = df.join(components, "node", "left")
    return labelled.withColumn("node", coalesce("component", "node")).drop("component")
