"""Resolve root paths from parent edges, for hierarchies of any depth that may contain cycles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, concat, lit, struct

from georollup.operators.skew import salted_join
from georollup.scratch import materialize


def resolve_root_paths(edges: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """Return the ids from the root to each ``place_id`` as ``trail``, or null for cyclic paths.

    ``edges`` has one row per place with a nullable ``parent_id``. A path is ``detached`` if it
    reaches an id with no row. ``known`` may supply already resolved paths of other places.

    Uses pointer jumping: each iteration joins every pending path to the path of its next
    ancestor, doubling its length, so depth d takes about log2(d) iterations. At least one path
    resolves per iteration while any still can, so once an iteration resolves none, all remaining
    paths lead into a cycle.
    """
    is_pending = col("next_id").isNotNull()
    paths = materialize(
        edges.select(
            "place_id",
            array("place_id").alias("trail"),
            lit(False).alias("detached"),
            col("parent_id").alias("next_id"),
        )
    )
    resolved = paths.filter(~is_pending)
    paths = paths.filter(is_pending)
    pending_count, made_progress = paths.count(), True
    while pending_count and made_progress:
        ancestor_paths = resolved.unionByName(paths)
        if known is not None:
            ancestor_paths = ancestor_paths.unionByName(known, allowMissingColumns=True)
        extended = materialize(_extend_paths(paths, ancestor_paths))
        resolved = resolved.unionByName(extended.filter(~is_pending))
        paths = extended.filter(is_pending)
        remaining_count = paths.count()
        pending_count, made_progress = remaining_count, remaining_count < pending_count
    cyclic_paths = paths.select("place_id", "detached")
    return resolved.drop("next_id").unionByName(cyclic_paths, allowMissingColumns=True)


def _extend_paths(paths: DataFrame, ancestor_paths: DataFrame) -> DataFrame:
    ancestor_lookup = ancestor_paths.select(
        col("place_id").alias("next_id"),
        struct("trail", "detached", "next_id").alias("onward"),
    )
    return salted_join(paths, ancestor_lookup, "next_id").select(
        "place_id",
        concat(coalesce("onward.trail", array("next_id")), "trail").alias("trail"),
        coalesce("onward.detached", lit(True)).alias("detached"),
        col("onward.next_id").alias("next_id"),
    )
