"""Jobs that repair stale, malformed and conflicting navigation paths."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_size,
    asc_nulls_last,
    avg,
    bool_or,
    coalesce,
    col,
    count,
    desc,
    lit,
    max_by,
    posexplode,
    rint,
    struct,
    try_element_at,
    when,
)

from georollup.functions import geo
from georollup.functions.paths import (
    ancestor_chain_with_fallback,
    format_path,
    get_parent_id,
    get_root_id,
    try_path_ids,
)
from georollup.operators.changes import (
    PLACE_COLUMNS,
    apply_changes,
    get_latest_place_changes,
    with_verdicts,
)
from georollup.operators.hierarchy import extract_parent_edges, build_place_chains
from georollup.operators.nearest import knn_join
from georollup.operators.ordering import top_k
from georollup.operators.walks import resolve_root_paths
from georollup.plans.inputs import read_places
from georollup.scratch import materialize
from georollup.sources.output import Output
from georollup.sources.tables import Source, read_table

# Minimum difference in average depth for one place type to rank above another.
_RANK_GAP = 0.5


def rebuild_paths(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Apply place changes and rebuild all paths from parent edges to update descendants too.

    A branch is "detached" if its topmost id has no path of its own. A place whose ancestors form
    a cycle gets status "cycle" and a null path. Writes the ``rebuilt_paths`` table.
    """
    changes = get_latest_place_changes(
        with_verdicts(read_table(spark, source, "place_changes"))
    )
    chains = build_place_chains(
        apply_changes(read_places(spark, source), materialize(changes), "place_id")
    )
    edges = chains.groupBy("place_id").agg(
        F.min(get_parent_id("chain")).alias("parent_id")
    )
    status = (
        when(col("trail").isNull(), "cycle")
        .when(col("detached"), "detached")
        .otherwise("ok")
    )
    paths = resolve_root_paths(edges).select(
        "place_id", status.alias("status"), *_path_columns()
    )
    return Output(spark, output).publish("rebuilt_paths", paths)


def repair_hierarchy(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Build an acyclic hierarchy with one parent and one path per id, so no hotel is dropped.

    Each path counts as a vote for its edges, even if it omits the place's own id. Candidate
    parents are ranked by type compatibility, then vote count, then distance. To break cycles, a
    place in one keeps only a parent that ranks above it. Orphans of a non-root type are attached
    to the deepest compatible ancestor of the nearest place connected to a valid root.

    ``basis`` records how the parent was chosen: "own_path", "other_paths", "location", or "root"
    for a place without a parent. Writes the ``repaired_hierarchy`` table.
    """
    places = read_table(spark, source, "places", *PLACE_COLUMNS, "place_type")
    chains = materialize(_completed_chains(places))
    nodes = materialize(_ranked_nodes(places, chains))
    candidate_edges = materialize(_score_candidate_links(chains, nodes))

    best_edges = materialize(
        nodes.select("place_id").join(
            _select_best_links(candidate_edges), "place_id", "left"
        )
    )
    root_paths = materialize(resolve_root_paths(best_edges))
    valid_roots = nodes.filter(col("rank") < 1 + _RANK_GAP).select(
        col("place_id").alias("top")
    )
    resolved = materialize(
        root_paths.join(valid_roots, get_root_id("trail") == col("top"), "left_semi")
    )

    cyclic_paths = root_paths.filter(col("trail").isNull())
    upward_edges = _select_best_links(
        candidate_edges.filter("upward").join(cyclic_paths, "place_id", "left_semi")
    )
    acyclic_edges = best_edges.join(cyclic_paths, "place_id", "left_anti").unionByName(
        upward_edges
    )
    unresolved = nodes.join(resolved, "place_id", "left_anti").join(
        acyclic_edges, "place_id", "left"
    )
    repaired_edges = materialize(
        _fill_parents_by_location(materialize(unresolved), resolved, nodes)
    )

    repaired = resolved.join(best_edges, "place_id").unionByName(
        resolve_root_paths(repaired_edges, known=resolved).join(
            repaired_edges, "place_id"
        )
    )
    basis = coalesce("basis", lit("root")).alias("basis")
    hierarchy = repaired.select("place_id", "parent_id", *_path_columns(), basis)
    return Output(spark, output).publish("repaired_hierarchy", hierarchy)


def _path_columns() -> list[Column]:
    path_ids = col("trail")
    return [
        format_path(path_ids).alias("navigation_path"),
        array_size(path_ids).alias("depth"),
    ]


def _completed_chains(places: DataFrame) -> DataFrame:
    """Build each row's ancestor chain. A null ``place_id`` defaults to the last id in its path."""
    parsed_ids = coalesce(
        try_path_ids(col("navigation_path")), array().cast("array<bigint>")
    )
    place_id = coalesce("place_id", try_element_at("ids", lit(-1)))
    chain = array_distinct(ancestor_chain_with_fallback(col("ids"), place_id))
    return (
        places.select("place_id", parsed_ids.alias("ids"))
        .select(place_id.alias("place_id"), chain.alias("chain"))
        .filter(col("place_id").isNotNull())
        .distinct()
    )


def _ranked_nodes(places: DataFrame, chains: DataFrame) -> DataFrame:
    """Return each id with its ``point``, mean ``depth`` and ``rank`` (mean depth of its type)."""
    depths = (
        chains.select(posexplode("chain").alias("step", "place_id"))
        .groupBy("place_id")
        .agg((avg("step") + 1).alias("depth"))
    )
    attributes = places.groupBy("place_id").agg(
        F.min("place_type").alias("place_type"), F.min(geo.valid_point()).alias("point")
    )
    nodes = materialize(depths.join(attributes, "place_id", "left"))
    type_ranks = nodes.groupBy("place_type").agg(avg(rint("depth")).alias("rank"))
    return nodes.join(materialize(type_ranks), "place_type", "left").select(
        "place_id", "point", "depth", coalesce("rank", "depth").alias("rank")
    )


def _score_candidate_links(chains: DataFrame, nodes: DataFrame) -> DataFrame:
    """Score each candidate edge by vote count, distance and relative rank of parent and child."""
    in_own_path = bool_or(col("claimant") == col("place_id"))
    grouped_edges = extract_parent_edges(chains).groupBy("place_id", "parent_id")
    sort_key = struct("rank", "depth", "place_id")
    parents = nodes.select(
        col("place_id").alias("parent_id"),
        sort_key.alias("parent"),
        col("point").alias("far"),
    )
    return (
        grouped_edges.agg(count("*").alias("votes"), in_own_path.alias("own"))
        .join(nodes, "place_id")
        .join(parents, "parent_id")
        .select(
            "place_id",
            "parent_id",
            "votes",
            when(col("own"), "own_path").otherwise("other_paths").alias("basis"),
            (col("parent.rank") < col("rank") + _RANK_GAP).alias("plausible"),
            (col("parent") < sort_key).alias("upward"),
            geo.haversine_km(col("point"), col("far")).alias("distance_km"),
        )
    )


def _select_best_links(candidate_edges: DataFrame) -> DataFrame:
    order_cols = [
        desc("plausible"),
        desc("votes"),
        asc_nulls_last("distance_km"),
        "parent_id",
    ]
    return top_k(candidate_edges, ["place_id"], order_cols, 1).select(
        "place_id", "parent_id", "basis"
    )


def _fill_parents_by_location(
    unresolved: DataFrame, resolved: DataFrame, nodes: DataFrame
) -> DataFrame:
    """Return the parent edges of unresolved places, inferring missing parents from location."""
    has_point = col("point").isNotNull()
    orphans = unresolved.filter(col("parent_id").isNull() & has_point)
    neighbours = nodes.filter(has_point).join(resolved, "place_id", "left_semi")
    renames = {"place_id": "guide_id"}
    ancestor_ranks = nodes.select(
        col("place_id").alias("host_id"), col("rank").alias("host_rank")
    )
    inferred_parents = (
        knn_join(
            orphans, neighbours.withColumnsRenamed(renames), ["place_id"], "guide_id"
        )
        .join(resolved.withColumnsRenamed(renames), "guide_id")
        .join(orphans.select("place_id", "rank"), "place_id")
        .select("place_id", "rank", posexplode("trail").alias("step", "host_id"))
        .join(ancestor_ranks, "host_id")
        .filter(col("host_rank") <= col("rank") - _RANK_GAP)
        .groupBy("place_id")
        .agg(max_by("host_id", "step").alias("host_id"))
    )
    return unresolved.join(inferred_parents, "place_id", "left").select(
        "place_id",
        coalesce("parent_id", "host_id").alias("parent_id"),
        when(col("host_id").isNotNull(), "location")
        .otherwise(col("basis"))
        .alias("basis"),
    )
