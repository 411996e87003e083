"""Operators for the place hierarchy, a forest derived from navigation paths.

A row's *chain* is its path up to and including its own id. Every id in a chain is an *ancestor*
of that place, so a place is its own ancestor. A row whose path lacks its id has no chain.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    col,
    collect_list,
    explode,
    flatten,
    get,
    posexplode,
    when,
)

from georollup.functions.paths import ancestor_chain, parse_path_ids
from georollup.operators.quantiles import (
    MEDIAN,
    QuantileFractions,
    compute_array_quantiles,
    large_group_quantiles,
    weight_column,
)
from georollup.operators.skew import SkewedKeys, bloom_semi_join
from georollup.scratch import materialize
from georollup.session import GROUP_ROWS


def parse_place_paths(places: DataFrame) -> DataFrame:
    """Return each row's ``place_id`` and parsed path ``ids``. A malformed path fails the job."""
    return places.select(
        "place_id", parse_path_ids(col("navigation_path")).alias("ids")
    )


def build_place_chains(places: DataFrame) -> DataFrame:
    """Return ``place_id`` and ``chain`` for each row that has a chain."""
    chain = ancestor_chain(col("ids"), col("place_id"))
    # Drop nulls with explode to parse only once; a pushed-down filter would repeat the parsing.
    non_null_chain = explode(when(chain.isNotNull(), array(chain)))
    return parse_place_paths(places).select("place_id", non_null_chain.alias("chain"))


def explode_chains(places: DataFrame) -> DataFrame:
    """Explode each chain into (``place_id``, ``parent_place_id``) rows, keeping duplicates."""
    chain = ancestor_chain(col("ids"), col("place_id"))
    return parse_place_paths(places).select(
        "place_id", explode(chain).alias("parent_place_id")
    )


def build_ancestor_closure(
    places: DataFrame, among: SkewedKeys | None = None
) -> DataFrame:
    """Build the closure table of distinct ``place_id`` and ancestor (``parent_place_id``) pairs.

    If ``among`` is given, pairs are filtered to those ancestors before deduplication.
    """
    pairs = explode_chains(places)
    return (among.split(pairs)[0] if among else pairs).distinct()


def ancestor_ids(closure: DataFrame) -> DataFrame:
    """Return the distinct ancestor ids as ``place_id``, including those with no place row."""
    return closure.select(col("parent_place_id").alias("place_id")).distinct()


def extract_parent_edges(chains: DataFrame) -> DataFrame:
    """Return the direct (``place_id``, ``parent_id``) edges in each ``claimant``'s chain."""
    exploded = chains.select(
        col("place_id").alias("claimant"), "chain", posexplode("chain")
    )
    edges = exploded.select(
        "claimant",
        col("col").alias("place_id"),
        get("chain", col("pos") - 1).alias("parent_id"),
    )
    return edges.filter(col("place_id") != col("parent_id")).distinct()


def expand_to_ancestors(
    df: DataFrame, closure: DataFrame, *, keep_empty: bool = False
) -> DataFrame:
    """Replicate each row once per ancestor, replacing ``place_id`` with the ancestor's id.

    With ``keep_empty``, every ancestor also gets a row of nulls. This uses a union because Spark
    cannot split skewed partitions on the nullable side of an outer join.
    """
    expanded = closure.join(df, "place_id").drop("place_id")
    expanded = expanded.withColumnRenamed("parent_place_id", "place_id")
    if keep_empty:
        return expanded.unionByName(ancestor_ids(closure), allowMissingColumns=True)
    return expanded


def compute_subtree_quantiles(
    prices: DataFrame,
    closure: DataFrame,
    fractions: QuantileFractions = MEDIAN,
    *,
    by: Sequence[str] = (),
    keep_empty: bool = False,
) -> DataFrame:
    """Compute ``priced_count`` and exact ``price`` quantiles for each ancestor's subtree.

    ``closure`` may contain duplicates. Quantiles use all prices in a subtree, since a median of
    medians would give a different result. Subtree sizes are computed up front from per-place
    counts. Small subtrees receive each place's prices as one array. Large ones, such as countries,
    receive counts per price, which are ranked in slices.

    ``by`` lists additional grouping columns. ``keep_empty`` keeps ancestors without prices, which
    reads ``closure`` twice. An optional ``weight`` column gives each row's frequency.
    """
    weighted_prices = flatten(
        collect_list(array_repeat("price", col("weight").cast("int")))
    )
    price_list = (
        weighted_prices if "weight" in prices.columns else collect_list("price")
    )
    prices = prices.select("place_id", *by, "price", weight_column(prices))
    prices = prices.dropna(subset=["place_id", "price"])
    place_sizes = materialize(
        prices.groupBy("place_id").agg(F.sum("weight").alias("size"))
    )
    # Places without prices only contribute ancestor ids, which are collected separately.
    pruned_closure = (
        bloom_semi_join(closure, place_sizes, ["place_id"]) if keep_empty else closure
    )
    links = materialize(pruned_closure.join(place_sizes, "place_id").distinct())
    large_places, large_subtrees = _find_oversized_groups(place_sizes, links)
    large_prices, small_prices = (
        large_places.split(prices) if large_places else (None, prices)
    )
    large_links, small_links = (
        large_subtrees.split(links) if large_subtrees else (None, links)
    )

    keys = ["place_id", *by]
    price_arrays = small_prices.groupBy(*keys).agg(price_list.alias("prices"))
    subtree_prices = flatten(collect_list("prices"))
    quantiles = compute_array_quantiles(
        expand_to_ancestors(price_arrays, small_links), keys, subtree_prices, fractions
    )
    if large_links is not None:
        exploded_price = explode("prices").alias("price")
        expanded = expand_to_ancestors(price_arrays, large_links).select(
            *keys, exploded_price, weight_column(price_arrays)
        )
        if large_prices is not None:
            price_counts = large_prices.groupBy(*keys, "price").agg(
                F.sum("weight").alias("weight")
            )
            expanded = expanded.union(
                expand_to_ancestors(price_counts, large_links).select(expanded.columns)
            )
        large_quantiles = large_group_quantiles(expanded, keys, fractions)
        quantiles = quantiles.unionByName(large_quantiles.drop("row_count"))
    if keep_empty:
        quantiles = (
            ancestor_ids(closure)
            .join(quantiles, "place_id", "left")
            .fillna({"priced_count": 0})
        )
    return quantiles


def _find_oversized_groups(
    place_sizes: DataFrame, links: DataFrame
) -> tuple[SkewedKeys | None, SkewedKeys | None]:
    """Return the places and the subtrees whose price count exceeds the group row limit."""
    limit = GROUP_ROWS.of(place_sizes.sparkSession)
    total_size, max_size = (
        place_sizes.agg(F.sum("size"), F.max("size")).fillna(0).first()
    )
    if total_size <= limit:
        return None, None
    subtree_sizes = (
        links.dropna().groupBy("parent_place_id").agg(F.sum("size").alias("size"))
    )
    return (
        (
            SkewedKeys.among(place_sizes, ["place_id"], limit)
            if max_size > limit
            else None
        ),
        SkewedKeys.among(subtree_sizes, ["parent_place_id"], limit),
    )
