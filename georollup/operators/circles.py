"""Exact median price within a radius of each centre.

Centres and prices are cogrouped by grid cube, and a single task computes each cube's medians, which
avoids shuffling pairs. Dense cubes are split into tiles, each of which receives only the prices
needed for its medians. Centres that fit neither strategy, such as those with many points, fall
back to multi-pass counting by price band over pre-aggregated cells.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    collect_set,
    count_if,
    exists,
    isnotnull,
    least,
    lit,
    monotonically_increasing_id,
    percentile,
    struct,
    when,
)
from pyspark.sql.types import StructType

from georollup.functions.geo import cube_cluster_id, haversine_km
from georollup.operators.bands import BAND, WIDE_BAND, compute_medians_by_bands
from georollup.operators.cells import (
    BLOCKS_PER_TILE,
    TILE,
    assign_tiles,
    collect_tile_prices,
    compute_weights_in_range,
)
from georollup.operators.local.medians import medians_in_cubes, medians_in_tile
from georollup.operators.quantiles import weight_column
from georollup.operators.skew import SkewedKeys, cogroup_in_batches, bloom_semi_join
from georollup.operators.spatial import (
    CUBE_COLUMN,
    WIDE_SIDE_IN_RADII,
    RadiusGrid,
    has_finite_coordinates,
    prefilter_by_radius,
    with_position,
)
from georollup.operators.stand_ins import with_representative_key
from georollup.scratch import materialize
from georollup.session import BLOCK_ROWS, GROUP_ROWS

# Centres with more rows than this are treated as skewed, regardless of location.
_ROWS_PER_CENTRE = 32
# Tiles receive prices as numeric arrays, so a task can hold this multiple of the group row limit.
_GROUPS_PER_TILE = 8

_KEY = "_key"
_CENTRE_COLUMNS = (_KEY, "point.*", "_radius", "_copies", "several", "_without")
_CIRCLE_ARRAY_TYPE = (
    "array<struct<latitude: double, longitude: double, _radius: double>>"
)


def compute_radius_medians(
    centres: DataFrame,
    prices: DataFrame,
    keys: Sequence[str],
    radius_km: float,
    *,
    on: Sequence[str] = (),
    once_per: str | None = None,
    once_per_row: bool = False,
    own_radius: str | None = None,
    without: DataFrame | None = None,
    without_own: bool = False,
) -> DataFrame:
    """Return the keys, ``priced_count`` and ``median`` for each centre with a price in range.

    Both inputs are read more than once, so they should be materialized or cheap to recompute.

    Args:
        centres: the keys and a ``point``. A centre may have multiple points.
        prices: a ``point`` and a non-null ``price``.
        on: additional equi-join keys present in both inputs.
        once_per: a price id column to deduplicate on, so each price counts once per centre no
            matter how many of their rows match. By default every matching pair of rows counts,
            weighted by the optional ``weight`` columns of both inputs.
        once_per_row: like ``once_per``, but treats each row as a distinct price, so needs no id.
        own_radius: a column of ``centres`` with a per-row radius of at most ``radius_km``.
        without: the keys, ``once_per`` and ``price`` of each in-range price to exclude for a
            centre.
        without_own: like ``without``, but excludes one price per centre and needs no join. Every
            row of the centre must carry that price's ``once_per`` and ``price``.
    """
    if once_per and once_per_row:
        raise ValueError("a price is identified either by once_per or by its row")
    if without is not None and without_own:
        raise ValueError("prices are left out either by without or by without_own")
    if (without is not None or without_own) and not once_per:
        raise ValueError("leaving prices out needs once_per to identify them")
    query = _RadiusMedianQuery(
        RadiusGrid(radius_km), list(on), bool(once_per), once_per_row, own_radius
    )
    item_id = (col(once_per) if once_per else lit(None).cast("byte")).alias("_item")
    if once_per or once_per_row:
        centres = centres.drop("weight")
        prices = prices.drop("weight")
    # A struct makes a null-safe join key, since its null fields compare as equal.
    key = struct(*keys).alias(_KEY)
    exclusion_columns = (
        [array(col("price").cast("double")).alias("_without")] if without_own else []
    )
    without = centres if without_own else without
    centres = centres.select(
        key, *query.spot, weight_column(centres).alias("_copies"), *exclusion_columns
    )
    prices = prices.select(
        *on, "point", col("price").cast("double"), weight_column(prices), item_id
    )
    is_valid = reduce(
        lambda acc, name: acc & isnotnull(name), on, has_finite_coordinates("point")
    )
    if own_radius:
        centres = centres.filter(col(own_radius) >= 0)
    if without is not None:
        without = without.select(key, item_id, "price")
    medians = query.medians(centres.filter(is_valid), prices.filter(is_valid), without)
    return medians.select(f"{_KEY}.*", "priced_count", "median")


@dataclass(frozen=True)
class _RadiusMedianQuery:
    grid: RadiusGrid
    on: list[str]
    once_per_item: bool
    once_per_row: bool
    own_radius: str | None

    @property
    def spot(self) -> list[str]:
        """The centre columns that determine which prices a row matches."""
        return ["point", *self.on, *([self.own_radius] if self.own_radius else [])]

    @property
    def cube(self) -> list[str]:
        return [CUBE_COLUMN, *self.on]

    @property
    def wide_grid(self) -> RadiusGrid:
        return RadiusGrid(self.grid.radius_km, WIDE_SIDE_IN_RADII)

    def medians(
        self, centres: DataFrame, prices: DataFrame, without: DataFrame | None
    ) -> DataFrame:
        """Compute each centre's median with the cheapest of the three strategies that applies."""
        is_multi_row = col("several")
        is_large = col("_large")
        is_dense = col("_crowded")
        annotated = self._described(
            centres, None if "_without" in centres.columns else without
        )
        indexed = self.wide_grid.place(annotated, "point")
        replicated = self.wide_grid.spread(prices, "point")
        cubes = materialize(self._cube_sizes(indexed, replicated))
        row_count, any_dense, any_large = cubes.agg(
            F.sum(when(~is_dense, col("size"))), F.max(is_dense), F.max(is_large)
        ).first()
        results, fallbacks = [], [indexed.filter(is_large)] if any_large else []
        indexed = bloom_semi_join(indexed.filter(~is_large), cubes, self.cube)
        replicated = bloom_semi_join(replicated, cubes, self.cube)
        if any_dense:
            sizes = cubes.filter(is_dense).select(*self.cube, "size", "_candidates")
            skewed_cubes = SkewedKeys(sizes, self.cube)
            (dense_centres, indexed), (dense_prices, replicated) = skewed_cubes.split(
                indexed
            ), skewed_cubes.split(replicated)
            dense_centres = materialize(dense_centres)
            tile_medians, overflow = self.by_tiles(
                dense_centres.filter(~is_multi_row), dense_prices
            )
            results.append(tile_medians)
            fallbacks += [dense_centres.filter(is_multi_row), overflow]

        cube_results = self.by_cubes(
            indexed,
            replicated,
            row_count or 0,
            self._dealing_keys(cubes.filter(~is_dense)),
        )
        pairs = cube_results.filter(is_multi_row)
        if fallbacks:
            keys = reduce(DataFrame.union, [df.select(_KEY) for df in fallbacks])
            sizes = materialize(keys.groupBy(_KEY).agg(F.count("*").alias("size")))
            if fallback_keys := SkewedKeys.among(sizes, [_KEY], 0):
                fallback_exclusions = (
                    None
                    if without is None
                    else fallback_keys.split(without)[0].distinct()
                )
                fallback_centres = annotated.select(
                    *centres.columns, is_large, "_earlier"
                )
                fallback_centres = materialize(fallback_keys.split(fallback_centres)[0])
                pairs = fallback_keys.split(pairs)[1]
                results += self._in_passes(
                    fallback_centres, prices, fallback_exclusions
                )
        results += [
            _select_median_columns(cube_results.filter(~is_multi_row)),
            self._pooled(pairs, without),
        ]
        return reduce(DataFrame.unionByName, results)

    def by_cubes(
        self,
        centres: DataFrame,
        prices: DataFrame,
        row_count: float,
        partition_by: Sequence[Column],
    ) -> DataFrame:
        """Return medians for single-row centres and centre-price pairs for multi-row centres."""
        centres = centres.select(*self.cube, *_CENTRE_COLUMNS, "_earlier")
        prices = prices.select(*self.cube, "point.*", "price", "weight", "_item")
        batch_fn = partial(medians_in_cubes, cube=self.cube)
        schema = _build_schema(centres, prices, "_item")
        results = cogroup_in_batches(
            centres,
            prices,
            self.cube,
            row_count,
            batch_fn,
            schema,
            deal_by=partition_by,
        )
        return materialize(results)

    def by_tiles(
        self, centres: DataFrame, prices: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Return medians for single-row centres in dense cubes, and centres in oversized tiles."""
        grid = self.wide_grid
        tile_keys = [*self.cube, TILE]
        size = col("size")
        max_prices = _GROUPS_PER_TILE * GROUP_ROWS.of(centres.sparkSession)
        centres = materialize(assign_tiles(centres, grid, self.cube))
        prices = with_position(self._without_repeats(prices), "point")
        arrays, sizes = collect_tile_prices(
            centres, prices, grid, self.cube, max_prices
        )
        row_count = (
            sizes.filter(size <= max_prices).agg(F.sum(size)).first()[0] or 0
        ) + centres.count()
        inputs = (centres.select(*tile_keys, *_CENTRE_COLUMNS), arrays)
        schema = _build_schema(centres, prices)
        results = cogroup_in_batches(
            *inputs, tile_keys, row_count, medians_in_tile, schema, key_by_key=True
        )
        overflow = centres.join(sizes.filter(size > max_prices), tile_keys, "left_semi")
        return materialize(_select_median_columns(results)), overflow

    def by_spots(
        self, centres: DataFrame, prices: DataFrame, without: DataFrame | None
    ) -> DataFrame:
        """Compute medians for skewed centres, once per group of co-located centres."""
        prices = self._merged(prefilter_by_radius(prices, centres, self.grid.radius_km))
        centres = materialize(
            with_representative_key(centres, [_KEY], self.spot, apart=without)
        )
        is_standalone = col("apart")
        copies = col("_copies")
        centre_key = struct(_KEY)
        representatives = centres.filter(col("stand_in") == centre_key).select(
            _KEY,
            *self.spot,
            "several",
            "_earlier",
            when(is_standalone, copies).otherwise(1).alias("_copies"),
        )
        medians = compute_medians_by_bands(
            prices, [_KEY], partial(self._tally, representatives), without
        )
        medians = materialize(
            medians.select(centre_key.alias("stand_in"), "priced_count", "median")
        )
        # Duplicates of a single-row centre scale all weights equally, so the median is unchanged.
        multiplier = when(is_standalone, 1).otherwise(copies).alias("_copies")
        return (
            centres.select(_KEY, "stand_in", multiplier)
            .distinct()
            .join(medians, "stand_in")
            .select(
                _KEY, (col("priced_count") * copies).alias("priced_count"), "median"
            )
        )

    def _in_passes(
        self, centres: DataFrame, prices: DataFrame, without: DataFrame | None
    ) -> Iterator[DataFrame]:
        """Yield medians from the multi-pass fallback, :meth:`by_spots`.

        Price rows are assigned ids only near centres with too many points to collect in an array.
        """
        if not self.once_per_row:
            yield self.by_spots(centres, prices, without)
            return
        if not (small_centres := centres.filter("NOT _large")).isEmpty():
            yield self.by_spots(small_centres, prices, without)
        if not (large_centres := centres.filter("_large")).isEmpty():
            nearby_prices = prefilter_by_radius(
                prices, large_centres, self.grid.radius_km
            )
            # Materialize so that a task retry cannot change the generated ids.
            prices_with_ids = materialize(
                nearby_prices.withColumn("_item", monotonically_increasing_id())
            )
            item_query = replace(self, once_per_item=True, once_per_row=False)
            yield item_query.by_spots(large_centres, prices_with_ids, without)

    def _described(self, centres: DataFrame, without: DataFrame | None) -> DataFrame:
        """Annotate centres with their radius, excluded prices, and multi-row and oversized flags."""
        row_count = col("_rows")
        exclusion_count = col("size") - col("_rows")
        entries = centres.select(_KEY, lit(1).alias("_rows"))
        if without is not None:
            entries = entries.union(without.select(_KEY, lit(0)))
        is_large = (row_count > _ROWS_PER_CENTRE) | (
            exclusion_count > GROUP_ROWS.of(centres.sparkSession)
        )
        sizes = entries.groupBy(_KEY).agg(
            F.count("*").alias("size"), F.sum(row_count).alias("_rows")
        )
        sizes = sizes.filter(is_large | (row_count > 1)).select(
            _KEY, "size", is_large.alias("_large")
        )
        skewed_keys = SkewedKeys(sizes, [_KEY])
        radius = lit(float(self.grid.radius_km))
        annotated = skewed_keys.attach(centres).withColumns(
            {
                "several": col("_large").isNotNull(),
                "_large": col("_large").eqNullSafe(True),
                "_radius": (
                    least(self.own_radius, radius) if self.own_radius else radius
                ),
                "_earlier": lit(None).cast(_CIRCLE_ARRAY_TYPE),
            }
        )
        if self.once_per_row:
            annotated = self._with_earlier_circles(annotated)
        if "_without" in centres.columns:
            return annotated
        if without is None:
            return annotated.withColumn("_without", lit(None).cast("array<double>"))
        excluded_prices = collect_set(struct("_item", "price"))["price"].alias(
            "_without"
        )
        exclusions = skewed_keys.split(without)[1].groupBy(_KEY).agg(excluded_prices)
        return materialize(annotated.join(exclusions, _KEY, "left"))

    def _with_earlier_circles(self, centres: DataFrame) -> DataFrame:
        """Add the centre's preceding circles to each row as ``_earlier`` to avoid double counting."""
        should_collect = col("several") & ~col("_large")
        window = Window.partitionBy(_KEY, *self.on).orderBy("point", "_radius")
        preceding = window.rowsBetween(Window.unboundedPreceding, -1)
        circles = collect_list(struct("point.latitude", "point.longitude", "_radius"))
        annotated = centres.filter(should_collect).withColumn(
            "_earlier", circles.over(preceding).cast(_CIRCLE_ARRAY_TYPE)
        )
        return centres.filter(~should_collect).unionByName(materialize(annotated))

    def _cube_sizes(self, centres: DataFrame, prices: DataFrame) -> DataFrame:
        """Return each cube's ``_candidates``, estimated task size and whether it is too dense.

        Cubes with no centre-price pairs are dropped unless they contain a ``_large`` centre.
        """
        spark = centres.sparkSession
        is_large = col("_large")
        block_rows = BLOCK_ROWS.of(spark)
        group_rows = GROUP_ROWS.of(spark)
        candidate_count = count_if(is_large.isNull())
        centre_count = count_if(~is_large).cast("double")
        pair_count = (
            count_if(col("several") & ~is_large).cast("double") * candidate_count
        )
        is_dense = (
            (candidate_count > group_rows / _ROWS_PER_CENTRE)
            | (centre_count > group_rows)
            | (centre_count * candidate_count > (BLOCKS_PER_TILE * block_rows) ** 2)
            | (pair_count > block_rows**2)
        )
        return (
            centres.select(*self.cube, "several", is_large)
            .unionByName(prices.select(*self.cube), allowMissingColumns=True)
            .groupBy(*self.cube)
            .agg(
                candidate_count.alias("_candidates"),
                (centre_count + candidate_count + pair_count).alias("size"),
                is_dense.alias("_crowded"),
                F.max(is_large).alias("_large"),
            )
            .filter(is_large | (~is_large & (col("_candidates") > 0)))
        )

    def _dealing_keys(self, cubes: DataFrame) -> list[Column]:
        """Choose partition keys that co-locate nearby cubes if they fit in one group.

        Replicas of a point compress well when they share a partition.
        """
        is_oversized = col("size") > GROUP_ROWS.of(cubes.sparkSession)
        for partition_key in (cube_cluster_id(col(CUBE_COLUMN)), col(CUBE_COLUMN)):
            if (
                cubes.groupBy(partition_key)
                .agg(F.sum("size").alias("size"))
                .filter(is_oversized)
                .isEmpty()
            ):
                return [partition_key]
        return [col(name) for name in self.cube]

    def _pooled(self, pairs: DataFrame, without: DataFrame | None) -> DataFrame:
        """Aggregate centre-price pairs into medians, for centres known to have few pairs."""
        if without is not None:
            without = bloom_semi_join(without, pairs, [_KEY, "_item"])
            pairs = pairs.join(without, [_KEY, "_item"], "left_anti")
        if self.once_per_item:
            pairs = pairs.repartition(_KEY).distinct()
        weight = col("weight") * col("_copies")
        median = percentile("price", 0.5, weight).alias("median")
        return pairs.groupBy(_KEY).agg(F.sum(weight).alias("priced_count"), median)

    def _without_repeats(self, prices: DataFrame) -> DataFrame:
        """Merge duplicate rows per cube and flag items with multiple distinct rows as ``several``."""
        weight = (F.max if self.once_per_item else F.sum)("weight").alias("weight")
        grouped = prices.groupBy(*self.cube, "_candidates", "point", "price", "_item")
        prices = materialize(grouped.agg(weight))
        item_keys = [*self.cube, "_item"]
        if not self.once_per_item:
            return prices.withColumn("several", lit(False))
        sizes = prices.groupBy(*item_keys).agg(
            F.count("*").alias("size"), lit(True).alias("several")
        )
        return (
            SkewedKeys(sizes.filter("size > 1"), item_keys)
            .attach(prices)
            .fillna({"several": False})
        )

    def _merged(self, prices: DataFrame) -> DataFrame:
        """Merge equal prices at the same location into one weighted row."""
        group_keys = ["point", "price", *self.on]
        weight = F.sum("weight").alias("weight")
        if not self.once_per_item:
            return prices.groupBy(*group_keys).agg(weight)
        item_columns = [
            col("stand_in._item").alias("_item"),
            col("several").alias("_item_several"),
        ]
        return (
            with_representative_key(materialize(prices), ["_item"], group_keys)
            .groupBy(*group_keys, *item_columns)
            .agg(weight)
        )

    def _tally(
        self, centres: DataFrame, prices: DataFrame, target_bands: DataFrame | None
    ) -> DataFrame:
        """Count in-range prices by band, as the callback for :func:`compute_medians_by_bands`."""
        join_keys = self.on
        if target_bands is not None:
            centres = centres.join(target_bands, _KEY)
            join_keys = [*join_keys, WIDE_BAND]
        matches = compute_weights_in_range(
            centres,
            prices,
            self.grid,
            join_keys,
            BAND,
            single_centre=~col("several") & lit(self.own_radius is None),
            single_point=~col("_item_several") if self.once_per_item else lit(True),
        )
        matches = self._counting(matches)
        if not self.once_per_item:
            return matches
        # A price can match more than once only if it or the centre has multiple rows.
        dedup_key = when(col("several") | col("_item_several"), col("_item")).alias(
            "_item"
        )
        weight = when(col("_item").isNull(), F.sum("weight")).otherwise(F.max("weight"))
        matches = matches.select(_KEY, BAND, dedup_key, "weight")
        return matches.groupBy(_KEY, BAND, "_item").agg(weight.alias("weight"))

    def _spread(self, prices: DataFrame) -> DataFrame:
        return self.grid.spread(prices.withColumnRenamed("point", "other"), "other")

    def _counting(self, matches: DataFrame) -> DataFrame:
        """Apply per-row radii, drop matches in earlier circles and scale weights by ``_copies``."""
        if self.own_radius:
            distance = haversine_km(col("point"), col("other"))
            matches = matches.filter(distance <= col(self.own_radius))
        if self.once_per_row:
            other = col("other")
            already_counted = exists(
                "_earlier",
                lambda circle: haversine_km(circle, other) <= circle["_radius"],
            )
            matches = matches.filter(~already_counted.eqNullSafe(True))
        return matches.withColumn("weight", col("weight") * col("_copies"))


def _build_schema(
    centres: DataFrame, prices: DataFrame, *extra_columns: str
) -> StructType:
    centre_schema = centres.select(_KEY, "several", "_copies").schema
    return StructType(
        [*centre_schema, *prices.select("price", "weight", *extra_columns).schema]
    )


def _select_median_columns(results: DataFrame) -> DataFrame:
    count = (col("weight") * col("_copies")).alias("priced_count")
    return results.select(_KEY, count, col("price").alias("median"))
