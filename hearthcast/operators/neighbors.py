"""Exact k-nearest-neighbor search in low dimensions, without a cross join.

Adjacent points on a few shifted Z-order curves give an upper bound on each point's search radius. The bound
is usually tight, because a discontinuity that separates nearby points on one curve falls elsewhere on the
others. Each point is then joined to the few cells that intersect its search radius, in a grid whose cell
width is close to that radius. Dense areas use fine grids and sparse areas use coarse grids, so the cost per
point levels off as the number of points grows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearthcast.functions.values import double_sql
from hearthcast.operators.hot_keys import find_hot_keys, join_broadcast_or_salted
from hearthcast.operators.lookups import join_lookup
from hearthcast.sources.folders import materialize

_CURVE_SHIFTS = (0.0, 1 / 7, -2 / 11)
_CURVE_WORDS = 3
_CURVE_NEIGHBORS = 12
_FINEST_LEVEL = 40
_FLOAT_TOLERANCE = 1e-13


def find_nearest_neighbors(
    points: DataFrame, key: str, coordinates: Sequence[str], k: int
) -> DataFrame:
    """Return each point's ``k`` nearest neighbors as ``place`` (rank), ``other_id`` and Euclidean ``distance``.

    Ties are broken by the lower key. ``points`` must have a unique ``key`` and at most five finite
    coordinates. It is read several times and should be materialized.
    """
    # Among points with identical coordinates, only the first k + 1 can be neighbors, and all share one search.
    location_window = Window.partitionBy(*coordinates).orderBy(key)
    numbered_df = points.select(
        key, *coordinates, F.row_number().over(location_window).alias("twin_no")
    )
    candidates_df = numbered_df.filter(F.col("twin_no") <= k + 1)

    abs_coords = ", ".join(f"abs({name})" for name in coordinates)
    side = 4 * (
        points.selectExpr(f"max(array_max(array({abs_coords})))").first()[0] or 1.0
    )
    in_unit_cube = [f"({name} / {double_sql(side)} + 0.5D)" for name in coordinates]
    candidates_df = materialize(
        _with_radius(candidates_df, key, coordinates, in_unit_cube, k, side)
    )

    pairs_df = _pairs_in_reach(candidates_df, key, coordinates, in_unit_cube, side)
    distances_df = pairs_df.withColumn(
        "distance", F.expr(distance_sql(coordinates, "other_"))
    )
    in_radius_df = distances_df.filter("distance <= radius").select(
        *coordinates, "other_id", "distance"
    )
    distance_window = Window.partitionBy(*coordinates).orderBy("distance", "other_id")
    nearest_df = in_radius_df.withColumn(
        "place", F.row_number().over(distance_window)
    ).filter(F.col("place") <= k + 1)
    neighbors_df = nearest_df.groupBy(*coordinates).agg(
        F.expr("sort_array(collect_list(struct(distance, other_id))) AS near")
    )

    others = F.expr(
        f"posexplode(slice(filter(near, other -> other.other_id != {key}), 1, {k}))"
    )
    exploded_df = join_lookup(points, neighbors_df, coordinates).select(
        key, others.alias("position", "other")
    )
    return exploded_df.selectExpr(
        key, "position + 1 AS place", "other.other_id", "other.distance"
    )


def distance_sql(coordinates: Sequence[str], prefix: str) -> str:
    """Build SQL for the Euclidean distance to the point whose coordinate columns start with ``prefix``."""
    return f"sqrt({' + '.join(f'({name} - {prefix}{name}) * ({name} - {prefix}{name})' for name in coordinates)})"


def _z_order(in_unit_cube: Sequence[str]) -> list[Column]:
    """Interleave the coordinate bits into a Z-order (Morton) code made of several 64-bit words."""
    n_dims = len(in_unit_cube)
    bits = min(60 // n_dims, 16)
    words = []
    for word in range(1, _CURVE_WORDS + 1):
        digits = (
            f"bin(floor({value} * {1 << bits * word}L) % {1 << bits})"
            for value in in_unit_cube
        )
        # Parsing binary digits in base 2^n_dims leaves gaps for the bits of the other coordinates.
        spread_bits = (
            f"shiftleft(bigint(conv({text}, {1 << n_dims}, 10)), {axis})"
            for axis, text in enumerate(digits)
        )
        words.append(F.expr(" + ".join(spread_bits)))
    return words


def _with_radius(
    points: DataFrame,
    key: str,
    coordinates: Sequence[str],
    in_unit_cube: Sequence[str],
    k: int,
    side: float,
) -> DataFrame:
    """Add a search ``radius`` that contains at least ``k`` other points, or all of them if there are fewer."""
    n_adjacent = max(_CURVE_NEIGHBORS, k)
    distances = F.expr(
        f"transform(peers, peer -> struct({distance_sql(coordinates, 'peer.')} AS distance, peer.{key}))"
    )
    nearest_df = points
    for shift in _CURVE_SHIFTS:
        words = _z_order([f"({value} + {double_sql(shift)})" for value in in_unit_cube])
        z_cols = {f"z{i}": word for i, word in enumerate(words)}
        partitioned_df = (
            nearest_df.withColumns(z_cols)
            .repartitionByRange(*z_cols)
            .withColumn("stretch", F.spark_partition_id())
        )
        curve_window = (
            Window.partitionBy("stretch")
            .orderBy(*z_cols)
            .rowsBetween(-n_adjacent, n_adjacent)
        )
        peers_df = partitioned_df.withColumn(
            "peers", F.collect_list(F.struct(key, *coordinates)).over(curve_window)
        )
        candidates = (
            distances
            if nearest_df is points
            else F.array_union("closest", F.slice(F.sort_array(distances), 1, k + 1))
        )
        nearest_df = peers_df.select(
            *points.columns,
            F.slice(F.sort_array(candidates), 1, k + 1).alias("closest"),
        )
    radius = F.expr(f"coalesce(get(closest, {k}).distance, {double_sql(2 * side)})")
    return nearest_df.select(*points.columns, radius.alias("radius"))


def _pairs_in_reach(
    points: DataFrame,
    key: str,
    coordinates: Sequence[str],
    in_unit_cube: Sequence[str],
    side: float,
) -> DataFrame:
    """Pair each distinct location with every point (``other_id``) in the cells that intersect its search radius."""
    scaled_radius = f"(radius / {double_sql(side)} + {double_sql(_FLOAT_TOLERANCE)})"
    level = f"least({_FINEST_LEVEL}, greatest(0, floor(-log2({scaled_radius}))))"
    queries_df = points.filter("twin_no = 1").withColumn(
        "n_cells", F.expr(f"shiftleft(1L, int({level}))")
    )
    grid_sizes = [
        row.n_cells for row in queries_df.select("n_cells").distinct().collect()
    ]

    cell_cols = [f"cell_{name}" for name in coordinates]
    for axis, value in zip(cell_cols, in_unit_cube):
        first, last = (
            f"floor(({value} {sign} {scaled_radius}) * n_cells)" for sign in "-+"
        )
        queries_df = queries_df.withColumn(
            axis,
            F.expr(
                f"explode(sequence(greatest({first}, 0), least({last}, n_cells - 1)))"
            ),
        )
    gaps = (
        f"greatest(0, {axis} / n_cells - {value}, {value} - ({axis} + 1) / n_cells)"
        for axis, value in zip(cell_cols, in_unit_cube)
    )
    queries_df = queries_df.filter(
        f"sqrt({' + '.join(f'{gap} * {gap}' for gap in gaps)}) <= {scaled_radius}"
    )
    indexed_df = points.withColumn(
        "n_cells", F.explode(F.lit(grid_sizes).cast("array<bigint>"))
    ).selectExpr(
        "n_cells",
        f"{key} AS other_id",
        *(f"{name} AS other_{name}" for name in coordinates),
        *(
            f"floor({value} * n_cells) AS {axis}"
            for axis, value in zip(cell_cols, in_unit_cube)
        ),
    )
    # A coarse cell can hold a large share of all points. Replicate its few queries to avoid a skewed shuffle.
    join_keys = ["n_cells", *cell_cols]
    hot_cells_df = find_hot_keys(indexed_df, join_keys)
    if hot_cells_df is None:
        return indexed_df.join(queries_df.hint("shuffle_hash"), join_keys)
    hot_pairs_df = join_broadcast_or_salted(
        indexed_df,
        join_broadcast_or_salted(queries_df, hot_cells_df, join_keys, "left_semi"),
        join_keys,
        "inner",
    )
    return (
        join_broadcast_or_salted(indexed_df, hot_cells_df, join_keys, "left_anti")
        .join(queries_df.hint("shuffle_hash"), join_keys)
        .unionByName(hot_pairs_df)
    )
