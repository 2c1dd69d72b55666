"""Single-linkage clustering of geographic points, without all-pairs comparison in dense areas.

Points are assigned to a 3D grid whose cells are small enough that all points in a cell are
neighbours. Each pair of nearby cells is then checked for a pair of neighbours that connects them.
Usually one sample point per cell confirms the edge, the bounding boxes rule it out, or the cells
are already connected by other edges. The remaining pairs are compared by brute force if they hold
few points; otherwise they are subdivided along each axis and checked again.
"""

import math
from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    expr,
    floor,
    greatest,
    hypot,
    lit,
    struct,
    when,
)

from cardvigil.functions.columns import union_all
from cardvigil.functions.geo import EARTH_RADIUS_KM, to_cartesian_km, haversine_km
from cardvigil.primitives.execution import materialize
from cardvigil.primitives.graphs import connected_components
from cardvigil.primitives.skew import salted_join

MAX_BRUTE_FORCE_PLACES = 32

# At this depth a cell is about a billionth of `reach_km` wide, and subdividing no longer separates points.
_MAX_SUBDIVISIONS = 30

# Floating-point tolerance. Bounds are only used for pruning; the haversine distance determines matches.
_MARGIN = 1e-9

_AXES = ("x", "y", "z")
_PAIR_SIDES = ("a", "b")
_FORWARD_NEIGHBOUR_OFFSETS = [
    offset for offset in product(range(-2, 3), repeat=3) if offset > (0, 0, 0)
]
_LINKED = "linked"
_COMPARE = "compare"
_HALVE = "halve"


def cluster_places(places: DataFrame, reach_km: float) -> DataFrame:
    """Assign a `cluster` to distinct `lat`/`lon` points, transitively linking those at most `reach_km` apart."""
    base_cell_size = 0.99 * _chord_length(reach_km) / math.sqrt(3)
    points = materialize(
        places.select("lat", "lon").withColumns(to_cartesian_km("lat", "lon"))
    )
    point_nodes = points.select(
        "lat", "lon", _cell_id(_grid_cell(base_cell_size)).alias("node")
    )

    edges = []
    cell_size = base_cell_size
    pairs = _candidate_cell_pairs(
        _summarize_cells(points, base_cell_size), base_cell_size
    )
    for depth in range(_MAX_SUBDIVISIONS + 1):
        classified_df = materialize(
            _classify_pairs(pairs, reach_km, may_halve=depth < _MAX_SUBDIVISIONS)
        )
        edges.append(
            classified_df.filter(col("verdict") == _LINKED).select("src", "dst")
        )
        has_dense_pairs = classified_df.filter(col("verdict") == _HALVE).count() > 0
        if has_dense_pairs:
            components = connected_components(union_all(edges))
            edges = [components.toDF("src", "dst").filter(col("src") != col("dst"))]
            classified_df = materialize(
                _filter_unconnected_pairs(classified_df, components)
            )
        edges.append(
            _match_pairs_brute_force(
                classified_df,
                points.withColumn("cube", _grid_cell(cell_size)),
                reach_km,
            )
        )
        dense_pairs = classified_df.filter(col("verdict") == _HALVE)
        if not (has_dense_pairs and dense_pairs.count()):
            break
        cell_size /= 2
        parents = dense_pairs.select(
            explode(array("a.cube", "b.cube")).alias("parent")
        ).distinct()
        points = materialize(
            salted_join(
                points.withColumn("parent", _grid_cell(2 * cell_size)),
                parents,
                ["parent"],
                "semi",
            )
        )
        pairs = _subdivide_pairs(dense_pairs, _summarize_cells(points, cell_size))

    labelled_df = salted_join(
        point_nodes, connected_components(union_all(edges)), ["node"], "left"
    )
    return labelled_df.select(
        "lat", "lon", coalesce("component", "node").alias("cluster")
    )


def _chord_length(arc_km: float) -> float:
    return 2 * EARTH_RADIUS_KM * math.sin(arc_km / (2 * EARTH_RADIUS_KM))


def _grid_cell(cell_size: float) -> Column:
    return struct(*(floor(col(axis) / cell_size).alias(axis) for axis in _AXES))


def _cell_id(cell: Column) -> Column:
    return concat_ws(",", *(cell[axis] for axis in _AXES))


def _summarize_cells(points: DataFrame, cell_size: float) -> DataFrame:
    """Return each non-empty cell (`cube`) with its `parent` cell of twice the size and a `summary` of its points."""
    summary = struct(
        "cube",
        count("*").alias("places"),
        F.min(struct("lat", "lon")).alias("sample"),
        struct(*(F.min(axis).alias(axis) for axis in _AXES)).alias("low"),
        struct(*(F.max(axis).alias(axis) for axis in _AXES)).alias("high"),
    )
    binned_df = points.withColumns(
        {"cube": _grid_cell(cell_size), "parent": _grid_cell(2 * cell_size)}
    )
    return binned_df.groupBy("cube", "parent").agg(summary.alias("summary"))


def _candidate_cell_pairs(cells: DataFrame, cell_size: float) -> DataFrame:
    """Return the cell pairs that could contain neighbours, with IDs `src` and `dst` and summaries `a` and `b`."""
    offsets = expr(
        f"array({', '.join(f'array{offset}' for offset in _FORWARD_NEIGHBOUR_OFFSETS)})"
    )
    neighbour_cell = struct(
        *(
            (col("a.cube")[axis] + col("steps")[i]).alias(axis)
            for i, axis in enumerate(_AXES)
        )
    )
    radial_distance = reduce(
        hypot, ((col("cube")[axis] + 0.5) * cell_size for axis in _AXES)
    )
    return (
        cells.select(col("summary").alias("a"), explode(offsets).alias("steps"))
        .select("a", neighbour_cell.alias("cube"))
        .filter(F.abs(radial_distance - EARTH_RADIUS_KM) < cell_size)
        .join(cells.select("cube", col("summary").alias("b")), "cube")
        .select(
            _cell_id(col("a.cube")).alias("src"),
            _cell_id(col("b.cube")).alias("dst"),
            *_PAIR_SIDES,
        )
    )


def _subdivide_pairs(pairs: DataFrame, child_cells: DataFrame) -> DataFrame:
    for side in _PAIR_SIDES:
        child_summaries = child_cells.select("parent", col("summary").alias(side))
        pairs = (
            pairs.withColumn("parent", col(f"{side}.cube"))
            .drop(side)
            .join(child_summaries, "parent")
        )
    return pairs.select("src", "dst", *_PAIR_SIDES)


def _classify_pairs(pairs: DataFrame, reach_km: float, may_halve: bool) -> DataFrame:
    """Prune pairs whose bounding boxes are more than `reach_km` apart, and add a `verdict` to the rest."""

    def axis_gap(axis: str) -> Column:
        gap_ab, gap_ba = (
            col(f"{side}.low.{axis}") - col(f"{other}.high.{axis}")
            for side, other in ("ab", "ba")
        )
        return greatest(gap_ab, gap_ba, lit(0.0))

    verdict = (
        when(
            haversine_km("a.sample.lat", "a.sample.lon", "b.sample.lat", "b.sample.lon")
            <= reach_km,
            _LINKED,
        )
        .when(
            (greatest("a.places", "b.places") > MAX_BRUTE_FORCE_PLACES) & may_halve,
            _HALVE,
        )
        .otherwise(_COMPARE)
    )
    within_distance = reduce(hypot, map(axis_gap, _AXES)) <= _chord_length(reach_km) * (
        1 + _MARGIN
    )
    return pairs.filter(within_distance).withColumn("verdict", verdict)


def _filter_unconnected_pairs(pairs: DataFrame, components: DataFrame) -> DataFrame:
    """Return the pairs whose `src` and `dst` are not in the same connected component."""
    labelled_df = pairs
    for endpoint in ("src", "dst"):
        labelled_df = labelled_df.join(
            components.toDF(endpoint, f"{endpoint}_component"), endpoint, "left"
        )
    same_component = coalesce(col("src_component") == col("dst_component"), lit(False))
    return labelled_df.filter(~same_component).select(pairs.columns)


def _match_pairs_brute_force(
    classified_df: DataFrame, points: DataFrame, reach_km: float
) -> DataFrame:
    """Compare all points across each `_COMPARE` pair, and return `src` and `dst` of the pairs with neighbours."""
    cell_cols = (col(f"{side}.cube").alias(side) for side in _PAIR_SIDES)
    pairs = classified_df.filter(col("verdict") == _COMPARE).select(
        "src", "dst", *cell_cols
    )
    candidate_cells = pairs.select(
        explode(array(*_PAIR_SIDES)).alias("cube")
    ).distinct()
    candidate_points = salted_join(
        points.select("cube", "lat", "lon"), candidate_cells, ["cube"], "semi"
    )
    for side in _PAIR_SIDES:
        pairs = pairs.join(
            candidate_points.toDF(side, f"{side}_lat", f"{side}_lon"), side
        )
    return (
        pairs.filter(haversine_km("a_lat", "a_lon", "b_lat", "b_lon") <= reach_km)
        .select("src", "dst")
        .distinct()
    )
