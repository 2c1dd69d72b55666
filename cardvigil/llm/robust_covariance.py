"""Minimum covariance determinant estimates for any number of cohorts at once, in built-in functions.

The estimate is the mean and covariance of the share of a cohort's points that lie closest together,
so the others cannot mask themselves by pulling it their way. It is found by concentration steps
(Rousseeuw and Van Driessen, 1999): keep the points nearest to the estimate, estimate again, and go
on while the determinant falls. Two searches run side by side, from the median and from the mean.

A step is one pass over the points and needs no sort. Their moments are summed by cohort and by thin
shell of distance, and the inner shells are added up, with a fraction of the one on the boundary.

The identity matrix is added to every covariance (Boudt and others, 2020). Points should therefore
be measured in units of the least spread that matters, and a constant coordinate does no harm.
"""

from itertools import combinations_with_replacement
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    count,
    expr,
    floor,
    greatest,
    least,
    lit,
    ln,
    log2,
    mean,
    median,
    posexplode,
    rint,
    sequence,
    struct,
    transform,
    when,
)

from cardvigil.functions.columns import with_pushdown_barrier
from cardvigil.primitives.execution import materialize, materialize_and_count
from cardvigil.primitives.skew import lookup_join

_SEARCH_KEYS = ["cohort", "start"]
_BINS_PER_DOUBLING = 16
_CONVERGENCE_TOLERANCE = 0.01


def chi_square_quantile(probability: float, dimensions: int) -> float:
    """The squared distance within which this share of normal points lie, after Wilson and Hilferty."""
    return (
        dimensions * _wilson_hilferty_distribution(dimensions).inv_cdf(probability) ** 3
    )


def squared_mahalanobis_distance(dimensions: int) -> Column:
    """The squared Mahalanobis distance of `point` from `centre` under the inverse covariance `precision`."""
    terms = (
        f"{1 + (i != j)} * precision[{i * dimensions + j}] * (point[{i}] - centre[{i}]) * (point[{j}] - centre[{j}])"
        for i, j in combinations_with_replacement(range(dimensions), 2)
    )
    return greatest(expr(" + ".join(terms)), lit(0.0))


def minimum_covariance_determinant(
    points: DataFrame, dimensions: int, support: float = 0.75
) -> DataFrame:
    """The `centre`, row-major `precision` and `log_determinant` of each `cohort` of arrays named `point`.

    `support` is the share of the points that an estimate rests on, from a half to below 1. The
    points are read several times. The result is materialized.
    """
    active, searches = materialize_and_count(_initialize_estimates(points, dimensions))
    found = active.limit(0)
    while searches:
        stepped = _run_concentration_step(
            lookup_join(points, active, ["cohort"], table_rows=searches),
            dimensions,
            support,
        )
        # Determinants are at least 1, so every search runs out of progress.
        active, searches = materialize_and_count(
            stepped.filter(
                col("log_determinant") < col("previous") - _CONVERGENCE_TOLERANCE
            ).select(active.columns)
        )
        found = found.union(active)
    best = F.min(struct("log_determinant", "start", "centre", "precision")).alias(
        "best"
    )
    return materialize(
        found.groupBy("cohort").agg(best).select("cohort", "best.*").drop("start")
    )


def _wilson_hilferty_distribution(dimensions: int) -> NormalDist:
    variance = 2 / (9 * dimensions)
    return NormalDist(1 - variance, variance**0.5)


def _initialize_estimates(points: DataFrame, dimensions: int) -> DataFrame:
    """Unit balls around each cohort's median and mean. Rounding bounds the values that a median must hold."""
    coordinates = [col("point")[i] for i in range(dimensions)]
    medians = (median(rint(4 * x)) / 4 for x in coordinates)
    means = map(mean, coordinates)
    identity = [float(i == j) for i in range(dimensions) for j in range(dimensions)]
    return (
        points.groupBy("cohort")
        .agg(array(array(*medians), array(*means)).alias("centres"))
        .select("cohort", posexplode("centres").alias("start", "centre"))
        .withColumns({"precision": lit(identity), "log_determinant": lit(float("inf"))})
    )


def _run_concentration_step(
    points: DataFrame, dimensions: int, support: float
) -> DataFrame:
    """The next estimate of each search, from points that carry its present one."""
    axes = range(dimensions)
    moments = {f"x{i}": f"point[{i}]" for i in axes}
    moments |= {
        f"x{i}_{j}": f"point[{i}] * point[{j}]"
        for i, j in combinations_with_replacement(axes, 2)
    }
    shell = floor(
        _BINS_PER_DOUBLING * log2(squared_mahalanobis_distance(dimensions) + 0.01)
    ).alias("shell")
    shells = points.groupBy(
        *_SEARCH_KEYS, col("log_determinant").alias("previous"), shell
    ).agg(
        count("*").alias("size"),
        *(expr(f"sum({product}) AS {name}") for name, product in moments.items()),
    )

    search = Window.partitionBy(_SEARCH_KEYS)
    wanted = support * F.sum("size").over(search)
    size = col("size")
    room = wanted - (F.sum("size").over(search.orderBy("shell")) - size)
    inner = (
        shells.withColumn(
            "share", greatest(lit(0.0), least(lit(1.0), room / size)) / wanted
        )
        .groupBy(*_SEARCH_KEYS, "previous")
        .agg(*(expr(f"sum(share * {name}) AS {name}") for name in moments))
    )

    # The inner points of a normal cloud spread less than the whole, by this factor.
    edge = chi_square_quantile(support, dimensions) / (dimensions + 2)
    shrinkage = (
        _wilson_hilferty_distribution(dimensions + 2).cdf(edge ** (1 / 3)) / support
    )
    cells = (
        f"(x{min(i, j)}_{max(i, j)} - x{i} * x{j}) / {shrinkage}D + {int(i == j)}"
        for i in axes
        for j in axes
    )
    inverted = with_pushdown_barrier(
        inner, inverse=_invert_matrix(expr(f"array({', '.join(cells)})"), dimensions)
    )
    return inverted.select(
        *_SEARCH_KEYS,
        "previous",
        array(*(f"x{i}" for i in axes)).alias("centre"),
        "inverse.*",
    )


def _invert_matrix(matrix: Column, dimensions: int) -> Column:
    """The `precision` and `log_determinant` of a positive definite matrix, by Gauss-Jordan elimination."""

    def state(cells: Column, log_determinant: Column) -> Column:
        return struct(
            cells.alias("precision"), log_determinant.alias("log_determinant")
        )

    def eliminated(so_far: Column, k: Column) -> Column:
        cells = so_far["precision"]
        pivot = cells[k * dimensions + k]

        def cell(value: Column, at: Column) -> Column:
            i = (at / dimensions).cast("int")
            j = at % dimensions
            others = (
                value - cells[i * dimensions + k] * cells[k * dimensions + j] / pivot
            )
            in_row = when(j == k, 1 / pivot).otherwise(value / pivot)
            return when(i == k, in_row).when(j == k, -value / pivot).otherwise(others)

        return state(transform(cells, cell), so_far["log_determinant"] + ln(pivot))

    return aggregate(
        sequence(lit(0), lit(dimensions - 1)), state(matrix, lit(0.0)), eliminated
    )
