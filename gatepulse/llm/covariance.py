"""Per-group minimum covariance determinant (MCD) estimation using DataFrame operations.

The estimate is the mean and covariance of the most concentrated fraction of a group's points. It is
found by concentration steps (Rousseeuw and Van Driessen, Technometrics 1999): select the points
nearest to the current estimate and refit on them. Two initializations are run, the classical
estimate and a ball around the medians, and the result with the lower determinant is returned.

Each step is one aggregation over all points. Moments are pre-aggregated into narrow distance
buckets (shells) before the shuffle, so a group of any size reduces to a few hundred rows.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    greatest,
    least,
    lit,
    log2,
    min_by,
    posexplode,
    rint,
    sort_array,
    struct,
)

from gatepulse.operators.joins import DimensionLookup

SHELLS_PER_DOUBLING = 8
# Points within this squared distance of the centre all fall into the innermost shell.
_MIN_SHELL_DISTANCE = 2.0**-10
# Values are quantized to this many steps per noise floor so that medians can be pre-aggregated.
_GRID = 4


def fit_robust(
    points_df: DataFrame,
    noise_floors: Sequence[float],
    support: float = 0.6,
    tolerance: float = 0.02,
    max_steps: int = 30,
) -> DataFrame:
    """Fit a robust ``centre`` and ``precision`` to the ``point`` arrays of each non-null ``group``.

    ``support`` is the fraction of points used for the estimate. ``noise_floors`` are positive
    standard deviations, one per coordinate, whose squares are added to the covariance diagonal so
    that constant coordinates don't make it singular. Iteration stops once no group's
    log-determinant decreases by more than ``tolerance``.
    """
    if not 0.5 <= support < 1 or min(noise_floors) <= 0 or max_steps < 1:
        raise ValueError(
            "Support must be from 0.5 to below 1; floors and steps must be positive."
        )
    points_df = points_df.select("group", "point")
    estimates = DimensionLookup(_initial_estimates(points_df, noise_floors), "group")
    for _ in range(max_steps):
        refitted_df = _concentration_step(
            estimates.enrich(points_df, "inner"), noise_floors, support
        )
        estimates = DimensionLookup(refitted_df, "group")
        if estimates.rows.where(col("previous") - col("log_det") > tolerance).isEmpty():
            break
    best = min_by(struct("centre", "precision"), struct("log_det", "start"))
    return (
        estimates.rows.groupBy("group")
        .agg(best.alias("best"))
        .select("group", "best.*")
    )


def squared_distance(n_dims: int) -> Column:
    """Return the squared Mahalanobis distance of ``point`` given ``centre`` and ``precision``."""
    deltas = [f"(point[{i}] - centre[{i}])" for i in range(n_dims)]
    terms = (
        f"{1 if i == j else 2} * precision[{i * n_dims + j}] * {deltas[i]} * {deltas[j]}"
        for i, j in _upper_triangle_indices(n_dims)
    )
    return F.abs(F.expr(" + ".join(terms)))


def consistency_factor(n_dims: int, support: float) -> float:
    """Return the factor that debiases the covariance of a normal sample trimmed to ``support``."""
    low, high = 0.0, 10.0 * n_dims + 100
    for _ in range(60):
        mid = (low + high) / 2
        low, high = (
            (mid, high) if _chi_square_cdf(mid, n_dims) < support else (low, mid)
        )
    return support / _chi_square_cdf(low, n_dims + 2)


def _chi_square_cdf(x: float, dof: int) -> float:
    shape, half_x = dof / 2, x / 2
    powers = (shape + term for term in range(500))
    return sum(
        math.exp(p * math.log(half_x) - half_x - math.lgamma(p + 1)) for p in powers
    )


def _upper_triangle_indices(n_dims: int) -> list[tuple[int, int]]:
    return list(combinations_with_replacement(range(n_dims), 2))


def _moment_expressions(n_dims: int) -> dict[str, str]:
    """Map column names to SQL expressions for a point's moments up to second order."""
    first_order = {f"m_{i}": f"point[{i}]" for i in range(n_dims)}
    second_order = {
        f"m_{i}_{j}": f"point[{i}] * point[{j}]"
        for i, j in _upper_triangle_indices(n_dims)
    }
    return {"m": "1D", **first_order, **second_order}


def _sums(expressions: dict[str, str]) -> list[Column]:
    return [F.expr(f"sum({expr}) AS {name}") for name, expr in expressions.items()]


def _initial_estimates(
    points_df: DataFrame, noise_floors: Sequence[float]
) -> DataFrame:
    n_dims = len(noise_floors)
    classical_df = _estimate_from_moments(
        points_df.groupBy("group").agg(*_sums(_moment_expressions(n_dims))),
        noise_floors,
        1.0,
    )

    grid_step = array(*(lit(floor / _GRID) for floor in noise_floors))[col("axis")]
    values_df = points_df.select("group", posexplode("point").alias("axis", "value"))
    median = F.median(rint(col("value") / grid_step) * grid_step).alias("median")
    centre = sort_array(collect_list(struct("axis", "median")))["median"].alias(
        "centre"
    )
    medians_df = (
        values_df.groupBy("group", "axis").agg(median).groupBy("group").agg(centre)
    )
    diagonal_precision = (
        lit((i == j) / noise_floors[i] ** 2)
        for i in range(n_dims)
        for j in range(n_dims)
    )

    median_ball_df = medians_df.select(
        "group", "centre", array(*diagonal_precision), lit(1)
    )
    initial_df = classical_df.select(
        "group", "centre", "precision", lit(0).alias("start")
    ).union(median_ball_df)
    return initial_df.withColumn("log_det", lit(math.inf))


def _concentration_step(
    points_df: DataFrame, noise_floors: Sequence[float], support: float
) -> DataFrame:
    """Refit each estimate on its nearest points, giving the boundary shell a fractional weight."""
    n_dims = len(noise_floors)
    group_keys = ["group", "start", "previous"]
    distance = greatest(squared_distance(n_dims), lit(_MIN_SHELL_DISTANCE))
    shell = F.floor(SHELLS_PER_DOUBLING * log2(distance)).alias("shell")
    points_df = points_df.withColumn("previous", col("log_det"))
    shells_df = points_df.groupBy(*group_keys, shell).agg(
        *_sums(_moment_expressions(n_dims))
    )

    window = Window.partitionBy(*group_keys)
    preceding_count = F.sum("m").over(window.orderBy("shell")) - col("m")
    weight = least(
        (support * F.sum("m").over(window) - preceding_count) / col("m"), lit(1.0)
    )
    nearest_df = shells_df.withColumn("share", weight).where("share > 0")
    moments_df = nearest_df.groupBy(*group_keys).agg(
        *_sums({name: f"share * {name}" for name in _moment_expressions(n_dims)})
    )
    return _estimate_from_moments(
        moments_df, noise_floors, consistency_factor(n_dims, support)
    )


def _estimate_from_moments(
    moments_df: DataFrame, noise_floors: Sequence[float], scale: float
) -> DataFrame:
    """Compute ``centre``, ``precision`` (row-major) and ``log_det`` from summed moments."""
    n_dims = len(noise_floors)
    covariance_sql = ", ".join(
        f"{scale}D * (m_{min(i, j)}_{max(i, j)} / m - m_{i} / m * m_{j} / m)"
        f" + {(i == j) * noise_floors[i] ** 2}D"
        for i in range(n_dims)
        for j in range(n_dims)
    )
    # The sweep operator on all pivots gives the negated inverse; their product is the determinant.
    row = f"int(i div {n_dims})"
    column = f"(i % {n_dims})"
    pivot = f"s.cells[k * {n_dims + 1}]"
    sweep_sql = f"""
        aggregate(
            sequence(0, {n_dims - 1}),
            named_struct('cells', array({covariance_sql}), 'log_det', ln(1D)),
            (s, k) -> named_struct(
                'cells', transform(s.cells, (cell, i) -> CASE
                    WHEN {row} = k AND {column} = k THEN -1 / cell
                    WHEN {row} = k OR {column} = k THEN cell / {pivot}
                    ELSE cell
                        - s.cells[{row} * {n_dims} + k] * s.cells[k * {n_dims} + {column}] / {pivot}
                    END),
                'log_det', s.log_det + ln({pivot})))"""
    return moments_df.withColumn("swept", F.expr(sweep_sql)).selectExpr(
        *(
            f"`{name}`"
            for name in moments_df.columns
            if name not in _moment_expressions(n_dims)
        ),
        f"array({', '.join(f'm_{i} / m' for i in range(n_dims))}) AS centre",
        "transform(swept.cells, cell -> -cell) AS precision",
        "swept.log_det AS log_det",
    )
