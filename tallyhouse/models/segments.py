"""Product segmentation by k-means clustering on sales features."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.errors import JobError
from tallyhouse.operators.aggregates import summarize
from tallyhouse.plans.sales_report import filter_sold_lines
from tallyhouse.scratch import materialize_with_metrics

_FEATURES = ("log_lines", "log_qty", "log_price")

# Logarithms are summed in fixed point (units of 2^-52), which makes their means independent of row order.
_LOG_FIXED_POINT_SCALE = 2**52

# Fixed-point units per standard deviation for scaled features, so the centroid sums are exact as well.
_FIXED_POINT_SCALE = 2**20

_INIT_SAMPLE_SIZE = 1000
_INIT_STEPS = 30

# K-means has converged once at most this fraction of the products would be reassigned to another cluster.
_CONVERGENCE_TOLERANCE = 0.01


def segment_products(
    order_lines: DataFrame, n_segments: int = 8, max_steps: int = 200
) -> DataFrame:
    """Return each sold product's frequency, typical quantity and typical price, with its k-means ``segment_no``.

    The three features are log-transformed, and scaled to unit variance for clustering so that none dominates. Each
    k-means iteration is one exact aggregation over all products, so the result does not depend on partitioning.

    Raises:
        JobError: K-means has not converged after ``max_steps`` iterations.
    """
    stddev_exprs = {name: f"stddev_pop({name})" for name in _FEATURES}
    features, stddevs = materialize_with_metrics(
        _build_product_features(order_lines), "profiles", **stddev_exprs
    )
    # Seven significant digits are enough for scaling, and mask floating-point noise from the variance merge order.
    scaled_exprs = [
        f"bigint({name} / {stddev:.6e} * {_FIXED_POINT_SCALE})"
        for name, stddev in stddevs.items()
        if stddev
    ]
    if not scaled_exprs:
        return features.selectExpr("*", "1 AS segment_no")
    points = features.selectExpr("*", f"array({', '.join(scaled_exprs)}) AS point")
    sums_expr = f"array({', '.join(f'sum(point[{axis}])' for axis in range(len(scaled_exprs)))})"

    centroids = _init_centroids(points, n_segments)
    prev_segment_expr = "-1"
    for _ in range(max_steps):
        segment_expr = _nearest_centroid_expr(centroids)
        assignments = points.selectExpr(
            "point",
            f"{segment_expr} AS segment",
            f"segment != {prev_segment_expr} AS has_moved",
        )
        segment_stats = summarize(
            assignments,
            ["segment"],
            n="count(*)",
            n_moved="count_if(has_moved)",
            sums=sums_expr,
        ).collect()
        if sum(row.n_moved for row in segment_stats) <= _CONVERGENCE_TOLERANCE * sum(
            row.n for row in segment_stats
        ):
            return points.selectExpr(
                *features.columns, f"{prev_segment_expr} + 1 AS segment_no"
            )
        for row in segment_stats:
            centroids[row.segment] = np.array(row.sums) / row.n
        prev_segment_expr = segment_expr
    raise JobError(f"the segments did not settle in {max_steps} steps")


def _init_centroids(points: DataFrame, n_segments: int) -> np.ndarray:
    """Initialize centroids with k-means++ on a bounded sample of distinct points, selected by product id hash."""
    distinct_points = summarize(points, ["point"], product_id="min(product_id)")
    sampled_rows = (
        distinct_points.orderBy(F.xxhash64("product_id"))
        .limit(_INIT_SAMPLE_SIZE)
        .collect()
    )
    sample = np.array([row.point for row in sampled_rows], float)
    rng = np.random.default_rng(0)

    def compute_squared_distances(centroids: np.ndarray) -> np.ndarray:
        return ((sample[:, None] - centroids) ** 2).sum(axis=2)

    centroids = sample[:1].copy()
    while len(centroids) < min(n_segments, len(sample)):
        min_sq_distances = compute_squared_distances(centroids).min(axis=1)
        centroids = np.vstack(
            [centroids, rng.choice(sample, p=min_sq_distances / min_sq_distances.sum())]
        )
    for _ in range(_INIT_STEPS):
        assignments = compute_squared_distances(centroids).argmin(axis=1)
        for segment in set(assignments):
            centroids[segment] = sample[assignments == segment].mean(axis=0)
    return centroids


def _nearest_centroid_expr(centroids: np.ndarray) -> str:
    """Return a SQL expression for the zero-based index of the centroid nearest to ``point``."""
    distance_exprs = (
        " + ".join(f"pow(point[{i}] - {x!r}D, 2)" for i, x in enumerate(centroid))
        for centroid in centroids.tolist()
    )
    candidates = ", ".join(
        f"struct({expr} AS distance, {index} AS number)"
        for index, expr in enumerate(distance_exprs)
    )
    return f"array_min(array({candidates})).number"


def _build_product_features(order_lines: DataFrame) -> DataFrame:
    return summarize(
        filter_sold_lines(order_lines).filter("unit_price > 0"),
        ["product_id"],
        log_lines="ln(count(*))",
        log_qty=_mean_log("order_qty"),
        log_price=_mean_log("unit_price"),
    )


def _mean_log(column: str) -> str:
    fixed_point_expr = (
        f"CAST(bigint(rint(ln({column}) * {_LOG_FIXED_POINT_SCALE})) AS decimal(20,0))"
    )
    return f"(sum({fixed_point_expr}) div count(*)) / {_LOG_FIXED_POINT_SCALE}"
