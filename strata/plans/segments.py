"""Behavioural customer segments: k-means on recency, frequency and spend.

Features are standardised over all buying customers. Spark ML's k-means provides the
starting centroids; exact Lloyd rounds then run as Spark aggregations: each round assigns
every customer to its nearest centroid (a column expression over the k centroids) and
recomputes the centroids with one global conditional aggregate, so only k centroids reach
the driver. Rounds repeat until the centroids stop moving, so the final
assignment is consistent with the final centroids.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.plans.reports import rfm_inputs
from strata.plans.silver import DEFAULT_AS_OF

FEATURES = ["x1", "x2", "x3"]
_TOLERANCE = 1e-12


def standardised_features(rfm: DataFrame) -> DataFrame:
    """x1 = recency in years, x2 = ln(1 + frequency), x3 = ln(1 + max(spend, 0)), each z-scored.

    The population standard deviation is used; a constant feature becomes 0.
    """
    raw = rfm.select("customer_key",
                     (F.col("recency_days") / F.lit(365.0)).alias("x1"),
                     F.log1p(F.col("frequency").cast("double")).alias("x2"),
                     F.log1p(F.greatest(F.col("monetary"), F.lit(0)).cast("double")).alias("x3"))
    stats = raw.agg(*[F.avg(c).alias(f"m_{c}") for c in FEATURES],
                    *[F.stddev_pop(c).alias(f"s_{c}") for c in FEATURES]).first()

    def z(c):
        mean, sd = stats[f"m_{c}"], stats[f"s_{c}"]
        if not sd:
            return F.lit(0.0)
        return (F.col(c) - F.lit(float(mean))) / F.lit(float(sd))

    return raw.select("customer_key", *[z(c).alias(c) for c in FEATURES])


def _sq_dist(center) -> Column:
    """Squared distance of each point to a centroid."""
    return reduce(lambda a, b: a + b, [(F.col(c) - F.lit(float(v))) ** 2 for c, v in zip(FEATURES, center)])


def _assign(points: DataFrame, centers: list[tuple]) -> DataFrame:
    """Nearest centroid per point; ties go to the lower segment number."""
    dists = [_sq_dist(c) for c in centers]
    best = F.lit(0)
    best_d = dists[0]
    for i, d in enumerate(dists[1:], start=1):
        best = F.when(d < best_d, F.lit(i)).otherwise(best)
        best_d = F.least(best_d, d)
    return points.withColumn("segment", best.cast("int"))


def _sums_by_segment(assigned: DataFrame, k: int, segment: Column) -> list:
    """Member count and feature sums of each segment, from one global aggregate.

    Conditional sums keep the round to a single pass with a one-row result per task,
    instead of a keyed shuffle for k groups.
    """
    aggs = []
    for i in range(k):
        inside = segment == i
        aggs.append(F.count(F.when(inside, 1)).alias(f"n{i}"))
        aggs += [F.sum(F.when(inside, F.col(c))).alias(f"{c}_{i}") for c in FEATURES]
    row = assigned.agg(*aggs).first()
    return [(row[f"n{i}"], tuple(row[f"{c}_{i}"] for c in FEATURES)) for i in range(k)]


def _centroids(assigned: DataFrame, k: int, previous: list[tuple]) -> list[tuple]:
    sums = _sums_by_segment(assigned, k, F.col("segment"))
    centers = [tuple(v / n for v in total) if n else None for n, total in sums]
    if any(c is None for c in centers):
        # An empty segment restarts at the customer farthest from its own centroid.
        own = F.lit(0.0)
        for i, c in enumerate(previous):
            own = F.when(F.col("segment") == i, _sq_dist(c)).otherwise(own)
        far = assigned.orderBy(own.desc(), F.col("customer_key").asc()).select(*FEATURES).first()
        centers = [c if c is not None else tuple(far) for c in centers]
    return centers


def _initial_centers(points: DataFrame, k: int) -> list[tuple]:
    """Feature means of the k equal-count bands of x3 (spend); distinct points if bands tie."""
    qs = [(i + 1) / k for i in range(k - 1)]
    marks = points.agg(F.percentile_approx("x3", qs, 10000).alias("q")).first()["q"] if k > 1 else []
    band = F.lit(0)
    for m in marks:
        band = band + F.when(F.col("x3") > F.lit(float(m)), 1).otherwise(0)
    sums = _sums_by_segment(points, k, band)
    centers = [tuple(v / n for v in total) for n, total in sums if n]
    distinct = list(dict.fromkeys(centers))
    if len(distinct) < k:
        extra = (points.select(*FEATURES).distinct().orderBy(*[F.col(c).desc() for c in FEATURES])
                 .limit(k).collect())
        for r in extra:
            if len(distinct) >= k:
                break
            if tuple(r) not in distinct:
                distinct.append(tuple(r))
    return distinct[:k]


def _warm_start(points: DataFrame, k: int, seed: int) -> list[tuple]:
    """Centroids from Spark ML's k-means (k-means|| start), used as the starting point."""
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    vectors = VectorAssembler(inputCols=FEATURES, outputCol="__v").transform(points)
    model = KMeans(k=k, seed=seed, maxIter=200, tol=1e-9, featuresCol="__v").fit(vectors)
    return list(dict.fromkeys(tuple(float(x) for x in c) for c in model.clusterCenters()))


def kmeans(points: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """Assign each point (columns ``customer_key`` and ``FEATURES``) to one of ``k`` segments.

    Spark ML's k-means gives a near-converged start; exact Lloyd rounds then continue
    until the centroids stop moving, so the returned assignment is a fixed point: every
    point is nearest to the mean of its own segment.
    """
    points = points.checkpoint(eager=True)
    centers = _warm_start(points, k, seed)
    if len(centers) < k:
        centers = _initial_centers(points, k)
    k = len(centers)
    while True:
        assigned = _assign(points, centers)
        new_centers = _centroids(assigned, k, centers)
        shift = max(sum((a - b) ** 2 for a, b in zip(c0, c1)) for c0, c1 in zip(centers, new_centers))
        centers = new_centers
        if shift <= _TOLERANCE:
            return _assign(points, centers)


def segments_from(rfm: DataFrame, k: int = 4) -> DataFrame:
    """Standardised features and a segment per customer, segments ordered by mean spend."""
    assigned = kmeans(standardised_features(rfm), k).checkpoint(eager=True)
    spend = rfm.select("customer_key", "monetary")
    order = (assigned.join(spend, "customer_key").groupBy("segment").agg(F.avg("monetary").alias("__spend"))
             .select("segment", F.row_number().over(Window.orderBy("__spend", "segment"))
                     .alias("__rank")))
    return (assigned.join(F.broadcast(order), "segment")
            .select("customer_key", *FEATURES, (F.col("__rank") - 1).cast("int").alias("segment")))


def customer_segments(spark: SparkSession, root: str, k: int = 4, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Four behavioural segments of buying customers from recency, frequency and spend."""
    return segments_from(rfm_inputs(spark, root, as_of).checkpoint(eager=True), k)
