"""K-means clustering of series by seasonal shape, independent of sales volume."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_min,
    array_position,
    avg,
    bit_count,
    bit_or,
    broadcast,
    col,
    collect_set,
    expr,
    forall,
    get,
    lit,
    sqrt,
    transform,
    when,
    year,
)

from shelfpulse.columns import SALES_COL, SERIES_WEEK_KEY, SERIES_KEY, WEEK_COL
from shelfpulse.functions.arithmetic import sum_columns, cents, round_float_noise
from shelfpulse.operators.ranking import desc_order
from shelfpulse.operators.rows import drop_nulls
from shelfpulse.workspace import materialize

N_MONTHS = 12
N_CLUSTERS = 6
SEED = 42

# Distances between shapes below this tolerance are treated as rounding error.
SHAPE_TOLERANCE = 1e-9

# Clustering has converged once this fraction of series is assigned to its nearest centroid.
MIN_CONVERGED_SHARE = 0.95


def monthly_profiles(sales: DataFrame) -> DataFrame:
    """Return each series' monthly means divided by their average, if all twelve are positive."""
    # Computing the monthly mean as sum / distinct date count avoids a shuffle by date.
    # Distinct dates are tracked in a bitmask with one bit per day of the month.
    day_bit = expr(f"shiftleft(1L, day({WEEK_COL}))")
    monthly_totals = (
        drop_nulls(sales, *SERIES_WEEK_KEY, SALES_COL)
        .groupBy(*SERIES_KEY, year(WEEK_COL), F.month(WEEK_COL).alias("month"))
        .agg(
            F.sum(cents(SALES_COL)).alias("cents"),
            bit_count(bit_or(day_bit)).alias("n_dates"),
        )
    )
    monthly_means = (
        expr(
            f"sum(if(month = {month}, cents, NULL)) / sum(if(month = {month}, n_dates, NULL))"
        )
        for month in range(1, N_MONTHS + 1)
    )
    return (
        monthly_totals.groupBy(*SERIES_KEY)
        .agg(array(*monthly_means).alias("means"))
        .filter(forall("means", lambda mean: mean > 0))
        .withColumn(
            "average", aggregate("means", lit(0.0), lambda acc, x: acc + x) / N_MONTHS
        )
        .select(
            *SERIES_KEY,
            array_position("means", array_max("means")).alias("peak_month"),
            transform(
                "means", lambda mean: round_float_noise(mean / col("average"))
            ).alias("shape"),
        )
    )


def shape_clusters(
    sales: DataFrame,
    n_clusters: int = N_CLUSTERS,
    seed: int = SEED,
    unchecked_steps: int = 50,
) -> DataFrame:
    """Return each series' peak month, k-means cluster and distance to the cluster centroid.

    Fewer than ``n_clusters`` clusters are returned only if there are fewer distinct shapes. MLlib
    runs at most ``unchecked_steps`` iterations; more follow only while too few series converge.
    """
    profiles = materialize(monthly_profiles(sales))
    assignments = profiles.withColumn("cluster_no", lit(0))
    if not profiles.isEmpty():
        features_df = profiles.withColumn("features", array_to_vector("shape"))
        # The default solver fails when there are fewer distinct shapes than clusters.
        kmeans = KMeans(
            k=n_clusters, seed=seed, maxIter=unchecked_steps, tol=1e-3, solver="row"
        )
        model = kmeans.setPredictionCol("cluster_no").fit(features_df)
        assignments = _run_lloyd_iterations(
            model.transform(features_df).drop("features"), n_clusters
        )
    cluster_no = col("cluster_no").cast("bigint")
    return _with_centroid_distance(assignments).select(
        *SERIES_KEY, "peak_month", cluster_no, "distance"
    )


def _compute_centroids(assignments: DataFrame) -> DataFrame:
    centroid = array(*(avg(col("shape")[month]) for month in range(N_MONTHS)))
    return assignments.groupBy("cluster_no").agg(centroid.alias("centre"))


def _distance_to_centroid(centre: Column) -> Column:
    differences = (col("shape")[month] - centre[month] for month in range(N_MONTHS))
    return sqrt(sum_columns(difference**2 for difference in differences))


def _with_centroid_distance(assignments: DataFrame) -> DataFrame:
    with_centroids = assignments.join(
        broadcast(_compute_centroids(assignments)), "cluster_no"
    )
    return with_centroids.withColumn("distance", _distance_to_centroid(col("centre")))


def _run_lloyd_iterations(assignments: DataFrame, n_clusters: int) -> DataFrame:
    """Run Lloyd's algorithm to convergence. Each iteration lowers the cost, so it terminates."""
    while True:
        assignments = _fill_empty_clusters(materialize(assignments), n_clusters)
        centroids = lit(
            [
                centroid
                for _, centroid in sorted(_compute_centroids(assignments).collect())
            ]
        )
        with_distances = assignments.withColumn(
            "distances", transform(centroids, _distance_to_centroid)
        )
        min_distance = array_min("distances")
        is_converged = (
            get("distances", col("cluster_no").cast("int"))
            <= min_distance + SHAPE_TOLERANCE
        )
        if (
            with_distances.agg(avg(is_converged.cast("int"))).first()[0]
            >= MIN_CONVERGED_SHARE
        ):
            return assignments
        nearest_cluster = array_position("distances", min_distance) - 1
        assignments = with_distances.withColumn("cluster_no", nearest_cluster).drop(
            "distances"
        )


def _fill_empty_clusters(assignments: DataFrame, n_clusters: int) -> DataFrame:
    """Renumber clusters consecutively and seed each empty one with the worst-fitting shape."""
    used_ids = sorted(assignments.agg(collect_set("cluster_no")).first()[0])
    consecutive_id = array_position(lit(used_ids), col("cluster_no")) - 1
    assignments = assignments.withColumn("cluster_no", consecutive_id)
    for empty_id in range(len(used_ids), n_clusters):
        farthest_row = (
            _with_centroid_distance(assignments)
            .orderBy(*desc_order("distance", *SERIES_KEY))
            .first()
        )
        if farthest_row.distance < SHAPE_TOLERANCE:
            break
        reassigned_id = when(
            col("shape") == lit(farthest_row.shape), empty_id
        ).otherwise(col("cluster_no"))
        assignments = assignments.withColumn("cluster_no", reassigned_id)
    return assignments
