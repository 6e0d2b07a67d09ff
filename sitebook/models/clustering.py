"""K-means clustering of districts by activity mix, and of sites into territories."""

from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    collect_set,
    explode,
    lit,
    map_from_entries,
    sort_array,
    struct,
    transform,
    try_element_at,
    zeroifnull,
)

from sitebook.layout import ACTIVITY
from sitebook.plans.sites import filter_active, district_sites, located_sites
from sitebook.storage import materialize

# K-means converges to a local optimum, so run several seeds in parallel and keep the best fit.
_NUM_INITIALIZATIONS = 3
_MAX_ITERATIONS = 100


def cluster_districts(
    establishments: DataFrame, geolocation: DataFrame, num_clusters: int, min_sites: int
) -> DataFrame:
    """Assign a ``zone_type`` to districts with at least ``min_sites`` sites, by division shares."""
    counts = (
        district_sites(establishments.dropna(subset=ACTIVITY), geolocation, "division")
        .groupBy("qpv_code", "division")
        .count()
    )
    counts_by_division = map_from_entries(collect_list(struct("division", "count")))
    districts = materialize(
        counts.groupBy("qpv_code")
        .agg(F.sum("count").alias("site_count"), counts_by_division.alias("mix"))
        .filter(col("site_count") >= min_sites)
    )
    # Safe to collect: divisions are two-character codes, about a hundred in total.
    divisions = (
        districts.select(explode("mix")).agg(sort_array(collect_set("key"))).first()[0]
    )
    shares = transform(
        lit(divisions).cast("array<string>"),
        lambda division: zeroifnull(try_element_at("mix", division))
        / col("site_count"),
    )
    clustered = with_clusters(
        districts.withColumn("profile", shares), "profile", num_clusters
    )
    return clustered.selectExpr("qpv_code", "site_count", "cluster AS zone_type")


def assign_territories(
    establishments: DataFrame, geolocation: DataFrame, num_teams: int
) -> DataFrame:
    """Assign a compact ``territory`` to each active district site with mainland coordinates."""
    geolocated_sites = materialize(
        located_sites(filter_active(establishments), geolocation).dropna(
            subset="qpv_code"
        )
    )
    clustered = with_clusters(
        geolocated_sites.withColumn("point", array("x", "y")), "point", num_teams
    )
    return clustered.selectExpr("siret", "x", "y", "cluster AS territory")


def with_clusters(df: DataFrame, features_col: str, num_clusters: int) -> DataFrame:
    """Add a 0-based ``cluster`` id by running k-means on a column of equal-length numeric arrays.

    The model is fit on all distinct values, weighted by row count. Equal values share a cluster.
    """
    value_counts = materialize(df.groupBy(features_col).count())
    features = array_to_vector(col(features_col)).alias("features")
    points = value_counts.select(features, "count")
    k = min(num_clusters, points.count())
    if k < 2:
        return df.withColumn("cluster", lit(0))
    best_model = _fit_best_kmeans(points, k, init_steps=2)
    # On highly skewed data, two init steps find too few centroids; retry with one per centroid.
    if sum(size > 0 for size in best_model.summary.clusterSizes) < k:
        best_model = _fit_best_kmeans(points, k, init_steps=k)
    return best_model.transform(df.select("*", features)).drop("features")


def _fit_best_kmeans(
    points: DataFrame, num_clusters: int, init_steps: int
) -> KMeansModel:
    estimator = KMeans(
        k=num_clusters,
        weightCol="count",
        predictionCol="cluster",
        initSteps=init_steps,
        maxIter=_MAX_ITERATIONS,
    )

    @inheritable_thread_target(points.sparkSession)
    def fit(seed: int) -> KMeansModel:
        return estimator.fit(points, {estimator.seed: seed})

    with ThreadPoolExecutor(_NUM_INITIALIZATIONS) as pool:
        return min(
            pool.map(fit, range(_NUM_INITIALIZATIONS)),
            key=lambda model: model.summary.trainingCost,
        )
