"""Cluster assets into peer groups with similar operating and emission profiles."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumeworks.functions.columns import with_columns, named, all_not_null
from plumeworks.functions.readings import CONDITIONS, TOLERANCE
from plumeworks.plans.silver import read_cleaned_snapshot
from plumeworks.session import map_concurrently
from plumeworks.storage.scratch import materialize

PROFILE_AGGREGATES = {
    f"avg_{name}": f"avg({name})"
    for name in ("methane_level", "co2_level", *CONDITIONS)
}

# A single k-means run can converge to a poor local optimum, so keep the best of several.
_KMEANS_RESTARTS = 6


def build_asset_profiles(cleaned_readings: DataFrame) -> DataFrame:
    """Average five measures per asset, dropping assets that are missing any of them.

    NOx is excluded because some assets never report it.
    """
    profiles = cleaned_readings.groupBy("asset_id").agg(*named(**PROFILE_AGGREGATES))
    return profiles.filter(all_not_null("asset_id", *PROFILE_AGGREGATES))


def cluster_profiles(profiles: DataFrame, n_clusters: int = 6) -> DataFrame:
    """Run k-means on standardized profiles and add `cluster_id`, numbered by smallest asset ID."""
    profiles = materialize(profiles)
    (feature_stats,) = profiles.selectExpr(
        *(
            f"struct(avg({name}), stddev_pop({name})) AS {name}"
            for name in PROFILE_AGGREGATES
        )
    ).collect()
    z_scores = [
        f"({name} - {mean}D) / {stddev}D"
        for name, (mean, stddev) in feature_stats.asDict().items()
        if stddev and stddev > TOLERANCE * abs(mean)
    ]
    if not z_scores:
        return with_columns(profiles, cluster_id="0")
    features = with_columns(
        profiles, features=array_to_vector(F.expr(f"array({', '.join(z_scores)})"))
    )

    def fit_kmeans(seed: int) -> KMeansModel:
        return KMeans(k=n_clusters, seed=seed, maxIter=50, tol=1e-3).fit(features)

    models = map_concurrently(
        profiles.sparkSession, fit_kmeans, range(_KMEANS_RESTARTS)
    )
    predictions = min(models, key=lambda model: model.summary.trainingCost).transform(
        features
    )
    min_asset_ids = sorted(
        predictions.groupBy("prediction").min("asset_id").collect(),
        key=lambda row: row[1],
    )
    relabel_sql = " ".join(
        f"WHEN {old_id} THEN {new_id}"
        for new_id, (old_id, _) in enumerate(min_asset_ids)
    )
    return predictions.selectExpr(
        *profiles.columns, f"CASE prediction {relabel_sql} END AS cluster_id"
    )


def asset_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster assets into six peer groups by their operating and emission profiles."""
    return cluster_profiles(
        build_asset_profiles(read_cleaned_snapshot(spark, data_dir, status=False))
    )
