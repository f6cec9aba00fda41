"""Cluster job postings into role types by their required skills."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count_if, explode, size

from starload.analytics.measures import skill_set
from starload.operators.joins import lookup_join
from starload.postings.dataset import read_table
from starload.scratch import materialize, materialize_with_metrics

NUM_CLUSTERS = 12
# Feature hashing fixes the centroid size. Reported distances are computed on the unhashed skills.
NUM_SKILL_FEATURES = 1 << 12


def _assign_clusters(
    skill_sets: DataFrame, num_clusters: int, num_features: int
) -> DataFrame:
    features = HashingTF(
        inputCol="tags", outputCol="features", numFeatures=num_features, binary=True
    ).transform(skill_sets)
    # The block solver fails when there are fewer distinct points than clusters.
    kmeans = KMeans(
        k=num_clusters,
        weightCol="count",
        predictionCol="cluster",
        solver="row",
        maxIter=10,
        seed=1,
    )
    return kmeans.fit(features).transform(features).drop("features")


def _distances_to_centroids(assignments: DataFrame) -> DataFrame:
    """Compute each skill set's squared distance to its centroid m as |m|^2 + sum(1 - 2 * m[skill])."""
    exploded = assignments.withColumn("skill", explode("tags"))
    # Both broadcast tables have only one row per cluster.
    cluster_sizes = broadcast(
        assignments.groupBy("cluster").agg(F.sum("count").alias("size"))
    )
    centroids = materialize(
        exploded.join(cluster_sizes, "cluster")
        .groupBy("cluster", "skill")
        .agg((F.sum("count") / F.max("size")).alias("mean"))
    )
    squared_norms = broadcast(
        centroids.groupBy("cluster").agg(F.sum(F.pow("mean", 2)).alias("norm"))
    )
    return (
        lookup_join(exploded, centroids, ["cluster", "skill"], spread_by=["tags"])
        .groupBy("tags", "cluster")
        .agg(F.sum(1 - 2 * col("mean")).alias("offset"))
        .join(squared_norms, "cluster")
        .selectExpr("tags", "cluster", "greatest(norm + offset, 0D) AS distance")
    )


def cluster_roles(
    facts: DataFrame,
    num_clusters: int = NUM_CLUSTERS,
    num_features: int = NUM_SKILL_FEATURES,
) -> DataFrame:
    """Return the k-means `cluster` and squared `distance` to its centroid for each fact with skills.

    Facts with identical skill sets are clustered as a single weighted point.
    """
    job_skills = facts.select("job_id", skill_set().alias("tags"))
    skill_sets, metrics = materialize_with_metrics(
        job_skills.groupBy("tags").count(), sets=count_if(size("tags") > 0)
    )
    if not metrics["sets"]:
        return facts.limit(0).selectExpr("job_id", "0 AS cluster", "0D AS distance")
    assignments = materialize(
        _assign_clusters(
            skill_sets.filter(size("tags") > 0), num_clusters, num_features
        )
    )
    distances = materialize(_distances_to_centroids(assignments))
    return lookup_join(
        job_skills, distances, ["tags"], "inner", spread_by=["job_id"]
    ).drop("tags")


def role_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a role cluster to every fact with skills in a dataset."""
    return cluster_roles(read_table(spark, data_dir, "fact_job"))
