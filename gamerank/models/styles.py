"""Cluster players by the speed categories and opening groups they play."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, broadcast, col, count, count_if, lit

from gamerank.functions import tags
from gamerank.operators.games import seats, filter_standard_games
from gamerank.plans.scratch import materialize
from gamerank.schema import OPENING_GROUPS, STANDARD_CATEGORIES


def build_style_profiles(games: DataFrame, min_seats: int = 10) -> DataFrame:
    """Build each eligible player's `profile`: their share of games per standard category, then per opening group."""
    conditions = [col("category") == category for category in STANDARD_CATEGORIES]
    conditions += [col("eco").startswith(group) for group in OPENING_GROUPS]
    shares = array(*(count_if(condition) / count("*") for condition in conditions))
    return (
        seats(filter_standard_games(games.where(tags.is_opening_code())))
        .groupBy("name")
        .agg(shares.alias("profile"), count("*").alias("seats"))
        .where(col("seats") >= min_seats)
        .drop("seats")
    )


def cluster_styles(games: DataFrame, num_clusters: int = 8, seed: int = 0) -> DataFrame:
    """Return each eligible player's `profile`, k-means `cluster` and cluster centroid (`centre`)."""
    profiles = materialize(build_style_profiles(games))
    if not profiles.rows:
        return profiles.frame.withColumns({"cluster": lit(0), "centre": col("profile")})
    vectors = profiles.frame.withColumn("features", array_to_vector(col("profile")))
    assignments = (
        KMeans(k=num_clusters, seed=seed, predictionCol="cluster")
        .fit(vectors)
        .transform(vectors)
    )
    means = (
        avg(col("profile")[index])
        for index in range(len(STANDARD_CATEGORIES) + len(OPENING_GROUPS))
    )
    centroids = assignments.groupBy("cluster").agg(array(*means).alias("centre"))
    # Safe to broadcast: there is only one row per cluster.
    return assignments.join(broadcast(centroids), "cluster").select(
        "name", "profile", "cluster", "centre"
    )
