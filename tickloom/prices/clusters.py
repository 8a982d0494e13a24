"""Cluster symbols with correlated returns, using k-means with cosine distance."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_repeat,
    col,
    collect_list,
    concat,
    count,
    flatten,
    lag,
    lit,
    percentile_approx,
    pmod,
    rank,
    sort_array,
    sqrt,
    struct,
    unix_date,
    when,
    zip_with,
)

from tickloom.operators.ordered import whole
from tickloom.prices.market import with_market_mean
from tickloom.runtime import materialize

NUM_CLUSTERS = 8
MIN_RETURNS = 60
# Dates are bucketed modulo this value, so the feature vector size does not grow with the history.
DATE_SLOTS = 512
# Subtracting the full market component would erase the shared signal of a group that makes up most of the market.
MARKET_SHARE_REMOVED = 0.5
DOMINANT_CLUSTER_SPLITS = 3
ITERATIONS = 12
SEED = 8


def cluster_symbols(
    returns: DataFrame, num_clusters: int = NUM_CLUSTERS, min_returns: int = MIN_RETURNS
) -> DataFrame:
    """Assign a zero-based ``cluster_no`` to each symbol with a non-constant series of at least ``min_returns`` returns.

    A cluster with over half of the symbols is not a useful peer group, so it is split in three by its members' returns.
    Symbols with identical returns are indistinguishable and stay together regardless of cluster size.
    """
    if num_clusters <= DOMINANT_CLUSTER_SPLITS:
        raise ValueError(
            "At least four clusters are needed to keep each of them under half of the symbols"
        )
    feature_arrays = materialize(
        _build_feature_vectors(_compute_rank_scores(returns, min_returns))
    )
    vectors = feature_arrays.withColumn("features", array_to_vector(col("values")))
    if vectors.isEmpty():
        return vectors.select("symbol", "return_count", lit(0).alias("cluster_no"))
    model = _fit_kmeans(vectors, num_clusters)
    if _find_dominant_cluster(model) is not None:
        model = _fit_kmeans(vectors, num_clusters - DOMINANT_CLUSTER_SPLITS + 1)
    assignments = model.transform(vectors)
    dominant_cluster = _find_dominant_cluster(model)
    if dominant_cluster is not None:
        assignments = _split_cluster(
            assignments,
            [
                dominant_cluster,
                *range(num_clusters - DOMINANT_CLUSTER_SPLITS + 1, num_clusters),
            ],
        )
    return assignments.select("symbol", "return_count", "cluster_no")


def _compute_rank_scores(returns: DataFrame, min_returns: int) -> DataFrame:
    """Compute centred return ranks per symbol, minus part of the market mean. Ranks are robust to stock splits."""
    rank_window = Window.partitionBy("symbol").orderBy("daily_return")
    return_count = count("*").over(whole(rank_window))
    centred_rank = (
        rank().over(rank_window) - 1 + count("*").over(rank_window)
    ) / return_count - 1
    has_variance = F.min("daily_return").over(whole(rank_window)) < F.max(
        "daily_return"
    ).over(whole(rank_window))
    ranked = returns.withColumns(
        {"return_count": return_count, "score": centred_rank, "varies": has_variance}
    )
    eligible = ranked.filter(col("varies") & (col("return_count") >= min_returns))
    with_market = with_market_mean(
        materialize(eligible.drop("daily_return", "varies")), "score", "market_score"
    )
    return with_market.withColumn(
        "score", col("score") - MARKET_SHARE_REMOVED * col("market_score")
    )


def _build_feature_vectors(scores: DataFrame) -> DataFrame:
    """Build a dense array per symbol. A trailing epsilon avoids zero vectors, whose cosine distance is undefined."""
    slot = pmod(unix_date("trade_date"), lit(DATE_SLOTS)).alias("slot")
    slot_scores = (
        scores.repartition("symbol")
        .groupBy("symbol", "return_count", slot)
        .agg(F.sum("score").alias("score"))
    )
    gap_size = (
        col("slot")
        - lag("slot", default=-1).over(Window.partitionBy("symbol").orderBy("slot"))
        - 1
    )
    segments = slot_scores.withColumn(
        "run", array_append(array_repeat(lit(0.0), gap_size), col("score"))
    )
    dense_values = flatten(sort_array(collect_list(struct("slot", "run")))["run"])
    padding = array_append(array_repeat(lit(0.0), DATE_SLOTS - 1 - F.max("slot")), 1e-6)
    return segments.groupBy("symbol", "return_count").agg(
        concat(dense_values, padding).alias("values")
    )


def _fit_kmeans(vectors: DataFrame, num_clusters: int) -> KMeansModel:
    kmeans = KMeans(
        k=num_clusters,
        distanceMeasure="cosine",
        maxIter=ITERATIONS,
        seed=SEED,
        predictionCol="cluster_no",
    )
    return kmeans.fit(vectors)


def _find_dominant_cluster(model: KMeansModel) -> int | None:
    """Return the cluster containing more than half of the symbols, or None."""
    sizes = model.summary.clusterSizes
    return next(
        (cluster_id for cluster_id, size in enumerate(sizes) if 2 * size > sum(sizes)),
        None,
    )


def _split_cluster(assignments: DataFrame, cluster_ids: list[int]) -> DataFrame:
    """Split cluster ``cluster_ids[0]`` into quantile buckets along the axis between its 2-means centroids."""
    in_cluster = col("cluster_no") == cluster_ids[0]
    centroids = _fit_kmeans(
        assignments.filter(in_cluster).drop("cluster_no"), 2
    ).clusterCenters()
    projection = _dot("values", lit(centroids[-1] - centroids[0])) / sqrt(
        _dot("values", "values")
    )
    quantiles = [i / len(cluster_ids) for i in range(1, len(cluster_ids))]
    thresholds = (
        assignments.filter(in_cluster)
        .agg(percentile_approx(projection, quantiles))
        .first()[0]
    )
    bucket = sum((projection > threshold).cast("int") for threshold in thresholds)
    return assignments.withColumn(
        "cluster_no",
        when(in_cluster, lit(cluster_ids)[bucket]).otherwise(col("cluster_no")),
    )


def _dot(left: Column | str, right: Column | str) -> Column:
    return aggregate(
        zip_with(left, right, lambda a, b: a * b), lit(0.0), lambda acc, x: acc + x
    )
