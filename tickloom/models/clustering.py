"""K-means clustering of coins by volatility and trading activity."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    count,
    count_distinct,
    greatest,
    lit,
    log1p,
    stddev_pop,
)

from tickloom.functions.statistics import root_mean_square
from tickloom.operators.canonical import with_returns
from tickloom.session import materialize

FEATURE_COLUMNS = ["vol_pct", "coverage", "log_ticks"]

_MAX_SEEDS = 20
# Differences beyond this many digits are floating-point noise caused by summation order.
_PRECISION_DIGITS = 10


def compute_coin_features(prices: DataFrame, min_returns: int = 30) -> DataFrame:
    """Compute each coin's volatility, fraction of minutes with a price, and mean log tick count."""
    total_minutes = prices.agg(count_distinct("event_timestamp")).scalar()
    by_symbol = with_returns(prices).groupBy("symbol")
    features_df = by_symbol.agg(
        count("log_return").alias("returns"),
        count("*").alias("prices"),
        (100 * root_mean_square("log_return")).alias("vol_pct"),
        avg(log1p(greatest("record_count", lit(0)))).alias("log_ticks"),
    )
    eligible_df = features_df.filter(col("returns") >= min_returns)
    return eligible_df.withColumn("coverage", col("prices") / total_minutes).select(
        "symbol", *FEATURE_COLUMNS
    )


def cluster_coins(prices: DataFrame, n_clusters: int = 4) -> DataFrame:
    """Run k-means on standardized `compute_coin_features`; cluster 0 has the lowest volatility."""
    features_df = materialize(compute_coin_features(prices))
    scaled_df = features_df.withColumn(
        "features", array_to_vector(array(*_standardize_features(features_df)))
    )
    effective_k = min(n_clusters, scaled_df.select("features").distinct().count())
    if effective_k < 2:
        return features_df.withColumn("cluster", lit(0))

    model = _fit_without_empty_clusters(scaled_df, effective_k)
    volatilities = [centroid[0] for centroid in model.clusterCenters()]
    ids_by_volatility = sorted(range(len(volatilities)), key=volatilities.__getitem__)
    cluster = array_position(lit(ids_by_volatility), col("prediction")) - 1
    return model.transform(scaled_df).select(
        "symbol", *FEATURE_COLUMNS, cluster.cast("int").alias("cluster")
    )


def _standardize_features(features_df: DataFrame) -> list[Column]:
    """Scale each feature to zero mean and unit variance; constant features become 0."""
    moments = features_df.agg(
        *(array(avg(name), stddev_pop(name)) for name in FEATURE_COLUMNS)
    ).first()
    return [
        (
            F.round((col(name) - mean) / stddev, _PRECISION_DIGITS)
            if stddev and stddev > abs(mean) * 10**-_PRECISION_DIGITS
            else lit(0.0)
        )
        for name, (mean, stddev) in zip(FEATURE_COLUMNS, moments)
    ]


def _fit_without_empty_clusters(scaled_df: DataFrame, n_clusters: int) -> KMeansModel:
    """Fit k-means, retrying with a new seed if a poor initialization leaves a cluster empty."""
    for seed in range(_MAX_SEEDS):
        model = KMeans(k=n_clusters, seed=seed, maxIter=100).fit(scaled_df)
        if all(model.summary.clusterSizes):
            return model
    raise RuntimeError(
        f"Each of {_MAX_SEEDS} seeds left one of {n_clusters} clusters empty"
    )
