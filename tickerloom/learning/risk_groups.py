"""Cluster symbols by volatility and liquidity."""

from dataclasses import astuple, dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    greatest,
    lit,
    log1p,
    percentile_approx,
    stddev_pop,
    stddev_samp,
    when,
)

from tickerloom.market.measures import daily_returns
from tickerloom.session import materialize

FEATURES = ("volatility", "liquidity")
NUM_CLUSTERS = 4
MIN_RETURNS = 20

_MODEL_SCHEMA = (
    "means array<double>, deviations array<double>, centres array<array<double>>"
)


@dataclass(frozen=True)
class RiskGroups:
    """Feature scaling parameters and cluster centroids in the standardised feature space."""

    means: list[float]
    deviations: list[float]
    centres: list[list[float]]

    @classmethod
    def fit(cls, profiles: DataFrame, num_clusters: int = NUM_CLUSTERS) -> "RiskGroups":
        """Fit the clusters on a non-empty DataFrame of risk profiles.

        k-means can converge to a poor local optimum, so its centroids are compared with those of
        quantile bins along each feature. The set with the lowest sum of squared distances is kept.
        """
        probabilities = [i / num_clusters for i in range(1, num_clusters)]
        means, stddevs, quantiles = profiles.agg(
            array(*map(avg, FEATURES)),
            array(
                *(
                    when(F.min(name) < F.max(name), stddev_pop(name))
                    for name in FEATURES
                )
            ),
            array(*(percentile_approx(name, probabilities) for name in FEATURES)),
        ).first()
        scaled_cols = cls(means, stddevs, [])._point()
        k_means = KMeans(k=num_clusters, seed=1, maxIter=15, tol=0.01)
        vectors = profiles.select(
            array_to_vector(array(*scaled_cols)).alias("features")
        )
        k_means_centres = k_means.fit(vectors).clusterCenters()
        candidates = [[centre.tolist() for centre in k_means_centres]]
        for name, bin_edges in zip(FEATURES, quantiles):
            bins = profiles.groupBy(
                sum((col(name) > edge).cast("int") for edge in bin_edges)
            )
            candidates.append(
                [row[1] for row in bins.agg(array(*map(avg, scaled_cols))).collect()]
            )
        models = [cls(means, stddevs, sorted(centres)) for centres in candidates]
        costs = profiles.agg(
            *(F.sum(array_min(model._distances())) for model in models)
        ).first()
        return models[costs.index(min(costs))]

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "RiskGroups":
        """Load a model written by :meth:`save`."""
        return cls(*spark.read.schema(_MODEL_SCHEMA).parquet(path).first())

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the scaling parameters and centroids to a new folder."""
        spark.createDataFrame([astuple(self)], _MODEL_SCHEMA).write.parquet(path)

    def assign(self, profiles: DataFrame) -> DataFrame:
        """Add the nearest centroid's ``cluster_id``; IDs are ordered by ascending volatility."""
        distances = self._distances()
        nearest = array_position(distances, array_min(distances)) - 1
        return profiles.withColumn("cluster_id", nearest.cast("int"))

    def _point(self) -> list[Column]:
        return [
            (col(name) - mean) / stddev if stddev else lit(0.0)
            for name, mean, stddev in zip(FEATURES, self.means, self.deviations)
        ]

    def _distances(self) -> Column:
        scaled_cols = self._point()
        squared_distances = (
            sum((x - c) ** 2 for x, c in zip(scaled_cols, centre))
            for centre in self.centres
        )
        return array(*squared_distances)


def compute_risk_profiles(daily_bars: DataFrame) -> DataFrame:
    """Compute volatility and log mean volume for symbols with at least ``MIN_RETURNS`` returns."""
    return (
        daily_returns(daily_bars)
        .groupBy("symbol")
        .agg(
            count("log_return").alias("returns"),
            stddev_samp("log_return").alias("volatility"),
            log1p(avg(greatest("volume", lit(0)))).alias("liquidity"),
        )
        .filter(col("returns") >= MIN_RETURNS)
        .drop("returns")
    )


def cluster_by_risk(daily_bars: DataFrame, path: str) -> DataFrame:
    """Fit the model, save it to ``path``, and return each symbol's risk profile and cluster."""
    profiles = materialize(compute_risk_profiles(daily_bars))
    if profiles.isEmpty():
        return profiles.withColumn("cluster_id", lit(0))
    model = RiskGroups.fit(profiles)
    model.save(profiles.sparkSession, path)
    return model.assign(profiles)


def group_with_saved(daily_bars: DataFrame, path: str) -> DataFrame:
    """Return each symbol's risk profile and cluster using the model saved at ``path``."""
    return RiskGroups.load(daily_bars.sparkSession, path).assign(
        compute_risk_profiles(daily_bars)
    )
