"""Models for character build clustering, weapon type prediction and level outlier detection."""

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import IndexToString, StringIndexer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from questmill.functions.characters import UNARMED, split_weapon
from questmill.operators.common.joins import skew_join
from questmill.operators.common.keyed import last_per_key
from questmill.operators.players.dashboard import ATTRIBUTES

# Attributes from this index onward determine weapon damage.
_FIRST_DAMAGE_ATTRIBUTE = ATTRIBUTES.index("strength")

_FINE_CLUSTERS_PER_BUILD = 10
_MERGE_ATTEMPTS = 50
# K-means runs until no centroid moves more than this, with effectively no iteration limit.
_TOLERANCE = 1e-4
_MAX_ITERATIONS = 2**31 - 1

OUTLIER_SIGMAS = 3


def compute_attribute_shares(characters: DataFrame) -> DataFrame:
    """Normalize attributes into ``shares`` of their sum, for characters with all attributes."""
    total = _attribute_total()
    shares = F.array(
        *(F.try_divide(F.get("attrs", i), total) for i in range(len(ATTRIBUTES)))
    )
    return characters.filter(_has_all_attributes() & (total > 0)).select(
        "account_id", "slot", shares.alias("shares")
    )


def fit_clusters(points: DataFrame, num_clusters: int, seed: int) -> KMeansModel:
    """Fit k-means on the ``shares`` of all rows until convergence."""
    k_means = KMeans(k=num_clusters, tol=_TOLERANCE, maxIter=_MAX_ITERATIONS, seed=seed)
    return k_means.fit(
        points.select(array_to_vector(F.col("shares")).alias("features"))
    )


def with_build_clusters(points: DataFrame, num_builds: int, seed: int) -> DataFrame:
    """Add ``build``, the k-means cluster of each row's ``shares``. Scans ``points`` many times.

    A single k-means run often merges two builds and splits a third. To avoid restarts on the full
    dataset, Spark fits many fine-grained clusters once. The restarts then only cluster those few
    centroids, weighted by cluster size.
    """
    if points.isEmpty():
        return points.withColumn("build", F.lit(0))
    fine_model = fit_clusters(points, num_builds * _FINE_CLUSTERS_PER_BUILD, seed)
    fine_centroids = np.array(fine_model.clusterCenters())
    sizes = np.array(fine_model.summary.clusterSizes[: len(fine_centroids)])
    centroids = _merge_clusters(
        fine_centroids[sizes > 0], sizes[sizes > 0], num_builds, seed
    )
    distances = F.array(
        *(_euclidean_distance(f"centres[{i}]") for i in range(len(centroids)))
    )
    nearest = F.array_position(distances, F.array_min(distances)) - 1
    with_centroids = points.withColumn("centres", F.lit(centroids.tolist()))
    return with_centroids.withColumn("build", nearest.cast("int")).drop("centres")


def compute_build_centroids(clustered: DataFrame) -> DataFrame:
    """Return each build's mean shares as ``centre`` and its row count as ``characters``."""
    means = F.array(*(F.avg(F.col("shares")[i]) for i in range(len(ATTRIBUTES))))
    return clustered.groupBy("build").agg(
        means.alias("centre"), F.count("*").alias("characters")
    )


def compute_centroid_distances(clustered: DataFrame, centroids: DataFrame) -> DataFrame:
    """Return each character's build and its Euclidean distance to that build's centroid."""
    return clustered.join(centroids, "build").select(
        "account_id", "slot", "build", _euclidean_distance("centre").alias("distance")
    )


def build_weapon_features(characters: DataFrame, weapons: DataFrame) -> DataFrame:
    """Build ``features`` and the ``actual_type`` label where the main weapon's type is known.

    The features are the highest damage attribute (one-hot encoded), the level and the attributes.
    """
    weapon_types = last_per_key(weapons, ["id"], ["row_no"]).select(
        F.col("id").alias("weapon_id"), F.col("type_code").alias("actual_type")
    )
    weapon_id, _ = split_weapon(F.get("righthand", 0))
    armed_characters = characters.filter(
        _has_all_attributes() & (weapon_id != UNARMED)
    ).withColumn("weapon_id", weapon_id)

    num_damage_attrs = len(ATTRIBUTES) - _FIRST_DAMAGE_ATTRIBUTE
    damage_attrs = F.slice("attrs", _FIRST_DAMAGE_ATTRIBUTE + 1, num_damage_attrs)
    max_position = F.array_position(damage_attrs, F.array_max(damage_attrs))
    one_hot = [(max_position == i + 1).cast("bigint") for i in range(num_damage_attrs)]
    features = F.concat(F.array(*one_hot, "level"), "attrs").cast("array<double>")
    return skew_join(
        armed_characters, weapon_types.dropna(), "weapon_id", "inner"
    ).select("account_id", "slot", "actual_type", features.alias("features"))


def fit_weapon_classifier(training_data: DataFrame, seed: int) -> PipelineModel:
    """Fit a decision tree that predicts weapon type from ``features``. Requires non-empty input."""
    # The extra class for unseen labels lets the tree be fitted even if there is only one type.
    indexer = StringIndexer(
        inputCol="actual_type", outputCol="label", handleInvalid="keep"
    )
    encoder = indexer.fit(training_data)
    tree = DecisionTreeClassifier(maxDepth=6, minInstancesPerNode=20, seed=seed)
    decoder = IndexToString(
        inputCol="prediction", outputCol="predicted_type", labels=encoder.labels
    )
    return PipelineModel(
        [tree.fit(_vectorize_features(encoder.transform(training_data))), decoder]
    )


def predict_weapon_types(features: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Return each armed character's ``predicted_type``, which is null if ``model`` is None."""
    if model is None:
        predictions = features.withColumn("predicted_type", F.lit(None))
    else:
        predictions = model.transform(_vectorize_features(features))
    predicted_type = F.col("predicted_type").cast("int")
    return predictions.select("account_id", "slot", "actual_type", predicted_type)


def flag_level_outliers(characters: DataFrame) -> DataFrame:
    """Add the level predicted by a power law of ``seconds_played`` and flag rows far above it.

    The power law is fitted by least squares in log-log space. Scans ``characters`` three times.
    """
    x, y = F.log("seconds_played"), F.log("level")
    intercept, slope, has_variance = characters.agg(
        F.regr_intercept(y, x),
        F.regr_slope(y, x),
        F.min("seconds_played") < F.max("seconds_played"),
    ).first()
    fitted = intercept + slope * x if has_variance else F.lit(None).cast("double")
    rmse = characters.agg(F.sqrt(F.avg(F.pow(y - fitted, 2)))).scalar()
    return characters.withColumns(
        {
            "expected_level": F.exp(fitted),
            "is_outlier": y - fitted > OUTLIER_SIGMAS * rmse,
        }
    )


def _has_all_attributes() -> Column:
    return (F.size("attrs") == len(ATTRIBUTES)) & _attribute_total().isNotNull()


def _attribute_total() -> Column:
    return sum(F.get("attrs", i) for i in range(len(ATTRIBUTES)))


def _vectorize_features(df: DataFrame) -> DataFrame:
    return df.withColumn("features", array_to_vector(F.col("features")))


def _euclidean_distance(centroid_expr: str) -> Column:
    """Return the Euclidean distance from ``shares`` to an array, unrolled to allow codegen."""
    squared_diffs = (
        f"pow(shares[{i}] - {centroid_expr}[{i}], 2)" for i in range(len(ATTRIBUTES))
    )
    return F.sqrt(F.expr(" + ".join(squared_diffs)))


def _merge_clusters(
    points: np.ndarray, weights: np.ndarray, k: int, seed: int
) -> np.ndarray:
    """Run weighted k-means++ with restarts on a few distinct points; return the best centroids."""
    if len(points) <= k:
        return points
    rng = np.random.default_rng(seed)

    def compute_costs(centroids: np.ndarray) -> np.ndarray:
        return weights[:, None] * ((points[:, None] - centroids) ** 2).sum(axis=2)

    def run_k_means() -> np.ndarray:
        centroids = rng.choice(points, 1, p=weights / weights.sum())
        while len(centroids) < k:
            min_costs = compute_costs(centroids).min(axis=1)
            centroids = np.vstack(
                [centroids, rng.choice(points, p=min_costs / min_costs.sum())]
            )
        prev_centroids = np.inf
        while np.linalg.norm(centroids - prev_centroids, axis=1).max() > _TOLERANCE:
            prev_centroids = centroids.copy()
            labels = compute_costs(centroids).argmin(axis=1)
            for i in np.unique(labels):
                centroids[i] = np.average(
                    points[labels == i], axis=0, weights=weights[labels == i]
                )
        return centroids

    candidates = [run_k_means() for _ in range(_MERGE_ATTEMPTS)]
    return min(
        candidates, key=lambda centroids: compute_costs(centroids).min(axis=1).sum()
    )
