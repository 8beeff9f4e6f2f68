"""Statistics and ML models for the characters in every account's latest save."""

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from questmill.operators.common.bitmaps import get_piece_offsets
from questmill.operators.gamedata.entities import filter_by_kind
from questmill.operators.players import models, population
from questmill.operators.players.saves import (
    characters,
    get_saves_by_upload_id,
    get_latest_upload_ids,
    get_latest_saves,
)
from questmill.plans.served_catalogs import get_catalog_provider
from questmill.runtime.scratch import checkpoint
from questmill.sources.outputs import OutputFolder
from questmill.sources.tables import Tables

BUILD_CENTROIDS_SCHEMA = "build int, centre array<double>, characters bigint"

# Accounts whose id ends in one of these digits are held out of training.
HOLDOUT_DIGITS = ("0", "1")


def boss_completion_rates(
    spark: SparkSession, data_dir: str, catalog_dir: str | None = None
) -> DataFrame:
    """Compute the fraction of characters that have defeated each boss, and their minimum level."""
    bosses = get_catalog_provider(spark, data_dir, catalog_dir).flag_entries(["boss"])
    characters_with_flags = _load_characters_with_flags(
        Tables(spark, data_dir), get_piece_offsets(bosses)
    )
    return population.compute_completion_rates(characters_with_flags, bosses)


def weapon_popularity(
    spark: SparkSession, data_dir: str, catalog_dir: str | None = None, top: int = 10
) -> DataFrame:
    """Rank the most used weapons in each level band."""
    weapon_names = get_catalog_provider(spark, data_dir, catalog_dir).english_names(
        "weapon"
    )
    return (
        population.get_top_weapons(_load_characters(Tables(spark, data_dir)), top)
        .join(weapon_names, "weapon_id", "left")
        .select(
            "level_band", "weapon_id", "position", "name", "characters", "mean_upgrade"
        )
    )


def uncatalogued_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find flags that are set in player saves but do not map to any entity."""
    tables = Tables(spark, data_dir)
    characters_with_flags = _load_characters_with_flags(tables)
    return population.find_unmapped_flags(
        characters_with_flags, tables.flag_blocks, tables.entity_rows
    )


def infer_flag_owners(
    spark: SparkSession,
    data_dir: str,
    min_characters: int = 10,
    min_similarity: float = 0.9,
) -> DataFrame:
    """Infer the boss for each unmapped flag from flag co-occurrence."""
    tables = Tables(spark, data_dir)
    characters_with_flags = _load_characters_with_flags(tables)
    return population.match_flags_to_bosses(
        characters_with_flags,
        tables.flag_blocks,
        tables.entity_rows,
        min_characters,
        min_similarity,
    )


def cluster_builds(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    num_clusters: int = 5,
    seed: int = 0,
) -> DataFrame:
    """Cluster characters into build types by attribute distribution and persist the centroids."""
    features = checkpoint(
        models.compute_attribute_shares(_load_characters(Tables(spark, data_dir)))
    )
    clustered = models.with_build_clusters(features, num_clusters, seed)
    output = OutputFolder.for_job(spark, out_dir, "cluster_builds")
    output.publish(centres=models.compute_build_centroids(clustered))
    return models.compute_centroid_distances(
        clustered, output.read_latest("centres", BUILD_CENTROIDS_SCHEMA)
    )


def predict_weapon_type(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, seed: int = 0
) -> DataFrame:
    """Train a weapon type classifier on character attributes, save it and score the holdout set."""
    tables = Tables(spark, data_dir)
    features = checkpoint(
        models.build_weapon_features(
            _load_characters(tables), filter_by_kind(tables.entity_rows, "weapon")
        )
    )
    is_holdout = F.right("account_id", F.lit(1)).isin(*HOLDOUT_DIGITS)
    training_set = features.filter(~is_holdout)
    model = None
    if not training_set.isEmpty():
        with OutputFolder.for_job(
            spark, out_dir, "predict_weapon_type"
        ).commit() as commit:
            models.fit_weapon_classifier(training_set, seed).save(
                commit.folder("model")
            )
        model = PipelineModel.load(commit.folder("model"))
    return models.predict_weapon_types(features.filter(is_holdout), model)


def level_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag characters with an unusually high level for their play time, a sign of edited saves."""
    played_characters = _load_characters(Tables(spark, data_dir)).filter(
        F.col("seconds_played") > 0
    )
    return models.flag_level_outliers(
        checkpoint(
            played_characters.select("account_id", "slot", "level", "seconds_played")
        )
    )


def _load_characters(tables: Tables) -> DataFrame:
    return characters(get_latest_saves(tables.saves))


def _load_characters_with_flags(
    tables: Tables, chunk_offsets: Sequence[int] | None = None
) -> DataFrame:
    """Load characters with their flags from the latest saves, skipping older saves' bitmaps."""
    return characters(
        get_saves_by_upload_id(
            tables.saves, get_latest_upload_ids(tables.saves), chunk_offsets
        )
    )
