"""Models and estimates over the saves, and which parts of the saves the reports read."""

import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from questmill import duckdb_sql
from questmill.operators.common import bitmaps
from questmill.operators.players import models
from questmill.operators.players import saves as save_operators
from questmill.plans import dashboard, insights, saves
from questmill.streaming import progress
from tests import tiny_game
from tests.support import (
    NOON,
    assert_matches_reference_sql,
    assert_rows_equal,
    get_physical_plan,
    iter_plan_nodes,
    read_published,
    run_sql,
    settings,
)


def make_upload(account_id: str, **slot) -> dict:
    profile = {
        "level": slot.pop("level", 9),
        "seconds_played": slot.pop("seconds_played", 9),
    }
    return {
        "upload_id": int(account_id),
        "received_at": NOON,
        "account_id": account_id,
        "version": 1,
        "file_exists": True,
        "file_size": 1,
        "profiles": [profile],
        "slot_data": [slot],
    }


def query_characters_with_attributes(data_dir: str) -> list[tuple]:
    sql = f"""
        SELECT account_id, slot, detail.attrs,
               (SELECT arg_max_null(type_code, row_no) FROM entity_rows
                WHERE kind = 'weapon' AND id <> 110000 AND id = s.detail.righthand[1] // 100 * 100)
        FROM ({duckdb_sql.build_query("latest_slots")}) s
        WHERE profile.level > 0 AND len(detail.attrs) = 8 AND list_count(detail.attrs) = 8
    """
    return run_sql(data_dir, sql)[1]


def best_clustering_cost(points: np.ndarray) -> float:
    dice, costs = np.random.default_rng(0), []
    for _ in range(100):
        centres = dice.choice(points, 5, replace=False)
        for _ in range(25):
            distances = ((points[:, None] - centres) ** 2).sum(axis=2)
            nearest = distances.argmin(axis=1)
            centres = np.array(
                [points[nearest == n].mean(axis=0) for n in np.unique(nearest)]
            )
        costs.append(distances.min(axis=1).sum())
    return min(costs)


@pytest.mark.parametrize("seed", [0, 1])
def test_builds_are_nearly_as_tight_as_the_best_of_many_runs(
    spark, medium_dir, out_dir, seed
):
    shares = {
        row[:2]: np.array(row[2]) / sum(row[2])
        for row in query_characters_with_attributes(medium_dir)
        if sum(row[2])
    }
    rows = insights.cluster_builds(spark, medium_dir, out_dir, seed=seed).collect()
    assert sorted(row[:2] for row in rows) == sorted(shares)
    points = np.array([shares[row[:2]] for row in rows])
    builds = np.array([row.build for row in rows])
    means = np.array([points[builds == build].mean(axis=0) for build in range(5)])
    distances = np.array([row.distance for row in rows])
    assert distances == pytest.approx(np.linalg.norm(points - means[builds], axis=1))
    assert (distances**2).sum() <= 1.1 * best_clustering_cost(points)
    stored = sorted(
        read_published(spark, f"{out_dir}/cluster_builds", "centres").collect()
    )
    assert np.array([row.centre for row in stored]) == pytest.approx(means)


def test_k_means_goes_on_until_its_centres_stand_still(spark):
    points = np.random.default_rng(0).random((2000, 2))
    rows = spark.createDataFrame(zip(points.tolist()), "shares array<double>")
    centres = np.array(models.fit_clusters(rows, 12, seed=0).clusterCenters())
    nearest = ((points[:, None] - centres) ** 2).sum(axis=2).argmin(axis=1)
    means = np.array([points[nearest == n].mean(axis=0) for n in range(12)])
    assert means == pytest.approx(centres, abs=1e-4)


@pytest.mark.parametrize("kinds", [1, 3])
def test_equal_shares_get_one_build_even_if_there_are_few(spark, make_tables, kinds):
    uploads = [
        make_upload(str(n), attrs=[n * (1 + n % kinds), *[n] * 7]) for n in range(1, 10)
    ]
    unusable = [
        make_upload("20", attrs=[0] * 8),
        make_upload("21", attrs=[1] * 7),
        make_upload("22", attrs=[None, *[1] * 7]),
    ]
    rows = insights.cluster_builds(
        spark, make_tables(saves=uploads + unusable)
    ).collect()
    assert len({(int(row.account_id) % kinds, row.build) for row in rows}) == kinds
    assert [row.distance for row in rows] == pytest.approx([0] * 9)


def test_held_out_predictions_keep_up_with_the_highest_attribute_rule(
    spark, medium_dir
):
    armed = [
        row
        for row in query_characters_with_attributes(medium_dir)
        if row[3] is not None
    ]
    held_out = [row for row in armed if row[0][-1] in "01"]
    seen = defaultdict(Counter)
    for account_id, _, attrs, weapon_type in armed:
        if account_id[-1] not in "01":
            seen[np.argmax(attrs[3:])][weapon_type] += 1
    rule = np.mean(
        [
            seen[np.argmax(attrs[3:])].most_common(1)[0][0] == actual
            for *_, attrs, actual in held_out
        ]
    )

    rows = insights.predict_weapon_type(spark, medium_dir).collect()
    assert_rows_equal(
        [row[:3] for row in rows],
        [(account_id, slot, actual) for account_id, slot, _, actual in held_out],
    )
    assert (
        np.mean([row.predicted_type == row.actual_type for row in rows]) >= rule - 0.05
    )


@pytest.mark.parametrize(
    ("accounts", "predicted"), [(["10"], None), (["10", "12"], -4)]
)
def test_only_a_type_seen_in_training_is_predicted(
    spark, make_tables, accounts, predicted
):
    weapons = [
        {"row_no": n, "kind": "weapon", "id": 100 * n, "type_code": code}
        for n, code in ((10, 3), (12, -4))
    ]
    uploads = [
        make_upload(account, attrs=[9] * 8, righthand=[100 * int(account) + 5])
        for account in accounts
    ]
    result = insights.predict_weapon_type(
        spark, make_tables(saves=uploads, entity_rows=weapons)
    )
    assert_rows_equal(result, [("10", 0, 3, predicted)])


def test_saves_with_every_flag_set_do_not_pair_all_flags_with_all_bosses(
    spark, make_tables
):
    data_dir = make_tables(
        saves=[make_upload(str(n), event_flags=b"\xff" * 25_000) for n in range(10)],
        flag_blocks=[{"block": n, "block_slot": n} for n in range(200)],
        entity_rows=[
            {"row_no": n, "kind": "boss", "id": n, "eventflag_id": n}
            for n in range(7, 100_007)
        ],
    )
    owners = insights.infer_flag_owners(spark, data_dir)
    assert_rows_equal(
        owners.groupBy("boss_flag_id", "both_set", "similarity").count(),
        [(7, 10, 1.0, 100_000)],
    )


def test_flags_of_like_frequency_are_not_all_compared(spark, make_tables):
    bits = np.random.default_rng(0).integers(0, 2, (64, 12_000), np.uint8)
    bits[:, 6000] = bits[:, 5]
    bits[np.flatnonzero(bits[:, 5])[:2], 6000] = 0
    data_dir = make_tables(
        saves=[
            make_upload(str(n), event_flags=np.packbits(bits[n]).tobytes())
            for n in range(64)
        ],
        flag_blocks=[{"block": n, "block_slot": n} for n in range(12)],
        entity_rows=[
            {"row_no": n, "kind": "boss", "eventflag_id": n} for n in range(6000)
        ],
    )
    owners = insights.infer_flag_owners(spark, data_dir)
    size = int(bits[:, 5].sum())
    joins = [step for step in iter_plan_nodes(owners) if "Join" in step.nodeName()]
    assert (
        max(step.metrics().apply("numOutputRows").value() for step in joins)
        < 6000**2 / 100
    )
    assert_rows_equal(owners.collect(), [(6000, 5, size - 2, (size - 2) / size)])


def test_only_levels_far_above_the_curve_are_outliers(spark, make_tables):
    rows = [(2, 1, 2.0, False), (20, 100, 20.0, False)] * 10
    rows += [(400, 100, 20.0, True), (1, 100, 20.0, False)]
    uploads = [
        make_upload(str(n), level=row[0], seconds_played=row[1])
        for n, row in enumerate(rows)
    ]
    result = insights.level_outliers(spark, make_tables(saves=uploads))
    assert_rows_equal(result.drop("account_id", "slot"), rows)


def test_no_curve_is_fitted_through_a_single_play_time(spark, make_tables):
    uploads = [make_upload(str(n), level=n, seconds_played=7) for n in (1, 2, 50)]
    result = insights.level_outliers(spark, make_tables(saves=uploads))
    assert_rows_equal(result.select("expected_level", "is_outlier"), [(None, None)] * 3)


@pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir"])
def test_quantiles_are_observed_values_of_nearly_the_right_rank(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    sql = f"""
        SELECT profile.level // 25 * 25, list(profile.seconds_played)
        FROM ({duckdb_sql.build_query("save_slots")})
        SEMI JOIN ({duckdb_sql.build_query("save_history")}) USING (upload_id)
        WHERE profile.level > 0 AND profile.seconds_played IS NOT NULL
        GROUP BY 1
    """
    bands = {band: np.array(values) for band, values in run_sql(data_dir, sql)[1]}
    rows = saves.approx_playtime_quantiles(spark, data_dir).collect()
    assert_rows_equal(
        [row[:2] for row in rows],
        [(band, len(values)) for band, values in bands.items()],
    )
    for band, _, *estimates in rows:
        for q, estimate in zip((0.5, 0.9, 0.99), estimates):
            assert estimate in bands[band]
            assert (bands[band] < estimate).mean() <= q + 0.005 and (
                bands[band] <= estimate
            ).mean() >= q - 0.005


@pytest.mark.parametrize(
    "job",
    [
        dashboard.account_summary,
        dashboard.equipped_hands,
        saves.flatten_slots,
        saves.reconcile_totals,
        saves.deaths_by_waypoint,
    ],
)
def test_reports_that_need_no_bitmap_read_none(spark, small_dir, job):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "9999"}):
        read = " ".join(
            re.findall("ReadSchema: .*", get_physical_plan(job(spark, small_dir)))
        )
    assert "slot_data" in read and "event_flags" not in read


@pytest.mark.parametrize(
    "job",
    [
        dashboard.player_card,
        dashboard.resting_places,
        dashboard.progress_report,
        dashboard.defeated_bosses,
        dashboard.unlocked_ids,
        dashboard.waypoint_checklist,
        saves.progress_rollbacks,
        progress.stream_refresh_dashboard,
        progress.stream_new_unlocks,
    ],
)
def test_whole_bitmaps_are_never_sorted_or_shuffled(
    spark, make_tables, monkeypatch, job
):
    plans, write = [], DataFrameWriter.parquet

    def explained(rows) -> str:
        return spark._jvm.PythonSQLUtils.explainString(
            rows._jdf.queryExecution(), "formatted"
        )

    def record_and_write(writer, *args, **options):
        plans.append(explained(writer._df))
        write(writer, *args, **options)

    data_dir = make_tables(**tiny_game.TABLES)
    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    result = job(spark, data_dir)
    steps = "".join([*plans, explained(result)]).split("\n\n")
    moving = [
        step for step in steps if re.match(r"\s*\(\d+\) \w*(Sort|Exchange)", step)
    ]
    assert moving and not [
        step for step in moving if re.search("event_flags|slot_data", step)
    ]
    shuffles = [
        step for step in iter_plan_nodes(result) if step.nodeName() == "Exchange"
    ]
    assert sum(step.metrics().apply("dataSize").value() for step in shuffles) < 100_000
    if job.__module__ == dashboard.__name__:
        assert (
            len(
                [step for step in steps if re.search("ReadSchema: .*event_flags", step)]
            )
            == 1
        )


def test_only_the_bitmaps_of_the_latest_saves_are_decoded(
    spark, make_tables, monkeypatch
):
    outdated = b"outdated"

    def guarded(bitmap, pieces):
        checked = F.when(
            bitmap == F.lit(outdated), F.raise_error("an earlier save was decoded")
        )
        return checked.otherwise(bitmaps.sparse(bitmap, pieces))

    earlier = {**make_upload(tiny_game.ANN, event_flags=outdated), "upload_id": 99}
    data_dir = make_tables(
        **tiny_game.TABLES | {"saves": [earlier, *tiny_game.TABLES["saves"]]}
    )
    monkeypatch.setattr(save_operators, "sparse", guarded)
    for job in (dashboard.progress_report, insights.uncatalogued_flags):
        assert_matches_reference_sql(job(spark, data_dir), data_dir, job.__name__)


def test_of_a_full_bitmap_only_the_pieces_of_the_catalog_are_kept(spark):
    bits = [3, 511, 8 * tiny_game.LARGE_BYTE_OFFSET, 2**50, None]
    pieces = bitmaps.get_piece_offsets(spark.createDataFrame(zip(bits), "bit bigint"))
    full = spark.createDataFrame(
        [([b"\xff" * (tiny_game.LARGE_BYTE_OFFSET + 1)],)], "flags array<binary>"
    )
    sliced = full.select(
        F.inline(F.transform("flags", lambda one: bitmaps.sparse(one, pieces)))
    )
    kept = [(0, b"\xff" * 64), (tiny_game.LARGE_BYTE_OFFSET, b"\xff")]
    assert_rows_equal(sliced, [(tiny_game.LARGE_BYTE_OFFSET + 1, kept)])
