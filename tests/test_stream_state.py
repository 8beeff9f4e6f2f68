"""Keyed state in Spark's state store, and micro-batch cost. All saves and files are synthetic."""

import os
import random
import struct
import tracemalloc
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameWriter

from questmill.plans import dashboard
from questmill.plans.served_catalogs import get_catalog_provider
from questmill.sources.outputs import OutputFolder
from questmill.sources.tables import SAVE_FILES, SAVES
from questmill.sources.versioned_views import VersionedViews
from questmill.streaming.gates import (
    EventBuffer,
    Gate,
    prefilter_events,
    parcels,
    find_accepted_positions,
)
from questmill.streaming.job import StreamJob
from questmill.streaming.progress import SaveFileWatchJob, watch_save_files
from questmill.streaming.requests import MissingIconDemandJob
from tests import tiny_game
from tests.support import (
    TABLE_NAMES,
    assert_rows_equal,
    read_rows,
    count_records_read,
    get_reference_rows,
    crash_at_call,
    write_rows,
)
from tests.test_native_formats import pack_uint32s, save, text

EVENTS_SCHEMA = (
    "key string, arrival bigint, level bigint, notes array<bigint>, data binary"
)
LEVEL_STRATEGY = st.integers(0, 9) | st.integers(-(2**63), 2**63 - 1)


def passing(events: list[tuple], gap: int) -> list[tuple]:
    """Reference filter: return accepted events with their key's running count and prior payload."""
    accepted_by_key, result = defaultdict(list), []
    for event in sorted(events, key=lambda event: event[1]):
        accepted = accepted_by_key[event[0]]
        if not accepted or event[2] >= accepted[-1][2] + gap:
            result.append(
                (*event, len(accepted) + 1, accepted[-1][3:] if accepted else None)
            )
            accepted.append(event)
    return result


class StatefulFilterJob(StreamJob):
    name, input_schema, arrival_column = "steps", EVENTS_SCHEMA, "arrival"

    def prepare(self, stream_df):
        return Gate("key", "arrival", "level", gap=7).steps(stream_df)

    def apply(self, batch_df, label):
        self.output.publish(label, steps=batch_df)

    def result(self):
        added_columns = (
            "passes bigint, previous struct<notes array<bigint>, data binary>"
        )
        return self.output.read("steps", f"{EVENTS_SCHEMA}, {added_columns}")


@settings(deadline=None)
@given(
    st.lists(st.tuples(st.sampled_from("ab"), LEVEL_STRATEGY)),
    st.integers(1, 4),
    st.randoms(),
)
def test_prefilter_preserves_accepted_events_for_any_partitioning(
    keyed_levels, gap, rng
):
    events = [
        (key, arrival, level)
        for arrival, (key, level) in enumerate([("a", 0), *keyed_levels])
    ]
    shuffled = rng.sample(events * 2, 2 * len(events))
    prefiltered = []
    for partition in (shuffled[::2], shuffled[1::2]):
        batch = pa.record_batch(
            list(map(list, zip(*partition))), ["key", "arrival", "level"]
        )
        prefiltered += [
            tuple(row.values())
            for rows in prefilter_events([batch])
            for row in rows.to_pylist()
        ]
    assert passing(prefiltered, gap) == passing(events, gap)
    key_events = [event for event in events if event[0] == "a"]
    positions = find_accepted_positions(
        np.array([level for *_, level in key_events[1:]], np.int64), 0, gap
    )
    assert [key_events[1 + i] for i in positions] == [
        event[:3] for event in passing(key_events, gap)[1:]
    ]


def test_prefilter_drops_most_events_of_hot_key_with_unordered_levels():
    levels = np.random.default_rng(0).permutation(100_000)
    batch = pa.record_batch(
        {"key": ["hot"] * 100_000, "arrival": range(100_000), "level": levels}
    )
    assert sum(map(len, prefilter_events([batch]))) < 30


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(
            st.sampled_from(["", "a", "é"]), LEVEL_STRATEGY, LEVEL_STRATEGY, st.text()
        ),
        min_size=1,
    )
)
def test_packed_events_round_trip_per_key(events):
    batch = pa.record_batch(
        list(map(list, zip(*events))), ["key", "arrival", "level", "payload"]
    )
    for key, group in parcels(batch).to_pandas().groupby("key"):
        buffer = EventBuffer([group[:1], group[1:]])
        actual = [(key, *buffer.at(index)) for index in range(len(buffer.levels))]
        assert actual == [event for event in events if event[0] == key]


def test_hot_key_with_increasing_levels_uses_few_shuffle_rows_and_little_memory():
    count = 200_000
    payload = '{"path":"icons/icon_00001.png"}'
    events = {"key": ["hot"] * count, "arrival": range(count), "level": range(count)}
    (prefiltered,) = prefilter_events(
        [pa.record_batch(events | {"payload": [payload] * count})]
    )
    packed = parcels(prefiltered).to_pandas()
    assert len(prefiltered) == count and len(packed) < count / 4000
    tracemalloc.start()
    try:
        positions = list(
            find_accepted_positions(EventBuffer([packed]).levels, None, 50_000)
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert positions == [0, 50_000, 100_000, 150_000]
    assert peak_bytes < count * (len(payload) + 50)


def test_large_hot_key_payloads_are_never_all_in_memory():
    count = 5000
    arrow_byte_samples = []
    baseline_bytes = pa.total_allocated_bytes()

    def make_payload(index: int) -> str:
        return f"{index:05d}" * 4000

    def iter_batches():
        for start in range(0, count, 50):
            indices = range(start, start + 50)
            events = {"key": ["hot"] * 50, "arrival": indices, "level": indices}
            yield pa.record_batch(
                events | {"payload": list(map(make_payload, indices))}
            )

    def iter_packed_rows():
        for packed in map(parcels, prefilter_events(iter_batches())):
            arrow_byte_samples.append(pa.total_allocated_bytes() - baseline_bytes)
            yield from (packed[i : i + 1].to_pandas() for i in range(len(packed)))

    tracemalloc.start()
    try:
        buffer = EventBuffer(iter_packed_rows())
        assert all(
            buffer.at(n) == (n, n, make_payload(n)) for n in reversed(range(count))
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes + max(arrow_byte_samples) < count * len(make_payload(0)) / 3
    buffer.close()


def test_replay_does_not_change_shared_session_writer_config(
    spark, out_dir, monkeypatch
):
    conf_values = set()
    original_parquet = DataFrameWriter.parquet

    def record_conf_and_write(writer, *args, **options):
        conf_values.add(spark.conf.get("spark.sql.maxConcurrentOutputFileWriters"))
        original_parquet(writer, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_conf_and_write)
    events = [("a", n, 7 * n, None, None) for n in (0, 9, 1, 8)]
    events_df = spark.createDataFrame(events, EVENTS_SCHEMA).coalesce(1)
    assert_rows_equal(
        StatefulFilterJob(spark, out_dir).replay(events_df), passing(events, 7)
    )
    assert conf_values == {"0"}


def test_stateful_filter_preserves_large_payloads(spark, out_dir):
    rng = random.Random(0)
    events = [("hot", n, 4 * n, [n], rng.randbytes(100_000)) for n in range(80)]
    events_df = spark.createDataFrame(events, EVENTS_SCHEMA)
    assert_rows_equal(
        StatefulFilterJob(spark, out_dir).replay(events_df), passing(events, 7)
    )


@pytest.mark.parametrize("waves", [1, 3])
def test_stateful_filter_matches_reference_implementation(spark, out_dir, waves):
    rng = random.Random(waves)
    level_by_key = defaultdict(lambda: -3000)
    events = []
    for arrival in range(2**60, 2**60 + 30_000):
        key = rng.choice(["hot", "hot", "", str(rng.randrange(20))])
        level_by_key[key] += {"hot": 1 + rng.randrange(4), "": 3}.get(
            key, rng.randrange(21)
        )
        notes = rng.choice([None, [], [None, 2**63 - 1]])
        data = rng.choice([None, b"", b"\xff\0"])
        events.append(
            (
                key,
                arrival,
                level_by_key[key] - rng.choice([0] * 9 + [4, 900]),
                notes,
                data,
            )
        )
    events_df = spark.createDataFrame([*events, *events[::50]], EVENTS_SCHEMA)
    assert_rows_equal(
        StatefulFilterJob(spark, out_dir).replay(events_df, waves), passing(events, 7)
    )
    assert list(Path(out_dir).glob("steps/checkpoint/state/0/*/*.changelog"))


def test_icon_demand_batch_cost_is_independent_of_state_size(spark, tmp_path):
    job = MissingIconDemandJob(
        spark, str(tmp_path / "out"), spark.sql("SELECT 'stored' AS path")
    )
    landing_dir = str(tmp_path / "landing")

    def run_batch(start_id: int, count: int) -> tuple[int, int]:
        """Run a batch and return the rows read and the bytes added to the output and state."""
        existing_files = set(tmp_path.glob("out/**/*"))
        spark.range(start_id, start_id + count).selectExpr(
            "id request_id",
            "timestamp_seconds(0) requested_at",
            "id icon_id",
            "string(id) path",
        ).write.parquet(landing_dir, mode="append")
        (query := job.start(landing_dir)).awaitTermination()
        new_files = set(tmp_path.glob("out/**/*")) - existing_files
        data_files = [
            file for file in new_files if file.suffix in (".parquet", ".changelog")
        ]
        return count_records_read(spark, query.runId), sum(
            file.stat().st_size for file in data_files
        )

    first_cost = run_batch(1 << 20, 1000)
    _ = run_batch(2 << 20, 1_000_000)
    last_cost = run_batch(3 << 20, 1000)
    assert last_cost[0] == first_cost[0] > 0 and last_cost[1] == pytest.approx(
        first_cost[1], rel=0.02
    )
    assert job.result().count() == 1_002_000


def test_higher_version_replaces_all_rows_for_key_across_compaction(spark, out_dir):
    schema = "key string, version bigint"
    view_schema = "item int, key string, version bigint"
    table = VersionedViews(
        OutputFolder(spark, out_dir), "key", schema, {"items": view_schema}
    )

    def upsert(rows: list[tuple], items: list[tuple]) -> None:
        rows = spark.createDataFrame(rows, schema)
        items = spark.createDataFrame(items, view_schema)
        table.upsert("batch", rows, items=items)

    upsert(
        [("a", 1), ("b", 1), ("c", 1)],
        [(1, "a", 1), (2, "a", 1), (3, "b", 1), (4, "c", 1)],
    )
    upsert([("a", 2)], [])
    table.compact()
    upsert([("b", 3)], [(5, "b", 3)])
    assert_rows_equal(table.read(), [("a", 2), ("b", 3), ("c", 1)])
    assert_rows_equal(table.view("items"), [(5, "b", 3), (4, "c", 1)])
    assert table.changes().count() == 5


def build_raw_save(account_id: int, *bitmaps: bytes) -> bytes:
    """Build a save file with one slot per bitmap, each holding one axe and one spell."""
    fields = pack_uint32s(
        *range(21), *[110000] * 3, 1007, *[110000] * 2, *[2**32 - 1] * 4, 1, 7
    )
    content = save(
        *(
            (text("Ann"), fields + pack_uint32s(len(bitmap)) + bitmap)
            for bitmap in bitmaps
        )
    )
    return content[:8] + struct.pack("<Q", account_id) + content[16:]


def test_raw_saves_propagate_to_views_and_reports_across_restart(
    spark, make_tables, tmp_path
):
    data_dir = make_tables(**tiny_game.TABLES)
    out_dir = str(tmp_path / "out")
    large_bitmap = b"\x80\0\x80".ljust(tiny_game.LARGE_BYTE_OFFSET, b"\0") + b"\x80"
    files = tiny_game.table(
        "file_id modified content",
        (tiny_game.at(10), build_raw_save(1, b"\x80")),
        (tiny_game.at(10), build_raw_save(2, b"\x80")),
        (tiny_game.at(30), build_raw_save(1, b"\xff")[:-1]),
        (tiny_game.at(20), build_raw_save(1, large_bitmap)),
        (tiny_game.at(20), build_raw_save(1, b"")),
        (tiny_game.at(11), build_raw_save(2)),
    )
    job = SaveFileWatchJob(
        spark, out_dir, get_catalog_provider(spark, data_dir, None), "engus"
    )
    (landing_dir := tmp_path / "landing").mkdir()
    write_rows(landing_dir / "0.parquet", files[:2], SAVE_FILES)
    job.start(str(landing_dir)).awaitTermination()
    write_rows(landing_dir / "1.parquet", files[1:], SAVE_FILES)
    with pytest.MonkeyPatch.context() as patch, pytest.raises(StreamingQueryException):
        crash_at_call(patch, job.accounts, "refresh", 1)
        job.start(str(landing_dir)).awaitTermination()
    job.start(str(landing_dir)).awaitTermination()

    base_timestamp = int(tiny_game.at(0).timestamp())
    card = 0, "Ann#1", 9, 0.0, 0, 2, 1, 2
    expected = [
        ("1", 3, base_timestamp + 20, 2, *card, ["Axe", "Spark"], [5016], 2),
        ("2", 5, base_timestamp + 11, 2, *[None] * len(card), [], [], 0),
    ]
    assert_rows_equal(job.result(), expected)
    assert_rows_equal(
        job.files.quarantine().select("upload_id", "problem"), [(2, "cut_short")]
    )
    assert_rows_equal(job.files.saves().select("upload_id"), zip([0, 1, 3, 4, 5]))
    cards = dashboard.player_card(
        spark, f"{out_dir}/watch_save_files/parsed,{data_dir}"
    )
    assert_rows_equal(cards, job.accounts.view("profile"))


def test_watch_save_files_matches_reference_reports_on_parsed_saves(
    spark, small_dir, make_tables, out_dir
):
    results = watch_save_files(spark, small_dir, out_dir).collect()
    parsed_saves = OutputFolder(spark, f"{out_dir}/watch_save_files/parsed").read(
        "saves", SAVES
    )
    tables = {name: read_rows(small_dir, name) for name in TABLE_NAMES}
    data_dir = make_tables(**tables | {"saves": parsed_saves.toArrow().to_pylist()})
    summaries = [
        (*row[:3], *row[4:7], row.bosses, row.waypoints, len(row.equipment), row.places)
        for row in results
    ]
    assert results
    assert_rows_equal(
        summaries, get_reference_rows(data_dir, "stream_refresh_dashboard")
    )
    expected_loads = [
        (row[0], row[-1]) for row in get_reference_rows(data_dir, "stream_latest_save")
    ]
    assert_rows_equal([(row.account_id, row.loads) for row in results], expected_loads)
    expected_bosses = [
        row[:2] for row in get_reference_rows(data_dir, "defeated_bosses")
    ]
    assert_rows_equal(
        [(row.account_id, boss_id) for row in results for boss_id in row.boss_ids],
        expected_bosses,
    )
