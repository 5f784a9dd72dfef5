import statistics
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests import brute_force
from tests.brute_force import Event, create_shuffled_df, generate_disordered_events
from tests.comparing import assert_rows
from tideline import Session, Sliding, Tumbling, WindowTable
from tideline.functions.aggregates import build_measures
from tideline.runtime.files import SharedPath
from tideline.sinks import commits, shards
from tideline.sinks.aging_table import TieredRollupTable, RetentionTier
from tideline.sinks.commits import CommitLog, IncompatibleStateError
from tideline.sinks.ordered import export_ordered


def open_table(spark, folder, windows, aggregate="avg"):
    return WindowTable(
        spark,
        folder,
        ["key"],
        windows,
        build_measures("value", aggregate),
        shard_ms=5000,
    )


def load_and_get_new_file_extents(folder, table, events_df):
    """Upsert the events and return [min window start, max window end] for each new data file."""
    existing_paths = set(Path(folder).glob("rows/*/*.parquet"))
    table.upsert(events_df, "second")
    new_files = map(
        pq.ParquetFile, set(Path(folder).glob("rows/*/*.parquet")) - existing_paths
    )
    file_contents = (file.read().to_pydict() for file in new_files)
    return [
        [min(columns["window_start_ms"]), max(columns["window_end_ms"])]
        for columns in file_contents
    ]


def list_shard_folders(folder):
    return sorted(
        str(shard.parent.relative_to(folder)) for shard in Path(folder).rglob("shard=*")
    )


def at(spark, *times):
    return create_shuffled_df(
        spark, [Event(0, None, float(time), time) for time in times]
    )


@pytest.mark.parametrize("windows", [Sliding(400, 200), Session(150)], ids=repr)
def test_out_of_order_upserts_match_single_run(spark, folder, finely_split, windows):
    events = generate_disordered_events(31)
    batches = [events[700::2], events[:100], [], events[100:700] + events[701::2]]
    for i, batch in enumerate([*batches, batches[0]]):
        open_table(spark, folder, windows).upsert(
            create_shuffled_df(spark, batch), i % len(batches)
        )
    expected = brute_force.run(events, windows, None).window_rows(statistics.fmean)
    assert_rows(open_table(spark, folder, windows).results(), expected)


def test_upsert_merges_sessions_starting_in_earlier_shards(spark, folder):
    table = open_table(spark, folder, Session(3000), "max")
    table.upsert(at(spark, *range(0, 16_000, 2000), 19_000, 40_000, 60_000), "first")
    table.upsert(at(spark, 16_500, 43_000), "second")
    assert_rows(
        table.changes(),
        [
            (None, 0, 22_000, 10, 19_000.0, 2, "updated"),
            (None, 40_000, 43_000, 1, 40_000.0, 1, "unchanged"),
            (None, 43_000, 46_000, 1, 43_000.0, 0, "inserted"),
            (None, 60_000, 63_000, 1, 60_000.0, 1, "unchanged"),
        ],
    )


def test_upsert_rewrites_only_affected_shards_and_keeps_old_version_readable(
    spark, folder
):
    table = open_table(spark, folder, Tumbling(1000))
    table.upsert(at(spark, 0, 7000), "first")
    assert load_and_get_new_file_extents(folder, table, at(spark, 7500)) == [
        [7000, 8000]
    ]
    assert_rows(table.results(0).select("n"), [(1,), (1,)])


def test_session_upsert_prunes_out_of_range_shards(spark, folder):
    table = open_table(spark, folder, Session(3000))
    table.upsert(at(spark, 4000, 20_000), "first")
    (file,) = Path(folder).glob("rows/shard=*-4/*.parquet")
    file.write_text("corrupted on purpose, so that opening it fails")
    assert load_and_get_new_file_extents(folder, table, at(spark, 6000)) == [
        [4000, 9000]
    ]


def test_shard_with_adjacent_non_overlapping_session_is_not_rewritten(spark, folder):
    table = open_table(spark, folder, Session(3000))
    table.upsert(at(spark, 3000), "first")
    assert load_and_get_new_file_extents(folder, table, at(spark, 6000)) == [
        [6000, 9000]
    ]
    assert pq.read_table(f"{folder}/rows").num_rows == 2


def test_storage_stays_bounded_when_table_is_reopened_for_each_upsert(spark, folder):
    for batch_id in range(4):
        open_table(spark, folder, Tumbling(1000)).upsert(at(spark, 0), batch_id)
    assert list_shard_folders(folder) == ["commits/00000003/replaced", "rows"]
    with pytest.raises(LookupError):
        open_table(spark, folder, Tumbling(1000)).results(1)


def test_replaced_shards_are_deleted_unless_written_by_another_application(
    spark, folder, monkeypatch
):
    with monkeypatch.context() as other_app_patch:
        other_app_patch.setattr(shards, "_own_shards", {})
        other_app_patch.setattr(commits, "_own_commits", {})
        open_table(spark, folder, Tumbling(1000)).upsert(at(spark, 0), 0)
    table = open_table(spark, folder, Tumbling(1000))
    for batch_id in 1, 2, 3:
        table.upsert(at(spark, 0), batch_id)
    assert list_shard_folders(folder) == [
        *(f"commits/0000000{n}/replaced" for n in (1, 3)),
        "rows",
    ]


@pytest.mark.parametrize("n_renames", [0, 1, 3])
def test_recovers_from_crash_between_commit_and_last_rename(
    spark, folder, monkeypatch, n_renames
):
    original_move_to = SharedPath.move_to
    allowed_renames = iter(range(n_renames))

    def move_or_fail(path, target):
        if "shard=" in path.path and next(allowed_renames, None) is None:
            raise OSError("stopped")
        return original_move_to(path, target)

    open_table(spark, folder, Tumbling(1000)).upsert(at(spark, 0, 7000), "first")
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(SharedPath, "move_to", move_or_fail)
        open_table(spark, folder, Tumbling(1000)).upsert(at(spark, 0, 7000), "second")
    table = open_table(spark, folder, Tumbling(1000))
    table.upsert(at(spark, 0, 7000), "second")
    assert_rows(table.results().select("n"), [(2,), (2,)])
    assert_rows(table.results(0).select("n"), [(1,), (1,)])


def test_old_rows_roll_up_into_coarser_tiers_and_their_files_are_deleted(spark, folder):
    tiers = [RetentionTier("fine", 10, 100), RetentionTier("coarse", 100, 300)]
    table = TieredRollupTable(
        spark, folder, [], tiers, build_measures("value"), clock="seq"
    )

    def upsert_and_read(now, *times):
        table.upsert(
            create_shuffled_df(spark, [Event(now, None, 1.0, time) for time in times]),
            now,
        )
        return table.results()

    assert_rows(upsert_and_read(0), [])
    expected = [("fine", 0, 10, 1), ("fine", 10, 20, 1), ("coarse", -100, 0, 1)]
    assert_rows(upsert_and_read(199, 0, 10, -1), expected)
    assert_rows(upsert_and_read(199, 0, 10, -1), expected)
    assert_rows(
        upsert_and_read(300, 99, -500),
        [("coarse", 0, 100, 3), ("older", None, None, 2)],
    )
    assert list_shard_folders(folder) == ["rows", "rows"]


def test_opening_long_commit_log_reads_one_constant_size_commit(
    spark, folder, monkeypatch
):
    log = CommitLog(spark, folder, {})
    versions_read = []
    for batch_id in range(300):
        log.commit(batch_id)
    original_at = CommitLog.at
    monkeypatch.setattr(
        CommitLog, "at", lambda self, n: versions_read.append(n) or original_at(self, n)
    )
    reopened = CommitLog(spark, folder, {})
    assert all(map(reopened.has, range(300))) and not any(
        map(reopened.has, (-1, 300, "0"))
    )
    assert (
        versions_read == [299]
        and len(str(reopened.latest)) < len(str(original_at(log, 0))) + 10
    )


def test_crash_before_commit_leaves_table_unchanged(spark, folder, monkeypatch):
    def crash(*_, **__):
        raise OSError("stopped")

    open_table(spark, folder, Tumbling(1000)).upsert(at(spark, 0), "first")
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(CommitLog, "commit", crash)
        open_table(spark, folder, Tumbling(1000)).upsert(at(spark, 10), "second")
    table = open_table(spark, folder, Tumbling(1000))
    assert_rows(table.results(), [(None, 0, 1000, 1, 0.0)])
    table.upsert(at(spark, 10), "second")
    assert_rows(table.results(), [(None, 0, 1000, 2, 5.0)])


def test_reopening_table_with_incompatible_config_raises(spark, folder):
    open_table(spark, folder, Tumbling(1000)).upsert(at(spark), "nothing")
    assert_rows(open_table(spark, folder, Tumbling(1000)).results(), [])
    with pytest.raises(IncompatibleStateError):
        open_table(spark, folder, Tumbling(2000))
    with pytest.raises(IncompatibleStateError):
        open_table(spark, folder, Tumbling(1000), "sum")


def test_concurrent_writer_cannot_overwrite_commit(spark, folder):
    first_writer = CommitLog(spark, folder, {})
    second_writer = CommitLog(spark, folder, {})
    first_writer.commit("a")
    with pytest.raises(FileExistsError):
        second_writer.commit("b")


def test_exported_rows_are_in_byte_order_across_files_sorted_by_name(
    spark, folder, finely_split
):
    keys = [None, "", " a", "Z", "a", "é", "é", "～", "\U0001f695"]
    rows = [(key, start) for key in keys for start in (-1000, 0, 20, 1000)]
    df = create_shuffled_df(spark, rows, "key string, start bigint")
    numbered_df = export_ordered(df, ["key", "start"], folder)
    assert_rows(
        numbered_df, [(*row, row_number) for row_number, row in enumerate(rows, 1)]
    )
    files = sorted(Path(folder).glob("*.parquet"))
    assert len(files) > 1
    written_rows = [
        tuple(row.values()) for file in files for row in pq.read_table(file).to_pylist()
    ]
    assert written_rows == rows
