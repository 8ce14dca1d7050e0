"""Repair of incrementally loaded metrics, and what a second build changed."""

from __future__ import annotations

import pytest

from builders import day, frame, rows_of, snapshot
from shortsight.operators.state import PartitionedTable
from shortsight.plans import changes, metrics

EARLY = [snapshot("a", "2026-02-10 10:00:00", 1), snapshot("a", "2026-02-11 10:00:00", 2),
         snapshot("a", "2026-02-11 10:00:00", 2), snapshot("b", "2026-02-12 10:00:00", 5)]
LATE = [snapshot("b", "2026-02-13 10:00:00", 9, snapshot_date=day("2026-02-10")),
        snapshot("b", "2026-02-13 10:00:00", 9, snapshot_date=None)]


def full(spark, rows):
    return metrics.daily_metrics(frame(spark, "video_snapshots", rows))


def contents(df):
    return sorted(map(str, df.collect()))


@pytest.fixture
def table(spark, tmp_path):
    stored = PartitionedTable(spark, f"{tmp_path}/table", "snapshot_date", metrics.METRICS_SCHEMA)
    stored.replace(full(spark, EARLY))
    return stored


def test_repair_replaces_the_days_that_differ(spark, table, tmp_path):
    snaps = frame(spark, "video_snapshots", EARLY + LATE + EARLY[1:2])
    report = {r["snapshot_date"]: (r["stored_rows"], r["source_rows"], r["missing_rows"], r["surplus_rows"])
              for r in rows_of(metrics.repair_metrics(table, snaps, f"{tmp_path}/staging"))}
    assert report == {day("2026-02-10"): (1, 2, 1, 0), day("2026-02-11"): (2, 3, 1, 0), None: (0, 1, 1, 0)}
    assert contents(table.read()) == contents(metrics.daily_metrics(snaps))
    assert metrics.repair_metrics(table, snaps, f"{tmp_path}/staging").count() == 0


def test_repair_removes_days_that_the_source_lost(spark, table, tmp_path):
    snaps = frame(spark, "video_snapshots", EARLY[:1])
    report = rows_of(metrics.repair_metrics(table, snaps, f"{tmp_path}/staging"))
    assert sorted((str(r["snapshot_date"]), r["surplus_rows"]) for r in report) == [("2026-02-11", 2), ("2026-02-12", 1)]
    assert contents(table.read()) == contents(full(spark, EARLY[:1]))


def test_stopped_repair_is_finished_by_the_next(spark, table, tmp_path, monkeypatch):
    snaps = frame(spark, "video_snapshots", EARLY + LATE)
    with monkeypatch.context() as stopped:
        def stop(self, staging):
            raise InterruptedError
        stopped.setattr(PartitionedTable, "replace", stop)
        real, calls = PartitionedTable.recover, []
        stopped.setattr(PartitionedTable, "recover",
                        lambda self, staging: stop(self, staging) if calls else (calls.append(1), real(self, staging)))
        with pytest.raises(InterruptedError):
            metrics.repair_metrics(table, snaps, f"{tmp_path}/staging")
    assert contents(table.read()) == contents(full(spark, EARLY))
    metrics.repair_metrics(table, snaps, f"{tmp_path}/staging")
    assert contents(table.read()) == contents(metrics.daily_metrics(snaps))


def test_key_changes_count_null_keys_and_repeats(spark):
    before = spark.createDataFrame([(1, "a"), (1, "a"), (None, "b"), (2, "c"), (3, "d")], "k int, v string")
    after = spark.createDataFrame([(1, "a"), (None, "x"), (3, "d"), (4, "e"), (5, None)], "k int, v string")
    row = changes.key_changes(changes.key_states(before, ["k"]), changes.key_states(after, ["k"]), ["k"]).first()
    assert row.asDict() == {"previous_keys": 4, "current_keys": 5, "added_keys": 2, "removed_keys": 1, "changed_keys": 2}


def test_second_build_continues_and_a_rerun_gives_the_same(spark, sf0001, tmp_path):
    report = {r["mart_name"]: r for r in rows_of(changes.run_build_changes(spark, sf0001, state_dir=f"{tmp_path}/s"))}
    assert set(report) == set(changes.MART_KEYS)
    for r in report.values():
        assert r["current_keys"] == r["previous_keys"] + r["added_keys"] - r["removed_keys"]
    assert report["video_history"]["removed_keys"] == report["video_daily_metrics"]["removed_keys"] == 0
    assert sum(r["added_keys"] for r in report.values()) > 0
    assert spark.read.parquet(f"{tmp_path}/s/checks/build=1").count() > 5
    again = changes.run_build_changes(spark, sf0001, state_dir=f"{tmp_path}/s")
    assert {r["mart_name"]: r for r in rows_of(again)} == report


def test_undated_snapshot_counts_as_the_latest(spark):
    from shortsight.operators.dedup import latest_with_count

    rows = spark.createDataFrame([("y", day("2026-01-01"), 7), ("y", None, 99), ("z", day("2026-01-01"), None),
                                  ("z", day("2025-01-01"), 3)], "video_id string, snapshot_date date, views int")
    found = latest_with_count(rows, ["video_id"], "snapshot_date", "views", tiebreak=["views"])
    assert {r["video_id"]: (r["views"], r["row_count"]) for r in rows_of(found)} == {"y": (99, 2), "z": (None, 2)}


def test_key_changes_see_copies_and_null_keys(spark):
    def states(rows):
        return changes.key_states(spark.createDataFrame(rows, "k string, v int"), ["k"])

    old = states([("same", 1), ("same", 2), ("copied", 1), (None, 1), ("gone", 1), ("moved", 1)])
    assert "Exchange" not in old._jdf.queryExecution().executedPlan().toString()
    new = states([("same", 2), ("same", 1), ("copied", 1), ("copied", 1), (None, 2), ("new", 1), ("moved", 2)])
    assert changes.key_changes(old, new, ["k"]).first().asDict() == {
        "previous_keys": 5, "current_keys": 5, "added_keys": 1, "removed_keys": 1, "changed_keys": 3}
