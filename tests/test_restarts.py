"""Loads, refreshes and edits that stop half-way, are repeated, or replace each other's rows."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from decanter.plans import ingest_jobs as IJ
from decanter.plans import runs
from decanter.plans import table_jobs as TJ
from decanter.plans.warehouse import Warehouse
from decanter.schemas import KEY, SALES_COLUMNS
from decanter.sources import tables
from decanter.streaming import jobs as SJ

AS_OF = "2024-07-01 00:00:00"
LINE = ("k9", "2024-06-01", "1", "A SHOP") + (None,) * (len(SALES_COLUMNS) - 4)


def _land(folder, name: str, *starts: str, modified: int | None = None) -> None:
    """A made-up file with one sale line for each start, filled up with empty fields."""
    folder.mkdir(exist_ok=True)
    lines = [",".join(SALES_COLUMNS)] + [s + "," * (len(SALES_COLUMNS) - 1 - s.count(",")) for s in starts]
    (folder / name).write_text("\n".join(lines) + "\n")
    if modified:
        os.utime(folder / name, (modified, modified))


def _keys(rows) -> list:
    return sorted(r[0] or "" for r in rows.select(KEY).collect())


def _everything(wh: Warehouse) -> dict:
    """The rows of every table that count."""
    frames = {
        "staging": IJ.staging_rows(wh), "target": TJ.target_rows(wh), "summary": wh.read(TJ.SUMMARY),
        "consumed": TJ.consumed_rows(wh).drop(TJ.BATCH), "history": IJ.load_history(wh), "pending": TJ.pending_changes(wh),
        "quarantine": runs.rows_of(wh, IJ.QUARANTINE).drop(runs.RUN), "digest": wh.read(TJ.DIGEST),
        "counts": TJ.run_log(wh).select("rows_inserted"),
    }
    return {name: Counter(map(tuple, df.collect())) for name, df in frames.items()}


class Stopped(RuntimeError):
    """Raised by the test in place of a lost process."""


def test_a_run_that_stops_after_any_write_ends_the_same(spark, tmp_path, small_dir, monkeypatch):
    landing = tmp_path / "landing"
    _land(landing, "a.csv", "k1,2024-06-01", "k2,no date", ",2024-06-01")
    writes = 0

    def run(stop_after: int | None) -> dict:
        nonlocal writes
        wh = Warehouse(spark, str(tmp_path / f"wh-{stop_after}"))
        TJ.seed_target(wh, tables.target(spark, small_dir).limit(0))
        writes = 0
        with monkeypatch.context() as patch:
            for name in ("append", "replace"):
                write = getattr(Warehouse, name)

                def stopping(self, *args, _write=write, **kwargs):
                    nonlocal writes
                    result = _write(self, *args, **kwargs)
                    writes += 1
                    if writes == stop_after:
                        raise Stopped
                    return result

                patch.setattr(Warehouse, name, stopping)
            if stop_after is None:
                SJ.landing_to_summary(spark, str(landing), wh, AS_OF)
            else:
                with pytest.raises(Exception, match="Stopped"):
                    SJ.landing_to_summary(spark, str(landing), wh, AS_OF)
        if stop_after is not None:
            SJ.landing_to_summary(spark, str(landing), wh, AS_OF)
        return _everything(wh)

    expected, total = run(None), writes
    assert sum(expected["target"].values()) == 2 and not expected["pending"] and total >= 9
    for stop_after in range(1, total + 1):
        assert run(stop_after) == expected, stop_after


def test_a_load_that_stopped_leaves_its_file_to_another(spark, tmp_path, monkeypatch):
    landing, wh = tmp_path / "landing", Warehouse(spark, str(tmp_path / "wh"))
    _land(landing, "a.csv", "k1", "k2")
    with monkeypatch.context() as patch:
        patch.setattr(runs, "finish", lambda *args, **kwargs: 1 / 0)
        with pytest.raises(Exception, match="ZeroDivisionError"):
            SJ.auto_ingest(spark, str(landing), wh, str(tmp_path / "standing"), load_time=AS_OF)
    assert _keys(IJ.staging_rows(wh)) == []
    assert SJ.load_batch(spark, str(landing), wh, AS_OF) == 1
    SJ.auto_ingest(spark, str(landing), wh, str(tmp_path / "standing"), load_time=AS_OF)
    assert _keys(IJ.staging_rows(wh)) == ["k1", "k2"]


def test_outcomes_without_a_load_do_not_stop_the_load(spark, tmp_path):
    landing, wh = tmp_path / "landing", Warehouse(spark, str(tmp_path / "wh"))
    _land(landing, "a.csv", "k1", "k2,bad")
    for _ in range(2):
        assert IJ.record_load_history(spark, str(landing), wh, AS_OF).count() == 1
        assert IJ.quarantine_bad_lines(spark, str(landing), wh).count() == 1
    SJ.load_batch(spark, str(landing), wh, AS_OF)
    assert _keys(IJ.staging_rows(wh)) == ["k1"]


def test_a_load_can_go_to_another_table(spark, tmp_path, small_dir):
    landing, wh = tmp_path / "landing", Warehouse(spark, str(tmp_path / "wh"))
    _land(landing, "a.csv", "k1")
    TJ.seed_target(wh, tables.target(spark, small_dir).limit(0))
    for destination in (TJ.TARGET, TJ.STAGING):
        SJ.auto_ingest(spark, str(landing), wh, str(tmp_path / destination), load_time=AS_OF, destination=destination)
    assert _keys(TJ.target_rows(wh)) == _keys(IJ.staging_rows(wh)) == ["k1"]
    assert TJ.target_rows(wh).filter("created_time = updated_time").count() == 1


def test_a_replayed_refresh_changes_nothing_whatever_came_between(spark, small_dir):
    wh, staging = Warehouse.fresh(spark, "t-replay"), tables.staging(spark, small_dir)
    TJ.seed_target(wh, tables.target(spark, small_dir))
    count = TJ.refresh_target(wh, staging, 1, AS_OF)
    TJ.upsert_target(wh, staging, AS_OF)
    rows = TJ.target_rows(wh).count()
    assert TJ.refresh_target(wh, staging, 1, AS_OF) == count and TJ.target_rows(wh).count() == rows
    TJ.compact_target(wh, dt.datetime.now(), dt.timedelta(days=1))
    assert TJ.refresh_target(wh, staging, 1, AS_OF) == count and TJ.target_rows(wh).count() == rows


def test_edits_net_out_until_they_are_consumed(spark, tmp_path, small_dir):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    start = tables.staging(spark, small_dir)
    TJ.seed_staging(wh, start)
    TJ.seed_target(wh, tables.target(spark, small_dir))
    TJ.add_lines(wh, [LINE, LINE, ("k8", *LINE[1:])], AS_OF)
    TJ.purge_key(wh, "k8", (TJ.STAGING,))
    old = start.agg(F.min(KEY)).first()[0]
    TJ.purge_key(wh, old, (TJ.STAGING,))
    changes = TJ.pending_changes(wh)
    assert Counter((r["change_action"], r[KEY]) for r in changes.collect()) == {
        ("INSERT", "k9"): 2, ("DELETE", old): start.filter(F.col(KEY) == old).count()}
    deleted, inserted = (changes.filter(f"change_action = '{a}'").drop("change_action") for a in ("DELETE", "INSERT"))
    after = IJ.staging_rows(wh).select(*SALES_COLUMNS)
    rebuilt = start.select(*SALES_COLUMNS).exceptAll(deleted).unionAll(inserted)
    assert rebuilt.exceptAll(after).count() == after.exceptAll(rebuilt).count() == 0
    assert TJ.refresh_if_changed(wh, 1, AS_OF) is not None and TJ.pending_changes(wh).count() == 0
    TJ.add_lines(wh, [LINE], AS_OF)
    TJ.purge_key(wh, "k9", (TJ.STAGING,))
    assert {r["change_action"] for r in TJ.pending_changes(wh).collect()} == {"DELETE"}


def test_folding_leaves_few_files_and_a_purge_rewrites_few(spark, small_dir):
    wh, target = Warehouse.fresh(spark, "t-fold"), tables.target(spark, small_dir)
    TJ.seed_target(wh, target.limit(0))
    for run_id in range(4):
        TJ.refresh_target(wh, tables.staging(spark, small_dir).filter(F.crc32(F.col(KEY)) % 4 == run_id), run_id, AS_OF)
    rows, before = Counter(map(tuple, TJ.target_rows(wh).collect())), set(wh.read(TJ.TARGET).inputFiles())
    runs.fold(wh, TJ.TARGET, [KEY, "date"], rows_per_run=400)
    folded = set(wh.read(TJ.TARGET).inputFiles())
    assert Counter(map(tuple, TJ.target_rows(wh).collect())) == rows and 1 < len(folded) < len(before)

    gone = target.agg(F.max(KEY)).first()[0]
    TJ.purge_key(wh, gone, (TJ.TARGET,))
    assert len(folded - set(wh.read(TJ.TARGET).inputFiles())) == 1
    assert Counter(map(tuple, TJ.target_rows(wh).collect())) == Counter({r: n for r, n in rows.items() if r[0] != gone})

    old = {r["path"] for r in wh.superseded_versions(dt.datetime.now() + dt.timedelta(days=1)).collect()}
    assert wh.remove_versions(dt.datetime(2000, 1, 1)) == []
    assert set(wh.remove_versions(dt.datetime.now() + dt.timedelta(days=1))) == old and not any(map(os.path.exists, old))
    assert sum(rows.values()) - rows_of_key(rows, gone) == TJ.target_rows(wh).count()


def rows_of_key(rows: Counter, key: str) -> int:
    return sum(n for row, n in rows.items() if row[0] == key)


def test_quarantined_lines_are_replayed_once(spark, tmp_path):
    first, second, wh = tmp_path / "first", tmp_path / "second", Warehouse(spark, str(tmp_path / "wh"))
    _land(first, "a.csv", "k1", "k2,bad", "k3,bad", "k4,bad")
    _land(first, "b.csv", "k5,bad")
    _land(second, "a.csv", "changed", "k2,2024-06-01", "k3,still bad")
    _land(second, "c.csv", "k6")
    root = "gs://sales"
    SJ.load_batch(spark, str(first), wh, AS_OF, root)
    assert _keys(IJ.replay_quarantine(spark, str(second), wh, AS_OF, root)) == ["k2"]
    after = _keys(IJ.staging_rows(wh)), IJ.load_history(wh).count()
    assert after == (["k1", "k2"], 3)
    assert IJ.load_history(wh).filter("rows_parsed = 3 AND rows_loaded = 1 AND status = 'Partially loaded'").count() == 1
    assert IJ.replay_quarantine(spark, str(second), wh, AS_OF, root).count() == 0
    assert (_keys(IJ.staging_rows(wh)), IJ.load_history(wh).count()) == after
    left = {(r["source_file"], r["line_number"]) for r in runs.rows_of(wh, IJ.QUARANTINE).collect()}
    assert left == {(f"{root}/a.csv", 4), (f"{root}/a.csv", 5), (f"{root}/b.csv", 2)}
    _land(second, "b.csv", "k5,2024-06-01")
    assert _keys(IJ.replay_quarantine(spark, str(second), wh, AS_OF, root)) == ["k5"]


def test_restating_twice_changes_nothing(spark, small_dir):
    wh, staging = Warehouse.fresh(spark, "t-restate"), tables.staging(spark, small_dir)
    TJ.seed_target(wh, tables.target(spark, small_dir))
    first = TJ.restate_target(wh, staging, AS_OF)
    changed = first.filter("NOT published_sales <=> restated_sales").count()
    rows = Counter(map(tuple, TJ.target_rows(wh).collect()))
    assert changed > 0
    again = TJ.restate_target(wh, staging, "2025-01-01 00:00:00")
    assert again.filter("abs(published_sales - restated_sales) > 0.001").count() == 0
    assert Counter(map(tuple, TJ.target_rows(wh).collect())) == rows
