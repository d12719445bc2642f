"""Old files in streams, and carriage returns in landing files."""

from __future__ import annotations

import gzip
import os
import shutil
import time

from decanter.operators.ingest import annotated_lines, parse_lines
from decanter.plans.ingest_jobs import ensure_tables, new_files
from decanter.plans.warehouse import Warehouse, setting
from decanter.sources import landing
from decanter.sources.landing import read_lines
from decanter.streaming.jobs import consume_changes


def test_a_much_older_file_is_consumed(spark, small_dir, tmp_path):
    changes = tmp_path / "changes"
    changes.mkdir()
    for name, days in (("new", 0), ("old", 30)):
        copy = shutil.copy(f"{small_dir}/pending_changes.parquet", changes / f"{name}.parquet")
        os.utime(copy, (time.time() - days * 86_400,) * 2)
    consume_changes(spark, str(changes), str(tmp_path / "out"), str(tmp_path / "checkpoint"))
    rows = spark.read.parquet(f"{small_dir}/pending_changes.parquet").count()
    assert spark.read.parquet(str(tmp_path / "out")).count() == 2 * rows


def test_only_a_newline_ends_a_line(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(b"head\r\nA\rB\nlast\r\n")
    got = [(r.line_number, r.line) for r in read_lines(spark, str(tmp_path)).orderBy("line_number").collect()]
    assert got == [(1, "head"), (2, "A\rB"), (3, "last")]


def test_lines_are_numbered_where_they_are_read(spark, tmp_path, monkeypatch):
    texts = {"a[1].csv": "h\nx\n\ny", "b c.csv": "h\n", "d.csv": "\n\n", "e.csv": "h\n" + "line\n" * 400}
    for name, text in texts.items():
        (tmp_path / name).write_text(text)
    expected = {(name, i + 1, line) for name, text in texts.items() for i, line in enumerate(text.removesuffix("\n").split("\n"))}

    def read(files=None):
        lines = read_lines(spark, str(tmp_path), "", files)
        return lines, {(r.file_path.strip("/"), r.line_number, r.line) for r in lines.collect()}

    lines, got = read()
    assert got == expected and "Exchange" not in lines._jdf.queryExecution().executedPlan().toString()
    assert read([str(tmp_path / "a[1].csv")])[1] == {line for line in expected if line[0] == "a[1].csv"}
    monkeypatch.setattr(landing, "WHOLE_BYTES", 100)
    with setting(spark, "spark.sql.files.maxPartitionBytes", "300b"):
        assert read()[1] == expected


def test_files_of_known_sizes_read_the_same(spark, tmp_path, monkeypatch):
    for name, lines in {"a.csv": 3, "b[1].csv": 400}.items():
        (tmp_path / name).write_text("line\r\n" * lines)
    small, large = str(tmp_path / "a.csv"), str(tmp_path / "b[1].csv")
    monkeypatch.setattr(landing, "WHOLE_BYTES", 100)
    expected = sorted(map(tuple, read_lines(spark, str(tmp_path)).collect()))
    assert len(expected) == 403
    assert sorted(map(tuple, read_lines(spark, str(tmp_path), None, [small, large], [large]).collect())) == expected
    assert read_lines(spark, str(tmp_path), None, [large], [large]).count() == 400
    assert read_lines(spark, str(tmp_path), None, [small], []).count() == 3


def test_many_folders_are_listed_by_few_tasks(spark, tmp_path):
    for i in range(150):
        (tmp_path / str(i)).mkdir()
        (tmp_path / str(i) / "a.csv").write_text("head\nline\n")
    spark.sparkContext.setJobGroup("listing", "many folders")
    assert read_lines(spark, str(tmp_path)).count() == 300
    tracker = spark.sparkContext.statusTracker()
    stages = [s for job in tracker.getJobIdsForGroup("listing") for s in tracker.getJobInfo(job).stageIds]
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert stages and max(info.numTasks for info in map(tracker.getStageInfo, stages) if info) <= 64


def test_packed_files_and_odd_bytes_read_as_text(spark, tmp_path):
    # Made up for the test: a byte order mark, a byte that is not UTF-8, and a packed copy of the same file.
    text = b"\xef\xbb\xbfhead\nna\xefve, \xc3\xa9t\xc3\xa9\r\n\nlast"
    (tmp_path / "a b+c%20.csv").write_bytes(text)
    (tmp_path / "d.csv.gz").write_bytes(gzip.compress(text))
    files = [str(tmp_path / name) for name in ("a b+c%20.csv", "d.csv.gz")]
    expected = {(os.path.basename(file), i + 1, line) for file in files
                for i, line in enumerate(["\ufeffhead", "na\ufffdve, \xe9t\xe9", "", "last"])}
    for lines in (read_lines(spark, str(tmp_path), ""), read_lines(spark, str(tmp_path), "", files, [])):
        assert sorted((r.file_path.strip("/"), r.line_number, r.line) for r in lines.collect()) == sorted(expected)


def test_small_files_are_read_without_a_job_for_each(spark, tmp_path):
    (tmp_path / "a.csv").write_text("head\nline\n")
    plan = read_lines(spark, str(tmp_path), None, [str(tmp_path / "a.csv")], [])._jdf.queryExecution().executedPlan().toString()
    assert "binaryFile" in plan and "Scan text" not in plan


def test_a_line_is_split_once(spark):
    lines = spark.createDataFrame([("a.csv", 2, "INV-1,2024-01-01")], "file_path string, line_number long, line string")
    for fields in (parse_lines(lines), annotated_lines(lines)):
        assert fields._jdf.queryExecution().optimizedPlan().toString().count("split(") == 1


def test_the_load_history_is_not_broadcast(spark):
    wh = Warehouse.fresh(spark, "history")
    ensure_tables(wh)
    files = new_files(wh, spark.createDataFrame([("a.csv",)], "file_path string"))
    plan = files._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin [file_path" in plan and files.count() == 1
