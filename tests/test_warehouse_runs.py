"""Several loads, refreshes and edits on one warehouse, in any order and across restarts."""

from __future__ import annotations

import contextlib

from pyspark.sql import functions as F

from decanter.operators.reports import ingest_backlog
from decanter.plans import ingest_jobs as IJ
from decanter.plans import runs
from decanter.plans import table_jobs as TJ
from decanter.plans.warehouse import Warehouse, setting
from decanter.schemas import KEY, SALES_COLUMNS
from decanter.sources import tables
from decanter.streaming import jobs as SJ

AS_OF = "2024-07-01 00:00:00"


def _land(folder, name: str, *keys: str) -> None:
    """A made-up file with one sale line for each key."""
    folder.mkdir(exist_ok=True)
    lines = [",".join(SALES_COLUMNS)] + [f"{k},2024-06-01,1,A SHOP" + "," * (len(SALES_COLUMNS) - 4) for k in keys]
    (folder / name).write_text("\n".join(lines) + "\n")


def _keys(df) -> list:
    return sorted(r[0] or "" for r in df.select(KEY).collect())


def _forget(spark, wh: Warehouse) -> None:
    """Drop the tables from the catalog, as the end of a process without a lasting catalog does."""
    spark.sql(f"DROP DATABASE {wh.database} CASCADE")


def test_refresh_upsert_purge_refresh(spark, small_dir):
    wh = Warehouse.fresh(spark, "t-cycle")
    staging, target = tables.staging(spark, small_dir), tables.target(spark, small_dir)
    TJ.seed_target(wh, target)
    seeded = target.count()
    new = TJ.refresh_target(wh, staging, 7, AS_OF)
    assert new > 0 and wh.read(TJ.TARGET).count() == seeded + new
    no_keys = staging.filter(F.col(KEY).isNull()).count()
    TJ.upsert_target(wh, staging, AS_OF)
    assert wh.read(TJ.TARGET).count() == seeded + new + no_keys
    gone = staging.agg(F.max(KEY)).first()[0]
    TJ.purge_key(wh, gone, (TJ.TARGET,))
    assert gone not in _keys(wh.read(TJ.TARGET))
    left = wh.read(TJ.TARGET).count()
    back = staging.filter(F.col(KEY) == gone).count()
    assert TJ.refresh_target(wh, staging, 3, AS_OF) == back + no_keys
    assert wh.read(TJ.TARGET).count() == left + back + no_keys


def test_a_purge_can_empty_a_run(spark, small_dir):
    wh = Warehouse.fresh(spark, "t-empty-run")
    staging = tables.staging(spark, small_dir).filter(F.col(KEY).isNotNull())
    TJ.seed_target(wh, staging.limit(0).withColumn("created_time", F.col("loaded_at"))
                   .withColumn("updated_time", F.col("loaded_at")))
    key = staging.agg(F.min(KEY)).first()[0]
    TJ.refresh_target(wh, staging.filter(F.col(KEY) == key), 1, AS_OF)
    TJ.purge_key(wh, key, (TJ.TARGET,))
    assert wh.read(TJ.TARGET).count() == 0


def test_gated_refresh_after_a_manual_run_inserts_no_key_again(spark, small_dir, tmp_path):
    wh = Warehouse.fresh(spark, "t-gated")
    staging = tables.staging(spark, small_dir).filter(F.col(KEY).isNotNull())
    TJ.seed_target(wh, tables.target(spark, small_dir))
    TJ.refresh_target(wh, staging, 1, AS_OF)
    rows = _keys(wh.read(TJ.TARGET))
    changes = SJ.file_glob(tables.table_path(small_dir, tables.PENDING_CHANGES))
    for checkpoint in ("a", "b"):
        SJ.gated_refresh(spark, changes, staging, tables.copy_history(spark, small_dir), wh, str(tmp_path / checkpoint), AS_OF)
    assert _keys(wh.read(TJ.TARGET)) == rows
    assert wh.read(TJ.RUN_LOG).count() == 3


def test_loads_of_both_kinds_share_a_warehouse(spark, tmp_path):
    landing, wh = tmp_path / "landing", Warehouse(spark, str(tmp_path / "wh"))
    _land(landing, "a[1].csv", "k1", "k2")
    assert SJ.load_batch(spark, str(landing), wh, AS_OF) == 1
    _land(landing, "b c.csv", "k3")
    SJ.auto_ingest(spark, str(landing), wh, str(tmp_path / "standing"), load_time=AS_OF)
    assert _keys(IJ.staging_rows(wh)) == ["k1", "k2", "k3"]

    _forget(spark, wh)
    wh = Warehouse(spark, str(tmp_path / "wh"))
    _land(landing, "d.csv", "k4")
    assert SJ.load_batch(spark, str(landing), wh, AS_OF) == 1
    SJ.auto_ingest(spark, str(landing), wh, str(tmp_path / "another"), load_time=AS_OF)
    assert _keys(IJ.staging_rows(wh)) == ["k1", "k2", "k3", "k4"]

    history = wh.read(IJ.HISTORY)
    listed = history.select("file_path", F.lit(1).cast("long").alias("size_bytes"))
    assert ingest_backlog(listed, history).first()["pending_files"] == 0


def test_files_load_into_a_target(spark, tmp_path, small_dir):
    landing, wh = tmp_path / "landing", Warehouse(spark, str(tmp_path / "wh"))
    _land(landing, "a.csv", "k1", "k2")
    SJ.load_batch(spark, str(landing), wh, AS_OF)
    TJ.seed_target(wh, tables.target(spark, small_dir).limit(0))
    TJ.upsert_target(wh, wh.read(TJ.STAGING), AS_OF)
    assert _keys(wh.read(TJ.TARGET)) == ["k1", "k2"]
    assert TJ.refresh_target(wh, wh.read(TJ.STAGING), 1, AS_OF) == 0


def test_a_replaced_table_is_found_after_a_restart(spark):
    wh = Warehouse.fresh(spark, "t-restart")
    wh.create("t", spark.range(10).withColumn("part", F.col("id") % 2), partition_by=["part"])
    wh.replace("t", wh.read("t").filter("part = 1"), partition_by=["part"])
    _forget(spark, wh)
    assert Warehouse(spark, wh.root).read("t").count() == 5


def test_rows_of_one_run_are_not_gathered_in_one_task(spark):
    wh = Warehouse.fresh(spark, "t-large-run")
    wh.create("t", spark.range(0, 4000, 1, 4).withColumn(runs.RUN, F.lit(runs.SEED).cast("long")), partition_by=[runs.RUN])
    with setting(spark, "spark.sql.adaptive.enabled", "false"), setting(spark, "spark.sql.files.maxPartitionBytes", "4k"):
        places = runs.rows_of(wh, "t").groupBy(F.spark_partition_id()).count().collect()
    assert len(places) > 1 and sum(r["count"] for r in places) == 4000


def test_a_folded_run_is_sorted(spark):
    wh = Warehouse.fresh(spark, "t-sorted")
    mixed = spark.range(0, 4000, 1, 4).select(((F.col("id") * 7919) % 4000).alias("id"), (F.col("id") % 3).alias(runs.RUN))
    wh.create("t", mixed, partition_by=[runs.RUN])
    runs.finish(wh, [0, 1, 2], "test")
    runs.fold(wh, "t", ["id"], rows_per_run=1500)
    files = wh.read("t").inputFiles()
    assert len(files) == 3 and wh.read("t").count() == 4000
    for file in files:
        ids = [r["id"] for r in spark.read.parquet(file).collect()]
        assert ids == sorted(ids)


def test_waiting_files_are_taken_up_by_one_refresh(spark, tmp_path, small_dir, monkeypatch):
    landing, wh = tmp_path / "landing", Warehouse(spark, str(tmp_path / "wh"))
    TJ.seed_target(wh, tables.target(spark, small_dir).limit(0))
    for name in "abc":
        _land(landing, f"{name}.csv", name)
    monkeypatch.setattr(SJ, "FILES_PER_LOAD", 1)
    SJ.landing_to_summary(spark, str(landing), wh, AS_OF)
    assert _keys(TJ.target_rows(wh)) == ["a", "b", "c"]
    log = runs.log(wh).groupBy("job").count().collect()
    assert {r["job"]: r["count"] for r in log} == {"load": 3, "refresh": 1}


def _files_written(spark, wh: Warehouse, job) -> int:
    """How many tasks write the target in ``job`` if the session asks for one part, no table is broadcast and 16 KB are a large part."""
    limits = {"shuffle.partitions": "1", "autoBroadcastJoinThreshold": "-1", "adaptive.autoBroadcastJoinThreshold": "-1",
              "adaptive.advisoryPartitionSizeInBytes": "16k", "adaptive.coalescePartitions.minPartitionSize": "16k"}
    with contextlib.ExitStack() as stack:
        for name, value in limits.items():
            stack.enter_context(setting(spark, f"spark.sql.{name}", value))
        job()
    return wh.read(TJ.TARGET).filter(F.col(runs.RUN) != runs.SEED).select(F.input_file_name()).distinct().count()


def test_merged_rows_do_not_meet_in_one_task(spark, sf_dir):
    wh = Warehouse.fresh(spark, "t-merged")
    TJ.seed_target(wh, tables.target(spark, sf_dir).limit(100))
    assert _files_written(spark, wh, lambda: TJ.refresh_target(wh, tables.staging(spark, sf_dir), 1, AS_OF)) > 1


def test_filled_rows_do_not_meet_in_one_task(spark, sf_dir):
    wh = Warehouse.fresh(spark, "t-filled")
    TJ.seed_target(wh, tables.target(spark, sf_dir))
    assert _files_written(spark, wh, lambda: TJ.backfill_target(wh, AS_OF)) > 1
