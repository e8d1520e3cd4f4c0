"""Tests for table storage after interrupted and replayed writes."""

import json

import pytest
from pyspark.sql import functions as F

from plantcast.storage import incremental, keyed, scratch
from plantcast.storage.incremental import IncrementalTable
from plantcast.storage.keyed import KeyedTable
from plantcast.storage.versions import VersionedFolder
from tests.helpers import column_values, table

SCHEMA = "key bigint, value string"


def test_uncommitted_version_is_never_read_or_overwritten(spark, folder):
    versions = VersionedFolder(folder)
    with pytest.raises(FileNotFoundError):
        versions.read()
    versions.replace(spark.range(1))

    def write_then_fail(path: str) -> None:
        spark.range(2).write.parquet(path)
        raise InterruptedError

    with pytest.raises(InterruptedError):
        versions.write(write_then_fail)
    assert versions.resume(lambda: spark.range(9)).count() == 1
    versions.replace(spark.range(3))
    assert versions.read().count() == 3
    assert len(folder.names()) == 3


def test_upsert_is_idempotent_and_rewrites_only_affected_partitions(spark, folder):
    def open_table() -> IncrementalTable:
        return IncrementalTable(folder, SCHEMA, F.col("key") % 2)

    assert open_table().read().count() == 0
    open_table().append("first", table(spark, [(1, "a"), (2, "b"), (3, "c")], SCHEMA))
    open_table().upsert("second", table(spark, [(1, "A"), (5, "E")], SCHEMA), ["key"])
    open_table().upsert("second", table(spark, [(1, "again")], SCHEMA), ["key"])
    open_table().append("first", table(spark, [(2, "again")], SCHEMA))
    assert column_values(open_table().read(), "value", "key") == ["A", "b", "c", "E"]
    assert open_table().partitions(written_by="first") == {0}


def test_replace_is_atomic_and_can_empty_a_partition(spark, folder):
    df = table(spark, [(1, "a"), (2, "b")], SCHEMA)
    target_table = IncrementalTable(folder, SCHEMA, F.col("key") % 2)
    target_table.append("first", df)
    with pytest.raises(Exception, match="stopped"):
        target_table.replace(
            "second",
            df.withColumn("value", F.raise_error("stopped").cast("string")),
            mark="lost",
        )
    assert (target_table.has("second"), target_table.notes) == (False, {})
    target_table.replace("second", df.limit(0), [1], mark="kept")
    assert column_values(target_table.read(), "value") == ["b"]
    assert IncrementalTable(folder, SCHEMA).notes == {"mark": "kept"}


def test_compacting_small_appends_preserves_rows_and_change_ids(
    spark, folder, monkeypatch
):
    monkeypatch.setattr(incremental, "COMPACT_AFTER", 2)
    target_table = IncrementalTable(folder, SCHEMA)
    for batch_id in (0, 1, 2, 0, 3, 4):
        target_table.append(f"batch-{batch_id}", table(spark, [(batch_id, "")], SCHEMA))
    assert column_values(target_table.read(), "key") == [0, 1, 2, 3, 4]
    assert column_values(target_table.read(written_by="batch-4"), "key") == [4]
    # Four appends were compacted in pairs, then the two results were compacted together.
    assert len(target_table.superseded()) == 4 + 2
    assert not any(
        path in file
        for path in target_table.superseded()
        for file in target_table.read().inputFiles()
    )


def test_scope_cleans_up_only_its_own_intermediate_results(spark):
    unscoped_df = scratch.materialize(spark.range(2))
    with scratch.intermediate_scope(spark):
        scoped_folder = scratch.intermediate_folder(spark)
        assert scoped_folder.store(spark.range(1)).count() == 1
    assert not scoped_folder.exists()
    assert unscoped_df.count() == 2


def test_intermediate_results_use_folder_from_session_config(spark, folder):
    assert (
        scratch.shared_folder(spark).uri.removeprefix("file:")
        in scratch.materialize(spark.range(1)).inputFiles()[0]
    )
    other_session = spark.newSession()
    other_session.conf.set(scratch.OUTPUT_SETTING, folder.path)
    assert scratch.job_folder(other_session, "job").path.startswith(
        f"{folder.path}/job-"
    )


def test_cluster_never_falls_back_to_local_folder(spark, monkeypatch):
    monkeypatch.setattr(scratch, "CHECKPOINT_SETTING", "spark.plantcast.unset")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="every executor"):
        scratch.shared_folder(spark)


def test_small_upserts_do_not_rewrite_large_table(spark, folder):
    target_table = KeyedTable(folder, SCHEMA, ["key"])
    target_table.upsert(
        "batch-0",
        spark.range(100_000).selectExpr("id AS key", "sha2(string(id), 256) AS value"),
    )
    sizes = []
    for batch_id in (1, 2, 3):
        updates_df = spark.range(0, 100_000, 1000).selectExpr(
            "id AS key", f"'version {batch_id}' AS value"
        )
        target_table.upsert(
            f"batch-{batch_id}", updates_df, removed=F.col("key") == 1000 * batch_id
        )
        sizes.append(folder.size())
    assert sizes[2] - sizes[0] < sizes[0] / 100
    assert target_table.read().count() == 99_999
    assert (
        column_values(target_table.read(keys=updates_df), "value") == ["version 3"] * 99
    )


def test_manifest_size_and_stale_rows_stay_bounded(
    spark, folder, tmp_path, monkeypatch
):
    monkeypatch.setattr(incremental, "COMPACT_AFTER", 3)
    monkeypatch.setattr(keyed, "MIN_FOLD_BYTES", 0)
    log_table = IncrementalTable(folder / "log", SCHEMA)
    keyed_table = KeyedTable(folder / "latest", SCHEMA, ["key"])
    for batch_id in range(14):
        log_table.append(
            f"batch-{batch_id}",
            batch_df := table(spark, [(batch_id % 2, str(batch_id))], SCHEMA),
        )
        keyed_table.upsert(f"batch-{batch_id}", batch_df)
    assert (log_table.read().count(), column_values(keyed_table.read(), "value")) == (
        14,
        ["12", "13"],
    )
    assert log_table.has("batch-2") and not log_table.has("batch-14")
    for name in ("log", "latest"):
        manifest = json.loads(
            max(tmp_path.glob(f"{name}/manifests/*.json")).read_text()
        )
        assert manifest["changes"] == [] and len(manifest["files"]) <= 4
