"""Expiry deletes replaced rows, keeps current rows, and only reports folders from other runs."""

import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from hireloom.cli import main
from hireloom.plans import storage, storage_sql
from hireloom.sources import expiry, filesystem
from hireloom.sources.expiry import IncompleteCleanupError
from hireloom.sources.schemas import CANDIDATES, EXPIRY_REPORT, Table
from hireloom.sources.tables import (
    publish_table,
    read_table,
    writable_copy,
    write_table,
)
from hireloom.streaming.live_table import LiveTable
from tests.support import (
    assert_same_records,
    reset_run_state,
    add_source_file,
    make_df,
    write_parquet_file,
    records,
    sql_records,
    collect_tuples,
)

PETS = Table("pets", "id bigint", key=("id",))


def make_pet_df(spark, key):
    return spark.range(key, key + 1, numPartitions=1)


def read_ids_on_disk(folder):
    files = (
        file for file in Path(folder).rglob("part-*.parquet") if "pets" in str(file)
    )
    return sorted(
        key for file in files for key in pq.read_table(file).to_pydict().get("id", [])
    )


@pytest.mark.parametrize("store", [write_table, publish_table])
def test_refresh_expires_replaced_rows_only_on_success(spark, tmp_path, store):
    for key in (1, 2):
        store(make_pet_df(spark, key), str(tmp_path), PETS)
    assert sorted(
        collect_tuples(expiry.read_all_rows_on_disk(spark, str(tmp_path), PETS))
    ) == [(1,), (2,)]
    assert collect_tuples(
        store(make_pet_df(spark, 3), str(tmp_path), PETS, expire=True)
    ) == [(3,)]
    failing_df = make_pet_df(spark, 4).withColumn("id", F.raise_error("stopped"))
    with pytest.raises(PySparkException):
        store(failing_df, str(tmp_path), PETS, expire=True)
    assert read_ids_on_disk(tmp_path) == [3]
    assert collect_tuples(read_table(spark, str(tmp_path), PETS)) == [(3,)]


def test_expiry_resumes_after_failure_and_reports_freed_space(
    spark, tmp_path, monkeypatch
):
    folder = str(tmp_path)
    for key in range(4):
        write_table(make_pet_df(spark, key), folder, PETS)
    assert storage.list_replaced_tables(spark, folder, keep=1).count() == 2
    _, *older_versions = records(storage.list_replaced_tables(spark, folder))

    def remove_then_fail(spark, path, remove=filesystem.remove_if_own):
        remove(spark, path)
        raise OSError("the machine went down")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(filesystem, "remove_if_own", remove_then_fail)
        storage.expire_replaced_tables(spark, folder)
    assert collect_tuples(read_table(spark, folder, PETS)) == [(3,)]
    freed = [
        sum(version[metric] for version in older_versions)
        for metric in ("files", "bytes")
    ]
    assert collect_tuples(storage.expire_replaced_tables(spark, folder)) == [
        ("pets", *freed, [])
    ]
    assert collect_tuples(storage.expire_replaced_tables(spark, folder)) == [
        ("pets", 0, 0, [])
    ]
    assert read_ids_on_disk(tmp_path) == [3]


def test_expiry_preserves_source_files_and_folders_from_other_runs(spark, tmp_path):
    folder = add_source_file(tmp_path, PETS, [{"id": 0}])
    write_table(make_pet_df(spark, 1), folder, PETS)
    (replaced_dir,) = (tmp_path / "pets").iterdir()
    # Simulate the partial output of a killed job, including a deliberately truncated file.
    orphaned_dir = tmp_path / "pets" / "v0000000001-full-0badf00d"
    write_parquet_file(
        orphaned_dir / "_temporary/0/task_1/part-0.parquet", PETS, [{"id": 2}]
    )
    (orphaned_dir / "_temporary/0/task_1/cut-off").write_bytes(b"PAR1 and no more")
    write_parquet_file(
        tmp_path / "pets" / "my notes" / "part-0.parquet", PETS, [{"id": 3}]
    )
    reset_run_state()
    for key in (4, 5):
        write_table(make_pet_df(spark, key), folder, PETS)

    with pytest.raises(IncompleteCleanupError) as exc_info:
        storage.expire_replaced_tables(spark, folder, folder)
    assert exc_info.value.paths == [str(orphaned_dir), str(replaced_dir)]
    report_df = read_table(spark, folder, EXPIRY_REPORT)
    assert collect_tuples(report_df, "remaining_paths") == [(exc_info.value.paths,)]
    assert read_ids_on_disk(tmp_path) == [0, 1, 2, 3, 5]
    assert sorted(
        collect_tuples(expiry.read_all_rows_on_disk(spark, folder, PETS))
    ) == [(1,), (2,), (5,)]

    for path in exc_info.value.paths:
        shutil.rmtree(path)
    storage.expire_replaced_tables(spark, folder, tables=["pets"])
    assert collect_tuples(read_table(spark, folder, PETS)) == [(5,)]


def test_cli_fails_and_prints_remaining_paths(spark, tmp_path, capsys):
    for key in (1, 2):
        write_table(make_pet_df(spark, key), str(tmp_path), PETS)
    reset_run_state()
    with pytest.raises(SystemExit, match="1"):
        main(
            [
                "expire_replaced_tables",
                "--data-dir",
                str(tmp_path),
                "--out-dir",
                str(tmp_path),
            ]
        )
    assert capsys.readouterr().err.splitlines()[-1] == str(
        min((tmp_path / "pets").iterdir())
    )


def test_expiry_preserves_data_published_by_another_process(spark, tmp_path):
    publish_table(make_pet_df(spark, 1), str(tmp_path), PETS)
    shutil.rmtree(tmp_path / "pets.parquet")
    add_source_file(tmp_path, PETS, [{"id": 2}])
    with pytest.raises(IncompleteCleanupError, match="_replaced"):
        publish_table(make_pet_df(spark, 3), str(tmp_path), PETS, expire=True)
    assert read_ids_on_disk(tmp_path) == [2, 3]


def test_publish_rolls_back_when_move_from_staging_fails(spark, tmp_path, monkeypatch):
    def fail_staging_move(spark, source, destination, move=filesystem.move):
        if filesystem.STAGING in source:
            raise OSError("the storage refused")
        move(spark, source, destination)

    publish_table(make_pet_df(spark, 1), str(tmp_path), PETS)
    monkeypatch.setattr(filesystem, "move", fail_staging_move)
    with pytest.raises(OSError, match="refused"):
        publish_table(make_pet_df(spark, 2), str(tmp_path), PETS)
    assert pq.read_table(tmp_path / "pets.parquet").to_pylist() == [{"id": 1}]
    assert read_ids_on_disk(tmp_path) == [1]


def test_expiry_skips_in_progress_writes_and_versions_needed_for_replay(
    spark, tmp_path
):
    live_table = LiveTable(spark, str(tmp_path), PETS)
    for batch_id, write in enumerate(
        [live_table.replace, live_table.replace, live_table.upsert, live_table.replace]
    ):
        write(make_pet_df(spark, batch_id), batch_id)
    with filesystem.new_folder(
        spark, f"{tmp_path}/pets/v0000000004-changes-00"
    ) as path:
        write_parquet_file(f"{path}/part-0.parquet", PETS, [{"id": 4}])
        expiry.require_removed(expiry.expire_table(spark, str(tmp_path), PETS))
    assert read_ids_on_disk(tmp_path) == [1, 2, 3, 4]


def test_refresh_leaves_only_refreshed_rows_on_disk(spark, awkward_dir, tmp_path):
    out_dir = str(tmp_path)
    for table in storage.OWNER_COLUMNS:
        writable_copy(spark, awkward_dir, out_dir, table)
    write_table(make_df(spark, CANDIDATES, [{"id": -77}]), out_dir, CANDIDATES)
    assert ("candidates", "-77", 1) in collect_tuples(
        storage.count_rows_on_disk(spark, out_dir)
    )
    assert_same_records(
        records(storage.refresh_stored_tables(spark, awkward_dir, out_dir)),
        sql_records(awkward_dir, storage_sql.REFRESHED_ROWS_PER_OWNER),
    )
