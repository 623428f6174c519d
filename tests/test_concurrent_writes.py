"""Check that table writes are atomic under failures and concurrent writers."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from hireloom.sources import expiry, filesystem
from hireloom.sources.schemas import Table
from hireloom.sources.tables import ConcurrentWriteError, read_table, write_table
from tests.support import write_parquet_file, collect_tuples

PETS = Table("pets", "id bigint", key=("id",))


def write_ids(spark, folder, id_range, mode="replace", **options):
    return write_table(
        spark.range(id_range.start, id_range.stop), str(folder), PETS, mode, **options
    )


def collect_ids(df):
    return sorted(key for (key,) in collect_tuples(df))


def read_current_ids(spark, folder):
    return collect_ids(read_table(spark, str(folder), PETS))


def read_ids_on_disk(spark, folder):
    return collect_ids(expiry.read_all_rows_on_disk(spark, str(folder), PETS))


def patch_post_write_hook(monkeypatch, hook):
    original_write = DataFrameWriter.parquet

    def write_then_run_hook(writer, path):
        monkeypatch.setattr(DataFrameWriter, "parquet", original_write)
        original_write(writer, path)
        hook()

    monkeypatch.setattr(DataFrameWriter, "parquet", write_then_run_hook)


@pytest.mark.parametrize("mode", ["replace", "append"])
def test_written_rows_are_not_visible_before_commit(spark, tmp_path, monkeypatch, mode):
    def assert_unchanged_then_crash():
        assert read_current_ids(spark, tmp_path) == [0]
        raise OSError("the machine went down")

    write_ids(spark, tmp_path, range(1))
    patch_post_write_hook(monkeypatch, assert_unchanged_then_crash)
    with pytest.raises(OSError, match="went down"):
        write_ids(spark, tmp_path, range(1, 9), mode)
    assert read_current_ids(spark, tmp_path) == read_ids_on_disk(spark, tmp_path) == [0]


def test_failed_append_adds_no_rows_and_killed_append_leaves_stale_folder(
    spark, tmp_path
):
    write_ids(spark, tmp_path, range(1))
    failing_df = spark.range(8).withColumn(
        "id", F.when(F.col("id") == 7, F.raise_error("stopped"))
    )
    with pytest.raises(PySparkException):
        write_table(failing_df, str(tmp_path), PETS, "append")
    # Simulate the staging folder left behind by a killed job.
    abandoned_dir = (
        tmp_path / filesystem.STAGING / "20260101T000000-0badf00d-pets.parquet"
    )
    write_parquet_file(abandoned_dir / "part-0.parquet", PETS, [{"id": 9}])
    assert collect_ids(write_ids(spark, tmp_path, range(1, 4), "append")) == [
        0,
        1,
        2,
        3,
    ]
    assert read_ids_on_disk(spark, tmp_path) == [0, 1, 2, 3, 9]
    (stale_folder,) = expiry.find_stale_folders(spark, str(tmp_path), PETS)
    assert (stale_folder.kind, stale_folder.path) == (
        expiry.ABANDONED_WRITE,
        str(abandoned_dir),
    )


@pytest.mark.parametrize("mode", ["replace", "append"])
@pytest.mark.parametrize(
    ("rival_mode", "expected"), [("replace", [5]), ("append", [0, 5])]
)
def test_first_commit_wins_and_concurrent_write_fails(
    spark, tmp_path, monkeypatch, mode, rival_mode, expected
):
    write_ids(spark, tmp_path, range(1))
    patch_post_write_hook(
        monkeypatch, lambda: write_ids(spark, tmp_path, range(5, 6), rival_mode)
    )
    with pytest.raises(ConcurrentWriteError):
        write_ids(spark, tmp_path, range(1, 3), mode)
    assert read_current_ids(spark, tmp_path) == expected
    assert read_ids_on_disk(spark, tmp_path) == [0, 5]


def test_appended_rows_expire_with_their_version_unless_another_run_wrote_them(
    spark, tmp_path, monkeypatch
):
    write_ids(spark, tmp_path, range(1))
    write_ids(spark, tmp_path, range(1, 2), "append")
    write_ids(spark, tmp_path, range(2, 3), expire=True)
    assert read_ids_on_disk(spark, tmp_path) == [2]
    with monkeypatch.context() as other_run_patch:
        other_run_patch.setattr(filesystem, "_finished", set())
        write_ids(spark, tmp_path, range(3, 4), "append")
    with pytest.raises(expiry.IncompleteCleanupError):
        write_ids(spark, tmp_path, range(4, 5), expire=True)
    assert read_ids_on_disk(spark, tmp_path) == [2, 3, 4]
