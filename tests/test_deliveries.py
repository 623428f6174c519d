"""Check that source rows are read exactly once, regardless of file path or modification time."""

import os
import shutil

import pytest
from pyspark.sql import functions as F

from hireloom.operators import joins
from hireloom.sources import deliveries
from hireloom.sources.deliveries import SourceFileChangedError
from hireloom.sources.inbox import ingest_new_files
from hireloom.sources.schemas import Table
from hireloom.sources.tables import (
    read_table,
    writable_copy,
    writable_snapshot,
    write_table,
)
from tests.support import collect_as_map, make_df, write_parquet_file, collect_tuples

PETS = Table("pets", "id bigint, name string", key=("id",))
IDS = Table("ids", "id bigint")


def write_pets_file(folder, path, names_by_id, **options):
    rows = [{"id": key, "name": name} for key, name in names_by_id.items()]
    write_parquet_file(folder / "pets.parquet" / path, PETS, rows, **options)


def read_names_by_id(spark, folder):
    return collect_as_map(read_table(spark, str(folder), PETS), "id", "name")


def uppercase_stored_names(spark, folder):
    df = read_table(spark, str(folder), PETS)
    write_table(df.withColumn("name", F.upper("name")), str(folder), PETS)


def test_source_files_are_read_recursively(spark, tmp_path):
    paths = ["a", "day=2/a", "2026-06/week 1/a+b%20[c].parquet", "_staging/a", ".a"]
    for key, path in enumerate(paths):
        write_pets_file(tmp_path, path, {key: "x"})
    assert read_names_by_id(spark, tmp_path) == {0: "x", 1: "x", 2: "x"}
    uppercase_stored_names(spark, tmp_path)
    for key, path in enumerate(paths[:3], start=10):
        write_pets_file(tmp_path, f"day=3/{path}", {key: "y"})
    assert read_names_by_id(spark, tmp_path) == {
        0: "X",
        1: "X",
        2: "X",
        10: "y",
        11: "y",
        12: "y",
    }


def test_partition_discovery_and_pruning(spark, tmp_path, capsys):
    partition_dirs = {
        1: "name=rex",
        2: "name=a%2Fb c+",
        3: "name=__HIVE_DEFAULT_PARTITION__",
    }
    for key, folder in partition_dirs.items():
        write_parquet_file(
            tmp_path / "pets.parquet" / "day=1" / folder / "a", IDS, [{"id": key}]
        )
    expected = {1: "rex", 2: "a/b c+", 3: None}
    assert read_names_by_id(spark, tmp_path) == expected
    read_table(spark, str(tmp_path), PETS).filter("name = 'rex'").explain()
    assert "PartitionFilters: [isnotnull(name" in capsys.readouterr().out

    write_pets_file(tmp_path, "loose", {4: "tom"})
    assert read_names_by_id(spark, tmp_path) == expected | {4: "tom"}
    write_table(make_df(spark, PETS, []), str(tmp_path), PETS)
    write_parquet_file(tmp_path / "pets.parquet" / "name=kit" / "a", IDS, [{"id": 5}])
    assert read_names_by_id(spark, tmp_path) == {5: "kit"}


@pytest.mark.parametrize("path", ["", "day=1/a"], ids=["one file", "a folder"])
def test_copied_or_touched_source_returns_same_rows(spark, tmp_path, path):
    write_pets_file(tmp_path / "here", path, {1: "rex"})
    uppercase_stored_names(spark, tmp_path / "here")
    copy = shutil.copytree(
        tmp_path / "here", tmp_path / "a b" / "c", copy_function=shutil.copyfile
    )
    os.utime(copy / "pets.parquet" / path, (0, 0))
    assert (
        read_names_by_id(spark, copy)
        == read_names_by_id(spark, f"file://{copy}/")
        == {1: "REX"}
    )
    write_pets_file(copy, path, {1: "rex"}, compression="gzip")
    assert read_names_by_id(spark, copy) == {1: "REX"}


def test_modified_source_file_raises_until_table_is_reloaded(spark, tmp_path):
    write_pets_file(tmp_path, "day=1/a", {1: "al", 2: "tom", 3: "zed"})
    uppercase_stored_names(spark, tmp_path)
    write_pets_file(tmp_path, "day=1/a", {1: "al", 2: "tim", 3: "zed"})
    with pytest.raises(SourceFileChangedError, match="pets.parquet/day=1/a"):
        read_names_by_id(spark, tmp_path)
    write_table(make_df(spark, PETS, [{"id": 9}]), str(tmp_path), PETS)
    assert read_names_by_id(spark, tmp_path) == {9: None}


def test_superseded_file_is_not_reread_after_delete_and_restore(spark, tmp_path):
    write_pets_file(tmp_path, "a", {1: "rex"})
    write_pets_file(tmp_path, "empty", {})
    uppercase_stored_names(spark, tmp_path)
    (tmp_path / "pets.parquet" / "a").unlink()
    uppercase_stored_names(spark, tmp_path)
    write_pets_file(tmp_path, "a", {1: "rex"})
    assert read_names_by_id(spark, tmp_path) == {1: "REX"}


def test_snapshot_replace_preserves_new_files_and_detects_write_conflict(
    spark, tmp_path
):
    write_pets_file(tmp_path, "a", {1: "rex"})
    snapshot = writable_snapshot(spark, str(tmp_path), str(tmp_path), PETS)
    updated = snapshot.read().withColumn("name", F.upper("name"))
    write_pets_file(tmp_path, "b", {2: "tom"})
    snapshot.replace(updated)
    assert read_names_by_id(spark, tmp_path) == {1: "REX", 2: "tom"}
    with pytest.raises(RuntimeError, match="another job wrote pets"):
        snapshot.replace(updated)


def test_writable_copy_does_not_supersede_destination_files(spark, tmp_path):
    write_pets_file(tmp_path / "in", "a", {1: "rex"})
    write_pets_file(tmp_path / "out", "a", {2: "tom"})
    assert (
        writable_copy(spark, str(tmp_path / "in"), str(tmp_path / "out"), PETS).count()
        == 2
    )


def ingest_batches(spark, folder, stop=False, **options):
    batches = []

    def process_batch(df):
        batches.append(sorted(key for (key,) in collect_tuples(df, "id")))
        if stop:
            raise OSError("the machine went down")

    ingest_new_files(
        spark,
        f"{folder}/pets.parquet",
        PETS,
        f"{folder}/ledger",
        process_batch,
        **options,
    )
    return batches


def test_failed_batch_is_retried_before_newer_files(spark, tmp_path):
    write_pets_file(tmp_path, "may/a", {1: "rex"})
    assert ingest_batches(spark, tmp_path) == [[1]]
    write_pets_file(tmp_path, "june/a", {2: "tom"})
    with pytest.raises(OSError, match="went down"):
        ingest_batches(spark, tmp_path, stop=True)
    write_pets_file(tmp_path, "july/a", {3: "kit"})
    assert ingest_batches(spark, tmp_path) == [[2], [3]]
    assert ingest_batches(spark, tmp_path) == []


def test_json_files_are_ingested_once(spark, tmp_path):
    for key in (1, 2):
        (tmp_path / "pets.parquet" / str(key)).mkdir(parents=True)
        (tmp_path / "pets.parquet" / str(key) / "a.json").write_text(
            f'{{"id": {key}}}\n'
        )
        assert ingest_batches(spark, tmp_path, file_format="json") == [[key]]


def test_verify_detects_change_with_same_size_and_mtime(spark, tmp_path):
    def write_with_fixed_mtime(name):
        write_pets_file(tmp_path, "a", {1: name})
        os.utime(tmp_path / "pets.parquet" / "a", (9, 9))

    with pytest.raises(FileNotFoundError):
        ingest_batches(spark, tmp_path)
    write_with_fixed_mtime("tom")
    ingest_batches(spark, tmp_path)
    write_with_fixed_mtime("tim")
    with pytest.raises(SourceFileChangedError):
        ingest_batches(spark, tmp_path, verify=True)


def test_renamed_file_is_not_reingested(spark, tmp_path):
    write_pets_file(tmp_path, "a", {1: "rex"})
    assert ingest_batches(spark, tmp_path) == [[1]]
    uppercase_stored_names(spark, tmp_path)
    os.renames(
        tmp_path / "pets.parquet" / "a", tmp_path / "pets.parquet" / "archive" / "b"
    )
    write_pets_file(tmp_path, "as large", {2: "tom"})
    assert read_names_by_id(spark, tmp_path) == {1: "REX", 2: "tom"}
    assert ingest_batches(spark, tmp_path) == [[2]]
    write_pets_file(tmp_path, "archive/b", {1: "changed"})
    with pytest.raises(SourceFileChangedError, match="archive/b"):
        ingest_batches(spark, tmp_path)


def test_duplicate_file_is_treated_as_new_when_original_still_exists(spark, tmp_path):
    write_pets_file(tmp_path, "a", {1: "rex"})
    uppercase_stored_names(spark, tmp_path)
    write_pets_file(tmp_path, "b", {1: "rex"})
    assert sorted(collect_tuples(read_table(spark, str(tmp_path), PETS))) == [
        (1, "REX"),
        (1, "rex"),
    ]


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 1], ids=["broadcast", "shuffled"])
def test_scan_returns_same_rows_above_max_named_files(
    spark, tmp_path, monkeypatch, broadcast_bytes
):
    paths = ["a", "name=tom/a", "x/name=a%2Fb/day=1/b=c", "unwanted"]
    for key, path in enumerate(paths):
        write_pets_file(tmp_path, path, {key: None})
    location = f"{tmp_path}/pets.parquet"
    paths_df = spark.createDataFrame([(path,) for path in paths[:3]], "path string")
    baseline = sorted(
        collect_tuples(deliveries.scan_source_files(spark, location, PETS, paths_df))
    )
    assert baseline == list(zip(range(3), [None, "tom", "a/b"], paths))

    monkeypatch.setattr(deliveries, "MAX_NAMED_FILES", 2)
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", broadcast_bytes)
    assert (
        sorted(
            collect_tuples(
                deliveries.scan_source_files(spark, location, PETS, paths_df)
            )
        )
        == baseline
    )
    assert read_names_by_id(spark, tmp_path) == {0: None, 1: "tom", 2: "a/b", 3: None}
    (tmp_path / "pets.parquet" / "a").unlink()
    with pytest.raises(FileNotFoundError, match="pets.parquet/a"):
        deliveries.scan_source_files(spark, location, PETS, paths_df)
