"""Tests for listing and inventorying drop folders. All resumes are synthetic."""

import os
from datetime import datetime
from hashlib import sha256

import pytest
from pyarrow import fs
from pyspark.sql import functions as F

from hireloom.plans import screening as jobs
from hireloom.plans.screening_sql import FILE_INVENTORY
from hireloom.sources import listing
from hireloom.sources.schemas import (
    INVENTORY_REPORT,
    RESUME_FILES,
    RESUME_INVENTORY,
    Table,
)
from hireloom.sources.tables import read_table
from tests.support import (
    assert_same_records,
    collect_as_map,
    write_parquet_file,
    records,
    sql_records,
    read_parquet_rows,
    collect_tuples,
)

PATHS = Table("paths", "path string")


def drop(folder, files):
    for path, content in files.items():
        (folder / path).parent.mkdir(parents=True, exist_ok=True)
        (folder / path).write_bytes(content)
    return str(folder)


def snapshot_file_stats(folder):
    return {
        path: (path.stat().st_size, path.stat().st_mtime_ns)
        for path in folder.rglob("*")
    }


def test_directory_and_manifest_inventories_match_landing_table(
    spark, awkward_dir, tmp_path
):
    source_rows = read_parquet_rows(awkward_dir, RESUME_FILES)
    root = drop(
        tmp_path / "drop box+%", {row["path"]: row["content"] for row in source_rows}
    )
    write_parquet_file(
        tmp_path / "manifest", PATHS, source_rows + source_rows[:3] + [{"path": None}]
    )
    stats_before = snapshot_file_stats(tmp_path)
    expected = sql_records(awkward_dir, FILE_INVENTORY)
    assert {row["status"] for row in expected} == {
        "screened",
        "in_subfolder",
        "unsupported",
    }
    for manifest in (None, str(tmp_path / "manifest")):
        inventory_df = jobs.inventory_resume_folder(
            spark, "unused", resume_path=root, manifest=manifest
        )
        assert_same_records(records(inventory_df), expected)
    assert snapshot_file_stats(tmp_path) == stats_before


def test_screened_files_match_ranked_files(spark, awkward_dir):
    screened_df = jobs.inventory_resume_folder(spark, awkward_dir).filter(
        "status = 'screened'"
    )
    ranked_df = jobs.rank_resume_folder(spark, awkward_dir)
    assert sorted(collect_tuples(screened_df, "path")) == sorted(
        collect_tuples(ranked_df, "file")
    )


def test_inventory_detects_duplicates_by_content_and_reports_totals(spark, tmp_path):
    files = {"b.txt": b"a\n", "B.PDF": b"a\n", "x/y/.c.md": b"a\n", "d.txt": b"a\r\n"}
    root = drop(tmp_path / "in", files | {"_e": b"", "x/f.doc": b""})
    os.symlink(tmp_path / "nowhere", tmp_path / "in" / "broken.txt")
    os.symlink(tmp_path / "in", tmp_path / "in" / "x" / "loop")
    inventory_df = jobs.inventory_resume_folder(spark, "unused", str(tmp_path), root)
    assert sorted(collect_tuples(inventory_df)) == [
        ("B.PDF", "", 2, "screened", 3, "B.PDF"),
        ("_e", "", 0, "unsupported", 2, "_e"),
        ("b.txt", "", 2, "screened", 3, "B.PDF"),
        ("broken.txt", "", None, "screened", 1, "broken.txt"),
        ("d.txt", "", 3, "screened", 1, "d.txt"),
        ("x/f.doc", "x", 0, "unsupported", 2, "_e"),
        ("x/y/.c.md", "x/y", 2, "in_subfolder", 3, "B.PDF"),
    ]
    assert sorted(
        collect_tuples(read_table(spark, str(tmp_path), INVENTORY_REPORT))
    ) == [
        ("in_subfolder", 1, 2, 1, 2),
        ("screened", 4, 7, 1, 2),
        ("unsupported", 2, 0, 1, 0),
    ]
    jobs.inventory_resume_folder(spark, "unused", str(tmp_path), f"{root}/missing")
    assert read_table(spark, str(tmp_path), RESUME_INVENTORY).isEmpty()


def test_ranks_multiple_folders_from_arguments_or_manifest(spark, tmp_path):
    drop(
        tmp_path,
        {"a b/cv.txt": b"Ada", "c/cv.txt": b"Cy", "c/d/cv.txt": b"", "e.rtf": b"Eve"},
    )
    paths = [f"{tmp_path}/{name}" for name in ("a b", "c/", "e.rtf", "missing")]
    (tmp_path / "folders.txt").write_text("\n".join([*paths, "", paths[0]]))
    names = {"a b/cv.txt": "Ada", "c/cv.txt": "Cy", "e.rtf": "Eve"}
    sources = {
        "file://": {"resume_path": paths},
        "": {"manifest": f"{tmp_path}/folders.txt"},
    }
    for scheme, source in sources.items():
        actual = collect_as_map(
            jobs.rank_resume_folder(spark, str(tmp_path), **source), "file", "name"
        )
        assert actual == {
            f"{scheme}{tmp_path}/{file}": name for file, name in names.items()
        }


def test_reads_manifest_files_without_listing_and_flags_missing_files(spark, tmp_path):
    root = drop(
        tmp_path, {"a.txt": b"Ada", "b.txt": b"Bo", "list.txt": b"./a.txt\ngone.md\nc"}
    )
    resumes_df = jobs.read_resumes(
        spark, "unused", resume_path=root, manifest=f"{root}/list.txt"
    )
    assert sorted(collect_tuples(resumes_df.drop("error"))) == [
        ("a.txt", "Ada", False),
        ("gone.md", None, True),
    ]
    with pytest.raises(ValueError, match="only one folder"):
        jobs.read_resumes(
            spark, "unused", resume_path=[root, "b"], manifest=f"{root}/list.txt"
        )


def test_list_files_parallelizes_stat_calls_for_flat_folder(
    spark, tmp_path, monkeypatch
):
    root = drop(
        tmp_path, {f"{n}.txt": b"x" * n for n in range(400)} | {"\udcff.txt": b""}
    )
    os.utime(tmp_path / "7.txt", (0, 86_400.5))
    roots_df = spark.range(1).select(F.lit(root).alias("root"))
    with monkeypatch.context() as patch:
        patch.setattr(os, "scandir", None)
        files_df = listing.list_files(roots_df)
    sizes = {f"{n}.txt": n for n in range(400)}
    assert collect_as_map(files_df, "path", "size") == sizes | {r"\xff.txt": 0}
    assert collect_as_map(files_df, "path", "modified_at")["7.txt"] == datetime(
        1970, 1, 2, 0, 0, 0, 500_000
    )
    num_partitions = files_df.select(F.spark_partition_id()).distinct().count()
    assert num_partitions == spark.sparkContext.defaultParallelism


def test_oversized_file_has_read_error_but_is_still_hashed(spark, tmp_path):
    root = drop(tmp_path, {"small": b"abc", "large": b"x" * 20_000_000})
    files_df = listing.list_files(spark.range(1).select(F.lit(root).alias("root")))
    contents_df = listing.read_files(files_df, max_bytes=99).withColumn(
        "failed", F.isnotnull("read_error")
    )
    assert collect_as_map(contents_df, "content", "failed") == {
        b"abc": False,
        None: True,
    }
    digests = collect_as_map(listing.digest_files(files_df), "path", "digest")
    assert digests["large"] == sha256(b"x" * 20_000_000).digest()


def test_non_local_filesystem_listing_includes_sizes(tmp_path):
    drop(tmp_path, {"in/_a": b"abc", "in/b/c": b""})
    filesystem = fs.SubTreeFileSystem(str(tmp_path), fs.LocalFileSystem())
    entries = {
        name: (size, is_folder)
        for name, size, _, is_folder in listing._list_children(filesystem, "in")
    }
    assert entries == {"_a": (3, False), "b": (None, True)}


def test_reads_files_and_folders_with_latin_1_names(spark, tmp_path):
    files = {
        "r\udce9sum\udce9.txt": b"Ada",
        "Gen\udce8ve/cv.txt": b"Ada",
        r"\xe9.txt": b"Bo",
    }
    root = drop(tmp_path, files)
    resumes_df = jobs.read_resumes(spark, "unused", resume_path=root)
    assert collect_as_map(resumes_df, "file", "text") == {
        r"r\xe9sum\xe9.txt": "Ada",
        r"\xe9.txt": "Bo",
    }
    inventory_df = jobs.inventory_resume_folder(spark, "unused", resume_path=root)
    assert {row[0]: (row[2], row[4]) for row in collect_tuples(inventory_df)} == {
        r"r\xe9sum\xe9.txt": (3, 2),
        r"Gen\xe8ve/cv.txt": (3, 2),
        r"\xe9.txt": (2, 1),
    }


def test_rejects_path_traversal_in_manifest(spark, tmp_path):
    drop(tmp_path, {"in/a..b.txt": b"Ada", "private.txt": b"Bo"})
    manifest_rows = [
        (f"{tmp_path}/in", path) for path in ("a..b.txt", "../private.txt")
    ]
    files_df = listing.describe_files(
        spark.createDataFrame(manifest_rows, "root string, path string")
    )
    assert collect_as_map(
        listing.read_files(files_df), "path", "size", "content", "read_error"
    ) == {
        "a..b.txt": (3, b"Ada", None),
        "../private.txt": (
            None,
            None,
            "unreadable file: ../private.txt leads out of its folder",
        ),
    }
