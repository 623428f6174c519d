"""Versioned table storage, with one directory per write.

A version is committed once its ``_SUCCESS`` marker exists, and readers use the latest committed
version. Appends are staged elsewhere and moved in as a single directory. Writes are therefore
atomic even if a job is interrupted, and a job can overwrite the table it is reading.
"""

import re
import uuid
from collections.abc import Callable, Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from hireloom.sources import filesystem
from hireloom.sources.deliveries import LEDGER, empty_table, scan
from hireloom.sources.schemas import Table

# Batch jobs write the full table. Micro-batches write either a snapshot or only the changed rows.
FULL = "full"
SNAPSHOT = "snapshot"
CHANGES = "changes"

APPENDED = "appended"

VERSION_NAME = re.compile(rf"v(\d+)-({FULL}|{SNAPSHOT}|{CHANGES})-[0-9a-f]+")


class Version(NamedTuple):
    number: int
    kind: str
    path: str


def list_committed_versions(
    spark: SparkSession, folder: str, table: Table
) -> Iterator[Version]:
    """Yield the table's committed versions, newest first."""
    table_dir = f"{folder}/{table.name}"
    for name in filesystem.list_names_descending(spark, table_dir):
        match = VERSION_NAME.fullmatch(name)
        if match and filesystem.exists(spark, f"{table_dir}/{name}/_SUCCESS"):
            yield Version(int(match[1]), match[2], f"{table_dir}/{name}")


def get_latest_version(
    spark: SparkSession, folder: str, table: Table
) -> Version | None:
    return next(list_committed_versions(spark, folder, table), None)


def list_active_versions(
    spark: SparkSession, folder: str, table: Table, before_version: int | None = None
) -> list[Version]:
    """Return the latest full or snapshot version and all later change versions, newest first.

    If ``before_version`` is given, only versions with a lower number are considered.
    """
    versions = []
    for version in list_committed_versions(spark, folder, table):
        if before_version is None or version.number < before_version:
            versions.append(version)
            if version.kind != CHANGES:
                break
    return versions


def scan_version(spark: SparkSession, table: Table, version: Version) -> DataFrame:
    """Read a version, including any appended rows."""
    return scan(spark, table.ddl, version.path, recursiveFileLookup=True)


def list_appended_batches(spark: SparkSession, path: str) -> list[str]:
    """List the batch directories appended to the version at ``path``."""
    appended_dir = f"{path}/{APPENDED}"
    return [
        f"{appended_dir}/{name}"
        for name in filesystem.list_subfolders(spark, appended_dir)
    ]


def read_superseded_files(spark: SparkSession, version: Version | None) -> DataFrame:
    """Read the ledger of source files that a version supersedes."""
    if version and filesystem.exists(spark, f"{version.path}/{LEDGER.name}"):
        return scan(spark, LEDGER.ddl, f"{version.path}/{LEDGER.name}/files")
    return empty_table(spark, LEDGER)


def write_version(
    rows: DataFrame,
    folder: str,
    table: Table,
    number: int,
    kind: str = FULL,
    supersedes: DataFrame | None = None,
    last_check: Callable[[], None] = lambda: None,
) -> Version:
    """Write ``rows`` as a new version, along with the ledger of files it supersedes.

    ``last_check`` runs after all data is written. If it raises, the version is not committed.
    """
    path = f"{folder}/{table.name}/v{number:010d}-{kind}-{uuid.uuid4().hex[:8]}"
    with filesystem.new_folder(rows.sparkSession, path):
        if supersedes is not None:
            supersedes.select(*LEDGER.columns).write.parquet(
                f"{path}/{LEDGER.name}/files"
            )
        writer = rows.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
        )
        writer.mode("append").parquet(path)
        last_check()
        filesystem.create_marker_file(rows.sparkSession, f"{path}/_SUCCESS")
    return Version(number, kind, path)
