"""Find and delete stale table data: superseded versions, backup copies and abandoned writes.

Only folders created by the current process are deleted. Folders from other runs are reported for
the storage owner to remove, because the library can't tell whether they are still in use. Current
data and source files are never modified, so cleanup is safe to interrupt at any point.
"""

import logging
import re
from collections.abc import Iterable, Iterator
from itertools import islice
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from hireloom.sources import filesystem, versions
from hireloom.sources.deliveries import LEDGER, empty_table, scan
from hireloom.sources.schemas import Table

log = logging.getLogger(__name__)

REPLACED_VERSION = "replaced"
SET_ASIDE_COPY = "set_aside"
ABANDONED_WRITE = "abandoned"

_TIMESTAMPED_NAME = re.compile(r"\d{8}T\d{6}-[0-9a-f]{8}-(.+)\.parquet")


class StaleFolder(NamedTuple):
    """A folder of table data that is not visible to readers of the current table."""

    table_name: str
    kind: str
    path: str
    files: int
    bytes: int
    is_removed: bool = False


class IncompleteCleanupError(RuntimeError):
    """Raised when data that should have been deleted remains on disk in ``paths``."""

    def __init__(self, paths: list[str]):
        super().__init__(
            "replaced rows remain in folders that this run didn't make or couldn't remove. Once no "
            "other job uses them, remove them and run again:\n" + "\n".join(paths)
        )
        self.paths = paths


def _list_timestamped_copies(
    spark: SparkSession, parent_dir: str
) -> Iterator[tuple[str, str]]:
    """Yield (table name, path) for each copy left in ``parent_dir`` by a publish, newest first."""
    for name in filesystem.list_names_descending(spark, parent_dir):
        if match := _TIMESTAMPED_NAME.fullmatch(name):
            yield match[1], f"{parent_dir}/{name}"


def _list_version_folders(spark: SparkSession, table_dir: str) -> Iterator[str]:
    names = filter(
        versions.VERSION_NAME.fullmatch,
        filesystem.list_names_descending(spark, table_dir),
    )
    return (f"{table_dir}/{name}" for name in names)


def list_written_table_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of tables that have versions, backups or staged copies in ``folder``."""
    table_dirs = (
        name for name in filesystem.list_subfolders(spark, folder) if "." not in name
    )
    names = {
        name
        for name in table_dirs
        if any(_list_version_folders(spark, f"{folder}/{name}"))
    }
    for subdir in (filesystem.SET_ASIDE, filesystem.STAGING):
        names |= {
            name for name, _ in _list_timestamped_copies(spark, f"{folder}/{subdir}")
        }
    return sorted(names)


def _get_retained_versions(
    spark: SparkSession, folder: str, table: Table, keep: int
) -> set[str]:
    recent = list(
        islice(versions.list_committed_versions(spark, folder, table), keep + 2)
    )
    # A stream replaying its last micro-batch reads the table state from before that batch.
    if recent and recent[0].kind == versions.FULL:
        return {version.path for version in recent[: keep + 1]}
    older = recent and versions.list_active_versions(
        spark, folder, table, recent[-1].number + 1
    )
    return {version.path for version in recent + older}


def find_stale_folders(
    spark: SparkSession, folder: str, table: Table, keep: int = 0
) -> list[StaleFolder]:
    """List a table's stale folders, except the latest ``keep`` superseded versions or backups."""

    def classify_version(path: str) -> str:
        return (
            REPLACED_VERSION
            if filesystem.exists(spark, f"{path}/_SUCCESS")
            else ABANDONED_WRITE
        )

    # Exclude in-progress writes before looking up retained versions: a write may commit in between.
    version_paths = _list_version_folders(spark, f"{folder}/{table.name}")
    candidate_paths = [
        path for path in version_paths if not filesystem.is_in_progress(spark, path)
    ]
    retained_paths = _get_retained_versions(spark, folder, table, keep)
    stale_entries = [
        (classify_version(path), path)
        for path in candidate_paths
        if path not in retained_paths
    ]

    backup_paths, staged_paths = (
        [
            path
            for name, path in _list_timestamped_copies(spark, f"{folder}/{subdir}")
            if name == table.name
        ]
        for subdir in (filesystem.SET_ASIDE, filesystem.STAGING)
    )
    # If a publish was interrupted between its two moves, the latest backup is the only copy.
    is_published = filesystem.exists(spark, f"{folder}/{table.name}.parquet")
    stale_entries += [
        (SET_ASIDE_COPY, path) for path in backup_paths[keep + (not is_published) :]
    ]
    stale_entries += [
        (ABANDONED_WRITE, p)
        for p in staged_paths
        if not filesystem.is_in_progress(spark, p)
    ]
    return [
        StaleFolder(table.name, *entry, *filesystem.disk_usage(spark, entry[1]))
        for entry in stale_entries
    ]


def expire_table(
    spark: SparkSession, folder: str, table: Table, keep: int = 0
) -> list[StaleFolder]:
    """Delete stale folders created by the current run and return all stale folders found.

    A version that another run appended to is shared and is not deleted. DataFrames that read a
    deleted version fail, so use ``keep`` to retain versions while readers may be active.
    """

    def try_remove(path: str) -> bool:
        batches = versions.list_appended_batches(spark, path)
        is_shared = not all(
            filesystem.is_written_by_current_run(spark, batch) for batch in batches
        )
        return not is_shared and filesystem.remove_if_own(spark, path)

    stale_folders = find_stale_folders(spark, folder, table, keep)
    return [
        stale._replace(is_removed=try_remove(stale.path)) for stale in stale_folders
    ]


def require_removed(stale_folders: Iterable[StaleFolder]) -> None:
    """Raise if any non-empty stale folder was not deleted."""
    if paths := [
        stale.path for stale in stale_folders if stale.bytes and not stale.is_removed
    ]:
        raise IncompleteCleanupError(paths)


def scan_folders(
    spark: SparkSession, table: Table, folders: Iterable[str]
) -> DataFrame:
    """Read ``folders`` recursively, including uncommitted task output. Skips corrupt files."""
    all_folders = list(folders)
    for folder in all_folders:
        subfolders = filesystem.list_subfolders(spark, folder)
        all_folders += [
            f"{folder}/{name}" for name in subfolders if name != LEDGER.name
        ]
    data_folders = [
        folder for folder in all_folders if not folder.endswith("/_temporary")
    ]
    if not data_folders:
        return empty_table(spark, table)
    return scan(spark, table.ddl, *data_folders, ignoreCorruptFiles=True)


def read_all_rows_on_disk(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    """Read all rows, current and stale, that jobs have written for a table in ``folder``."""
    paths = list(_list_version_folders(spark, f"{folder}/{table.name}"))
    for subdir in (filesystem.SET_ASIDE, filesystem.STAGING):
        copies = _list_timestamped_copies(spark, f"{folder}/{subdir}")
        paths += [path for name, path in copies if name == table.name]
    published_path = f"{folder}/{table.name}.parquet"
    if filesystem.exists(spark, f"{published_path}/{filesystem.PUBLISH_METADATA_FILE}"):
        paths.append(published_path)
    return scan_folders(spark, table, paths)
