"""Read and write the declared tables.

Source tables from upstream systems are stored at ``<folder>/<name>.parquet``, as a single file or a
directory tree. Tables written by jobs are versioned under ``<folder>/<name>/`` (see ``versions``).

A version supersedes the source files present in its folder when it was written. Rows from files
that arrive later are added on read. ``publish_table`` writes a table in the source layout, for
tools that do not support versions.
"""

from typing import Literal, NamedTuple

from pyspark.sql import DataFrame, SparkSession

from hireloom.sources import filesystem
from hireloom.sources.deliveries import Arrivals, empty_table, scan, scan_source_files
from hireloom.sources.expiry import expire_table, require_removed
from hireloom.sources.schemas import Table
from hireloom.sources.versions import (
    APPENDED,
    CHANGES,
    Version,
    list_appended_batches,
    get_latest_version,
    scan_version,
    read_superseded_files,
    write_version,
)


def get_source_path(folder: str, table: Table, file_format: str = "parquet") -> str:
    return f"{folder}/{table.name}.{file_format}"


def conform_to_schema(rows: DataFrame, table: Table, *extra_cols: str) -> DataFrame:
    """Select and cast the table's columns in schema order, followed by ``extra_cols``."""
    casts = [
        f"CAST(`{name}` AS {dtype}) AS `{name}`" for name, dtype in table.types.items()
    ]
    return rows.selectExpr(*casts, *extra_cols)


def table_exists(spark: SparkSession, folder: str, table: Table) -> bool:
    return get_latest_version(spark, folder, table) is not None or filesystem.exists(
        spark, get_source_path(folder, table)
    )


class ConcurrentWriteError(RuntimeError):
    """Raised when another job modified the table concurrently. Nothing was committed."""


class Snapshot(NamedTuple):
    """A point-in-time view of a table: its latest version, appended batches and source files."""

    spark: SparkSession
    folder: str
    table: Table
    version: Version | None
    batches: list[str]
    arrivals: Arrivals | None

    @classmethod
    def of(cls, spark: SparkSession, folder: str, table: Table) -> "Snapshot":
        version = get_latest_version(spark, folder, table)
        location = get_source_path(folder, table)
        if version and version.kind == CHANGES:
            raise ValueError(
                f"{table.name} is kept by a streaming job; read it with LiveTable"
            )
        arrivals = None
        if filesystem.exists(spark, location):
            arrivals = Arrivals.at(
                location, table, read_superseded_files(spark, version)
            )
        batches = list_appended_batches(spark, version.path) if version else []
        return cls(spark, folder, table, version, batches, arrivals)

    def read(self) -> DataFrame:
        """Read the version plus any new source files. Raise if a superseded file has changed."""
        if self.version:
            rows = scan_version(self.spark, self.table, self.version)
        else:
            rows = empty_table(self.spark, self.table)
        return (
            rows.union(self.arrivals.unchanged().new_rows()) if self.arrivals else rows
        )

    def replace(self, rows: DataFrame) -> DataFrame:
        """Replace this snapshot with ``rows``. Later source files are still included on read."""
        self._require_current()
        version_number = self.version.number + 1 if self.version else 0
        ledger = self.arrivals.ledger() if self.arrivals else None
        rows = conform_to_schema(rows, self.table)
        new_version = write_version(
            rows,
            self.folder,
            self.table,
            version_number,
            supersedes=ledger,
            last_check=self._require_current,
        )
        return scan_version(self.spark, self.table, new_version)

    def append(self, rows: DataFrame) -> DataFrame:
        """Atomically append ``rows`` to this snapshot's version and return the full table."""
        name = f"{self.table.name}.parquet"
        append_dir = f"{self.version.path}/{APPENDED}"
        with filesystem.moved_into(
            self.spark, self.folder, name, append_dir
        ) as staging_dir:
            conform_to_schema(rows, self.table).write.parquet(staging_dir)
            self._require_current()
        return self.read()

    def _require_current(self) -> None:
        version = get_latest_version(self.spark, self.folder, self.table)
        batches = list_appended_batches(self.spark, version.path) if version else []
        if (version, batches) != (self.version, self.batches):
            raise ConcurrentWriteError(
                f"another job wrote {self.table.name} meanwhile; run this one again"
            )


def read_table(
    spark: SparkSession, folder: str, table: Table, file_format: str = "parquet"
) -> DataFrame:
    """Read the latest version plus new source files, or just the source files if unversioned.

    Versions supersede only Parquet source files. Other formats are read directly.
    """
    if file_format == "parquet" and get_latest_version(spark, folder, table):
        return Snapshot.of(spark, folder, table).read()
    location = get_source_path(folder, table, file_format)
    if filesystem.is_file(spark, location):
        return scan(spark, table.ddl, location, file_format=file_format)
    return scan_source_files(spark, location, table, file_format=file_format)


def read_tables(spark: SparkSession, folder: str, *tables: Table) -> list[DataFrame]:
    return [read_table(spark, folder, table) for table in tables]


def write_table(
    rows: DataFrame,
    folder: str,
    table: Table,
    mode: Literal["replace", "append"] = "replace",
    expire: bool = False,
) -> DataFrame:
    """Write ``rows`` using the table's schema and return the updated table.

    ``replace`` is atomic. ``append`` adds a directory to the latest version, so its cost does not
    grow with the table; it is atomic on storage with atomic directory renames.
    Raises ``ConcurrentWriteError`` if another job modifies the table during the write.

    With ``expire``, replaced data is deleted once the write commits. If any remains in directories
    written by other runs, ``IncompleteCleanupError`` is raised with their paths.
    """
    if mode not in ("replace", "append"):
        raise ValueError(f"mode must be 'replace' or 'append', not {mode!r}")
    spark = rows.sparkSession
    if mode == "append" and table_exists(spark, folder, table):
        updated_df = writable_snapshot(spark, folder, folder, table).append(rows)
    else:
        updated_df = Snapshot.of(spark, folder, table).replace(rows)
    if expire:
        require_removed(expire_table(spark, folder, table))
    return updated_df


def publish_table(
    rows: DataFrame, folder: str, table: Table, expire: bool = False
) -> DataFrame:
    """Publish ``rows`` as plain Parquet at ``<folder>/<name>.parquet`` and read them back.

    Existing data is backed up or, with ``expire``, cleaned up as in ``write_table``.
    """
    spark = rows.sparkSession
    if get_latest_version(spark, folder, table):
        raise ValueError(
            f"{folder} holds versions of {table.name}; publish to a folder of its own"
        )
    with filesystem.swapped_in(spark, folder, f"{table.name}.parquet") as staging_dir:
        conform_to_schema(rows, table).write.parquet(staging_dir)
    if expire:
        require_removed(expire_table(spark, folder, table))
    return scan(spark, table.ddl, get_source_path(folder, table))


def _copy_if_absent(
    spark: SparkSession, source: str, target: str, table: Table
) -> None:
    if get_latest_version(spark, target, table) is None:
        target_snapshot = Snapshot.of(spark, target, table)
        is_in_place = filesystem.full_uri(spark, source) == filesystem.full_uri(
            spark, target
        )
        if is_in_place and target_snapshot.arrivals:
            target_snapshot.replace(target_snapshot.read())
        else:
            # The copy has no rows from the target's source files, so it must not supersede them.
            target_snapshot._replace(arrivals=None).replace(
                read_table(spark, source, table)
            )


def writable_snapshot(
    spark: SparkSession, source: str, target: str, table: Table
) -> Snapshot:
    """Return a writable snapshot in ``target``, copying the table from ``source`` on first use."""
    _copy_if_absent(spark, source, target, table)
    return Snapshot.of(spark, target, table)


def writable_copy(
    spark: SparkSession, source: str, target: str, table: Table
) -> DataFrame:
    """Read the result of ``writable_snapshot`` as a DataFrame."""
    return writable_snapshot(spark, source, target, table).read()
