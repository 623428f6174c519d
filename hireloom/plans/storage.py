"""Storage maintenance jobs that expire stale table data and report what remains on disk."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hireloom.operators.keyed import union_all
from hireloom.plans.crawl import ingest_developers
from hireloom.plans.loading import load_candidates
from hireloom.session import run_concurrently
from hireloom.sources import expiry
from hireloom.sources.schemas import (
    CANDIDATES,
    DEVELOPER_TABLES,
    EXPIRY_REPORT,
    LEFTOVERS,
    STAGE_TRANSITIONS,
    Table,
)
from hireloom.sources.scratch import resolve_output_dir
from hireloom.sources.tables import write_table

log = logging.getLogger(__name__)

# Maps each of the five stored tables to the column identifying the person a row belongs to.
OWNER_COLUMNS = {
    CANDIDATES: "id",
    STAGE_TRANSITIONS: "candidate_id",
    **dict.fromkeys(DEVELOPER_TABLES, "username"),
}


def _list_written_tables(
    spark: SparkSession, folder: str, names: Sequence[str]
) -> list[Table]:
    written_names = expiry.list_written_table_names(spark, folder)
    return [Table(name, "") for name in written_names if name in names or not names]


def list_replaced_tables(
    spark: SparkSession, data_dir: str, tables: Sequence[str] = (), keep: int = 0
) -> DataFrame:
    """List the superseded versions, backup copies and abandoned writes in ``data_dir``.

    Nothing is deleted. Another job's in-progress write is indistinguishable from an abandoned one.
    """
    selected_tables = _list_written_tables(spark, data_dir, tables)
    stale_folders = [
        stale
        for table in selected_tables
        for stale in expiry.find_stale_folders(spark, data_dir, table, keep)
    ]
    return spark.createDataFrame(stale_folders, LEFTOVERS.ddl).drop("is_removed")


def expire_replaced_tables(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tables: Sequence[str] = (),
    keep: int = 0,
) -> DataFrame:
    """Delete stale folders created by the current run, and raise if stale data remains on disk.

    Applies to the given ``tables`` in ``data_dir``, or by default to all tables written or
    published there. Deleted file and byte counts per table are returned and written to
    ``expiry_report``. Folders from other runs are never deleted: they are listed in the report and
    the error so the storage owner can remove them.
    """
    selected_tables = _list_written_tables(spark, data_dir, tables)
    report_rows, all_stale_folders = [], []
    for table in selected_tables:
        stale_folders = expiry.expire_table(spark, data_dir, table, keep)
        removed = [stale for stale in stale_folders if stale.is_removed]
        removed_totals = sum(stale.files for stale in removed), sum(
            stale.bytes for stale in removed
        )
        log.info("%s: removed %d files of %d bytes", table.name, *removed_totals)
        report_rows.append(
            (
                table.name,
                *removed_totals,
                [stale.path for stale in stale_folders if not stale.is_removed],
            )
        )
        all_stale_folders += stale_folders
    report = spark.createDataFrame(report_rows, EXPIRY_REPORT.ddl).coalesce(1)
    report = write_table(report, resolve_output_dir(spark, out_dir), EXPIRY_REPORT)
    expiry.require_removed(all_stale_folders)
    return report


def count_rows_on_disk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per person across all files that jobs wrote for the five stored tables.

    Includes previous versions, backup copies and abandoned writes, so the result shows whether a
    person deleted from the tables has also been physically deleted from disk.
    """
    owner_dfs = (
        expiry.read_all_rows_on_disk(spark, data_dir, table).select(
            F.lit(table.name).alias("table_name"),
            F.col(owner_col).cast("string").alias("owner"),
        )
        for table, owner_col in OWNER_COLUMNS.items()
    )
    return (
        union_all(owner_dfs)
        .groupBy("table_name", "owner")
        .agg(F.count("*").alias("rows_on_disk"))
    )


def refresh_stored_tables(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild the five stored tables from application and crawl data, then expire old versions.

    Expiry only starts once all five tables are written. Returns on-disk row counts per person.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    run_concurrently(
        spark,
        lambda: load_candidates(spark, data_dir, out_dir),
        lambda: ingest_developers(spark, data_dir, out_dir),
    )
    expire_replaced_tables(
        spark, out_dir, out_dir, [table.name for table in OWNER_COLUMNS]
    )
    return count_rows_on_disk(spark, out_dir)
