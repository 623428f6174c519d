"""Exactly-once ingestion of source files across scheduled runs and restarts."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hireloom.sources import filesystem
from hireloom.sources.deliveries import LEDGER, Arrivals, empty_table
from hireloom.sources.expiry import expire_table
from hireloom.sources.schemas import Table
from hireloom.sources.tables import read_table, table_exists, write_table

log = logging.getLogger(__name__)


def get_ledger_table(table: Table) -> Table:
    """Return the ledger table tracking ``table``'s source files and whether each was applied."""
    return Table(f"taken_{table.name}", f"{LEDGER.ddl}, is_applied boolean", LEDGER.key)


def ingest_new_files(
    spark: SparkSession,
    location: str,
    table: Table,
    ledger_dir: str,
    apply_batch: Callable[[DataFrame], None],
    verify: bool = False,
    file_format: str = "parquet",
) -> None:
    """Call ``apply_batch`` with the rows of all files under ``location`` not yet ingested.

    Files are recorded in the ledger before they are applied. After an interruption, exactly the
    pending rows are replayed before any newer ones, so ``apply_batch`` must be idempotent.

    Raises before applying anything if a previously ingested file has changed. With ``verify``,
    file contents are checked even when size and modification time are unchanged.
    """
    if not filesystem.exists(spark, location):
        raise FileNotFoundError(location)
    ledger = get_ledger_table(table)
    has_ledger = table_exists(spark, ledger_dir, ledger)
    ledger_df = (
        read_table(spark, ledger_dir, ledger)
        if has_ledger
        else empty_table(spark, ledger)
    )
    arrivals = Arrivals.at(location, table, ledger_df, verify, file_format).unchanged()

    def apply_pending(entries: DataFrame) -> bool:
        pending = entries.filter(~F.col("is_applied"))
        if pending_count := pending.count():
            log.info("taking %d delivered files of %s", pending_count, table.name)
            apply_batch(arrivals.rows_of(pending))
        return pending_count > 0

    was_interrupted = apply_pending(ledger_df)
    if was_interrupted or not arrivals.files.filter("is_new OR is_doubtful").isEmpty():
        entries = arrivals.ledger().withColumn("is_applied", ~F.col("is_new"))
        entries = write_table(entries, ledger_dir, ledger)
        if apply_pending(entries):
            write_table(
                entries.withColumn("is_applied", F.lit(True)), ledger_dir, ledger
            )
        expire_table(spark, ledger_dir, ledger)
