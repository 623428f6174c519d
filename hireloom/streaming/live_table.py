"""Streaming output tables stored as plain Parquet and versioned by batch id."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hireloom.operators.joins import filter_by_keys
from hireloom.operators.keyed import latest_per_key, union_all
from hireloom.sources.deliveries import empty_table
from hireloom.sources.expiry import expire_table
from hireloom.sources.schemas import Table
from hireloom.sources.tables import conform_to_schema
from hireloom.sources.versions import (
    CHANGES,
    SNAPSHOT,
    Version,
    get_latest_version,
    scan_version,
    list_active_versions,
    write_version,
)


@dataclass(frozen=True)
class LiveTable:
    """A merge-on-read table: batches write changed rows, and reads return the latest row per key.

    Every ``snapshot_every`` batches, changes are compacted into a snapshot and versions older than
    one snapshot interval expire. Replays are idempotent: a replayed batch reads the table as it was
    before that batch and skips writes that already committed. Set ``ranged_by`` to a lookup column
    to range-partition on it so that scans can skip files.
    """

    spark: SparkSession
    folder: str
    table: Table
    ranged_by: str | None = None
    snapshot_every: int = 50

    def read(
        self, before_batch: int | None = None, keys: DataFrame | None = None
    ) -> DataFrame:
        """Read the current table, or its state before a batch, optionally filtered to ``keys``."""
        versions = list_active_versions(
            self.spark, self.folder, self.table, before_batch
        )
        df = self._rows_of(versions)
        if versions and keys is not None:
            df = filter_by_keys(df, keys)
        if len(versions) > 1:
            df = latest_per_key(df, self.table.key, ["_batch"])
        return df.drop("_batch")

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Upsert ``df``, which must have one row per key."""
        prior_versions = list_active_versions(
            self.spark, self.folder, self.table, batch_id
        )
        if len(prior_versions) < self.snapshot_every:
            self._write(df, batch_id, CHANGES if prior_versions else SNAPSHOT)
        else:
            combined = self._rows_of(prior_versions).union(
                conform_to_schema(df, self.table, str(batch_id))
            )
            self.replace(latest_per_key(combined, self.table.key, ["_batch"]), batch_id)

    def replace(self, df: DataFrame, batch_id: int) -> None:
        """Overwrite the table with ``df``."""
        self._write(df, batch_id, SNAPSHOT)

    def plus(self, deltas: DataFrame, batch_id: int) -> DataFrame:
        """Return the totals from before a batch plus its ``deltas``, per key, without writing."""
        counter_cols = [name for name in deltas.columns if name not in self.table.key]
        return (
            self.read(batch_id)
            .select(*deltas.columns)
            .unionByName(deltas)
            .groupBy(*self.table.key)
            .agg(*[F.sum(name).alias(name) for name in counter_cols])
        )

    def _rows_of(self, versions: list[Version]) -> DataFrame:
        batches = {
            version.number: scan_version(self.spark, self.table, version)
            for version in versions
        }
        batches = batches or {0: empty_table(self.spark, self.table)}
        return union_all(
            df.withColumn("_batch", F.lit(batch_id)) for batch_id, df in batches.items()
        )

    def _write(self, df: DataFrame, batch_id: int, kind: str) -> None:
        latest_version = get_latest_version(self.spark, self.folder, self.table)
        if latest_version and latest_version.number > batch_id:
            raise RuntimeError(
                f"{self.table.name} is ahead of its stream; lost checkpoint?"
            )
        if latest_version and latest_version.number == batch_id:
            return
        df = conform_to_schema(df, self.table)
        if column := self.ranged_by:
            num_partitions = self.spark.sparkContext.defaultParallelism
            df = df.repartitionByRange(num_partitions, column).sortWithinPartitions(
                column
            )
        write_version(df, self.folder, self.table, batch_id, kind)
        if (batch_id + 1) % self.snapshot_every == 0:
            expire_table(self.spark, self.folder, self.table, keep=self.snapshot_every)
