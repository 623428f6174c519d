"""Shared helpers for building and running streaming queries."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from hireloom.sources.deliveries import (
    discover_partition_columns,
    relative_file_path,
    with_partition_values,
)
from hireloom.sources.filesystem import (
    escape_glob,
    exists,
    full_uri,
    read_json_metadata,
    write_json_metadata,
)
from hireloom.sources.schemas import Table
from hireloom.sources.scratch import checkpointed
from hireloom.sources.tables import get_source_path
from hireloom.sources.versions import get_latest_version, read_superseded_files

# State grows with the data, so store it off-heap in RocksDB unless the session overrides this.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Prevents queries started from different threads from unsetting each other's state store settings.
_query_start_lock = Lock()


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger settings for a streaming query.

    By default the query processes all available files and stops, which suits scheduled runs. With
    an ``interval`` such as '1 minute' it keeps polling. ``files_per_batch`` limits the batch size.
    """

    interval: str | None = None
    files_per_batch: int = 10_000


AVAILABLE_NOW = TriggerConfig()


def read_stream(
    spark: SparkSession, folder: str, table: Table, out_dir: str, pace: TriggerConfig
) -> DataFrame:
    """Stream a table's source files and latest version, recursively and regardless of file age.

    Appends to a versioned table are supported. Overwriting it invalidates rows that the streams in
    ``out_dir`` have already processed, so resuming raises an error. The same applies if the table
    was moved, because Spark would treat all of its files as new.
    """
    version = get_latest_version(spark, folder, table)
    relative_paths = [f"{table.name}.parquet"]
    source_path = get_source_path(folder, table)
    if not version and not exists(spark, source_path):
        raise FileNotFoundError(source_path)
    if version:
        relative_paths.append(version.path.removeprefix(f"{folder}/"))
    metadata_path = f"{out_dir}/checkpoints/{table.name}.followed"
    input_uris = [full_uri(spark, f"{folder}/{path}") for path in relative_paths]
    with _query_start_lock:
        if not exists(spark, metadata_path):
            write_json_metadata(spark, metadata_path, input_uris)
        elif read_json_metadata(spark, metadata_path) != input_uris:
            raise RuntimeError(
                f"{table.name} was replaced or moved; start its stream anew"
            )
    reader = spark.readStream.schema(table.ddl).options(
        maxFileAge="36500d",
        maxFilesPerTrigger=pace.files_per_batch,
        recursiveFileLookup=True,
    )
    # A glob pattern allows the source to be either a single file or a directory.
    stream = reader.parquet(f"{escape_glob(folder)}/{{{','.join(relative_paths)}}}")
    if not exists(spark, source_path):
        return stream
    stream = stream.withColumn("_path", relative_file_path(spark, source_path))
    superseded = read_superseded_files(spark, version).select(
        F.col("path").alias("_path")
    )
    stream = with_partition_values(
        stream, F.col("_path"), discover_partition_columns(spark, source_path, table)
    )
    return stream.join(superseded, "_path", "left_anti").select(*table.columns)


def with_batch_time(stream: DataFrame) -> DataFrame:
    """Add the micro-batch start timestamp, which Spark logs and reuses on replay."""
    return stream.withColumn("_batch_time", F.current_timestamp())


def is_first_batch_with(condition: Column | None = None) -> Column:
    """Return an aggregate that is true in the first batch where a group has a matching row.

    Requires update mode and ``with_batch_time``. Used instead of ``dropDuplicates``, which sends
    all duplicates of a row to one task, whereas an aggregation combines them before the shuffle.
    Timestamps are compared only for equality, so this is safe if the clock moves backwards.
    """
    batch_time = (
        F.col("_batch_time")
        if condition is None
        else F.when(condition, F.col("_batch_time"))
    )
    now = F.current_timestamp()
    return F.min(batch_time).eqNullSafe(now) & F.max(batch_time).eqNullSafe(now)


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the batch where it first appears."""
    grouped = with_batch_time(stream).groupBy(*stream.columns)
    return (
        grouped.agg(is_first_batch_with().alias("_is_new"))
        .filter("_is_new")
        .drop("_is_new")
    )


@contextmanager
def _state_settings(spark: SparkSession) -> Iterator[None]:
    unset_keys = [key for key in STATE_SETTINGS if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, STATE_SETTINGS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def run_stream(
    spark: SparkSession,
    writer: DataStreamWriter,
    out_dir: str,
    table: Table,
    pace: TriggerConfig,
) -> None:
    """Run the query that maintains ``table``, resuming from its checkpoint in ``out_dir``."""
    trigger = (
        {"processingTime": pace.interval} if pace.interval else {"availableNow": True}
    )
    checkpoint_dir = f"{out_dir}/checkpoints/{table.name}"
    if get_latest_version(spark, out_dir, table) and not exists(spark, checkpoint_dir):
        raise RuntimeError(
            f"{table.name} has rows but no checkpoint; start in a new folder"
        )
    with _query_start_lock, _state_settings(spark):
        query = (
            writer.option("checkpointLocation", checkpoint_dir)
            .trigger(**trigger)
            .start()
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def run_batches(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    out_dir: str,
    table: Table,
    pace: TriggerConfig,
) -> None:
    """Call ``process_batch`` with each micro-batch of new or updated rows and its batch id."""

    def checkpoint_and_process(batch_df: DataFrame, batch_id: int) -> None:
        # Materialize the batch so that each action does not rerun the stateful operator.
        process_batch(checkpointed(batch_df), batch_id)

    writer = stream.writeStream.outputMode("update").foreachBatch(
        checkpoint_and_process
    )
    run_stream(stream.sparkSession, writer, out_dir, table, pace)
