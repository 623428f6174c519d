"""Pass texts and lookup tables to Python workers in size-limited Arrow batches."""

import gc
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

BATCH_BYTES = 2 << 20
_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

COMPRESSED_DDL = "compressed binary"

BatchTransform = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]
TextTransform = Callable[..., Iterable[tuple]]


def extract_texts(batch: pa.RecordBatch | pa.Table) -> list[str]:
    """Return the ``text`` column as a list. Nulls become empty and invalid UTF-8 becomes U+FFFD."""
    raw_texts = batch["text"].cast(pa.large_binary()).to_pylist()
    return [text.decode(errors="replace") if text else "" for text in raw_texts]


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. Several times faster than ``np.unique`` on hashes."""
    ordered = np.sort(values)
    return np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])


def compressed(columns: dict) -> pa.RecordBatch:
    """Serialize and compress part of a lookup table into one row with schema ``COMPRESSED_DDL``."""
    batch = pa.record_batch(columns)
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
        writer.write_batch(batch)
    return pa.record_batch({"compressed": [sink.getvalue().to_pybytes()]})


def broadcast_parts(parts: DataFrame) -> Broadcast:
    """Broadcast a table's ``compressed`` parts without decompressing them.

    The parts are collected on the driver, so the table must be bounded in size.
    """
    return parts.sparkSession.sparkContext.broadcast(
        [row.compressed for row in parts.collect()]
    )


def decompress_parts(parts: Broadcast) -> Iterator[tuple]:
    """Decompress a table broadcast by ``broadcast_parts`` and yield its rows as tuples."""
    for part in parts.value:
        for batch in pa.ipc.open_stream(
            part, options=pa.ipc.IpcReadOptions(use_threads=False)
        ):
            yield from zip(*batch.to_pydict().values())


def _split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches so that each exceeds ``BATCH_BYTES`` of text by at most one row."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        _, starts = np.unique(
            (np.cumsum(sizes) - sizes) // BATCH_BYTES, return_index=True
        )
        for start, stop in zip(starts, [*starts[1:], len(batch)]):
            yield batch.slice(start, stop - start)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the size of Arrow batches, which Spark buffers off-heap, unless a limit is already set.

    Jobs call this. Operators never modify the session configuration.
    """
    if spark.conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF_KEY, BATCH_BYTES)


def map_batches(
    df: DataFrame, transform: BatchTransform, schema: StructType | str
) -> DataFrame:
    """Apply ``mapInArrow`` to a DataFrame with a ``text`` column, in small batches to limit memory.

    Python workers are reused across tasks, so each task releases unused memory when it finishes.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from transform(_split_batches(batches))
        gc.collect()
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()

    return df.mapInArrow(run, schema)


def map_texts(
    df: DataFrame,
    make_transform: Callable[[], TextTransform],
    output_ddl: str,
    *extra_cols: str
) -> DataFrame:
    """Replace ``text`` and ``extra_cols`` with the columns in ``output_ddl``, without a shuffle.

    ``make_transform`` is called once per task. The transform it returns receives one list of values
    per replaced column and must produce one tuple per row.
    """
    output_schema = StructType.fromDDL(output_ddl)
    arrow_schema = to_arrow_schema(output_schema)

    def transform_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        transform = None
        for batch in batches:
            transform = transform or make_transform()
            result = dict(zip(batch.schema.names, batch.columns))
            del result["text"]
            inputs = [
                extract_texts(batch),
                *(result.pop(name).to_pylist() for name in extra_cols),
            ]
            for field, values in zip(
                arrow_schema, zip(*transform(*inputs)), strict=True
            ):
                result[field.name] = pa.array(values, field.type)
            yield pa.record_batch(result)

    return map_batches(
        df,
        transform_batches,
        StructType(df.drop("text", *extra_cols).schema.fields + output_schema.fields),
    )


def map_values(func: Callable, return_ddl: str, *columns: Column | str) -> Column:
    """Apply ``func`` to each row of ``columns`` using an Arrow UDF. Intended for small values."""
    return_type = DataType.fromDDL(return_ddl)
    arrow_type = to_arrow_type(return_type)

    @F.arrow_udf(return_type)
    def apply(*arrays: pa.Array) -> pa.Array:
        return pa.array(
            list(map(func, *(array.to_pylist() for array in arrays))), arrow_type
        )

    return apply(*columns)
