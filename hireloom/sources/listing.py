"""List, stat and read files on executors, without collecting file names to the driver.

Spark's file sources skip empty files and names that start with '_' or '.', and one unreadable file
fails the scan. These functions skip nothing. A file is identified by a ``root`` (a URI or a path
shared by all executors) and a relative ``path``, which is empty if the root is itself a file.
Non-UTF-8 bytes in a file name are escaped in the path as a backslash, 'x' and two hex digits.
"""

import hashlib
import os
import re
import sys
from collections.abc import Callable, Iterator
from functools import partial
from itertools import batched

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from hireloom.operators.keyed import union_all
from hireloom.sources.scratch import checkpointed

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_FILE_FIELDS = {
    "root": pa.string(),
    "path": pa.string(),
    "size": pa.int64(),
    "modified_at": pa.timestamp("us"),
}
_ENTRY_SCHEMA = pa.schema(_FILE_FIELDS | {"is_folder": pa.bool_()})
_CONTENT_SCHEMA = pa.schema(
    _FILE_FIELDS | {"content": pa.binary(), "read_error": pa.string()}
)

_NAMES_PER_PAGE = 10_000
_ESCAPED_BYTE = re.compile(rb"\\x([89a-f][0-9a-f])")

# Estimated cost of opening a file, expressed in bytes read.
_OPEN_COST_BYTES = 32 << 10
_BATCH_BYTES, _TASK_BYTES = 8 << 20, 128 << 20


class _FileSystemCache(dict):
    """Per-task cache mapping each root to its file system and base path."""

    def __missing__(self, root: str) -> tuple[fs.FileSystem, str]:
        return self.setdefault(
            root, fs.FileSystem.from_uri(root.replace("s3a://", "s3://", 1))
        )

    def find(self, root: str, path: str) -> tuple[fs.FileSystem, str | bytes]:
        if ".." in path.split("/"):
            raise PermissionError(f"{path} leads out of its folder")
        store, base_path = self[root]
        full_path = f"{base_path.rstrip('/')}/{path}" if path else base_path
        if (
            "\\x" in path
            and isinstance(store, fs.LocalFileSystem)
            and not os.path.lexists(full_path)
        ):
            return store, _ESCAPED_BYTE.sub(
                lambda m: bytes([int(m[1], 16)]), full_path.encode()
            )
        return store, full_path


def _get_file_metadata(info: fs.FileInfo) -> tuple[int | None, int | None, bool]:
    return (
        info.size,
        info.mtime_ns and info.mtime_ns // 1_000,
        info.type == fs.FileType.Directory,
    )


def _list_children(store: fs.FileSystem, folder: str | bytes) -> Iterator[tuple]:
    if not isinstance(store, fs.LocalFileSystem):
        entries = store.get_file_info(fs.FileSelector(folder))
        yield from ((entry.base_name, *_get_file_metadata(entry)) for entry in entries)
        return
    # On a mounted file system, names are streamed but each size costs a stat call, so defer those.
    with os.scandir(folder) as entries:
        for entry in entries:
            is_folder = entry.is_dir(follow_symlinks=False)
            if is_folder or entry.is_file() or not os.path.exists(entry):
                name = os.fsencode(entry.name).decode(errors="backslashreplace")
                yield name, None, None, is_folder


def _list_path(stores: _FileSystemCache, root: str, path: str, *_) -> Iterator[tuple]:
    store, full_path = stores.find(root, path)
    info = store.get_file_info(full_path)
    if info.is_file:
        yield root, path, *_get_file_metadata(info)
    elif info.type == fs.FileType.Directory:
        for name, *metadata in _list_children(store, full_path):
            yield root, f"{path}/{name}" if path else name, *metadata


def _stat_file(
    stores: _FileSystemCache, root: str, path: str, *facts
) -> Iterator[tuple]:
    if facts[0] is None:
        try:
            store, full_path = stores.find(root, path)
            facts = _get_file_metadata(store.get_file_info(full_path))
        except OSError:
            facts = None, None, False
    yield root, path, *facts


def _flat_map_entries(df: DataFrame, func: Callable[..., Iterator[tuple]]) -> DataFrame:
    """Repartition across all cores and flat-map each row to file entries, emitted in batches."""

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stores = _FileSystemCache()
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for entries in batched(
            (entry for row in rows for entry in func(stores, *row)), _NAMES_PER_PAGE
        ):
            yield pa.record_batch(list(zip(*entries)), _ENTRY_SCHEMA)

    repartitioned = df.repartition(
        df.sparkSession.sparkContext.defaultParallelism, "root", "path"
    )
    return repartitioned.mapInArrow(
        map_partition, from_arrow_schema(_ENTRY_SCHEMA, prefer_timestamp_ntz=True)
    )


def list_files(roots: DataFrame, recursive: bool = True) -> DataFrame:
    """Return ``root``, ``path``, ``size`` and ``modified_at`` for the files under each ``root``.

    Traversal is breadth-first, with each level's directories distributed across tasks. A directory
    must be listed by a single task, but its stat calls run in parallel. A missing root yields no
    files, and directory symlinks are not followed.
    """
    folders = roots.select("root", F.lit("").alias("path")).dropna().distinct()
    levels = []
    if not recursive:
        levels.append(_flat_map_entries(folders, _list_path))
    while recursive and not (levels and folders.isEmpty()):
        levels.append(checkpointed(_flat_map_entries(folders, _list_path)))
        folders = levels[-1].where("is_folder")
    return _with_file_metadata(union_all(levels).where("NOT is_folder"))


def describe_files(manifest: DataFrame) -> DataFrame:
    """Return the same columns as ``list_files`` for a manifest of ``root`` and ``path`` pairs.

    No directories are listed, and entries are deduplicated. Missing files have a null size. So do
    paths with a '..' segment, which are never opened, to prevent traversal outside the root.
    """
    placeholders = [
        "BIGINT(NULL) size",
        "CAST(NULL AS timestamp_ntz) modified_at",
        "false is_folder",
    ]
    return _with_file_metadata(
        manifest.select("root", "path")
        .dropna()
        .distinct()
        .selectExpr("*", *placeholders)
    )


def _with_file_metadata(entries: DataFrame) -> DataFrame:
    return checkpointed(
        _flat_map_entries(entries, _stat_file).where("NOT is_folder").drop("is_folder")
    )


def _read_file_batches(
    read: Callable, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    stores = _FileSystemCache()
    buffer = []
    buffer_bytes = 0
    for batch in batches:
        for root, path, *metadata in zip(
            *(batch[name].to_pylist() for name in _FILE_FIELDS)
        ):
            try:
                store, full_path = stores.find(root, path)
                with store.open_input_file(full_path) as file:
                    content, error = read(file), None
            except OSError as exc:
                content, error = None, f"unreadable file: {exc}"
            buffer.append((root, path, *metadata, content, error))
            if (
                buffer_bytes := buffer_bytes + len(content or b"") + _OPEN_COST_BYTES
            ) >= _BATCH_BYTES:
                yield pa.record_batch(list(zip(*buffer)), _CONTENT_SCHEMA)
                buffer, buffer_bytes = [], 0
    if buffer:
        yield pa.record_batch(list(zip(*buffer)), _CONTENT_SCHEMA)


def _with_file_content(files: DataFrame, read: Callable) -> DataFrame:
    cost_bytes = (
        files.agg(F.sum(F.zeroifnull("size") + _OPEN_COST_BYTES)).first()[0] or 0
    )
    num_partitions = max(
        cost_bytes // _TASK_BYTES, files.sparkSession.sparkContext.defaultParallelism
    )
    schema = from_arrow_schema(_CONTENT_SCHEMA, prefer_timestamp_ntz=True)
    return files.repartition(num_partitions, "root", "path").mapInArrow(
        partial(_read_file_batches, read), schema
    )


def read_files(files: DataFrame, max_bytes: int = 256 << 20) -> DataFrame:
    """Add each listed file's ``content``, or a ``read_error`` if it cannot be read.

    Files larger than ``max_bytes`` also get an error, to avoid crashing the executor and the job.
    """

    def read_content(file: pa.NativeFile) -> bytes:
        if file.size() > max_bytes:
            raise OSError(f"its {file.size()} bytes are too many for one row")
        return file.read()

    return _with_file_content(files, read_content)


def digest_files(files: DataFrame) -> DataFrame:
    """Add each listed file's SHA-256 ``digest``, reading in chunks to bound memory use."""

    def compute_digest(file: pa.NativeFile) -> bytes:
        hasher = hashlib.sha256()
        while chunk := file.read(min(_BATCH_BYTES, file.size() + 1)):
            hasher.update(chunk)
        return hasher.digest()

    return _with_file_content(files, compute_digest).withColumnRenamed(
        "content", "digest"
    )
