"""Path utilities built on the session's Hadoop FileSystem API, so any storage scheme works.

This module tracks the directories created by the current process and deletes only those. A wrong
argument or an unrelated directory with a matching name therefore cannot cause data loss.
"""

import json
import re
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from datetime import UTC, datetime

from pyspark.sql import SparkSession

STAGING, SET_ASIDE = "_staging", "_replaced"
PUBLISH_METADATA_FILE = "_published"

# Directories created by this process: in-progress writes, finished writes, and the write IDs of
# those published under a fixed name.
_in_progress: set[str] = set()
_finished: set[str] = set()
_published: dict[str, str] = {}


def _resolve(spark: SparkSession, location: str):
    # Looking up the fully qualified class name takes one JVM call instead of one per package.
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def escape_glob(location: str) -> str:
    """Escape glob characters in a literal path, since Spark readers treat every path as a glob."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", location)


def full_uri(spark: SparkSession, location: str) -> str:
    """Return the fully qualified URI of ``location``, as Spark would resolve it."""
    fs, path = _resolve(spark, location)
    return fs.makeQualified(path).toUri().toASCIIString()


def exists(spark: SparkSession, location: str) -> bool:
    fs, path = _resolve(spark, location)
    return fs.exists(path)


def is_file(spark: SparkSession, location: str) -> bool:
    fs, path = _resolve(spark, location)
    return fs.isFile(path)


def list_names_descending(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield the child names of ``folder`` in descending order, fetched lazily from the JVM."""
    fs, path = _resolve(spark, folder)
    if fs.exists(path):
        java = spark._jvm.java
        statuses = fs.listStatus(path)
        # Py4J only resolves the ``sort`` overload for a plain Object[].
        children = spark.sparkContext._gateway.new_array(
            java.lang.Object, len(statuses)
        )
        java.lang.System.arraycopy(statuses, 0, children, 0, len(statuses))
        java.util.Arrays.sort(children)
        for index in reversed(range(len(children))):
            yield children[index].getPath().getName()


def list_subfolders(spark: SparkSession, folder: str) -> list[str]:
    """Return sorted immediate subdirectory names, or [] if ``folder`` is not a directory."""
    fs, path = _resolve(spark, folder)
    entries = fs.listStatus(path) if fs.isDirectory(path) else []
    return sorted(entry.getPath().getName() for entry in entries if entry.isDirectory())


def disk_usage(spark: SparkSession, location: str) -> tuple[int, int]:
    """Return a directory's recursive file count and total size in bytes."""
    fs, path = _resolve(spark, location)
    summary = fs.getContentSummary(path)
    return summary.getFileCount(), summary.getLength()


def create_marker_file(spark: SparkSession, location: str) -> None:
    """Create an empty file."""
    fs, path = _resolve(spark, location)
    fs.create(path, False).close()


def write_json_metadata(spark: SparkSession, location: str, content) -> None:
    """Write a small value as JSON to a new file."""
    fs, path = _resolve(spark, location)
    with closing(fs.create(path, False)) as file:
        file.write(json.dumps(content).encode())


def read_json_metadata(spark: SparkSession, location: str):
    """Return the value written by ``write_json_metadata``, or None if the file does not exist."""
    fs, path = _resolve(spark, location)
    if not fs.exists(path):
        return None
    with closing(fs.open(path)) as file:
        return json.loads(file.readAllBytes())


def is_in_progress(spark: SparkSession, location: str) -> bool:
    return full_uri(spark, location) in _in_progress


def is_written_by_current_run(spark: SparkSession, location: str) -> bool:
    return full_uri(spark, location) in _finished


def remove_if_own(spark: SparkSession, location: str) -> bool:
    """Delete a directory if this process created and finished it. Return whether it is gone."""
    uri, (fs, path) = full_uri(spark, location), _resolve(spark, location)
    if uri in _finished and fs.delete(path, True):
        _finished.discard(uri)
    return not fs.exists(path)


@contextmanager
def new_folder(spark: SparkSession, location: str) -> Iterator[str]:
    """Yield an output path that must not exist yet, and delete it if the write fails."""
    uri, (fs, path) = full_uri(spark, location), _resolve(spark, location)
    if fs.exists(path):
        raise FileExistsError(location)
    _in_progress.add(uri)
    try:
        yield location
    except BaseException:
        fs.delete(path, True)
        raise
    finally:
        # Tasks from a failed write may still add files, so track the directory on failure too.
        _finished.add(uri)
        _in_progress.discard(uri)


def move(spark: SparkSession, source: str, destination: str) -> None:
    (fs, src_path), (_, dst_path) = _resolve(spark, source), _resolve(
        spark, destination
    )
    fs.mkdirs(dst_path.getParent())
    if fs.exists(dst_path) or not fs.rename(src_path, dst_path):
        raise OSError(f"could not move {source} to {destination}")


def _generate_timestamped_id() -> str:
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"


@contextmanager
def moved_into(spark: SparkSession, folder: str, name: str, home: str) -> Iterator[str]:
    """Yield a new directory under ``folder/_staging`` and move it into ``home`` on success."""
    write_id = _generate_timestamped_id()
    with new_folder(spark, f"{folder}/{STAGING}/{write_id}-{name}") as staging_dir:
        yield staging_dir
        move(spark, staging_dir, f"{home}/{write_id}")
    _finished.add(full_uri(spark, f"{home}/{write_id}"))


@contextmanager
def swapped_in(spark: SparkSession, folder: str, name: str) -> Iterator[str]:
    """Yield a staging directory and move it to ``folder/name`` on success.

    An existing target is backed up under ``folder/_replaced``. It is left untouched if the write
    fails, and restored if the staging directory cannot be moved into place.
    """
    write_id = _generate_timestamped_id()
    target = f"{folder}/{name}"
    backup = f"{folder}/{SET_ASIDE}/{write_id}-{name}"
    with new_folder(spark, f"{folder}/{STAGING}/{write_id}-{name}") as staging_dir:
        yield staging_dir
        write_json_metadata(spark, f"{staging_dir}/{PUBLISH_METADATA_FILE}", write_id)
        if is_replacing := exists(spark, target):
            move(spark, target, backup)
        try:
            move(spark, staging_dir, target)
        except BaseException:
            if is_replacing:
                move(spark, backup, target)
            raise
    # Another process may have published since our last write; only claim a backup that we wrote.
    prev_id = _published.get(full_uri(spark, target))
    if prev_id and prev_id == read_json_metadata(
        spark, f"{backup}/{PUBLISH_METADATA_FILE}"
    ):
        _finished.add(full_uri(spark, backup))
    _published[full_uri(spark, target)] = write_id


@contextmanager
def published_as(spark: SparkSession, target: str) -> Iterator[str]:
    """Yield a staging directory for a single Spark part file, then move that file to ``target``."""
    staging_dir = f"{target}.{uuid.uuid4().hex}.staging"
    hadoop = spark._jvm.org.apache.hadoop.fs
    fs, staging_path = _resolve(spark, staging_dir)
    try:
        yield staging_dir
        (part_file,) = [
            name
            for name in list_names_descending(spark, staging_dir)
            if name.startswith("part-")
        ]
        rename_options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
        rename_options[0] = hadoop.Options.Rename.OVERWRITE
        context = hadoop.FileContext.getFileContext(fs.getUri(), fs.getConf())
        context.rename(
            hadoop.Path(staging_path, part_file), hadoop.Path(target), rename_options
        )
    finally:
        fs.delete(staging_path, True)
