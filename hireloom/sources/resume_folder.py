"""Read resume files from drop folders, individual files, a manifest or the landing table.

A manifest is a Parquet table with a ``path`` column, or a text file with one path per line. When
given with a single folder, its paths are relative to that folder, which is not listed. On its own,
it specifies the folders or files to read. When multiple folders are possible, each file's ``path``
is prefixed with its root folder.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hireloom.functions.expressions import constant
from hireloom.sources import filesystem, listing
from hireloom.sources.deliveries import scan, percent_decode
from hireloom.sources.schemas import RESUME_FILES
from hireloom.sources.tables import read_table

RESUME_EXTENSIONS = ("txt", "md", "pdf")

SCREENED = "screened"
IN_SUBFOLDER = "in_subfolder"
UNSUPPORTED = "unsupported"

Locations = str | Sequence[str] | None


def screening_status() -> Column:
    """Return ``SCREENED`` for an eligible drop folder ``path``, or the reason it is skipped.

    A file passed directly has an empty path and is screened regardless of its extension.
    """
    path = F.col("path")
    return (
        F.when(
            ~path.rlike(rf"(?i)(?:\A|\.(?:{'|'.join(RESUME_EXTENSIONS)}))\z"),
            UNSUPPORTED,
        )
        .when(path.contains("/"), IN_SUBFOLDER)
        .when(path.isNotNull(), SCREENED)
    )


def filter_resume_files(files: DataFrame) -> DataFrame:
    """Filter a batch or streaming DataFrame of landed files to resumes eligible for screening."""
    resumes = files.filter(screening_status() == SCREENED)
    return resumes.withColumn("read_error", F.lit(None).cast("string"))


def read_manifest(spark: SparkSession, location: str) -> DataFrame:
    """Read a manifest's ``path`` column, as text if its name ends in '.txt', else as Parquet."""
    file_format = "text" if location.endswith(".txt") else "parquet"
    paths = scan(spark, "path string", location, file_format=file_format)
    return paths.withColumn("path", F.regexp_replace("path", r"^\./", "")).filter(
        "path <> ''"
    )


class DropFolders(NamedTuple):
    """A drop folder file listing. ``are_several`` is true if paths need a root folder prefix."""

    files: DataFrame
    are_several: bool

    @classmethod
    def at(
        cls,
        spark: SparkSession,
        locations: Locations,
        manifest: str | None = None,
        deep: bool = False,
    ) -> "DropFolders":
        """List the folders, recursively if ``deep``, or look up the files in a manifest."""
        input_paths = [locations] if isinstance(locations, str) else locations or []
        roots = [filesystem.full_uri(spark, location) for location in input_paths]
        if manifest and len(roots) > 1:
            raise ValueError("a manifest's paths can be relative to only one folder")
        if manifest and roots:
            manifest_df = read_manifest(spark, manifest).withColumn(
                "root", F.lit(roots[0])
            )
            return cls(listing.describe_files(manifest_df), False)
        if manifest:
            return cls(
                listing.list_files(read_manifest(spark, manifest).toDF("root"), deep),
                True,
            )
        roots_df = spark.tvf.explode(constant(roots, "array<string>")).toDF("root")
        return cls(listing.list_files(roots_df, deep), len(roots) > 1)

    def _full_path(self) -> Column:
        root = percent_decode(F.col("root"))
        path = F.nullif("path", F.lit(""))
        if self.are_several:
            return F.concat_ws("/", F.rtrim(root, F.lit("/")), path).alias("path")
        return F.coalesce(path, F.substring_index(root, "/", -1)).alias("path")

    def resume_files(self) -> DataFrame:
        """Return ``(path, modified_at, content, read_error)`` for files eligible for screening."""
        contents = listing.read_files(self.files.filter(screening_status() == SCREENED))
        return contents.select(
            self._full_path(), "modified_at", "content", "read_error"
        )

    def digests(self) -> DataFrame:
        """Return ``(path, size, status, digest)`` per file, with a null digest if unreadable."""
        status = screening_status().alias("status")
        return listing.digest_files(self.files).select(
            self._full_path(), "size", status, "digest"
        )


def read_resume_files(
    spark: SparkSession,
    data_dir: str,
    locations: Locations,
    manifest: str | None = None,
) -> DataFrame:
    """Read resume files from the locations or manifest, defaulting to the table in ``data_dir``."""
    if locations or manifest:
        return DropFolders.at(spark, locations, manifest).resume_files()
    return filter_resume_files(read_table(spark, data_dir, RESUME_FILES))


def read_file_digests(
    spark: SparkSession,
    data_dir: str,
    locations: Locations,
    manifest: str | None = None,
) -> DataFrame:
    """Like ``read_resume_files``, but recursively list all as ``(path, size, status, digest)``."""
    if locations or manifest:
        return DropFolders.at(spark, locations, manifest, deep=True).digests()
    return read_table(spark, data_dir, RESUME_FILES).select(
        "path",
        F.octet_length("content").cast("bigint").alias("size"),
        screening_status().alias("status"),
        F.unhex(F.sha2("content", 256)).alias("digest"),
    )
