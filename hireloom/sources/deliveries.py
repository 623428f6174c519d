"""Read source files from upstream systems and track which ones have already been ingested.

A file is identified by its path relative to the table location, at any depth, so the folder can be
copied, moved or restored. The ledger of ingested files is a DataFrame joined to the file listing.
Modification times are only an optimization: if one differs from the ledger, the file is read to
check whether its rows changed. A new file with exactly the same rows as an ingested file that is
now missing is treated as a rename.
"""

import re
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hireloom.operators.joins import skew_safe_semi_join
from hireloom.sources import filesystem
from hireloom.sources.exports import exchange_reader
from hireloom.sources.schemas import Table
from hireloom.sources.scratch import checkpointed

LEDGER = Table(
    "_deliveries",
    "path string, size bigint, modified bigint, digest decimal(38,0)",
    key=("path",),
)

# Maximum number of file paths handled in Python. Larger sets stay in Spark, with the same result.
MAX_NAMED_FILES = 10_000

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_MAX_PATHS_IN_ERROR = 20


class SourceFileChangedError(RuntimeError):
    """Raised when the rows of a previously ingested file have changed."""


def scan(
    spark: SparkSession,
    ddl: str,
    *paths: str,
    file_format: str = "parquet",
    **options: object,
) -> DataFrame:
    """Read literal paths with an explicit schema. Mismatched CSV headers or bad records raise."""
    if file_format in ("csv", "json"):
        reader = exchange_reader(spark, file_format).options(
            mode="FAILFAST", enforceSchema=False
        )
    else:
        reader = spark.read.format(file_format)
    return (
        reader.options(**options)
        .schema(ddl)
        .load(list(map(filesystem.escape_glob, paths)))
    )


def empty_table(spark: SparkSession, table: Table) -> DataFrame:
    """Return an empty DataFrame that the optimizer can prune from joins and unions."""
    null_exprs = [
        f"CAST(NULL AS {dtype}) AS `{name}`" for name, dtype in table.types.items()
    ]
    return spark.range(0).selectExpr(*null_exprs).filter("false")


def percent_decode(text: Column) -> Column:
    """Decode a percent-encoded URI component."""
    return F.coalesce(F.try_url_decode(F.replace(text, F.lit("+"), F.lit("%2B"))), text)


def relative_file_path(spark: SparkSession, location: str) -> Column:
    """Return each row's file path relative to ``location`` (empty if ``location`` is the file)."""
    scheme_authority_pattern = r"^[^/]*(?://[^/]*)?"
    depth = len(
        re.findall(
            "/[^/]",
            re.sub(scheme_authority_pattern, "", filesystem.full_uri(spark, location)),
        )
    )
    prefix_pattern = rf"{scheme_authority_pattern}(?:/[^/]+){{{depth}}}/?"
    return percent_decode(F.regexp_replace("_metadata.file_path", prefix_pattern, ""))


def with_partition_values(
    df: DataFrame, path: Column, partition_types: dict[str, str]
) -> DataFrame:
    """Populate partition columns from folders like ``department=Sales`` in each row's ``path``."""

    def parse_partition_value(column: str) -> Column:
        value = F.regexp_extract(
            path, rf"(?:^|/){column}=(?!{_NULL_PARTITION}/)([^/]+)/", 1
        )
        return percent_decode(F.nullif(value, F.lit(""))).cast(partition_types[column])

    return df.withColumns(
        {
            column: F.coalesce(parse_partition_value(column), column)
            for column in partition_types
        }
    )


def _get_partition_layouts(df: DataFrame, location: str) -> set[tuple[str, ...]]:
    """Return a scan's distinct partition key sequences. Non-partition folders have an empty key."""
    # ``DataFrame.inputFiles`` would make one JVM call per file.
    spark = df.sparkSession
    input_files = df._jdf.inputFiles()
    if len(input_files) > MAX_NAMED_FILES:
        partition_keys = F.regexp_extract_all("path", F.lit("(?:([^/]*)=)?[^/=]*/"), 1)
        layouts = list_source_files(spark, location).select(partition_keys).distinct()
        return {tuple(layout) for (layout,) in layouts.collect()}
    depth = len(re.split("/+", filesystem.full_uri(spark, location).rstrip("/")))
    files = spark._jvm.scala.Predef.genericWrapArray(input_files).mkString("\n")
    folders = {file.rpartition("/")[0] for file in files.splitlines()}
    return {
        tuple(name.rpartition("=")[0] for name in re.split("/+", folder)[depth:])
        for folder in folders
    }


def _declared(layouts: set[tuple[str, ...]], table: Table) -> dict[str, str]:
    return {
        key: table.types[key]
        for layout in layouts
        for key in layout
        if key in table.types
    }


def _scan_files_with_join(
    spark: SparkSession, location: str, table: Table, files: DataFrame, file_format: str
) -> DataFrame:
    """Read rows with ``_path`` via a full scan and semi join, for file lists too big to collect."""
    if missing_file := files.join(
        list_source_files(spark, location), "path", "left_anti"
    ).first():
        raise FileNotFoundError(f"{location}/{missing_file.path}")
    df = scan(
        spark, table.ddl, location, file_format=file_format, recursiveFileLookup=True
    )
    path = relative_file_path(spark, location)
    partition_types = _declared(_get_partition_layouts(df, location), table)
    df = with_partition_values(
        df.withColumn("_path", path), F.col("_path"), partition_types
    )
    requested_paths = files.select(F.col("path").alias("_path"))
    return skew_safe_semi_join(df, requested_paths, "_path", table.columns[0]).select(
        *table.columns, "_path"
    )


def scan_source_files(
    spark: SparkSession,
    location: str,
    table: Table,
    only: DataFrame | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Read all files under ``location``, or those listed in ``only`` with an added ``_path``.

    Partition columns are populated from folder names such as ``department=Sales``. If all files
    share the same partition layout, filters on those columns use partition pruning.
    """
    paths = [location]
    if only is not None:
        # Planning a scan requires the file paths, so collect a bounded number to the driver.
        path_rows = only.select("path").take(MAX_NAMED_FILES + 1)
        if len(path_rows) > MAX_NAMED_FILES:
            return _scan_files_with_join(spark, location, table, only, file_format)
        paths = [f"{location}/{row.path}".rstrip("/") for row in path_rows]
        if not paths:
            return empty_table(spark, table).withColumn("_path", F.lit(""))
    df = scan(
        spark, table.ddl, *paths, file_format=file_format, recursiveFileLookup=True
    )
    layouts = _get_partition_layouts(df, location)
    path = relative_file_path(spark, location)
    if partition_types := _declared(layouts, table):
        if len(layouts) == 1 and all(*layouts):
            df = scan(
                spark, table.ddl, *paths, file_format=file_format, basePath=location
            )
        else:
            df = with_partition_values(df, path, partition_types)
    return df.select(*table.columns, *([] if only is None else [path.alias("_path")]))


def discover_partition_columns(
    spark: SparkSession, location: str, table: Table
) -> dict[str, str]:
    """Return the names and types of the partition columns found under ``location``."""
    df = scan(spark, table.ddl, location, recursiveFileLookup=True)
    return _declared(_get_partition_layouts(df, location), table)


def list_source_files(spark: SparkSession, location: str) -> DataFrame:
    """List ``path``, ``size`` and ``modified`` for each source file without opening it."""
    if not filesystem.exists(spark, location):
        return empty_table(spark, LEDGER).drop("digest")
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    return reader.load(filesystem.escape_glob(location)).select(
        relative_file_path(spark, location).alias("path"),
        F.col("length").alias("size"),
        F.unix_millis("modificationTime").alias("modified"),
    )


class Arrivals(NamedTuple):
    """A diff of source ``files`` against a ledger, flagging new, missing and possibly changed."""

    location: str
    table: Table
    file_format: str
    files: DataFrame

    @classmethod
    def at(
        cls,
        location: str,
        table: Table,
        ingested_files: DataFrame,
        verify: bool = False,
        file_format: str = "parquet",
    ) -> "Arrivals":
        """Diff against ``ingested_files``. ``verify`` also flags files with unchanged metadata."""
        source_files = list_source_files(ingested_files.sparkSession, location)
        current_meta, previous_meta = (
            F.struct("size", "modified").alias(name) for name in ("now", "before")
        )
        joined = source_files.select("path", current_meta).join(
            ingested_files.select("path", previous_meta, "digest"), "path", "full"
        )
        needs_verification = (
            F.isnotnull("before") if verify else F.col("now") != F.col("before")
        )
        files = joined.withColumn("facts", F.coalesce("now", "before")).select(
            "path",
            "facts.*",
            "digest",
            F.isnull("before").alias("is_new"),
            F.isnull("now").alias("is_gone"),
            (F.isnotnull("now") & needs_verification)
            .eqNullSafe(True)
            .alias("is_doubtful"),
        )
        return cls(
            location, table, file_format, checkpointed(files)
        )._with_renamed_files()

    def _with_renamed_files(self) -> "Arrivals":
        """Reclassify new files matching a missing file's size and digest as ``is_doubtful``."""
        missing = (
            self.files.filter("is_gone")
            .select("size", F.col("digest").alias("holds"))
            .distinct()
        )
        size_matches = self.files.filter("is_new").join(
            missing.select("size").distinct(), "size", "left_semi"
        )
        if size_matches.isEmpty():
            return self
        renamed = self._digested(size_matches).join(
            missing, ["size", "holds"], "left_semi"
        )
        files = self.files.join(
            renamed.select("path", "holds"), "path", "left"
        ).withColumns(
            {
                "digest": F.coalesce("digest", "holds"),
                "is_new": F.col("is_new") & F.isnull("holds"),
                "is_doubtful": F.col("is_doubtful") | F.isnotnull("holds"),
            }
        )
        return self._replace(files=checkpointed(files.drop("holds")))

    def _scan(self, files: DataFrame) -> DataFrame:
        spark = files.sparkSession
        return scan_source_files(
            spark, self.location, self.table, files, self.file_format
        )

    def rows_of(self, files: DataFrame) -> DataFrame:
        return self._scan(files).drop("_path")

    def new_rows(self) -> DataFrame:
        return self.rows_of(self.files.filter("is_new"))

    def _digested(self, files: DataFrame) -> DataFrame:
        """Add ``holds``, a digest of each file's rows independent of row order and encoding."""
        df = self._scan(files)
        # xxhash64 ignores nulls, so also hash a null indicator for each column.
        row_hash = F.xxhash64(*self.table.columns, *map(F.isnull, self.table.columns))
        digests = df.groupBy(F.col("_path").alias("path")).agg(
            F.sum(row_hash.cast("decimal(28,0)")).alias("holds")
        )
        return files.join(digests, "path", "left").withColumn(
            "holds", F.zeroifnull("holds")
        )

    def unchanged(self) -> "Arrivals":
        """Return self, or raise if an ingested file's rows changed. Missing files are allowed."""
        changed = self._digested(self.files.filter("is_doubtful")).filter(
            "holds <> digest"
        )
        if rows := changed.orderBy("path").limit(_MAX_PATHS_IN_ERROR).collect():
            paths = ", ".join(f"{self.location}/{row.path}".rstrip("/") for row in rows)
            raise SourceFileChangedError(
                f"deliveries changed after they were taken: {paths}. "
                "Restore them and deliver corrections under new names, or reload the table."
            )
        return self

    def ledger(self) -> DataFrame:
        """Return an updated ledger that records every file as ingested in its current state."""
        needs_digest = F.col("is_new") | F.col("is_doubtful")
        refreshed = self._digested(self.files.filter(needs_digest)).withColumn(
            "digest", F.col("holds")
        )
        return self.files.filter(~needs_digest).unionByName(refreshed.drop("holds"))
