"""Inventory a landing directory to find duplicates and files that screening skips."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hireloom.operators.joins import salted_left_join
from hireloom.sources.scratch import checkpointed


def file_inventory(files: DataFrame) -> DataFrame:
    """Find duplicates in ``(path, size, status, digest)``, adding ``copies`` and ``first_path``.

    Digests are shuffled instead of file contents, and the join is salted to handle skewed digests.
    Unreadable files have a null digest and are never treated as duplicates.
    """
    files = checkpointed(files)
    duplicate_digests = (
        files.groupBy("digest")
        .agg(F.count("*").alias("copies"), F.min("path").alias("first_path"))
        .filter("copies > 1")
    )
    return salted_left_join(
        files, duplicate_digests, "digest", spread_by="path"
    ).select(
        "path",
        F.regexp_extract("path", r"(?s)\A(.*)/", 1).alias("folder"),
        F.col("size").alias("size_bytes"),
        "status",
        F.coalesce("copies", F.lit(1)).alias("copies"),
        F.coalesce("first_path", "path").alias("first_path"),
    )


def inventory_totals(inventory: DataFrame) -> DataFrame:
    """Return file and byte totals per status, overall and for duplicates of an earlier path."""
    is_duplicate = F.col("path") != F.col("first_path")
    return inventory.groupBy("status").agg(
        F.count("*").alias("files"),
        F.zeroifnull(F.sum("size_bytes")).alias("bytes"),
        F.count_if(is_duplicate).alias("surplus_files"),
        F.zeroifnull(F.sum(F.when(is_duplicate, F.col("size_bytes")))).alias(
            "surplus_bytes"
        ),
    )
