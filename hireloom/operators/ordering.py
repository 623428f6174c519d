"""Global rank, lag and lead without moving a whole table or key into a single task.

Range partitioning splits the sorted rows into evenly sized partitions, even within a hot key.
Each partition is processed independently, and only small per-partition summaries are exchanged.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hireloom.functions.expressions import constant
from hireloom.sources.scratch import checkpointed

# ``monotonically_increasing_id`` stores the partition ID above this many bits of row index.
_ROW_INDEX_BITS = 33


def range_partition_and_sort(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Sort ``df`` and add a partition ID (``_slice``) and an increasing row ID (``_place``).

    Range boundaries are sampled and differ between evaluations, so the result is checkpointed.
    """
    sorted_df = df.orderBy(*order).withColumn("_place", F.monotonically_increasing_id())
    partition_id = F.shiftright("_place", _ROW_INDEX_BITS).cast("int")
    return checkpointed(sorted_df).withColumn("_slice", partition_id)


def with_global_rank(
    df: DataFrame, order: Sequence[Column | str], rank_col: str = "rank"
) -> DataFrame:
    """Return the rows sorted and ranked 1..n by ``order``, which should have no ties."""
    sorted_df = range_partition_and_sort(df, order)
    partition_sizes = dict(sorted_df.groupBy("_slice").count().collect())
    counts = (
        partition_sizes.get(index, 0)
        for index in range(max(partition_sizes, default=0))
    )
    rank_offsets = constant(list(accumulate(counts, initial=1)), "array<bigint>")
    rank = F.get(rank_offsets, "_slice") + F.col("_place") % (1 << _ROW_INDEX_BITS)
    return sorted_df.select(rank.alias(rank_col), *df.columns)


def with_lag_and_lead(
    sorted_df: DataFrame, key: str, value_cols: Sequence[str]
) -> DataFrame:
    """Add each row's 1-based ``position`` in its key, and its ``previous`` and ``following`` rows.

    Both are structs of ``value_cols``, null at the ends of a key. ``sorted_df`` must come from
    ``range_partition_and_sort`` with the non-null ``key`` first in the sort order, and may have
    been filtered since.
    """
    row = F.struct(*value_cols)
    group_cols = ["_slice", key]

    # Only a partition's first and last keys can span other partitions: two rows per partition.
    boundary_keys = (
        sorted_df.groupBy("_slice")
        .agg(F.array(F.min(key), F.max(key)).alias("ends"))
        .select("_slice", F.explode("ends").alias(key))
    )
    boundary_stats = (
        sorted_df.join(F.broadcast(boundary_keys), group_cols, "left_semi")
        .groupBy(*group_cols)
        .agg(
            F.count("*").alias("length"),
            F.min_by(row, "_place").alias("first"),
            F.max_by(row, "_place").alias("last"),
        )
    )
    cross_partition_window = Window.partitionBy(key).orderBy("_slice")
    boundary_context = boundary_stats.select(
        *group_cols,
        (F.sum("length").over(cross_partition_window) - F.col("length")).alias(
            "_earlier"
        ),
        F.lag("last").over(cross_partition_window).alias("_before"),
        F.lead("first").over(cross_partition_window).alias("_after"),
    )

    local_window = Window.partitionBy(*group_cols).orderBy("_place")
    return sorted_df.join(F.broadcast(boundary_context), group_cols, "left").select(
        *sorted_df.columns,
        (F.row_number().over(local_window) + F.zeroifnull("_earlier")).alias(
            "position"
        ),
        F.coalesce(F.lag(row).over(local_window), "_before").alias("previous"),
        F.coalesce(F.lead(row).over(local_window), "_after").alias("following"),
    )
