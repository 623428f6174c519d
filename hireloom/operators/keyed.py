"""Per-key operations that tolerate heavily skewed keys."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hireloom.operators.joins import broadcast_if_small

_TOP_SALTS = 1_000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(lambda left, right: left.unionByName(right), dfs)


def latest_per_key(
    df: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order`` per key. Each task shuffles one row per key."""
    value_cols = [name for name in df.columns if name not in key]
    latest = F.max_by(F.struct(*value_cols), F.struct(*order)).alias("_latest")
    return df.groupBy(*key).agg(latest).select(*key, "_latest.*").select(*df.columns)


def upsert_by_key(
    current: DataFrame,
    updates: DataFrame,
    key: Sequence[str],
    order: Sequence[str] = (),
) -> DataFrame:
    """Upsert ``updates`` into ``current`` by key, replacing or inserting whole rows.

    With ``order``, only the latest update per key is applied; without it, keys must be unique.
    ``updates`` is read several times, so materialise it first. If its keys are small enough to
    broadcast, ``current`` is filtered without a shuffle.
    """
    if order:
        updates = latest_per_key(updates, key, order)
    unchanged = current.join(
        broadcast_if_small(updates.select(*key)), list(key), "left_anti"
    )
    return updates.select(*current.columns).unionByName(unchanged)


def with_upsert_action(
    merged: DataFrame, previous: DataFrame, updates: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Add the upsert ``action`` to each row, plus the ``previous`` values for replaced rows."""
    action = F.when(F.isnull("_existed"), "inserted").otherwise("replaced")
    upserted = (
        updates.select(*key)
        .join(previous.withColumn("_existed", F.lit(True)), list(key), "left")
        .select(*previous.columns, action.alias("action"))
    )
    return merged.join(upserted, list(key), "left").fillna({"action": "kept"})


def top_per_group(
    df: DataFrame, group_cols: Sequence[str], order: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top ``n`` rows of each group, with a 1-based ``rank``.

    Spark's window group limit keeps only ``n`` rows per group in each task before the shuffle, so
    no task receives a whole large group. That optimisation only applies up to a threshold on
    ``n``; above it, a salted first pass reduces the groups instead.
    """

    def take_top_n(input_df: DataFrame, *partition_cols: Column | str) -> DataFrame:
        rank = F.row_number().over(Window.partitionBy(*partition_cols).orderBy(*order))
        return input_df.withColumn("rank", rank).filter(F.col("rank") <= n)

    if n > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        df = take_top_n(
            df, *group_cols, F.pmod(F.xxhash64(*df.columns), F.lit(_TOP_SALTS))
        )
    return take_top_n(df, *group_cols)
