"""Joins that profile their input first to detect skewed keys and decide whether to broadcast."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hireloom.functions.expressions import constant

# A hot key is salted until no salt bucket holds more than 1 / TARGET_SPLITS of all rows.
TARGET_SPLITS = 2_000
MAX_BROADCAST_BYTES = 16 << 20

_MIN_SPLIT_SIZE = 100
_MAX_PUSHDOWN_KEYS = 200


def estimate_salt_counts_and_total(
    df: DataFrame, key: str, weight: Column
) -> tuple[Column, int]:
    """Return an expression for the number of salts each key needs, and the sum of ``weight``.

    Both are computed in a single pass, using a frequent-items sketch to find the hot keys.
    """
    key_hash = F.xxhash64(key)
    sketch = F.call_function(
        "approx_top_k", key_hash, F.lit(TARGET_SPLITS), F.lit(4 * TARGET_SPLITS)
    )
    row_count, top_keys, total_weight = df.agg(
        F.count("*"), sketch, F.sum(weight)
    ).first()
    split_size = max(row_count // TARGET_SPLITS, _MIN_SPLIT_SIZE)
    hot_keys = {
        item: count // split_size + 1 for item, count in top_keys if count > split_size
    }
    salt_counts = F.map_from_arrays(
        constant(list(hot_keys), "array<bigint>"),
        constant(list(hot_keys.values()), "array<int>"),
    )
    return F.coalesce(salt_counts[key_hash], F.lit(1)), total_weight or 0


def salted_left_join(
    df: DataFrame, lookup: DataFrame, key: str, spread_by: str
) -> DataFrame:
    """Left-join ``lookup``, which must have one row per key, salting hot keys to avoid skew.

    Rows with a hot key (including null) are salted by ``spread_by``, and the lookup row is
    replicated for each salt. The key column of ``df`` is read twice, so it should be cheap to read.
    """
    num_salts, _ = estimate_salt_counts_and_total(df, key, F.lit(0))
    salted = df.withColumn("_salt", F.pmod(F.hash(spread_by), num_salts))
    replicated = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted.join(replicated, [key, "_salt"], "left").drop("_salt")


def is_broadcastable(df: DataFrame, max_bytes: int | None = None) -> bool:
    """Return whether a DataFrame of numeric and string columns is small enough to broadcast."""
    variable_width_cols = [
        name for name, dtype in df.dtypes if dtype in ("string", "binary")
    ]
    byte_lengths = (F.zeroifnull(F.octet_length(name)) for name in variable_width_cols)
    row_bytes = sum(byte_lengths, start=F.lit(8 * (len(df.columns) + 1)))
    return df.agg(F.zeroifnull(F.sum(row_bytes))).first()[0] <= (
        max_bytes or MAX_BROADCAST_BYTES
    )


def broadcast_if_small(df: DataFrame, max_bytes: int | None = None) -> DataFrame:
    """Add a broadcast hint to a DataFrame of numeric and string columns if it is small enough.

    Larger inputs fall back to a shuffle join. Intended for checkpointed DataFrames, whose size the
    planner only learns after it has also shuffled the other side of the join.
    """
    return F.broadcast(df) if is_broadcastable(df, max_bytes) else df


def prefilter_by_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi-join ``df`` to ``keys`` if they can be broadcast; otherwise return ``df`` unfiltered."""
    if is_broadcastable(keys):
        return df.join(F.broadcast(keys), keys.columns, "left_semi")
    return df


def skew_safe_semi_join(
    df: DataFrame, keys: DataFrame, key: str, spread_by: str
) -> DataFrame:
    """Semi-join ``df`` to ``keys``, which must be distinct, using a broadcast or salted join."""
    keys = keys.select(key)
    if is_broadcastable(keys):
        return df.join(F.broadcast(keys), key, "left_semi")
    flagged = salted_left_join(
        df, keys.withColumn("_wanted", F.lit(True)), key, spread_by
    )
    return flagged.filter("_wanted").drop("_wanted")


def filter_by_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Filter ``df`` by the single-column ``keys``, using predicate pushdown for small key sets."""
    (key,) = keys.columns
    key_values = [value for (value,) in keys.take(_MAX_PUSHDOWN_KEYS + 1)]
    if len(key_values) <= _MAX_PUSHDOWN_KEYS:
        return df.filter(F.col(key).isin(key_values))
    return df.join(broadcast_if_small(keys), key, "left_semi")
