import pytest
from pyspark import TaskContext
from pyspark.sql import Window
from pyspark.sql import functions as F

from hireloom.operators import joins, keyed, ordering
from hireloom.operators.partitioning import repartition_if_underparallelized
from tests.support import assert_same_records, collect_as_map, records, collect_tuples

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")

ROWS = 6_000


@pytest.fixture
def lopsided(spark):
    """Return a skewed DataFrame: half the rows have key 50 and the rest span the other keys."""
    key = F.when(F.col("id") % 2 == 0, 50).otherwise(F.col("id") % 2001)
    return spark.range(ROWS).withColumn("key", key)


def max_partition_rows(df):
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_upsert_replaces_entire_row_with_latest_update(spark):
    current_df = spark.createDataFrame([(1, "old"), (2, "old")], "id int, bio string")
    updates_df = spark.createDataFrame(
        [(2, None, 2), (2, "early", 1), (3, "new", 1)], "id int, bio string, at int"
    )
    merged_df = keyed.upsert_by_key(current_df, updates_df, ["id"], ["at"])
    assert collect_as_map(merged_df, "id", "bio") == {1: "old", 2: None, 3: "new"}


@pytest.mark.parametrize("size", [3, 1_500])
def test_top_per_group_matches_row_number_window(lopsided, size):
    rank = F.row_number().over(Window.partitionBy("key").orderBy(F.desc("id")))
    expected = [
        row for row in records(lopsided.withColumn("rank", rank)) if row["rank"] <= size
    ]
    top_df = keyed.top_per_group(lopsided, ["key"], [F.desc("id")], size)
    assert_same_records(records(top_df), expected)


def test_salted_join_matches_left_join_and_distributes_hot_and_null_keys(
    spark, lopsided
):
    df = lopsided.withColumn("key", F.when(F.col("id") % 4 != 1, F.col("key")))
    lookup_df = spark.range(0, 900, 5).select(
        F.col("id").alias("key"), (-F.col("id")).alias("value")
    )
    joined_df = joins.salted_left_join(df, lookup_df, "key", spread_by="id")
    assert_same_records(records(joined_df), records(df.join(lookup_df, "key", "left")))
    assert (
        max_partition_rows(joined_df.filter("value IS NULL OR value <= 0")) < ROWS / 4
    )


def test_broadcast_threshold_uses_bytes_not_row_count(spark):
    small_df, large_df = (
        spark.range(10).withColumn("text", F.repeat(F.lit("x"), n)) for n in (1, 1_000)
    )
    assert joins.broadcast_if_small(small_df, max_bytes=1_000) is not small_df
    assert joins.broadcast_if_small(large_df, max_bytes=1_000) is large_df


def test_global_rank_has_no_gaps_on_skewed_data(lopsided):
    ranked_df = ordering.with_global_rank(lopsided, [F.desc("key"), "id"])
    sorted_rows = sorted(collect_tuples(lopsided), key=lambda row: (-row[1], row[0]))
    assert collect_tuples(ranked_df) == [
        (rank, *row) for rank, row in enumerate(sorted_rows, start=1)
    ]
    assert max_partition_rows(ranked_df) < ROWS / 4


def test_global_rank_is_correct_after_task_retries(lopsided):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("the executor was lost")

    def inject_task_failure(df):
        return df.mapInArrow(fail_first_attempt, df.schema)

    ranked_df = inject_task_failure(
        ordering.with_global_rank(inject_task_failure(lopsided), ["id"])
    )
    assert collect_tuples(ranked_df, "rank", "id") == [(i + 1, i) for i in range(ROWS)]


@pytest.mark.parametrize("kept", ["true", "id < 50 OR id > 5900"])
def test_lag_and_lead_cross_partition_boundaries(lopsided, kept):
    partitioned_df = ordering.range_partition_and_sort(lopsided, ["key", "id"])
    assert partitioned_df.filter("key = 50").select("_slice").distinct().count() > 3
    actual_df = ordering.with_lag_and_lead(partitioned_df.filter(kept), "key", ["id"])
    key_window = Window.partitionBy("key").orderBy("id")
    expected_df = lopsided.filter(kept).select(
        "id",
        *(
            expr.over(key_window)
            for expr in (F.row_number(), F.lag("id"), F.lead("id"))
        ),
    )
    flattened_df = actual_df.selectExpr(
        "id", "position", "previous.id AS before", "following.id AS after"
    )
    assert sorted(collect_tuples(flattened_df)) == sorted(collect_tuples(expected_df))


def test_repartitions_only_underparallelized_input(spark):
    parallelism = spark.sparkContext.defaultParallelism
    single_partition_df, parallel_df = (
        spark.range(100, numPartitions=count) for count in (1, parallelism)
    )
    assert (
        repartition_if_underparallelized(single_partition_df).rdd.getNumPartitions()
        >= parallelism / 2
    )
    assert repartition_if_underparallelized(parallel_df) is parallel_df
