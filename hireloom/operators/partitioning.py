"""Repartitioning helpers that maintain parallelism for CPU-intensive work on small inputs."""

from pyspark.sql import DataFrame


def repartition_if_underparallelized(df: DataFrame) -> DataFrame:
    """Repartition a scan or checkpoint that would use fewer than half of the cores.

    Text compresses well and is slow to search, so one small file can keep a single core busy for
    minutes. Large inputs already have enough partitions and are not shuffled.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores)
        if 0 < 2 * df.rdd.getNumPartitions() < num_cores
        else df
    )


def repartition_for_fanout(df: DataFrame, key: str) -> DataFrame:
    """Repartition by ``key`` before a fan-out, with an explicit count to prevent AQE coalescing."""
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), key
    )
