"""Choose broadcast and partitioning strategies based on a DataFrame's input size."""

from __future__ import annotations

from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from examlake.session import Stage, settings_applied

# Clusters often disable auto-broadcast, but tiny lookups (states, labels) still benefit from it.
TINY_BYTES_SETTING = "spark.examlake.tinyTableBytes"
_TINY_BYTES = 128 * 1024

# Below this many input bytes per task, scheduling overhead outweighs the added parallelism.
_MIN_TASK_BYTES = 256 * 1024

# Grouping or sorting this many narrow rows uses a few hundred megabytes of memory per task.
TASK_ROWS_SETTING = "spark.examlake.taskRows"
_TASK_ROWS = 2_000_000


def _get_sql_conf(df: DataFrame):
    return df.sparkSession._jsparkSession.sessionState().conf()


def input_bytes(df: DataFrame) -> int:
    """Return the total size of the tables that `df` reads; very large if any size is unknown.

    Spark's own estimate multiplies the sizes of joined tables and guesses filter selectivity.
    Callers only apply transformations that don't add data, so input size is the safer measure.
    """
    sources = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(sources.apply(index).computeStats().sizeInBytes()))
        for index in range(sources.size())
    )


def broadcast_limit(df: DataFrame) -> int:
    """The bytes that may be broadcast: `spark.sql.autoBroadcastJoinThreshold`, or what is tiny."""
    conf = _get_sql_conf(df)
    tiny_table_bytes = int(conf.getConfString(TINY_BYTES_SETTING, str(_TINY_BYTES)))
    return max(tiny_table_bytes, conf.autoBroadcastJoinThreshold())


def is_small(df: DataFrame) -> bool:
    """Return whether the total input size of `df` is within `broadcast_limit`."""
    return input_bytes(df) <= broadcast_limit(df)


def shuffle_partitions(df: DataFrame) -> int:
    """Return the initial number of shuffle partitions for `df`."""
    return _get_sql_conf(df).numShufflePartitions()


def ensure_parallelism(df: DataFrame, partition_col: str) -> DataFrame:
    """Repartition an input with too few splits before expensive per-row work.

    A Parquet row group is read by one task, so a modest file can leave most cores idle. An input
    that already has enough splits is returned unchanged, without a shuffle.
    """
    size_bytes = input_bytes(df)
    num_tasks = min(
        df.sparkSession.sparkContext.defaultParallelism, size_bytes // _MIN_TASK_BYTES
    )
    active_tasks = 1 + size_bytes // _get_sql_conf(df).filesMaxPartitionBytes()
    if 2 * active_tasks <= num_tasks and not is_small(df):
        # The input is large enough to justify counting non-empty partitions; no columns are read.
        active_tasks = df.select(F.spark_partition_id()).distinct().count()
    return (
        df.repartition(num_tasks, partition_col)
        if 2 * active_tasks <= num_tasks
        else df
    )


def _task_rows(spark: SparkSession) -> int:
    return int(spark.conf.get(TASK_ROWS_SETTING, str(_TASK_ROWS)))


def size_tasks_for_rows(
    spark: SparkSession, row_count: int
) -> AbstractContextManager[None]:
    """Divide the block's scans and shuffles into tasks of about `spark.examlake.taskRows` rows.

    Spark splits files and merges shuffle partitions by compressed bytes, but a row that takes one
    byte in Parquet takes over a hundred in a hash table.
    """
    num_tasks = max(
        spark.sparkContext.defaultParallelism, -(-row_count // _task_rows(spark))
    )
    return settings_applied(
        spark,
        {
            "spark.sql.files.minPartitionNum": num_tasks,
            "spark.sql.shuffle.partitions": num_tasks,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        },
    )


def limit_rows_per_file(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily cap the rows per output file at the per-task row target."""
    return settings_applied(
        spark, {"spark.sql.files.maxRecordsPerFile": _task_rows(spark)}
    )


def ensure_splittable(df: DataFrame, stage: Stage, label: str) -> DataFrame:
    """Rewrite `df` into smaller files if any partition exceeds twice the per-task row target.

    A Parquet row group is always read by one task, however many `size_tasks_for_rows` requests.
    """
    spark = df.sparkSession
    partition_counts_df = df.groupBy(F.spark_partition_id()).count()
    if partition_counts_df.where(F.col("count") > 2 * _task_rows(spark)).count() == 0:
        return df
    with limit_rows_per_file(spark):
        return stage(df, label)
