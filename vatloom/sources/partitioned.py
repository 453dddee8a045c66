"""Spark settings that limit per-task memory use in scans, shuffles and partitioned writes."""

import re
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession

from vatloom.session import override_conf

_OPEN_FILES_KEY = "spark.sql.maxConcurrentOutputFileWriters"
_TASK_BYTES_KEY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
_SPLIT_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_ROW_GROUP_BYTES_KEY = "parquet.block.size"
# Each open file buffers at most one compressed row group.
_MAX_OPEN_FILES = 16
# Compressed shuffle or file bytes. Ledger rows are several times larger in memory.
_MAX_TASK_BYTES = 16 << 20
# Shuffle data is row-oriented, so it is a few times larger than Parquet after compression.
_SHUFFLE_EXPANSION_FACTOR = 4


def limit_partition_size(*scans: DataFrame) -> AbstractContextManager[None]:
    """Temporarily cap partition size so the task count scales with the input size of `scans`.

    Spark sizes partitions by compressed bytes, and the defaults are too large to sort or aggregate
    in memory. Session settings that already produce smaller partitions are preserved.
    """
    spark = scans[0].sparkSession
    min_partitions = (
        max(map(_file_bytes, scans)) * _SHUFFLE_EXPANSION_FACTOR // _MAX_TASK_BYTES
    )
    num_partitions = max(int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY)), min_partitions)
    sizes = {
        key: _capped_size_setting(spark, key)
        for key in (_SPLIT_BYTES_KEY, _TASK_BYTES_KEY)
    }
    return override_conf(spark, {**sizes, _SHUFFLE_PARTITIONS_KEY: str(num_partitions)})


def limit_row_group_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily cap Parquet row group size so `limit_partition_size` can split the files."""
    return override_conf(spark, {_ROW_GROUP_BYTES_KEY: str(_MAX_TASK_BYTES)})


def use_concurrent_writers(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily enable concurrent output writers so `partitionBy` writes can skip the sort.

    By default, Spark buffers and sorts each task's full-width rows before writing. With concurrent
    writers, a task only sorts its remaining rows once it exceeds the open file limit. The advisory
    shuffle partition size is also capped, which bounds that fallback sort and any upstream joins.
    """
    task_bytes = _capped_size_setting(spark, _TASK_BYTES_KEY)
    return override_conf(
        spark, {_OPEN_FILES_KEY: str(_MAX_OPEN_FILES), _TASK_BYTES_KEY: task_bytes}
    )


def _file_bytes(scan: DataFrame) -> int:
    """Return the total input size in bytes, using statistics from Spark's file listing."""
    relation = scan._jdf.queryExecution().analyzed().collectLeaves().head()
    return int(str(relation.stats().sizeInBytes()))


def _capped_size_setting(spark: SparkSession, conf_key: str) -> str:
    return str(min(_parse_bytes(spark.conf.get(conf_key)), _MAX_TASK_BYTES))


def _parse_bytes(size: str) -> int:
    """Parse a Spark size string, such as `64MB`, `8m` or `1024`, into bytes."""
    number, unit = re.fullmatch(r"(\d+)([kmgtp]?)b?", size.strip().lower()).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or "b")
