"""Materialize intermediate tables in the cluster's shared checkpoint directory.

Materializing truncates lineage, tolerates executor loss, and gives the optimizer accurate size
statistics. Each application writes to its own subdirectory, which is deleted on exit.
"""

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from vatloom.session import override_conf
from vatloom.sources.hadoop import WorkFolder

# No URI scheme, so this resolves against the session's default file system.
_DEFAULT_FOLDER = "/tmp"
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_log = logging.getLogger(__name__)
_run_folders: dict[str, str] = {}
_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path accessible to all executors."""
    return (
        f"{_scope_folder.get() or _get_run_folder(spark)}/{prefix}-{uuid4().hex[:12]}"
    )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete scratch tables created in this context on exit. Use in long-running applications."""
    folder = new_scratch_path(spark, "scope")
    token = _scope_folder.set(folder)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        WorkFolder(spark, folder).remove()


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to scratch storage and read it back, so it is computed only once."""
    path = new_scratch_path(df.sparkSession, "table")
    # Upstream shuffle files are not needed after the write, so let Spark clean them up.
    with override_conf(df.sparkSession, {_SHUFFLE_CLEANUP_KEY: "true"}):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_with_metrics(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize `df` and collect aggregate metrics in the same pass."""
    observation = Observation()
    metric_exprs = (metric.alias(name) for name, metric in metrics.items())
    return materialize(df.observe(observation, *metric_exprs)), observation.get


def _get_run_folder(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    base_dir = checkpoint_dir or _DEFAULT_FOLDER
    if base_dir not in _run_folders:
        _run_folders[base_dir] = f"{base_dir.rstrip('/')}/vatloom-{uuid4().hex}"
        folder = WorkFolder(spark, _run_folders[base_dir])
        folder.create_until_exit()
        if not checkpoint_dir:
            _log.warning(
                "spark.checkpoint.dir is unset; all executors must share %s",
                folder.uri(),
            )
    return _run_folders[base_dir]
