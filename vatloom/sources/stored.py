"""Parquet tables written incrementally by partition, for restartable jobs.

Each table supports a single writer and any number of concurrent readers.
"""

from collections.abc import Iterable, Sequence
from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vatloom.operators.joins import lookup_join
from vatloom.sources.hadoop import HadoopPath
from vatloom.sources.partitioned import use_concurrent_writers
from vatloom.sources.schemas import BOOLEAN, LONG, TEXT, build_schema
from vatloom.sources.swap import promote_staged_output

_COMPLETION_MARKER = "_COMPLETE"


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    # limit(0) lets the optimizer recognize the relation as empty.
    return spark.createDataFrame([], schema).limit(0)


class PartitionedTable:
    """A table of `<column>=<value>` partitions, each committed by writing a marker file.

    The partition column must be in the schema. Writing a partition overwrites its directory.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, partition_col: str
    ):
        self._spark = spark
        self._path = path
        self._schema = schema
        self._column = partition_col

    def parts(self) -> list[str]:
        """Return the values of all committed partitions."""
        folders = HadoopPath(self._spark, self._path).folders_holding(
            _COMPLETION_MARKER
        )
        return sorted(name.removeprefix(f"{self._column}=") for name in folders)

    def has(self, partition: int | str) -> bool:
        """Return whether the partition is committed."""
        return HadoopPath(
            self._spark, f"{self._folder(partition)}/{_COMPLETION_MARKER}"
        ).exists()

    def adopt(self, partition: int | str, staging_path: HadoopPath) -> None:
        """Commit a staged directory on the same file system as a partition by renaming it."""
        (staging_path / _COMPLETION_MARKER).touch()
        promote_staged_output(
            self._spark, staging_path, HadoopPath(self._spark, self._folder(partition))
        )

    def write_part(
        self, partition: int | str, df: DataFrame, split_by: str | None = None
    ) -> None:
        """Write and commit one partition.

        `split_by` subpartitions the data by that column to enable partition pruning. It must be
        the same for all partitions.
        """
        data_cols = [name for name in self._schema.names if name != self._column]
        writer = df.select(*data_cols).write.option("partitionOverwriteMode", "static")
        with use_concurrent_writers(df.sparkSession) if split_by else nullcontext():
            writer.parquet(
                self._folder(partition), mode="overwrite", partitionBy=split_by
            )
        self._mark(partition)

    def write_parts(self, partitions: Iterable[int | str], df: DataFrame) -> None:
        """Write and commit partitions in one pass. `df` must contain exactly these partitions."""
        writer = df.select(*self._schema.names).write.option(
            "partitionOverwriteMode", "dynamic"
        )
        with use_concurrent_writers(df.sparkSession):
            writer.parquet(self._path, mode="overwrite", partitionBy=self._column)
        for partition in partitions:
            self._mark(partition)

    def read(self, partitions: Sequence[int | str] | None = None) -> DataFrame:
        """Read the given partitions, or all committed partitions by default."""
        folders = [
            self._folder(value)
            for value in (self.parts() if partitions is None else partitions)
        ]
        if not folders:
            return empty_table(self._spark, self._schema)
        reader = self._spark.read.schema(self._schema).option("basePath", self._path)
        return reader.parquet(*folders)

    def _folder(self, partition: int | str) -> str:
        return f"{self._path}/{self._column}={partition}"

    def _mark(self, partition: int | str) -> None:
        HadoopPath(
            self._spark, f"{self._folder(partition)}/{_COMPLETION_MARKER}"
        ).touch()


class VersionedTable(PartitionedTable):
    """A table partitioned by version number, such as a streaming batch ID."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        super().__init__(spark, path, build_schema(*schema, version=LONG), "version")

    def versions(self) -> list[int]:
        """Return the committed version numbers in ascending order."""
        return sorted(int(partition) for partition in self.parts())

    def read_latest(self) -> DataFrame:
        """Read the highest committed version."""
        return self.read(self.versions()[-1:]).drop("version")


class KeyedTable:
    """A merge-on-read table in which each version replaces all rows for the keys it contains.

    Upserts are appended, so write cost depends only on the size of the change. Reads filter out
    rows superseded by a higher version. Versions can therefore be written in any order, and each
    is committed atomically.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType, key: str):
        self._key = key
        self._changes = VersionedTable(
            spark, f"{path}/changes", build_schema(*schema, placeholder=BOOLEAN)
        )
        self._snapshots = PartitionedTable(
            spark,
            f"{path}/snapshots",
            build_schema(*schema, version=LONG, covers=TEXT),
            "covers",
        )

    def versions(self) -> list[int]:
        """Return the committed version numbers in ascending order."""
        return self._changes.versions()

    def replace(
        self, version: int, df: DataFrame, keys: DataFrame | None = None
    ) -> None:
        """Upsert `df` as one version, deleting any `keys` that have no rows in `df`."""
        self._changes.write_part(version, _add_placeholder_rows(df, keys))

    def replace_many(
        self, versions: Iterable[int], df: DataFrame, keys: DataFrame | None = None
    ) -> None:
        """Upsert several versions in one pass. `df` and `keys` must have a `version` column."""
        self._changes.write_parts(versions, _add_placeholder_rows(df, keys))

    def read(self) -> DataFrame:
        """Read the current rows, including their `version`."""
        return self._resolve(self.versions())

    def compact(self) -> None:
        """Snapshot the current rows so reads only need to merge later changes."""
        versions = self.versions()
        if (
            len(versions) > 1
            and _snapshot_name(versions) not in self._snapshots.parts()
        ):
            self._snapshots.write_part(
                _snapshot_name(versions), self._resolve(versions)
            )

    def _resolve(self, versions: list[int]) -> DataFrame:
        base_df, later_versions = self._starting_point(versions)
        if not later_versions:
            return base_df
        changes_df = self._changes.read(later_versions)
        max_version_df = changes_df.groupBy(F.col(self._key).alias("changed_key")).agg(
            F.max("version").alias("newest")
        )
        is_superseded = F.expr(f"{self._key} = changed_key AND version < newest")
        return lookup_join(
            base_df.unionByName(_drop_placeholder_rows(changes_df)),
            max_version_df,
            is_superseded,
            "left_anti",
        )

    def _starting_point(self, versions: list[int]) -> tuple[DataFrame, list[int]]:
        """Return the latest valid snapshot (or the first version) and the versions after it."""
        snapshots = set(self._snapshots.parts())
        for num_covered in range(len(versions), 1, -1):
            name = _snapshot_name(versions[:num_covered])
            if name in snapshots:
                return (
                    self._snapshots.read([name]).drop("covers"),
                    versions[num_covered:],
                )
        return _drop_placeholder_rows(self._changes.read(versions[:1])), versions[1:]


def _snapshot_name(versions: list[int]) -> str:
    # Including the count invalidates the snapshot if an older version arrives late.
    return f"{len(versions)}-versions-to-{versions[-1]}"


def _add_placeholder_rows(df: DataFrame, keys: DataFrame | None) -> DataFrame:
    upserts_df = df.withColumn("placeholder", F.lit(False))
    if keys is None:
        return upserts_df
    return upserts_df.unionByName(
        keys.withColumn("placeholder", F.lit(True)), allowMissingColumns=True
    )


def _drop_placeholder_rows(changes_df: DataFrame) -> DataFrame:
    return changes_df.filter("NOT placeholder").drop("placeholder")
