"""Utilities to list a landing folder, access its files from Spark, and stage and commit outputs."""

import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass
from itertools import islice
from typing import TypeVar

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from vatloom.operators.ordered import OrderedRows
from vatloom.session import override_conf
from vatloom.sources.footers import resolve_pyarrow_uri
from vatloom.sources.hadoop import HadoopPath, WorkFolder
from vatloom.sources.schemas import BOOLEAN, LONG, TEXT, build_schema
from vatloom.sources.scratch import new_scratch_path
from vatloom.sources.stored import empty_table
from vatloom.sources.swap import (
    is_replaceable,
    register_write,
    retire,
    promote_staged_output,
)

Item = TypeVar("Item")

PAGE_ENTRIES = 10_000
_STAGING_DIR = ".converting"
_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
# Names that Spark's readers skip as hidden files or interpret as glob patterns or URIs.
_UNSAFE_NAME_PATTERN = re.compile(r"^[_.]|[\\*?\[\]{}:]")
_ENTRY_SCHEMA = build_schema(
    entry_name=TEXT, size_bytes=LONG, is_folder=BOOLEAN, folded=TEXT
)


@dataclass(frozen=True)
class LandingFolder:
    """A folder on a shared mount or any `pyarrow.fs` filesystem. Spark accesses it via `path`."""

    path: str
    store: fs.FileSystem
    root: str

    @classmethod
    def at(cls, spark: SparkSession, folder: str) -> "LandingFolder":
        return cls(
            str(HadoopPath(spark, folder)),
            *fs.FileSystem.from_uri(resolve_pyarrow_uri(spark, folder)),
        )

    def is_file(self, name: str) -> bool:
        return self.store.get_file_info(f"{self.root}/{name}").is_file

    def open(self, name: str) -> pa.NativeFile:
        return self.store.open_input_stream(f"{self.root}/{name}", compression=None)

    def copy(self, name: str, target: "LandingFolder", new_name: str) -> None:
        """Copy a file or a folder of files."""
        target_path = f"{target.root}/{new_name}"
        target.store.create_dir(target.root if self.is_file(name) else target_path)
        fs.copy_files(f"{self.root}/{name}", target_path, self.store, target.store)


def pages(items: Iterable[Item]) -> Iterator[list[Item]]:
    iterator = iter(items)
    while page := list(islice(iterator, PAGE_ENTRIES)):
        yield page


def list_file_names(
    spark: SparkSession, folder: LandingFolder, suffix: str
) -> Iterator[str]:
    """List the names of top-level files that end with `suffix` (case-sensitive)."""
    entries = HadoopPath(spark, folder.path).entries()
    return (
        entry.name
        for entry in entries
        if entry.name.endswith(suffix) and not entry.is_folder
    )


def parallelize_names(spark: SparkSession, names: Sequence[str]) -> DataFrame:
    """Return a DataFrame of each `name` and its index `file_no`, partitioned across all cores."""
    names_df = spark.createDataFrame(
        pa.table({"file_no": range(len(names)), "name": names})
    )
    return names_df.repartition(min(len(names), spark.sparkContext.defaultParallelism))


def ensure_readable_paths(
    spark: SparkSession, folder: LandingFolder, names: Iterable[str]
) -> list[str]:
    """Return a Spark-readable path per entry, copying those with unsafe names to scratch space."""

    def copy_to_scratch(name: str) -> str:
        parent, _, new_name = new_scratch_path(spark, "renamed").rpartition("/")
        folder.copy(name, LandingFolder.at(spark, parent), new_name)
        return f"{parent}/{new_name}"

    return [
        (
            copy_to_scratch(name)
            if _UNSAFE_NAME_PATTERN.search(name)
            else f"{folder.path}/{name}"
        )
        for name in names
    ]


def limit_listing_parallelism(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that limits parallel file listing to one task per core.

    By default, Spark launches a task per path, and each task's result is many times larger than
    the file entry it contains.
    """
    return override_conf(
        spark, {_LISTING_PARALLELISM_KEY: str(spark.sparkContext.defaultParallelism)}
    )


def path_part(index_from_end: int) -> Column:
    """Extract a segment of a row's source path as `part`: 1 for the file name, 2 for its folder."""
    encoded_segment = f"split_part(_metadata.file_path, '/', -{index_from_end})"
    return F.expr(f"url_decode(replace({encoded_segment}, '+', '%2B')) AS part")


def write_to_staging(
    spark: SparkSession, folder: LandingFolder, label: str, writer: DataFrameWriter
) -> WorkFolder:
    """Write to a hidden staging folder next to the outputs. Retries reuse the same path."""
    staging_dir = WorkFolder(spark, f"{folder.path}/{_STAGING_DIR}-{label}")
    writer.save(str(staging_dir), mode="overwrite", partitionOverwriteMode="static")
    register_write(staging_dir)
    return staging_dir


def commit_outputs(
    spark: SparkSession, folder: LandingFolder, outputs: Mapping[str, HadoopPath | None]
) -> None:
    """Move staged outputs to their final paths. A `None` value retires the previous output."""
    root = HadoopPath(spark, folder.path)
    for name, staging_path in outputs.items():
        output_path = root / name
        if not is_replaceable(output_path):
            if staging_path:
                raise FileExistsError(
                    f"{output_path} is not an earlier output, so it is not replaced"
                )
        elif staging_path:
            promote_staged_output(spark, staging_path, output_path)
        else:
            retire(spark, output_path)


def list_folder(spark: SparkSession, folder: str) -> DataFrame:
    """List a folder's files and subfolders, numbered in case-insensitive name order."""
    listing_path = new_scratch_path(spark, "listing")
    entries_df = empty_table(spark, _ENTRY_SCHEMA)
    for page in pages(HadoopPath(spark, folder).entries()):
        columns = zip(
            *((*entry, entry.is_folder, entry.name.casefold()) for entry in page)
        )
        arrow_table = pa.table(list(columns), _ENTRY_SCHEMA.names)
        spark.createDataFrame(arrow_table, _ENTRY_SCHEMA).coalesce(1).write.mode(
            "append"
        ).parquet(listing_path)
        entries_df = spark.read.schema(_ENTRY_SCHEMA).parquet(listing_path)
    numbered = OrderedRows.of(entries_df, ["folded", "entry_name"]).running_sums(
        entry_no=F.lit(1)
    )
    return numbered.rows.select("entry_name", "entry_no", "is_folder", "size_bytes")
