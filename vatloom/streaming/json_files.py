"""Convert each incoming JSON file to CSV once and log the outcome."""

import os
from collections.abc import Iterator
from hashlib import blake2b

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from vatloom.landing.folder import LandingFolder
from vatloom.landing.json_to_csv import LOG_SCHEMA, convert_json_files
from vatloom.sources.footers import resolve_pyarrow_uri
from vatloom.sources.scratch import materialize
from vatloom.sources.stored import VersionedTable
from vatloom.streaming.base import StreamingTable, for_each_batch


def stream_json_file_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Stream all JSON file names in a folder as `filepath` whenever the set of names changes.

    Spark's built-in file source would skip empty files and names that start with `_` or `.`.
    """
    spark.dataSource.register(_JsonListingDataSource)
    return spark.readStream.load(
        format=_JsonListingDataSource.name(), uri=resolve_pyarrow_uri(spark, folder)
    )


class StreamingJsonConverter(StreamingTable):
    """Converts a folder's top-level `*.json` files, as listed in a stream's `filepath` column.

    Use `stream_json_file_paths` as the source, or storage event notifications for very large
    folders.
    """

    def __init__(self, spark: SparkSession, path: str, folder: str):
        super().__init__(spark, path)
        self._folder = LandingFolder.at(spark, folder)
        self._log = VersionedTable(spark, f"{path}/log", LOG_SCHEMA)

    def read(self) -> DataFrame:
        """Read the conversion log, with one row per converted, empty or rejected file."""
        return self._log.read().drop("version")

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        json_paths_df = stream_df.filter(
            "endswith(filepath, '.json') AND NOT contains(filepath, '/')"
        )
        return for_each_batch(
            json_paths_df.select("filepath").dropDuplicates(), self._convert
        )

    def _convert(self, batch_df: DataFrame, batch_id: int) -> None:
        names = (
            row.filepath
            for row in materialize(batch_df).toLocalIterator(prefetchPartitions=True)
        )
        self._log.write_part(
            batch_id, convert_json_files(batch_df.sparkSession, self._folder, names).log
        )


class _JsonListingStreamReader(DataSourceStreamReader):
    """Lists JSON files, using a checksum of their names to keep the offset small at any scale."""

    def __init__(self, uri: str):
        self._store, self._root = fs.FileSystem.from_uri(uri)

    def initialOffset(self) -> dict[str, str]:
        return {"names": ""}

    def latestOffset(self) -> dict[str, str]:
        digests = (
            blake2b(os.fsencode(name), digest_size=16).digest()
            for name in self._names()
        )
        return {"names": hex(sum(map(int.from_bytes, digests)))}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        return [InputPartition(0)]

    def read(self, partition: InputPartition) -> Iterator[tuple[str]]:
        return ((name,) for name in self._names())

    def _names(self) -> Iterator[str]:
        if isinstance(self._store, fs.LocalFileSystem):
            names = (entry.name for entry in os.scandir(self._root) if entry.is_file())
        else:
            entries = self._store.get_file_info(fs.FileSelector(self._root))
            names = (entry.base_name for entry in entries if entry.is_file)
        return (name for name in names if name.endswith(".json"))


class _JsonListingDataSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "landed_json_files"

    def schema(self) -> str:
        return "filepath string"

    def streamReader(self, schema: StructType) -> DataSourceStreamReader:
        return _JsonListingStreamReader(self.options["uri"])
