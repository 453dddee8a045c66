"""Convert files containing a JSON array of objects to CSV.

Each file is parsed into rows one record at a time. Spark writes a file's rows only if the entire
file parses successfully, and writes all such files in a single job.
"""

import io
import json
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import islice
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType

from vatloom.landing.folder import (
    LandingFolder,
    list_file_names,
    limit_listing_parallelism,
    pages,
    path_part,
    commit_outputs,
    ensure_readable_paths,
    parallelize_names,
    write_to_staging,
)
from vatloom.landing.json_records import read_objects
from vatloom.operators.joins import lookup_join
from vatloom.sources.schemas import INT, LONG, TEXT, build_schema
from vatloom.sources.scratch import materialize
from vatloom.sources.stored import empty_table

LOG_SCHEMA = build_schema(
    filepath=TEXT, status=TEXT, output_name=TEXT, record_count=LONG, header=TEXT
)
CELL_SCHEMA = build_schema(
    output_name=TEXT, record_no=LONG, column_no=INT, column_name=TEXT, cell=TEXT
)

# Record 0 is the header. A final summary row holds the file's name, status, header and record count.
_DECODED_SCHEMA = build_schema(
    file_no=LONG, record_no=LONG, cells=ArrayType(TEXT), name=TEXT, status=TEXT
)
_ROWS_PER_BATCH = 1_000
# Quote a row's only field when it is empty, otherwise the line would be blank.
_CSV_LINE_EXPR = r"""array_join(transform(cells, cell ->
    if(cell RLIKE r'[",\r\n]' OR cells = array(''), '"' || replace(cell, '"', '""') || '"', cell)
), ',') AS line"""


@dataclass(frozen=True)
class JsonConversion:
    """The result of a conversion, with one summary row per file."""

    folder: LandingFolder
    outcomes: DataFrame

    @property
    def log(self) -> DataFrame:
        """One row per file: `converted`, `empty`, or `rejected` if not a valid array of objects."""
        return self.outcomes.selectExpr(
            "name AS filepath",
            "status",
            "if(status = 'converted', name || '.csv', NULL) AS output_name",
            "record_no AS record_count",
            "array_join(cells, ',') AS header",
        )

    def cells(self) -> DataFrame:
        """Read the CSV outputs back as one row per cell. Empty fields become null."""
        spark = self.outcomes.sparkSession
        converted_df = self.outcomes.filter("size(cells) > 0").selectExpr(
            "name || '.csv'", "cells"
        )
        cells_df = empty_table(spark, CELL_SCHEMA)
        for page in pages(converted_df.toLocalIterator(prefetchPartitions=True)):
            cells_df = cells_df.union(_read_outputs(spark, self.folder, dict(page)))
        return cells_df


def convert_json_folder(spark: SparkSession, folder: str) -> JsonConversion:
    """Convert each top-level `x.json` to `x.json.csv` in the same folder, overwriting old output.

    The header is the first object's keys, in order. Later objects are aligned by key, and keys not
    in the header are dropped. A file that can't be converted is logged, produces no output, and has
    its previous output deleted. Storage errors don't imply a bad file, so they fail the run instead.
    """
    landing = LandingFolder.at(spark, folder)
    return convert_json_files(spark, landing, list_file_names(spark, landing, ".json"))


def convert_json_files(
    spark: SparkSession, folder: LandingFolder, names: Iterable[str]
) -> JsonConversion:
    """Convert the named JSON files in `folder` to CSV."""
    outcomes_df = empty_table(spark, _DECODED_SCHEMA)
    for page in pages(names):
        outcomes_df = outcomes_df.union(_convert(spark, folder, page))
    return JsonConversion(folder, outcomes_df)


def _convert(spark: SparkSession, folder: LandingFolder, names: list[str]) -> DataFrame:
    schema = to_arrow_schema(_DECODED_SCHEMA)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files = (file for batch in batches for file in batch.to_pylist())
        rows = (row for file in files for row in _decode_file(folder, **file))
        while batch_rows := list(islice(rows, _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(batch_rows, schema)

    decoded_df = materialize(
        parallelize_names(spark, names).mapInArrow(decode_batches, _DECODED_SCHEMA)
    )
    valid_files_df = decoded_df.filter("status = 'converted'").select("file_no")
    lines_df = (
        decoded_df.filter("status IS NULL")
        .join(valid_files_df, "file_no", "left_semi")
        .repartition(spark.sparkContext.defaultParallelism, "file_no")
        .sortWithinPartitions("file_no", "record_no")
        .selectExpr("file_no", _CSV_LINE_EXPR)
    )
    staging_dir = write_to_staging(
        spark, folder, "json", lines_df.write.format("text").partitionBy("file_no")
    )
    partition_dirs = {
        file_no: staging_dir / f"file_no={file_no}"
        for (file_no,) in valid_files_df.collect()
    }
    commit_outputs(
        spark,
        folder,
        {f"{name}.csv": partition_dirs.get(i) for i, name in enumerate(names)},
    )
    staging_dir.remove()
    return decoded_df.filter("status IS NOT NULL")


def _decode_file(
    folder: LandingFolder, file_no: int, name: str
) -> Iterator[dict[str, Any]]:
    count, header, status = 0, None, "rejected"
    if folder.is_file(name):
        try:
            with io.TextIOWrapper(folder.open(name), "utf-8-sig", newline="") as stream:
                for count, record in enumerate(read_objects(stream), 1):
                    if header is None:
                        keys, header = list(record), list(map(_encode_cell, record))
                        yield {"file_no": file_no, "record_no": 0, "cells": header}
                    cells = [_encode_cell(record.get(key)) for key in keys]
                    yield {"file_no": file_no, "record_no": count, "cells": cells}
            status = "converted" if count else "empty"
        except (ValueError, RecursionError):
            count, header = 0, None
    yield {
        "file_no": file_no,
        "record_no": count,
        "cells": header,
        "name": name,
        "status": status,
    }


def _encode_cell(value: Any) -> bytes:
    if isinstance(value, dict | list):
        value = json.dumps(value, separators=(",", ":"), ensure_ascii=False)
    return b"" if value is None else str(value).encode(errors="backslashreplace")


def _read_outputs(
    spark: SparkSession, folder: LandingFolder, headers: dict[str, list[str]]
) -> DataFrame:
    paths = ensure_readable_paths(spark, folder, headers)
    widths = list(map(len, headers.values()))
    basenames = [path.rpartition("/")[2] for path in paths]
    outputs = pa.table(
        {"part": basenames, "output_name": list(headers), "width": widths}
    )
    schema = ", ".join(f"c{i} string" for i in range(max(widths)))
    with limit_listing_parallelism(spark):
        csv_df = spark.read.csv(paths, schema, multiLine=True, escape='"', lineSep="\n")
    # Each file is read from the start by a single task, so its rows get consecutive IDs.
    row_id = F.monotonically_increasing_id().alias("number")
    lines_df = materialize(
        csv_df.select(path_part(2), row_id, F.array(csv_df.columns).alias("cells"))
    )
    headers_df = lines_df.groupBy("part").agg(
        F.min(F.struct("number", "cells")).alias("header")
    )
    return (
        lookup_join(
            lines_df,
            headers_df.join(spark.createDataFrame(outputs), "part"),
            "part",
            "inner",
        )
        .filter("number > header.number")
        .selectExpr("*", "posexplode(slice(cells, 1, width)) AS (i, cell)")
        .selectExpr(
            "output_name",
            "number - header.number AS record_no",
            "i + 1 AS column_no",
            "nvl(header.cells[i], '') AS column_name",
            "nullif(cell, '') AS cell",
        )
    )
