"""Apply vectorized functions to a DataFrame in Arrow batches of bounded size."""

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator, Mapping
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from vatloom.llm.arrays import chunk_by_size

Columns = Mapping[str, Any]

# Intermediate arrays are tens of times larger than the input text.
_CHUNK_SIZE = 1 << 21
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def text_or_empty(column: str) -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def to_valid_utf8(column: str) -> Column:
    """Like `text_or_empty`, but replace invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(text_or_empty(column))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to `name` until it doesn't collide with a column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_computed_columns(
    df: DataFrame,
    compute_factory: Callable[[], Callable[..., Columns]],
    output_ddl: str,
    *inputs: Column,
) -> DataFrame:
    """Add the columns in `output_ddl`, computed from `inputs`. Only `inputs` are sent to Python.

    Each task calls `compute_factory` once. The returned function receives one Arrow array per
    input, chunked so that the first input totals about 2 million bytes or elements. That input must
    be a non-null text or list column. Larger values are never split. If the session has no Arrow
    batch byte limit, one of about the same size is set.
    """
    _limit_batch_bytes(df.sparkSession)
    spark_schema = StructType.fromDDL(output_ddl)
    arrow_schema = to_arrow_schema(spark_schema)

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        compute = compute_factory()
        for batch in batches:
            first_input = batch.field(0)
            length_fn = (
                pc.list_value_length
                if pa.types.is_list(first_input.type)
                else pc.binary_length
            )
            for chunk in chunk_by_size(length_fn(first_input).to_numpy(), _CHUNK_SIZE):
                yield _to_record_batch(
                    compute(*batch[chunk].flatten()), arrow_schema
                ).to_struct_array()
        del compute
        release_memory()

    input_struct = F.struct(
        *(column.alias(f"input_{i}") for i, column in enumerate(inputs))
    )
    result_col = unique_column_name(df, "computed")
    return (
        df.withColumn(result_col, F.arrow_udf(run, spark_schema)(input_struct))
        .withColumns({name: F.col(result_col)[name] for name in spark_schema.names})
        .drop(result_col)
    )


def flat_map_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], Iterable[Columns]], output_ddl: str
) -> DataFrame:
    """Map each record batch to zero or more rows with the schema in `output_ddl`."""
    spark_schema = StructType.fromDDL(output_ddl)
    arrow_schema = to_arrow_schema(spark_schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for columns in func(batch):
                yield _to_record_batch(columns, arrow_schema)
        release_memory()

    return df.mapInArrow(run, spark_schema)


def rows_to_columns(rows: list[Columns]) -> Columns:
    """Transpose a non-empty list of rows with the same fields into columns."""
    return {name: [row[name] for row in rows] for name in rows[0]}


def release_memory() -> None:
    """Release freed memory to the OS so that reused workers don't stay at their peak usage."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def _limit_batch_bytes(spark: SparkSession) -> None:
    # Each batch is buffered several times off-heap. A batch includes the row that exceeds the
    # limit, so leave headroom for that row within a chunk.
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, _CHUNK_SIZE * 7 // 8)


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict(dict(columns), schema)
