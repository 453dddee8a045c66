"""Tests for the size of the Arrow batches sent to Python workers."""

import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F

from vatloom.llm.batches import BATCH_BYTES_SETTING, with_computed_columns
from vatloom.session import override_conf

MEGABYTE = 1 << 20


def collect_batch_sizes(spark, count, size):
    """Return the byte sizes of each text and its Arrow buffer, as measured in the worker."""

    def measure_sizes(texts):
        return {
            "size": pc.binary_length(texts),
            "buffer": [texts.buffers()[2].size] * len(texts),
        }

    texts_df = spark.range(count, numPartitions=1).select(
        F.rpad("id", size, "x").alias("text")
    )
    sizes_df = with_computed_columns(
        texts_df, lambda: measure_sizes, "size int, buffer long", F.col("text")
    )
    return sizes_df.drop("text").collect()


@pytest.mark.parametrize("count, size", [(2_000, 5_000), (3, 3 * MEGABYTE)])
def test_limits_batch_size_without_splitting_texts(spark, count, size):
    rows = collect_batch_sizes(spark, count, size)
    assert [row.size for row in rows] == [size] * count
    assert max(row.buffer for row in rows) <= max(2 * MEGABYTE, size)


def test_respects_session_batch_size_limit(spark):
    with override_conf(spark, {BATCH_BYTES_SETTING: "32m"}):
        assert (
            min(row.buffer for row in collect_batch_sizes(spark, 2_000, 5_000))
            > 8 * MEGABYTE
        )
        assert spark.conf.get(BATCH_BYTES_SETTING) == "32m"
