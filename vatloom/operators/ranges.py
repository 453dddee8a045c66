"""Reading only the stretches of a table in which certain numbers can lie.

Rows that were written roughly in the order of a number have narrow Parquet statistics for it. A
filter of a few ranges then skips most files and row groups, which a join on the number would read.
"""

from heapq import nlargest
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vatloom.operators.joins import lookup_join

# Numbers are collected in the finest blocks of which there aren't too many. The last size fits all.
_BLOCK_BITS = (8, 20, 32, 48)
_MAX_BLOCKS = 100_000
_MAX_PUSHED_RANGES = 64


def prefilter_by_key_ranges(
    rows: DataFrame, wanted: DataFrame, number: str
) -> DataFrame:
    """All rows whose `number` occurs in `wanted`, and those of numbers close by. Runs one job."""
    for bits in _BLOCK_BITS:
        blocks = (
            wanted.filter(F.isnotnull(number))
            .groupBy(F.shiftright(number, bits))
            .agg(F.min(number).alias("low"), F.max(number).alias("high"))
            .take(_MAX_BLOCKS + 1)
        )
        if len(blocks) <= _MAX_BLOCKS:
            break
    else:
        return rows
    ranges = covering_ranges(
        [(block.low, block.high) for block in blocks], _MAX_PUSHED_RANGES
    )
    within = " OR ".join(f"{number} BETWEEN {low} AND {high}" for low, high in ranges)
    return rows.filter(within or "false")


def filter_by_keys(rows: DataFrame, wanted: DataFrame, number: str) -> DataFrame:
    """Exactly the rows whose `number` occurs in `wanted`."""
    numbers = wanted.select(number)
    return lookup_join(
        prefilter_by_key_ranges(rows, numbers, number),
        numbers.distinct(),
        number,
        "left_semi",
    )


def covering_ranges(
    spans: list[tuple[int, int]], at_most: int
) -> list[tuple[int, int]]:
    """Join spans that don't overlap into `at_most` ranges, leaving out the widest gaps."""
    if not spans:
        return []
    spans = sorted(spans)
    gaps = [(before[1], after[0]) for before, after in pairwise(spans)]
    widest = sorted(nlargest(at_most - 1, gaps, key=lambda gap: gap[1] - gap[0]))
    ends = [spans[0][0], *(end for gap in widest for end in gap), spans[-1][1]]
    return list(zip(ends[::2], ends[1::2]))
