"""Hash keys for comparing wide rows without shuffling all their columns."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def fingerprint(columns: Sequence[str]) -> Column:
    """Return a 128-bit hash of the columns, treating null as distinct from every other value."""
    # xxhash64 skips nulls, so include a null indicator for each column.
    hash_args = ", ".join(f"{name}, {name} IS NULL" for name in columns)
    return F.expr(
        f"struct(xxhash64(1, {hash_args}), xxhash64(2, {hash_args})) AS fingerprint"
    )
