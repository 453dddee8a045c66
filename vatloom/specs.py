"""Load the reference SQL that specifies each query's expected result.

Each `<name>.sql` file is stored next to the code it specifies. Specs are written for DuckDB and
favor clarity over scalability; the tests compare Spark's results against them. A spec can include
another as a subquery with `${name}`.
"""

import re
from pathlib import Path

_PACKAGE = Path(__file__).parent
_INCLUDE_PATTERN = re.compile(r"\$\{(\w+)\}")


def load_spec_sql(name: str, **overrides: str) -> str:
    """Load `<name>.sql` and expand its includes. `overrides` maps spec names to substitute names."""
    (path,) = _PACKAGE.glob(f"*/{overrides.get(name, name)}.sql")
    return expand(path.read_text(encoding="utf-8"), **overrides)


def expand(sql: str, **overrides: str) -> str:
    """Replace each `${name}` with the referenced spec as a subquery."""
    return _INCLUDE_PATTERN.sub(
        lambda match: f"(\n{load_spec_sql(match[1], **overrides)})", sql
    )
