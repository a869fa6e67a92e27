"""The queries' results stated a second time, as DuckDB SQL, for the tests to compare them with.

Each query's statement is the file of its name. A file may read other files, including those in
``steps``, as if they were tables. The comment ``-- input_rows = <step>`` makes a statement run
the cleansing steps over that step's rows instead of over all sheet rows.
"""

import re
from pathlib import Path

_SQL_DIR = Path(__file__).parent
_SQL_FILES = {path.stem: path for path in _SQL_DIR.rglob("*.sql")}


def list_sql_queries() -> list[str]:
    """The names of the queries that have a statement."""
    return sorted(name for name, path in _SQL_FILES.items() if path.parent == _SQL_DIR)


def build_query_sql(query: str) -> str:
    """A query's SQL over the input tables, with all that it reads in a ``WITH`` clause."""
    swaps = dict(re.findall(r"^-- (\w+) = (\w+)$", _read(query), re.MULTILINE))
    steps = {}

    def include(name: str) -> None:
        text = _read(swaps.get(name, name))
        for source in re.findall(r"\b(?:FROM|JOIN) (\w+)", text):
            if source in _SQL_FILES and source not in steps:
                include(source)
        steps[name] = f"{name} AS (\n{text})"

    include(query)
    return "WITH " + ",\n".join(steps.values()) + f"\nSELECT * FROM {query}"


def _read(name: str) -> str:
    return _SQL_FILES[name].read_text(encoding="utf-8")
