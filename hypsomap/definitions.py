"""Reference DuckDB SQL for the expected output of the jobs, over views named after the input tables.

The queries live in the ``sql`` directories next to the jobs. They favour obvious correctness over speed,
working per pixel and per pair, and omit anything SQL cannot express, such as the bytes of a PNG.
"""

from importlib import resources

_SQL_DIRS = [
    resources.files(__package__) / package / "sql" for package in ("plans", "streaming")
]
_SHARED_CTES_PATH = _SQL_DIRS[0] / "shared_terms.sql"


def with_shared_ctes(query: str) -> str:
    """Prepend the shared CTEs, such as ``world`` and ``current_tiles``, to make a query a complete statement."""
    return f"{_SHARED_CTES_PATH.read_text('utf-8')}SELECT * FROM (\n{query})"


def load_sql_definitions() -> dict[str, str]:
    """Return the complete reference query for each job that has one, keyed by job name."""
    files = {
        file.name: file
        for sql_dir in _SQL_DIRS
        for file in sql_dir.iterdir()
        if file.name != _SHARED_CTES_PATH.name
    }
    return {
        name.removesuffix(".sql"): with_shared_ctes(files[name].read_text("utf-8"))
        for name in sorted(files)
    }
