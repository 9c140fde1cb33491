"""DuckDB SQL reference implementations of the jobs that produce exact results.

Each query lives in a ``sql`` directory next to its job. The queries favor obvious correctness over speed, and the tests
compare job output against them on small tables.
"""

from __future__ import annotations

from pathlib import Path

_PACKAGE = Path(__file__).parent


def load_sql_definitions(*directories: Path) -> dict[str, str]:
    """Load queries by name from ``directories`` (default: the health data jobs), prepending the shared definitions."""
    directories = directories or (_PACKAGE / "plans", _PACKAGE / "streaming")
    shared_sql = (_PACKAGE / "shared_terms.sql").read_text(encoding="utf-8")
    files = sorted(
        file for directory in directories for file in directory.glob("**/sql/*.sql")
    )
    return {
        file.stem: f"{shared_sql}SELECT * FROM (\n{file.read_text(encoding='utf-8')})"
        for file in files
    }
