"""Equivalent DuckDB queries used to independently verify plan results."""

import re
from pathlib import Path

_SQL_DIR = Path(__file__).parent / "sql"


def load_equivalent_sql(name: str) -> str:
    """Load and expand ``sql/<name>.sql``, which queries views named after the dataset's tables."""
    return expand_shared_sql((_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8"))


def list_plans_with_sql() -> list[str]:
    """Return the sorted names of the plans that have an equivalent SQL query."""
    return sorted(path.stem for path in _SQL_DIR.glob("*.sql"))


def expand_shared_sql(statement: str) -> str:
    """Replace each ``{{name}}`` placeholder with the contents of ``sql/shared/<name>.sql``."""
    return re.sub(
        r"\{\{(\w+)\}\}",
        lambda match: load_equivalent_sql(f"shared/{match[1]}"),
        statement,
    )
