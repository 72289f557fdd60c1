"""Brute-force DuckDB reference queries for validating the results of selected plans."""

from importlib.resources import files


def equivalent_sql(plan: str) -> str:
    """Load a plan's reference query, which reads views named after a dataset folder's tables."""
    return files(__package__).joinpath("sql", f"{plan}.sql").read_text(encoding="utf-8")
