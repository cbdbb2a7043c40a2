"""Brute-force DuckDB SQL reference implementations of the exact corpus queries."""

from importlib.resources import files


def load_statement(name: str) -> str:
    return files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
