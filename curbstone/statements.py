"""DuckDB reference SQL that defines each query's expected result independently of the Spark code."""

from importlib.resources import files

_ROOT = files("curbstone")


def has_statement(package: str, name: str) -> bool:
    """Return whether the query has a reference SQL statement."""
    return (_ROOT / package / "sql" / f"{name}.sql").is_file()


def load_statement(package: str, name: str) -> str:
    """Load ``<package>/sql/<name>.sql``, ready to run against views of the input tables."""
    return with_definitions(
        (_ROOT / package / "sql" / f"{name}.sql").read_text(encoding="utf-8")
    )


def with_definitions(statement: str) -> str:
    """Prepend the shared table definitions, such as ``prepared``, to ``statement``."""
    definitions = (_ROOT / "cleaning" / "sql" / "shared_definitions.sql").read_text(
        encoding="utf-8"
    )
    return f"{definitions}SELECT * FROM (\n{statement})"
