"""The reports and audits, as functions from DataFrames to DataFrames."""

from importlib import resources


def reference_sql(name: str) -> str:
    """DuckDB SQL that states what a report returns, for cross-checking.

    The SQL reads the warehouse tables as views under their own names and uses
    the job's default parameters. Raises ``FileNotFoundError`` when the report
    has none.
    """
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def reference_sql_names() -> list[str]:
    """Names of the reports that have reference SQL."""
    return sorted(
        p.name[: -len(".sql")]
        for p in resources.files(__package__).iterdir()
        if p.name.endswith(".sql")
    )
