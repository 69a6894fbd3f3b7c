"""Helpers for quoting column names and avoiding collisions with a caller's columns."""

from pyspark.sql import DataFrame


def quoted(name: str) -> str:
    """Quote a name so Spark parses it as a single column, even if it contains dots or backticks."""
    return "`" + name.replace("`", "``") + "`"


def quoted_columns(df: DataFrame) -> list[str]:
    """Return a DataFrame's quoted column names in schema order."""
    return [quoted(name) for name in df.columns]


def unique_column_name(name: str, *dfs: DataFrame) -> str:
    """Append underscores to `name` until it does not collide with a column in any of the DataFrames."""
    existing_names = {column.lower() for df in dfs for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name
