"""Names for columns that an operator adds for its own use."""

from __future__ import annotations

from pyspark.sql import DataFrame


def new_name(table: DataFrame, name: str) -> str:
    """``name``, with as many underscores before it as it takes for ``table`` not to have it."""
    taken = {c.lower() for c in table.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name
