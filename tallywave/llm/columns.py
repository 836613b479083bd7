"""Column expressions that handle arbitrary column names and invalid UTF-8."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def column(name: str) -> Column:
    """Reference a column by its exact name, even if it contains dots."""
    return F.col("`" + name.replace("`", "``") + "`")


def sanitize_utf8(name: str = "text") -> Column:
    """Cast a column to string, replacing invalid UTF-8 bytes with the Unicode replacement character."""
    return F.make_valid_utf8(F.col(name).cast("string")).alias(name)


def with_aliases(docs: DataFrame) -> tuple[DataFrame, list[str]]:
    """Copy every column except ``text`` to an alias that cannot collide with a result column.

    Returns the DataFrame and the aliases in column order.
    """
    aliases = [
        "text" if name == "text" else f"input_{i}"
        for i, name in enumerate(docs.columns)
    ]
    return docs.withColumns(dict(zip(aliases, map(column, docs.columns)))), aliases
