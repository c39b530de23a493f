"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The ASCII white space that separates words: blank, tab, LF, VT, FF, CR.
WHITE_SPACE = r"[\x20\x09-\x0D]+"


def with_results(row: Column | str, docs: DataFrame, results: dict[str, Column]) -> list[Column]:
    """The input's columns out of a packed ``row`` plus the result columns.

    A result replaces an input column of the same name (names compare
    without regard to case, as in Spark), so no name occurs twice.
    """
    row = F.col(row) if isinstance(row, str) else row
    taken = {name.lower() for name in results}
    kept = [row.getField(c).alias(c) for c in docs.columns if c.lower() not in taken]
    return kept + [value.alias(name) for name, value in results.items()]
