"""Filter documents using an annotation operator."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def filter_documents(
    docs: DataFrame, annotate: Callable[[DataFrame], DataFrame], condition: Column
) -> DataFrame:
    """Return the original rows that satisfy ``condition`` on the columns added by ``annotate``.

    ``annotate`` sees only ``text``, so input columns are preserved even if it reuses their names.
    """
    return (
        annotate(docs.select("text", F.struct("*").alias("row")))
        .filter(condition)
        .select("row.*")
    )
