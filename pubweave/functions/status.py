"""Column expressions for source priority and corresponding-author status of aligned records."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pubweave.sources.layouts import DIMENSIONS, WOS

RECORD_KEY = ("database", "record_id")


def is_from_wos() -> Column:
    """Check whether the record comes from WoS, the preferred source."""
    return F.col("database") == WOS.name


def from_dimensions() -> Column:
    """Check whether the record comes from Dimensions, the secondary source."""
    return F.col("database") == DIMENSIONS.name


def source_rank() -> Column:
    """Return 0 for the preferred source and 1 otherwise."""
    return F.when(is_from_wos(), 0).otherwise(1)


def record_priority() -> Column:
    """Build a struct that identifies the record and sorts by priority: WoS, then load order."""
    return F.struct(source_rank().alias("source_rank"), "record_id", "database")


def is_inferred() -> Column:
    """Check whether the local corresponding author was inferred rather than stated."""
    return from_dimensions() & F.col("institution_ca").eqNullSafe(True)


def is_unresolved() -> Column:
    """Check whether the local corresponding-author flag is still unknown."""
    return F.col("institution_ca").isNull()


def ca_status() -> Column:
    """Map the nullable ``institution_ca`` flag to ``local``, ``not_local`` or ``unresolved``."""
    is_local = F.col("institution_ca")
    return (
        F.when(is_local, "local").when(~is_local, "not_local").otherwise("unresolved")
    )


def ca_basis() -> Column:
    """Return the provenance of ``institution_ca``: ``stated``, ``inferred`` or ``unresolved``."""
    return (
        F.when(is_from_wos(), "stated")
        .when(is_inferred(), "inferred")
        .otherwise("unresolved")
    )


def source_coverage(in_wos: Column, in_dimensions: Column) -> Column:
    """``both``, ``wos_only`` or ``dimensions_only``, for something that at least one source has."""
    return (
        F.when(~in_wos, "dimensions_only")
        .when(~in_dimensions, "wos_only")
        .otherwise("both")
    )
