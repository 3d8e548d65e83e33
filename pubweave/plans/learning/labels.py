"""Deduplication of manual review labels, and cutoffs for the held-out test split."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HELD_OUT_FROM = datetime(2023, 10, 1, tzinfo=timezone.utc)
HELD_OUT_YEAR = 2022


def get_latest_title_labels(title_reviews: DataFrame) -> DataFrame:
    """Return the latest non-null ``is_article`` and its ``reviewed_at`` per Dimensions record."""
    return (
        title_reviews.filter(F.col("is_article").isNotNull())
        .groupBy(F.col("dim_record_id").alias("record_id"))
        .agg(F.max(F.struct("reviewed_at", "review_id", "is_article")).alias("latest"))
        .select("record_id", "latest.is_article", "latest.reviewed_at")
    )
