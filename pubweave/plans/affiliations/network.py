"""Co-authorship network analysis for organisations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pubweave.functions.affiliations import places
from pubweave.operators.pagerank import weighted_pagerank
from pubweave.operators.pairs import count_co_occurrences
from pubweave.plans.merge.stages import Merge
from pubweave.rules import DEFAULT_RULES, MergeRules


def count_joint_papers(prepared_dimensions: DataFrame) -> DataFrame:
    """Count co-authored ``papers`` for each pair of lowercased affiliations."""
    lowercase_places = F.transform(places("addresses"), lambda place: F.lower(place))
    return count_co_occurrences(prepared_dimensions, lowercase_places).toDF(
        "place_a", "place_b", "papers"
    )


def collaboration_pairs(
    spark: SparkSession, data_dir: str, rules: MergeRules = DEFAULT_RULES
) -> DataFrame:
    """Count the papers co-authored by each pair of organisations."""
    merge = Merge.from_dimensions_table(spark, data_dir, rules)
    return count_joint_papers(merge.prepared_dimensions)


def collaboration_rank(
    spark: SparkSession, data_dir: str, rules: MergeRules = DEFAULT_RULES
) -> DataFrame:
    """Rank organisations by weighted PageRank in the co-authorship network."""
    ranked = weighted_pagerank(collaboration_pairs(spark, data_dir, rules))
    return ranked.withColumnRenamed("node", "place")
