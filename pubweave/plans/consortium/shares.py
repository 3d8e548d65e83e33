"""Allocate papers and their costs to consortium members and parent institutions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pubweave.functions.status import RECORD_KEY
from pubweave.functions.text import label_key
from pubweave.operators.hierarchy import ancestors
from pubweave.operators.joins import lookup_join
from pubweave.plans.consortium.claims import (
    attribute_all_institutions,
    attribute_papers_to_members,
)
from pubweave.plans.merge.stages import Merge
from pubweave.rules import DEFAULT_RULES, MergeRules
from pubweave.sources.tables import read_table


def compute_cost_shares(attributions: DataFrame, institutions: DataFrame) -> DataFrame:
    """Compute each member's share per publisher; ``attributions`` must include ``publisher``.

    A paper attributed to n members counts 1/n for each, so ``cost_share`` sums to 1 per publisher.
    Partitions of both windows contain at most one row per member.
    """
    paper_window = Window.partitionBy(*RECORD_KEY)
    member_totals = (
        attributions.withColumn("claimants", F.count("*").over(paper_window))
        .withColumn(
            "is_first",
            F.col("institution_id") == F.min("institution_id").over(paper_window),
        )
        .groupBy(label_key("publisher").alias("publisher_key"), "institution_id")
        .agg(
            F.count("*").alias("papers"),
            F.count_if(F.col("basis") == "inferred").alias("inferred"),
            F.sum(1 / F.col("claimants")).alias("fractional_papers"),
            F.count_if("is_first").alias("first_claims"),
        )
    )
    publisher_total = F.sum("first_claims").over(Window.partitionBy("publisher_key"))
    shares = member_totals.withColumn(
        "cost_share", F.col("fractional_papers") / publisher_total
    )
    names = institutions.select("institution_id", "institution_name")
    return lookup_join(shares, names, ["institution_id"]).select(
        "publisher_key",
        *names.columns,
        "papers",
        "inferred",
        "fractional_papers",
        "cost_share",
    )


def roll_up_hierarchy(attributions: DataFrame, institutions: DataFrame) -> DataFrame:
    """Count each institution's own papers and the distinct papers across its whole subtree."""
    ancestor_pairs = ancestors(institutions, "institution_id", "parent_id")
    subtree_sizes = ancestor_pairs.groupBy("ancestor").agg(
        F.count("*").alias("family_size")
    )
    member_papers = attributions.select(
        *RECORD_KEY, F.col("institution_id").alias("member")
    )
    paper_counts = (
        lookup_join(member_papers, ancestor_pairs, ["member"], "inner")
        .groupBy("ancestor")
        .agg(
            F.count_if(F.col("member") == F.col("ancestor")).alias("own_papers"),
            F.count_distinct(*RECORD_KEY).alias("family_papers"),
        )
    )
    totals = subtree_sizes.join(paper_counts, "ancestor", "left").fillna(
        0, ["own_papers", "family_papers"]
    )
    return institutions.select("institution_id", "institution_name").join(
        totals.withColumnRenamed("ancestor", "institution_id"), "institution_id"
    )


def consortium_publisher_report(
    spark: SparkSession, data_dir: str, rules: MergeRules = DEFAULT_RULES
) -> DataFrame:
    """Allocate each publisher's papers to members as a basis for splitting agreement costs."""
    combined = Merge.from_tables(spark, data_dir, rules).combined
    attributions = attribute_papers_to_members(
        combined, read_table(spark, data_dir, "institution_rules"), ["publisher"]
    )
    return compute_cost_shares(
        attributions, read_table(spark, data_dir, "institutions")
    )


def institution_tree_rollup(
    spark: SparkSession, data_dir: str, rules: MergeRules = DEFAULT_RULES
) -> DataFrame:
    """Roll up paper counts to each institution from all of its descendants."""
    attributions = attribute_all_institutions(spark, data_dir, rules)
    return roll_up_hierarchy(attributions, read_table(spark, data_dir, "institutions"))
