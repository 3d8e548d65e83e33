"""Predict whether a Dimensions paper's corresponding author is local."""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pubweave.functions.affiliations import locations
from pubweave.functions.status import RECORD_KEY, is_unresolved
from pubweave.functions.text import contains_any, label_key
from pubweave.operators.classifier import as_features, train_and_score, assign_split
from pubweave.operators.joins import lookup_join
from pubweave.plans.learning.labels import HELD_OUT_YEAR
from pubweave.plans.merge.stages import Merge
from pubweave.rules import DEFAULT_RULES, Institution, MergeRules
from pubweave.sources.layouts import DIMENSIONS


def score_local_ca(merge: Merge, held_out_year: int = HELD_OUT_YEAR) -> DataFrame:
    """Score each Dimensions article by the probability that its corresponding author is local.

    Papers in both sources are the training data: WoS supplies the ``label``, and the features
    come from the Dimensions record alone. They cover the share of local affiliations, whether the
    first and last authors are local, and the affiliation of any named corresponding author.
    """
    institution = merge.rules.institution
    features = _features(institution)
    labels = merge.known_dois.select("doi", F.col("stated_ca").alias("label"))
    papers = merge.eligible_dimensions.withColumns(
        {"team": locations("addresses"), "named": locations("reprint_addresses")}
    ).select("record_id", "doi", "publication_year", *as_features(features))
    examples = lookup_join(
        papers, labels, ["doi"], scatter_nulls_by="record_id"
    ).withColumn(
        "split",
        assign_split(F.col("label"), F.col("publication_year") >= held_out_year),
    )
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    scored_df = train_and_score(examples.drop("doi"), assembler, F.col("label"))
    return scored_df.select("record_id", "split", "label", "score")


def estimate_local_output(combined: DataFrame, scores: DataFrame) -> DataFrame:
    """Estimate the number of papers with a local corresponding author per publisher.

    ``known_local`` alone undercounts, and adding all ``unresolved`` papers greatly overcounts.
    ``expected_local`` weights each unresolved paper by its score. ``spread`` is the standard
    deviation of that count, assuming the scores are calibrated.
    """
    dim_scores = scores.select(
        F.lit(DIMENSIONS.name).alias("database"), "record_id", "score"
    )
    probability = F.when(is_unresolved(), F.col("score")).otherwise(
        F.col("institution_ca").cast("int")
    )
    return (
        combined.join(dim_scores, list(RECORD_KEY), "left")
        .groupBy(label_key("publisher").alias("publisher_key"))
        .agg(
            F.count("*").alias("papers"),
            F.count_if("institution_ca").alias("known_local"),
            F.count_if(is_unresolved()).alias("unresolved"),
            F.round(F.sum(probability), 2).alias("expected_local"),
            F.round(F.sqrt(F.sum(probability * (1 - probability))), 2).alias("spread"),
        )
    )


def learn_local_ca(
    spark: SparkSession,
    data_dir: str,
    rules: MergeRules = DEFAULT_RULES,
    held_out_year: int = HELD_OUT_YEAR,
) -> DataFrame:
    """Train a local corresponding-author classifier and score the Dimensions papers."""
    return score_local_ca(Merge.from_tables(spark, data_dir, rules), held_out_year)


def expected_local_output(
    spark: SparkSession,
    data_dir: str,
    rules: MergeRules = DEFAULT_RULES,
    held_out_year: int = HELD_OUT_YEAR,
) -> DataFrame:
    """Estimate each publisher's local corresponding-author papers without waiting for lookups."""
    merge = Merge.from_tables(spark, data_dir, rules)
    return estimate_local_output(merge.combined, score_local_ca(merge, held_out_year))


def _features(institution: Institution) -> dict[str, Column]:
    institution_names = institution.phrases
    return {
        "has_team": F.array_size("team") > 0,
        "team_size": F.log1p(F.array_size("team")),
        "has_named": F.exists(
            "named", lambda location: F.btrim(location, F.lit(" )")) != ""
        ),
        **_affiliation_position_features("own", institution_names),
        **_affiliation_position_features(
            "nearby", [*institution_names, *institution.loose_names]
        ),
    }


def _affiliation_position_features(prefix: str, names: list[str]) -> dict[str, Column]:
    """Build features for the share and position of affiliations containing any of ``names``."""

    def matches_name(location: Column) -> Column:
        return contains_any(location, names)

    match_count = F.array_size(F.filter("team", matches_name))
    return {
        f"{prefix}_share": F.try_divide(match_count, F.array_size("team")),
        f"{prefix}_any": contains_any("addresses", names),
        f"{prefix}_first": matches_name(F.get("team", 0)),
        f"{prefix}_last": matches_name(F.try_element_at("team", F.lit(-1))),
        f"{prefix}_named": contains_any("reprint_addresses", names),
    }
