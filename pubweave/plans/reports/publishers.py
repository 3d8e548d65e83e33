"""Publication metrics for publisher negotiations."""

from __future__ import annotations

from statistics import fmean

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pubweave.functions.status import is_from_wos, is_inferred, is_unresolved
from pubweave.functions.text import contains_any, journal_key, label_key
from pubweave.plans.merge.stages import Merge
from pubweave.rules import DEFAULT_RULES, MergeRules

# Open access categories, from highest to lowest precedence.
ACCESS_CLASSES = ("gold", "hybrid", "bronze", "green")


def count_output(combined: DataFrame) -> DataFrame:
    """Count papers by corresponding-author status per publisher and year, with all subtotals.

    ``grain`` distinguishes a subtotal from a group with a null year. The grand total row is
    always returned, even for empty input.
    """
    is_local = F.col("institution_ca")
    measures = {
        "papers": F.lit(True),
        "local_stated": is_from_wos() & is_local,
        "local_inferred": is_inferred(),
        "not_local": ~is_local,
        "unresolved": is_unresolved(),
        "suspicious": F.col("suspicious") == 1,
    }
    keys = ["publisher_key", "publication_year"]
    counts = (
        _with_publisher_key(combined)
        .groupBy(*keys)
        .agg(
            *(F.count_if(condition).alias(name) for name, condition in measures.items())
        )
    )
    sum_exprs = [F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in measures]
    grain = F.lit(["publisher_year", "publisher", "year"])[F.grouping_id()]
    subtotals = counts.groupingSets([keys, keys[:1], keys[1:]], *keys).agg(
        grain.alias("grain"), *sum_exprs
    )
    grand_total = counts.agg(F.lit("all").alias("grain"), *sum_exprs)
    return subtotals.unionByName(grand_total, allowMissingColumns=True).select(
        "grain", *keys, *measures
    )


def rank_journals(combined: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each publisher's ``top_n`` journals by papers with a local corresponding author.

    ``share`` is relative to all of the publisher's journals, including those outside the top N.
    """
    journals = (
        _local_papers(combined)
        .withColumn("journal_key", journal_key("source_title"))
        .filter(F.col("journal_key") != "")
        .groupBy("publisher_key", "journal_key")
        .agg(F.count("*").alias("papers"))
    )
    rank_window = Window.partitionBy("publisher_key").orderBy(
        F.desc("papers"), "journal_key"
    )
    top_journals = journals.withColumn(
        "journal_rank", F.row_number().over(rank_window)
    ).filter(F.col("journal_rank") <= top_n)
    totals = journals.groupBy("publisher_key").agg(F.sum("papers").alias("total"))
    share = F.col("papers") / F.col("total")
    return top_journals.join(totals, "publisher_key").select(
        "publisher_key", "journal_key", "journal_rank", "papers", share.alias("share")
    )


def access_class(open_access: Column | str) -> Column:
    """Map either source's open access label to one of ``ACCESS_CLASSES`` or ``closed``."""
    matches = (
        F.when(contains_any(open_access, [name]), name) for name in ACCESS_CLASSES
    )
    return F.coalesce(*matches, F.lit("closed"))


def summarise_open_access(combined: DataFrame) -> DataFrame:
    """Compute the count and share of local-CA papers by access class, per publisher and year.

    The window runs after aggregation, so each partition has at most five rows.
    """
    keys = ["publisher_key", "publication_year"]
    class_counts = (
        _local_papers(combined)
        .groupBy(*keys, access_class("open_access").alias("access_class"))
        .agg(F.count("*").alias("papers"))
    )
    window = Window.partitionBy(*keys)
    return class_counts.withColumn(
        "share", F.col("papers") / F.sum("papers").over(window)
    )


def forecast_output(
    combined: DataFrame, target_year: int, history_years: int
) -> DataFrame:
    """Forecast each publisher's local-CA paper count for ``target_year`` by linear regression.

    The least-squares fit covers the preceding ``history_years`` years. It is linear in the yearly
    counts, so it needs only two sums per publisher, and a year without papers counts as 0 without
    needing a row. ``actual`` is included for comparison and is not used in the fit.
    """
    if history_years < 2:
        raise ValueError("A trend needs at least two years of history")
    years = list(range(target_year - history_years, target_year))
    mean_year = fmean(years)
    sum_of_squares = sum((year - mean_year) ** 2 for year in years)
    year = F.col("publication_year")
    in_history = year.isin(years)
    forecast = F.col("history_papers") / len(years) + F.col("slope") * (
        target_year - mean_year
    )
    return (
        _local_papers(combined)
        .groupBy("publisher_key")
        .agg(
            F.count_if(in_history).alias("history_papers"),
            (F.sum(F.when(in_history, year - mean_year)) / sum_of_squares).alias(
                "slope"
            ),
            F.count_if(year == target_year).alias("actual"),
        )
        .filter(F.col("history_papers") > 0)
        .select(
            "publisher_key",
            "history_papers",
            F.round("slope", 4).alias("slope"),
            F.round(F.greatest(forecast, F.lit(0.0)), 4).alias("forecast"),
            "actual",
        )
    )


def output_by_publisher_year(
    spark: SparkSession, data_dir: str, rules: MergeRules = DEFAULT_RULES
) -> DataFrame:
    """Count papers per publisher and year, broken down by corresponding-author status."""
    return count_output(Merge.from_tables(spark, data_dir, rules).combined)


def top_journals_per_publisher(
    spark: SparkSession, data_dir: str, rules: MergeRules = DEFAULT_RULES
) -> DataFrame:
    """Rank each publisher's top ten journals by papers with a local corresponding author."""
    return rank_journals(Merge.from_tables(spark, data_dir, rules).combined)


def open_access_mix(
    spark: SparkSession, data_dir: str, rules: MergeRules = DEFAULT_RULES
) -> DataFrame:
    """Report the open access breakdown of local-CA papers per publisher and year."""
    return summarise_open_access(Merge.from_tables(spark, data_dir, rules).combined)


def forecast_ca_output(
    spark: SparkSession,
    data_dir: str,
    rules: MergeRules = DEFAULT_RULES,
    target_year: int = 2022,
    history_years: int = 4,
) -> DataFrame:
    """Forecast local corresponding-author papers per publisher to help size an agreement."""
    combined = Merge.from_tables(spark, data_dir, rules).combined
    return forecast_output(combined, target_year, history_years)


def _with_publisher_key(papers: DataFrame) -> DataFrame:
    return papers.withColumn("publisher_key", label_key("publisher"))


def _local_papers(combined: DataFrame) -> DataFrame:
    return _with_publisher_key(combined.filter("institution_ca"))
