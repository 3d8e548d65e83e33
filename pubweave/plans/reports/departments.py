"""Publication counts by department and publisher."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pubweave.functions.text import contains_any, label_key, split_entries
from pubweave.plans.merge.stages import Merge
from pubweave.rules import DEFAULT_RULES, Institution, MergeRules

_ADDRESS_BLOCK = r"\[([^\[\]]*\][^\[]*)"


def count_departments(wos_papers: DataFrame, institution: Institution) -> DataFrame:
    """Count papers, local-CA papers and distinct author names per department and publisher.

    The department is the field after the organisation in a local WoS address.
    ``fractional_papers`` splits each paper equally among its departments, so it sums to the
    number of papers with at least one department.
    """
    blocks = F.regexp_extract_all("addresses", F.lit(_ADDRESS_BLOCK), 1)
    local_blocks = F.filter(
        blocks,
        lambda block: contains_any(_extract_address(block), institution.address_names),
    )
    dept_affiliations = F.filter(
        "seats", lambda entry: entry["department"] == F.col("department")
    )
    # For each paper and department, emit one row per author plus a null-name row to count the paper.
    exploded = (
        wos_papers.withColumn(
            "seats", F.transform(local_blocks, _parse_department_authors)
        )
        .withColumn("departments", F.array_distinct("seats.department"))
        .withColumn("department", F.explode("departments"))
        .withColumn(
            "name",
            F.explode(F.array_append(F.flatten(dept_affiliations["names"]), None)),
        )
    )
    is_paper_row = F.col("name").isNull()
    return exploded.groupBy(
        "department", label_key("publisher").alias("publisher_key")
    ).agg(
        F.count_if(is_paper_row).alias("papers"),
        F.count_if(is_paper_row & F.col("institution_ca")).alias("local_ca_papers"),
        F.count_distinct("name").alias("authors"),
        F.sum(F.when(is_paper_row, 1 / F.array_size("departments"))).alias(
            "fractional_papers"
        ),
    )


def department_output(
    spark: SparkSession, data_dir: str, rules: MergeRules = DEFAULT_RULES
) -> DataFrame:
    """Report output by department and publisher to show which departments an agreement affects."""
    # WoS records always take precedence in deduplication, so Dimensions need not be read.
    wos_papers = Merge.from_wos_table(spark, data_dir, rules).combined
    return count_departments(wos_papers, rules.institution)


def _extract_address(block: Column) -> Column:
    return F.substr(block, F.instr(block, "]") + 1)


def _parse_department_authors(block: Column) -> Column:
    department = F.regexp_extract(_extract_address(block), "^[^,]*,([^,]*),", 1)
    names = split_entries(F.upper(F.substring_index(block, "]", 1)))
    return F.struct(label_key(department).alias("department"), names.alias("names"))
