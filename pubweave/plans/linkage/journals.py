"""Resolve journal identities across title changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pubweave.functions.identifiers import serial_number
from pubweave.operators.components import connected_components, with_root
from pubweave.operators.joins import lookup_join
from pubweave.sources.tables import read_table
from pubweave.workspace import materialize


def cluster_journals(wos_records: DataFrame) -> DataFrame:
    """Return one row per ISSN, with the journal it belongs to.

    A renamed journal usually keeps its print or electronic ISSN, so ISSNs that share a record are
    grouped into connected components. Each journal is identified by its minimum ISSN and includes
    its record count (``records``) and ``latest_title``.
    """
    dated_title = F.struct("publication_year", "record_id", "source_title")
    issn_pairs = materialize(
        wos_records.groupBy(
            *(serial_number(name).alias(name) for name in ("issn", "eissn"))
        )
        .agg(
            F.count("*").alias("records"),
            F.max(F.when(F.col("source_title").isNotNull(), dated_title)).alias(
                "latest"
            ),
        )
        .withColumn("node", F.coalesce("issn", "eissn"))
        .dropna(subset=["node"]),
        "number-pairs",
    )
    clustered = with_root(
        issn_pairs, connected_components(issn_pairs.select("issn", "eissn"))
    )
    journals = clustered.groupBy("root").agg(
        F.sum("records").alias("records"),
        F.max("latest")["source_title"].alias("latest_title"),
    )
    issns = clustered.select(
        F.explode(F.array("issn", "eissn")).alias("serial_number"), "root"
    )
    return lookup_join(issns.dropna().distinct(), journals, ["root"]).withColumnRenamed(
        "root", "journal_number"
    )


def journal_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster journals by ISSN so that a renamed journal's papers aren't split across titles."""
    return cluster_journals(read_table(spark, data_dir, "wos_records"))
