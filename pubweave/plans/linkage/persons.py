"""Author name disambiguation: separate people who share a name and link name variants.

A name match alone is not enough. Two author *mentions* resolve to the same person if they are
connected, directly or transitively, by these match rules:

* the same full name at the same organisation;
* the same surname and initial with the same email address;
* the same surname and initial at the same author position on the same DOI, which links spellings
  across sources;
* the same surname and first name next to the same co-author, which handles affiliation changes.

Each rule produces blocking keys. A block with conflicting given names, such as Jing and Jun, is
ambiguous and is dropped. For an initials-only name, this check covers all full names in the block
with those initials.

Mentions are linked to the minimum node in their block, which avoids generating all pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pubweave.functions.affiliations import (
    parse_author_affiliations,
    parse_reprint_affiliations,
    wos_author_seats,
)
from pubweave.functions.identifiers import bare_doi
from pubweave.functions.names import (
    given_name,
    organisation_key,
    person_key,
    extract_surname,
    extract_surname_and_initial,
    surname_and_initials,
    strip_middle_names,
)
from pubweave.functions.status import RECORD_KEY, is_from_wos
from pubweave.functions.text import split_entries
from pubweave.operators.components import connected_components, with_root
from pubweave.operators.joins import split_by_bloom_filter, with_small_group_stats
from pubweave.operators.records import union_by_name
from pubweave.plans.merge.stages import Merge
from pubweave.rules import DEFAULT_RULES, MergeRules
from pubweave.session import shuffle_partitions, min_shuffle_partitions
from pubweave.workspace import materialize

_PLACEHOLDER_NAMES = ("", "anonymous")
_MENTIONS_PER_TASK = 600_000


def identify_authors(merge: Merge) -> DataFrame:
    """Return one row per author of each listed paper, with ``person_id`` and ``is_corresponding``.

    Matching uses all eligible records, including the duplicates that the merge drops.
    """
    mentions = materialize(
        _build_mentions(merge.eligible), "mentions", compression="zstd"
    )
    spark = mentions.sparkSession
    min_partitions = mentions.count() // _MENTIONS_PER_TASK + 1
    author_columns = ("author_pos", "author_name", "person_id", "is_corresponding")
    paper_columns = ("publication_year", "institution_ca")
    with min_shuffle_partitions(spark, min_partitions):
        components = connected_components(_build_edges(mentions))
        papers = materialize(
            merge.combined.select(*RECORD_KEY, *paper_columns), "papers"
        )
    paper_hash = F.xxhash64(*RECORD_KEY)
    candidates, _ = split_by_bloom_filter(
        mentions, paper_hash, papers.select(paper_hash)
    )
    # Join papers last so the output stays partitioned by paper for downstream aggregations.
    return (
        _with_person(candidates, components)
        .select(*RECORD_KEY, *author_columns)
        .repartition(max(min_partitions, shuffle_partitions(spark)), *RECORD_KEY)
        .join(papers, list(RECORD_KEY))
    )


def count_corresponding_persons(authors: DataFrame) -> DataFrame:
    """Return paper counts for each corresponding author, under their most frequent name."""
    is_corresponding = F.col("is_corresponding")
    per_paper = authors.groupBy(
        "person_id", *RECORD_KEY, "publication_year", "institution_ca"
    ).agg(
        F.min("author_name").alias("author_name"),
        F.bool_or(is_corresponding).alias("is_corresponding"),
    )
    per_spelling = per_paper.groupBy("person_id", "author_name").agg(
        F.count("*").alias("papers"),
        F.count_if(is_corresponding).alias("ca_papers"),
        F.count_if(is_corresponding & F.col("institution_ca")).alias("local_ca_papers"),
        F.min("publication_year").alias("first_year"),
        F.max("publication_year").alias("last_year"),
    )
    return (
        per_spelling.groupBy("person_id")
        .agg(
            F.max_by("author_name", F.struct("papers", "author_name")).alias(
                "person_name"
            ),
            F.count("*").alias("spellings"),
            *(
                F.sum(name).alias(name)
                for name in ("papers", "ca_papers", "local_ca_papers")
            ),
            F.min("first_year").alias("first_year"),
            F.max("last_year").alias("last_year"),
        )
        .filter(F.col("ca_papers") > 0)
    )


def author_disambiguation(
    spark: SparkSession, data_dir: str, rules: MergeRules = DEFAULT_RULES
) -> DataFrame:
    """Assign each author in the publication list a person ID that is consistent across sources."""
    authors = identify_authors(Merge.from_tables(spark, data_dir, rules))
    return authors.drop("publication_year", "institution_ca")


def corresponding_persons(
    spark: SparkSession, data_dir: str, rules: MergeRules = DEFAULT_RULES
) -> DataFrame:
    """Count the papers of corresponding authors by person rather than by name."""
    return count_corresponding_persons(
        identify_authors(Merge.from_tables(spark, data_dir, rules))
    )


def _with_person(mentions: DataFrame, components: DataFrame) -> DataFrame:
    """Add ``person_id``, shuffling only the mentions whose node may have a different root."""
    linked, roots = split_by_bloom_filter(
        mentions, F.col("node"), components.select("node")
    )
    clustered = union_by_name(
        with_root(linked, components), roots.withColumn("root", F.col("node"))
    )
    return clustered.withColumn("person_id", F.xxhash64("root"))


def _build_edges(mentions: DataFrame) -> DataFrame:
    """Link each ``node`` to the minimum node (``least``) of each unambiguous block it matches."""
    aggregations = {
        "least": F.min(F.when(F.col("binds"), F.col("node"))),
        "first_given": F.min("given"),
        "last_given": F.max("given"),
    }
    entries = with_small_group_stats(
        _build_blocking_entries(mentions), "agreement", aggregations, salt_by="node"
    )
    is_unambiguous = F.coalesce(
        F.col("last_given").startswith(F.col("first_given")), F.lit(True)
    )
    return entries.filter(F.col("binds") & is_unambiguous).select("node", "least")


def _build_blocking_entries(mentions: DataFrame) -> DataFrame:
    """Explode mentions by relevant blocking key, with ``given`` unless the key already encodes it.

    Full names create no edges under initials-based keys (``binds`` is false). They only reveal
    ambiguous initials, so they are needed only where an initials-only mention shares the key.
    Likewise, the affiliation that defines a mention's node adds edges only if it is another
    mention's secondary affiliation. A Bloom filter prunes both kinds of entry.
    """

    def explode_keys(
        df: DataFrame, keys: Column | str, *extra_columns: str, linkable: bool = True
    ) -> DataFrame:
        exploded = df.select("node", *extra_columns, F.explode(keys).alias("agreement"))
        return exploded.withColumn("binds", F.lit(linkable))

    full_name_mentions = mentions.filter(F.isnotnull("given"))
    required_entries = union_by_name(
        explode_keys(mentions.filter(F.isnull("given")), "by_initials"),
        explode_keys(full_name_mentions, "by_further_workplace"),
    )
    candidate_entries = union_by_name(
        explode_keys(full_name_mentions, "by_initials", "given", linkable=False),
        explode_keys(full_name_mentions, F.array("node")),
    )
    matched_entries, _ = split_by_bloom_filter(
        candidate_entries, F.col("agreement"), required_entries.select("agreement")
    )
    return union_by_name(
        explode_keys(mentions, "by_identifier", "given"),
        explode_keys(full_name_mentions, "by_coauthor"),
        required_entries,
        matched_entries,
    )


def _build_mentions(eligible: DataFrame) -> DataFrame:
    """Return one row per author mention, with its graph ``node``, ``given`` name and blocking keys.

    Mentions with the same full name and organisation share a node from the start, which keeps the
    node count close to the number of persons.
    """
    name = F.col("name")
    short_name = F.col("short_name")
    initials = F.col("initials")
    has_given_name = F.col("given").isNotNull()

    def build_keys(values: Column | str, kind: str, *key_parts: Column) -> Column:
        return F.transform(
            F.array_compact(values), lambda value: _key(kind, *key_parts, value)
        )

    secondary_orgs = F.array_remove("organisations", F.array_min("organisations"))
    blocking_keys = {
        "by_further_workplace": F.when(
            has_given_name, build_keys(secondary_orgs, "at", name)
        ),
        "by_coauthor": F.when(
            has_given_name, build_keys("neighbours", "with", F.col("first_names"))
        ),
        "by_initials": F.concat(
            build_keys("organisations", "at", initials),
            build_keys("neighbours", "with", short_name),
        ),
        "by_identifier": F.concat(
            build_keys("emails", "mail", short_name),
            build_keys(F.array("doi"), "on", short_name, F.col("author_pos")),
        ),
    }
    affiliation_key = F.when(
        has_given_name, _key("at", name, F.array_min("organisations"))
    )
    name_variants = {
        "short_name": extract_surname_and_initial(name),
        "initials": surname_and_initials(name),
        "first_names": strip_middle_names(name),
        "given": given_name(name),
    }
    return (
        _authors(eligible)
        .withColumns(name_variants)
        .select(
            *RECORD_KEY,
            "author_pos",
            "author_name",
            "is_corresponding",
            "given",
            F.coalesce(affiliation_key, F.xxhash64(*RECORD_KEY, "author_pos")).alias(
                "node"
            ),
            *(keys.alias(kind) for kind, keys in blocking_keys.items()),
        )
    )


def _authors(eligible: DataFrame) -> DataFrame:
    """Return one row per author, keeping only ``emails`` that match no other author on the record.

    Everything that depends on co-authors is computed within the record's row to avoid a shuffle.
    """
    # WoS gives corresponding authors by abbreviated name; Dimensions uses full names.
    reprint_names = F.when(is_from_wos(), F.col("authors")).otherwise(
        F.col("author_full_names")
    )
    reprint_addresses = F.col("reprint_addresses")
    emails = F.array_distinct(split_entries(F.lower("email_addresses")))
    records = eligible.select(
        *RECORD_KEY,
        bare_doi("doi").alias("doi"),
        split_entries("author_full_names").alias("written"),
        split_entries(reprint_names).alias("listed_as"),
        F.when(is_from_wos(), parse_reprint_affiliations(reprint_addresses))
        .otherwise(parse_author_affiliations(reprint_addresses))
        .alias("named"),
        F.coalesce(emails, F.array()).alias("mailboxes"),
        _author_affiliations().alias("workplaces"),
    ).withColumn("names", F.transform("written", person_key))
    lookup_arrays = {
        "listed_names": F.transform(
            "names",
            lambda name, index: F.when(
                _is_person(name), F.upper(F.get("listed_as", index))
            ),
        ),
        "seated": F.col("workplaces.name"),
        "seated_backwards": F.reverse("workplaces.name"),
        "seated_at": F.col("workplaces.organisation"),
    }
    # The single-element explode below makes Spark evaluate the arrays per record, not per author.
    authors = F.filter(
        F.transform("names", _author), lambda author: _is_person(author["name"])
    )
    unambiguous_emails = F.filter(
        "emails",
        lambda email: F.size("claimed") - F.size(F.array_remove("claimed", email)) == 1,
    )
    return (
        records.withColumns(lookup_arrays)
        .select(*RECORD_KEY, "doi", F.explode(F.array(authors)).alias("team"))
        .withColumn(
            "claimed", F.flatten(F.transform("team", lambda author: author["emails"]))
        )
        .select(*RECORD_KEY, "doi", "claimed", F.inline("team"))
        .withColumn("emails", unambiguous_emails)
    )


def _author(name: Column, position: Column) -> Column:
    """Build an author struct, using the reprint affiliation to tell same-name co-authors apart."""
    raw_name = F.get("written", position)
    reprint_name = F.get("listed_names", position)
    organisations = _organisations(F.upper(raw_name))
    reprint_entries = F.filter(
        "named", lambda entry: F.upper(entry["name"]) == reprint_name
    )
    reprint_orgs = F.transform(
        reprint_entries, lambda entry: organisation_key(F.get(entry["places"], 0))
    )
    same_name_count = F.size("listed_names") - F.size(
        F.array_remove("listed_names", reprint_name)
    )
    is_match = (same_name_count == 1) | F.arrays_overlap(reprint_orgs, organisations)
    is_corresponding = F.when(
        F.size(reprint_entries) > 0, is_match.eqNullSafe(True)
    ).otherwise(False)
    family_name = F.replace(extract_surname(name), F.lit(" "))
    emails = F.filter(
        "mailboxes",
        lambda email: F.substring_index(email, "@", 1).contains(family_name),
    )
    return F.struct(
        position.alias("author_pos"),
        raw_name.alias("author_name"),
        name.alias("name"),
        organisations.alias("organisations"),
        is_corresponding.alias("is_corresponding"),
        F.when(is_corresponding, emails).otherwise(F.array()).alias("emails"),
        F.array(F.get("names", position - 1), F.get("names", position + 1)).alias(
            "neighbours"
        ),
    )


def _is_person(name: Column) -> Column:
    return ~name.isin(*_PLACEHOLDER_NAMES)


def _author_affiliations() -> Column:
    """Return a record's sorted pairs of upper-case author ``name`` and ``organisation``."""

    def build_pairs(entry: Column) -> Column:
        name = F.upper(entry["name"]).alias("name")
        return F.transform(
            F.coalesce(entry["places"], F.array()),
            lambda affiliation: F.struct(
                name, organisation_key(affiliation).alias("organisation")
            ),
        )

    def is_complete(pair: Column) -> Column:
        return pair["name"].isNotNull() & (pair["organisation"] != "")

    entries = F.when(is_from_wos(), wos_author_seats("addresses")).otherwise(
        parse_author_affiliations("addresses")
    )
    return F.sort_array(
        F.filter(F.flatten(F.transform(entries, build_pairs)), is_complete)
    )


def _organisations(name: Column) -> Column:
    """Return an author's distinct organisations by slicing the name-sorted affiliation array."""
    start = F.array_position("seated", name)
    count = F.size("seated") - F.array_position("seated_backwards", name) - start + 2
    organisations = F.slice("seated_at", start.cast("int"), count.cast("int"))
    return F.when(start > 0, F.array_distinct(organisations)).otherwise(F.array())


def _key(kind: str, *parts: Column) -> Column:
    """Hash the parts into a 64-bit blocking key, or null if the last (the match value) is null."""
    return F.when(parts[-1].isNotNull(), F.xxhash64(F.lit(kind), *parts))
