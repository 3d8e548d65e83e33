"""Tests that the ML jobs are accurate on held-out data and do not leak test labels."""

import random
import string
from collections import Counter

import pytest
from pyspark.sql import functions as F

from pubweave import Merge
from pubweave.plans.learning.labels import HELD_OUT_FROM
from pubweave.plans.learning.local_ca import estimate_local_output, learn_local_ca
from pubweave.plans.learning.non_articles import learn_non_articles, score_non_articles
from pubweave.plans.learning.record_pairs import learn_record_pairs
from pubweave.plans.learning.topics import cluster_titles, title_topic_clusters
from pubweave.sources.tables import read_table
from pubweave.sql_definitions import build_definition_sql
from tests.brute_force import area_under_roc
from tests.builders import timestamp_at_day, dim, make_dimensions_df, make_df
from tests.comparison import query_tables, collect_sorted_rows

TITLE_SCHEMA = (
    "database string, record_id long, institution_ca boolean, article_title string"
)

REVIEW_SCHEMA = (
    "review_id bigint, reviewed_at timestamp, dim_record_id bigint, is_article boolean"
)

SPLIT_QUERIES = {
    learn_non_articles: """
        SELECT record_id,
               CASE WHEN is_article IS NULL THEN 'unlabelled'
                    WHEN reviewed_at < '2023-10-01' THEN 'train' ELSE 'test' END AS split,
               is_article
        FROM dim_records
        LEFT JOIN title_reviews ON dim_record_id = record_id AND is_article IS NOT NULL
        WHERE publication_type ILIKE '%article%'
        QUALIFY row_number() OVER (
            PARTITION BY record_id ORDER BY reviewed_at DESC, review_id DESC) = 1""",
    learn_local_ca: """-- uses: eligible_records, prepare_wos
        SELECT record_id,
               CASE WHEN label IS NULL THEN 'unlabelled'
                    WHEN publication_year >= 2022 THEN 'test' ELSE 'train' END AS split,
               label
        FROM eligible_records
        LEFT JOIN (SELECT doi, arg_min(institution_ca, record_id) AS label
                   FROM prepare_wos GROUP BY doi) USING (doi)
        WHERE database = 'Dimensions'""",
    learn_record_pairs: """
        SELECT review_id,
               CASE WHEN same_paper IS NULL THEN 'unlabelled'
                    WHEN max(reviewed_at) OVER (PARTITION BY wos_record_id, dim_record_id)
                         < '2023-10-01' THEN 'train' ELSE 'test' END AS split,
               same_paper
        FROM pair_reviews
        WHERE wos_record_id IN (SELECT record_id FROM wos_records)
          AND dim_record_id IN (SELECT record_id FROM dim_records)""",
}


def test_detects_non_articles_without_label_leakage(spark, sample_dir):
    scored = learn_non_articles(spark, sample_dir).collect()
    held_out = [
        (not row.is_article, row.score) for row in scored if row.split == "test"
    ]
    assert area_under_roc(held_out) >= 0.85

    is_held_out = F.col("reviewed_at") >= F.lit(HELD_OUT_FROM)
    flipped_df = read_table(spark, sample_dir, "title_reviews").withColumn(
        "is_article", F.col("is_article") != is_held_out
    )
    rescored_df = score_non_articles(
        Merge.from_dimensions_table(spark, sample_dir), flipped_df
    )
    assert collect_sorted_rows(rescored_df, "record_id", "score") == sorted(
        (r.record_id, r.score) for r in scored
    )


def test_single_class_labels_fall_back_to_base_rate(spark):
    merge = Merge(None, make_dimensions_df(spark, [dim(1, "A paper"), dim(2, None)]))
    reviews_df = make_df(spark, [(1, timestamp_at_day(0), 1, True)], REVIEW_SCHEMA)
    assert collect_sorted_rows(score_non_articles(merge, reviews_df), "score") == [
        (1 / 3,),
        (1 / 3,),
    ]


def test_local_corresponding_authors_rank_high_even_with_mixed_affiliations(
    spark, data_root
):
    data_dir = str(data_root / "sf0.1")
    verdicts = query_tables(
        data_dir, build_definition_sql("affiliation_verdicts")
    ).to_pylist()
    mixed_ids = {
        row["record_id"] for row in verdicts if 0 < row["local_pieces"] < row["located"]
    }
    held_out = learn_local_ca(spark, data_dir).filter("split = 'test'").collect()
    assert area_under_roc((row.label, row.score) for row in held_out) >= 0.8
    mixed_held_out = [
        (row.label, row.score) for row in held_out if row.record_id in mixed_ids
    ]
    assert area_under_roc(mixed_held_out) >= 0.78
    actual_local_count = sum(row.label for row in held_out)
    assert sum(row.score for row in held_out) == pytest.approx(
        actual_local_count, rel=0.1
    )


def test_local_output_estimate_uses_scores_only_for_unresolved_papers(spark):
    papers = [
        ("WoS", 1, "p", False),
        ("WoS", 2, "P ", True),
        ("Dimensions", 1, "P", True),
    ]
    papers += [("Dimensions", 2, "P", None), ("Dimensions", 3, None, None)]
    schema = (
        "database string, record_id bigint, publisher string, institution_ca boolean"
    )
    scores_df = make_df(
        spark, [(1, 0.9), (2, 0.5), (3, 0.2), (4, 1.0)], "record_id long, score double"
    )
    assert collect_sorted_rows(
        estimate_local_output(make_df(spark, papers, schema), scores_df)
    ) == [
        ("P", 4, 2, 1, 2.5, 0.5),
        ("UNKNOWN", 1, 0, 1, 0.2, 0.4),
    ]


def test_record_pair_predictions_are_accurate_and_consistent(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    pairs_df = read_table(spark, data_dir, "pair_reviews").drop("same_paper")
    scored = learn_record_pairs(spark, data_dir).join(pairs_df, "review_id").collect()
    is_correct = [
        row.predicted == row.same_paper for row in scored if row.split == "test"
    ]
    assert sum(is_correct) / len(is_correct) >= 0.88
    scores = {(row.wos_record_id, row.dim_record_id, row.score) for row in scored}
    assert len(scores) == len({pair[:2] for pair in scores}) < len(scored)


def test_clustering_recovers_synthetic_topics(spark):
    rng = random.Random(8)
    terms = ["".join(rng.choices(string.ascii_lowercase, k=8)) for _ in range(160)]
    topic_terms = [terms[start : start + 40] for start in range(0, 160, 40)]
    records = [
        dim(
            n,
            "The role of {} and {} within {} {}".format(
                *rng.sample(topic_terms[n % 4], 4)
            ),
        )
        for n in range(400)
    ]
    combined_df = Merge(
        None, make_dimensions_df(spark, [*records, dim(-1, None), dim(-2, "Preface")])
    ).combined
    papers = cluster_titles(combined_df, topics=4).collect()
    assert {row.record_id for row in papers if row.topic_id is None} == {-1}
    contingency = Counter(
        (row.record_id % 4, row.topic_id) for row in papers if row.record_id >= 0
    )
    assert (
        sorted(contingency.values()) == [100] * 4
        and len({topic for _, topic in contingency}) == 4
    )
    for row in papers:
        if row.record_id >= 0:
            assert row.topic_papers == sum(
                other.topic_id == row.topic_id for other in papers
            )
            assert set(row.topic_label.split(", ")) <= set(
                topic_terms[row.record_id % 4]
            )


def test_clustering_recovers_imbalanced_topics(spark):
    rng = random.Random(9)
    topic_terms = [
        [f"s{topic}w{n}" for n in range(40 if topic else 10)] for topic in range(4)
    ]
    true_topics = [max(n // 100 - 6, 0) for n in range(1_000)]
    titles = [
        ("WoS", n, None, " ".join(rng.sample(topic_terms[topic], 4)))
        for n, topic in enumerate(true_topics)
    ]
    papers = cluster_titles(make_df(spark, titles, TITLE_SCHEMA), topics=4).collect()
    contingency = Counter((true_topics[row.record_id], row.topic_id) for row in papers)
    assert sorted(contingency.values()) == [100, 100, 100, 700]
    assert {topic for _, topic in contingency} == {0, 1, 2, 3}


@pytest.mark.parametrize(
    "titles",
    [
        ["?!", None],
        ["AI"],
        ["CO2", "p53", "?!"],
        [" ".join(f"w{n}x{k}" for k in range(60)) for n in range(2_000)],
    ],
)
def test_every_title_with_a_word_gets_a_topic(spark, titles):
    rows = [("WoS", n, None, title) for n, title in enumerate(titles)]
    clustered_df = cluster_titles(
        make_df(spark, rows, TITLE_SCHEMA), topics=3, slots=1_024
    )
    assert collect_sorted_rows(clustered_df, "record_id", F.isnull("topic_id")) == [
        (n, title in ("?!", None)) for n, title in enumerate(titles)
    ]


def test_topics_correlate_with_journals_without_journal_features(spark, sample_dir):
    publications = query_tables(
        sample_dir, build_definition_sql("listed_records")
    ).to_pylist()
    journals = {
        (row["database"], row["record_id"]): row["journal_key"] for row in publications
    }
    papers = collect_sorted_rows(
        title_topic_clusters(spark, sample_dir), "database", "record_id", "topic_id"
    )
    assert [paper[:2] for paper in papers] == sorted(journals)

    def count_equal_pairs(values):
        return sum(count * (count - 1) for count in Counter(values).values())

    assignments = [
        (journals[paper[:2]], paper[2]) for paper in papers if paper[2] is not None
    ]
    largest_journal = Counter(journal for journal, _ in assignments).most_common(1)[0][
        0
    ]
    assignments = [
        paper for paper in assignments if paper[0] not in (largest_journal, None)
    ]
    within_journal_rate = count_equal_pairs(assignments) / count_equal_pairs(
        journal for journal, _ in assignments
    )
    baseline_rate = (
        count_equal_pairs(topic for _, topic in assignments) / len(assignments) ** 2
    )
    assert within_journal_rate > 5 * baseline_rate
