"""Topic clustering of the titles in the publication list."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pubweave.functions.status import RECORD_KEY
from pubweave.functions.text import words
from pubweave.operators.embedding import embed, hash_word_indices
from pubweave.operators.joins import lookup_join
from pubweave.plans.merge.stages import Merge
from pubweave.rules import DEFAULT_RULES, MergeRules
from pubweave.workspace import materialize

TOPICS = 40
WORD_SLOTS = 2**17

_LABEL_WORDS = 5


def cluster_titles(
    combined: DataFrame, topics: int = TOPICS, slots: int = WORD_SLOTS
) -> DataFrame:
    """Assign each paper a ``topic_id``, with the topic's label and paper counts.

    Title words are hashed into ``slots`` buckets, then titles are embedded and clustered with
    k-means. Common words get low weights in any language, so no stop word list is needed. Only
    titles with no words get no topic. Labels use words both frequent in and specific to a topic.
    """
    title_words = F.coalesce(F.array_distinct(words("article_title")), F.array()).alias(
        "words"
    )
    titles = combined.select(*RECORD_KEY, "institution_ca", title_words)
    titles = materialize(
        titles.withColumn("slots", hash_word_indices("words", slots)), "titles"
    )
    assignments = _assign_topics(titles, topics)
    papers = assignments.select(*RECORD_KEY, "topic_id")
    summaries = materialize(_describe_topics(assignments), "topics")
    return lookup_join(papers, summaries, ["topic_id"], scatter_nulls_by="record_id")


def title_topic_clusters(
    spark: SparkSession,
    data_dir: str,
    rules: MergeRules = DEFAULT_RULES,
    topics: int = TOPICS,
    slots: int = WORD_SLOTS,
) -> DataFrame:
    """Cluster the publication list into research topics by title."""
    return cluster_titles(
        Merge.from_tables(spark, data_dir, rules).combined, topics, slots
    )


def _assign_topics(titles: DataFrame, topics: int) -> DataFrame:
    has_words = F.array_size("words") > 0
    if titles.filter(has_words).isEmpty():
        return titles.withColumn("topic_id", F.lit(None).cast("int"))
    embeddings = materialize(embed(titles, dimensions=topics), "title-vectors")
    embeddings = embeddings.withColumn("features", array_to_vector("vector"))
    model = KMeans(k=topics, seed=0, maxIter=15, tol=1e-2).fit(
        embeddings.filter(has_words)
    )
    return model.transform(embeddings).withColumn(
        "topic_id", F.when(has_words, F.col("prediction"))
    )


def _describe_topics(assignments: DataFrame) -> DataFrame:
    by_topic_word = assignments.select(
        "topic_id", F.explode("words").alias("word")
    ).groupBy("topic_id", "word")
    topic_share = F.col("count") / F.sum("count").over(Window.partitionBy("word"))
    rank_window = Window.partitionBy("topic_id").orderBy(F.desc("telling"), "word")
    label = F.array_join(
        F.sort_array(F.collect_list(F.struct("place", "word")))["word"], ", "
    )
    labels = (
        by_topic_word.count()
        .withColumn("telling", topic_share * F.log1p("count"))
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= _LABEL_WORDS)
        .groupBy("topic_id")
        .agg(label.alias("topic_label"))
    )
    sizes = assignments.groupBy("topic_id").agg(
        F.count("*").alias("topic_papers"),
        F.count_if("institution_ca").alias("topic_local_papers"),
    )
    return labels.join(sizes, "topic_id")
