"""Test that each pipeline stage drops exactly the expected rows. Injected texts are synthetic."""

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from pubweave.llm.jobs import load_vocabulary
from pubweave.llm.sentence_pieces import decode_ids
from pubweave.sources.tables import read_table
from tests.builders import make_arrow_table
from tests.comparison import collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_ROWS, read_table_rows, add_conflicting_columns
from tests.llm.test_decontamination import reference_search
from tests.llm.test_near_duplicates import reference_duplicate_groups
from tests.llm.test_quality import LOW_QUALITY_TEXTS


@pytest.fixture
def corpus(data_root, tmp_path):
    def write_corpus(rows):
        schema_ddl = (
            "doc_id long, text string, lang string, source string, n_chars long"
        )
        pq.write_table(
            make_arrow_table(rows, schema_ddl), tmp_path / "documents.parquet"
        )
        benchmark_items = read_table_rows(data_root / "sf0.001", "benchmark")
        pq.write_table(
            pa.Table.from_pylist(benchmark_items), tmp_path / "benchmark.parquet"
        )
        return str(tmp_path)

    return write_corpus


def test_each_stage_processes_previous_stage_output(spark, data_root, corpus, tmp_path):
    sample_path = data_root / "sf0.001"
    rows = [tuple(doc.values()) for doc in read_table_rows(sample_path, "documents")]
    benchmark_items = [
        tuple(item.values()) for item in read_table_rows(sample_path, "benchmark")
    ]
    high_quality_ids = {
        row["doc_id"]
        for row in read_table_rows(sample_path, "labels")
        if row["quality"]
    }
    longest_text = max(
        (text for doc_id, text, *_ in rows if doc_id in high_quality_ids), key=len
    )
    injected_rows = [
        (-1, LOW_QUALITY_TEXTS["symbolic"]),
        (-2, "€ — ½"),
        (8001, longest_text + " More."),
        (-4, benchmark_items[0][1]),
    ]
    folder = corpus([*rows, *injected_rows, *EDGE_CASE_ROWS])

    docs_df = original_df = add_conflicting_columns(
        read_table(spark, folder, "documents")
    )
    stage_inputs, dropped_ids = {}, {}
    for name, stage in corpus_pipeline.STAGES:
        assert (
            docs_df.dtypes == original_df.dtypes
            and docs_df.exceptAll(original_df).isEmpty()
        )
        stage_inputs[name] = collect_sorted_rows(docs_df, "doc_id", "text")
        stage(spark, docs_df, folder).write.parquet(str(tmp_path / name))
        docs_df = spark.read.parquet(str(tmp_path / name))
        dropped_ids[name] = dict(stage_inputs[name]).keys() - dict(
            collect_sorted_rows(docs_df, "doc_id", F.lit(0))
        )

    assert {-1, 9001, 9002, 9003} <= dropped_ids["quality"] and -2 in dropped_ids[
        "language"
    ]
    assert not high_quality_ids & (dropped_ids["quality"] | dropped_ids["language"])
    duplicate_ids = {
        doc_id
        for doc_id, *_, is_kept in reference_duplicate_groups(
            stage_inputs["near_duplicates"]
        )
        if not is_kept
    }
    assert 8001 in duplicate_ids and dropped_ids["near_duplicates"] == duplicate_ids
    contaminated_ids = {
        doc_id
        for doc_id, text in stage_inputs["decontamination"]
        if reference_search(text, benchmark_items)[-1]
    }
    assert -4 in contaminated_ids and dropped_ids["decontamination"] == contaminated_ids
    assert (
        collect_sorted_rows(
            docs_df, "doc_id", decode_ids("token_ids", load_vocabulary())
        )
        == stage_inputs["encoding"]
    )
    columns = "doc_id", "lang", "token_ids"
    assert collect_sorted_rows(
        corpus_pipeline.run(spark, folder), *columns
    ) == collect_sorted_rows(docs_df, *columns)


@pytest.mark.parametrize(
    "name, dropped",
    [
        ("language", [9001, 9002, 9003]),
        ("near_duplicates", [9007]),
        ("decontamination", []),
        ("encoding", []),
    ],
)
def test_downstream_stages_handle_edge_cases_and_empty_input(
    spark, corpus, name, dropped
):
    stage = dict(corpus_pipeline.STAGES)[name]
    folder = corpus([(*row, "en") for row in EDGE_CASE_ROWS])
    docs_df = add_conflicting_columns(read_table(spark, folder, "documents"))
    output_counts = Counter(
        doc_id
        for (doc_id,) in collect_sorted_rows(stage(spark, docs_df, folder), "doc_id")
    )
    assert output_counts + Counter(dropped) == Counter(
        doc_id for doc_id, _ in EDGE_CASE_ROWS
    )
    assert stage(spark, docs_df.limit(0), folder).collect() == []


def test_pipeline_handles_empty_corpus(spark, corpus):
    tokens_df = corpus_pipeline.run(spark, corpus([]))
    assert "token_ids" in tokens_df.columns and tokens_df.collect() == []
