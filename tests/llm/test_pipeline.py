"""Integration tests for the pipeline stages, and empty-input tests for every job."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from sitebook.llm import bpe, jobs
from sitebook.storage import materialize
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, write_documents
from tests.support import get_sample_dir


@pytest.fixture(scope="module")
def empty_tables(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty_corpus")
    for table_name in ("documents", "embeddings", "pages", "conversations"):
        schema = pq.read_schema(
            Path(get_sample_dir("sf0.001"), f"{table_name}.parquet")
        )
        pq.write_table(schema.empty_table(), data_dir / f"{table_name}.parquet")
    return str(data_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    texts = [
        generate_text(1, 100),
        generate_text(1, 100),
        f"{generate_text(1, 100)} more",
    ]
    # The password is a dummy value.
    texts += [
        f"{generate_text(2, 99)} passwd=hunter2x",
        generate_text(3, 100).upper(),
        *EDGE_CASE_TEXTS,
    ]
    data_dir = write_documents(
        tmp_path, texts, n_chars=[len(text or "") for text in texts]
    )
    documents_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    conflicting_columns = (
        "row",
        "size",
        "copies",
        "rejected_by",
        "component_id",
        "token_ids",
        "count",
        "col",
    )
    documents_df = documents_df.union(documents_df).withColumns(
        {name: lit("mine") for name in conflicting_columns}
    )

    input_dtypes = documents_df.dtypes
    ids_per_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        documents_df = materialize(stage(spark, documents_df, data_dir))
        rows = documents_df.collect()
        assert documents_df.dtypes == input_dtypes
        assert all(row[name] == "mine" for row in rows for name in conflicting_columns)
        ids_per_stage.append(sorted(row.doc_id for row in rows))
    assert ids_per_stage == [[0, 0, 1, 1, 2, 2, 3, 3], [0, 3], [0, 3], [0, 3]]
    assert all(row.n_chars == len(row.text) for row in rows)

    tokens_df = corpus_pipeline.STAGES[-1][1](spark, documents_df, data_dir)
    decoded_text = bpe.decode("token_ids", jobs.default_vocabulary()).cast("string")
    assert dict(tokens_df.select("doc_id", decoded_text).collect()) == {
        0: texts[0],
        3: f"{generate_text(2, 99)} passwd=[SECRET]",
    }


def test_full_pipeline_produces_tokens_that_round_trip(spark):
    rows = corpus_pipeline.run(spark, get_sample_dir("sf0.001")).collect()
    assert len({row.doc_id for row in rows}) > 80
    assert all(
        row.decodes_back and row.n_tokens == len(row.token_ids) >= 50 for row in rows
    )


@pytest.mark.parametrize(
    "job",
    [
        corpus_pipeline.run,
        jobs.token_round_trip,
        jobs.near_duplicate_classes,
        jobs.license_report,
        jobs.language_predictions,
        jobs.source_mix,
        jobs.secret_report,
        jobs.nearest_neighbours,
        jobs.quality_report,
        jobs.url_verdicts,
    ],
)
def test_empty_tables_produce_empty_results(spark, empty_tables, job):
    assert job(spark, empty_tables).collect() == []


def test_chat_report_is_empty_without_turns(spark, empty_tables):
    turns_df = spark.read.parquet(f"{empty_tables}/conversations.parquet")
    assert jobs.chat_report(turns_df).collect() == []
