"""End-to-end tests for the five-stage corpus pipeline. The test texts and email address are synthetic."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.helpers import collect_rows
from tests.llm.samples import (
    EDGE_CASE_DOCUMENTS,
    make_documents,
    make_distinct_words,
    sample_rows,
    standard_encoding,
)


def test_pipeline_applies_all_stages_and_keeps_clean_documents(
    spark, corpus_dir, tmp_path
):
    benchmark_text = sample_rows(corpus_dir, "benchmark")[0]["text"]
    texts = {
        1: make_distinct_words("clean", 80),
        2: "too short",
        3: make_distinct_words("copy", 3000),
        4: make_distinct_words("copy", 3000) + " more",
        5: f"{make_distinct_words('leak', 40)} {benchmark_text.replace(' ', ' edited ', 1)} {make_distinct_words('after', 40)}",
        6: f"{make_distinct_words('private', 40)} someone@example.org",
        7: None,
    }
    rows = [
        {"doc_id": doc_id, "text": text, "n_chars": len(text or "")}
        for doc_id, text in texts.items()
    ]
    pq.write_table(pa.Table.from_pylist(rows), tmp_path / "documents.parquet")
    (tmp_path / "benchmark.parquet").symlink_to(f"{corpus_dir}/benchmark.parquet")

    result = collect_rows(corpus_pipeline.run(spark, str(tmp_path)))
    assert all(
        row["round_trips"] and row["n_tokens"] == len(row["token_ids"])
        for row in result
    )
    decoded = {
        row["doc_id"]: standard_encoding().decode(row["token_ids"]) for row in result
    }
    assert decoded == {
        1: texts[1],
        3: texts[3],
        6: f"{make_distinct_words('private', 40)} [EMAIL]",
    }
    redacted = corpus_pipeline.redact(
        spark, spark.read.parquet(str(tmp_path / "documents.parquet")), str(tmp_path)
    )
    assert redacted.filter("NOT n_chars <=> length(text)").isEmpty()


@pytest.mark.parametrize("place, remaining", list(enumerate([7, 13, 19, 19, 19])))
def test_each_stage_handles_edge_cases_and_empty_input(
    spark, corpus_dir, place, remaining
):
    _, stage = corpus_pipeline.STAGES[place]
    edge_case_docs = make_documents(spark, EDGE_CASE_DOCUMENTS)
    result = stage(spark, edge_case_docs, corpus_dir)
    assert len(collect_rows(result)) == remaining
    assert result.dtypes == edge_case_docs.dtypes or stage is corpus_pipeline.tokenize
    assert collect_rows(stage(spark, make_documents(spark, []), corpus_dir)) == []
