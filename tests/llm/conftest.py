"""Shared corpus fixtures for the text operator tests."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from tests.llm.samples import EDGE_CASE_DOCUMENTS, make_documents


@pytest.fixture(scope="session")
def corpus_dir(sample_root: Path) -> str:
    """Return the directory of the smallest sample tables."""
    return str(sample_root / "sf0.001")


@pytest.fixture(scope="session")
def corpus(corpus_dir: str) -> list[tuple[int | None, str | None]]:
    """Return (doc_id, text) pairs for the sample and edge-case documents."""
    sample = pq.read_table(f"{corpus_dir}/documents.parquet").to_pylist()
    return [(row["doc_id"], row["text"]) for row in sample] + EDGE_CASE_DOCUMENTS


@pytest.fixture(scope="session")
def docs(
    spark: SparkSession, corpus: list, tmp_path_factory: pytest.TempPathFactory
) -> DataFrame:
    """Return `corpus` as a DataFrame backed by multiple Parquet files."""
    path = str(tmp_path_factory.mktemp("corpus") / "documents.parquet")
    make_documents(spark, corpus).repartition(3).write.parquet(path)
    return spark.read.parquet(path)
