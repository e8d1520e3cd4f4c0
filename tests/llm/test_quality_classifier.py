"""Tests for gated attention pooling and the document quality classifier."""

import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from plantcast.llm import jobs, quality_classifier
from plantcast.llm.attention import fit_attention
from plantcast.llm.quality_classifier import (
    extract_passage_features,
    fit_classifier,
    score_documents,
)
from tests.helpers import assert_same_rows, column_values, collect_rows, table
from tests.llm.samples import make_documents, sample_rows, words

LABEL_SCHEMA = "doc_id long, label int"


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    passages = rng.normal(size=(9, 4))
    offsets = np.array([0, 1, 5, 9])
    labels = np.array([1.0, 0.0, 1.0])
    model = fit_attention(
        passages, offsets, labels, width=4, steps=10, learning_rate=0.1
    )

    def perturbed_loss(name, index, delta):
        model.weights[name][index] += delta
        scores = model.predict(passages, offsets)[0]
        model.weights[name][index] -= delta
        return -np.log(np.where(labels, scores, 1 - scores)).mean()

    for name, gradient in model.gradients(passages, offsets, labels).items():
        for index in np.ndindex(gradient.shape):
            assert gradient[index] == pytest.approx(
                (perturbed_loss(name, index, 1e-6) - perturbed_loss(name, index, -1e-6))
                / 2e-6,
                abs=1e-7,
            )


def test_attention_peaks_on_passage_that_determines_label():
    rng = np.random.default_rng(0)
    passages = rng.normal(size=(600, 20, 5))
    labels = np.arange(600) % 2
    signal_indices = rng.integers(20, size=600)
    passages[labels == 0, signal_indices[labels == 0], 0] += 7
    model = fit_attention(
        passages[:400].reshape(-1, 5), np.arange(401) * 20, labels[:400]
    )
    scores, attention = model.predict(
        passages[400:].reshape(-1, 5), np.arange(201) * 20
    )
    assert ((scores >= 0.5) == labels[400:]).mean() > 0.97
    assert (attention.reshape(200, 20).argmax(axis=1) == signal_indices[400:])[
        labels[400:] == 0
    ].mean() > 0.97


def test_passage_features_are_independent_of_batching(corpus):
    texts = [text or "" for _, text in corpus]
    unbatched_features = np.concatenate(
        [extract_passage_features(pa.array([text]))[0] for text in texts]
    )
    assert np.array_equal(
        extract_passage_features(pa.array(texts))[0], unbatched_features
    )


def test_trains_on_edge_case_rows_and_scores_every_passage(spark, docs, corpus):
    labels = [
        (-1, 0),
        (-2, 1),
        (-10, 0),
        (-13, 1),
        (-13, 1),
        (-14, 1),
        (-14, 0),
        (None, 1),
        (-4, None),
        (-5, 7),
        (10**9, 1),
    ]
    rows = collect_rows(
        score_documents(docs, fit_classifier(docs, table(spark, labels, LABEL_SCHEMA)))
    )
    assert len(rows) == len(corpus)
    for row in rows:
        assert 0 <= row["score"] <= 1 and sum(row["attention"]) == pytest.approx(
            1, abs=1e-4
        )
        assert len(row["attention"]) == max(-(-len(words(row["text"])) // 64), 1)
    scores = {row["doc_id"]: row["score"] for row in rows}
    assert (
        scores[-1] == pytest.approx(scores[-2])
        and scores[-10] < 0.1
        and scores[-13] > 0.9
    )


def test_training_respects_document_and_passage_limits(
    spark, docs, corpus, monkeypatch
):
    monkeypatch.setattr(
        quality_classifier,
        "fit_attention",
        lambda passages, offsets, labels: (len(passages), len(labels)),
    )
    labels_df = table(spark, [(doc_id, 1) for doc_id, _ in corpus], LABEL_SCHEMA)
    assert fit_classifier(docs, labels_df, max_documents=30)[1] == 30
    assert fit_classifier(docs, labels_df, max_passages=100)[0] == 100


def test_handles_empty_labels_and_documents(spark, docs):
    model = fit_classifier(make_documents(spark, []), table(spark, [], LABEL_SCHEMA))
    assert set(column_values(score_documents(docs, model), "score")) == {0.5}
    assert score_documents(make_documents(spark, []), model).isEmpty()


def test_job_is_accurate_on_held_out_set_without_label_leakage(
    spark, sample_root, tmp_path
):
    data_dir = sample_root / "sf0.01"
    scored = collect_rows(jobs.quality_scores(spark, str(data_dir)))
    labels = sample_rows(data_dir, "labels")
    assert all(
        row["held_out"] == is_held_out(row["doc_id"])
        and row["predicted"] == (row["score"] >= 0.3)
        for row in scored
    )
    predictions = {row["doc_id"]: row["predicted"] for row in scored}
    for quality in (0, 1):
        class_predictions = [
            predictions[row["doc_id"]]
            for row in labels
            if is_held_out(row["doc_id"]) and row["quality"] == quality
        ]
        assert class_predictions.count(quality) / len(class_predictions) >= 0.9

    flipped_labels = [
        row | {"quality": row["quality"] ^ is_held_out(row["doc_id"])} for row in labels
    ]
    pq.write_table(pa.Table.from_pylist(flipped_labels), tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(data_dir / "documents.parquet")
    assert_same_rows(jobs.quality_scores(spark, str(tmp_path)), scored)
