"""Tests for PII patterns, the semi-Markov CRF and redaction. All names, numbers and credentials are synthetic."""

import re
from itertools import product
from random import Random

import numpy as np
import pytest

from plantcast.llm import jobs, pii
from plantcast.llm.pii_examples import ENTITY_TYPES, example
from plantcast.llm.pii_patterns import find_pattern_spans
from plantcast.llm.semi_crf import Segments, SemiCRF
from tests.helpers import assert_same_rows, column_values, collect_rows, table
from tests.llm.samples import EDGE_CASE_DOCUMENTS, make_documents, sample_rows, sha256


@pytest.fixture(scope="module")
def tagger(spark):
    return pii.standard_tagger(spark)


def reference_spans(text):
    def extract_digits(value):
        return [int(digit) for digit in re.findall("[0-9]", value)]

    def passes_luhn(value):
        return (
            sum(
                sum(divmod(digit * (1 + i % 2), 10))
                for i, digit in enumerate(extract_digits(value)[::-1])
            )
            % 10
            == 0
        )

    patterns = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        (
            "ip",
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        (
            "card",
            "[0-9]([ -]?[0-9])+",
            lambda value: 16 <= len(extract_digits(value)) <= 19 and passes_luhn(value),
        ),
        (
            "phone",
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 8 <= len(extract_digits(value)) <= 15,
        ),
    ]
    return [
        (kind, *match.span())
        for kind, pattern, is_valid in patterns
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def enumerate_labellings(model, sequence):
    """Yield (score, spans, labels, transition counts) for every labelling of non-overlapping segments."""
    segment_scores = model.weights[model.rows(sequence.features)].sum(axis=1)
    for labels in product(range(3), repeat=len(sequence.starts)):
        spans = sorted(
            (sequence.starts[i], sequence.ends[i], label)
            for i, label in enumerate(labels)
            if label
        )
        if all(left[1] <= right[0] for left, right in zip(spans, spans[1:])):
            token_labels = [
                next((label for start, end, label in spans if start <= pos < end), 0)
                for pos in range(-1, 9)
            ]
            boundaries = {pos for start, end, _ in spans for pos in (start, end)}
            transition_counts = np.zeros((3, 3))
            for pos in boundaries:
                transition_counts[token_labels[pos], token_labels[pos + 1]] += 1
            score = (transition_counts * model.transitions).sum() + sum(
                segment_scores[i, label - 1] for i, label in enumerate(labels) if label
            )
            yield score, spans, labels, transition_counts


def test_pattern_spans_match_reference():
    rng = Random(0)
    fragments = [
        *"a.-_ @+()01é",
        ".25",
        ".256",
        ".007",
        "4111",
        " 1111",
        "a@b.c",
        "+49",
        "1.2.3.4",
        "4111111111111111",
    ]
    for text in (
        "".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(20_000)
    ):
        assert find_pattern_spans(text) == reference_spans(text)


def test_patterns_handle_very_long_character_runs():
    text = f"{'a' * 10**6}@ {'1' * 10**6} x {'0' * 9000}1.2.3.4 x +1{' ' * 10**6}"
    assert [span.kind for span in find_pattern_spans(text)] == ["ip"]


@pytest.mark.parametrize("seed", range(15))
def test_crf_decoding_and_marginals_match_brute_force(seed):
    rng = np.random.default_rng(seed)
    transitions = rng.normal(size=(3, 3)) * (np.arange(9) > 0).reshape(3, 3)
    model = SemiCRF(
        np.arange(6), np.vstack([rng.normal(size=(6, 2)), [0, 0]]), transitions
    )
    ranges = rng.permutation(
        [
            (start, end)
            for start in range(7)
            for end in range(start + 1, min(start + 4, 8))
        ]
    )
    sequences = [
        Segments(*bounds.T, rng.integers(7, size=(len(bounds), 2)))
        for bounds in (ranges[:6], ranges[6:8])
    ]
    marginals, transition_counts = model.expectations(
        sequences,
        model.rows(np.concatenate([sequence.features for sequence in sequences])),
    )

    reference_marginals, reference_counts = [], 0
    for sequence in sequences:
        scores, segmentations, labels, labelling_counts = zip(
            *enumerate_labellings(model, sequence)
        )
        assert scores[segmentations.index(model.decode([sequence]))] == pytest.approx(
            max(scores)
        )
        probabilities = np.exp(scores) / np.exp(scores).sum()
        reference_marginals.append(
            np.tensordot(probabilities, np.eye(3)[np.array(labels)], 1)[:, 1:]
        )
        reference_counts += np.tensordot(probabilities, labelling_counts, 1)
    assert np.allclose(marginals, np.concatenate(reference_marginals)) and np.allclose(
        transition_counts.ravel()[1:], reference_counts.ravel()[1:]
    )


def test_exact_span_precision_and_recall_on_held_out_sentences(tagger):
    held_out = [example(seed) for seed in range(10**6, 10**6 + 1000)]
    gold = {(i, span) for i, (_, spans) in enumerate(held_out) for span in spans}
    predicted = {
        (i, span)
        for i, (text, _) in enumerate(held_out)
        for span in pii.predict_spans(text, tagger)
    }
    assert (
        len(gold & predicted) / len(gold) > 0.95
        and len(gold & predicted) / len(predicted) > 0.95
    )


def test_redacts_only_pii_in_handwritten_examples(spark, tagger):
    cases = {
        "Write to jane.roe@example.org or jane at example dot org today.": "Write to [EMAIL] or [EMAIL] today.",
        "Dr. Alma Quill lives at 12 Harbor Lane and answers (202) 555-0143.": (
            "Dr. [NAME] lives at [ADDRESS] and answers [PHONE]."
        ),
        "😀 Card 4111 1111 1111 1111, from 192.0.2.7, on +1 (202) 555-0188!": "😀 Card [CARD], from [IP], on [PHONE]!",
        'Set token = "00112233445566778899aabbccddeeff" and password=tr0ub4dor77': (
            'Set token = "[SECRET]" and password=[SECRET]'
        ),
        "Her number is 000-12-3456 and josé.garcía@example.com her address.": (
            "Her number is [NATIONAL_ID] and [EMAIL] her address."
        ),
    }
    non_pii_texts = [
        "Version 2.0.1 came out on 2021-03-04 and cost $1,250.00, see pp. 12-140.",
        "The key to the secret garden has a name that nobody knows.",
        "Order 4111111111111112 left at 10:45 with 300 parts; 999.1.1.1 is no address.",
    ]
    cases |= dict(zip(non_pii_texts, non_pii_texts))
    assert column_values(
        pii.redact(make_documents(spark, list(enumerate(cases))), tagger),
        "text",
        "doc_id",
    ) == list(cases.values())


def test_preserves_edge_case_documents_and_redacts_end_of_long_document(spark, tagger):
    filler = "plain words 12 " * 1500
    input_docs, expected_docs = (
        make_documents(spark, [*EDGE_CASE_DOCUMENTS, (1, filler + suffix)])
        for suffix in ("call 202-555-0143", "call [PHONE]")
    )
    assert_same_rows(pii.redact(input_docs, tagger), expected_docs)
    assert (
        sum(
            column_values(
                pii.detect_pii(input_docs, tagger).selectExpr("size(spans) AS found"),
                "found",
            )
        )
        == 1
    )
    assert pii.detect_pii(make_documents(spark, []), tagger).isEmpty()


def test_fits_tagger_on_custom_annotations(spark):
    schema = "text string, spans array<struct<kind: string, start: int, end: int>>"
    positives = [
        (f"badge {n} ok", [{"kind": "national_id", "start": 6, "end": 10}])
        for n in range(1000, 1100)
    ]
    negatives = [(f"room {n} ok", None) for n in range(1000, 1100)] + [
        (None, None),
        ("no candidates", []),
    ]
    custom_tagger = pii.fit_tagger(
        table(spark, positives + negatives, schema), max_examples=150
    )
    assert pii.predict_spans("room 7777 ok, badge 8888 ok", custom_tagger) == [
        ("national_id", 20, 24)
    ]
    with pytest.raises(ValueError, match="no candidate"):
        pii.fit_tagger(table(spark, [], schema))


def test_job_reports_all_pattern_spans_without_false_positives(spark, sample_root):
    rows_by_doc = {
        row["doc_id"]: row
        for row in collect_rows(
            jobs.personal_data_spans(spark, str(sample_root / "sf0.01"))
        )
    }
    credential_pattern = re.compile(
        r'(?i)(?<=token = ")\w+|(?<=password=)\w+|\bAKIA\w{16}'
    )
    for doc in sample_rows(sample_root / "sf0.01", "documents"):
        row, pattern_spans = rows_by_doc.pop(doc["doc_id"]), reference_spans(
            doc["text"]
        )
        serialized_spans = [":".join(map(str, span)) for span in pattern_spans]
        assert row["base_sha256"] == sha256(",".join(serialized_spans))
        assert all(
            row[f"n_{kind}"] == [span[0] for span in pattern_spans].count(kind)
            for kind in ("email", "ip", "card", "phone")
        )
        spans = [
            (kind, int(start), int(end))
            for kind, start, end in re.findall(r"(\w+):(\d+):(\d+)", row["spans"])
        ]
        required = {
            *pattern_spans,
            *(
                ("secret", *match.span())
                for match in credential_pattern.finditer(doc["text"])
            ),
        }
        assert required <= set(spans) and spans == sorted(
            spans, key=lambda span: (ENTITY_TYPES.index(span[0]), span[1])
        )
        # The regexes match two adjacent numbers as one and reject it as too long, whereas the tagger splits them.
        for kind, start, end in set(spans) - required:
            assert reference_spans(doc["text"][start:end]) == [(kind, 0, end - start)]
    assert not rows_by_doc
