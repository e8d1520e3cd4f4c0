"""Detect and redact personally identifiable information (PII).

Fixed patterns match email addresses, IP addresses, card numbers and phone numbers in standard formats. A semi-Markov
CRF adds other formats, credentials, ID and account numbers, names preceded by a context cue, and street addresses.
"""

from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantcast.llm.corpus import map_texts
from plantcast.llm.pii_examples import ENTITY_TYPES, example
from plantcast.llm.pii_features import PII_HINT_PATTERN, Tokens
from plantcast.llm.pii_patterns import Span, find_pattern_spans
from plantcast.llm.semi_crf import Segments, SemiCRF, fit_semi_crf

MAX_EXAMPLES = 6000

_SPAN_FIELDS = [("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]
_SPAN_DDL = "kind: string, start: int, end: int"
_TRAINING_COLUMNS = ["starts", "ends", "features", "labels"]


def fit_tagger(examples: DataFrame, max_examples: int = MAX_EXAMPLES) -> SemiCRF:
    """Train a tagger on rows of `text` and `spans` (`kind`, `start`, `end`), with each `kind` in `ENTITY_TYPES`.

    Up to `max_examples` rows are sampled by hash and featurized on the executors, then the model is fitted on the
    driver. Spans that match no candidate segment are ignored. Raises ValueError if there are no candidate segments.
    """
    valid_examples = examples.select("text", "spans").filter(F.col("text").isNotNull())
    sample = (
        valid_examples.withColumn("lot", F.xxhash64("text", "spans"))
        .orderBy("lot")
        .limit(max_examples)
    )
    sample = sample.repartition(examples.sparkSession.sparkContext.defaultParallelism)
    schema = ", ".join(
        ["lot long", *(f"{name} array<int>" for name in _TRAINING_COLUMNS)]
    )
    featurized = (
        sample.mapInArrow(partial(map, _featurize_examples), schema)
        .filter(F.size("starts") > 0)
        .toArrow()
    )
    if not len(featurized):
        raise ValueError("the examples hold no candidate segment")

    segments, gold_labels = [], []
    for row in pc.sort_indices(featurized["lot"]).to_pylist():
        starts, ends, features, labels = (
            featurized[name][row].values.to_numpy() for name in _TRAINING_COLUMNS
        )
        segments.append(
            Segments(starts, ends, features.view(np.uint32).reshape(len(starts), -1))
        )
        gold_labels.append(labels)
    return fit_semi_crf(segments, gold_labels, len(ENTITY_TYPES))


def generate_training_examples(
    spark: SparkSession, count: int = MAX_EXAMPLES, first_seed: int = 0
) -> DataFrame:
    """Generate synthetic annotated sentences for `fit_tagger`, to use alone or together with real annotations."""

    def generate(seeds: pa.RecordBatch) -> pa.RecordBatch:
        texts, spans = zip(*map(example, seeds["id"].to_pylist()))
        return pa.record_batch(
            {
                "text": pa.array(texts),
                "spans": pa.array(spans, pa.list_(pa.struct(_SPAN_FIELDS))),
            }
        )

    seeds = spark.range(first_seed, first_seed + count)
    return seeds.mapInArrow(
        partial(map, generate), f"text string, spans array<struct<{_SPAN_DDL}>>"
    )


@lru_cache(maxsize=1)
def standard_tagger(spark: SparkSession) -> SemiCRF:
    """Return the default tagger, trained on synthetic examples. It is corpus-independent and cached per session."""
    return fit_tagger(generate_training_examples(spark))


def detect_pii(docs: DataFrame, tagger: SemiCRF) -> DataFrame:
    """Add or replace a `spans` column with the PII detected in each row's full text. Null texts have no spans.

    Each span has `kind`, `start` and `end` (code point offsets), and `by_pattern`. Spans are sorted in `ENTITY_TYPES`
    order, then by start. The result includes all pattern matches, plus any tagger spans not contained in one.
    """

    def scan(texts: pa.Array) -> pa.Array:
        return pa.array(
            _detect_spans_batch(texts, tagger),
            pa.list_(pa.struct([*_SPAN_FIELDS, ("by_pattern", pa.bool_())])),
        )

    return docs.withColumn(
        "spans",
        map_texts(scan, "text", f"array<struct<{_SPAN_DDL}, by_pattern: boolean>>"),
    )


def redact(docs: DataFrame, tagger: SemiCRF) -> DataFrame:
    """Replace each span that `detect_pii` finds in `text` with a placeholder such as `[EMAIL]`.

    Overlapping spans share the placeholder of the earliest span, with ties going to the longest. Other columns and
    null texts are unchanged.
    """

    def redact_batch(texts: pa.Array) -> pa.Array:
        detected = _detect_spans_batch(texts, tagger)
        return pa.array(
            [
                _mask_spans(text.as_py(), spans) if spans else None
                for text, spans in zip(texts, detected)
            ],
            pa.string(),
        )

    return docs.withColumn(
        "text", F.coalesce(map_texts(redact_batch, "text", "string"), "text")
    )


def predict_spans(text: str, tagger: SemiCRF) -> list[Span]:
    """Return the entity spans in the tagger's highest-scoring labelling of the text."""
    tokens = Tokens(text)
    best_path = tagger.decode(tokens.candidates())
    return [
        Span(ENTITY_TYPES[label - 1], tokens.starts[start], tokens.ends[end - 1])
        for start, end, label in best_path
    ]


def _detect_spans_batch(texts: pa.Array, tagger: SemiCRF) -> list[list[tuple]]:
    hint_mask = pc.match_substring_regex(texts, PII_HINT_PATTERN).to_pylist()
    return [
        _detect_spans(text.as_py(), tagger) if has_hint else []
        for text, has_hint in zip(texts, hint_mask)
    ]


def _detect_spans(text: str, tagger: SemiCRF) -> list[tuple]:
    matched, max_end = find_pattern_spans(text), np.zeros(len(text), np.int32)
    for span in matched:
        max_end[span.start] = max(max_end[span.start], span.end)
    max_end = np.maximum.accumulate(max_end)
    predicted = [
        (*span, False)
        for span in predict_spans(text, tagger)
        if max_end[span.start] < span.end
    ]
    return sorted(
        [*((*span, True) for span in matched), *predicted],
        key=lambda span: (ENTITY_TYPES.index(span[0]), *span[1:]),
    )


def _mask_spans(text: str, spans: list[tuple]) -> str:
    parts, cursor = [], 0
    for kind, start, end, _ in sorted(spans, key=lambda span: (span[1], -span[2])):
        if start >= cursor:
            parts += text[cursor:start], f"[{kind.upper()}]"
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]


def _featurize_examples(batch: pa.RecordBatch) -> pa.RecordBatch:
    rows = []
    for text, spans in zip(batch["text"].to_pylist(), batch["spans"].to_pylist()):
        tokens = Tokens(text)
        candidates = list(tokens.candidates()) or [np.zeros((3, 0), np.int32)]
        starts, ends, features = map(np.concatenate, zip(*candidates))
        label_by_span = {
            (span["start"], span["end"]): ENTITY_TYPES.index(span["kind"]) + 1
            for span in spans or []
        }
        labels = [
            label_by_span.get((tokens.starts[start], tokens.ends[end - 1]), 0)
            for start, end in zip(starts, ends)
        ]
        rows.append((starts, ends, features.view(np.int32).ravel(), labels))
    columns = {
        name: pa.array(values, pa.list_(pa.int32()))
        for name, values in zip(_TRAINING_COLUMNS, zip(*rows))
    }
    return pa.record_batch({"lot": batch["lot"], **columns})
