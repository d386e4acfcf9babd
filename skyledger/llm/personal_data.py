"""PII detection and redaction, using boosted trees to classify high-recall candidates.

Loose patterns generate overlapping candidate spans. The trees score each by its format and context,
and a holdout set is used to calibrate the scores and tune a threshold per kind. Identifiers that match
a strict format and pass validation are always redacted, regardless of the model's score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType

from skyledger.functions.columns import ColumnOrName
from skyledger.llm import corpus
from skyledger.llm.batches import iter_chunks
from skyledger.llm.boosting import Tree, fit_arrays, margin
from skyledger.llm.calibration import Calibration
from skyledger.llm.identifiers import (
    PREFILTER_PATTERN,
    PII_KINDS,
    Span,
    candidates,
    features,
    validated,
)
from skyledger.schemas import DOUBLE, BOOLEAN, LONG, STRING, schema
from skyledger.sources.scratch import materialize_parquet

MAX_CANDIDATES = 20_000
NUM_TREES = 30
MAX_DEPTH = 5
CALIBRATION_FRACTION = 0.25
# Cost of a missed identifier relative to an unnecessary redaction.
FALSE_NEGATIVE_COST = 2.0

_SPANS_TYPE = ArrayType(
    schema(kind=STRING, start=LONG, end=LONG, probability=DOUBLE, validated=BOOLEAN)
)
_CANDIDATES_SCHEMA = "text_hash long, kind string, start long, end long, right boolean, features array<double>"


@dataclass(frozen=True)
class SpanModel:
    """Boosted trees, the calibration of their log-odds, and the minimum probability to redact per kind."""

    trees: list[Tree]
    calibration: Calibration
    thresholds: dict[str, float]


def fit(
    labelled_df: DataFrame,
    max_candidates: int = MAX_CANDIDATES,
    false_negative_cost: float = FALSE_NEGATIVE_COST,
) -> SpanModel:
    """Train on at most `max_candidates` candidates from rows of `text` and all its ground-truth `spans`.

    Spans are structs of `kind`, `start` and `end`. A candidate is positive if it matches one exactly;
    null `spans` is treated as empty. Kinds with no positive examples rely on the strict formats alone.
    """
    texts = labelled_df.select(
        "text", "spans", F.xxhash64("text").alias("text_hash")
    ).where("text is not null")
    examples = materialize_parquet(
        texts.mapInArrow(_label_candidates, _CANDIDATES_SCHEMA).distinct(), "candidates"
    )
    sampled = corpus.sample(
        examples, F.struct("text_hash", "kind", "start", "end"), max_candidates
    )
    table = sampled.withColumn(
        "held", corpus.uniform("text_hash", "calibration") < CALIBRATION_FRACTION
    ).toArrow()
    if not table.num_rows:
        return SpanModel([], Calibration(0.0, 0.0), {})

    feature_matrix = (
        pc.list_flatten(table["features"]).to_numpy().reshape(table.num_rows, -1)
    )
    kinds, labels, is_holdout = (
        table[name].to_numpy() for name in ("kind", "right", "held")
    )
    trees = fit_arrays(
        feature_matrix[~is_holdout], labels[~is_holdout], NUM_TREES, MAX_DEPTH
    )
    margins = margin(trees, feature_matrix)
    calibration = Calibration.fit(margins[is_holdout], labels[is_holdout])
    thresholds = {}
    for kind in sorted(set(kinds[labels])):
        mask = is_holdout & (kinds == kind)
        thresholds[kind] = find_min_cost_threshold(
            calibration(margins[mask]), labels[mask], false_negative_cost
        )
    return SpanModel(trees, calibration, thresholds)


def _label_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        records = []
        for row in batch.to_pylist():
            true_spans = {
                Span(span["kind"], span["start"], span["end"])
                for span in row["spans"] or ()
                if span
            }
            for span in candidates(row["text"]):
                example = {
                    "right": span in true_spans,
                    "features": np.array(features(row["text"], span), float),
                }
                records.append(
                    {"text_hash": row["text_hash"], **span._asdict(), **example}
                )
        if records:
            yield pa.RecordBatch.from_pylist(records)


def find_min_cost_threshold(
    probabilities: np.ndarray, labels: np.ndarray, false_negative_cost: float
) -> float:
    """Return the threshold with the lowest misclassification cost.

    Ties go to the threshold closest to the optimum for a perfectly calibrated model.
    """
    thresholds = np.arange(1, 100) / 100
    predictions = probabilities >= thresholds[:, None]
    cost = false_negative_cost * (labels & ~predictions).sum(axis=1) + (
        predictions & ~labels
    ).sum(axis=1)
    return float(
        thresholds[
            np.lexsort((abs(thresholds - 1 / (1 + false_negative_cost)), cost))[0]
        ]
    )


def find_spans(text: ColumnOrName, model: SpanModel) -> Column:
    """Detect PII in the full text, returning span structs ordered by start and then by `PII_KINDS`.

    Each has `kind`, `start` and `end` in code points, a `probability`, and a `validated` flag for strict
    format matches. Validated spans of different kinds may overlap. Other spans never overlap any span:
    conflicts are resolved by highest probability, then longest span. A null or empty text has no spans.
    """

    @F.arrow_udf(_SPANS_TYPE)
    def detect_spans(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [_predict_spans(chunk, model) for _, chunk in iter_chunks(texts)]
        )

    return detect_spans(text)


def redact(text: ColumnOrName, spans: ColumnOrName) -> Column:
    """Replace each of the sorted `spans` with a tag such as `[EMAIL]`. Overlapping spans share one tag."""

    def redact_text(original: str | None, text_spans: list[dict] | None) -> str | None:
        parts, cursor = [], 0
        for span in text_spans or ():
            if span["start"] >= cursor:
                parts += [original[cursor : span["start"]], f"[{span['kind'].upper()}]"]
            cursor = max(cursor, span["end"])
        return "".join([*parts, original[cursor:]]) if parts else original

    @F.arrow_udf("string")
    def redact_batch(texts: pa.Array, spans_by_row: pa.Array) -> pa.Array:
        return pa.array(
            map(redact_text, texts.to_pylist(), spans_by_row.to_pylist()), pa.string()
        )

    return redact_batch(text, spans)


def _predict_spans(chunk: pa.Array, model: SpanModel) -> pa.Array:
    rows = np.flatnonzero(pc.match_substring_regex(chunk, PREFILTER_PATTERN))
    texts = chunk.take(rows).to_pylist()
    candidate_spans = [
        [span for span in candidates(text) if span.kind in model.thresholds]
        for text in texts
    ]
    feature_matrix = [
        np.array(features(text, span), float)
        for text, spans in zip(texts, candidate_spans)
        for span in spans
    ]
    probabilities = iter(
        model.calibration(margin(model.trees, np.array(feature_matrix)))
        if feature_matrix
        else ()
    )

    spans_by_row = [[]] * len(chunk)
    for row, text, spans in zip(rows, texts, candidate_spans):
        scored = zip(spans, probabilities)
        predictions = [
            (span, prob) for span, prob in scored if prob >= model.thresholds[span.kind]
        ]
        spans_by_row[row] = _select_spans(text, predictions)
    return pa.array(spans_by_row, to_arrow_type(_SPANS_TYPE))


def _select_spans(text: str, predictions: list[tuple[Span, float]]) -> list[tuple]:
    selected = [(*span, 1.0, True) for span in validated(text)]
    is_covered = np.zeros(len(text), bool)
    for _, start, end, *_ in selected:
        is_covered[start:end] = True
    for span, prob in sorted(
        predictions, key=lambda item: (-item[1], item[0].start - item[0].end)
    ):
        if not is_covered[span.start : span.end].any():
            is_covered[span.start : span.end] = True
            selected.append((*span, prob, False))
    return sorted(selected, key=lambda item: (item[1], PII_KINDS.index(item[0])))
