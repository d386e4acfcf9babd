"""Tests for PII detection: strict formats against reference regexes, and the tree model on unseen texts.

All addresses, numbers and credentials in this module are synthetic.
"""

import random
import re
import time

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from skyledger.llm import identifiers, personal_data
from tests.llm.texts import EDGE_CASE_TEXTS, evaluate_on_texts, make_prose

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
# Some pairs share a format and can only be distinguished by the preceding context.
FORMS = [
    ("phone", "call ", "0#########"),
    (None, "order ", "0#########"),
    ("secret", "token = ", "ab" + "#" * 30),
    (None, "commit ", "ab" + "#" * 30),
    ("email", "", "kim# [at] post [dot] test"),
    (None, "", "20##-0#-1#"),
]


def reference_is_valid(kind, value):
    digits = [int(digit) for digit in re.findall("[0-9]", value)]
    if kind == "ip":
        return all(int(octet) <= 255 for octet in value.split("."))
    if kind == "card":
        luhn_digits = "".join(
            str(digit * (1 + i % 2)) for i, digit in enumerate(reversed(digits))
        )
        return 14 <= len(digits) <= 19 and sum(map(int, luhn_digits)) % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15


def make_annotated_document(seed):
    rng, (kind, context, template) = random.Random(seed), FORMS[seed % len(FORMS)]
    prefix, value = f"é\U0001f600 {make_prose(seed, 9)} {context}", re.sub(
        "#", lambda _: str(rng.randrange(10)), template
    )
    spans = (
        [{"kind": kind, "start": len(prefix), "end": len(prefix + value)}]
        if kind
        else []
    )
    return {"text": f"{prefix}{value} {make_prose(-seed, 3)}", "spans": spans}


@pytest.fixture(scope="module")
def examples(spark):
    rows = [make_annotated_document(seed) for seed in range(500)] + [
        {"text": text, "spans": None} for text in EDGE_CASE_TEXTS
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows + rows[:9])).withColumn(
        "kind", F.lit(0)
    )


@pytest.fixture(scope="module")
def model(examples):
    return personal_data.fit(examples, max_candidates=400)


def test_strict_formats_match_reference_regexes():
    fragments = [
        *"@@..--+ \n(_a1",
        "a@b.c",
        "1.2.3",
        "256",
        "0007",
        "+49 30",
        "4111 1111 1111 1111",
        "55501",
        "é",
        "٣",
    ]
    rng, seen_kinds = random.Random(1), set()
    for text in ("".join(rng.choices(fragments, k=14)) for _ in range(5000)):
        matches = (
            (kind, match)
            for kind, pattern in PATTERNS.items()
            for match in re.finditer(pattern, text)
        )
        expected = sorted(
            (kind, *match.span())
            for kind, match in matches
            if reference_is_valid(kind, match[0])
        )
        assert sorted(identifiers.validated(text)) == expected, text
        seen_kinds |= {kind for kind, *_ in expected}
    assert seen_kinds == set(PATTERNS)


@pytest.mark.parametrize("unit", ["a", "1", "1.", "a@", "+1", "1 ", "a.", "1:", "a-"])
def test_scans_long_repetitive_input_in_linear_time(unit):
    text = f"+1{unit * 100_000} @"
    start_time = time.process_time()
    list(identifiers.validated(text))
    identifiers.candidates(text)
    assert time.process_time() - start_time < 5


def test_context_disambiguates_values_with_same_format(spark, model):
    test_rows = [make_annotated_document(seed) for seed in range(1000, 1120)]
    predictions = evaluate_on_texts(
        spark,
        personal_data.find_spans("text", model),
        [row["text"] for row in test_rows],
    )
    actual = [
        [{field: span[field] for field in ("kind", "start", "end")} for span in spans]
        for spans in predictions
    ]
    assert actual == [row["spans"] for row in test_rows]


def test_redaction_covers_overlapping_spans_and_preserves_clean_text(spark, model):
    long_text = make_prose(1, 50_000)
    cases = {
        "é a@10.0.0.1.test, call 0123456789": "é [EMAIL], call [PHONE]",
        f"{long_text} 4111-1111-1111-1111": f"{long_text} [CARD]",
    } | {text: text for text in EDGE_CASE_TEXTS}
    redacted_col = personal_data.redact("text", personal_data.find_spans("text", model))
    assert evaluate_on_texts(spark, redacted_col, list(cases)) == list(cases.values())


def test_untrained_model_detects_only_strict_formats(spark, examples):
    spans_col = personal_data.find_spans("text", personal_data.fit(examples.limit(0)))
    expected_span = {
        "kind": "ip",
        "start": 0,
        "end": 8,
        "probability": 1,
        "validated": True,
    }
    assert evaluate_on_texts(spark, spans_col, ["10.0.0.1, call 0123456789"]) == [
        [expected_span]
    ]


def test_threshold_decreases_as_false_negative_cost_increases():
    probabilities = np.array([0.105, 0.205, 0.305, 0.405, 0.9])
    labels = np.array([0, 1, 0, 0, 1], bool)
    assert [
        personal_data.find_min_cost_threshold(probabilities, labels, cost)
        for cost in (1, 4)
    ] == [0.5, 0.2]
