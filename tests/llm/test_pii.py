"""Tests for PII detection and masking. All names, numbers, addresses and credentials are fake."""

import re
from hashlib import sha256

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from flightmarts.llm.pii import PiiDetector, estimate_reliabilities
from flightmarts.llm.pii_labelers import find_candidate_spans
from flightmarts.llm.queries import personal_data
from tests.llm.corpora import documents, build_edge_case_documents
from tests.support import get_sample_dir, collect_sorted_tuples

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}

MASKING_CASES = {
    "😀 write to a.b@mail.example.org now": "😀 write to [EMAIL] now",
    "pay 4111 1111 1111 1111 or 4111 1111 1111 1112": "pay [CARD] or 4111 1111 1111 1112",
    "from 10.2.3.4, not 10.2.3.400": "from [IP], not 10.2.3.400",
    "both 10.2.3.4@example.org": "both [EMAIL]",
    "call +1 (555) 010-0199 or (555) 010-0198": "call [PHONE] or [LOCAL_PHONE]",
    'token = "a1b2c3d4e5f6a7b8" but password=changeme': 'token = "[SECRET]" but password=changeme',
    "ask Dr Maria Quill about The Plan": "ask Dr [PERSON] about The Plan",
    "she lives at 12 Invented Street": "she lives at [ADDRESS]",
    "ssn 219-09-9999, iban GB82 WEST 1234 5698 7654 32": "ssn [NATIONAL_ID], iban [IBAN]",
    "General Public License, version 3.": "General Public License, version 3.",
}


def is_valid(kind, text):
    digits = [int(character) for character in text if character.isdigit()]
    luhn_digits = "".join(
        str(digit * (1 + i % 2)) for i, digit in enumerate(reversed(digits))
    )
    if kind == "ip":
        return all(int(octet) <= 255 for octet in text.split("."))
    if kind == "card":
        return 12 <= len(digits) <= 19 and sum(map(int, luhn_digits)) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def find_reference_spans(text):
    spans = [
        (kind, *match.span())
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(kind, match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def detector(spark):
    return PiiDetector.fit(
        documents(spark, [*enumerate(MASKING_CASES), *build_edge_case_documents()])
    )


TEXT_FRAGMENTS = [
    *"@.+- (é",
    "a",
    "b.c",
    "0",
    "1.",
    "25",
    "256",
    "+1",
    "555 0100",
    "4111111111111111",
]


@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join))
@settings(max_examples=1500, database=None, deadline=None)
def test_base_spans_match_reference_patterns(text):
    actual = {
        (span.kind, span.start, span.end)
        for span in find_candidate_spans(text)
        if span.is_base
    }
    assert actual == set(find_reference_spans(text))


def test_estimates_labeler_reliabilities_without_ground_truth():
    rng = np.random.default_rng(0)
    true_reliabilities = np.array([0.95, 0.85, 0.7, 0.55])
    true_labels = np.where(rng.random((40_000, 1)) < 0.4, 1, -1)
    votes = np.where(
        rng.random((40_000, 4)) < true_reliabilities, true_labels, -true_labels
    )
    votes *= rng.random(votes.shape) < 0.7
    estimated = estimate_reliabilities(*np.unique(votes, axis=0, return_counts=True))
    assert estimated == pytest.approx(true_reliabilities, abs=0.02)


def test_masks_all_pii_kinds_and_preserves_edge_case_rows(spark, detector):
    docs_df = documents(
        spark, [*enumerate(MASKING_CASES), *build_edge_case_documents()]
    )
    for text, masked in docs_df.select("text", detector.masked("text")).collect():
        assert masked == MASKING_CASES.get(text, text)


def test_classifier_learns_contexts_not_covered_by_labelers(spark, detector):
    training_texts = [
        f"patient {name} Quill arrived" for name in ("Maria", "John", "Klaus", "Laura")
    ]
    trained_detector = PiiDetector.fit(documents(spark, enumerate(training_texts)))
    assert [
        span.kind for span in trained_detector.find("patient Zorblax Quill arrived")
    ] == ["person"]
    assert trained_detector.feature_weights["person before patient"] > 0
    assert "person before patient" not in detector.feature_weights


@pytest.mark.parametrize(
    "unit", ["a", "1", "1.", "1 ", "+1", "a@", "A", "Ab ", "=", "a1"]
)
def test_long_repetitive_text_is_scanned_in_linear_time(detector, unit):
    spans = detector.find(unit * 100_000 + " x@example.org")
    assert spans[-1].kind == "email"


def test_fit_on_empty_input_returns_usable_detector(spark):
    empty_df = documents(spark, [])
    untrained_detector = PiiDetector.fit(empty_df)
    assert empty_df.select(untrained_detector.spans("text")).collect() == []
    assert [span.kind for span in untrained_detector.find("password=a1b2c3d4e5")] == [
        "secret"
    ]


def test_personal_data_query_matches_reference_on_sample_data(spark):
    sample_dir = get_sample_dir("sf0.01")
    texts = dict(
        collect_sorted_tuples(
            pq.read_table(f"{sample_dir}/documents.parquet"), "doc_id", "text"
        )
    )
    rows = personal_data(spark, sample_dir).collect()
    assert len(rows) == len(texts)
    for row in rows:
        spans = find_reference_spans(texts[row.doc_id])
        base_spans = [":".join(map(str, span)) for span in spans]
        assert row.base_sha256 == sha256(",".join(base_spans).encode()).hexdigest()
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans) for kind in REFERENCE_PATTERNS
        )
        secrets = re.findall(
            r'AKIA[A-Z0-9]{16}|password=\w|token = "', texts[row.doc_id]
        )
        actual_spans = row.spans.split(",") if row.spans else []
        extra_kinds = [
            span.partition(":")[0] for span in actual_spans if span not in base_spans
        ]
        assert set(base_spans) <= set(actual_spans) and extra_kinds == ["secret"] * len(
            secrets
        )
