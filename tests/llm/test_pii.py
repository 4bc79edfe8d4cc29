"""Test PII detection against reference regexes. All names, numbers and keys are synthetic."""

import random
import re

import numpy as np

from tests.comparison import rows_of
from tests.llm.made_up import TEXT_SCHEMA
from tillwise.llm.label_model import estimate_reliabilities
from tillwise.llm.pii import find_personal_data, redact_personal_data


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value):
    digits = extract_digits(value)[::-1]
    checksum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 12 <= len(digits) <= 19 and checksum % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def exact_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def test_rule_based_spans_match_reference_regexes(frame, with_clashing_columns):
    rng = random.Random(10)
    fragments = "a@b.c _ @ . - + +1 ( ) 0 07 255 256 1.2.3.4 4111111111111111 555-0100 é 😀 x".split()
    texts = [
        "".join(rng.choices([*fragments, " ", " ", "\n"], k=60)) for _ in range(300)
    ]
    texts += [
        None,
        "",
        "1 " * 200_000,
        "a@b" + ".c" * 100_000,
        "😀 a@b.cd 10.0.0.1 " * 10_000,
    ]
    result = find_personal_data(
        with_clashing_columns(frame(TEXT_SCHEMA, *enumerate(texts)))
    )
    rule_spans = [
        [span[:3] for span in spans if span.certain] for _, spans in rows_of(result)
    ]
    assert rule_spans == list(map(exact_spans, texts))


def test_classifier_detects_additional_pii_without_false_positives(frame):
    redactions = {
        "Write to Maria Garcia at m.g@example.org.": "Write to [NAME] at [EMAIL].",
        "Ask Dr. Ulmo Farrowby or call 202-555-0143.": "Ask Dr. [NAME] or call [LOCAL_PHONE].",
        'token = "0a1b2c3d4e5f60718293a4b5c6d7e8f9"': 'token = "[SECRET]"',
        "+1 (202) 555-0199 paid with 4111 1111 1111 1111": "[PHONE] paid with [CARD]",
        "A mistyped 4111111111111112 from 10.0.0.7": "A mistyped [NUMBER] from [IP]",
        "At 12 Quince Tree Road, or pat [at] example [dot] org": "At [ADDRESS], or [MASKED_EMAIL]",
    }
    non_pii_texts = [
        "Released under the General Public License, version 3.",
        "On 2024-05-17 we sold 120 000 units in Green Valley.",
        "See commit 0a1b2c3d4e5f60718293a4b5c6d7e8f9 and order 12345678.",
    ]
    redactions |= {text: text for text in non_pii_texts}
    redacted = redact_personal_data(frame(TEXT_SCHEMA, *enumerate(redactions)))
    assert rows_of(redacted) == list(enumerate(redactions.values()))


def test_redaction_preserves_rows_and_schema(frame, with_clashing_columns):
    rows = [
        (None, "é a@b.cd é"),
        (1, None),
        (2, ""),
        (3, "a@b.cd"),
        (3, "a@b.cd"),
        (3, "clean"),
    ]
    rows.append((4, "😀 é a@b.cd\n" * 50_000 + "long " * 5000 + "a@b.cd"))
    documents = with_clashing_columns(frame(TEXT_SCHEMA, *rows))
    redacted = redact_personal_data(documents)
    assert redacted.dtypes == documents.dtypes
    expected = [
        (doc_id, text and text.replace("a@b.cd", "[EMAIL]")) for doc_id, text in rows
    ]
    assert rows_of(redacted, "doc_id", "text") == expected


def test_empty_table_returns_no_spans(frame):
    assert rows_of(find_personal_data(frame(TEXT_SCHEMA))) == []


def test_reliabilities_are_recovered_without_labels():
    rng = np.random.default_rng(11)
    true_reliabilities = np.array([0.95, 0.85, 0.75, 0.65, 0.9])
    votes = rng.choice([-1, 1], (40_000, 1)) * np.where(
        rng.random((40_000, 5)) < true_reliabilities, 1, -1
    )
    votes *= rng.random(votes.shape) < 0.7
    vote_patterns, counts = np.unique(votes, axis=0, return_counts=True)
    np.testing.assert_allclose(
        estimate_reliabilities(vote_patterns, counts), true_reliabilities, atol=0.02
    )
