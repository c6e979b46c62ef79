"""Personal data. Every name, address, number and key here is made up for the tests."""

import hashlib
import random
import re

import numpy as np
import pytest

from salesmart.llm import jobs, pii
from tests.llm.corpus import EDGE_CASE_TEXTS, TEXT_SCHEMA, read_table_rows
from tests.support import get_data_dir, collect_sorted_rows

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def is_valid_pii(kind: str, value: str) -> bool:
    digits = [int(char) for char in reversed(value) if char.isdigit()]
    luhn_digits = "".join(str(digit * (1 + i % 2)) for i, digit in enumerate(digits))
    if kind == "ip":
        return max(map(int, value.split("."))) <= 255
    if kind == "card":
        return 14 <= len(digits) <= 19 and sum(map(int, luhn_digits)) % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15


def find_validated_spans(text: str) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, pattern in PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid_pii(kind, match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module", params=["no documents", "the test corpus"])
def model(request, spark, frame):
    corpus = jobs.read_documents(spark, get_data_dir("sf0.01"))
    return pii.learn_span_model(
        frame(TEXT_SCHEMA) if request.param == "no documents" else corpus
    )


def test_validated_spans_match_reference_regexes(model):
    fragments = ["a", "é😀", "@", "b.c", ".", ".", " ", "-", "_", "+", "+1 (", ")"]
    fragments += ["1", "25", "256", "007", "1.2.3", "4111 1111 1111 1111", "5550100"]
    rng = random.Random(6)
    for _ in range(4000):
        text = "".join(rng.choices(fragments, k=rng.randrange(14)))
        actual_spans = [
            (s["kind"], s["start"], s["end"])
            for s in model.spans(text, 0.5)
            if s["certain"]
        ]
        assert actual_spans == find_validated_spans(text), text


def test_estimates_reliabilities_without_labels():
    rng = np.random.default_rng(0)
    true_reliabilities = np.array([0.95, 0.9, 0.8, 0.7, 0.65])
    labels = rng.choice([1, -1], size=(50_000, 1))
    votes = labels * np.where(rng.random((50_000, 5)) < true_reliabilities, 1, -1)
    votes *= rng.integers(2, size=votes.shape)
    vote_patterns, counts = np.unique(votes, axis=0, return_counts=True)
    assert pii.estimate_reliabilities(vote_patterns, counts) == pytest.approx(
        true_reliabilities, abs=0.02
    )


def test_classifier_masks_additional_spans_without_false_positives(frame, model):
    cases = {
        "Dear Jane Roe, write to jo@example.org.": "Dear [NAME], write to [EMAIL].",
        "call (555) 010-0199 or jo [at] example [dot] com": "call [TELEPHONE] or [MAILBOX]",
        "SSN: 123-45-6789, lives at 12 Made Up Street": "SSN: [SSN], lives at [ADDRESS]",
        'token = "0123456789abcdef0123456789abcdef"': 'token = "[SECRET]"',
        "paid with 9000000000000002 today": "paid with [ACCOUNT] today",
        "both +4111 1111 1111 116 at once": "both [PHONE] at once",
        "so +1 (555) 010-0199 4111111111111111 ok": "so [TELEPHONE] [ACCOUNT] ok",
        "key: abc4111111111111111def": "key: [SECRET]",
    }
    non_pii_texts = ["commit 0123456789abcdef0123456789abcdef", "from 1914-1918 on"]
    non_pii_texts += [
        "General Public License",
        "Big Blue Ocean",
        "order 12345678",
        "300.1.2.3",
        *EDGE_CASE_TEXTS,
    ]
    non_pii_texts += [
        "7" * 100_000,
        "a" * 100_000 + " @",
        "1." * 3 + "9" * 9000,
        "pi is 3.14159265358979",
    ]
    texts = [*cases, *non_pii_texts, *non_pii_texts]
    docs = frame(
        f"{TEXT_SCHEMA}, masked int",
        *((doc_id, text, 0) for doc_id, text in enumerate(texts)),
    )
    result = sorted(pii.mask_personal_data(docs, model).collect())
    assert [row.masked for row in result] == [
        *cases.values(),
        *non_pii_texts,
        *non_pii_texts,
    ]


PII_TEMPLATES = [
    ("please call ", "(2##) 555-01##"),
    ("reach us on ", "2##-555-01##"),
    ("Telefon ", "030 #######"),
    ("social security number ", "1##-1#-1###"),
    ("write to ", "kim## [at] example [dot] org"),
    ("ship to ", "1## Made Up Street"),
    ("signed ", "Zorblat Quenn"),
    ("we met ", "Olivia Madeup"),
    ("bank account ", "##########"),
    ("the token is ", "x#y#z#x#y#z#x#y#z#x#y#z#"),
    ("password: ", "made-up-###"),
    ("the server ", "2001:db8::##:###"),
]
NON_PII_TEMPLATES = [
    ("invoice ", "##########"),
    ("order ", "####-######"),
    ("commit ", "a#b#c#d#e#f#a#b#c#d#e#f#"),
    ("in the years ", "19##-20##"),
    ("on ", "20##-0#-1#"),
    ("about ", "0.##########"),
    ("near ", "Big Blue Ocean"),
    ("at ", "Paul River University"),
    ("note: ", "nothing"),
    ("isbn ", "978-#-####-####-#"),
]


def generate_pii_documents(seed: int, count: int) -> list[tuple]:
    """Generate (doc_id, text, span) tuples whose texts each contain one templated value.

    The span is None unless the value is PII. Each ``#`` in a template becomes a random digit.
    """
    rng, documents = random.Random(seed), []
    for doc_id in range(count):
        context, template = rng.choice(
            PII_TEMPLATES if doc_id % 2 else NON_PII_TEMPLATES
        )
        prefix = "and so on, " * rng.randrange(4) + context
        value = re.sub("#", lambda _: str(rng.randrange(10)), template)
        span = (doc_id, len(prefix), len(prefix + value)) if doc_id % 2 else None
        documents.append(
            (doc_id, prefix + value + rng.choice(["", " for now", "\nand more"]), span)
        )
    return documents


def test_classifier_has_high_precision_and_recall_on_held_out_documents(frame):
    trained_model = pii.learn_span_model(
        frame(TEXT_SCHEMA, *(row[:2] for row in generate_pii_documents(1, 2000)))
    )
    held_out = generate_pii_documents(2, 1000)
    predictions_df = pii.find_personal_data(
        frame(TEXT_SCHEMA, *(row[:2] for row in held_out)), trained_model
    )
    predicted = {
        (row.doc_id, s.start, s.end)
        for row in predictions_df.collect()
        for s in row.spans
    }
    expected = {span for _, _, span in held_out if span}
    assert len(predicted & expected) >= 0.95 * len(expected), [
        held_out[s[0]] for s in expected - predicted
    ]
    assert len(predicted & expected) >= 0.95 * len(predicted), [
        held_out[s[0]] for s in predicted - expected
    ]


def test_handles_null_text_and_empty_input(frame, model):
    assert collect_sorted_rows(
        pii.find_personal_data(frame(TEXT_SCHEMA, (None, None)), model)
    ) == [(None, None, [])]
    assert pii.find_personal_data(frame(TEXT_SCHEMA), model).collect() == []


def test_job_counts_and_hashes_validated_spans(spark):
    texts = {
        row["doc_id"]: row["text"] for row in read_table_rows("documents", "sf0.01")
    }
    rows = jobs.personal_data(spark, get_data_dir("sf0.01")).collect()
    assert len(rows) == len(texts) and any(row.n_email for row in rows)
    for row in rows:
        spans = find_validated_spans(texts[row.doc_id])
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert list(row[1:5]) == [
            sum(span[0] == kind for span in spans) for kind in PATTERNS
        ]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(row.spans.split(","))
        assert not row.spans or re.search("[0-9@=]|AKIA", texts[row.doc_id])
        for match in re.finditer(r"(?<!\S)[0-9]{16}(?!\S)", texts[row.doc_id]):
            assert f":{match.start()}:{match.end()}" in row.spans
