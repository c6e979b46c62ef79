"""PII detection and masking using weak supervision, with no labelled training data.

Regex patterns generate candidate spans, and regex, gazetteer and context labelers vote on them.
Expectation-maximisation estimates each labeler's reliability from vote agreement across the corpus.
The resulting probabilistic labels train a logistic classifier, which also uses features that no
labeler does.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode

from salesmart.llm.arrays import with_computed_columns
from salesmart.llm.frames import to_valid_utf8
from salesmart.llm.pii_labelers import (
    AGAINST,
    FOR,
    PII_TYPES,
    LABELERS,
    SPAN_FEATURES,
    candidates,
    evidence,
)
from salesmart.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

# Prior on labeler reliability, equivalent to 17 correct votes out of 20.
PRIOR_RELIABILITY, PRIOR_VOTES = 0.85, 20
# Probability that a span is PII when every labeler abstains.
ABSTAIN_PROBABILITY = 0.05
# Strength of the regularisation towards the classifier weights implied by the votes alone.
L2_PENALTY = 10.0

_PATTERN_WIDTH = 1 + len(LABELERS) + len(SPAN_FEATURES)
_VOTE_COLUMNS = slice(1, 1 + len(LABELERS))
_ITERATIONS = 100
_SPANS_SCHEMA = (
    "array<struct<kind: string, start: int, end: int, certain: boolean, score: double>>"
)
_SPAN_ARROW_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int32(),
        "end": pa.int32(),
        "certain": pa.bool_(),
        "score": pa.float64(),
    }
)


def _logit(probability: np.ndarray | float) -> np.ndarray:
    return np.log(probability / (1 - probability))


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _build_features(patterns: np.ndarray) -> np.ndarray:
    votes = patterns[:, _VOTE_COLUMNS]
    type_one_hot = patterns[:, :1] == np.arange(len(PII_TYPES))
    return (
        np.hstack(
            [
                type_one_hot,
                votes == FOR,
                votes == AGAINST,
                patterns[:, _VOTE_COLUMNS.stop :],
            ]
        )
        * 1.0
    )


def estimate_reliabilities(votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Estimate each labeler's accuracy from distinct vote rows and their counts.

    Rows with a single vote are uninformative and ignored. Every labeler is assumed to be better
    than chance.
    """
    counts = counts * (np.count_nonzero(votes, axis=1) > 1)
    reliabilities = np.full(votes.shape[1], PRIOR_RELIABILITY)
    for _ in range(_ITERATIONS):
        pii_prob = _sigmoid(votes @ _logit(reliabilities))[:, None]
        correct_votes = counts @ (
            pii_prob * (votes == FOR) + (1 - pii_prob) * (votes == AGAINST)
        )
        total_votes = counts @ (votes != 0)
        reliabilities = (correct_votes + PRIOR_RELIABILITY * PRIOR_VOTES) / (
            total_votes + PRIOR_VOTES
        )
        reliabilities = reliabilities.clip(0.6, 0.999)
    return reliabilities


def _fit_classifier(
    features: np.ndarray, labels: np.ndarray, counts: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    """Fit a logistic regression to probabilistic labels using Newton's method with a capped step size."""
    weights = prior
    for _ in range(_ITERATIONS):
        predicted = _sigmoid(features @ weights)
        gradient = features.T @ (counts * (predicted - labels)) + L2_PENALTY * (
            weights - prior
        )
        hessian = (features.T * counts * predicted * (1 - predicted)) @ features
        step = np.linalg.solve(hessian + L2_PENALTY * np.eye(len(prior)), gradient)
        weights = weights - step / max(1, 2 * np.abs(step).max())
    return weights


@dataclass(frozen=True)
class SpanModel:
    """Labeler reliabilities keyed by name, and the weights of the final classifier."""

    reliabilities: dict[str, float]
    weights: np.ndarray

    @classmethod
    def from_counts(cls, patterns: np.ndarray, counts: np.ndarray) -> "SpanModel":
        """Fit a model from distinct ``evidence`` rows and their counts."""
        votes = patterns[:, _VOTE_COLUMNS]
        reliabilities = estimate_reliabilities(votes, counts)
        log_odds = _logit(reliabilities)
        labels = np.where(
            votes.any(axis=1), _sigmoid(votes @ log_odds), ABSTAIN_PROBABILITY
        )
        prior = np.r_[
            np.full(len(PII_TYPES), -1.0),
            log_odds + 1,
            -log_odds - 1,
            [0] * len(SPAN_FEATURES),
        ]
        is_uncertain = np.array([not pii_type.certain for pii_type in PII_TYPES])[
            patterns[:, 0]
        ]
        weights = _fit_classifier(
            _build_features(patterns), labels, counts * is_uncertain, prior
        )
        names = (labeler.__name__ for labeler in LABELERS)
        return cls(dict(zip(names, reliabilities.tolist())), weights)

    def spans(self, text: str | None, threshold: float) -> list[dict]:
        """Return the PII spans in a text, sorted by start offset and then by PII type."""
        candidate_spans = list(candidates(text or ""))
        if not candidate_spans:
            return []
        certain = [
            span
            for span in candidate_spans
            if span.kind.certain and span.kind.valid(span.value)
        ]
        uncertain = [span for span in candidate_spans if not span.kind.certain]
        patterns = np.array(list(map(evidence, uncertain))).reshape(-1, _PATTERN_WIDTH)
        scores = dict(
            zip(uncertain, _sigmoid(_build_features(patterns) @ self.weights).tolist())
        )
        likely = [span for span in uncertain if scores[span] > threshold]
        likely.sort(key=lambda span: (-len(span.value), -scores[span]))
        covered, selected = bytearray(len(text)), []
        for span in certain + likely:
            if span.kind.certain or covered.find(0, span.start, span.end) >= 0:
                covered[span.start : span.end] = b"\1" * len(span.value)
                selected.append(span)
        selected.sort(key=lambda span: (span.start, span.number))
        records = (
            (s.kind.name, s.start, s.end, s.kind.certain, scores.get(s, 1.0))
            for s in selected
        )
        return [dict(zip(_SPAN_ARROW_TYPE.names, record)) for record in records]


def learn_span_model(docs: DataFrame, *, text_column: str = "text") -> SpanModel:
    """Fit a model on all candidate spans in the corpus, falling back to the priors if there are none.

    Only the counts of distinct evidence rows (fewer than 35,000) are collected to the driver.
    """

    def extract_evidence(texts: pa.Array) -> list[pa.Array]:
        evidence_by_text = [
            list(map(evidence, candidates(text or ""))) for text in texts.to_pylist()
        ]
        return [pa.array(evidence_by_text, pa.list_(pa.list_(pa.int8())))]

    evidence_df = with_computed_columns(
        docs, to_valid_utf8(text_column), extract_evidence, "seen array<array<tinyint>>"
    )
    rows = sorted(
        evidence_df.select(explode("seen").alias("one"))
        .groupBy("one")
        .count()
        .collect()
    )
    patterns = np.array([row.one for row in rows], int).reshape(-1, _PATTERN_WIDTH)
    return SpanModel.from_counts(
        patterns, np.array([row["count"] for row in rows], float)
    )


def find_personal_data(
    docs: DataFrame,
    model: SpanModel,
    *,
    threshold: float = 0.5,
    text_column: str = "text",
) -> DataFrame:
    """Add or replace a ``spans`` column of detected PII, sorted by start offset and then by PII type.

    Each span has a ``kind``, ``start`` and ``end`` offsets in code points (end exclusive), and a
    ``score``. Well-formed emails, IP addresses, card numbers and international phone numbers are
    ``certain`` and always kept, even if they overlap. Other spans need a score above ``threshold``
    and are dropped if fully covered by certain or longer spans. Null and empty texts get an empty
    list. Rows are processed independently without a shuffle, so duplicate rows are preserved.
    """

    def detect_batch(texts: pa.Array) -> list[pa.Array]:
        spans_by_text = [model.spans(text, threshold) for text in texts.to_pylist()]
        return [pa.array(spans_by_text, pa.list_(_SPAN_ARROW_TYPE))]

    return with_computed_columns(
        docs, to_valid_utf8(text_column), detect_batch, f"spans {_SPANS_SCHEMA}"
    )


def mask_personal_data(
    docs: DataFrame,
    model: SpanModel,
    *,
    threshold: float = 0.5,
    text_column: str = "text",
) -> DataFrame:
    """Add a ``masked`` column in which each PII span is replaced by a placeholder such as ``[EMAIL]``.

    Spans are detected as in ``find_personal_data``. Overlapping spans share the placeholder of the
    first. Null texts and texts without PII are unchanged.
    """

    def mask_text(text: str | None) -> str | None:
        parts, cursor = [], 0
        for span in model.spans(text, threshold):
            if span["start"] >= cursor:
                parts += [text[cursor : span["start"]], f"[{span['kind'].upper()}]"]
            cursor = max(cursor, span["end"])
        return "".join([*parts, text[cursor:]]) if parts else text

    def mask_batch(texts: pa.Array) -> list[pa.Array]:
        return [pa.array(map(mask_text, texts.to_pylist()), pa.string())]

    return with_computed_columns(
        docs, to_valid_utf8(text_column), mask_batch, "masked string"
    )
