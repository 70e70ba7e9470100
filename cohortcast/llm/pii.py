"""Find personal data with a span classifier that is trained without hand-made labels.

Pattern, gazetteer and context labelers vote on candidate spans. Spark counts each combination of
votes over the whole corpus, and expectation-maximisation estimates from those few counts how
reliable each labeler is. The resulting probabilities label a bounded sample, from which a logistic
classifier learns, also by the spans' shapes and surrounding words. Finding is a map over rows.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from cohortcast.llm.frames import broadcast_model, same_name_join_keys, lookup_join
from cohortcast.llm.pii_labelers import LABELERS, Candidate, describe
from cohortcast.llm.pii_spans import (
    KINDS,
    Span,
    find_base_matches,
    is_valid_base,
    find_loose_matches,
)
from cohortcast.llm.text import map_texts
from cohortcast.sources.scratch import Scratch

SAMPLE_ROWS = 20_000
ROWS_PER_PATTERN = 500
N_FEATURES = 1 << 16
MIN_CANDIDATE_LENGTH = 7

PRIOR_LOG_ODDS = -1.0
PRIOR_RELIABILITY = 0.9
PRIOR_VOTES = 20
TRAINING_STEPS = 300
SHRINKAGE = 1e-3

_SPAN_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int32(),
        "end": pa.int32(),
        "is_base": pa.bool_(),
        "score": pa.float64(),
    }
)
_EXAMPLE_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "votes": pa.list_(pa.int32()),
        "features": pa.list_(pa.int32()),
    }
)


@dataclass(frozen=True)
class SpanClassifier:
    """The labelers' estimated reliabilities, and a fixed number of weights for hashed features."""

    reliabilities: dict[str, float]
    weights: np.ndarray

    def spans(
        self, text: str, threshold: float = 0.5
    ) -> list[tuple[str, int, int, bool, float]]:
        """Kind, start, end, whether it is a base span, and score; by kind and then by start."""
        scored = [
            (*span, is_base, float(_sigmoid(self.weights[features].sum())))
            for span, is_base, _, features in _extract_candidates(text)
        ]
        kept = []
        is_taken = np.zeros(len(text) if scored else 0, bool)
        for span in sorted(scored, key=lambda span: (not span[3], -span[4], span[:3])):
            _, start, end, is_base, score = span
            if is_base or (score >= threshold and not is_taken[start:end].any()):
                kept.append(span)
                is_taken[start:end] = True
        return sorted(kept, key=lambda span: (KINDS.index(span[0]), span[1]))


def fit_span_classifier(
    docs: DataFrame, sample_rows: int = SAMPLE_ROWS, *, text: str = "text"
) -> SpanClassifier:
    """Estimate reliabilities from all candidates, and train on at most ``sample_rows`` of them.

    The sample is drawn by hash, evenly from each kind's combinations of votes. Candidates with the
    same features count once, so that copies do not sway the estimates. A corpus without candidates
    gives a classifier that adds no span.
    """

    def examples_of(texts: pa.Array) -> pa.Array:
        found = [
            [
                (span.kind, votes, features)
                for span, _, votes, features in _extract_candidates(one)
            ]
            for one in texts.to_pylist()
        ]
        return pa.array(found, pa.list_(_EXAMPLE_TYPE))

    schema = "array<struct<kind: string, votes: array<int>, features: array<int>>>"
    per_text = docs.select(map_texts(examples_of, schema, text).alias("examples"))
    with Scratch(docs.sparkSession) as scratch:
        examples = scratch.store(per_text.select(F.inline("examples")).distinct()).frame
        counts = scratch.store(
            examples.groupBy("kind", "votes").agg(F.count("*").alias("n_spans"))
        )
        # About a candidate's place among those of its pattern, without bringing them together.
        place = (F.xxhash64("features") / 2.0**64 + 0.5) * F.col("found.n_spans")
        sample = lookup_join(
            examples, counts, same_name_join_keys("kind", "votes")
        ).withColumn("place", place)
        sample = sample.where(F.col("place") <= ROWS_PER_PATTERN)
        sample = sample.orderBy("place").limit(sample_rows).collect()
        patterns = sorted(counts.frame.collect())

    n_spans = np.array([pattern.n_spans for pattern in patterns])
    reliabilities = estimate_reliabilities(_vote_matrix(patterns), n_spans)
    labels = label_probabilities(_vote_matrix(sample), reliabilities)
    names = [labeler.__name__ for labeler in LABELERS]
    weights = _fit_logistic_regression([row.features for row in sample], labels)
    return SpanClassifier(dict(zip(names, reliabilities.tolist())), weights)


def detect_pii(
    docs: DataFrame,
    classifier: SpanClassifier,
    threshold: float = 0.5,
    *,
    text: str = "text",
) -> DataFrame:
    """Add or replace ``spans``: ``kind``, ``start``, ``end``, ``is_base`` and ``score`` of each.

    Valid e-mail and IPv4 addresses, card numbers and international phone numbers are base spans
    and always stay. The classifier adds the candidates that score ``threshold`` or more and overlap
    no base span and no better one; ties go by kind name and position. Positions are code points.

    Texts are read whole, and a null or empty one has no spans. Rows are independent, so repeated
    rows stay, other columns pass through and an empty table stays empty.
    """
    shared = broadcast_model(docs.sparkSession, classifier)

    def find(texts: pa.Array) -> pa.Array:
        found = [shared.value.spans(one, threshold) for one in texts.to_pylist()]
        return pa.array(found, pa.list_(_SPAN_TYPE))

    schema = "array<struct<kind: string, start: int, end: int, is_base: boolean, score: double>>"
    return docs.withColumn("spans", map_texts(find, schema, text))


def redact(text: Column | str = "text", spans: Column | str = "spans") -> Column:
    """The text with a tag such as ``[EMAIL]`` in place of each span; overlapping ones share one."""

    def hide(text: str | None, spans: list[dict] | None) -> str | None:
        if not text or not spans:
            return text
        pieces, shown = [], 0
        for span in sorted(spans, key=lambda span: span["start"]):
            if span["start"] >= shown:
                pieces += [text[shown : span["start"]], f"[{span['kind'].upper()}]"]
            shown = max(shown, span["end"])
        return "".join([*pieces, text[shown:]])

    def hide_all(texts: pa.Array, lists: pa.Array) -> pa.Array:
        return pa.array(map(hide, texts.to_pylist(), lists.to_pylist()), pa.string())

    return F.arrow_udf(hide_all, "string")(F.make_valid_utf8(text), spans)


def label_probabilities(votes: np.ndarray, reliabilities: np.ndarray) -> np.ndarray:
    """The chance that each row of votes is about personal data, if labelers err independently."""
    return _sigmoid(
        PRIOR_LOG_ODDS + votes @ np.log(reliabilities / (1 - reliabilities))
    )


def estimate_reliabilities(votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Each labeler's chance of being right when it votes, by expectation-maximisation.

    Only spans with several votes tell anything about that. A few imagined votes keep the estimate
    sensible for a labeler that seldom meets another, and none counts as worse than a coin.
    """
    overlaps = np.count_nonzero(votes, axis=1) > 1
    votes, counts = votes[overlaps], counts[overlaps]
    n_votes = counts @ (votes != 0) + PRIOR_VOTES
    reliabilities = np.full(votes.shape[1], PRIOR_RELIABILITY)
    for _ in range(1000):
        chances = label_probabilities(votes, reliabilities)
        n_right = (counts * chances) @ (votes > 0) + (counts * (1 - chances)) @ (
            votes < 0
        )
        estimate = (n_right + PRIOR_VOTES * PRIOR_RELIABILITY) / n_votes
        before = reliabilities
        reliabilities = np.maximum(estimate, 0.5)
        if np.allclose(before, reliabilities, rtol=0, atol=1e-9):
            break
    return reliabilities


def _extract_candidates(text: str) -> Iterator[tuple[Span, bool, list[int], list[int]]]:
    """Each span, whether it is a base span, the labelers' votes and the classifier's features."""
    matches = dict.fromkeys(find_loose_matches(text), False) | dict.fromkeys(
        find_base_matches(text), True
    )
    for span, is_base_match in matches.items():
        is_base = is_base_match and is_valid_base(
            span.kind, text[span.start : span.end]
        )
        if is_base or span.end - span.start >= MIN_CANDIDATE_LENGTH:
            candidate = describe(text, span, is_base_match)
            votes = [labeler(candidate) for labeler in LABELERS]
            yield span, is_base, votes, _extract_features(candidate, votes)


def _extract_features(candidate: Candidate, votes: list[int]) -> list[int]:
    """Indexes of weights: the intercept, one per vote cast, and hashes of shape and words."""
    shape = re.sub(r"[^\W\d_]+", "a", re.sub(r"\d", "9", candidate.value))
    names = [
        f"shape {shape}",
        *(f"first {word}" for word in candidate.words[:1]),
        *(f"last {word}" for word in candidate.words[-1:]),
        *(f"before {word}" for word in candidate.before[-2:]),
        *(f"after {word}" for word in candidate.after[:1]),
    ]
    n_fixed = 1 + 2 * len(votes)
    cast = [1 + 2 * labeler + (vote > 0) for labeler, vote in enumerate(votes) if vote]
    hashes = (xxh64_intdigest(f"{candidate.kind} {name}".encode()) for name in names)
    return [0, *cast, *(n_fixed + one % (N_FEATURES - n_fixed) for one in hashes)]


def _fit_logistic_regression(
    features: list[list[int]], labels: np.ndarray
) -> np.ndarray:
    """Logistic regression on probabilistic labels, by gradient descent with a rate per feature."""
    prior = np.zeros(N_FEATURES)
    prior[0] = PRIOR_LOG_ODDS
    if not features:
        return prior
    rows = np.repeat(np.arange(len(features)), [len(row) for row in features])
    used, columns = np.unique(np.concatenate(features), return_inverse=True)
    weights = prior[used]
    squares = np.full(len(used), 1.0)
    for _ in range(TRAINING_STEPS):
        errors = _sigmoid(np.bincount(rows, weights[columns])) - labels
        gradient = np.bincount(columns, errors[rows]) + SHRINKAGE * (
            weights - prior[used]
        )
        squares += gradient**2
        weights -= gradient / np.sqrt(squares)
    prior[used] = weights
    return prior


def _vote_matrix(rows: list) -> np.ndarray:
    return np.array([row.votes for row in rows], np.int64).reshape(-1, len(LABELERS))


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)
