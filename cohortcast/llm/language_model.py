"""Language classifier run on executors: mean-pooled hashed subword embeddings and a softmax."""

from __future__ import annotations

import itertools
from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from cohortcast.llm.text import (
    N_CODE_POINTS,
    all_characters,
    code_points,
    concat_ranges,
)

BUCKET_BITS = 17
EMBEDDING_DIM = 16
MAX_SUBWORD_LENGTH = 4
POSITIONS_PER_BATCH = 1 << 16

STEPS = 1200
STEPS_PER_LANGUAGE = 100
BATCH_ROWS = 24
EMBEDDING_LEARNING_RATE = 6.0
OUTPUT_LEARNING_RATE = 0.2

NO_LETTER, MARK, LETTER = range(3)
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class LanguageModel:
    """A fitted classifier. Its broadcast size is 11 MB regardless of the training data.

    Logits are scaled by ``sharpness * n_letters ** growth``, because a long text is stronger
    evidence than a short one with the same mean embedding.
    """

    languages: tuple[str, ...]
    kinds: np.ndarray
    is_familiar: np.ndarray
    embeddings: np.ndarray
    output: np.ndarray
    sharpness: float = 1.0
    growth: float = 0.0
    threshold: float = 0.5

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's predicted language index, its score, and whether it has any letters.

        The score is the language's probability times the fraction of letters seen in training.
        """
        hidden, n_letters, n_known = self.embed(texts)
        if not self.languages:
            return np.zeros(len(texts), int), np.zeros(len(texts)), n_letters > 0
        probs = self._chances(hidden @ self.output, n_letters)
        scores = probs.max(axis=1) * n_known / np.maximum(n_letters, 1)
        return probs.argmax(axis=1), scores, n_letters > 0

    def embed(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each full text's mean subword embedding, letter count and known-letter count."""
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.flatten().dictionary_encode()
        word_ids = words.indices.to_numpy().astype(np.intp)
        offsets = word_lists.offsets.to_numpy()[:-1]
        sums = [
            np.add.reduceat(row.take(word_ids), offsets)
            for row in self._sums(words.dictionary)
        ]
        *embedding, n_subwords, n_letters, n_known = sums
        return (np.stack(embedding) / np.maximum(n_subwords, 1)).T, n_letters, n_known

    def _sums(self, words: pa.Array) -> np.ndarray:
        """Return a column per word: embedding sum, then subword, letter and known-letter counts."""
        chars, word_ids = _flatten_texts(words, self.kinds)
        sums = np.zeros((EMBEDDING_DIM + 3, len(words)))
        for start in range(0, len(word_ids), POSITIONS_PER_BATCH):
            batch_word_ids = word_ids[start : start + POSITIONS_PER_BATCH]
            buckets = _subword_buckets(
                chars[start : start + len(batch_word_ids) + MAX_SUBWORD_LENGTH - 1]
            )
            batch_chars = chars[start : start + len(batch_word_ids)]
            features = [
                dimension.take(buckets).sum(axis=0) for dimension in self.embeddings
            ]
            features += [
                (buckets > 0).sum(axis=0),
                self.kinds[batch_chars] == LETTER,
                self.is_familiar[batch_chars],
            ]
            offsets = np.flatnonzero(np.diff(batch_word_ids, prepend=-1))
            features = np.stack(features, dtype=np.float32, casting="unsafe")
            sums[:, batch_word_ids[0] : batch_word_ids[-1] + 1] += np.add.reduceat(
                features, offsets, axis=1
            )
        return sums

    def _chances(self, logits: np.ndarray, n_letters: np.ndarray) -> np.ndarray:
        scales = self.sharpness * np.maximum(n_letters, 1) ** self.growth
        return _softmax(logits * scales[:, None])

    def calibrated(
        self, texts: Sequence[str], labels: Sequence[str], precision: float
    ) -> LanguageModel:
        """Return a copy with the logit scale and rejection threshold fitted on held-out examples.

        The scale maximises their likelihood, with add-one label smoothing as in Platt scaling. The
        threshold is the lowest value, starting from 0.5, at which the accepted examples reach the
        target ``precision``.
        """
        hidden, n_letters, _ = self.embed(pa.array(texts, pa.string()))
        logits = hidden @ self.output
        one_hot = np.array(labels, object)[:, None] == np.array(self.languages, object)
        smoothed = (len(one_hot) * one_hot + 1) / (len(one_hot) + len(self.languages))
        param_grid = itertools.product(2 ** np.arange(-6, 3, 0.25), (0.5, 0.375, 0.25))
        best_model = max(
            (
                replace(self, sharpness=sharpness, growth=growth)
                for sharpness, growth in param_grid
            ),
            key=lambda model: (
                smoothed * np.log(model._chances(logits, n_letters) + 1e-9)
            ).sum(),
        )
        probs = best_model._chances(logits, n_letters)
        scores = probs.max(axis=1)
        is_correct = one_hot[np.arange(len(one_hot)), probs.argmax(axis=1)]
        for threshold in np.linspace(0.5, max(precision, 0.5), 50):
            if (
                is_correct[scores >= threshold].sum()
                >= precision * (scores >= threshold).sum()
            ):
                break
        return replace(best_model, threshold=float(threshold))


def train(texts: Sequence[str], labels: Sequence[str], seed: int = 0) -> LanguageModel:
    """Fit the embeddings and output weights by SGD with linear learning rate decay.

    Embeddings are initialised to zero, so subwords unseen in training favour no language.
    """
    rng = np.random.default_rng(seed)
    letter_classes = _build_letter_class_table()
    languages, class_ids = np.unique(np.array(labels, object), return_inverse=True)
    embeddings = np.zeros((EMBEDDING_DIM, (1 << BUCKET_BITS) + 1), np.float32)
    output = rng.normal(
        0, EMBEDDING_DIM**-0.5, (EMBEDDING_DIM, len(languages))
    ).astype(np.float32)

    chars, text_ids = _flatten_texts(pa.array(texts, pa.string()), letter_classes)
    is_known_letter = np.zeros(N_CODE_POINTS, bool)
    is_known_letter[chars] = letter_classes[chars] == LETTER
    lengths = np.bincount(text_ids, minlength=len(texts))
    starts = np.cumsum(lengths) - lengths

    n_steps = (
        max(STEPS, STEPS_PER_LANGUAGE * len(languages)) if len(languages) > 1 else 0
    )
    for lr_scale in np.linspace(1, 0, n_steps, endpoint=False):
        batch = rng.integers(len(texts), size=BATCH_ROWS)
        positions = concat_ranges(starts[batch], lengths[batch])
        buckets = _subword_buckets(
            np.pad(chars[positions], (0, MAX_SUBWORD_LENGTH - 1))
        ).T
        offsets = np.cumsum(lengths[batch]) - lengths[batch]
        counts = np.add.reduceat((buckets > 0).sum(axis=1), offsets)
        buckets = buckets[buckets > 0]
        sums = np.add.reduceat(
            embeddings.take(buckets, axis=1), np.cumsum(counts) - counts, axis=1
        )
        hidden = sums / counts

        logit_grads = _softmax(hidden.T @ output)
        logit_grads[np.arange(BATCH_ROWS), class_ids[batch]] -= 1
        updates = (
            lr_scale * EMBEDDING_LEARNING_RATE * output @ logit_grads.T / counts
        ).astype(np.float32)
        output -= lr_scale * OUTPUT_LEARNING_RATE / BATCH_ROWS * hidden @ logit_grads
        for dimension, update in zip(embeddings, updates):
            np.subtract.at(dimension, buckets, np.repeat(update, counts))
    return LanguageModel(
        tuple(languages), letter_classes, is_known_letter, embeddings, output
    )


def _build_letter_class_table() -> np.ndarray:
    letter_classes = np.full(N_CODE_POINTS, NO_LETTER, np.uint8)
    for letter_class, pattern in ((MARK, r"\p{M}+"), (LETTER, r"\p{L}+")):
        for match in regex.finditer(pattern, all_characters()):
            letter_classes[match.start() : match.end()] = letter_class
    return letter_classes


def _flatten_texts(
    texts: pa.Array, letter_classes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated lowercase code points and the text index of each position.

    Characters other than letters and combining marks are replaced with 0.
    """
    lowered = pc.utf8_lower(texts)
    joined = pc.binary_join(
        pa.ListArray.from_arrays([0, len(texts)], lowered.cast(pa.string())), " "
    )
    chars = code_points(f" {joined[0].as_py()}{' ' * (MAX_SUBWORD_LENGTH - 1)}")
    lengths = pc.utf8_length(lowered).to_numpy() + 1
    return chars * (letter_classes.take(chars) != NO_LETTER), np.repeat(
        np.arange(len(texts)), lengths
    )


def _subword_buckets(chars: np.ndarray) -> np.ndarray:
    """Return subword hash buckets by length and start position, with 0 where there is no subword.

    A subword never spans words, but may include the word boundary at either end.
    """
    size = len(chars) - MAX_SUBWORD_LENGTH + 1
    buckets = np.empty((MAX_SUBWORD_LENGTH, size), np.intp)
    hashes = np.ones(size, np.uint32)
    in_word = chars > 0
    for offset in range(MAX_SUBWORD_LENGTH):
        hashes = (
            hashes * _HASH_MULTIPLIER + chars[offset : offset + size]
        ) * _HASH_MULTIPLIER
        hashes ^= hashes >> 15
        if offset < 2:
            is_subword = in_word[:size] | in_word[offset : offset + size]
        else:
            is_subword = np.all(
                [in_word[i : i + size] for i in range(1, offset)], axis=0
            )
        buckets[offset] = ((hashes >> 32 - BUCKET_BITS) + 1) * is_subword
    return buckets


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)
