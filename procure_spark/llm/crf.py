"""A linear-chain conditional random field for word-level language identification.

A word's features are its character n-grams, its prefixes and suffixes, and the set of languages
whose lexicon of frequent words contains it. They are hashed into a fixed number of buckets, so the
model does not grow with the corpus. Transition weights model how likely a language switch is.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from procure_spark.llm.arrays import (
    SpanHashes,
    WordBatch,
    to_list_array,
    lengths_to_offsets,
    mix_hashes,
    expand_ranges,
)

FEATURE_HASH_BITS = 17
NGRAM_LENGTHS = (1, 2, 3)
AFFIX_LENGTHS = (1, 2, 3, 4)
LEXICON_WORDS = 200

# Training: mean monolingual run length, runs per training text, and optimiser hyperparameters.
RUN_WORDS = 10
RUNS_PER_TEXT = 4
EPOCHS = 15
LEARNING_RATE = 0.05
PENALTY = 5.0

_LANE_WORDS = 256
_MIN_LOG_POTENTIAL = -30.0


@dataclass(frozen=True)
class WordSequences:
    """The words of a batch of texts, normalised to lower-case letters, with empty words dropped."""

    letters: SpanHashes
    starts: np.ndarray
    ends: np.ndarray
    """Word type (distinct word) ``i`` has the letters from ``starts[i]`` up to ``ends[i]``."""
    codes: np.ndarray
    offsets: np.ndarray
    places: np.ndarray
    """Each word's index in its original text, before words without letters were dropped."""

    @classmethod
    def of(cls, texts: pa.Array) -> WordSequences:
        words = WordBatch.split(texts)
        word_types = to_list_array(
            words.spellings.cast(pa.string()), np.array([0, len(words.spellings)])
        )
        joined = f" {pc.binary_join(word_types, ' ')[0].as_py()} ".lower()
        codepoints = np.frombuffer(joined.encode("utf-32-le"), "<u4")
        codepoints = codepoints[
            np.strings.isalpha(codepoints.view("<U1")) | (codepoints == ord(" "))
        ]
        separators = np.flatnonzero(codepoints == ord(" "))
        starts, ends = separators[:-1] + 1, separators[1:]
        has_letters = (ends > starts)[words.codes]
        offsets = lengths_to_offsets(has_letters)[words.offsets]
        positions = np.flatnonzero(has_letters) - np.repeat(
            words.offsets[:-1], np.diff(offsets)
        )
        return cls(
            SpanHashes(codepoints),
            starts,
            ends,
            words.codes[has_letters],
            offsets,
            positions,
        )

    def spelling_hashes(self) -> np.ndarray:
        return self.letters.between(self.starts, self.ends)

    def opens_text(self) -> np.ndarray:
        is_text_start = np.zeros(len(self.codes) + 1, bool)
        is_text_start[self.offsets] = True
        return is_text_start[:-1]


@dataclass(frozen=True)
class Crf:
    lexicon: np.ndarray
    """The sorted hashes of all languages' frequent words."""
    listed_in: np.ndarray
    """For each lexicon entry, a hash of the set of languages that list it."""
    weights: np.ndarray
    """Feature weights, with shape (labels, hash buckets)."""
    transitions: np.ndarray
    """Transition weights, indexed by (label, next label)."""

    @classmethod
    def fit(cls, texts: pa.Array, labels: np.ndarray, num_labels: int) -> Crf:
        """Maximise the L2-regularised likelihood of word labels with AdaGrad.

        Each text has one label, so code-switched texts are synthesised by splitting the texts
        into runs of words and shuffling the runs.
        """
        batch = WordSequences.of(texts)
        y_true = np.repeat(labels, np.diff(batch.offsets))
        crf = cls(
            *_build_lexicons(batch.spelling_hashes()[batch.codes], y_true, num_labels),
            weights=np.zeros((num_labels, 1 << FEATURE_HASH_BITS), np.float32),
            transitions=math.log(RUN_WORDS) * np.eye(num_labels, dtype=np.float32),
        )
        if num_labels == 1 or not len(y_true):
            return crf
        order, is_text_start = _simulate_code_switching(batch.opens_text())
        codes, y_true = (
            batch.codes[order],
            np.eye(num_labels, dtype=np.float32)[:, y_true[order]],
        )
        observed_transitions = y_true[:, :-1] @ (y_true[:, 1:] * ~is_text_start[1:]).T
        type_ids, buckets = map(np.concatenate, zip(*crf._features(batch)))

        parameters = (crf.weights, crf.transitions)
        accumulators = [np.full_like(param, 1e-6) for param in parameters]
        for _ in range(EPOCHS):
            potentials = crf._potentials([(type_ids, buckets)], len(batch.starts))[
                :, codes
            ]
            marginals, expected_transitions = forward_backward(
                potentials, is_text_start, crf.transitions
            )
            errors = [
                np.bincount(codes, row, len(batch.starts)) for row in marginals - y_true
            ]
            weight_grad = np.stack(
                [
                    np.bincount(buckets, row[type_ids], 1 << FEATURE_HASH_BITS)
                    for row in errors
                ]
            )
            gradients = (
                weight_grad + PENALTY * crf.weights,
                expected_transitions - observed_transitions,
            )
            for param, gradient, accumulator in zip(
                parameters, gradients, accumulators
            ):
                accumulator += gradient**2
                param -= LEARNING_RATE * gradient / np.sqrt(accumulator)
        return crf

    def marginals(self, batch: WordSequences) -> np.ndarray:
        """Return label probabilities given each word's full text, with shape (labels, words)."""
        potentials = self._potentials(self._features(batch), len(batch.starts))[
            :, batch.codes
        ]
        return forward_backward(potentials, batch.opens_text(), self.transitions)[0]

    def _features(
        self, batch: WordSequences
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each occurrence's word type and hash bucket, one feature template at a time."""
        for template_id, (type_ids, hashes) in enumerate(self._feature_hashes(batch)):
            yield type_ids, (
                mix_hashes(hashes, template_id) >> (64 - FEATURE_HASH_BITS)
            ).view(np.int64)

    def _feature_hashes(
        self, batch: WordSequences
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        letters = batch.letters
        starts = batch.starts
        ends = batch.ends
        all_type_ids = np.arange(len(starts))
        hashes = batch.spelling_hashes()
        lexicon_idx = np.searchsorted(self.lexicon, hashes, "right") - 1
        yield all_type_ids, self.listed_in[lexicon_idx] * (
            self.lexicon[lexicon_idx] == hashes
        )
        for length in AFFIX_LENGTHS:
            yield all_type_ids, letters.between(
                starts, np.minimum(starts + length, ends)
            )
            yield all_type_ids, letters.between(np.maximum(ends - length, starts), ends)
        for length in NGRAM_LENGTHS:
            type_ids, positions = expand_ranges(
                starts, np.maximum(ends - length + 1, starts)
            )
            yield type_ids, letters.sliding(length)[positions]

    def _potentials(
        self, features: Iterable[tuple[np.ndarray, ...]], spellings: int
    ) -> np.ndarray:
        scores = np.zeros((len(self.weights), spellings), np.float32)
        for type_ids, buckets in features:
            for score, weights in zip(scores, self.weights):
                score += np.bincount(type_ids, weights[buckets], spellings)
        return np.exp(np.maximum(scores - scores.max(axis=0), _MIN_LOG_POTENTIAL))


def forward_backward(
    potentials: np.ndarray, is_text_start: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute each word's label marginals and the expected transition counts.

    ``potentials`` has shape (labels, words) and covers many concatenated texts.
    ``is_text_start`` marks the first word of each.
    """
    factors = np.exp(transitions - transitions.max())
    fwd_messages = _forward_messages(potentials, is_text_start, factors.T)
    bwd_messages = _forward_messages(
        potentials[:, ::-1], np.roll(is_text_start, -1)[::-1], factors
    )[:, ::-1]
    forward = fwd_messages * potentials
    backward = bwd_messages * potentials
    backward /= (fwd_messages * backward).sum(axis=0)
    forward /= forward.sum(axis=0)
    return fwd_messages * backward, factors * (
        forward[:, :-1] @ (backward[:, 1:] * ~is_text_start[1:]).T
    )


def _forward_messages(
    potentials: np.ndarray, is_text_start: np.ndarray, factors: np.ndarray
) -> np.ndarray:
    """Compute the forward message that each word receives from the preceding words.

    The words are split into chunks (lanes) and vectorised across lanes to avoid a long loop on
    long texts. Each lane starts from the preceding lane's final state in the previous pass. The
    result is exact at convergence, which usually takes two passes and at most one per lane.
    """
    num_labels, num_words = potentials.shape
    num_lanes = num_words // _LANE_WORDS + 1
    padding = num_lanes * _LANE_WORDS - num_words
    padded = np.pad(potentials, ((0, 0), (0, padding)), constant_values=1)
    steps = padded.reshape(num_labels, num_lanes, _LANE_WORDS).transpose(2, 0, 1).copy()
    resets = (
        np.pad(is_text_start, (0, padding), constant_values=True)
        .reshape(num_lanes, _LANE_WORDS)
        .T
    )

    messages = np.empty_like(steps)
    initial_state = np.ones_like(steps[0])
    for _ in range(num_lanes):
        state = initial_state
        for message, potential, reset in zip(messages, steps, resets):
            message[:] = np.where(reset, 1, factors @ state)
            state = message * potential
            state /= state.sum(axis=0)
        prev_initial_state = initial_state
        initial_state = np.roll(state, 1, axis=1)
        if np.allclose(prev_initial_state, initial_state, atol=1e-7):
            break
    return messages.transpose(1, 2, 0).reshape(num_labels, -1)[:, :num_words]


def _build_lexicons(
    words: np.ndarray, labels: np.ndarray, num_labels: int
) -> tuple[np.ndarray, ...]:
    """Collect each label's most frequent words. Hash 0 is an unlabelled sentinel for searches."""
    label_set_hashes = {0: 0}
    for label, label_hash in enumerate(
        mix_hashes(np.arange(num_labels, dtype=np.uint64), 0).tolist()
    ):
        hashes, counts = np.unique(words[labels == label], return_counts=True)
        frequent = np.argsort(-counts, kind="stable")[:LEXICON_WORDS]
        for word in hashes[frequent[counts[frequent] > 1]].tolist():
            label_set_hashes[word] = label_set_hashes.get(word, 0) ^ label_hash
    return tuple(np.array(sorted(label_set_hashes.items()), np.uint64).T.copy())


def _simulate_code_switching(
    is_text_start: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return a word permutation that shuffles whole runs, and a mask of the new text starts."""
    rng = np.random.default_rng(0)
    is_run_start = is_text_start | (rng.random(len(is_text_start)) < 1 / RUN_WORDS)
    run_ids = np.cumsum(is_run_start) - 1
    order = np.argsort(rng.permutation(run_ids[-1] + 1)[run_ids], kind="stable")
    is_text_start = is_run_start[order] & (
        rng.random(len(is_text_start)) < 1 / RUNS_PER_TEXT
    )
    is_text_start[0] = True
    return order, is_text_start
