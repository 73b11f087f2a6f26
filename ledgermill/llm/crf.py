"""A linear-chain conditional random field (CRF) for word tagging, vectorised with NumPy.

The score of a label sequence is the sum of each word's feature weights for its label and the
transition weights between adjacent labels (Lafferty, McCallum and Pereira, 2001). A word's features
are its hashed prefixes, suffixes and character n-grams, plus its lexicon membership.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_FEATURE_HASH_BITS = 18
_LONGEST_GRAM, _LONGEST_AFFIX = 3, 4
_GRAM, _PREFIX, _SUFFIX = range(3)
# 2**64 divided by the golden ratio, the standard multiplier for Fibonacci hashing.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_LEXICON_WORDS = 1000
_LANE_WORDS = 64
# Forward-backward holds about ten arrays in memory, each with one score per label and word.
_SCORES_PER_BATCH = 1 << 20
_STEP_WORDS, _LEAST_STEPS, _EPOCHS = 8192, 40, 2
_LEARNING_RATE = 0.15
_TRANSITION_RATE = 0.5
_WEIGHT_DECAY = 0.05


@dataclass
class _Features:
    """Features of the distinct words in a sequence. ``spellings`` maps each position to its distinct word."""

    spellings: np.ndarray
    owners: np.ndarray
    slots: np.ndarray
    listed: np.ndarray


@dataclass
class WordTagger:
    """A CRF tagger. ``listed`` has a membership row per ``lexicon`` word, plus a final row for unknown words."""

    lexicon: pa.Array
    listed: np.ndarray
    slot_weights: np.ndarray
    lexicon_weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        words: pa.DictionaryArray,
        labels: np.ndarray,
        starts: np.ndarray,
        n_labels: int,
    ) -> "WordTagger":
        """Maximise the likelihood of ``labels`` with AdaGrad. ``starts`` flags the first word of each sequence."""
        zeros = np.zeros((n_labels, n_labels), np.float32)
        slot_weights = np.zeros((n_labels, 1 << _FEATURE_HASH_BITS), np.float32)
        tagger = cls(
            *_build_lexicons(words, labels, n_labels), slot_weights, zeros, zeros.copy()
        )
        weights = (tagger.slot_weights, tagger.lexicon_weights, tagger.transitions)
        accumulators = [np.ones_like(weight) for weight in weights]
        rates = (_LEARNING_RATE, _LEARNING_RATE, _TRANSITION_RATE)

        batches = [
            slice(offset, offset + _STEP_WORDS)
            for offset in range(0, len(words), _STEP_WORDS)
        ]
        for step in range(max(_EPOCHS * len(batches), _LEAST_STEPS)):
            batch = batches[step % len(batches)]
            features = tagger._features(words[batch])
            grads = tagger._gradients(
                features, labels[batch], np.append(True, starts[batch][1:])
            )
            for weight, sum_squares, rate, (columns, grad) in zip(
                weights, accumulators, rates, grads, strict=True
            ):
                grad = grad - _WEIGHT_DECAY * weight[:, columns]
                sum_squares[:, columns] += grad**2
                weight[:, columns] += rate * grad / np.sqrt(sum_squares[:, columns])
        return tagger

    def marginals(
        self,
        words: pa.DictionaryArray,
        starts: np.ndarray,
        scores_at_once: int = _SCORES_PER_BATCH,
    ) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield each batch's slice and marginal probabilities (labels by words), conditioned on the full sequence.

        When a sequence spans batches, its forward and backward messages are passed across each boundary,
        so the batch size bounds memory use without affecting the result.
        """
        batch_size = max(scores_at_once // len(self.transitions), 1)
        batches = [
            slice(offset, min(offset + batch_size, len(words)))
            for offset in range(0, len(words), batch_size)
        ]
        exp_transitions = np.exp(self.transitions - self.transitions.max())
        forward, backward = {}, {}

        def infer(batch: slice) -> np.ndarray:
            scores = self._scores(self._features(words[batch]))
            scores[:, 0] += np.log(forward.get(batch.start, 1))
            scores[:, -1] += np.log(backward.get(batch.stop, 1))
            return forward_backward(
                scores, self.transitions, np.append(True, starts[batch][1:])
            )[0]

        for batch in reversed(batches):
            if n_carryover := int(np.append(starts[batch], True).argmax()):
                backward[batch.start] = (
                    exp_transitions
                    @ infer(slice(batch.start, batch.start + n_carryover))[:, 0]
                )
        for batch in batches:
            probabilities = infer(batch)
            if batch.stop in backward:
                forward[batch.stop] = exp_transitions.T @ (
                    probabilities[:, -1] / backward[batch.stop]
                )
            yield batch, probabilities

    def _features(self, words: pa.DictionaryArray) -> _Features:
        encoded = words.indices.dictionary_encode()
        vocabulary = words.dictionary.take(encoded.dictionary)
        lexicon_indices = (
            pc.index_in(vocabulary, self.lexicon)
            .fill_null(len(self.lexicon))
            .to_numpy()
        )
        return _Features(
            encoded.indices.to_numpy(),
            *_hash_features(vocabulary),
            self.listed[lexicon_indices],
        )

    def _scores(self, features: _Features) -> np.ndarray:
        scores = self.lexicon_weights @ features.listed.T
        for label, weights in enumerate(self.slot_weights):
            scores[label] += np.bincount(
                features.owners, weights.take(features.slots), len(features.listed)
            )
        return scores.take(features.spellings, axis=1)

    def _gradients(
        self, features: _Features, labels: np.ndarray, starts: np.ndarray
    ) -> list[tuple]:
        """Return ``(columns, gradient)`` for slot, lexicon and transition weights: observed minus expected counts."""
        expected, expected_trans = forward_backward(
            self._scores(features), self.transitions, starts
        )
        observed = np.eye(len(self.transitions), dtype=np.float32)[:, labels]
        observed_trans = observed[:, :-1] @ (observed * ~starts)[:, 1:].T
        errors = np.array(
            [np.bincount(features.spellings, row) for row in observed - expected]
        )
        active = np.flatnonzero(np.bincount(features.slots))
        slot_grads = np.array(
            [
                np.bincount(features.slots, row[features.owners])[active]
                for row in errors
            ]
        )
        all_cols = slice(None)
        return [
            (active, slot_grads),
            (all_cols, errors @ features.listed),
            (all_cols, observed_trans - expected_trans),
        ]


def forward_backward(
    scores: np.ndarray, transitions: np.ndarray, starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the marginals and expected label transition counts for concatenated sequences.

    ``scores`` and the marginals both have shape ``(n_labels, n_words)``.
    """
    potentials = np.exp(np.maximum(scores - scores.max(0), -40))
    exp_transitions = np.exp(transitions - transitions.max())
    forward = potentials * _compute_forward_messages(
        potentials, exp_transitions.T, starts
    )
    backward = _compute_forward_messages(
        potentials[:, ::-1], exp_transitions, np.roll(starts, -1)[::-1]
    )[:, ::-1]
    marginals = forward * backward
    source = forward[:, :-1]
    target = (potentials * backward)[:, 1:]
    target *= ~starts[1:] / (exp_transitions.T @ source * target).sum(0)
    return marginals / marginals.sum(0), exp_transitions * (source @ target.T)


def _compute_forward_messages(
    potentials: np.ndarray, exp_transitions: np.ndarray, starts: np.ndarray
) -> np.ndarray:
    """Compute the forward message each word receives from the preceding words in its sequence.

    Words are split into short lanes that are processed in lockstep, so a long sequence needs no more
    NumPy calls than a short one. Each lane is then initialised with the previous lane's outgoing message,
    and the pass repeats until convergence. Distant words have little influence, so two passes usually suffice.
    """
    n_labels, n_words = potentials.shape
    padding = -n_words % _LANE_WORDS
    lanes = np.pad(potentials, ((0, 0), (0, padding)), constant_values=1).reshape(
        n_labels, -1, _LANE_WORDS
    )
    step_potentials = np.ascontiguousarray(lanes.transpose(2, 0, 1))
    reset_mask = np.pad(starts, (0, padding)).reshape(-1, _LANE_WORDS).T
    messages = np.empty_like(step_potentials)
    incoming = np.ones_like(step_potentials[0])
    while True:
        message = incoming.copy()
        for step in range(_LANE_WORDS):
            message[:, reset_mask[step]] = 1
            messages[step] = message
            message = exp_transitions @ (message * step_potentials[step])
            message /= message.sum(0)
        if np.allclose(message[:, :-1], incoming[:, 1:], rtol=1e-5, atol=0):
            return messages.transpose(1, 2, 0).reshape(n_labels, -1)[:, :n_words]
        incoming[:, 1:] = message[:, :-1]


def _hash_features(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and hashed weight slot of every n-gram, prefix and suffix."""
    lengths = pc.utf8_length(words).to_numpy()
    ends = np.cumsum(lengths)
    codepoints = np.frombuffer(
        "".join(words.to_numpy(zero_copy_only=False)).encode("utf-32-le"), np.uint32
    )
    char_to_word = np.repeat(np.arange(len(words)), lengths)
    remaining_chars = ends[char_to_word] - np.arange(len(codepoints))

    word_indices, slots = [], []

    def add_features(kind: int, indices: np.ndarray, hashes: np.ndarray) -> None:
        word_indices.append(indices)
        slots.append(
            (
                (hashes + np.uint64(kind)) * _HASH_MULTIPLIER
                >> np.uint64(64 - _FEATURE_HASH_BITS)
            ).view(np.int64)
        )

    ngram_hashes = np.zeros(len(codepoints) + 1, np.uint64)
    for size in range(1, _LONGEST_AFFIX + 1):
        ngram_hashes = (ngram_hashes[:-1] ^ codepoints[size - 1 :]) * _HASH_MULTIPLIER
        if size <= _LONGEST_GRAM:
            ngram_starts = np.flatnonzero(remaining_chars >= size)
            add_features(_GRAM, char_to_word[ngram_starts], ngram_hashes[ngram_starts])
        eligible_words = np.flatnonzero(lengths >= size)
        add_features(
            _PREFIX, eligible_words, ngram_hashes[(ends - lengths)[eligible_words]]
        )
        add_features(_SUFFIX, eligible_words, ngram_hashes[ends[eligible_words] - size])
    return np.concatenate(word_indices), np.concatenate(slots)


def _build_lexicons(
    words: pa.DictionaryArray, labels: np.ndarray, n_labels: int
) -> tuple[pa.Array, np.ndarray]:
    """Return the most frequent repeated words for each label and their word-by-label membership matrix."""
    word_ids = words.indices.to_numpy()
    membership = np.zeros((len(words.dictionary) + 1, n_labels), np.float32)
    for label in range(n_labels):
        counts = np.bincount(word_ids[labels == label])
        top_ids = np.argsort(-counts, kind="stable")[:_LEXICON_WORDS]
        membership[top_ids[counts[top_ids] > 1], label] = 1
    lexicon_ids = np.flatnonzero(membership.any(1))
    return words.dictionary.take(lexicon_ids), membership[[*lexicon_ids, -1]]
