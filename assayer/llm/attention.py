"""NumPy implementation of the quality classifier: passage features and gated attention pooling.

The network follows Ilse, Tomczak and Welling (2018). A passage is encoded as the mean embedding of
its words' hashed features. Gated attention assigns weights to a document's passages, and a logistic
unit scores their weighted sum.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from assayer.llm.texts import (
    flatten_binary,
    sizes_to_offsets,
    positions_in_runs,
    split_words,
)

# Number of embedding rows for each word feature: spelling, shape, length and repetition flags.
_EMBEDDING_TABLE_SIZES = (1 << 16, 1 << 12, 32, 4)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_BATCH_SIZE = 32
_RATE, _DAMPING = 0.2, 1e-6


class Bags(NamedTuple):
    """A batch of documents represented as bags of passages.

    Holds four embedding indices per word, the word count of each passage, and the passage count of
    each document.
    """

    features: np.ndarray
    passage_words: np.ndarray
    passages: np.ndarray

    def documents(self) -> list["Bags"]:
        """Split the batch into one ``Bags`` per document."""
        doc_ends = self.passages.cumsum()[:-1]
        features = np.split(
            self.features, sizes_to_offsets(self.passage_words)[doc_ends], axis=1
        )
        sizes = np.split(self.passage_words, doc_ends)
        return [
            Bags(f, s, np.array([len(s)])) for f, s in zip(features, sizes, strict=True)
        ]


def build_bags(texts: pa.Array, passage_words: int) -> Bags:
    """Split texts evenly into passages of up to ``passage_words`` words and extract word features.

    An empty sentinel word is appended to every text so that even an empty text has a passage.
    """
    unique_words, indices, word_counts = split_words(texts)
    word_ids = np.insert(indices + 1, word_counts.cumsum(), 0)
    vocab_features = np.pad(_word_features(unique_words), ((0, 0), (1, 0)))
    features = np.vstack(
        [
            vocab_features.take(word_ids, axis=1),
            _repetition_flags(word_ids, word_counts + 1),
        ]
    )
    features += sizes_to_offsets(_EMBEDDING_TABLE_SIZES)[:-1, None].astype(np.int32)
    passage_counts = word_counts // passage_words + 1
    size_numerators = (word_counts + 1).repeat(passage_counts) + positions_in_runs(
        passage_counts
    )
    return Bags(
        features,
        size_numerators // passage_counts.repeat(passage_counts),
        passage_counts,
    )


def _word_features(words: pa.Array) -> np.ndarray:
    """Return each word's spelling hash (alphanumerics), shape hash (char classes) and length."""
    offsets, data = flatten_binary(words)
    starts, lengths = offsets[:-1], np.diff(offsets)
    class_bits = np.zeros(256, np.uint64)
    lowercase_table = np.zeros(256, np.uint64)
    punctuation = [byte for byte in range(0x21, 0x7F) if not chr(byte).isalnum()]
    alnum_ranges = [
        range(0x30, 0x3A),
        range(0x41, 0x5B),
        range(0x61, 0x7B),
        range(0x80, 0x100),
    ]
    for bit, byte_values in enumerate([*alnum_ranges, *punctuation]):
        class_bits[byte_values] = 1 << bit
    for byte_values in alnum_ranges:
        lowercase_table[byte_values] = list(bytes(byte_values).lower())

    weighted_bytes = lowercase_table[data] * (
        512 * positions_in_runs(lengths) + 1
    ).astype(np.uint64)
    spelling_hash = np.add.reduceat(_mix_hash(weighted_bytes), starts)
    shape_hash = _mix_hash(np.bitwise_or.reduceat(class_bits[data], starts))
    for boundary in (starts, offsets[1:] - 1):
        shape_hash = _mix_hash(shape_hash + class_bits[data[boundary]])
    spelling_buckets, shape_buckets, length_buckets, _ = _EMBEDDING_TABLE_SIZES
    columns = (
        spelling_hash % spelling_buckets,
        shape_hash % shape_buckets,
        np.minimum(lengths, length_buckets - 1),
    )
    return np.stack([column.astype(np.int32) for column in columns])


def _repetition_flags(word_ids: np.ndarray, word_counts: np.ndarray) -> np.ndarray:
    """Return repetition bit flags for each word.

    Bit 0: the word equals the previous word. Bit 1: it ends a trigram seen earlier in its text.
    """
    positions = positions_in_runs(word_counts)
    lag1, lag2 = (
        np.where(positions >= lag, np.roll(word_ids, lag), -1) for lag in (1, 2)
    )
    trigram_hash = np.arange(len(word_counts), dtype=np.uint64).repeat(word_counts)
    for ids in (lag2, lag1, word_ids):
        trigram_hash = _mix_hash(trigram_hash + _HASH_MULTIPLIER) + ids.astype(
            np.uint64
        )
    trigram_flags = np.full(len(word_ids), 2, np.int32)
    trigram_flags[np.unique(trigram_hash, return_index=True)[1]] = 0
    return trigram_flags + (word_ids == lag1)


def _mix_hash(values: np.ndarray) -> np.ndarray:
    values = values * _HASH_MULTIPLIER
    values = (values ^ values >> 32) * _HASH_MULTIPLIER
    return values ^ values >> 32


class Activations(NamedTuple):
    """Forward pass outputs. ``pooled`` and ``scores`` are per document; the rest per passage."""

    encoded: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    scores: np.ndarray


@dataclass
class AttentionNetwork:
    """Weights of the passage encoder, the two attention branches and the output unit."""

    embeddings: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    focus: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    @classmethod
    def untrained(cls, width: int, rng: np.random.Generator) -> "AttentionNetwork":
        """Initialise the weights. Embeddings start at 0 so that unseen features have no effect."""
        shapes = ((width, width), (width, width), width, width)
        initial_weights = (rng.normal(0, width**-0.5, shape) for shape in shapes)
        return cls(
            np.zeros((sum(_EMBEDDING_TABLE_SIZES), width), np.float32),
            *initial_weights,
            np.zeros(1)
        )

    def forward(self, bags: Bags) -> Activations:
        """Encode the passages, apply attention pooling per document, and score the documents."""
        passage_starts = sizes_to_offsets(bags.passage_words)[:-1]
        sums = sum(
            np.add.reduceat(self.embeddings.take(rows, 0), passage_starts)
            for rows in bags.features
        )
        encoded = np.tanh(sums / bags.passage_words[:, None])
        content = np.tanh(encoded @ self.content)
        gate = _sigmoid(encoded @ self.gate)

        doc_starts = sizes_to_offsets(bags.passages)[:-1]
        logits = (content * gate) @ self.focus
        attention = np.exp(
            logits - np.maximum.reduceat(logits, doc_starts).repeat(bags.passages)
        )
        attention /= np.add.reduceat(attention, doc_starts).repeat(bags.passages)
        pooled = np.add.reduceat(attention[:, None] * encoded, doc_starts)
        scores = _sigmoid(pooled @ self.output + self.bias)
        return Activations(encoded, content, gate, attention, pooled, scores)

    def gradients(self, bags: Bags, labels: np.ndarray) -> dict[str, tuple]:
        """Backpropagate the mean log loss. Return (affected rows, gradient) per weight array."""
        encoded, content, gate, attention, pooled, scores = self.forward(bags)
        errors = (scores - labels) / len(labels)
        weighted_errors = attention * errors.repeat(bags.passages)
        grad_logits = weighted_errors * (
            (encoded - pooled.repeat(bags.passages, axis=0)) @ self.output
        )
        grad_gated = np.outer(grad_logits, self.focus)
        grad_content = grad_gated * gate * (1 - content**2)
        grad_gate = grad_gated * content * gate * (1 - gate)
        grad_encoded = (
            np.outer(weighted_errors, self.output) + grad_content @ self.content.T
        )
        grad_encoded += grad_gate @ self.gate.T
        grad_words = grad_encoded * (1 - encoded**2) / bags.passage_words[:, None]

        is_used = np.bincount(bags.features.ravel()) > 0
        compact_ids = (is_used.cumsum() - 1)[bags.features.T.ravel()]
        lookup_counts = len(bags.features) * bags.passage_words
        grad_embeddings = np.stack(
            [
                np.bincount(compact_ids, grad.repeat(lookup_counts))
                for grad in grad_words.T
            ],
            axis=1,
        )
        return {
            "embeddings": (np.flatnonzero(is_used), grad_embeddings),
            "content": (..., encoded.T @ grad_content),
            "gate": (..., encoded.T @ grad_gate),
            "focus": (..., grad_logits @ (content * gate)),
            "output": (..., errors @ pooled),
            "bias": (..., errors.sum(keepdims=True)),
        }


def train_network(
    documents: Sequence[Bags], labels: np.ndarray, width: int, steps: int, seed: int
) -> AttentionNetwork:
    """Minimise log loss with Adagrad, running full epochs until at least ``steps`` batches."""
    rng = np.random.default_rng(seed)
    network = AttentionNetwork.untrained(width, rng)
    # A positive initial value damps early updates for rare words, which would otherwise overfit.
    accumulators = {
        name: np.full_like(weights, _DAMPING) for name, weights in vars(network).items()
    }
    for batch_indices in iter_shuffled_batches(len(documents), steps, rng):
        batch = Bags(
            *map(np.hstack, zip(*(documents[i] for i in batch_indices), strict=True))
        )
        for name, (rows, gradient) in network.gradients(
            batch, labels[batch_indices]
        ).items():
            accumulators[name][rows] += gradient**2
            getattr(network, name)[rows] -= (
                _RATE * gradient / np.sqrt(accumulators[name][rows])
            )
    return network


def iter_shuffled_batches(
    num_samples: int, steps: int, rng: np.random.Generator
) -> Iterator[np.ndarray]:
    """Yield shuffled batches of indices in full epochs, so every sample appears equally often."""
    batches_per_epoch = -(-num_samples // _BATCH_SIZE)
    for _ in range(0, steps, batches_per_epoch) if num_samples else ():
        yield from np.array_split(rng.permutation(num_samples), batches_per_epoch)


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)
