"""A convolutional text classifier in numpy (Kim 2014), over hashed word embeddings.

A word's vector is the sum of the embeddings for its own hash and for those of its stems, so the
model generalizes to unseen inflections. Filters of several widths are convolved over the whole
text, followed by max-over-time pooling and a logistic output layer.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from georollup.llm.blocks import EncodedWords, hash_strings, iter_text_blocks
from georollup.llm.training import NesterovOptimizer, sigmoid

_WORD_CHARACTERS = r"\p{L}\p{M}\p{N}"
_WINDOWS_PER_BATCH = 1 << 14
#: Embedding row for padding and out-of-vocabulary buckets. It is fixed at zero.
_PADDING_INDEX = 0

#: Warm-start settings: the cap on a word's occurrences per text, the negative pseudo-count added
#: to every word, and the number of EM iterations.
_MAX_COUNTED_OCCURRENCES = 3
_PRIOR_OCCURRENCES = 6
_WARM_START_STEPS = 60


@dataclass(frozen=True)
class ConvNetConfig:
    #: Only buckets seen in at least two training texts are stored, so this can be large.
    buckets: int = 1 << 32
    #: Lengths of the word prefixes used as stems.
    stem_letters: tuple[int, ...] = (4, 6)
    dimensions: int = 8
    widths: tuple[int, ...] = (1, 2, 3)
    filters_per_width: int = 8
    steps: int = 400
    batch_texts: int = 32
    learning_rate: float = 0.05
    seed: int = 0


@dataclass(frozen=True)
class ConvNet:
    settings: ConvNetConfig
    #: Sorted hash buckets, one per row of ``embeddings``.
    stored_buckets: np.ndarray
    embeddings: np.ndarray
    #: Axes are (filter, word position, embedding dimension); zero beyond a filter's width.
    filters: np.ndarray
    filter_biases: np.ndarray
    output_weights: np.ndarray
    output_bias: np.ndarray

    def parameters(self) -> list[np.ndarray]:
        layers = [
            self.filters,
            self.filter_biases,
            self.output_weights,
            self.output_bias,
        ]
        return [self.embeddings, *layers]

    def embedding_rows(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's per-word embedding indices, padded by the filter width at both ends."""
        words, buckets = _hash_words(texts, self.settings)
        positions = np.searchsorted(self.stored_buckets, buckets, "right") - 1
        indices = np.where(
            self.stored_buckets[positions] == buckets, positions, _PADDING_INDEX
        ).astype(np.int32)
        padding = np.full(
            (self.filters.shape[1], indices.shape[1]), _PADDING_INDEX, np.int32
        )
        return [
            np.concatenate([padding, indices.take(codes, 0), padding])
            for codes in words.by_text()
        ]

    def probabilities(self, texts: Sequence[np.ndarray]) -> np.ndarray:
        pooled = np.array([self._pool(indices)[0] for indices in texts], np.float64)
        return self._output(np.maximum(pooled + self.filter_biases, 0.0))

    def gradients(
        self, texts: Sequence[np.ndarray], labels: np.ndarray
    ) -> list[np.ndarray]:
        """Return mean log loss gradients for :meth:`parameters`. Only argmax windows contribute."""
        pooled, starts = map(np.array, zip(*map(self._pool, texts)))
        offsets = np.arange(self.filters.shape[1])
        windows = np.array(
            [
                indices[text_starts[:, None] + offsets]
                for indices, text_starts in zip(texts, starts)
            ]
        )
        hidden = np.maximum(pooled + self.filter_biases, 0.0)
        grad_logits = (self._output(hidden) - labels) / len(labels)
        grad_pooled = grad_logits[:, None] * self.output_weights * (hidden > 0)

        grad_embeddings = np.zeros_like(self.embeddings)
        grad_words = grad_pooled[:, :, None, None, None] * self.filters[:, :, None, :]
        np.add.at(grad_embeddings, windows, grad_words.astype(grad_embeddings.dtype))
        grad_embeddings[_PADDING_INDEX] = 0.0
        grad_filters = np.einsum("tf,tfwhd->fwd", grad_pooled, self.embeddings[windows])
        grad_filters *= _build_filter_masks(self.settings)
        return [
            grad_embeddings,
            grad_filters,
            grad_pooled.sum(0),
            grad_logits @ hidden,
            grad_logits.sum(keepdims=True),
        ]

    def _output(self, hidden: np.ndarray) -> np.ndarray:
        return sigmoid((hidden * self.output_weights).sum(axis=1) + self.output_bias)

    def _pool(self, indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each filter's maximum response over one text and the start of that window."""
        num_filters, width, _ = self.filters.shape
        pooled = np.full(num_filters, -np.inf)
        starts = np.zeros(num_filters, np.int64)
        for batch_start in range(0, len(indices) - width + 1, _WINDOWS_PER_BATCH):
            batch_indices = indices[
                batch_start : batch_start + _WINDOWS_PER_BATCH + width - 1
            ].T
            vectors = self.embeddings.take(batch_indices, 0).sum(axis=0)
            num_windows = len(vectors) - width + 1
            responses = sum(
                self.filters[:, k] @ vectors[k : k + num_windows].T
                for k in range(width)
            )
            batch_argmax = responses.argmax(axis=1)
            batch_max = responses[np.arange(num_filters), batch_argmax]
            starts = np.where(batch_max > pooled, batch_start + batch_argmax, starts)
            pooled = np.maximum(batch_max, pooled)
        return pooled, starts


def fit_convnet(texts: pa.Array, labels: np.ndarray, config: ConvNetConfig) -> ConvNet:
    """Train all layers on 0/1 labels with minibatch gradient descent. Training is deterministic."""
    rng = np.random.default_rng(config.seed)
    net = _init_convnet(_select_embedding_buckets(texts, config), labels, config, rng)
    if not len(texts):
        return net
    encoded = [
        indices
        for block in iter_text_blocks(texts)
        for indices in net.embedding_rows(block)
    ]
    net.embeddings[:, 0] = np.sqrt(
        _estimate_trigger_probabilities(encoded, labels, len(net.embeddings))
    )
    optimizer = NesterovOptimizer(net.parameters(), inertia=0.9)
    for step in range(config.steps):
        batch = rng.integers(len(encoded), size=config.batch_texts)
        gradients = net.gradients([encoded[index] for index in batch], labels[batch])
        optimizer.step(gradients, config.learning_rate * (1 - step / config.steps))
    return net


def _hash_words(
    texts: pa.Array, config: ConvNetConfig
) -> tuple[EncodedWords, np.ndarray]:
    """Return the encoded words and the hash buckets of each distinct word and its stems."""
    words = EncodedWords.lower_case(texts, _WORD_CHARACTERS)
    stems = [
        pc.utf8_slice_codeunits(words.distinct, 0, end) for end in config.stem_letters
    ]
    forms = [words.distinct, *stems]
    hashes = [
        hash_strings(form, seed, config.buckets) for seed, form in enumerate(forms)
    ]
    return words, np.column_stack(hashes)


def _select_embedding_buckets(texts: pa.Array, config: ConvNetConfig) -> np.ndarray:
    buckets_per_text = [np.empty(0, np.int64)]
    for block in iter_text_blocks(texts):
        words, buckets = _hash_words(block, config)
        buckets_per_text += [np.unique(buckets[codes]) for codes in words.by_text()]
    buckets, counts = np.unique(np.concatenate(buckets_per_text), return_counts=True)
    return np.concatenate([[-1], buckets[counts > 1]])


def _build_filter_masks(config: ConvNetConfig) -> np.ndarray:
    widths = np.repeat(config.widths, config.filters_per_width)
    return (np.arange(widths.max()) < widths[:, None])[:, :, None]


def _init_convnet(
    buckets: np.ndarray,
    labels: np.ndarray,
    config: ConvNetConfig,
    rng: np.random.Generator,
) -> ConvNet:
    """Initialize randomly, except that filters alternate weights 1 and 0 on the first dimension."""
    masks = _build_filter_masks(config)
    num_filters = len(masks)
    embeddings = rng.normal(0.0, 0.05, (len(buckets), config.dimensions))
    embeddings[_PADDING_INDEX] = 0.0
    filters = rng.normal(0.0, 0.5, (*masks.shape[:2], config.dimensions))
    filters[:, :, 0] = np.resize([1.0, 0.0], num_filters)[:, None]
    output_weights = np.resize([16.0, -8.0, 16.0, 8.0], num_filters) / num_filters
    log_odds = np.log((labels.sum() + 0.01) / ((1 - labels).sum() + 1.0))
    layers = [
        embeddings,
        filters * masks,
        np.zeros(num_filters),
        output_weights,
        [log_odds],
    ]
    return ConvNet(config, buckets, *[np.array(layer, np.float32) for layer in layers])


def _estimate_trigger_probabilities(
    texts: Sequence[np.ndarray], labels: np.ndarray, vocab_size: int
) -> np.ndarray:
    """Estimate, per embedding, the probability that one occurrence makes a text's label 1.

    Max pooling backpropagates through only a few windows. With random initialization these rarely
    cover the few informative words in a long text, and the network overfits instead. The first
    dimension is therefore warm-started from a noisy-OR model, fitted by expectation maximisation.
    """
    occurrences = []
    for text in texts:
        indices, counts = np.unique(text[text != _PADDING_INDEX], return_counts=True)
        occurrences.append(
            np.repeat(indices, np.minimum(counts, _MAX_COUNTED_OCCURRENCES))
        )
    positives = [indices for indices, label in zip(occurrences, labels) if label]
    if not positives:
        return np.zeros(vocab_size)
    trials = (
        np.bincount(np.concatenate(occurrences), minlength=vocab_size)
        + _PRIOR_OCCURRENCES
    )
    indices = np.concatenate(positives)
    text_ids = np.repeat(
        np.arange(len(positives)), [len(positive) for positive in positives]
    )
    probs = np.full(vocab_size, 0.01)
    for _ in range(_WARM_START_STEPS):
        text_probs = 1 - 0.999 * np.exp(
            np.bincount(text_ids, np.log1p(-probs[indices]))
        )
        probs = (
            np.bincount(indices, probs[indices] / text_probs[text_ids], vocab_size)
            / trials
        )
    return probs
