"""A fastText-style bag-of-subwords classifier (Joulin et al., 2016; Bojanowski et al., 2017).

Words and their character n-grams are hashed into a fixed-size embedding table. Each text is
represented by its mean embedding, which a linear softmax layer maps to class probabilities. An
unseen misspelling shares most of its n-grams with the intended word, so it embeds similarly.
"""

from dataclasses import dataclass
from itertools import batched
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from smeltery.llm.arrays import (
    sizes_to_offsets,
    merge_parts,
    splitmix64,
    split_words,
    segment_sums,
)

_SEPARATORS = bytes(value for value in range(128) if not chr(value).isalnum())
# Batch sizes for splitting texts and for processing distinct words.
_TEXTS_AT_ONCE, _WORDS_AT_ONCE = 512, 16_384
# Learning rates for the embeddings, softmax weights and biases. Mean pooling divides each embedding
# by the text length, so embeddings need much larger updates than the other parameters.
_LEARNING_RATES = (3.0, 0.02, 0.3)
_INITIAL_SHRINKAGE = 10
_SIGNS = np.array([-1, 1], np.float32)


class SubwordBags(NamedTuple):
    """Subwords for a batch of texts, indexed in two levels so each distinct word is split once.

    Text ``i`` has the word ids ``codes[text_bounds[i]:text_bounds[i + 1]]`` and ``sizes[i]``
    subwords in total. Words are batched into ``blocks``, each holding a flat array of embedding
    table indices and per-word offsets.
    """

    codes: np.ndarray
    text_bounds: np.ndarray
    blocks: list[tuple[np.ndarray, np.ndarray]]
    sizes: np.ndarray

    def means(self, values: np.ndarray) -> np.ndarray:
        """Average ``values`` (one per table row) over each text's subwords; 0 if it has none."""
        word_sums = np.concatenate(
            [segment_sums(values[rows], offsets) for rows, offsets in self.blocks]
        )
        return segment_sums(word_sums[self.codes], self.text_bounds) / self.sizes

    def spread(self, values: np.ndarray, table_rows: int) -> np.ndarray:
        """Scatter-add one value per text across its table rows (the transpose of ``means``)."""
        scaled = np.repeat(
            (values / self.sizes).astype(np.float32), np.diff(self.text_bounds)
        )
        word_sums = np.zeros((len(self.blocks), _WORDS_AT_ONCE), np.float32)
        np.add.at(word_sums.ravel(), self.codes, scaled)
        row_sums = np.zeros(table_rows, np.float32)
        for block_sums, (rows, offsets) in zip(word_sums, self.blocks):
            np.add.at(
                row_sums,
                rows,
                np.repeat(block_sums[: len(offsets) - 1], np.diff(offsets)),
            )
        return row_sums


@dataclass(frozen=True)
class Subwords:
    """A subword feature hasher, configured by n-gram lengths and embedding table shape.

    Each text's mean includes ``padding`` extra zero vectors (equivalent to about 40 words), so a
    single spurious n-gram cannot dominate the prediction for a very short text.
    """

    shortest: int = 3
    longest: int = 5
    table_rows: int = 2**18
    dimensions: int = 8
    padding: int = 500

    def bags(self, texts: pa.Array) -> SubwordBags:
        """Lowercase texts, split on non-alphanumeric ASCII and hash each ``<word>``'s subwords."""
        starts = range(0, max(len(texts), 1), _TEXTS_AT_ONCE)
        lowercased = (
            pc.utf8_lower(texts.slice(start, _TEXTS_AT_ONCE)) for start in starts
        )
        words = merge_parts(split_words(batch, _SEPARATORS) for batch in lowercased)
        word_batches = list(batched(words.distinct, _WORDS_AT_ONCE)) or [()]
        blocks = [self._table_rows(word_batch) for word_batch in word_batches]
        subword_counts = np.concatenate([np.diff(offsets) for _, offsets in blocks])
        sizes = segment_sums(subword_counts[words.codes], words.bounds) + self.padding
        return SubwordBags(words.codes, words.bounds, blocks, np.maximum(sizes, 1))

    def _table_rows(self, words: tuple[bytes, ...]) -> tuple[np.ndarray, np.ndarray]:
        delimited = b"".join(b"<%b>" % word for word in words).decode(errors="replace")
        chars = np.frombuffer(delimited.encode("utf-32-le"), "<u4").astype(np.uint64)
        starts = np.flatnonzero(chars == ord("<"))
        ends = np.flatnonzero(chars == ord(">")) + 1
        remaining = np.repeat(ends, ends - starts) - np.arange(len(chars))

        # One row per start position, with a column for whole words and one per n-gram length.
        lengths = range(self.shortest, self.longest + 1)
        hashes = np.zeros((len(chars), len(lengths) + 1), np.int32)
        word_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64)
        hashes[starts, 0] = word_hashes % self.table_rows
        rolling_hash = np.zeros_like(chars)
        for length in range(1, self.longest + 1):
            rolling_hash = splitmix64(rolling_hash + np.roll(chars, 1 - length))
            if length in lengths:
                hashes[:, 1 + lengths.index(length)] = rolling_hash % self.table_rows
        is_valid = np.stack(
            [chars == ord("<"), *(remaining >= length for length in lengths)], axis=1
        )

        subword_counts = 1 + sum(
            np.maximum(ends - starts - length + 1, 0) for length in lengths
        )
        return hashes[is_valid], sizes_to_offsets(subword_counts)


@dataclass(frozen=True)
class SubwordClassifier:
    """A binary classifier made of an embedding table and softmax weights and biases.

    With two classes, only the difference between their weight vectors matters. Projecting the
    embeddings onto it before averaging gives the same probabilities and gradients far more cheaply.
    """

    subwords: Subwords
    vectors: np.ndarray
    weights: np.ndarray
    biases: np.ndarray

    @classmethod
    def fit(
        cls,
        texts: pa.Array,
        labels: np.ndarray,
        subwords: Subwords = Subwords(),
        steps: int = 80,
        shrinkage: float = 0.2,
        seed: int = 1,
    ) -> Self:
        """Jointly train the embeddings and softmax with full-batch Adam on cross-entropy loss.

        Few subwords are predictive, so an L1 penalty, strongest at the start, shrinks embeddings
        towards zero. Without it, the model would overfit on the many rare subwords. If either class
        is missing, the model predicts the smoothed class prior, which is 1/3 for empty input.
        """
        num_positives = int(labels.sum())
        model = cls(
            subwords,
            np.zeros((subwords.table_rows, subwords.dimensions), np.float32),
            np.random.default_rng(seed)
            .normal(size=(subwords.dimensions, 2))
            .astype(np.float32),
            np.log(
                [len(labels) - num_positives + 1, num_positives + 0.5], dtype=np.float32
            ),
        )
        if 0 < num_positives < len(labels):
            model._descend(subwords.bags(texts), labels, steps, shrinkage)
        return model

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of class 1 for each text."""
        return self._probabilities(self.subwords.bags(texts))

    def _probabilities(self, bags: SubwordBags) -> np.ndarray:
        logits = (
            bags.means(self.vectors @ (self.weights @ _SIGNS)) + self.biases @ _SIGNS
        )
        return np.exp(-np.logaddexp(0, -logits))

    def _descend(
        self, bags: SubwordBags, labels: np.ndarray, steps: int, shrinkage: float
    ) -> None:
        num_texts = len(labels)
        table_rows = self.subwords.table_rows
        # Scale each row's penalty by its expected gradient noise, which grows with the square root
        # of its frequency, plus the gradient of three occurrences.
        unit_grad = 1 / (num_texts * np.median(bags.sizes))
        noise = (
            np.sqrt(
                unit_grad * bags.spread(np.full(num_texts, 1 / num_texts), table_rows)
            )
            + 3 * unit_grad
        )
        penalties = (shrinkage * noise).astype(np.float32)

        param_groups = zip((self.vectors, self.weights, self.biases), _LEARNING_RATES)
        vector_opt, weight_opt, bias_opt = (
            _Adam(params, lr, steps) for params, lr in param_groups
        )
        for strength in np.geomspace(_INITIAL_SHRINKAGE, 1, steps, dtype=np.float32):
            errors = (self._probabilities(bags) - labels) / num_texts
            row_grads = bags.spread(errors, table_rows)
            direction = self.weights @ _SIGNS
            weight_opt.step(np.outer(row_grads @ self.vectors, _SIGNS))
            bias_opt.step(errors.sum() * _SIGNS)
            l1_penalty = np.outer(penalties, strength * abs(direction))
            vector_opt.step(np.outer(row_grads, direction), l1_penalty)


class _Adam:
    """In-place Adam optimizer that decays the learning rate over the last quarter of training.

    The decay helps convergence. Full-batch gradients have no sampling noise, so the moment
    estimates use low beta values.
    """

    _MEAN_DECAY, _SQUARE_DECAY = 0.8, 0.7

    def __init__(self, params: np.ndarray, lr: float, steps: int) -> None:
        self._values, self._steps = params, 0
        self._rates = (
            lr * min(1, 4 * remaining / steps) for remaining in range(steps, 0, -1)
        )
        self._mean = np.zeros_like(params)
        self._square = np.zeros_like(params)

    def step(self, gradient: np.ndarray, penalty: np.ndarray | float = 0.0) -> None:
        self._steps += 1
        self._mean += (1 - self._MEAN_DECAY) * (gradient - self._mean)
        self._square += (1 - self._SQUARE_DECAY) * (gradient**2 - self._square)
        scale = np.sqrt(self._square / (1 - self._SQUARE_DECAY**self._steps))
        step_size = next(self._rates) / (scale + 1e-12)
        self._values -= step_size * self._mean / (1 - self._MEAN_DECAY**self._steps)
        self._values -= np.clip(self._values, -step_size * penalty, step_size * penalty)
