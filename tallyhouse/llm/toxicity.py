"""Toxicity classification using a bidirectional GRU with attention pooling over all sliding windows of a text.

Each word is represented by two learned embeddings: one for the word itself and one for its character n-grams, which
generalises to forms not seen in training. The network assigns each window non-negative evidence, and a text's
log-odds increase with the evidence of its top-k windows. Texts with more windows have higher top scores by chance
alone, so each logit gets a length penalty: a learned multiple of the log window count. An explicit insult outweighs
that penalty, while a few ambiguous words in a long text do not.
"""

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyhouse.llm.arrays import (
    group_offsets,
    distinct,
    group_sums,
    group_indices,
    concat_ranges,
)
from tallyhouse.llm.batches import text_score
from tallyhouse.llm.recurrent import backward, forward, initial_weights
from tallyhouse.llm.training import (
    Adam,
    SampleLimits,
    Weights,
    sample_labelled_documents,
    sigmoid,
)
from tallyhouse.llm.words import Words, hash_character_ngrams, word_buckets

THRESHOLD = 0.7

# The overlap guarantees that any phrase of up to nine words is fully contained in some window.
WINDOW_WORDS = 48
WINDOW_STRIDE = 40

TOP_K_WINDOWS = 6
PRIOR_LOG_ODDS = -4.0

NGRAM_LENGTHS = (4, 6, 8)

# The model size is fixed: two embedding tables with this many hash buckets (16 MB in total), plus the network.
HASH_BUCKETS = 1 << 19
EMBEDDING_DIM = 4
HIDDEN_UNITS = 8

WINDOWS_PER_BATCH = 512
WORDS_PER_BATCH = 20_000

EPOCHS = 3
STEPS_PER_EPOCH = 120
DOCUMENTS_PER_STEP = 30
NETWORK_LEARNING_RATE = 0.01
EMBEDDING_LEARNING_RATE = 0.03

# A word is explicitly toxic if its prior is at least this fraction of the maximum. Each step also trains on a few
# windows with such a word, each as the only evidence in a long text, so that one is enough to flag even long texts.
EXPLICIT_TOXICITY_THRESHOLD = 0.75
STANDALONE_WINDOWS = 3
STANDALONE_POOL_SIZE = 256

# Initial value of the learned length penalty, and the approximate window count at which it starts to apply.
INITIAL_LENGTH_PENALTY = 3.5
LENGTH_SCALE_WINDOWS = 16

# Minimum z-score of association with toxic documents for a word or n-gram to get a non-zero initial embedding.
INIT_Z_SCORE = 4


class Windows:
    """Sliding windows over a batch of texts, with the embedding indices of their vocabulary."""

    def __init__(self, texts: pa.Array) -> None:
        words = Words(texts)
        self.word_counts = words.counts
        self.codes, vocabulary = words.folded()
        self.word_rows = word_buckets(vocabulary, HASH_BUCKETS)
        batches = (
            vocabulary.slice(start, WORDS_PER_BATCH)
            for start in range(0, len(vocabulary) + 1, WORDS_PER_BATCH)
        )
        self.gram_rows, self.gram_counts = map(
            np.concatenate, zip(*map(_ngram_indices, batches))
        )
        self.gram_starts = group_offsets(self.gram_counts)

        last_starts = np.maximum(words.counts - WINDOW_WORDS, 0)
        self.counts = (words.counts > 0) + -(-last_starts // WINDOW_STRIDE)
        self.owners = group_indices(self.counts)
        offsets = group_offsets(words.counts)
        self.starts = (
            offsets[self.owners] + concat_ranges(0, self.counts) * WINDOW_STRIDE
        )
        self.ends = offsets[self.owners + 1]

    def words_in(self, window_ids: np.ndarray | slice) -> tuple[np.ndarray, np.ndarray]:
        """Return the windows' word codes, shaped (step, window), and a mask that is false for padding."""
        positions = self.starts[window_ids] + np.arange(WINDOW_WORDS)[:, None]
        return (
            self.codes[np.minimum(positions, self.ends[window_ids] - 1)],
            positions < self.ends[window_ids],
        )

    def grams_of(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the n-gram embedding indices of the given words and the n-gram count per word."""
        return (
            self.gram_rows[
                concat_ranges(self.gram_starts[codes], self.gram_counts[codes])
            ],
            self.gram_counts[codes],
        )

    def embed(self, embeddings: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """Concatenate each word's embedding with the sum of its n-gram embeddings to form the network input."""
        indices, counts = self.grams_of(codes)
        return np.hstack(
            [
                embeddings[self.word_rows[codes]],
                group_sums(embeddings.take(indices, axis=0), counts),
            ]
        )

    def rate_all(
        self,
        embeddings: np.ndarray,
        score_fn: Callable[[np.ndarray, np.ndarray], np.ndarray],
    ) -> np.ndarray:
        """Score every window with ``score_fn(inputs, mask)``, in batches of bounded size."""
        codes = np.arange(len(self.word_rows))
        code_batches = np.array_split(codes, 1 + len(codes) // WORDS_PER_BATCH)
        inputs = np.concatenate(
            [self.embed(embeddings, batch) for batch in code_batches]
        )
        scores = np.empty(len(self.starts))
        for start in range(0, len(scores), WINDOWS_PER_BATCH):
            batch = slice(start, start + WINDOWS_PER_BATCH)
            words, mask = self.words_in(batch)
            scores[batch] = score_fn(inputs.take(words, axis=0), mask)
        return scores

    def worst(self, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of each text's ``TOP_K_WINDOWS`` highest-scoring windows and their count per text.

        A window adjacent to a higher-scoring one ranks last, since its score may come from a word in their overlap.
        """
        deltas = np.diff(scores) * (np.diff(self.owners) == 0)
        is_non_maximum = (np.append(deltas > 0, False) | np.append(False, deltas < 0))[
            : len(scores)
        ]
        counts = np.minimum(self.counts, TOP_K_WINDOWS)
        return (
            np.lexsort((-scores, is_non_maximum, self.owners))[
                concat_ranges(group_offsets(self.counts)[:-1], counts)
            ],
            counts,
        )


class TrainingExamples(NamedTuple):
    """Labelled documents, each represented in ``chosen`` by its top ``counts`` windows out of ``among`` in total."""

    chosen: np.ndarray
    counts: np.ndarray
    among: np.ndarray
    labels: np.ndarray


@dataclass
class ToxicityModel:
    """Toxicity classifier. ``vectors`` holds the word embeddings, followed by the character n-gram embeddings."""

    vectors: np.ndarray
    network: Weights

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        windows = Windows(texts)
        logits = windows.rate_all(self.vectors, self.logits)
        top_windows, counts = windows.worst(logits)
        return _document_probability(
            self.discounted(logits[top_windows], np.repeat(windows.counts, counts)),
            counts,
        )

    def logits(self, inputs: np.ndarray, mask: np.ndarray) -> np.ndarray:
        return forward(self.network, inputs, mask)[0]

    def discounted(self, logits: np.ndarray, total_windows: np.ndarray) -> np.ndarray:
        """Apply the length penalty to the logits of top windows selected from ``total_windows`` candidates."""
        return logits - self.network["length"] * _log_length(total_windows)


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    limits: SampleLimits = SampleLimits(),
    seed: int = 0,
) -> ToxicityModel:
    """Train on a sample, capped by ``limits``, of the documents whose doc_id is labelled 0 or 1 in ``labels``.

    If the sample has no toxic examples, the model classifies nothing as toxic.
    """
    return train_toxicity(
        *sample_labelled_documents(documents, labels, label_col, limits), seed
    )


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return doc_id and a ``score`` from 0 to 1 for every row, including duplicates. Other columns are ignored.

    Null and empty texts have no evidence and get the minimum score. Every window is scored regardless of text
    length, and tied windows count equally. Empty input produces empty output.
    """
    return documents.select("doc_id", text_score(model.score).alias("score"))


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep rows that score below ``threshold``, with all columns and without a shuffle. Null texts are kept."""
    return documents.filter(text_score(model.score) < threshold)


def train_toxicity(texts: pa.Array, labels: np.ndarray, seed: int = 0) -> ToxicityModel:
    """Fit a model to in-memory texts.

    Labels are document-level, so each epoch first selects every document's top-k windows and then trains on those.
    A batch is half toxic and half clean, and half of each class is sampled in proportion to prediction error.
    """
    rng = np.random.default_rng(seed)
    windows = Windows(texts)
    embeddings = np.zeros((2 * HASH_BUCKETS, EMBEDDING_DIM), np.float32)
    model = ToxicityModel(
        embeddings, initial_weights(rng, 2 * EMBEDDING_DIM, HIDDEN_UNITS)
    )
    model.network["length"] = np.full(1, INITIAL_LENGTH_PENALTY, np.float32)
    is_toxic, is_clean = ((labels == label) & (windows.counts > 0) for label in (1, 0))
    if not is_toxic.any():
        return model

    embeddings[:, 0] = _compute_toxicity_priors(windows, is_toxic)
    adam = Adam(model.network, decay=0.01)
    ones = np.ones(STANDALONE_WINDOWS, np.int64)
    explicit_windows = _find_explicit_windows(
        windows, is_toxic, embeddings[windows.word_rows, 0]
    )
    for epoch in range(EPOCHS):
        logits = windows.rate_all(
            embeddings, model.logits if epoch else _masked_input_sums
        )
        top_windows, counts = windows.worst(logits)
        scores = _document_probability(
            model.discounted(logits[top_windows], np.repeat(windows.counts, counts)),
            counts,
        )
        pools = [is_toxic, is_clean, is_clean * scores, is_toxic * (1 - scores)]
        sampling_probs = np.mean(
            [pool / pool.sum() for pool in pools if pool.any()], axis=0
        )
        for batch in rng.choice(
            len(labels), (STEPS_PER_EPOCH, DOCUMENTS_PER_STEP), p=sampling_probs
        ):
            window_ids = top_windows[
                concat_ranges(group_offsets(counts)[batch], counts[batch])
            ]
            doc_examples = TrainingExamples(
                window_ids, counts[batch], windows.counts[batch], labels[batch]
            )
            standalone_examples = TrainingExamples(
                rng.choice(explicit_windows, STANDALONE_WINDOWS),
                ones,
                ones * STANDALONE_POOL_SIZE,
                ones.astype(labels.dtype),
            )
            _train_step(
                model,
                adam,
                windows,
                TrainingExamples(
                    *map(np.concatenate, zip(doc_examples, standalone_examples))
                ),
                pace=1 - epoch / EPOCHS,
            )
    return model


def _train_step(
    model: ToxicityModel,
    adam: Adam,
    windows: Windows,
    examples: TrainingExamples,
    pace: float,
) -> None:
    """Run one gradient descent step on the batch's log loss, scaling the learning rates by ``pace``."""
    window_ids, counts, total_windows, labels = examples
    words, mask = windows.words_in(window_ids)
    codes, inverse = np.unique(words.ravel(), return_inverse=True)
    logits, cache = forward(
        model.network,
        windows.embed(model.vectors, codes)[inverse].reshape(*words.shape, -1),
        mask,
    )
    total_windows = np.repeat(total_windows, counts).astype(np.float32)
    logits = model.discounted(logits, total_windows)
    d_logits = np.repeat(
        (_document_probability(logits, counts) - labels) / len(labels), counts
    ) * sigmoid(logits)
    gradients, d_inputs = backward(model.network, cache, d_logits)
    adam.step(
        gradients | {"length": -d_logits @ _log_length(total_windows)},
        NETWORK_LEARNING_RATE * pace,
    )

    d_embeddings = np.stack(
        [
            np.bincount(inverse, column)
            for column in d_inputs.reshape(len(inverse), -1).T
        ],
        axis=1,
    )
    d_words, d_ngrams = np.hsplit(
        (EMBEDDING_LEARNING_RATE * pace * d_embeddings).astype(np.float32), 2
    )
    ngram_indices, ngram_counts = windows.grams_of(codes)
    np.subtract.at(model.vectors, windows.word_rows[codes], d_words)
    np.subtract.at(
        model.vectors, ngram_indices, np.repeat(d_ngrams, ngram_counts, axis=0)
    )


def _ngram_indices(vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    hashes, counts = hash_character_ngrams(vocabulary, NGRAM_LENGTHS)
    return HASH_BUCKETS + (hashes % HASH_BUCKETS).astype(np.int32), counts


def _compute_toxicity_priors(windows: Windows, is_toxic: np.ndarray) -> np.ndarray:
    """Score each embedding row's association with toxic documents from 0 to 1, as an initial value to guide attention.

    Uses the lower bound of the Wilson interval for the toxic fraction of the row's occurrences, so a rare word that
    merely co-occurs with an insult gets a low prior. Each word is counted once per document.
    """
    vocab_size = len(windows.word_rows)
    doc_indices, codes = np.divmod(
        distinct(group_indices(windows.word_counts) * vocab_size + windows.codes),
        vocab_size,
    )

    def count_by_bucket(doc_freqs: np.ndarray) -> np.ndarray:
        word_totals = np.bincount(windows.word_rows, doc_freqs, 2 * HASH_BUCKETS)
        return word_totals + np.bincount(
            windows.gram_rows,
            np.repeat(doc_freqs, windows.gram_counts),
            2 * HASH_BUCKETS,
        )

    n_toxic = count_by_bucket(np.bincount(codes, is_toxic[doc_indices]))
    n_total = count_by_bucket(np.bincount(codes))
    margin = INIT_Z_SCORE * np.sqrt(
        n_toxic * (n_total - n_toxic) / np.maximum(n_total, 1) + INIT_Z_SCORE**2 / 4
    )
    lower_bound = (n_toxic + INIT_Z_SCORE**2 / 2 - margin) / (n_total + INIT_Z_SCORE**2)
    base_rate = n_toxic.sum() / n_total.sum()
    return np.maximum(lower_bound - base_rate, 0) / max(1 - base_rate, 1e-9)


def _find_explicit_windows(
    windows: Windows, is_toxic: np.ndarray, priors: np.ndarray
) -> np.ndarray:
    """Return the windows of toxic documents that contain an explicitly toxic word, given each distinct word's prior."""
    prefix_counts = group_offsets(
        (priors >= EXPLICIT_TOXICITY_THRESHOLD * priors.max())[windows.codes]
    )
    ends = np.minimum(windows.starts + WINDOW_WORDS, windows.ends)
    return np.flatnonzero(
        is_toxic[windows.owners] & (prefix_counts[ends] > prefix_counts[windows.starts])
    )


def _log_length(total_windows: np.ndarray) -> np.ndarray:
    return np.log1p(total_windows / LENGTH_SCALE_WINDOWS)


def _masked_input_sums(inputs: np.ndarray, mask: np.ndarray) -> np.ndarray:
    return np.einsum("twf,tw->w", inputs, mask.astype(inputs.dtype))


def _document_probability(logits: np.ndarray, counts: np.ndarray) -> np.ndarray:
    return sigmoid(PRIOR_LOG_ODDS + group_sums(np.logaddexp(0, logits), counts))
