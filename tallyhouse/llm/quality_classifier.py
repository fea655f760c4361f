"""Document quality classifier using attention-based multiple-instance learning (Ilse et al., 2018).

Each document is a bag of passages, labelled only at the bag level. Passages are encoded, the encodings are pooled with
gated attention, and the pooled vector is scored. Attention is learned jointly with the rest of the model, so a single
informative passage can determine the score of a long document.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallyhouse.llm.arrays import (
    to_list_array,
    group_offsets,
    group_sums,
    group_indices,
    concat_ranges,
)
from tallyhouse.llm.batches import Columns, map_texts, slice_batches
from tallyhouse.llm.training import (
    Adam,
    SampleLimits,
    Weights,
    sample_labelled_documents,
    random_weights,
    sigmoid,
)
from tallyhouse.llm.words import Words, word_buckets

MAX_PASSAGE_WORDS = 64
WORD_BUCKETS = 128
MAX_WORD_LENGTH = 16

ENCODING_SIZE = 32
ATTENTION_SIZE = 16

TRAINING_STEPS = 800
BATCH_SIZE = 64
LEARNING_RATE = 0.01
WEIGHT_DECAY = 0.05


class PassageBags(NamedTuple):
    """Passage features for a batch of documents, and the passage count per document (always at least one)."""

    features: np.ndarray
    counts: np.ndarray


class ForwardCache(NamedTuple):
    """Activations cached by the forward pass for backpropagation."""

    encodings: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray


@dataclass
class QualityModel:
    """Network weights (about 60 kB) and the feature means used to centre inputs."""

    weights: Weights
    centre: np.ndarray

    def score(self, texts: pa.Array) -> Columns:
        """Return each text's probability of label 1 and the attention weights of its passages."""
        features, counts = extract_passage_features(texts)
        logits, cache = forward(
            self.weights, PassageBags(features - self.centre, counts)
        )
        return sigmoid(logits.astype(np.float64)), to_list_array(
            cache.attention, counts
        )


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    sample_limits: SampleLimits = SampleLimits(),
    seed: int = 0,
) -> QualityModel:
    """Train on a sample, capped by ``sample_limits``, of the documents whose doc_id has a 0 or 1 in ``labels``.

    If there are no labelled documents, the model scores every input as 0.5.
    """
    return train_quality_model(
        *sample_labelled_documents(documents, labels, label_col, sample_limits), seed
    )


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Return doc_id, a ``score`` from 0 to 1 and per-passage ``attention`` for each row, including duplicates.

    A null or empty text is scored as a single empty passage. Texts are never truncated, and identical passages in a
    text get equal attention. Empty input gives empty output, and other columns are ignored.
    """
    return map_texts(
        documents, col("doc_id"), model.score, "score double, attention array<float>"
    )


def extract_passage_features(texts: pa.Array) -> PassageBags:
    """Split each full text evenly into passages of at most ``MAX_PASSAGE_WORDS`` words and extract their features.

    The features are histograms of bytes, hashed words and word lengths, plus passage length and word repetition rates.
    """
    words = Words(texts)
    counts = np.maximum(1, -(-words.counts // MAX_PASSAGE_WORDS))
    num_passages = int(counts.sum())
    text_ids = group_indices(words.counts)
    passage_ids = (
        group_offsets(counts)[text_ids]
        + concat_ranges(0, words.counts) * counts[text_ids] // words.counts[text_ids]
    )
    word_lengths = words.ends - words.starts
    passage_sizes = np.bincount(passage_ids, minlength=num_passages)

    def sqrt_histogram(
        row_ids: np.ndarray, bin_ids: np.ndarray, num_bins: int
    ) -> np.ndarray:
        histogram = (
            np.bincount(row_ids * num_bins + bin_ids, minlength=num_passages * num_bins)
            .reshape(num_passages, num_bins)
            .astype(np.float32)
        )
        return np.sqrt(histogram / np.maximum(histogram.sum(axis=1, keepdims=True), 1))

    def adjacent_repeat_rate(keys: np.ndarray) -> np.ndarray:
        return np.bincount(
            passage_ids[1:][keys[1:] == keys[:-1]], minlength=num_passages
        ) / np.maximum(passage_sizes, 1)

    passage_word_keys = passage_ids * len(words.vocabulary) + words.codes
    features = [
        sqrt_histogram(
            np.repeat(passage_ids, word_lengths),
            words.data[concat_ranges(words.starts, word_lengths)],
            256,
        ),
        sqrt_histogram(
            passage_ids,
            word_buckets(words.vocabulary, WORD_BUCKETS)[words.codes],
            WORD_BUCKETS,
        ),
        sqrt_histogram(
            passage_ids, np.minimum(word_lengths, MAX_WORD_LENGTH) - 1, MAX_WORD_LENGTH
        ),
        np.stack(
            [
                passage_sizes / MAX_PASSAGE_WORDS,
                adjacent_repeat_rate(passage_word_keys),
                adjacent_repeat_rate(np.sort(passage_word_keys)),
            ],
            axis=1,
        ),
    ]
    return PassageBags(np.hstack(features, dtype=np.float32), counts)


def train_quality_model(
    texts: pa.Array, labels: np.ndarray, seed: int = 0
) -> QualityModel:
    """Train a model on in-memory texts; see ``fit_quality_model``."""
    rng = np.random.default_rng(seed)
    chunks = [
        extract_passage_features(batch["text"])
        for batch in slice_batches([pa.record_batch({"text": texts})])
    ] or [extract_passage_features(texts)]
    features, counts = map(np.concatenate, zip(*chunks))
    del chunks
    feature_means = features.sum(axis=0) / max(len(features), 1)
    features -= feature_means

    weights = init_weights(rng, features.shape[1])
    optimizer = Adam(weights, WEIGHT_DECAY)
    offsets = group_offsets(counts)
    for step in range(TRAINING_STEPS if len(labels) else 0):
        batch_indices = rng.integers(len(labels), size=BATCH_SIZE)
        bags = PassageBags(
            features[concat_ranges(offsets[batch_indices], counts[batch_indices])],
            counts[batch_indices],
        )
        logits, cache = forward(weights, bags)
        d_logits = (sigmoid(logits) - labels[batch_indices]) / len(batch_indices)
        optimizer.step(
            backward(weights, bags, cache, d_logits),
            LEARNING_RATE * (1 - step / TRAINING_STEPS),
        )
    return QualityModel(weights, feature_means)


def init_weights(rng: np.random.Generator, num_features: int) -> Weights:
    return {
        "encoder": random_weights(rng, ENCODING_SIZE, num_features),
        "encoder_bias": np.zeros(ENCODING_SIZE, np.float32),
        "content": random_weights(rng, ATTENTION_SIZE, ENCODING_SIZE),
        "gate": random_weights(rng, ATTENTION_SIZE, ENCODING_SIZE),
        "query": random_weights(rng, ATTENTION_SIZE),
        "output": np.zeros(ENCODING_SIZE, np.float32),
        "bias": np.zeros(1, np.float32),
    }


def forward(weights: Weights, bags: PassageBags) -> tuple[np.ndarray, ForwardCache]:
    """Return the logit of each bag and the activations needed by ``backward``."""
    bag_ids = group_indices(bags.counts)
    encodings = np.tanh(bags.features @ weights["encoder"].T + weights["encoder_bias"])
    content = np.tanh(encodings @ weights["content"].T)
    gate = sigmoid(encodings @ weights["gate"].T)
    energy = (content * gate) @ weights["query"]
    attention = np.exp(
        energy - np.maximum.reduceat(energy, group_offsets(bags.counts)[:-1])[bag_ids]
    )
    attention /= group_sums(attention, bags.counts)[bag_ids]
    pooled = group_sums(attention[:, None] * encodings, bags.counts)
    return pooled @ weights["output"] + weights["bias"], ForwardCache(
        encodings, content, gate, attention, pooled
    )


def backward(
    weights: Weights, bags: PassageBags, cache: ForwardCache, d_logits: np.ndarray
) -> Weights:
    """Backpropagate ``d_logits`` and return the weight gradients."""
    encodings, content, gate, attention, pooled = cache
    bag_ids = group_indices(bags.counts)
    d_weighted = attention * d_logits[bag_ids]
    d_energy = d_weighted * ((encodings - pooled[bag_ids]) @ weights["output"])
    d_gated = np.outer(d_energy, weights["query"])
    d_content = d_gated * gate * (1 - content**2)
    d_gate = d_gated * content * gate * (1 - gate)
    d_encodings = (
        np.outer(d_weighted, weights["output"])
        + d_content @ weights["content"]
        + d_gate @ weights["gate"]
    )
    d_encodings *= 1 - encodings**2
    return {
        "encoder": d_encodings.T @ bags.features,
        "encoder_bias": d_encodings.sum(axis=0),
        "content": d_content.T @ encodings,
        "gate": d_gate.T @ encodings,
        "query": d_energy @ (content * gate),
        "output": d_logits @ pooled,
        "bias": d_logits.sum(keepdims=True),
    }
