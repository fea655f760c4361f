"""Shared classifier training utilities: the held-out fold, a bounded training sample and an optimiser."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, octet_length, xxhash64

from tallyhouse.llm.arrays import distinct, rolling_hashes
from tallyhouse.llm.rows import deduplicate_labels, text_or_empty
from tallyhouse.sources.scratch import materialize, scratch_scope

Weights = dict[str, np.ndarray]


@dataclass(frozen=True)
class SampleLimits:
    """Upper limits on a training sample: documents per label and total bytes of text.

    With ``thin_copies``, near-duplicate texts are also removed from the sample; see ``deduplicate_sample``.
    """

    documents_per_label: int = 3000
    text_bytes: int = 24 << 20
    thin_copies: bool = True


def sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, label_col: str, limits: SampleLimits
) -> tuple[pa.Array, np.ndarray]:
    """Sample full texts and their 0/1 labels in order of id hash, so the result is independent of partitioning.

    Labels other than 0 and 1 and labels of unknown documents are ignored. Duplicate ids are reduced to one row
    with the maximum label and the maximum text.
    """
    spark = documents.sparkSession
    sort_keys = [xxhash64("doc_id"), "doc_id"]
    with scratch_scope():
        matched = materialize(
            deduplicate_labels(labels, label_col).join(
                documents.select("doc_id").distinct(), "doc_id"
            )
        )
        negatives, positives = (
            matched.filter(matched.label == x)
            .orderBy(*sort_keys)
            .limit(limits.documents_per_label)
            for x in (0, 1)
        )
        candidates = documents.select("doc_id", text_or_empty()).join(
            broadcast(negatives.union(positives)), "doc_id"
        )
        candidates = materialize(
            candidates.groupBy("doc_id", "label").agg(F.max("text").alias("text"))
        )

        selected_ids, remaining_bytes = [], limits.text_bytes
        for _, doc_id, size in sorted(
            candidates.select(*sort_keys, octet_length("text")).collect()
        ):
            if size <= remaining_bytes:
                selected_ids.append(doc_id)
                remaining_bytes -= size
        positions = pa.table(
            {
                "doc_id": np.array(selected_ids, np.int64),
                "place": np.arange(len(selected_ids)),
            }
        )
        sample = (
            candidates.join(broadcast(spark.createDataFrame(positions)), "doc_id")
            .toArrow()
            .sort_by("place")
        )
    if limits.thin_copies:
        sample = sample.take(deduplicate_sample(sample))
    return sample["text"].combine_chunks(), sample["label"].to_numpy().astype(
        np.float32
    )


def deduplicate_sample(sample: pa.Table) -> np.ndarray:
    """Return the index of the first row for each label and MinHash signature (the two smallest word trigram hashes).

    Duplicates of a text would otherwise inflate the evidence for each of its words.
    """
    first_indices = {}
    for index, (text, label) in enumerate(
        zip(sample["text"], sample["label"].to_pylist())
    ):
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, text.as_py().encode().split()), np.uint64
        )
        first_indices.setdefault(
            (label, *distinct(rolling_hashes(hashes, min(3, len(hashes))))[:2]), index
        )
    return np.fromiter(first_indices.values(), np.int64)


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def random_weights(rng: np.random.Generator, *shape: int) -> np.ndarray:
    """Return random initial weights for a layer, scaled by its fan-in (the size of the last axis)."""
    return (rng.standard_normal(shape) / np.sqrt(shape[-1])).astype(np.float32)


class Adam:
    """Adam with decoupled weight decay (Loshchilov and Hutter, 2019). Updates the weights in place."""

    def __init__(self, weights: Weights, decay: float) -> None:
        self._weights = weights
        self._decay = decay
        self._steps = 0
        self._mean = {name: np.zeros_like(values) for name, values in weights.items()}
        self._square = {name: np.zeros_like(values) for name, values in weights.items()}

    def step(self, gradients: Weights, learning_rate: float) -> None:
        self._steps += 1
        for name, gradient in gradients.items():
            self._mean[name] += 0.1 * (gradient - self._mean[name])
            self._square[name] += 0.001 * (gradient**2 - self._square[name])
            mean = self._mean[name] / (1 - 0.9**self._steps)
            rms = np.sqrt(self._square[name] / (1 - 0.999**self._steps))
            self._weights[name] -= learning_rate * (
                mean / (rms + 1e-8) + self._decay * self._weights[name]
            )
