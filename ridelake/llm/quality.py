"""Document quality scoring with attention-based multiple-instance learning.

A document is a bag of passages, and only the bag has a label. Each passage is encoded, gated
attention (Ilse et al., 2018) weights the passages in a bag, and a logistic output layer scores
their weighted mean. This lets the model learn which passages determine a document's label.
"""

import string
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col

from ridelake.llm.blocks import (
    Words,
    block_slices,
    flatten_bytes,
    ngram_hashes,
    lengths_to_offsets,
    offsets_to_parent_indices,
    release_memory,
    run_starts,
)
from ridelake.llm.corpus import text_or_empty
from ridelake.llm.sampling import SampleBound, sample_labelled_texts

PASSAGE_BYTES = 256

_BYTE_GROUPS = [
    *(
        group.encode()
        for group in (string.ascii_lowercase, string.ascii_uppercase, string.digits)
    ),
    *(char.encode() for char in " \n" + string.punctuation),
    bytes(range(0x80, 0xC0)),
    bytes(range(0xC0, 0x100)),
]
_NUM_BYTE_CLASSES = len(_BYTE_GROUPS) + 1
_BYTE_TO_CLASS = {
    byte: class_id for class_id, group in enumerate(_BYTE_GROUPS, 1) for byte in group
}
_BYTE_CLASS_LOOKUP = np.array([_BYTE_TO_CLASS.get(byte, 0) for byte in range(256)])
_NUM_WORD_LENGTH_BINS = 14
_NUM_WORD_BUCKETS = 64
_NUM_REPETITION_CLASSES = 3
NUM_FEATURES = (
    _NUM_BYTE_CLASSES
    + _NUM_WORD_LENGTH_BINS
    + _NUM_WORD_BUCKETS
    + _NUM_REPETITION_CLASSES
    + 1
)


class Bags(NamedTuple):
    """A feature matrix with one row per passage, and each document's row offset into it."""

    features: np.ndarray
    offsets: np.ndarray

    def take(self, doc_indices: np.ndarray) -> "Bags":
        """Return the bags at the given document indices."""
        rows = [np.arange(self.offsets[i], self.offsets[i + 1]) for i in doc_indices]
        return Bags(
            self.features[np.concatenate(rows)],
            lengths_to_offsets([len(r) for r in rows]),
        )


def build_passage_bags(texts: pa.Array) -> Bags:
    """Split each text evenly into passages of at most ``PASSAGE_BYTES`` and extract features.

    The features are the passage's size and its normalised histograms of byte classes, word lengths,
    word hash buckets and repetition classes. An empty text produces one empty passage.
    """
    words = Words(pc.ascii_lower(texts))
    data = flatten_bytes(texts)[0]
    text_sizes = np.diff(words.offsets)
    passage_counts = np.maximum(-(-text_sizes // PASSAGE_BYTES), 1)
    offsets = lengths_to_offsets(passage_counts)
    bag_ids = offsets_to_parent_indices(offsets)
    starts = (
        words.offsets[bag_ids]
        + (np.arange(len(bag_ids)) - offsets[bag_ids])
        * text_sizes[bag_ids]
        // passage_counts[bag_ids]
    )
    bounds = np.append(starts, len(data))
    byte_to_passage = offsets_to_parent_indices(bounds)
    word_to_passage = byte_to_passage[words.starts]
    hashes = words.hashes()

    def build_histograms(
        passage_ids: np.ndarray, bin_ids: np.ndarray, num_bins: int
    ) -> np.ndarray:
        counts = np.bincount(
            passage_ids * num_bins + bin_ids, minlength=len(bag_ids) * num_bins
        ).reshape(-1, num_bins)
        return counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)

    length_bins = np.minimum(words.ends - words.starts, _NUM_WORD_LENGTH_BINS) - 1
    features = [
        build_histograms(
            byte_to_passage, _BYTE_CLASS_LOOKUP.take(data), _NUM_BYTE_CLASSES
        ),
        build_histograms(word_to_passage, length_bins, _NUM_WORD_LENGTH_BINS),
        build_histograms(
            word_to_passage,
            (hashes % _NUM_WORD_BUCKETS).astype(np.int64),
            _NUM_WORD_BUCKETS,
        ),
        build_histograms(
            word_to_passage,
            _classify_repetitions(hashes, words.firsts),
            _NUM_REPETITION_CLASSES,
        ),
        np.diff(bounds)[:, None] / PASSAGE_BYTES,
    ]
    return Bags(np.sqrt(np.hstack(features, dtype=np.float32)), offsets)


def _classify_repetitions(hashes: np.ndarray, doc_offsets: np.ndarray) -> np.ndarray:
    """Label words: 2 if equal to the previous word, 1 if ending a bigram seen in the text, else 0."""
    doc_indices = offsets_to_parent_indices(doc_offsets)
    bigram_ends = np.flatnonzero(doc_indices[1:] == doc_indices[:-1]) + 1
    bigram_keys = ngram_hashes(hashes, 2)[bigram_ends - 1] + doc_indices[
        bigram_ends
    ].astype(np.uint64)
    order = np.argsort(bigram_keys)
    classes = np.zeros(len(hashes), np.int64)
    classes[bigram_ends] = 1
    classes[np.minimum.reduceat(bigram_ends[order], run_starts(bigram_keys[order]))] = 0
    classes[bigram_ends[hashes[bigram_ends] == hashes[bigram_ends - 1]]] = 2
    return classes


class _Activations(NamedTuple):
    encoded: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    scores: np.ndarray


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


@dataclass(frozen=True)
class QualityModel:
    """Weights for the passage encoder, gated attention and output layer."""

    weights: dict[str, np.ndarray]

    @classmethod
    def untrained(
        cls, rng: np.random.Generator, hidden_size: int = 32
    ) -> "QualityModel":
        """Create a model with a randomly initialised encoder. It scores every input 0.5."""
        shapes = {
            "encoder": (NUM_FEATURES, hidden_size),
            "content": (hidden_size, 16),
            "gate": (hidden_size, 16),
        }
        random_weights = {
            name: rng.normal(0, shape[0] ** -0.5, shape)
            for name, shape in shapes.items()
        }
        sizes = {
            "encoder_bias": hidden_size,
            "attention": 16,
            "output": hidden_size,
            "output_bias": 1,
        }
        return cls(
            random_weights | {name: np.zeros(size) for name, size in sizes.items()}
        )

    def forward(self, bags: Bags) -> _Activations:
        """Run the forward pass and return all activations, including the score for each bag."""
        weights = self.weights
        starts = bags.offsets[:-1]
        bag_ids = offsets_to_parent_indices(bags.offsets)
        encoded = np.tanh(bags.features @ weights["encoder"] + weights["encoder_bias"])
        content = np.tanh(encoded @ weights["content"])
        gate = _sigmoid(encoded @ weights["gate"])
        energy = (content * gate) @ weights["attention"]
        attention = np.exp(energy - np.maximum.reduceat(energy, starts)[bag_ids])
        attention /= np.add.reduceat(attention, starts)[bag_ids]
        pooled = np.add.reduceat(attention[:, None] * encoded, starts)
        scores = _sigmoid(pooled @ weights["output"] + weights["output_bias"])
        return _Activations(encoded, content, gate, attention, pooled, scores)

    def gradients(self, bags: Bags, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Return the gradient of the mean log loss with respect to each weight array."""
        weights = self.weights
        bag_ids = offsets_to_parent_indices(bags.offsets)
        encoded, content, gate, attention, pooled, scores = self.forward(bags)
        d_logit = (scores - labels) / len(labels)
        d_energy = (
            attention
            * d_logit[bag_ids]
            * ((encoded - pooled[bag_ids]) @ weights["output"])
        )
        d_gated = np.outer(d_energy, weights["attention"])
        d_content = d_gated * gate * (1 - content**2)
        d_gate = d_gated * content * gate * (1 - gate)
        d_encoder = (1 - encoded**2) * (
            np.outer(attention * d_logit[bag_ids], weights["output"])
            + d_content @ weights["content"].T
            + d_gate @ weights["gate"].T
        )
        return {
            "encoder": bags.features.T @ d_encoder,
            "encoder_bias": d_encoder.sum(axis=0),
            "content": encoded.T @ d_content,
            "gate": encoded.T @ d_gate,
            "attention": (content * gate).T @ d_energy,
            "output": pooled.T @ d_logit,
            "output_bias": d_logit.sum(keepdims=True),
        }


def train_quality_model(
    labelled_df: DataFrame,
    *,
    text_col: str = "text",
    label_col: str = "quality",
    bound: SampleBound = SampleBound(),
    steps: int = 800,
    seed: int = 0,
) -> QualityModel:
    """Train a model on a sample of texts labelled 1 (good) or 0, limited in size by ``bound``.

    Rows with a null label are ignored, null texts are treated as empty, and duplicates are dropped.
    If there are no labelled rows, the model scores every text 0.5.
    """
    label = (col(label_col).cast("double") > 0).cast("double")
    training_df = labelled_df.select(
        text_or_empty(text_col).alias("text"), label.alias("label")
    )
    sample = sample_labelled_texts(training_df, bound)
    rng = np.random.default_rng(seed)
    model = QualityModel.untrained(rng)
    if sample.num_rows:
        _optimize_with_adam(
            model,
            _build_sample_bags(sample["text"]),
            sample["label"].to_numpy(),
            steps,
            rng,
        )
    del sample
    release_memory()
    return model


def _build_sample_bags(texts: pa.ChunkedArray) -> Bags:
    """Build bags for the whole sample, storing the features as float16."""
    features, passage_counts = [], []
    for block_slice in block_slices(texts):
        bags = build_passage_bags(texts[block_slice].combine_chunks())
        features.append(bags.features.astype(np.float16))
        passage_counts.append(np.diff(bags.offsets))
    return Bags(np.vstack(features), lengths_to_offsets(np.concatenate(passage_counts)))


def _optimize_with_adam(
    model: QualityModel,
    bags: Bags,
    labels: np.ndarray,
    steps: int,
    rng: np.random.Generator,
) -> None:
    """Train in place with AdamW on batches of 64 bags, decaying the learning rate linearly to 0."""
    first_moment = dict.fromkeys(model.weights, 0.0)
    second_moment = dict.fromkeys(model.weights, 0.0)
    for step in range(1, steps + 1):
        batch = rng.integers(len(labels), size=64)
        learning_rate = 0.02 * (1 - (step - 1) / steps)
        for name, gradient in model.gradients(bags.take(batch), labels[batch]).items():
            first_moment[name] = 0.9 * first_moment[name] + 0.1 * gradient
            second_moment[name] = 0.999 * second_moment[name] + 0.001 * gradient**2
            denominator = np.sqrt(second_moment[name] / (1 - 0.999**step)) + 1e-8
            update = first_moment[name] / (1 - 0.9**step) / denominator
            model.weights[name] -= learning_rate * (update + 0.05 * model.weights[name])


def assess_quality(model: QualityModel, text: Column | str) -> Column:
    """Score each text over all its passages and return a struct column. Nulls score as empty text.

    ``score`` is the probability of label 1, ``n_passages`` is the passage count, and
    ``key_passage`` is the zero-based index of the highest-attention passage (the first on ties).
    """
    field_names = ["score", "n_passages", "key_passage"]

    def assess_block(texts: pa.Array) -> pa.Array:
        bags = build_passage_bags(texts)
        activations = model.forward(bags)
        starts = bags.offsets[:-1]
        key_passages = (
            np.lexsort(
                (-activations.attention, offsets_to_parent_indices(bags.offsets))
            )[starts]
            - starts
        )
        return pa.StructArray.from_arrays(
            [activations.scores, np.diff(bags.offsets), key_passages], field_names
        )

    @arrow_udf("score double, n_passages long, key_passage long")
    def assess(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [assess_block(texts[block_slice]) for block_slice in block_slices(texts)]
        )

    return assess(text_or_empty(text))
