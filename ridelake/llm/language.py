"""Language identification using sparse multinomial logistic regression on character n-grams.

Texts are represented as TF-IDF vectors of hashed n-grams. The weights are trained with
FTRL-Proximal (McMahan et al., 2013), whose elastic-net penalty leaves most of them exactly zero.
Probabilities are calibrated by temperature scaling on a held-out set.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, lit, struct, when

from ridelake.llm.blocks import (
    BLOCK_BYTES,
    block_slices,
    flatten_bytes,
    offsets_to_parent_indices,
    run_starts,
)
from ridelake.llm.corpus import text_or_empty
from ridelake.llm.counters import count_cells
from ridelake.llm.sampling import SampleBound, sample_labelled_texts

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 3
_FEATURE_BITS = 18
NUM_FEATURES = 2**_FEATURE_BITS
_CALIBRATION_STRIDE = 5


@dataclass(frozen=True)
class FtrlSettings:
    """FTRL hyperparameters. Learning rate: ``alpha / (beta + sqrt(sum of squared gradients))``."""

    alpha: float = 2.0
    beta: float = 0.1
    l1: float = 0.02
    l2: float = 0.01
    epochs: int = 2


class SparseVectors(NamedTuple):
    """Sparse vectors in CSR layout: row ``i`` spans ``offsets[i]:offsets[i + 1]``."""

    features: np.ndarray
    values: np.ndarray
    offsets: np.ndarray

    def rows(self) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return a ``(features, values)`` pair for each row."""
        split_points = self.offsets[1:-1]
        return list(
            zip(
                np.split(self.features, split_points),
                np.split(self.values, split_points),
            )
        )


@dataclass(frozen=True)
class LanguageModel:
    """Language classifier. ``weights`` has a row per ``used`` feature and a column per language."""

    languages: list[str]
    idf: np.ndarray
    used: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return probabilities for a block of texts, with shape ``(n_texts, n_languages)``."""
        vectors = tf_idf(texts, self.idf)
        feature_to_row = np.full(NUM_FEATURES, -1, np.int32)
        feature_to_row[self.used] = np.arange(len(self.used))
        rows = feature_to_row[vectors.features]
        is_used = rows >= 0
        rows, values, text_ids = (
            rows[is_used],
            vectors.values[is_used],
            offsets_to_parent_indices(vectors.offsets)[is_used],
        )
        logits = [
            np.bincount(text_ids, weights[rows] * values, len(texts))
            for weights in self.weights.T
        ]
        return _softmax(np.stack(logits, axis=1) / self.temperature)


def count_ngrams(texts: pa.Array) -> SparseVectors:
    """Count the hashed n-grams of each text in a block, after lowercasing and space-padding."""
    padded = pc.binary_join_element_wise(
        "", pc.utf8_lower(texts.cast(pa.string())), "", " "
    )
    code_points = flatten_bytes(padded)[0].tobytes().decode().encode("utf-32-le")
    code_points = np.frombuffer(code_points, np.uint32)
    text_prefixes = np.arange(len(texts), dtype=np.uint32) << _FEATURE_BITS
    prefixes = np.repeat(text_prefixes, pc.utf8_length(padded).to_numpy())
    if len(texts) == 1:
        # A single text may be very long, so count it in chunks.
        chunk_starts = range(0, len(code_points), BLOCK_BYTES)
        keys = (
            _ngram_keys(code_points[start:], prefixes[start:], BLOCK_BYTES)
            for start in chunk_starts
        )
        totals = sum(
            np.bincount(chunk_keys, minlength=NUM_FEATURES) for chunk_keys in keys
        )
        keys, counts = np.flatnonzero(totals), totals[totals > 0]
    else:
        keys = np.sort(_ngram_keys(code_points, prefixes, len(code_points)))
        starts = run_starts(keys)
        keys, counts = keys[starts], np.diff(starts, append=len(keys))
    offsets = np.searchsorted(keys >> _FEATURE_BITS, np.arange(len(texts) + 1))
    return SparseVectors(keys % NUM_FEATURES, counts, offsets)


def _ngram_keys(
    code_points: np.ndarray, prefixes: np.ndarray, limit: int
) -> np.ndarray:
    """Return a ``text prefix | feature index`` key for each n-gram starting before ``limit``."""
    code_points = code_points[: limit + MAX_NGRAM_LENGTH]
    prefixes = prefixes[: limit + MAX_NGRAM_LENGTH]
    hashes = np.ones(len(code_points) + 1, np.uint32)
    keys = []
    for offset in range(MAX_NGRAM_LENGTH):
        hashes = (hashes[:-1] + code_points[offset:]) * 0x9E3779B1
        hashes = (hashes ^ (hashes >> 15)) * 0x85EBCA6B
        within_text = (prefixes[offset:] == prefixes[: len(hashes)])[:limit]
        keys.append(
            (prefixes[offset:] | (hashes >> (32 - _FEATURE_BITS)))[:limit][within_text]
        )
    return np.concatenate(keys)


def tf_idf(texts: pa.Array, idf: np.ndarray) -> SparseVectors:
    """Compute L2-normalised TF-IDF vectors with sublinear term frequency."""
    features, counts, offsets = count_ngrams(texts)
    values = (1 + np.log(counts)) * idf[features]
    text_ids = offsets_to_parent_indices(offsets)
    norms = np.sqrt(np.bincount(text_ids, values**2))
    return SparseVectors(
        features, (values / norms[text_ids]).astype(np.float32), offsets
    )


def train_language_model(
    labelled_docs: DataFrame,
    *,
    text_col: str = "text",
    label_col: str = "lang",
    bound: SampleBound = SampleBound(documents=6000),
    settings: FtrlSettings = FtrlSettings(),
) -> LanguageModel:
    """Train a language classifier on the rows with a non-null label.

    Document frequencies are computed over all labelled rows. Weights and temperature are fitted on
    a deduplicated, class-balanced sample limited by ``bound``. Null texts are treated as empty.
    If no rows are labelled, the model has no languages.
    """
    label = col(label_col).cast("string").alias("label")
    examples = labelled_docs.select(
        text_or_empty(text_col).alias("text"), label
    ).dropna(subset="label")
    doc_frequencies = count_cells(
        examples, lambda texts: count_ngrams(texts).features, NUM_FEATURES
    )
    idf = (1 + np.log((1 + examples.count()) / (1 + doc_frequencies))).astype(
        np.float32
    )

    sample = sample_labelled_texts(examples, bound, balanced=True)
    languages, labels = np.unique(sample["label"].to_numpy(), return_inverse=True)
    texts = sample["text"].combine_chunks()
    vectors = [
        row for block in block_slices(texts) for row in tf_idf(texts[block], idf).rows()
    ]
    holdout_mask = np.zeros(len(labels), bool)
    for class_id in range(len(languages)):
        class_indices = np.flatnonzero(labels == class_id)
        holdout_mask[class_indices[_CALIBRATION_STRIDE - 1 :: _CALIBRATION_STRIDE]] = (
            True
        )

    train_indices = np.flatnonzero(~holdout_mask)
    holdout_indices = np.flatnonzero(holdout_mask)
    weights = fit_ftrl(
        [vectors[i] for i in train_indices],
        labels[train_indices],
        len(languages),
        settings,
    )
    logits = np.array([vectors[i][1] @ weights[vectors[i][0]] for i in holdout_indices])
    temperature = (
        fit_temperature(logits, labels[holdout_indices])
        if len(holdout_indices)
        else 1.0
    )
    used_features = np.flatnonzero(weights.any(axis=1))
    return LanguageModel(
        languages.tolist(), idf, used_features, weights[used_features], temperature
    )


def fit_ftrl(
    vectors: list[tuple[np.ndarray, np.ndarray]],
    labels: np.ndarray,
    n_classes: int,
    settings: FtrlSettings,
) -> np.ndarray:
    """Fit softmax weights with FTRL-Proximal, updating only each example's active features."""
    z = np.zeros((NUM_FEATURES, n_classes), np.float32)
    grad_sq_sums = np.zeros((NUM_FEATURES, n_classes), np.float32)

    def compute_weights(z_rows: np.ndarray, grad_norms: np.ndarray) -> np.ndarray:
        thresholded = z_rows - np.clip(z_rows, -settings.l1, settings.l1)
        return -thresholded / (
            (settings.beta + grad_norms) / settings.alpha + settings.l2
        )

    for _ in range(settings.epochs):
        for (features, values), label in zip(vectors, labels):
            active_z = z.take(features, axis=0)
            active_sq_sums = grad_sq_sums.take(features, axis=0)
            grad_norms = np.sqrt(active_sq_sums)
            weights = compute_weights(active_z, grad_norms)
            error = _softmax(values @ weights)
            error[label] -= 1
            gradient = np.outer(values, error)
            grad_sq_sums[features] = active_sq_sums = active_sq_sums + gradient**2
            sigma = (np.sqrt(active_sq_sums) - grad_norms) / settings.alpha
            z[features] = active_z + gradient - sigma * weights
    return compute_weights(z, np.sqrt(grad_sq_sums))


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Grid-search the temperature between 0.05 and 20 that minimises log loss.

    The targets are smoothed as in Platt scaling, so that a perfectly classified sample does not
    make the model overconfident.
    """
    n_samples, n_classes = logits.shape
    targets = (n_samples * np.eye(n_classes)[labels] + 1) / (n_samples + n_classes)

    def log_loss(temperature: float) -> float:
        scaled = logits / temperature
        return -(
            targets * (scaled - np.logaddexp.reduce(scaled, axis=1, keepdims=True))
        ).sum()

    return float(min(np.geomspace(0.05, 20, 241), key=log_loss))


def identify_language(model: LanguageModel, text: Column | str) -> Column:
    """Return a struct of each full text's most likely ``lang`` and its probability, ``score``.

    Ties are broken alphabetically by language. Texts that are null or contain no letters get
    ``und`` with a score of 0, as do all texts if the model has no languages.
    """
    undetermined = struct(lit(UNDETERMINED).alias("lang"), lit(0.0).alias("score"))
    if not model.languages:
        return undetermined

    @arrow_udf("lang string, score double")
    def identify(texts: pa.Array) -> pa.Array:
        probs = np.vstack(
            [model.probabilities(texts[block]) for block in block_slices(texts)]
        )
        predictions = pa.array(model.languages).take(probs.argmax(axis=1))
        return pa.StructArray.from_arrays(
            [predictions, probs.max(axis=1)], ["lang", "score"]
        )

    text = text_or_empty(text)
    return when(text.rlike(r"\p{L}"), identify(text)).otherwise(undetermined)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)
