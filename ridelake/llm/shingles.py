"""Word shingle sets and prefix filters under multiple global orderings.

Two sets with a Jaccard similarity of ``t`` share at least one of their first
``size - ceil(t * size) + 1`` shingles, provided all sets use the same ordering. Every ordering here
puts shingles that are frequent in the corpus last; they differ in how they sort the rest.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from ridelake.llm.blocks import (
    Words,
    distinct,
    ngram_hashes,
    map_blocks,
    lengths_to_offsets,
    mix64,
)
from ridelake.llm.counters import count_cells

PARITY_WORDS = 16

_LENGTH_BITS = 6
_HASH_BITS = 64 - _LENGTH_BITS


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle size (``words``) and minimum Jaccard similarity (``threshold``) for a match."""

    words: int = 5
    threshold: float = 0.8

    def __post_init__(self):
        if self.words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                f"words must be positive and the threshold in (0, 1]: {self}"
            )

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold as an integer ratio, to avoid rounding errors in comparisons."""
        return Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()

    def prefix_lengths(self, sizes: list[int]) -> list[int]:
        """Return, for each set size, the length of the prefix that any matching set must overlap."""
        numerator, denominator = self.ratio
        return [size * (denominator - numerator) // denominator + 1 for size in sizes]

    def shingles(self, text: str) -> set[tuple[bytes, ...]]:
        """Return the text's shingles as unhashed word tuples."""
        words = text.encode().lower().split()
        shingle_size = min(self.words, len(words))
        return set(zip(*(words[shift:] for shift in range(shingle_size))))


def token_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return each text's shingles as sorted 64-bit tokens.

    A token's high bits store the inverted byte length of its shingle, so long shingles, which texts
    rarely share by chance, sort first.
    """
    words = Words(pc.ascii_lower(texts))
    hashes = words.hashes()
    byte_offsets = lengths_to_offsets(words.ends - words.starts)
    inverted_lengths = np.maximum(
        2**_LENGTH_BITS
        - 1
        - (byte_offsets[shingle_size:] - byte_offsets[:-shingle_size]),
        0,
    )
    tokens = (
        inverted_lengths.astype(np.uint64) << _HASH_BITS
        | ngram_hashes(hashes, shingle_size) >> _LENGTH_BITS
    )
    return [
        (
            distinct(tokens[start : end - shingle_size + 1])
            if end - start >= shingle_size
            else ngram_hashes(hashes[start:end], max(end - start, 1))
        )
        for start, end in zip(words.firsts.tolist(), words.firsts[1:].tolist())
    ]


@dataclass(frozen=True)
class GlobalOrders:
    """Global token orderings. ``tiers`` holds the shingle frequency tier of each hash bucket."""

    tiers: np.ndarray

    def prefix(self, tokens: np.ndarray, length: int, order_index: int) -> np.ndarray:
        """Return a sorted set's prefix, ranked by tier, then by value (ordering 0) or by hash."""
        if order_index:
            tokens = tokens[np.argsort(mix64(tokens + order_index))]
        return tokens[
            np.argsort(self.tiers[tokens % len(self.tiers)], kind="stable")[:length]
        ]


def learn_orders(
    texts_df: DataFrame, similarity: SimilarityConfig, num_buckets: int
) -> GlobalOrders:
    """Count shingles in ``num_buckets`` hash buckets and tier the unusually frequent buckets.

    The counts only affect the number of candidate pairs. The matches are the same for any tiers.
    """

    def hash_to_buckets(block: pa.Array) -> np.ndarray:
        return (
            np.concatenate(token_sets(block, similarity.words)) % num_buckets
        ).astype(np.int64)

    counts = count_cells(texts_df, hash_to_buckets, num_buckets)
    median_count = np.median(counts)
    excess = np.maximum(counts - median_count, 0).astype(np.float32) / (
        2 + 3 * np.sqrt(median_count)
    )
    return GlobalOrders(np.log2(1 + excess).astype(np.uint8))


def compute_primary_prefixes(
    texts_df: DataFrame, similarity: SimilarityConfig, orders: GlobalOrders
) -> DataFrame:
    """Return the ``size``, ``digest`` and ordering-0 ``prefix`` of each document's shingle set."""

    def compute_signatures(blocks: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for block in blocks:
            shingle_sets = token_sets(block["text"], similarity.words)
            sizes = [len(tokens) for tokens in shingle_sets]
            digests = [hashlib.sha256(tokens).digest() for tokens in shingle_sets]
            lengths = similarity.prefix_lengths(sizes)
            prefixes = [
                orders.prefix(*args, 0).view(np.int64)
                for args in zip(shingle_sets, lengths)
            ]
            yield [block["doc_id"], sizes, digests, prefixes]

    return map_blocks(
        texts_df,
        compute_signatures,
        "doc_id long, size long, digest binary, prefix array<long>",
    )


def with_secondary_prefixes(
    texts_df: DataFrame,
    similarity: SimilarityConfig,
    orders: GlobalOrders,
    num_orders: int,
) -> DataFrame:
    """Add ``prefixes`` for orderings 1 to ``num_orders`` and a ``parity`` bitmap to each text.

    Tokens are truncated to 32 bits, which can cause false positives but never false negatives.
    Each shingle flips one parity bit, so the Hamming distance between two bitmaps is a lower bound
    on the number of shingles in which the sets differ.
    """

    def compute_prefixes(tokens: np.ndarray, length: int) -> list[np.ndarray]:
        return [
            orders.prefix(tokens, length, i + 1).astype(np.int32)
            for i in range(num_orders)
        ]

    def compute_parity(tokens: np.ndarray) -> np.ndarray:
        num_bits = 64 * PARITY_WORDS
        flip_counts = np.bincount(
            (tokens % num_bits).astype(np.int64), minlength=num_bits
        )
        return np.packbits(flip_counts % 2).view(np.int64)

    def compute_signatures(blocks: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for block in blocks:
            shingle_sets = token_sets(block["text"], similarity.words)
            lengths = similarity.prefix_lengths(
                [len(tokens) for tokens in shingle_sets]
            )
            filter_columns = list(map(compute_prefixes, shingle_sets, lengths)), list(
                map(compute_parity, shingle_sets)
            )
            yield [block["doc_id"], block["text"], *filter_columns]

    schema = "doc_id long, text string, prefixes array<array<int>>, parity array<long>"
    return map_blocks(texts_df, compute_signatures, schema)
