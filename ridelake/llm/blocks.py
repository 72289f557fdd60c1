"""Utilities for processing text within a task in small blocks backed by NumPy arrays.

A block holds about a megabyte of complete texts, or a single longer text. Task memory usage
therefore scales with the longest document rather than with the partition size.
"""

import ctypes
import os
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cached_property
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

BLOCK_BYTES = 2**20
BLOCK_ROWS = 4096

NOT_SPACE = np.array([not bytes([byte]).isspace() for byte in range(256)])


def block_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield slices that split an array of texts into blocks."""
    offsets = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())
    start = 0
    while start < len(texts):
        max_end = (
            int(np.searchsorted(offsets, offsets[start] + BLOCK_BYTES, "right")) - 1
        )
        end = min(max(max_end, start + 1), start + BLOCK_ROWS)
        yield slice(start, end)
        start = end


def map_blocks(
    df: DataFrame,
    kernel: Callable[[Iterator[pa.RecordBatch]], Iterable[Sequence]],
    schema: str,
) -> DataFrame:
    """Apply a kernel that yields column lists to each partition's blocks, sized by ``text``."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        blocks = (
            batch[rows] for batch in batches for rows in block_slices(batch["text"])
        )
        for columns in kernel(blocks):
            yield pa.record_batch(list(columns), schema=arrow_schema)
        release_memory()

    return df.mapInArrow(process_partition, schema)


def map_documents(
    df: DataFrame, kernel: Callable[..., Iterable[tuple]], schema: str
) -> DataFrame:
    """Like ``map_blocks``, for a kernel that takes the values of one row and yields rows."""

    def process_blocks(blocks: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        for block in blocks:
            documents = zip(*(column.to_pylist() for column in block.columns))
            rows = (row for document in documents for row in kernel(*document))
            while chunk := list(islice(rows, BLOCK_ROWS)):
                yield [list(column) for column in zip(*chunk)]

    return map_blocks(df, process_blocks, schema)


def release_memory() -> None:
    """Return freed memory to the OS so that idle workers do not starve the next job."""
    pa.default_memory_pool().release_unused()
    if os.name == "posix" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the parent item for each flattened element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return np.flatnonzero(is_run_start)


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order, several times faster than ``np.unique``."""
    values = np.sort(values)
    return values[run_starts(values)]


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all values and their offsets, treating nulls as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def slice_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split an array into binary values at the given byte offsets without copying the data."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to 64-bit values."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def ngram_hashes(hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Compute a 64-bit hash for each window of ``ngram_size`` consecutive hashes."""
    num_ngrams = max(len(hashes) - ngram_size + 1, 0)
    combined = np.zeros(num_ngrams, np.uint64)
    for offset in range(ngram_size):
        combined *= 0x9E3779B97F4A7C15
        combined += hashes[offset : offset + num_ngrams]
    return mix64(combined)


class Words:
    """A tokenized block, where a word is a maximal run of the bytes flagged in ``word_bytes``.

    ``starts`` and ``ends`` are byte offsets into ``data``. Text ``i`` begins at ``offsets[i]``,
    and its word indices range from ``firsts[i]`` to ``firsts[i + 1]`` (exclusive).
    """

    def __init__(self, texts: pa.Array, word_bytes: np.ndarray = NOT_SPACE):
        self.data, self.offsets = flatten_bytes(texts)
        self._inside = word_bytes.take(self.data)
        continues_word = np.zeros(len(self.data) + 1, bool)
        continues_word[1:-1] = self._inside[:-1] & self._inside[1:]
        continues_word[self.offsets] = False
        self.starts = np.flatnonzero(self._inside & ~continues_word[:-1])
        self.ends = np.flatnonzero(self._inside & ~continues_word[1:]) + 1
        self.firsts = np.searchsorted(self.starts, self.offsets)

    @cached_property
    def _encoded(self) -> pa.DictionaryArray:
        words = slice_bytes(
            self.data[self._inside], lengths_to_offsets(self.ends - self.starts)
        )
        return words.dictionary_encode()

    def ids(self) -> np.ndarray:
        """Return the ``vocabulary`` index of each word."""
        return self._encoded.indices.to_numpy()

    def vocabulary(self) -> np.ndarray:
        """Return the distinct words in the block as ``bytes``."""
        return self._encoded.dictionary.to_numpy(zero_copy_only=False)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across blocks."""
        return np.fromiter(map(xxhash.xxh3_64_intdigest, self.vocabulary()), np.uint64)[
            self.ids()
        ]


def apply_edits(text: str, edits: Iterable[tuple[int, int, str]]) -> str:
    """Apply ``(start, end, replacement)`` edits. Overlaps merge and use the first replacement."""
    parts, cursor = [], 0
    for start, end, replacement in sorted(edits, key=lambda edit: (edit[0], -edit[1])):
        if start >= cursor:
            parts += [text[cursor:start], replacement]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def without_spans(text: str, spans: Iterable[tuple[int, int]]) -> str:
    """Return the text with the given spans removed."""
    return apply_edits(text, [(start, end, "") for start, end in spans])
