"""Corpus-wide deduplication of multi-line blocks using content-defined chunking.

Each non-blank line is hashed, and a rolling hash is computed over a window of those hashes. A chunk
ends where the rolling hash is divisible by a small number. Boundaries depend on neighbouring lines
rather than line numbers, so a block that moves within a page is still split into the same chunks.
Blank lines do not count toward any size, and are kept or removed with the preceding chunk.

The corpus-wide shuffle carries digests rather than content. Only chunks with a duplicate digest
are fetched and compared byte for byte.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import accumulate

import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, xxhash64

from ridelake.llm.blocks import map_documents, without_spans
from ridelake.llm.corpus import select_unique_texts, with_findings
from ridelake.llm.skew import find_duplicate_key_rows, with_group_totals
from ridelake.llm.tables import MaterializedTable, Workspace, materialize_for_session

_HASH_BASE = 0x9E3779B97F4A7C15
_HASH_MODULUS = 2**61 - 1
_CHUNK_SCHEMA = "doc_id long, first int, end int, chunk string"
_RESULT_SCHEMA = """
    doc_id long, text string, n_lines long, n_removed_lines long,
    removed array<struct<start: long, end: long>>
"""


@dataclass(frozen=True)
class ChunkingConfig:
    """Chunking parameters. A hash of ``window`` lines lets 1 in ``divisor`` lines end a chunk."""

    window: int = 2
    divisor: int = 2
    min_lines: int = 2
    max_lines: int = 16

    def __post_init__(self):
        if (
            min(self.window, self.divisor, self.min_lines) < 1
            or self.max_lines < self.min_lines
        ):
            raise ValueError(
                f"sizes must be positive, and the least not above the most: {self}"
            )

    def chunks(self, lines: list[str]) -> Iterator[tuple[int, int]]:
        """Yield the half-open line range of each chunk. The last may be under ``min_lines``."""
        non_blank_indices = [i for i, line in enumerate(lines) if line.strip()]
        hashes = [
            xxhash.xxh3_64_intdigest(lines[i].encode()) for i in non_blank_indices
        ]
        outgoing_weight = pow(_HASH_BASE, self.window, _HASH_MODULUS)
        rolling_hash = start = size = 0
        for end, incoming, outgoing in zip(
            non_blank_indices[1:], hashes, [0] * self.window + hashes
        ):
            rolling_hash = (
                rolling_hash * _HASH_BASE + incoming - outgoing * outgoing_weight
            ) % _HASH_MODULUS
            size += 1
            at_boundary = rolling_hash % self.divisor == 0 and size >= self.min_lines
            if at_boundary or size == self.max_lines:
                yield start, end
                start, size = end, 0
        if lines:
            yield start, len(lines)

    def content(self, lines: list[str], start: int, end: int) -> str | None:
        """Return a chunk's deduplication key: its text without leading or trailing blank lines.

        A short final chunk is extended to ``min_lines`` with the preceding lines. Returns None if
        the whole text has fewer non-blank lines than that.
        """
        non_blank_indices = []
        for i in reversed(range(end)):
            if i < start and len(non_blank_indices) >= self.min_lines:
                break
            if lines[i].strip():
                non_blank_indices.append(i)
        if len(non_blank_indices) < self.min_lines:
            return None
        return "\n".join(lines[non_blank_indices[-1] : non_blank_indices[0] + 1])


def remove_repeated_chunks(
    docs: DataFrame,
    chunking: ChunkingConfig = ChunkingConfig(),
    *,
    digest: Callable[[Column], Column] = xxhash64,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove chunks that already occur earlier in the corpus from each document.

    The first occurrence in the lowest ``doc_id`` is kept. Texts with fewer than ``min_lines``
    non-blank lines are left unchanged. Lines are split on line feeds. The result contains the
    deduplicated ``text``, ``n_lines``, ``n_removed_lines``, and the ``removed`` chunks as code
    point spans in the original text.

    Null texts are treated as empty and have no lines. Rows with a null id are dropped, and for
    duplicate ids the lexicographically greatest text is used. Empty input produces empty output.
    """
    texts = select_unique_texts(docs, id_col, text_col)
    location_cols = ["doc_id", "first", "end"]

    def extract_chunks(doc_id: int, text: str) -> Iterator[tuple]:
        lines = _split_lines(text)
        for start, end in chunking.chunks(lines):
            if content := chunking.content(lines, start, end):
                yield doc_id, start, end, content

    with Workspace(docs.sparkSession, "line-chunks") as workspace:
        chunks = map_documents(texts, extract_chunks, _CHUNK_SCHEMA)
        digests = workspace.table(
            chunks.withColumn("chunk", digest(col("chunk"))), "digests"
        ).rows
        candidates = find_duplicate_key_rows(
            digests, "chunk", location_cols, workspace
        ).select(location_cols)
        candidate_chunks = _with_chunk_content(
            texts, workspace.table(candidates, "suspects"), chunking
        )
        with_original = with_group_totals(
            candidate_chunks,
            ["chunk"],
            location_cols,
            original=(F.min, struct(*location_cols)),
        )
        duplicates = with_original.filter(
            struct(*location_cols) != col("original")
        ).select(location_cols)
        duplicates_table = materialize_for_session(duplicates, "repeated-chunks")
    annotated = with_findings(texts, duplicates_table, "doc_id", "copies")
    return map_documents(annotated, _remove_chunks, _RESULT_SCHEMA)


def _split_lines(text: str) -> list[str]:
    return text.removesuffix("\n").split("\n") if text else []


def _with_chunk_content(
    texts: DataFrame, locations: MaterializedTable, chunking: ChunkingConfig
) -> DataFrame:
    """Return the chunks at the given locations, along with their content."""

    def fetch_content(doc_id: int, text: str, chunks: list[dict]) -> Iterator[tuple]:
        lines = _split_lines(text)
        for start, end in map(dict.values, chunks):
            yield doc_id, start, end, chunking.content(lines, start, end)

    documents = with_findings(texts, locations, "doc_id", "chunks").dropna(
        subset="chunks"
    )
    return map_documents(documents, fetch_content, _CHUNK_SCHEMA)


def _remove_chunks(
    doc_id: int, text: str, copies: list[dict] | None
) -> Iterator[tuple]:
    lines = _split_lines(text)
    line_offsets = [0, *accumulate(len(line) + 1 for line in lines)]
    chunks = [(duplicate["first"], duplicate["end"]) for duplicate in copies or []]
    removed_spans = [
        (line_offsets[start], min(line_offsets[end], len(text)))
        for start, end in chunks
    ]
    deduped_text = without_spans(text, removed_spans)
    yield doc_id, deduped_text, len(lines), sum(
        end - start for start, end in chunks
    ), removed_spans
