"""Pack examples into training sequences using vector bin packing.

A sequence has three capacities: tokens, segments and loss tokens (those included in the training
loss). It is filled using the dot-product heuristic of Panigrahy et al. (2011): among the pieces
that still fit, pick the one whose demand has the largest dot product with the remaining capacity.

Each task packs pools of examples from its own partition, so packing itself needs no shuffle.
"""

from collections.abc import Iterator, Sequence
from dataclasses import astuple, dataclass
from itertools import count, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_list,
    concat,
    flatten,
    lit,
    octet_length,
    sort_array,
    struct,
    transform,
    when,
)

from ridelake.llm.blocks import (
    slice_bytes,
    flatten_bytes,
    map_blocks,
    lengths_to_offsets,
)
from ridelake.llm.corpus import text_or_empty
from ridelake.llm.tables import SMALL_ARROW_BATCH_CONFIG
from ridelake.llm.tokens import TOKEN_DTYPE, Encoder
from ridelake.session import with_settings

SEQUENCE_SCHEMA = """
    sequence_id long, n_tokens long, n_loss_tokens long, token_ids binary, loss_mask binary,
    pieces array<struct<
        doc_id: long, start: long, length: long, doc_tokens: long, offset: long, loss_tokens: long
    >>
"""
_POOL_TOKENS = 2_000_000
_EXAMPLES_PER_POOL = 4096
_SEQUENCES_PER_BATCH = 256


@dataclass(frozen=True)
class SequenceLimits:
    """Capacity limits for a single packed sequence."""

    tokens: int = 2048
    segments: int = 64
    loss_tokens: int = 2048

    def __post_init__(self):
        if min(astuple(self)) < 1:
            raise ValueError(f"every limit must be positive: {self}")


class Example(NamedTuple):
    """An example's token ids and per-token loss mask."""

    doc_id: int | None
    ids: np.ndarray
    loss_mask: np.ndarray


class Piece(NamedTuple):
    """A contiguous slice of an example's token ids."""

    example: Example
    start: int
    length: int

    @property
    def loss_mask(self) -> np.ndarray:
        """This piece's slice of the example's loss mask."""
        return self.example.loss_mask[self.start : self.start + self.length]

    @property
    def needs(self) -> tuple[int, int, int]:
        """This piece's demand for each capacity, in ``SequenceLimits`` field order."""
        return self.length, 1, int(np.count_nonzero(self.loss_mask))

    def cut(self, max_tokens: int, max_loss_tokens: int) -> tuple["Piece", "Piece"]:
        """Split into the longest prefix that fits both limits and the remainder."""
        overflow_indices = np.flatnonzero(self.loss_mask[:max_tokens])[max_loss_tokens:]
        prefix_length = (
            int(overflow_indices[0])
            if len(overflow_indices)
            else min(self.length, max_tokens)
        )
        remainder = Piece(
            self.example, self.start + prefix_length, self.length - prefix_length
        )
        return Piece(self.example, self.start, prefix_length), remainder


def pack_examples(
    examples: DataFrame,
    path: str,
    encoder: Encoder,
    *,
    end_id: int,
    pad_id: int = 0,
    limits: SequenceLimits = SequenceLimits(),
    fill_gaps_from: int | None = None,
    pool_tokens: int = _POOL_TOKENS,
    id_col: str = "doc_id",
    text_col: str = "text",
    prompt_col: str | None = None,
) -> DataFrame:
    """Write the packed sequences as a new Parquet table at ``path``, and return them.

    An example consists of its prompt (excluded from the loss), its text and ``end_id``. Examples
    that exceed a limit on their own are split. If ``fill_gaps_from`` is set, examples are also
    split to fill gaps of at least that many tokens when no whole piece fits.

    ``token_ids`` holds ``limits.tokens`` little-endian 32-bit ids, padded with ``pad_id``.
    ``loss_mask`` holds one bit per token, least significant bit first. Each entry in ``pieces``
    records its ``offset`` in the sequence and its ``start`` in the example. Sequence ids are
    unique but not consecutive.

    All rows are packed, including those with null or duplicate ids. Null prompts and texts are
    treated as empty, so a row with neither encodes to just ``end_id``. Ties are broken by input
    order. Empty input produces no sequences.
    """
    parts = array(
        _make_part(text_or_empty(prompt_col or lit("")), lit(False)),
        _make_part(text_or_empty(text_col), lit(True)),
    )
    example_parts = examples.select(
        col(id_col).cast("long").alias("doc_id"), parts.alias("parts")
    )
    return _pack(
        example_parts,
        path,
        encoder,
        end_id,
        pad_id,
        limits,
        fill_gaps_from,
        pool_tokens,
    )


def pack_conversations(
    turns: DataFrame,
    path: str,
    encoder: Encoder,
    *,
    end_id: int,
    pad_id: int = 0,
    limits: SequenceLimits = SequenceLimits(),
    fill_gaps_from: int | None = None,
    pool_tokens: int = _POOL_TOKENS,
    loss_roles: Sequence[str] = ("assistant",),
) -> DataFrame:
    """Pack ``conv_id, turn, role, text`` rows as ``pack_examples`` does.

    Each conversation is one example, with ``conv_id`` as its ``doc_id``, and like a document it
    must fit in a task's memory. Each turn is prefixed with its role, a colon and a line feed. For
    ``loss_roles``, the text and its trailing ``end_id`` are included in the loss. Any other text
    ends with a line feed and is excluded from the loss.

    All turns are packed, including duplicates. Null turn numbers sort first, and ties are broken by
    role and text. Null roles and texts are treated as empty. A turn with a null ``conv_id`` becomes
    its own example. Empty input produces no sequences.
    """

    def build_turn_parts(turn: Column) -> Column:
        is_loss_role = turn["role"].isin(*loss_roles)
        role_prefix = concat(turn["role"], lit(":\n"))
        text = concat(turn["text"], when(is_loss_role, "").otherwise("\n"))
        return array(
            _make_part(role_prefix, lit(False)), _make_part(text, is_loss_role)
        )

    turn = struct(
        "turn", *(text_or_empty(name).alias(name) for name in ("role", "text"))
    )
    keyed_turns = turns.select(
        col("conv_id").cast("long").alias("doc_id"), turn.alias("turn")
    )
    sorted_turns = sort_array(collect_list("turn")).alias("turns")
    conversations = (
        keyed_turns.dropna(subset="doc_id").groupBy("doc_id").agg(sorted_turns)
    )
    standalone_turns = keyed_turns.filter(col("doc_id").isNull()).select(
        "doc_id", array("turn")
    )
    parts = flatten(transform("turns", build_turn_parts))
    example_parts = conversations.union(standalone_turns).select(
        "doc_id", parts.alias("parts")
    )
    return _pack(
        example_parts,
        path,
        encoder,
        end_id,
        pad_id,
        limits,
        fill_gaps_from,
        pool_tokens,
    )


def _make_part(text: Column, include_in_loss: Column) -> Column:
    return struct(text.alias("text"), include_in_loss.alias("bears_loss"))


def _pack(
    examples: DataFrame,
    path: str,
    encoder: Encoder,
    end_id: int,
    pad_id: int,
    limits: SequenceLimits,
    fill_gaps_from: int | None,
    pool_tokens: int,
) -> DataFrame:
    """Pack ``doc_id, parts`` rows into sequences, encoding each part separately."""
    encoder = encoder.for_tasks(examples.sparkSession)

    def pack_partition(blocks: Iterator[pa.RecordBatch]) -> Iterator[list]:
        sequence_ids = count(TaskContext.get().partitionId() << 32)
        for pool in _split_into_pools(
            _encode_examples(blocks, encoder, end_id), pool_tokens
        ):
            sequences = plan_sequences(pool, limits, fill_gaps_from)
            rows = (
                _build_sequence_row(next(sequence_ids), pieces, limits.tokens, pad_id)
                for pieces in sequences
            )
            while batch := list(islice(rows, _SEQUENCES_PER_BATCH)):
                yield [list(column) for column in zip(*batch)]

    flattened = examples.select(
        "doc_id",
        array_join("parts.text", "").alias("text"),
        transform("parts.text", lambda text: octet_length(text)).alias("part_bytes"),
        "parts.bears_loss",
    )
    # A task's sequences are committed together, so a retry cannot mix two different packings.
    sequences = with_settings(
        map_blocks(flattened, pack_partition, SEQUENCE_SCHEMA), SMALL_ARROW_BATCH_CONFIG
    )
    sequences.write.parquet(path, compression="zstd")
    return examples.sparkSession.read.schema(SEQUENCE_SCHEMA).parquet(path)


def plan_sequences(
    examples: list[Example], limits: SequenceLimits, fill_gaps_from: int | None = None
) -> Iterator[list[Piece]]:
    """Bin-pack one pool of examples, yielding the pieces assigned to each sequence."""
    pending = []
    for example in examples:
        prefix, remainder = Piece(example, 0, len(example.ids)).cut(
            limits.tokens, limits.loss_tokens
        )
        while prefix.length:
            if prefix.length == limits.tokens:
                yield [prefix]
            else:
                pending.append(prefix)
            prefix, remainder = remainder.cut(limits.tokens, limits.loss_tokens)
    if pending:
        pool = _PiecePool(pending, limits)
        while pieces := pool.fill_sequence(fill_gaps_from):
            yield pieces


class _PiecePool:
    """Pieces pending assignment to a sequence, with their demand vectors as matrix columns."""

    def __init__(self, pieces: list[Piece], limits: SequenceLimits):
        self._pieces = pieces
        self._capacity = np.array(astuple(limits), float)
        self._needs = np.array([piece.needs for piece in pieces], float).T.copy()
        self._waiting = np.ones(len(pieces), bool)
        # Normalise demand and free space by capacity, and weight each dimension by its mean demand.
        mean_demand = self._needs.mean(axis=1) / self._capacity
        self._weights = mean_demand / self._capacity**2

    def fill_sequence(self, fill_gaps_from: int | None) -> list[Piece]:
        """Remove and return the next sequence's pieces, or an empty list if none remain."""
        remaining, selected = self._capacity.copy(), []
        tokens, _, loss_tokens = self._needs
        while remaining[0] and remaining[1]:
            fits = (
                self._waiting & (tokens <= remaining[0]) & (loss_tokens <= remaining[2])
            )
            best_index = int(
                np.argmax(fits * ((self._weights * remaining) @ self._needs))
            )
            if not fits[best_index]:
                return selected + (
                    self._head_for(remaining, fill_gaps_from) if fill_gaps_from else []
                )
            self._waiting[best_index] = False
            remaining -= self._needs[:, best_index]
            selected.append(self._pieces[best_index])
        return selected

    def _head_for(self, remaining: np.ndarray, min_tokens: int) -> list[Piece]:
        """Split off the prefix estimated to best fill the gap. Ties go to the shortest piece."""
        tokens, _, loss_tokens = self._needs
        estimated_lengths = self._waiting * np.minimum(
            remaining[0], tokens - loss_tokens + remaining[2]
        )
        if estimated_lengths.max() < min_tokens:
            return []
        best_index = int(
            np.argmin(
                np.where(estimated_lengths == estimated_lengths.max(), tokens, np.inf)
            )
        )
        prefix, remainder = self._pieces[best_index].cut(
            int(remaining[0]), int(remaining[2])
        )
        if prefix.length < min_tokens:
            return []
        self._pieces[best_index], self._needs[:, best_index] = (
            remainder,
            remainder.needs,
        )
        return [prefix]


def _encode_examples(
    blocks: Iterator[pa.RecordBatch], encoder: Encoder, end_id: int
) -> Iterator[Example]:
    """Tokenise each row, appending ``end_id`` to every part that is included in the loss."""
    for block in blocks:
        part_offsets = lengths_to_offsets(block["part_bytes"].flatten().to_numpy())
        parts = slice_bytes(flatten_bytes(block["text"])[0], part_offsets).cast(
            pa.large_string()
        )
        include_in_loss = block["bears_loss"].flatten().to_numpy(zero_copy_only=False)
        ids, offsets = encoder.encode(parts)
        ids = np.insert(ids, offsets[1:][include_in_loss], end_id)
        lengths = np.diff(offsets) + include_in_loss
        first_part_indices = lengths_to_offsets(
            block["part_bytes"].value_lengths().to_numpy()
        )
        split_points = lengths_to_offsets(lengths)[first_part_indices[1:-1]]
        masks = np.split(np.repeat(include_in_loss, lengths), split_points)
        yield from map(
            Example, block["doc_id"].to_pylist(), np.split(ids, split_points), masks
        )


def _split_into_pools(
    examples: Iterator[Example], pool_tokens: int
) -> Iterator[list[Example]]:
    """Batch examples into pools small enough to hold in memory and scan at every packing step."""
    pool, n_tokens = [], 0
    for example in examples:
        pool.append(example)
        n_tokens += len(example.ids)
        if n_tokens >= pool_tokens or len(pool) == _EXAMPLES_PER_POOL:
            yield pool
            pool, n_tokens = [], 0
    yield pool


def _build_sequence_row(
    sequence_id: int, pieces: list[Piece], seq_length: int, pad_id: int
) -> tuple:
    ids = np.full(seq_length, pad_id, TOKEN_DTYPE)
    mask = np.zeros(seq_length, bool)
    piece_metadata, offset = [], 0
    for piece in pieces:
        example, start, length = piece
        ids[offset : offset + length] = example.ids[start : start + length]
        mask[offset : offset + length] = piece.loss_mask
        piece_metadata.append(
            (example.doc_id, start, length, len(example.ids), offset, piece.needs[2])
        )
        offset += length
    mask_bytes = np.packbits(mask, bitorder="little").tobytes()
    return (
        sequence_id,
        offset,
        int(np.count_nonzero(mask)),
        ids.tobytes(),
        mask_bytes,
        piece_metadata,
    )
