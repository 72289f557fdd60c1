"""Deduplication of long repeated passages using a sparse suffix array.

A passage is repeated if a window of ``min_words`` words also occurs elsewhere in the corpus. Each
window selects a minimiser: its n-gram of ``seed_words`` words with the smallest hash. Identical
windows select the same one, so only suffixes starting at minimisers are kept, about one in sixteen.

Spark sorts these suffixes into buckets by seed. Singleton buckets have no matches. The remaining
suffixes are shuffled with the text of the windows that selected them. Each task sorts its suffixes
and compares adjacent ones to extend matches to the right, then does the same to the left. A window
is repeated if the two extensions together cover it, and overlapping windows are merged into
passages.

Comparisons use words rather than hashes, so the result is exact. Large buckets are split into
shards, and each shard emits its first occurrence of every window for comparison across shards.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count_if, lit, pmod, struct, xxhash64

from ridelake.llm.blocks import (
    BLOCK_ROWS,
    Words,
    ngram_hashes,
    map_blocks,
    lengths_to_offsets,
    offsets_to_parent_indices,
    run_starts,
    without_spans,
)
from ridelake.llm.corpus import (
    group_findings_by_text,
    select_unique_texts,
    filter_by_ids,
    with_findings,
)
from ridelake.llm.skew import find_duplicate_key_rows, with_group_totals
from ridelake.llm.tables import Workspace, materialize_for_session

# ``windows`` counts the consecutive windows, starting at word ``start``, that selected the suffix.
# Its seed begins ``lead`` words after ``start``.
_SUFFIX_SCHEMA = "doc_id long, start int, windows int, lead int, seed long"
_REPEAT_SCHEMA = (
    "doc_id long, start int, windows int, is_first boolean, undecided binary"
)
_RESULT_SCHEMA = """
    doc_id long, text string, n_words long, n_repeated_words long, n_removed_words long,
    removed array<struct<start: long, end: long>>
"""


@dataclass(frozen=True)
class PassageConfig:
    """Minimum repeated passage length and minimiser (seed) length, both in words."""

    min_words: int = 50
    seed_words: int = 20

    def __post_init__(self):
        if not 1 <= self.seed_words <= self.min_words:
            raise ValueError(
                f"a seed must have at least one word and fit in a passage: {self}"
            )

    @property
    def slack(self) -> int:
        """The maximum word offset of a seed within its window."""
        return self.min_words - self.seed_words


def remove_repeated_passages(
    docs: DataFrame,
    passages: PassageConfig = PassageConfig(),
    *,
    bucket_rows: int = 1024,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove from each document any word windows that also occur earlier in the corpus.

    Words are split on ASCII whitespace and compared verbatim. Among identical windows, the first
    one in the lowest ``doc_id`` is kept; repeats within a document also count. The result has the
    new ``text``, ``n_words``, ``n_repeated_words`` (including first occurrences),
    ``n_removed_words``, and the ``removed`` passages as code point spans in the original text.

    Null texts are treated as empty. Rows with a null id are dropped, and duplicate ids keep the
    lexicographically greatest text. Empty input produces empty output. ``bucket_rows`` only affects
    performance, not the result.
    """
    texts_df = select_unique_texts(docs, id_col, text_col)
    position_cols = ["doc_id", "start"]
    with Workspace(docs.sparkSession, "suffix-array") as workspace:
        suffixes_df = workspace.table(
            _sparse_suffixes(texts_df, passages), "suffixes"
        ).rows
        candidates_df = workspace.table(
            find_duplicate_key_rows(suffixes_df, "seed", position_cols, workspace),
            "shared",
        ).rows
        candidate_texts_df = filter_by_ids(
            texts_df, workspace.table(candidates_df.select("doc_id").distinct(), "ids")
        )
        salt = pmod(xxhash64(*position_cols), ceil(col("members") / bucket_rows))
        buckets_df = _with_suffix_text(
            candidate_texts_df, candidates_df, passages
        ).repartition(col("seed"), salt)
        matches_df = workspace.table(
            _compare_suffixes(buckets_df.sortWithinPartitions("seed"), passages),
            "found",
        ).rows
        spans = materialize_for_session(
            _merge_spans(_resolve_split_buckets(matches_df), passages),
            "repeated-passages",
        )
    return map_blocks(
        with_findings(texts_df, spans, "doc_id", "spans"),
        _remove_repeated_spans,
        _RESULT_SCHEMA,
    )


def minimisers(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the index of the minimum hash in each sliding window (the leftmost on ties)."""
    minima = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while covered < window_size:
        step = min(covered, window_size - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered += step
    return (minima % 2**32).astype(np.int64)


def _sparse_suffixes(texts_df: DataFrame, passages: PassageConfig) -> DataFrame:
    def select_suffixes(blocks: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for block in blocks:
            words = Words(block["text"])
            seeds = ngram_hashes(words.hashes(), passages.seed_words)
            seed_positions = minimisers(seeds, passages.slack + 1)
            doc_indices = offsets_to_parent_indices(words.firsts)
            window_starts = np.flatnonzero(
                doc_indices[: len(seed_positions)]
                == doc_indices[passages.min_words - 1 :]
            )
            run_offsets = run_starts(seed_positions[window_starts])
            starts = window_starts[run_offsets]
            yield [
                block["doc_id"].take(doc_indices[starts]),
                starts - words.firsts[doc_indices[starts]],
                np.diff(run_offsets, append=len(window_starts)),
                seed_positions[starts] - starts,
                seeds[seed_positions[starts]].view(np.int64),
            ]

    return map_blocks(texts_df, select_suffixes, _SUFFIX_SCHEMA)


def _with_suffix_text(
    texts_df: DataFrame, suffixes_df: DataFrame, passages: PassageConfig
) -> DataFrame:
    """Add the ``text`` covered by each suffix's windows."""
    fields = ["start", "windows", "lead", "seed", "members"]

    def extract_text(blocks: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for block in blocks:
            words, suffixes = Words(block["text"]), block["suffixes"].flatten()
            data = words.data.tobytes()
            doc_indices = offsets_to_parent_indices(
                lengths_to_offsets(block["suffixes"].value_lengths().to_numpy())
            )
            first_word = words.firsts[doc_indices] + suffixes.field("start").to_numpy()
            last_word = (
                first_word
                + suffixes.field("windows").to_numpy()
                + passages.min_words
                - 2
            )
            for offset in range(0, len(doc_indices), BLOCK_ROWS):
                chunk = slice(offset, offset + BLOCK_ROWS)
                spans = zip(
                    words.starts[first_word[chunk]].tolist(),
                    words.ends[last_word[chunk]].tolist(),
                )
                columns = [suffixes.field(name)[chunk] for name in fields]
                yield [
                    block["doc_id"].take(doc_indices[chunk]),
                    *columns,
                    [data[start:end] for start, end in spans],
                ]

    docs_df = texts_df.join(
        group_findings_by_text(suffixes_df, "doc_id", "suffixes").hint("merge"),
        "doc_id",
    )
    return map_blocks(
        docs_df, extract_text, f"{_SUFFIX_SCHEMA}, members long, text binary"
    )


class _SortedRows:
    """The sort order and longest common prefix (LCP) array for rows of word ids."""

    def __init__(self, rows: np.ndarray):
        rows = np.ascontiguousarray(rows)
        self._order = np.argsort(rows.view(f"V{rows.strides[0]}").ravel())
        sorted_rows = rows[self._order]
        mismatches = sorted_rows[1:] != sorted_rows[:-1]
        self._common = np.where(
            mismatches.any(axis=1), mismatches.argmax(axis=1), rows.shape[1]
        )

    def classes(self, prefix_length: int) -> np.ndarray:
        """Return a class id per row, shared by rows with the same first ``prefix_length`` words."""
        class_ids = np.empty(len(self._order), np.int64)
        class_ids[self._order] = lengths_to_offsets(self._common < prefix_length)
        return class_ids


def _compare_suffixes(suffixes_df: DataFrame, passages: PassageConfig) -> DataFrame:
    """Return runs of repeated windows, plus the ``undecided`` windows from split buckets."""

    def compare(blocks: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for block in blocks:
            sorted_block = block.sort_by(
                [("doc_id", "ascending"), ("start", "ascending")]
            )
            yield from _find_block_repeats(sorted_block, passages)

    return map_blocks(suffixes_df, compare, _REPEAT_SCHEMA)


def _window_classes(
    words: Words,
    seed_offsets: np.ndarray,
    window_counts: np.ndarray,
    passages: PassageConfig,
) -> np.ndarray:
    """Return a class id for each window of each suffix, shared by windows with identical words."""
    word_ids = words.ids()
    seed_positions = words.firsts[:-1] + seed_offsets

    def sort_seed_contexts(relative_offsets: np.ndarray) -> _SortedRows:
        positions = seed_positions[:, None] + relative_offsets
        in_bounds = (positions >= words.firsts[:-1, None]) & (
            positions < words.firsts[1:, None]
        )
        return _SortedRows(
            np.where(in_bounds, word_ids.take(positions, mode="clip"), -1)
        )

    right_contexts = sort_seed_contexts(np.arange(passages.min_words))
    left_contexts = sort_seed_contexts(-np.arange(passages.slack + 1))
    offsets = lengths_to_offsets(window_counts)
    class_ids = np.empty(offsets[-1], np.int64)
    for left_length in range(passages.slack + 1):
        right_ids = right_contexts.classes(passages.min_words - left_length)
        left_ids = left_contexts.classes(left_length + 1)
        window_indices = seed_offsets - left_length
        is_valid = (window_indices >= 0) & (window_indices < window_counts)
        combined_ids = (left_length * len(seed_offsets) + right_ids) * len(
            seed_offsets
        ) + left_ids
        class_ids[(offsets[:-1] + window_indices)[is_valid]] = combined_ids[is_valid]
    return class_ids


def _find_block_repeats(
    block: pa.RecordBatch, passages: PassageConfig
) -> Iterator[list]:
    """Yield the ``_compare_suffixes`` output for one block of suffixes in corpus order."""
    doc_ids, starts, window_counts, seed_offsets, seeds, bucket_sizes = (
        block[name].to_numpy()
        for name in ("doc_id", "start", "windows", "lead", "seed", "members")
    )
    words = Words(block["text"])
    offsets = lengths_to_offsets(window_counts)
    suffix_indices = offsets_to_parent_indices(offsets)
    window_indices = np.arange(len(suffix_indices)) - offsets[suffix_indices]
    unique_windows = np.unique_all(
        _window_classes(words, seed_offsets, window_counts, passages)
    )
    is_first = unique_windows.indices[unique_windows.inverse_indices] == np.arange(
        len(suffix_indices)
    )
    is_repeated = unique_windows.counts[unique_windows.inverse_indices] > 1
    buckets = np.unique_all(seeds)
    is_undecided = (
        is_first
        & (buckets.counts[buckets.inverse_indices] < bucket_sizes)[suffix_indices]
    )

    runs = run_starts(suffix_indices * 4 + is_repeated * 2 + is_first)
    run_lengths = np.diff(runs, append=len(suffix_indices))[is_repeated[runs]]
    runs = runs[is_repeated[runs]]
    nulls = pa.nulls(len(runs), pa.binary())
    yield [
        doc_ids[suffix_indices[runs]],
        starts[suffix_indices[runs]] + window_indices[runs],
        run_lengths,
        is_first[runs],
        nulls,
    ]

    suffix_indices = suffix_indices[is_undecided]
    window_indices = window_indices[is_undecided]
    if len(suffix_indices):
        word_bytes = words.vocabulary()[words.ids()].tolist()
        window_starts = (words.firsts[suffix_indices] + window_indices).tolist()
        window_texts = [
            b" ".join(word_bytes[start : start + passages.min_words])
            for start in window_starts
        ]
        ones = np.ones(len(suffix_indices), np.int32)
        yield [
            doc_ids[suffix_indices],
            starts[suffix_indices] + window_indices,
            ones,
            ones > 0,
            window_texts,
        ]


def _resolve_split_buckets(matches_df: DataFrame) -> DataFrame:
    """Compare undecided windows across bucket shards and return all runs of repeated windows."""
    position_cols = ["doc_id", "start"]
    totals_df = with_group_totals(
        matches_df.filter(col("undecided").isNotNull()),
        ["undecided"],
        position_cols,
        original=(F.min, struct(*position_cols)),
        parts=(F.sum, lit(1)),
    )
    is_first = struct(*position_cols) == col("original")
    resolved_df = totals_df.filter("parts > 1").select(
        *position_cols, "windows", is_first
    )
    return (
        matches_df.filter(col("undecided").isNull())
        .drop("undecided")
        .union(resolved_df)
    )


def _merge_spans(runs_df: DataFrame, passages: PassageConfig) -> DataFrame:
    """Merge each document's word spans, handling first and later occurrences separately."""
    span_window = Window.partitionBy("doc_id", "is_first").orderBy("start", "end")
    previous_max_end = F.max("end").over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        runs_df.withColumn(
            "end", col("start") + col("windows") + passages.min_words - 1
        )
        .withColumn("after_gap", col("start") > previous_max_end)
        .withColumn("span", count_if("after_gap").over(span_window))
        .groupBy("doc_id", "is_first", "span")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .select("doc_id", "start", "end", "is_first")
    )


def _remove_repeated_spans(blocks: Iterator[pa.RecordBatch]) -> Iterator[list]:
    for block in blocks:
        words, texts = Words(block["text"]), block["text"].to_pylist()
        code_point_offsets = lengths_to_offsets(words.data >> 6 != 0b10)
        is_repeated = np.zeros(len(words.starts), bool)
        n_removed = [0] * len(texts)
        removed_spans = [[] for _ in texts]
        for row, spans in enumerate(block["spans"].to_pylist()):
            for span in spans or []:
                start = words.firsts[row] + span["start"]
                end = words.firsts[row] + span["end"]
                is_repeated[start:end] = True
                if not span["is_first"]:
                    bounds = code_point_offsets[
                        [words.starts[start], words.ends[end - 1]]
                    ]
                    removed_spans[row].append(
                        tuple(
                            (bounds - code_point_offsets[words.offsets[row]]).tolist()
                        )
                    )
                    n_removed[row] += end - start
        deduplicated_texts = list(map(without_spans, texts, removed_spans))
        n_repeated = np.diff(lengths_to_offsets(is_repeated)[words.firsts])
        yield [
            block["doc_id"],
            deduplicated_texts,
            np.diff(words.firsts),
            n_repeated,
            n_removed,
            removed_spans,
        ]
