"""Tests for content-defined line chunking and chunk deduplication."""

import random
from bisect import bisect_left

import pytest
from pyspark.sql.functions import length, xxhash64

from ridelake.llm.line_chunks import ChunkingConfig, remove_repeated_chunks
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    make_documents_df,
    random_text,
)

BLOCK = [f"é {random_text(line, 4)}" for line in range(60)]


def deduplicate_sequentially(texts):
    """Yield each text in order, with previously seen chunks removed."""
    seen = set()
    for text in texts:
        lines, lines_with_endings, deduplicated = (
            text.splitlines(),
            text.splitlines(keepends=True),
            "",
        )
        non_blank_indices = [index for index, line in enumerate(lines) if line.strip()]
        for chunk_start, chunk_end in ChunkingConfig().chunks(lines):
            start = bisect_left(non_blank_indices, chunk_start)
            stop = bisect_left(non_blank_indices, chunk_end)
            key_indices = (
                non_blank_indices[min(start, stop - 2) : stop]
                if len(non_blank_indices) >= 2
                else []
            )
            chunk_key = (
                tuple(lines[key_indices[0] : key_indices[-1] + 1])
                if key_indices
                else None
            )
            if chunk_key not in seen or chunk_key is None:
                deduplicated += "".join(lines_with_endings[chunk_start:chunk_end])
            seen.add(chunk_key)
        yield deduplicated


def test_chunks_cover_all_lines_and_respect_size_limits():
    config = ChunkingConfig(divisor=5, min_lines=3, max_lines=6)
    chunks = list(config.chunks(BLOCK + ["same"] * 40))
    assert [line for chunk in chunks for line in range(*chunk)] == list(range(100))
    assert all(3 <= end - start <= 6 for start, end in chunks[:-1])


@pytest.mark.parametrize("shift", range(1, 8))
def test_chunk_boundaries_realign_after_shift(shift):
    def get_boundaries(lines, offset):
        return {
            end - offset
            for _, end in ChunkingConfig().chunks(lines)
            if end - offset > 10
        }

    assert get_boundaries(
        [random_text(-line, 3) for line in range(shift)] + BLOCK, shift
    ) == get_boundaries(BLOCK, 0)


@pytest.mark.parametrize("digest", [xxhash64, length], ids=["strong", "colliding"])
def test_removes_later_chunks_only_if_byte_identical(spark, digest):
    rng, texts = random.Random(0), []
    for seed in range(300):
        unique_lines = [
            random_text(1000 + 9 * seed + line, 4) for line in range(rng.randrange(8))
        ]
        shared_start = rng.randrange(50)
        shared_lines = BLOCK[shared_start : shared_start + rng.randrange(12)] + [
            ""
        ] * rng.randrange(4)
        texts.append(
            "\n".join(unique_lines[:3] + shared_lines + unique_lines[3:] + BLOCK[:6])
            + "\n" * (seed % 2)
        )
    rows = collect_by_id(
        remove_repeated_chunks(make_documents_df(spark, texts), digest=digest)
    ).values()
    assert [row.text for row in rows] == list(deduplicate_sequentially(texts))
    assert sum(row.n_removed_lines for row in rows) > 1000
    for row, text in zip(rows, texts):
        assert row.n_lines == len(text.splitlines())
        assert row.n_lines - row.n_removed_lines == len(row.text.splitlines())
        assert len(text) - sum(end - start for start, end in row.removed) == len(
            row.text
        )


def test_duplicate_document_is_emptied_regardless_of_paragraph_separator(spark):
    texts = [
        separator.join(
            random_text(1000 * size + 50 * separator_index + line, 6)
            for line in range(size)
        )
        for separator_index, separator in enumerate(
            ["\n", "\n\n", "\r\n \t\r\n", "\n" * 40]
        )
        for size in range(2, 30)
    ]
    rows = collect_by_id(
        remove_repeated_chunks(make_documents_df(spark, texts * 2))
    ).values()
    assert [row.text for row in rows] == texts + [""] * len(texts)


def test_removes_blank_lines_around_duplicate_passage_and_keeps_single_shared_line(
    spark,
):
    passage = "\n\n".join(BLOCK[:2])
    shared_footer_texts = [
        f"{random_text(seed, 5)}\n\n{random_text(seed + 50, 5)}\n\nregards"
        for seed in range(20)
    ]
    retained_texts = [
        *shared_footer_texts,
        "regards",
        "regards",
        "\n\n\n",
        "\n\n\n",
        passage,
    ]
    rows = collect_by_id(
        remove_repeated_chunks(
            make_documents_df(spark, [*retained_texts, f"\n{passage}\n\n\n"])
        )
    ).values()
    assert [row.text for row in rows] == [*retained_texts, ""]


def test_preserves_edge_case_texts_and_deduplicates_within_long_text(spark):
    repetitive_text = "\n".join(BLOCK * 1000)
    rows = collect_by_id(
        remove_repeated_chunks(
            documents(spark, [*EDGE_CASE_ROWS, (9, repetitive_text)])
        )
    )
    expected = EDGE_CASE_TEXTS | {9: next(deduplicate_sequentially([repetitive_text]))}
    assert {i: row.text for i, row in rows.items()} == expected
    assert rows[1].n_lines == 0 and rows[9].n_removed_lines > 59_900


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_chunks(documents(spark, [])).collect() == []
