"""Tests for tokenisation and sequence packing under token, segment and loss-token limits."""

import os
import random
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from ridelake.llm import tokens
from ridelake.llm.packing import (
    Example,
    SequenceLimits,
    pack_conversations,
    pack_examples,
    plan_sequences,
)
from ridelake.relational import create_local_df
from tests.llm.corpora import LONG_TEXT, EDGE_CASE_ROWS, documents, random_text

FRAGMENTS = [
    *".|\r \n\t\xa0 \x85\x1c'!1é🙂",
    "  ",
    "'s",
    "the",
    "<|endoftext|>",
    " <",
    "я",
]


@settings(deadline=None, max_examples=500)
@given(st.lists(st.none() | st.lists(st.sampled_from(FRAGMENTS)).map("".join)))
def test_per_word_encoding_matches_full_text_encoding(encoder, plain_ids, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()), end_id=7)
    actual = [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]
    assert actual == [plain_ids(text) + [7] for text in texts]


@pytest.mark.parametrize("blocks", [1, 400])
def test_token_ids_are_independent_of_adjacent_texts(plain_ids, blocks):
    texts = [
        "".join(text)
        for size in range(6)
        for text in product("\n s'.\xa0", repeat=size)
    ]
    random.Random(blocks).shuffle(texts)
    encoder = tokens.Encoder()
    for batch in (texts[start::blocks] for start in range(blocks)):
        ids, offsets = encoder.encode(pa.array(batch))
        assert [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])] == list(
            map(plain_ids, batch)
        )


def test_word_ending_in_blank_lines_is_not_merged_with_next_word(plain_ids):
    texts = [" too", "one\n\n too", "three"]
    ids, _ = tokens.Encoder().encode(pa.array(texts))
    assert ids.tolist() == [token_id for text in texts for token_id in plain_ids(text)]


def test_word_cache_eviction_preserves_token_ids(plain_ids, monkeypatch):
    monkeypatch.setattr(tokens, "_REMEMBERED_WORDS", 10)
    encoder = tokens.Encoder()
    for text in (random_text(seed, 100, vocabulary=50) for seed in range(4)):
        assert encoder.encode(pa.array([text]))[0].tolist() == plain_ids(text)


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    path = f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    text = "Two  Words,\n and MORE"
    expected = Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
    assert tokens.Encoder(path).encode(pa.array([text]))[0].tolist() == expected


def make_examples(*shapes: tuple[int, ...]) -> list[Example]:
    """Build one example per tuple of alternating prompt-token and loss-token counts."""
    masks = (np.repeat(np.arange(len(shape)) % 2 == 1, shape) for shape in shapes)
    return [Example(i, np.zeros(len(mask)), mask) for i, mask in enumerate(masks)]


def test_dot_product_heuristic_pairs_complementary_examples():
    # Packing by size would put both long prompts in one sequence and need one more per remaining example.
    examples = make_examples((45, 5), (45, 5), (5, 45), (5, 45))
    planned = plan_sequences(
        examples, SequenceLimits(tokens=100, segments=4, loss_tokens=50)
    )
    assert [[piece.example.doc_id for piece in pieces] for pieces in planned] == [
        [2, 0],
        [3, 1],
    ]


EXCHANGE_STRATEGIES = (st.integers(0, 40), st.integers(1, 70))


@given(
    st.lists(
        st.tuples(*EXCHANGE_STRATEGIES) | st.tuples(*EXCHANGE_STRATEGIES * 3),
        max_size=25,
    ),
    st.builds(
        SequenceLimits, st.integers(1, 32), st.integers(1, 5), st.integers(1, 40)
    ),
    st.none() | st.integers(1, 8),
)
@settings(deadline=None)
def test_packs_each_token_exactly_once_within_limits(shapes, limits, fill_gaps_from):
    packed_positions, total_loss_tokens = [], 0
    for pieces in plan_sequences(make_examples(*shapes), limits, fill_gaps_from):
        usage = np.sum([piece.needs for piece in pieces], axis=0)
        assert (usage <= [limits.tokens, limits.segments, limits.loss_tokens]).all()
        assert all(piece.length for piece in pieces)
        packed_positions += [
            (p.example.doc_id, p.start + i) for p in pieces for i in range(p.length)
        ]
        total_loss_tokens += usage[2]
    assert sorted(packed_positions) == [
        (i, j) for i, shape in enumerate(shapes) for j in range(sum(shape))
    ]
    assert total_loss_tokens == sum(sum(shape[1::2]) for shape in shapes)


def pieces_with_ids(sequences):
    for sequence in sequences:
        ids = np.frombuffer(sequence.token_ids, "<u4").tolist()
        offset = 0
        for piece in sequence.pieces:
            assert piece.offset == offset
            yield piece, ids[offset : (offset := offset + piece.length)]
        assert offset == sequence.n_tokens and set(ids[offset:]) <= {0}


def test_instruction_examples_round_trip_with_loss_on_responses(
    spark, encoder, plain_ids, tmp_path
):
    # Synthetic prompts and responses.
    rng = random.Random(1)
    rows = [
        (i, random_text(i, rng.randrange(60)), random_text(-i, rng.randrange(30)))
        for i in range(300)
    ]
    sequences = pack_examples(
        documents(spark, rows, "prompt string"),
        str(tmp_path / "packed"),
        encoder,
        end_id=1,
        limits=SequenceLimits(tokens=128, segments=4, loss_tokens=112),
        fill_gaps_from=2,
        pool_tokens=8000,
        prompt_col="prompt",
    ).collect()
    ids_by_doc = defaultdict(list)
    loss_token_counts = Counter()
    for piece, piece_ids in sorted(pieces_with_ids(sequences)):
        assert piece.start == len(ids_by_doc[piece.doc_id])
        ids_by_doc[piece.doc_id] += piece_ids
        loss_token_counts[piece.doc_id] += piece.loss_tokens
    assert ids_by_doc == {
        i: plain_ids(prompt) + plain_ids(text) + [1] for i, text, prompt in rows
    }
    assert loss_token_counts == {i: len(plain_ids(text)) + 1 for i, text, _ in rows}
    assert all(
        row.n_loss_tokens <= 112 and len(row.token_ids) == 4 * 128 for row in sequences
    )
    assert len({row.sequence_id for row in sequences}) == len(sequences)
    assert sum(row.n_tokens for row in sequences) > 0.97 * 128 * len(sequences)


def unpack_masked_examples(sequences, limits):
    """Return each example's ``(token id, loss mask)`` pairs, asserting the sequence limits hold."""
    pieces = []
    for sequence in sequences:
        mask = np.unpackbits(
            np.frombuffer(sequence.loss_mask, np.uint8), bitorder="little"
        )
        assert mask.sum() == mask[: sequence.n_tokens].sum() == sequence.n_loss_tokens
        assert (
            mask.sum() <= limits.loss_tokens and len(sequence.pieces) <= limits.segments
        )
        for piece, piece_ids in pieces_with_ids([sequence]):
            pieces.append(
                (
                    piece.start,
                    piece.doc_id,
                    zip(piece_ids, mask[piece.offset :].tolist()),
                )
            )
    examples = defaultdict(list)
    for _, doc_id, token_mask_pairs in sorted(pieces, key=lambda piece: piece[0]):
        examples[doc_id] += token_mask_pairs
    return examples


def make_conversations_df(spark, turns):
    df = create_local_df(
        spark, turns, "conv_id long, turn int, role string, text string"
    )
    return df.repartition(3).withColumns(
        dict.fromkeys(["doc_id", "parts", "turns"], lit(0))
    )


def test_loss_mask_covers_only_assistant_responses(spark, encoder, plain_ids, tmp_path):
    def encode_prompt(*texts):
        return [(token_id, 0) for text in texts for token_id in plain_ids(text)]

    def encode_response(text):
        return encode_prompt("assistant:\n") + [
            (token_id, 1) for token_id in plain_ids(text) + [1]
        ]

    # Synthetic chat turns.
    turns = [
        (1, 3, "assistant", random_text(1, 90)),
        (1, 1, "assistant", "Four."),
        (1, 2, "user", "Why?"),
        (1, 0, "user", "Two and two?"),
        (2, 0, "user", "again"),
        (2, 0, "user", "again"),
        (2, 0, "assistant", None),
        (2, None, None, "Ünnümbered"),
        (3, 0, "user", LONG_TEXT),
        (None, 0, "assistant", "Nobody asked."),
    ]
    limits = SequenceLimits(tokens=100, segments=2, loss_tokens=40)
    path = str(tmp_path / "chats")
    packed_df = pack_conversations(
        make_conversations_df(spark, turns), path, encoder, end_id=1, limits=limits
    )
    assert unpack_masked_examples(packed_df.collect(), limits) == {
        1: [
            *encode_prompt("user:\n", "Two and two?\n"),
            *encode_response("Four."),
            *encode_prompt("user:\n", "Why?\n"),
            *encode_response(random_text(1, 90)),
        ],
        2: encode_prompt(":\n", "Ünnümbered\n")
        + encode_response("")
        + encode_prompt("user:\n", "again\n") * 2,
        3: encode_prompt("user:\n", LONG_TEXT + "\n"),
        None: encode_response("Nobody asked."),
    }


@pytest.mark.parametrize("count", [0, 50])
def test_turns_with_null_conversation_id_are_not_grouped(
    spark, encoder, plain_ids, tmp_path, count
):
    turns_df = make_conversations_df(spark, [(None, 0, None, None)] * count)
    packed_df = pack_conversations(turns_df, str(tmp_path / "loose"), encoder, end_id=1)
    actual = [
        (piece.start, piece_ids)
        for piece, piece_ids in pieces_with_ids(packed_df.collect())
    ]
    assert actual == [(0, plain_ids(":\n") + plain_ids("\n"))] * count


def test_packs_all_edge_case_rows(spark, encoder, plain_ids, tmp_path):
    packed_df = pack_examples(
        documents(spark, EDGE_CASE_ROWS), str(tmp_path / "odd"), encoder, end_id=1
    )
    actual = Counter(
        (piece.doc_id, piece.doc_tokens, *token)
        for piece, piece_ids in pieces_with_ids(packed_df.collect())
        for token in enumerate(piece_ids, piece.start)
    )
    encoded = [(doc_id, plain_ids(text) + [1]) for doc_id, text in EDGE_CASE_ROWS]
    assert actual == Counter(
        (i, len(ids), *token) for i, ids in encoded for token in enumerate(ids)
    )


def test_empty_input_returns_no_sequences(spark, encoder, tmp_path):
    assert pack_examples(
        documents(spark, []), str(tmp_path / "none"), encoder, end_id=1
    ).isEmpty()


def test_rejects_zero_limit():
    with pytest.raises(ValueError):
        SequenceLimits(loss_tokens=0)
