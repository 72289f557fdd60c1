"""Encode text as token ids using a pretrained tokenizer from the ``tokenizers`` library."""

import json
import os
import string
from collections.abc import Iterable
from copy import copy
from itertools import chain, islice
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from ridelake.llm.blocks import slice_bytes, flatten_bytes, lengths_to_offsets

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
TOKEN_DTYPE = np.dtype("<u4")

_REMEMBERED_WORDS = 500_000
_MAX_CACHED_WORD_LENGTH = 32
_WORDS_PER_CALL = 512
_LETTER_MASK = np.isin(np.arange(256), list(string.ascii_letters.encode()))
# UTF-8 lead bytes of non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = bytes([0xC2, 0xE1, 0xE2, 0xE3])


class Encoder:
    """Produce the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``, but faster.

    A byte-level tokenizer never merges a word with trailing punctuation or with the text before
    its leading space. Texts are split at those boundaries, and each distinct word is encoded once.
    Other tokenizers fall back to encoding whole texts.
    """

    def __init__(self, path: str | None = None):
        """Read a tokenizer file; by default ``DEFAULT_TOKENIZER`` in ``$TOKENIZER_DIR``."""
        file = (
            Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
        )
        definition = file.read_text(encoding="utf-8")
        self._memory = SimpleNamespace(value=SimpleNamespace(definition=definition))
        config = json.loads(definition)
        self._by_words = _uses_byte_level_pretokenizer(config)
        added_tokens = [token["content"].encode() for token in config["added_tokens"]]
        excluded_lead_bytes = _UNICODE_SPACE_LEAD_BYTES + bytes(
            token[0] for token in added_tokens
        )
        self._word_leads = _build_byte_mask(
            range(ord(" ") + 1, 256), but=excluded_lead_bytes
        )
        self._word_stops = _build_byte_mask(
            string.punctuation.encode(), but=b"".join(added_tokens)
        )
        added_id_bounds = (token["id"] + 1 for token in config["added_tokens"])
        self.vocabulary_size = max([len(config["model"]["vocab"]), *added_id_bounds])

    def for_tasks(self, spark: SparkSession) -> "Encoder":
        """Return a copy with broadcast state, so each worker reuses its cache across tasks."""
        encoder = copy(self)
        initial_state = SimpleNamespace(definition=self._memory.value.definition)
        encoder._memory = spark.sparkContext.broadcast(initial_state)
        return encoder

    def encode(
        self, texts: pa.Array, end_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return flattened token ids and offsets, appending ``end_id`` to each text if given."""
        ids, offsets = self._by_word(texts) if self._by_words else self._whole(texts)
        if end_id is None:
            return ids, offsets
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    def _whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        tokenizer, texts = self._loaded().tokenizer, texts.fill_null("").to_pylist()
        ids = [
            enc.ids
            for enc in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ]
        return np.fromiter(chain(*ids), TOKEN_DTYPE), lengths_to_offsets(
            [len(seq) for seq in ids]
        )

    def _by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = flatten_bytes(texts)
        is_boundary = self._boundaries(data, offsets)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = slice_bytes(data, boundaries).dictionary_encode()
        id_bytes, word_offsets = flatten_bytes(
            self._ids_of(words.dictionary).take(words.indices)
        )
        return (
            id_bytes.view(TOKEN_DTYPE),
            word_offsets[np.searchsorted(boundaries, offsets)] // TOKEN_DTYPE.itemsize,
        )

    def _boundaries(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return a mask of the byte offsets that are token boundaries regardless of context.

        Whitespace is tokenized differently before a word than at the end of a text, so a text's
        first byte (given by ``offsets``) is not treated as a word start for the preceding text.
        """
        is_boundary = np.zeros(len(data) + 1, bool)
        before, after = data[:-1], data[1:]
        word_starts = self._word_leads.take(after)
        word_starts[offsets[(offsets > 0) & (offsets < len(data))] - 1] = False
        line_starts = (before == ord("\n")) & word_starts
        is_boundary[:-2] = line_starts | (before == ord(" ")) & word_starts
        is_boundary[1:-1] |= line_starts | _LETTER_MASK.take(
            before
        ) & self._word_stops.take(after)
        return is_boundary

    def _ids_of(self, distinct_words: pa.Array) -> pa.Array:
        """Return each word's token ids as bytes, encoding only the cache misses."""
        state = self._loaded()
        if len(state.words) > _REMEMBERED_WORDS:
            # Frequent words tend to be cached first, so evict the newer half.
            state.words = dict(islice(state.words.items(), _REMEMBERED_WORDS // 2))
        words = distinct_words.to_numpy(zero_copy_only=False)
        id_bytes = np.fromiter(map(state.words.get, words), object)
        cache_misses = np.flatnonzero(~id_bytes.astype(bool))
        for start in range(0, len(cache_misses), _WORDS_PER_CALL):
            batch_indices = cache_misses[start : start + _WORDS_PER_CALL]
            id_bytes[batch_indices] = self._ids_of_new(
                distinct_words.take(batch_indices)
            )
        new_entries = zip(words[cache_misses], id_bytes[cache_misses])
        state.words.update(
            pair for pair in new_entries if len(pair[0]) <= _MAX_CACHED_WORD_LENGTH
        )
        return pa.array(id_bytes, pa.large_binary())

    def _ids_of_new(self, words: pa.Array) -> np.ndarray:
        """Encode words in one call, concatenating them where safe, then split the ids by word."""
        state = self._loaded()
        data, offsets = flatten_bytes(words)
        can_concat = self._boundaries(data, offsets)[offsets] & (offsets > 0)
        chunks = slice_bytes(data, offsets[~can_concat]).cast(pa.string()).to_pylist()
        [encoding] = state.tokenizer.encode_batch_fast(
            [chunks], is_pretokenized=True, add_special_tokens=False
        )
        ids = np.array(encoding.ids, TOKEN_DTYPE)
        token_offsets = np.searchsorted(
            lengths_to_offsets(state.token_bytes[ids]), offsets
        )
        return slice_bytes(ids, token_offsets * TOKEN_DTYPE.itemsize).to_numpy(
            zero_copy_only=False
        )

    def _loaded(self) -> SimpleNamespace:
        """Lazily load and return this process's tokenizer, token byte lengths and word cache."""
        state = self._memory.value
        if not hasattr(state, "words"):
            # Spark already runs a task on every core.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            state.tokenizer = tokenizer = Tokenizer.from_str(state.definition)
            tokenizer.no_truncation()
            tokenizer.no_padding()
            sizes = {
                token_id: len(token)
                for token, token_id in tokenizer.get_vocab().items()
            }
            for token_id, token in tokenizer.get_added_tokens_decoder().items():
                sizes[token_id] = len(token.content.encode())
            state.token_bytes = np.array(
                [sizes.get(i, 0) for i in range(max(sizes) + 1)]
            )
            state.words = {}
        return state


def _uses_byte_level_pretokenizer(config: dict) -> bool:
    """Return whether the tokenizer splits text using only the standard byte-level regex."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    added = config["added_tokens"]
    model = config["model"]
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and sum(len(token) == 1 for token in model["vocab"]) >= 256
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added
        )
        and all(token["content"].split() == [token["content"]] for token in added)
    )


def _build_byte_mask(values: Iterable[int], but: bytes) -> np.ndarray:
    return np.isin(np.arange(256), [value for value in values if value not in but])
