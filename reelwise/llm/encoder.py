"""Batch text encoding with the `tokenizers` library, using a word-level cache."""

import json
import os
from itertools import batched, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from reelwise.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    flatten_lists,
    build_list_array,
    lengths_to_offsets,
)

REMEMBERED_WORDS = 1_500_000
_WORDS_PER_CALL = 200


class Encoder:
    """Encodes texts to the same ids as `tokenizers`, without added special tokens, truncation or padding.

    Byte-level BPE never merges across a space or newline that follows a non-whitespace character. For
    these tokenizers, text is split at those boundaries and only uncached words are encoded.
    """

    def __init__(self, tokenizer_json: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._token_bytes = _token_bytes(json.loads(tokenizer_json))
        self._words = pa.array([], pa.large_binary())
        self._word_ids = pa.array([], pa.list_(pa.int32()))

    @property
    def vocabulary_size(self) -> int:
        """The largest token id plus one."""
        return max(self._tokenizer.get_vocab().values()) + 1

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets. Null texts produce no tokens."""
        if self._token_bytes is None:
            encodings = self._tokenizer.encode_batch_fast(
                texts.fill_null("").to_pylist(), add_special_tokens=False
            )
            ids, offsets = flatten_lists(
                pa.array([encoding.ids for encoding in encodings], self._word_ids.type)
            )
            return ids.to_numpy(), offsets

        data, offsets = flatten_bytes(texts)
        boundaries = _word_boundaries(data, offsets)
        words = to_binary_array(data, boundaries).dictionary_encode()
        cache_indices = self._remember(words.dictionary)
        ids, word_offsets = flatten_lists(
            self._word_ids.take(cache_indices).take(words.indices)
        )
        return ids.to_numpy(), word_offsets[np.searchsorted(boundaries, offsets)]

    def _remember(self, words: pa.Array) -> np.ndarray:
        """Return the cache index of each word, encoding and caching any misses. `words` must be distinct."""
        if len(self._words) > REMEMBERED_WORDS:
            self._words, self._word_ids = (
                self._words[: REMEMBERED_WORDS // 2],
                self._word_ids[: REMEMBERED_WORDS // 2],
            )
        input_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )

        new_words = words.filter(pa.array(cache_indices < 0))
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        word_batches = batched(
            new_words.cast(pa.large_string()).to_pylist(), _WORDS_PER_CALL
        )
        ids = np.fromiter(
            chain.from_iterable(map(self._encode_words, word_batches)), np.int32
        )
        offsets = np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]), flatten_bytes(new_words)[1]
        )
        self._words = pa.concat_arrays([self._words, new_words])
        self._word_ids = pa.concat_arrays(
            [self._word_ids, build_list_array(ids, offsets)]
        )
        return cache_indices

    def _encode_words(self, words: tuple[str, ...]) -> list[int]:
        return self._tokenizer.encode_batch_fast(
            [list(words)], is_pretokenized=True, add_special_tokens=False
        )[0].ids


def _token_bytes(config: dict) -> np.ndarray | None:
    """Return each token's byte length, indexed by id, or None if words cannot be encoded independently."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    added_tokens = config["added_tokens"]
    is_cacheable = (
        (pre_tokenizer.get("type"), model.get("type"), config["normalizer"])
        == ("ByteLevel", "BPE", None)
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or any(map(str.isspace, token["content"]))
            for token in added_tokens
        )
        and sum(len(token) == 1 for token in model["vocab"]) == 256
    )
    if not is_cacheable:
        return None
    byte_lengths = {token_id: len(token) for token, token_id in model["vocab"].items()}
    byte_lengths |= {
        token["id"]: len(token["content"].encode()) for token in added_tokens
    }
    return np.array(
        [byte_lengths.get(token_id, 0) for token_id in range(max(byte_lengths) + 1)]
    )


def _word_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    # ASCII 0x21-0x7E and two-byte UTF-8 characters from U+00C0 upwards are never whitespace.
    ends_non_whitespace = (data > 0x20) & (data < 0x7F)
    ends_non_whitespace[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = ends_non_whitespace[:-1] & (
        (data[1:] == ord(" ")) | (data[1:] == ord("\n"))
    )
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)
