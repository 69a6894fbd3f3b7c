"""Vectorized tokenization of text batches."""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa

from reelwise.llm.arrays import to_binary_array, flatten_bytes

WHITE_SPACE = b" \t\n\v\f\r"
ASCII_NON_ALPHANUMERICS = bytes(code for code in range(128) if not chr(code).isalnum())


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded tokens for a batch: text `i` consists of `vocabulary[ids[offsets[i]:offsets[i + 1]]]`."""

    vocabulary: pa.Array
    ids: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash per token, in order. Hashes are stable across batches and processes."""
        return pd.util.hash_array(
            self.vocabulary.to_numpy(zero_copy_only=False), categorize=False
        )[self.ids]


def split_words(texts: pa.Array, separators: bytes, lower_case: bool = True) -> Words:
    """Tokenize texts on ASCII `separators`. Lowercasing affects only A-Z, and null texts produce no tokens."""
    data, offsets = flatten_bytes(texts)
    text_bytes = data.tobytes().lower() if lower_case else data.tobytes()
    in_word = np.frombuffer(
        text_bytes.translate(bytes(code not in separators for code in range(256))), bool
    )

    is_continuation = np.zeros(len(text_bytes) + 1, bool)
    is_continuation[1:-1] = in_word[:-1] & in_word[1:]
    is_continuation[offsets] = False
    starts = np.flatnonzero(in_word & ~is_continuation[:-1])
    ends = np.flatnonzero(in_word & ~is_continuation[1:])

    word_bytes = np.frombuffer(text_bytes.translate(None, separators), np.uint8)
    words = to_binary_array(
        word_bytes, np.append(0, np.cumsum(ends - starts + 1))
    ).dictionary_encode()
    return Words(
        words.dictionary, words.indices.to_numpy(), np.searchsorted(starts, offsets)
    )
