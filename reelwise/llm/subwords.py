"""Feature hashing of word and character n-grams for a batch of texts."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from reelwise.llm.arrays import GOLDEN_GAMMA, mix64, lengths_to_offsets
from reelwise.llm.words import WHITE_SPACE, split_words

_END_OF_TEXT = np.uint64(1)
_DOUBLED_WORD = np.uint64(2)


@dataclass(frozen=True)
class Subwords:
    """Hashes words, word bigrams and character n-grams (2 to `longest_gram`) into `2 ** bucket_bits` buckets.

    Case and punctuation are preserved because they are strong quality signals. All bigrams of two
    identical words share a bucket, so repetition is detected even for words not seen in training.
    """

    bucket_bits: int = 18
    longest_gram: int = 4

    @property
    def kinds(self) -> int:
        """The number of n-gram types."""
        return 1 + self.longest_gram

    def of(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the flattened bucket indices and per-text offsets for each n-gram type.

        Texts are padded, so each has at least one n-gram of each type, even if it is null or empty.
        """
        words = split_words(texts, WHITE_SPACE, lower_case=False)
        offsets = words.offsets + np.arange(len(words.offsets))
        hashes = np.insert(words.hashes(), words.offsets[1:], _END_OF_TEXT)
        previous = np.roll(hashes, 1)
        yield self._buckets(hashes), offsets
        yield self._buckets(
            np.where(previous == hashes, _DOUBLED_WORD, mix64(previous) + hashes)
        ), offsets

        padding = " " * (self.longest_gram - 1)
        padded = [padding + (text or "") for text in texts.to_pylist()]
        offsets = lengths_to_offsets(list(map(len, padded)))
        code_points = np.frombuffer(
            "".join([*padded, padding]).encode("utf-32-le"), "<u4"
        )
        hashes = code_points[: offsets[-1]].astype(np.uint64)
        for shift in range(1, self.longest_gram):
            hashes = (
                hashes * np.uint64(GOLDEN_GAMMA)
                + code_points[shift : shift + len(hashes)]
            )
            yield self._buckets(hashes), offsets

    def _buckets(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes * np.uint64(GOLDEN_GAMMA) >> (64 - self.bucket_bits)).view(
            np.int64
        )
