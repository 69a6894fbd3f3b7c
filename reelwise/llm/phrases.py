"""Content-defined chunking, so that identical passages get the same chunk boundaries.

Uses winnowing (Schleimer, Wilkerson and Aiken, SIGMOD 2003): among the next `reach` n-grams starting
at or after a position, the one with the minimum hash is that position's *anchor*. A *phrase* is the
chunk from one anchor to the end of the next anchor's n-gram.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa

from reelwise.llm.arrays import GOLDEN_GAMMA, flatten_bytes, mix64, run_start_mask

_BYTE_HASHES = mix64(np.arange(1, 257, dtype=np.uint64))
_LOW_32_BITS_MASK = np.uint64(2**32 - 1)


@dataclass(frozen=True)
class PhraseParser:
    """Splits texts into phrases for matching windows of `window` bytes.

    `reach` and `gram` are sized so that a window contains the whole phrase of its first byte's anchor and
    every byte that determines its boundaries. Identical windows thus have the same phrases at the same offsets.
    """

    window: int

    @property
    def reach(self) -> int:
        """Maximum distance between consecutive anchors; the average distance is half of this."""
        return (self.window + 1) // 3

    @property
    def gram(self) -> int:
        """Length of the hashed n-grams, which is also the overlap between consecutive phrases."""
        return self.window - 2 * self.reach + 1

    def cut(self, docs: pa.RecordBatch) -> pa.RecordBatch:
        """Split documents (`doc`, `text`) that are at least one window long into phrases.

        Each phrase has a `start`, a `length` and a 64-bit `fingerprint`. It anchors `windows` consecutive
        windows, the first of which starts `lead` bytes before it.
        """
        data, offsets = flatten_bytes(docs["text"])
        anchors = self._anchors(data)
        is_run_start = run_start_mask(anchors)
        is_run_start[offsets[:-1]] = True
        run_starts = np.flatnonzero(is_run_start)
        rows = np.searchsorted(offsets, run_starts, "right") - 1

        next_in_doc = (
            run_starts[1:] + self.reach - 1 + self.gram <= offsets[rows[:-1] + 1]
        )
        run_start = run_starts[:-1][next_in_doc]
        run_end = run_starts[1:][next_in_doc]
        rows = rows[:-1][next_in_doc]
        start = anchors[run_start]
        end = anchors[run_end] + self.gram
        windows = (
            np.minimum(run_end, offsets[rows + 1] - self.window + 1) - run_start
        ).clip(0)

        raw = data.tobytes()
        phrases = np.array(
            [raw[a:b] for a, b in zip(start.tolist(), end.tolist())], object
        )
        fingerprints = pd.util.hash_array(phrases, categorize=False).view(np.int64)
        columns = {
            "start": start - offsets[rows],
            "length": end - start,
            "lead": start - run_start,
            "windows": windows,
        }
        return pa.record_batch(
            {"doc": docs["doc"].take(rows), "fingerprint": fingerprints}
            | {name: values.astype(np.int32) for name, values in columns.items()}
        )

    def _anchors(self, data: np.ndarray) -> np.ndarray:
        prefix_sums = np.append(np.uint64(0), np.cumsum(_BYTE_HASHES[data]))
        hashes = prefix_sums[self.gram :] - prefix_sums[: -self.gram]
        hashes = (hashes ^ (hashes >> 32)) * np.uint64(GOLDEN_GAMMA)
        rolling_min = (hashes & ~_LOW_32_BITS_MASK) | np.arange(
            len(hashes), dtype=np.uint64
        )
        width = 1
        while width < self.reach:
            step = min(width, self.reach - width)
            rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
            width = width + step
        return (rolling_min & _LOW_32_BITS_MASK).view(np.int64)
