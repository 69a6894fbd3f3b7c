"""Compute shingle sets, SuperMinHash signatures (Ertl, 2017) and LSH band keys for a batch of texts."""

from itertools import pairwise

import numpy as np
import pyarrow as pa

from reelwise.llm.arrays import (
    mix64,
    lengths_to_offsets,
    parent_indices,
    random_bits,
    concat_ranges,
    run_start_mask,
)
from reelwise.llm.words import WHITE_SPACE, split_words

_FRACTION_BITS = 32
_FRACTION_MASK = np.uint64(2**_FRACTION_BITS - 1)
_UNSET = np.iinfo(np.uint64).max


def shingle_sets(texts: pa.Array, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes in a flat array, with per-text offsets.

    Words are split on ASCII whitespace, with A to Z lowercased. A text with fewer than
    `shingle_words` words produces a single shingle, and a text without words produces none.
    """
    words = split_words(texts, WHITE_SPACE)
    word_counts = np.diff(words.offsets)
    padded_starts = lengths_to_offsets(word_counts + shingle_words)
    padded = np.zeros(padded_starts[-1], np.uint64)
    padded[concat_ranges(padded_starts[:-1], word_counts)] = words.hashes()

    shingle_counts = np.where(
        word_counts > 0, np.maximum(word_counts - shingle_words + 1, 1), 0
    )
    starts = concat_ranges(padded_starts[:-1], shingle_counts)
    hashes = np.zeros(shingle_counts.sum(), np.uint64)
    for position in range(shingle_words):
        hashes = mix64(hashes + padded[starts + position])

    offsets = lengths_to_offsets(shingle_counts)
    for start, stop in pairwise(offsets):
        hashes[start:stop].sort()
    is_run_start = run_start_mask(parent_indices(offsets), hashes)
    return hashes[is_run_start], lengths_to_offsets(is_run_start)[offsets]


def compute_signatures(
    elements: np.ndarray, offsets: np.ndarray, size: int
) -> np.ndarray:
    """Compute one signature per set. Two sets match in a slot with probability equal to their Jaccard similarity.

    Each element seeds a Fisher-Yates shuffle of the slots. The slot drawn at step `j` gets a
    candidate value between `j` and `j + 1`, and each slot keeps its minimum. No element has small
    values in every slot, which reduces variance compared with independent hash functions. A set
    stops early once all its slots are filled, since later steps only produce larger values.
    """
    signatures = np.full((len(offsets) - 1, size), _UNSET, np.uint64)
    set_ids = parent_indices(offsets)

    def draw(seeds: np.ndarray, step: int) -> tuple[np.ndarray, np.ndarray]:
        bits = random_bits(seeds, step)
        swap_idx = step + (
            (bits >> _FRACTION_BITS) * np.uint64(size - step) >> _FRACTION_BITS
        ).astype(np.int64)
        return swap_idx, (bits & _FRACTION_MASK) | np.uint64(step << _FRACTION_BITS)

    def update_slots(
        sets: np.ndarray, slots: np.ndarray, candidates: np.ndarray
    ) -> np.ndarray:
        np.minimum.at(signatures.reshape(-1), sets * size + slots, candidates)
        return (signatures == _UNSET).any(axis=1)[sets]

    # Large sets finish in the first step, so permutations are only allocated for elements of small sets.
    slots, candidates = draw(elements, 0)
    is_active = update_slots(set_ids, slots, candidates)
    elements = elements[is_active]
    set_ids = set_ids[is_active]
    row_offsets = np.arange(is_active.sum()) * size
    permutations = np.tile(
        np.arange(size, dtype=np.min_scalar_type(size)), len(elements)
    )
    permutations[row_offsets + slots[is_active]] = 0
    for step in range(1, size):
        if not len(elements):
            break
        swap_idx, candidates = draw(elements, step)
        slots = permutations[row_offsets + swap_idx]
        permutations[row_offsets + swap_idx] = permutations[row_offsets + step]
        is_active = update_slots(set_ids, slots, candidates)
        elements = elements[is_active]
        set_ids = set_ids[is_active]
        row_offsets = row_offsets[is_active]
    return signatures


def rows_per_band(size: int, similarity: float, miss_rate: float) -> int:
    """Return the largest band size whose false negative rate at exactly `similarity` is at most `miss_rate`."""
    valid_sizes = [
        rows
        for rows in range(1, size + 1)
        if (1 - similarity**rows) ** (size // rows) <= miss_rate
    ]
    if not valid_sizes:
        raise ValueError(
            f"A signature of {size} values is too short for a similarity of {similarity}."
        )
    return max(valid_sizes)


def band_keys(signatures: np.ndarray, band_size: int) -> np.ndarray:
    """Return one 64-bit key per signature and band. Equal values in different bands give different keys."""
    num_bands = signatures.shape[1] // band_size
    keys = mix64(np.arange(1, num_bands + 1, dtype=np.uint64))
    for row in range(band_size):
        keys = mix64(keys + signatures[:, row : num_bands * band_size : band_size])
    return keys
