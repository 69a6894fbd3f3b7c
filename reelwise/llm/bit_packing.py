"""Fixed-width bit packing of unsigned integers. Id `i` starts at bit `i * bit_width`, least significant bit first."""

import numpy as np

_WORD_BYTES = 8


def bits_for(vocabulary_size: int) -> int:
    """Return the minimum bit width needed to store every id below `vocabulary_size`."""
    return max(1, (vocabulary_size - 1).bit_length())


def pack(ids: np.ndarray, bit_width: int) -> bytes:
    """Pack ids into `bit_width` bits each (at most 32). Only the last byte is padded."""
    if len(ids) and not 0 <= ids.min() <= ids.max() < 2**bit_width:
        raise ValueError(f"An id does not fit into {bit_width} bits.")
    id_bytes = ids.astype("<u4").view(np.uint8).reshape(-1, 4)
    return np.packbits(
        np.unpackbits(id_bytes, axis=1, count=bit_width, bitorder="little"),
        bitorder="little",
    ).tobytes()


def unpack(data: bytes, bit_width: int, start: int, stop: int) -> np.ndarray:
    """Unpack the ids at indices `[start, stop)`, reading only the bytes that contain them."""
    first_byte = start * bit_width // 8
    chunk = bytes(data[first_byte : -(-stop * bit_width // 8)])
    # View an overlapping 64-bit word at each byte offset, so that every id fits within a single word.
    words = np.ndarray(len(chunk) + 1, "<u8", chunk + bytes(_WORD_BYTES), strides=(1,))
    bit_offsets = np.arange(start, stop) * bit_width - 8 * first_byte
    return (
        (words[bit_offsets >> 3] >> (bit_offsets & 7).view(np.uint64))
        & np.uint64(2**bit_width - 1)
    ).astype("<u4")
