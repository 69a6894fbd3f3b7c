"""Array-backed SentencePiece vocabulary: piece bytes, log-probabilities and a lookup trie."""

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from reelwise.llm.arrays import to_binary_array, flatten_bytes, flatten_lists

_SPACE_MARK = "▁"


class PieceVocabulary:
    """Vocabulary loaded from a SentencePiece model file, with whitespace markers replaced by spaces.

    For a unigram model, `log_probs` holds the model's scores. A BPE model only provides merge ranks,
    so its probabilities are derived from those ranks using Zipf's law.
    """

    def __init__(self, model_file: str):
        self._model = model = SentencePieceProcessor(model_file=model_file)
        ids = range(model.get_piece_size())
        id_to_byte = {
            id_: int(model.id_to_piece(id_)[1:-1], 16)
            for id_ in ids
            if model.is_byte(id_)
        }
        special_ids = {
            id_
            for id_ in ids
            if model.is_control(id_) or model.is_unknown(id_) or model.is_unused(id_)
        }
        normal_ids = (
            id_ for id_ in ids if id_ not in special_ids and id_ not in id_to_byte
        )
        pieces = {
            id_: model.id_to_piece(id_).replace(_SPACE_MARK, " ").encode()
            for id_ in normal_ids
        }

        self.unknown_id = model.unk_id()
        self.byte_ids = (
            np.array(sorted(id_to_byte, key=id_to_byte.get), np.int32)
            if id_to_byte
            else None
        )
        surface_forms = pieces | {
            id_: bytes([byte]) for id_, byte in id_to_byte.items()
        }
        surface_forms[self.unknown_id] = model.decode([self.unknown_id]).encode()
        self._spellings = pa.array(
            [surface_forms.get(id_, b"") for id_ in ids], pa.large_binary()
        )
        self._added_prefix = (
            b" " if model.normalize("a").startswith(_SPACE_MARK) else b""
        )

        scores = np.array([model.get_score(id_) for id_ in pieces])
        if (scores == scores.round()).all():
            frequencies = 1 / np.arange(1, len(pieces) + 1)
            scores = np.log(frequencies / frequencies.sum())
        self.log_probs = np.full(len(ids), scores.min())
        self.log_probs[list(pieces)] = scores

        # Whether two bytes can be adjacent within a piece or a UTF-8 character.
        self.can_adjoin = np.zeros((256, 256), bool)
        self.can_adjoin[:, 0x80:0xC0] = True
        for pair in {
            pair for piece in pieces.values() for pair in zip(piece, piece[1:])
        }:
            self.can_adjoin[pair] = True
        self._build_trie({piece: id_ for id_, piece in pieces.items()})

    def normalize(self, texts: pa.Array) -> pa.Array:
        """Return the normalised texts as bytes, including any leading space the model adds. Nulls become empty."""
        normalized = (self._model.normalize(text or "") for text in texts.to_pylist())
        return pa.array(
            [text.replace(_SPACE_MARK, " ").encode() for text in normalized],
            pa.large_binary(),
        )

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode id lists to text. Null lists stay null; null or out-of-range ids decode as the unknown piece."""
        flat_ids, offsets = flatten_lists(ids)
        flat_ids = flat_ids.fill_null(-1).to_numpy()
        valid_ids = np.where(
            (flat_ids >= 0) & (flat_ids < len(self._spellings)),
            flat_ids,
            self.unknown_id,
        )
        data, piece_offsets = flatten_bytes(self._spellings.take(valid_ids))
        raw_texts = to_binary_array(data, piece_offsets[offsets]).to_pylist()
        texts = [
            text.removeprefix(self._added_prefix).decode(errors="replace")
            for text in raw_texts
        ]
        return pa.array(texts, pa.string(), mask=np.asarray(ids.is_null()))

    def matches(
        self, data: np.ndarray, bytes_left: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield (length, start offsets, piece ids) per length for the matches that fit within `bytes_left`."""
        starts = np.arange(len(data))
        nodes = np.zeros(len(data), np.intp)
        for length in count(1):
            children = self._first_slot[nodes] + data.take(
                starts + length - 1, mode="clip"
            )
            active = np.flatnonzero(
                (self._parent[children] == nodes) & (bytes_left[starts] >= length)
            )
            if not len(active):
                return
            starts, nodes = starts[active], children[active]
            matched = np.flatnonzero(self._piece_at[nodes] >= 0)
            yield length, starts[matched], self._piece_at[nodes[matched]]

    def _build_trie(self, piece_ids: dict[bytes, int]) -> None:
        """Build a double-array trie. A node's child is at `first_slot + byte` if that slot's parent is the node."""
        transitions = defaultdict(set)
        for piece in piece_ids:
            for length, byte in enumerate(piece):
                transitions[piece[:length]].add(byte)
        size = 2 * 256 + sum(
            max(next_bytes) - min(next_bytes) + 1 for next_bytes in transitions.values()
        )
        self._first_slot = np.zeros(size, np.intp)
        self._parent, self._piece_at = np.full((2, size), -1, np.int32)
        prefix_to_slot, next_slot = {b"": 0}, 256
        for prefix in sorted(transitions, key=len):
            node = prefix_to_slot[prefix]
            first_slot = next_slot - min(transitions[prefix])
            self._first_slot[node], next_slot = (
                first_slot,
                first_slot + max(transitions[prefix]) + 1,
            )
            for byte in transitions[prefix]:
                child = prefix + bytes([byte])
                slot = first_slot + byte
                prefix_to_slot[child], self._parent[slot], self._piece_at[slot] = (
                    slot,
                    node,
                    piece_ids.get(child, -1),
                )
