"""Compare sampling from a unigram model without byte fallback against SentencePiece's n-best search."""

import math
import struct

import pytest
from sentencepiece import SentencePieceProcessor

from reelwise.llm.pieces import decode_pieces, sample_segmentations
from tests.llm.support import collect_by_id, documents

# Synthetic vocabulary mapping each piece to its log-probability.
SCORES = {
    "▁": -2.1,
    "a": -2.6,
    "b": -3.2,
    "é": -4.3,
    "▁a": -1.7,
    "ab": -2.9,
    "ba": -3.8,
    "▁ab": -3.1,
    "bé": -5.4,
}

# Piece type enum values in a SentencePiece model file.
NORMAL, UNKNOWN, CONTROL = 1, 2, 3


def encode_protobuf_field(field_number, payload):
    """Encode a length-delimited protobuf field. The payload length must fit in a single-byte varint."""
    return bytes([field_number << 3 | 2, len(payload)]) + payload


def piece(text, score, piece_type):
    return encode_protobuf_field(
        1,
        encode_protobuf_field(1, text.encode())
        + struct.pack("<BfBB", 2 << 3 | 5, score, 3 << 3, piece_type),
    )


@pytest.fixture(scope="module")
def model_file(tmp_path_factory):
    special_pieces = [
        piece("<unk>", 0, UNKNOWN),
        piece("<s>", 0, CONTROL),
        piece("</s>", 0, CONTROL),
    ]
    normal_pieces = [piece(text, score, NORMAL) for text, score in SCORES.items()]
    path = tmp_path_factory.mktemp("unigram") / "tiny.model"
    path.write_bytes(
        b"".join(
            [
                *special_pieces,
                *normal_pieces,
                encode_protobuf_field(3, encode_protobuf_field(1, b"identity")),
            ]
        )
    )
    return str(path)


@pytest.mark.parametrize("alpha", [0.2, 1.0])
def test_segmentations_and_entropy_match_sentencepiece(spark, model_file, alpha):
    model = SentencePieceProcessor(model_file=model_file)
    text = "abab abé ba"
    samples = (
        sample_segmentations(documents(spark, [text]), model_file, k=500, alpha=alpha)
        .first()
        .segmentations
    )
    assert sorted(sample.ids for sample in samples) == sorted(
        model.nbest_encode_as_ids(text, 500)
    )
    assert max(samples, key=lambda sample: sample.log_prob).ids == model.encode(text)
    entropy = -sum(math.exp(sample.log_prob) * sample.log_prob for sample in samples)
    weights = [
        math.exp(alpha * sum(map(model.get_score, ids)))
        for ids in model.nbest_encode_as_ids(text, 500)
    ]
    probs = [weight / sum(weights) for weight in weights]
    assert len(weights) < 500
    assert entropy == pytest.approx(
        -sum(prob * math.log(prob) for prob in probs), rel=1e-4
    )


def test_out_of_vocabulary_character_maps_to_one_unknown_piece(spark, model_file):
    model = SentencePieceProcessor(model_file=model_file)
    texts = ["abxab", "ab梦 a", "🙂", "ñb"]
    sampled_df = sample_segmentations(documents(spark, texts), model_file, k=100)
    rows = collect_by_id(
        sampled_df.withColumn(
            "decoded", decode_pieces(sampled_df.segmentations[0].ids, model_file)
        )
    )
    for doc_id, text in enumerate(texts):
        samples = rows[doc_id].segmentations
        assert sorted(sample.ids for sample in samples) == sorted(
            model.nbest_encode_as_ids(text, 100)
        )
        assert not any(sample.lossless for sample in samples)
        assert rows[doc_id].decoded == model.decode(samples[0].ids)
