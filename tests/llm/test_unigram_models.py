"""Check unigram sampling against the SentencePiece library, using a synthetic model."""

import math
import struct

import pytest
from sentencepiece import SentencePieceProcessor

from tests.llm.corpus import documents
from tests.support import assert_rows_equal
from zvirka.llm.segmentation import sample_segmentations

SCORES = {
    "▁": -2.5,
    "a": -3.25,
    "b": -3.5,
    "é": -6.5,
    "ab": -4.25,
    "ba": -5.5,
    "▁a": -4.75,
    "▁ab": -5.25,
    "bé": -7.5,
}
# Enum values from the SentencePiece model protobuf schema.
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6
UNIGRAM = 1


def encode_varint(number):
    return (
        bytes([number])
        if number < 128
        else bytes([number & 127 | 128]) + encode_varint(number >> 7)
    )


def field(number, value):
    """Serialize a single protobuf field."""
    if isinstance(value, float):
        return encode_varint(number << 3 | 5) + struct.pack("<f", value)
    if isinstance(value, int):
        return encode_varint(number << 3) + encode_varint(value)
    return encode_varint(number << 3 | 2) + encode_varint(len(value)) + value


def write_model(folder, byte_fallback=True):
    pieces = [("<unk>", 0.0, UNKNOWN), ("<s>", 0.0, CONTROL), ("</s>", 0.0, CONTROL)]
    pieces += [(f"<0x{byte:02X}>", 0.0, BYTE) for byte in range(256) if byte_fallback]
    pieces += [(piece, score, NORMAL) for piece, score in SCORES.items()]
    piece_fields = (
        field(1, field(1, piece.encode()) + field(2, score) + field(3, kind))
        for piece, score, kind in pieces
    )
    trainer_spec = field(3, UNIGRAM) + field(35, byte_fallback)
    normalizer_spec = field(1, b"identity") + field(4, False)
    path = folder / "unigram.model"
    path.write_bytes(
        b"".join(piece_fields) + field(2, trainer_spec) + field(3, normalizer_spec)
    )
    return str(path)


@pytest.mark.parametrize("alpha", [1.0, 0.25])
def test_segmentations_and_probabilities_match_sentencepiece(spark, tmp_path, alpha):
    model_file = write_model(tmp_path)
    texts = ["abab aba", "abé  ba", "ab漢ba"]
    model = SentencePieceProcessor(model_file=model_file)
    expected = []
    for doc_id, text in enumerate(texts):
        segmentations = model.nbest_encode_as_ids(text, 512)
        scores = [alpha * sum(map(model.get_score, ids)) for ids in segmentations]
        log_total = math.log(sum(map(math.exp, scores)))
        expected += [
            (doc_id, ids, score - log_total, True)
            for ids, score in zip(segmentations, scores)
        ]
    result = sample_segmentations(
        documents(spark, enumerate(texts)), model_file, samples=512, alpha=alpha
    )
    assert len(expected) > 10 * len(texts)
    assert_rows_equal(
        result.select("doc_id", "ids", "log_prob", "round_trip"), expected
    )


def test_rejects_model_without_byte_fallback(spark, tmp_path):
    with pytest.raises(ValueError, match="no byte fallback"):
        sample_segmentations(
            documents(spark, []), write_model(tmp_path, byte_fallback=False)
        )
