"""Piece ids and spans against the sentencepiece library itself, on invented texts."""

import hashlib

import pytest
import sentencepiece
from sentencepiece import sentencepiece_model_pb2

from tidemark.llm import pieces

TEXTS = [
    "", " ", "    ", "  a  b ", "\n\n x", "▁a ▁▁b", "a\tb　c", "日本語 text​", "\x00 a", "😀😀 x", "x ",
    "Ａｂｃ ﬁ ﬀx ㌀ ①②  ½ Ünï", "é ạ̈ ㍿", "long " * 3000,
]


def folding_model() -> bytes:
    """The word model with the rules of Unicode compatibility folding compiled in."""
    rules = sentencepiece.SentencePieceNormalizer(rule_name="nfkc_cf", add_dummy_prefix=True, remove_extra_whitespaces=True)
    proto = sentencepiece_model_pb2.ModelProto.FromString(pieces.model_bytes())
    compiled = sentencepiece_model_pb2.ModelProto.FromString(rules.serialized_model_proto()).normalizer_spec
    proto.normalizer_spec.CopyFrom(compiled)
    proto.normalizer_spec.escape_whitespaces = True
    return proto.SerializeToString()


@pytest.mark.parametrize("model", [pieces.model_bytes, folding_model])
def test_ids_and_spans(model):
    encoder = pieces.PieceEncoder(model())
    for text in TEXTS:
        got = encoder.encode(text)
        source = text.encode()
        assert got.ids == encoder.processor.encode(text)
        for piece, start, end, following in zip(got.ids, got.starts, got.ends, [*got.starts[1:], None]):
            assert start <= end <= len(source) and following in (end, None)
            name = encoder.processor.id_to_piece(piece).replace("▁", " ").encode()
            if model is pieces.model_bytes and "▁" not in text and not name.startswith(b"<0x"):
                assert name in (source[start:end], b" " + source[start:end])
    # a ligature's two letters come from the same three source bytes
    if model is folding_model:
        ids, starts, ends = encoder.encode("ﬁ x")
        assert (starts[0], ends[-1]) == (0, 5)


def test_round_trip_digests(spark):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate([*TEXTS, None])], "doc_id long, text string, ids string")
    model = pieces.model_bytes()
    library = pieces.PieceEncoder(model).processor
    sha = lambda t: hashlib.sha256(t.encode()).hexdigest()
    rows = {r.doc_id: r for r in pieces.round_trip_digests(docs, model).collect()}
    for i, text in enumerate([*TEXTS, ""]):
        ids = library.encode(text)
        want = (i, len(ids), sha(",".join(map(str, ids))), sha(library.decode(ids)), len(text.encode()))
        assert tuple(rows[i]) == want
    encoded = pieces.encode_pieces(docs, model)
    assert {r.doc_id: r.text for r in pieces.decode_pieces(encoded, model).collect()}[4] == "\n\n x"
    assert pieces.round_trip_digests(docs.limit(0), model).count() == 0
