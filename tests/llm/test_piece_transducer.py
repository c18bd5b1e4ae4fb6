"""Encoding equals the SentencePiece library, and decoding restores the text."""

import random
import sys
import zlib

import pytest
import sentencepiece
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2 as model_pb2

from colscrub.llm.piece_transducer import BYTE, UNIGRAM, USER_DEFINED, PieceTransducer, Remembered, decode_tokens, default_model, document_tokens, encode_texts

TEXTS = ["a  b\nc\t é 漢🙂", "  lead", "trail  ", "", "<s> </s>", "a　b", "\x00\x01", "aaaaaaaaaaaaa       aaa", "ab" * 5000]


def test_ids_equal_the_library():
    draw = random.Random(1)
    texts = TEXTS + ["".join(draw.choice("  abetinosr.é\n1漢0=-") for _ in range(60)) for _ in range(1000)]
    library, own = sentencepiece.SentencePieceProcessor(model_file=default_model()), PieceTransducer.load(default_model())
    for text in texts:
        assert own.encode(text) == library.encode(text)
        assert own.decode(own.encode(text)) == text


def test_remembered_words_take_little_memory():
    library, own = sentencepiece.SentencePieceProcessor(model_file=default_model()), PieceTransducer.load(default_model())
    text = "▁plain spaces and▁marks ▁ give the same wxqzjvk ids"
    assert own.encode(text) == library.encode(text)
    own = PieceTransducer.load(default_model())
    own.encode("short words wxqzjvk")
    assert max(sys.getsizeof(word) + sys.getsizeof(ids) for word, ids in own.words.items()) <= 110


def test_words_not_used_lately_are_forgotten():
    asked = []
    memory = Remembered(lambda word: asked.append(word) or word, most=10)
    for number in range(100):
        assert (memory[number], memory["often"]) == (number, "often")
        assert len(memory) + len(memory.older) <= 20
    assert asked.count("often") == 1


def changed_model(folder, change):
    """The supplied model with other settings; ``change`` edits its message."""
    message = model_pb2.ModelProto()
    with open(default_model(), "rb") as file:
        message.ParseFromString(file.read())
    change(message)
    path = f"{folder}/changed.model"
    with open(path, "wb") as file:
        file.write(message.SerializeToString())
    return path


def character_rules(message):
    rules = model_pb2.ModelProto.FromString(sentencepiece.SentencePieceNormalizer(rule_name="nmt_nfkc").serialized_model_proto())
    message.normalizer_spec.precompiled_charsmap = rules.normalizer_spec.precompiled_charsmap
    message.normalizer_spec.remove_extra_whitespaces = True


def no_bytes(message):
    message.trainer_spec.byte_fallback = False
    kept = [p for p in message.pieces if p.type != BYTE]
    del message.pieces[:]
    message.pieces.extend(kept)


def user_pieces(message):
    for at, text in ((5000, "<sep>"), (5001, "ab c".replace(" ", "▁")), (5002, "er"), (5003, "12")):
        message.pieces[at].piece, message.pieces[at].type = text, USER_DEFINED
    seen = set()
    for piece in message.pieces:  # no piece may occur twice
        while piece.piece in seen:
            piece.piece += "¤"
        seen.add(piece.piece)


def unigram(message):
    no_bytes(message)
    message.trainer_spec.model_type = UNIGRAM
    for piece in message.pieces:
        piece.score = -2.0 - len(piece.piece) ** 0.5 - zlib.crc32(piece.piece.encode()) % 997 / 997


@pytest.mark.parametrize("changes", [[character_rules], [no_bytes], [user_pieces], [unigram], [character_rules, no_bytes, user_pieces]])
def test_other_models(tmp_path, changes):
    path = changed_model(tmp_path, lambda message: [change(message) for change in changes])
    library, own = sentencepiece.SentencePieceProcessor(model_file=path), PieceTransducer.load(path)
    draw = random.Random(4)
    texts = ["", " ", "漢字 漢", "Ｆｕｌｌ  ﬁ ² \t x　y ", "e\u0301 a\u0308b", "한글 \u1112\u1161\u11ab", "a<sep>b ab c", "water 1212"]
    texts += ["".join(draw.choice("  abcer12é漢字ﬁ²\u0301\t\n<sep>ｅ") for _ in range(40)) for _ in range(500)]
    cost = lambda ids: sum(own.costs[i] for i in ids)
    for text in texts:
        ids, wanted = own.encode(text), library.encode(text)
        # Between paths of equal cost, such as p + pp and pp + p, rounding in the library decides.
        assert ids == wanted or own.kind == UNIGRAM and cost(ids) == pytest.approx(cost(wanted), abs=1e-4) and own.decode(ids) == own.decode(wanted), text


def test_unigram_takes_the_cheapest_path():
    pieces = [("<unk>", 0.0, 2), ("▁a", -3.0, 1), ("b", -1.0, 1), ("▁ab", -4.5, 1), ("▁", -1.0, 1), ("ab", -1.5, 1)]
    model = PieceTransducer(pieces, UNIGRAM)
    assert [pieces[i][0] for i in model.encode("ab b")] == ["▁", "ab", "▁", "b"]
    assert model.encode("c") == [4, 0]


def test_tables(spark, small):
    df = spark.createDataFrame([(None, None, 1), *((i, t, 2) for i, t in enumerate(TEXTS))], "doc_id long, text string, token_ids int")
    encoded = encode_texts(df, default_model(), ["doc_id", "token_ids"])
    back = decode_tokens(encoded, default_model(), ["doc_id"])
    assert {r.doc_id: r.text for r in back.collect()} == {None: "", **dict(enumerate(TEXTS))}
    assert encode_texts(df.limit(0), default_model(), []).count() == 0
    assert document_tokens(spark, small).where(~F.col("round_trip")).count() == 0
