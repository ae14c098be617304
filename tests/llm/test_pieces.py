"""Piece encoding and decoding against the sentencepiece library."""

import os
import random

import sentencepiece

from tests.llm.rows import DOCUMENTS, documents
from vaultmart.llm.pieces import PieceTokenizer, decode_ids, encode_texts

MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")


def test_random_strings():
    pick = random.Random(1)
    library = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    own = PieceTokenizer(MODEL)
    parts = ["a", "b", " ", "  ", "    ", "\n", "\t", "the", "▁", "é", "ß", "中", "😀", "<s>", "<unk>", "<0x0A>", " ", ".", "...", "_", "1", "²", "(", "}", "\\", "\x00", "ing", "tion", "A", "​", "é", "ł", "\r"]
    for _ in range(20_000):
        text = "".join(pick.choice(parts) for _ in range(pick.randint(0, 14)))
        ids = library.encode(text)
        assert own.encode(text) == ids, text
        assert own.decode(ids) == library.decode(ids), text


def test_ids_in_any_order():
    pick = random.Random(4)
    library = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    own = PieceTokenizer(MODEL)
    for _ in range(2000):
        ids = [pick.randrange(library.get_piece_size()) for _ in range(5)]
        ids = [i for i in ids if not library.is_byte(i)]
        assert own.decode(ids) == library.decode(ids), ids


def test_tables(spark):
    library = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    found = decode_ids(encode_texts(documents(spark), MODEL), MODEL).collect()
    assert len(found) == len(DOCUMENTS)
    for r in found:
        assert r.token_ids == library.encode(r.text or "")
        assert r.decoded == library.decode(r.token_ids)
    assert encode_texts(documents(spark, []), MODEL).count() == 0
