import json
import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from caremart.llm import packing
from tests.llm.tables import ODD_TEXTS, documents

FILE = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")


@pytest.mark.skipif(not os.path.exists(FILE), reason="no tokenizer files")
def test_round_trip_and_little_padding(spark):
    tokenizer = Tokenizer.from_file(FILE)
    tokenizer.encode_special_tokens = True
    draw = random.Random(8)
    texts = ["".join(draw.choices([" ", " ", "\n", "\t", "a", "'s", "é1", ". ", "tion", " "], k=12)) for _ in range(500)]
    texts += [" ".join(draw.choices(["the", "bird", "sings,", "loud"], k=draw.randrange(3000))) for _ in range(150)]
    texts += [*ODD_TEXTS, "<|endoftext|> a <|endoftext|>"]
    df = documents(spark, texts).repartition(3)
    pieces = packing.pack_documents(df, FILE).collect()
    report = {(row.doc_id, row.start): row for row in packing.packing_report(df, FILE).collect()}
    by_document, by_sequence = {}, {}
    for piece in pieces:
        assert len(piece.ids) == 4 * piece.length > 0
        assert report[piece.doc_id, piece.start].ids_crc32 == zlib.crc32(piece.ids)
        by_document.setdefault(piece.doc_id, []).append(piece)
        by_sequence.setdefault(piece.sequence_id, []).append(piece)
    assert len(by_document) == len(texts)
    for number, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4").tobytes()
        own = sorted(by_document[number], key=lambda piece: piece.start)
        assert [piece.start for piece in own] == [sum(p.length for p in own[:n]) for n in range(len(own))]
        assert b"".join(bytes(piece.ids) for piece in own) == ids, text
        assert {piece.doc_tokens for piece in own} == {len(ids) // 4}
    for own in by_sequence.values():
        own.sort(key=lambda piece: piece.offset)
        assert [piece.offset for piece in own] == [sum(p.length for p in own[:n]) for n in range(len(own))]
        assert own[-1].offset + own[-1].length <= packing.SEQUENCE_TOKENS
    total = sum(piece.length for piece in pieces)
    assert total > 0.97 * packing.SEQUENCE_TOKENS * (len(by_sequence) - 3)


def test_pieces_fill_their_class():
    for size in range(1, 10_000):
        pieces = list(packing.piece_lengths(size))
        assert sum(length for _, length in pieces) == size
        for parts, length in pieces:
            assert parts * length <= packing.SEQUENCE_TOKENS
            if parts:
                assert packing.SEQUENCE_TOKENS - parts * length <= packing.SEQUENCE_TOKENS // packing.MAX_WASTE


def test_byte_names_cover_all_bytes():
    names = json.loads('{"!": 0, "\\u0120a": 1, "\\u0143": 2}')
    assert packing.token_ranks(names) == {b"!": 0, b" a": 1, b"\xad": 2}


@pytest.mark.skipif(not os.path.exists(FILE), reason="no tokenizer files")
def test_empty_table(spark):
    assert packing.packing_report(documents(spark, []), FILE).count() == 0
