"""Sentencepiece ids against the library's own encoder."""

import os
import random

import numpy as np
import pytest
import sentencepiece

from emporium.llm.piece_ids import encode_pieces
from emporium.llm.piece_merges import PieceEncoder


@pytest.fixture(scope="module")
def model(tokenizers_dir):
    return os.path.join(tokenizers_dir, "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def encoder(model):
    return PieceEncoder(model)


def ids_of(encoder, text):
    return np.frombuffer(encoder.encode(text), "<u4").tolist()


ODD_TEXTS = [
    "", " ", "  ", "   a", "a  ", "a \n b", "\n", "\n\n x", "a\n", "\na", " \n ", "日本語のテキスト", "x\ty\r\n", "<s> </s> <0x0A>",
    "a▁b▁▁c", "a" * 3000, " " * 100, " " * 31 + "x", " " * 15 + "͸", "\x00", "\U0001f600 ́",
]


def test_odd_texts(encoder):
    for text in ODD_TEXTS:
        assert ids_of(encoder, text) == encoder.processor.encode(text, add_bos=True, add_eos=True), text


def test_random_joins_of_pieces(encoder):
    r = random.Random(7)
    pieces = [encoder.processor.id_to_piece(i).replace("▁", " ") for i in range(259, encoder.processor.get_piece_size())]
    for _ in range(5000):
        text = "".join(r.choice(pieces) if r.random() < 0.7 else r.choice(" \n\taeiouéß019.,-_") for _ in range(r.randint(1, 12)))
        assert ids_of(encoder, text) == encoder.processor.encode(text, add_bos=True, add_eos=True), text


def test_documents(spark, documents, model):
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    texts = [*ODD_TEXTS, None, "word " * 50_000, "twice", "twice"]
    # These columns bear names that the result uses too.
    frame = documents(texts).withColumnsRenamed({"lang": "ids", "source": "decoded"})
    rows = {r["doc_id"]: r for r in encode_pieces(frame, model).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        want = library.encode(text or "", add_bos=True, add_eos=True)
        assert np.frombuffer(rows[3 * i]["ids"], "<u4").tolist() == want
        assert rows[3 * i]["decoded"] == library.decode(want)


def test_no_documents(documents, model):
    assert encode_pieces(documents([]), model).collect() == []
