import random

import numpy as np
import pyarrow as pa
import pytest

from emporium.llm.text_buffers import string_buffer
from emporium.llm.token_ids import PieceTokenizer, PlaceTable
from emporium.llm.word_merges import WordMerges

#: Made up for the tests: letters, marks, spaces and special tokens that are cleaned in different ways.
PARTS = [
    "a", "B", "'", "'s", "'Re", "é", "É", "é", "Σ", "ΑΣ", "İ", "ß", "1", "²", "½", "<|endoftext|>", "<|ENDOFTEXT|>", " ", "\n", "　", "\xa0",
    "\x1c", "\x00", "中", "가", "ᄀ", "!", "...", "_", "Ё", "😀", "x" * 60, "\x85", "the", "ING", "-",
]


@pytest.fixture
def tokenizer(tokenizers_dir):
    return PieceTokenizer(f"{tokenizers_dir}/word_bpe_49k.json")


def test_same_ids_as_tokenizers(tokenizer):
    rng = random.Random(4)
    texts = ["".join(rng.choice(PARTS) for _ in range(rng.randint(0, 14))) for _ in range(3000)]
    ids, ends = tokenizer.encode(*string_buffer(pa.array(texts)))
    for text, first, last in zip(texts, ends[:-1], ends[1:]):
        assert ids[first:last].tolist() == tokenizer._tokenizer.encode(text, add_special_tokens=False).ids, repr(text)


def test_each_word_is_merged_once(tokenizer, monkeypatch):
    merged, merge = [], WordMerges._merge
    monkeypatch.setattr(WordMerges, "_merge", lambda self, words: merged.extend(words) or merge(self, words))
    for text in ("Word word, (word) word. WORD!", "\nword\tWord,word"):
        tokenizer.encode(*string_buffer(pa.array([text])))
    assert sorted(merged) == [b"!", b"(", b")", b",", b".", b"word"]


def test_place_table_grows():
    keys = np.unique(np.random.default_rng(2).integers(0, 1 << 63, 5000, np.int64)).astype(np.uint64) << np.uint64(3)
    table = PlaceTable(8)
    for first in range(0, len(keys) - 100, 700):
        part = keys[first : min(first + 700, len(keys) - 100)]
        table.add(part, np.arange(first, first + len(part)))
    assert table.find(keys).tolist() == [*range(len(keys) - 100), *[-1] * 100]
