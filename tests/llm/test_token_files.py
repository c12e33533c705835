import dataclasses
import random
import tempfile
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from emporium.llm.range_coder import BLOCK, DamagedBlock, decode_ids, encode_ids
from emporium.llm.token_files import read_token_files, token_index, write_token_files


@pytest.mark.parametrize("count", [1, 2, BLOCK - 1, BLOCK, BLOCK + 1, 7 * BLOCK + 5])
@pytest.mark.parametrize("kinds", [1, 3, 49_000])
def test_round_trip(count, kinds):
    rng = np.random.default_rng(count)
    ids = (rng.random(count) ** 4 * kinds).astype(np.uint32)
    assert (decode_ids(encode_ids(ids)) == ids).all()


def test_predictions_save_space():
    phrase = np.random.default_rng(1).integers(0, 40_000, 60)
    coded = encode_ids(np.tile(phrase, 400))
    assert 2 * len(coded.words) < 0.5 * 2 * 60 * 400


def test_damaged_block_is_noticed():
    coded = encode_ids(np.arange(5000) % 700)
    words = coded.words.copy()
    words[40] ^= 21
    with pytest.raises(DamagedBlock):
        decode_ids(dataclasses.replace(coded, words=words))


def test_files_give_ids_back(spark, documents, tokenizers_dir):
    path = f"{tokenizers_dir}/word_bpe_49k.json"
    tokenizer = Tokenizer.from_file(path)
    rng = random.Random(6)
    texts = [" ".join(rng.choice(["Alpha", "beta,", "gamma!", "é", "x1"]) for _ in range(rng.randint(0, 400))) for _ in range(80)]
    texts += [None, "", " \n ", "<|endoftext|> odd", "wide 　 x"]
    folder = tempfile.mkdtemp() + "/tokens"
    write_token_files(documents(texts), folder, path, end_id=2)
    tokens = read_token_files(spark, folder)
    ids = {r["doc_id"]: r["ids"] for r in tokens.collect()}
    start = 0
    for row in sorted(token_index(tokens).collect()):
        want = tokenizer.encode(texts[row["doc_id"] // 3] or "", add_special_tokens=False).ids + [2]
        assert ids.pop(row["doc_id"]) == want and row["start"] == start and row["n_tokens"] == len(want)
        assert row["ids_crc32"] == zlib.crc32(np.array(want, "<u4").tobytes())
        start += len(want)
    assert not ids


def test_empty_table(spark, documents, tokenizers_dir):
    folder = tempfile.mkdtemp() + "/tokens"
    write_token_files(documents(["x"]).limit(0), folder, f"{tokenizers_dir}/word_bpe_49k.json", end_id=2)
    assert token_index(read_token_files(spark, folder)).collect() == []
