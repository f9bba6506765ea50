"""Token files against encoding each whole text, and packing as an exact round trip."""

import os
from zlib import crc32

import numpy as np
import pytest

from feedbackforge.llm import token_files
from feedbackforge.llm.packing import BLOCK_IDS, pack, unpack


@pytest.mark.parametrize("top", [1, 2, 200, 49_408, 1 << 31, 1 << 60, (1 << 64) - 1])
def test_round_trip(top):
    rng = np.random.default_rng(top % 1000)
    for size in (0, 1, 59, 240, BLOCK_IDS, 5_000):
        ids = rng.integers(0, top, size=size, dtype=np.uint64, endpoint=True) >> rng.integers(0, 50, size=size, dtype=np.uint64)
        packed = pack(ids)
        assert (unpack(packed) == ids).all()
        for block in range(len(packed.blocks)):
            assert (unpack(packed, block, block + 1) == ids[block * BLOCK_IDS : (block + 1) * BLOCK_IDS]).all()


def test_small_ids_take_few_words():
    assert len(pack(np.zeros(BLOCK_IDS, dtype=np.uint64)).words) < 20
    assert len(pack(np.full(BLOCK_IDS, 30_000, dtype=np.uint64)).words) == BLOCK_IDS // 4


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_files_hold_the_ids_of_whole_texts(spark, scratch, tokenizer_file):
    from tokenizers import Tokenizer

    # Made-up texts with special tokens, contractions, composed letters and unusual blanks.
    texts = [
        "It's the CAT's, isn't it?! we'll see...", "x<|endoftext|>y <|START", None, "", "  \n", "Ünïcode İstanbul Éte ́ á,", "12345 a1b2.",
        "tail space here\x1fthere", "ΣΟΦΟΣ, Σ.", "क़लम हिन्दी. 東京タワー、", "e.g., etc., ...,", "don't.don't,' 's 's. o'clock's", "same", "same", "word " * 9_000,
    ]
    rows = [(n - 3, text, "extra") for n, text in enumerate(texts)] + [(None, "no id", "extra")]
    from feedbackforge.session import ship_package

    ship_package(spark)
    documents = spark.createDataFrame(rows, "doc_id long, text string, part string").repartition(4)
    path = f"{scratch}/tokens"
    token_files.write_token_files(documents, path, tokenizer_file, 2)
    tokenizer, expected, start = Tokenizer.from_file(tokenizer_file), [], 0
    for doc_id, text, _ in sorted(rows, key=lambda row: (row[0] is not None, row[0] or 0)):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        expected.append((doc_id, start, ids))
        start += len(ids)
    found = token_files.read_token_files(spark, path).collect()
    assert sorted(((x.doc_id, x.start, x.ids) for x in found), key=lambda x: x[1]) == expected
    sums = {x.start: (x.n_tokens, x.ids_crc32) for x in token_files.token_checksums(spark, path).collect()}
    assert sums == {start: (len(ids), crc32(np.array(ids, "<u4").tobytes())) for _, start, ids in expected}


def test_empty_table(spark, scratch, tokenizer_file, document_table):
    token_files.write_token_files(document_table.limit(0), f"{scratch}/none", tokenizer_file, 2)
    assert token_files.read_token_files(spark, f"{scratch}/none").count() == 0
