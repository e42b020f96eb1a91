"""Token files against the tokenizers library, and their round trip."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from quarry.llm import token_files
from quarry.session import fresh_work_path


@pytest.fixture(scope="module")
def encode():
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"],
                                                 token_files.VOCABULARY_FILE))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def packed(ids):
    return np.array(ids, "<u4").tobytes()


@pytest.mark.parametrize("bits", [1, 8])
@pytest.mark.parametrize("size", [0, 1, 7, 64, 1000])
def test_planes_and_files_return_the_ids(bits, size):
    ids = np.random.default_rng(size).integers(0, 1 << 32, size, dtype=np.uint32)
    assert (token_files.from_planes(token_files.to_planes(ids, bits), bits, size) == ids).all()
    file = token_files.TokenFile(token_files.pack(ids, [5, None, -1], [size, 0, 0], bits, 64)
                                 + b"\n")
    assert file.keys.to_pylist() == [5, None, -1] and file.counts.tolist() == [size, 0, 0]
    for first in range(0, size, 37):
        for last in (first, first + 1, min(size, first + 200), size):
            assert (file.read(first, last) == ids[first:last]).all()


def test_words_alone_give_the_ids_of_the_whole_text(encode):
    dice = random.Random(8)
    signs = "aB7é̀ß中! .,'s\"  \n\n\t\r\x0b\x0c\x1c\x1f\x85\xa0  ​<|>"
    texts = ["".join(dice.choice(signs) for _ in range(dice.randrange(1, 40)))
             for _ in range(5000)]
    texts += [None, "", " ", "a <|endoftext|>b", "it's  they'll\n\n go ", "x" * 300_000, "ab " * 200_000]
    encoder = token_files.Encoder(token_files.vocabulary())
    assert encoder(texts) == [packed(encode(t)) for t in texts]


def test_documents_come_back_in_order(spark, encode, monkeypatch):
    """Several tasks and several files for each."""
    monkeypatch.setattr(token_files, "TEXT_BYTES", 6000)
    monkeypatch.setattr(token_files, "FILE_IDS", 500)
    dice = random.Random(9)
    keys = [None, None, -5, 7, 7, 10 ** 15, *dice.sample(range(100_000), 300)]
    rows = [(k, " ".join(dice.choice(["tent", "water", "Río", "42"])
                         for _ in range(dice.randrange(120))), "x") for k in keys]
    rows[6:8] = [(3, None, "x"), (2, "", "x")]
    table = spark.createDataFrame(rows, "doc_id long, text string, start string").repartition(5)
    path = fresh_work_path(spark, "tokens")
    token_files.write_tokens(table, path, token_files.vocabulary(), end=9, bits=1)
    got = sorted(token_files.read_tokens(spark, path).collect(), key=lambda r: r.start)
    assert spark.read.parquet(f"{path}/index").count() > 40
    assert [r.key for r in got] == sorted((r[0] for r in rows), key=lambda k: (k is not None, k))
    assert sorted((r.key or 0, bytes(r.ids)) for r in got) == \
        sorted((k or 0, packed([*encode(t), 9])) for k, t, _ in rows)
    position = 0
    for r in got:
        assert (r.start, r.n_tokens) == (position, len(r.ids) // 4)
        position += r.n_tokens


def test_empty_table(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    path = token_files.write_tokens(none, fresh_work_path(spark, "tokens"),
                                    token_files.vocabulary())
    assert token_files.read_tokens(spark, path).collect() == []


def test_stored_documents(spark, sf0001, encode):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").orderBy("doc_id").collect()
    want, position = [], 0
    for d in docs:
        ids = [*encode(d.text), 0]
        want.append((d.doc_id, position, len(ids), zlib.crc32(packed(ids))))
        position += len(ids)
    assert sorted(map(tuple, token_files.store_documents(spark, sf0001).collect())) == want
