"""Byte-level tokens against tiktoken on the same ranks, and the way back to the text."""

import os
import random

import numpy as np
import pytest
import tiktoken

from tests.llm.corpus import DOC_SCHEMA, documents, odd_texts
from zonelytics.llm import byte_bpe


@pytest.fixture(scope="module")
def ranks_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def reference(ranks_file):
    return tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT, mergeable_ranks=byte_bpe.read_ranks(ranks_file), special_tokens={})


def random_text(rng: random.Random) -> str:
    """Made-up text with runs, all kinds of white space and characters of one to four bytes."""
    alphabet = rng.choice(["ab", "  \n\t \u0085　\x1cx1'.", "it's we'll ", "né漢字🙂🏽ßđ ", "<|endoftext|>"])
    return "".join(rng.choice(alphabet) for _ in range(rng.randint(0, 60)))


def test_equals_tiktoken_and_decodes_to_the_text(spark, ranks_file, reference):
    rng = random.Random(2)
    texts = odd_texts(rng) + ["<|endoftext|> it's"] + [random_text(rng) for _ in range(400)]
    encoded = byte_bpe.encode(documents(spark, texts).repartition(3), ranks_file)
    rows = {r.doc_id: r for r in byte_bpe.decode(encoded, ranks_file).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        text, row = text or "", rows[i]
        ids = np.frombuffer(row.ids, "<u4").tolist()
        assert ids == reference.encode_ordinary(text)
        assert bytes(row.decoded) == text.encode()
        # Every token's bytes lie in the characters that its place names.
        at = 0
        for token, start, end in zip(ids, row.starts, row.ends, strict=True):
            token = reference.decode_single_token_bytes(token)
            first, last = len(text.encode()[:at].decode(errors="ignore")), len(text.encode()[:at + len(token) - 1].decode(errors="ignore"))
            assert (start, end) == (first, last + 1)
            at += len(token)


def test_cutting_long_texts_changes_no_token(ranks_file, reference):
    rng = random.Random(4)
    tokenizer = byte_bpe.build_tokenizer(byte_bpe.read_ranks(ranks_file))
    for _ in range(300):
        text = "".join(rng.choice(["a", " ", "'s", "\n", "  ", "é", "7", "."]) for _ in range(200))
        cut = list(byte_bpe.parts(text, 10))
        assert "".join(cut) == text
        assert [t for c in cut for t in tokenizer.encode(c).ids] == reference.encode_ordinary(text)


def test_empty_table_and_missing_ids(spark, ranks_file):
    assert byte_bpe.encode(spark.createDataFrame([], DOC_SCHEMA), ranks_file).count() == 0
    rows = spark.createDataFrame([(1, None), (2, bytearray())], "doc_id long, ids binary")
    assert [r.decoded for r in byte_bpe.decode(rows, ranks_file).orderBy("doc_id").collect()] == [None, b""]
