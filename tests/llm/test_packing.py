import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.corpus import documents, odd_texts, prose
from zonelytics.llm import packing


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_encoding_equals_the_tokenizer(tokenizer):
    encoding = packing.vocabulary(packing.read_ranks())
    rng = random.Random(1)
    signs = ["a", "Bc", " ", " ", "  ", "\n", "\t", "'s", "'", "12", "é", " ", "漢", "!", "—", "\r\n", "<|endoftext|>", " "]
    for _ in range(3000):
        text = "".join(rng.choices(signs, k=rng.randint(0, 12)))
        assert np.frombuffer(packing.encode(text, encoding), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids, repr(text)


def check_packing(rows, texts, tokenizer, window):
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert len(ids) == r.length > 0
        by_doc[r.doc_id].append((r.start, ids, r.doc_tokens))
        by_sequence[r.sequence_id].append((r.offset, r.length))
    assert set(by_doc) == set(texts)
    for i, text in texts.items():
        want = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        got = []
        for start, ids, total in sorted(by_doc[i]):
            assert start == len(got) and total == len(want)
            got += ids
        assert got == want
    padding = 0
    for pieces in by_sequence.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= window
        padding += window - at
    return padding


def test_every_token_lies_in_one_piece_and_only_last_windows_are_padded(spark, tokenizer):
    rng = random.Random(8)
    texts = dict(enumerate(odd_texts(rng) + [prose(rng, rng.randint(1, 200)) for _ in range(150)]))
    docs = documents(spark, texts.values()).withColumnRenamed("lang", "start")
    rows = packing.pack(docs, window=128, shard_pieces=50).collect()
    shards = {r.sequence_id >> 33 for r in rows if r.sequence_id % 2 == 0}
    assert check_packing(rows, texts, tokenizer, 128) < 128 * len(shards)


def test_neighbours_share_words():
    rng = np.random.default_rng(0)
    topics = [rng.integers(100 * t, 100 * t + 40, 60) for t in range(4) for _ in range(10)]
    order = rng.permutation(40)
    idf = np.ones(400)
    parts = packing.fill_windows([topics[i] for i in order], idf, 60, 240)
    mates = defaultdict(set)
    for piece, _, _, sequence, _ in parts:
        mates[sequence].add(order[piece] // 10)
    assert np.mean([len(m) for m in mates.values()]) < 2


def test_related_documents_meet_across_the_whole_corpus(spark):
    rng = random.Random(9)
    subjects = [prose(rng, 30).split() for _ in range(40)]
    often = [1 / (k + 1) for k in range(30)]  # a subject's first words come back most
    texts = [" ".join(rng.choices(subjects[i % 40], often, k=40)) for i in range(800)]
    mates = defaultdict(set)
    for r in packing.pack(documents(spark, texts), window=512, shard_pieces=40).collect():
        mates[r.sequence_id].add(r.doc_id % 40)
    assert len({s >> 33 for s in mates}) > 10
    assert np.mean([len(m) for m in mates.values()]) < 2.5


def test_equal_documents_are_spread_over_shards(spark):
    rows = packing.pack(documents(spark, ["the same few words"] * 2000), window=64, shard_pieces=100).collect()
    sizes = Counter(r.sequence_id >> 33 for r in rows)
    assert len(sizes) == 20 and max(sizes.values()) < 300


def test_empty_table(spark):
    assert packing.pack(documents(spark, ["x"]).limit(0)).count() == 0
