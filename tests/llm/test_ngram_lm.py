import math
import random
from array import array
from collections import Counter

import pytest

from tests.llm.corpus import documents, odd_texts, prose
from zonelytics.llm import ngram_lm, packing
from zonelytics.llm.queries import score_fluency


def by_hand(texts, order, backoff=0.4):
    encoding = packing.vocabulary(packing.read_ranks())
    tokens = [array("I", packing.encode(t or "", encoding)).tolist() for t in texts]
    counts = Counter(tuple(t[i:i + n]) for t in tokens for n in range(1, order + 1) for i in range(len(t) - n + 1))
    total = sum(map(len, tokens))

    def token(t, i):
        for n in range(order, 1, -1):
            gram = tuple(t[i - n + 1:i + 1]) if i >= n - 1 else ()
            if counts[gram] > 1:
                return math.log(counts[gram] / counts[gram[:-1]] * backoff ** (order - n))
        return math.log(counts[(t[i],)] / total * backoff ** (order - 1))

    return [(len(t), sum(token(t, i) for i in range(len(t)))) for t in tokens]


@pytest.mark.parametrize("order", [1, 2, 3])
def test_scores_equal_counting_by_hand(spark, order):
    rng = random.Random(6)
    texts = [prose(rng, 20) for _ in range(20)] + odd_texts(rng)
    texts += texts[:4]
    docs = documents(spark, texts).withColumnRenamed("lang", "tokens")
    found = {r.doc_id: r for r in ngram_lm.score(docs, order=order).collect()}
    for i, (n, log_score) in enumerate(by_hand(texts, order)):
        assert found[i].n_tokens == n
        assert found[i].log_score == pytest.approx(log_score)
        assert (found[i].mean_log_score is None) == (n == 0)


def test_long_documents_and_many_partitions_give_the_same_scores(spark, monkeypatch):
    rng = random.Random(7)
    texts = [prose(rng, n) for n in (300, 0, 5, 40)] * 2 + [None]
    monkeypatch.setattr(ngram_lm, "BLOCK_TOKENS", 300)
    monkeypatch.setattr(ngram_lm, "SLICE_TOKENS", 64)
    monkeypatch.setattr(ngram_lm, "PART_GRAMS", 500)
    found = {r.doc_id: r for r in ngram_lm.score(documents(spark, texts), order=3).collect()}
    for i, (n, log_score) in enumerate(by_hand(texts, 3)):
        assert (found[i].n_tokens, found[i].log_score) == (n, pytest.approx(log_score))


def test_fluency_sees_more_than_neighbouring_tokens(spark, tmp_path):
    texts = ["red box opened", "old box closed"] * 5 + ["red box closed"]  # the last has only known pairs
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    found = {r.doc_id: r.log_score for r in score_fluency(spark, str(tmp_path)).collect()}
    assert found[10] < min(found[0], found[1])


def test_empty_table(spark):
    assert ngram_lm.score(documents(spark, ["x"]).limit(0)).count() == 0
