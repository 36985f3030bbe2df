import random
import tracemalloc

import numpy as np
import pytest

from tests.llm.corpus import documents, odd_texts, prose
from zonelytics.llm import quality


def chain_by_enumeration(score, tie):
    """Marginals of a short chain by summing over all labelings."""
    n = len(score)
    weight = np.zeros((2**n, n + 1))
    for code in range(2**n):
        y = [(code >> i) & 1 for i in range(n)]
        energy = sum(s for s, on in zip(score, y) if on) + tie * sum(a == b for a, b in zip(y, y[1:]))
        weight[code] = [*(np.exp(energy) * np.array(y)), np.exp(energy)]
    total = weight.sum(axis=0)
    return total[:-1] / total[-1]


def test_marginals_equal_enumeration():
    rng = np.random.default_rng(1)
    count = np.array([1, 5, 3])
    lines = quality.Lines(np.ones(9), np.cumsum(count) - count, count)
    score = rng.normal(size=9) * 2
    forward, backward = quality._messages(score, lines, 1.3)
    got = quality._sigmoid(forward + backward)
    want = np.concatenate([chain_by_enumeration(score[a:a + n], 1.3) for a, n in zip(lines.first, count)])
    assert np.allclose(got, want)


def corpus(spark, n=240):
    rng = random.Random(5)
    good = [prose(rng, 60) for _ in range(n // 2)]
    bad = ["\n".join(x.upper().replace(" ", "!! ") for x in prose(rng, 60).split("\n")) for _ in range(n // 2)]
    docs = documents(spark, good + bad)
    labels = spark.createDataFrame([(i, int(i < n // 2)) for i in range(0, n, 2)], "doc_id long, quality int")
    return docs, labels, n


def test_held_out_documents_are_told_apart(spark):
    docs, labels, n = corpus(spark)
    rows = quality.score(docs, quality.fit(docs, labels)).collect()
    assert np.mean([(r.quality_score >= 0.5) == (r.doc_id < n // 2) for r in rows if r.doc_id % 2]) > 0.95


def test_odd_rows_get_a_score(spark):
    docs, labels, _ = corpus(spark)
    model = quality.fit(docs, labels.unionByName(spark.createDataFrame([(None, 1), (3, None)], labels.schema)))
    odd = documents(spark, odd_texts(random.Random(2))).withColumnRenamed("lang", "quality_score")
    rows = quality.score(odd, model).collect()
    assert len(rows) == 10 and all(0 <= r.quality_score <= 1 for r in rows)
    assert rows[0].quality_score == rows[1].quality_score
    assert quality.score(odd.limit(0), model).count() == 0


def test_without_labels_every_text_scores_one_half(spark):
    docs, labels, _ = corpus(spark)
    model = quality.fit(docs, labels.limit(0))
    assert quality.score(docs.limit(3), model).first().quality_score == pytest.approx(0.5)


def test_lines_scored_in_slices_equal_lines_scored_at_once(spark, monkeypatch):
    docs, labels, _ = corpus(spark)
    model = quality.fit(docs, labels)
    texts = [t or "" for t in odd_texts(random.Random(2))] + ["\n" * 9]
    whole = quality.good_share(texts, model)
    monkeypatch.setattr(quality, "SLICE_LINES", 7)
    assert np.allclose(quality.good_share(texts, model), whole)


def test_a_text_of_line_breaks_takes_little_memory():
    data, lines = quality.split_lines(["\n" * 300_000])
    tracemalloc.start()
    quality._effects(data, lines, np.ones((3, quality.N_FEATURES), np.float32))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 150e6
