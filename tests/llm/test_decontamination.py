import random
import time
from itertools import combinations

import pytest

from tests.llm.corpus import documents, odd_texts, prose
from zonelytics.llm.decontamination import MASKS, drop_leaks, find_leaks


def passages(spark, rng, n=6):
    items = [prose(rng, 30) for _ in range(n)]
    odd = [(None, items[0]), (90, None), (91, ""), (92, "two words"), (0, items[0])]
    return items, spark.createDataFrame(list(enumerate(items)) + odd, "item_id long, text string")


def test_finds_copies_with_replaced_words_and_leaves_clean_texts(spark):
    rng = random.Random(11)
    items, benchmark = passages(spark, rng)
    texts = odd_texts(rng)
    leaking = {}
    for i, item in enumerate(items):
        words = item.upper().split()
        for at in range(rng.randrange(5), len(words), 6):  # a replaced word in every six
            words[at] = "changed"
        leaking[len(texts)] = i
        texts.append(prose(rng, rng.choice([0, 3, 500])) + " " + ", ".join(words) + " " + prose(rng, rng.choice([0, 40])))
    texts += [prose(rng, 400) for _ in range(20)]
    texts.append(" ".join(items[0].split()[:6]) + prose(rng, 50))  # too short a passage to count
    docs = documents(spark, texts).withColumnRenamed("lang", "overlap")
    found = find_leaks(docs, benchmark).collect()
    assert {r.doc_id: r.item_id for r in found} == leaking
    assert all(0.8 <= r.overlap <= 1 for r in found)
    kept = drop_leaks(docs, benchmark)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [i for i in range(len(texts)) if i not in leaking]


@pytest.mark.parametrize("n", range(1, 17))
def test_any_fifth_of_the_words_replaced_is_found(n):
    masks = [mask for mask, most in MASKS.items() if n <= most]
    for gone in combinations(range(n), n // 5):
        assert any(not any(mask[g - at] == "1" for g in gone if 0 <= g - at < len(mask))
                   for mask in masks for at in range(n - len(mask) + 1))


def test_finds_short_items(spark):
    rng = random.Random(13)
    items = {n: prose(rng, n).split() for n in (3, 5, 7, 8, 10, 11, 15)}
    benchmark = spark.createDataFrame([(n, " ".join(words)) for n, words in items.items()], "item_id long, text string")
    texts, want = [], set()
    for n, words in items.items():
        for gone in combinations(range(n), n // 5):
            want.add((len(texts), n))
            texts.append(f"{prose(rng, 20)} {' '.join('changed' if i in gone else w for i, w in enumerate(words))} {prose(rng, 20)}")
    found = find_leaks(documents(spark, texts), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == want


def best_overlap(doc, item, window=16):
    """The best share of equal words over all windows of both texts; a window may reach over the document's ends."""
    n = min(window, len(item))
    doc = [None] * n + doc + [None] * n
    return max((sum(a == b for a, b in zip(doc[i:i + n], item[j:j + n])) / n
                for i in range(len(doc) - n + 1) for j in range(len(item) - n + 1)), default=0)


def test_repeated_words_and_phrases_equal_comparing_all_windows(spark):
    rng = random.Random(17)
    few = lambda n: [rng.choice("abc") for _ in range(n)]
    items = [["a"] * 30, ["a", "b"] * 12, ["a", "b", "c"] * 9, few(20), few(40), ["a"] * 10 + few(10)]
    docs = [["a"] * 200, ["a"] * 15, ["b", "a"] * 60, ["c", "a", "b"] * 30, []]
    for _ in range(30):  # an item with up to five words drawn anew
        words = list(rng.choice(items))
        for at in rng.sample(range(len(words)), 5):
            words[at] = rng.choice("abc")
        docs.append(few(rng.randrange(20)) + words + few(rng.randrange(20)))
    want = {(d, i): best for d, doc in enumerate(docs) for i, item in enumerate(items) if (best := best_overlap(doc, item)) >= 0.8}
    benchmark = spark.createDataFrame([(i, " ".join(item)) for i, item in enumerate(items)], "item_id long, text string")
    found = find_leaks(documents(spark, [" ".join(d) for d in docs]), benchmark).collect()
    assert {(r.doc_id, r.item_id): r.overlap for r in found} == pytest.approx(want)


def test_a_long_text_of_one_word_takes_seconds(spark):
    benchmark = spark.createDataFrame([(1, "same " * 30)], "item_id long, text string")
    began = time.monotonic()
    assert [tuple(r) for r in find_leaks(documents(spark, ["same " * 100_000]), benchmark).collect()] == [(0, 1, 1.0)]
    assert time.monotonic() - began < 30


def test_empty_tables(spark):
    rng = random.Random(12)
    items, benchmark = passages(spark, rng)
    docs = documents(spark, items)
    assert find_leaks(docs.limit(0), benchmark).count() == 0
    assert find_leaks(docs, benchmark.limit(0)).count() == 0
    assert drop_leaks(docs, benchmark.limit(0)).count() == len(items)
