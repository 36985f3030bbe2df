import os
import random
from collections import defaultdict

from tests.llm.corpus import documents, odd_texts, prose
from zonelytics.llm.line_dedup import LineRuns, drop_shared_lines, line_hashes
from zonelytics.sources.readers import read_table

LOWER = {ord(c): ord(c) + 32 for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}


def by_hand(docs, min_docs=3, min_chars=20):
    key = lambda line: line.strip(" \t\n\v\f\r").translate(LOWER)
    holders = defaultdict(set)
    for i, text in docs:
        for line in (text or "").split("\n"):
            if len(key(line)) >= min_chars and i is not None:
                holders[key(line)].add(i)
    out = []
    for i, text in docs:
        lines = (text or "").split("\n")
        kept = [x for x in lines if i is None or len(key(x)) < min_chars or len(holders[key(x)]) < min_docs or max(holders[key(x)]) == i]
        out.append((i, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return sorted(out, key=str)


def result(docs, **options):
    return sorted(((r.doc_id, r.text or "", r.n_lines, r.n_dropped) for r in drop_shared_lines(docs, **options).collect()), key=str)


def test_equals_brute_force_on_shared_and_odd_lines(spark):
    rng = random.Random(3)
    shared = [prose(rng, 8).replace("\n", " ") for _ in range(6)]
    texts = ["\n".join(rng.sample(shared, 2) + [prose(rng, 9), "  " + shared[0].upper() + "\t", "short"]) for _ in range(40)]
    docs = documents(spark, texts + odd_texts(rng)).withColumnRenamed("lang", "n_lines")
    docs = docs.unionByName(spark.createDataFrame([(None, texts[0], "x", "s", 1), (5, texts[5], "x", "s", 1)], docs.schema))
    assert result(docs) == by_hand([(r.doc_id, r.text) for r in docs.collect()])


def test_equals_brute_force_on_the_documents(spark, sf001):
    docs = read_table(spark, sf001, "documents")
    want = by_hand([(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()])
    assert result(docs) == want
    assert sum(r[3] for r in want) > 0


def test_runs_merge_into_levels_and_keep_all_counts(spark):
    rng = random.Random(4)
    line = prose(rng, 8).replace("\n", " ")
    runs = LineRuns(fanout=2)
    for n in range(5):
        runs.add(line_hashes(documents(spark, [line, prose(rng, 9)], first=2 * n)))
    assert [len(level) for level in runs.levels] == [1, 0, 1]
    assert [r["last"] for r in runs.shared(5).collect()] == [8]


def test_a_repeated_document_counts_once(spark):
    line = "a line that two documents hold"
    docs = documents(spark, [line, line]).unionByName(documents(spark, [line]))  # document 0 twice
    assert [r[3] for r in result(docs)] == [0, 0, 0]


def test_empty_table(spark):
    assert drop_shared_lines(documents(spark, ["x"]).limit(0)).count() == 0
