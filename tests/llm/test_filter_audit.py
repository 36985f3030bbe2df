"""The audit of filter orders against applying the filters one after another."""

import random
import re
from itertools import permutations

from tests.llm.corpus import odd_texts
from zonelytics.llm import filter_audit

DOCS = "doc_id long, text string, source string, part string, mask int"
LABELS = "doc_id long, quality int, toxic int"


def failing(text, earlier):
    words = re.findall(r"[^ \t-\r]+", text)
    return {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text), "D": bool(re.search("[#$%&*|]", text)), "E": text in earlier}


def test_equals_filters_applied_in_turn(spark):
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdefgH") for _ in range(3))
    texts = odd_texts(rng) + [" ".join(word() for _ in range(rng.choice([3, 230]))) for _ in range(30)]
    texts += [" ".join(["same", "old"] * 120) + rng.choice(["", " 5 %", " ABCDEFGHIJKLMNOPQRSTUVWXYZ"]) for _ in range(12)]
    docs = [(i, t, rng.choice(["web", "book", None, ""]), "x", 1) for i, t in enumerate(texts)]
    labels = {i: (rng.choice([0, 1, None]), rng.choice([0, 1])) for i in range(0, len(docs), 2)}
    found = filter_audit.audit(spark.createDataFrame(docs, DOCS).repartition(3),
                               spark.createDataFrame([(i, *v) for i, v in labels.items()], LABELS)).collect()

    fails, earlier = {}, set()
    for i, text, *_ in docs:
        fails[i] = failing(text or "", earlier)
        earlier.add(text or "")
    expected = {}
    for part in ("", "book", "web"):
        members = [i for i, _, source, *_ in docs if (source or "") == part]
        shapley = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            there = set(members)
            for step, f in enumerate(order, 1):
                out = {i for i in there if fails[i][f]}
                expected[part, "".join(order), step] = [
                    len(there - out), len(out), sum(fails[i][f] for i in members if i not in there),
                    sum(fails[i][f] and sum(fails[i].values()) == 1 for i in members),
                    sum(labels.get(i, (0, 0))[0] == 1 for i in out), sum(labels.get(i, (0, 0))[1] == 1 for i in out)]
                there -= out
                shapley[f] += len(out)
        for (p, order, step), row in expected.items():
            if p == part:
                row.append(shapley[order[step - 1]])
    assert {tuple(r[:3]): list(r[3:]) for r in found} == expected and len(found) == 1800


def test_counts_beyond_32_bits_stay_in_their_fields():
    orders = list(permutations(range(5)))
    n = 2**62
    total = n * filter_audit.packed_outcomes(0b00101, orders) + (n - 1) * filter_audit.packed_outcomes(0, orders)
    counts = filter_audit.unpacked(total, orders)
    assert counts.max() == 2 * n - 1 and (counts[:, -1, 0] == n - 1).all() and (counts[:, :, 1].sum(axis=1) == n).all()


def test_empty_tables(spark):
    assert filter_audit.audit(spark.createDataFrame([], DOCS), spark.createDataFrame([], LABELS)).count() == 0
