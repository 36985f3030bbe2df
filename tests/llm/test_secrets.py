import random
import re

import pytest

from tests.llm.corpus import documents, odd_texts
from zonelytics.llm.automaton import compile_automaton
from zonelytics.llm.secrets import RULES, find_secrets, scanner

# All credentials here are made up for the tests.
PARTS = ["token", "Password", "=", ":", " ", '"', "'", "secret", "api_key", "APIKEY", "abc", "0123456789abcdef", "AKIA",
         "AKIAQQ", "ABCDEFGH12345", "deadbeef", "/+x", "\n", "gh", "ghp_", "A1b2C3d4E5", "xoxb-", "-----BEGIN ", "RSA ",
         "PRIVATE KEY-----", "passwd", "_", ".", "é", "漢"]


def by_hand(text):
    found = [(m.start(), n, m.end()) for n, rule in enumerate(RULES) for m in re.finditer(rule.pattern, text)
             if len(m[m.re.groups]) >= rule.least]
    return [(RULES[n].kind, a, b) for a, n, b in sorted(found)]


def test_spans_equal_a_search_rule_by_rule(spark):
    rng = random.Random(0)
    texts = ["".join(rng.choices(PARTS, k=rng.randint(1, 25))) for _ in range(4000)] + odd_texts(rng)
    docs = documents(spark, texts).withColumnRenamed("lang", "secrets")
    rows = find_secrets(docs).collect()
    assert [[tuple(s) for s in r.secrets] for r in rows] == [by_hand(t or "") for t in texts]
    assert {s.kind for r in rows for s in r.secrets} == {r.kind for r in RULES}
    assert find_secrets(docs.limit(0)).count() == 0


@pytest.mark.parametrize("pattern", ["a(b|cd)*e?", "[a-c]{2,3}d", "(?i:ab)+c", "a{0,2}b"])
def test_automaton_agrees_with_the_expression(pattern):
    automaton = compile_automaton([pattern])
    rng = random.Random(1)
    for _ in range(2000):
        text = "".join(rng.choices("abcdeABz", k=rng.randint(0, 7)))
        state = automaton.start
        for byte in text.encode():
            state = automaton.move[state + automaton.kind[byte]]
        assert (state >= automaton.ending) == bool(re.fullmatch(pattern, text)), text


def test_equivalent_expressions_have_equal_sizes():
    assert len(compile_automaton(["ab|ac"]).ends) == len(compile_automaton(["a[bc]"]).ends) == 4
    assert len(scanner(RULES).all.ends) < 2000
