"""Credentials in texts, found by one automaton for all rules in one pass over the bytes.

The automaton reports where a rule's trigger ends. From there an automaton that
reads backwards finds the match's start, and one that reads forwards its
longest end. Matches of a rule do not overlap, and the one that starts first
wins; those shorter than the rule's limit are dropped but still use up their
text.
"""

from __future__ import annotations

import re
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonelytics.llm.automaton import Automaton, compile_automaton


class Rule(NamedTuple):
    """``trigger`` must end inside every match of ``pattern`` that is long enough.

    ``least`` limits the length of the pattern's group 1 or, without one, of the match.
    """

    kind: str
    pattern: str
    least: int
    trigger: str


def _rule(kind: str, pattern: str, least: int, trigger: str | None = None) -> Rule:
    return Rule(kind, pattern, least, trigger or pattern)


#: Assigned passwords and tokens, cloud access keys, long hexadecimal runs; then tokens with a public format.
RULES = (
    _rule("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 12),
    _rule("access", r"AKIA[A-Z0-9]+", 18),
    _rule("hex", r"[0-9a-f]+", 16, r"[0-9a-f]{16}"),
    _rule("github", r"gh[opsur]_[A-Za-z0-9]+", 40),
    _rule("slack", r"xox[abprs]-[A-Za-z0-9-]+", 20),
    _rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----", 1),
)


class Scanner:
    def __init__(self, rules: tuple[Rule, ...] = RULES):
        self.rules = rules
        self.all = compile_automaton([r.trigger for r in rules], anywhere=True)
        self.back = [compile_automaton([r.pattern], backwards=True) for r in rules]
        self.forth = [compile_automaton([r.pattern]) for r in rules]
        self.exact = [re.compile(r.pattern.encode()) for r in rules]

    def scan(self, data: bytes) -> list[tuple[int, int, int]]:
        """(start, rule, end) of all matches in byte positions, in order."""
        move, state, ending, ends = self.all.move, self.all.start, self.all.ending, self.all.ends
        found, used = [], [0] * len(self.rules)
        for at, kind in enumerate(data.translate(self.all.kind), 1):
            state = move[state + kind]
            if state >= ending:
                hit = ends[state // self.all.kinds]
                for n in range(len(self.rules)):
                    if hit >> n & 1 and at > used[n]:
                        start = _longest(self.back[n], _reversed(data, used[n], at))
                        if start:
                            begin = at - start
                            used[n] = begin + self._length(n, data, begin)
                            if self._long_enough(n, data[begin:used[n]]):
                                found.append((begin, n, used[n]))
        return sorted(found)

    def _length(self, n: int, data: bytes, begin: int) -> int:
        return _longest(self.forth[n], memoryview(data)[begin:])

    def _long_enough(self, n: int, match: bytes) -> bool:
        whole = self.exact[n].fullmatch(match)
        return len(whole[whole.re.groups]) >= self.rules[n].least


def _reversed(data: bytes, begin: int, end: int):
    """The bytes before ``end`` down to ``begin``, without copying a long text."""
    return (data[i] for i in range(end - 1, begin - 1, -1))


def _longest(automaton: Automaton, data) -> int:
    """Length of the longest match that begins where ``data`` does; 0 if there is none."""
    state, best = automaton.start, 0
    for n, byte in enumerate(data, 1):
        state = automaton.move[state + automaton.kind[byte]]
        if state >= automaton.ending:
            best = n
        elif state == automaton.dead:
            break
    return best


@lru_cache(4)
def scanner(rules: tuple[Rule, ...]) -> Scanner:
    return Scanner(rules)


def find_secrets(docs: DataFrame, text: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``docs`` with ``secrets``: an array of (kind, start, end) in code points, end exclusive.

    In order of start, then of the rules. Null texts count as empty.
    """

    @F.pandas_udf("array<struct<kind: string, start: long, end: long>>")
    def scan(texts: pd.Series) -> pd.Series:
        own, out = scanner(rules), []
        for whole in texts:
            data = (whole or "").encode()
            found = own.scan(data)
            if found and len(data) > len(whole):  # byte positions to code points
                place = np.concatenate(([0], np.cumsum((np.frombuffer(data, np.uint8) & 0xC0) != 0x80)))
                found = [(int(place[a]), n, int(place[b])) for a, n, b in found]
            out.append([{"kind": rules[n].kind, "start": a, "end": b} for a, n, b in found])
        return pd.Series(out, dtype=object)

    return docs.withColumn("secrets", scan(F.col(text)))
