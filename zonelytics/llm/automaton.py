"""Deterministic automata over bytes, compiled from regular expressions.

An expression becomes a nondeterministic automaton, subset construction makes
it deterministic and merging states that behave alike makes it minimal. Several
expressions compile into one automaton whose states say which of them end
there. Expressions may use literals, sets, groups, alternatives and repeats
over ASCII, and ``(?i:...)`` for either case.
"""

from __future__ import annotations

import re
from re import _constants as op
from re import _parser
from typing import NamedTuple

import numpy as np


class Automaton(NamedTuple):
    """``move[state + kind]`` is the next state for a byte of that kind; states are multiples of ``kinds``.

    ``ends[state // kinds]`` is a bit set of the expressions that end in a
    state; states from ``ending`` on end at least one. State ``dead`` (or -1)
    is never left again.
    """

    kind: bytes
    kinds: int
    move: list[int]
    start: int
    ending: int
    ends: list[int]
    dead: int


class _Nfa:
    """Edges (from, bytes, to) and free moves of a nondeterministic automaton."""

    def __init__(self):
        self.size, self.edges, self.free = 0, [], []

    def state(self) -> int:
        self.size += 1
        return self.size - 1

    def add(self, items, at: int, fold: bool) -> int:
        """Append parsed ``items`` after state ``at``; returns the state where they end."""
        for kind, value in items:
            if kind is op.SUBPATTERN:
                at = self.add(value[3], at, fold or bool(value[1] & re.IGNORECASE))
            elif kind is op.BRANCH:
                ends = [self.add(branch, at, fold) for branch in value[1]]
                at = self.state()
                self.free += [(end, at) for end in ends]
            elif kind is op.MAX_REPEAT:
                least, most, body = value
                for _ in range(least):
                    at = self.add(body, at, fold)
                if most is op.MAXREPEAT:
                    loop = self.state()
                    self.free += [(at, loop), (self.add(body, loop, fold), loop)]
                    at = loop
                else:
                    skips = [at]
                    for _ in range(most - least):
                        at = self.add(body, at, fold)
                        skips.append(at)
                    at = self.state()
                    self.free += [(s, at) for s in skips]
            else:
                end = self.state()
                self.edges.append((at, _bytes(kind, value, fold), end))
                at = end
        return at


def _bytes(kind, value, fold: bool) -> frozenset[int]:
    found: set[int] = set()
    for k, v in value if kind is op.IN else [(kind, value)]:
        if k is op.LITERAL:
            found.add(v)
        elif k is op.RANGE:
            found.update(range(v[0], v[1] + 1))
        else:
            raise ValueError(f"unsupported in an automaton: {k}")
    if fold:
        found |= {ord(c) for b in found for c in (chr(b).lower(), chr(b).upper())}
    return frozenset(found)


def compile_automaton(patterns: list[str], anywhere: bool = False, backwards: bool = False) -> Automaton:
    """One minimal automaton for all ``patterns``.

    It matches from where it starts; with ``anywhere`` a match may begin at any
    later byte too. With ``backwards`` it reads texts from their end.
    """
    nfa, start, finals = _Nfa(), [], {}
    for n, pattern in enumerate(patterns):
        first = nfa.state()
        last = nfa.add(_parser.parse(pattern), first, False)
        first, last = (last, first) if backwards else (first, last)
        start.append(first)
        finals[last] = finals.get(last, 0) | 1 << n
    edges = [(b, s, a) for a, s, b in nfa.edges] if backwards else nfa.edges
    free = [(b, a) for a, b in nfa.free] if backwards else nfa.free
    return _minimal(*_subsets(nfa.size, edges, free, start, finals, anywhere))


def _subsets(size, edges, free, start, finals, anywhere):
    """Subset construction: (kind of each byte, moves by kind, bit sets of ended patterns); state 0 starts."""
    signature = [frozenset(i for i, (_, s, _) in enumerate(edges) if b in s) for b in range(256)]
    kinds = {s: i for i, s in enumerate(dict.fromkeys(signature))}
    steps = [[] for _ in range(size)]
    for a, b in free:
        steps[a].append(b)

    def closure(states) -> frozenset[int]:
        seen, todo = set(states), list(states)
        while todo:
            new = [b for b in steps[todo.pop()] if b not in seen]
            seen.update(new)
            todo += new
        return frozenset(seen)

    by_kind = [[(edges[i][0], edges[i][2]) for i in s] for s in kinds]
    first = closure(start)
    number, todo, moves = {first: 0}, [first], []
    for states in todo:
        row = []
        for pairs in by_kind:
            target = closure({b for a, b in pairs if a in states})
            target |= first if anywhere else frozenset()
            if target not in number:
                number[target] = len(todo)
                todo.append(target)
            row.append(number[target])
        moves.append(row)
    ends = [int(np.bitwise_or.reduce([finals.get(s, 0) for s in states] + [0])) for states in todo]
    return bytes(kinds[s] for s in signature), np.array(moves), np.array(ends)


def _minimal(kind: bytes, moves: np.ndarray, ends: np.ndarray) -> Automaton:
    """Merge states until each block's states agree on what ends there and on the blocks they lead to."""
    block = np.unique(ends, return_inverse=True)[1]
    while True:
        finer = np.unique(np.column_stack([block, block[moves]]), axis=0, return_inverse=True)[1].ravel()
        if finer.max() == block.max():
            break
        block = finer
    one = np.unique(block, return_index=True)[1]  # a state of each block
    order = np.argsort(ends[one] > 0, kind="stable")  # states that end a pattern come last
    place = np.argsort(order)
    kinds = moves.shape[1]
    table = place[block[moves[one[order]]]]
    dead = [i for i, row in enumerate(table) if not ends[one[order[i]]] and (row == i).all()]
    return Automaton(kind, kinds, (table * kinds).ravel().tolist(), int(place[block[0]]) * kinds,
                     int((ends[one] == 0).sum()) * kinds, ends[one[order]].tolist(), dead[0] * kinds if dead else -1)
