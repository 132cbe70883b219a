"""One deterministic automaton for many byte patterns, and scans of whole batches with it."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from re import _constants as op
from re import _parser

import numpy as np


class _Builder:
    """States of a nondeterministic automaton: byte moves, and moves that read nothing."""

    def __init__(self) -> None:
        self.moves: list[tuple[frozenset[int], int] | None] = []
        self.free: list[list[int]] = []

    def state(self) -> int:
        self.moves.append(None)
        self.free.append([])
        return len(self.moves) - 1

    def read(self, start: int, chars: Iterable[int], fold: bool) -> int:
        own = set(chars)
        if fold:
            own |= {ord(f(chr(c))) for c in own if chr(c).isalpha() for f in (str.lower, str.upper)}
        end, step = self.state(), self.state()
        self.free[start].append(step)
        self.moves[step] = frozenset(own), end
        return end

    def add(self, start: int, tree: Iterable[tuple], fold: bool) -> int:
        """Append a parsed pattern behind ``start``; returns the state it ends in."""
        for kind, value in tree:
            if kind is op.LITERAL:
                start = self.read(start, [value], fold)
            elif kind is op.IN:
                chars: set[int] = set()
                for what, x in value:
                    if what not in (op.LITERAL, op.RANGE):
                        raise ValueError(f"unsupported in a set: {what}")
                    chars |= {x} if what is op.LITERAL else set(range(x[0], x[1] + 1))
                start = self.read(start, chars, fold)
            elif kind is op.SUBPATTERN:
                start = self.add(start, value[3], fold)
            elif kind is op.BRANCH:
                end = self.state()
                for branch in value[1]:
                    self.free[self.add(start, branch, fold)].append(end)
                start = end
            elif kind is op.MAX_REPEAT:
                least, most, part = value
                for _ in range(least):
                    start = self.add(start, part, fold)
                if most is op.MAXREPEAT:
                    loop = self.state()
                    self.free[start].append(loop)
                    self.free[self.add(loop, part, fold)].append(loop)
                    start = loop
                else:
                    end = self.state()
                    for _ in range(most - least):
                        self.free[start].append(end)
                        start = self.add(start, part, fold)
                    self.free[start].append(end)
                    start = end
            else:
                raise ValueError(f"unsupported in a pattern: {kind}")
        return start


@dataclass(frozen=True)
class Automaton:
    """``table[state, kind of byte]`` is the next state; ``found[state]`` has bit i set where a
    match of pattern i ends. State 0 is the start; states where matches end come last."""

    kinds: np.ndarray
    table: np.ndarray
    found: np.ndarray

    def scan(self, texts: list[bytes], steps: int = 4096) -> np.ndarray:
        """For each text, the patterns that match anywhere in it, as bits; one pass.

        The batch is cut into lanes that advance together, a byte at a time. Cuts lie behind
        bytes that lead back to the start from every state, so no match is split.
        """
        out = np.zeros(len(texts), dtype=np.int64)
        ends = np.cumsum([len(t) + 1 for t in texts])
        data = self.kinds[np.frombuffer(b"\n".join([*texts, b""]), dtype=np.uint8)]
        resets = np.flatnonzero((self.table == 0).all(axis=0)[data]) + 1
        cuts = np.searchsorted(resets, np.arange(steps, len(data), steps))
        starts = np.unique(np.concatenate([[0], resets[cuts[cuts < len(resets)]]])).astype(np.int64)
        starts = starts[starts < len(data)]
        sizes = np.diff(starts, append=len(data))
        order = np.argsort(-sizes, kind="stable")
        at, sizes = starts[order], sizes[order]
        width, flat = self.table.shape[1], (self.table * self.table.shape[1]).ravel()
        first_found = int(np.count_nonzero(self.found == 0)) * width
        state = np.zeros(len(at), dtype=flat.dtype)
        active = len(at)
        for step in range(int(sizes.max(initial=0))):
            while sizes[active - 1] <= step:
                active -= 1
            state = flat[state[:active] + data[at[:active] + step]]
            if state.max() >= first_found:
                own = np.flatnonzero(state >= first_found)
                text = np.searchsorted(ends, at[own] + step, side="right")
                np.bitwise_or.at(out, text, self.found[state[own] // width])
        return out


def compile_patterns(patterns: list[tuple[str, bool]]) -> Automaton:
    """Subset construction over all (pattern, ignore case) at once, then minimisation.

    Patterns are regular expressions of literals, sets, groups, alternatives and repeats,
    over ASCII without line breaks.
    """
    nfa = _Builder()
    start = nfa.state()
    ends = {nfa.add(start, _parser.parse(p), fold): 1 << i for i, (p, fold) in enumerate(patterns)}

    def closed(states: Iterable[int]) -> frozenset[int]:
        seen, todo = set(), list(states)
        while todo:
            s = todo.pop()
            if s not in seen:
                seen.add(s)
                todo += nfa.free[s]
        return frozenset(s for s in seen if nfa.moves[s] or s in ends)

    sets = sorted({m[0] for m in nfa.moves if m}, key=sorted)
    member = np.array([[b in s for s in sets] for b in range(256)])
    _, first, kinds = np.unique(member, axis=0, return_index=True, return_inverse=True)
    always = closed([start])
    numbers, todo, table = {always: 0}, [always], []
    while todo:
        own = todo.pop(0)
        row = []
        for byte in first.tolist():
            after = closed(m[1] for s in own if (m := nfa.moves[s]) and byte in m[0]) | always
            if after not in numbers:
                numbers[after] = len(numbers)
                todo.append(after)
            row.append(numbers[after])
        table.append(row)
    found = np.array([sum(ends.get(s, 0) for s in own) for own in numbers], dtype=np.int64)
    return _minimised(kinds.ravel(), np.array(table), found)


def _minimised(kinds: np.ndarray, table: np.ndarray, found: np.ndarray) -> Automaton:
    """Merge states that no input tells apart, start first and match ends last."""
    part, count = np.unique(found, return_inverse=True)[1], 0
    while part.max() + 1 > count:
        count = part.max() + 1
        part = np.unique(np.column_stack([part, part[table]]), axis=0, return_inverse=True)[1].ravel()
    _, keep = np.unique(part, return_index=True)
    keep = keep[np.lexsort((keep, found[keep] > 0))]
    number = np.empty(len(keep), dtype=np.int64)
    number[part[keep]] = np.arange(len(keep))
    return Automaton(kinds.astype(np.int64), number[part[table[keep]]], found[keep])

