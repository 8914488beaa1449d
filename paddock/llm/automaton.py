"""Regular expressions compiled into one minimal deterministic automaton."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

ALL = frozenset(range(256))


@dataclass(frozen=True)
class Automaton:
    """Transition arrays over bytes.

    ``table[state * 256 + byte]`` is the next state times 256. States from
    ``accepting`` on accept, and ``rules[state - accepting]`` says which rules.
    State 0 is the start; ``dead`` (times 256) can never accept, or is -1.
    """

    table: list[int]
    accepting: int
    rules: list[tuple[int, ...]]
    dead: int

    def longest(self, data: bytes, at: int) -> int:
        """End of the longest match that starts at ``at``, or -1."""
        table, dead, limit = self.table, self.dead, self.accepting * 256
        state, end = 0, -1
        for i in range(at, len(data)):
            state = table[state + data[i]]
            if state == dead:
                break
            if state >= limit:
                end = i + 1
        return end


def compile_rules(patterns: list[str], anywhere: bool) -> Automaton:
    """The automaton of all patterns, by subset construction and minimisation.

    With ``anywhere`` a match may start at any byte. Patterns know literals,
    ``\\xHH`` and escaped characters, classes, groups, ``|``, ``?``, ``*``, ``+``
    and ``{m,n}``, and must not match the empty text.
    """
    steps: list[tuple[frozenset[int], int]] = []  # of each position: its bytes and rule

    def place(node, rule: int):
        """First and last positions of ``node``, whether it may be empty; fills ``follow``."""
        kind = node[0]
        if kind == "set":
            steps.append((node[1], rule))
            follow.append(set())
            only = {len(steps) - 1}
            return only, only, False
        if kind == "or":
            parts = [place(x, rule) for x in node[1]]
            return set().union(*(p[0] for p in parts)), set().union(*(p[1] for p in parts)), any(p[2] for p in parts)
        if kind == "repeat":
            _, inner, least, most = node
            copies = [inner] * max(least, most or 1)
            first, last, empty = set(), set(), True
            for i, x in enumerate(copies):
                f, l, e = place(x, rule)
                e = e or i >= least
                for p in last:
                    follow[p] |= f
                first, last, empty = first | f if empty else first, l | last if e else l, empty and e
            if most is None:
                for p in l:
                    follow[p] |= f
            return first, last, empty
        first, last, empty = set(), set(), True
        for x in node[1]:
            f, l, e = place(x, rule)
            for p in last:
                follow[p] |= f
            first, last, empty = first | f if empty else first, l | last if e else l, empty and e
        return first, last, empty

    follow: list[set[int]] = []
    starts: set[int] = set()
    ends: set[int] = set()
    for rule, pattern in enumerate(patterns):
        first, last, _ = place(_Parser(pattern).parse(), rule)
        starts |= first
        ends |= last

    # Bytes that every position treats alike share a column.
    kinds: dict[tuple[int, ...], list[int]] = {}
    for byte in range(256):
        kinds.setdefault(tuple(i for i, (chars, _) in enumerate(steps) if byte in chars), []).append(byte)
    columns = [(frozenset(k), v) for k, v in kinds.items()]

    # A state is the set of positions just read; the start is marked by -1.
    states: dict[frozenset[int], int] = {frozenset({-1}): 0}
    todo, moves = [frozenset({-1})], []
    for state in todo:
        reach = set(starts) if anywhere or state == {-1} else set()
        reach.update(*(follow[p] for p in state if p >= 0))
        row = []
        for allowed, _ in columns:
            target = frozenset(reach & allowed)
            if target not in states:
                states[target] = len(states)
                todo.append(target)
            row.append(states[target])
        moves.append(row)
    rules = [tuple(sorted({steps[p][1] for p in s if p in ends})) for s in todo]
    return _minimal(np.array(moves), rules, [v for _, v in columns])


def _minimal(moves: np.ndarray, rules: list[tuple[int, ...]], columns: list[list[int]]) -> Automaton:
    """Merge states that no continuation tells apart, by partition refinement."""
    names = {r: i for i, r in enumerate(dict.fromkeys(rules))}
    part = np.array([names[r] for r in rules])
    count = len(names)
    while True:
        _, part = np.unique(np.column_stack([part, part[moves]]), axis=0, return_inverse=True)
        part = part.reshape(-1)
        if part.max() + 1 == count:
            break
        count = part.max() + 1
    sample = {int(p): i for i, p in reversed(list(enumerate(part)))}
    order = sorted(sample, key=lambda p: (bool(rules[sample[p]]), p != part[0], sample[p]))
    place = {p: i for i, p in enumerate(order)}
    numbers = [i * 256 for i in range(len(order))]
    table = [0] * (256 * len(order))
    for p, i in place.items():
        for target, column in zip(moves[sample[p]], columns):
            for byte in column:
                table[i * 256 + byte] = numbers[place[int(part[target])]]
    accepting = next((i for i, p in enumerate(order) if rules[sample[p]]), len(order))
    dead = next((i * 256 for i in range(1, accepting) if set(table[i * 256 : i * 256 + 256]) == {i * 256}), -1)
    return Automaton(table, accepting, [rules[sample[p]] for p in order[accepting:]], dead)


class _Parser:
    """A pattern as nested ``set``, ``all``, ``or`` and ``repeat`` nodes."""

    def __init__(self, pattern: str):
        self.text, self.at = pattern, 0

    def parse(self):
        options = [self.sequence()]
        while self.peek() == "|":
            self.at += 1
            options.append(self.sequence())
        return ("or", options)

    def peek(self) -> str:
        return self.text[self.at : self.at + 1]

    def take(self) -> str:
        self.at += 1
        return self.text[self.at - 1]

    def sequence(self):
        items = []
        while self.peek() not in ("", "|", ")"):
            items.append(self.repeated(self.item()))
        return ("all", items)

    def item(self):
        char = self.take()
        if char == "(":
            inner = self.parse()
            self.take()
            return inner
        if char == "[":
            return ("set", self.members())
        return ("set", frozenset([self.escaped() if char == "\\" else ord(char)]))

    def escaped(self) -> int:
        char = self.take()
        if char == "x":
            self.at += 2
            return int(self.text[self.at - 2 : self.at], 16)
        return ord(char)

    def members(self) -> frozenset[int]:
        negated = self.peek() == "^"
        self.at += negated
        found: set[int] = set()
        while (char := self.take()) != "]":
            low = high = self.escaped() if char == "\\" else ord(char)
            if self.peek() == "-" and self.text[self.at + 1] != "]":
                self.take()
                high = self.escaped() if (char := self.take()) == "\\" else ord(char)
            found.update(range(low, high + 1))
        return ALL - found if negated else frozenset(found)

    def repeated(self, node):
        char = self.peek()
        if char and char in "?*+":
            self.at += 1
            return ("repeat", node, int(char == "+"), 1 if char == "?" else None)
        if char == "{":
            least, comma, most = self.text[self.at + 1 : self.text.index("}", self.at)].partition(",")
            self.at = self.text.index("}", self.at) + 1
            return ("repeat", node, int(least), int(most) if most else None if comma else int(least))
        return node
