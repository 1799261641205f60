"""Count transducers: minimal acyclic automata that map each of many phrases to its count."""

from __future__ import annotations

from bisect import bisect_left
from dataclasses import dataclass, field


@dataclass
class _State:
    """A state under construction: whether a phrase ends here, and its arcs in order."""

    final: bool = False
    labels: list[str] = field(default_factory=list)
    targets: list[int] = field(default_factory=list)


class Transducer:
    """Built one phrase at a time from phrases in ascending order.

    Phrases with equal endings share states. A state knows how many phrases end
    at or below it, so a walk through the automaton gives a phrase's place in
    the order, and that place its count.
    """

    def __init__(self):
        self.states: list[tuple[bool, str, tuple[int, ...]]] = []
        self.below: list[int] = []
        self.counts: list[int] = []
        self._known: dict[tuple[bool, str, tuple[int, ...]], int] = {}
        self._open = [_State()]
        self._last = ""

    def add(self, phrase: str, count: int) -> None:
        if self.counts and phrase <= self._last:
            raise ValueError("phrases must come in ascending order, each once")
        shared = 0
        for a, b in zip(phrase, self._last):
            if a != b:
                break
            shared += 1
        self._close(shared)
        for letter in phrase[shared:]:
            self._open[-1].labels.append(letter)
            self._open.append(_State())
        self._open[-1].final = True
        self.counts.append(count)
        self._last = phrase

    def _close(self, depth: int) -> None:
        """Settle the states deeper than ``depth``: no later phrase can change them."""
        while len(self._open) > depth + 1:
            done = self._open.pop()
            self._open[-1].targets.append(self._settled(done))

    def _settled(self, state: _State) -> int:
        key = (state.final, "".join(state.labels), tuple(state.targets))
        found = self._known.get(key)
        if found is None:
            found = self._known[key] = len(self.states)
            self.states.append(key)
            self.below.append(state.final + sum(self.below[t] for t in state.targets))
        return found

    def finish(self) -> Transducer:
        """Settle what is still open; the first state is then the last one listed."""
        self._close(0)
        self.states.append((self._open[0].final, "".join(self._open[0].labels), tuple(self._open[0].targets)))
        self.below.append(len(self.counts))
        self._known.clear()
        return self

    def count(self, phrase: str) -> int | None:
        """The count of ``phrase``, or None if it is not among the phrases."""
        place, state = 0, self.states[-1]
        for letter in phrase:
            final, labels, targets = state
            arc = bisect_left(labels, letter)
            if arc == len(labels) or labels[arc] != letter:
                return None
            place += final + sum(self.below[t] for t in targets[:arc])
            state = self.states[targets[arc]]
        return self.counts[place] if state[0] else None
