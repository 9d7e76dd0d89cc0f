"""Probabilistic automata inferred from example strings."""

from __future__ import annotations

import math
from collections.abc import Iterable


class ProbabilisticAutomaton:
    """A prefix tree of the examples whose statistically compatible states are merged.

    States are compared from the root outwards. Two states are compatible if the shares in which
    their strings end or go on with each symbol, and those of the states behind them, differ by
    less than Hoeffding's bound at level `alpha` allows.
    """

    def __init__(self, examples: Iterable[str], alpha: float = 0.01):
        self.bound = math.sqrt(0.5 * math.log(2 / alpha))
        self.next: list[dict[str, int]] = [{}]
        self.count: list[dict[str, int]] = [{}]
        self.final = [0]
        for example in examples:
            state = 0
            for symbol in example:
                self.count[state][symbol] = self.count[state].get(symbol, 0) + 1
                if symbol not in self.next[state]:
                    self.next[state][symbol] = len(self.next)
                    self.next.append({})
                    self.count.append({})
                    self.final.append(0)
                state = self.next[state][symbol]
            self.final[state] += 1
        self._merge_states()

    def _total(self, state: int) -> int:
        return self.final[state] + sum(self.count[state].values())

    def _compatible(self, a: int, b: int) -> bool:
        pairs = [(a, b)]
        while pairs:
            a, b = pairs.pop()
            n, m = self._total(a), self._total(b)
            if not n or not m:
                continue
            limit = self.bound * (1 / math.sqrt(n) + 1 / math.sqrt(m))
            if abs(self.final[a] / n - self.final[b] / m) > limit:
                return False
            for symbol in self.count[a].keys() | self.count[b].keys():
                if abs(self.count[a].get(symbol, 0) / n - self.count[b].get(symbol, 0) / m) > limit:
                    return False
                if symbol in self.next[a] and symbol in self.next[b]:
                    pairs.append((self.next[a][symbol], self.next[b][symbol]))
        return True

    def _fold(self, into: int, state: int) -> None:
        """Add a tree's counts to those of the state that takes its place."""
        pairs = [(into, state)]
        while pairs:
            a, b = pairs.pop()
            self.final[a] += self.final[b]
            for symbol, n in self.count[b].items():
                self.count[a][symbol] = self.count[a].get(symbol, 0) + n
                if symbol in self.next[a]:
                    pairs.append((self.next[a][symbol], self.next[b][symbol]))
                else:
                    self.next[a][symbol] = self.next[b][symbol]

    def _merge_states(self) -> None:
        settled = [0]
        while True:
            edge = next(((s, symbol, t) for s in settled for symbol, t in sorted(self.next[s].items())
                         if t not in settled), None)
            if edge is None:
                return
            source, symbol, state = edge
            match = next((s for s in settled if self._compatible(s, state)), None)
            if match is None:
                settled.append(state)
            else:
                self.next[source][symbol] = match
                self._fold(match, state)

    def log_likelihood(self, text: str) -> float:
        """Log probability of the whole string per symbol, its end included; minus infinity if impossible."""
        state, total = 0, 0.0
        for symbol in text:
            if symbol not in self.next[state]:
                return -math.inf
            total += math.log(self.count[state][symbol] / self._total(state))
            state = self.next[state][symbol]
        return (total + math.log(self.final[state] / self._total(state))) / (len(text) + 1) if self.final[state] else -math.inf
