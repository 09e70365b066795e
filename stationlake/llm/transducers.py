"""Weighted finite-state transducers that emit one output symbol per input symbol.

A path's weight is the product of its arc weights. An input's weight is the sum of the weights of
its accepting paths.
"""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterable, Iterator
from dataclasses import dataclass

# (output symbol, weight, next state)
Arc = tuple[int, float, Hashable]


@dataclass(frozen=True)
class Transducer:
    """A transducer defined by a start state, arcs per state and input symbol, and final weights."""

    start: Hashable
    arcs: Callable[[Hashable, int], Iterable[Arc]]
    final: Callable[[Hashable], float] = lambda state: 1.0

    def then(self, other: Transducer) -> Transducer:
        """Compose with ``other``, which takes this transducer's output as its input."""

        def compose_arcs(state: tuple, symbol: int) -> Iterator[Arc]:
            for intermediate, weight, next_state in self.arcs(state[0], symbol):
                for output, other_weight, other_next_state in other.arcs(
                    state[1], intermediate
                ):
                    yield output, weight * other_weight, (next_state, other_next_state)

        def get_final_weight(state: tuple) -> float:
            return self.final(state[0]) * other.final(state[1])

        return Transducer((self.start, other.start), compose_arcs, get_final_weight)

    def acceptor(self, alphabet: Iterable[int]) -> Acceptor:
        """Build an acceptor from the states reachable over ``alphabet``, discarding the output."""
        alphabet, states, state_ids, table = (
            list(alphabet),
            [self.start],
            {self.start: 0},
            [],
        )
        for state in states:
            table.append({int(symbol): [] for symbol in alphabet})
            for symbol in alphabet:
                for _, weight, next_state in self.arcs(state, symbol):
                    if next_state not in state_ids:
                        state_ids[next_state] = len(states)
                        states.append(next_state)
                    table[-1][symbol].append((state_ids[next_state], weight))
        return Acceptor(table, [self.final(state) for state in states])


@dataclass(frozen=True)
class Acceptor:
    """A weighted finite-state acceptor with start state 0.

    ``table[state][symbol]`` lists the transitions as ``(next_state, weight)`` pairs.
    """

    table: list[dict[int, list[tuple[int, float]]]]
    finals: list[float]

    def weigh(self, symbols: Iterable[int]) -> float:
        """Compute the total weight of an input's accepting paths with the forward algorithm."""
        state_weights = {0: 1.0}
        for symbol in symbols:
            next_weights = {}
            for state, weight in state_weights.items():
                for next_state, arc_weight in self.table[state][symbol]:
                    next_weights[next_state] = (
                        next_weights.get(next_state, 0.0) + weight * arc_weight
                    )
            state_weights = next_weights
        return sum(
            weight * self.finals[state] for state, weight in state_weights.items()
        )
