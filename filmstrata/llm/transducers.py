"""Weighted finite-state transducers with one output symbol per input symbol. Weights multiply along a path."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable, Sequence
from dataclasses import dataclass

# (next state, output symbol, weight)
Arc = tuple[Hashable, str, float]


@dataclass(frozen=True)
class Transducer:
    """A transducer with start state 0, outgoing arcs `arcs[state][symbol]` and final weights `finals[state]`."""

    arcs: Sequence[dict[str, list[Arc]]]
    finals: Sequence[float]

    @classmethod
    def of(
        cls,
        alphabet: Iterable[str],
        start: Hashable,
        get_arcs: Callable[[Hashable, str], Iterable[Arc]],
        get_final_weight: Callable[[Hashable], float] = lambda state: 1.0,
    ) -> Transducer:
        """Build a transducer from the states reachable from `start` via `get_arcs`."""
        states, state_ids, arcs = [start], {start: 0}, []
        for state in states:
            arcs.append({symbol: [] for symbol in alphabet})
            for symbol, outgoing_arcs in arcs[-1].items():
                for next_state, output, weight in get_arcs(state, symbol):
                    if next_state not in state_ids:
                        state_ids[next_state] = len(states)
                        states.append(next_state)
                    outgoing_arcs.append((state_ids[next_state], output, weight))
        return cls(arcs, [float(get_final_weight(state)) for state in states])

    def then(self, other: Transducer) -> Transducer:
        """Compose two transducers, using this one's output as the input of `other`."""

        def get_arcs(state: tuple[int, int], symbol: str) -> Iterable[Arc]:
            for next_state, intermediate, weight in self.arcs[state[0]][symbol]:
                for other_next_state, output, other_weight in other.arcs[state[1]][
                    intermediate
                ]:
                    yield (next_state, other_next_state), output, weight * other_weight

        return Transducer.of(
            self.arcs[0],
            (0, 0),
            get_arcs,
            lambda state: self.finals[state[0]] * other.finals[state[1]],
        )

    def union(self, other: Transducer) -> Transducer:
        """Return a transducer containing the paths of both operands."""
        operands = (self, other)

        def get_arcs(state: tuple[int, int] | None, symbol: str) -> Iterable[Arc]:
            for operand_idx, operand_state in [state] if state else [(0, 0), (1, 0)]:
                for next_state, output, weight in operands[operand_idx].arcs[
                    operand_state
                ][symbol]:
                    yield (operand_idx, next_state), output, weight

        def get_final_weight(state: tuple[int, int] | None) -> float:
            return (
                operands[state[0]].finals[state[1]]
                if state
                else self.finals[0] + other.finals[0]
            )

        return Transducer.of(self.arcs[0], None, get_arcs, get_final_weight)

    def weigh(self, symbols: Iterable[str]) -> float:
        """Return the total weight of all paths that accept `symbols`, in time linear in the input length."""
        state_weights = {0: 1.0}
        for symbol in symbols:
            next_weights = defaultdict(float)
            for state, forward_weight in state_weights.items():
                for next_state, _, weight in self.arcs[state][symbol]:
                    next_weights[next_state] += forward_weight * weight
            state_weights = next_weights
        return sum(
            weight * self.finals[state] for state, weight in state_weights.items()
        )
