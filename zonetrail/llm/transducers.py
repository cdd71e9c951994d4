"""Weighted finite-state transducers with one input symbol and one output symbol per arc.

Weights use the max-times semiring: they are multiplied along a path, and the maximum is taken across paths.
"""

from collections.abc import Callable, Hashable, Iterable, Iterator
from dataclasses import dataclass

Arc = tuple[str, Hashable, float]


@dataclass(frozen=True)
class Transducer:
    """A weighted finite-state transducer with start state 0.

    ``arcs`` maps each state and input symbol to (output, next state, weight) tuples. A path's weight is multiplied by
    the final weight of its last state in ``finals``, which is 0 for non-accepting states.
    """

    alphabet: str
    arcs: list[dict[str, list[Arc]]]
    finals: list[float]

    @classmethod
    def from_rule(
        cls,
        alphabet: str,
        start: Hashable,
        transition: Callable[[Hashable, str], Iterable[Arc]],
        final_weight: Callable[[Hashable], float] = lambda state: 1.0,
    ) -> "Transducer":
        """Build a transducer of the states reachable from ``start`` via ``transition``, numbered in discovery order."""
        states, state_ids, arcs = [start], {start: 0}, []

        def index_arc(output: str, state: Hashable, weight: float) -> Arc:
            if state not in state_ids:
                state_ids[state] = len(states)
                states.append(state)
            return output, state_ids[state], weight

        while len(arcs) < len(states):
            arcs.append(
                {
                    symbol: [
                        index_arc(*arc) for arc in transition(states[len(arcs)], symbol)
                    ]
                    for symbol in alphabet
                }
            )
        return cls(alphabet, arcs, list(map(final_weight, states)))

    def compose(self, other: "Transducer") -> "Transducer":
        """Return the composition that feeds this transducer's output into ``other``."""

        def transition(state: tuple[int, int], symbol: str) -> Iterator[Arc]:
            for intermediate, self_state, self_weight in self.arcs[state[0]][symbol]:
                for output, other_state, other_weight in other.arcs[state[1]][
                    intermediate
                ]:
                    yield output, (self_state, other_state), self_weight * other_weight

        return self.from_rule(
            self.alphabet,
            (0, 0),
            transition,
            lambda state: self.finals[state[0]] * other.finals[state[1]],
        )

    def best_weight(self, symbols: str) -> float:
        """Return the maximum weight of any path that accepts ``symbols``, or 0 if there is none."""
        weights = {0: 1.0}
        for symbol in symbols:
            next_weights = {}
            for state, path_weight in weights.items():
                for _, next_state, arc_weight in self.arcs[state][symbol]:
                    next_weights[next_state] = max(
                        path_weight * arc_weight, next_weights.get(next_state, 0.0)
                    )
            weights = next_weights
        return max(
            (
                path_weight * self.finals[state]
                for state, path_weight in weights.items()
            ),
            default=0.0,
        )
