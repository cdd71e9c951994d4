"""Character-level probabilistic automata, learned by merging the states of a prefix tree.

The algorithm is ALERGIA (Carrasco and Oncina, "Learning stochastic regular grammars by means of a state merging
method", 1994).
"""

import math
from collections import Counter
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from string import ascii_lowercase, ascii_uppercase, digits, hexdigits

END = ""
SIGNIFICANCE_LEVEL = 0.05

# Additive smoothing: each state reserves one pseudocount, spread over roughly this many unseen symbols.
_ALPHABET_SIZE = 96
# Per-symbol frequencies barely differ between random strings over two alphabets, so test class frequencies too.
_CHARACTER_CLASSES = (digits, hexdigits, ascii_lowercase, ascii_uppercase)


@dataclass(frozen=True)
class Automaton:
    """A probabilistic automaton with initial state 0.

    For each state, ``arcs`` maps a symbol to the next state and the transition cost in bits. A symbol without an arc
    costs the state's ``surprise`` and leaves the state unchanged.
    """

    arcs: list[dict[str, tuple[int, float]]]
    surprise: list[float]

    def bits(self, string: str) -> float:
        """Return the negative log2 probability of the complete string."""
        state, total = 0, 0.0
        for symbol in (*string, END):
            state, cost = self.arcs[state].get(symbol) or (state, self.surprise[state])
            total += cost
        return total


def infer_automaton(
    strings: Iterable[str], significance: float = SIGNIFICANCE_LEVEL
) -> Automaton:
    """Build a prefix tree and merge states whose suffix distributions are indistinguishable by a Hoeffding test.

    States are processed in descending order of frequency. If several states are compatible, the one with the lowest
    encoding cost is chosen. The initial state is never a merge target, because formats differ most at the start.
    """
    root = _State()
    for string in sorted(strings):
        state = root
        for symbol in string:
            state.counts[symbol] += 1
            state = state.children.setdefault(symbol, _State())
        state.counts[END] += 1

    hoeffding_factor = math.sqrt(math.log(2 / significance) / 2)
    kept_states = [root]
    while frontier := [
        (state, symbol)
        for state in kept_states
        for symbol, child in state.children.items()
        if not child.kept
    ]:
        parent, symbol = max(frontier, key=lambda arc: arc[0].counts[arc[1]])
        state = parent.children[symbol]
        if compatible_states := [
            target
            for target in kept_states[1:]
            if _are_states_compatible(target, state, hoeffding_factor)
        ]:
            parent.children[symbol] = min(
                compatible_states, key=lambda target: _encoding_cost(target, state)
            )
            _merge_subtree(state, into=parent.children[symbol])
        else:
            state.kept = True
            kept_states.append(state)
    return _automaton(kept_states)


def build_bigram_automaton(bigram_counts: Mapping[tuple[str, str], int]) -> Automaton:
    """Build a first-order Markov automaton from bigram counts of strings padded with ``END`` on both sides."""
    states = {symbol: _State() for symbol in sorted({END}.union(*bigram_counts))}
    for (previous, symbol), count in bigram_counts.items():
        states[previous].counts[symbol] = count
        states[previous].children[symbol] = states[symbol]
    return _automaton(list(states.values()))


@dataclass(eq=False, slots=True)
class _State:
    counts: Counter = field(default_factory=Counter)
    children: dict[str, "_State"] = field(default_factory=dict)
    kept: bool = False

    def cost_of(self, symbol_counts: Mapping[str | None, int]) -> float:
        total = self.counts.total() + 1
        return sum(
            n * math.log2(total / (self.counts[symbol] + 1 / _ALPHABET_SIZE))
            for symbol, n in symbol_counts.items()
        )


def _are_states_compatible(
    kept_state: _State, subtree: _State, hoeffding_factor: float
) -> bool:
    stack = [(kept_state, subtree)]
    while stack:
        a, b = stack.pop()
        total_a, total_b = a.counts.total(), b.counts.total()
        bound = hoeffding_factor * (total_a**-0.5 + total_b**-0.5)
        if bound >= 1:
            continue
        counts_a, counts_b = _with_class_counts(a.counts), _with_class_counts(b.counts)
        if any(
            abs(counts_a[event] / total_a - counts_b[event] / total_b) > bound
            for event in counts_a | counts_b
        ):
            return False
        stack += [
            (a.children[symbol], child)
            for symbol, child in b.children.items()
            if symbol in a.children
        ]
    return True


def _with_class_counts(counts: Counter) -> Counter:
    return counts + Counter(
        {
            char_class: sum(counts[symbol] for symbol in char_class)
            for char_class in _CHARACTER_CLASSES
        }
    )


def _encoding_cost(kept_state: _State, subtree: _State) -> float:
    """Return the cost in bits of encoding the strings in ``subtree`` using only the kept states."""
    total, stack = 0.0, [(kept_state, subtree)]
    while stack:
        state, node = stack.pop()
        total += state.cost_of(node.counts)
        for symbol, child in node.children.items():
            next_state = state.children.get(symbol, state)
            stack.append((next_state if next_state.kept else state, child))
    return total


def _merge_subtree(subtree: _State, into: _State) -> None:
    stack = [(into, subtree)]
    while stack:
        target, source = stack.pop()
        target.counts.update(source.counts)
        for symbol, child in source.children.items():
            if target.children.setdefault(symbol, child) is not child:
                stack.append((target.children[symbol], child))


def _automaton(states: list[_State]) -> Automaton:
    state_ids = {state: state_id for state_id, state in enumerate(states)}
    arcs = [
        {
            symbol: (
                state_ids[state.children.get(symbol, state)],
                state.cost_of({symbol: 1}),
            )
            for symbol in state.counts
        }
        for state in states
    ]
    return Automaton(arcs, [state.cost_of({None: 1}) for state in states])
