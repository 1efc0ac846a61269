"""Deterministic weighted finite-state transducers with one output symbol per input symbol. Weights multiply."""

from collections.abc import Callable, Hashable, Sequence
from dataclasses import dataclass
from typing import NamedTuple


class Arc(NamedTuple):
    state: Hashable
    output: str
    weight: float = 1.0


@dataclass(frozen=True)
class Transducer:
    start: Hashable
    step: Callable[[Hashable, str], Arc]


def compose(first: Transducer, second: Transducer) -> Transducer:
    """Return a transducer that feeds the output of ``first`` into ``second``."""

    def step(state: tuple, symbol: str) -> Arc:
        first_arc = first.step(state[0], symbol)
        second_arc = second.step(state[1], first_arc.output)
        return Arc(
            (first_arc.state, second_arc.state),
            second_arc.output,
            first_arc.weight * second_arc.weight,
        )

    return Transducer((first.start, second.start), step)


def build_transition_table(
    transducer: Transducer, alphabet: Sequence[str]
) -> list[dict[str, tuple[int, str, float]]]:
    """Return each reachable state's arcs, keyed by input symbol. States get integer ids, with 0 for the start state."""
    states = [transducer.start]
    state_ids = {transducer.start: 0}
    table = []
    while len(table) < len(states):
        arcs = {
            symbol: transducer.step(states[len(table)], symbol) for symbol in alphabet
        }
        for arc in arcs.values():
            if arc.state not in state_ids:
                state_ids[arc.state] = len(states)
                states.append(arc.state)
        table.append(
            {
                symbol: (state_ids[arc.state], arc.output, arc.weight)
                for symbol, arc in arcs.items()
            }
        )
    return table
