"""Minimum-cost edits that make roles alternate, using min-plus products over runs of equal symbols.

A valid conversation is either empty, or an optional system turn followed by user/assistant pairs.
A four-state automaton accepts these. Each row is encoded as a symbol (role initial and defect code)
with a matrix of minimum transition costs between states. A run of equal symbols uses one cached
power of that matrix per set bit of its length.

Matrices also rank their edit sequences in ASCII order. Products therefore break ties the same way
as comparing full audit strings, and segments of a conversation can be processed independently.
"""

from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby, pairwise
from math import inf
from typing import NamedTuple

START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = STATES = range(4)

SOUND, TRUNCATED, UNUSABLE = ".", "t", "x"

# End-of-conversation sentinel. It inserts any missing turns and transitions back to START.
END = "$$"

# Indexed by entry and exit state: the minimum cost, and the rank of its edits within that entry state.
Matrix = Sequence[Sequence[Sequence[float]]]


class EditCosts(NamedTuple):
    """The cost of each edit, plus a penalty for retaining a truncated row. Keeping has no base cost."""

    rerole: int = 3
    delete: int = 4
    insert: int = 3
    truncated: int = 3


def _expected_role_and_next_state(state: int) -> tuple[str, int]:
    """Return the role expected in ``state`` and the state it transitions to."""
    return (
        ("assistant", AFTER_ASSISTANT) if state == AFTER_USER else ("user", AFTER_USER)
    )


def _next_state_after_keep(state: int, initial: str) -> int | None:
    role, next_state = _expected_role_and_next_state(state)
    if initial == role[0]:
        return next_state
    return AFTER_SYSTEM if (state, initial) == (START, "s") else None


def _rank_choices(choices: Sequence[tuple]) -> list[tuple[float, float]]:
    """Build a matrix row of ``(cost, rank)`` from each exit state's cost and edit sort key."""
    sorted_keys = sorted(key for _, key in choices)
    return [(float(cost), float(sorted_keys.index(key))) for cost, key in choices]


def multiply(first: Matrix, second: Matrix) -> Matrix:
    """Return the min-plus product of the matrices of two consecutive segments."""

    def find_best_transition(entry: int, exit_state: int) -> tuple:
        transition_pairs = (
            (first[entry][mid_state], second[mid_state][exit_state])
            for mid_state in STATES
        )
        return min(
            (left[0] + right[0], (left[1], right[1]))
            for left, right in transition_pairs
        )

    return [
        _rank_choices(
            [find_best_transition(entry, exit_state) for exit_state in STATES]
        )
        for entry in STATES
    ]


def find_min_cost_path(
    matrices: Sequence[Matrix], entry: int, exit_state: int
) -> tuple[int, list[int]]:
    """Return the minimum path cost across the segments and the state at each segment boundary."""
    suffix_costs = [[0 if state == exit_state else inf for state in STATES]]
    for matrix in reversed(matrices):
        next_costs = suffix_costs[-1]
        suffix_costs.append(
            [
                min(cost + next_cost for (cost, _), next_cost in zip(row, next_costs))
                for row in matrix
            ]
        )
    cost, states = suffix_costs.pop()[entry], [entry]
    for matrix, next_costs in zip(matrices, reversed(suffix_costs)):
        row = matrix[states[-1]]
        states.append(
            min(
                STATES,
                key=lambda state: (row[state][0] + next_costs[state], row[state][1]),
            )
        )
    return int(cost), states


class EditPlanner:
    """Plans minimum-cost edits for the given costs, caching the matrices it computes."""

    def __init__(self, costs: EditCosts = EditCosts()):
        if min(costs.rerole, costs.delete, costs.insert) <= 0 or costs.truncated < 0:
            raise ValueError(
                "edits must cost something, and a truncated row can't earn anything"
            )
        self.costs = costs
        self._choices: dict[str, list] = {}
        self._powers: dict[tuple[str, int], Matrix] = {}

    def _options(self, symbol: str, state: int) -> Iterator[tuple[int, int, str]]:
        """Yield ``(exit_state, cost, edits)`` for one row. A third insertion would only form a cycle."""
        costs, (initial, defect) = self.costs, symbol
        for insertions in ("", "I", "II"):
            base_cost = costs.insert * len(insertions)
            if symbol != END:
                yield state, base_cost + costs.delete, f"{insertions}D"
            elif state in (START, AFTER_ASSISTANT):
                yield START, base_cost, insertions
            if defect in (SOUND, TRUNCATED):
                base_cost += costs.truncated * (defect == TRUNCATED)
                yield _expected_role_and_next_state(state)[
                    1
                ], base_cost + costs.rerole, f"{insertions}R"
                if (next_state := _next_state_after_keep(state, initial)) is not None:
                    yield next_state, base_cost, f"{insertions}K"
            state = _expected_role_and_next_state(state)[1]

    def _best_options(self, symbol: str) -> list[list[tuple[float, str]]]:
        if symbol not in self._choices:
            best = self._choices[symbol] = [[(inf, "")] * len(STATES) for _ in STATES]
            for entry in STATES:
                for exit_state, cost, edits in self._options(symbol, entry):
                    best[entry][exit_state] = min(
                        best[entry][exit_state], (cost, edits)
                    )
        return self._choices[symbol]

    def power(self, symbol: str, bit: int) -> Matrix:
        """Return the matrix for a run of ``2 ** bit`` rows of a symbol, by repeated squaring."""
        if (symbol, bit) not in self._powers:
            if bit == 0:
                self._powers[symbol, bit] = list(
                    map(_rank_choices, self._best_options(symbol))
                )
            else:
                half = self.power(symbol, bit - 1)
                self._powers[symbol, bit] = multiply(half, half)
        return self._powers[symbol, bit]

    @staticmethod
    def factors(symbols: Iterable[str]) -> list[tuple[str, int]]:
        """Split each run of equal symbols into ``(symbol, bit)`` segments of length ``2 ** bit``."""
        runs = [(symbol, sum(1 for _ in run)) for symbol, run in groupby(symbols)]
        return [
            (s, bit)
            for s, size in runs
            for bit in range(size.bit_length())
            if size >> bit & 1
        ]

    def _unrolled(self, symbol: str, bit: int, entry: int, exit_state: int) -> str:
        if bit == 0:
            return self._best_options(symbol)[entry][exit_state][1]
        _, (_, mid_state, _) = find_min_cost_path(
            [self.power(symbol, bit - 1)] * 2, entry, exit_state
        )
        left_edits = self._unrolled(symbol, bit - 1, entry, mid_state)
        is_repeated = entry == mid_state == exit_state
        return left_edits + (
            left_edits
            if is_repeated
            else self._unrolled(symbol, bit - 1, mid_state, exit_state)
        )

    def plan(
        self, symbols: Sequence[str], entry: int = START, exit_state: int = START
    ) -> tuple[int, str]:
        """Return the minimum cost between two states and its edit sequence, one letter per edit."""
        factors = self.factors(symbols)
        cost, states = find_min_cost_path(
            [self.power(*factor) for factor in factors], entry, exit_state
        )
        segment_edits = (
            self._unrolled(*factor, *state_pair)
            for factor, state_pair in zip(factors, pairwise(states))
        )
        return cost, "".join(segment_edits)


def apply_turn_edits(symbols: Sequence[str], audit: str, state: int) -> Iterator[tuple]:
    """Yield each output turn's source row index (None if inserted) and new role (None if kept)."""
    row_index = 0
    for edit in audit:
        if edit == "K":
            state = _next_state_after_keep(state, symbols[row_index][0])
            yield row_index, None
        elif edit != "D":
            role, state = _expected_role_and_next_state(state)
            yield row_index if edit == "R" else None, role
        row_index += edit != "I"
