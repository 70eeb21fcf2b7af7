"""Find the minimum-cost edits that make roles alternate, as a shortest-path search with packed integer weights.

Each graph node pairs a position in the conversation with a state of the role grammar ``(s?(ua)+)?``. A path's weight
stores its cost in the high bits. The low bits hold a fixed number of octal digits, one per edit in order, right-padded
with zeros. A plain integer minimum therefore selects the cheapest path and breaks ties by the lexicographically
smallest audit string. The audit is decoded from the weight, so no backpointers or tie-breaking logic are needed.

A *pattern* encodes each message as one character: the initial of its role (``o`` for any other role), in upper case if
the message is truncated, or :data:`UNUSABLE` if it must be deleted.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import astuple, dataclass
from functools import cache
from typing import NamedTuple

UNUSABLE = "-"
START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT, END = range(5)

# Maps each state to its expected role and the next state.
_ROLE_TRANSITIONS = {
    START: ("user", AFTER_USER),
    AFTER_SYSTEM: ("user", AFTER_USER),
    AFTER_USER: ("assistant", AFTER_ASSISTANT),
    AFTER_ASSISTANT: ("user", AFTER_USER),
}
_DELETE, _INSERT, _KEEP, _REROLE = range(1, 5)
_DIGIT_TO_EDIT_CODE = str.maketrans("1234", "DIKR")


@dataclass(frozen=True)
class EditCosts:
    """Cost of each edit. Keeping a message is free; ``truncated`` is a penalty for retaining a truncated message."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5

    def __post_init__(self) -> None:
        if min(astuple(self)) < 0 or self.insert < 1:
            raise ValueError(
                "no cost may be negative, and inserting must cost something"
            )


class SegmentPath(NamedTuple):
    """Minimum-cost path through a segment between two states. ``states`` holds its sub-segments' boundary states."""

    entry: int
    exit: int
    cost: int
    states: Sequence[int] = ()


class _Edge(NamedTuple):
    entry: int
    exit: int
    cost: int
    digit: int


class _PathWeights:
    """Arithmetic on the packed weights of paths with at most ``width`` edges. Weights are keyed by entry state."""

    def __init__(self, width: int):
        self._width = width
        self._digits = (1 << 3 * width) - 1

    def extended(
        self, edges: Iterable[_Edge], suffixes: dict[int, int], optional: bool = False
    ) -> dict[int, int]:
        """Return the minimum weights after prepending an edge to ``suffixes``. If ``optional``, it may be skipped."""
        shifted = {
            state: weight - (low := weight & self._digits) + (low >> 3)
            for state, weight in suffixes.items()
        }
        min_weights = dict(suffixes) if optional else {}
        for entry, exit_state, cost, digit in edges:
            if exit_state in shifted:
                weight = (8 * cost + digit << 3 * (self._width - 1)) + shifted[
                    exit_state
                ]
                min_weights[entry] = min(weight, min_weights.get(entry, weight))
        return min_weights

    def spelled(self, weight: int) -> tuple[str, int]:
        """Decode a packed weight into the path's edge digits and its cost."""
        return format(weight & self._digits, "o").rstrip("0"), weight >> 3 * self._width


@cache
def _build_edges(message: str, costs: EditCosts) -> list[_Edge]:
    edges = [_Edge(state, state, costs.delete, _DELETE) for state in _ROLE_TRANSITIONS]
    if message != UNUSABLE:
        penalty = costs.truncated * message.isupper()
        for state, (role, next_state) in _ROLE_TRANSITIONS.items():
            digit, cost = (
                (_KEEP, 0) if message.lower() == role[0] else (_REROLE, costs.rerole)
            )
            edges.append(_Edge(state, next_state, cost + penalty, digit))
        if message.lower() == "s":
            edges.append(_Edge(START, AFTER_SYSTEM, penalty, _KEEP))
    return edges


def find_min_cost_edits(
    pattern: str, exit_state: int, costs: EditCosts
) -> dict[int, tuple[str, int]]:
    """Return the audit string and cost of the cheapest edits that end in ``exit_state``, keyed by entry state.

    Two consecutive insertions leave the expected role unchanged, so they can only be needed at the very end.
    """
    weights = _PathWeights(2 * len(pattern) + 2)
    insertions = [
        _Edge(state, target, costs.insert, _INSERT)
        for state, (_, target) in _ROLE_TRANSITIONS.items()
    ]
    best = {START: 0, AFTER_ASSISTANT: 0} if exit_state == END else {exit_state: 0}
    for _ in range(2 * (exit_state == END)):
        best = weights.extended(insertions, best, optional=True)
    for message in reversed(pattern):
        best = weights.extended(
            insertions,
            weights.extended(_build_edges(message, costs), best),
            optional=True,
        )
    decoded = {entry: weights.spelled(weight) for entry, weight in best.items()}
    return {
        entry: (digits.translate(_DIGIT_TO_EDIT_CODE), cost)
        for entry, (digits, cost) in decoded.items()
    }


def _replay_edits(
    pattern: str, audit: str, state: int
) -> Iterator[tuple[int | None, str | None]]:
    indices = iter(range(len(pattern)))
    for edit_code in audit:
        index = None if edit_code == "I" else next(indices)
        if edit_code == "K":
            state = (
                AFTER_SYSTEM
                if pattern[index].lower() == "s"
                else _ROLE_TRANSITIONS[state][1]
            )
            yield index, None
        elif edit_code != "D":
            role, state = _ROLE_TRANSITIONS[state]
            yield index, role


def best_repair(
    pattern: str, entry: int, exit_state: int, costs: EditCosts
) -> tuple[str, int, list]:
    """Return the audit string, cost and resulting messages of the cheapest edits between two states.

    Each message is a pair of its input index (None if inserted) and its new role (None if unchanged).
    """
    audit, cost = find_min_cost_edits(pattern, exit_state, costs)[entry]
    return audit, cost, list(_replay_edits(pattern, audit, entry))


def crossings(pattern: str, costs: EditCosts) -> list[SegmentPath]:
    """Return the minimum-cost path through a segment for every reachable pair of states, sorted by audit string."""
    paths = (
        (audit, SegmentPath(entry, exit_state, cost))
        for exit_state in (*_ROLE_TRANSITIONS, END)
        for entry, (audit, cost) in find_min_cost_edits(
            pattern, exit_state, costs
        ).items()
    )
    return [path for _, path in sorted(paths)]


def merge_segment_paths(segments: Sequence[Sequence[SegmentPath]]) -> list[SegmentPath]:
    """Merge the :func:`crossings` of consecutive segments into the paths of one combined segment.

    A segment's audit always ends with the edit of its last message, so no audit is a prefix of another, and
    concatenated audits sort by their first differing part. Each path can therefore be treated as an edge whose digit is
    the rank of its audit.
    """
    outgoing = [
        {
            state: [path for path in seg if path.entry == state]
            for state in _ROLE_TRANSITIONS
        }
        for seg in segments
    ]
    edges = [
        [
            _Edge(*path[:3], n)
            for paths in seg.values()
            for n, path in enumerate(paths, 1)
        ]
        for seg in outgoing
    ]
    weights, merged = _PathWeights(len(segments)), []
    for exit_state in (*_ROLE_TRANSITIONS, END):
        best = {exit_state: 0}
        for segment_edges in reversed(edges):
            best = weights.extended(segment_edges, best)
        for entry, weight in best.items():
            (ranks, cost), states = weights.spelled(weight), [entry]
            for paths_by_entry, rank in zip(outgoing, ranks, strict=True):
                states.append(paths_by_entry[states[-1]][int(rank) - 1].exit)
            merged.append((ranks, SegmentPath(entry, exit_state, cost, states)))
    return [path for _, path in sorted(merged)]
