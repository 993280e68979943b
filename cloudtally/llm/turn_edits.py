"""The cheapest edits that make a conversation well-formed, with numpy.

A well-formed conversation is empty, or has at most one system turn followed
by pairs of a user and an assistant turn. Each turn can be kept, given the
role that is due, or deleted, and missing turns can be inserted anywhere.

The state between two turns says what the repaired conversation looks like so
far. The work is done for many conversations at once, and in a number of steps
that grows with the logarithm of the longest one:

1. costs: the cheapest way from every state at a turn to the end, from cost
   tables of single turns that are joined to spans of 2, 4, 8, ... turns,
2. ranks: every state at a turn has one cheapest edit with the first letter in the
   alphabet. Following these edits gives each state an audit, and states are ranked
   by the first 1, 2, 4, ... letters of their audits, each step adding up two ranks
   and doubling the pointers,
3. a conversation starts in the cheaper of two states, the one that leaves it empty
   and the one that does not. At equal cost the lower rank decides.
"""

from __future__ import annotations

import numpy as np

EMPTY, OPEN, SYSTEM, USER, ASSISTANT = range(5)
STATES = 5
# Edits in the order of their letters.
END, DELETE, INSERT, KEEP, REROLE = range(5)
LETTERS = ["", "D", "I", "K", "R"]
COSTS = {DELETE: 4, INSERT: 3, KEEP: 0, REROLE: 3}
LEFT_TRUNCATED = 3
# A turn's kind is 3 times its role's initial (0 for any other) plus its fault.
INITIALS = {"s": 1, "u": 2, "a": 3}
SOUND, TRUNCATED, UNUSABLE = range(3)
KINDS = 12
# The role that is due after each state, and the state that a kept role leads to.
DUE = {OPEN: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
KEPT = {(OPEN, 1): SYSTEM, (OPEN, 2): USER, (SYSTEM, 2): USER, (ASSISTANT, 2): USER, (USER, 3): ASSISTANT}
ROLES = {USER: "user", ASSISTANT: "assistant"}


def joined(first: np.ndarray, then: np.ndarray) -> np.ndarray:
    """Costs from state to state over two spans in a row: the cheapest state in between."""
    out = first[..., :, 0, None] + then[..., 0, None, :]
    for between in range(1, STATES):
        np.minimum(out, first[..., :, between, None] + then[..., between, None, :], out=out)
    return out


def edit_tables() -> tuple[np.ndarray, np.ndarray]:
    """For each kind of turn, state and edit: its cost and the state it leads to. Inserting does not use up the turn."""
    cost = np.full((KINDS, STATES, len(LETTERS)), np.inf)
    state = np.zeros((KINDS, STATES, len(LETTERS)), dtype=np.int64)
    for kind in range(KINDS):
        initial, fault = divmod(kind, 3)
        for before in range(STATES):
            after = {DELETE: before, INSERT: DUE.get(before), KEEP: KEPT.get((before, initial)), REROLE: DUE.get(before)}
            for edit, to in after.items():
                if to is not None and (fault != UNUSABLE or edit in (DELETE, INSERT)):
                    cost[kind, before, edit] = COSTS[edit] + (LEFT_TRUNCATED if fault == TRUNCATED and edit in (KEEP, REROLE) else 0)
                    state[kind, before, edit] = to
    return cost, state


EDIT_COST, EDIT_STATE = edit_tables()
# Costs of inserting turns only; two at most are ever useful in one place.
INSERTING = np.where(np.eye(STATES, dtype=bool), 0.0, np.inf)
for _before, _after in DUE.items():
    INSERTING[_before, _after] = COSTS[INSERT]
INSERTING = joined(INSERTING, INSERTING)
# Costs of a whole turn, with insertions before it.
TURN_COST = np.full((KINDS, STATES, STATES), np.inf)
for _kind, _before, _edit in np.argwhere(np.isfinite(EDIT_COST)):
    if _edit != INSERT:
        _to = EDIT_STATE[_kind, _before, _edit]
        TURN_COST[_kind, _before, _to] = min(TURN_COST[_kind, _before, _to], EDIT_COST[_kind, _before, _edit])
TURN_COST = joined(INSERTING, TURN_COST)
# What is left to pay after the last turn: a conversation may end empty or with an assistant's turn.
AT_END = INSERTING[:, [EMPTY, ASSISTANT]].min(axis=1)


def span_costs(kinds: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Costs from state to state from each turn to the end of its span; ``last`` is the index of the span's last turn."""
    costs, here = TURN_COST[kinds], np.arange(len(kinds))
    step = 1
    while step <= (last - here).max(initial=0):
        more = np.flatnonzero(here + step <= last)
        costs[more] = joined(costs[more], costs[more + step])
        step *= 2
    return costs


class Edits:
    """The least audits of spans of turns, for every state that a span may start in.

    ``first`` and ``last`` are the indexes of each span's first and last turn, and
    ``onward`` what is left to pay after it in each state. ``final`` marks spans
    that end their conversation.
    """

    def __init__(self, kinds: np.ndarray, first: np.ndarray, last: np.ndarray, onward: np.ndarray, final: np.ndarray):
        turns, spans = len(kinds), len(first)
        span = np.repeat(np.arange(spans), last - first + 1)
        self.cost = (span_costs(kinds, last[span]) + onward[span][:, None, :]).min(axis=2)
        # Nodes are the states before each turn, then those after each span.
        after = np.where(np.arange(turns) == last[span], turns + span, np.arange(turns) + 1)
        cost_of = np.concatenate([self.cost, onward])
        to = np.where(np.arange(len(LETTERS)) == INSERT, np.arange(turns)[:, None], after[:, None])[:, None, :]
        total = EDIT_COST[kinds] + cost_of[to, EDIT_STATE[kinds]]
        edit = (total == self.cost[:, :, None]).argmax(axis=2)
        node = to * STATES + EDIT_STATE[kinds]
        target = np.take_along_axis(node, edit[:, :, None], axis=2)[:, :, 0]
        # A conversation that cannot end yet gets the turns that are due.
        ends = (turns + np.arange(spans))[:, None] * STATES + np.arange(STATES)
        due = np.array([DUE.get(s, s) for s in range(STATES)])
        inserting = final[:, None] & np.isin(np.arange(STATES), [OPEN, SYSTEM, USER])
        self.edit = np.concatenate([edit, np.where(inserting, INSERT, END)]).ravel()
        target = np.concatenate([target, np.where(inserting, ends - np.arange(STATES) + due, ends)]).ravel()
        self.first, self.turns = first, turns
        self.rank, self.ahead = self.edit, [target]
        longest = 3 * int((last - first).max(initial=0) + 2)
        for _ in range(longest.bit_length()):
            jump = self.ahead[-1]
            self.rank = np.unique(self.rank * (int(self.rank.max()) + 1) + self.rank[jump], return_inverse=True)[1]
            self.ahead.append(jump[jump])

    def exit(self, node: np.ndarray) -> np.ndarray:
        """The state after the span, for audits that start at the nodes."""
        return self.ahead[-1][node] % STATES

    def start(self) -> np.ndarray:
        """The best first node of conversations that begin with their span."""
        empty, open_ = self.first * STATES + EMPTY, self.first * STATES + OPEN
        cost = self.cost.ravel()
        better = (cost[empty] < cost[open_]) | ((cost[empty] == cost[open_]) & (self.rank[empty] < self.rank[open_]))
        return np.where(better, empty, open_)

    def walk(self, start: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All nodes on the way from each start, with the number of the start and the place in its audit."""
        node, owner, place = start, np.arange(len(start)), np.zeros(len(start), dtype=np.int64)
        for power in reversed(range(len(self.ahead))):
            # Nodes stand at every second multiple of this power so far; the doubled pointers give those in between.
            node = np.concatenate([node, self.ahead[power][node]])
            owner, place = np.concatenate([owner, owner]), np.concatenate([place, place + (1 << power)])
            going = (self.edit[node] != END) | (place == 0)
            node, owner, place = node[going], owner[going], place[going]
        going = self.edit[node] != END
        order = np.lexsort((place[going], owner[going]))
        return node[going][order], owner[going][order], place[going][order]
