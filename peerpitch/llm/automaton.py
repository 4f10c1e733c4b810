"""Find squares (tandem repeats) in a word sequence, using a suffix automaton with a link-cut tree of its suffix links.

A state represents the substrings that share a set of end positions, and its *colour* is the last of those positions.
The suffixes of the current text are the states on one path to the root, and appending a word recolours that whole path.
States of equal colour therefore form path segments, each stored as one splay tree, and recolouring is a link-cut access.

The length of the state where an access enters a segment is the length of the longest common suffix at the new end
position and the segment's previous one. If the distance between the two is at most that length, the text ends in a
square whose smallest period is that distance. The accesses for n words visit O(n log n) segments in total.
"""

from collections.abc import Hashable, Iterable, Iterator

# State 0 is the null sentinel for all pointers. State 1 is the root, which represents the empty string.
_ROOT = 1


class SuffixAutomaton:
    """Online suffix automaton, built with :meth:`append`. Uses a few hundred bytes per word."""

    def __init__(self) -> None:
        self._moves: list[dict] = [{}, {}]
        self._length, self._link = [0, 0], [0, 0]
        # Splay trees are ordered by depth, with shallower states on the left. Each tree's root stores the segment's
        # colour, and its parent entry is the segment's path-parent pointer.
        self._left = [0, 0]
        self._right = [0, 0]
        self._parent = [0, 0]
        self._colour = [0, 0]
        self._last = _ROOT

    def append(self, word: Hashable) -> list[tuple[int, int]]:
        """Append a word and return the ``period`` and maximal ``length`` of each suffix spanning at least two periods."""
        transitions = self._moves
        link = self._link
        length = self._length
        state = self._last
        self._last = new_state = self._new_state(length[state] + 1, {})
        while state and word not in transitions[state]:
            transitions[state][word] = new_state
            state = link[state]
        target = transitions[state][word] if state else _ROOT
        if state and length[target] > length[state] + 1:
            old_target = target
            target = self._split(target, length[state] + 1)
            while state and transitions[state][word] == old_target:
                transitions[state][word] = target
                state = link[state]
        link[new_state] = self._parent[new_state] = target
        return self._access(new_state)

    def _new_state(self, length: int, transitions: dict) -> int:
        self._moves.append(transitions)
        self._length.append(length)
        for pointers in (
            self._link,
            self._left,
            self._right,
            self._parent,
            self._colour,
        ):
            pointers.append(0)
        return len(self._moves) - 1

    def _split(self, state: int, length: int) -> int:
        """Move a state's shorter substrings to a clone, inserted directly above it in the same segment."""
        left, parent = self._left, self._parent
        clone = self._new_state(length, self._moves[state].copy())
        self._link[clone], self._link[state] = self._link[state], clone
        self._splay(state)
        if left_child := left[state]:
            left[clone], parent[left_child] = left_child, clone
        left[state], parent[clone] = clone, state
        return clone

    def _access(self, new_state: int) -> list[tuple[int, int]]:
        """Merge the path from a new state to the root into one segment, recolour it, and return the squares found."""
        right = self._right
        parent = self._parent
        colour = self._colour
        length = self._length
        end = length[new_state]
        child = new_state
        squares = []
        while state := parent[child]:
            self._splay(state)
            period = end - colour[state]
            if period <= length[state]:
                squares.append((period, length[state] + period))
            if detached := right[state]:
                colour[detached] = colour[state]
            right[state], child = child, state
        colour[child] = end
        return squares

    def _splay(self, state: int) -> None:
        left = self._left
        right = self._right
        parent = self._parent
        while (is_left := left[parent_state := parent[state]] == state) or right[
            parent_state
        ] == state:
            if (
                parent_is_left := left[grandparent := parent[parent_state]]
                == parent_state
            ) or right[grandparent] == parent_state:
                self._rotate(parent_state if is_left == parent_is_left else state)
            self._rotate(state)

    def _rotate(self, state: int) -> None:
        left = self._left
        right = self._right
        parent = self._parent
        parent_state = parent[state]
        grandparent = parent[parent_state]
        same_side, opposite_side = (
            (left, right) if left[parent_state] == state else (right, left)
        )
        same_side[parent_state] = inner_child = opposite_side[state]
        if inner_child:
            parent[inner_child] = parent_state
        opposite_side[state], parent[parent_state], parent[state] = (
            parent_state,
            state,
            grandparent,
        )
        if left[grandparent] == parent_state:
            left[grandparent] = state
        elif right[grandparent] == parent_state:
            right[grandparent] = state
        else:
            self._colour[state] = self._colour[parent_state]


def find_maximal_runs(
    words: Iterable[Hashable], min_words: int, min_repeats: int
) -> Iterator[tuple[int, int, int]]:
    """Return the ``start``, ``length`` and smallest ``period`` of each long enough run, sorted by start and period.

    The automaton reports each square fully extended to the left, and again for every word that extends it to the right.
    """
    automaton, run_lengths = SuffixAutomaton(), {}
    for end, word in enumerate(words, 1):
        for period, length in automaton.append(word):
            if length >= min_words and length >= min_repeats * period:
                run_lengths[end - length, period] = length
    return (
        (start, length, period)
        for (start, period), length in sorted(run_lengths.items())
    )
