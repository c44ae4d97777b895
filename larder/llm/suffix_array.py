"""Linear-time, non-recursive suffix array construction by grouping (Baier, 2016).

The *Lyndon prefix* of a suffix extends to the start of the next smaller suffix. Phase one sorts the suffixes into
groups with the same Lyndon prefix and computes a pointer to each suffix's previous smaller suffix. Phase two follows
those pointers to emit the members of each group in sorted order.
"""

from collections import defaultdict
from collections.abc import Sequence
from itertools import chain


def suffix_array(symbols: Sequence) -> list[int]:
    """Return the start index of every suffix of ``symbols``, in lexicographic order of the suffixes."""
    group_ids, group_starts, previous_smaller = _group_by_lyndon_prefix(symbols)

    # Visiting a suffix emits the suffixes whose Lyndon prefix ends where it starts. The empty suffix is visited
    # first, and every later slot of the array is filled before the loop reaches it.
    order = [0] * len(symbols)
    is_pending = [True] * len(symbols) + [False]
    for current in chain([len(symbols)], order):
        start = current - 1
        while is_pending[start]:
            is_pending[start] = False
            group = group_ids[start]
            order[group_starts[group]] = start
            group_starts[group] += 1
            start = previous_smaller[start]
    return order


def _group_by_lyndon_prefix(
    symbols: Sequence,
) -> tuple[list[int], dict[int, int], list[int]]:
    """Return each suffix's group id, each group's start offset, and each suffix's previous smaller suffix (or -1).

    Suffixes are initially grouped by first symbol, and the groups form a linked list in ascending order. The highest
    unprocessed group is always final. Its prefix extends the prefixes of its members' previous smaller suffixes, so
    those suffixes are split into new groups inserted directly after their old ones.
    """
    ranks = {symbol: rank for rank, symbol in enumerate(sorted(set(symbols)))}
    group_ids = [ranks[symbol] for symbol in symbols]
    members = [[] for _ in ranks]
    for start, group in enumerate(group_ids):
        members[group].append(start)
    prev_group = list(range(-1, len(ranks) - 1))
    next_group = list(range(1, len(ranks) + 1))

    # The sentinel at index -1 stops the search for a smaller suffix at the start of the text.
    previous_smaller = [None] * (len(symbols) + 1)
    group_starts = {}
    n_remaining = len(symbols)
    group = len(ranks) - 1
    while group >= 0:
        n_children = {}
        for start in members[group]:
            if group_ids[start] == group:
                parent = start - 1
                while (ancestor := previous_smaller[parent]) is not None:
                    parent = ancestor
                previous_smaller[start] = parent
                n_children[parent] = (
                    n_children[parent] + 1 if parent in n_children else 1
                )
                n_remaining -= 1
        group_starts[group], members[group] = n_remaining, None
        n_children.pop(-1, None)

        # A prefix extended by more copies of this group's prefix is larger. Splitting it off first places it higher.
        splits = defaultdict(list)
        for parent, count in n_children.items():
            splits[-count, group_ids[parent]].append(parent)
        for (_, old_group), parents in sorted(splits.items()):
            new_group = len(members)
            successor = next_group[old_group]
            members.append(parents)
            prev_group.append(old_group)
            next_group.append(successor)
            next_group[old_group] = prev_group[successor] = new_group
            for parent in parents:
                group_ids[parent] = new_group
        group = prev_group[group]
    return group_ids, group_starts, previous_smaller
