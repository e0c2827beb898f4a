"""Brute-force reference implementation of connected components."""

from collections.abc import Hashable, Iterable


def merge_overlapping_sets(sets: Iterable[Iterable[Hashable]]) -> set[frozenset]:
    """Merge overlapping sets into disjoint connected components."""
    components: set[frozenset] = set()
    for members in map(frozenset, sets):
        overlapping = {component for component in components if component & members}
        components = (components - overlapping) | {members.union(*overlapping)}
    return components
