"""Counts of 64-bit keys, merged inside a task before they are shuffled."""

from __future__ import annotations

import numpy as np

from matcat.session import ship_with_tasks


def count_sorted(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in ascending order, and how often each occurs."""
    keys = np.sort(keys)
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else np.zeros(0, np.int64)
    return keys[starts], np.diff(np.r_[starts, len(keys)])


def merge_counts(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    keys, counts = np.concatenate([k for k, _ in parts]), np.concatenate([n for _, n in parts])
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else np.zeros(0, np.int64)
    return keys[starts], np.add.reduceat(counts, starts) if len(starts) else counts


class Counter64:
    """Adds keys up; ``drain`` hands out what has gathered once it is over ``most`` entries."""

    def __init__(self, most: int = 2_000_000):
        self.most, self.parts, self.size = most, [], 0

    def add(self, keys: np.ndarray) -> None:
        self.parts.append(count_sorted(keys))
        self.size += len(self.parts[-1][0])

    def drain(self, all_of_it: bool = False) -> tuple[np.ndarray, np.ndarray] | None:
        if not self.parts or not all_of_it and self.size < self.most:
            return None
        keys, counts = merge_counts(self.parts)
        if not all_of_it and len(keys) < self.most // 2:
            self.parts, self.size = [(keys, counts)], len(keys)
            return None
        self.parts, self.size = [], 0
        return keys, counts


ship_with_tasks(__name__)
