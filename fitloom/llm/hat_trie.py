"""A HAT-trie (Askitis and Sinha, ACSC 2007) for counting n-grams of word ids in batches.

N-grams are stored in hash containers small enough to fit in the CPU cache. A container that exceeds its size limit
is burst: its word range is split at the median, and a word that accounts for many entries gets its own trie node.

A key bit-packs the word ids of an n-gram, with the first word in the highest bits. Shorter n-grams are padded with 0.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

DEPTH = 3
ID_BITS = 21
BURST_ENTRIES = 2**15

EMPTY_SLOT = -1

# Fibonacci hashing multiplier (2**64 divided by the golden ratio), which spreads adjacent keys across slots.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Parallel arrays of keys and counts.
Entries = tuple[np.ndarray, np.ndarray]


def pack_keys(paths: np.ndarray) -> np.ndarray:
    """Pack an array of word ids with shape [DEPTH, n-grams] into int64 keys."""
    keys = paths[0].astype(np.int64)
    for ids in paths[1:]:
        keys <<= ID_BITS
        keys |= ids
    return keys


def unpack_keys(keys: np.ndarray) -> np.ndarray:
    return np.stack(
        [
            (keys >> ID_BITS * level & 2**ID_BITS - 1).astype(np.int32)
            for level in reversed(range(DEPTH))
        ]
    )


class HashContainer:
    """A linear-probing hash table of counts with a maximum load factor of 0.5."""

    def __init__(self):
        self._clear(0)

    def __len__(self) -> int:
        return self._size

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        """Increment the counts for ``keys``, which must be distinct."""
        if 2 * (self._size + len(keys)) > len(self._keys):
            existing = self.entries()
            self._clear(self._size + len(keys))
            self._probe(*existing)
        self._probe(keys, counts)

    def entries(self) -> Entries:
        occupied = np.flatnonzero(self._keys != EMPTY_SLOT)
        return self._keys[occupied], self._counts[occupied]

    def _clear(self, capacity: int) -> None:
        self._bits, self._size = max(2 * capacity - 1, 1).bit_length(), 0
        self._keys, self._counts = np.full(2**self._bits, EMPTY_SLOT), np.zeros(
            2**self._bits, np.int32
        )

    def _probe(self, keys: np.ndarray, counts: np.ndarray) -> None:
        slots = (
            keys.view(np.uint64) * HASH_MULTIPLIER >> np.uint64(64 - self._bits)
        ).view(np.int64)
        while len(keys):
            # When several keys collide on an empty slot, one write wins and the rest probe the next slot.
            inserts = np.flatnonzero(self._keys[slots] == EMPTY_SLOT)
            self._keys[slots[inserts]] = keys[inserts]
            is_match = self._keys[slots] == keys
            matched = np.flatnonzero(is_match)
            pending = np.flatnonzero(~is_match)
            self._counts[slots[matched]] += counts[matched]
            self._size += int(np.count_nonzero(is_match[inserts]))
            keys = keys[pending]
            counts = counts[pending]
            slots = slots[pending] + 1 & len(self._keys) - 1


class TrieNode:
    """A trie node. Each child is either a container for a range of next words or a node for a single word."""

    def __init__(self, depth: int = DEPTH):
        self.depth = depth
        self._shift = ID_BITS * (depth - 1)
        self.children: list[tuple[int, HashContainer | TrieNode]] = [
            (0, HashContainer())
        ]

    def __len__(self) -> int:
        return sum(len(child) for _, child in self.children)

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        """Increment the counts for ``keys``, which must be distinct and sorted in ascending order."""
        splits = keys.searchsorted(
            [word << self._shift for word, _ in self.children[1:]]
        )
        children = []
        for (word, child), child_keys, child_counts in zip(
            self.children, np.split(keys, splits), np.split(counts, splits)
        ):
            child.add(child_keys - self._prefix(word, child), child_counts)
            if isinstance(child, HashContainer) and len(child) > BURST_ENTRIES:
                stored_keys, stored_counts = child.entries()
                order = stored_keys.argsort()
                children += self._burst(word, stored_keys[order], stored_counts[order])
            else:
                children.append((word, child))
        self.children = children

    def entries(self) -> Entries:
        keys, counts = zip(*(child.entries() for _, child in self.children))
        return np.concatenate(
            [
                child_keys + self._prefix(*entry)
                for child_keys, entry in zip(keys, self.children)
            ]
        ), np.concatenate(counts)

    def _prefix(self, word: int, child: HashContainer | TrieNode) -> int:
        """Return the prefix stripped from a child's keys. A node's word is implied by its path in the trie."""
        return word << self._shift if isinstance(child, TrieNode) else 0

    def _burst(
        self, first_word: int, keys: np.ndarray, counts: np.ndarray
    ) -> Iterator[tuple[int, HashContainer | TrieNode]]:
        if len(keys) <= BURST_ENTRIES:
            container = HashContainer()
            container.add(keys, counts)
            yield first_word, container
            return
        word = int(keys[len(keys) // 2] >> self._shift)
        start, end = keys.searchsorted([word << self._shift, word + 1 << self._shift])
        yield from self._burst(first_word, keys[:start], counts[:start])
        if 2 * (end - start) > BURST_ENTRIES:
            node = TrieNode(self.depth - 1)
            node.add(keys[start:end] - (word << self._shift), counts[start:end])
            yield word, node
            word, start = word + 1, end
        yield from self._burst(word, keys[start:], counts[start:])
