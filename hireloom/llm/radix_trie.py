"""A compressed radix (Patricia) trie over byte strings that supports spilling subtrees."""

from array import array
from collections.abc import Iterator
from dataclasses import dataclass

# Estimated memory overhead of a terminal and its share of internal nodes, excluding the key.
ENTRY_BYTES = 512


@dataclass(slots=True)
class Terminal:
    """Aggregated rows for one key: the minimum row ID, row count, row IDs and a ``route``."""

    route: tuple
    owner: int | None
    copies: int
    members: array

    def absorb(self, other: "Terminal") -> None:
        if self.owner is None or (other.owner is not None and other.owner < self.owner):
            self.owner = other.owner
        self.copies += other.copies
        self.members += other.members


class _Node:
    """A trie node. ``label`` is its incoming edge, and ``weight`` is its subtree size in bytes."""

    __slots__ = ("label", "children", "terminal", "weight", "is_spilled")

    def __init__(self, label: bytes, weight: int = 0):
        self.label, self.weight = label, weight
        self.children: dict[int, _Node] = {}
        self.terminal: Terminal | None = None
        self.is_spilled = False


def _common_prefix_length(label: bytes, key: bytes, start: int) -> int:
    """Return the length of the common prefix of ``label`` and ``key[start:]``."""
    matched, chunk_size = 0, 64
    while matched < len(label):
        key_chunk = key[start + matched : start + min(matched + chunk_size, len(label))]
        label_chunk = label[matched : matched + len(key_chunk)]
        difference = int.from_bytes(label_chunk) ^ int.from_bytes(key_chunk)
        matched += len(key_chunk) - (difference.bit_length() + 7) // 8
        if difference or not key_chunk:
            break
        chunk_size *= 4
    return matched


def _iter_entries(node: _Node, prefix: bytes) -> Iterator[tuple[bytes, Terminal]]:
    stack = [(node, prefix)]
    while stack:
        node, prefix = stack.pop()
        key = prefix + node.label
        if node.terminal:
            yield key, node.terminal
        stack += [(child, key) for child in node.children.values()]


class RadixTrie:
    """Maps byte string keys to terminals. Entries are merged only on an exact key match."""

    def __init__(self):
        self._root = _Node(b"")

    @property
    def weight(self) -> int:
        """Estimated memory usage in bytes."""
        return self._root.weight

    def __iter__(self) -> Iterator[tuple[bytes, Terminal]]:
        return _iter_entries(self._root, b"")

    def insert(self, key: bytes, terminal: Terminal) -> bool:
        """Insert or merge an entry and return True, or return False if its subtree was spilled."""
        node, offset = self._root, 0
        path = [node]
        added_bytes = 8 * len(terminal.members)
        while offset < len(key):
            child = node.children.get(key[offset])
            if child is None:
                child = node.children[key[offset]] = _Node(key[offset:])
                added_bytes += len(child.label)
            elif child.is_spilled:
                return False
            elif not key.startswith(child.label, offset):
                prefix_len = _common_prefix_length(child.label, key, offset)
                suffix_node = child
                child = node.children[key[offset]] = _Node(
                    suffix_node.label[:prefix_len], suffix_node.weight
                )
                suffix_node.label, suffix_node.weight = (
                    suffix_node.label[prefix_len:],
                    suffix_node.weight - prefix_len,
                )
                child.children[suffix_node.label[0]] = suffix_node
            node, offset = child, offset + len(child.label)
            path.append(node)
        if node.terminal:
            node.terminal.absorb(terminal)
        else:
            node.terminal, added_bytes = terminal, added_bytes + ENTRY_BYTES
        for path_node in path:
            path_node.weight += added_bytes
        return True

    def spill(self) -> Iterator[tuple[bytes, Terminal]] | None:
        """Permanently evict a large subtree and return its entries. Never evicts the last key.

        Descends through the largest children to the first subtree with at most half the bytes.
        """
        path = [self._root]
        while len(path) == 1 or 2 * path[-1].weight > self.weight:
            unspilled = [
                child for child in path[-1].children.values() if not child.is_spilled
            ]
            if not unspilled:
                break
            path.append(max(unspilled, key=lambda child: child.weight))
        # Also evict ancestors that would be left empty.
        while len(path) > 1 and not self._holds_more(path[-2]):
            path.pop()
        *ancestors, subtree = path
        if not ancestors:
            return None
        tombstone = ancestors[-1].children[subtree.label[0]] = _Node(subtree.label[:1])
        tombstone.is_spilled = True
        for node in ancestors:
            node.weight -= subtree.weight
        return _iter_entries(subtree, b"".join(node.label for node in ancestors))

    @staticmethod
    def _holds_more(node: _Node) -> bool:
        num_unspilled = sum(not child.is_spilled for child in node.children.values())
        return num_unspilled + bool(node.terminal) > 1
