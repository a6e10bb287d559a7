"""A Patricia trie: a radix tree over byte strings that compresses single-child chains into one labelled edge."""

from collections.abc import Callable, Iterator
from typing import Generic, TypeVar

Value = TypeVar("Value")

# Approximate memory overhead per entry (nodes and value), excluding the key's own bytes.
ENTRY_BYTES = 800


class _Node:
    __slots__ = ("label", "children", "value", "weight", "spilled")

    def __init__(self, label: bytes, weight: int = 0):
        self.label = label
        self.children = {}
        self.value = None
        self.weight = weight
        self.spilled = False


class PatriciaTrie(Generic[Value]):
    """Stores one value per distinct key; ``merge`` combines the values of duplicate keys."""

    def __init__(self, merge: Callable[[Value, Value], Value]):
        self._root, self._merge = _Node(b""), merge

    @property
    def weight(self) -> int:
        """Estimated memory usage in bytes, ignoring savings from shared prefixes."""
        return self._root.weight

    def insert(self, key: bytes, value: Value) -> bool:
        """Insert or merge an entry. Return False without inserting if the key belongs to a spilled subtree."""
        node, path, depth = self._root, [self._root], 0
        while depth < len(key):
            child = node.children.get(key[depth])
            if child is None:
                child = node.children[key[depth]] = _Node(key[depth:])
            elif child.spilled:
                return False
            elif not key.startswith(child.label, depth):
                child = node.children[key[depth]] = _split_node(
                    child, key[depth : depth + len(child.label)]
                )
            node, depth = child, depth + len(child.label)
            path.append(node)

        if node.value is not None:
            node.value = self._merge(node.value, value)
            return True
        node.value = value
        for path_node in path:
            path_node.weight += len(key) + ENTRY_BYTES
        return True

    def items(self) -> Iterator[tuple[bytes, Value]]:
        return _iter_entries(self._root, b"")

    def spill(self) -> list[tuple[bytes, Value]]:
        """Evict a large subtree, return its entries and reject later inserts into it. Never empties the trie."""
        path = [self._root]
        while 2 * path[-1].weight > self.weight:
            heaviest = max(
                path[-1].children.values(), key=lambda child: child.weight, default=None
            )
            if heaviest is None or not heaviest.weight:
                break
            path.append(heaviest)
        subtree = path.pop()
        if subtree.weight == self.weight:
            return []

        stub = path[-1].children[subtree.label[0]] = _Node(subtree.label[:1])
        stub.spilled = True
        for path_node in path:
            path_node.weight -= subtree.weight
        return list(
            _iter_entries(subtree, b"".join(path_node.label for path_node in path))
        )


def _split_node(node: _Node, key_part: bytes) -> _Node:
    """Split a node where its label diverges from ``key_part`` (no longer than the label); return the new parent."""
    diff_bits = int.from_bytes(node.label[: len(key_part)]) ^ int.from_bytes(key_part)
    prefix_length = len(key_part) - (diff_bits.bit_length() + 7) // 8
    parent = _Node(node.label[:prefix_length], node.weight)
    node.label = node.label[prefix_length:]
    parent.children[node.label[0]] = node
    return parent


def _iter_entries(root: _Node, prefix: bytes) -> Iterator[tuple]:
    stack = [(prefix, root)]
    while stack:
        prefix, node = stack.pop()
        key = prefix + node.label
        if node.value is not None:
            yield key, node.value
        stack.extend((key, child) for child in node.children.values())
