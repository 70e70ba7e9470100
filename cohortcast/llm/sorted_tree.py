"""A sorted set backed by an AVL tree, with O(log n) operations."""

from __future__ import annotations

from typing import Any


class SortedTree:
    """A sorted set of distinct, mutually comparable keys."""

    def __init__(self) -> None:
        self._root: _Node | None = None

    @property
    def height(self) -> int:
        return _height(self._root)

    def add(self, key: Any) -> None:
        """Insert a key, which must not already be in the set."""
        self._root = _insert(self._root, key)

    def pop_from(self, lower_bound: Any) -> Any:
        """Remove and return the smallest key >= ``lower_bound``, or None if there is none."""
        self._root, key = _pop_ceiling(self._root, lower_bound)
        return key


class _Node:
    def __init__(self, left: _Node | None, key: Any, right: _Node | None):
        self.left, self.key, self.right = left, key, right
        self.height = 1 + max(_height(left), _height(right))


def _height(node: _Node | None) -> int:
    return node.height if node else 0


def _rebalance(left: _Node | None, key: Any, right: _Node | None) -> _Node:
    """Join two trees whose heights differ by at most two, rotating if they differ by two."""
    if _height(left) > _height(right) + 1:
        if _height(left.left) >= _height(inner := left.right):
            return _Node(left.left, left.key, _Node(inner, key, right))
        new_left = _Node(left.left, left.key, inner.left)
        new_right = _Node(inner.right, key, right)
        return _Node(new_left, inner.key, new_right)
    if _height(right) > _height(left) + 1:
        if _height(right.right) >= _height(inner := right.left):
            return _Node(_Node(left, key, inner), right.key, right.right)
        new_left = _Node(left, key, inner.left)
        new_right = _Node(inner.right, right.key, right.right)
        return _Node(new_left, inner.key, new_right)
    return _Node(left, key, right)


def _insert(node: _Node | None, key: Any) -> _Node:
    if node is None:
        return _Node(None, key, None)
    if key < node.key:
        return _rebalance(_insert(node.left, key), node.key, node.right)
    return _rebalance(node.left, node.key, _insert(node.right, key))


def _pop_ceiling(node: _Node | None, lower_bound: Any) -> tuple[_Node | None, Any]:
    if node is None:
        return None, None
    if node.key >= lower_bound:
        left, key = _pop_ceiling(node.left, lower_bound)
        if key is not None:
            return _rebalance(left, node.key, node.right), key
        right, successor = _pop_ceiling(node.right, lower_bound)
        return (_rebalance(left, successor, right) if node.right else left), node.key
    right, key = _pop_ceiling(node.right, lower_bound)
    return _rebalance(node.left, node.key, right), key
