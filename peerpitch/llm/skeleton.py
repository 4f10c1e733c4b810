"""Build the portion of a prefix trie covered by one sorted shard of paths, within a single task.

A *path* is the concatenation of a conversation's turn digests. The *splitter* between two adjacent shards is the
longest path prefix that occurs in both, and the *skeleton* is the trie of all splitters. Any node that spans multiple
shards is on a splitter, so every other node is contained in a single shard along with its entire subtree.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

DIGEST_BYTES = 16

# Each row is a complete node or one shard's partial aggregate for ``skeleton_node``. Partial counts are additive.
NODE_PARTS_SCHEMA = (
    "conv_id bigint, depth bigint, parent_conv_id bigint, n_words bigint, n_convs bigint, n_children bigint, "
    "n_leaves bigint, saved_tokens bigint, ended_ids array<bigint>, skeleton_node bigint, skeleton_parent bigint"
)


def shared_turns(path: bytes, other: bytes) -> int:
    """Return the length, in turns, of the longest common prefix of two paths."""
    offset, end = 0, min(len(path), len(other))
    while (
        offset < end
        and path[offset : offset + DIGEST_BYTES]
        == other[offset : offset + DIGEST_BYTES]
    ):
        offset += DIGEST_BYTES
    return offset // DIGEST_BYTES


class Splitter(NamedTuple):
    """A path of ``depth`` turns that diverges from the previous splitter after depth ``fork`` (-1 for the first).

    Nodes below the fork get consecutive IDs starting at ``first_node``. ``was_leaf`` is true if no earlier
    conversation extends this path.
    """

    depth: int
    fork: int
    first_node: int
    was_leaf: bool


@dataclass(frozen=True)
class Skeleton:
    """The trie of all splitters, where splitter ``i`` separates shards ``i`` and ``i + 1``.

    Paths are compressed and unlabelled, since each shard can recover the labels from its first and last rows. The
    skeleton therefore stores only four values per shard, regardless of conversation length.
    """

    splitters: Sequence[Splitter]

    @classmethod
    def of(cls, boundaries: Iterable[tuple[int, int, bool]]) -> "Skeleton":
        """Build from ``(shard common prefix depth, splitter depth, was_leaf)`` for every shard except the last."""
        splitters, previous_depth, n_nodes = [], -1, 0
        for common_depth, depth, was_leaf in boundaries:
            fork_depth = min(previous_depth, common_depth, depth)
            splitters.append(Splitter(depth, fork_depth, n_nodes, was_leaf))
            previous_depth = depth
            n_nodes = n_nodes + depth - fork_depth
        return cls(splitters)

    def nodes_along(self, splitter_idx: int) -> list[int]:
        """Return a splitter's node IDs from the root down, or an empty list if the index is out of range."""
        if not 0 <= splitter_idx < len(self.splitters):
            return []
        node_ids = []
        for depth in range(self.splitters[splitter_idx].depth, -1, -1):
            while self.splitters[splitter_idx].fork >= depth:
                splitter_idx -= 1
            node_ids.append(
                self.splitters[splitter_idx].first_node
                + depth
                - self.splitters[splitter_idx].fork
                - 1
            )
        return node_ids[::-1]


@dataclass(slots=True)
class _Node:
    """Accumulator for a trie node's counts. ``is_new`` is false if its first conversation is in an earlier shard."""

    conv_id: int
    depth: int
    n_words: int
    skeleton_node: int | None = None
    is_new: bool = True
    n_convs: int = 0
    n_children: int = 0
    n_leaves: int = 0
    saved_tokens: int = 0
    ended_ids: list[int] = field(default_factory=list)
    children: list["_Node"] = field(default_factory=list)

    def part(self, parent: "_Node | None") -> tuple:
        parent_id, skeleton_parent = (
            (parent.conv_id, parent.skeleton_node) if parent else (None, None)
        )
        counts = (
            self.n_words,
            self.n_convs,
            self.n_children,
            self.n_leaves,
            self.saved_tokens,
        )
        return (
            self.conv_id,
            self.depth,
            parent_id,
            *counts,
            self.ended_ids,
            self.skeleton_node,
            skeleton_parent,
        )


def _close_node(node_stack: list[_Node]) -> Iterator[tuple]:
    """Pop and finalize the deepest node. Its children are emitted only now because they need its minimum conv_id."""
    node = node_stack.pop()
    node.n_convs += len(node.ended_ids)
    node.n_leaves += node.is_new and not node.children
    node.saved_tokens += (node.n_convs - node.is_new) * node.n_words
    yield from (child.part(node) for child in node.children)
    node.children = []
    if not node_stack:
        yield node.part(None)
        return
    parent = node_stack[-1]
    parent.children.append(node)
    parent.conv_id = min(parent.conv_id, node.conv_id)
    parent.n_convs += node.n_convs
    parent.n_children += node.is_new
    parent.n_leaves += node.n_leaves
    parent.saved_tokens += node.saved_tokens


def iter_shard_nodes(
    skeleton: Skeleton, shard_id: int, rows: Iterable[tuple[bytes, int, list[int]]]
) -> Iterator[tuple]:
    """Yield a shard's ``NODE_PARTS_SCHEMA`` rows in one pass over sorted ``(path, conv_id, words per turn)`` rows."""
    node_stack, previous_path = [], None
    for path, conv_id, word_counts in rows:
        word_counts = [0, *word_counts]
        if previous_path is None:
            inherited_nodes = enumerate(skeleton.nodes_along(shard_id - 1))
            node_stack = [
                _Node(conv_id, depth, word_counts[depth], node_id, is_new=False)
                for depth, node_id in inherited_nodes
            ]
            provisional_leaf = (
                node_stack[-1]
                if node_stack and skeleton.splitters[shard_id - 1].was_leaf
                else None
            )
        else:
            for _ in range(shared_turns(previous_path, path) + 1, len(node_stack)):
                yield from _close_node(node_stack)
        for depth in range(len(node_stack), len(word_counts)):
            if node_stack and node_stack[-1] is provisional_leaf:
                provisional_leaf.n_leaves -= 1
                provisional_leaf = None
            node_stack.append(_Node(conv_id, depth, word_counts[depth]))
        node_stack[-1].ended_ids.append(conv_id)
        previous_path = path
    for node, node_id in zip(node_stack, skeleton.nodes_along(shard_id)):
        node.skeleton_node = node_id
    while node_stack:
        yield from _close_node(node_stack)
