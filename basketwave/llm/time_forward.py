"""Build Merkle trees of any size using time-forward processing (Chiang et al., 1995).

Each node is labeled ``(reach, level)``: the exclusive end of its leaf range if its subtree were full, and
its height. Children have smaller labels than their parent. The forward sweep pops nodes from a priority
queue in label order, and each node sends its digest to its parent's label. The backward sweep visits them
in reverse order, and each node sends its children the remainder of their inclusion proof.

The queue uses external memory. Most of it lives in materialized tables and reaches a task through Spark's
external sort; only messages sent during the sweep, a few per level, are held in memory. For parallelism,
trees are split into bands of ``height`` levels, and bands into blocks whose root digests feed the next band.
"""

import hashlib
import heapq
from collections import namedtuple
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import count, groupby

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketwave.llm.tasks import map_rows
from basketwave.sources.folders import materialize

# A proof has one step per level: the sibling digests with a placeholder for the node's own, then a terminator.
OWN_PLACE, STEP_END = "_", ";"

_DIGEST_LENGTH = 64
_NODE_SCHEMA = "tree string, block long, reach long, level int, name string, digest string, children string, is_top boolean"
_PROOF_SCHEMA = "tree string, position long, name string, digest string, note string, proof string, heading string"
_Node = namedtuple(
    "_Node", "tree block reach level name digest children note proof heading"
)

Label = tuple[int, int]


class MessageQueue:
    """A priority queue that merges a label-sorted stream of messages with messages pushed while it is consumed."""

    def __init__(self, stream: Iterable[tuple[Label, object]]) -> None:
        self._stream = iter(stream)
        self._heap = []
        self._turns = count()
        self._draw()

    def __len__(self) -> int:
        """Return the number of messages in memory, which is zero only once the queue is exhausted."""
        return len(self._heap)

    def push(self, label: Label, message: object) -> None:
        """Enqueue a message for a label that has not been popped yet."""
        heapq.heappush(self._heap, (label, True, next(self._turns), message))

    def pop(self) -> tuple[Label, list]:
        """Pop the smallest label and its messages: stream messages first, then pushed ones in insertion order."""
        label, messages = self._heap[0][0], []
        while self._heap and self._heap[0][0] == label:
            _, was_pushed, _, message = heapq.heappop(self._heap)
            messages.append(message)
            if not was_pushed:
                self._draw()
        return label, messages

    def _draw(self) -> None:
        if entry := next(self._stream, None):
            heapq.heappush(self._heap, (entry[0], False, next(self._turns), entry[1]))


@dataclass(frozen=True)
class MerkleSweeps:
    """Forward and backward sweeps over blocks of ``height`` levels, with up to ``arity`` children per node."""

    arity: int
    height: int

    def __post_init__(self) -> None:
        if self.arity < 2 or self.height < 1:
            raise ValueError(
                "a tree needs an arity of two or more, and a band at least one level"
            )

    def forward(self, leaves: Iterator[tuple]) -> Iterator[tuple]:
        """Yield all nodes of each block from leaves (tree, block, position, name, digest) sorted in that order."""
        for (tree, block), block_leaves in groupby(leaves, lambda leaf: leaf[:2]):
            queue = MessageQueue(
                ((position + 1, 0), (name, digest))
                for _, _, position, name, digest in block_leaves
            )
            while queue:
                (leaf_end, level), messages = queue.pop()
                children = "".join(messages) if level else None
                name, digest = (
                    (None, hashlib.sha256(children.encode()).hexdigest())
                    if level
                    else messages[0]
                )
                # Only a tree's first block can end early, at the root; in other blocks a single node is hashed to full height.
                is_top = level == self.height or (block == 0 and not queue)
                yield tree, block, leaf_end, level, name, digest, children, is_top
                if not is_top:
                    queue.push(
                        (leaf_end + -leaf_end % self.arity ** (level + 1), level + 1),
                        digest,
                    )

    def backward(self, rows: Iterator[tuple]) -> Iterator[tuple]:
        """Yield each leaf's proof. Each block's rows must be its root's proof, then its nodes in descending label order."""
        for _, nodes in groupby(map(_Node._make, rows), lambda node: node[:2]):
            root_proof_row = next(nodes)
            queue = MessageQueue(((-node.reach, -node.level), node) for node in nodes)
            while queue:
                _, (node, *parent_messages) = queue.pop()
                proof_suffix = (
                    parent_messages[0] if parent_messages else root_proof_row.proof
                )
                if not node.level:
                    yield node.tree, node.reach - 1, node.name, node.digest, node.note, proof_suffix, root_proof_row.heading
                    continue
                leaves_per_child = self.arity ** (node.level - 1)
                for child_number, offset in enumerate(
                    range(0, len(node.children), _DIGEST_LENGTH), 1
                ):
                    step = (
                        node.children[:offset]
                        + OWN_PLACE
                        + node.children[offset + _DIGEST_LENGTH :]
                        + STEP_END
                    )
                    queue.push(
                        (
                            (self.arity - child_number) * leaves_per_child - node.reach,
                            1 - node.level,
                        ),
                        step + proof_suffix,
                    )


@dataclass(frozen=True)
class Forest:
    """The materialized nodes of any number of Merkle trees, with one table per band from the leaves up."""

    sweeps: MerkleSweeps
    bands: list[DataFrame]

    @classmethod
    def grow(cls, leaves: DataFrame, sweeps: MerkleSweeps) -> "Forest":
        """Build the trees from ``leaves`` (tree, position, name, digest), with positions starting at 0 in each tree."""
        bands = []
        while not bands or not leaves.filter("position > 0").isEmpty():
            block_expr = f"position DIV {sweeps.arity**sweeps.height} AS block"
            partitioned_df = leaves.selectExpr(
                "tree", block_expr, "position", "name", "digest"
            ).repartition("tree", "block")
            nodes_df = map_rows(
                partitioned_df.sortWithinPartitions("tree", "block", "position"),
                sweeps.forward,
                _NODE_SCHEMA,
            )
            bands.append(materialize(nodes_df, "tree-nodes"))
            leaves = (
                bands[-1]
                .filter("is_top")
                .selectExpr("tree", "block AS position", "name", "digest")
            )
        return cls(sweeps, bands)

    def leaves(self) -> DataFrame:
        """Return the leaf nodes, including their ``name`` and ``digest``."""
        return self.bands[0].filter("level = 0")

    def roots(self) -> DataFrame:
        """Return each ``tree`` with its root ``digest``."""
        return self.bands[-1].filter("is_top").select("tree", "digest")

    def proofs(
        self, root_proofs: DataFrame, leaves: DataFrame | None = None
    ) -> DataFrame:
        """Return the tree, position, name, digest, note, proof and heading of every leaf.

        ``root_proofs`` (tree, proof, heading) gives each tree's proof suffix above the root and a heading to
        copy to all its leaves. ``leaves`` may be :meth:`leaves` with an added ``note`` column. The sweep carries
        both heading and note, so the large leaf proofs are generated after the last shuffle and need no join.
        """
        bottom_band_df = self.bands[0]
        if leaves is not None:
            bottom_band_df = bottom_band_df.filter("level > 0").unionByName(
                leaves, allowMissingColumns=True
            )
        proofs_df = root_proofs.selectExpr("*", "0L AS position")
        for band_df in reversed([bottom_band_df, *self.bands[1:]]):
            block_proofs_df = proofs_df.selectExpr(
                "tree", "position AS block", "string(NULL) AS note", "proof", "heading"
            )
            combined_df = band_df.unionByName(
                block_proofs_df, allowMissingColumns=True
            ).select(*_Node._fields)
            sort_cols = ["tree", "block", F.desc_nulls_first("reach"), F.desc("level")]
            sorted_df = combined_df.repartition("tree", "block").sortWithinPartitions(
                *sort_cols
            )
            proofs_df = map_rows(sorted_df, self.sweeps.backward, _PROOF_SCHEMA)
        return proofs_df
