"""The prefix trie of conversations: which openings they share, and what sharing them saves.

Every conversation becomes one row with the path of its turns, a digest of 16
bytes per turn, and the rows are sorted by path into shards. A node of the
trie is then a run of neighbouring rows. Only the nodes on the paths at which
the order was split reach over a shard's border; they form the skeleton, a
small trie that every task gets. A task finishes all other nodes of its shard
alone. Of skeleton nodes it returns partial sums, which are reduced afterwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessella.llm.shards import sorted_shards

#: Bytes of the digest that stands for one turn in a path.
STEP = 16

NODE_SCHEMA = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
               "saved_tokens long, ends_sha256 string")
#: Finished nodes, and partial sums of skeleton nodes (``skeleton`` set) with the ids that end there.
PARTIAL_SCHEMA = f"{NODE_SCHEMA}, parent_skeleton int, skeleton int, shard int, n_bytes long, ends string"


@dataclass
class Node:
    """A node while rows below it are being read."""

    depth: int
    n_bytes: int
    skeleton: int | None
    conv_id: int | None = None
    n_convs: int = 0
    n_children: int = 0
    n_leaves: int = 0
    saved: int = 0
    ends: list[int] = field(default_factory=list)
    waiting: list[tuple] = field(default_factory=list)

    def take(self, conv_id: int, n_convs: int) -> None:
        self.conv_id = conv_id if self.conv_id is None else min(conv_id, self.conv_id)
        self.n_convs += n_convs


def steps_of(path: bytes) -> list[bytes]:
    return [path[at:at + STEP] for at in range(0, len(path), STEP)]


def common_steps(a: list[bytes], b: list[bytes]) -> int:
    """How many steps two paths share from the start."""
    if a == b:
        return len(a)
    return next((n for n, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), min(len(a), len(b)))


def conversation_paths(turns: DataFrame) -> DataFrame:
    """One row per conversation: its ``path`` and the bytes of each turn's text."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    digest = F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text))
    narrow = turns.filter("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.when(F.col("position").isNotNull(), F.struct("position", digest.alias("digest"), F.octet_length(text).alias("bytes"))).alias("turn"))
    ordered = narrow.groupBy("conv_id").agg(F.array_sort(F.collect_list("turn")).alias("turns"))
    return ordered.select("conv_id", F.unhex(F.array_join("turns.digest", "")).alias("path"), F.col("turns.bytes").alias("bytes"))


def build_skeleton(shards: DataFrame) -> tuple[dict[tuple[int, bytes], int], list[int]]:
    """The trie of the paths that go on over a shard's border: its edges and each node's parent.

    Two rows per shard are collected, so the skeleton has at most as many nodes
    as there are shards times the turns of the longest conversation.
    """
    ends = shards.groupBy("shard").agg(F.min("path").alias("first"), F.max("path").alias("last")).orderBy("shard").collect()
    edges: dict[tuple[int, bytes], int] = {}
    parents = [-1]
    for left, right in zip(ends, ends[1:], strict=False):
        path, node = steps_of(bytes(left["last"])), 0
        for step in path[:common_steps(path, steps_of(bytes(right["first"])))]:
            if (node, step) not in edges:
                edges[node, step] = len(parents)
                parents.append(node)
            node = edges[node, step]
    return edges, parents


def shard_nodes(batches: Iterator[pd.DataFrame], edges: dict[tuple[int, bytes], int]) -> Iterator[pd.DataFrame]:
    """Read a shard in order and yield finished nodes and partial sums of skeleton nodes.

    Only the nodes on the current path are open. A finished node waits until its
    parent is done, as it needs the parent's smallest conversation.
    """
    columns = [c.split()[0] for c in PARTIAL_SCHEMA.split(", ")]
    rows: list[tuple] = []
    shard = None

    def close(node: Node, parent: Node | None) -> None:
        ids = ",".join(map(str, node.ends))
        rows.extend((*row[:2], node.conv_id, *row[3:]) for row in node.waiting)
        if node.skeleton is not None:
            rows.append((node.conv_id, node.depth, None, node.n_convs, node.n_children, node.n_leaves, node.saved, None,
                         None, node.skeleton, shard, node.n_bytes, ids))
        else:
            node.n_leaves += not node.n_children
            node.saved += (node.n_convs - 1) * node.n_bytes
            row = (node.conv_id, node.depth, None, node.n_convs, node.n_children, node.n_leaves, node.saved,
                   hashlib.sha256(ids.encode()).hexdigest(), parent.skeleton, None, None, None, None)
            (rows if parent.skeleton is not None else parent.waiting).append(row)
            parent.n_children += 1
            parent.n_leaves += node.n_leaves
            parent.saved += node.saved
        if parent:
            parent.take(node.conv_id, node.n_convs)

    stack, before = [Node(0, 0, 0)], []
    for batch in batches:
        for conv_id, path, sizes, shard in batch[["conv_id", "path", "bytes", "shard"]].itertuples(index=False):
            steps = steps_of(path)
            shared = common_steps(before, steps)
            while len(stack) > shared + 1:
                node = stack.pop()
                close(node, stack[-1])
            for depth in range(shared, len(steps)):
                above = stack[-1].skeleton
                stack.append(Node(depth + 1, int(sizes[depth]), edges.get((above, steps[depth])) if above is not None else None))
            stack[-1].take(conv_id, 1)
            stack[-1].ends.append(conv_id)
            before = steps
        if rows:
            yield pd.DataFrame(rows, columns=columns, dtype=object)
            rows.clear()
    if shard is not None:
        while stack:
            node = stack.pop()
            close(node, stack[-1] if stack else None)
        yield pd.DataFrame(rows, columns=columns, dtype=object)


def hash_in_order(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """SHA-256 of each skeleton node's ids, read piece by piece in the order of the shards."""
    node, digest, empty = None, None, True
    for batch in batches:
        done = []
        for skeleton, ids in batch[["skeleton", "ends"]].itertuples(index=False):
            if skeleton != node:
                if digest:
                    done.append((node, digest.hexdigest()))
                node, digest, empty = skeleton, hashlib.sha256(), True
            if ids:
                digest.update((ids if empty else f",{ids}").encode())
                empty = False
        yield pd.DataFrame(done, columns=["skeleton", "ends_sha256"])
    if digest:
        yield pd.DataFrame([(node, digest.hexdigest())], columns=["skeleton", "ends_sha256"])


def finish_skeleton(partial: DataFrame, parents: list[int]) -> DataFrame:
    """Add up what the shards know of the skeleton's nodes, then sum over its subtrees."""
    sums = partial.groupBy("skeleton").agg(
        F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"), F.sum("n_convs").alias("n_convs"),
        F.sum("n_children").alias("n_children"), F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"),
        F.max("n_bytes").alias("n_bytes"))
    hashes = partial.select("skeleton", "shard", "ends").repartition("skeleton").sortWithinPartitions("skeleton", "shard") \
        .mapInPandas(hash_in_order, "skeleton int, ends_sha256 string")
    nodes = {r["skeleton"]: r.asDict() for r in sums.join(hashes, "skeleton").collect()}
    for number in sorted(nodes, reverse=True):  # a parent's number is smaller than its children's
        node = nodes[number]
        inner = node.pop("inner", 0)
        node["n_children"] += inner
        node["n_leaves"] += not node["n_children"]
        node["saved_tokens"] += (node["n_convs"] - 1) * node["n_bytes"]
        if number:
            above = nodes[parents[number]]
            above["inner"] = above.get("inner", 0) + 1
            above["n_leaves"] += node["n_leaves"]
            above["saved_tokens"] += node["saved_tokens"]
            node["parent_conv_id"] = above["conv_id"]
    names = [c.split()[0] for c in NODE_SCHEMA.split(", ")]
    return partial.sparkSession.createDataFrame(
        [(number, *(node.get(name) for name in names)) for number, node in nodes.items()], f"skeleton int, {NODE_SCHEMA}")


def prefix_trie(turns: DataFrame) -> DataFrame:
    """Every node of the trie of conversation openings.

    ``turns`` has ``conv_id, position, role, text``; a row without a position
    says only that the conversation exists. Each distinct sequence of first
    turns is a node. It is named by ``conv_id``, the smallest conversation that
    starts with it, and its ``depth``. ``n_leaves`` and ``saved_tokens`` (bytes
    of text that copies repeat) cover the whole subtree; ``ends_sha256`` digests
    the ids of the conversations that end at the node.

    A null role or text counts as empty, rows without a ``conv_id`` are left
    out, turns at one position are ordered by their digests, and other columns
    are ignored. Long texts only enter their digest. No conversations give no
    nodes. One conversation's path, 16 bytes a turn, has to fit into a row.
    """
    shards = sorted_shards(conversation_paths(turns), "path", "conv_id")
    edges, parents = build_skeleton(shards)
    skeleton_edges = turns.sparkSession.sparkContext.broadcast(edges)
    found = shards.mapInPandas(lambda batches: shard_nodes(batches, skeleton_edges.value), PARTIAL_SCHEMA)
    found = found.checkpoint()
    skeleton = finish_skeleton(found.filter("skeleton is not null"), parents)
    above = skeleton.select(F.col("skeleton").alias("parent_skeleton"), F.col("conv_id").alias("above"))
    names = [c.split()[0] for c in NODE_SCHEMA.split(", ")]
    nodes = found.filter("skeleton is null").join(above, "parent_skeleton", "left") \
        .withColumn("parent_conv_id", F.coalesce("parent_conv_id", "above"))
    return nodes.select(*names).union(skeleton.select(*names))
