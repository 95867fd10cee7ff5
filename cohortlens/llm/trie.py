"""The tree of openings that conversations share.

Every distinct sequence of first turns is a node. A node is known by a digest that continues
its parent's. Each task reads its conversations turn by turn and puts them, batch by batch,
into a z-fast trie. The trie keeps only nodes where conversations part or end, each hashed
under one of the depths of its edge, its handle: the depth divisible by the highest power of
two. So a binary search over depths finds where a new conversation leaves the trie, in as many
look-ups as its number of turns has bits. A full batch is expanded to one row for each node,
and Spark adds up the rows of all batches.

Sums over subtrees take one round for each bit of the greatest depth: in round k every node
adds its sum to its ancestor 2**k turns up, so that no node has to gather its descendants.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.columns import column
from cohortlens.session import checkpoint_root, ship_package

ROOT = bytes(16)

#: Turns that a task holds in one trie before it expands it, not counting the last conversation.
BATCH_TURNS = 200_000

#: Rows that a task hands over at once.
OUTPUT_ROWS = 10_000

#: Parents of more than one in this many of all nodes are joined by broadcast; there are fewer of them than this.
LARGE_SHARE = 1000

#: A node of one batch or, where ``ended`` is given, a conversation that ends there.
NODE_ROWS = "node binary, depth bigint, ancestors array<binary>, last_size bigint, n_convs bigint, conv_id bigint, ended bigint"


def handle_depth(above: int, depth: int) -> int:
    """The number in (above, depth] that is divisible by the highest power of two."""
    return depth & (-1 << ((above ^ depth).bit_length() - 1))


class Kept:
    """A kept node: the first ``depth`` turns of ``path``, on an edge that starts below depth ``above``."""

    __slots__ = ("path", "sizes", "above", "depth", "parent", "count", "first")

    def __init__(self, path: list[bytes], sizes: list[int], depth: int, parent: Kept | None):
        self.path, self.sizes, self.depth = path, sizes, depth
        self.count, self.first = 0, None
        self.hang_below(parent)

    def hang_below(self, parent: Kept | None) -> None:
        self.parent, self.above = parent, parent.depth if parent else -1

    def starts(self, path: list[bytes]) -> bool:
        return self.depth < len(path) and self.path[self.depth] == path[self.depth]

    def add(self, count: int, first: int | None) -> None:
        self.count += count
        self.first = min((c for c in (self.first, first) if c is not None), default=None)


class ZFastTrie:
    """Conversations as paths: the digests of their first 0, 1, 2, ... turns."""

    def __init__(self):
        self.root = Kept([ROOT], [0], 0, None)
        self.handles: dict[bytes, Kept] = {}
        self.edges: dict[bytes, Kept] = {}
        self.ends: list[tuple[bytes, int]] = []
        self.turns = 0

    def locate(self, path: list[bytes]) -> tuple[Kept, Kept | None]:
        """The deepest kept node that ``path`` passes, and the node on whose edge it then leaves the trie or ends."""
        node, low, high = self.root, 0, len(path) - 1
        while low < high:
            depth = handle_depth(low, high)
            found = self.handles.get(path[depth])
            if found is None:
                high = depth - 1
            elif found.starts(path):
                node, low = found, found.depth
            else:
                return found.parent, found
        return node, self.edges.get(path[node.depth + 1]) if node.depth + 1 < len(path) else None

    def insert(self, conv_id: int, path: list[bytes], sizes: list[int]) -> None:
        node, edge = self.locate(path)
        if edge is not None:
            low, high = edge.above + 1, min(edge.depth, len(path)) - 1
            while low < high:  # the last depth at which both agree
                middle = (low + high + 1) // 2
                low, high = (middle, high) if edge.path[middle] == path[middle] else (low, middle - 1)
            node = Kept(edge.path, edge.sizes, low, node)
            edge.hang_below(node)
            self.register(node)
            self.register(edge)
        if node.depth < len(path) - 1:
            node = Kept(path, sizes, len(path) - 1, node)
            self.register(node)
        node.add(1, conv_id)
        self.ends.append((path[-1], conv_id))
        self.turns += len(path)

    def register(self, node: Kept) -> None:
        self.handles[node.path[handle_depth(node.above, node.depth)]] = node
        self.edges[node.path[node.above + 1]] = node

    def rows(self) -> Iterator[tuple]:
        """A row for every depth of every edge, and one for every conversation."""
        for node in sorted({self.root, *self.edges.values()}, key=lambda node: -node.depth):
            if node.parent:
                node.parent.add(node.count, node.first)
            for depth in range(node.above + 1, node.depth + 1):
                ancestors = [node.path[depth - (1 << k)] for k in range(depth.bit_length())]
                yield node.path[depth], depth, ancestors, node.sizes[depth], node.count, node.first, None
        for digest, conv_id in self.ends:
            yield digest, None, None, None, None, None, conv_id


def _in_batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == OUTPUT_ROWS:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)


def batch_nodes(turns: DataFrame) -> DataFrame:
    """Node rows of all batches, from ``turns(conv_id, is_turn, high, low, size)`` with each conversation in one piece and in order."""
    ship_package(turns.sparkSession)
    kinds = {"binary": pa.binary(), "bigint": pa.int64(), "array<binary>": pa.list_(pa.binary())}
    schema = pa.schema([(name, kinds[kind]) for name, kind in map(str.split, NODE_ROWS.split(", "))])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        trie, now, path, sizes = ZFastTrie(), None, [ROOT], [0]
        for batch in batches:
            for conv_id, is_turn, high, low, size in zip(*(values.to_pylist() for values in batch.columns)):
                if conv_id != now:
                    if now is not None:
                        trie.insert(now, path, sizes)
                    if trie.turns >= BATCH_TURNS:
                        yield from trie.rows()
                        trie = ZFastTrie()
                    now, path, sizes = conv_id, [ROOT], [0]
                if is_turn:
                    path.append(xxhash.xxh3_128_digest(b"%b%d,%d" % (path[-1], high, low)))
                    sizes.append(size)
        if now is not None:
            trie.insert(now, path, sizes)
            yield from trie.rows()

    return turns.mapInArrow(lambda batches: _in_batches(rows(batches), schema), NODE_ROWS)


def end_digests(ends: DataFrame) -> DataFrame:
    """(node, ends_sha256): the SHA-256 of the comma-joined ids that end at each node, in ascending order.

    Ids are read in order and never gathered, however many conversations end at one node.
    """
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        now = state = None
        for batch in batches:
            for node, conv_id in zip(*(values.to_pylist() for values in batch.columns)):
                if node != now:
                    if state:
                        yield now, state.hexdigest()
                    now, state = node, hashlib.sha256(b"%d" % conv_id)
                else:
                    state.update(b",%d" % conv_id)
        if state:
            yield now, state.hexdigest()

    schema = pa.schema([("node", pa.binary()), ("ends_sha256", pa.string())])
    in_order = ends.select("node", "ended").repartition("node").sortWithinPartitions("node", "ended")
    return in_order.mapInArrow(lambda batches: _in_batches(rows(batches), schema), "node binary, ends_sha256 string")


def subtree_sums(nodes: DataFrame, names: list[str]) -> DataFrame:
    """``nodes(node, depth, ancestors, ...)`` with each of the columns ``names`` summed over the node's subtree."""
    deepest = nodes.agg(F.max("depth")).first()[0] or 0
    for k in range(deepest.bit_length()):
        given = nodes.where(F.col("depth") >= 1 << k).groupBy(F.col("ancestors")[k].alias("__to"))
        given = given.agg(*(F.sum(name).alias(f"__{name}") for name in names))
        nodes = nodes.join(given, F.col("node") == F.col("__to"), "left")
        nodes = nodes.withColumns({name: F.col(name) + F.coalesce(f"__{name}", F.lit(0)) for name in names})
        nodes = nodes.drop("__to", *(f"__{name}" for name in names)).checkpoint()
    return nodes


def with_parent_conversation(nodes: DataFrame) -> DataFrame:
    """``nodes`` with parent_conv_id; parents of very many nodes don't gather them in one task."""
    parents = nodes.where("n_children > 0").select(F.col("node").alias("__parent"), F.col("conv_id").alias("parent_conv_id"), "n_children")
    is_large = F.col("n_children") * LARGE_SHARE > nodes.count()
    large = F.broadcast(parents.where(is_large).drop("n_children"))
    below = nodes.withColumn("__above", F.get("ancestors", F.lit(0)))
    of_large = below.join(large, F.col("__above") == F.col("__parent"))
    others = below.join(large, F.col("__above") == F.col("__parent"), "left_anti")
    of_others = others.where("depth > 0").join(parents.where(~is_large).drop("n_children"), F.col("__above") == F.col("__parent"))
    root = others.where("depth = 0").withColumn("parent_conv_id", F.lit(None).cast("long"))
    return of_large.drop("__parent").unionByName(of_others.drop("__parent")).unionByName(root).drop("__above")


def conversation_tree(
    turns: DataFrame, turnless: DataFrame | None = None, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """One row for each distinct sequence of first turns (role and text) of any conversation.

    Columns: conv_id, the smallest conversation that starts so; depth, the number of turns;
    parent_conv_id, that of the sequence without its last turn (null for the root); n_convs,
    the conversations that start so; n_children; n_leaves, nodes without children in the
    subtree; saved_tokens, code points of the last text for each conversation but one, summed
    over the subtree; ends_sha256, a digest of the ids of the conversations that end here.

    ``turns`` has one row per turn, ordered by ``turn``, a null one first; turns that share a
    place are ordered by a hash, and repeated rows are separate turns. A null role or text counts
    as empty. ``turnless`` may name conversations (column ``conv_id``) without any turn. Rows with
    a null conversation id belong to none and are left out. Without conversations there is no row.
    """
    checkpoint_root(turns.sparkSession)
    role_, text_ = (F.coalesce(column(name), F.lit("")) for name in (role, text))
    high, low = (F.xxhash64(F.lit(seed), role_, F.length(role_), text_) for seed in (1, 2))
    rows = turns.select(
        column(conv_id).cast("long").alias("conv_id"), F.lit(True).alias("is_turn"), high.alias("high"), low.alias("low"),
        F.length(text_).cast("long").alias("size"), column(turn).alias("turn"),
    )
    if turnless is not None:
        nothing = [F.lit(None).cast(rows.schema[name].dataType).alias(name) for name in ("high", "low", "size", "turn")]
        rows = rows.unionByName(turnless.select(column(conv_id).cast("long").alias("conv_id"), F.lit(False).alias("is_turn"), *nothing))
    in_order = rows.where("conv_id is not null").repartition("conv_id").sortWithinPartitions("conv_id", "turn", "high", "low")
    found = batch_nodes(in_order.drop("turn")).checkpoint()

    merged = found.where("ended is null").groupBy("node").agg(
        F.first("depth").alias("depth"), F.first("ancestors").alias("ancestors"), F.first("last_size").alias("last_size"),
        F.sum("n_convs").alias("n_convs"), F.min("conv_id").alias("conv_id"),
    ).checkpoint()
    children = merged.where("depth > 0").groupBy(F.col("ancestors")[0].alias("__parent")).agg(F.count("*").alias("n_children"))
    nodes = merged.join(children, F.col("node") == F.col("__parent"), "left").drop("__parent").withColumns({
        "n_children": F.coalesce("n_children", F.lit(0)),
        "n_leaves": F.col("n_children").isNull().cast("long"),
        "saved_tokens": (F.col("n_convs") - 1) * F.col("last_size"),
    })
    nodes = with_parent_conversation(subtree_sums(nodes.checkpoint(), ["n_leaves", "saved_tokens"]))
    nodes = nodes.join(end_digests(found.where("ended is not null")), "node", "left")
    no_ends = F.lit(hashlib.sha256(b"").hexdigest())
    return nodes.select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", F.coalesce("ends_sha256", no_ends).alias("ends_sha256")
    )
